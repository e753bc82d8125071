"""Session construction and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "mcqspark",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Return a session with the settings these jobs assume.

    Adaptive query execution re-plans joins and coalesces shuffle partitions at runtime, and the
    session time zone is UTC because every timestamp in the tables is UTC wall-clock time.
    Streaming state (one entry per run and item for the reply upserts) lives in RocksDB, so it
    can grow past executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must exist, because every executor has to reach the folder. In local
    mode, when it is unset, a fresh folder is created and registered on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="mcqspark-")
    # The setting itself cannot change on a running session; registering the folder as the
    # context's checkpoint folder makes later calls find it.
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run, below the application's folder in the shared checkpoint folder.

    All that an application writes without being given a path lies in ``mcqspark/<application id>``.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/mcqspark/{spark.sparkContext.applicationId}/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` as Parquet below the shared checkpoint folder and return it read back.

    Cuts the lineage of an intermediate that later steps read several times, so its upstream
    work runs once; a lost executor re-reads the written files instead of recomputing them.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
