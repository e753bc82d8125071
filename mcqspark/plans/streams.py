"""Streaming jobs over the tables of a folder, run to completion with an available-now trigger.

Each table is one Parquet file or a folder of part files in ``folder``, so the stream reads the
pattern that names either, a bounded number of files per micro-batch, so newly added files
are processed by the next run without redoing old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mcqspark.plans.generation import GENERATE_QUESTION_BANK_SQL
from mcqspark.plans.oracle_sql import CHOSEN_REPLIES_SQL
from mcqspark.session import materialize, scratch_dir
from mcqspark.sources.tables import read_table
from mcqspark.streaming import ingest, intake, monitor, replies as rep


def table_files(folder: str, name: str) -> str:
    """Glob of a table's files in ``folder``: ``name.parquet`` or ``name_<part>.parquet``."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


# Files per micro-batch: enough that per-batch overhead stays small on tables of thousands of
# files, few enough that a batch (and a restart after a failure) stays a modest slice of the table.
DEFAULT_FILES_PER_BATCH = 64


def table_stream(spark: SparkSession, folder: str, name: str,
                 files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    schema = spark.read.parquet(table_files(folder, name)).schema
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(table_files(folder, name)))


def stream_ingest_generated(spark: SparkSession, folder: str, sink: str | None = None,
                            checkpoint: str | None = None,
                            files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Flatten, validate and append generated questions from the reply stream; resumable."""
    base = scratch_dir(spark, "stream_ingest")
    sink = sink or f"{base}/questions"
    checkpoint = checkpoint or f"{base}/checkpoint"
    q = ingest.start_ingest(table_stream(spark, folder, "gen_replies", files_per_batch), sink, checkpoint)
    q.awaitTermination()
    return spark.read.schema(ingest.generated_stream(
        spark.read.parquet(table_files(folder, "gen_replies"))).schema).parquet(sink)


def stream_answer_counts(spark: SparkSession, folder: str, sink: str | None = None,
                         checkpoint: str | None = None,
                         files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Running count of valid generated questions per answer letter, kept as streaming state."""
    base = scratch_dir(spark, "stream_answer_counts")
    sink = sink or f"{base}/counts"
    checkpoint = checkpoint or f"{base}/checkpoint"
    q = ingest.start_answer_counts(table_stream(spark, folder, "gen_replies", files_per_batch), sink, checkpoint)
    q.awaitTermination()
    return ingest.latest_counts(spark.read.parquet(sink))


def stream_extract_answers(spark: SparkSession, folder: str, table: str | None = None,
                           checkpoint: str | None = None,
                           files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Upsert each run's current predicted letter per item from the reply stream; resumable."""
    base = scratch_dir(spark, "stream_extract")
    table = table or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    q = rep.start_upsert(table_stream(spark, folder, "replies", files_per_batch), table, checkpoint)
    q.awaitTermination()
    return rep.current_view(spark, table)


def stream_run_monitor(spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None,
                       files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Per run and hour, calls, failures and items finished, kept current while replies stream in; resumable."""
    base = scratch_dir(spark, "stream_monitor")
    table = table or f"{base}/changes"
    monitor.start_monitor(table_stream(spark, folder, "replies", files_per_batch), table, checkpoint or f"{base}/checkpoint").awaitTermination()
    return monitor.current_hours(spark.read.parquet(table))


def stream_bank_intake(spark: SparkSession, folder: str, out: str | None = None,
                       files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Judge all generator output as it streams in: new questions join the bank, all else is quarantined; resumable.

    Below ``out``: ``elements`` (all that arrived), ``additions`` (what continues the bank), ``quarantine`` and
    ``checkpoint``.
    """
    out = out or scratch_dir(spark, "bank_intake")
    bank = read_table(spark, folder, "mcq_bank")
    intake.start_intake(table_stream(spark, folder, "gen_replies", files_per_batch), bank, f"{out}/elements", f"{out}/checkpoint").awaitTermination()
    settled = materialize(intake.settle(spark.read.parquet(f"{out}/elements")), "settled_elements")
    intake.update_bank(spark, settled, f"{out}/additions", f"{out}/quarantine")
    return settled.select("call_id", "item_no", "question", "status")


STREAM_RUN_MONITOR_SQL = """
WITH c AS (SELECT *, date_trunc('hour', finished_at) AS hour FROM replies
           QUALIFY row_number() OVER (PARTITION BY run_id, item_id, sample_no, attempt ORDER BY reply_id) = 1),
f AS (SELECT run_id, min(finished_at) AS first_done FROM c WHERE error IS NULL GROUP BY run_id, item_id, sample_no),
d AS (SELECT run_id, date_trunc('hour', first_done) AS hour, count(*) AS n_done FROM f GROUP BY ALL),
h AS (SELECT run_id, hour, count(*) AS n_calls, count(error) AS n_failed FROM c GROUP BY ALL)
SELECT run_id, hour, n_calls, n_failed, coalesce(n_done, 0) AS n_done,
       CAST(sum(coalesce(n_done, 0)) OVER (PARTITION BY run_id ORDER BY hour) AS BIGINT) AS cum_done
FROM h LEFT JOIN d USING (run_id, hour)
"""

STREAM_INGEST_GENERATED_SQL = GENERATE_QUESTION_BANK_SQL

STREAM_ANSWER_COUNTS_SQL = f"SELECT answer, count(*) AS n FROM ({GENERATE_QUESTION_BANK_SQL}) GROUP BY answer"

STREAM_EXTRACT_ANSWERS_SQL = f"WITH {CHOSEN_REPLIES_SQL} SELECT run_id, item_id, reply_id, predicted FROM chosen"


def stream_inference(spark: SparkSession, folder: str, backend_factory, store: str | None = None,
                     checkpoint: str | None = None, files_per_batch: int = 8, **kwargs) -> DataFrame:
    """Answer test items from the item stream with a supplied backend; restarts resume."""
    from mcqspark.operators import examples as ex
    from mcqspark.operators import infer
    from mcqspark.streaming import inference as stream_infer

    base = scratch_dir(spark, "stream_inference")
    store = store or f"{base}/responses"
    checkpoint = checkpoint or f"{base}/checkpoint"
    items = table_stream(spark, folder, "test_items", files_per_batch)
    prompts = ex.render_prompts(items, ex.DEFAULT_PROMPT).select("item_id", "prompt")
    q = stream_infer.start_inference(prompts, backend_factory, store, checkpoint, **kwargs)
    q.awaitTermination()
    return infer.latest_results(spark.read.parquet(store)).drop("batch")
