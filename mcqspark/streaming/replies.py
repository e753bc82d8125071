"""Streaming upsert of each run's current predicted letter per item.

Replies arrive in any order. The current reply for (run_id, item_id) is the successful first
sample with the latest attempt, then the smallest reply_id. A streaming aggregation keeps that
best reply per key as state; in update mode each micro-batch emits only the keys it changed, and
``foreachBatch`` appends them to the upsert table under the batch's number. The table's current view is one
row of the latest version per key, so an upsert never rewrites earlier files, and a batch that ran again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mcqspark.functions.letters import first_letter


def best_reply_updates(replies: DataFrame) -> DataFrame:
    """Per (run_id, item_id): the chosen reply's id and predicted letter, as an aggregation."""
    ok = replies.filter((F.col("sample_no") == 0) & F.col("error").isNull())
    scored = ok.select("run_id", "item_id",
                       F.struct(F.col("attempt").alias("attempt"), (-F.col("reply_id")).alias("neg_id"),
                                F.col("reply_id").alias("reply_id"),
                                first_letter("response").alias("predicted")).alias("_r"))
    best = scored.groupBy("run_id", "item_id").agg(F.max("_r").alias("_best"))
    return best.select("run_id", "item_id", F.col("_best.reply_id").alias("reply_id"),
                       F.col("_best.predicted").alias("predicted"))


def start_upsert(replies: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("version", F.lit(batch_id).cast("bigint"))
              .write.mode("append").parquet(table))

    w = (best_reply_updates(replies).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_view(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of every key in an upsert table."""
    versions = spark.read.parquet(table)
    w = Window.partitionBy("run_id", "item_id").orderBy(F.desc("version"))
    return (versions.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
                    .select("run_id", "item_id", "reply_id", "predicted"))
