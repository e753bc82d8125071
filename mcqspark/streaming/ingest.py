"""Continuous ingest of generator replies.

The generator appends reply files forever; these queries flatten, validate and append the
questions (append-only Parquet sink) and keep a running count per answer letter (stateful
aggregation). Progress lives in the checkpoint folder, so a stopped query resumes at the next
unprocessed file: nothing is lost and nothing is appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mcqspark.operators import generate as gen

GENERATED_COLUMNS = ["call_id", "item_no", "question", "option_a", "option_b", "option_c", "option_d",
                     "answer", "reasoning", "topic", "difficulty", "qtype"]


def generated_stream(replies: DataFrame) -> DataFrame:
    """Valid generated questions from a (streaming or batch) table of generator replies."""
    return gen.generated_questions(replies).select(*GENERATED_COLUMNS)


def start_ingest(replies: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append valid generated questions to a Parquet sink (exactly once per input file)."""
    w = (generated_stream(replies).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    return w.start(sink)


def start_answer_counts(replies: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running count of valid generated questions per answer letter.

    The count per letter is streaming state kept in the checkpoint. Each micro-batch appends the
    complete current counts to the small table ``sink`` under its number; see :func:`latest_counts`.
    """
    counts = generated_stream(replies).groupBy("answer").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink)

    w = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(publish))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def latest_counts(counts: DataFrame) -> DataFrame:
    """The counts of the last micro-batch; a batch that ran again after a failure counts once."""
    last = counts.agg(F.max("batch").alias("batch"))
    return counts.join(F.broadcast(last), "batch").select("answer", "n").distinct()
