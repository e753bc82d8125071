"""Taking generated questions into the bank as they arrive, with a quarantine for all others.

Every element of a call's question list is judged by itself when it arrives. Which of several calls
came up with a question first can change as long as earlier calls may still arrive, so that is
settled over the elements judged so far whenever the bank is brought up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mcqspark.functions.text import strip_ws
from mcqspark.operators import generate as gen

ELEMENT = ["call_id", "item_no"]
QUESTION = [*gen.OUTPUT_FIELDS, "topic", "difficulty", "qtype"]


def judge_elements(replies: DataFrame) -> DataFrame:
    """All elements of all calls, with ``status`` 'invalid', 'no_questions' (then ``item_no`` is -1) or null."""
    rows = (replies.select("call_id", "topic", "difficulty", "qtype", gen.question_list(F.col("body")).alias("_list"))
                   .select("call_id", "topic", "difficulty", "qtype", F.posexplode_outer("_list").alias("item_no", "_item")))
    status = F.when(F.col("item_no").isNull(), "no_questions").when(~F.coalesce(gen.item_valid(F.col("_item")), F.lit(False)), "invalid")
    fields = [F.col("_item")[f].alias(o) for f, o in zip(gen.ITEM_FIELDS, gen.OUTPUT_FIELDS)]
    return rows.select("call_id", F.coalesce("item_no", F.lit(-1)).cast("int").alias("item_no"), *fields, "topic", "difficulty", "qtype",
                       status.alias("status"))


def start_intake(replies: DataFrame, bank: DataFrame, elements: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving element to ``elements``, those of the ``bank``'s questions with status 'in_bank'."""
    known = bank.select(strip_ws("question").alias("_q")).where("_q is not null").distinct().withColumn("_known", F.lit("in_bank"))

    def store(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("_q", F.when(F.col("status").isNull(), strip_ws("question"))).join(known, "_q", "left")
        judged.withColumn("status", F.coalesce("status", "_known")).drop("_q", "_known").write.mode("append").parquet(elements)

    w = judge_elements(replies).writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def settle(elements: DataFrame) -> DataFrame:
    """Every element once, with its final ``status``: of valid ones with the same new question the first is 'new'.

    Elements that a repeated micro-batch has stored twice count once.
    """
    once = elements.groupBy(*ELEMENT).agg(F.first(F.struct(*QUESTION, "status")).alias("_e")).select(*ELEMENT, "_e.*")
    first = (once.where("status is null").groupBy(strip_ws("question")).agg(F.min(F.struct(*ELEMENT)).alias("_f"))
                 .select("_f.*", F.lit("new").alias("_new")))
    return once.join(first, ELEMENT, "left").withColumn("status", F.coalesce("status", "_new", F.lit("repeat"))).drop("_new")


def update_bank(spark: SparkSession, settled: DataFrame, additions: str, quarantine: str) -> None:
    """Append to ``additions`` the new questions and to ``quarantine`` all others, if they aren't there yet.

    If an earlier call turns up late with a question that is already in, the question stays as it is there.
    """
    new = F.col("status") == "new"
    for path, rows, keys in ((additions, settled.where(new).withColumn("_k", strip_ws("question")), ["_k"]),
                             (quarantine, settled.where(~new), [*ELEMENT, "status"])):
        columns = [c for c in rows.columns if c != "_k"]
        rows.limit(0).select(*columns).write.mode("append").parquet(path)
        present = spark.read.schema(rows.select(*columns).schema).parquet(path).withColumn("_k", strip_ws("question"))
        rows.join(present.select(*keys), keys, "left_anti").select(*columns).write.mode("append").parquet(path)
