"""Deciding which questions enter the training bank."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mcqspark.functions.letters import repaired_letter
from mcqspark.functions.rewards import neutrality
from mcqspark.functions.text import empty_if_null, strip_ws
from mcqspark.operators.chains import chain_answer, chain_problem
from mcqspark.operators.examples import OPTION_COLUMNS
from mcqspark.plans.generation import GENERATED_COLUMNS, GENERATE_QUESTION_BANK_SQL, generated_rows
from mcqspark.plans.oracle_sql import strip_sql
from mcqspark.session import materialize, scratch_dir
from mcqspark.sources.tables import read_table

TEXT_COLUMNS = ["question", *OPTION_COLUMNS]


def curate_reasoning_bank(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per bank row, whether it can train reasoning, and if not, the first reason against it.

    A row must be complete, have an answer letter and a valid chain that ends in the same letter;
    of such rows with the same question the first is kept. Written below ``out``: ``bank``, the kept
    rows with stripped texts and the repaired answer, and ``quarantine``, the others with their reason.
    """
    bank = read_table(spark, folder, "mcq_bank")
    incomplete = reduce(lambda a, b: a | b, [strip_ws(empty_if_null(c)) == "" for c in TEXT_COLUMNS])
    judged = bank.withColumn("letter", repaired_letter("answer")).withColumn("reason", (
        F.when(incomplete, "incomplete").when(F.col("letter").isNull(), "no_answer")
         .when(F.col("reasoning").isNull() | chain_problem(F.col("reasoning")).isNotNull(), "bad_chain")
         .when(chain_answer(F.col("reasoning")) != F.col("letter"), "contradiction")))
    judged = materialize(judged, "judged_bank")
    first = (judged.filter(F.col("reason").isNull()).groupBy(strip_ws("question")).agg(F.min("row_id").alias("row_id"))
                   .select("row_id", F.lit(True).alias("kept")))
    judged = (judged.join(first, "row_id", "left").withColumn("kept", F.coalesce("kept", F.lit(False)))
                    .withColumn("reason", F.coalesce("reason", F.when(~F.col("kept"), "repeat"))))
    out = out or scratch_dir(spark, "reasoning_bank")
    (judged.filter("kept").withColumns({c: strip_ws(c) for c in TEXT_COLUMNS}).withColumn("answer", F.col("letter"))
           .drop("letter", "kept", "reason").write.parquet(f"{out}/bank"))
    judged.filter("not kept").drop("letter", "kept").write.parquet(f"{out}/quarantine")
    score = F.when(F.col("reasoning").isNotNull(), neutrality("reasoning")["score"])
    return judged.select("row_id", "letter", "kept", "reason", score.alias("neutrality"))


def extend_question_bank(spark: SparkSession, folder: str, extension: str | None = None) -> DataFrame:
    """Generated questions that neither the bank nor an earlier generator call has.

    They are appended to the table ``extension``, which continues the bank; what it holds already
    counts as part of the bank, so a second run adds nothing. Questions are the same if they agree
    but for white space around them.
    """
    extension = extension or scratch_dir(spark, "bank_extension")
    generated = generated_rows(read_table(spark, folder, "gen_replies"))
    # Appending no rows makes sure that there is a table to read.
    generated.limit(0).write.mode("append").parquet(extension)
    known = (read_table(spark, folder, "mcq_bank").select("question")
             .unionByName(spark.read.schema(generated.schema).parquet(extension).select("question"))
             .select(strip_ws("question").alias("_q")).distinct())
    new = generated.withColumn("_q", strip_ws("question")).join(known, "_q", "left_anti")
    first = new.groupBy("_q").agg(F.min(F.struct("call_id", "item_no")).alias("_first")).select("_first.*")
    added = materialize(new.join(first, ["call_id", "item_no"]).select(*GENERATED_COLUMNS), "new_questions")
    added.write.mode("append").parquet(extension)
    return added


EXTEND_QUESTION_BANK_SQL = f"""
WITH g AS ({GENERATE_QUESTION_BANK_SQL}),
c AS (SELECT *, row_number() OVER (PARTITION BY {strip_sql('question')} ORDER BY call_id, item_no) AS nth FROM g
      WHERE {strip_sql('question')} NOT IN (SELECT {strip_sql('question')} FROM mcq_bank WHERE question IS NOT NULL))
SELECT {", ".join(GENERATED_COLUMNS)} FROM c WHERE nth = 1
"""
