"""Question-bank jobs: column resolution, cleaning steps, the cleaning job, profiling, gating."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mcqspark.functions.text import strip_ws
from mcqspark.operators import clean
from mcqspark.operators.common import null_safe_join, safe_ratio
from mcqspark.plans.oracle_sql import strip_sql
from mcqspark.session import scratch_dir
from mcqspark.sources.tables import read_table

BANK_OUTPUT = ["row_id", "source_file", "line_no", "question", "option_a", "option_b", "option_c",
               "option_d", "answer", "reasoning", "topic", "difficulty", "qtype", "lang"]


def bank(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mcq_bank")


# Header names a Chinese-language bank export uses, per canonical column.
CHINESE_HEADERS = {"question": "題目", "option_a": "選項A", "option_b": "選項B", "option_c": "選項C",
                   "option_d": "選項D", "answer": "正確答案", "reasoning": "推理正確答案"}


def resolve_bank_columns(spark: SparkSession, folder: str, headers: dict[str, str] | None = None) -> DataFrame:
    """Read the bank as exported with Chinese headers and map it back onto canonical names."""
    headers = CHINESE_HEADERS if headers is None else headers
    exported = bank(spark, folder).withColumnsRenamed(headers)
    resolved = clean.resolve_columns(exported)
    return resolved.select("row_id", "question", "option_a", "option_b", "option_c", "option_d",
                           "answer", "reasoning")


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop rows with no content at all, then rows missing the question or the answer."""
    return clean.drop_incomplete(bank(spark, folder)).select("row_id", "question", "answer")


def fill_and_strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Test-item question and options with null as '' and Unicode white space stripped."""
    items = read_table(spark, folder, "test_items")
    return clean.fill_and_strip(items).select("item_id", *clean.TEXT_FIELDS)


def repair_answer_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Free-form labels reduced to the alphabetically first of A-D they contain."""
    return clean.repair_answers(bank(spark, folder)).select("row_id", "raw_answer", "answer", "ambiguous")


def keep_valid_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose label is exactly A, B, C or D."""
    return clean.keep_valid_answers(bank(spark, folder)).select("row_id", "answer")


def drop_short_text(spark: SparkSession, folder: str, min_len: int = 3) -> DataFrame:
    """Rows whose question and options all have at least ``min_len`` characters, then stripped."""
    return clean.drop_short_text(bank(spark, folder), min_len=min_len).select("row_id", *clean.TEXT_FIELDS)


# Columns that identify a loaded bank line; row_id and ingested_at change on every re-load.
SOURCE_COLUMNS = ["source_file", "line_no", "question", "option_a", "option_b", "option_c", "option_d",
                  "answer", "reasoning", "topic", "difficulty", "qtype", "lang", "quality", "created_at"]


def dedup_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per group of rows equal on every source column: the first, and the group size."""
    b = bank(spark, folder).select("row_id", *SOURCE_COLUMNS)
    return clean.dedup_rows(b, SOURCE_COLUMNS, count_as="copies").select("row_id", "copies")


def dedup_questions_first(spark: SparkSession, folder: str) -> DataFrame:
    """One row per exact question text: the first row, its label, group size and label count."""
    return clean.dedup_questions(bank(spark, folder)).select(
        "question", "row_id", "answer", "n_rows", "n_answers")


def clean_question_bank(spark: SparkSession, folder: str, out: str | None = None,
                        min_retention: float = 0.5) -> DataFrame:
    """The bank cleaning job: clean, write the table and the step report, then judge the run.

    Below ``out``: ``bank``, ``report`` and ``status``, one row with ``retention`` and ``failed``. A run
    that keeps less than ``min_retention`` of its input is marked as failed and logged as an error;
    its rows are returned all the same.
    """
    raw = bank(spark, folder)
    out = out or scratch_dir(spark, "clean_question_bank")
    clean.clean_bank(raw.select(*BANK_OUTPUT)).write.parquet(f"{out}/bank")
    clean.cleaning_report(raw).write.parquet(f"{out}/report")
    status = (spark.read.parquet(f"{out}/report").filter(F.col("step") == "output")
              .agg(F.coalesce(F.max("retention"), F.lit(0.0)).alias("retention"))
              .withColumn("failed", F.col("retention") < min_retention))
    status.write.parquet(f"{out}/status")
    judged = spark.read.parquet(f"{out}/status").first()
    if judged["failed"]:
        logging.getLogger(__name__).error("cleaning kept %.1f%% of the bank, under %.0f%%; see %s",
                                          100 * judged["retention"], 100 * min_retention, out)
    return spark.read.parquet(f"{out}/bank").select(*BANK_OUTPUT)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by each cleaning step and the retention after it."""
    return clean.cleaning_report(bank(spark, folder))


def profile_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Per bank column: rows, null cells, empty-text cells, and rows with reasoning.

    All counts come from one aggregation pass, unpivoted into one row per column.
    """
    b = bank(spark, folder)
    types = dict(b.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.coalesce(strip_ws("reasoning") != "", F.lit(False))).alias("_with_r")]
    for c in b.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
        empty = F.count_if(F.col(c) == "") if types[c] == "string" else F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"empty_{c}"))
    one = b.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("n_null"),
                     F.col(f"empty_{c}").cast("bigint").alias("n_empty")) for c in b.columns]
    return (one.select("_rows", "_with_r", F.explode(F.array(*rows)).alias("s"))
               .select("s.column_name", F.col("_rows").alias("n_rows"), "s.n_null", "s.n_empty",
                       F.col("_with_r").alias("n_with_reasoning")))


def quality_gate(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Rows approved or sent back for retry by quality score, with each topic's pass rate.

    Topic rates are aggregated once and joined back (null topic is its own group); the topic
    table is small, so AQE broadcasts it and a dominant topic cannot skew the join.
    """
    b = bank(spark, folder).select("row_id", "topic", "quality")
    status = (F.when(F.col("quality").isNull(), "unscored")
               .when(F.col("quality") >= threshold, "approved").otherwise("retry"))
    tagged = b.withColumn("status", status)
    rates = (tagged.groupBy("topic")
             .agg(safe_ratio(F.count_if(F.col("status") == "approved"),
                             F.count_if(F.col("status") != "unscored"), None).alias("topic_pass_rate")))
    return null_safe_join(tagged, rates, ["topic"], "left").select("row_id", "topic", "status", "topic_pass_rate")


_OPTIONS_SQL = "option_a, option_b, option_c, option_d"
_REPAIRED_SQL = ("CASE WHEN contains(upper(answer), 'A') THEN 'A' WHEN contains(upper(answer), 'B') THEN 'B' "
                 "WHEN contains(upper(answer), 'C') THEN 'C' WHEN contains(upper(answer), 'D') THEN 'D' END")
_ALL_NULL_SQL = ("question IS NULL AND option_a IS NULL AND option_b IS NULL AND option_c IS NULL "
                 "AND option_d IS NULL AND answer IS NULL AND reasoning IS NULL")
_ANY_NULL_SQL = ("question IS NULL OR option_a IS NULL OR option_b IS NULL OR option_c IS NULL "
                 "OR option_d IS NULL OR answer IS NULL")
_SHORT_SQL = ("length(question) < 3 OR length(option_a) < 3 OR length(option_b) < 3 OR length(option_c) < 3 "
              "OR length(option_d) < 3")

RESOLVE_BANK_COLUMNS_SQL = f"SELECT row_id, question, {_OPTIONS_SQL}, answer, reasoning FROM mcq_bank"

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT row_id, question, answer FROM mcq_bank
WHERE NOT ({_ALL_NULL_SQL}) AND question IS NOT NULL AND answer IS NOT NULL
"""

FILL_AND_STRIP_TEXT_SQL = "SELECT item_id, " + ", ".join(
    f"{strip_sql(f'coalesce({c}, {chr(39)}{chr(39)})')} AS {c}"
    for c in ["question", "option_a", "option_b", "option_c", "option_d"]) + " FROM test_items"

REPAIR_ANSWER_LABELS_SQL = f"""
SELECT row_id, answer AS raw_answer, {_REPAIRED_SQL} AS answer,
       (CAST(contains(upper(answer), 'A') AS INT) + CAST(contains(upper(answer), 'B') AS INT)
        + CAST(contains(upper(answer), 'C') AS INT) + CAST(contains(upper(answer), 'D') AS INT)) > 1 AS ambiguous
FROM mcq_bank WHERE ({_REPAIRED_SQL}) IS NOT NULL
"""

KEEP_VALID_ANSWERS_SQL = "SELECT row_id, answer FROM mcq_bank WHERE answer IN ('A', 'B', 'C', 'D')"

DROP_SHORT_TEXT_SQL = "SELECT row_id, " + ", ".join(
    f"{strip_sql(c)} AS {c}" for c in ["question", "option_a", "option_b", "option_c", "option_d"]) + f"""
FROM mcq_bank WHERE NOT ({_ANY_NULL_SQL.replace(' OR answer IS NULL', '')}) AND NOT ({_SHORT_SQL})
"""

DEDUP_EXACT_ROWS_SQL = """
SELECT min(row_id) AS row_id, count(*) AS copies FROM mcq_bank
GROUP BY source_file, line_no, question, option_a, option_b, option_c, option_d, answer, reasoning,
         topic, difficulty, qtype, lang, quality, created_at
"""

DEDUP_QUESTIONS_FIRST_SQL = """
SELECT question, min(row_id) AS row_id, arg_min(answer, row_id) AS answer, count(*) AS n_rows,
       count(DISTINCT answer) AS n_answers
FROM mcq_bank WHERE question IS NOT NULL GROUP BY question
"""

_STAGES_SQL = f"""
tagged AS (
  SELECT *, CASE WHEN {_ALL_NULL_SQL} THEN 'drop_all_null' WHEN {_ANY_NULL_SQL} THEN 'drop_missing'
                 WHEN ({_REPAIRED_SQL}) IS NULL THEN 'repair_answer' WHEN {_SHORT_SQL} THEN 'short_text' END AS reason
  FROM mcq_bank),
passed AS (
  SELECT row_id, source_file, line_no, {strip_sql("question")} AS question, {strip_sql("option_a")} AS option_a,
         {strip_sql("option_b")} AS option_b, {strip_sql("option_c")} AS option_c, {strip_sql("option_d")} AS option_d,
         {_REPAIRED_SQL} AS answer, reasoning, topic, difficulty, qtype, lang
  FROM tagged WHERE reason IS NULL),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY question, option_a, option_b, option_c, option_d,
                                               answer, reasoning ORDER BY row_id) AS rn FROM passed)
  WHERE rn = 1)"""

CLEANING_REPORT_SQL = f"""
WITH {_STAGES_SQL},
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE reason = 'drop_all_null') AS r1,
             count(*) FILTER (WHERE reason = 'drop_missing') AS r2,
             count(*) FILTER (WHERE reason = 'repair_answer') AS r3,
             count(*) FILTER (WHERE reason = 'short_text') AS r4,
             (SELECT count(*) FROM kept) AS k
      FROM tagged)
SELECT step, CAST(rows_removed AS BIGINT) AS rows_removed, CAST(rows_after AS BIGINT) AS rows_after,
       rows_after / n AS retention
FROM c, LATERAL (VALUES
  ('input', 0, n), ('drop_all_null', r1, n - r1), ('drop_missing', r2, n - r1 - r2),
  ('repair_answer', r3, n - r1 - r2 - r3), ('short_text', r4, n - r1 - r2 - r3 - r4),
  ('duplicate', n - r1 - r2 - r3 - r4 - k, k), ('output', 0, k)) v(step, rows_removed, rows_after)
"""

CLEANED_BANK_SQL = f"""
WITH {_STAGES_SQL}
SELECT row_id, source_file, line_no, question, option_a, option_b, option_c, option_d, answer, reasoning,
       topic, difficulty, qtype, lang FROM kept
"""
CLEAN_QUESTION_BANK_SQL = CLEANED_BANK_SQL

_BANK_COLUMNS = ["row_id", "source_file", "line_no", "question", "option_a", "option_b", "option_c", "option_d",
                 "answer", "reasoning", "topic", "difficulty", "qtype", "lang", "quality", "created_at",
                 "ingested_at"]
_NUMERIC = {"row_id", "line_no", "quality", "created_at", "ingested_at"}

PROFILE_BANK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + ("CAST(0 AS BIGINT)" if c in _NUMERIC else f"count(*) FILTER (WHERE {c} = '')") + " AS n_empty, "
    + f"count(*) FILTER (WHERE reasoning IS NOT NULL AND {strip_sql('reasoning')} <> '') AS n_with_reasoning "
    + "FROM mcq_bank" for c in _BANK_COLUMNS)

QUALITY_GATE_SQL = """
WITH t AS (SELECT row_id, topic,
                  CASE WHEN quality IS NULL THEN 'unscored' WHEN quality >= 0.8 THEN 'approved' ELSE 'retry' END AS status
           FROM mcq_bank),
r AS (SELECT topic, count(*) FILTER (WHERE status = 'approved') / nullif(count(*) FILTER (WHERE status <> 'unscored'), 0)
               AS topic_pass_rate
      FROM t GROUP BY topic)
SELECT t.row_id, t.topic, t.status, r.topic_pass_rate FROM t JOIN r ON t.topic IS NOT DISTINCT FROM r.topic
"""
