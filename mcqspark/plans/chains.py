"""Reasoning-chain jobs over the bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mcqspark.functions.chains import SECTIONS
from mcqspark.operators import chains as ops
from mcqspark.plans.oracle_sql import WS_CLASS, strict_sections_sql, strip_sql
from mcqspark.sources.tables import read_table


def _with_reasoning(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mcq_bank").filter(F.col("reasoning").isNotNull())


def parse_chains_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Six tagged sections of every bank row's reasoning ('' when a tag is missing)."""
    b = read_table(spark, folder, "mcq_bank").select("row_id", "reasoning")
    return ops.parse_chains(b, "reasoning").select("row_id", *SECTIONS)


def parse_chains_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Six sections from tags, Chinese or English headings, or a sentence split."""
    b = _with_reasoning(spark, folder).select("row_id", "reasoning")
    return ops.parse_chains(b, "reasoning", lenient=True).select("row_id", *SECTIONS)


def key_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis, key point and conclusion sentences split on the Chinese full stop."""
    b = _with_reasoning(spark, folder).select("row_id", "reasoning")
    return ops.key_sentences(b).select("row_id", "analysis", "key_point", "conclusion")


def flatten_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Reasoning as short plain text: tags removed, white space collapsed, 300 characters, '...'."""
    b = _with_reasoning(spark, folder).select("row_id", "reasoning")
    return ops.flatten_chains(b).select("row_id", "flat")


def validate_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each chain is well-formed XML with six sections and a letter output, and why not."""
    b = read_table(spark, folder, "mcq_bank").select("row_id", "reasoning")
    return ops.validate_chains(b).select("row_id", "valid", "reason")


def section_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per section: completion rate, and label agreement with and without it."""
    return ops.section_coverage(read_table(spark, folder, "mcq_bank"))


PARSE_CHAINS_STRICT_SQL = f"SELECT row_id, {strict_sections_sql()} FROM mcq_bank"

KEY_SENTENCES_SQL = """
WITH p AS (SELECT row_id, reasoning, string_split(reasoning, '。') AS parts FROM mcq_bank WHERE reasoning IS NOT NULL)
SELECT row_id,
       CASE WHEN len(parts) >= 3 THEN parts[1] || '。' ELSE reasoning END AS analysis,
       CASE WHEN len(parts) >= 3 THEN parts[2] || '。' ELSE reasoning END AS key_point,
       CASE WHEN len(parts) >= 3 THEN CASE WHEN parts[len(parts)] = '' THEN parts[len(parts) - 1]
                                          ELSE parts[len(parts)] END ELSE reasoning END AS conclusion
FROM p
"""

FLATTEN_CHAINS_SQL = f"""
SELECT row_id,
       substr({strip_sql(f"regexp_replace(regexp_replace(reasoning, '<[^>]+>', '', 'g'), '{WS_CLASS}+', ' ', 'g')")},
              1, 300) || '...' AS flat
FROM mcq_bank WHERE reasoning IS NOT NULL
"""

_SECTION_NAMES = ["question", "think", "reasoning", "reflection", "adjustment", "final_answer"]

SECTION_COVERAGE_SQL = f"""
WITH p AS (
  SELECT {strict_sections_sql()},
         CASE WHEN contains(upper(answer), 'A') THEN 'A' WHEN contains(upper(answer), 'B') THEN 'B'
              WHEN contains(upper(answer), 'C') THEN 'C' WHEN contains(upper(answer), 'D') THEN 'D' END AS repaired
  FROM mcq_bank WHERE reasoning IS NOT NULL),
a AS (SELECT *, coalesce(repaired = {strip_sql("final_answer")}, false) AS agree FROM p),
s AS ({" UNION ALL ".join(f"SELECT '{s}' AS section, coalesce({s}, '') <> '' AS filled, agree FROM a" for s in _SECTION_NAMES)})
SELECT section, count(*) AS n_rows, count(*) FILTER (WHERE filled) AS n_filled,
       count(*) FILTER (WHERE filled) / count(*) AS rate,
       (count(*) FILTER (WHERE filled AND agree)) / nullif(count(*) FILTER (WHERE filled), 0) AS agree_filled,
       (count(*) FILTER (WHERE NOT filled AND agree)) / nullif(count(*) FILTER (WHERE NOT filled), 0) AS agree_empty
FROM s GROUP BY section
"""
