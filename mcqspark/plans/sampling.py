"""Sampling, shuffling, splitting, balancing and mixing jobs over the bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mcqspark.functions.hashing import seeded_hash
from mcqspark.functions.letters import is_letter
from mcqspark.functions.text import empty_if_null, strip_ws
from mcqspark.operators import sample
from mcqspark.plans.oracle_sql import hash_sql, strip_sql
from mcqspark.sources.tables import read_table


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mcq_bank").filter(is_letter("answer"))


def balance_answer_classes(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Every answer letter downsampled to the size of the smallest letter present."""
    out = sample.balance_classes(_labelled(spark, folder).select("row_id", "answer"), seed=seed)
    return out.select("row_id", "answer")


def sample_exact_rows(spark: SparkSession, folder: str, n: int | None = 15000,
                      fraction: float | None = None, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) rows, or max(1, floor(N * fraction)) rows, by seeded hash."""
    b = read_table(spark, folder, "mcq_bank").select("row_id", "question")
    if fraction is not None:
        n = None
    return sample.sample_exact(b, "row_id", n=n, fraction=fraction, seed=seed)


def shuffle_rows(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A seeded permutation of the bank: position 1..N."""
    b = read_table(spark, folder, "mcq_bank").select("row_id")
    return sample.shuffle_rows(b, "row_id", seed).select("row_id", F.col("position").cast("bigint"))


def split_train_test(spark: SparkSession, folder: str, test_size: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly ceil(N * test_size) test rows by seeded hash, the rest train."""
    b = read_table(spark, folder, "mcq_bank").select("row_id")
    return sample.split_random(b, "row_id", test_size, seed)


def split_stratified(spark: SparkSession, folder: str, test_size: float = 0.1, seed: int = 42) -> DataFrame:
    """Labelled rows split so that each letter keeps its share in train and test."""
    b = _labelled(spark, folder).select("row_id", "answer")
    return sample.split_stratified(b, "answer", "row_id", test_size, seed).select("row_id", "answer", "split")


def split_answer_balance(spark: SparkSession, folder: str, test_size: float = 0.1, seed: int = 42) -> DataFrame:
    """Rows and share of each letter in the train and test parts of the stratified split.

    The check a training set gets before use: the shares should agree between the parts. The
    split is aggregated per (split, letter), so only a handful of rows meet the split totals.
    """
    parts = split_stratified(spark, folder, test_size, seed)
    counts = parts.groupBy("split", "answer").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("split").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "split")
                  .select("split", "answer", "n", (F.col("n") / F.col("_total")).alias("share")))


MIX_WEIGHTS = {"reasoning": 0.7, "direct": 0.2, "held_out": 0.1}


def mix_sources(spark: SparkSession, folder: str, weights: dict[str, float] | None = None,
                seed: int = 42, held_out_seed: str = "held_out") -> DataFrame:
    """The largest draw of bank rows with exact source proportions (reasoning/direct/held out).

    Held-out rows are those whose row_id hashes into a seeded tenth; the other rows are
    'reasoning' when their reasoning has text, else 'direct'.
    """
    weights = MIX_WEIGHTS if weights is None else weights
    b = read_table(spark, folder, "mcq_bank").select("row_id", "reasoning")
    held = (seeded_hash(held_out_seed, "row_id") % 10) == 0
    src = (F.when(held, "held_out")
            .when(strip_ws(empty_if_null("reasoning")) != "", "reasoning").otherwise("direct"))
    pooled = b.select("row_id", src.alias("source"))
    return sample.mix_sources(pooled, "source", weights, "row_id", seed).select("row_id", "source")


_H = hash_sql("42", "row_id")
_LABELLED = "FROM mcq_bank WHERE answer IN ('A', 'B', 'C', 'D')"

BALANCE_ANSWER_CLASSES_SQL = f"""
WITH r AS (SELECT row_id, answer, row_number() OVER (PARTITION BY answer ORDER BY {_H}, row_id) AS rk,
                  count(*) OVER (PARTITION BY answer) AS n {_LABELLED})
SELECT row_id, answer FROM r WHERE rk <= (SELECT min(n) FROM r)
"""

SAMPLE_EXACT_ROWS_SQL = f"""
SELECT row_id, question FROM (SELECT row_id, question, row_number() OVER (ORDER BY {_H}, row_id) AS rk FROM mcq_bank)
WHERE rk <= 15000
"""

SHUFFLE_ROWS_SQL = f"SELECT row_id, row_number() OVER (ORDER BY {_H}, row_id) AS position FROM mcq_bank"

SPLIT_TRAIN_TEST_SQL = f"""
SELECT row_id, CASE WHEN row_number() OVER (ORDER BY {_H}, row_id)
                         <= ceil(CAST(count(*) OVER () AS DECIMAL(20, 0)) * CAST(0.1 AS DECIMAL(20, 10)))
                    THEN 'test' ELSE 'train' END AS split
FROM mcq_bank
"""

SPLIT_STRATIFIED_SQL = f"""
WITH c AS (SELECT answer, count(*) AS n {_LABELLED} GROUP BY answer),
q0 AS (SELECT answer, n, CAST(n AS DECIMAL(20, 0)) * CAST(0.1 AS DECIMAL(20, 10)) AS exact FROM c),
q1 AS (SELECT *, floor(exact) AS base, exact - floor(exact) AS rem FROM q0),
q2 AS (SELECT *, ceil(CAST(sum(n) OVER () AS DECIMAL(20, 0)) * CAST(0.1 AS DECIMAL(20, 10))) - sum(base) OVER () AS lft,
              row_number() OVER (ORDER BY rem DESC, answer) AS ord, min(n) OVER () AS mn FROM q1),
q AS (SELECT answer, base + CASE WHEN ord <= lft THEN 1 ELSE 0 END AS quota, mn FROM q2),
r AS (SELECT row_id, answer, row_number() OVER (PARTITION BY answer ORDER BY {_H}, row_id) AS rk,
             row_number() OVER (ORDER BY {_H}, row_id) AS grk, count(*) OVER () AS total {_LABELLED})
SELECT r.row_id, r.answer,
       CASE WHEN q.mn < 2 THEN CASE WHEN grk <= ceil(CAST(total AS DECIMAL(20, 0)) * CAST(0.1 AS DECIMAL(20, 10)))
                                    THEN 'test' ELSE 'train' END
            WHEN rk <= quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q USING (answer)
"""

MIX_SOURCES_SQL = f"""
WITH s AS (
  SELECT row_id, CASE WHEN {hash_sql("held_out", "row_id")} % 10 = 0 THEN 'held_out'
                      WHEN {strip_sql("coalesce(reasoning, '')")} <> '' THEN 'reasoning' ELSE 'direct' END AS source
  FROM mcq_bank),
w AS (SELECT * FROM (VALUES ('reasoning', CAST(0.7 AS DECIMAL(12, 9))), ('direct', CAST(0.2 AS DECIMAL(12, 9))),
                            ('held_out', CAST(0.1 AS DECIMAL(12, 9)))) v(source, w)),
p AS (SELECT w.source, w.w, coalesce(c.n, 0) AS n FROM w LEFT JOIN (SELECT source, count(*) AS n FROM s GROUP BY source) c USING (source)),
m AS (SELECT min(ceil(CAST(n + 1 AS DECIMAL(20, 0)) / w) - 1) AS m FROM p),
q AS (SELECT source, floor(CAST(m AS DECIMAL(20, 0)) * w) AS quota FROM p, m),
r AS (SELECT row_id, source, row_number() OVER (PARTITION BY source ORDER BY {_H}, row_id) AS rk FROM s)
SELECT row_id, source FROM r JOIN q USING (source) WHERE rk <= quota
"""

SPLIT_ANSWER_BALANCE_SQL = f"""
WITH s AS ({SPLIT_STRATIFIED_SQL}),
c AS (SELECT split, answer, count(*) AS n FROM s GROUP BY split, answer)
SELECT split, answer, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""
