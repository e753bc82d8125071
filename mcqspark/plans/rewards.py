"""Reward jobs over model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mcqspark.functions import rewards as rw
from mcqspark.functions.extract import extract_letter
from mcqspark.operators import rewards as ops
from mcqspark.plans.oracle_sql import WS_CLASS, strip_sql
from mcqspark.operators.common import keep_first
from mcqspark.sources.tables import read_table


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "replies").filter(F.col("response").isNotNull())


def format_reward(spark: SparkSession, folder: str) -> DataFrame:
    """1.0 for replies with an answer marker, else 0.5."""
    return ops.format_reward(_responses(spark, folder)).select("reply_id", "reward")


def neutrality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Neutral minus biased terms present, over the reply's white-space token count."""
    return ops.neutrality_score(_responses(spark, folder)).select(
        "reply_id", "neutral_hits", "biased_hits", "tokens", "score")


def composite_reward(spark: SparkSession, folder: str) -> DataFrame:
    """Composite reward with and without the neutrality term."""
    return ops.composite_reward(_responses(spark, folder)).select("reply_id", "reward", "reward_neutral")


def group_advantage(spark: SparkSession, folder: str) -> DataFrame:
    """Rewards normalised within each (run, item) group of sampled completions."""
    r = _responses(spark, folder).filter(F.col("error").isNull())
    scored = ops.composite_reward(r).select("reply_id", "run_id", "item_id", "sample_no", "attempt", "reward")
    once = keep_first(scored, ["run_id", "item_id", "sample_no", "attempt"], "reply_id")
    return ops.group_advantage(once, ["run_id", "item_id"]).select(
        "reply_id", "reward", "group_mean", "group_std", "advantage")


def score_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: share of replies in each neutrality band, band means and the run mean."""
    scored = ops.neutrality_score(_responses(spark, folder))
    return ops.score_bands(scored, "score", ["run_id"])


def reward_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: mean and spread of the reward, and its mean over right and over wrong answers."""
    replies = _responses(spark, folder).filter(F.col("error").isNull())
    scored = ops.composite_reward(replies).withColumn("letter", extract_letter("response", "zh_loose")["letter"])
    once = keep_first(scored.select("reply_id", "run_id", "item_id", "sample_no", "attempt", "reward", "letter"),
                      ["run_id", "item_id", "sample_no", "attempt"], "reply_id")
    key = read_table(spark, folder, "answer_key").select("item_id", F.col("answer").alias("expected"))
    right = F.coalesce(F.col("letter") == F.col("expected"), F.lit(False))
    wrong = F.col("expected").isNotNull() & ~right
    reward = F.col("reward")
    return once.join(key, "item_id", "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(reward).alias("reward_mean"),
        F.coalesce(F.stddev_samp(reward), F.lit(0.0)).alias("reward_std"), F.count_if(right).alias("n_right"),
        F.count_if(wrong).alias("n_wrong"), F.avg(F.when(right, reward)).alias("mean_right"),
        F.avg(F.when(wrong, reward)).alias("mean_wrong"))


def _has_any(col: str, terms: list[str]) -> str:
    return "(" + " OR ".join(f"contains({col}, '{t}')" for t in terms) + ")"


def _count_terms(col: str, terms: list[str]) -> str:
    return "(" + " + ".join(f"CAST(contains({col}, '{t}') AS INTEGER)" for t in terms) + ")"


_TOKENS = f"len(regexp_extract_all(response, '[^{WS_CLASS[1:-1]}]+'))"
_LOOSE_LETTER = f"regexp_matches({strip_sql('response')}, '[a-dA-D]')"
_TENTHS = f"(5 + CASE WHEN {_has_any('response', rw.ANSWER_MARKERS)} THEN 3 ELSE 0 END + CASE WHEN {_has_any('response', rw.REASON_MARKERS)} THEN 2 ELSE 0 END)"
_NEUTRAL_UP = f"CASE WHEN {_count_terms('response', rw.NEUTRAL_TERMS)} > {_count_terms('response', rw.BIASED_TERMS)} THEN 1 ELSE 0 END"


def _floor_cap(v: str) -> str:
    return f"least(CASE WHEN {_LOOSE_LETTER} THEN greatest({v}, 7) ELSE {v} END, 10) / 10.0"


FORMAT_REWARD_SQL = f"""
SELECT reply_id, CASE WHEN {_has_any('response', rw.ANSWER_MARKERS)} THEN 1.0 ELSE 0.5 END AS reward
FROM replies WHERE response IS NOT NULL
"""

NEUTRALITY_SCORE_SQL = f"""
SELECT reply_id, CAST({_count_terms('response', rw.NEUTRAL_TERMS)} AS INTEGER) AS neutral_hits,
       CAST({_count_terms('response', rw.BIASED_TERMS)} AS INTEGER) AS biased_hits,
       CAST({_TOKENS} AS INTEGER) AS tokens,
       ({_count_terms('response', rw.NEUTRAL_TERMS)} - {_count_terms('response', rw.BIASED_TERMS)})
         / greatest(1, {_TOKENS}) AS score
FROM replies WHERE response IS NOT NULL
"""

COMPOSITE_REWARD_SQL = f"""
SELECT reply_id, {_floor_cap(_TENTHS)} AS reward, {_floor_cap(f"({_TENTHS} + {_NEUTRAL_UP})")} AS reward_neutral
FROM replies WHERE response IS NOT NULL
"""

GROUP_ADVANTAGE_SQL = f"""
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, item_id, sample_no, attempt ORDER BY reply_id) AS rn
                 FROM replies WHERE error IS NULL AND response IS NOT NULL) WHERE rn = 1),
r AS (SELECT reply_id, run_id, item_id, {_floor_cap(_TENTHS)} AS reward FROM once),
g AS (SELECT *, avg(reward) OVER w AS group_mean, stddev_samp(reward) OVER w AS sd, count(*) OVER w AS n
      FROM r WINDOW w AS (PARTITION BY run_id, item_id))
SELECT reply_id, reward, group_mean, CASE WHEN n <= 1 THEN 0.0 ELSE sd END AS group_std,
       CASE WHEN n <= 1 THEN 0.0 ELSE (reward - group_mean) / (sd + 0.0001) END AS advantage
FROM g
"""

SCORE_BANDS_SQL = f"""
WITH s AS (SELECT run_id, ({_count_terms('response', rw.NEUTRAL_TERMS)} - {_count_terms('response', rw.BIASED_TERMS)})
                          / greatest(1, {_TOKENS}) AS score
           FROM replies WHERE response IS NOT NULL),
b AS (SELECT run_id, score, CASE WHEN score < 0 THEN 'lt0' WHEN score < 0.1 THEN '0-0.1'
                                 WHEN score < 0.3 THEN '0.1-0.3' ELSE 'ge0.3' END AS band FROM s),
bands AS (SELECT unnest(['lt0', '0-0.1', '0.1-0.3', 'ge0.3']) AS band),
t AS (SELECT run_id, count(*) AS t, avg(score) AS run_mean FROM s GROUP BY run_id),
per AS (SELECT run_id, band, count(*) AS n, avg(score) AS mean_score FROM b GROUP BY ALL)
SELECT t.run_id, bands.band, coalesce(per.n, 0) AS n, coalesce(per.n, 0) / t.t AS share, per.mean_score, t.run_mean
FROM t CROSS JOIN bands LEFT JOIN per ON per.run_id = t.run_id AND per.band = bands.band
"""
