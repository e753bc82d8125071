"""Reward scoring over completion tables and group-normalised advantages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mcqspark.functions import rewards as rw
from mcqspark.functions.extract import extract_letter
from mcqspark.operators.common import safe_ratio


def format_reward(df: DataFrame, col: str = "response", out: str = "reward") -> DataFrame:
    return df.withColumn(out, rw.format_reward(col))


def neutrality_score(df: DataFrame, col: str = "response") -> DataFrame:
    return df.withColumn("_n", rw.neutrality(col)).select("*", "_n.*").drop("_n")


def composite_reward(df: DataFrame, col: str = "response", profile: str = "zh_loose") -> DataFrame:
    """``reward`` and ``reward_neutral``; the 0.7 floor applies when ``profile`` extracts a letter."""
    extracted = extract_letter(col, profile)["letter"].isNotNull()
    return (df.withColumn("_x", extracted)
              .withColumn("reward", rw.composite_tenths(col, F.col("_x")) / 10.0)
              .withColumn("reward_neutral", rw.composite_tenths(col, F.col("_x"), with_neutrality=True) / 10.0)
              .drop("_x"))


def group_advantage(df: DataFrame, group: Sequence[str], reward: str = "reward", eps: float = 1e-4) -> DataFrame:
    """Group mean, sample standard deviation, and (reward - mean) / (std + eps); 0 for one-row groups.

    Groups are one prompt's completions, so they are small; the statistics are aggregated per
    group and joined back on the group key.
    """
    group = list(group)
    stats = df.groupBy(*group).agg(F.avg(reward).alias("group_mean"),
                                   F.stddev_samp(reward).alias("_sd"), F.count(F.lit(1)).alias("_gn"))
    out = df.join(stats, group)
    single = F.col("_gn") <= 1
    return (out.withColumn("group_std", F.when(single, F.lit(0.0)).otherwise(F.col("_sd")))
               .withColumn("advantage", F.when(single, F.lit(0.0)).otherwise(
                   (F.col(reward) - F.col("group_mean")) / (F.col("group_std") + F.lit(eps))))
               .drop("_sd", "_gn"))


DEFAULT_BANDS = [("lt0", None, 0.0), ("0-0.1", 0.0, 0.1), ("0.1-0.3", 0.1, 0.3), ("ge0.3", 0.3, None)]


def score_bands(df: DataFrame, score: str = "score", by: Sequence[str] = ("run_id",),
                bands=DEFAULT_BANDS) -> DataFrame:
    """Per group and band [low, high): rows, share, band mean, and the group's mean; empty bands kept."""
    by = list(by)
    label = None
    for name, low, high in reversed(bands):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col(score) >= low)
        if high is not None:
            cond = cond & (F.col(score) < high)
        label = F.when(cond, F.lit(name)) if label is None else F.when(cond, F.lit(name)).otherwise(label)
    tagged = df.withColumn("band", label)
    per = tagged.groupBy(*by, "band").agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"))
    totals = tagged.groupBy(*by).agg(F.count(F.lit(1)).alias("_t"), F.avg(score).alias("run_mean"))
    names = df.sparkSession.createDataFrame([(b[0], i) for i, b in enumerate(bands)], ["band", "_ord"])
    grid = totals.crossJoin(F.broadcast(names))
    out = grid.join(per, by + ["band"], "left").withColumn("n", F.coalesce("n", F.lit(0)))

    return out.select(*by, "band", "n", safe_ratio(F.col("n"), F.col("_t")).alias("share"),
                      "mean_score", "run_mean")
