"""Packing whole training examples into sequences of a fixed token budget."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mcqspark.operators.sample import DEFAULT_SEED, hash_rank
from mcqspark.session import materialize


def plan_packs(counts: dict[int, int], budget: int) -> list[tuple[int, int, int, int, int]]:
    """Which lengths share a pack: best-fit decreasing over a histogram of lengths.

    A pack starts with the longest example left and takes the longest that still fits, again and again. The
    same pack is repeated while there are examples for it, so the plan has a few rows per length however
    many examples there are. Rows: ``length``, ``first`` and ``last`` (the examples of that length, from 0,
    that this row places), ``each`` (how many go in one pack) and ``pack`` (the first one's number).
    """
    left, used, plan, pack = dict(counts), dict.fromkeys(counts, 0), [], 0
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            each, room = {}, budget
            for length in sorted((k for k in left if k <= longest), reverse=True):
                n = min(left[length], room // length if length else left[length])
                if n:
                    each[length] = n
                    room -= n * length
            times = min(left[length] // n for length, n in each.items())
            for length, n in each.items():
                plan.append((length, used[length], used[length] + n * times - 1, n, pack))
                used[length] += n * times
                left[length] -= n * times
            pack += times
    return plan


def pack_examples(df: DataFrame, budget: int = 1024, key: str = "row_id", seed=DEFAULT_SEED) -> DataFrame:
    """Put tokenised examples (``key``, ``input_ids``, ``labels``) together in packs of at most ``budget`` tokens.

    No example is cut, dropped or repeated; one longer than the budget is an error. Returns one row per
    pack: ``pack_no``, ``row_ids`` (``key`` of its examples, the longest first), ``lengths`` (for an
    attention mask that keeps them apart), ``input_ids``, ``labels`` and ``fill``, the share of the budget used.

    Only the counts per length reach the driver, at most one per token of the budget. Every example then
    finds its pack by its rank among those of its length.
    """
    df = materialize(df.select(key, "input_ids", "labels").withColumn("_len", F.size("input_ids")), "pack_examples")
    counts = {r["_len"]: r["count"] for r in df.groupBy("_len").count().collect()}
    if max(counts, default=0) > budget:
        raise ValueError(f"an example has {max(counts)} tokens, more than the budget of {budget}")
    plan = df.sparkSession.createDataFrame(plan_packs(counts, budget), "_len int, _first long, _last long, _each long, _pack long")
    ranked = hash_rank(df.select(key, "_len"), key, seed, ["_len"]).drop("_n")
    placed = (ranked.join(F.broadcast(plan), "_len").where((F.col("_rank") - 1).between(F.col("_first"), F.col("_last")))
                    .select(key, (F.col("_pack") + F.expr("(_rank - 1 - _first) div _each")).alias("pack_no")))
    member = F.struct((-F.col("_len")).alias("l"), F.col(key).alias("k"), "input_ids", "labels")
    packs = df.join(placed, key).groupBy("pack_no").agg(F.sort_array(F.collect_list(member)).alias("_m"))
    return packs.select("pack_no", F.col("_m.k").alias("row_ids"), F.transform("_m.l", lambda n: -n).alias("lengths"),
                        F.flatten("_m.input_ids").alias("input_ids"), F.flatten("_m.labels").alias("labels")
                        ).withColumn("fill", F.size("input_ids") / F.lit(float(budget)))
