"""Exact, seeded sampling, shuffling, splitting, balancing and mixing.

All of these order rows by ``seeded_hash(seed, key)``. Where the first rows of a group are wanted,
:func:`mark_first` finds the hash at which they end. Where every row needs its place,
:func:`hash_rank` gives exact 1-based ranks within each group, without a global single-task window.

How the rank is distributed: rows are bucketed by the top bits of their hash. A grouped count per
(group, bucket) is tiny (groups x 2^bits rows); a window over that small table turns the counts
into each bucket's starting offset. The offsets are joined back (broadcast when ranking the
whole table, as the table then has at most one row per bucket; otherwise on the same key the rank
window uses), and a ``row_number`` inside each (group, bucket) adds the local position. Buckets are ranges of a uniform hash, so they are balanced even when one group holds a
third of the table; no task ever sees more than ~1/2^bits of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mcqspark.functions.hashing import hash_bucket, seeded_hash
from mcqspark.session import materialize

DEFAULT_SEED = 42
# 2^16 buckets: at 10^11 rows a (group, bucket) window sorts about 1.5 million rows, while the
# broadcast offsets table stays at groups x 65,536 rows (a few MB for four answer letters).
DEFAULT_BUCKET_BITS = 16


def hash_rank(df: DataFrame, key: str = "row_id", seed=DEFAULT_SEED, by: Sequence[str] = (),
              bits: int = DEFAULT_BUCKET_BITS, bounded_groups: bool = False) -> DataFrame:
    """Add ``_rank`` (1..n within each group of ``by``, ordered by seeded hash then key) and ``_n``.

    The offsets table has one row per (group, bucket). Without ``by`` its size is at most 2^bits
    rows, so it is broadcast. With ``by`` it is broadcast only when the caller vouches that the
    groups are few (``bounded_groups``); otherwise it is joined on (group, bucket), the same key
    the rank window partitions on, so the rows are shuffled once either way and AQE still turns
    the join into a broadcast when the table proves small at run time.
    """
    by = list(by)
    d, offsets = _bucket_offsets(df, key, seed, by, bits)
    offsets = offsets.drop("_c")
    joined = d.join(F.broadcast(offsets) if bounded_groups or not by else offsets, [*by, "_b"])
    local = Window.partitionBy(*by, "_b").orderBy("_h", key)
    return (joined.withColumn("_rank", F.col("_off") + F.row_number().over(local))
                  .drop("_h", "_b", "_off"))


def _bucket_offsets(df: DataFrame, key: str, seed, by: list[str], bits: int) -> tuple[DataFrame, DataFrame]:
    """Rows with their hash ``_h`` and bucket ``_b``, and the offsets table.

    The offsets table has one row per (group, bucket): ``_c``, its rows, ``_off``, the rows of the
    group in earlier buckets, and ``_n``, the group's size.
    """
    d = (df.withColumn("_h", seeded_hash(seed, key))
           .withColumn("_b", hash_bucket(F.col("_h"), bits)))
    counts = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = (counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
                     .withColumn("_n", F.sum("_c").over(whole)))
    return d, offsets


def mark_first(df: DataFrame, quota: Callable[[DataFrame], DataFrame], key: str = "row_id", seed=DEFAULT_SEED,
               by: Sequence[str] = (), bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``_first``: whether a row is among the first of its group, ordered by seeded hash then key.

    ``quota`` turns a table of group sizes (``by``, ``_n``) into one of the rows wanted (``by``,
    ``_q``). Rows of groups without a quota are dropped.

    The bucket counts tell in which bucket a group's quota ends, and only the keys in that bucket
    are ranked. The last row within the quota then marks the cut: every other row is compared with
    it where it lies, so whole rows are neither shuffled nor sorted.
    """
    by = list(by)
    d, offsets = _bucket_offsets(df.select(key, *by), key, seed, by, bits)
    offsets = materialize(offsets, "bucket_offsets")
    wanted = materialize(quota(offsets.groupBy(*by).agg(F.max("_n").alias("_n"))).select(*by, "_q"), "quotas")
    sized = offsets.join(wanted, by) if by else offsets.crossJoin(wanted)
    last = (sized.withColumn("_need", F.least("_q", "_n") - F.col("_off"))
                 .filter((F.col("_need") > 0) & (F.col("_need") <= F.col("_c"))).select(*by, "_b", "_need"))
    nth = F.row_number().over(Window.partitionBy(*by, "_b").orderBy("_h", key))
    cuts = (d.join(materialize(last, "cut_buckets"), [*by, "_b"]).withColumn("_nth", nth)
             .filter(F.col("_nth") == F.col("_need")).select(*by, F.struct("_h", F.col(key).alias("_k")).alias("_cut")))
    # Written, so that Spark knows how small the table is before it plans the join with the rows.
    cuts = materialize(wanted.join(cuts, by, "left") if by else wanted.join(cuts, how="left"), "cuts").drop("_q")
    marked = df.join(cuts, by) if by else df.crossJoin(F.broadcast(cuts))
    here = F.struct(seeded_hash(seed, key).alias("_h"), F.col(key).alias("_k"))
    return marked.withColumn("_first", F.coalesce(here <= F.col("_cut"), F.lit(False))).select(*df.columns, "_first")


def sample_exact(df: DataFrame, key: str = "row_id", n: int | None = None,
                 fraction: float | None = None, seed=DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, N)`` rows, or ``max(1, floor(N * fraction))`` rows, without replacement."""
    if (n is None) == (fraction is None):
        raise ValueError("give exactly one of n or fraction")
    wanted = F.lit(n) if n is not None else F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(fraction)))
    return mark_first(df, lambda sizes: sizes.withColumn("_q", wanted.cast("long")), key, seed).filter("_first").drop("_first")


def shuffle_rows(df: DataFrame, key: str = "row_id", seed=DEFAULT_SEED,
                 out: str = "position") -> DataFrame:
    """A seeded permutation: ``position`` takes each value 1..N exactly once."""
    return hash_rank(df, key, seed).withColumnRenamed("_rank", out).drop("_n")


def split_random(df: DataFrame, key: str = "row_id", test_size: float = 0.1, seed=DEFAULT_SEED,
                 out: str = "split", min_rows: int = 0) -> DataFrame:
    """'test' for exactly ``ceil(N * test_size)`` rows chosen by seeded hash, 'train' otherwise.

    Tables of ``min_rows`` rows or fewer are not split (all 'train').
    """
    n_test = F.ceil(F.col("_n").cast("decimal(20,0)") * F.lit(test_size).cast("decimal(20,10)")).cast("long")
    marked = mark_first(df, lambda sizes: sizes.withColumn("_q", F.when(F.col("_n") > min_rows, n_test).otherwise(0)), key, seed)
    return marked.withColumn(out, F.when(F.col("_first"), "test").otherwise("train")).drop("_first")


def balance_classes(df: DataFrame, label: str = "answer", key: str = "row_id",
                    seed=DEFAULT_SEED) -> DataFrame:
    """Downsample each label to exactly the size of the smallest label present."""
    def smallest(sizes: DataFrame) -> DataFrame:
        return sizes.crossJoin(F.broadcast(sizes.agg(F.min("_n").alias("_q"))))

    return mark_first(df, smallest, key, seed, [label]).filter("_first").drop("_first")


def split_stratified(df: DataFrame, label: str = "answer", key: str = "row_id",
                     test_size: float = 0.1, seed=DEFAULT_SEED, min_class: int = 2,
                     out: str = "split") -> DataFrame:
    """Train/test split that keeps label proportions.

    ``T = ceil(N * test_size)`` test rows are shared among labels by largest remainder of
    ``count * test_size`` (ties to the earlier label). When some label has fewer than
    ``min_class`` rows, stratification is impossible and the plain split is used instead.

    The per-label counts (one row per label) are computed first and decide between the two
    plans, so only one seeded rank over the table is ever computed.
    """
    ts = F.lit(test_size).cast("decimal(20,10)")
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    smallest = per.agg(F.min("_c")).first()[0]
    if smallest is None or smallest < min_class:
        return split_random(df, key, test_size, seed, out)
    quota_exact = F.col("_c").cast("decimal(20,0)") * ts
    allw = Window.partitionBy()
    quotas = (per.withColumn("_base", F.floor(quota_exact))
                 .withColumn("_rem", quota_exact - F.col("_base"))
                 .withColumn("_N", F.sum("_c").over(allw))
                 .withColumn("_T", F.ceil(F.col("_N").cast("decimal(20,0)") * ts))
                 .withColumn("_left", F.col("_T") - F.sum("_base").over(allw))
                 .withColumn("_ord", F.row_number().over(
                     Window.partitionBy().orderBy(F.desc("_rem"), F.asc(label))))
                 .withColumn("_q", F.col("_base") + F.when(F.col("_ord") <= F.col("_left"), 1).otherwise(0))
                 .select(label, "_q"))
    marked = mark_first(df, lambda sizes: quotas, key, seed, [label])
    return marked.withColumn(out, F.when(F.col("_first"), "test").otherwise("train")).drop("_first")


def mix_sources(df: DataFrame, source: str, weights: Mapping[str, float], key: str = "row_id",
                seed=DEFAULT_SEED) -> DataFrame:
    """The largest mixture with exact proportions: ``floor(M * w)`` rows per source.

    M is the largest total for which every source's pool holds ``floor(M * w)`` rows. Weights are
    handled as decimals so that, for example, 0.7 * 10 is exactly 7.
    """
    wt = df.sparkSession.createDataFrame(
        [(k, str(v)) for k, v in weights.items()], [source, "_w"]
    ).withColumn("_w", F.col("_w").cast("decimal(12,9)"))
    pools = df.groupBy(source).agg(F.count(F.lit(1)).alias("_p"))
    # Largest M with floor(M * w) <= P is ceil((P + 1) / w) - 1 per source; take the minimum.
    per = (wt.join(pools, source, "left")
             .withColumn("_p", F.coalesce("_p", F.lit(0)))
             .withColumn("_mmax", F.when(F.col("_w") > 0,
                                         F.ceil((F.col("_p") + 1).cast("decimal(20,0)") / F.col("_w")) - 1)))
    m = per.agg(F.min("_mmax").alias("_M"))
    quotas = (per.crossJoin(m)
                 .withColumn("_q", F.floor(F.col("_M").cast("decimal(20,0)") * F.col("_w")).cast("bigint"))
                 .select(source, "_q"))
    return mark_first(df, lambda sizes: quotas, key, seed, [source]).filter("_first").drop("_first")
