"""Small relational helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mcqspark.session import materialize


def keep_first(df: DataFrame, keys: Sequence[str], order: str, carry: Sequence[str] | None = None,
               count_as: str | None = None) -> DataFrame:
    """One row per distinct ``keys`` (null equals null): the row with the smallest ``order``.

    Implemented as a grouped ``min`` over a struct that starts with ``order``, so Spark combines
    copies map-side before the shuffle. A key shared by a third of the table therefore shrinks to
    one partial row per map task instead of landing whole in one reducer, which a
    ``row_number`` window partitioned by the key would do.
    """
    keys = list(keys)
    carry = [c for c in (carry if carry is not None else df.columns) if c not in keys and c != order]
    if not carry:
        # Nothing to carry: a plain min has a fixed-width buffer, so Spark hash-aggregates it.
        aggs = [F.min(order).alias(order)] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
        return df.groupBy(*keys).agg(*aggs).select(*keys, order, *([count_as] if count_as else []))
    packed = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in carry])
    aggs = [F.min(packed).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{order}").alias(order)]
    cols += [F.col(f"_first.{c}").alias(c) for c in carry]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def ordered_position(df: DataFrame, by: Sequence[str], order: Sequence[str], out: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``by`` group, ordered by ``order``.

    The same numbers as ``row_number`` over ``partitionBy(by).orderBy(order)``, without sending a
    whole group to one task. Rows are range-partitioned on ``by + order`` (Spark samples the
    boundaries, so a group holding a third of the table spans a third of the partitions), and the
    partition each row landed in is written with it, so every later read agrees on it. Counts per
    (partition, group), a table of at most partitions x groups rows, give each partition's
    starting offset within its group; a ``row_number`` inside each (partition, group) adds the
    local position. Rows equal on ``by + order`` get distinct positions in an arbitrary order.
    """
    by, order = list(by), list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(df.repartitionByRange(n, *by, *order).withColumn("_pid", F.spark_partition_id()),
                         "ordered_position")
    counts = tagged.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    local = Window.partitionBy(*by, "_pid").orderBy(*order)
    return (tagged.join(offsets, [*by, "_pid"])
                  .withColumn(out, F.col("_off") + F.row_number().over(local))
                  .drop("_pid", "_off"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy of each key column."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den as a double; ``zero`` (0.0 or null) when the denominator is 0 or null."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return F.coalesce(out, F.lit(zero).cast("double")) if zero is not None else out
