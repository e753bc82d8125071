"""Mixing sources to target weights, by thresholds on a hash of each document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mcqspark.session import materialize

#: Bits of the hash that one pass of the threshold search settles, and the number of passes.
STEP_BITS, STEPS = 12, 4


def word_count() -> Column:
    """Number of words ``[^\\x20\\x09-\\x0D]+`` of ``text``; null has none."""
    return F.coalesce(F.expr(r"regexp_count(text, r'[^\x20\x09-\x0D]+')"), F.lit(0)).cast("long")


def document_hash() -> Column:
    """48 pseudo-random bits that depend on the document alone."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - STEP_BITS * STEPS)


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, max_epochs: float) -> DataFrame:
    """Per source its ``source_size`` and ``target``, from rows of ``source`` and ``size``.

    Sources in code point order, null last, take the ``weights`` in turn. All targets sum to
    ``share`` times all sizes. A target stops at ``max_epochs`` times its source's size; what is
    left over goes to the other sources by weight, until none is above its limit.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(nth, F.lit(len(weights))) + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                    .withColumn("weight", weight).withColumn("limit", max_epochs * F.col("source_size")))
    # Sources reach their limits in the order of limit / weight. The level is what a unit of weight
    # gets once every earlier source is at its limit; it is highest where the sharing out ends.
    earlier = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
                     .rowsBetween(Window.unboundedPreceding, -1))
    everyone = Window.partitionBy()
    spent, gone = (F.coalesce(F.sum(c).over(earlier), F.lit(0.0)) for c in ("limit", "weight"))
    level = (share * F.sum("source_size").over(everyone) - spent) / (F.sum("weight").over(everyone) - gone)
    return (sources.withColumn("level", level)
                   .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everyone)))
                   .select("source", "source_size", "target"))


def plan_mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5,
             max_epochs: int = 2) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and hashes, and per source how to take documents to meet its target.

    A source's documents are all taken ``epochs`` times, and those with a hash below ``threshold``
    once more. The threshold is found in passes: words are summed per source and hash range, the
    ranges that fit in are kept whole, and only the range at the boundary is divided further.
    """
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size"), document_hash().alias("hash")),
                        "document_sizes")
    plan = (source_targets(sized, weights, share, max_epochs)
            .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
            .withColumn("prefix", F.lit(0).cast("long")))
    for step in range(STEPS):
        low = STEP_BITS * (STEPS - 1 - step)
        plan = materialize(plan, "mix_plan")
        limits = plan.select(F.col("source").alias("_source"), "prefix", "rest")
        ranges = (sized.join(limits, F.col("source").eqNullSafe(F.col("_source"))
                             & (F.shiftright("hash", low + STEP_BITS) == F.col("prefix")))
                       .groupBy("_source", "rest", F.shiftright("hash", low).alias("range"))
                       .agg(F.sum("size").alias("words")))
        below = F.sum("words").over(Window.partitionBy("_source").orderBy("range")) - F.col("words")
        boundary = (ranges.withColumn("below", below).where("below <= rest")
                          .groupBy("_source").agg(F.max(F.struct("range", "below", "words")).alias("_b")))
        plan = (plan.join(boundary, F.col("source").eqNullSafe(F.col("_source")), "left")
                    .withColumn("rest", F.col("rest") - F.coalesce("_b.below", F.lit(0)))
                    .withColumn("prefix", F.coalesce("_b.range", F.shiftleft("prefix", STEP_BITS)))
                    .withColumn("words", F.coalesce("_b.words", F.lit(0))).drop("_source", "_b"))
        plan = plan.drop("words") if step < STEPS - 1 else plan
    # The last range holds one document or copies of it: take it if that comes closer to the target.
    threshold = F.col("prefix") + (2 * F.col("rest") > F.col("words")).cast("long")
    return sized, materialize(plan.select("source", "source_size", "target", "epochs",
                                          threshold.alias("threshold")), "mix_plan")


def _times() -> Column:
    return F.col("epochs") + (F.col("hash") < F.col("threshold")).cast("long")


def mix_sizes(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5,
              max_epochs: int = 2) -> DataFrame:
    """How many words the mix takes of every document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns one row per row of ``docs``:
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of its source) and
    ``taken`` (``size`` times the number of repeats, at most ``max_epochs``). The choice depends
    on the documents alone, so runs agree. Rows that agree in doc_id and text are taken or left
    together. A source without words has target 0.
    """
    sized, plan = plan_mix(docs, weights, share, max_epochs)
    plan = plan.withColumnRenamed("source", "_source")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
                 .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * _times()).alias("taken")))


def mix_documents(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5,
                  max_epochs: int = 2) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the mix takes, each as often as taken.

    Documents without words weigh nothing and are kept once.
    """
    _, plan = plan_mix(docs, weights, share, max_epochs)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source").alias("_source"),
                       document_hash().alias("hash"), word_count().alias("size"))
    times = F.when(F.col("size") == 0, 1).otherwise(_times())
    return (rows.join(plan, F.col("_source").eqNullSafe(F.col("source"))).withColumn("times", times.cast("int"))
                .where("times > 0").select("row", F.explode(F.expr("array_repeat(0, times)"))).select("row.*"))
