"""Contiguous shards of nearly equal byte size, by global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mcqspark.session import materialize

_ORDER = ["doc_id", "text_crc32", "size"]


def text_size() -> Column:
    """UTF-8 bytes of ``text`` (null: none) plus one, so that an empty document has a size too."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def text_crc32() -> Column:
    return F.crc32(F.coalesce("text", F.lit("")).cast("binary"))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Cut the documents, in doc_id order, into ``shards`` runs of nearly equal size.

    A document goes where its middle lies, so a cut misses its place by half a document at most. Returns one row per
    row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (the
    row's place in its shard, from 0 without gaps). Rows without a doc_id come first; rows that
    repeat a doc_id follow each other by their text's checksum. With fewer documents than shards,
    or one document larger than a shard's share, some shards stay empty.

    Only ids and sizes are shuffled. Each partition of the sorted ids is summed by itself; one
    small table of partition totals then gives every partition its start.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_crc32().alias("text_crc32"),
                        text_size().alias("size"))
    parts = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ids = materialize(sized.repartitionByRange(parts, *_ORDER).withColumn("part", F.spark_partition_id()),
                             "sorted_sizes")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sorted_ids.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
                        .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"),
                                F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("part_row")))
    total = sorted_ids.agg(F.sum("size").alias("total"))
    inside = Window.partitionBy("part").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    placed = (sorted_ids.withColumn("start", F.sum("size").over(inside) - F.col("size"))
                        .withColumn("row", F.count("*").over(inside) - 1)
                        .join(F.broadcast(starts), "part").crossJoin(F.broadcast(total))
                        .withColumn("shard", F.expr(f"int((2 * (part_start + start) + size) * {shards}L div (2 * total))"))
                        .withColumn("row", F.col("part_row") + F.col("row")))
    placed = materialize(placed.select(*_ORDER, "shard", "row"), "shard_places")
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (placed.join(F.broadcast(first), "shard")
                  .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))


def with_shard(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with all columns and the ``shard`` that :func:`assign_shards` gives each row.

    Each shard begins at a known document, so the texts are compared with at most ``shards``
    starting points instead of being joined with the assignment. Of rows that agree in doc_id and
    text, all go to the last shard that begins with them. A column named ``shard`` is replaced.
    """
    starts = (assign_shards(docs, shards).where("slot = 0").groupBy()
              .agg(F.collect_list(F.struct("shard", F.struct(*_ORDER).alias("first"))).alias("_starts")))
    here = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_crc32().alias("text_crc32"),
                    text_size().alias("size"))
    reached = F.transform(F.filter("_starts", lambda s: s["first"] <= here), lambda s: s["shard"])
    return (docs.drop("shard").crossJoin(F.broadcast(starts))
                .withColumn("shard", F.array_max(reached)).drop("_starts"))
