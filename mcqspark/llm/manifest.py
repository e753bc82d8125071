"""A Merkle manifest of a dataset: one root digest that vouches for every row, and a short proof for each.

Rows are leaves. Within each source, runs of three neighbours are hashed into their parent until one
node, the source's subroot, is left; the subroots are joined in the same way into the root. Nodes are
stored as records from a digest to the digests below it. A proof is found by going down these records
from the root, by the digits of the leaf's rank in base three, and keeping the children passed by.

A tree is built and searched in segments of a fixed number of neighbours, so a source of any size is
spread over many tasks, and each task needs only the records of its segments and one path above each.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mcqspark.operators.common import ordered_position
from mcqspark.session import materialize

#: Children of a node, levels of a segment, and hence nodes on a segment's lowest level.
FANOUT, LEVELS = 3, 6
SEGMENT = FANOUT ** LEVELS

_RECORD = "tree string, segment long, digest string, children array<string>"


class Manifest(NamedTuple):
    """What :func:`build_manifest` returns."""

    root: str | None     #: the digest of the whole dataset; None for an empty one
    leaves: DataFrame    #: the given rows with their ``tree`` (source) and ``rank`` in it, from 0
    sources: list        #: per storey, lowest first, its nodes and its records
    top: list            #: the same for the tree over the sources' subroots


def row_digest(values: Sequence[Column]) -> Column:
    """The hex SHA-256 of a row: each value's byte count, a colon and the value as text, end to end; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def build_manifest(rows: DataFrame) -> Manifest:
    """Build the tree over ``rows``, which have ``source``, ``doc_id``, ``leaf`` (see :func:`row_digest`) and any others.

    A source's leaves are ordered by doc_id (null first), repeated ids by their digest; sources by the bytes of their
    names (null first). Columns named ``tree`` and ``rank`` are replaced.
    """
    # A letter before every name keeps a source without a name apart, and first.
    named = rows.withColumn("tree", F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")))
    leaves = materialize(_ranked(named, ["tree"], ["doc_id", "leaf"]), "manifest_leaves")
    sources, subroots = _grow(leaves.withColumn("digest", F.col("leaf")))
    subroots = subroots.select(F.col("tree").alias("source_tree"), F.lit("").alias("tree"), "digest")
    top, root = _grow(materialize(_ranked(subroots, [], ["source_tree"]), "manifest_subroots"))
    found = root.first()
    return Manifest(found and found.digest, leaves, sources, top)


def find_proofs(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """The way from each of the ``leaves`` (rows of ``manifest.leaves``; default: all) up to the root.

    Returns the rows with ``subroot`` (their source's digest) and ``path``: from the leaf upwards, for each level the
    digests of the run it belongs to, with ``*`` in its own place, and ``;`` behind. See :func:`siblings` and :func:`fold`.
    """
    sources = [*manifest.sources]
    if leaves is not None:
        sources[0] = leaves.withColumn("digest", F.col("leaf")), sources[0][1]
    start = manifest.top[-1][1].where("children is null").select(
        "tree", F.col("segment").alias("rank"), F.lit("").alias("path"), F.lit(None).cast("string").alias("subroot"))
    subroots = _descend(start, manifest.top)
    start = subroots.select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("rank"), "path",
                            F.col("digest").alias("subroot"))
    return _descend(start, sources).drop("digest")


def siblings(path: Column) -> Column:
    """All digests of a proof end to end: the other members of each run, from the leaf's level to the root's."""
    return F.translate(path, "*;", "")


def fold(leaf: Column, path: Column) -> Column:
    """The root digest that follows from a leaf's digest and its path."""
    levels = F.filter(F.split(path, ";"), lambda level: level != "")
    return F.aggregate(levels, leaf, lambda node, level: F.sha2(F.replace(level, F.lit("*"), node).cast("binary"), 256))


def _ranked(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    return ordered_position(rows, by, order, out="rank").withColumn("rank", F.col("rank").cast("long") - 1)


def _grow(nodes: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Storeys of trees over ``nodes`` (``tree``, ``rank``, ``digest``), and the one node that each tree ends in."""
    storeys = []
    while True:
        # The second segment's first node is also sent to the first segment, to tell it that it isn't the only one.
        places = F.when(F.col("rank") == SEGMENT, F.expr("array(0L, 1L)")).otherwise(F.expr(f"array(rank div {SEGMENT})"))
        segments = (nodes.select("tree", F.explode(places).alias("segment"), "rank", "digest")
                         .groupBy("tree", "segment").applyInArrow(_hash_segment, _RECORD))
        records = materialize(segments, "manifest_records")
        storeys.append((nodes, records))
        nodes = records.where("children is null").select("tree", F.col("segment").alias("rank"), "digest")
        if nodes.where("rank > 0").isEmpty():
            return storeys, nodes


def _hash_segment(nodes: pa.Table) -> pa.Table:
    """The records of a segment, and one without children for the node it ends in.

    A tree that fits in one segment ends with a single node. In a larger one each segment rises by all its levels.
    """
    nodes = nodes.sort_by("rank")
    larger = nodes["rank"][-1].as_py() >= SEGMENT
    levels, level = LEVELS if larger else 0, nodes["digest"].to_pylist()
    if larger and nodes["segment"][0].as_py() == 0:
        level.pop()
    digests, children = [], []
    while len(level) > 1 or levels > 0:
        runs = [level[k:k + FANOUT] for k in range(0, len(level), FANOUT)]
        level = [sha256("".join(run).encode()).hexdigest() for run in runs]
        digests += level
        children += runs
        levels -= 1
    n = len(digests) + 1
    return pa.table({"tree": nodes["tree"].take([0] * n), "segment": nodes["segment"].take([0] * n),
                     "digest": [*digests, level[0]], "children": pa.array([*children, None], pa.list_(pa.string()))})


def _descend(start: DataFrame, storeys: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Add ``path`` and ``subroot`` to the lowest storey's nodes, from those of the trees' ends."""
    found = start
    for nodes, records in reversed(storeys):
        above = found.select("tree", F.col("rank").alias("segment"), "path", "subroot")
        ends = records.where("children is null").join(above, ["tree", "segment"])
        known = records.where("children is not null").unionByName(ends, allowMissingColumns=True)
        asked = nodes.withColumn("_segment", F.expr(f"rank div {SEGMENT}"))
        schema = StructType(nodes.schema.fields + [StructField("path", StringType()), StructField("subroot", StringType())])
        found = (asked.groupBy("tree", "_segment").cogroup(known.groupBy("tree", "segment"))
                      .applyInArrow(_walk_down, schema))
    return found


def _walk_down(asked: pa.Table, known: pa.Table) -> pa.Table:
    """The path of every node asked for in one segment."""
    asked = asked.drop_columns("_segment")
    paths, subroot = [], None
    if asked.num_rows:
        children = {digest: run for digest, run in zip(known["digest"].to_pylist(), known["children"].to_pylist()) if run}
        end = known.filter(pc.is_valid(known["path"])).to_pylist()[0]
        subroot, levels, node = end["subroot"], 0, end["digest"]
        while node in children:
            node, levels = children[node][0], levels + 1
        for rank in asked["rank"].to_pylist():
            node, passed = end["digest"], [end["path"]]
            for level in reversed(range(levels)):
                run, digit = children[node], rank // FANOUT ** level % FANOUT
                passed.append("".join([*run[:digit], "*", *run[digit + 1:], ";"]))
                node = run[digit]
            paths.append("".join(reversed(passed)))
    return (asked.append_column("path", pa.array(paths, pa.string()))
                 .append_column("subroot", pa.array([subroot] * len(paths), pa.string())))
