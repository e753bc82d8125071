"""Connected components of a distributed edge table, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mcqspark.session import materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Per node of ``edges``, the smallest node it is connected with: columns ``node``, ``root``.

    A distributed union-find. Every node hooks onto its smallest neighbour below it, the hooks are
    followed to their end by doubling, and the edges are redrawn between the ends. Each pass at
    least halves the nodes that still have edges. The smallest neighbours are combined before the
    shuffle and all joins are plain equi-joins, which Spark splits where a node is hot. Edges with
    a null end and loops are ignored; nodes without an edge do not appear. Every pass is written to
    the shared checkpoint folder, so a lost executor repeats no earlier pass.
    """
    edges = _tidy(edges.select(F.col(a).alias("a"), F.col(b).alias("b")))
    roots = None
    while True:
        edges = materialize(edges, "component_edges")
        if edges.isEmpty():
            break
        step = _follow(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")))
        ends = step.select(F.col("node").alias("_n"), F.col("root").alias("_r"))
        if roots is None:
            lowest = edges.select(F.col("a").alias("node")).distinct().join(step, "node", "left_anti")
            roots = step.unionByName(lowest.withColumn("root", F.col("node")))
        else:
            roots = _moved(roots, "root", ends)
        roots = materialize(roots, "component_roots")
        edges = _tidy(_moved(_moved(edges, "a", ends), "b", ends))
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.select("node", "root")


def _tidy(edges: DataFrame) -> DataFrame:
    return (edges.where("a <> b")
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _moved(rows: DataFrame, column: str, ends: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by the end of its hook, where it has one."""
    return (rows.join(ends, F.col(column) == F.col("_n"), "left")
                .withColumn(column, F.coalesce("_r", column)).drop("_n", "_r"))


def _follow(hooks: DataFrame) -> DataFrame:
    """Replace every hook by the last one reached from it; the path covered doubles each time."""
    while True:
        hooks = materialize(hooks, "component_hooks")
        onward = hooks.select(F.col("node").alias("_n"), F.col("root").alias("_r"))
        if hooks.join(onward, F.col("root") == F.col("_n"), "left_semi").isEmpty():
            return hooks
        hooks = _moved(hooks, "root", onward)
