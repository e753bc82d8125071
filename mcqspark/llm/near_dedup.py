"""Near-duplicate documents: SuperMinHash signatures, banding, exact confirmation, grouping."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mcqspark.llm.components import connected_components
from mcqspark.llm.minhash import signatures
from mcqspark.llm.texts import HASH_BITS, LOW, mix, shingle_keys, slices, text_bytes
from mcqspark.session import materialize

#: Signature slots. Slots are compared by 16 bits each.
SLOTS = 160
#: Equal slots from which a document belongs to the neighbourhood of a bucket's leader.
LOOSE = SLOTS // 2
#: Signatures of one block of a bucket, and rows of one task's share of the buckets.
BLOCK_SKETCHES, LOT_ROWS = 4096, 1 << 13
#: Documents and shingles of one block of a neighbourhood that is compared as a whole.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1 << 19


def band_rows(percent: int, slots: int = SLOTS, missed: float = 1e-8) -> int:
    """The most slots a band may have so that a pair at the threshold shares no band with
    a probability under ``missed``."""
    fits = [r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (slots // r) < missed]
    return max(fits, default=1)


def fewest_equal(percent: int, missed: float = 1e-9) -> int:
    """The slots that a pair at the threshold has in common, but for a probability under ``missed``."""
    share, below = percent / 100, 0.0
    for equal in range(SLOTS):
        below += comb(SLOTS, equal) * share ** equal * (1 - share) ** (SLOTS - equal)
        if below >= missed:
            return equal
    return SLOTS


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored. A document's set
    holds its distinct runs of ``width`` words, A-Z in lower case; with fewer words, its whole word
    sequence. Two documents are linked if their sets share at least ``percent`` hundredths of
    their union.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (set size), ``component_id``
    (smallest doc_id of the group) and ``kept`` (whether the row stands for its group).

    * A text that is null or without words has an empty set, is linked with nothing and is kept.
    * Rows that repeat a doc_id are judged by their own text. A row without a doc_id is linked
      with nothing, has a null component and is kept.

    Equal sets collapse to one representative first. Signature bands deal the representatives into
    buckets. Each is compared with its buckets' leaders, and then with all members of its buckets
    that this left in other neighbourhoods. Inside the neighbourhoods all full sets are compared,
    in blocks of bounded size that each report a spanning forest of links instead of all pairs.
    """
    return _grouped(docs, width, percent).select("doc_id", "n_shingles", "component_id", "kept")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The result of :func:`near_duplicates` with ``text_hash``, which tells rows of one doc_id apart."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    prints = materialize(docs.mapInArrow(lambda batches: _fingerprints(batches, width), _PRINT), "set_prints")
    classes = materialize(prints.where("n_shingles > 0 and doc_id is not null")
                                .groupBy("h1", "h2", "n_shingles", "sketch")
                                .agg(F.min(F.struct("doc_id", "text_hash")).alias("rep"))
                                .withColumn("node", F.monotonically_increasing_id()),
                          "set_classes")
    hoods = _neighbourhoods(classes, band_rows(percent), fewest_equal(percent))
    links = _confirmed_links(docs, classes, hoods, width, percent)
    linked = classes.select("h1", "h2", "rep", "node").join(connected_components(links, "a", "b"), "node", "left")
    firsts = linked.where("root is not null").groupBy("root").agg(F.min("rep").alias("first"))
    named = linked.join(firsts, "root", "left").select("h1", "h2", F.coalesce("first", "rep").alias("first"))
    single = "n_shingles = 0 or doc_id is null"
    grouped = (prints.where(f"not ({single})").join(named, ["h1", "h2"])
                     .withColumn("component_id", F.col("first.doc_id"))
                     .withColumn("kept", F.struct("doc_id", "text_hash") == F.col("first")))
    alone = prints.where(single).withColumn("component_id", F.col("doc_id")).withColumn("kept", F.lit(True))
    columns = ["doc_id", "text_hash", "n_shingles", "component_id", "kept"]
    return grouped.select(*columns).unionByName(alone.select(*columns))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that repeat another: of every group one stays, with all its columns.

    Rows that agree in doc_id and text are one document and leave one row, the one whose cells hash lowest.
    Rows without a doc_id all stay.
    """
    repeats = (_grouped(docs, width, percent).where("not kept")
               .select("doc_id", F.col("text_hash").alias("_text_hash")).distinct())
    kept = (docs.withColumn("_text_hash", F.xxhash64("text"))
                .join(repeats, ["doc_id", "_text_hash"], "left_anti"))
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept.select(*docs.columns)
    cells = F.struct(*docs.columns)
    once = (kept.where("doc_id is not null").groupBy("doc_id", "_text_hash")
                .agg(F.min_by(cells, F.xxhash64(F.to_json(cells))).alias("_row")).select("_row.*"))
    return once.unionByName(kept.where("doc_id is null").select(*docs.columns))


_PRINT = "doc_id long, text_hash long, n_shingles long, h1 long, h2 long, sketch binary"


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit hash of the set and the signature's lower 16 bits for every document."""
    for part in slices(batches, size=1 << 20):
        rows = part.num_rows
        keys = shingle_keys(*text_bytes(part.column("text")), width)
        owner = (keys >> HASH_BITS).astype(np.int64)
        sizes = np.bincount(owner, minlength=rows)
        sums = np.zeros((2, len(keys) + 1), dtype=np.uint64)
        np.cumsum(mix(keys & LOW), out=sums[0, 1:])
        np.cumsum(mix((keys & LOW) + np.uint64(1 << 60)), out=sums[1, 1:])
        ends = np.cumsum(sizes)
        whole = (sums[:, ends] - sums[:, ends - sizes]).view(np.int64)
        sketch = mix(signatures(keys, rows, SLOTS)).astype(np.uint16)
        yield pa.record_batch([
            part.column("doc_id"), part.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(whole[0]), pa.array(whole[1]),
            pa.array([s.tobytes() if n else None for s, n in zip(sketch, sizes)], pa.binary()),
        ], names=["doc_id", "text_hash", "n_shingles", "h1", "h2", "sketch"])


def _neighbourhoods(classes: DataFrame, rows: int, fewest: int) -> DataFrame:
    """``node``, ``root``: neighbourhoods of representatives; a linked pair lies within one.

    A bucket's members are first paired with its smallest member only, which joins most groups with
    fewer pairs than members. The leader may be an unrelated text, so members that are still in
    different neighbourhoods are then compared with each other.
    """
    bands = [F.xxhash64(F.lit(b), F.expr(f"substring(sketch, {2 * rows * b + 1}, {2 * rows})"))
             for b in range(SLOTS // rows)]
    buckets = classes.select("node", F.explode(F.array(*bands)).alias("band"))
    leaders = (buckets.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("_last"))
                      .where("lead <> _last").drop("_last"))
    led = materialize(buckets.join(leaders, "band").where("node <> lead"), "led_members")
    sketches = classes.select(F.col("node").alias("_id"), "sketch")
    compared = (led.select("lead", "node").distinct()
                   .join(sketches.withColumnRenamed("sketch", "s1"), F.col("lead") == F.col("_id")).drop("_id")
                   .join(sketches.withColumnRenamed("sketch", "s2"), F.col("node") == F.col("_id")).drop("_id"))
    hoods = connected_components(compared.mapInArrow(lambda batches: _resembling(batches, min(LOOSE, fewest)),
                                                     "lead long, node long"), "lead", "node")
    missing = materialize(_links_between(led, hoods, sketches, fewest), "bucket_links")
    if missing.isEmpty():
        return hoods
    return connected_components(hoods.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(missing),
                                "a", "b")


def _resembling(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (_slots(batch.column(c).to_pylist()) for c in ("s1", "s2"))
            yield batch.select(["lead", "node"]).filter(pa.array((a == b).sum(axis=1) >= least))


def _slots(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), dtype=np.uint16).reshape(-1, SLOTS)


def _links_between(led: DataFrame, hoods: DataFrame, sketches: DataFrame, fewest: int) -> DataFrame:
    """``a``, ``b``: roots of neighbourhoods with members that share a bucket and ``fewest`` slots.

    Large buckets are compared in blocks, every two of which meet in one cell.
    """
    placed = led.join(hoods, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    mixed = (placed.groupBy("band").agg(F.min("root").alias("_r1"), F.max("root").alias("_r2"),
                                        F.ceil(F.count("*") / BLOCK_SKETCHES).alias("blocks"))
                   .where("_r1 <> _r2").select("band", "blocks"))
    cells = materialize(placed.join(mixed, "band")
                        .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")))
                        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
                        .select(F.xxhash64("band", F.least("mine", "other"), F.greatest("mine", "other")).alias("cell"),
                                "node", "root"), "bucket_cells")
    lots = 1 + cells.count() // LOT_ROWS
    return (cells.join(sketches, F.col("node") == F.col("_id"))
                 .select(F.pmod("cell", F.lit(lots)).alias("lot"), "cell", "root", "sketch")
                 .groupBy("lot").applyInPandas(lambda lot: _roots_to_join(lot, fewest), "a long, b long"))


def _roots_to_join(lot: pd.DataFrame, fewest: int) -> pd.DataFrame:
    """Compare the members of every cell across neighbourhoods; each link found makes two of them one."""
    lot = lot.sort_values("cell", kind="stable")
    slots = np.ascontiguousarray(_slots(lot["sketch"].tolist()).T)
    cells, all_roots = lot["cell"].to_numpy(), lot["root"].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
    links = set()
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        members, roots = slots[:, start:end], all_roots[start:end].copy()
        for k in range(end - start - 1):
            apart = np.flatnonzero(roots[k + 1:] != roots[k]) + k + 1
            if len(apart):
                equal = (members[:, apart] == members[:, k:k + 1]).sum(axis=0, dtype=np.uint8)
                for root in np.unique(roots[apart[equal >= fewest]]):
                    links.add((int(roots[k]), int(root)))
                    roots[roots == root] = roots[k]
    return pd.DataFrame(sorted(links), columns=["a", "b"], dtype="int64")


def _confirmed_links(docs: DataFrame, classes: DataFrame, hoods: DataFrame, width: int, percent: int) -> DataFrame:
    """``a``, ``b``: enough confirmed links to connect every group."""
    near = hoods.join(classes.select("node", "n_shingles", "rep.*"), "node")
    weights = (near.groupBy("root")
                   .agg(F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES))
                         .alias("blocks")))
    members = docs.join(near.join(weights, "root"), ["doc_id", "text_hash"])
    sets = members.select("root", "blocks", "node", "text").mapInArrow(
        lambda batches: _sets(batches, width), "root long, blocks long, node long, elements binary")
    mine = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = (sets.withColumn("mine", mine)
                 .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
                 .select("root", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"),
                         "node", "elements"))
    return cells.groupBy("root", "x", "y").applyInPandas(lambda cell: _links(cell, percent), "a long, b long")


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        keys = shingle_keys(*text_bytes(part.column("text")), width)
        ends = np.cumsum(np.bincount((keys >> HASH_BITS).astype(np.int64), minlength=part.num_rows))
        elements = [x.tobytes() for x in np.split(keys & LOW, ends[:-1])]
        yield part.select(["root", "blocks", "node"]).append_column("elements", pa.array(elements, pa.binary()))


def _links(cell: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Compare all sets of a cell and link every member with the smallest of its group here."""
    cell = cell.sort_values("node", kind="stable")
    nodes, sets = cell["node"].to_numpy(), [np.frombuffer(x, dtype=np.uint64) for x in cell["elements"]]
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    linked = (100 * shared >= percent * (sizes[:, None] + sizes - shared)) | (nodes[:, None] == nodes)
    group = np.arange(len(nodes))
    while True:
        lowest = np.where(linked, group, len(nodes)).min(axis=1)
        lowest = lowest[lowest]
        if (lowest == group).all():
            break
        group = lowest
    apart = nodes[group] != nodes
    return pd.DataFrame({"a": nodes[group][apart], "b": nodes[apart]})


def shared_counts(sets: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """How many elements every two of the sets share, by products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(found > 1) - 1  # elements of one set only cannot be shared
    several = found[element] > 1
    owner, element = owner[several], number[element[several]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    total = np.diag([float(len(s)) for s in sets])
    off = ~np.eye(len(sets), dtype=bool)
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, columns):
        here = slice(*np.searchsorted(element, [start, start + columns]))
        member = np.zeros((len(sets), columns), dtype=np.float32)
        member[owner[here], element[here] - start] = 1
        total += (member @ member.T) * off
    return total.astype(np.int64)
