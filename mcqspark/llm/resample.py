"""Drawing documents that resemble a target: importance resampling over hashed word runs.

Every run of one or two words falls into a bucket by its checksum. A bucket is worth more the more
frequent it is in the target than in the corpus. A document's score is its mean worth plus Gumbel
noise that depends on its id alone, so the highest scores are a draw without replacement in
proportion to the exponential of a thousandth of that worth.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mcqspark.llm.carried import pack, unpack
from mcqspark.llm.texts import TO_LOWER, slices, text_bytes, word_bounds
from mcqspark.operators.common import ordered_position
from mcqspark.session import materialize

#: Every byte in lower case, or a space where it can't be part of a word (only digits, letters and all beyond ASCII can).
WORD_BYTES = TO_LOWER.copy()
WORD_BYTES[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20

#: Keys are written anew once fewer than one in this many is left.
SHRINK = 8


# Checksums ------------------------------------------------------------------------------------

def _byte_table() -> np.ndarray:
    """CRC-32 remainders of all single bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


_TABLE = _byte_table()
_ONES = np.uint32(0xFFFFFFFF)


def _step(register: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _TABLE[(register ^ byte) & np.uint32(255)] ^ (register >> np.uint32(8))


def _zeros_tables() -> np.ndarray:
    """How zero bytes behind a text change its checksum, as lookups: [digit, value, checksum's byte, its value].

    ``value`` counts zero bytes in units of 256 ** ``digit``. The change is linear in the checksum's
    bits, so that of a whole checksum is the sum (exclusive or) of those of its four bytes.
    """
    tables = np.zeros((4, 256, 4, 256), dtype=np.uint32)
    places = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    one = _step(places, 0)
    for digit in range(4):
        tables[digit, 0] = places
        for value in range(1, 256):
            tables[digit, value] = _look_up(one, tables[digit, value - 1])
        one = _look_up(one, tables[digit, 255])
    return tables


def _look_up(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


_ZEROS = _zeros_tables()


def join_checksums(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Checksums of joined texts, from those of the left parts, of the right parts, and the right parts' sizes."""
    for digit in range(4):
        value = sizes >> 8 * digit & 255
        some = np.flatnonzero(value) if digit else slice(None)
        sums, value = left[some], value[some]
        left = left.copy()
        left[some] = np.bitwise_xor.reduce([_ZEROS[digit, value, k, sums >> 8 * k & 255] for k in range(4)])
        if not (sizes >> 8 * (digit + 1)).any():
            break
    return left ^ right


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, one_by_one: int = 32) -> np.ndarray:
    """CRC-32 of the bytes of every span, for all spans a byte at a time; those over ``one_by_one`` bytes singly."""
    sizes = ends - starts
    order = np.argsort(np.minimum(sizes, one_by_one + 1).astype(np.uint8), kind="stable")[::-1]
    at, kept = starts[order], sizes[order]
    register = np.full(len(order), _ONES)
    for k in range(min(one_by_one, int(sizes.max(initial=0)))):
        n = np.searchsorted(-np.minimum(kept, one_by_one + 1), -k)
        register[:n] = _step(register[:n], data[at[:n] + k])
    sums = np.empty(len(order), dtype=np.uint32)
    sums[order] = register ^ _ONES
    raw = memoryview(np.ascontiguousarray(data))
    for k in np.flatnonzero(sizes > one_by_one).tolist():
        sums[k] = zlib.crc32(raw[starts[k]:ends[k]])
    return sums


def run_buckets(column: pa.Array, runs: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all runs of one to ``runs`` words in all texts the bucket and the text's index; and words per text."""
    data, offsets = text_bytes(column)
    data = WORD_BYTES[data]
    starts, ends, owner = word_bounds(data, offsets)
    words = span_checksums(data, starts, ends)
    found, owners, run = [words], [owner], words
    for more in range(1, runs):
        last = np.arange(more, len(words))
        run = join_checksums(_step(run[:-1] ^ _ONES, 0x20) ^ _ONES, words[last], (ends - starts)[last])
        inside = owner[last] == owner[last - more]
        found.append(run[inside])
        owners.append(owner[last][inside])
    return np.concatenate(found) % buckets, np.concatenate(owners), np.bincount(owner, minlength=len(column))


# Scores ---------------------------------------------------------------------------------------

def count_buckets(texts: DataFrame, runs: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; every task sums its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for part in slices(batches):
            total += np.bincount(run_buckets(part.column("text"), runs, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    everything, wanted = (float(c.sum() + len(c)) for c in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1) * everything / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def noise(doc_id: object, seed: int) -> int:
    """A thousand times a Gumbel value, rounded down, from a digest of the seed and the id (null: no text)."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, target: DataFrame, runs: int = 2, buckets: int = 10_000, seed: int = 7,
                    with_text: bool = False) -> DataFrame:
    """Score every document by how much its word runs resemble those of the ``target`` texts.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Returns one row per row of ``docs``
    with its columns (``text`` only if ``with_text``) and ``n_words``, ``n_features`` (word runs),
    ``weight`` (mean gain of their buckets, rounded down) and ``score`` (weight plus noise). Columns of
    these names are replaced. A text that is null or without words has weight 0.
    """
    gains = bucket_gains(count_buckets(docs, runs, buckets), count_buckets(target, runs, buckets))
    new = ["n_words", "n_features", "weight", "score"]
    docs = docs.drop(*new)
    fields = [field for field in docs.schema if with_text or field.name != "text"]
    kept = [field.name for field in fields]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found, owner, words = run_buckets(part.column("text"), runs, buckets)
            features = np.bincount(owner, minlength=part.num_rows)
            total = np.bincount(owner, weights=gains[found], minlength=part.num_rows).astype(np.int64)
            weight = total // np.maximum(features, 1)
            luck = np.array([noise(k, seed) for k in part.column("doc_id").to_pylist()], dtype=np.int64)
            yield pa.record_batch([*[part.column(c) for c in kept], *map(pa.array, (words, features, weight, weight + luck))],
                                  names=[*kept, *new])

    return docs.mapInArrow(score, StructType(fields + [StructField(name, LongType()) for name in new]))


# The draw -------------------------------------------------------------------------------------

def draw(scored: DataFrame, percent: int = 25, min_words: int = 20) -> DataFrame:
    """Rank the best ``percent`` of the scored documents that have ``min_words`` words.

    Returns ``scored`` with ``rank``: 1, 2, 3 ... by falling score, ties by doc_id (null first), and null for all that
    are not drawn. The draw's last key is found without sorting; only drawn rows are sorted. Of rows that
    agree in score and doc_id, any may be the last one drawn.
    """
    scored = materialize(scored.drop("rank"), "scored_documents")
    key = F.struct((-F.col("score")).alias("below"), F.col("doc_id").alias("doc_id"))
    able = F.col("n_words") >= min_words
    keys = scored.where(able).select(key.alias("key"))
    wanted = percent * keys.count() // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    drawn = able & (key <= _literal(nth_key(keys, wanted), keys))
    ranked = ordered_position(scored.where(drawn).withColumn("_below", -F.col("score")), [], ["_below", "doc_id"], out="rank")
    ranked = ranked.drop("_below").withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long"))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, with all their columns, that a draw by likeness to ``target`` takes."""
    scored = score_documents(pack(docs, "doc_id", "text"), target, seed=seed, with_text=True)
    return unpack(draw(scored, percent, min_words).where("rank is not null"), docs.columns, "doc_id", "text")


def nth_key(keys: DataFrame, n: int) -> tuple:
    """The ``n``-th smallest ``key`` (a struct of a long and an id), by weighted medians of medians.

    Each round, every partition gives the median and number of its remaining keys on either side of
    the last pivot. The median of these medians, weighted by the numbers, has at least a quarter of
    all remaining keys on each side, so each round drops a quarter or more, half as a rule. Partitions
    send one row for each side; keys stay where they are.
    """
    pivot, left, written = None, keys, 0
    while True:
        place = F.lit(1) if pivot is None else _side(pivot, left)
        found = left.select(place.alias("side"), "key.*").mapInArrow(
            _medians, f"side int, n long, {left.select('key.*').schema.simpleString()[7:-1].replace(':', ' ')}").collect()
        sizes = {side: sum(r.n for r in found if r.side == side) for side in (-1, 0, 1)}
        if sizes[-1] < n <= sizes[-1] + sizes[0]:
            return pivot
        side = -1 if n <= sizes[-1] else 1
        n -= (sizes[-1] + sizes[0]) if side == 1 else 0
        left = left.where(place == side)
        written = written or sizes[side]
        if sizes[side] * SHRINK < written:
            left, written = materialize(left, "remaining_keys"), sizes[side]
        pivot = _weighted_median([(r.below, r.doc_id, r.n) for r in found if r.side == side], sizes[side])


def _weighted_median(medians: list[tuple], total: int) -> tuple:
    passed = 0
    for below, doc_id, n in sorted(medians, key=lambda m: (m[0], m[1] is not None, m[1] if m[1] is not None else 0)):
        passed += n
        if 2 * passed >= total:
            return below, doc_id
    raise ValueError("there are fewer keys than asked for")


def _literal(key: tuple, keys: DataFrame) -> Column:
    fields = keys.schema["key"].dataType.fields
    return F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(key, fields)])


def _side(pivot: tuple, keys: DataFrame) -> Column:
    value = _literal(pivot, keys)
    return F.when(F.col("key") < value, -1).when(F.col("key") > value, 1).otherwise(0)


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per side of the pivot, how many keys this partition has there, and their median."""
    table = pa.Table.from_batches(list(batches) or [pa.record_batch([[]] * 3, names=["side", "below", "doc_id"])])
    for side in (-1, 0, 1):
        part = table.filter(pc.equal(table["side"], side)) if table.num_rows else table
        if part.num_rows:
            order = pc.sort_indices(part, sort_keys=[("below", "ascending"), ("doc_id", "ascending")], null_placement="at_start")
            middle = part.take(order.slice((part.num_rows - 1) // 2, 1)).to_batches()[0]
            yield pa.record_batch([middle.column("side"), pa.array([part.num_rows]), middle.column("below"), middle.column("doc_id")],
                                  names=["side", "n", "below", "doc_id"])
