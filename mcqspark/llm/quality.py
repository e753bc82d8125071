"""Text quality: plain counts, and how much a text resembles trusted documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from mcqspark.llm.texts import (HASH_BITS, IS_GAP, LOW, mix, shingle_keys, slices, span_hashes, text_bytes, windows,
                                word_bounds)

#: Hash buckets for n-grams, and the bytes of one n-gram.
BUCKETS, GRAM = 1 << 16, 4
#: N-grams, spread as in all documents, that are added to the trusted ones: few trusted texts are weak evidence.
PRIOR = 10_000
#: Words are counted once in each of ROWS rows of buckets, so that two words hardly ever share all of theirs.
ROWS, ROW_BITS = 3, 17
#: Buckets of n-grams, then those of words.
ALL_BUCKETS = BUCKETS + (ROWS << ROW_BITS)
#: Documents that are added both to those found to hold a word and to those expected to.
WORD_PRIOR = 3
IS_SYMBOL = np.zeros(256, dtype=bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True


def rate_quality(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeated: int = 50,
                 min_ratio: float = -0.25, min_word_ratio: float = -1.5,
                 trusted_limit: int = 20_000) -> DataFrame:
    """Judge every document by its word counts and by a log-likelihood ratio.

    The texts' n-grams (4 bytes each, hashed into 65,536 buckets) are counted once over all
    documents and once over trusted ones: those ``labels`` marks with quality 1 and toxic 0, at
    most ``trusted_limit`` of them, the first by a hash of doc_id. A document's ``ratio`` is the
    mean over its n-grams of log P(trusted) - log P(all), so long and short texts compare.

    A mean hides a few insults in a fluent text. So the documents that hold a word are counted as
    well, trusted ones and all, and ``word_ratio`` is the lowest such ratio of a word of the text. It
    is low only for words so common that trusted documents would have several times if they were like
    all others. Texts in a language that no trusted document has are unlike trusted ones.

    Returns one row per row of ``docs`` with all its columns, except those named like a result:

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters ``#*$%&|<>``),
      ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words
      inside three-word runs that the text has twice or more);
    * ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` hundredths of
      the words repeated;
    * ``ratio``, ``word_ratio`` (at most 0), and ``kept``: not ``base_failed``, and both ratios at
      least ``min_ratio`` and ``min_word_ratio``.

    A null text counts as empty. Texts too short for an n-gram have ratio 0, texts without words have
    word ratio 0, and so has every text when nothing is trusted. Rows that repeat a doc_id, or have none, are judged like any other.
    """
    weights = _weights(docs, labels, trusted_limit)
    docs = docs.drop(*MEASURES)
    rated = docs.mapInArrow(lambda batches: _measure(batches, weights), _schema(docs.schema.fields))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (rated.withColumn("base_failed", failed)
                 .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio)
                             & (F.col("word_ratio") >= min_word_ratio)))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = ["ratio", "word_ratio"]
MEASURES = [*COUNTS, *RATIOS, "base_failed", "kept"]


def _schema(carried: list):
    return StructType([*carried, *[StructField(c, LongType()) for c in COUNTS], *[StructField(c, DoubleType()) for c in RATIOS]])


def _weights(docs: DataFrame, labels: DataFrame, trusted_limit: int) -> np.ndarray:
    """Per bucket, log P(trusted) - log P(all): an array of fixed size, whatever the corpus."""
    trusted = (labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
                     .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_limit)
                     .select(F.col("doc_id").alias("_id"), F.lit(True).alias("trusted")))
    marked = (docs.select("doc_id", "text").join(F.broadcast(trusted), F.col("doc_id") == F.col("_id"), "left")
                  .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    found = (marked.mapInArrow(_count_buckets, "bucket int, everywhere long, trusted long")
                   .groupBy("bucket").agg(F.sum("everywhere").alias("n"), F.sum("trusted").alias("t")).toPandas())
    counts = np.zeros((2, ALL_BUCKETS))
    counts[:, found["bucket"].to_numpy(dtype=np.int64)] = found[["n", "t"]].to_numpy(dtype=np.float64).T
    weights = np.zeros(ALL_BUCKETS)
    (grams, trusted_grams), (words, trusted_words) = counts[:, :BUCKETS], counts[:, BUCKETS:]
    if trusted_grams.any():
        seen = grams > 0
        everywhere = grams[seen] / grams.sum()
        target = (trusted_grams[seen] + PRIOR * everywhere) / (trusted_grams.sum() + PRIOR)
        weights[:BUCKETS][seen] = np.log(target) - np.log(everywhere)
    if trusted_words.any():
        expected = words * (trusted_words.sum() / words.sum())
        weights[BUCKETS:] = np.log(trusted_words + WORD_PRIOR) - np.log(expected + WORD_PRIOR)
    return weights


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of every n-gram that lies within one text."""
    n = max(0, len(data) - GRAM + 1)
    packed = np.zeros(n, dtype=np.uint32)
    for k in range(GRAM):
        packed = (packed << np.uint32(8)) | data[k:k + n]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[:n] == owner[GRAM - 1:]
    return (packed[inside] * np.uint32(0x9E3779B1)) >> np.uint32(16), owner[:n][inside]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One bucket in each row, and the text's index, for every distinct word of a text; A-Z count as a-z."""
    keys = shingle_keys(data, offsets, 1)
    spread = mix(keys & LOW)
    rows = [((spread >> np.uint64(ROW_BITS * k)) & np.uint64((1 << ROW_BITS) - 1)).astype(np.int64) + BUCKETS + (k << ROW_BITS)
            for k in range(ROWS)]
    return np.array(rows), (keys >> HASH_BITS).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams, and documents with a word, by bucket: in all texts and in trusted ones."""
    counts = np.zeros((2, ALL_BUCKETS), dtype=np.int64)
    for part in slices(batches):
        data, offsets = text_bytes(part.column("text"))
        is_trusted = part.column("trusted").to_numpy(zero_copy_only=False)
        buckets, owner = _grams(data, offsets)
        words, reader = _words(data, offsets)
        counts[0, :BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
        counts[1, :BUCKETS] += np.bincount(buckets[is_trusted[owner]], minlength=BUCKETS)
        counts[0] += np.bincount(words.ravel(), minlength=ALL_BUCKETS)
        counts[1] += np.bincount(words[:, is_trusted[reader]].ravel(), minlength=ALL_BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(used, pa.int32()), pa.array(counts[0, used]), pa.array(counts[1, used])],
                          names=["bucket", "everywhere", "trusted"])


def _measure(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, offsets = text_bytes(part.column("text"))
        columns = [pa.array(c, pa.int64()) for c in count_words(data, offsets)]
        buckets, owner = _grams(data, offsets)
        grams = np.bincount(owner, minlength=part.num_rows)
        ratio = np.bincount(owner, weights=weights[buckets], minlength=part.num_rows) / np.maximum(grams, 1)
        words, reader = _words(data, offsets)
        lowest = np.zeros(part.num_rows)
        np.minimum.at(lowest, reader, weights[words].max(axis=0))
        yield pa.record_batch([*part.columns, *columns, pa.array(ratio), pa.array(lowest)],
                              names=[*part.schema.names, *COUNTS, *RATIOS])


def count_words(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The counts named in ``COUNTS`` for every text."""
    texts = len(offsets) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    starts, ends, owner = word_bounds(data, offsets)
    at, keys = windows(span_hashes(data, starts, ends), owner, 3)
    repeated = np.zeros(len(starts) + 3, dtype=bool)
    for k in range(3):
        repeated[at[_has_twin(keys)] + k] = True
    leads_character = (data & 0xC0) != 0x80
    return [np.bincount(owner, minlength=texts), per_text(~IS_GAP[data] & leads_character),
            per_text(IS_SYMBOL[data]), _repeated_lines(data, offsets, starts),
            np.bincount(owner[repeated[:len(starts)]], minlength=texts)]


def _has_twin(keys: np.ndarray) -> np.ndarray:
    ordered = np.sort(keys)
    twins = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twins):
        return np.zeros(len(keys), dtype=bool)
    return twins[np.minimum(np.searchsorted(twins, keys), len(twins) - 1)] == keys


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of the same text."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.concatenate([starts[1:], [len(data)]])[:len(starts)]
    ends = ends - (data[ends - 1] == 0x0A)
    filled = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    keys = np.sort((owner.astype(np.uint64) << HASH_BITS) | (mix(span_hashes(data, starts, ends)) & LOW))
    again = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount((again >> HASH_BITS).astype(np.int64), minlength=len(offsets) - 1)
