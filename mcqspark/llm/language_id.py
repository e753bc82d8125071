"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from mcqspark.llm.pieces import PieceTable
from mcqspark.llm.texts import slices

#: Bytes of the longest run that is counted: a context of four and the byte after it.
LONGEST = 5
UNKNOWN = "und"


@dataclass
class ContextTrees:
    """The frozen statistics of all languages, one row per byte run that any of them has.

    A run is a context with the byte that follows. ``bits`` is the code length of that last byte
    after the rest of the run; it is infinite in languages without the run. ``escape`` is the code
    length of stating that a byte is new after the run, taken as a context; it is 0 in languages
    without the context, as nothing needs to be said there.
    """

    languages: list[str]
    keys: np.ndarray
    bits: np.ndarray
    escape: np.ndarray

    @classmethod
    def build(cls, languages: list[str], keys: np.ndarray, counts: np.ndarray) -> ContextTrees:
        """From sorted run keys and their ``counts`` per language."""
        size, packed = keys >> 40, keys & ((1 << 40) - 1)
        context = np.where(size > 1, ((size - 1) << 40) | (packed >> 8), 0)
        parent = np.searchsorted(keys, context)
        follows, kinds = np.zeros_like(counts), np.zeros_like(counts)
        np.add.at(follows, parent, counts)
        np.add.at(kinds, parent, counts > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            bits = np.log2(follows[parent] + kinds[parent]) - np.log2(counts)
            escape = np.where(kinds > 0, np.log2(follows + kinds) - np.log2(kinds), 0)
        return cls(languages, keys, np.where(counts > 0, bits, np.inf).astype(np.float32), escape.astype(np.float32))

    def code_lengths(self, words: list[bytes]) -> np.ndarray:
        """Bits that every word takes in every language.

        A byte is coded after the longest context that was seen before it; each shorter context
        that is tried costs an escape, and a byte that was never seen takes 8 bits after the last.
        """
        ends, runs = byte_runs(words)
        cost = np.full((len(ends), len(self.languages)), 8, dtype=np.float32)
        context = np.zeros(len(ends), dtype=np.int64)  # the row of the empty context
        for size in range(1, LONGEST + 1):
            row = np.searchsorted(self.keys, runs[size])
            row = np.where(self.keys[np.minimum(row, len(self.keys) - 1)] == runs[size], row, -1)
            known = np.where(row[:, None] >= 0, self.bits[row], np.inf)
            left = np.where(context[:, None] >= 0, self.escape[context], 0)
            coded = runs[size] > 0
            cost = np.where(coded[:, None], np.where(np.isinf(known), cost + left, known), cost)
            context = np.append(-1, row[:-1])  # the run that ends one byte earlier
        total = np.zeros((len(words), len(self.languages)))
        predicted = runs[2] > 0
        np.add.at(total, ends[predicted], cost[predicted])
        return total


def byte_runs(words: list[bytes]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Word index of every byte, and by size the key of the run that ends there.

    A word stands between two spaces, and runs do not reach over its ends. A key holds the run's
    size above its bytes; it is 0 where the word has no run of that size yet.
    """
    data = np.frombuffer(b"".join(b" " + w + b" " for w in words), dtype=np.uint8).astype(np.int64)
    lengths = np.array([len(w) + 2 for w in words], dtype=np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    runs, packed = {}, np.zeros(len(data), dtype=np.int64)
    for size in range(1, LONGEST + 1):
        packed = packed.copy()
        packed[size - 1:] |= data[:len(data) - size + 1] << (8 * (size - 1))
        runs[size] = np.where(place >= size - 1, (size << 40) | packed, 0)
    return owner, runs


class Words(PieceTable):
    """The lower-cased word of every distinct piece."""

    def __init__(self):
        super().__init__()
        self.words: list[bytes] = []

    def trim(self, rows: int) -> None:
        del self.words[rows:]

    def add(self, pieces: list[bytes]) -> None:
        self.words += [p.decode("utf-8").strip().lower().encode("utf-8") for p in pieces]


class WordCosts(PieceTable):
    """Code lengths per distinct piece."""

    def __init__(self, trees: ContextTrees):
        self.trees = trees
        super().__init__()
        self.costs = np.zeros((0, len(trees.languages)))

    def trim(self, rows: int) -> None:
        self.costs = self.costs[:rows]

    def add(self, pieces: list[bytes]) -> None:
        words = [p.decode("utf-8").strip().lower().encode("utf-8") for p in pieces]
        self.costs = np.concatenate([self.costs, self.trees.code_lengths(words)])


def learn_languages(docs: DataFrame, sample: int = 1000) -> ContextTrees:
    """Count byte runs per language in the labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    At most ``sample`` documents of each language are read, the first by a hash of doc_id, so the
    statistics have a bounded size however large the corpus is.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang")
                  .withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= sample)
                  .select("doc_id", "lang").distinct())
    texts = docs.join(F.broadcast(chosen), ["doc_id", "lang"]).where("text is not null").select("lang", "text")
    found = (texts.mapInArrow(_count_runs, "lang string, run long, n long")
                  .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    keys, row = np.unique(found["run"].to_numpy(dtype=np.int64), return_inverse=True)
    counts = np.zeros((len(keys) + 1, len(languages)))
    counts[row + 1, np.searchsorted(languages, found["lang"].to_numpy(dtype=str))] = found["n"]
    return ContextTrees.build(languages, np.append(0, keys), counts)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        table = Words()
        rows, owner = table.find(part.column("text"))
        word_of, runs = byte_runs(table.words)
        languages = np.array(part.column("lang").to_pylist(), dtype=object)
        for language in set(languages):
            weight = np.bincount(rows[(languages == language)[owner]], minlength=len(table.words))[word_of]
            for size, keys in runs.items():
                used = (keys > 0) & (weight > 0)
                distinct, which = np.unique(keys[used], return_inverse=True)
                yield pa.record_batch([pa.repeat(language, len(distinct)), pa.array(distinct),
                                       pa.array(np.bincount(which, weight[used], len(distinct)).astype(np.int64))],
                                      names=["lang", "run", "n"])


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Name every document's language: the one whose statistics code its words in the fewest bits.

    Returns one row per row of ``docs``, with all its columns but those named like a result:
    ``lang_pred`` and ``score``, that language's share of the probability that all languages
    give the text. Of equals, the first in code point order wins. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if no language was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast((trees.languages, trees.keys, trees.bits, trees.escape))
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    named = docs.mapInArrow(lambda batches: _identify(batches, ContextTrees(*model.value)), schema)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.col("lang_pred").isNotNull()
    return named.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(lettered, F.col("score")).otherwise(0.0)})


def _identify(batches: Iterator[pa.RecordBatch], trees: ContextTrees) -> Iterator[pa.RecordBatch]:
    table = WordCosts(trees)
    for part in slices(batches):
        names, scores = pa.nulls(part.num_rows, pa.string()), np.zeros(part.num_rows)
        if trees.languages:
            rows, owner = table.find(part.column("text"))
            bits = np.stack([np.bincount(owner, table.costs[rows, k], part.num_rows)
                             for k in range(len(trees.languages))], axis=1)
            best = bits.argmin(axis=1)
            scores = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            names = pa.array(np.array(trees.languages, dtype=object)[best], pa.string())
        yield pa.record_batch([*part.columns, names, pa.array(scores)],
                              names=[*part.schema.names, "lang_pred", "score"])
