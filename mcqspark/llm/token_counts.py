"""Token counts of whole texts, by merging byte pairs of many words at once."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mcqspark.llm.pieces import PieceTable
from mcqspark.llm.texts import slices

#: How a byte-level tokenizer splits a text before it merges: endings, letters, digits, other, space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Bytes from which on a word is merged by itself.
LONG = 2000


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Count each text's tokens under a byte-level BPE tokenizer.

    ``tokenizer`` is the path of its JSON file (the format of the tokenizers library) on the
    driver. No begin or end token is counted; a special token's string inside a text counts as
    that one token, as the library does by default.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). A null text counts as empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    counted = docs.select("doc_id", "text").mapInArrow(lambda batches: _count(batches, model.value),
                                                       _schema(docs))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _schema(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"


def _count(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    table = TokenCounts(Merges(model))
    for part in slices(batches):
        rows, owner = table.find(part.column("text"))
        tokens = np.bincount(owner, weights=table.counts[rows], minlength=part.num_rows)
        size = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
        yield pa.record_batch([part.column("doc_id"), size, pa.array(tokens.astype(np.int64))],
                              names=["doc_id", "n_bytes", "n_tokens"])


class TokenCounts(PieceTable):
    """Number of tokens per distinct piece."""

    def __init__(self, merges: Merges):
        self.merges = merges
        super().__init__()
        self.counts = np.zeros(0, dtype=np.int64)

    def trim(self, rows: int) -> None:
        self.counts = self.counts[:rows]

    def add(self, pieces: list[bytes]) -> None:
        words, owner, counts = [], [], np.zeros(len(pieces), dtype=np.int64)
        for k, piece in enumerate(pieces):
            text = piece.decode("utf-8")
            plain = [text]
            if self.merges.special and (found := self.merges.special.findall(text)):
                counts[k] += len(found)
                plain = self.merges.special.split(text)
            for run in plain:
                for word in WORDS.findall(run):
                    words.append(word.encode("utf-8"))
                    owner.append(k)
        np.add.at(counts, np.array(owner, dtype=np.int64), self.merges.count(words))
        self.counts = np.concatenate([self.counts, counts])


class Merges:
    """The ranked merges of a byte-level BPE vocabulary as sorted arrays."""

    def __init__(self, model: str):
        parts = json.loads(model)
        vocabulary = parts["model"]["vocab"]
        self.size = max(vocabulary.values()) + 1
        self.byte_symbols = np.array([vocabulary[c] for c in byte_characters()], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, len(pairs))
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        special = sorted((t["content"] for t in parts.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; pairs that do not merge come after all ranks."""
        pairs = left * self.size + right
        at = np.searchsorted(self.keys, pairs)
        return np.where(self.keys[at] == pairs, self.ranks[at], len(self.merged))

    def count(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of every word once no ranked pair remains.

        All words lie end to end in one array. Each round finds every word's pair of lowest rank
        and merges all of its occurrences, in all words at the same time; words without a ranked
        pair leave the array. Very long words have a round for almost every rank, so they are merged
        by :meth:`count_long`.
        """
        words, left = list(words), np.zeros(len(words), dtype=np.int64)
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        for k in np.flatnonzero(lengths >= LONG).tolist():
            left[k], words[k], lengths[k] = self.count_long(words[k]), b"", 0
        owner = np.repeat(np.arange(len(words)), lengths)
        symbols = self.byte_symbols[np.frombuffer(b"".join(words), dtype=np.uint8)]
        none = len(self.merged)
        while len(symbols):
            ranks = np.append(np.where(owner[1:] == owner[:-1], self.rank(symbols[:-1], symbols[1:]), none), none)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(first, len(owner)))
            lowest = np.minimum.reduceat(ranks, first)
            done = lowest == none
            left[owner[first[done]]] = lengths[done]
            lowest = np.repeat(lowest, lengths)
            here = np.flatnonzero((ranks == lowest) & (lowest < none))
            here = here[_alternate(here)]
            symbols[here] = self.merged[ranks[here]]
            keep = lowest < none
            keep[here + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return left

    def count_long(self, word: bytes) -> int:
        """:meth:`count` of one word, with its places listed by rank: a round only reads those it merges and their neighbours."""
        symbols = self.byte_symbols[np.frombuffer(word, dtype=np.uint8)].tolist()
        size, none = len(symbols), len(self.merged)
        before, after, ranks = list(range(-1, size - 1)), list(range(1, size + 1)), [none] * size
        places: dict[int, list[int]] = {}
        waiting: list[int] = []

        def enlist(changed: Iterable[int]) -> None:
            at = [p for p in changed if symbols[p] >= 0 and after[p] < size]
            found = self.rank(np.array([symbols[p] for p in at], np.int64), np.array([symbols[after[p]] for p in at], np.int64))
            for p, rank in zip(at, found.tolist()):
                ranks[p] = rank
                if rank < none:
                    if rank not in places:
                        places[rank] = []
                        heappush(waiting, rank)
                    places[rank].append(p)

        enlist(range(size))
        while waiting:
            rank, changed = heappop(waiting), set()
            for p in sorted(places.pop(rank)):
                if ranks[p] == rank:
                    gone = after[p]
                    symbols[p], symbols[gone] = int(self.merged[rank]), -1
                    ranks[p] = ranks[gone] = none
                    after[p] = after[gone]
                    if after[p] < size:
                        before[after[p]] = p
                    changed |= {p, before[p]} - {-1}
            enlist(changed)
        return sum(s >= 0 for s in symbols)


def _alternate(positions: np.ndarray) -> np.ndarray:
    """In runs of successive positions, every other one from the first: a symbol merges once."""
    if not len(positions):
        return np.zeros(0, dtype=bool)
    new = np.append(True, np.diff(positions) != 1)
    run_start = np.maximum.accumulate(np.where(new, np.arange(len(positions)), 0))
    return (np.arange(len(positions)) - run_start) % 2 == 0


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, all others follow from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]
