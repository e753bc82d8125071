"""Finding benchmark passages in documents, by shared character q-grams and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mcqspark.llm.texts import mix, slices, text_bytes
from mcqspark.session import materialize

#: Characters of a q-gram, and edits allowed per hundred characters of a passage.
Q, EDITS = 10, 7.5
#: Passages have WINDOW characters and start every STRIDE, so one lies inside every copied run of
#: WINDOW + STRIDE - 1 characters. Texts under SHORT characters must occur whole and unchanged.
SHORT, WINDOW, STRIDE = 40, 50, 25
#: Characters of benchmark text that are searched for in one pass over the documents.
PASS_CHARS = 8 << 20
#: Shared q-grams, and candidates for alignment, that are held at a time.
HELD, ALIGNED = 4 << 20, 1 << 16

IS_ALPHANUMERIC = np.array([chr(c).isalnum() for c in range(1 << 16)])

_HITS = "array<struct<item_id:{item}, edits:int>>"


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all columns and ``leaked``: the benchmark items whose text a document repeats.

    ``docs`` has ``text``; ``benchmark`` has ``item_id`` and ``text``. Texts are compared by their
    letters and digits in lower case, with one space for whatever stands between. An item is
    repeated if one of its passages of 50 characters occurs with at most 3 edits, so every run of 74
    copied characters is found, wherever it begins. An item of 10 to 39 characters must occur whole
    and unchanged between word borders; a shorter one only counts if it is all that a text says.
    Each entry of ``leaked`` has ``item_id`` and the fewest ``edits`` of a passage; the array is empty
    for a clean, empty or null text. A column of that name is replaced. Repeated rows are marked
    alike, and items without letters or digits match nothing.

    The benchmark is sent to the executors in parts of at most 8 million characters, with one pass
    over the documents for each, so it may have any size. The result is written between passes.
    """
    benchmark = benchmark.where("text is not null")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + 2 * chars // PASS_CHARS if chars > PASS_CHARS else 1
    kind = _HITS.format(item=benchmark.schema["item_id"].dataType.simpleString())
    marked = docs.drop("leaked").withColumn("leaked", F.array().cast(kind))
    for nth in range(passes):
        marked = materialize(marked, "marked_documents") if nth else marked
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == nth).select("item_id", "text").toArrow()
        index = docs.sparkSession.sparkContext.broadcast(passages(items))
        marked = marked.mapInArrow(lambda batches, index=index: _mark(batches, PassageIndex(*index.value)),
                                   marked.schema)
    return marked


def _mark(batches: Iterator[pa.RecordBatch], index: PassageIndex) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        place = part.schema.get_field_index("leaked")
        column = part.column(place)
        best = index.search(*letters(part.column("text")))
        if best:
            found = column.to_pylist()
            for (t, item), e in sorted(best.items()):
                found[t].append({"item_id": index.items[item], "edits": e})
            column = pa.array(found, column.type)
        yield part.set_column(place, part.schema.field(place), column)


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The comparable characters of all texts end to end, and where each text starts (plus the end)."""
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(column, "")))
    before = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    solid = IS_ALPHANUMERIC[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
    keep = solid.copy()
    keep[1:] |= solid[:-1]  # the first of the characters between two words stands for them all
    kept = np.append(0, np.cumsum(keep))
    return np.where(solid, codes, 32)[keep], kept[before[offsets]]


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the q-gram that starts at each position."""
    size, total = 1, codes.astype(np.uint64) + np.uint64(1)
    while size < Q:
        step = min(size, Q - size)
        total = total[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + total[step:]
        size += step
    return mix(total)


def passages(items: pa.Table) -> tuple:
    """What :class:`PassageIndex` is made of, for the rows (``item_id``, ``text``) of a benchmark."""
    codes, offsets = letters(items.column("text").combine_chunks())
    starts, ends, owner = [], [], []
    for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        size = end - start
        if size:
            cuts = [0] if size <= WINDOW else [*range(0, size - WINDOW, STRIDE), size - WINDOW]
            starts += [start + c for c in cuts]
            ends += [min(end, start + c + WINDOW) for c in cuts]
            owner += [k] * len(cuts)
    return items.column("item_id").to_pylist(), codes, *(np.array(x, dtype=np.int64) for x in (owner, starts, ends))


class PassageIndex:
    """Passages with their q-grams, ready to be searched for in texts."""

    def __init__(self, items: list, codes: np.ndarray, item_of: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        tiny = np.flatnonzero(ends - starts < Q)
        #: Items without a single q-gram, by their text.
        self.tiny: dict[bytes, list[int]] = {}
        for k in tiny.tolist():
            self.tiny.setdefault(codes[starts[k]:ends[k]].tobytes(), []).append(int(item_of[k]))
        item_of, starts, ends = (np.delete(x, tiny) for x in (item_of, starts, ends))
        self.items, self.codes, self.item_of, self.starts = items, codes, item_of, starts
        self.sizes = ends - starts
        self.whole = self.sizes < SHORT
        self.budget = np.where(self.whole, 0, np.minimum(self.sizes * EDITS / 100, (self.sizes - Q) // Q)).astype(np.int64)
        # An edit destroys at most Q of a passage's q-grams, so an occurrence keeps this many.
        self.needed = self.sizes - Q + 1 - Q * self.budget
        grams = self.sizes - Q + 1
        passage = np.repeat(np.arange(len(starts)), grams)
        offset = np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams)
        hashes = gram_hashes(codes)[starts[passage] + offset] if len(starts) else np.zeros(0, dtype=np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.passage, self.offset = hashes[order], passage[order], offset[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def search(self, codes: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], int]:
        """The fewest edits by text and item, for all texts that repeat a passage."""
        best: dict[tuple[int, int], int] = {}
        for text in np.flatnonzero(np.diff(offsets) < Q).tolist() if self.tiny else []:
            for item in self.tiny.get(codes[offsets[text]:offsets[text + 1]].tobytes(), []):
                best[text, item] = 0
        if len(codes) < Q or not len(self.starts):
            return best
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        low = np.searchsorted(self.hashes, hashes[at])
        counts = np.searchsorted(self.hashes, hashes[at], side="right") - low
        at, low, counts = (x[counts > 0] for x in (at, low, counts))
        for start, end in self._stretches(at, counts):
            passage, first = self._bands(at[start:end], low[start:end], counts[start:end], len(codes))
            for k in range(0, len(passage), ALIGNED):
                self._align_into(best, codes, offsets, passage[k:k + ALIGNED], first[k:k + ALIGNED])
        return best

    def _stretches(self, at: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Cut the positions into stretches with about HELD shared q-grams, which overlap by a passage's length.

        A number grid shares each of its q-grams with most others, so a long text could hold any number of them.
        """
        total, start, reach = np.cumsum(counts), 0, 2 * WINDOW
        while start < len(at):
            before = total[start] - counts[start]
            end = max(int(np.searchsorted(total, before + HELD, side="right")), int(np.searchsorted(at, at[start] + 2 * reach)))
            yield start, end
            start = end if end >= len(at) else max(start + 1, int(np.searchsorted(at, at[end] - reach)))

    def _bands(self, at: np.ndarray, low: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Passages that share enough q-grams within a band of diagonals, and the band's first diagonal.

        An occurrence with k edits lies on at most k + 1 neighbouring diagonals. Bands are twice as wide and
        start every k + 1 diagonals, so one of them holds all of it.
        """
        span, keys, shared, start = size + WINDOW + 2, np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        total = np.cumsum(counts)
        while start < len(at):
            end = max(start + 1, int(np.searchsorted(total, total[start] - counts[start] + HELD, side="right")))
            n = counts[start:end]
            hit = np.repeat(low[start:end] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            passage = self.passage[hit]
            band = (np.repeat(at[start:end], n) - self.offset[hit] + WINDOW) // (self.budget[passage] + 1)
            key, more = np.unique(np.concatenate([passage * span + band, passage * span + band + 1]), return_counts=True)
            if len(keys):
                key, place = np.unique(np.concatenate([keys, key]), return_inverse=True)
                more = np.bincount(place, np.concatenate([shared, more])).astype(np.int64)
            keys, shared, start = key, more, end
        keys = keys[shared >= self.needed[keys // span]]
        passage, band = keys // span, keys % span - 1
        return passage, band * (self.budget[passage] + 1) - WINDOW

    def _align_into(self, best: dict, codes: np.ndarray, offsets: np.ndarray, passage: np.ndarray, first: np.ndarray) -> None:
        """Edit distance of each passage to the best stretch of text within a band of diagonals.

        All candidates are aligned together, one passage character at a time. Those whose text is known to repeat the item
        without an edit are left out.
        """
        middle = np.clip(first + self.budget[passage] + self.sizes[passage] // 2, 0, len(codes) - 1)
        text = np.searchsorted(offsets, middle, side="right") - 1
        if best:
            exact = np.array([t * len(self.items) + item for (t, item), edits in best.items() if not edits], dtype=np.int64)
            open_ = ~np.isin(text * len(self.items) + self.item_of[passage], exact)
            passage, first, text = passage[open_], first[open_], text[open_]
        budget, size = self.budget[passage], self.sizes[passage]
        reach = int(budget.max(initial=0))
        low, high = offsets[text][:, None], offsets[text + 1][:, None]
        steps = np.arange(4 * reach + 3)
        diagonals = (first - budget)[:, None] + steps
        cost = np.zeros(diagonals.shape, dtype=np.int64)
        edits, begin = np.full(len(passage), np.iinfo(np.int64).max), np.zeros(len(passage), np.int64)
        for k in range(int(size.max(initial=0))):
            place = diagonals + k
            inside = (place >= low) & (place < high)
            wanted = self.codes[np.minimum(self.starts[passage] + k, len(self.codes) - 1)][:, None]
            same = inside & (codes[np.clip(place, 0, len(codes) - 1)] == wanted)
            skipped = cost[:, 1:] + 1
            cost = cost + ~same
            cost[:, :-1] = np.minimum(cost[:, :-1], skipped)
            cost = np.minimum.accumulate(cost - steps, axis=1) + steps
            ended = np.flatnonzero(size == k + 1)
            edits[ended] = cost[ended].min(axis=1)
            begin[ended] = diagonals[ended, cost[ended].argmin(axis=1)]
        good = edits <= budget
        # An unchanged occurrence begins on its own diagonal; a whole item's must not be part of longer words.
        after = begin + size
        parted = ((begin <= low[:, 0]) | (codes[np.clip(begin - 1, 0, len(codes) - 1)] == 32)) & (
            (after >= high[:, 0]) | (codes[np.clip(after, 0, len(codes) - 1)] == 32))
        good &= parted | ~self.whole[passage]
        for t, item, e in zip(text[good].tolist(), self.item_of[passage[good]].tolist(), edits[good].tolist()):
            best[t, item] = min(e, best.get((t, item), e))
