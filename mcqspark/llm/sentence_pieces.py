"""Token ids of whole texts under a SentencePiece BPE model, and texts from token ids.

A text is not merged pair by pair. Longest vocabulary matches are laid end to end; two neighbours
may stand together if merging their joined text gives just these two again; where none fits, the
encoder steps back and never tries the same end position twice. The result equals that of the
merges, in time proportional to the length of the text however long its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from mcqspark.llm.texts import slices

#: Characters of a text that are cut into runs at a time, and how many runs of which length at most are
#: remembered; frequent ones come early, the others are encoded anew each time.
BLOCK, REMEMBERED, LONGEST = 1 << 20, 500_000, 48


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """Encode every text of ``docs`` as the sentencepiece library does, without begin and end ids.

    ``model`` is the path of a BPE model with byte fallback on the driver. Returns one row per row of
    ``docs``: ``doc_id`` and ``ids`` (array of int). A null or empty text has no ids. Rows with equal
    texts have equal ids; other columns are ignored.
    """
    content = _shared(docs, model)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encode(batches, content.value), schema)


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """Turn the ``ids`` of every row into ``text``, as the sentencepiece library does.

    Returns one row per row of ``encoded``: ``doc_id``, ``ids`` and ``text``. Null ids count as none.
    """
    content = _shared(encoded, model)
    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string"
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decode(batches, content.value), schema)


def _shared(table: DataFrame, model: str):
    with open(model, "rb") as file:
        return table.sparkSession.sparkContext.broadcast(file.read())


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model)
    for part in slices(batches):
        ids = [encoder.encode(text or "") for text in part.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        flat = pa.array(np.concatenate(ids), type=pa.int32())
        yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(ends, flat)], names=["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = [library.decode(row.values.to_numpy().tolist()) if row.is_valid else "" for row in part.column("ids")]
            yield pa.record_batch([*part.columns, pa.array(texts, type=pa.string())], names=["doc_id", "ids", "text"])


def _packed(*ids: int) -> bytes:
    return np.array(ids, dtype=np.int32).tobytes()


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return PieceEncoder(model)


class PieceEncoder:
    """Encodes texts with the vocabulary of one model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.library.get_piece_size())
        named = {self.library.id_to_piece(i): i for i in every}
        special = {i for i in every if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        #: Per piece its ids as packed 32-bit integers, so that those of a text are joined at once.
        self.ids = {piece: _packed(i) for piece, i in named.items() if i not in special}
        self.scores = {piece: self.library.get_score(named[piece]) for piece in self.ids}
        self.byte_ids = [named[f"<0x{byte:02X}>"] for byte in range(256)]
        for letter in set("".join(self.ids)) - self.ids.keys():
            self.ids[letter] = self._bytes_of(letter)
        # A piece that merging never ends with can't be part of a result.
        self.pieces = {piece: ids for piece, ids in self.ids.items() if self.merge(piece) == [piece]}
        self.finder = ahocorasick.Automaton()
        for piece in self.pieces:
            self.finder.add_word(piece, piece)
        self.finder.make_automaton()
        #: Per piece the longest other piece that it starts with.
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.pieces), None)
                        for piece in self.pieces}
        self.fits = lru_cache(1 << 18)(self._fits)
        self.known: dict[str, bytes] = {}
        self._learn_joints()

    def _bytes_of(self, letter: str) -> bytes:
        return _packed(*[self.byte_ids[byte] for byte in letter.encode()])

    def _learn_joints(self) -> None:
        """Note which characters ever follow each other inside a piece; texts can be cut everywhere else."""
        pairs = {(a, b) for piece in self.scores for a, b in zip(piece, piece[1:])}
        letters = sorted({letter for pair in pairs for letter in pair})
        self.kind = np.zeros(0x110000, dtype=np.uint16)
        self.kind[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
        self.joint = np.zeros((len(letters) + 1, len(letters) + 1), dtype=bool)
        for a, b in pairs:
            self.joint[self.kind[ord(a)], self.kind[ord(b)]] = True

    def merge(self, text: str) -> list[str]:
        """Join the neighbours whose joined text has the best score, the first of equals, while any is a piece."""
        parts = list(text)
        while True:
            options = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not options:
                return parts
            k = min(options)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _fits(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when their joined text is merged anew."""
        return self.merge(left + right) == [left, right]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        text, found, start = self.library.normalize(text), [], 0
        while start < len(text):
            block = text[start:start + BLOCK]
            kinds = self.kind[np.frombuffer(block.encode("utf-32-le"), dtype=np.uint32)]
            cuts = [0, *(np.flatnonzero(~self.joint[kinds[:-1], kinds[1:]]) + 1).tolist()]
            if start + len(block) == len(text):
                cuts.append(len(block))
            elif len(cuts) == 1:  # One run fills the block: take all of it, however long.
                block = text[start:self._run_end(text, start + len(block))]
                cuts.append(len(block))
            runs = [block[a:b] for a, b in zip(cuts, cuts[1:])]
            known = self.known
            found.append(b"".join([known.get(run) or self._encode_new(run) for run in runs]))
            start += cuts[-1]
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def _run_end(self, text: str, end: int) -> int:
        while end < len(text) and self.joint[self.kind[ord(text[end - 1])], self.kind[ord(text[end])]]:
            end += 1
        return end

    def _encode_new(self, run: str) -> bytes:
        if run in self.pieces:
            ids = self.pieces[run]
        elif len(run) == 1:
            ids = self._bytes_of(run)
        else:
            ids = b"".join([self.pieces[piece] for piece in self.backtrack(run)])
        if len(run) <= LONGEST and len(self.known) < REMEMBERED:
            self.known[run] = ids
        return ids

    def backtrack(self, run: str) -> list[str]:
        """The pieces of a run of characters that all occur in the vocabulary."""
        longest: list[str | None] = [None] * (len(run) + 1)
        for last, piece in self.finder.iter(run):  # By last character, so a start's longest match comes last.
            longest[last + 1 - len(piece)] = piece
        failed = bytearray(len(run) // 8 + 1)  # One bit per position from which no way leads to the end.
        shorter, fits, size = self.shorter, self.fits, len(run)
        piece, at, chosen = longest[0], len(longest[0]), [longest[0]]
        while at < size:
            piece = longest[at]
            while True:
                while piece and (failed[(end := at + len(piece)) >> 3] >> (end & 7) & 1 or chosen and not fits(chosen[-1], piece)):
                    piece = shorter[piece]
                if piece:
                    break
                failed[at >> 3] |= 1 << (at & 7)
                piece = chosen.pop()
                at -= len(piece)
            chosen.append(piece)
            at = end
        return chosen
