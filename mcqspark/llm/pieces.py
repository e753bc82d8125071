"""Working once on every distinct piece of text instead of on every occurrence.

A piece is a run of white space with the run of other characters after it, or what follows from a
comma or full stop after a letter on. Tokenizers that split texts there treat a piece alike wherever it
stands, so what is known of a piece can be looked up.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa

from mcqspark.llm.texts import IS_GAP, span_hashes, text_bytes

#: White space beyond one byte: first bytes of the UTF-8 form, and the range of the last byte.
_WIDE_GAPS = [(b"\xc2", 0x85, 0x85), (b"\xc2", 0xA0, 0xA0), (b"\xe1\x9a", 0x80, 0x80), (b"\xe2\x80", 0x80, 0x8A),
              (b"\xe2\x80", 0xA8, 0xA9), (b"\xe2\x80", 0xAF, 0xAF), (b"\xe2\x81", 0x9F, 0x9F), (b"\xe3\x80", 0x80, 0x80)]

IS_STOP, IS_LETTER = np.zeros((2, 256), dtype=bool)
IS_STOP[list(b",.")] = True
IS_LETTER[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True


def gaps(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a white space character of Unicode."""
    gap = IS_GAP[data]
    leads = np.flatnonzero(np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], dtype=np.uint8)))
    for lead, low, high in _WIDE_GAPS:
        at = leads[leads + len(lead) < len(data)]
        for k, byte in enumerate(lead):
            at = at[data[at + k] == byte]
        at = at[(data[at + len(lead)] >= low) & (data[at + len(lead)] <= high)]
        for k in range(len(lead) + 1):
            gap[at + k] = True
    return gap


class PieceTable:
    """Remembers a row of values per distinct piece; :meth:`add` appends the rows of new pieces.

    The first ``limit`` pieces are remembered for good; frequent ones come early. Once the table is
    full, further pieces are only kept until the next batch, so memory stays bounded on any corpus.
    """

    def __init__(self, limit: int = 600_000):
        self.limit = limit
        self.index: dict[int, int] = {}
        self.full = False

    def add(self, pieces: list[bytes]) -> None:
        raise NotImplementedError

    def trim(self, rows: int) -> None:
        """Drop all rows but the first ``rows``."""
        raise NotImplementedError

    def find(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For all pieces of all texts, in order: the row in the table, and the text's index."""
        data, offsets = text_bytes(column)
        gap = gaps(data)
        first = gap.copy()
        first[1:] &= ~gap[:-1]
        first[1:] |= IS_STOP[data[1:]] & IS_LETTER[data[:-1]]
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        distinct, example, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        size = len(self.index)
        if self.full:
            self.trim(size)
        rows = np.fromiter(map(self.index.get, distinct.tolist(), repeat(-1)), dtype=np.int64, count=len(distinct))
        new = np.flatnonzero(rows < 0)
        rows[new] = np.arange(size, size + len(new))
        self.index.update(zip(distinct[new].tolist(), range(size, min(self.limit, size + len(new)))))
        self.full = len(self.index) < size + len(new)
        if len(new):
            raw = data.tobytes()
            self.add([raw[a:b] for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())])
        return rows[which], np.searchsorted(offsets, starts, side="right") - 1
