"""A wavelet matrix: a compact sequence of integers that can be searched without unpacking it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes of a bit plane between two entries of its rank directory.
BLOCK = 64


@dataclass
class WaveletMatrix:
    """``length`` symbols as one bit plane per binary digit, highest digit first.

    Each plane orders the symbols by the digits above it (zeros before ones, otherwise in the
    order of the plane before). ``ranks`` holds the ones before every block of every plane, so the
    ones before any position cost one block's bit count.
    """

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(symbols.max(initial=0)).bit_length())
        symbols = symbols.astype(np.uint16 if digits <= 16 else np.uint32)
        width = -(-len(symbols) // (8 * BLOCK)) * BLOCK
        planes = np.zeros((digits, width), dtype=np.uint8)
        for plane, digit in enumerate(range(digits - 1, -1, -1)):
            ones = (symbols >> digit) & 1 == 1
            planes[plane, :-(-len(symbols) // 8)] = np.packbits(ones)
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        blocks = np.bitwise_count(planes).reshape(digits, -1, BLOCK).sum(axis=2, dtype=np.uint32)
        ranks = np.zeros((digits, blocks.shape[1] + 1), dtype=np.uint32)
        np.cumsum(blocks, axis=1, out=ranks[:, 1:])
        return cls(len(symbols), planes, ranks)

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.planes.tobytes(), self.ranks.tobytes()

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        blocks = -(-length // (8 * BLOCK))
        directory = np.frombuffer(ranks, dtype=np.uint32).reshape(-1, blocks + 1)
        return cls(length, np.frombuffer(planes, dtype=np.uint8).reshape(len(directory), -1), directory)

    def symbols(self) -> np.ndarray:
        """The whole sequence, by undoing one plane after the other from the lowest digit up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.length, dtype=kind)
        for digit, plane in enumerate(self.planes[::-1]):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            before = np.empty_like(out)
            zeros = self.length - int(self.ranks[len(self.planes) - 1 - digit, -1])
            before[~ones] = out[:zeros]
            before[ones] = out[zeros:] | kind(1 << digit)
            out = before
        return out

    def _ones(self, plane: int, position: int) -> int:
        """Ones of a plane before ``position``."""
        block, rest = divmod(position, 8 * BLOCK)
        part = self.planes[plane, block * BLOCK: block * BLOCK + -(-rest // 8)]
        extra = int(np.bitwise_count(part).sum())
        if rest % 8:
            extra -= int(part[-1] & ((1 << (8 - rest % 8)) - 1)).bit_count()
        return int(self.ranks[plane, block]) + extra

    def _zeros(self, plane: int) -> int:
        return self.length - int(self.ranks[plane, -1])

    def access(self, position: int) -> int:
        """The symbol at ``position``."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        symbol = 0
        for plane in range(len(self.planes)):
            ones = self._ones(plane, position)
            one = self._ones(plane, position + 1) - ones
            symbol = 2 * symbol + one
            position = self._zeros(plane) + ones if one else position - ones
        return symbol

    def _range(self, symbol: int, stop: int) -> tuple[int, int]:
        """Where the copies of ``symbol`` before ``stop`` lie after the last plane."""
        if symbol >> len(self.planes):
            return 0, 0
        low, high = 0, stop
        for plane in range(len(self.planes)):
            below, above = self._ones(plane, low), self._ones(plane, high)
            if symbol >> (len(self.planes) - 1 - plane) & 1:
                low, high = self._zeros(plane) + below, self._zeros(plane) + above
            else:
                low, high = low - below, high - above
        return low, high

    def count(self, symbol: int, stop: int | None = None) -> int:
        """Copies of ``symbol`` before ``stop`` (default: in all)."""
        low, high = self._range(symbol, self.length if stop is None else stop)
        return high - low

    def select(self, symbol: int, nth: int) -> int:
        """Position of the ``nth`` copy of ``symbol``, from 0."""
        low, high = self._range(symbol, self.length)
        if not 0 <= nth < high - low:
            raise IndexError(nth)
        return int(self._origins(symbol, np.array([low + nth]))[0])

    def occurrences(self, symbol: int) -> np.ndarray:
        """All positions of ``symbol``, in order."""
        return self._origins(symbol, np.arange(*self._range(symbol, self.length)))

    def _origins(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """Where copies of ``symbol`` come from that lie at ``positions`` after the last plane."""
        for plane in range(len(self.planes) - 1, -1, -1):
            one = bool(symbol >> (len(self.planes) - 1 - plane) & 1)
            positions = self._nth(plane, positions - self._zeros(plane) * one, one)
        return positions

    def _nth(self, plane: int, nth: np.ndarray, one: bool) -> np.ndarray:
        """Positions of a plane's ``nth`` ones or zeros, from 0; only the blocks that hold them are read."""
        before = self.ranks[plane].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * 8 * BLOCK - before
        blocks, place = np.unique(np.searchsorted(before, nth, side="right") - 1, return_inverse=True)
        bits = np.unpackbits(self.planes[plane].reshape(-1, BLOCK)[blocks], axis=1) == one
        found, ends = np.flatnonzero(bits), np.cumsum(bits.sum(axis=1))
        at = found[(ends - bits.sum(axis=1))[place] + nth - before[blocks[place]]]
        return blocks[place] * 8 * BLOCK + at % (8 * BLOCK)
