"""The numpy building blocks against plain Python."""

import random

import numpy as np
import pyarrow as pa
import pytest

from mcqspark.llm.minhash import signatures
from mcqspark.llm.texts import HASH_BITS, shingle_keys, slices, text_bytes
from mcqspark.llm.wavelet import WaveletMatrix
from tests.llm.conftest import document_rows, sentence


def shingles(text, width):
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}


@pytest.mark.parametrize("width", [1, 3, 5])
def test_distinct_word_windows(width):
    texts = [r[1] for r in document_rows()] + ["a b A B a b a b", "\x1cx\x1c y", "é É é É é É"]
    batch = pa.record_batch({"text": pa.array(texts)})
    got = []
    for part in slices([batch], size=1000):
        keys = shingle_keys(*text_bytes(part.column("text")), width)
        got += np.bincount((keys >> HASH_BITS).astype(int), minlength=part.num_rows).tolist()
    assert got == [len(shingles(t, width)) for t in texts]


def test_equal_slots_follow_similarity():
    base = np.arange(1, 401, dtype=np.uint64)
    for overlap in (400, 300, 200, 0):
        other = np.concatenate([base[:overlap], np.arange(10_000, 10_400 - overlap, dtype=np.uint64)])
        keys = np.concatenate([base, np.sort(other) | (np.uint64(1) << HASH_BITS)])
        a, b = signatures(keys, 2, 512)
        assert abs((a == b).mean() - overlap / (800 - overlap)) < 0.08


def test_small_sets_fill_all_slots():
    rows = signatures(np.array([7, 7 | (1 << 48), 8 | (1 << 48)], dtype=np.uint64), 3, 64)
    assert (rows[:2] < 2 ** 64 - 1).all() and (rows[2] == 2 ** 64 - 1).all()


@pytest.mark.parametrize("length,largest", [(0, 0), (1, 0), (1, 9), (511, 3), (513, 50_000), (3000, 700)])
def test_wavelet_matrix(length, largest):
    ids = np.random.default_rng(length).integers(0, largest + 1, length).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(length, *WaveletMatrix.build(ids).to_bytes())
    assert (matrix.symbols() == ids).all()
    for at in random.Random(1).sample(range(length), min(length, 30)):
        symbol = int(ids[at])
        assert matrix.access(at) == symbol
        assert matrix.count(symbol, at) == (ids[:at] == symbol).sum()
        assert matrix.occurrences(symbol).tolist() == np.flatnonzero(ids == symbol).tolist()
    assert matrix.count(largest + 1) == 0
    with pytest.raises(IndexError):
        matrix.access(length)


def test_long_text_stands_alone():
    batch = pa.record_batch({"text": ["a", sentence(1, 1000), "b", "c"]})
    assert [p.num_rows for p in slices([batch], size=100)] == [1, 1, 2]
