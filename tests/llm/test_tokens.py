import os
import random
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from mcqspark.llm import jobs, language_id, token_counts, token_store
from mcqspark.session import scratch_dir
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up strings of characters at which tokenizers split, with special tokens inside."""
    rng = random.Random(5)
    marks = ["a", "B", " ", "  ", "\n", " ", "　", "é", "<|endoftext|>", "1", "'s", "!", "\x1f", "字", "the", "ing"]
    rows = [(k, "".join(rng.choice(marks) for _ in range(rng.randrange(60)))) for k in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "a" * 5000), (1003, sentence(1, 30_000)), (7, "again"), (None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def library_ids(rows):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    return [e.ids for e in tokenizer.encode_batch([r.text or "" for r in rows], add_special_tokens=False)]


def test_counts_equal_the_library(texts, no_documents):
    counted = token_counts.count_tokens(texts, jobs.tokenizer_path(), limit=20).collect()
    rows = texts.collect()
    want = [(r.doc_id, len((r.text or "").encode()), len(i), len(i) > 20) for r, i in zip(rows, library_ids(rows))]
    assert sorted(map(tuple, counted), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(no_documents, jobs.tokenizer_path()).count() == 0


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshrdlu", "abcdefghijklmnopqrstuvwxyz", "éèà中字"])
def test_very_long_words_equal_the_library(letters):
    with open(jobs.tokenizer_path(), encoding="utf-8") as file:
        merges = token_counts.Merges(file.read())
    rng = random.Random(7)  # made-up words without a break
    words = ["".join(rng.choices(letters, k=k)) for k in (3, token_counts.LONG - 1, token_counts.LONG, 9001)]
    library = Tokenizer.from_file(jobs.tokenizer_path())
    wanted = [len(library.encode(w, add_special_tokens=False).ids) for w in words]
    assert merges.count([w.encode() for w in words]).tolist() == wanted


def test_token_files_read_back(spark, texts, no_documents):
    out = scratch_dir(spark, "token_test")
    token_store.write_token_files(texts, jobs.tokenizer_path(), out, end_id=2)
    got = sorted(token_store.read_token_files(spark, out).collect(), key=lambda r: r.start)
    rows = sorted(texts.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for row, ids, read in zip(rows, library_ids(rows), got, strict=True):
        raw = np.array([*ids, 2], dtype="<u4").tobytes()
        assert tuple(read) == (row.doc_id, start, len(ids) + 1, zlib.crc32(raw))
        start += len(ids) + 1
    out = scratch_dir(spark, "token_test")
    token_store.write_token_files(no_documents, jobs.tokenizer_path(), out)
    assert token_store.read_token_files(spark, out).count() == 0
    assert token_store.find_token(spark, out, 2).count() == 0


def test_tokens_are_found_in_the_files(spark, texts):
    out = scratch_dir(spark, "token_search")
    token_store.write_token_files(texts, jobs.tokenizer_path(), out, end_id=2)
    rows = texts.collect()
    held = [(r.doc_id, [*ids, 2]) for r, ids in zip(rows, library_ids(rows))]
    common = Counter(chain.from_iterable(ids for _, ids in held)).most_common()
    for token in (2, common[1][0], common[-1][0], 49_999, 1 << 20):
        found = token_store.find_token(spark, out, token).collect()
        wanted = [(doc, [k for k, i in enumerate(ids) if i == token]) for doc, ids in held if token in ids]
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))


def test_languages_of_held_out_documents(spark, sf_mid):
    rows = jobs.languages_of_documents(spark, sf_mid).where("held_out").select("doc_id", "lang_pred", "score")
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).where("lang is not null")
    rows = docs.join(rows, "doc_id").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_code_lengths_by_hand():
    counts = np.array([[0.0], [3], [1], [2]])  # the empty run; then a, b and, after an a, another a
    runs = [0, (1 << 40) | 97, (1 << 40) | 98, (2 << 40) | (97 << 8) | 97]
    trees = language_id.ContextTrees.build(["x"], np.array(runs), counts)
    one = [np.log2(6 / 3), np.log2(6 / 1), np.log2(3 / 2)]
    assert np.allclose(trees.bits[1:, 0], one)
    escape, after_a = np.log2(6 / 2), np.log2(3 / 1)
    assert np.allclose(trees.code_lengths([b"aa", b"ab"])[:, 0],
                       [one[0] + one[2] + after_a + escape + 8, one[0] + after_a + one[1] + escape + 8], atol=1e-5)


def test_odd_documents_have_a_language(documents, no_documents):
    trees = language_id.learn_languages(documents, sample=5)
    rows = language_id.identify_languages(documents, trees).collect()
    assert len(rows) == documents.count()
    assert all((r.lang_pred == "und") == (r.doc_id in (20, 21, 22, 28) or r.text is None) for r in rows)
    empty = language_id.learn_languages(no_documents)
    assert {r.lang_pred for r in language_id.identify_languages(documents, empty).collect()} == {"und"}
    assert language_id.identify_languages(no_documents, trees).count() == 0
