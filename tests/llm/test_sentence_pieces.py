import os
import random

import pytest
import sentencepiece

from mcqspark.llm import sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return sentence_pieces.PieceEncoder(file.read())


def test_made_up_texts_get_the_ids_of_the_library(encoder, library):
    rng = random.Random(4)
    pieces = [piece.replace("▁", " ") for piece in encoder.ids]
    kinds = [pieces, list(" ab\n"), list("aeinrst"), ["  ", "==", "//", "中", "é", "\0", "\U0001f642", "."]]
    for n in range(4000):
        text = "".join(rng.choices(kinds[n % 4], k=rng.randint(0, 40)))
        assert encoder.encode(text).tolist() == library.encode(text), repr(text)


@pytest.mark.parametrize("text", ["a" * 30_001, " " * 30_001, "<s>[unk]</s> <0x0A>", "▁x", "�퟿"])
def test_odd_texts_get_the_ids_of_the_library(encoder, library, text):
    assert encoder.encode(text).tolist() == library.encode(text)


@pytest.mark.parametrize("block", [1, 7, 64])
def test_long_texts_are_cut_only_between_runs(encoder, library, monkeypatch, block):
    monkeypatch.setattr(sentence_pieces, "BLOCK", block)
    text = "the quick brown fox======jumps over\n\n  42 中文 dogs " * 5
    assert encoder.encode(text).tolist() == library.encode(text)


def test_every_row_is_encoded_and_decoded(documents, no_documents, library):
    rows = sentence_pieces.decode_ids(sentence_pieces.encode_texts(documents, MODEL), MODEL).collect()
    expected = [(r.doc_id, library.encode(r.text or "")) for r in documents.collect()]
    assert sorted((str(r.doc_id), r.ids) for r in rows) == sorted((str(k), ids) for k, ids in expected)
    assert all(r.text == library.decode(r.ids) for r in rows)
    assert sentence_pieces.encode_texts(no_documents, MODEL).count() == 0
