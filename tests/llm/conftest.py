import random

import pytest

DOCUMENTS = ("doc_id long, text string, lang string, source string, kept string, size int, shard string, "
             "leaked int, carried int, hash long, row int")


def sentence(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubdfgklmnrst") for _ in range(rng.randint(2, 7))) for _ in range(words))


def document_rows() -> list[tuple]:
    """Made-up documents: null and empty cells, a very long text, ties, repeated rows and ids."""
    texts = [sentence(k, 60) for k in range(20)]
    rows = [(k, t, "xx" if k % 2 else "yy", f"s{k % 3}") for k, t in enumerate(texts)]
    rows += [(20, None, None, None), (21, "", "xx", ""), (22, " \n\t", None, "s1"), (23, "one", "yy", None),
             (24, sentence(99, 40_000), "yy", "s0"), (25, texts[0], "xx", "s1"), (26, texts[0] + " more", "yy", "s0"),
             (None, texts[3], "xx", "s1"), (None, None, None, None), (5, texts[5], "xx", "s2"), (5, texts[6], None, "s2"),
             (27, "中文 é 🙂 " * 30, None, "s1"), (28, "### $$$ %%%\n### $$$ %%%\n\n", "xx", "s2")]
    return [(*r, "clash", 7, "clash", 7, 7, 7, 7) for r in rows]


@pytest.fixture(scope="session")
def documents(spark):
    """A table whose further columns are named like columns that the operators use themselves."""
    return spark.createDataFrame(document_rows(), DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
