"""Hand-traced replies for every extraction profile (replies made up for the test)."""

import pytest

from mcqspark.functions.extract import extract_letter

PROFILES = ["cascade", "ascii", "head10", "zh_basic", "first_letter", "zh_last", "zh_reasoning", "zh_loose"]

# reply -> expected letter per profile, in PROFILES order (None: no rule fires)
VECTORS = {
    "B": ["B", "B", "B", "B", "B", "B", "B", "B"],
    "b": ["B", None, None, None, "B", None, None, "B"],
    "Answer: C": ["C", "A", "A", "A", "A", "A", "A", "A"],
    "The answer is C": ["C", "C", None, "C", "A", "C", "C", "A"],
    "I pick D": ["D", "D", "D", "D", "C", "D", "D", "C"],
    "the second one": ["B", None, None, None, "C", None, None, "C"],
    "排除A，因此選擇C": ["C", "A", "A", "A", "A", "C", "C", "C"],
    "答案：B，最終答案：C": ["C", "B", "B", "B", "B", "B", "C", "B"],
    "**最终答案：** D": ["D", "D", None, "D", "D", "D", "D", "D"],
    "無法判斷": [None] * 8,
    "": [None] * 8,
}


@pytest.fixture(scope="module")
def replies(spark):
    rows = [(i, text) for i, text in enumerate(VECTORS)] + [(len(VECTORS), None)]
    return spark.createDataFrame(rows, "reply_id long, response string")


@pytest.mark.parametrize("profile", PROFILES)
def test_profile_vectors(replies, profile):
    got = {r["response"]: r["letter"] for r in
           replies.select("response", extract_letter("response", profile)["letter"].alias("letter")).collect()}
    k = PROFILES.index(profile)
    for text, want in VECTORS.items():
        assert got[text] == want[k], (profile, text)
    assert got[None] is None


# Made-up replies of each kind, with the letter and the rule that should decide.
SETTLED = {
    "B": ("B", "LEADING"), "b) because it is larger": ("B", "LEADING"), "A is correct": ("A", "LEADING"),
    "C. Water boils at 100 degrees": ("C", "LEADING"),
    "The answer is C": ("C", "ANNOUNCED"), "I pick D": ("D", "ANNOUNCED"), "I'd go with option A, not B": ("A", "ANNOUNCED"),
    "First I thought the answer was A. The final answer is D.": ("D", "ANNOUNCED"), "因此選擇C": ("C", "ANNOUNCED"),
    "答案應為 B": ("B", "ANNOUNCED"), "I choose a metal, so C": ("C", "ONLY_LETTER"),
    "Clearly B is the right one": ("B", "CONFIRMED"), "其中D是正確的": ("D", "CONFIRMED"),
    "the second option": ("B", "ORDINAL"), "statement 4 fits": ("D", "ORDINAL"),
    "A metal conducts, hence C": ("C", "ONLY_LETTER"), "either B or maybe D": ("D", "LAST_LETTER"), "排除A": (None, "NO_OPTION_FOUND"),
    "無法判斷": (None, "NO_OPTION_FOUND"), "A cat": (None, "NO_OPTION_FOUND"), " ...": (None, "EMPTY_RESPONSE"), "": (None, "EMPTY_RESPONSE"),
}


def test_cascade_by_kind_of_reply(spark):
    df = spark.createDataFrame([(t,) for t in [*SETTLED, None]], "response string")
    got = {r.response: tuple(r.x) for r in df.select("response", extract_letter("response", "cascade").alias("x")).collect()}
    assert got.pop(None) == (None, "EMPTY_RESPONSE")
    assert got == SETTLED


def test_null_and_padding(spark):
    df = spark.createDataFrame([(" 　\tC\n",)], "response string")
    row = df.select(*[extract_letter("response", p)["letter"].alias(p) for p in PROFILES]).first()
    assert row["cascade"] == "C" and row["zh_last"] == "C" and row["zh_loose"] == "C"
