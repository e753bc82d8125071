"""Answer-letter extraction profiles.

A profile is an ordered list of rules; the first rule that yields a letter decides, and its name
is reported beside the letter. Each profile but ``cascade`` compiles to one ``coalesce`` of native string and regex
expressions, so extraction over billions of replies stays in generated JVM code.

Profiles (all return null when no rule fires; submissions apply their own default letter):

* ``cascade``      - letters by their distance to words of choice, see :mod:`.cascade` (default X in submissions).
* ``ascii``        - non-ASCII removed; leading letter, leading 'Option L', phrases, first capital.
* ``head10``       - first capital among the first ten characters, then 'Answer: L'.
* ``zh_basic``     - leading letter, 答案是/答案為/選 phrases, first capital.
* ``first_letter`` - first A-D by position in the upper-cased text.
* ``zh_last``      - leading letter, 答案 marker, 選擇, then the last capital.
* ``zh_reasoning`` - Chinese conclusion markers in priority order, then positional fallbacks.
* ``zh_loose``     - case-insensitive Chinese markers, trailing stop form, then the first letter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mcqspark.functions.cascade import settled_letter, words
from mcqspark.functions.letters import LETTERS
from mcqspark.functions.text import col_of, empty_if_null, nonempty_or_null, strip_ws

# Default letters that submissions use when a profile finds nothing.
PROFILE_DEFAULTS = {
    "cascade": "X", "ascii": "X", "head10": "X", "zh_basic": "X",
    "first_letter": "A", "zh_last": "A", "zh_reasoning": "A", "zh_loose": "A",
}

Rule = tuple[str, Column]


def _null_str() -> Column:
    return F.lit(None).cast("string")


# Separates a rule's letter from its name inside the tagged values of ``_first``.
_TAG = "\u0001"


def _first(rules: list[Rule]) -> Column:
    """struct(letter, rule) of the first rule whose letter is non-null; both null when none fires.

    Each rule's letter is tagged with its name (``letter + _TAG + name``, null when the letter is
    null), so one short-circuiting ``coalesce`` both picks the first rule and evaluates every rule
    at most once; the letter and the name are split off afterwards.
    """
    x = F.coalesce(*[F.concat(letter, F.lit(_TAG + name)) for name, letter in rules])
    return F.struct(nonempty_or_null(F.substring_index(x, _TAG, 1)).alias("letter"),
                    F.substring_index(x, _TAG, -1).alias("rule"))


def _by_letter(test: Callable[[str], Column]) -> Column:
    """Try A, then B, C and D, returning the first letter whose test holds."""
    out = _null_str()
    for letter in reversed(LETTERS):
        out = F.when(test(letter), F.lit(letter)).otherwise(out)
    return out


def _group(text: Column, pattern: str, group: int = 1, upper: bool = False) -> Column:
    got = nonempty_or_null(F.regexp_extract(text, pattern, group))
    return F.upper(got) if upper else got


def _contains_any(text: Column, needles: list[str]) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | text.contains(n)
    return cond


def _leading_capital(t: Column) -> Column:
    head = F.substring(t, 1, 1)
    return F.when(head.isin(*LETTERS), head)


def first_letter_rules(t: Column) -> list[Rule]:
    return [("first_letter", _group(t, "([ABCD])"))]


def ascii_rules(t: Column) -> list[Rule]:
    low = F.lower(t)
    phrases = ["answer is {}", "answer: {}", "select {}", "choose {}", "option {}"]
    return [
        ("leading", _leading_capital(t)),
        ("leading_option", _group(t, r"^Option ([ABCD])")),
        ("phrase", _by_letter(lambda L: _contains_any(low, [p.format(L.lower()) for p in phrases]))),
        ("first_capital", _group(t, "([ABCD])")),
    ]


def head10_rules(t: Column) -> list[Rule]:
    return [
        ("head", _group(F.substring(t, 1, 10), "([ABCD])")),
        ("answer_colon", _by_letter(lambda L: _contains_any(t, [f"Answer: {L}", f"answer: {L}"]))),
    ]


def zh_basic_rules(t: Column) -> list[Rule]:
    return [
        ("leading", _leading_capital(t)),
        ("phrase", _by_letter(lambda L: _contains_any(t, [f"答案是{L}", f"答案為{L}", f"選{L}"]))),
        ("first_capital", _group(t, "([ABCD])")),
    ]


def zh_last_rules(t: Column) -> list[Rule]:
    return [
        ("leading", _leading_capital(t)),
        ("answer_marker", _group(t, r"(?U)答案[：:]\s*([ABCD])")),
        ("choose", _group(t, r"(?U)選擇\s*([ABCD])")),
        ("last_capital", _group(t, r"(?s)^.*([ABCD])")),
    ]


def zh_loose_rules(t: Column) -> list[Rule]:
    flags = "(?iU)"
    return [
        ("answer_marker", _group(t, flags + r"答案[：:]\s*([a-d])", upper=True)),
        ("choose", _group(t, flags + r"選擇\s*([a-d])", upper=True)),
        ("answer_is", _group(t, flags + r"答案是\s*([a-d])", upper=True)),
        ("leading", _group(t, flags + r"^([a-d])", upper=True)),
        ("stop", _group(t, flags + r"([a-d])\s*[。.]", upper=True)),
        ("option", _group(t, flags + r"選項\s*([a-d])", upper=True)),
        ("correct", _group(t, flags + r"([a-d])\s*是正確的", upper=True)),
        ("first", _group(t, flags + r"([a-d])", upper=True)),
    ]


def zh_reasoning_rules(r: Column) -> list[Rule]:
    """Chinese answer phrases in priority order, then a letter by its position."""
    colon, maybe, gap = "[:：]", "[:：]?", r"\s*"
    # What stands before the letter. '.*' stays on its line, where the last fitting phrase counts.
    leads = {
        "final_answer": "最終答案" + colon, "answer_marker": "答案" + colon, "choose_marker": "選擇" + colon,
        "therefore_answer": "因此答案是" + maybe, "so_answer": "所以答案是" + maybe, "my_answer": "我的答案是" + maybe,
        "analysis_answer": "綜合分析.*答案是" + maybe, "therefore_choose": "因此選擇", "so_choose": "所以選擇",
        "overall_choose": "綜合以上.*選擇", "based_on_analysis": "基於以上分析.*", "conclusion": "結論是",
        "leading": "^",
    }
    rules = [(name, _group(r, f"(?dU){lead}{'' if lead.endswith('析.*') else gap}([ABCD])")) for name, lead in leads.items()]
    alone = r"(?<![\p{L}\p{M}\p{N}_])([ABCD])(?![\p{L}\p{M}\p{N}_])"
    return [*rules, ("last_standalone", _group(r, f"(?s)^.*{alone}")),
            ("last_option_ref", _group(r, r"(?sU)^.*選項\s*([ABCD])")), ("first_capital", _group(r, "([ABCD])"))]


PROFILES: dict[str, Callable[[Column], list[Rule]]] = {
    "ascii": ascii_rules,
    "head10": head10_rules,
    "zh_basic": zh_basic_rules,
    "first_letter": first_letter_rules,
    "zh_last": zh_last_rules,
    "zh_reasoning": zh_reasoning_rules,
    "zh_loose": zh_loose_rules,
}


def _stripped(response: Column) -> Column:
    return strip_ws(empty_if_null(response))


# The text each profile's rules read, prepared once from the raw reply.
PROFILE_TEXT: dict[str, Callable[[Column], Column]] = {
    "cascade": words,
    "ascii": lambda r: strip_ws(F.regexp_replace(empty_if_null(r), r"[^\x00-\x7F]", "")),
    "head10": _stripped,
    "zh_basic": _stripped,
    "first_letter": lambda r: F.upper(empty_if_null(r)),
    "zh_last": _stripped,
    "zh_reasoning": empty_if_null,
    "zh_loose": _stripped,
}


def profile_text(response, profile: str) -> Column:
    """The prepared text the rules of ``profile`` read (see :func:`letter_from_text`)."""
    return PROFILE_TEXT[profile](col_of(response))


def letter_from_text(text, profile: str) -> Column:
    """struct(letter, rule) from text already prepared by :func:`profile_text`.

    DataFrame jobs project the prepared text as a column first, so the white-space stripping
    and case folding run once per reply instead of once per rule.
    """
    return settled_letter(text) if profile == "cascade" else _first(PROFILES[profile](col_of(text)))


def extract_letter(response, profile: str) -> Column:
    """struct(letter, rule) for one reply under ``profile``; both fields null when nothing fires.

    The cascade profile names the two ways it finds nothing: ``EMPTY_RESPONSE`` for blank text and
    ``NO_OPTION_FOUND`` otherwise, each with a null letter.
    """
    return letter_from_text(profile_text(response, profile), profile)
