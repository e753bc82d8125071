"""Answer extraction over every reply, one job per rule profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from mcqspark.functions.extract import PROFILE_DEFAULTS
from mcqspark.operators.evaluate import with_extraction
from mcqspark.plans.oracle_sql import WS_CLASS, strip_sql
from mcqspark.sources.tables import read_table


def extract_with_profile(spark: SparkSession, folder: str, profile: str) -> DataFrame:
    """Per reply: the extracted letter, the rule that fired and the submitted letter (with default)."""
    replies = read_table(spark, folder, "replies").select("reply_id", "response")
    out = with_extraction(replies, profile, default=PROFILE_DEFAULTS[profile])
    return out.select("reply_id", "predicted", "rule", "submitted")


def extract_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Nine-rule cascade over stripped, upper-cased replies; X when nothing is found."""
    return extract_with_profile(spark, folder, "cascade")


def extract_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """ASCII-only text: leading letter, leading 'Option L', phrases, then the first capital."""
    return extract_with_profile(spark, folder, "ascii")


def extract_head10(spark: SparkSession, folder: str) -> DataFrame:
    """The first capital among the first ten characters, then an 'Answer: L' phrase."""
    return extract_with_profile(spark, folder, "head10")


def extract_zh_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Leading letter, 答案是/答案為/選 phrases, then the first capital."""
    return extract_with_profile(spark, folder, "zh_basic")


def extract_first_letter(spark: SparkSession, folder: str) -> DataFrame:
    """The first A-D by position in the upper-cased reply; A when none."""
    out = extract_with_profile(spark, folder, "first_letter")
    return out.select("reply_id", "predicted", "submitted")


def extract_zh_last(spark: SparkSession, folder: str) -> DataFrame:
    """Chinese answer markers, falling back to the last capital letter; A when none."""
    return extract_with_profile(spark, folder, "zh_last")


def extract_zh_reasoning(spark: SparkSession, folder: str) -> DataFrame:
    """Chinese conclusion markers for reasoning replies in priority order; A when none."""
    return extract_with_profile(spark, folder, "zh_reasoning")


def extract_zh_loose(spark: SparkSession, folder: str) -> DataFrame:
    """Case-insensitive Chinese markers, a trailing stop form, then the first letter; A when none."""
    return extract_with_profile(spark, folder, "zh_loose")





def _first_rule_sql(rules: list[tuple[str, str]]) -> str:
    """CASE expressions (letter, rule) for ordered (rule, letter-expression) pairs."""
    letter = "CASE " + " ".join(f"WHEN ({expr}) IS NOT NULL THEN ({expr})" for _, expr in rules) + " END"
    rule = "CASE " + " ".join(f"WHEN ({expr}) IS NOT NULL THEN '{name}'" for name, expr in rules) + " END"
    return f"{letter} AS predicted, {rule} AS rule"


def _by_letter_sql(test: str) -> str:
    return "CASE " + " ".join(f"WHEN {test.format(L=L, l=L.lower())} THEN '{L}'" for L in "ABCD") + " END"


def _rx(text: str, pattern: str, group: int = 1) -> str:
    return f"nullif(regexp_extract({text}, '{pattern}', {group}), '')"


def _extraction_sql(t_expr: str, rules: list[tuple[str, str]], default: str) -> str:
    return f"""
SELECT reply_id, predicted, rule, coalesce(predicted, '{default}') AS submitted
FROM (SELECT reply_id, {_first_rule_sql(rules)} FROM (SELECT reply_id, {t_expr} AS t FROM replies))
"""


_STRIPPED = strip_sql("coalesce(response, '')")

EXTRACT_FIRST_LETTER_SQL = """
SELECT reply_id, nullif(regexp_extract(upper(coalesce(response, '')), '[ABCD]', 0), '') AS predicted,
       coalesce(nullif(regexp_extract(upper(coalesce(response, '')), '[ABCD]', 0), ''), 'A') AS submitted
FROM replies
"""

EXTRACT_ASCII_SQL = _extraction_sql(
    strip_sql("regexp_replace(coalesce(response, ''), '[^\\x00-\\x7F]', '', 'g')"),
    [("leading", "CASE WHEN substr(t, 1, 1) IN ('A', 'B', 'C', 'D') THEN substr(t, 1, 1) END"),
     ("leading_option", _rx("t", "^Option ([ABCD])")),
     ("phrase", _by_letter_sql("(contains(lower(t), 'answer is {l}') OR contains(lower(t), 'answer: {l}') "
                               "OR contains(lower(t), 'select {l}') OR contains(lower(t), 'choose {l}') "
                               "OR contains(lower(t), 'option {l}'))")),
     ("first_capital", _rx("t", "([ABCD])"))], "X")

EXTRACT_HEAD10_SQL = _extraction_sql(
    _STRIPPED,
    [("head", _rx("substr(t, 1, 10)", "([ABCD])")),
     ("answer_colon", _by_letter_sql("(contains(t, 'Answer: {L}') OR contains(t, 'answer: {L}'))"))], "X")

EXTRACT_ZH_BASIC_SQL = _extraction_sql(
    _STRIPPED,
    [("leading", "CASE WHEN substr(t, 1, 1) IN ('A', 'B', 'C', 'D') THEN substr(t, 1, 1) END"),
     ("phrase", _by_letter_sql("(contains(t, '答案是{L}') OR contains(t, '答案為{L}') OR contains(t, '選{L}'))")),
     ("first_capital", _rx("t", "([ABCD])"))], "X")

EXTRACT_ZH_LAST_SQL = _extraction_sql(
    _STRIPPED,
    [("leading", "CASE WHEN substr(t, 1, 1) IN ('A', 'B', 'C', 'D') THEN substr(t, 1, 1) END"),
     ("answer_marker", _rx("t", f"答案[：:]{WS_CLASS}*([ABCD])")),
     ("choose", _rx("t", f"選擇{WS_CLASS}*([ABCD])")),
     ("last_capital", _rx("t", "(?s)^.*([ABCD])"))], "A")

EXTRACT_ZH_LOOSE_SQL = _extraction_sql(
    _STRIPPED,
    [(name, f"upper({_rx('t', '(?i)' + pat)})") for name, pat in [
        ("answer_marker", f"答案[：:]{WS_CLASS}*([a-d])"),
        ("choose", f"選擇{WS_CLASS}*([a-d])"),
        ("answer_is", f"答案是{WS_CLASS}*([a-d])"),
        ("leading", "^([a-d])"),
        ("stop", f"([a-d]){WS_CLASS}*[。.]"),
        ("option", f"選項{WS_CLASS}*([a-d])"),
        ("correct", f"([a-d]){WS_CLASS}*是正確的"),
        ("first", "([a-d])")]], "A")
