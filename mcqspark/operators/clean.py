"""Cleaning a question bank: column resolution, incomplete rows, label repair, short text, dedup.

The full cleaning job tags every row with the first rule it fails in one narrow pass, so the
per-step report and the cleaned table come from the same plan without re-running each filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mcqspark.functions.letters import distinct_letters, is_letter, repaired_letter
from mcqspark.functions.text import strip_ws
from mcqspark.operators.common import keep_first

OPTIONS = ["option_a", "option_b", "option_c", "option_d"]
TEXT_FIELDS = ["question"] + OPTIONS
CONTENT_FIELDS = ["question"] + OPTIONS + ["answer", "reasoning"]

# Accepted header names per canonical column, first match wins: English, Traditional and
# Simplified Chinese headers used by question-bank files.
DEFAULT_ALIASES: dict[str, list[str]] = {
    "id": ["ID", "id", "Id"],
    "question": ["題目", "question", "Question", "问题"],
    "option_a": ["選項A", "option_A", "Option A", "选项A", "option_a"],
    "option_b": ["選項B", "option_B", "Option B", "选项B", "option_b"],
    "option_c": ["選項C", "option_C", "Option C", "选项C", "option_c"],
    "option_d": ["選項D", "option_D", "Option D", "选项D", "option_d"],
    "answer": ["正確答案", "answer", "Answer", "答案", "正确答案", "correct_answer"],
    "reasoning": ["推理正確答案", "reasoning", "Reasoning", "推理", "推理过程", "reasoning_answer"],
}
REQUIRED_COLUMNS = ["question"] + OPTIONS


class MissingColumnError(ValueError):
    """A required canonical column has no matching header."""


def resolve_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]] | None = None,
                    required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rename aliased headers to canonical names; unmatched columns pass through.

    A missing required column raises ``MissingColumnError``. Missing ``answer`` or ``reasoning``
    columns become null columns, so a test set (no answers) flows through the same jobs.
    """
    aliases = DEFAULT_ALIASES if aliases is None else aliases
    present = list(df.columns)
    chosen: dict[str, str] = {}
    for canon, names in aliases.items():
        for name in names:
            if name in present:
                chosen[canon] = name
                break
    missing = [c for c in required if c not in chosen]
    if missing:
        raise MissingColumnError(f"missing required columns: {missing}; headers are {present}")
    used = set(chosen.values())
    out = []
    for c in present:
        if c in used:
            canon = next(k for k, v in chosen.items() if v == c)
            out.append(F.col(f"`{c}`").alias(canon))
        elif c not in chosen:
            out.append(F.col(f"`{c}`"))
    for canon in ("answer", "reasoning"):
        if canon not in chosen and canon not in present:
            out.append(F.lit(None).cast("string").alias(canon))
    return df.select(*out)


def all_content_null(fields: Sequence[str] = CONTENT_FIELDS):
    cond = F.lit(True)
    for c in fields:
        cond = cond & F.col(c).isNull()
    return cond


def any_null(fields: Sequence[str]):
    cond = F.lit(False)
    for c in fields:
        cond = cond | F.col(c).isNull()
    return cond


def drop_incomplete(df: DataFrame, required: Sequence[str] = ("question", "answer")) -> DataFrame:
    """Drop rows whose content columns are all null, then rows missing a required column."""
    return df.filter(~all_content_null()).filter(~any_null(required))


def fill_and_strip(df: DataFrame, cols: Sequence[str] = TEXT_FIELDS, fill: str = "") -> DataFrame:
    """Null text becomes ``fill``; Unicode white space is stripped from both ends."""
    return df.withColumns({c: strip_ws(F.coalesce(F.col(c), F.lit(fill))) for c in cols})


def repair_answers(df: DataFrame, col: str = "answer") -> DataFrame:
    """Keep the alphabetically first of A-D the upper-cased label contains; drop labels with none."""
    return (df.withColumn("raw_answer", F.col(col))
              .withColumn("ambiguous", distinct_letters(col) > 1)
              .withColumn(col, repaired_letter(col))
              .filter(F.col(col).isNotNull()))


def keep_valid_answers(df: DataFrame, col: str = "answer") -> DataFrame:
    """Keep rows whose label is exactly A, B, C or D, with no repair."""
    return df.filter(is_letter(col))


def short_text(cols: Sequence[str] = TEXT_FIELDS, min_len: int = 3):
    """True when any of ``cols`` is null or shorter than ``min_len`` code points (before stripping)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull() | (F.length(c) < min_len)
    return cond


def drop_short_text(df: DataFrame, cols: Sequence[str] = TEXT_FIELDS, min_len: int = 3) -> DataFrame:
    """Drop rows with a null or short field, measured before stripping; strip the survivors."""
    return df.filter(~short_text(cols, min_len)).withColumns({c: strip_ws(c) for c in cols})


def dedup_rows(df: DataFrame, cols: Sequence[str], order: str = "row_id",
               count_as: str | None = None) -> DataFrame:
    """Remove rows equal on every column of ``cols`` (null equals null), keeping the first by ``order``."""
    return keep_first(df, cols, order, count_as=count_as)


def dedup_questions(df: DataFrame, key: str = "question", order: str = "row_id") -> DataFrame:
    """One row per exact question text: the first by ``order`` whatever its label.

    Adds ``n_rows`` (group size) and ``n_answers`` (distinct non-null answers in the group).
    """
    base = df.filter(F.col(key).isNotNull())
    first = keep_first(base.select(key, order, "answer"), [key], order, count_as="n_rows")
    answers = (base.select(key, "answer").filter(F.col("answer").isNotNull()).distinct()
                   .groupBy(key).agg(F.count(F.lit(1)).alias("n_answers")))
    return (first.join(answers, key, "left")
                 .withColumn("n_answers", F.coalesce("n_answers", F.lit(0)).cast("bigint")))


# Steps of the cleaning job, in order; each row is tagged with the first step that removes it.
CLEANING_STEPS = ["drop_all_null", "drop_missing", "repair_answer", "short_text"]


def tag_cleaning(df: DataFrame, min_len: int = 3) -> DataFrame:
    """Add ``drop_reason`` (the first failing cleaning rule, or null) and the repaired answer.

    The repaired label replaces ``answer`` on rows that pass; question and options are stripped.
    """
    repaired = repaired_letter("answer")
    reason = (F.when(all_content_null(), "drop_all_null")
               .when(any_null(TEXT_FIELDS + ["answer"]), "drop_missing")
               .when(repaired.isNull(), "repair_answer")
               .when(short_text(TEXT_FIELDS, min_len), "short_text"))
    return (df.withColumn("drop_reason", reason)
              .withColumn("answer", F.when(F.col("drop_reason").isNull(), repaired)
                                     .otherwise(F.col("answer")))
              .withColumns({c: F.when(F.col("drop_reason").isNull(), strip_ws(c)).otherwise(F.col(c))
                            for c in TEXT_FIELDS}))


def clean_bank(df: DataFrame, min_len: int = 3, order: str = "row_id") -> DataFrame:
    """Clean a bank: drop empty and incomplete rows, repair labels, drop short text, dedup rows.

    Dedup compares question, options, repaired answer and reasoning (after stripping) and keeps
    the row with the smallest ``order``; other columns come from that row.
    """
    passed = tag_cleaning(df, min_len).filter(F.col("drop_reason").isNull()).drop("drop_reason")
    return keep_first(passed, CONTENT_FIELDS, order)


def cleaning_report(df: DataFrame, min_len: int = 3, order: str = "row_id") -> DataFrame:
    """Rows removed and left after each cleaning step, with retention against the input count."""
    tagged = tag_cleaning(df, min_len)
    counts = tagged.agg(
        F.count(F.lit(1)).alias("n_input"),
        *[F.count_if(F.col("drop_reason") == s).alias(s) for s in CLEANING_STEPS])
    kept = keep_first(tagged.filter(F.col("drop_reason").isNull()).select(*CONTENT_FIELDS, order),
                      CONTENT_FIELDS, order).agg(F.count(F.lit(1)).alias("n_output"))
    one = counts.crossJoin(kept)
    n = F.col("n_input")
    removed_so_far = F.lit(0)
    rows = [("input", F.lit(0), n)]
    for s in CLEANING_STEPS:
        removed_so_far = removed_so_far + F.col(s)
        rows.append((s, F.col(s), n - removed_so_far))
    survivors = n - removed_so_far
    rows.append(("duplicate", survivors - F.col("n_output"), F.col("n_output")))
    rows.append(("output", F.lit(0), F.col("n_output")))
    structs = [F.struct(F.lit(i).alias("ord"), F.lit(name).alias("step"),
                        rem.cast("bigint").alias("rows_removed"), aft.cast("bigint").alias("rows_after"))
               for i, (name, rem, aft) in enumerate(rows)]
    return (one.select(n.alias("n_input"), F.explode(F.array(*structs)).alias("s"))
               .select("s.step", "s.rows_removed", "s.rows_after",
                       F.coalesce(F.try_divide(F.col("s.rows_after").cast("double"),
                                               F.col("n_input").cast("double")),
                                  F.lit(0.0)).alias("retention")))
