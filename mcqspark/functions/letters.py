"""Answer letters: first letter, label repair and valid-letter tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mcqspark.functions.text import col_of, nonempty_or_null

LETTERS = ["A", "B", "C", "D"]


def is_letter(c) -> Column:
    """True when the value is exactly one capital A-D (null gives false)."""
    return F.coalesce(col_of(c).isin(*LETTERS), F.lit(False))


def first_letter(c) -> Column:
    """The first A-D by position in the upper-cased text, or null."""
    return nonempty_or_null(F.regexp_extract(F.upper(col_of(c)), "[ABCD]", 0))


def repaired_letter(c) -> Column:
    """The alphabetically first of A-D that the upper-cased label contains, or null."""
    up = F.upper(col_of(c))
    out = F.lit(None).cast("string")
    for letter in reversed(LETTERS):
        out = F.when(up.contains(letter), F.lit(letter)).otherwise(out)
    return out


def distinct_letters(c) -> Column:
    """How many distinct letters of A-D the upper-cased label contains."""
    up = F.upper(col_of(c))
    total = F.lit(0)
    for letter in LETTERS:
        total = total + F.when(up.contains(letter), 1).otherwise(0)
    return total
