"""Text helpers: Unicode white space, null handling and code-point lengths."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, Ogham space mark, the spaces U+2000-U+200A,
# line separator, paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space. Spark's plain trim() only removes the ASCII space.
WHITESPACE = ("\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")

# Regular-expression class for one white-space character; (?U) makes Java's \s Unicode-aware.
WS_RUN = r"(?U)\s+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def strip_ws(c) -> Column:
    """Remove Unicode white space from both ends (null stays null)."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def collapse_ws(c) -> Column:
    """Replace every run of Unicode white space with one space."""
    return F.regexp_replace(col_of(c), WS_RUN, " ")


def empty_if_null(c) -> Column:
    return F.coalesce(col_of(c), F.lit(""))


def nonempty_or_null(c) -> Column:
    """``regexp_extract`` returns '' when nothing matches; turn that into null."""
    return F.nullif(col_of(c), F.lit(""))


def cut(c, n: int, suffix: str = "...") -> Column:
    """Keep the first ``n`` code points and add ``suffix`` only when text was cut."""
    c = col_of(c)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit(suffix))).otherwise(c)


def first_chars(c, n: int) -> Column:
    return F.substring(col_of(c), 1, n)
