"""Question-text normalisation: full-width folding, script conversion, white space."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from mcqspark.functions.text import col_of, collapse_ws, strip_ws

# Full-width forms U+FF01..U+FF5E fold to ASCII 0x21..0x7E (code point minus 0xFEE0); the
# ideographic space U+3000 becomes an ASCII space.
FULLWIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "\u3000"
HALFWIDTH = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)) + " "


def normalize_text(c, char_map: Mapping[str, str] | None = None) -> Column:
    """Fold full-width characters, map characters through ``char_map`` (for example Simplified to
    Traditional Chinese), collapse white space runs to one space and strip."""
    t = F.translate(col_of(c), FULLWIDTH, HALFWIDTH)
    if char_map:
        src = "".join(char_map.keys())
        dst = "".join(char_map[k] for k in char_map)
        t = F.translate(t, src, dst)
    return strip_ws(collapse_ws(t))
