"""Replacing phrases of a table in text, the longest first, in one pass."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from mcqspark.functions.text import col_of

#: Wording that differs between Traditional and Simplified Chinese.
SCRIPT_PHRASES = {"網路": "网络", "網": "网", "情況": "情况", "哪一項": "哪一项", "項": "项"}


def _tree_pattern(tree: dict) -> str:
    """A regular expression for a tree of characters; it tries longer phrases before those they start with."""
    branches = [re.escape(letter) + _tree_pattern(below) for letter, below in sorted(tree.items()) if letter]
    if not branches:
        return ""
    return f"(?:{'|'.join(branches)}){'?' if '' in tree else ''}"


def replace_phrases(text, phrases: Mapping[str, str]) -> Column:
    """``text`` with every phrase replaced by its counterpart, reading from the left.

    Where several phrases start, the longest counts; replaced text is not read again. Null stays null.

    All phrases together form one tree by their characters, so a text is read once however many there
    are, and stretches without any phrase's first character are passed over at once.
    """
    if not phrases:
        return col_of(text)
    if "" in phrases:
        raise ValueError("a phrase may not be empty")
    tree: dict = {}
    for phrase in phrases:
        node = tree
        for letter in phrase:
            node = node.setdefault(letter, {})
        node[""] = {}
    heads = "".join(map(re.escape, sorted(tree)))
    parts = F.regexp_extract_all(col_of(text), F.lit(f"(?s){_tree_pattern(tree)}|[^{heads}]+|."), 0)
    table = F.create_map(*[F.lit(x) for pair in phrases.items() for x in pair])
    return F.array_join(F.transform(parts, lambda part: F.coalesce(F.try_element_at(table, part), part)), "")
