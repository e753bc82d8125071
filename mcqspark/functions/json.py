"""Strict JSON tests as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing else but white space.

    Spark's JSON functions read a valid beginning and ignore what follows. Between brackets the text
    has to be a whole array, of one element.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(wrapped) == 1) & text.rlike(r"^\s*\{"), F.lit(False))
