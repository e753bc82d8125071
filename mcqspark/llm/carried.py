"""Taking a table's other columns past an operator, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(table: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others as one struct named ``carried``."""
    others = [F.col(f"`{c}`") for c in table.columns if c not in used]
    return table.select(*used, F.struct(F.lit(True).alias("_"), *others).alias("carried"))


def unpack(packed: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The ``columns`` of the table that :func:`pack` was given, in their order."""
    return packed.select(*[F.col(c) if c in used else F.col(f"carried.`{c}`").alias(c) for c in columns])
