"""Table loading and file sources and sinks."""

from mcqspark.sources.tables import read_table

__all__ = ["read_table"]
