"""From raw documents to balanced training shards.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is written before
the next stage reads it. ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mcqspark.llm.carried import pack, unpack
from mcqspark.llm.decontaminate import mark_benchmark_passages
from mcqspark.llm.near_dedup import drop_near_duplicates
from mcqspark.llm.quality import rate_quality
from mcqspark.llm.sharding import with_shard
from mcqspark.llm.source_mix import mix_documents
from mcqspark.session import materialize
from mcqspark.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without words, texts made of repetition and texts unlike trusted ones. Short texts stay."""
    rated = rate_quality(pack(docs, "doc_id", "text"), read_table(spark, folder, "labels"), min_words=1)
    return unpack(rated.where("kept"), docs.columns, "doc_id", "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share four fifths of their five-word runs with one that stays."""
    return drop_near_duplicates(docs, width=5, percent=80)


def keep_benchmarks_out(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    marked = mark_benchmark_passages(pack(docs, "doc_id", "text"), read_table(spark, folder, "benchmark"))
    return unpack(marked.where("size(leaked) = 0"), docs.columns, "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources closer to weights 3, 1, 2 by leaving out a tenth of all words, none repeated."""
    return mix_documents(docs, weights=(3, 1, 2), share=0.9, max_epochs=1)


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the ``shard`` of every document: eight contiguous runs of nearly equal size."""
    return with_shard(docs, shards=8)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmarks", keep_benchmarks_out),
    ("mix", mix_sources),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus_{name}")
    return docs
