"""Tokenising training examples and packing them into length-grouped, padded batches.

The tokenizer is supplied: any object with ``encode_batch(texts) -> list[list[int]]``. It runs
inside an Arrow UDF (created once per Python worker, called for a few rows at a time), because
tokenizers are Python or native libraries with no Spark SQL equivalent. Masks, labels and padding
are native array expressions around it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from mcqspark.functions.hashing import seeded_hash
from mcqspark.session import materialize

IGNORE_INDEX = -100
# Texts handed to a tokenizer at once: its ids are Python objects, ten times as large as in an Arrow array.
TEXTS_PER_CALL = 200


class CodepointTokenizer:
    """Each Unicode code point is one token whose id is the code point: a dependency-free tokenizer
    for pipelines and checks where exact token ids from a model vocabulary are not needed."""

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        return [[ord(ch) for ch in t] for t in texts]


def token_ids(tokenizer_factory: Callable[[], object], columns: Mapping[str, int]) -> Column:
    """struct with the token ids of each of ``columns``, cut to the length given for it (null text: none).

    One Arrow UDF serves all columns, as Spark runs a Python worker per task for each such UDF. It hands
    its results on after a few rows, so a worker's memory doesn't depend on the size of its batches.
    """
    fields = StructType([StructField(c, ArrayType(IntegerType())) for c in columns])

    @arrow_udf(fields)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tokenizer_factory()
        for texts in batches:
            for start in range(0, len(texts), TEXTS_PER_CALL):
                few = texts.slice(start, TEXTS_PER_CALL).flatten()
                ids = [tokenizer.encode_batch([t or "" for t in column.to_pylist()]) for column in few]
                yield pa.StructArray.from_arrays([pa.array([i[:n] for i in column], pa.list_(pa.int32()))
                                                  for column, n in zip(ids, columns.values())], names=list(columns))

    return encode(F.struct(*columns))


def truncated_concat(prompt_ids: Column, target_ids: Column, max_prompt: int, max_target: int) -> Column:
    """struct(input_ids, attention_mask, labels): prompt and target truncated separately."""
    p = F.slice(prompt_ids, 1, max_prompt)
    t = F.slice(target_ids, 1, max_target)
    ids = F.concat(p, t)
    return F.struct(ids.alias("input_ids"),
                    F.array_repeat(F.lit(1), F.size(ids)).alias("attention_mask"),
                    F.concat(F.array_repeat(F.lit(IGNORE_INDEX), F.size(p)), t).alias("labels"))


def tokenize_examples(df: DataFrame, tokenizer_factory: Callable[[], object] = CodepointTokenizer,
                      max_prompt: int = 512, max_target: int = 48,
                      prompt: str = "prompt_text", target: str = "target_text") -> DataFrame:
    """Token ids, mask and labels (-100 over the prompt) for prompt/target text pairs."""
    out = (df.withColumn("_ids", token_ids(tokenizer_factory, {prompt: max_prompt, target: max_target}))
             .withColumn("_e", truncated_concat(F.col("_ids")[prompt], F.col("_ids")[target], max_prompt, max_target)))
    return out.select("*", "_e.*").drop("_ids", "_e")


def tokenize_pairs(df: DataFrame, tokenizer_factory: Callable[[], object] = CodepointTokenizer,
                   max_length: int = 512, cols=("prompt", "chosen", "rejected")) -> DataFrame:
    """Each text column tokenised independently: ``<col>_ids`` and ``<col>_mask``."""
    out = df.withColumn("_ids", token_ids(tokenizer_factory, dict.fromkeys(cols, max_length)))
    for c in cols:
        ids = F.col("_ids")[c]
        out = out.withColumn(f"{c}_ids", ids).withColumn(f"{c}_mask", F.array_repeat(F.lit(1), F.size(ids)))
    return out.drop("_ids")


def length_batches(df: DataFrame, batch_size: int = 8, multiple: int = 8, key: str = "row_id",
                   seed=42, bits: int = 12, pad_id: int = 0, pad_left: bool = False) -> DataFrame:
    """Group examples of similar length into batches of ``batch_size`` and pad each batch to its
    longest member rounded up to ``multiple``, on the right or, with ``pad_left``, on the left.

    Examples are ranked by (length, seeded hash); consecutive ranks form a batch. The rank is
    distributed: counts per (length, hash bucket) form a small table whose running sum gives each
    bucket's offset, so no task has to sort the whole table, and a length shared by a third of the
    rows is still spread over 2^bits buckets.

    A batch's longest member is its last one, since ranks follow length. That is the row's own
    length unless a longer length starts inside the batch, so the batch maxima come from a table
    with one row per distinct length (the batch where each length starts), which is bounded by
    the token budgets and broadcast, instead of an aggregation over all examples joined back.

    The input is read twice (bucket counts, ranks) and usually comes out of a tokenizer UDF, so it
    is written once below the shared checkpoint folder first; the UDF then runs once per example.
    """
    df = materialize(df, "length_batches")
    d = (df.withColumn("_len", F.size("input_ids"))
           .withColumn("_h", seeded_hash(seed, key))
           .withColumn("_b", F.shiftright("_h", 60 - bits)))
    counts = d.groupBy("_len", "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_len", "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    starts = (offsets.groupBy("_len").agg(F.min("_off").alias("_start"))
                     .select(F.floor(F.col("_start") / batch_size).cast("bigint").alias("batch_no"), "_len")
                     .groupBy("batch_no").agg(F.max("_len").alias("_starting")))
    local = Window.partitionBy("_len", "_b").orderBy("_h", key)
    ranked = (d.join(offsets, ["_len", "_b"])
                .withColumn("_rank", F.col("_off") + F.row_number().over(local) - 1)
                .withColumn("batch_no", F.floor(F.col("_rank") / batch_size).cast("bigint")))
    longest = F.greatest(F.col("_len"), F.coalesce(F.col("_starting"), F.col("_len")))
    padded_len = (F.ceil(longest / multiple) * multiple).cast("int")
    out = ranked.join(F.broadcast(starts), "batch_no", "left").withColumn("padded_len", padded_len)
    pad = F.col("padded_len") - F.col("_len")

    def padded(column: str, value: int) -> Column:
        parts = [F.col(column), F.array_repeat(F.lit(value), pad)]
        return F.concat(*(reversed(parts) if pad_left else parts))

    return (out.withColumns({"input_ids": padded("input_ids", pad_id), "attention_mask": padded("attention_mask", 0),
                             "labels": padded("labels", IGNORE_INDEX)})
               .drop("_len", "_h", "_b", "_off", "_rank", "_starting"))


def budget_report(lengths: DataFrame, models: DataFrame) -> DataFrame:
    """Per model: examples, and how many a model's prompt and target token budgets would cut.

    ``lengths`` has one row per example and dialect: ``dialect``, ``prompt_tokens`` and
    ``target_tokens``. ``models`` is the model catalogue (``model_name``, ``dialect``,
    ``max_prompt_tokens``, ``max_target_tokens``). The lengths are first counted per (dialect,
    prompt length, target length), a table bounded by the distinct lengths whatever the number of
    examples, and only that histogram meets the catalogue.
    """
    hist = lengths.groupBy("dialect", "prompt_tokens", "target_tokens").agg(F.count(F.lit(1)).alias("_c"))
    over_p = F.col("prompt_tokens") > F.col("max_prompt_tokens")
    over_t = F.col("target_tokens") > F.col("max_target_tokens")
    counted = (models.select("model_name", "dialect", "max_prompt_tokens", "max_target_tokens")
                     .join(hist, "dialect", "left")
                     .groupBy("model_name", "dialect", "max_prompt_tokens", "max_target_tokens")
                     .agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("n_examples"),
                          F.coalesce(F.sum(F.when(over_p, F.col("_c"))), F.lit(0)).alias("n_prompt_cut"),
                          F.coalesce(F.sum(F.when(over_t, F.col("_c"))), F.lit(0)).alias("n_target_cut"),
                          F.coalesce(F.sum(F.when(over_p | over_t, F.col("_c"))), F.lit(0)).alias("n_cut"),
                          F.max("prompt_tokens").alias("longest_prompt"),
                          F.max("target_tokens").alias("longest_target")))
    share = F.try_divide(F.col("n_cut").cast("double"), F.col("n_examples").cast("double"))
    return counted.withColumn("share_cut", F.coalesce(share, F.lit(0.0)))
