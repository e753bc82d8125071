"""Inference jobs: answer test items with a supplied backend, and judge replies with a second model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mcqspark.functions.letters import first_letter
from mcqspark.operators import examples as ex
from mcqspark.operators import infer
from mcqspark.session import scratch_dir
from mcqspark.sources.tables import read_table


def answer_test_items(spark: SparkSession, folder: str, backend_factory: Callable[[], object],
                      store: str | None = None, template: str = ex.DEFAULT_PROMPT, **kwargs) -> DataFrame:
    """Render every test item, answer it with the backend (resumable store), extract the letter."""
    items = read_table(spark, folder, "test_items")
    prompts = ex.render_prompts(items, template).select("item_id", "prompt")
    store = store or scratch_dir(spark, "responses")
    results = infer.latest_results(infer.generate_resumable(spark, prompts, backend_factory, store, **kwargs))
    return results.withColumn("predicted", first_letter("response"))


def judge_replies(spark: SparkSession, folder: str, backend_factory: Callable[[], object],
                  store: str | None = None, **kwargs) -> DataFrame:
    """Every reply with a response reduced to one letter by a judge model; results written once."""
    replies = read_table(spark, folder, "replies").filter(F.col("response").isNotNull())
    judged = infer.judge_answers(replies.select("reply_id", "response"), backend_factory, ("reply_id",), **kwargs)
    store = store or scratch_dir(spark, "judged")
    judged.write.parquet(store)
    return spark.read.parquet(store)
