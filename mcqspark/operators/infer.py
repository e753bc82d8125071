"""Batch inference against a supplied model or chat endpoint, and judge models.

A backend is any object with ``generate(prompts: list[str]) -> list[str]``, built on each worker
by a factory (so clients and model weights are created where they run). ``mapInPandas`` feeds it
Arrow batches; inside each task prompts go out ``batch_size`` at a time with retries and pacing,
and a batch that keeps failing is retried row by row so one bad prompt cannot sink its
neighbours. Failures keep their true ID with a null response and the error text.

Model calls are slow and not repeatable, and Spark may re-run a task. So results are written
once to a store and read back; a re-run skips IDs already stored (left anti join before any call),
which also resumes an interrupted run. Concurrency is the number of partitions; pacing is per
task, so the overall request rate is about ``partitions / min_interval``.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from mcqspark.functions.letters import first_letter


def _call_with_retries(backend, prompts: list[str], retries: int, min_interval: float,
                       clock: dict) -> tuple[list[str] | None, str | None, int]:
    err = None
    for attempt in range(1, retries + 1):
        wait = clock["last"] + min_interval - time.monotonic()
        if wait > 0:
            time.sleep(wait)
        clock["last"] = time.monotonic()
        try:
            out = backend.generate(prompts)
            if len(out) != len(prompts):
                raise ValueError(f"backend returned {len(out)} replies for {len(prompts)} prompts")
            return list(out), None, attempt
        except Exception as exc:  # the error text is kept per row
            err = f"{type(exc).__name__}: {exc}"
    return None, err, retries


def generate_responses(df: DataFrame, backend_factory: Callable[[], object], id_cols: Sequence[str] = ("item_id",),
                       prompt_col: str = "prompt", batch_size: int = 8, retries: int = 3,
                       min_interval: float = 0.0, concurrency: int | None = None) -> DataFrame:
    """Apply the backend to every prompt: id columns, response, error, attempts, finished_at."""
    ids = list(id_cols)
    src = df.select(*ids, prompt_col)
    if concurrency:
        src = src.repartition(concurrency)
    id_fields = [f for f in src.schema.fields if f.name in ids]
    schema = StructType(id_fields + [StructField("response", StringType()), StructField("error", StringType()),
                                     StructField("attempts", IntegerType()),
                                     StructField("finished_at", TimestampNTZType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = backend_factory()
        clock = {"last": 0.0}
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                prompts = chunk[prompt_col].fillna("").tolist()
                out, err, attempts = _call_with_retries(backend, prompts, retries, min_interval, clock)
                if out is not None:
                    responses, errors, tries = out, [None] * len(prompts), [attempts] * len(prompts)
                else:
                    responses, errors, tries = [], [], []
                    for p in prompts:
                        one, e1, a1 = _call_with_retries(backend, [p], retries, min_interval, clock)
                        responses.append(one[0] if one else None)
                        errors.append(e1)
                        tries.append(attempts + a1)
                now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                res = chunk[ids].copy()
                res["response"] = [r.strip() if isinstance(r, str) else None for r in responses]
                res["error"] = errors
                res["attempts"] = pd.array(tries, dtype="int32")
                res["finished_at"] = now
                yield res

    return src.mapInPandas(run, schema)


def generate_resumable(spark: SparkSession, df: DataFrame, backend_factory: Callable[[], object], store: str,
                       id_cols: Sequence[str] = ("item_id",), retry_failed: bool = False, **kwargs) -> DataFrame:
    """Answer only prompts whose IDs are not in ``store`` yet, append the results, return the store.

    With ``retry_failed`` stored failures are attempted again; the newest row per ID wins in
    :func:`latest_results`.
    """
    ids = list(id_cols)
    pending = df
    try:
        done = spark.read.parquet(store)
        if retry_failed:
            done = done.filter(F.col("error").isNull())
        pending = df.join(done.select(*ids).distinct(), ids, "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    generate_responses(pending, backend_factory, ids, **kwargs).write.mode("append").parquet(store)
    return spark.read.parquet(store)


def latest_results(results: DataFrame, id_cols: Sequence[str] = ("item_id",)) -> DataFrame:
    """One stored result per ID: a success if there is one, else the latest failure."""
    ids = list(id_cols)
    order = F.struct(F.col("error").isNull().alias("ok"), F.col("finished_at").alias("at"))
    value = F.struct(*[F.col(c) for c in results.columns if c not in ids])
    picked = results.groupBy(*ids).agg(F.max_by(value, order).alias("_v"))
    return picked.select(*ids, "_v.*")


DEFAULT_JUDGE_TEMPLATE = ("Read the reply below to a multiple-choice question and answer with one letter, "
                          "A, B, C or D, for the option it chose.\n\nReply:\n{response}")


def judge_answers(df: DataFrame, backend_factory: Callable[[], object], id_cols: Sequence[str] = ("reply_id",),
                  response_col: str = "response", template: str = DEFAULT_JUDGE_TEMPLATE,
                  default: str = "A", failed: str = "X", **kwargs) -> DataFrame:
    """A second model reduces each response to a letter: the first A-D in its reply, else
    ``default``; a call that fails after retries gives ``failed``."""
    from mcqspark.operators.examples import fill_template

    prompts = df.select(*id_cols, fill_template(template, {"response": F.coalesce(F.col(response_col), F.lit(""))})
                        .alias("prompt"))
    judged = generate_responses(prompts, backend_factory, id_cols, **kwargs)
    letter = first_letter("response")
    return judged.select(*id_cols, F.col("response").alias("judge_reply"), "error",
                         F.when(F.col("error").isNotNull(), F.lit(failed))
                          .otherwise(F.coalesce(letter, F.lit(default))).alias("answer"))
