"""A live table of what inference runs did per hour, whatever order their replies arrive in.

A reply may come days late, be delivered twice, or turn an item's first success into a later one. So
the stream keeps the calls of every item as state and publishes changes: how much an hour's counts
rise or fall. The table is their sum at any time, and nothing is ever too late to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Neighbouring items that share one entry of state, so that Python is called per block and not per item.
BLOCK = 512

CALL = ["item_id", "sample_no", "attempt"]
COUNTS = ["n_calls", "n_failed", "n_done"]
#: What the state holds of each call, with types in Spark and in pandas.
FIELDS = ["item_id", "sample_no", "attempt", "reply_id", "micros", "failed"]
STATE = ("item_id array<long>, sample_no array<int>, attempt array<int>, reply_id array<long>, micros array<long>, "
         "failed array<boolean>")
TYPES = dict.fromkeys(FIELDS[:-1], "int64") | {"failed": "bool"}
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def hourly_counts(calls: pd.DataFrame) -> pd.DataFrame:
    """Calls, failures and items first finished per hour, of calls that are each listed once."""
    hour = calls["micros"] // 3_600_000_000
    done = calls[~calls["failed"]].groupby(["item_id", "sample_no"])["micros"].min() // 3_600_000_000
    return pd.DataFrame({"n_calls": hour.value_counts(), "n_failed": hour[calls["failed"]].value_counts(),
                         "n_done": done.value_counts()}).fillna(0).astype("int64")


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new replies of a run to a block of items change in each hour's counts."""
    old = pd.DataFrame(dict(zip(FIELDS, state.get if state.exists else [[]] * len(FIELDS)))).astype(TYPES)
    calls = pd.concat([old, *[b[FIELDS] for b in batches]]).astype(TYPES)
    calls = calls.sort_values("reply_id").drop_duplicates(CALL)
    state.update(tuple(calls[f].tolist() for f in FIELDS))
    change = hourly_counts(calls).sub(hourly_counts(old), fill_value=0).astype("int64")
    change = change[(change != 0).any(axis=1)].rename_axis("hour_no").reset_index()
    yield change.assign(run_id=key[0], block=key[1])[["run_id", "block", "hour_no", *COUNTS]]


def start_monitor(replies: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's changes to ``table``; read them with :func:`current_hours`."""
    calls = replies.select("run_id", F.floor(F.col("item_id") / BLOCK).alias("block"), *CALL, "reply_id",
                           F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, finished_at)").alias("micros"),
                           F.col("error").isNotNull().alias("failed"))
    changes = calls.groupBy("run_id", "block").applyInPandasWithState(
        _changes, "run_id string, block long, hour_no long, n_calls long, n_failed long, n_done long", STATE, "update",
        GroupStateTimeout.NoTimeout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    w = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_hours(changes: DataFrame) -> DataFrame:
    """Per run and hour with a finished call: the counts as they stand, and items done until then.

    A micro-batch that ran again after a failure has published the same changes twice; they count once.
    """
    hours = changes.distinct().groupBy("run_id", "hour_no").agg(*[F.sum(c).alias(c) for c in COUNTS]).where("n_calls > 0")
    before = Window.partitionBy("run_id").orderBy("hour_no").rowsBetween(Window.unboundedPreceding, 0)  # One row per hour.
    return hours.select("run_id", F.expr(f"timestampadd(HOUR, hour_no, {_EPOCH})").alias("hour"), *COUNTS,
                        F.sum("n_done").over(before).alias("cum_done"))
