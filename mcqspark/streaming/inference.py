"""Streaming inference: answer prompts as they arrive and resume after a restart.

Each micro-batch of new prompt rows is answered with the supplied backend and appended to the
result store. The checkpoint records which input files were consumed, and the batch id is
written with the rows: a batch that ran again is stored twice, of which readers pick one row per
item, and finished input is never re-read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mcqspark.operators import infer


def start_inference(prompts: DataFrame, backend_factory: Callable[[], object], store: str, checkpoint: str,
                    id_cols=("item_id",), available_now: bool = True, **kwargs) -> StreamingQuery:
    """Append a reply per prompt to ``store``; a batch that ran again after a failure has two rows per
    prompt, of which ``infer.latest_results`` picks one."""

    def answer(batch: DataFrame, batch_id: int) -> None:
        out = infer.generate_responses(batch, backend_factory, id_cols, **kwargs)
        (out.withColumn("batch", F.lit(batch_id).cast("bigint"))
            .write.mode("append").parquet(store))

    w = prompts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
