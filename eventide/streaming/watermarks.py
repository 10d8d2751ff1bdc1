"""The exact per-row watermark on a stream.

Each micro-batch computes ``wm_before`` / ``wm_after`` for its rows with the
batch ordered scan, starting from the watermark the previous batch ended
with.  That carried value is a single number committed per batch id
together with the batch's output, so a retried batch reads the same carry
and a committed batch is never written twice.  Batches must arrive in
arrival order (for example one file per trigger, files written in arrival
order).
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.watermarks import with_watermarks
from eventide.streaming.loads import commit_attempt, committed_attempt

def _carry(spark, state: str, commits: str, batch_id: int):
    if batch_id == 0:
        return None
    attempt = committed_attempt(spark, commits, batch_id - 1)
    if attempt is None:
        return None
    row = spark.read.parquet(f"{state}/batch_id={batch_id - 1}/attempt={attempt}").first()
    return None if row is None else row["wm"]


def trace_batches(stream: DataFrame, out: str, state: str, checkpoint: str, ts: str = "ts",
                  delay_ms: int = 0, extra_ms: int = 1, order: tuple[str, ...] = ("arrived_at", "seq"),
                  trigger_available_now: bool = True,
                  shape: Callable[[DataFrame], DataFrame] | None = None):
    """Write every row of ``stream`` with its exact ``wm_before`` / ``wm_after`` under ``out``.

    ``shape`` turns each marked micro-batch into what is written (for
    example lateness classes counted per window); by default the rows
    themselves are written.  Read the result with
    :func:`eventide.streaming.loads.read_batches`.
    """
    commits = f"{checkpoint.rstrip('/')}/_commits"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if committed_attempt(spark, commits, batch_id) is not None:
            return
        carried = _carry(spark, state, commits, batch_id)
        marked = with_watermarks(batch, ts, delay_ms=delay_ms, extra_ms=extra_ms, order=order)
        if carried is not None:
            c = F.lit(carried).cast("bigint")
            marked = marked.withColumns({"wm_before": F.greatest(c, F.col("wm_before")),
                                         "wm_after": F.greatest(c, F.col("wm_after"))})
        marked = marked.drop("_slice").persist()
        attempt = uuid.uuid4().hex
        try:
            (shape(marked) if shape else marked).write.parquet(f"{out}/batch_id={batch_id}/attempt={attempt}")
            top = marked.agg(F.max("wm_after").alias("wm")).first()["wm"]
            ended = carried if top is None else (top if carried is None else max(top, carried))
            spark.createDataFrame([(ended,)], "wm bigint").coalesce(1).write.parquet(
                f"{state}/batch_id={batch_id}/attempt={attempt}")
        finally:
            marked.unpersist()
        commit_attempt(spark, commits, batch_id, attempt)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
