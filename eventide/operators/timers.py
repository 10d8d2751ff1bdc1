"""Event-time timers, resolved from the shared watermark in arrival order.

A timer registered by a row fires at the first later row whose watermark
*advance* reaches it (the watermark grows after that row and is at or past
the timer).  Rows where the watermark grows ("advance rows") have strictly
increasing watermarks, so for a timer ``T`` set by row ``q``:

* it fires at the first advance row with a watermark >= ``T`` if the
  watermark after ``q`` is still below ``T``;
* otherwise it fires at the next advance row after ``q``, which is the first
  one with a watermark above that after ``q``.

Either way that is the first advance row at or past one value, so timers and
advance rows are merged once in the order of these values.  The merge is a
sliced scan: neither the shared watermark nor a hot key is ever processed in a
single task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import FROM, SLICE_COL, ScanAgg, ordered_scan
from eventide.operators.watermarks import with_watermarks

POS = ("arrived_at", "seq")


def with_advances(df: DataFrame, ts: str = "ts", delay_ms: int = 0, extra_ms: int = 1,
                  order: Sequence[str] = POS, tasks: int | None = None) -> DataFrame:
    """Rows with ``wm_before``, ``wm_after`` and ``_adv_from``: the position of the
    first row, from this one on, after which the watermark grew."""
    marked = with_watermarks(df, ts, delay_ms=delay_ms, extra_ms=extra_ms, order=order, tasks=tasks)
    adv = F.col("wm_after").isNotNull() & (
        F.col("wm_before").isNull() | (F.col("wm_after") > F.col("wm_before")))
    return ordered_scan(marked, list(order), [
        ScanAgg("_adv_from", "min", F.when(adv, F.struct(*order)), FROM)], sliced=True)


def fire_positions(rows: DataFrame, timer: Column, order: Sequence[str] = POS,
                   bounds: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """The rows that set a timer, with ``_timer`` and ``_fire``: the position (struct
    of ``order``) of the row whose watermark advance fires it; null when the input
    ends first.  ``rows`` must come from
    :func:`eventide.operators.watermarks.with_watermarks`.

    ``bounds`` is a cheap stand-in for timer and watermark values (such as the raw
    event-time column) used to cut the lookup into slices without computing
    ``rows`` twice.  ``tasks`` is passed on to :func:`eventide.operators.scan.ordered_scan`.
    """
    names = [c for c in rows.columns if c not in (SLICE_COL, "wm_before", "wm_after", "_timer")]
    sets, advance = F.lit(0), F.lit(1)
    advances = F.col("wm_after").isNotNull() & (
        F.col("wm_before").isNull() | (F.col("wm_after") > F.col("wm_before")))
    # every row asks, and the rows where the watermark grows also answer
    both = rows.withColumn("_timer", timer).withColumn("_kind", F.explode(F.array_compact(F.array(
        F.when(F.col("_timer").isNotNull(), sets), F.when(advances, advance)))))
    asks = F.col("_kind") == sets
    merged = both.select(
        "_kind", F.when(asks, F.greatest("_timer", F.col("wm_after") + 1)).otherwise(F.col("wm_after")).alias("_x"),
        F.when(~asks, F.struct(*order)).alias("_at"),
        *[F.when(asks, F.col(c)).alias(c) for c in (*names, "_timer")])
    fired = ordered_scan(merged, ["_x", "_kind"], [ScanAgg("_fire", "min", F.col("_at"), FROM)], bounds=bounds, tasks=tasks)
    return fired.where(asks).select(*names, "_timer", "_fire")
