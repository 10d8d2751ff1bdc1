"""Event-time window assignment: tumbling, hopping and cumulating windows.

Windows are half-open ``[start, end)`` intervals aligned to the epoch and are
computed in epoch milliseconds with integer arithmetic, so they do not depend
on the session time zone and never lose precision.  ``window_time`` is the
window's last millisecond, ``end - 1 ms``.

Assignment copies a row once per window it belongs to.  For aggregates over
overlapping windows use :func:`sliced_counts`-style pre-aggregation instead:
aggregate per slice (the greatest common step) first, then expand the much
smaller slice table to windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def floor_to(ts_ms: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """``ts_ms`` floored to a multiple of ``size_ms`` (plus an offset)."""
    return ts_ms - F.pmod(ts_ms - F.lit(offset_ms), F.lit(size_ms))


def ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def ts_to_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def window_columns(start_ms: Column, end_ms: Column, with_time: bool = True) -> list[Column]:
    cols = [ms_to_ts(start_ms).alias("window_start"), ms_to_ts(end_ms).alias("window_end")]
    if with_time:
        cols.append(ms_to_ts(end_ms - F.lit(1)).alias("window_time"))
    return cols


def tumble(df: DataFrame, ts_ms: str, size_ms: int) -> DataFrame:
    """Add ``_ws`` / ``_we``: the tumbling window of every row (epoch ms)."""
    start = floor_to(F.col(ts_ms), size_ms)
    return df.withColumns({"_ws": start, "_we": start + F.lit(size_ms)})


def hop(df: DataFrame, ts_ms: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One copy of every row per hopping window containing it (``_ws`` / ``_we``).

    The windows are ``[s, s + size)`` for every ``s`` that is a multiple of
    ``slide`` with ``s <= ts < s + size``.
    """
    t = F.col(ts_ms)
    last = floor_to(t, slide_ms)
    first = floor_to(t - F.lit(size_ms), slide_ms) + F.lit(slide_ms)
    starts = F.sequence(first, last, F.lit(slide_ms).cast("bigint"))
    return (df.withColumn("_ws", F.explode(starts))
              .withColumn("_we", F.col("_ws") + F.lit(size_ms)))


def cumulate(df: DataFrame, ts_ms: str, step_ms: int, size_ms: int) -> DataFrame:
    """One copy per cumulating window ending after the row (``_ws`` / ``_we``).

    Windows share a start that is a multiple of ``size`` and end after
    ``k * step`` for ``k = 1 .. size / step``.
    """
    if size_ms % step_ms:
        raise ValueError("size must be a multiple of step")
    t = F.col(ts_ms)
    start = floor_to(t, size_ms)
    first_k = F.floor((t - start) / F.lit(step_ms)).cast("bigint") + F.lit(1)
    ks = F.sequence(first_k, F.lit(size_ms // step_ms).cast("bigint"))
    return (df.withColumn("_ws", start)
              .withColumn("_k", F.explode(ks))
              .withColumn("_we", F.col("_ws") + F.col("_k") * F.lit(step_ms))
              .drop("_k"))


def expand_slices_to_hops(sliced: DataFrame, slice_ms: int, size_ms: int, slide_ms: int) -> DataFrame:
    """Expand per-slice rows (``_ss`` = slice start) to the hopping windows covering them.

    Requires ``slice_ms`` to divide ``slide_ms`` and ``size_ms``; then a slice
    lies entirely inside or outside each window, and summing slice aggregates
    per window is exact.
    """
    if slide_ms % slice_ms or size_ms % slice_ms:
        raise ValueError("slice must divide slide and size")
    return hop(sliced, "_ss", size_ms, slide_ms)


def expand_slices_to_cumulates(sliced: DataFrame, step_ms: int, size_ms: int) -> DataFrame:
    """Expand per-step rows (``_ss`` = step start) to the cumulating windows covering them."""
    return cumulate(sliced, "_ss", step_ms, size_ms)
