"""Watermarks as ordinary columns, computed in arrival order.

A stream job's watermark is shared by every key: it is the largest event
time seen so far, less a delay.  We fix one meaning for it: **the watermark
advances after every row**, exactly as if rows were typed in one by one.
Each row then carries

* ``wm_before``: the watermark after the previous row (null for the first
  row and while no event time has been seen), and
* ``wm_after``: the watermark after this row.

All lateness decisions (on time, late but accepted, dropped) and all timer
firings are pure functions of these two columns, so stored event logs can be
audited and streams replayed with results that do not depend on batch sizes.

Flavours, in milliseconds:

* bounded out-of-orderness: ``max ts - delay - 1`` (the stream API form; the
  monotonic form is ``delay = 0``),
* declared: ``max ts - delay`` (the SQL ``WATERMARK FOR`` form, no extra 1 ms),
* punctuated: only marker rows move it, to ``ts - 1``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import BEFORE, UPTO, ScanAgg, ordered_scan

ARRIVAL = ("arrived_at", "seq")


def watermark_value(ts: Column, delay_ms: int = 0, extra_ms: int = 1,
                    marker: Column | None = None) -> Column:
    """The watermark a single row would allow on its own (null if it moves nothing)."""
    value = ts - F.lit(delay_ms + extra_ms)
    if marker is not None:
        value = F.when(marker, value)
    return value


def with_watermarks(df: DataFrame, ts: str | Column = "ts", delay_ms: int = 0,
                    extra_ms: int = 1, marker: Column | None = None,
                    order: Sequence[str] = ARRIVAL, n_slices: int | None = None,
                    before: str = "wm_before", after: str | None = "wm_after",
                    sliced: bool = False, tasks: int | None = None) -> DataFrame:
    """Add the shared watermark before and after every row, in ``order``.

    ``ts`` is event time in epoch milliseconds; a null ``ts`` (or a non-marker
    row for punctuated watermarks) leaves the watermark unchanged.  The
    output keeps the ``_slice`` column, so later scans in the same order can
    reuse it (``sliced=True``) without cutting and shuffling again.  ``tasks`` is
    passed on to :func:`eventide.operators.scan.ordered_scan`.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    value = watermark_value(ts_col, delay_ms, extra_ms, marker)
    aggs = [ScanAgg(before, "max", value, BEFORE)]
    if after:
        aggs.append(ScanAgg(after, "max", value, UPTO))
    return ordered_scan(df, list(order), aggs, n_slices=n_slices, sliced=sliced, tasks=tasks)


def epoch_ms_window(ts_ms: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start (epoch ms) of the epoch-aligned tumbling window holding ``ts_ms``."""
    return ts_ms - F.pmod(ts_ms - F.lit(offset_ms), F.lit(size_ms))


def lateness_class(wm_before: Column, window_end_ms: Column, lateness_ms: int = 0) -> Column:
    """'on_time', 'late' or 'dropped' for a row of the window ending at ``window_end_ms``.

    A window closes when the watermark reaches its last millisecond
    (``end - 1``).  A row is on time while the watermark before it is below
    that, accepted late until the watermark is ``lateness_ms`` beyond it, and
    dropped after.
    """
    last = window_end_ms - F.lit(1)
    return (F.when(wm_before.isNull() | (wm_before < last), F.lit("on_time"))
            .when(wm_before < last + F.lit(lateness_ms), F.lit("late"))
            .otherwise(F.lit("dropped")))


def is_kept(wm_before: Column, window_end_ms: Column) -> Column:
    """True when a row still counts for its window (no allowed lateness)."""
    return wm_before.isNull() | (wm_before < window_end_ms - F.lit(1))
