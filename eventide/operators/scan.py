"""Running aggregates in a global or per-key order, without one-task windows.

Many results depend on the order in which rows reached a job: a watermark is
the running maximum of event time over *all* earlier rows, a rolling fold is
a running sum over a key's earlier rows, an as-of join carries the latest
earlier version forward.  A plain ``Window.orderBy(...)`` without a partition
key moves every row into one task, and a window partitioned by a hot key
moves a third of the data into one task.

``ordered_scan`` instead cuts the order into *slices*: contiguous ranges of
the leading order column, chosen from its approximate quantiles so that each
slice holds about the same number of rows.  It then

1. computes the running aggregate inside each (key, slice) with a window
   partitioned by key and slice (balanced tasks, also for hot keys),
2. aggregates each (key, slice) to one row and runs the same aggregate over
   the slices of a key (a table with at most keys x slices rows), and
3. joins that carry back and combines it with the in-slice result.

The number of tasks is that of Spark's shuffle partitions.  For inputs of any
length, pass ``tasks`` from :func:`tasks_for`: each task then gets about
``TASK_ROWS`` rows, so its memory does not grow with the input.

Only decomposable aggregates are allowed (max, min, sum, count), which is
what makes step 2 exact.  The windows have already placed the rows by key and
slice, so the carry joins them where they are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_COL = "_slice"

# The frames a scan can produce, relative to the current row in scan order.
BEFORE = "before"   # all earlier rows
UPTO = "upto"       # all earlier rows and the current one
AFTER = "after"     # all later rows
FROM = "from"       # the current row and all later rows

#: Rows of a task, on average, where the number of tasks follows that of the rows.
TASK_ROWS = 1 << 19

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}


@dataclass(frozen=True)
class ScanAgg:
    """One output column of a scan: ``func(value)`` over a frame."""

    name: str
    func: str
    value: Column
    frame: str = UPTO


def default_slices(spark) -> int:
    """Slices per scan: a few per shuffle partition, so that tasks stay busy."""
    return max(8, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def tasks_for(df: DataFrame) -> int | None:
    """Tasks that ``df`` needs at ``TASK_ROWS`` rows each; None if Spark's shuffle partitions are enough."""
    tasks = math.ceil(df.count() / TASK_ROWS)
    return tasks if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def spread(df: DataFrame, tasks: int | None, *cols: str) -> DataFrame:
    """Rows with equal ``cols`` placed together, in so many ``tasks`` or, if None, as Spark is set."""
    return df.repartition(tasks, *cols) if tasks else df.repartition(*cols)


def _numeric(col: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(col.cast("timestamp")).cast("double")
    return col.cast("double")


def add_slices(df: DataFrame, lead: str, n_slices: int | None = None,
               bounds: DataFrame | None = None) -> DataFrame:
    """Add ``_slice``: a dense, order-preserving bucket of column ``lead``.

    Bucket bounds are approximate quantiles of ``lead``; rows with equal
    ``lead`` always share a slice, so every slice is a contiguous range of
    any order that starts with ``lead``.  Nulls go to the first slice.

    ``bounds`` (a one-column DataFrame on the same scale as ``lead``) takes
    the quantiles from a cheap stand-in instead, such as a raw table column,
    when ``df`` itself is expensive to compute: any increasing bounds give
    exact results, the stand-in only has to spread the rows well.
    """
    from pyspark.ml.feature import Bucketizer

    n = n_slices or default_slices(df.sparkSession)
    dtype = dict(df.dtypes)[lead]
    numeric = df.withColumn("_lead_num", _numeric(F.col(lead), dtype))
    if bounds is None:
        splits = _split_points(numeric, n)
    else:
        proxy = bounds.columns[0]
        splits = _split_points(bounds.select(
            _numeric(F.col(proxy), dict(bounds.dtypes)[proxy]).alias("_lead_num")), n)
    if len(splits) < 3:
        return df.withColumn(SLICE_COL, F.lit(0))
    bucketed = (Bucketizer(splits=splits, inputCol="_lead_num", outputCol="_slice_d",
                           handleInvalid="keep")
                .transform(numeric.fillna({"_lead_num": float("-inf")})))
    return bucketed.withColumn(SLICE_COL, F.col("_slice_d").cast("int")).drop("_lead_num", "_slice_d")


def _split_points(numeric: DataFrame, n: int) -> list[float]:
    """Bucket bounds for ``n`` slices of ``_lead_num``, from approximate quantiles.

    Bounds only balance the slices; any increasing bounds give exact results.
    """
    probs = [i / n for i in range(1, n)]
    bounds = numeric.approxQuantile("_lead_num", probs, 1.0 / (4 * n)) if n > 1 else []
    return [float("-inf")] + sorted({b for b in bounds if b is not None}) + [float("inf")]


def _frame(forward, backward, frame: str):
    """The window for ``frame``; suffix frames run as prefix frames over the reversed order.

    Spark evaluates ``UNBOUNDED PRECEDING`` frames incrementally but
    recomputes ``UNBOUNDED FOLLOWING`` frames for every row, so a suffix is
    always computed as a prefix of the reversed order.
    """
    if frame == BEFORE:
        return forward.rowsBetween(Window.unboundedPreceding, -1)
    if frame == UPTO:
        return forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if frame == AFTER:
        return backward.rowsBetween(Window.unboundedPreceding, -1)
    if frame == FROM:
        return backward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    raise ValueError(frame)


def _combine(func: str, carry: Column, local: Column) -> Column:
    if func == "max":
        return F.greatest(carry, local)
    if func == "min":
        return F.least(carry, local)
    if func == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    # sum: null only when both sides have nothing to add
    return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)


def ordered_scan(df: DataFrame, order: Sequence[str], aggs: Iterable[ScanAgg],
                 keys: Sequence[str] = (), lead: str | None = None,
                 n_slices: int | None = None, sliced: bool = False,
                 bounds: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Add running aggregates over ``order`` (optionally per ``keys``).

    ``order`` names the columns of an ascending order (nulls first); slices
    are cut on ``lead``, by default the first of them.  Pass ``sliced=True`` when ``df``
    already carries ``_slice`` from :func:`add_slices`, to reuse it across
    several scans, or ``bounds`` to cut slices from a cheap stand-in column
    (see :func:`add_slices`).  ``tasks`` (see :func:`tasks_for`) spreads the rows
    over that many tasks; rows that are already sliced stay where they are.
    """
    aggs = list(aggs)
    if not all(isinstance(c, str) for c in order):
        raise TypeError("order must be column names")
    forward_order = [F.col(c).asc_nulls_first() for c in order]
    backward_order = [F.col(c).desc_nulls_last() for c in order]
    if not sliced:
        df = add_slices(df, lead or order[0], n_slices or (tasks and 4 * tasks), bounds)
    keys = list(keys)
    if keys:
        # one struct key: never null itself, equal when all fields are equal
        # (nulls included), so null keys form their own group and the join
        # back is a plain equi-join on the window's own partitioning
        df = df.withColumn("_key", F.struct(*[F.col(k) for k in keys]))
    group = ["_key"] if keys else []
    part = group + [SLICE_COL]

    # Values are materialised first so that the in-slice window and the
    # per-slice totals read the same column.
    tmp = {a.name: f"_v_{a.name}" for a in aggs}
    df = df.withColumns({tmp[a.name]: a.value for a in aggs})
    if tasks and not sliced:
        df = spread(df, tasks, *part)
    forward = Window.partitionBy(*part).orderBy(*forward_order)
    backward = Window.partitionBy(*part).orderBy(*backward_order)
    local = df.withColumns({
        f"_l_{a.name}": _AGGS[a.func](tmp[a.name]).over(_frame(forward, backward, a.frame))
        for a in aggs})

    totals = df.groupBy(*part).agg(*[_AGGS[a.func](tmp[a.name]).alias(f"_t_{a.name}") for a in aggs])
    up = Window.partitionBy(*group).orderBy(F.col(SLICE_COL).asc())
    down = Window.partitionBy(*group).orderBy(F.col(SLICE_COL).desc())
    carries = {}
    for a in aggs:
        carry_func = "sum" if a.func == "count" else a.func
        frame = (up if a.frame in (BEFORE, UPTO) else down).rowsBetween(Window.unboundedPreceding, -1)
        carries[f"_c_{a.name}"] = _AGGS[carry_func](f"_t_{a.name}").over(frame)
    carry = totals.withColumns(carries).select(*part, *carries.keys())
    joined = local.join(carry, on=part, how="left")
    out = joined.withColumns({
        a.name: _combine(a.func, F.col(f"_c_{a.name}"), F.col(f"_l_{a.name}")) for a in aggs})
    drop = [c for a in aggs for c in (tmp[a.name], f"_l_{a.name}", f"_c_{a.name}")]
    return out.drop(*drop, *group)
