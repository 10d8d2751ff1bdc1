"""Row-pattern matching over ordered series.

The V shape ``START DOWN{2,} UP`` -- a start row, at least two strictly
falling rows, then a row above the second-to-last fall -- is matched without
a pattern automaton: every series is cut into maximal falling runs, and a
run of three or more rows is a match when the row after it rises above the
run's second-to-last price.  Neighbours come from a sliced ordered scan, so
a long-lived series is spread over many tasks instead of one.  The end row
may start the next match (matching resumes at the last row of a match).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import AFTER, BEFORE, UPTO, ScanAgg, ordered_scan


def v_shapes(df: DataFrame, key: str, time_col: str, price: str,
             bounds: DataFrame | None = None) -> DataFrame:
    """``(key, start_tstamp, bottom_tstamp, end_tstamp)`` for every V-shaped move.

    ``bounds`` is a cheap stand-in time column (for example the times before
    removing repeated rows) for cutting the series into slices.
    """
    near = ordered_scan(df, [time_col], [
        ScanAgg("_prev", "max", F.struct(F.col(time_col).alias("t"), F.col(price).alias("p")), BEFORE),
        ScanAgg("_next", "min", F.struct(F.col(time_col).alias("t"), F.col(price).alias("p")), AFTER),
    ], keys=[key], bounds=bounds)
    starts = near.withColumn(
        "_is_start", F.col("_prev").isNull() | (F.col(price) >= F.col("_prev.p")))
    runs = ordered_scan(starts, [time_col], [
        ScanAgg("_run", "max", F.when(F.col("_is_start"), F.col(time_col)), UPTO)], keys=[key],
        sliced=True)
    per_run = runs.groupBy(key, "_run").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(time_col).alias("bottom_tstamp"),
        F.max_by(F.struct(F.col("_prev.p").alias("second_last"), F.col("_next").alias("after")),
                 F.col(time_col)).alias("_end"))
    matched = per_run.where((F.col("_n") >= 3) & F.col("_end.after").isNotNull()
                            & (F.col("_end.after.p") > F.col("_end.second_last")))
    return matched.select(key, F.col("_run").alias("start_tstamp"), "bottom_tstamp",
                          F.col("_end.after.t").alias("end_tstamp"))
