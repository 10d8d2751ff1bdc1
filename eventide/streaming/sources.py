"""Streaming sources that carry their own event time and watermark.

The watermark is declared once, where rows enter the job.  Views and SQL
built on the stream inherit it, so downstream windows and joins use the
source's notion of lateness instead of each declaring their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import stream_table


def stream_with_source_watermark(spark: SparkSession, folder: str, name: str, ts_ms: str,
                                 delay: str = "0 seconds", view: str | None = None,
                                 time_col: str = "event_time") -> DataFrame:
    """A file stream with ``time_col`` (from epoch-ms ``ts_ms``) watermarked at the source.

    Rows without a time are kept but never move the watermark.  With
    ``view`` the stream is also registered under that name, and queries on
    the view inherit the watermark.
    """
    stream = stream_table(spark, folder, name).withColumn(time_col, F.timestamp_millis(ts_ms))
    marked = stream.withWatermark(time_col, delay)
    if view:
        marked.createOrReplaceTempView(view)
    return marked
