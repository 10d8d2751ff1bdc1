"""Structured Streaming forms of the aggregations.

These use Spark's own streaming state: windowed counts with a watermark in
append mode, and running totals in update or complete mode.  Spark drops
late rows per micro-batch (with the watermark of the previous batch), which
is cheaper but coarser than the per-row rule of the batch jobs; use the
batch jobs, or :mod:`eventide.streaming.watermarks`, where the exact rule
matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import split_words
from eventide.operators.changelog import op_sign


def window_counts(stream: DataFrame, time_col: str, size: str, slide: str | None = None,
                  delay: str = "0 seconds", keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows per event-time window (and keys); emit in append mode once the watermark passes."""
    marked = stream.withWatermark(time_col, delay)
    window = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return marked.groupBy(window.alias("window"), *keys).agg(F.count(F.lit(1)).alias("cnt")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, "cnt")


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Running count per token of a line stream (update or complete mode)."""
    return (lines.select(F.explode(split_words(F.col(line))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def retract_totals(changes: DataFrame, key: str = "name", value: str = "score", op: str = "op") -> DataFrame:
    """SUM(value) per key of a retract changelog stream, with the signed row and value counts.

    Keep rows with ``rows > 0`` when reading the result; the sum is null when
    ``values`` is zero.
    """
    sign = op_sign(F.col(op))
    signed = changes.where(sign.isNotNull()).withColumn("_sign", sign)
    return signed.groupBy(key).agg(
        F.sum("_sign").alias("rows"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("_sign"))).alias("values"),
        F.sum(F.col("_sign") * F.col(value).cast("bigint")).alias("total"))


def upsert_snapshot(changes: DataFrame, key: str = "name", value: str = "score",
                    order: tuple[str, ...] = ("arrived_at", "seq"), op: str = "op") -> DataFrame:
    """The last +I / +U / -D row per key of an upsert stream (drop ``op == '-D'`` when reading)."""
    counted = changes.where(F.col(op).isin("+I", "+U", "-D") & F.col(key).isNotNull())
    return counted.groupBy(key).agg(F.max_by(F.struct(F.col(op).alias("op"), F.col(value).alias(value)),
                                             F.struct(*[F.col(c) for c in order])).alias("last")).select(
        key, F.col("last.op").alias("op"), F.col(f"last.{value}").alias(value))
