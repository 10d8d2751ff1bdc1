"""Streaming loads: stopped and restarted on the same checkpoint, nothing is lost or repeated."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from eventide.sources.tables import read_table


def _split_table(spark, folder: str, name: str, target: str, parts: int, first: int) -> None:
    """Write table ``name`` as ``parts`` files under ``target``; only the first ``first`` now."""
    df = read_table(spark, folder, name).withColumn("_part", F.pmod(F.col("seq"), F.lit(parts)))
    for p in range(first):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(
            os.path.join(target, f"{name}.parquet"))


def _add_rest(spark, folder, name, target, parts, first):
    df = read_table(spark, folder, name).withColumn("_part", F.pmod(F.col("seq"), F.lit(parts)))
    for p in range(first, parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(
            os.path.join(target, f"{name}.parquet"))


def test_source_watermark_is_inherited_by_views(spark, tmp_path):
    from eventide.streaming.sources import stream_with_source_watermark

    folder = data_dir("sf0.001")
    stream = stream_with_source_watermark(spark, folder, "user_scores", "ts", "1 second",
                                          view="scores_stream")
    assert stream.isStreaming
    windowed = spark.sql("SELECT window(event_time, '1 hour').start AS ws, count(*) AS n "
                         "FROM scores_stream GROUP BY window(event_time, '1 hour')")
    q = (windowed.writeStream.outputMode("append").format("memory").queryName("inherited")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    progress = [p for p in q.recentProgress if p.get("eventTime", {}).get("watermark")]
    assert progress, "the view did not carry the source watermark"
    emitted = {r.ws: r.n for r in spark.table("inherited").collect()}
    batch = {r.ws: r.n for r in read_table(spark, folder, "user_scores").where(F.col("ts").isNotNull())
             .groupBy(F.window(F.timestamp_millis("ts"), "1 hour").start.alias("ws"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(batch[ws] >= n for ws, n in emitted.items())


def test_only_committed_attempts_are_read(spark, tmp_path):
    from eventide.streaming.loads import commit_attempt, committed_attempt, read_batches

    table, ckpt = str(tmp_path / "t"), str(tmp_path / "ck")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    rows.write.parquet(f"{table}/batch_id=0/attempt=first")
    rows.write.parquet(f"{table}/batch_id=0/attempt=second")     # a retried attempt
    assert read_batches(spark, table, "k bigint, v string", ckpt).count() == 0
    commit_attempt(spark, f"{ckpt}/_commits", 0, "second")
    assert committed_attempt(spark, f"{ckpt}/_commits", 0) == "second"
    assert sorted(r.k for r in read_batches(spark, table, "k bigint, v string", ckpt).collect()) == [1, 2]
