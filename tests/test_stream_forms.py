"""Streaming forms against the batch jobs, over inputs split into several files.

Files are written in arrival order with increasing modification times and
read one per trigger, so state is carried across several micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from eventide.sources.tables import read_table, stream_table


def split_by_arrival(spark, folder: str, name: str, target: str, parts: int = 3) -> str:
    """Copy table ``name`` into ``parts`` files, each a contiguous range of arrival,
    with modification times increasing in arrival order."""
    micros = read_table(spark, folder, name).withColumn("_us", F.unix_micros("arrived_at"))
    cuts = micros.approxQuantile("_us", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    path = os.path.join(target, f"{name}.parquet")
    seen: set[str] = set()
    for i in range(parts):
        part = micros
        if edges[i] is not None:
            part = part.where(F.col("_us") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_us") < edges[i + 1])
        part.drop("_us").coalesce(1).write.mode("append").parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet") and f not in seen:
                seen.add(f)
                stamp = 1_000_000_000 + 10 * i
                os.utime(os.path.join(path, f), (stamp, stamp))
    return target


def _run_complete(df, name, ckpt):
    q = (df.writeStream.outputMode("complete").format("memory").queryName(name)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def test_stream_word_counts_equal_batch(spark, tmp_path):
    from eventide.plans.lines import word_count
    from eventide.streaming.aggregates import word_counts

    folder = data_dir("sf0.001")
    src = split_by_arrival(spark, folder, "raw_lines", str(tmp_path / "src"))
    lines = stream_table(spark, src, "raw_lines", max_files_per_trigger=1).where(F.col("feed") == "words")
    q = _run_complete(word_counts(lines), "stream_words", str(tmp_path / "ck"))
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 2
    got = sorted(rows_of_spark(spark.table("stream_words")))
    assert got == sorted(rows_of_spark(word_count(spark, folder)))


def test_stream_changelog_aggregates_equal_batch(spark, tmp_path):
    from eventide.plans.scores import retract_score_totals, upsert_score_snapshot
    from eventide.streaming.aggregates import retract_totals, upsert_snapshot

    folder = data_dir("odd")
    src = split_by_arrival(spark, folder, "score_changes", str(tmp_path / "src"))
    changes = stream_table(spark, src, "score_changes", max_files_per_trigger=1)
    _run_complete(retract_totals(changes), "stream_retract", str(tmp_path / "ck1"))
    totals = spark.table("stream_retract").where("rows > 0").select(
        "name", F.when(F.col("values") != 0, F.col("total")).alias("total"))
    assert sorted(rows_of_spark(totals), key=repr) == sorted(
        rows_of_spark(retract_score_totals(spark, folder)), key=repr)
    _run_complete(upsert_snapshot(changes), "stream_upsert", str(tmp_path / "ck2"))
    snap = spark.table("stream_upsert").where("op <> '-D'").select("name", "score")
    assert sorted(rows_of_spark(snap), key=repr) == sorted(
        rows_of_spark(upsert_score_snapshot(spark, folder)), key=repr)


def test_stream_watermark_trace_is_exact(spark, tmp_path):
    from eventide.plans.lateness import watermark_trace
    from eventide.streaming.watermarks import trace_batches

    folder = data_dir("sf0.001")
    src = split_by_arrival(spark, folder, "click_events", str(tmp_path / "src"), parts=4)
    stream = stream_table(spark, src, "click_events", max_files_per_trigger=1)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ck")
    trace_batches(stream, out, str(tmp_path / "state"), ckpt, delay_ms=2000).awaitTermination()
    from eventide.sources.tables import SCHEMAS
    from eventide.streaming.loads import read_batches
    got = read_batches(spark, out, SCHEMAS["click_events"] + ", wm_before bigint, wm_after bigint",
                       ckpt).select("seq", "ts", "wm_before", "wm_after")
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(watermark_trace(spark, folder)))


def test_native_window_counts_never_exceed_exact_counts(spark, tmp_path):
    from eventide.streaming.aggregates import window_counts

    folder = data_dir("sf0.001")
    src = split_by_arrival(spark, folder, "click_events", str(tmp_path / "src"))
    stream = (stream_table(spark, src, "click_events", max_files_per_trigger=1)
              .withColumn("event_time", F.timestamp_millis("ts")))
    q = (window_counts(stream, "event_time", "1 hour", delay="10 minutes").writeStream
         .outputMode("append").format("memory").queryName("native_windows")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    emitted = {r.window_start: r.cnt for r in spark.table("native_windows").collect()}
    batch = {r.ws: r.n for r in read_table(spark, folder, "click_events").where(F.col("ts").isNotNull())
             .groupBy(F.window(F.timestamp_millis("ts"), "1 hour").start.alias("ws"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert emitted and all(n <= batch[ws] for ws, n in emitted.items())


def test_console_copy_counts_skipped_lines(spark, tmp_path):
    from eventide.plans.lines import click_csv_console_stream, click_line_quarantine, click_csv_to_console

    folder = data_dir("sf0.001")
    q = click_csv_console_stream(spark, folder, sink="memory", checkpoint=str(tmp_path / "ck"))
    q.awaitTermination()
    skipped = sum(int(p["observedMetrics"]["skipped_lines"]["skipped"])
                  for p in q.recentProgress if "skipped_lines" in p.get("observedMetrics", {}))
    assert skipped == click_line_quarantine(spark, folder).count()
    assert sorted(rows_of_spark(spark.table("click_csv_copy"))) == sorted(
        rows_of_spark(click_csv_to_console(spark, folder)))


def test_stream_late_data_audit_is_exact(spark, tmp_path):
    from eventide.plans.lateness import late_data_audit, late_data_audit_stream

    folder = data_dir("sf0.001")
    src = split_by_arrival(spark, folder, "click_events", str(tmp_path / "src"), parts=4)
    got = late_data_audit_stream(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(late_data_audit(spark, folder)))
