"""Keyed state on streams: results do not depend on batches, stops and restarts."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_duck, rows_of_spark
from eventide.plans import credits, products, timers, watches
from eventide.sources.tables import SCHEMAS, read_table
from tables import arrival


def add_file(rows, source: str, name: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(os.path.join(source, f"{name}.parquet"))


def in_parts(df, order: str, parts: int) -> list:
    """The rows cut into consecutive ranges of ``order``."""
    numbered = df.select("*", F.ntile(parts).over(Window.orderBy(order)).alias("_part")).cache()
    return [numbered.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


def test_floods_across_batches_and_restarts(spark, tmp_path):
    source, base = str(tmp_path / "src"), str(tmp_path / "job")
    # a quarter of the clicks come from one user, and all arrive within five minutes
    clicks = read_table(spark, data_dir("sf0.001"), "click_events").select(
        "seq", "user_id", F.when(F.col("seq") % 4 == 0, "ann").otherwise(F.col("user")).alias("user"), "url", "ts", "bucket",
        F.timestamp_micros(F.unix_micros("arrived_at") % 300_000_000 + 1_780_000_000_000_000).alias("arrived_at"))
    parts = in_parts(clicks.where("seq % 3 = 0"), "arrived_at", 3)
    for part in parts[:2]:
        add_file(part, source, "click_events")
    watches.click_flood_alerts_into(spark, source, base, max_files_per_trigger=1)
    add_file(parts[2], source, "click_events")
    got = watches.click_flood_alerts_into(spark, source, base)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW click_events AS SELECT * FROM read_parquet('{source}/click_events.parquet/*.parquet')")
    expected = rows_of_duck(con, watches.CLICK_FLOOD_ALERTS_SQL, got.columns)
    assert Counter(rows_of_spark(got)) == Counter(expected) and len(expected) > 5


def test_clicks_of_one_instant_in_two_batches(spark, tmp_path):
    source, base = str(tmp_path / "src"), str(tmp_path / "job")
    for clicks in (range(6), range(6, 12)):
        add_file(spark.createDataFrame([(i, 1, "ann", "/", 0, 0, arrival(1)) for i in clicks], SCHEMAS["click_events"]),
                 source, "click_events")
        got = watches.click_flood_alerts_into(spark, source, base).collect()
    assert [(r["user"], r["started_at"], r["ended_at"], r["peak"]) for r in got] == [
        ("ann", got[0]["started_at"], got[0]["started_at"], 12)]


def test_rows_that_wait_for_partners_are_kept_together_outside_memory(spark, tmp_path):
    source, base = str(tmp_path / "src"), str(tmp_path / "job")
    clicks = [(i, 1, "ann", "/", 1_780_000_000_000 + i * 50, 0, arrival(i)) for i in range(100)]
    add_file(spark.createDataFrame(clicks, SCHEMAS["click_events"]), source, "click_events")
    scores = [(1, "ann", 5, 1, 1_780_000_002_000, arrival(1)), (2, None, 5, 1, 1_780_000_002_000, arrival(1))]
    add_file(spark.createDataFrame(scores, SCHEMAS["user_scores"]), source, "user_scores")
    assert watches.click_score_pairs_into(spark, source, base, delay="1 hour").count() == 100
    kept = spark.read.format("statestore").option("path", f"{base}/checkpoint").option("joinSide", "right").load()
    assert 0 < kept.count() < 10
    assert "RocksDBStateStoreProvider" in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()


def test_timers_fire_once_across_restarts(spark, tmp_path):
    source, base = str(tmp_path / "src"), str(tmp_path / "job")
    clicks = read_table(spark, data_dir("sf0.001"), "click_events").where("ts > 1700000000000")
    fired = None
    for part in in_parts(clicks, "ts", 2):
        add_file(part, source, "click_events")
        fired = watches.fired_timers_into(spark, source, base, delay="1 second")
    reached = clicks.agg(F.max("ts")).first()[0] - 1000
    expected = {(r["user"], r["ts"] + 1000) for r in clicks.collect() if r["ts"] + 1000 <= reached}
    got = [tuple(r) for r in fired.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_replayed_changes_give_the_top_three_after_every_batch(spark, tmp_path):
    source, base = str(tmp_path / "src"), str(tmp_path / "job")
    reports = read_table(spark, data_dir("odd"), "product_reports")
    for number, part in enumerate(in_parts(reports, "reported_at", 3)):
        add_file(part, source, "product_reports")
        changes = watches.best_reports_into(spark, source, base)
        assert changes.agg(F.max("batch_id")).first()[0] <= number
        best = Counter()
        for r in sorted(changes.collect(), key=lambda r: r["batch_id"]):
            best[tuple(r)[1:2] + tuple(r)[3:]] += 1 if r["op"] == "+I" else -1
        expected = Counter(tuple(r) for r in products.top3_products_per_category(spark, source).collect())
        assert +best == expected and not -best


@pytest.mark.parametrize("counts,expected", [([9], []), ([10], [(0, 0, 10)]), ([5, 0, 0, 5, 0, 0, 0, 0, 1], [(3, 3, 10)])])
def test_bursts_of_counts(counts, expected):
    import numpy as np

    from eventide.streaming.keyed import follow_bursts
    times = np.repeat(np.arange(len(counts)), counts)
    over, last = follow_bursts(times, 0, None, 10, 5)
    assert [*over, *([last] if last else [])] == expected


def test_chart_history_across_restarts(spark, tmp_path):
    source, base = str(tmp_path / "src"), str(tmp_path / "job")
    # few products, so that charts change often, also by negative sales
    reports = read_table(spark, data_dir("sf0.001"), "report_feed").withColumn(
        "category", F.concat(F.lit("c"), F.col("seq") % 2)).withColumn("product_id", F.concat(F.lit("p"), F.hash("seq") % 7))
    reports = reports.withColumn("sales", F.when(F.col("seq") % 5 == 0, -F.col("sales") * 3).otherwise(F.col("sales")))
    for part in in_parts(reports, "arrived_at", 2):
        add_file(part, source, "report_feed")
        got = watches.category_chart_history_into(spark, source, base)
    totals, charts, stays = {}, {}, {}
    for r in reports.orderBy("arrived_at", "seq").collect():
        if r["sales"] is None:
            continue
        own = totals.setdefault(r["category"], Counter())
        own[r["product_id"]] += r["sales"]
        best = sorted(own, key=lambda p: (-own[p], p))[:3]
        chart = charts.setdefault(r["category"], {})
        for p in [p for p in chart if p not in best]:
            stays[r["category"], p, chart.pop(p)] = r["seq"]
        for p in best:
            chart.setdefault(p, r["seq"])
    stays |= {(c, p, seq): None for c, chart in charts.items() for p, seq in chart.items()}
    rows = got.collect()
    assert {(r["category"], r["product_id"], r["entered_seq"]): r["left_seq"] for r in rows} == stays and len(rows) == len(stays)


def test_scores_are_credited_to_late_clicks(spark, tmp_path):
    source, base = str(tmp_path / "src"), str(tmp_path / "job")
    tables = {n: read_table(spark, data_dir("odd"), n) for n in ("click_events", "user_scores")}
    for part in range(2):  # in no order of time
        for name, table in tables.items():
            add_file(table.where(F.col("seq") % 2 == part), source, name)
        got = credits.page_score_attribution_into(spark, source, base)
    expected = credits.page_score_attribution(spark, data_dir("odd"))
    assert Counter(rows_of_spark(got)) == Counter(rows_of_spark(expected))


def test_stored_rules_are_in_force_from_the_start(spark, tmp_path):
    source = str(tmp_path / "src")
    add_file(spark.createDataFrame([(i, 1, "ann", f"/{i}", None, 0, arrival(i)) for i in range(3)], SCHEMAS["click_events"]), source, "click_events")
    add_file(spark.createDataFrame([(9, "ann", "blue", arrival(2))], SCHEMAS["rule_updates"]), source, "rule_updates")
    stored = spark.createDataFrame([(1, "ann", "green", arrival(0)), (2, "ann", "red", arrival(1))], SCHEMAS["rule_updates"])
    got = watches.matched_rules_into(spark, source, str(tmp_path / "job"), stored)
    assert {tuple(r) for r in got.collect()} == {(0, "ann", "/0", None, 2, "red"), (1, "ann", "/1", None, 9, "blue")}


def test_trailing_counts_in_time_order(spark, tmp_path):
    source, base = str(tmp_path / "src"), str(tmp_path / "job")
    clicks = read_table(spark, data_dir("sf0.001"), "click_events").where("ts > 1700000000000").withColumn(
        "arrived_at", F.timestamp_millis("ts"))
    for part in in_parts(clicks, "ts", 2):
        add_file(part, source, "click_events")
        got = watches.trailing_counts_into(spark, source, base, delay="1 second")
    reached = clicks.agg(F.max("ts")).first()[0] - 1000
    expected = timers.trailing_5s_click_count(spark, source).where(F.col("ts") <= reached)
    assert Counter(rows_of_spark(got)) == Counter(rows_of_spark(expected)) and got.where("cnt > 1").count()


def one_busy_user(spark, source: str) -> None:
    clicks = [(i, 1, "ann", "/", 1_780_000_000_000 + i * 600_000, 0, arrival(i)) for i in range(30)]
    add_file(spark.createDataFrame(clicks, SCHEMAS["click_events"]), source, "click_events")


def test_timers_of_a_busy_user_are_spread(spark, tmp_path):
    source, base = str(tmp_path / "src"), str(tmp_path / "job")
    one_busy_user(spark, source)
    assert not watches.fired_timers_into(spark, source, base, delay="1 day").count()
    state = spark.read.format("statestore").option("path", f"{base}/checkpoint").option("stateVarName", "pending").load()
    assert state.count() > 4


def test_counts_of_a_busy_user_are_spread(spark, tmp_path):
    source, base = str(tmp_path / "src"), str(tmp_path / "job")
    one_busy_user(spark, source)
    assert not watches.trailing_counts_into(spark, source, base, delay="1 day").count()
    state = spark.read.format("statestore").option("path", f"{base}/checkpoint").option("stateVarName", "held").load()
    assert state.count() > 4


def test_items_of_a_busy_shape_are_matched_by_many_tasks(spark, tmp_path):
    source, base = str(tmp_path / "src"), str(tmp_path / "job")
    one_busy_user(spark, source)
    add_file(spark.createDataFrame([(9, "ann", "blue", arrival(0))], SCHEMAS["rule_updates"]), source, "rule_updates")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = watches.matched_rules_into(spark, source, base)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found.count() == 29 and found.select(F.input_file_name()).distinct().count() > 1
