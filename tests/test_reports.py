"""Tables kept by streams, archived lines and generated feeds.

All rows written here are made up for the tests.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of_spark
from eventide.plans import archive, feeds, reports, scores, visits
from eventide.sources.tables import read_table
from eventide.streaming import loads
from tables import ARRIVAL0, BASE_MS, arrival, clicks, write_tables
from test_stream_forms import split_by_arrival


def test_click_tables_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    folder = data_dir("odd")
    source = split_by_arrival(spark, folder, "click_events", str(tmp_path / "source"))
    for run in range(2):  # the second run finds nothing new
        loaded = reports.deduplicated_click_load_into(spark, source, str(tmp_path / "table"), str(tmp_path / "state"), 1)
        report = reports.hourly_url_report_into(spark, source, str(tmp_path / "report"), 1)
        assert_same_rows(rows_of_spark(loaded), rows_of_spark(reports.deduplicated_click_load(spark, folder)))
        assert_same_rows(rows_of_spark(report), rows_of_spark(reports.hourly_url_report_table(spark, folder)))
    assert len(list((tmp_path / "table").glob("batch_id=*"))) == 3


def test_reports_are_made_from_visits_that_are_counted_once(spark, tmp_path, monkeypatch):
    relations, write = [], loads.write_once

    def spy(spark, checkpoint, number, outputs, *args):
        plan = outputs["report"]._jdf.queryExecution().withCachedData().toString()
        relations.extend(re.findall(r"InMemoryRelation \[(.*?)\]", plan))
        write(spark, checkpoint, number, outputs, *args)

    monkeypatch.setattr(loads, "write_once", spy)
    hour = 3_600_000
    # one click comes twice, and some have no user, url or time
    events = [("ann", "/a", 0), ("ann", "/a", 0), ("bo", "/a", 1), ("", "/a", 2), (None, "/a", 3), ("ann", "/b", hour), ("ann", None, 4)]
    rows = [(i, 1, user, url, BASE_MS // hour * hour + ms, 0, arrival(i)) for i, (user, url, ms) in enumerate(events)]
    folder = write_tables(spark, str(tmp_path), click_events=[*rows, (9, 1, "ann", "/a", None, 0, arrival(9))])
    report = reports.hourly_url_report_table(spark, folder).orderBy("window_start").collect()
    assert [(r["url"], r["clicks"], r["visitors"]) for r in report] == [("/a", 5, 4), ("/b", 1, 1)]
    assert relations and all(re.sub(r"#\w+", "", r) == "window_start, url, user, clicks" for r in relations)


def test_archive_keeps_carriage_returns_inside_lines_and_replays_as_a_stream(spark, tmp_path):
    texts = ["a\rb", "c\r", "d\r\r", "", "e\n\nf", " g ", "g \r", "g \r"]
    folder = write_tables(spark, str(tmp_path), raw_lines=[(i, "words", arrival(i), t) for i, t in enumerate(texts)])
    replay = archive.line_archive_replay(spark, folder)
    expected = ["a\rb", "c", "d\r", "", "e", "", "f", " g ", "g ", "g "]
    assert sorted(r["line"] for r in replay.collect()) == sorted(expected)
    assert {r["hour"] for r in replay.select(F.unix_seconds("hour").alias("hour")).collect()} == {int(ARRIVAL0.timestamp())}

    path = str(tmp_path / "lines")
    archive.archive_lines(read_table(spark, folder, "raw_lines"), path)
    (archive.archived_lines(spark.readStream, path).writeStream.format("memory").queryName("archived_again")
     .option("checkpointLocation", str(tmp_path / "stream")).trigger(availableNow=True).start().awaitTermination())
    assert_same_rows(rows_of_spark(spark.table("archived_again")), rows_of_spark(replay))


def test_feeds_repeat_and_spread_evenly(spark):
    folder = data_dir("sf0.001")
    n = read_table(spark, folder, "click_events").count()
    feed = feeds.synthetic_click_feed(spark, folder)
    assert_same_rows(rows_of_spark(feed), rows_of_spark(feeds.synthetic_click_feed(spark, folder)))
    assert feed.select("seq").distinct().count() == feed.count() == n
    assert feed.where(F.spark_partition_id() != F.col("bucket") % 4).count() == 0
    for column, values in (("user", 4), ("url", 5), ("bucket", 4)):
        counts = [r["count"] for r in feed.groupBy(column).count().collect()]
        assert len(counts) == values and max(abs(c - n / values) for c in counts) <= 3 * n ** 0.5
    texts = feeds.sequence_text_feed(spark, folder)
    assert texts.count() == n
    assert texts.where(~F.col("text").rlike("^([0-9]+)(100|[1-9][0-9]?)[01]$")
                       | ~F.col("text").startswith(F.concat(F.col("seq").cast("string"), F.col("seq").cast("string")))).count() == 0


def test_every_partition_holds_all_rules(spark):
    copies = feeds.broadcast_rules_to_tasks(spark, data_dir("odd"))
    assert copies.rdd.getNumPartitions() == 4
    assert copies.where(F.spark_partition_id() != F.col("task_no")).count() == 0


def test_scores_outside_the_record_type_are_reported(spark, tmp_path):
    rows = [(1, "ann", 2**31, 1, 5, arrival(1)), (2, "ann", 2**31 - 1, 1, None, arrival(2)), (3, "bo", None, 1, 7, arrival(3))]
    records, misfits = scores.score_records(spark, write_tables(spark, str(tmp_path), user_scores=rows))
    assert records.dtypes == [("name", "string"), ("score", "int"), ("event_time", "timestamp")]
    assert sorted(r["name"] for r in records.collect()) == ["ann", "bo"]
    assert [tuple(r) for r in misfits.collect()] == [(1, 2**31)]


def test_visits_end_after_more_than_half_an_hour(spark, tmp_path):
    half = 30 * 60 * 1000
    events = [("ann", "/product/1", 0), ("ann", "/product/2", 1000), ("ann", "/cart", 1000 + half),
              ("ann", "/checkout", 1001 + 2 * half), ("bo", "/cart", 5), ("bo", "/checkout", 5 + half), ("bo", None, 6)]
    folder = write_tables(spark, str(tmp_path), click_events=clicks(events))
    found = visits.user_click_sessions(spark, folder).select("user", "clicks", "landing_url", "exit_url")
    assert sorted(rows_of_spark(found)) == [("ann", 1, "/checkout", "/checkout"), ("ann", 3, "/product/1", "/cart"),
                                            ("bo", 3, "/cart", "/checkout")]
    alerts = visits.abandoned_cart_alerts(spark, folder).select("seq", "alert_ms")
    assert rows_of_spark(alerts) == [(3, BASE_MS + 1000 + 2 * half)]
    paths = visits.purchase_path_matches(spark, folder).select("checkout_seq", "user", "product_clicks", "start_ms")
    assert rows_of_spark(paths) == [(4, "ann", 2, BASE_MS)]
