"""Small worked cases: clicks typed in by hand, with the results stream jobs give.

All inputs here are made up for the tests.  Rows arrive in list order; event
times are millisecond offsets from BASE_MS.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from eventide.plans import (bids, lateness, products, scores, ticks, timers, windows)
from tables import BASE_MS, arrival, clicks, write_tables

ORDERED = [("kiwi", "aaa", 0), ("kiwi", "bbb", 1000), ("kiwi", "ccc", 3000), ("kiwi", "ddd", 4000),
           ("kiwi", "eee", 5000)]


def ms(t) -> int:
    return int(t.timestamp() * 1000) - BASE_MS


@pytest.fixture()
def folder(spark, tmp_path):
    def make(**tables):
        return write_tables(spark, str(tmp_path), **tables)
    return make


def test_window_reduce_aggregate_process(spark, folder):
    src = folder(click_events=clicks(ORDERED))
    concat = sorted((ms(r.window_start), r.urls, r.first_ts - BASE_MS)
                    for r in windows.window_url_concat(spark, src).collect())
    assert concat == [(0, "aaa##bbb##ccc##ddd", 0), (5000, "eee", 5000)]
    labels = sorted((ms(r.window_start), r.label) for r in windows.window_count_label(spark, src).collect())
    assert labels == [(0, "10##4"), (5000, "10##1")]
    process = sorted((ms(r.window_start), r.urls) for r in windows.window_url_process(spark, src).collect())
    assert process == [(0, "aaabbbcccddd"), (5000, "eee")]


def test_hop_and_cumulate_counts(spark, folder):
    src = folder(click_events=clicks(ORDERED[:3]))
    hops = sorted((ms(r.window_start), r.cnt) for r in windows.hop_click_count(spark, src).collect())
    assert [c for _, c in hops] == [1, 2, 2, 3, 3, 2, 1, 1]
    assert [s for s, _ in hops] == list(range(-4000, 4000, 1000))
    cum = sorted((ms(r.window_end), r.cnt) for r in windows.cumulate_click_count(spark, src).collect())
    assert cum == [(1000, 1), (2000, 2), (3000, 2), (4000, 3), (5000, 3)]


def test_early_firing_trigger(spark, folder):
    src = folder(click_events=clicks(ORDERED + [("kiwi", "fff", 6000)]))
    fired = sorted((r.fire_ms - BASE_MS, r.cnt) for r in timers.window_early_fire(spark, src).collect())
    first = [(t, c) for t, c in fired if t < 5000]
    assert first == [(0, 2), (1000, 3), (2000, 3), (3000, 4), (4000, 4), (4999, 4)]
    assert (5000, 2) in fired


def test_keyed_timers(spark, folder):
    src = folder(click_events=clicks([("kiwi", "aaa", 0), ("kiwi", "bbb", 1000), ("kiwi", "ccc", 2000)]))
    got = sorted((r.timer_ms - BASE_MS, r.fired_after_seq) for r in timers.keyed_timer_firings(spark, src).collect())
    assert got == [(1000, 3), (2000, None), (3000, None)]


def test_periodic_count_never_resets(spark, folder):
    src = folder(click_events=clicks(ORDERED))
    got = sorted((r.timer_ms - BASE_MS, r.cnt) for r in timers.periodic_count(spark, src).collect())
    assert got == [(3000, 4), (8000, 5)]


def test_process_context_and_side_output(spark, folder):
    src = folder(click_events=clicks(ORDERED[:2]))
    trace = sorted((r.seq, r.wm_before) for r in lateness.process_context_trace(spark, src).collect())
    assert trace == [(1, None), (2, BASE_MS - 1)]
    from eventide.plans import clicks as click_jobs
    side = sorted(r.label for r in click_jobs.side_output_per_user(spark, src).collect())
    assert side == ["SideOutput-kiwi", "SideOutput-kiwi"]


def _times(offsets):
    return clicks([("kiwi", f"u{i}", t) for i, t in enumerate(offsets)])


def test_late_drop_with_delay(spark, folder):
    src = folder(click_events=_times([0, 1000, 6000, 3000, 7000, 4000, 12000]))
    got = {ms(r.window_start): (r.cnt, None if r.closing_wm is None else r.closing_wm - BASE_MS)
           for r in lateness.late_drop_window_count(spark, src).collect()}
    assert got[0] == (3, 4999)


def test_allowed_lateness_fires_again(spark, folder):
    src = folder(click_events=_times([0, 1000, 3000, 4000, 5000, 2000, 6000, 6020]))
    got = sorted((r.firing, r.cnt) for r in lateness.allowed_lateness_firings(spark, src).collect()
                 if ms(r.window_start) == 0)
    assert got == [(1, 4), (2, 5)]


def test_too_late_rows_go_to_side_output(spark, folder):
    src = folder(click_events=_times([0, 1000, 3000, 4000, 5000, 2000, 6000, 2020]))
    side = [r.ts - BASE_MS for r in lateness.late_rows_side_output(spark, src).collect()]
    assert side == [2020]
    main = sorted((r.firing, r.cnt) for r in lateness.allowed_lateness_firings(spark, src).collect()
                  if ms(r.window_start) == 0)
    assert main == [(1, 4), (2, 5)]


def test_declared_watermark_drops_late_rows(spark, folder):
    src = folder(click_events=_times([0, 1000, 3000, 4000, 5000, 2000, 6000, 2100, 7000, 2200]))
    got = {ms(r.window_start): r.cnt for r in windows.tumble_click_count(spark, src).collect()}
    assert got[0] == 5


def test_trailing_count_drops_late_row(spark, folder):
    events = [("kiwi", "a", 0), ("kiwi", "b", 1000), ("lark", "c", 3000), ("moss", "d", 4000),
              ("kiwi", "e", 5000), ("kiwi", "f", 2000), ("kiwi", "g", 6000), ("kiwi", "h", 11000),
              ("lark", "i", 13000)]
    src = folder(click_events=clicks(events))
    got = sorted((r.seq, r.cnt) for r in timers.trailing_5s_click_count(spark, src).collect())
    assert got == [(1, 1), (2, 2), (3, 1), (4, 1), (5, 3), (7, 3), (8, 2), (9, 1)]


def _ticks(prices, symbol="QRT"):
    start = dt.datetime(2025, 3, 9, 9, tzinfo=dt.timezone.utc)
    return [(symbol, p, 1, start + dt.timedelta(seconds=i)) for i, p in enumerate(prices)]


@pytest.mark.parametrize("prices,expected", [
    ([30, 28, 33, 29, 26, 31, 40, 37, 32, 27, 25, 28, 29], [(2, 4, 5), (6, 10, 11)]),
    ([9, 4, 15], []),
    ([9, 7, 3, 6], []),
    ([9, 7, 3, 8, 6, 2, 7], [(0, 2, 3), (3, 5, 6)]),
])
def test_v_shapes(spark, folder, prices, expected):
    rows = _ticks(prices)
    src = folder(ticks=rows + rows[:2])   # repeated ticks count once
    start = rows[0][3].replace(tzinfo=None)
    got = sorted(tuple(int((t - start).total_seconds()) for t in (r.start_tstamp, r.bottom_tstamp, r.end_tstamp))
                 for r in ticks.ticker_v_shape(spark, src).collect())
    assert got == expected


def test_top3_sales(spark, folder):
    t = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    reports = [(f"p{i}", "toys", name, sales, t + dt.timedelta(seconds=i))
               for i, (name, sales) in enumerate([("kite", 40), ("ball", 70), ("drum", 55), ("yoyo", 35), ("robot", 60)])]
    src = folder(product_reports=reports)
    top = [r.product_name for r in products.top3_products_per_category(spark, src).orderBy("sales", ascending=False).collect()]
    assert top == ["ball", "robot", "drum"]
    changes = products.streaming_top3_changelog(spark, src).orderBy("position", "step").collect()
    assert [(r.position, r.op, r.product_name) for r in changes] == [
        (1, "+I", "kite"), (2, "+I", "ball"), (3, "+I", "drum"), (5, "+I", "robot"), (5, "-D", "kite")]


def _bids():
    table = [(21, "7.50", "lamp", "north"), (22, "3.25", "desk", "south"), (24, "9.00", "sofa", "north"),
             (27, "1.10", "vase", "east"), (29, "3.00", "rug", "east"), (30, "2.40", "mug", "south"),
             (33, "8.00", "bed", "west"), (38, "5.60", "pan", "east"), (39, "2.10", "jar", "south")]
    rows = []
    for i, (minute, price, item, supplier) in enumerate(table, 1):
        at = dt.datetime(2025, 3, 9, 14, minute, tzinfo=dt.timezone.utc)
        rows.append((i, at, Decimal(price), item, supplier, at + dt.timedelta(seconds=1)))
    return rows


def test_window_top_bids_and_suppliers(spark, folder):
    src = folder(bids=_bids())
    top = [(r.window_start.minute, r.rownum, r.item) for r in
           bids.window_top_bids(spark, src).orderBy("window_start", "rownum").collect()]
    assert top == [(20, 1, "sofa"), (20, 2, "lamp"), (20, 3, "desk"), (30, 1, "bed"), (30, 2, "pan"), (30, 3, "mug")]
    sup = [(r.window_start.minute, r.supplier_id, r.total_price, r.cnt) for r in
           bids.window_top_suppliers(spark, src).orderBy("window_start", "rownum").collect()]
    assert sup == [(20, "north", Decimal("16.50"), 2), (20, "east", Decimal("4.10"), 2), (20, "south", Decimal("3.25"), 1),
                   (30, "west", Decimal("8.00"), 1), (30, "east", Decimal("5.60"), 1), (30, "south", Decimal("4.50"), 2)]


def _changes(ops):
    return [(i + 1, op, name, score, arrival(i)) for i, (op, name, score) in enumerate(ops)]


def test_recorded_changelogs(spark, folder):
    retract = folder(score_changes=_changes([("+I", "Alice", 12), ("+I", "Bob", 5),
                                             ("-U", "Alice", 12), ("+U", "Alice", 100)]))
    assert sorted(tuple(r) for r in scores.retract_score_totals(spark, retract).collect()) == [
        ("Alice", 100), ("Bob", 5)]
    log = [(r.seq, r.op, r.name, r.total) for r in
           scores.retract_score_changelog(spark, retract).orderBy("seq", "pos").collect()]
    assert log == [(1, "+I", "Alice", 12), (2, "+I", "Bob", 5), (3, "-D", "Alice", 12), (4, "+I", "Alice", 100)]
    upsert = folder(score_changes=_changes([("+I", "Alice", 12), ("+I", "Bob", 5), ("+U", "Alice", 100)]))
    log = [(r.op, r.name, r.score) for r in
           scores.upsert_score_changelog(spark, upsert).orderBy("seq", "pos").collect()]
    assert log == [("+I", "Alice", 12), ("+I", "Bob", 5), ("-U", "Alice", 12), ("+U", "Alice", 100)]
    inserts = folder(user_scores=[(i + 1, u, s, 1, BASE_MS, arrival(i))
                                  for i, (u, s) in enumerate([("Alice", 12), ("Alice", 2), ("Bob", 12)])])
    log = [(r.op, r.user, r.total) for r in
           scores.running_score_changelog(spark, inserts).orderBy("seq", F_op_order()).collect()]
    assert log == [("+I", "Alice", 12), ("-U", "Alice", 12), ("+U", "Alice", 14), ("+I", "Bob", 12)]


def F_op_order():
    from pyspark.sql import functions as F
    return F.when(F.col("op") == "-U", 0).otherwise(1)


def test_declared_watermark_next_window(spark, folder):
    src = folder(click_events=_times([0, 1000, 3000, 4000, 5000, 2000, 6000, 11000]))
    got = {ms(r.window_start): r.cnt for r in windows.tumble_click_count(spark, src).collect()}
    assert got[0] == 5 and got[5000] == 2


def test_schemas_rename_reorder_and_upper(spark):
    from pyspark.sql import functions as F

    from eventide.sources.files import apply_schema, insert_by_position

    pairs = spark.createDataFrame([(12, "Alice"), (0, "Bob")], "f0 bigint, f1 string")
    assert [tuple(r) for r in insert_by_position(pairs, ["id", "name"]).collect()] == [(12, "Alice"), (0, "Bob")]
    scores = spark.createDataFrame([("Alice", 4, 1000), ("Bob", 6, 1001), ("Alice", 10, 1002)],
                                   "name string, score int, event_time bigint")
    typed = apply_schema(scores.select("event_time", "score", "name"), "name string, score bigint, event_time bigint")
    assert typed.dtypes == [("name", "string"), ("score", "bigint"), ("event_time", "bigint")]
    assert [r.name for r in typed.collect()] == ["Alice", "Bob", "Alice"]
    names = spark.createDataFrame([("Alice",), ("Bob",), ("John",)], "f0 string")
    assert [r[0] for r in names.select(F.upper("f0")).collect()] == ["ALICE", "BOB", "JOHN"]
