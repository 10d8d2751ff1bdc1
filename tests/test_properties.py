"""Operators against brute-force versions on small generated inputs (made up for the tests)."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from eventide.operators.scan import AFTER, BEFORE, FROM, UPTO, ScanAgg, ordered_scan

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "hot", None]), st.integers(0, 30),
                          st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=40)


def brute(rows, key_on):
    """Running aggregates by definition: rows are (id, key, t, v) in id order."""
    out = {}
    for rid, key, t, v in rows:
        def peers(pred):
            return [r for r in rows if (not key_on or r[1] == key) and pred((r[2], r[0]), (t, rid))]
        before = [r[3] for r in peers(lambda a, b: a < b) if r[3] is not None]
        upto = [r[3] for r in peers(lambda a, b: a <= b) if r[3] is not None]
        after = [r[3] for r in peers(lambda a, b: a > b) if r[3] is not None]
        frm = [r[3] for r in peers(lambda a, b: a >= b) if r[3] is not None]
        out[rid] = (max(before, default=None), sum(upto) if upto else None,
                    min(after, default=None), len(frm))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, n_slices=st.sampled_from([1, 2, 3, 7]), keyed=st.booleans())
def test_ordered_scan_matches_brute_force(spark, rows, n_slices, keyed):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, t long, v long")
    aggs = [ScanAgg("mx", "max", F.col("v"), BEFORE), ScanAgg("sm", "sum", F.col("v"), UPTO),
            ScanAgg("mn", "min", F.col("v"), AFTER), ScanAgg("ct", "count", F.col("v"), FROM)]
    out = ordered_scan(df, ["t", "id"], aggs, keys=["k"] if keyed else [], n_slices=n_slices)
    got = {r.id: (r.mx, r.sm, r.mn, r.ct) for r in out.collect()}
    assert got == brute(data, keyed)


def _walk_top3(reports):
    """Sequential top-3 per category, reports in arrival order: the changelog by definition."""
    state, log = defaultdict(list), []
    for r in reports:
        cat, pid, name, sales, at = r
        key = (-sales, at, pid, (0, "") if name is None else (1, name))
        top = state[cat]
        if len(top) == 3 and not key < top[-1][0]:
            continue
        top.append((key, r))
        top.sort(key=lambda x: x[0])
        log.append(("+I",) + r)
        if len(top) > 3:
            log.append(("-D",) + top.pop()[1])
    return log


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_top3_changelog_matches_sequential_walk(spark, scale):
    from eventide.plans import products
    from eventide.sources.tables import read_table

    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip("no data")
    reports = read_table(spark, folder, "product_reports").where(F.col("sales").isNotNull())
    ordered = sorted(rows_of_spark(reports.select("category", "product_id", "product_name", "sales",
                                                  "reported_at")),
                     key=lambda r: (r[4], r[1], (0, "") if r[2] is None else (1, r[2]), r[3]))
    expected = sorted(_walk_top3(ordered), key=repr)
    got = rows_of_spark(products.streaming_top3_changelog(spark, folder).select(
        "op", "category", "product_id", "product_name", "sales", "reported_at"))
    assert sorted(got, key=repr) == expected


def _v_brute(prices):
    """All V matches by definition: start, >= 2 strict falls, then a rise above the
    second-to-last fall; the match ends there and the next search starts at its end."""
    out, i, n = [], 0, len(prices)
    while i < n:
        j = i
        while j + 1 < n and prices[j + 1] < prices[j]:
            j += 1
        if j - i >= 2 and j + 1 < n and prices[j + 1] > prices[j - 1]:
            out.append((i, j, j + 1))
            i = j + 1
        else:
            i = j + 1 if j > i else i + 1
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prices=st.lists(st.integers(1, 9), min_size=1, max_size=30))
def test_v_shapes_match_brute_force(spark, prices):
    import datetime as dt

    from eventide.operators.patterns import v_shapes

    start = dt.datetime(2026, 6, 1)
    df = spark.createDataFrame([("S", p, start + dt.timedelta(seconds=i)) for i, p in enumerate(prices)],
                               "symbol string, price long, rowtime timestamp_ntz").withColumn(
        "rowtime", F.col("rowtime").cast("timestamp"))
    got = sorted(tuple(int((t.replace(tzinfo=None) - start).total_seconds())
                       for t in (r.start_tstamp, r.bottom_tstamp, r.end_tstamp))
                 for r in v_shapes(df, "symbol", "rowtime", "price").collect())
    assert got == _v_brute(prices)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, scale=st.sampled_from([0, 1, 7]), keyed=st.booleans())
def test_stand_in_bounds_never_change_results(spark, rows, scale, keyed):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, t long, v long")
    stand_in = df.select((F.col("t") * scale).alias("s"))   # skewed or constant on purpose
    aggs = [ScanAgg("mx", "max", F.col("v"), BEFORE), ScanAgg("sm", "sum", F.col("v"), UPTO),
            ScanAgg("mn", "min", F.col("v"), AFTER), ScanAgg("ct", "count", F.col("v"), FROM)]
    out = ordered_scan(df, ["t", "id"], aggs, keys=["k"] if keyed else [], n_slices=4, bounds=stand_in)
    got = {r.id: (r.mx, r.sm, r.mn, r.ct) for r in out.collect()}
    assert got == brute(data, keyed)
