"""Plan shapes: native operators stay in the JVM, scans are sliced, filters reach the scan."""

from __future__ import annotations

import pytest

from conftest import data_dir
from eventide.plans import bids, clicks, lateness, timers, windows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    windows.tumble_click_count, windows.hop_click_count, lateness.watermark_trace,
    lateness.allowed_lateness_firings, bids.window_top_suppliers, timers.trailing_5s_click_count,
])
def test_no_python_in_native_jobs(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text


def test_watermark_window_is_partitioned_by_slice(spark):
    text = lateness.watermark_trace(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "Window [" in text
    # every window over raw rows is partitioned by the slice, never by nothing at all
    raw = [line for line in text.splitlines() if "Window [" in line and "_v_wm_before" in line]
    assert raw
    assert all("_slice" in line for line in raw)


def test_projection_and_filter_reach_the_scan(spark):
    df = clicks.filter_url_prefix(spark, data_dir("sf0.001")).select("seq")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(url), StringStartsWith(url,/product)]" in text
    assert "ReadSchema: struct<seq:bigint,url:string>" in text


def test_top_n_keeps_n_rows_per_group_before_the_shuffle(spark):
    df = bids.window_top_bids(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text
