"""Jobs that run caller-supplied code, against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from eventide.plans import lateness, lines
from eventide.sources.tables import read_table

SCALES = ["sf0.001", "odd"]
WHITESPACE = "[ \t\n\x0b\f\r]"


def java_split(s: str, sep: str) -> list[str]:
    """Split at every match, dropping trailing empty tokens; '' gives ['']."""
    if s == "":
        return [""]
    parts = re.split(sep, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def raw(spark, scale):
    return rows_of_spark(read_table(spark, data_dir(scale), "raw_lines").select("seq", "feed", "arrived_at", "line"))


@pytest.mark.parametrize("scale", SCALES)
def test_map_with_lifecycle(spark, scale):
    expected = sorted((seq, feed, None if line is None else re.sub("[0-9]+", "#", line))
                      for seq, feed, _, line in raw(spark, scale))
    assert sorted(rows_of_spark(lines.map_with_lifecycle(spark, data_dir(scale)))) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_co_flat_map(spark, scale):
    expected = []
    for seq, feed, _, line in raw(spark, scale):
        if feed == "clicks":
            expected += [("clicks", seq, i + 1, t) for i, t in enumerate(java_split(line, ","))]
        elif feed == "words":
            expected += [("words", seq, i + 1, t) for i, t in enumerate(java_split(line, WHITESPACE))]
    got = rows_of_spark(lines.co_flat_map(spark, data_dir(scale)).select("side", "seq", "pos", "token"))
    assert sorted(got) == sorted(expected)


def _window_us(ts_iso: str) -> int:
    import datetime as dt
    t = dt.datetime.fromisoformat(ts_iso).replace(tzinfo=dt.timezone.utc)
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return micros - micros % 5_000_000


@pytest.mark.parametrize("scale", SCALES)
def test_window_apply(spark, scale):
    groups = defaultdict(list)
    for seq, feed, _, line in raw(spark, scale):
        fields = line.split(",")
        if feed == "clicks" and len(fields) >= 3 and re.fullmatch("[+-]?[0-9]+", fields[2]) and abs(int(fields[2])) <= 9 * 10**15:
            for word in java_split(line, ","):
                groups[(word, int(fields[2]) // 5000 * 5_000_000)].append(seq)
    expected = sorted((w, ws, len(seqs), len(set(seqs))) for (w, ws), seqs in groups.items())
    df = lines.window_apply(spark, data_dir(scale)).select(
        "word", F.unix_micros("window_start").alias("ws"), "cnt", "lines")
    assert sorted(rows_of_spark(df)) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_window_all_reduce(spark, scale):
    best = {}
    for seq, _, arrived, line in raw(spark, scale):
        ws = _window_us(arrived)
        key = (-len(line), seq)
        if ws not in best or key < best[ws][0]:
            best[ws] = (key, seq, line)
    expected = sorted((ws, seq, line) for ws, (_, seq, line) in best.items())
    df = lines.window_all_reduce(spark, data_dir(scale)).select(
        F.unix_micros("window_start").alias("ws"), "seq", "line")
    assert sorted(rows_of_spark(df)) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_process_context_trace(spark, scale):
    clicks = rows_of_spark(read_table(spark, data_dir(scale), "click_events").select(
        "seq", "user", "ts", "arrived_at"))
    expected, high = [], None
    for seq, user, ts, _ in sorted(clicks, key=lambda r: (r[3], r[0])):
        expected.append((seq, user, ts, high))
        if ts is not None:
            high = ts - 1 if high is None else max(high, ts - 1)
    df = lateness.process_context_trace(spark, data_dir(scale))
    assert sorted(rows_of_spark(df.select("seq", "user", "ts", "wm_before"))) == sorted(expected)
    assert df.where(F.col("processed_at").isNull()).count() == 0
