"""Window jobs over click_events: assignment, counts, grouping sets, rollups,
per-window functions, hourly and daily reports.

Jobs that "drop late rows" judge each row against the shared watermark of the
click stream in arrival order (``arrived_at``, then ``seq``); see
:mod:`eventide.operators.watermarks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.watermarks import is_kept, with_watermarks
from eventide.operators.windows import (cumulate, expand_slices_to_cumulates,
                                        expand_slices_to_hops, floor_to, hop, tumble,
                                        window_columns)
from eventide.sources.tables import read_table

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timed_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Clicks that carry an event time; rows without one are left out."""
    return read_table(spark, source, "click_events").where(F.col("ts").isNotNull())


def clicks_with_watermark(spark: SparkSession, source: str, delay_ms: int, extra_ms: int) -> DataFrame:
    return with_watermarks(timed_clicks(spark, source), "ts", delay_ms=delay_ms,
                           extra_ms=extra_ms, after=None)


# ---------------------------------------------------------------- assignment

def tumble_assign(spark: SparkSession, source: str) -> DataFrame:
    """Every timed click with its 5-second tumbling window."""
    df = tumble(timed_clicks(spark, source), "ts", 5 * SECOND)
    return df.select("seq", "user", "url", "ts", *window_columns(F.col("_ws"), F.col("_we")))


def hop_assign(spark: SparkSession, source: str) -> DataFrame:
    """Every timed click once per 5-second window sliding by 1 second."""
    df = hop(timed_clicks(spark, source), "ts", 5 * SECOND, SECOND)
    return df.select("seq", "user", "url", "ts", *window_columns(F.col("_ws"), F.col("_we")))


def cumulate_assign(spark: SparkSession, source: str) -> DataFrame:
    """Every timed click once per 1-second step of its 5-second cumulating window."""
    df = cumulate(timed_clicks(spark, source), "ts", SECOND, 5 * SECOND)
    return df.select("seq", "user", "url", "ts", *window_columns(F.col("_ws"), F.col("_we")))


_ASSIGN_COLUMNS = """
  seq, "user", url, ts,
  make_timestamp(ws * 1000) AS window_start,
  make_timestamp((we) * 1000) AS window_end,
  make_timestamp((we - 1) * 1000) AS window_time"""

TUMBLE_ASSIGN_SQL = f"""
WITH c AS (SELECT *, ts - ((ts % 5000) + 5000) % 5000 AS ws FROM click_events WHERE ts IS NOT NULL),
w AS (SELECT *, ws + 5000 AS we FROM c)
SELECT {_ASSIGN_COLUMNS} FROM w"""

HOP_ASSIGN_SQL = f"""
WITH c AS (SELECT *, ts - ((ts % 1000) + 1000) % 1000 AS last_start FROM click_events WHERE ts IS NOT NULL),
w AS (SELECT c.*, last_start - k * 1000 AS ws, last_start - k * 1000 + 5000 AS we
      FROM c, range(0, 5) AS r(k))
SELECT {_ASSIGN_COLUMNS} FROM w"""

CUMULATE_ASSIGN_SQL = f"""
WITH c AS (SELECT *, ts - ((ts % 5000) + 5000) % 5000 AS ws FROM click_events WHERE ts IS NOT NULL),
w AS (SELECT c.*, ws + k * 1000 AS we FROM c, range(1, 6) AS r(k) WHERE ws + k * 1000 > ts)
SELECT {_ASSIGN_COLUMNS} FROM w"""


# ------------------------------------------------------ counts with lateness

def _count_kept(df: DataFrame) -> DataFrame:
    kept = df.where(is_kept(F.col("wm_before"), F.col("_we")))
    return (kept.groupBy("_ws", "_we").agg(F.count(F.lit(1)).alias("cnt"))
            .select(*window_columns(F.col("_ws"), F.col("_we"), with_time=False), "cnt"))


def tumble_click_count(spark: SparkSession, source: str) -> DataFrame:
    """Clicks per 5-second window; the watermark is the largest time so far less 1 s."""
    df = clicks_with_watermark(spark, source, delay_ms=SECOND, extra_ms=0)
    return _count_kept(tumble(df, "ts", 5 * SECOND))


def hop_click_count(spark: SparkSession, source: str) -> DataFrame:
    """Clicks per 5-second window sliding by 1 s, each row judged per window."""
    df = clicks_with_watermark(spark, source, delay_ms=0, extra_ms=0)
    return _count_kept(hop(df, "ts", 5 * SECOND, SECOND))


def cumulate_click_count(spark: SparkSession, source: str) -> DataFrame:
    """Clicks so far at each 1-second step of 5-second cumulating windows."""
    df = clicks_with_watermark(spark, source, delay_ms=0, extra_ms=0)
    return _count_kept(cumulate(df, "ts", SECOND, 5 * SECOND))


def _wm_sql(delay: int) -> str:
    return f"""
WITH r AS (
  SELECT *, max(ts - {delay}) OVER (ORDER BY arrived_at, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM click_events WHERE ts IS NOT NULL)"""


TUMBLE_CLICK_COUNT_SQL = _wm_sql(1000) + """,
w AS (SELECT *, ts - ((ts % 5000) + 5000) % 5000 AS ws FROM r)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS cnt
FROM w WHERE wm IS NULL OR wm < ws + 4999 GROUP BY ws"""

HOP_CLICK_COUNT_SQL = _wm_sql(0) + """,
w AS (SELECT r.*, ts - ((ts % 1000) + 1000) % 1000 - k * 1000 AS ws FROM r, range(0, 5) AS t(k))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS cnt
FROM w WHERE wm IS NULL OR wm < ws + 4999 GROUP BY ws"""

CUMULATE_CLICK_COUNT_SQL = _wm_sql(0) + """,
w AS (SELECT r.*, ts - ((ts % 5000) + 5000) % 5000 AS ws FROM r),
e AS (SELECT w.*, ws + k * 1000 AS we FROM w, range(1, 6) AS t(k) WHERE ws + k * 1000 > ts)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       count(*) AS cnt
FROM e WHERE wm IS NULL OR wm < we - 1 GROUP BY ws, we"""


# --------------------------------------------------- grouping sets / rollup

def _kept_tumbling(spark: SparkSession, source: str) -> DataFrame:
    df = clicks_with_watermark(spark, source, delay_ms=0, extra_ms=0)
    df = tumble(df, "ts", 5 * SECOND)
    return df.where(is_kept(F.col("wm_before"), F.col("_we")))


def window_user_grouping_sets(spark: SparkSession, source: str) -> DataFrame:
    """Per 5-second window: a count per user and a total (user null)."""
    kept = _kept_tumbling(spark, source)
    agg = kept.groupingSets([["_ws", "user"], ["_ws"]], "_ws", "user").agg(
        F.count(F.lit(1)).alias("cnt"))
    return agg.select(*window_columns(F.col("_ws"), F.col("_ws") + F.lit(5 * SECOND), with_time=False),
                      "user", "cnt")


def window_user_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Rollup over user inside each 5-second window; no total across windows."""
    kept = _kept_tumbling(spark, source)
    agg = (kept.rollup("_ws", "user")
           .agg(F.count(F.lit(1)).alias("cnt"), F.grouping("_ws").alias("_g"))
           .where(F.col("_g") == 0))
    return agg.select(*window_columns(F.col("_ws"), F.col("_ws") + F.lit(5 * SECOND), with_time=False),
                      "user", "cnt")


WINDOW_USER_GROUPING_SETS_SQL = _wm_sql(0) + """,
w AS (SELECT *, ts - ((ts % 5000) + 5000) % 5000 AS ws FROM r),
k AS (SELECT * FROM w WHERE wm IS NULL OR wm < ws + 4999)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       "user", count(*) AS cnt
FROM k GROUP BY GROUPING SETS ((ws, "user"), (ws))"""

WINDOW_USER_ROLLUP_SQL = WINDOW_USER_GROUPING_SETS_SQL


# ------------------------------------------------- per-window user functions

def _kept_user_windows(spark: SparkSession, source: str) -> DataFrame:
    df = clicks_with_watermark(spark, source, delay_ms=0, extra_ms=1)
    df = tumble(df, "ts", 5 * SECOND)
    return df.where(is_kept(F.col("wm_before"), F.col("_we")))


def _ordered_urls(sep: str):
    return F.expr(
        f"listagg(coalesce(url, 'null'), '{sep}') WITHIN GROUP (ORDER BY arrived_at, seq)")


def window_url_concat(spark: SparkSession, source: str) -> DataFrame:
    """Per user and 5-second window: urls joined with '##' in arrival order, first row's ts."""
    kept = _kept_user_windows(spark, source)
    agg = kept.groupBy("user", "_ws", "_we").agg(
        _ordered_urls("##").alias("urls"),
        F.min_by("ts", F.struct("arrived_at", "seq")).alias("first_ts"))
    return agg.select("user", *window_columns(F.col("_ws"), F.col("_we"), with_time=False),
                      "urls", "first_ts")


def window_count_label(spark: SparkSession, source: str) -> DataFrame:
    """Per user and 5-second window: an incremental count shown as '10##<count>'."""
    kept = _kept_user_windows(spark, source)
    agg = kept.groupBy("user", "_ws", "_we").agg(F.count(F.lit(1)).alias("_n"))
    return agg.select("user", *window_columns(F.col("_ws"), F.col("_we"), with_time=False),
                      F.concat(F.lit("10##"), F.col("_n").cast("string")).alias("label"))


def window_url_process(spark: SparkSession, source: str) -> DataFrame:
    """Per user and 5-second window: all urls concatenated in arrival order, and the count."""
    kept = _kept_user_windows(spark, source)
    agg = kept.groupBy("user", "_ws", "_we").agg(
        _ordered_urls("").alias("urls"), F.count(F.lit(1)).alias("cnt"))
    return agg.select("user", *window_columns(F.col("_ws"), F.col("_we"), with_time=False),
                      "urls", "cnt")


_KEPT_USER_WINDOWS_SQL = _wm_sql(1) + """,
w AS (SELECT *, ts - ((ts % 5000) + 5000) % 5000 AS ws FROM r),
k AS (SELECT * FROM w WHERE wm IS NULL OR wm < ws + 4999)"""

WINDOW_URL_CONCAT_SQL = _KEPT_USER_WINDOWS_SQL + """
SELECT "user", make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       string_agg(coalesce(url, 'null'), '##' ORDER BY arrived_at, seq) AS urls,
       arg_min(ts, (arrived_at, seq)) AS first_ts
FROM k GROUP BY "user", ws"""

WINDOW_COUNT_LABEL_SQL = _KEPT_USER_WINDOWS_SQL + """
SELECT "user", make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       '10##' || count(*)::VARCHAR AS label
FROM k GROUP BY "user", ws"""

WINDOW_URL_PROCESS_SQL = _KEPT_USER_WINDOWS_SQL + """
SELECT "user", make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       string_agg(coalesce(url, 'null'), '' ORDER BY arrived_at, seq) AS urls, count(*) AS cnt
FROM k GROUP BY "user", ws"""


# --------------------------------------------------------- hourly and daily

def hourly_top_urls(spark: SparkSession, source: str) -> DataFrame:
    """The three most clicked urls of every hour of event time (ties by url)."""
    df = read_table(spark, source, "click_events").where(
        F.col("ts").isNotNull() & F.col("url").isNotNull())
    counts = (df.withColumn("_ws", floor_to(F.col("ts"), HOUR))
              .groupBy("_ws", "url").agg(F.count(F.lit(1)).alias("cnt")))
    ranked = top_n(counts, ["_ws"], [F.col("cnt").desc(), F.encode("url", "UTF-16BE").asc()], 3)
    return ranked.select(*window_columns(F.col("_ws"), F.col("_ws") + F.lit(HOUR), with_time=False),
                         "url", "cnt", "rownum")


HOURLY_TOP_URLS_SQL = """
WITH c AS (SELECT ts - ((ts % 3600000) + 3600000) % 3600000 AS ws, url, count(*) AS cnt
           FROM click_events WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS rownum FROM c)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       url, cnt, rownum
FROM r WHERE rownum <= 3"""


def daily_cumulative_user_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Per user, clicks so far in the UTC day at every hour (cumulating windows)."""
    per_hour = (timed_clicks(spark, source)
                .groupBy("user", floor_to(F.col("ts"), HOUR).alias("_ss"))
                .agg(F.count(F.lit(1)).alias("_n")))
    windows = expand_slices_to_cumulates(per_hour, HOUR, DAY)
    agg = windows.groupBy("user", "_ws", "_we").agg(F.sum("_n").alias("cnt"))
    return agg.select("user", *window_columns(F.col("_ws"), F.col("_we"), with_time=False), "cnt")


DAILY_CUMULATIVE_USER_CLICKS_SQL = """
WITH c AS (SELECT "user", ts, ts - ((ts % 86400000) + 86400000) % 86400000 AS ws
           FROM click_events WHERE ts IS NOT NULL),
e AS (SELECT c.*, ws + k * 3600000 AS we FROM c, range(1, 25) AS t(k) WHERE ws + k * 3600000 > ts)
SELECT "user", make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       count(*) AS cnt
FROM e GROUP BY "user", ws, we"""


def sliding_hour_user_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per user, clicks in one-hour windows sliding every five minutes."""
    per_slice = (timed_clicks(spark, source)
                 .groupBy("user", floor_to(F.col("ts"), 5 * MINUTE).alias("_ss"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    windows = expand_slices_to_hops(per_slice, 5 * MINUTE, HOUR, 5 * MINUTE)
    agg = windows.groupBy("user", "_ws", "_we").agg(F.sum("_n").alias("cnt"))
    return agg.select("user", *window_columns(F.col("_ws"), F.col("_we"), with_time=False), "cnt")


SLIDING_HOUR_USER_COUNTS_SQL = """
WITH c AS (SELECT "user", ts - ((ts % 300000) + 300000) % 300000 AS last_start
           FROM click_events WHERE ts IS NOT NULL),
e AS (SELECT "user", last_start - k * 300000 AS ws FROM c, range(0, 12) AS t(k))
SELECT "user", make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       count(*) AS cnt
FROM e GROUP BY "user", ws"""
