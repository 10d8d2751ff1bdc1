"""Watermark audits and late-data jobs over click_events.

All of them take rows in arrival order (``arrived_at``, then ``seq``) and
use one watermark shared by all users that advances after every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.chains import cut_lineage
from eventide.operators.lookup import successor
from eventide.operators.watermarks import lateness_class, with_watermarks
from eventide.operators.windows import tumble, window_columns
from eventide.plans.windows import HOUR, SECOND, timed_clicks
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.loads import read_batches
from eventide.streaming.watermarks import trace_batches


def watermark_trace(spark: SparkSession, source: str) -> DataFrame:
    """Bounded-out-of-orderness watermark (2 s, stream form) before and after every click."""
    clicks = read_table(spark, source, "click_events")
    df = with_watermarks(clicks, "ts", delay_ms=2 * SECOND, extra_ms=1)
    return df.select("seq", "ts", "wm_before", "wm_after")


def watermark_punctuated_trace(spark: SparkSession, source: str,
                               marker_user: str = "orbit_cat") -> DataFrame:
    """Watermark moved only by marker rows: clicks of ``marker_user`` (by default the
    busiest handle of the click stream) that carry an event time."""
    clicks = read_table(spark, source, "click_events")
    marker = (F.col("user") == F.lit(marker_user)) & F.col("ts").isNotNull()
    df = with_watermarks(clicks, "ts", delay_ms=0, extra_ms=1, marker=marker)
    return df.select("seq", "ts", "wm_before", "wm_after")


def process_context_trace(spark: SparkSession, source: str) -> DataFrame:
    """Per click: event time, the watermark seen before it and the processing time."""
    clicks = read_table(spark, source, "click_events")
    df = with_watermarks(clicks, "ts", delay_ms=0, extra_ms=1, after=None)
    return df.select("seq", "user", "ts", "wm_before",
                     F.current_timestamp().alias("processed_at"))


def _trace_sql(value: str) -> str:
    return f"""
SELECT seq, ts,
  max({value}) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_before,
  max({value}) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wm_after
FROM click_events"""


WATERMARK_TRACE_SQL = _trace_sql("ts - 2001")
WATERMARK_PUNCTUATED_TRACE_SQL = _trace_sql(
    "CASE WHEN \"user\" = 'orbit_cat' AND ts IS NOT NULL THEN ts - 1 END")


def _user_windows(spark: SparkSession, source: str, delay_ms: int, size_ms: int,
                  lateness_ms: int) -> DataFrame:
    df = with_watermarks(timed_clicks(spark, source), "ts", delay_ms=delay_ms, extra_ms=1)
    df = tumble(df, "ts", size_ms)
    return df.withColumn("_class", lateness_class(F.col("wm_before"), F.col("_we"), lateness_ms))


def late_drop_window_count(spark: SparkSession, source: str) -> DataFrame:
    """Clicks per user and 5-second window (2 s delay) with the watermark that closed it.

    Late rows are dropped.  ``closing_wm`` is the first watermark value at or
    past the window's last millisecond, found by a successor lookup over the
    watermark values; null when the input ends before the window closes.
    """
    df = cut_lineage(_user_windows(spark, source, 2 * SECOND, 5 * SECOND, 0).select(
        "user", "_ws", "_we", "_class", "wm_after"))  # read more than once below
    counts = (df.where(F.col("_class") == "on_time")
              .groupBy("user", "_ws", "_we").agg(F.count(F.lit(1)).alias("cnt"))
              .withColumn("_last", F.col("_we") - F.lit(1)))
    # slices of the watermark axis are cut on the raw event times, which the
    # watermark follows, so the watermark scan is not computed twice
    closing = successor(counts, "_last", df, "wm_after", out="_closing",
                        bounds=timed_clicks(spark, source).select("ts"))
    out = counts.join(closing, on="_last", how="left")
    return out.select("user", *window_columns(F.col("_ws"), F.col("_we"), with_time=False),
                      "cnt", F.col("_closing.wm_after").alias("closing_wm"))


LATE_DROP_WINDOW_COUNT_SQL = """
WITH r AS (
  SELECT *,
    max(ts - 2001) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
    max(ts - 2001) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wm_after,
    ts - ((ts % 5000) + 5000) % 5000 AS ws
  FROM click_events WHERE ts IS NOT NULL),
c AS (SELECT "user", ws, count(*) AS cnt FROM r WHERE wm IS NULL OR wm < ws + 4999 GROUP BY "user", ws),
v AS (SELECT DISTINCT wm_after FROM r WHERE wm_after IS NOT NULL),
e AS (SELECT DISTINCT ws FROM c),
cl AS (SELECT e.ws, (SELECT min(wm_after) FROM v WHERE v.wm_after >= e.ws + 4999) AS closing_wm FROM e)
SELECT "user", make_timestamp(c.ws * 1000) AS window_start, make_timestamp((c.ws + 5000) * 1000) AS window_end,
       cnt, closing_wm
FROM c JOIN cl USING (ws)"""


def allowed_lateness_firings(spark: SparkSession, source: str) -> DataFrame:
    """Firings of per-user 5-second windows with 1 s of allowed lateness.

    A window fires once when the watermark reaches its last millisecond (if
    it has on-time rows) and once more for every accepted late row; the
    count is cumulative.  Windows the watermark never reaches fire once at
    the end of the input.
    """
    return lateness_firings(_user_windows(spark, source, 0, 5 * SECOND, SECOND))


def lateness_firings(df: DataFrame) -> DataFrame:
    """Firings from rows classified by :func:`lateness_class` (``_class``, ``_ws``, ``_we``)."""
    counted = df.where(F.col("_class") != "dropped")
    per_window = counted.groupBy("user", "_ws", "_we").agg(
        F.sum(F.when(F.col("_class") == "on_time", 1).otherwise(0)).cast("bigint").alias("_on"))
    first = (per_window.where(F.col("_on") > 0)
             .select("user", "_ws", "_we", F.lit(1).alias("firing"), F.col("_on").alias("cnt")))
    late = counted.where(F.col("_class") == "late")
    w = Window.partitionBy("user", "_ws").orderBy("arrived_at", "seq")
    late = (late.withColumn("_k", F.row_number().over(w))
            .join(per_window, on=["user", "_ws", "_we"])
            .select("user", "_ws", "_we",
                    (F.col("_k") + F.when(F.col("_on") > 0, 1).otherwise(0)).cast("int").alias("firing"),
                    (F.col("_on") + F.col("_k")).alias("cnt")))
    out = first.unionByName(late)
    return out.select("user", *window_columns(F.col("_ws"), F.col("_we"), with_time=False),
                      "firing", "cnt")


ALLOWED_LATENESS_FIRINGS_SQL = """
WITH r AS (
  SELECT *,
    max(ts - 1) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
    ts - ((ts % 5000) + 5000) % 5000 AS ws
  FROM click_events WHERE ts IS NOT NULL),
k AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 4999 THEN 'on' WHEN wm < ws + 4999 + 1000 THEN 'late'
                     ELSE 'drop' END AS cls FROM r),
p AS (SELECT "user", ws, sum(CASE WHEN cls = 'on' THEN 1 ELSE 0 END) AS n_on FROM k WHERE cls <> 'drop'
      GROUP BY "user", ws),
l AS (SELECT "user", ws, row_number() OVER (PARTITION BY "user", ws ORDER BY arrived_at, seq) AS kk
      FROM k WHERE cls = 'late'),
f AS (SELECT "user", ws, 1 AS firing, n_on AS cnt FROM p WHERE n_on > 0
      UNION ALL
      SELECT l."user", l.ws, (kk + CASE WHEN n_on > 0 THEN 1 ELSE 0 END)::INTEGER, n_on + kk
      FROM l JOIN p USING ("user", ws))
SELECT "user", make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       firing::INTEGER AS firing, cnt::BIGINT AS cnt
FROM f"""


def late_rows_side_output(spark: SparkSession, source: str) -> DataFrame:
    """The side output of clicks beyond 1 s of allowed lateness of their 5-second window.

    The main output of the same job is :func:`allowed_lateness_firings`;
    :func:`late_split` returns both from one classified input.
    """
    return late_split(spark, source)["late"]


def late_split(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Main (window firings) and side (too-late rows) outputs of one classified stream."""
    df = _user_windows(spark, source, 0, 5 * SECOND, SECOND)
    return {"main": lateness_firings(df),
            "late": df.where(F.col("_class") == "dropped").select("seq", "user", "url", "ts")}


LATE_ROWS_SIDE_OUTPUT_SQL = """
WITH r AS (
  SELECT *,
    max(ts - 1) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
    ts - ((ts % 5000) + 5000) % 5000 AS ws
  FROM click_events WHERE ts IS NOT NULL)
SELECT seq, "user", url, ts FROM r WHERE wm >= ws + 4999 + 1000"""


def late_data_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per hour of event time: clicks on time, late but accepted (10 min), and dropped."""
    df = with_watermarks(timed_clicks(spark, source), "ts", delay_ms=0, extra_ms=1, after=None)
    df = tumble(df, "ts", HOUR).withColumn(
        "_class", lateness_class(F.col("wm_before"), F.col("_we"), 10 * 60 * SECOND))
    agg = df.groupBy("_ws").agg(
        *[F.count(F.when(F.col("_class") == c, 1)).alias(n)
          for c, n in (("on_time", "on_time"), ("late", "late"), ("dropped", "dropped"))])
    return agg.select(F.timestamp_millis("_ws").alias("window_start"), "on_time", "late", "dropped")


LATE_DATA_AUDIT_SQL = """
WITH r AS (
  SELECT *,
    max(ts - 1) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
    ts - ((ts % 3600000) + 3600000) % 3600000 AS ws
  FROM click_events WHERE ts IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start,
  count(*) FILTER (WHERE wm IS NULL OR wm < ws + 3599999) AS on_time,
  count(*) FILTER (WHERE wm >= ws + 3599999 AND wm < ws + 3599999 + 600000) AS late,
  count(*) FILTER (WHERE wm >= ws + 3599999 + 600000) AS dropped
FROM r GROUP BY ws"""


def source_watermark_inherit(spark: SparkSession, source: str,
                             view: str = "scores_with_source_watermark") -> DataFrame:
    """The score stream as a view whose event-time column keeps the source's watermark.

    The source assigns the watermark (monotonic form: largest time so far
    less 1 ms) and every row carries the value it saw on arrival,
    ``source_watermark``; the view and any SQL over it read that column
    instead of declaring a watermark of their own.  The streaming form is
    :func:`eventide.streaming.sources.stream_with_source_watermark`.
    """
    scores = read_table(spark, source, "user_scores")
    marked = with_watermarks(scores, "ts", delay_ms=0, extra_ms=1, after=None)
    marked.select("seq", "user", "score", F.timestamp_millis("ts").alias("event_time"),
                  F.col("wm_before").alias("source_watermark")).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, user, score, event_time, source_watermark FROM {view}")


SOURCE_WATERMARK_INHERIT_SQL = """
SELECT seq, "user", score, make_timestamp(ts * 1000) AS event_time,
  max(ts - 1) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS source_watermark
FROM user_scores"""


def late_data_audit_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """:func:`late_data_audit` on a stream of clicks, with the exact per-row watermark.

    Every micro-batch classifies its rows with the watermark carried over
    from the previous batch and appends per-hour counts; the audit is the
    sum of those counts.  Clicks must arrive in arrival order.
    """
    def classify(marked: DataFrame) -> DataFrame:
        framed = tumble(marked, "ts", HOUR).withColumn(
            "_class", lateness_class(F.col("wm_before"), F.col("_we"), 10 * 60 * SECOND))
        return framed.groupBy("_ws").agg(
            *[F.count(F.when(F.col("_class") == c, 1)).alias(c) for c in ("on_time", "late", "dropped")])

    stream = stream_table(spark, source, "click_events", max_files_per_trigger).where(F.col("ts").isNotNull())
    trace_batches(stream, out, f"{checkpoint}/state", checkpoint, shape=classify).awaitTermination()
    parts = read_batches(spark, out, "_ws bigint, on_time bigint, late bigint, dropped bigint", checkpoint)
    totals = parts.groupBy("_ws").agg(*[F.sum(c).alias(c) for c in ("on_time", "late", "dropped")])
    return totals.select(F.timestamp_millis("_ws").alias("window_start"), "on_time", "late", "dropped")


def event_time_lag_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Per hour of arrival: how far event time trails arrival, to choose a watermark delay.

    ``clicks`` and ``timed`` (with an event time) per arrival hour, the
    largest lag (arrival minus event time, ms) and how many clicks lag by
    more than 2 s, 1 min and 1 h.  One aggregation, combined per task before
    the shuffle.
    """
    clicks = read_table(spark, source, "click_events")
    lag = F.unix_millis("arrived_at") - F.col("ts")
    hour = F.unix_millis("arrived_at") - F.pmod(F.unix_millis("arrived_at"), F.lit(HOUR))
    agg = clicks.groupBy(hour.alias("_h")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count("ts").alias("timed"), F.max(lag).alias("max_lag_ms"),
        *[F.count(F.when(lag > limit, 1)).alias(name)
          for name, limit in (("over_2s", 2 * SECOND), ("over_1min", 60 * SECOND), ("over_1h", HOUR))])
    return agg.select(F.timestamp_millis("_h").alias("arrival_hour"), "clicks", "timed", "max_lag_ms",
                      "over_2s", "over_1min", "over_1h")


EVENT_TIME_LAG_BY_HOUR_SQL = """
WITH c AS (SELECT epoch_us(arrived_at) // 1000 AS a, ts FROM click_events)
SELECT make_timestamp((a - a % 3600000) * 1000) AS arrival_hour, count(*) AS clicks, count(ts) AS timed,
       max(a - ts) AS max_lag_ms, count(*) FILTER (WHERE a - ts > 2000) AS over_2s,
       count(*) FILTER (WHERE a - ts > 60000) AS over_1min, count(*) FILTER (WHERE a - ts > 3600000) AS over_1h
FROM c GROUP BY a - a % 3600000"""
