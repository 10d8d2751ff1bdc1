"""Row-level jobs over click_events: maps, filters, side outputs, scalar
fields, views, connected streams, counters and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import register_substring, substring_in_range, utf16_length
from eventide.operators.partitioning import key_by, partition_custom, rebalance, rescale, shuffle
from eventide.operators.transforms import connect, side_outputs
from eventide.sources.tables import read_table


# Click columns in DuckDB, with arrival time as a UTC timestamp without zone.
_CLICK_COLUMNS = ('seq, user_id, "user", url, ts, bucket, '
                     'make_timestamp(epoch_us(arrived_at)) AS arrived_at')


def _clicks(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "click_events")


def map_url_prefix(spark: SparkSession, source: str) -> DataFrame:
    """Every click with 'MAP_' before its url (a null url reads as 'null')."""
    clicks = _clicks(spark, source)
    return clicks.select("seq", F.concat(F.lit("MAP_"), F.coalesce("url", F.lit("null"))).alias("mapped"))


MAP_URL_PREFIX_SQL = """SELECT seq, 'MAP_' || coalesce(url, 'null') AS mapped FROM click_events"""


def filter_url_prefix(spark: SparkSession, source: str, prefix: str = "/product") -> DataFrame:
    """Clicks whose url starts with ``prefix`` (case-sensitive, no trimming)."""
    return _clicks(spark, source).where(F.col("url").startswith(prefix))


FILTER_URL_PREFIX_SQL = f"""SELECT {_CLICK_COLUMNS} FROM click_events WHERE starts_with(url, '/product')"""


def per_user_outputs(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Main output: every click unchanged.  Side output: a labelled record per click."""
    clicks = _clicks(spark, source)
    return side_outputs(clicks, {
        "main": lambda d: d,
        "side": lambda d: d.select("seq", F.concat(F.lit("SideOutput-"), F.col("user")).alias("label")),
    })


def side_output_per_user(spark: SparkSession, source: str) -> DataFrame:
    """The side output of :func:`per_user_outputs`: 'SideOutput-<user>' per click."""
    return per_user_outputs(spark, source)["side"]


SIDE_OUTPUT_PER_USER_SQL = """SELECT seq, 'SideOutput-' || "user" AS label FROM click_events"""


def click_scalar_fields(spark: SparkSession, source: str) -> DataFrame:
    """Everyday scalar functions over clicks: upper case, UTF-16 length, time shift,
    truncating division and remainder, null test."""
    c = _clicks(spark, source)
    return c.select(
        "seq",
        F.upper("user").alias("user_upper"),
        utf16_length(F.col("url")).alias("url_len"),
        (F.col("ts") - F.lit(5000)).alias("ts_minus_5s"),
        F.expr("ts div 60000").alias("minute_no"),
        (F.col("ts") % F.lit(60000)).alias("minute_ms"),
        F.col("url").isNotNull().alias("has_url"))


CLICK_SCALAR_FIELDS_SQL = """
SELECT seq, upper("user") AS user_upper, {UTF16_LEN}::INTEGER AS url_len,
       ts - 5000 AS ts_minus_5s, (ts - ts % 60000) // 60000 AS minute_no, ts % 60000 AS minute_ms,
       url IS NOT NULL AS has_url
FROM click_events""".replace("{UTF16_LEN}", "(length(url) + length(regexp_replace(url, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))")


def first_n_clicks(spark: SparkSession, source: str, n: int = 1000) -> DataFrame:
    """The first ``n`` clicks in arrival order.

    ``orderBy`` + ``limit`` is planned as a top-n per task and one merge of
    at most ``n`` rows per task, never a full sort.
    """
    return _clicks(spark, source).orderBy("arrived_at", "seq").limit(n)


FIRST_N_CLICKS_SQL = f"""SELECT {_CLICK_COLUMNS} FROM click_events ORDER BY click_events.arrived_at, seq LIMIT 1000"""


def click_rowtime_view(spark: SparkSession, source: str, view: str = "click_rowtime") -> DataFrame:
    """Clicks as a named view: renamed by position, with event time and row time in ms."""
    clicks = _clicks(spark, source).select("seq", "user", "url", "ts")
    typed = clicks.toDF("id", "name", "page", "ts").select(
        "id", "name", "page", F.timestamp_millis("ts").alias("event_time"))
    typed.withColumn("rowtime_ms", F.unix_millis("event_time")).createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, name, page, event_time, rowtime_ms FROM {view}")


CLICK_ROWTIME_VIEW_SQL = """
SELECT seq AS id, "user" AS name, url AS page, make_timestamp(ts * 1000) AS event_time, ts AS rowtime_ms
FROM click_events"""


def connect_clicks_scores(spark: SparkSession, source: str) -> DataFrame:
    """Clicks and scores as one stream of (side, seq, user, value) keeping each row's origin."""
    clicks = _clicks(spark, source)
    scores = read_table(spark, source, "user_scores")
    return connect(clicks, scores,
                   lambda d: d.select("seq", "user", F.col("url").alias("value")),
                   lambda d: d.select("seq", "user", F.col("score").cast("string").alias("value")),
                   names=("click", "score"))


CONNECT_CLICKS_SCORES_SQL = """
SELECT 'click' AS side, seq, "user", url AS value FROM click_events
UNION ALL SELECT 'score', seq, "user", score::VARCHAR FROM user_scores"""


def count_through(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Pass rows through unchanged while counting them as a job metric.

    The count is read from the observation after an action on the returned
    DataFrame; metrics of failed task attempts are discarded, so retries do
    not count a row twice.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("cnt")), obs


def row_counter(spark: SparkSession, source: str) -> DataFrame:
    """Run the clicks through a counting pass-through and report the counter."""
    passed, obs = count_through(_clicks(spark, source))
    passed.write.format("noop").mode("overwrite").save()
    return spark.createDataFrame([(int(obs.get["cnt"]),)], "cnt bigint")


ROW_COUNTER_SQL = """SELECT count(*) AS cnt FROM click_events"""


def url_prefix_outputs(spark: SparkSession, source: str, name: str = "sub") -> dict[str, DataFrame]:
    """Apply the registered substring function as ``name(url, 0, 5)``.

    Main output: (seq, prefix) for every click whose url is long enough.
    Errors: (seq, error) for clicks whose url is too short for the call.
    """
    register_substring(spark, name)
    clicks = _clicks(spark, source).where(F.col("url").isNotNull())
    ok = substring_in_range(F.col("url"), F.lit(0), F.lit(5))
    return {
        "main": clicks.where(ok).select("seq", F.expr(f"{name}(url, 0, 5)").alias("prefix")),
        "errors": clicks.where(~ok).select("seq", F.lit("substring range [0, 5) out of bounds").alias("error")),
    }


def url_substring_udf(spark: SparkSession, source: str) -> DataFrame:
    """Prefix of five UTF-16 code units of every url, through a named SQL function."""
    return url_prefix_outputs(spark, source)["main"]


URL_SUBSTRING_UDF_SQL = """
SELECT seq, substr(url, 1, 5) AS prefix FROM click_events
WHERE url IS NOT NULL AND length(url) + length(regexp_replace(url, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) >= 5"""


def partition_clicks_by_bucket(spark: SparkSession, source: str, n: int = 4) -> DataFrame:
    """Clicks placed in partition ``bucket mod n`` (null buckets in partition 0)."""
    clicks = _clicks(spark, source).withColumn(
        "partition_no", F.pmod(F.coalesce("bucket", F.lit(0)), F.lit(n)).cast("int"))
    return partition_custom(clicks, n, F.col("partition_no")).select("seq", "bucket", "partition_no")


PARTITION_CLICKS_BY_BUCKET_SQL = """
SELECT seq, bucket, (((coalesce(bucket, 0) % 4) + 4) % 4)::INTEGER AS partition_no FROM click_events"""


def key_by_user(spark: SparkSession, source: str) -> DataFrame:
    """Clicks hash-partitioned by user: every user's rows in one partition."""
    return key_by(_clicks(spark, source), "user")


KEY_BY_USER_SQL = f"""SELECT {_CLICK_COLUMNS} FROM click_events"""


def rebalance_clicks(spark: SparkSession, source: str, n: int = 16, how: str = "round_robin") -> DataFrame:
    """Clicks spread over ``n`` partitions: ``round_robin``, ``random`` or ``shrink``."""
    clicks = _clicks(spark, source)
    if how == "round_robin":
        return rebalance(clicks, n)
    if how == "random":
        return shuffle(clicks, n, "seq")
    if how == "shrink":
        return rescale(clicks, n)
    raise ValueError(how)


REBALANCE_CLICKS_SQL = KEY_BY_USER_SQL
