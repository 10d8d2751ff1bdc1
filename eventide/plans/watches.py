"""Jobs that keep state per key while a stream runs: timers, top lists, floods and interval joins.

The ``*_into`` forms take the folder of a job: a restart on the same folder
continues where the job stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.joins import BROADCAST_RULE_MATCH_SQL, INTERVAL_JOIN_CLICKS_SCORES_SQL, matched_rules
from eventide.session import run_dir
from eventide.sources.tables import stream_table
from eventide.streaming.charts import chart_stays, current_stays
from eventide.streaming.joins import interval_join_streams
from eventide.streaming.keyed import bursts, keyed_state, open_bursts, running_top_n, timer_firings, trailing_counts
from eventide.streaming.loads import load_batches, load_files, read_batches

FLOOD_CLICKS, FLOOD_US = 10, 5_000_000


def click_flood_alerts_into(spark: SparkSession, source: str, base: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert for every flood of a user's clicks once it is over; floods open at the end come from the state."""
    clicks = stream_table(spark, source, "click_events", max_files_per_trigger).withWatermark("arrived_at", "1 second")
    with keyed_state(spark):
        load = load_files(bursts(clicks, "user", "arrived_at", FLOOD_CLICKS, FLOOD_US), f"{base}/alerts", f"{base}/checkpoint")
    load.awaitTermination()
    over = spark.read.schema("user string, start_us bigint, end_us bigint, peak bigint").parquet(f"{base}/alerts")
    still = open_bursts(spark, f"{base}/checkpoint", "user", FLOOD_CLICKS, FLOOD_US)
    return over.union(still).select("user", F.timestamp_micros("start_us").alias("started_at"),
                                    F.timestamp_micros("end_us").alias("ended_at"), "peak")


def click_flood_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Users who click ten times within five seconds, one row per flood with its start, end and peak."""
    return click_flood_alerts_into(spark, source, run_dir(spark, "click_flood_alerts"))


CLICK_FLOOD_ALERTS_SQL = """
WITH c AS (SELECT "user", epoch_us(arrived_at) AS us, count(*) OVER (
             PARTITION BY "user" ORDER BY epoch_us(arrived_at) RANGE BETWEEN 5000000 PRECEDING AND CURRENT ROW) AS n FROM click_events),
f AS (SELECT *, lag(us) OVER (PARTITION BY "user" ORDER BY us) AS before FROM c WHERE n >= 10),
g AS (SELECT *, sum(CASE WHEN before IS NULL OR us - before > 5000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY "user" ORDER BY us ROWS UNBOUNDED PRECEDING) AS flood FROM f)
SELECT "user", make_timestamp(min(us)) AS started_at, make_timestamp(max(us)) AS ended_at, max(n) AS peak
FROM g GROUP BY "user", flood"""


def fired_timers_into(spark: SparkSession, source: str, base: str, delay: str = "0 seconds",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Timers one second after each click, per user, fired by the watermark of the stream."""
    clicks = stream_table(spark, source, "click_events", max_files_per_trigger)
    timed = clicks.withColumn("time", F.timestamp_millis("ts")).withWatermark("time", delay)
    with keyed_state(spark):
        load = load_files(timer_firings(timed.select("user", "time", (F.col("ts") + 1000).alias("at")), "user", "at"),
                          f"{base}/fired", f"{base}/checkpoint")
    load.awaitTermination()
    return spark.read.schema("user string, timer_ms bigint").parquet(f"{base}/fired")


def fired_click_timers(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct timer that a stream of clicks reaches, once."""
    return fired_timers_into(spark, source, run_dir(spark, "fired_click_timers"))


FIRED_CLICK_TIMERS_SQL = """
SELECT DISTINCT "user", ts + 1000 AS timer_ms FROM click_events WHERE ts + 1000 <= (SELECT max(ts) FROM click_events)"""

TOP_COLUMNS = ["product_id", "product_name", "sales", "reported_at"]
TOP_CHANGES = "batch_id bigint, category string, op string, product_id string, product_name string, sales bigint, reported_at timestamp"


def best_reports_into(spark: SparkSession, source: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reports that entered (+I) or left (-D) the top three of their category, by micro-batch."""
    reports = stream_table(spark, source, "product_reports", max_files_per_trigger).where("sales is not null")
    order = {"sales": False, "reported_at": True, "product_id": True, "product_name": True}
    with keyed_state(spark):
        load = load_batches(running_top_n(reports, "category", TOP_COLUMNS, order, 3), f"{base}/checkpoint",
                            lambda batch, number: {"changes": batch.select(F.lit(number).cast("bigint").alias("batch_id"), "*")},
                            {"changes": f"{base}/changes"}, mode="update")
    load.awaitTermination()
    return read_batches(spark, f"{base}/changes", TOP_CHANGES, f"{base}/checkpoint")


def best_reports_by_batch(spark: SparkSession, source: str) -> DataFrame:
    """How the three best-selling reports of each category change with every batch of reports."""
    return best_reports_into(spark, source, run_dir(spark, "best_reports_by_batch"))


def click_score_pairs_into(spark: SparkSession, source: str, base: str, delay: str = "10 minutes",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Pairs of clicks and scores of one user less than five seconds apart, from two streams."""
    clicks = stream_table(spark, source, "click_events", max_files_per_trigger).select(
        F.col("seq").alias("click_seq"), "user", F.col("ts").alias("click_ts"))
    scores = stream_table(spark, source, "user_scores", max_files_per_trigger).select(
        F.col("seq").alias("score_seq"), "user", F.col("ts").alias("score_ts"))
    pairs = interval_join_streams(scores, clicks, "user", "score_ts", "click_ts", 5000, delay)
    with keyed_state(spark):  # the rows that wait for partners need not fit into memory
        load = load_files(pairs.select("click_seq", "score_seq", "user", "click_ts", "score_ts"), f"{base}/pairs",
                          f"{base}/checkpoint")
    load.awaitTermination()
    return spark.read.schema("click_seq bigint, score_seq bigint, user string, click_ts bigint, score_ts bigint").parquet(
        f"{base}/pairs")


def streamed_click_score_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Clicks paired with scores of the same user as both stream in."""
    return click_score_pairs_into(spark, source, run_dir(spark, "click_score_pairs"))


STREAMED_CLICK_SCORE_PAIRS_SQL = INTERVAL_JOIN_CLICKS_SCORES_SQL


def category_chart_history_into(spark: SparkSession, source: str, base: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stays in the charts of all categories; those that last come from the state of the stopped stream."""
    reports = stream_table(spark, source, "report_feed", max_files_per_trigger)
    with keyed_state(spark):
        load = load_files(chart_stays(reports, "category", "product_id", "sales", ("arrived_at", "seq"), 3),
                          f"{base}/left", f"{base}/checkpoint")
    load.awaitTermination()
    left = spark.read.schema("category string, item string, entered_seq bigint, entered_us bigint, "
                             "left_seq bigint, left_us bigint").parquet(f"{base}/left")
    return left.union(current_stays(spark, f"{base}/checkpoint", "category")).select(
        "category", F.col("item").alias("product_id"), "entered_seq", F.timestamp_micros("entered_us").alias("entered_at"),
        "left_seq", F.timestamp_micros("left_us").alias("left_at"))


def category_chart_history(spark: SparkSession, source: str) -> DataFrame:
    """When each product entered and left the three with the highest total sales of its category."""
    return category_chart_history_into(spark, source, run_dir(spark, "category_chart_history"))


MATCH = "item_seq bigint, shape string, name string, ts bigint, rule_id bigint, color string"
LATEST = ("batch_id bigint, shape string, rule struct<arrived_at:timestamp,rule_id:bigint,color:string>, "
          "item struct<arrived_at:timestamp,seq:bigint,name:string,ts:bigint>")


def matched_rules_into(spark: SparkSession, source: str, base: str, stored_rules: DataFrame | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Clicks matched with the rules of their shape (the user handle) while both stream in.

    Every batch stores the latest rule and item of the shapes that it changes.
    The next one takes them as its first rows, so a busy shape is matched by
    many tasks.  Within a batch, rows count in order of arrival.
    ``stored_rules`` are in force when the stream first starts.
    """
    paths, checkpoint = {n: f"{base}/{n}" for n in ("matches", "latest")}, f"{base}/checkpoint"
    rule = F.struct("arrived_at", "rule_id", "color")
    none, before = F.lit(None), F.timestamp_seconds(F.lit(-62_135_596_800))  # the first day of year 1
    items = stream_table(spark, source, "click_events", max_files_per_trigger).select(
        F.col("user").alias("shape"), none.alias("rule"), F.struct("arrived_at", "seq", F.col("url").alias("name"), "ts").alias("item"))
    rules = stream_table(spark, source, "rule_updates", max_files_per_trigger).select("shape", rule.alias("rule"), none.alias("item"))

    def match(batch: DataFrame, number: int) -> dict[str, DataFrame]:
        known = read_batches(spark, paths["latest"], LATEST, checkpoint).groupBy("shape").agg(
            F.max_by(F.struct("rule", "item"), "batch_id").alias("last")).select("shape", "last.*")
        if stored_rules and not number:
            known = stored_rules.where("shape is not null").groupBy("shape").agg(F.max(rule).alias("rule")).withColumn("item", none)
        known = known.select("shape", F.col("rule").withField("arrived_at", before).alias("rule"),
                             F.col("item").cast(batch.schema["item"].dataType).withField("arrived_at", before).alias("item"))
        rows = batch.where("shape is not null").union(known)
        latest = rows.groupBy("shape").agg(F.max("rule").alias("rule"), F.max("item").alias("item"),
                                           F.min("rule.arrived_at").alias("since")).where("rule is not null")
        changed = F.lit(not number) | (F.col("rule.arrived_at") > before) | (F.col("item.arrived_at") > before)
        return {"matches": matched_rules(rows.where("item is not null").select("shape", "item.*"),
                                         rows.where("rule is not null").select("shape", "rule.*")),
                "latest": latest.where(changed).select(  # an item from before the first rule is not stored
                    F.lit(number).cast("bigint").alias("batch_id"), "shape", "rule",
                    F.when(F.col("item.arrived_at") >= F.col("since"), F.col("item")).alias("item"))}

    load_batches(items.union(rules), checkpoint, match, paths).awaitTermination()
    return read_batches(spark, paths["matches"], MATCH, checkpoint)


def streamed_rule_match(spark: SparkSession, source: str) -> DataFrame:
    """The item before each click with the rule that is in force for its shape, from two streams."""
    return matched_rules_into(spark, source, run_dir(spark, "streamed_rule_match"))


STREAMED_RULE_MATCH_SQL = BROADCAST_RULE_MATCH_SQL


def trailing_counts_into(spark: SparkSession, source: str, base: str, delay: str = "0 seconds",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Clicks of the same user in the five seconds up to each click, as the watermark passes it."""
    clicks = stream_table(spark, source, "click_events", max_files_per_trigger)
    timed = clicks.select("user", "seq", "ts", "arrived_at", F.timestamp_millis("ts").alias("time")).withWatermark("time", delay)
    with keyed_state(spark):
        load = load_files(trailing_counts(timed, "user", "ts", 5000), f"{base}/counts", f"{base}/checkpoint")
    load.awaitTermination()
    return spark.read.schema("user string, seq bigint, ts bigint, cnt bigint").parquet(f"{base}/counts").select(
        "seq", "user", "ts", "cnt")


def streamed_trailing_counts(spark: SparkSession, source: str) -> DataFrame:
    """How many clicks each user made in the five seconds up to every click, from a stream."""
    return trailing_counts_into(spark, source, run_dir(spark, "streamed_trailing_counts"))


STREAMED_TRAILING_COUNTS_SQL = """
WITH k AS (SELECT "user", ts, arg_min(seq, (arrived_at, seq)) AS seq FROM click_events WHERE ts IS NOT NULL GROUP BY ALL)
SELECT seq, "user", ts, count(*) OVER (PARTITION BY "user" ORDER BY ts RANGE BETWEEN 5000 PRECEDING AND CURRENT ROW) AS cnt FROM k"""
