"""Tables that a click stream keeps right: without redeliveries, or counted by hour and url.

Every micro-batch is compared with what earlier ones committed, so results do
not depend on how the input is cut into batches, nor on stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir
from eventide.sources.tables import SCHEMAS, stream_table
from eventide.streaming.loads import load_batches, read_batches

CLICK = ["user_id", "user", "url", "ts"]
VISITS_SCHEMA = "window_start timestamp, url string, user string, clicks bigint"
REPORT_SCHEMA = "window_start timestamp, url string, clicks bigint, visitors bigint, hour_clicks bigint"


def deduplicated_click_load_into(spark: SparkSession, source: str, table: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the first delivery of every click from a stream in arrival order; a restart continues."""
    def first_deliveries(batch: DataFrame) -> dict[str, DataFrame]:
        timed = batch.where(F.col("ts").isNotNull())
        first = timed.groupBy(*CLICK).agg(
            F.min_by(F.struct("seq", "bucket", "arrived_at"), F.struct("arrived_at", "seq")).alias("first")).select(
            *CLICK, "first.*").withColumn("click", F.struct(*CLICK))
        loaded = read_batches(spark, table, SCHEMAS["click_events"], checkpoint).where(F.col("ts").isNotNull())
        new = first.join(loaded.select(F.struct(*CLICK).alias("click")), "click", "left_anti")
        return {"clicks": new.select(*batch.columns).union(batch.where(F.col("ts").isNull()))}

    stream = stream_table(spark, source, "click_events", max_files_per_trigger)
    load_batches(stream, checkpoint, first_deliveries, {"clicks": table}).awaitTermination()
    return read_batches(spark, table, SCHEMAS["click_events"], checkpoint)


def deduplicated_click_load(spark: SparkSession, source: str) -> DataFrame:
    """Clicks loaded from a stream without redeliveries; clicks without a time are all kept."""
    base = run_dir(spark, "deduplicated_click_load")
    return deduplicated_click_load_into(spark, source, f"{base}/table", f"{base}/checkpoint")


DEDUPLICATED_CLICK_LOAD_SQL = """
SELECT seq, user_id, "user", url, ts, bucket, make_timestamp(epoch_us(arrived_at)) AS arrived_at FROM click_events
QUALIFY ts IS NULL OR row_number() OVER (PARTITION BY user_id, "user", url, ts ORDER BY arrived_at, seq) = 1"""


def latest_report(report: DataFrame) -> DataFrame:
    """Of every hour, the rows written last: each correction adds clicks to its hour."""
    last = report.groupBy("window_start").agg(F.max("hour_clicks").alias("hour_clicks"))
    return report.join(last, ["window_start", "hour_clicks"]).select("window_start", "url", "clicks", "visitors")


def hourly_url_report_into(spark: SparkSession, source: str, base: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep clicks and visitors per hour and url up to date from a stream; a restart continues.

    A batch adds its clicks per user to the visits, then writes the hours it
    touched anew, counted over all their visits.
    """
    paths, checkpoint = {"visits": f"{base}/visits", "report": f"{base}/report"}, f"{base}/checkpoint"

    def corrected_hours(batch: DataFrame) -> dict[str, DataFrame]:
        hour = F.timestamp_seconds(F.floor(F.col("ts") / 3_600_000) * 3600)
        visits = batch.where("ts is not null and url is not null").groupBy(
            hour.alias("window_start"), "url", "user").agg(F.count("*").alias("clicks"))
        touched = visits.select("window_start").distinct()
        earlier = read_batches(spark, paths["visits"], VISITS_SCHEMA, checkpoint).join(touched, "window_start", "left_semi")
        known = visits.unionByName(earlier)
        totals = known.groupBy("window_start").agg(F.sum("clicks").alias("hour_clicks"))
        urls = known.groupBy("window_start", "url", "user").agg(F.sum("clicks").alias("clicks")).groupBy(
            "window_start", "url").agg(F.sum("clicks").alias("clicks"), F.count("*").alias("visitors"))
        return {"visits": visits, "report": urls.join(totals, "window_start").select(
            "window_start", "url", "clicks", "visitors", "hour_clicks")}

    stream = stream_table(spark, source, "click_events", max_files_per_trigger)
    load_batches(stream, checkpoint, corrected_hours, paths, shared="visits").awaitTermination()
    return latest_report(read_batches(spark, paths["report"], REPORT_SCHEMA, checkpoint))


def hourly_url_report_table(spark: SparkSession, source: str) -> DataFrame:
    """Clicks and distinct users per hour of event time and url, late clicks included."""
    return hourly_url_report_into(spark, source, run_dir(spark, "hourly_url_report"))


HOURLY_URL_REPORT_TABLE_SQL = """
SELECT make_timestamp(floor(ts / 3600000)::BIGINT * 3600000000) AS window_start, url, count(*) AS clicks,
       count(DISTINCT "user") AS visitors
FROM click_events WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY ALL"""
