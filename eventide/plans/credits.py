"""Which page earned a score: scores credited to the last page that their user clicked before.

Clicks and scores stream in together.  Every batch stores its rows and writes
the credits that it changes; of several credits for a score the latest click
counts, so nothing written before has to be changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import versioned_lookup
from eventide.operators.scan import tasks_for
from eventide.plans.visits import HALF_HOUR_MS
from eventide.plans.windows import DAY
from eventide.session import run_dir
from eventide.sources.tables import stream_table
from eventide.streaming.loads import load_batches, read_batches

CLICK = "user string, click_ts bigint, click_at timestamp, click_seq bigint, url string"
SCORE = "user string, ts bigint, seq bigint, score bigint"
CREDIT = "seq bigint, score bigint, click struct<click_ts:bigint,click_at:timestamp,click_seq:bigint,url:string>"


def _credited(scores: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each score with its user's latest click in the half hour up to it, or null."""
    fields = ["click_ts", "click_at", "click_seq", "url"]
    tasks = tasks_for(scores.select("ts").union(clicks.select("click_ts")))
    found = versioned_lookup(scores, "ts", clicks.select("user", *fields), "user", "click_ts", ["click_at", "click_seq"], fields,
                             how="left", tasks=tasks)
    return found.select("seq", "score", F.when(F.col("click_ts") >= F.col("ts") - HALF_HOUR_MS, F.struct(*fields)).alias("click"))


def page_score_attribution_into(spark: SparkSession, source: str, base: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the credits up to date from both streams; a restart on the same folder continues."""
    paths, checkpoint = {n: f"{base}/{n}" for n in ("clicks", "scores", "credits")}, f"{base}/checkpoint"
    sane = F.abs(F.col("ts") * 1000 - F.unix_micros("arrived_at")) <= DAY * 1000
    none = F.lit(None)
    clicks = stream_table(spark, source, "click_events", max_files_per_trigger).where(sane & F.col("url").isNotNull()).select(
        "user", "ts", "arrived_at", "seq", "url", none.cast("bigint").alias("score"))
    scores = stream_table(spark, source, "user_scores", max_files_per_trigger).where(sane & F.col("score").isNotNull()).select(
        "user", "ts", "arrived_at", "seq", none.cast("string").alias("url"), "score")

    def credits(batch: DataFrame) -> dict[str, DataFrame]:
        new_clicks = batch.where("score is null").select(
            "user", F.col("ts").alias("click_ts"), F.col("arrived_at").alias("click_at"), F.col("seq").alias("click_seq"), "url")
        new_scores = batch.where("score is not null").select("user", "ts", "seq", "score")
        # only stored rows within half an hour of the new ones can matter
        ends = batch.groupBy(F.col("score").isNull().alias("clicked")).agg(F.min("ts").alias("low"), F.max("ts").alias("high")).collect()
        out = {"clicks": new_clicks, "scores": new_scores, "credits": spark.createDataFrame([], CREDIT)}
        for low, high in [(r["low"], r["high"]) for r in ends if not r["clicked"]]:
            stored = read_batches(spark, paths["clicks"], CLICK, checkpoint).where(
                F.col("click_ts").between(low - HALF_HOUR_MS, high))
            out["credits"] = _credited(new_scores, stored.union(new_clicks))
        for low, high in [(r["low"], r["high"]) for r in ends if r["clicked"]]:
            stored = read_batches(spark, paths["scores"], SCORE, checkpoint).where(F.col("ts").between(low, high + HALF_HOUR_MS))
            if stored.take(1):  # otherwise all new clicks would be sorted again for no score
                out["credits"] = out["credits"].union(_credited(stored, new_clicks).where("click is not null"))
        return out

    load_batches(clicks.union(scores), checkpoint, credits, paths).awaitTermination()
    latest = read_batches(spark, paths["credits"], CREDIT, checkpoint).groupBy("seq").agg(
        F.max("click").alias("click"), F.max("score").alias("score"))
    return latest.groupBy("click.url").agg(F.count("*").alias("scores"), F.sum("score").alias("total"))


def page_score_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Number and sum of the scores that each page earned; scores without a click before them have no url."""
    return page_score_attribution_into(spark, source, run_dir(spark, "page_score_attribution"))


PAGE_SCORE_ATTRIBUTION_SQL = """
WITH s AS (SELECT "user", ts, seq, score FROM user_scores
           WHERE score IS NOT NULL AND abs(ts * 1000 - epoch_us(arrived_at)) <= 86400000000),
c AS (SELECT "user", ts, url, arrived_at, seq FROM click_events
      WHERE url IS NOT NULL AND abs(ts * 1000 - epoch_us(arrived_at)) <= 86400000000),
b AS (SELECT s.seq, any_value(s.score) AS score, arg_max(c.url, (c.ts, c.arrived_at, c.seq)) AS url
      FROM s LEFT JOIN c ON c."user" = s."user" AND c.ts BETWEEN s.ts - 1800000 AND s.ts GROUP BY s.seq)
SELECT url, count(*) AS scores, sum(score)::BIGINT AS total FROM b GROUP BY url"""
