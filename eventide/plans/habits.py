"""What users do over days: how many come back, and how far their visits get towards a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import BEFORE, UPTO, ScanAgg, ordered_scan
from eventide.plans.visits import HALF_HOUR_MS, VISIT_ORDER
from eventide.plans.windows import DAY, timed_clicks

#: Pages on the way to a purchase, in order.
FUNNEL = (("product", "/product/"), ("cart", "/cart"), ("checkout", "/checkout"))


def day_of(ms: F.Column) -> F.Column:
    """UTC day of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY)).cast("int"))


def daily_purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Visits per day, and how many of them reached a product page, then the cart, then the checkout.

    A visit ends with more than 30 minutes without a click and belongs to the
    day of its first click.  Other clicks may lie between the stages.
    """
    stage = F.coalesce(*[F.when(F.startswith("url", F.lit(start)), F.lit(name)) for name, start in FUNNEL])
    clicks = timed_clicks(spark, source).select("user", *VISIT_ORDER, stage.alias("stage"))
    rows = ordered_scan(clicks, VISIT_ORDER, [ScanAgg("previous", "max", F.col("ts"), BEFORE)], keys=["user"])
    begins = F.col("previous").isNull() | (F.col("ts") - F.col("previous") > HALF_HOUR_MS)
    visits = ordered_scan(rows, VISIT_ORDER, [ScanAgg("begin", "max", F.when(begins, F.col("ts")), UPTO)],
                          keys=["user"], sliced=True)
    place = F.struct(*VISIT_ORDER)
    # the first product click, and the last click of the later stages, are found without the visit's whole list
    first = visits.groupBy("user", "begin").agg(F.min(F.when(F.col("stage") == "product", place)).alias("product"))
    staged = visits.where(F.col("stage").isin("cart", "checkout")).join(first.where("product is not null"), ["user", "begin"])
    later = staged.where(place > F.col("product")).groupBy("user", "begin").agg(
        F.min(F.when(F.col("stage") == "cart", place)).alias("cart"),
        F.max(F.when(F.col("stage") == "checkout", place)).alias("checkout"))
    reached = first.join(later, ["user", "begin"], "left")
    return reached.groupBy(day_of(F.col("begin")).alias("day")).agg(
        F.count("*").alias("visits"), F.count("product").alias("product_visits"), F.count("cart").alias("cart_visits"),
        F.count_if(F.col("checkout") > F.col("cart")).alias("checkout_visits"))


DAILY_PURCHASE_FUNNEL_SQL = """
WITH p AS (SELECT *, row_number() OVER w AS n, lag(ts) OVER w AS previous FROM click_events WHERE ts IS NOT NULL
           WINDOW w AS (PARTITION BY "user" ORDER BY ts, arrived_at, seq)),
v AS (SELECT *, sum(CASE WHEN previous IS NULL OR ts - previous > 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY "user" ORDER BY n) AS visit FROM p),
a AS (SELECT "user", visit, min(ts) AS b, min(CASE WHEN starts_with(url, '/product/') THEN n END) AS p FROM v GROUP BY ALL),
c AS (SELECT a.*, (SELECT min(n) FROM v WHERE v."user" = a."user" AND v.visit = a.visit AND n > p AND starts_with(url, '/cart')) AS c FROM a),
o AS (SELECT c.*, (SELECT min(n) FROM v WHERE v."user" = c."user" AND v.visit = c.visit AND n > c.c AND starts_with(url, '/checkout')) AS o FROM c)
SELECT CAST(make_timestamp(b * 1000) AS DATE) AS day, count(*) AS visits, count(p) AS product_visits, count(c) AS cart_visits,
       count(o) AS checkout_visits FROM o GROUP BY 1"""


def daily_user_retention(spark: SparkSession, source: str) -> DataFrame:
    """Users by the day they were first seen, and how many of them were active so many days later.

    Clicks whose time lies more than a day from their arrival come from a wrong
    clock and are left out.
    """
    arrived = F.unix_micros("arrived_at")
    clicks = timed_clicks(spark, source).where(
        F.col("user_id").isNotNull() & (F.abs(F.col("ts") * 1000 - arrived) <= DAY * 1000))
    active = clicks.select("user_id", day_of(F.col("ts")).alias("day")).distinct()
    first = active.groupBy("user_id").agg(F.min("day").alias("first_day"))
    return active.join(first, "user_id").groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count("*").alias("users"))


DAILY_USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM click_events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND abs(ts * 1000 - epoch_us(arrived_at)) <= 86400000000),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM a)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS users FROM f GROUP BY ALL"""
