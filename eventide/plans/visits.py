"""Visits: what users do in their own order of event time.

A user's clicks are ordered by event time, then arrival; nothing is dropped
as late.  Earlier and later clicks are found by ordered scans, so a very busy
user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import AFTER, BEFORE, UPTO, ScanAgg, ordered_scan
from eventide.plans.windows import timed_clicks

VISIT_ORDER = ["ts", "arrived_at", "seq"]
HALF_HOUR_MS = 30 * 60 * 1000


def user_click_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Visits of each user, ended by more than 30 minutes without a click."""
    clicks = timed_clicks(spark, source).select("user", "url", *VISIT_ORDER)
    rows = ordered_scan(clicks, VISIT_ORDER, [ScanAgg("previous", "max", F.col("ts"), BEFORE)], keys=["user"])
    begins = F.col("previous").isNull() | (F.col("ts") - F.col("previous") > HALF_HOUR_MS)
    visits = ordered_scan(rows, VISIT_ORDER, [ScanAgg("begin", "max", F.when(begins, F.col("ts")), UPTO)],
                          keys=["user"], sliced=True)
    place = F.struct(*VISIT_ORDER)
    return visits.groupBy("user", "begin").agg(
        F.max("ts").alias("end"), F.count("*").alias("clicks"),
        F.min_by("url", place).alias("landing_url"), F.max_by("url", place).alias("exit_url"),
    ).select("user", F.timestamp_millis("begin").alias("session_start"), F.timestamp_millis("end").alias("session_end"),
             "clicks", "landing_url", "exit_url")


USER_CLICK_SESSIONS_SQL = """
WITH p AS (SELECT *, lag(ts) OVER w AS previous, row_number() OVER w AS n FROM click_events WHERE ts IS NOT NULL
           WINDOW w AS (PARTITION BY "user" ORDER BY ts, arrived_at, seq)),
v AS (SELECT *, sum(CASE WHEN previous IS NULL OR ts - previous > 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY "user" ORDER BY n) AS visit FROM p),
s AS (SELECT "user", visit, min(ts) AS b, max(ts) AS e, count(*) AS clicks, min(n) AS first_n, max(n) AS last_n
      FROM v GROUP BY "user", visit)
SELECT s."user", make_timestamp(b * 1000) AS session_start, make_timestamp(e * 1000) AS session_end, clicks,
       l.url AS landing_url, x.url AS exit_url
FROM s JOIN p l ON l."user" = s."user" AND l.n = first_n JOIN p x ON x."user" = s."user" AND x.n = last_n"""


def abandoned_cart_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Cart clicks that no cart or checkout click of the same user follows within 30 minutes."""
    cart = F.col("url").startswith("/cart")
    steps = timed_clicks(spark, source).where(cart | F.col("url").startswith("/checkout")).select("user", "url", *VISIT_ORDER)
    rows = ordered_scan(steps, VISIT_ORDER, [ScanAgg("next", "min", F.col("ts"), AFTER)], keys=["user"])
    left = F.col("next").isNull() | (F.col("next") - F.col("ts") > HALF_HOUR_MS)
    return rows.where(cart & left).select("seq", "user", "url", "ts", (F.col("ts") + HALF_HOUR_MS).alias("alert_ms"))


ABANDONED_CART_ALERTS_SQL = """
SELECT seq, "user", url, ts, ts + 1800000 AS alert_ms FROM (
  SELECT *, lead(ts) OVER (PARTITION BY "user" ORDER BY ts, arrived_at, seq) AS next FROM click_events
  WHERE ts IS NOT NULL AND (starts_with(url, '/cart') OR starts_with(url, '/checkout')))
WHERE starts_with(url, '/cart') AND (next IS NULL OR next - ts > 1800000)"""


def purchase_path_matches(spark: SparkSession, source: str) -> DataFrame:
    """Product clicks directly followed by one cart click and one checkout click of the same user.

    Every click that is not on a product page closes a section of the user's
    clicks.  A match is a section of product clicks closed by the cart, and
    after it an otherwise empty section closed by the checkout.
    """
    page = (F.when(F.col("url").startswith("/product/"), "product").when(F.col("url").startswith("/cart"), "cart")
            .when(F.col("url").startswith("/checkout"), "checkout").otherwise("other"))
    clicks = timed_clicks(spark, source).select("user", *VISIT_ORDER, page.alias("page"))
    product = F.col("page") == "product"
    rows = ordered_scan(clicks, VISIT_ORDER, [ScanAgg("section", "count", F.when(~product, 1), BEFORE)], keys=["user"])
    closing = rows.groupBy("user", "section").agg(
        F.count_if(product).alias("products"), F.min(F.when(product, F.col("ts"))).alias("start_ms"),
        F.max(F.when(~product, F.struct("page", "ts", "seq"))).alias("close"))
    in_cart = (F.col("close.page") == "cart") & (F.col("products") > 0)
    paid = (F.col("close.page") == "checkout") & (F.col("products") == 0)
    pairs = closing.where(in_cart | paid).groupBy(
        "user", (F.col("section") + F.when(in_cart, 1).otherwise(0)).alias("path")).agg(
        F.max(F.when(paid, F.col("close.seq"))).alias("checkout_seq"),
        F.max(F.when(in_cart, F.col("products"))).alias("product_clicks"),
        F.max(F.when(in_cart, F.col("start_ms"))).alias("start_ms"),
        F.max(F.when(in_cart, F.col("close.ts"))).alias("cart_ms"),
        F.max(F.when(paid, F.col("close.ts"))).alias("checkout_ms"))
    return pairs.where("cart_ms is not null and checkout_ms is not null").select(
        "checkout_seq", "user", "product_clicks", "start_ms", "cart_ms", "checkout_ms")


PURCHASE_PATH_MATCHES_SQL = """
WITH p AS (SELECT *, row_number() OVER w AS n, lag(url) OVER w AS url1, lag(ts) OVER w AS ts1, lag(url, 2) OVER w AS url2
           FROM click_events WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY "user" ORDER BY ts, arrived_at, seq)),
b AS (SELECT *, coalesce(max(CASE WHEN NOT coalesce(starts_with(url, '/product/'), false) THEN n END)
                OVER (PARTITION BY "user" ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING), 0) AS stop FROM p)
SELECT m.seq AS checkout_seq, m."user", m.n - 2 - m.stop AS product_clicks, f.ts AS start_ms, m.ts1 AS cart_ms,
       m.ts AS checkout_ms
FROM b m JOIN p f ON f."user" = m."user" AND f.n = m.stop + 1
WHERE starts_with(m.url, '/checkout') AND starts_with(m.url1, '/cart') AND starts_with(m.url2, '/product/')"""
