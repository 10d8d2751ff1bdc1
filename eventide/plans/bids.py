"""Bid jobs: windowed top-N of bids and suppliers, and an hourly supplier rollup.

Bid times are watermarked in arrival order (``arrived_at``, then ``bid_id``)
with the declared form: the largest bid time so far less 1 s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.watermarks import is_kept, with_watermarks
from eventide.operators.windows import floor_to, window_columns
from eventide.sources.tables import read_table

TEN_MINUTES = 10 * 60 * 1000
HOUR = 60 * 60 * 1000


def kept_bids(spark: SparkSession, source: str, size_ms: int = TEN_MINUTES) -> DataFrame:
    """Bids with a bid time that are not late for their window (``_ws`` / ``_we`` in ms)."""
    bids = read_table(spark, source, "bids").where(F.col("bidtime").isNotNull())
    bids = bids.withColumn("_t", F.unix_millis("bidtime"))
    marked = with_watermarks(bids, "_t", delay_ms=1000, extra_ms=0,
                             order=("arrived_at", "bid_id"), after=None)
    framed = marked.withColumn("_ws", floor_to(F.col("_t"), size_ms)).withColumn(
        "_we", F.col("_ws") + F.lit(size_ms))
    return framed.where(is_kept(F.col("wm_before"), F.col("_we")))


def window_top_bids(spark: SparkSession, source: str) -> DataFrame:
    """The three highest-priced bids of every 10-minute window, earlier arrival first on ties."""
    bids = kept_bids(spark, source).where(F.col("price").isNotNull())
    ranked = top_n(bids, ["_ws"], [F.col("price").desc(), F.col("arrived_at"), F.col("bid_id")], 3)
    return ranked.select(*window_columns(F.col("_ws"), F.col("_we"), with_time=False),
                         "bid_id", "bidtime", "price", "item", "supplier_id", "rownum")


def window_top_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """The three suppliers with the largest summed price in every 10-minute window."""
    bids = kept_bids(spark, source)
    per_supplier = bids.groupBy("_ws", "_we", "supplier_id").agg(
        F.sum("price").alias("total_price"), F.count(F.lit(1)).alias("cnt"))
    ranked = top_n(per_supplier, ["_ws"],
                   [F.col("total_price").desc_nulls_last(), F.col("supplier_id").asc_nulls_last()], 3)
    return ranked.select(*window_columns(F.col("_ws"), F.col("_we"), with_time=False),
                         "supplier_id", "total_price", "cnt", "rownum")


_KEPT_BIDS_SQL = """
WITH b AS (SELECT *, epoch_ms(bidtime) AS t FROM bids WHERE bidtime IS NOT NULL),
r AS (SELECT *, max(t - 1000) OVER (ORDER BY arrived_at, bid_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
             t - ((t % 600000) + 600000) % 600000 AS ws FROM b),
k AS (SELECT * FROM r WHERE wm IS NULL OR wm < ws + 600000 - 1)"""

WINDOW_TOP_BIDS_SQL = _KEPT_BIDS_SQL + """,
n AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY price DESC, arrived_at, bid_id) AS rownum
      FROM k WHERE price IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end,
       bid_id, make_timestamp(epoch_us(bidtime)) AS bidtime, price, item, supplier_id, rownum
FROM n WHERE rownum <= 3"""

WINDOW_TOP_SUPPLIERS_SQL = _KEPT_BIDS_SQL + """,
g AS (SELECT ws, supplier_id, sum(price)::DECIMAL(20, 2) AS total_price, count(*) AS cnt FROM k
      GROUP BY ws, supplier_id),
n AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY total_price DESC NULLS LAST,
                                   supplier_id ASC NULLS LAST) AS rownum FROM g)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end,
       supplier_id, total_price, cnt, rownum
FROM n WHERE rownum <= 3"""


def supplier_hourly_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Per hour of bid time: price sum and bid count per supplier, plus an hourly total row."""
    bids = read_table(spark, source, "bids").where(F.col("bidtime").isNotNull())
    hourly = bids.withColumn("_ws", floor_to(F.unix_millis("bidtime"), HOUR))
    agg = hourly.groupingSets([["_ws", "supplier_id"], ["_ws"]], "_ws", "supplier_id").agg(
        F.sum("price").alias("total_price"), F.count(F.lit(1)).alias("cnt"),
        F.grouping("supplier_id").alias("_g"))
    return agg.select(F.timestamp_millis("_ws").alias("window_start"), "supplier_id",
                      (F.col("_g") == 1).alias("is_total"), "total_price", "cnt")


SUPPLIER_HOURLY_ROLLUP_SQL = """
WITH h AS (SELECT epoch_ms(bidtime) - ((epoch_ms(bidtime) % 3600000) + 3600000) % 3600000 AS ws, supplier_id, price
           FROM bids WHERE bidtime IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, supplier_id, false AS is_total,
       sum(price)::DECIMAL(20, 2) AS total_price, count(*) AS cnt FROM h GROUP BY ws, supplier_id
UNION ALL
SELECT make_timestamp(ws * 1000), NULL, true, sum(price)::DECIMAL(20, 2), count(*) FROM h GROUP BY ws"""
