"""Ticker jobs: V-shaped price moves, price bars and the risk of each symbol."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.fold import States, ordered_fold
from eventide.operators.patterns import v_shapes
from eventide.operators.sequences import Step, match_rows, with_previous
from eventide.sources.tables import read_table


def ticker_v_shape(spark: SparkSession, source: str) -> DataFrame:
    """V-shaped moves per symbol: a start, at least two falls, then a rise above the
    second-to-last fall.  Repeated identical ticks count once; none is dropped as late."""
    raw = read_table(spark, source, "ticks")
    ticks = raw.dropDuplicates(["symbol", "rowtime"])
    return v_shapes(ticks, "symbol", "rowtime", "price", bounds=raw.select("rowtime"))


TICKER_V_SHAPE_SQL = """
WITH t AS (SELECT DISTINCT symbol, rowtime, price FROM ticks),
p AS (SELECT *, lag(price) OVER w AS pp, lead(price) OVER w AS np, lead(rowtime) OVER w AS nt
      FROM t WINDOW w AS (PARTITION BY symbol ORDER BY rowtime)),
s AS (SELECT *, max(CASE WHEN pp IS NULL OR price >= pp THEN rowtime END)
                  OVER (PARTITION BY symbol ORDER BY rowtime ROWS UNBOUNDED PRECEDING) AS run FROM p),
g AS (SELECT symbol, run, count(*) AS n, max(rowtime) AS bottom, arg_max(pp, rowtime) AS second_last,
             arg_max(np, rowtime) AS after_p, arg_max(nt, rowtime) AS after_t FROM s GROUP BY symbol, run)
SELECT symbol, make_timestamp(epoch_us(run)) AS start_tstamp, make_timestamp(epoch_us(bottom)) AS bottom_tstamp,
       make_timestamp(epoch_us(after_t)) AS end_tstamp
FROM g WHERE n >= 3 AND after_p IS NOT NULL AND after_p > second_last"""


def ticker_minute_bars(spark: SparkSession, source: str) -> DataFrame:
    """First, highest, lowest and last price of each symbol and minute; a tick sent twice counts once."""
    ticks = read_table(spark, source, "ticks")
    return ticks.groupBy("symbol", F.window("rowtime", "1 minute").alias("minute")).agg(
        F.min_by("price", "rowtime").alias("open_price"), F.max("price").alias("high_price"),
        F.min("price").alias("low_price"), F.max_by("price", "rowtime").alias("close_price"),
        F.countDistinct("rowtime").alias("ticks"),
    ).select("symbol", F.col("minute.start").alias("window_start"), F.col("minute.end").alias("window_end"),
             "open_price", "high_price", "low_price", "close_price", "ticks")


TICKER_MINUTE_BARS_SQL = """
WITH t AS (SELECT DISTINCT symbol, price, epoch_us(rowtime) AS us FROM ticks)
SELECT symbol, make_timestamp(us // 60000000 * 60000000) AS window_start,
       make_timestamp((us // 60000000 + 1) * 60000000) AS window_end, arg_min(price, us) AS open_price,
       max(price) AS high_price, min(price) AS low_price, arg_max(price, us) AS close_price, count(*) AS ticks
FROM t GROUP BY symbol, us // 60000000"""


def price_states(ticks: pd.DataFrame) -> States:
    """One tick: its price is the high and the low, and it has neither fallen nor risen."""
    price = ticks["price"].to_numpy()
    none = np.zeros_like(price)
    return {"high": price, "low": price, "fall": none, "first": price, "last": price, "steps": none,
            "head": none, "tail": none, "rise": none}


def joined_prices(a: States, b: States) -> States:
    """A stretch of prices followed by another one.

    ``head`` and ``tail`` count the rising steps that a stretch begins and ends
    with, ``rise`` the longest row of them and ``steps`` all its steps.
    """
    up = b["first"] > a["last"]
    middle = np.where(up, a["tail"] + 1 + b["head"], 0)
    return {"high": np.maximum(a["high"], b["high"]), "low": np.minimum(a["low"], b["low"]),
            "fall": np.maximum.reduce([a["fall"], b["fall"], a["high"] - b["low"]]),
            "first": a["first"], "last": b["last"], "steps": a["steps"] + 1 + b["steps"],
            "head": np.where(up & (a["head"] == a["steps"]), middle, a["head"]),
            "tail": np.where(up & (b["tail"] == b["steps"]), middle, b["tail"]),
            "rise": np.maximum.reduce([a["rise"], b["rise"], middle])}


PRICE_STATE = ", ".join(f"{c} bigint" for c in ("high", "low", "fall", "first", "last", "steps", "head", "tail", "rise"))


def ticker_drawdown_watch(spark: SparkSession, source: str) -> DataFrame:
    """With every tick: the highest price so far, the largest fall from an earlier high and the longest unbroken rise."""
    ticks = read_table(spark, source, "ticks").select("symbol", "rowtime", "price").dropDuplicates(["symbol", "rowtime"])
    folded = ordered_fold(ticks, ["symbol"], ["rowtime"], price_states, joined_prices, PRICE_STATE)
    return folded.select("symbol", "rowtime", "price", F.col("high").alias("high_price"),
                         F.col("fall").alias("max_drawdown"), F.col("rise").alias("longest_rise"))


TICKER_DRAWDOWN_WATCH_SQL = """
WITH t AS (SELECT DISTINCT symbol, price, epoch_us(rowtime) AS us FROM ticks),
h AS (SELECT *, max(price) OVER w AS high, row_number() OVER w AS n, coalesce(price > lag(price) OVER w, false) AS up
      FROM t WINDOW w AS (PARTITION BY symbol ORDER BY us)),
r AS (SELECT *, n - max(CASE WHEN NOT up THEN n END) OVER (PARTITION BY symbol ORDER BY us) AS rise FROM h)
SELECT symbol, make_timestamp(us) AS rowtime, price, high AS high_price,
       max(high - price) OVER w AS max_drawdown, max(rise) OVER w AS longest_rise
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY us)"""


def ticker_double_bottoms(spark: SparkSession, source: str) -> DataFrame:
    """W-shaped price moves: two falls, each followed by a rise, the second rise ending above the first.

    Gives the start, both bottoms, the peak between them and the end.  The end
    may start the next move.
    """
    ticks = read_table(spark, source, "ticks").select("symbol", "rowtime", "price").dropDuplicates(["symbol", "rowtime"])
    steps = with_previous(ticks, ["symbol"], ["rowtime"], "price", 1)
    falls, rises = F.col("price") < F.col("price_1"), F.col("price") > F.col("price_1")
    rows = match_rows(steps, ["symbol"], ["rowtime"], [
        Step("start", F.lit(True)), Step("fall", falls, True), Step("rise", rises, True), Step("second fall", falls, True),
        Step("second rise", rises, True)], resume_at_last=True)
    last = {s: F.max(F.when(F.col("step") == s, F.struct("rowtime", "price"))) for s in ("fall", "rise", "second fall", "second rise")}
    moves = rows.groupBy("symbol", "match").agg(
        F.min("rowtime").alias("start_at"), last["fall"].alias("low"), last["rise"].alias("peak"),
        last["second fall"].alias("low2"), last["second rise"].alias("end"))
    return moves.where("end.price > peak.price").select(
        "symbol", "start_at", F.col("low.rowtime").alias("first_bottom_at"), F.col("peak.rowtime").alias("peak_at"),
        F.col("low2.rowtime").alias("second_bottom_at"), F.col("end.rowtime").alias("end_at"))
