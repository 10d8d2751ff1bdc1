"""Keyed event-time jobs over click_events: timers and an OVER-window count.

Rows are taken in arrival order (``arrived_at``, then ``seq``); the watermark
is shared by all users and advances after every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.chains import PIECE, pending_timers
from eventide.operators.lookup import successor
from eventide.operators.scan import BEFORE, FROM, UPTO, ScanAgg, ordered_scan, spread, tasks_for
from eventide.operators.timers import POS, fire_positions, with_advances
from eventide.operators.watermarks import with_watermarks
from eventide.plans.windows import timed_clicks


def keyed_timers(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Every click as it arrives (``main``), and when each per-user timer set one second after it fires.

    A timer equal to one still pending for the user is not added again, so
    every distinct (user, timer, firing row) is one firing; timers the
    watermark never reaches fire at the end of the input (null row).
    """
    clicks = timed_clicks(spark, source).select("user", "ts", *POS)
    tasks = tasks_for(clicks)
    fired = fire_positions(with_watermarks(clicks, "ts", delay_ms=0, extra_ms=1, tasks=tasks), F.col("ts") + F.lit(1000),
                           bounds=timed_clicks(spark, source).select("ts"), tasks=tasks)
    firings = fired.select("user", F.col("_timer").alias("timer_ms"), F.col("_fire.seq").alias("fired_after_seq"))
    if tasks:
        firings = spread(firings, tasks, *firings.columns)
    return {"main": timed_clicks(spark, source), "firings": firings.distinct()}


def keyed_timer_firings(spark: SparkSession, source: str) -> DataFrame:
    """When each per-user timer (set one second after every click) fires."""
    return keyed_timers(spark, source)["firings"]


KEYED_TIMER_FIRINGS_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY arrived_at, seq) AS pos,
             max(ts - 1) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wb,
             max(ts - 1) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wa
           FROM click_events WHERE ts IS NOT NULL),
a AS (SELECT pos AS apos, seq AS aseq, wa FROM r WHERE wa IS NOT NULL AND (wb IS NULL OR wa > wb)),
q AS (SELECT "user", pos, ts + 1000 AS tm FROM r),
x AS (SELECT q.*, a.apos AS cpos FROM q ASOF LEFT JOIN a ON a.wa >= q.tm),
y AS (SELECT x.*, a.apos AS npos FROM x ASOF LEFT JOIN a ON a.apos > x.pos),
f AS (SELECT "user", tm, CASE WHEN cpos IS NULL THEN NULL WHEN cpos > pos THEN cpos ELSE npos END AS fpos FROM y)
SELECT DISTINCT f."user", tm AS timer_ms, a.aseq AS fired_after_seq FROM f LEFT JOIN a ON a.apos = f.fpos"""


def trailing_5s_click_count(spark: SparkSession, source: str, bucket_ms: int = 60_000) -> DataFrame:
    """For every kept click, the user's kept clicks in the 5 s up to and including it.

    With the watermark at the largest event time so far, a row is late (and
    dropped) exactly when its time is not after the largest time among the
    user's earlier rows.  Kept rows of a user therefore have increasing
    times.  The range count runs per (user, time bucket); each bucket also
    receives copies of the previous bucket's last 5 s, so a hot user is
    spread over its buckets and every count is exact.
    """
    span = 5000
    clicks = timed_clicks(spark, source).select("seq", "user", "ts", "arrived_at")
    scanned = ordered_scan(clicks, ["arrived_at", "seq"],
                           [ScanAgg("_prev_max", "max", F.col("ts"), BEFORE)], keys=["user"])
    kept = scanned.where(F.col("_prev_max").isNull() | (F.col("ts") > F.col("_prev_max")))
    kept = kept.withColumn("_b", F.floor(F.col("ts") / F.lit(bucket_ms)).cast("bigint"))
    own = kept.withColumn("_ghost", F.lit(False))
    ghosts = (kept.where(F.col("ts") - F.col("_b") * F.lit(bucket_ms) >= F.lit(bucket_ms - span))
              .withColumn("_b", F.col("_b") + 1).withColumn("_ghost", F.lit(True)))
    w = Window.partitionBy("user", "_b").orderBy("ts").rangeBetween(-span, 0)
    counted = own.unionByName(ghosts).withColumn("cnt", F.count(F.lit(1)).over(w))
    return counted.where(~F.col("_ghost")).select("seq", "user", "ts", "cnt")


TRAILING_5S_CLICK_COUNT_SQL = """
WITH r AS (SELECT seq, "user", ts, max(ts) OVER (PARTITION BY "user" ORDER BY arrived_at, seq
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
           FROM click_events WHERE ts IS NOT NULL),
k AS (SELECT * FROM r WHERE pm IS NULL OR ts > pm)
SELECT seq, "user", ts, count(*) OVER (PARTITION BY "user" ORDER BY ts RANGE BETWEEN 5000 PRECEDING AND CURRENT ROW) AS cnt
FROM k"""


def window_early_fire(spark: SparkSession, source: str, size_ms: int = 5000,
                      every_ms: int = 1000) -> DataFrame:
    """Per user, 5-second windows that fire at every second of event time and at the end.

    The first row of a window registers a timer at each second of the window
    and one at its last millisecond.  Each timer fires on the first
    watermark advance that reaches it, and reports every row of the window
    received up to that point (nothing is purged).  Rows arriving after the
    window closed are dropped.  Output: one row per firing, with the timer
    (``fire_ms``), the firing position (``fired_after_seq``, null at end of
    input) and the count so far.
    """
    clicks = timed_clicks(spark, source).select("user", "ts", *POS)
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(size_ms))
    offsets = [*range(0, size_ms, every_ms), size_ms - 1]
    reached = _ticks_reached(clicks, start, size_ms, every_ms, offsets)
    tasks = tasks_for(clicks)
    rows = with_advances(clicks, "ts", delay_ms=0, extra_ms=1, tasks=tasks).withColumn("_ws", start)
    kept = rows.where(F.col("wm_before").isNull() | (F.col("wm_before") < F.col("_ws") + F.lit(size_ms - 1)))
    # a window's clicks of all users lie together, so that its ticks are joined where they are
    at = F.struct("arrived_at", "seq")
    same = Window.partitionBy("_ws", "user")
    kept = (spread(kept.select("_ws", "user", at.alias("_at"), "_adv_from"), tasks, "_ws")
            .withColumn("_first", F.min(F.struct("_at", "_adv_from")).over(same)))
    # a tick that passed before the first click fires with the next advance
    fires = [F.when(F.col(f"_reached.t{i}").isNull() | (F.col(f"_reached.t{i}") >= F.col("_first._at")),
                    F.col(f"_reached.t{i}")).otherwise(F.col("_first._adv_from")) for i in range(len(offsets))]
    counted = kept.join(reached, "_ws").groupBy("_ws", "user").agg(*[F.struct(
        (F.col("_ws") + F.lit(offset)).alias("fire_ms"), F.first(fire.getField("seq")).alias("fired_after_seq"),
        F.count_if(fire.isNull() | (F.col("_at") <= fire)).alias("cnt")).alias(f"_f{i}")
        for i, (offset, fire) in enumerate(zip(offsets, fires, strict=True))])
    return counted.select("user", F.timestamp_millis("_ws").alias("window_start"),
                          F.timestamp_millis(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
                          F.inline(F.array(*[F.col(f"_f{i}") for i in range(len(offsets))])))


def _ticks_reached(clicks: DataFrame, start: Column, size_ms: int, every_ms: int, offsets: list[int]) -> DataFrame:
    """For every window (``_ws``) the positions ``_reached.t0``, ``t1``, ...: the first click that moves the watermark to each tick.

    Only the first click between two ticks matters, so this grows with the time
    that the clicks span and not with their number.
    """
    mark = F.col("ts") - 1
    within = F.pmod(mark, F.lit(size_ms))
    tick = F.when(within == size_ms - 1, mark).otherwise(mark - F.pmod(within, F.lit(every_ms)))
    firsts = clicks.groupBy(tick.alias("_tick")).agg(F.min(F.struct(*POS)).alias("_own"))
    # a click for a later tick may arrive first, and then it reaches this one as well
    firsts = ordered_scan(firsts, ["_tick"], [ScanAgg("_at", "min", F.col("_own"), FROM)], bounds=clicks.select("ts"))
    ticks = clicks.select(start.alias("_ws")).distinct().select(
        F.explode(F.array(*[F.col("_ws") + F.lit(offset) for offset in offsets])).alias("_tick"))
    found = successor(ticks, "_tick", firsts, "_tick", payload=["_at"], out="_next", bounds=clicks.select("ts"))
    begins = F.col("_tick") - F.pmod("_tick", F.lit(size_ms))
    return found.groupBy(begins.alias("_ws")).agg(F.struct(*[
        F.min(F.when(F.col("_tick") - begins == offset, F.col("_next._at"))).alias(f"t{i}")
        for i, offset in enumerate(offsets)]).alias("_reached"))


WINDOW_EARLY_FIRE_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY arrived_at, seq) AS pos,
             max(ts - 1) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wb,
             max(ts - 1) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wa,
             ts - ((ts % 5000) + 5000) % 5000 AS ws
           FROM click_events WHERE ts IS NOT NULL),
a AS (SELECT pos AS apos, seq AS aseq, wa FROM r WHERE wa IS NOT NULL AND (wb IS NULL OR wa > wb)),
k AS (SELECT * FROM r WHERE wb IS NULL OR wb < ws + 4999),
f AS (SELECT "user", ws, min(pos) AS p0 FROM k GROUP BY "user", ws),
t AS (SELECT f.*, unnest([ws, ws + 1000, ws + 2000, ws + 3000, ws + 4000, ws + 4999]) AS tm FROM f),
x AS (SELECT t.*, a.apos AS cpos FROM t ASOF LEFT JOIN a ON a.wa >= t.tm),
y AS (SELECT x.*, a.apos AS npos FROM x ASOF LEFT JOIN a ON a.apos >= x.p0),
z AS (SELECT "user", ws, tm, CASE WHEN cpos IS NULL THEN NULL WHEN cpos >= p0 THEN cpos ELSE npos END AS fpos FROM y)
SELECT z."user", make_timestamp(z.ws * 1000) AS window_start, make_timestamp((z.ws + 5000) * 1000) AS window_end,
       tm AS fire_ms, (SELECT seq FROM r WHERE r.pos = z.fpos) AS fired_after_seq,
       (SELECT count(*) FROM k WHERE k."user" = z."user" AND k.ws = z.ws AND (z.fpos IS NULL OR k.pos <= z.fpos)) AS cnt
FROM z"""


def periodic_count(spark: SparkSession, source: str, delay_ms: int = 3000, piece: int = PIECE) -> DataFrame:
    """Per-user click count reported by a timer set 3 s after a row when none is pending.

    The count never resets.  A row finding no pending timer for its user
    sets one at its time + 3 s; the timer fires on the first watermark
    advance that reaches it, after that row is counted, and reports the
    user's count then.  Timers left at the end of the input fire then.

    Which rows set timers is a chain per user: the next setter is the user's
    first row after the previous timer fired
    (:func:`eventide.operators.chains.pending_timers`).
    """
    clicks = timed_clicks(spark, source).select("user", "ts", *POS)
    mark = F.col("ts") - 1
    rows = ordered_scan(clicks, list(POS), [
        ScanAgg("pos", "count", F.lit(1), UPTO), ScanAgg("wm_before", "max", mark, BEFORE), ScanAgg("wm_after", "max", mark, UPTO)])
    fired = fire_positions(rows.drop(*POS), F.col("ts") + F.lit(delay_ms), order=("pos",), bounds=clicks.select("ts"))
    return pending_timers(fired.select("user", "pos", F.col("_timer").alias("timer_ms"), F.col("_fire.pos").alias("fire")),
                          "user", clicks.select("user"), piece)


PERIODIC_COUNT_SQL = """
WITH RECURSIVE r AS (
  SELECT *, row_number() OVER (ORDER BY arrived_at, seq) AS pos,
         row_number() OVER (PARTITION BY "user" ORDER BY arrived_at, seq) AS ucnt,
         max(ts - 1) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wb,
         max(ts - 1) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wa
  FROM click_events WHERE ts IS NOT NULL),
a AS (SELECT pos AS apos, wa FROM r WHERE wa IS NOT NULL AND (wb IS NULL OR wa > wb)),
q AS (SELECT "user", pos, ts, ucnt, ts + 3000 AS tm FROM r),
x AS (SELECT q.*, a.apos AS cpos FROM q ASOF LEFT JOIN a ON a.wa >= q.tm),
y AS (SELECT x.*, a.apos AS npos FROM x ASOF LEFT JOIN a ON a.apos > x.pos),
f AS (SELECT *, CASE WHEN cpos IS NULL THEN NULL WHEN cpos > pos THEN cpos ELSE npos END AS fpos FROM y),
n AS (SELECT f.*, (SELECT min(g.pos) FROM r g WHERE g."user" = f."user" AND g.pos > f.fpos) AS nxt FROM f),
chain AS (SELECT n.* FROM n WHERE pos = (SELECT min(pos) FROM r WHERE r."user" = n."user")
          UNION ALL SELECT n.* FROM chain c JOIN n ON n.pos = c.nxt)
SELECT "user", tm AS timer_ms,
       CASE WHEN fpos IS NULL THEN (SELECT max(ucnt) FROM r WHERE r."user" = chain."user")
            ELSE (SELECT max(ucnt) FROM r WHERE r."user" = chain."user" AND r.pos <= chain.fpos) END AS cnt
FROM chain"""
