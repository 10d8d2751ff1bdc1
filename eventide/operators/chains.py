"""Following pointer chains with distributed joins (pointer doubling).

Some stateful jobs are chains: each step's row depends on where the previous
step ended (a timer is set by the first row after the previous timer fired).
Walking a chain row by row would pull a whole key into one task.  Instead
every row gets a pointer to the row its step would lead to, and

1. jump tables ``J_k`` (the row ``2**k`` steps ahead) are built by joining
   ``J_{k-1}`` with itself, until no pointer reaches that far;
2. the rows on the chain from the heads are expanded from the largest jump
   down: ``A <- A u J_k(A)``.

Both phases are ``O(log(chain length))`` equi-joins on row ids, which
spread evenly over tasks whatever the key distribution.  Each level is
checkpointed, so plans and lineage stay small.

Most keys are short enough to be followed in one go, row by row, with nothing
but the current step in memory (:func:`pending_timers`).  Only busy keys are cut
into pieces, and pointers then lead from piece to piece instead of from row to
row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import run_dir, shared_dir

#: Rows of one key that are followed in a single piece, at most.
PIECE = 1 << 20
NEVER = 2**62


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder, so that what follows starts from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def chain_members(pointers: DataFrame, heads: DataFrame, node: str = "node",
                  nxt: str = "nxt") -> DataFrame:
    """All nodes reachable from ``heads`` by following ``pointers`` (``node -> nxt``).

    ``pointers`` holds at most one row per node; nodes without a successor
    have no row (or a null ``nxt``).  Returns one column ``node``.
    """
    level = cut_lineage(pointers.where(F.col(nxt).isNotNull()).select(
        F.col(node).alias("a"), F.col(nxt).alias("b")))
    levels = []
    while level.take(1):
        levels.append(level)
        first, second = level.alias("x"), level.alias("y")
        level = cut_lineage(first.join(second, F.col("x.b") == F.col("y.a"))
                     .select(F.col("x.a").alias("a"), F.col("y.b").alias("b")))
    members = cut_lineage(heads.select(F.col(node).alias("a")).distinct())
    for jump in reversed(levels):
        reached = members.join(jump, on="a").select(F.col("b").alias("a"))
        members = cut_lineage(members.unionByName(reached).distinct())
    return members.select(F.col("a").alias(node))


def _follow(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Run the timers of every piece, whose rows come one after the other."""
    piece, until, timer, count, last = None, -1, 0, 0, False
    for frame in frames:
        out = []
        for name, part, pos, sets, fires, known in zip(*(frame[c].tolist() for c in (key, "_piece", "pos", "timer_ms", "fire", "known")), strict=True):
            if piece != (name, part):
                if last and until >= 0:
                    out.append((piece[0], timer, count))
                piece, until, count, last = (name, part), -1, 0, True
            if pos < 0:  # what the piece starts with
                until, timer, count, last = fires, sets, known, pos == -1
                continue
            if pos > until:
                if until >= 0:
                    out.append((name, timer, count))
                until, timer = fires, sets
            count += 1
        yield pd.DataFrame(out, columns=[key, "timer_ms", "cnt"])
    if last and until >= 0:
        yield pd.DataFrame([(piece[0], timer, count)], columns=[key, "timer_ms", "cnt"])


def _leaves(piece: pd.DataFrame) -> pd.DataFrame:
    """For every timer that is pending when a piece starts: the one pending when it ends."""
    rows, states = piece[piece["pos"] >= 0].sort_values("pos"), piece[piece["pos"] < 0]
    pos, fire = rows["pos"].to_numpy(), rows["fire"].to_numpy()
    last = list(range(len(pos)))
    following = np.searchsorted(pos, fire, side="right").tolist()
    for i in range(len(pos) - 1, -1, -1):
        if following[i] < len(pos):
            last[i] = last[following[i]]
    end = np.array(last, dtype=np.int64)[np.searchsorted(pos, states["fire"].to_numpy(), side="right")]
    return states.assign(next_fire=fire[end], next_timer=rows["timer_ms"].to_numpy()[end])


def _openings(busy: DataFrame, key: str) -> DataFrame:
    """The timer that is pending when each piece of a busy key starts, and the rows of the key before it."""
    kind = busy.schema[key].dataType.simpleString()
    by_key = Window.partitionBy(key).orderBy("_piece")
    pieces = cut_lineage(busy.groupBy(key, "_piece").agg(F.count("*").alias("n"), F.max("pos").alias("end")).select(
        F.struct(key).alias("_key"), "_piece", "end", F.lag("end", 1, -1).over(by_key).alias("begin"),
        (F.sum("n").over(by_key) - F.col("n")).alias("known"), F.lead("_piece").over(by_key).isNull().alias("last")))
    ends = F.broadcast(pieces.select("_key", "_piece", "end"))
    leaving = busy.withColumn("_key", F.struct(key)).join(ends, ["_key", "_piece"]).where("fire >= end")
    first = pieces.select("_key", F.lit(0).cast("bigint").alias("timer_ms"), F.lit(-1).cast("bigint").alias("fire")).distinct()
    states = leaving.select("_key", "timer_ms", "fire").distinct().union(first)
    landed = states.join(F.broadcast(pieces), "_key").where("fire >= begin and fire < end").select(
        F.col(f"_key.{key}").alias(key), "_piece", F.lit(-1).cast("bigint").alias("pos"), "timer_ms", "fire")
    links = busy.select(*landed.columns).union(landed).groupBy(key, "_piece").applyInPandas(
        _leaves, f"`{key}` {kind}, _piece bigint, pos bigint, timer_ms bigint, fire bigint, next_fire bigint, next_timer bigint")
    node = F.struct(F.struct(key).alias("_key"), F.col("fire"), F.col("timer_ms"))
    following = F.struct(F.struct(key).alias("_key"), F.col("next_fire").alias("fire"), F.col("next_timer").alias("timer_ms"))
    run = chain_members(links.select(node.alias("node"), following.alias("nxt")),
                        first.select(F.struct("_key", "fire", "timer_ms").alias("node"))).select("node.*")
    pending = pieces.join(run, "_key").where("fire >= begin").groupBy("_key", "_piece", "known", "last").agg(
        F.min(F.struct("fire", "timer_ms")).alias("_p"))
    return pending.select(F.col(f"_key.{key}").alias(key), "_piece", F.when(F.col("last"), -1).otherwise(-2).cast("bigint").alias("pos"),
                          "_p.timer_ms", "_p.fire", "known")


def pending_timers(rows: DataFrame, key: str, names: DataFrame, piece: int = PIECE) -> DataFrame:
    """The timers of every key when a row sets one only while none is pending.

    ``rows`` holds the key, the place of each row in arrival order (``pos``,
    counted from 1), the timer that it would set (``timer_ms``) and the place
    of the row after which that would fire (``fire``, null: at the end).
    Returns the key, ``timer_ms`` and ``cnt``: the rows of the key up to the
    firing.  ``names`` is a cheap stand-in with the key of every row; it tells
    which keys have more than ``piece`` rows and are followed in pieces.
    """
    spark, kind = rows.sparkSession, rows.schema[key].dataType.simpleString()
    ready = rows.select(key, "pos", "timer_ms", F.coalesce("fire", F.lit(NEVER)).alias("fire"))
    many = cut_lineage(names.groupBy(key).count().where(F.col("count") > piece).select(F.struct(key).alias("_key"), F.lit(True).alias("_busy")))
    no_rows = F.lit(0).cast("bigint")
    if many.take(1):
        path = f"{run_dir(spark, 'timers')}/data"
        marked = ready.withColumn("_key", F.struct(key)).join(F.broadcast(many), "_key", "left")
        marked.select(*ready.columns, F.when(F.col("_busy"), F.floor(F.col("pos") / piece)).otherwise(-1).alias("_piece")).write.parquet(path)
        ready = spark.read.parquet(path)
        opened = _openings(ready.where("_piece >= 0"), key)
        ready = ready.withColumn("known", no_rows).unionByName(opened)
    else:
        ready = ready.withColumns({"_piece": no_rows, "known": no_rows})
    return ready.repartition(key, "_piece").sortWithinPartitions(key, "_piece", "pos").mapInPandas(
        lambda frames: _follow(frames, key), f"`{key}` {kind}, timer_ms bigint, cnt bigint")
