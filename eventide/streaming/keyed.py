"""Keyed state and timers on streams, kept by Spark.

A processor sees the new rows of one key at a time, next to the state that
Spark keeps for the key between micro-batches and across restarts.  Timers are
registered with Spark and fire when the watermark passes them.

Processors work on whole arrays of a key's new rows, with a handful of state
calls per key and batch, and hold values and times, not rows.  Every key keeps
one registered timer, for the earliest thing that it waits for.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start streams inside this block: keyed state needs the RocksDB state store."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before) if before else spark.conf.unset(PROVIDER)


def _together(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(list(frames), ignore_index=True)


#: Keyed state that depends on event time lies in slots of this length (ms), each in so many parts.
SLOT, PARTS = 3_600_000, 8


class _Timers(StatefulProcessor):
    """Pending timers of many keys in one slot of time; Spark knows the earliest of them."""

    def __init__(self, key: str, kind: str):
        self.key, self.kind = key, kind

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", f"keys array<{self.kind}>, at array<bigint>")

    def _known(self) -> pd.DataFrame:
        keys, at = self.pending.get()
        return pd.DataFrame({self.key: pd.Series(keys, dtype=object), "timer_ms": np.array(at, dtype=np.int64)})

    def _keep(self, pending: pd.DataFrame, registered: int | None) -> None:
        if not len(pending):
            self.pending.clear()
            return
        self.pending.update((pending[self.key].tolist(), pending["timer_ms"].tolist()))
        first = int(pending["timer_ms"].iloc[0])
        if registered != first:
            self.handle.registerTimer(first)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pending, registered = pd.concat([frame[[self.key, "timer_ms"]] for frame in rows]), None
        if self.pending.exists():
            known = self._known()
            registered, pending = int(known["timer_ms"].iloc[0]), pd.concat([known, pending])
            if registered > pending["timer_ms"].min():
                self.handle.deleteTimer(registered)
        self._keep(pending.drop_duplicates().sort_values("timer_ms"), registered)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        pending = self._known()
        due = int(np.searchsorted(pending["timer_ms"], timerValues.getCurrentWatermarkInMs(), side="right"))
        self._keep(pending[due:], None)
        yield pending[:due]

    def close(self) -> None:
        pass


def timer_firings(stream: DataFrame, key: str, timer_ms: str) -> DataFrame:
    """Fire every distinct timer of a key once the watermark of ``stream`` reaches it.

    ``timer_ms`` holds the time (epoch ms) that each row sets a timer for; the
    stream needs a watermark.  A timer set again while it is pending stays one
    timer.  Spark drops rows that come behind the watermark, and timers that it
    never reaches stay pending.  State is spread by timer, so a busy key is held
    by many tasks.  Returns the key and ``timer_ms``.
    """
    set_ = stream.where(F.col(timer_ms).isNotNull() & F.col(key).isNotNull()).withColumn("timer_ms", F.col(timer_ms).cast("bigint"))
    kind = stream.schema[key].dataType.simpleString()
    spread = set_.withColumns({"_slot": F.floor(F.col("timer_ms") / SLOT), "_part": F.pmod(F.hash(key, "timer_ms"), F.lit(PARTS))})
    return spread.groupBy("_slot", "_part").transformWithStateInPandas(
        _Timers(key, kind), f"`{key}` {kind}, timer_ms bigint", "Append", "EventTime")


class _Top(StatefulProcessor):
    """The best rows of a key; reports which entered and left with each batch."""

    def __init__(self, key: str, schema: str, columns: list[str], order: list[str], ascending: list[bool], n: int):
        self.key, self.schema, self.columns = key, schema, columns
        self.order, self.ascending, self.n = order, ascending, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.best = handle.getListState("best", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = pd.DataFrame(list(self.best.get()), columns=self.columns)
        best = known.assign(_new=False)
        for frame in rows:
            both = pd.concat([best, frame[self.columns].assign(_new=True)]) if len(best) else frame[self.columns].assign(_new=True)
            best = both.sort_values(self.order, ascending=self.ascending, na_position="first", kind="stable").head(self.n)
        if not best["_new"].any():
            return
        stayed = set(best.index[~best["_new"]])  # known rows keep their places 0 to n - 1
        left, entered = known[[i not in stayed for i in known.index]], best[best["_new"]]
        kept = best[self.columns].astype(object).where(best[self.columns].notna(), None)
        self.best.put([tuple(row) for row in kept.itertuples(index=False)])
        out = pd.concat([left.assign(op="-D"), entered.assign(op="+I")]) if len(left) else entered.assign(op="+I")
        yield out.assign(**{self.key: key[0]})[[self.key, "op", *self.columns]].reset_index(drop=True)

    def close(self) -> None:
        pass


def running_top_n(stream: DataFrame, key: str, columns: list[str], order: dict[str, bool], n: int) -> DataFrame:
    """The rows that enter (+I) and leave (-D) the top ``n`` of every key with each micro-batch.

    ``order`` maps columns among ``columns`` to whether smaller values are
    better; nulls come first.  The state is ``n`` rows per key.  Replaying the
    changes up to any batch gives the top ``n`` of all rows so far.  Each task
    first cuts its own rows down to the best ``n`` per key and Arrow batch, so a
    busy key sends few rows to the task that keeps its state.
    """
    chosen = stream.select(key, *columns)
    names, ascending = list(order), list(order.values())

    def local_best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.sort_values(names, ascending=ascending, na_position="first", kind="stable").groupby(
                key, sort=False, dropna=False).head(n)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields if f.name != key)
    kind = stream.schema[key].dataType.simpleString()
    return chosen.mapInPandas(local_best, chosen.schema).groupBy(key).transformWithStateInPandas(
        _Top(key, fields, columns, names, ascending, n), f"`{key}` {kind}, op string, {fields}", "Update", "None")


def follow_bursts(times: np.ndarray, known: int, burst: tuple | None, least: int, span: int) -> tuple[list[tuple], tuple | None]:
    """Bursts among sorted ``times``, of which the first ``known`` were looked at before.

    A time belongs to a burst when at least ``least`` times lie in the ``span``
    up to and including it, and to the same burst as the one before it when at
    most ``span`` lies between them.  ``burst`` (start, end, peak) is the one
    still open.  Returns the finished bursts and the open one.
    """
    new = times[known:]
    counts = np.searchsorted(times, new, side="right") - np.searchsorted(times, new - span, side="left")
    over = []
    for at, count in zip(new[counts >= least].tolist(), counts[counts >= least].tolist(), strict=True):
        if burst and at - burst[1] <= span:
            burst = (burst[0], at, max(burst[2], count))
        else:
            over += [burst] if burst else []
            burst = (at, at, count)
    if burst and len(new) and new[-1] - burst[1] > span:
        over, burst = [*over, burst], None
    return over, burst


class _Bursts(StatefulProcessor):
    """The last ``span`` of a key's times and its open burst.

    Times equal to the latest one wait until a later one is seen, because rows
    of the same instant may still come with the next batch.
    """

    def __init__(self, key: str, least: int, span: int):
        self.key, self.least, self.span = key, least, span

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.watch = handle.getValueState("watch", BURST_STATE)

    def _rows(self, key, bursts: list[tuple]) -> Iterator[pd.DataFrame]:
        if bursts:
            start, end, peak = zip(*bursts, strict=True)
            yield pd.DataFrame({self.key: key[0], "start_us": start, "end_us": end, "peak": peak})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = np.sort(np.concatenate([frame["time_us"].to_numpy(dtype=np.int64) for frame in rows]))
        times, known, burst = new, 0, None
        if self.watch.exists():
            recent, known, start, end, peak, timer = self.watch.get()
            times = np.sort(np.concatenate([np.array(recent, dtype=np.int64), new]), kind="stable")
            burst = (start, end, peak) if start is not None else None
            self.handle.deleteTimer(timer)
        settled = int(np.searchsorted(times, times[-1], side="left"))
        over, burst = follow_bursts(times[:settled], known, burst, self.least, self.span)
        first = int(np.searchsorted(times, times[-1] - self.span, side="left"))
        timer = int(times[-1] + self.span) // 1000 + 1
        self.watch.update((times[first:].tolist(), max(settled - first, 0), *(burst or (None, None, None)), timer))
        self.handle.registerTimer(timer)
        return self._rows(key, over)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        bursts = _all_bursts(self.watch.get(), self.least, self.span)
        self.watch.clear()
        return self._rows(key, bursts)

    def close(self) -> None:
        pass


BURST_STATE = "recent array<bigint>, known int, start_us bigint, end_us bigint, peak bigint, timer bigint"


def _all_bursts(state: tuple, least: int, span: int) -> list[tuple]:
    recent, known, start, end, peak, _ = state
    over, burst = follow_bursts(np.array(recent, dtype=np.int64), known, (start, end, peak) if start is not None else None, least, span)
    return [*over, burst] if burst else over


def bursts(stream: DataFrame, key: str, time_col: str, least: int, span_us: int) -> DataFrame:
    """Bursts of rows per key on a stream in order of ``time_col``, each emitted once, when it is over.

    See :func:`follow_bursts` for what a burst is.  The stream needs a watermark
    on ``time_col`` with a delay, since rows of one instant may be split over
    two batches.  Returns the key, ``start_us``, ``end_us`` and ``peak``;
    :func:`open_bursts` reads those that are not over yet.
    """
    kind = stream.schema[key].dataType.simpleString()
    timed = stream.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).select(
        key, time_col, F.unix_micros(time_col).alias("time_us"))
    return timed.groupBy(key).transformWithStateInPandas(
        _Bursts(key, least, span_us), f"`{key}` {kind}, start_us bigint, end_us bigint, peak bigint", "Append", "EventTime")


def open_bursts(spark: SparkSession, checkpoint: str, key: str, least: int, span_us: int) -> DataFrame:
    """The bursts that a stopped stream of :func:`bursts` had not finished, from its stored state."""
    state = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "watch").load()

    def rest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(row[0], *b) for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False)
                     for b in _all_bursts(row[1:], least, span_us)]
            yield pd.DataFrame(found, columns=[key, "start_us", "end_us", "peak"])

    fields = [c.split()[0] for c in BURST_STATE.split(", ")]
    kind = state.schema["key"].dataType.fields[0]
    return state.select(F.col(f"key.{kind.name}").alias(key), *[f"value.{c}" for c in fields]).mapInPandas(
        rest, f"`{key}` {kind.dataType.simpleString()}, start_us bigint, end_us bigint, peak bigint")


class _Trailing(StatefulProcessor):
    """Rows of many keys in one slot of time, in order; the first ``counted`` of them were sent on.

    Rows of the slot before are there to be counted by later ones only.
    """

    def __init__(self, key: str, kind: str, span: int):
        self.key, self.kind, self.span = key, kind, span

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getValueState(
            "held", f"keys array<{self.kind}>, times array<bigint>, seqs array<bigint>, counted int, timer bigint")

    def _known(self) -> tuple[pd.DataFrame, int, int]:
        keys, times, seqs, counted, timer = self.held.get()
        return pd.DataFrame({self.key: pd.Series(keys, dtype=object), "ts": np.array(times, dtype=np.int64),
                             "seq": np.array(seqs, dtype=np.int64)}), counted, timer

    def _keep(self, held: pd.DataFrame, counted: int, end: int, registered: int | None) -> None:
        timer = int(held["ts"].iloc[counted]) if counted < len(held) else end
        if timer != registered:
            if registered is not None:
                self.handle.deleteTimer(registered)
            self.handle.registerTimer(timer)
        self.held.update((held[self.key].tolist(), held["ts"].tolist(), held["seq"].tolist(), counted, timer))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # of clicks at the same time, the first to arrive counts
        held, counted, timer = _together(rows).sort_values(["us", "seq"])[[self.key, "ts", "seq"]], 0, None
        if self.held.exists():
            known, counted, timer = self._known()
            held = pd.concat([known, held])
        held = held.drop_duplicates([self.key, "ts"]).sort_values("ts", kind="stable")
        self._keep(held, counted, (key[0] + 1) * SLOT, timer)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        reached, (held, counted, _) = timerValues.getCurrentWatermarkInMs(), self._known()
        start, end = key[0] * SLOT, (key[0] + 1) * SLOT
        due = int(np.searchsorted(held["ts"], reached, side="right"))
        # one axis for all keys, on which rows of different keys lie further apart than the span
        place = pd.factorize(held[self.key][:due])[0] * (SLOT + 3 * self.span) + held["ts"].to_numpy()[:due] - start
        order = np.sort(place)
        counts = np.searchsorted(order, place, side="right") - np.searchsorted(order, place - self.span, side="left")
        out = held[:due].assign(cnt=counts)[counted:]
        if reached >= end:
            self.held.clear()
        else:
            gone = int(np.searchsorted(held["ts"][:due], reached - self.span, side="left"))
            self._keep(held[gone:], due - gone, end, None)
        yield out[out["ts"] >= start][[self.key, "seq", "ts", "cnt"]]

    def close(self) -> None:
        pass


def trailing_counts(stream: DataFrame, key: str, ts: str, span_ms: int) -> DataFrame:
    """For every row that the watermark has passed: rows of its key in the ``span_ms`` up to and including it.

    The stream needs ``seq``, ``arrived_at`` and a watermark on a column with the
    time ``ts`` (epoch ms).  Of rows with equal key and time the first to arrive
    counts.  State is spread by slots of time, so a busy key is held by many
    tasks; the last ``span_ms`` (at most a slot) of each are copied to the next.
    Returns the key, ``seq``, ``ts`` and ``cnt``.
    """
    if span_ms > SLOT:
        raise ValueError(f"span_ms must be at most {SLOT}")
    kind = stream.schema[key].dataType.simpleString()
    rows = stream.where(F.col(ts).isNotNull() & F.col(key).isNotNull()).withColumns(
        {"ts": F.col(ts), "us": F.unix_micros("arrived_at"), "_part": F.pmod(F.hash(key), F.lit(PARTS))})
    slots = F.array_distinct(F.array(F.floor(F.col("ts") / SLOT), F.floor((F.col("ts") + span_ms) / SLOT)))
    return rows.withColumn("_slot", F.explode(slots)).groupBy("_slot", "_part").transformWithStateInPandas(
        _Trailing(key, kind, span_ms), f"`{key}` {kind}, seq bigint, ts bigint, cnt bigint", "Append", "EventTime")
