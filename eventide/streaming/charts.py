"""The members of a running top list and how long they stayed, in the keyed state of a stream."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

MEMBERS = "members array<struct<item:string,seq:bigint,us:bigint>>"


def follow_chart(reports: Iterable[tuple], totals: dict[str, int], seen: set[str], chart: dict[str, tuple[int, int]],
                 others: Callable[[], dict[str, int]], n: int) -> Iterator[tuple]:
    """Apply reports (item, amount, seq, time) in order and yield (item, entered, left) when a member leaves.

    ``totals`` holds the amounts so far of the reported items and of the members,
    ``seen`` the items that have any report yet, and ``chart`` the members with
    the report that brought them in.  ``others`` gives the best of all remaining
    items; it is asked only once a member loses ground.
    """
    complete = False
    for item, amount, seq, us in reports:
        totals[item] = totals.get(item, 0) + amount
        seen.add(item)
        if item in chart and amount >= 0:
            continue
        if item in chart:
            if not complete:
                rest = others()
                totals.update(rest)
                seen.update(rest)
                complete = True
            best = heapq.nsmallest(n, seen, key=lambda i: (-totals[i], i))
        else:
            best = heapq.nsmallest(n, [*chart, item], key=lambda i: (-totals[i], i))
        for gone in [i for i in chart if i not in best]:
            yield gone, chart.pop(gone), (seq, us)
        for new in best:
            chart.setdefault(new, (seq, us))


class _Charts(StatefulProcessor):
    def __init__(self, key: str, n: int):
        self.key, self.n = key, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.chart = handle.getValueState("chart", MEMBERS)
        self.totals = handle.getMapState("totals", "item string", "total bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True)
        new = new.iloc[np.lexsort((new["seq"], new["us"]))]
        members = self.chart.get()[0] if self.chart.exists() else []
        chart = {m[0]: (m[1], m[2]) for m in members}
        reported = set(new["item"])
        totals = {item: self.totals.getValue((item,))[0] for item in reported | set(chart) if self.totals.containsKey((item,))}

        def others() -> dict[str, int]:
            rest = ((-total, item) for (item,), (total,) in self.totals.iterator() if item not in reported)
            return {item: -total for total, item in heapq.nsmallest(self.n, rest)}

        left = [(item, *entered, *gone) for item, entered, gone in follow_chart(
            zip(new["item"], new["amount"].tolist(), new["seq"].tolist(), new["us"].tolist(), strict=True),
            totals, set(totals), chart, others, self.n)]
        for item in reported:
            self.totals.updateValue((item,), (totals[item],))
        self.chart.update(([(item, *entered) for item, entered in chart.items()],))
        if left:
            yield pd.DataFrame([(key[0], *row) for row in left],
                               columns=[self.key, "item", "entered_seq", "entered_us", "left_seq", "left_us"])

    def close(self) -> None:
        pass


def chart_stays(stream: DataFrame, key: str, item: str, amount: str, order: tuple[str, str], n: int) -> DataFrame:
    """Stays in the chart of the ``n`` items with the highest summed ``amount`` per key, as they end.

    Reports count in order of ``order`` (a timestamp and a unique number), which
    must also be the order of the batches; ties in a chart go to smaller items.
    The state is a total per item and the members of each chart.  Returns the
    key, ``item``, ``entered_seq``, ``entered_us``, ``left_seq`` and ``left_us``;
    :func:`current_stays` reads those that have not ended.
    """
    kind = stream.schema[key].dataType.simpleString()
    reports = stream.where(F.col(amount).isNotNull() & F.col(key).isNotNull() & F.col(item).isNotNull()).select(
        key, F.col(item).alias("item"), F.col(amount).cast("bigint").alias("amount"),
        F.unix_micros(order[0]).alias("us"), F.col(order[1]).alias("seq"))
    return reports.groupBy(key).transformWithStateInPandas(
        _Charts(key, n), f"`{key}` {kind}, item string, entered_seq bigint, entered_us bigint, left_seq bigint, left_us bigint",
        "Append", "None")


def current_stays(spark: SparkSession, checkpoint: str, key: str) -> DataFrame:
    """The members of all charts when the stream stopped, from its stored state."""
    state = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "chart").load()
    name = state.schema["key"].dataType.fields[0].name
    none = F.lit(None).cast("bigint")
    return state.select(F.col(f"key.{name}").alias(key), F.explode("value.members").alias("m")).select(
        key, "m.item", F.col("m.seq").alias("entered_seq"), F.col("m.us").alias("entered_us"),
        none.alias("left_seq"), none.alias("left_us"))
