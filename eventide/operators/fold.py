"""Running folds with any associative function, in order and per key.

``ordered_scan`` covers max, min, sum and count.  A fold takes two functions of
the caller instead: ``lift`` turns rows into states, and ``combine`` joins the
state of earlier rows with that of later ones.  Both work on whole numpy arrays.
Because ``combine`` is associative, the order of a key can be cut into slices
that run in parallel: every slice is folded to one state, those are folded over
the slices of the key, and each slice then runs once more from the state that
it starts with.  A busy key is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import SLICE_COL, add_slices

States = dict[str, np.ndarray]


def running(states: States, first: np.ndarray, combine: Callable[[States, States], States]) -> States:
    """Inclusive running fold of every row; ``first`` marks the rows that start a new group.

    Each pass joins every row's state with the one that ends right before it,
    so the states cover 2, 4, 8, ... rows.
    """
    places = np.arange(len(first))
    start = np.maximum.accumulate(np.where(first, places, 0))
    step = 1
    while True:
        at = np.flatnonzero(places - step >= start)
        if not len(at):
            return states
        joined = combine({c: v[at - step] for c, v in states.items()}, {c: v[at] for c, v in states.items()})
        states = {c: v.copy() for c, v in states.items()}
        for c, v in joined.items():
            states[c][at] = v
        step *= 2


def _folded(frames: Iterator[pd.DataFrame], lift: Callable[[pd.DataFrame], States],
            combine: Callable[[States, States], States]) -> Iterator[tuple[pd.DataFrame, States]]:
    """Frames with their running states, carried from frame to frame within a group."""
    carry = None
    for frame in frames:
        if not len(frame):
            continue
        first = frame["_first"].to_numpy(dtype=bool)
        states = running(lift(frame), first, combine)
        if carry is not None and not first[0]:
            size = int(first.argmax()) if first.any() else len(first)
            joined = combine({c: np.repeat(v, size) for c, v in carry.items()}, {c: v[:size] for c, v in states.items()})
            states = {c: np.concatenate([joined[c], v[size:]]) for c, v in states.items()}
        carry = {c: v[-1:] for c, v in states.items()}
        yield frame, states


def ordered_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], lift: Callable[[pd.DataFrame], States],
                 combine: Callable[[States, States], States], state: str, backwards: bool = False,
                 n_slices: int | None = None) -> DataFrame:
    """Add to every row the fold of its key's rows up to and including it.

    ``lift(rows)`` gives the state of each single row and ``combine(a, b)`` that
    of ``a`` followed by ``b``; both return one array per column of ``state``, a
    schema such as ``"high bigint, low bigint"``.  States must hold no nulls.
    ``order`` must be total within a key.  With ``backwards``, rows run from the
    last to the first.  Rows with a null key are left out.
    """
    keys, own, names = list(keys), df.columns, [c.split()[0] for c in state.split(", ")]
    rows = add_slices(df.dropna(subset=keys), order[0], n_slices)
    if backwards:
        rows = rows.withColumn(SLICE_COL, -F.col(SLICE_COL))
    within = Window.partitionBy(*keys, SLICE_COL).orderBy(*[F.col(c).desc() if backwards else F.col(c).asc() for c in order])
    rows = rows.withColumn("_first", F.row_number().over(within) == 1)

    def ends(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The last state of every slice."""
        held = None
        for frame, states in _folded(frames, lift, combine):
            out = pd.concat([frame[[*keys, SLICE_COL]].reset_index(drop=True), pd.DataFrame(states)], axis=1)
            if held is not None and frame["_first"].iloc[0]:
                yield held
            yield out[np.append(frame["_first"].to_numpy(dtype=bool)[1:], False)]
            held = out.tail(1)
        if held is not None:
            yield held

    def carried(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The fold up to and including every slice."""
        for frame, states in _folded(frames, lambda f: {c: f[c].to_numpy() for c in names}, combine):
            yield pd.concat([frame[[*keys, "_next"]].reset_index(drop=True), pd.DataFrame(states)], axis=1)

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    group = ", ".join(f"`{k}` {kinds[k]}" for k in keys)
    totals = rows.mapInPandas(ends, f"{group}, {SLICE_COL} int, {state}")
    slices = Window.partitionBy(*keys).orderBy(SLICE_COL)
    linked = totals.withColumns({"_first": F.row_number().over(slices) == 1, "_next": F.lead(SLICE_COL).over(slices)})
    before = linked.mapInPandas(carried, f"{group}, _next int, {state}").where("_next is not null")
    before = before.select(*keys, F.col("_next").alias(SLICE_COL), F.struct(*names).alias("_before"))
    started = rows.drop("_first").join(before, [*keys, SLICE_COL], "left").select(
        "*", *[F.col(f"_before.{c}").alias(f"_before_{c}") for c in names]).drop("_before")
    started = started.withColumn("_first", F.row_number().over(within) == 1)

    def finished(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, states in _folded(frames, lift, combine):
            at = np.flatnonzero(frame[f"_before_{names[0]}"].notna())
            if len(at):
                kept = frame.iloc[at]
                joined = combine({c: kept[f"_before_{c}"].to_numpy().astype(states[c].dtype) for c in names},
                                 {c: states[c][at] for c in names})
                for c in names:
                    states[c] = states[c].copy()
                    states[c][at] = joined[c]
            yield pd.concat([frame[own].reset_index(drop=True), pd.DataFrame(states)], axis=1)

    columns = ", ".join(f"`{c}` {kinds[c]}" for c in own)
    return started.mapInPandas(finished, f"{columns}, {state}")
