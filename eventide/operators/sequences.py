"""General row patterns: steps with conditions, matched in parallel slices of one series.

A pattern is a sequence of steps, each taken by one row or, if it repeats, by
one or more rows in a row; no row lies between them.  The search takes the
first row from which the pattern fits, as many rows per step as possible, and
goes on at or after the last row of the match.

Two folds do this without walking a series row by row.  Backwards, every row
learns for each step where a match ends that continues with this row in that
step.  Forwards, these ends decide what the row is, given what the row before it
is.  Both are functions with few inputs, which combine associatively, so a long
series is cut into slices (see :func:`eventide.operators.fold.ordered_fold`).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.chains import cut_lineage
from eventide.operators.fold import States, ordered_fold
from eventide.operators.scan import BEFORE, UPTO, ScanAgg, ordered_scan


class Step(NamedTuple):
    """One step of a pattern: its name, which rows can take it, and whether it repeats."""

    name: str
    condition: Column
    repeats: bool = False


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, offsets: int) -> DataFrame:
    """Add ``<column>_1`` to ``<column>_<offsets>``: the values of that many rows before, for conditions."""
    value = column
    for k in range(1, offsets + 1):
        last = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_value"))
        df = ordered_scan(df, order, [ScanAgg("_last", "max", last, BEFORE)], keys=keys, sliced=k > 1)
        value = f"{column}_{k}"
        df = df.withColumn(value, F.col("_last._value")).drop("_last")
    return df.drop("_slice")


def match_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], steps: Sequence[Step],
               resume_at_last: bool = False) -> DataFrame:
    """The rows of all matches, with ``match`` (numbered per key) and the ``step`` that each row takes.

    Conditions that are null count as false.  With ``resume_at_last`` the last
    row of a match may be the first of the next one and then appears in both.
    A pattern has two steps at least.  Rows with a null key are left out, and
    ``order`` must be total within a key.
    """
    m = len(steps)
    if m < 2:
        raise ValueError("a pattern needs two steps at least")
    repeats = [s.repeats for s in steps]
    outside, ended, turned, begun = m, m + 1, m + 2, m + 3  # what a row can be besides going on with a step

    def ends_here(rows: pd.DataFrame) -> States:
        fits, row = rows["_fits"].to_numpy(), rows["_row"].to_numpy()
        states = {}
        for k in range(m):
            ok = fits >> k & 1 == 1
            states[f"end{k}"] = np.where(ok & (k == m - 1), row, 0)
            states[f"via{k}"] = np.where(ok, (repeats[k] << k) | (k < m - 1) << k + 1, 0)
        return states

    def ends_later(later: States, row: States) -> States:
        states = {}
        for k in range(m):
            end, via = row[f"end{k}"], np.zeros_like(row[f"via{k}"])
            for j in range(m):
                through = row[f"via{k}"] >> j & 1 == 1
                end = np.maximum(end, np.where(through, later[f"end{j}"], 0))
                via |= np.where(through, later[f"via{j}"], 0)
            states[f"end{k}"], states[f"via{k}"] = end, via
        return states

    def becomes(rows: pd.DataFrame) -> States:
        """What the row is, for everything that the row before it can be."""
        ends = [rows[f"end{k}"].to_numpy() for k in range(m)]
        last = ends[m - 1] == rows["_row"].to_numpy()
        enters = ends[0] > 0
        states = {}
        for before in range(m + 4):
            if before in (outside, ended):
                now = np.where(enters, begun, outside)
            else:
                k = 0 if before in (turned, begun) else before
                now = np.where(repeats[k] & (ends[k] > 0), k, min(k + 1, m - 1))
                final = (now == m - 1) & last
                now = np.where(final, np.where(enters & resume_at_last, turned, ended), now)
            states[f"after{before}"] = now.astype(np.int64)
        return states

    def then(first: States, second: States) -> States:
        table = np.stack([second[f"after{s}"] for s in range(m + 4)])
        return {c: table[v, np.arange(len(v))] for c, v in first.items()}

    fits = sum((F.coalesce(s.condition, F.lit(False)).cast("bigint") * (1 << k) for k, s in enumerate(steps)), F.lit(0))
    # every pass uses its input twice, so each starts from stored rows
    known = cut_lineage(df.dropna(subset=list(keys)).withColumn("_fits", fits.cast("bigint")))
    numbered = cut_lineage(ordered_scan(known, order, [ScanAgg("_row", "count", F.lit(1), UPTO)], keys=keys).drop("_slice"))
    reached = cut_lineage(ordered_fold(numbered, keys, order, ends_here, ends_later,
                           ", ".join(f"end{k} bigint, via{k} bigint" for k in range(m)), backwards=True))
    told = ordered_fold(reached.drop(*[f"via{k}" for k in range(m)]), keys, order, becomes, then,
                        ", ".join(f"after{s} bigint" for s in range(m + 4)))
    what = F.col(f"after{outside}")
    matches = ordered_scan(cut_lineage(told.select(*df.columns, what.alias("_what"))), order, [
        ScanAgg("match", "count", F.when(F.col("_what").isin(turned, begun), 1), UPTO)], keys=keys)
    names = F.array(*[F.lit(s.name) for s in steps])
    end, start = F.struct((F.col("match") - (F.col("_what") == turned).cast("int")).alias("match"), F.lit(steps[-1].name).alias("step")), \
        F.struct("match", F.lit(steps[0].name).alias("step"))
    roles = (F.when(F.col("_what") == turned, F.array(end, start)).when(F.col("_what") == ended, F.array(end))
             .when(F.col("_what") == begun, F.array(start))
             .otherwise(F.array(F.struct("match", F.get(names, F.col("_what")).alias("step")))))
    return matches.where(F.col("_what") != outside).withColumn("_role", F.explode(roles)).select(
        *df.columns, "_role.match", "_role.step")
