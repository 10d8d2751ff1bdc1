"""Window operators that run caller-supplied code over whole windows.

Built-in aggregates cover most window work; these exist for logic that
cannot be written as one aggregate.

* :func:`window_apply` gives each (key, window) group's rows, in arrival
  order, to a caller function of an array column, evaluated in the JVM
  (``transform``, ``aggregate``, ``filter`` ...).  It works on streams too.
* :func:`window_apply_pandas` hands each group to a pandas function instead,
  for logic that needs Python; it pays a Python call per group.
* :func:`window_reduce_all` reduces all rows of each window (no key) with an
  associative, commutative Python function in two phases: a partial reduce
  inside every task, then a final reduce over at most one partial per task
  and window, so no task ever receives a window's raw rows from other tasks.
"""

from __future__ import annotations

from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _window_start_us(time_col: str, size_us: int) -> Column:
    micros = F.unix_micros(F.col(time_col))
    return micros - F.pmod(micros, F.lit(size_us))


def _framed(df: DataFrame, time_col: str, size_us: int) -> DataFrame:
    start = _window_start_us(time_col, size_us)
    return df.withColumns({"window_start": F.timestamp_micros(start),
                           "window_end": F.timestamp_micros(start + F.lit(size_us))})


def window_apply(df: DataFrame, keys: Sequence[str], time_col: str, size_us: int,
                 fn: Callable[[Column], Column], order: Sequence[str] = ("arrived_at", "seq"),
                 fields: Sequence[str] | None = None, out: str = "result") -> DataFrame:
    """``fn(rows)`` for every key and tumbling window of ``time_col``.

    ``rows`` is an array of structs of ``fields`` (default: all columns) in
    ``order``; ``fn`` returns a column expression, placed in ``out`` (a
    struct result is expanded into its fields).
    """
    framed = _framed(df, time_col, size_us)
    fields = list(fields or df.columns)
    order = list(order)
    packed = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in fields]).alias("r"))
    grouped = framed.groupBy(*keys, "window_start", "window_end").agg(
        F.sort_array(F.collect_list(packed)).alias("_rows"))
    rows = F.transform(F.col("_rows"), lambda x: x["r"])
    result = grouped.select(*keys, "window_start", "window_end", fn(rows).alias(out))
    if isinstance(result.schema[out].dataType, StructType):
        result = result.select(*keys, "window_start", "window_end", f"{out}.*")
    return result


def window_apply_pandas(df: DataFrame, keys: Sequence[str], time_col: str, size_us: int,
                        fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``fn((key..., window_start, window_end), rows)`` with rows as a pandas DataFrame."""
    framed = _framed(df, time_col, size_us)
    return framed.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)


def window_reduce_all(df: DataFrame, time_col: str, size_us: int,
                      fn: Callable[[dict, dict], dict], value_schema: str) -> DataFrame:
    """Reduce all rows of every tumbling window of ``time_col`` to one value with ``fn``.

    ``fn(a, b)`` takes and returns a dict with the fields of ``value_schema``.
    The output has ``window_start``, ``window_end`` and those fields.
    """
    fields = [f.name for f in StructType.fromDDL(value_schema).fields]
    partial_schema = f"_ws bigint, {value_schema}"
    framed = df.withColumn("_ws", _window_start_us(time_col, size_us)).select("_ws", *fields)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, dict] = {}
        for batch in batches:
            for row in batch.to_dict("records"):
                ws = row.pop("_ws")
                acc[ws] = fn(acc[ws], row) if ws in acc else row
        if acc:
            yield pd.DataFrame([{"_ws": ws, **value} for ws, value in acc.items()])

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # rows arrive sorted by window, so each window is one run of rows,
        # possibly continued in the next batch
        current, value, out = None, None, []
        for batch in batches:
            for row in batch.to_dict("records"):
                ws = row.pop("_ws")
                if ws == current:
                    value = fn(value, row)
                else:
                    if current is not None:
                        out.append({"_ws": current, **value})
                    current, value = ws, row
            if out:
                yield pd.DataFrame(out)
                out = []
        if current is not None:
            yield pd.DataFrame([{"_ws": current, **value}])

    partials = framed.mapInPandas(partial, partial_schema)
    reduced = (partials.repartition("_ws").sortWithinPartitions("_ws")
               .mapInPandas(final, partial_schema))
    return reduced.select(F.timestamp_micros("_ws").alias("window_start"),
                          F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"),
                          *fields)
