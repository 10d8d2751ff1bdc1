"""Row-level operators: map, filter, flat map, side outputs, union and connect.

All of them are single-stage narrow transformations (no shuffle) and work
unchanged on streaming DataFrames.
"""

from __future__ import annotations

from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flat_map_tokens(df: DataFrame, tokens: Column, keep: Sequence[str],
                    pos: str = "pos", token: str = "token") -> DataFrame:
    """One row per element of the array ``tokens`` with its 1-based position."""
    exploded = df.select(*keep, F.posexplode(tokens).alias("_p", token))
    return exploded.select(*keep, (F.col("_p") + 1).cast("int").alias(pos), token)


def side_outputs(df: DataFrame, routes: dict[str, Callable[[DataFrame], DataFrame]]) -> dict[str, DataFrame]:
    """Several outputs from one input; each route selects and shapes its own rows.

    Routing is not exclusive: a row may appear in any number of outputs.
    On a stream, run the routes inside ``foreachBatch`` on a persisted batch
    so the input is read once.
    """
    return {name: route(df) for name, route in routes.items()}


def connect(left: DataFrame, right: DataFrame, left_map: Callable[[DataFrame], DataFrame],
            right_map: Callable[[DataFrame], DataFrame], side: str = "side",
            names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Two inputs as one, each row tagged with its origin and mapped to a common shape.

    ``left_map`` and ``right_map`` shape each side (one or more rows per
    input row); the union keeps every row, duplicates included.
    """
    a = left_map(left).withColumn(side, F.lit(names[0]))
    b = right_map(right).withColumn(side, F.lit(names[1]))
    cols = [side] + [c for c in a.columns if c != side]
    return a.select(*cols).unionByName(b.select(*cols))


def map_partitions_with_lifecycle(df: DataFrame, schema: str,
                                  setup: Callable[[], object],
                                  fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                                  teardown: Callable[[object], None] | None = None) -> DataFrame:
    """Map every row with per-task setup and teardown.

    ``setup()`` runs once per task before the first batch and returns a
    resource (a compiled pattern, a client, a model); ``fn(resource, batch)``
    maps an Arrow batch as a pandas DataFrame; ``teardown(resource)`` runs
    after the last batch, also when the task fails.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            if teardown is not None:
                teardown(resource)
    return df.mapInPandas(run, schema)
