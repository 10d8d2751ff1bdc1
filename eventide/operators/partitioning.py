"""Layout operators: where rows sit across tasks.

These are the calls a user makes to shape parallelism; Spark performs the
exchange.  Every placement is a pure function of the row, so a retried task
recomputes the same partitions and no row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_by(df: DataFrame, *keys: str, n: int | None = None) -> DataFrame:
    """Hash-partition by ``keys``: all rows with equal keys share a partition."""
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin spread into ``n`` partitions of near-equal size.

    Spark sorts rows locally before the round-robin, so a retried task sends
    every row to the same place as the first attempt.
    """
    return df.repartition(n)


def shuffle(df: DataFrame, n: int, id_col: str, seed: int = 42) -> DataFrame:
    """Random-looking spread into ``n`` partitions, placed by a seeded hash of ``id_col``."""
    return df.repartitionById(n, F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(n)).cast("int"))


def rescale(df: DataFrame, n: int) -> DataFrame:
    """Fewer partitions without a full exchange (neighbouring partitions merge)."""
    return df.coalesce(n)


def partition_custom(df: DataFrame, n: int, partition: Column) -> DataFrame:
    """Place every row in the partition the caller computes (an int in ``[0, n)``)."""
    return df.repartitionById(n, partition.cast("int"))


def copy_to_partitions(df: DataFrame, n: int, number: str) -> DataFrame:
    """A full copy of ``df`` in each of ``n`` partitions; column ``number`` tells which."""
    copies = df.withColumn(number, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return partition_custom(copies, n, F.col(number))
