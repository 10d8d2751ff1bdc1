"""Joins of two streams whose state is dropped as time moves on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from eventide.operators.windows import floor_to

#: Length of the time buckets that state is spread by, in bounds of the join.
BUCKET_BOUNDS = 4


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key and bucket of a batch, with the latest time and the list of rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        key, bucket, ms, rows = batch.columns
        codes, buckets = key.dictionary_encode().indices.to_numpy(), bucket.to_numpy()
        order = np.lexsort((buckets, codes))
        codes, buckets = codes[order], buckets[order]
        first = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (buckets[1:] != buckets[:-1])))
        yield pa.RecordBatch.from_arrays([
            key.take(pa.array(order[first])), pa.array(buckets[first]), pa.array(np.maximum.reduceat(ms.to_numpy()[order], first)),
            pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), rows.take(pa.array(order)))],
            names=batch.schema.names)


def interval_join_streams(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                          bound_ms: int, delay: str) -> DataFrame:
    """Pairs with equal ``key`` and ``left_ms - bound_ms < right_ms < left_ms + bound_ms`` from two streams.

    Times are epoch ms; rows without one are left out.  Spark keeps the rows of
    both sides until the watermark, ``delay`` behind the slower stream, rules
    out partners, and drops rows that come later than that.  State is spread by
    key and time bucket, so a busy key is held by many tasks; each left row is
    copied to the buckets that can hold a partner.  Rows of a key and bucket
    that arrive together are kept as one row of the state.
    """
    size = BUCKET_BOUNDS * bound_ms

    def packed(stream: DataFrame, ms: str, side: str, reach: int) -> DataFrame:
        ends = F.array_distinct(F.array(floor_to(F.col(ms) - reach, size), floor_to(F.col(ms) + reach, size)))
        rows = stream.where(F.col(ms).isNotNull() & F.col(key).isNotNull()).select(
            F.col(key).alias(f"{side}_key"), F.explode(ends).alias(f"{side}_bucket"), F.col(ms).cast("bigint").alias(f"{side}_ms"),
            F.struct(*[c for c in stream.columns if c != key]).alias(f"{side}_rows"))
        *fields, row = rows.schema.fields
        kind = StructType([*fields, StructField(row.name, ArrayType(row.dataType))])
        return rows.mapInArrow(_pack, kind).withColumn(f"{side}_time", F.timestamp_millis(f"{side}_ms")).withWatermark(f"{side}_time", delay)

    # the latest times of two packs with a pair may lie a bucket further apart than the pair
    apart = F.expr(f"INTERVAL {bound_ms + size} MILLISECONDS")
    near = (F.col("_right_time") > F.col("_left_time") - apart) & (F.col("_right_time") < F.col("_left_time") + apart)
    packs = packed(left, left_ms, "_left", bound_ms).join(
        packed(right, right_ms, "_right", 0),
        (F.col("_left_key") == F.col("_right_key")) & (F.col("_left_bucket") == F.col("_right_bucket")) & near)
    pairs = packs.select("_left_key", F.explode("_left_rows").alias("_left"), "_right_rows").select(
        "_left_key", "_left", F.explode("_right_rows").alias("_right"))
    return pairs.where(F.abs(F.col(f"_left.{left_ms}") - F.col(f"_right.{right_ms}")) < bound_ms).select(
        *[F.col("_left_key").alias(key) if c == key else F.col(f"_left.{c}") for c in left.columns],
        *[F.col(f"_right.{c}") for c in right.columns if c != key])
