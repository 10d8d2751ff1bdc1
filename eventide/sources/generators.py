"""Deterministic row generators.

Generated fields are functions of (row number, seed, field) through
``xxhash64``, never of a random number generator's state, so the same
parameters give the same rows after task retries, with any number of
partitions, and in a restarted job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.partitioning import partition_custom

# Characters of generated strings: digits, upper- and lower-case letters.
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def bounded_int(row_id: Column, seed: int, field: str, low: int, high: int) -> Column:
    """A pseudo-random integer in ``[low, high]`` (both inclusive)."""
    span = high - low + 1
    return (F.pmod(F.xxhash64(row_id, F.lit(seed), F.lit(field)), F.lit(span)) + F.lit(low)).cast("int")


def random_string(row_id: Column, seed: int, field: str, length: int) -> Column:
    """A pseudo-random string of exactly ``length`` characters from :data:`ALPHABET`."""
    positions = F.sequence(F.lit(0), F.lit(length - 1))
    chars = F.transform(positions, lambda i: F.substring(
        F.lit(ALPHABET),
        (F.pmod(F.xxhash64(row_id, F.lit(seed), F.lit(field), i), F.lit(len(ALPHABET))) + 1).cast("int"),
        F.lit(1)))
    return F.array_join(chars, "")


def generated_rows(spark: SparkSession, n: int, seed: int = 42, random_max: int = 100_000,
                   string_length: int = 10, random_min: int = 1, first: int = 1) -> DataFrame:
    """Rows ``f_sequence`` ``first``..n, ``f_random`` in [random_min, random_max], ``f_random_str``."""
    ids = spark.range(first, n + 1)
    return ids.select(
        F.col("id").cast("int").alias("f_sequence"),
        bounded_int(F.col("id"), seed, "f_random", random_min, random_max).alias("f_random"),
        random_string(F.col("id"), seed, "f_random_str", string_length).alias("f_random_str"))


def choice(row_id: Column, seed: int, field: str, values: list[str]) -> Column:
    """One of ``values``, picked by a seeded hash of the row."""
    pick = F.pmod(F.xxhash64(row_id, F.lit(seed), F.lit(field)), F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), pick.cast("int"))


def generated_clicks(spark: SparkSession, n: int, users: list[str], urls: list[str], buckets: int = 4,
                     seed: int = 42, start_ms: int = 0, step_ms: int = 1000, partitions: int | None = None) -> DataFrame:
    """Click rows 1 to ``n`` (seq, user, url, ts, bucket) drawn from the given users and urls.

    Event times advance by ``step_ms`` per row from ``start_ms``; the bucket
    is drawn from ``[0, buckets)``.  With ``partitions``, rows are placed in
    partition ``bucket`` modulo that number.  Only their numbers are sent there;
    the other fields follow from the number and are drawn in place.
    """
    seq, ids = F.col("id"), spark.range(1, n + 1)
    bucket = bounded_int(seq, seed, "bucket", 0, buckets - 1)
    if partitions:
        ids = partition_custom(ids, partitions, bucket % partitions)
    return ids.select(
        seq.alias("seq"), choice(seq, seed, "user", users).alias("user"), choice(seq, seed, "url", urls).alias("url"),
        (F.lit(start_ms) + (seq - 1) * F.lit(step_ms)).cast("long").alias("ts"), bucket.alias("bucket"))


def sequence_texts(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """Rows 1 to ``n`` (seq, text); the text joins seq twice, a number of 1 to 100 and one of 0 to 1."""
    seq = F.col("id")
    return spark.range(1, n + 1).select(seq.alias("seq"), F.concat(*[part.cast("string") for part in (
        seq, seq, bounded_int(seq, seed, "hundred", 1, 100), bounded_int(seq, seed, "two", 0, 1))]).alias("text"))
