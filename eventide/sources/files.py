"""File sources and sinks: text lines, any format with a schema, previews.

On a cluster every path is a shared file system or object store URI; the
same calls read one local folder in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the files under ``path``."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files as they appear in ``folder``, as an unbounded stream (``value``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def read_files(spark: SparkSession, fmt: str, path: str, schema: str, **options: str) -> DataFrame:
    """Files of any format read with an explicit schema (no inference)."""
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def apply_schema(df: DataFrame, schema: str) -> DataFrame:
    """Reorder and cast columns by name to ``schema`` (missing nullable columns become null)."""
    return df.to(StructType.fromDDL(schema))


def insert_by_position(df: DataFrame, columns: list[str]) -> DataFrame:
    """The first ``len(columns)`` columns of ``df`` renamed, by position, to a sink's columns."""
    return df.select(df.columns[: len(columns)]).toDF(*columns)


def show_rows(df: DataFrame, n: int = 20) -> None:
    """Print up to ``n`` rows for a look; never the whole result."""
    df.show(n, truncate=False)


def console_stream(stream: DataFrame, mode: str = "append", trigger: str | None = None):
    """Print a stream's rows as they arrive (the console sink); returns the running query."""
    writer = stream.writeStream.format("console").outputMode(mode).option("truncate", False)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
