"""Typed readers for the click-stream tables.

Schemas are always given explicitly, never inferred, so a file with a wrong
column type fails at read time instead of producing silently wrong results.
Timestamps are read as ``timestamp`` (an instant); event times stored as
epoch milliseconds stay ``bigint`` until an operator turns them into times.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "click_events": "seq bigint, user_id bigint, user string, url string, ts bigint, "
                    "bucket int, arrived_at timestamp",
    "raw_lines": "seq bigint, feed string, arrived_at timestamp, line string",
    "user_scores": "seq bigint, user string, score bigint, weight int, ts bigint, "
                   "arrived_at timestamp",
    "score_changes": "seq bigint, op string, name string, score int, arrived_at timestamp",
    "profile_versions": "version_id bigint, user_id bigint, name string, sex int, age int, "
                        "address string, changed_at timestamp",
    "rule_updates": "rule_id bigint, shape string, color string, arrived_at timestamp",
    "bids": "bid_id bigint, bidtime timestamp, price decimal(10,2), item string, "
            "supplier_id string, arrived_at timestamp",
    "ticks": "symbol string, price bigint, tax bigint, rowtime timestamp",
    "product_reports": "product_id string, category string, product_name string, "
                       "sales bigint, reported_at timestamp",
    "report_feed": "seq bigint, product_id string, category string, product_name string, "
                   "sales bigint, reported_at timestamp, arrived_at timestamp",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of files, with its declared schema.

    A table stored as a folder of files is streamed file by file as files
    appear; a table stored as a single file is streamed from its folder
    through a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
