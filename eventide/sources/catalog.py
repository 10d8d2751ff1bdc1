"""Catalog tables with persistent storage.

Tables are declared with an explicit ``LOCATION``, so their data outlives
the session: declaring the same table again (``IF NOT EXISTS``) in a later
session attaches the stored data instead of starting empty.  With a Hive
metastore configured the declaration itself persists too; the DDL is the
same either way.
"""

from __future__ import annotations

from pyspark.sql import Row, SparkSession
from pyspark.sql.types import StructType


def _columns_ddl(schema: str) -> str:
    fields = StructType.fromDDL(schema).fields
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` if absent (optionally at ``location``) and make it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    spark.catalog.setCurrentDatabase(name)


def new_database(spark: SparkSession, folder: str) -> str:
    """Create a database for one run in the run's own ``folder``, named after it; the current one stays."""
    name = "run_" + folder.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}/database'")
    return name


def ensure_table(spark: SparkSession, table: str, schema: str, location: str, fmt: str = "parquet",
                 bucket_by: tuple[str, int] | None = None) -> None:
    """Create ``table`` with ``schema`` at ``location`` unless it already exists.

    ``bucket_by=(column, n)`` stores rows in ``n`` hash buckets of
    ``column``; rows with equal values (nulls included) share a bucket.
    """
    clustered = ""
    if bucket_by:
        column, n = bucket_by
        clustered = f" CLUSTERED BY (`{column}`) INTO {int(n)} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_columns_ddl(schema)}) USING {fmt}"
              f"{clustered} LOCATION '{location}'")


def describe_table(spark: SparkSession, table: str) -> dict[str, list[Row]]:
    """List the tables beside ``table`` and describe it (metadata only)."""
    database = f" IN {table.rsplit('.', 1)[0]}" if "." in table else ""
    return {
        "tables": spark.sql(f"SHOW TABLES{database}").collect(),
        "columns": spark.sql(f"DESCRIBE TABLE {table}").collect(),
    }
