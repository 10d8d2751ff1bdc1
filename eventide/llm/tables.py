"""Reading the corpus tables and staging intermediate ones."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir
from eventide.sources.tables import table_path


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of the folder, with the schema stored in its files."""
    return spark.read.parquet(table_path(folder, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a reread and not a
    recomputation, and gives Spark the size of the table when it plans joins.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_ids(df: DataFrame, name: str = "_row_id") -> DataFrame:
    """Add a number that tells rows apart, whatever their own ids are.

    It is a hash of the file and the place in it that a row is read from, so it
    stays the same each time the rows are read.  Rows that do not come from files
    are written first.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(name)
    try:
        return df.select("*", place)
    except AnalysisException:
        return staged(df, "rows").select("*", place)
