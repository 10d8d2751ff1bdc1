"""An archive of raw lines as text files, one folder per hour of arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from eventide.session import run_dir
from eventide.sources.tables import read_table

HOUR_S = 3600


def archive_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` as text into the folder of its hour.

    Folders are named by the seconds from the epoch to their hour, whatever
    the session's time zone.  Rows are dealt by arrival, so a task writes to
    few folders and a busy hour is shared among tasks.
    """
    hour: Column = F.floor(F.unix_seconds("arrived_at") / HOUR_S) * HOUR_S
    (lines.repartitionByRange("arrived_at", "seq").select(hour.alias("hour"), "line")
     .write.partitionBy("hour").option("lineSep", "\n").text(path))


def archived_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Every text line of the archive with its hour: a scan with ``spark.read``, new files as they
    appear with ``spark.readStream``."""
    rows = reader.schema("value string, hour bigint").option("lineSep", "\n").text(path)
    return rows.select(F.timestamp_seconds("hour").alias("hour"), F.regexp_replace("value", r"\r\z", "").alias("line"))


def line_archive_replay(spark: SparkSession, source: str) -> DataFrame:
    """All raw lines, archived as text by hour of arrival and replayed one row per text line."""
    path = f"{run_dir(spark, 'line_archive')}/lines"
    archive_lines(read_table(spark, source, "raw_lines"), path)
    return archived_lines(spark.read, path)


LINE_ARCHIVE_REPLAY_SQL = r"""
SELECT make_timestamp(epoch_us(arrived_at) // 3600000000 * 3600000000) AS hour,
       CASE WHEN ends_with(part, chr(13)) THEN part[:-2] ELSE part END AS line
FROM (SELECT arrived_at, unnest(CASE WHEN line = '' THEN [''] ELSE string_split(line, chr(10)) END) AS part
      FROM raw_lines)"""
