"""Restartable streaming loads.

Two ways to make a stream's output exactly-once across stops and restarts:

* :func:`load_files` uses Spark's file sink.  The sink commits every
  micro-batch in a metadata log next to the data and readers only see
  committed files, so a batch that is re-run after a crash replaces its
  uncommitted files instead of adding rows.
* :func:`load_batches` runs arbitrary batch code per micro-batch
  (``foreachBatch``).  Every attempt of a batch writes to a new folder
  ``batch_id=<n>/attempt=<id>``; once all outputs of the attempt are written,
  a commit record names it.  A batch that is started again after a commit
  is skipped, and readers (:func:`read_batches`) only read committed
  attempts, so a retried batch never counts twice and nothing is deleted.

Both keep progress in a checkpoint folder; starting again with the same
checkpoint continues after the last committed batch.
"""

from __future__ import annotations

import inspect
import uuid
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

COMMITS = "_commits"


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def load_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
               max_records_per_file: int | None = None, trigger: str | None = None,
               partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a file table through the exactly-once file sink.

    Files roll at ``max_records_per_file`` rows and at every micro-batch, so
    the trigger interval bounds file age.  ``trigger`` is ``availableNow``
    (process what is there, then stop) or an interval such as ``'10 seconds'``.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start()


def recorded(spark: SparkSession, commits: str) -> DataFrame | None:
    """The commit records, or None before the first one; records that cannot be read are an error."""
    try:
        return spark.read.schema("batch_id bigint, attempt string").parquet(commits)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_attempt(spark: SparkSession, commits: str, batch_id: int) -> str | None:
    """The attempt recorded as committed for ``batch_id``, if any."""
    done = recorded(spark, commits)
    row = done.where(f"batch_id = {int(batch_id)}").first() if done else None
    return row["attempt"] if row else None


def commit_attempt(spark: SparkSession, commits: str, batch_id: int, attempt: str) -> None:
    """Record ``attempt`` as the committed output of ``batch_id`` (one small row)."""
    (spark.createDataFrame([(int(batch_id), attempt)], "batch_id bigint, attempt string")
     .coalesce(1).write.mode("append").parquet(commits))


def write_once(spark: SparkSession, checkpoint: str, number: int, outputs: dict[str, DataFrame],
               paths: dict[str, str], fmt: str = "parquet", max_records_per_file: int = 0) -> None:
    """Write the outputs of batch ``number`` to a new attempt and commit it."""
    attempt = uuid.uuid4().hex
    for name, out in outputs.items():
        (out.write.format(fmt).option("maxRecordsPerFile", max_records_per_file)
         .save(f"{paths[name]}/batch_id={number}/attempt={attempt}"))
    commit_attempt(spark, f"{checkpoint.rstrip('/')}/{COMMITS}", number, attempt)


def load_batches(stream: DataFrame, checkpoint: str,
                 outputs: Callable[[DataFrame], dict[str, DataFrame]], paths: dict[str, str],
                 fmt: str = "parquet", trigger: str | None = None, max_records_per_file: int = 0,
                 mode: str = "append", shared: str | None = None) -> StreamingQuery:
    """Run ``outputs(batch)`` per micro-batch and write each result exactly once.

    ``outputs`` maps a batch to named DataFrames; each is written to a new
    attempt folder under ``paths[name]``, committed in ``checkpoint/_commits``
    when all are written.  The batch is persisted while its outputs are
    written and released after; if all others are made from the output named
    ``shared``, that one is persisted instead, and the batch is read once.  Files roll at ``max_records_per_file`` rows
    (0: no limit) and at every micro-batch.  An ``outputs`` with two parameters
    also gets the batch id.
    """
    numbered = len(inspect.signature(outputs).parameters) > 1
    commits = f"{checkpoint.rstrip('/')}/{COMMITS}"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if committed_attempt(spark, commits, batch_id) is not None:
            return
        kept = batch
        if not shared:
            batch.persist()
        try:
            made = outputs(batch, batch_id) if numbered else outputs(batch)
            if shared:
                kept = made[shared].persist()
            write_once(spark, checkpoint, batch_id, made, paths, fmt, max_records_per_file)
        finally:
            kept.unpersist()

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


def read_batches(spark: SparkSession, path: str, schema: str, checkpoint: str,
                 fmt: str = "parquet") -> DataFrame:
    """Read the committed attempts of a table written by :func:`load_batches`.

    The commit records hold one row per micro-batch, so listing them on the
    driver is bounded by the number of batches, not by the data.
    """
    full = StructType.fromDDL(schema)
    commits = f"{checkpoint.rstrip('/')}/{COMMITS}"
    done = recorded(spark, commits)
    folders = [f"{path}/batch_id={r['batch_id']}/attempt={r['attempt']}" for r in (done.collect() if done else [])]
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.format(fmt).schema(full).load(folders)
