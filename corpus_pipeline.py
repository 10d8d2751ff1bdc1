"""Cleaning a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder), works on all documents that the one
before it kept and returns documents with the same columns; the last one
returns the mix.  Between stages the documents are written as Parquet, so a
lost executor costs a reread.  Rows are told apart by where they are stored, so
documents may lack an id or share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontamination import benchmark_leaks
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.personal_data import masked
from eventide.llm.source_mix import mixed
from eventide.llm.tables import read_corpus, staged, with_row_ids
from eventide.llm.toxicity import toxicity


ROW = "_row_id"


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered documents but for the rejected rows."""
    gone = staged(rejected.select(ROW).distinct(), "rejected")
    return docs.join(gone, ROW, "left_anti").drop(ROW)


def _measured(docs: DataFrame) -> DataFrame:
    """Documents with the length that their text has now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity classifiers reject."""
    rows = with_row_ids(docs, ROW)
    return _without(rows, toxicity(rows, read_corpus(spark, folder, "labels"), row_col=ROW).where("toxic"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates, and all texts without words."""
    rows = with_row_ids(docs, ROW)
    return _without(rows, near_duplicates(rows, ROW).where("not kept"))


def reject_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    rows = with_row_ids(docs, ROW)
    return _without(rows, benchmark_leaks(rows, read_corpus(spark, folder, "benchmark"), ROW))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Generalise personal data and the terms that reveal it."""
    return _measured(masked(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, cut and drop documents so that every source has its share of the training mix."""
    return _measured(mixed(docs))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", reject_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
