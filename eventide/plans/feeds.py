"""Generated feeds for load tests, and rules sent to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.partitioning import copy_to_partitions
from eventide.sources.files import show_rows
from eventide.sources.generators import generated_clicks, sequence_texts
from eventide.sources.tables import read_table

USERS = ["Mary", "Alice", "Bob", "Cary"]
URLS = ["./home", "./cart", "./fav", "./prod?id=1", "./prod?id=2"]
START_MS = 1_780_272_000_000


def synthetic_click_feed(spark: SparkSession, source: str, seed: int = 42, start_ms: int = START_MS,
                         partitions: int = 4) -> DataFrame:
    """As many random clicks as click_events has rows, one a second, placed by bucket; prints the first ones."""
    n = read_table(spark, source, "click_events").count()
    show_rows(generated_clicks(spark, n, USERS, URLS, seed=seed, start_ms=start_ms))
    return generated_clicks(spark, n, USERS, URLS, seed=seed, start_ms=start_ms, partitions=partitions)


def sequence_text_feed(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """As many numbered texts with random endings as click_events has rows; prints the first ones."""
    texts = sequence_texts(spark, read_table(spark, source, "click_events").count(), seed)
    show_rows(texts)
    return texts


def broadcast_rules_to_tasks(spark: SparkSession, source: str, tasks: int = 4) -> DataFrame:
    """One full copy of the rule updates in each of ``tasks`` partitions."""
    rules = read_table(spark, source, "rule_updates")
    return copy_to_partitions(rules, tasks, "task_no").select("task_no", *rules.columns)


BROADCAST_RULES_TO_TASKS_SQL = """
SELECT t::INT AS task_no, rule_id, shape, color, make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM rule_updates, range(4) r(t)"""
