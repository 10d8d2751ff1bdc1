"""Layout jobs place rows where they promise, without losing or repeating any."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from eventide.plans import clicks
from eventide.sources.tables import read_table


def test_bucket_partitions_hold_exactly_their_rows(spark):
    df = clicks.partition_clicks_by_bucket(spark, data_dir("odd"))
    placed = df.withColumn("pid", F.spark_partition_id())
    assert df.rdd.getNumPartitions() == 4
    assert placed.where(F.col("pid") != F.col("partition_no")).count() == 0
    assert df.count() == read_table(spark, data_dir("odd"), "click_events").count()


def test_users_are_co_located(spark):
    df = clicks.key_by_user(spark, data_dir("odd")).withColumn("pid", F.spark_partition_id())
    assert df.groupBy("user").agg(F.countDistinct("pid").alias("n")).where("n > 1").count() == 0
    assert df.select("seq").distinct().count() == read_table(spark, data_dir("odd"), "click_events").count()


def test_rebalance_modes(spark):
    folder = data_dir("sf0.001")
    total = read_table(spark, folder, "click_events").count()
    for how, n in (("round_robin", 16), ("random", 16), ("shrink", 1)):
        df = clicks.rebalance_clicks(spark, folder, n=n, how=how)
        sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert df.rdd.getNumPartitions() == n
        assert sum(r["count"] for r in sizes) == total
        assert df.select("seq").distinct().count() == total
        if how == "round_robin":
            assert max(r["count"] for r in sizes) - min(r["count"] for r in sizes) <= 1
