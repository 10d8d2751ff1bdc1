"""Hand-written cases for separators at line ends, cut characters and unreadable or refused writes.

All inputs are made up for these tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from eventide.operators.scan import ordered_scan, ScanAgg, UPTO
from eventide.streaming.loads import commit_attempt, recorded


def test_unreadable_commit_records_are_an_error(spark, tmp_path):
    commits = str(tmp_path / "commits")
    assert recorded(spark, commits) is None
    commit_attempt(spark, commits, 0, "first")
    assert recorded(spark, commits).count() == 1
    (tmp_path / "commits" / "part-broken.parquet").write_text("not a table")
    with pytest.raises(Exception):
        recorded(spark, commits).collect()


def test_slices_follow_a_growing_table(spark, tmp_path):
    path = str(tmp_path / "t")
    for low, high in ((0, 1000), (1000, 20000)):
        spark.range(low, high).write.mode("append").parquet(path)
        out = ordered_scan(spark.read.parquet(path), ["id"], [ScanAgg("n", "count", F.col("id"), UPTO)], n_slices=8)
        assert out.where("n <> id + 1").count() == 0
