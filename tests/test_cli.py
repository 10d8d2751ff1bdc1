"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

from eventide.__main__ import jobs, main

from conftest import data_dir


def test_job_writes_result(spark, tmp_path):
    out = str(tmp_path / "words")
    assert main(["top_words", data_dir("sf0.001"), "--out", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() == 10
