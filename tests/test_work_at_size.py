"""How much jobs move and keep: what would not hold for long inputs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.plans import credits, feeds, timers
from eventide.sources.tables import read_table
from tables import arrival, clicks, write_tables


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Made-up clicks of a busy and a quiet user, some of them out of order, and two scores."""
    draw = random.Random(5)
    events = [(draw.choice(["busy", "busy", "busy", "quiet"]), "/p", i * 400 - draw.choice([0, 0, 900, 7000])) for i in range(300)]
    rows = clicks(events)
    scores = [(i, "busy", 7, 1, rows[i * 20][4] + 1, arrival(i * 20)) for i in (1, 2)]
    return write_tables(spark, str(tmp_path_factory.mktemp("size")), click_events=rows, user_scores=scores)


@pytest.mark.parametrize("piece", [7, 50])
def test_busy_users_are_counted_in_pieces(spark, source, piece):
    whole = sorted(map(tuple, timers.periodic_count(spark, source).collect()))
    assert sorted(map(tuple, timers.periodic_count(spark, source, piece=piece).collect())) == whole


@pytest.mark.parametrize("job", [timers.keyed_timer_firings, timers.window_early_fire])
def test_timers_keep_no_copy_of_the_clicks(spark, source, job):
    plan = job(spark, source)._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan


@pytest.mark.parametrize("job", [timers.keyed_timer_firings, timers.window_early_fire])
def test_more_clicks_take_more_tasks(spark, source, job, monkeypatch):
    """With 20 rows a task, the 300 clicks are spread over 15 tasks in every large shuffle, and the result stays."""
    whole = sorted(map(str, job(spark, source).collect()))
    monkeypatch.setattr(scan, "TASK_ROWS", 20)
    spread = job(spark, source)
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"RepartitionByExpression .*, 15$", plan, re.MULTILINE)) >= 2
    assert sorted(map(str, spread.collect())) == whole


def test_clicks_are_matched_once_when_no_scores_are_stored(spark, source, monkeypatch):
    calls, credited = [], credits._credited
    monkeypatch.setattr(credits, "_credited", lambda *tables: calls.append(1) or credited(*tables))
    assert sum(r["scores"] for r in credits.page_score_attribution(spark, source).collect()) in (0, 2)
    assert len(calls) <= 1


def test_more_clicks_and_scores_are_matched_in_more_tasks(spark, source, monkeypatch):
    """With 20 rows a task, 300 clicks and 2 scores are sorted in 16 tasks, and the result stays."""
    clicked = read_table(spark, source, "click_events").select(
        "user", F.col("ts").alias("click_ts"), F.col("arrived_at").alias("click_at"), F.col("seq").alias("click_seq"), "url")
    scored = read_table(spark, source, "user_scores").select("user", "ts", "seq", "score")
    whole = sorted(map(str, credits._credited(scored, clicked).collect()))
    monkeypatch.setattr(scan, "TASK_ROWS", 20)
    spread = credits._credited(scored, clicked)
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"RepartitionByExpression .*, 16$", plan, re.MULTILINE)
    assert sorted(map(str, spread.collect())) == whole and len(whole) == 2


def test_only_row_numbers_are_sent_to_their_partition(spark, source):
    plan = feeds.synthetic_click_feed(spark, source)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Repartition", 1)
    assert "Mary" in above and "Mary" not in below
