"""Row patterns against a plain backtracking search and against the jobs for single patterns."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from eventide.operators.sequences import Step, match_rows, with_previous
from eventide.plans import ticks, visits
from eventide.plans.windows import timed_clicks
from eventide.sources.tables import read_table


@pytest.mark.parametrize("pattern,resume_at_last", [
    ("a+ b c", False), ("a+ a b", False), ("a+ b+ a+ b+", True), ("a b+ a", True), ("c b", True)])
def test_patterns_equal_a_backtracking_search(spark, pattern, resume_at_last):
    rng = random.Random(pattern)
    series = {f"k{i}": "".join(rng.choice("aaabbc") for _ in range(rng.randint(0, 30))) for i in range(40)}
    series["long"] = "".join(rng.choice("aabc") for _ in range(3000))
    rows = [(k, i, c) for k, text in series.items() for i, c in enumerate(text)]
    rng.shuffle(rows)
    steps = [Step(f"{i}", F.col("kind") == s[0], s.endswith("+")) for i, s in enumerate(pattern.split())]
    got = match_rows(spark.createDataFrame(rows, "name string, at int, kind string"), ["name"], ["at"], steps, resume_at_last)
    found = {(r["name"], r["match"], r["at"], r["step"]) for r in got.collect()}
    expected = set()
    search = re.compile("".join(f"({s})" for s in pattern.split()))
    for key, text in series.items():
        at = number = 0
        while match := search.search(text, at):
            number += 1
            expected |= {(key, number, i, str(g)) for g in range(len(steps)) for i in range(*match.span(g + 1))}
            at = match.end() - resume_at_last
    assert found == expected


def test_v_shapes_and_purchases_are_two_patterns(spark):
    folder = data_dir("sf0.001")
    prices = read_table(spark, folder, "ticks").select("symbol", "rowtime", "price").dropDuplicates(["symbol", "rowtime"])
    prices = with_previous(prices, ["symbol"], ["rowtime"], "price", 2)
    falls = F.col("price") < F.col("price_1")
    v = match_rows(prices, ["symbol"], ["rowtime"], [
        Step("start", F.lit(True)), Step("down", falls), Step("down", falls, True), Step("up", F.col("price") > F.col("price_2"))], True)
    shapes = v.groupBy("symbol", "match").agg(
        F.min("rowtime"), F.max(F.when(F.col("step") == "down", F.col("rowtime"))), F.max("rowtime")).drop("match")
    assert Counter(rows_of_spark(shapes)) == Counter(rows_of_spark(ticks.ticker_v_shape(spark, folder)))

    clicks = timed_clicks(spark, folder).select("user", "url", *visits.VISIT_ORDER)
    paths = match_rows(clicks, ["user"], visits.VISIT_ORDER, [
        Step("product", F.col("url").startswith("/product/"), True), Step("cart", F.col("url").startswith("/cart")),
        Step("checkout", F.col("url").startswith("/checkout"))])
    bought = paths.groupBy("user", "match").agg(
        F.max(F.when(F.col("step") == "checkout", F.col("seq"))), F.count_if(F.col("step") == "product")).drop("match")
    expected = visits.purchase_path_matches(spark, folder).select("user", "checkout_seq", "product_clicks")
    assert Counter(rows_of_spark(bought)) == Counter(rows_of_spark(expected)) and expected.count()


def test_double_bottoms(spark):
    folder = data_dir("sf0.001")
    series: dict[str, list] = {}
    for r in read_table(spark, folder, "ticks").dropDuplicates(["symbol", "rowtime"]).orderBy("rowtime").collect():
        series.setdefault(r["symbol"], []).append((r["rowtime"], r["price"]))
    expected = set()
    for symbol, prices in series.items():
        moves = "s" + "".join("d" if b < a else "u" if b > a else "e" for (_, a), (_, b) in zip(prices, prices[1:], strict=False))
        at = 0
        while match := re.compile("[sdue](d+)(u+)(d+)(u+)").search(moves, at):
            ends = [match.end(g) - 1 for g in range(1, 5)]
            if prices[ends[3]][1] > prices[ends[1]][1]:
                expected.add((symbol, prices[match.start()][0], *[prices[e][0] for e in ends]))
            at = match.end() - 1
    got = ticks.ticker_double_bottoms(spark, folder).collect()
    assert {tuple(r) for r in got} == expected and expected and len(got) == len(expected)
