"""Hard negatives against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from eventide.llm import hard_negatives as module
from eventide.llm.hard_negatives import SignIndex, hard_negatives, top_rule

SCHEMA = "vec_id long, embedding array<double>, label string, score double"


def brute_force(rows: list[tuple], every: int) -> set[tuple]:
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    width = max(len(r[1]) for r in rows)
    values = np.array([[*r[1], *[0.0] * (width - len(r[1]))] for r in rows])
    values = np.floor(values * 256).astype(np.int64)
    expected = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = values @ values[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            expected |= {(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(fit[:10], 1)}
    return expected


@pytest.mark.parametrize("tile_values", [1 << 19, 64 * 100])
def test_hard_negatives_are_exact(spark, monkeypatch, tile_values):
    monkeypatch.setattr(module, "TILE_VALUES", tile_values)
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 0.3, (4, 20))
    rows = [(i, [float(x) for x in np.round(centres[i % 4] + rng.normal(0, 0.2, 20), 2)], f"label {i % 4 if i % 9 else 0}", 0.5)
            for i in range(600)]
    rows += [(600 + i, rows[1][1], "label 3", 0.0) for i in range(150)]  # many ties
    rows += [(800, rows[0][1][:7], "label 1", 0.0), (850, [], "label 1", 0.0)]
    odd = [(900, None, "label 1", 0.0), (950, rows[0][1], None, 0.0), (1000, [float("nan")] * 20, "label 1", 0.0),
           (1050, [None] * 20, "label 1", 0.0), (None, rows[0][1], "label 1", 0.0), (1100, [float("inf")] * 20, "label 2", 0.0), rows[50]]
    got = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), every=50).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(rows, 50)


def test_intervals_hold_the_scores_and_spare_work():
    rng = np.random.default_rng(1)
    groups = np.repeat(rng.normal(0, 20, (100, 256)), 30, axis=0)
    values = np.floor(groups + rng.normal(0, 10, (3000, 256))).astype(np.int64)
    index = SignIndex(np.arange(3000), np.zeros(3000), values)
    scored = 0
    for query in values[:20]:
        scores = values @ query
        seen = []

        def in_doubt(low, high, scores=scores, seen=seen):
            if not seen:
                seen.append(bool(((low <= scores) & (scores <= high)).all()))
            return top_rule(10)(low, high)

        at = index.candidates(query, np.arange(3000), in_doubt)
        assert seen == [True] and set(np.argsort(-scores)[:10]) <= set(at)
        scored += len(at)
    assert scored < 20 * 3000 / 20


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
