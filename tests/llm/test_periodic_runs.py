"""Runs of repeated words against a search through every period.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
from fractions import Fraction

from eventide.llm.periodic_runs import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run of 4 periods and 6 words, found period by period."""
    found, spans = [], set()
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period) and (start, length) not in spans:
                    spans.add((start, length))
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_many_texts(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(500):
        words = [rng.choice("aAb") for _ in range(rng.randint(0, 25))]
        words += ([rng.choice("abc") for _ in range(rng.randint(1, 5))] * 12)[:rng.randint(0, 40)]
        words += [rng.choice("ab") for _ in range(rng.randint(0, 5))]
        texts.append(rng.choice([" ", "\n\t", " \x0b"]).join(words))
    long = [f"w{i}" for i in range(30_000)]
    texts += [" ".join(long + ["tail", "words", "again"] * 5000), "x " * 50_000, "one two " * 6, "", " \n"]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)] + [(3, texts[3], "", 0), (None, "a " * 6, "", 0), (7000, None, "", 0)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, length long")).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    assert (by_id[None]["n_words"], by_id[7000]["n_words"], by_id[7000]["collapsed"]) == (6, 0, "")
    assert [tuple(r) for r in by_id[500]["runs"]] == [(30_000, 15_000, 3)]
    assert by_id[500]["collapsed"] == " ".join([*long, "tail", "words", "again"])
    assert [tuple(r) for r in by_id[501]["runs"]] == [(0, 50_000, 1)]
    for i, text in enumerate(texts):
        if i in (500, 501):
            continue
        words, row = text.encode().split(), by_id[i]
        expected = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == expected
        best = min(expected, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (tuple(row["strongest"]) if row["strongest"] else None) == best
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert row["collapsed"] == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()


def test_no_texts(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id string, text string")).count() == 0
