"""Scoring document quality with a generalised additive model.

The model adds up one lookup table per text feature and one per chosen pair of
features.  The tables are learned by cyclic boosting: the features take turns,
and each time a shallow tree over the bins of one feature is fitted to what
the others leave unexplained and added to its table.  Pairs follow in the same
way.  Scoring is a table lookup per bin.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_corpus, staged
from eventide.llm.text import shingles_of, text_runs, words_of

FEATURES = ("words", "word_length", "distinct_words", "distinct_runs", "capitals", "digits", "stops", "marks",
            "symbols", "lines")
#: Labelled documents that the model is fitted to, at most.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, ROUNDS, PAIRS, RATE = 32, 8, 60, 4, 0.2


def _classes() -> np.ndarray:
    """Which of capitals, digits, sentence marks, other marks, symbols and line feeds a byte is."""
    table = np.zeros((256, 6))
    for k, members in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?'\"()-", "#$%&*+/<=>@[\\]^_`{|}~", "\n")):
        table[[ord(c) for c in members], k] = 1
    return table


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero for texts without words."""
    classes, rows = _classes(), []
    for run in text_runs(column):
        words = words_of(run)
        shingles, owner = shingles_of(words, 5)
        order = np.argsort(owner, kind="stable")
        shingles, cuts = shingles[order], np.searchsorted(owner[order], np.arange(len(run.offsets)))
        for i in range(len(run.offsets) - 1):
            own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
            data = run.data[run.offsets[i]:run.offsets[i + 1]]
            if not len(own):
                rows.append(np.zeros(len(FEATURES)))
                continue
            runs = shingles[cuts[i]:cuts[i + 1]]
            kinds = np.bincount(data, minlength=256) @ classes / len(data)
            rows.append(np.array([np.log1p(len(own)), len(data) / len(own), len(np.unique(own)) / len(own) ** 0.8,
                                  len(np.unique(runs)) / len(runs), *kinds]))
    return np.array(rows).reshape(-1, len(FEATURES))


class AdditiveModel(NamedTuple):
    """Lookup tables over feature bins."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, features.T, strict=True)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        bins = self.bins(features)
        total = self.base + sum(t[b] for t, b in zip(self.tables, bins.T, strict=True))
        coarse = bins * PAIR_BINS // BINS
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total = total + table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Best place to cut a row of bins in two, and its gain."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
    return (int(gain.argmax()) + 1, float(gain.max())) if len(gain) else (0, 0.0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of depth two over the bins of a feature, as a table."""
    table, first = np.zeros(len(gradient)), _split(gradient, weight)[0]
    for a, b in ((0, first), (first, len(gradient))):
        second = a + _split(gradient[a:b], weight[a:b])[0]
        for low, high in ((a, second), (second, b)):
            table[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + 1)
    return table


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that cuts both features of a pair once, as a table, and its gain."""
    i, j = _split(gradient.sum(axis=1), weight.sum(axis=1))[0], _split(gradient.sum(axis=0), weight.sum(axis=0))[0]
    table, gain = np.zeros_like(gradient), 0.0
    for rows in (slice(0, i), slice(i, None)):
        for columns in (slice(0, j), slice(j, None)):
            g, w = gradient[rows, columns].sum(), weight[rows, columns].sum() + 1
            table[rows, columns], gain = g / w, gain + g * g / w
    return table, gain


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to labels 0 and 1; without both labels the model is constant."""
    labels = np.asarray(labels, dtype=np.float64)
    edges = [np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1]) if len(x) else np.zeros(BINS - 1) for x in features.T]
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, float(np.log(rate / (1 - rate))), np.zeros((features.shape[1], BINS)), [],
                          np.zeros((PAIRS, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(features.shape[1]):
            gradient, weight = (np.bincount(bins[:, f], x, minlength=BINS) for x in residuals())
            step = RATE * _shallow_tree(gradient, weight)
            model.tables[f] += step
            total += step[bins[:, f]]
    coarse = bins * PAIR_BINS // BINS

    def cells(i: int, j: int) -> tuple[np.ndarray, float]:
        at = coarse[:, i] * PAIR_BINS + coarse[:, j]
        return _quadrants(*(np.bincount(at, x, minlength=PAIR_BINS ** 2).reshape(PAIR_BINS, -1) for x in residuals()))

    model.pairs.extend(sorted(combinations(range(features.shape[1]), 2), key=lambda p: -cells(*p)[1])[:PAIRS])
    for _ in range(ROUNDS // 2):
        for table, (i, j) in zip(model.pair_tables, model.pairs, strict=True):
            step = RATE * cells(i, j)[0]
            table += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def held_out(id_col: str, parts: int) -> Column:
    """Whether a document is kept apart for testing: a fixed share of ids by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", parts: int = 5, threshold: float = 0.3,
                   training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every text for quality.

    The model is fitted to at most ``training_rows`` labelled documents, drawn
    by a hash of their ids and never from the held-out ``1 / parts`` of them.
    Returns one row per input row: the id, ``held_out``, ``score`` (0 to 1)
    and ``predicted`` (1 from ``threshold`` on).  Null and empty texts are
    scored like texts without words.  Null labels are not learned from.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def measure(batches):
        for batch in batches:
            features = text_features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(features), pa.list_(pa.float64()))],
                                             names=["id", "features"])

    measured = staged(docs.select(id_col, text_col).mapInArrow(measure, f"id {kind}, features array<double>"), "features")
    known = labels.where(F.col(label_col).isNotNull() & ~held_out(id_col, parts)).groupBy(
        F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    sample = measured.join(known, "id").orderBy(F.xxhash64("id"), "id").limit(training_rows).select(
        "features", "label").collect()
    model = fit_additive(np.array([r[0] for r in sample]).reshape(-1, len(FEATURES)), np.array([r[1] for r in sample]))

    def apply(batches):
        for batch in batches:
            features = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(features))], names=["id", "score"])

    return measured.mapInArrow(apply, f"id {kind}, score double").select(
        F.col("id").alias(id_col), held_out("id", parts).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality_scores(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
