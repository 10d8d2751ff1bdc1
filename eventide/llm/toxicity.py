"""Finding toxic documents with a chain of linear classifiers.

A document is the set of its words and word stems.  Terms that labelled toxic
documents hold far more often than others are the features.  Terms that occur
together form families, such as the forms of one insult.  The chain asks for
the categories in turn: toxic by each family, severely toxic (several
different toxic terms), and at last toxic at all.  Every model also reads the
probabilities of the categories before it.  For training, these come from
models that have not seen the document, as they will when new texts are scored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_corpus, staged
from eventide.llm.text import LETTERS, text_runs, words_of

#: Labelled documents that the models are fitted to and terms that they read, at most.
TRAINING_ROWS, TERMS = 20_000, 400
#: Bytes of a word's start that count as a stem; None is the whole word.
STEMS = (4, 6, None)
FOLDS = 5
FAMILIES, SEVERE_TERMS = 3, 3


def terms_of(column: pa.Array, known: np.ndarray | None = None) -> list[np.ndarray]:
    """The distinct words and stems of every text, or those of them that are ``known`` (sorted)."""
    found = []
    for run in text_runs(column):
        hashes, owners = [], []
        for number, stem in enumerate(STEMS, 1):
            words = words_of(run, LETTERS, stem)
            own = words.hashes + np.uint64(number)
            owner = np.repeat(np.arange(len(run.offsets) - 1), np.diff(words.bounds))
            if known is not None:
                at = np.searchsorted(known, own)
                hit = known[np.minimum(at, len(known) - 1)] == own if len(known) else np.zeros(len(own), dtype=bool)
                own, owner = own[hit], owner[hit]
            hashes.append(own), owners.append(owner)
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        hashes, cuts = hashes[order], np.searchsorted(owners[order], np.arange(len(run.offsets)))
        found += [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return found


def presence(terms: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """Which of the ``known`` terms each document holds."""
    matrix = np.zeros((len(terms), len(known)), dtype=np.float32)
    for row, own in zip(matrix, terms, strict=True):
        row[np.searchsorted(known, own)] = 1
    return matrix


def fit_linear(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the intercept."""
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (labels - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def predict(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


class Chain(NamedTuple):
    """Linear models of the categories in order; each reads the probabilities before it."""

    weights: list[np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        known = features
        for weights in self.weights:
            known = np.column_stack([known, predict(weights, known)])
        return known[:, features.shape[1]:]


def fit_chain(features: np.ndarray, labels: np.ndarray) -> Chain:
    """Fit a model per column of ``labels`` on the features and out-of-fold predictions of the earlier ones."""
    known, weights, fold = features, [], np.arange(len(features)) % FOLDS
    for label in labels.T:
        weights.append(fit_linear(known, label))
        unseen = np.zeros(len(known))
        for k in range(FOLDS):
            unseen[fold == k] = predict(fit_linear(known[fold != k], label[fold != k]), known[fold == k])
        known = np.column_stack([known, unseen])
    return Chain(weights)


def term_families(features: np.ndarray, many: int = FAMILIES) -> np.ndarray:
    """The family of every term (column), by the terms that it shares documents with.

    A family begins with the term that most documents without the terms
    before it hold; every term joins the one that it overlaps with most.
    """
    left, first = features.astype(bool), []
    for _ in range(min(many, features.shape[1])):
        first.append(int(left.sum(axis=0).argmax()))
        left = left & ~left[:, first[-1]][:, None]
    together = features.T @ features[:, first]
    held = features.sum(axis=0)
    return (together / np.maximum(held[:, None] + held[first] - together, 1)).argmax(axis=1) if first else np.zeros(0, int)


def categories(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Labels of all categories in the order of the chain; the last is ``toxic`` itself."""
    families = term_families(features[toxic > 0])
    held = [features[:, families == family].any(axis=1) for family in range(FAMILIES)]
    return np.column_stack([*(toxic * h for h in held), toxic * (features.sum(axis=1) >= SEVERE_TERMS), toxic])


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic", threshold: float = 0.4, training_rows: int = TRAINING_ROWS,
             row_col: str | None = None) -> DataFrame:
    """How likely each document is toxic and severely toxic.

    Terms and models are learned from at most ``training_rows`` labelled
    documents, drawn by a hash of their ids.  Returns one row per input row:
    the id, ``toxic_probability``, ``severe_probability`` and ``toxic``
    (whether the first, which the chain predicts last, reaches ``threshold``).  With ``row_col``, that column is
    returned instead of the id, to tell rows with the same id apart.  Null and empty texts hold no
    terms; without toxic labels nothing is toxic.
    """
    row_col = row_col or id_col
    kind = docs.schema[row_col].dataType.simpleString()
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")).orderBy(
        F.xxhash64("id"), "id").limit(training_rows)

    def collect_terms(batches):
        for batch in batches:
            terms = [t.view(np.int64) for t in terms_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], names=["label", "terms"])

    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = staged(sample.select("label", "text").mapInArrow(collect_terms, "label int, terms array<bigint>"), "terms")
    size = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    # log odds ratio of a term in toxic and other documents, less its standard error
    within, beside = F.col("toxic") + 0.5, F.col("n") - F.col("toxic") + 0.5
    lift = (F.log(within / (size["toxic"] + 1)) - F.log(beside / (size["n"] - size["toxic"] + 1))
            - F.sqrt(1 / within + 1 / beside))
    terms = sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n")).where("toxic >= 3").withColumn("lift", lift).where(
        "lift > 1").orderBy(F.desc("lift"), F.desc("toxic"), "term").limit(TERMS).select("term").collect()
    known = np.sort(np.array([r[0] for r in terms], dtype=np.int64).view(np.uint64))
    listed = F.array(*[F.lit(int(t)) for t in known.view(np.int64)]).cast("array<bigint>")
    rows = sample.select("label", F.array_intersect("terms", listed).alias("terms")).collect()
    features = presence([np.array(r["terms"], dtype=np.int64).view(np.uint64) for r in rows], known)
    toxic = np.array([r["label"] for r in rows], dtype=np.float64)
    chain = fit_chain(features, categories(features, toxic))

    def score(batches):
        for batch in batches:
            found = chain.probabilities(presence(terms_of(batch.column(1), known), known))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found[:, -1]), pa.array(found[:, -2]), pa.array(found[:, -1] >= threshold)],
                names=[row_col, "toxic_probability", "severe_probability", "toxic"])

    return docs.select(row_col, text_col).mapInArrow(
        score, f"`{row_col}` {kind}, toxic_probability double, severe_probability double, toxic boolean")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
