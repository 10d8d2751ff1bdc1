"""Scoring documents with word counts and a log-bilinear language model.

The model predicts every word of its vocabulary, which grows with the corpus,
from the words before it (see ``log_bilinear``).  All other words together are
one more word of the vocabulary; within it a word has its share by count.

Training runs where the texts are, in passes that each learn from their own part
of the tokens, so that every token is learned from once.  The tasks of a pass
start from the same model, and what they learned is averaged after it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.log_bilinear import Vocabulary, log_chances, model_of, train, untrained
from eventide.llm.quality import held_out
from eventide.llm.tables import read_corpus, staged
from eventide.llm.text import text_runs, words_of

#: Words whose counts every task holds, at least; the counts of the others are joined.
HELD_COUNTS = 1 << 18
#: Passes over the corpus.
PASSES = 2
#: Tokens that a training task reads in a pass, at least.
TASK_TOKENS = 1 << 23
#: Numbers of a model that are averaged together.
SLICE = 1 << 12
END = 1
_ADDED = 0.1


def tokens_of(run) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts of a run, each followed by an end, and the bounds of the texts."""
    words = words_of(run)
    hashes = np.insert(words.hashes, words.bounds[1:], np.uint64(END))
    return hashes, words.bounds + np.arange(len(words.bounds))


class Numbers(NamedTuple):
    """Numbers of the words in the vocabulary: 0 is any other word."""

    hashes: np.ndarray
    numbers: np.ndarray

    @staticmethod
    def of(tokens: np.ndarray) -> Numbers:
        order = np.argsort(tokens)
        return Numbers(tokens[order], order + 1)

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, self.numbers[at], 0)


def _counted(docs: DataFrame) -> DataFrame:
    """How often each token occurs in ``text``."""

    def count(batches):
        for batch in batches:
            parts = [np.unique(tokens_of(run)[0], return_counts=True) for run in text_runs(batch.column(0))]
            tokens, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            tokens, at = np.unique(tokens, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens.view(np.int64)), pa.array(np.bincount(at, counts).astype(np.int64))], names=["token", "n"])

    return docs.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def fit(texts: DataFrame, vocabulary: Vocabulary, numbers: Numbers, tokens: int) -> np.ndarray:
    """Train a model on ``text``, which has so many ``tokens``, and average what the tasks learned after each pass."""
    context, flat = texts.sparkSession.sparkContext, untrained(vocabulary)
    end = int(numbers(np.array([END], dtype=np.uint64))[0])
    # a task learns from more tokens than its model has numbers, so the models stay smaller than the texts
    tasks = math.ceil(tokens / max(TASK_TOKENS, len(flat))) or 1
    for number in range(PASSES):
        shared = context.broadcast((flat, vocabulary, numbers))

        def learn(batches, shared=shared, number=number):
            flat, vocabulary, numbers = shared.value
            runs = (tokens_of(run) for batch in batches for run in text_runs(batch.column(0)))
            learned = train(flat, vocabulary, ((numbers(own), bounds) for own, bounds in runs), end, PASSES, number)
            for first in range(0, len(learned), SLICE):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first]), pa.array([learned[first:first + SLICE]], pa.list_(pa.float32()))], names=["first", "learned"])

        def average(models: pa.Table) -> pa.Table:
            values = models["learned"].combine_chunks()
            mean = values.flatten().to_numpy().reshape(len(values), -1).mean(axis=0, dtype=np.float64)
            return pa.table({"first": models["first"][:1], "learned": pa.array([mean.astype(np.float32)], pa.list_(pa.float32()))})

        kind = "first bigint, learned array<float>"
        slices = texts.select("text").coalesce(tasks).mapInArrow(learn, kind).groupBy("first").applyInArrow(
            average, kind).toArrow().sort_by("first")
        if len(slices):
            flat = slices["learned"].combine_chunks().flatten().to_numpy().copy()
        shared.unpersist()
    return flat


def language_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int = 10) -> DataFrame:
    """Log probabilities of every text under smoothed word counts and under the log-bilinear model.

    Both learn from all documents but the held-out ``1 / parts`` of them.
    Returns one row per input row: the id, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens that training texts hold),
    ``train_tokens``, ``base_score`` and ``score`` (log10 of the text's
    probability).  Null and empty texts are an end alone.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), held_out(id_col, parts).alias("held_out"), F.col(text_col).alias("text"))
    learned = texts.where("not held_out")
    counts = staged(_counted(learned), "token-counts")
    all_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = all_tokens + _ADDED * (distinct + 1)
    size = math.isqrt(int(all_tokens)) + 1
    held = counts.orderBy(F.desc("n"), "token").limit(max(HELD_COUNTS, size)).toPandas()
    held_tokens, held_counts = held["token"].to_numpy(np.int64).view(np.uint64), held["n"].to_numpy(np.int64)
    top, top_counts = held_tokens[:size], held_counts[:size]
    if END not in top:
        top, top_counts = np.append(top, np.uint64(END)), np.append(top_counts, 0)
    numbers_of = Numbers.of(top)
    end = int(numbers_of(np.array([END], dtype=np.uint64))[0])
    vocabulary = Vocabulary.of(np.append(all_tokens - top_counts.sum(), top_counts))
    model = fit(learned, vocabulary, numbers_of, int(all_tokens))
    # what the words outside the vocabulary share
    rare = np.log10(max(1 - (top_counts + _ADDED).sum() / whole, 1e-12))
    order = np.argsort(held_tokens)
    shared = docs.sparkSession.sparkContext.broadcast(
        (held_tokens[order], held_counts[order], model, vocabulary, numbers_of))

    def score(batches):
        known, known_counts, flat, vocabulary, numbers_of = shared.value
        model = model_of(flat, vocabulary)
        logs = np.log10((known_counts + _ADDED) / whole)
        for batch in batches:
            columns = [[] for _ in range(6)]
            for run in text_runs(batch.column(2)):
                tokens, bounds = tokens_of(run)
                numbers = numbers_of(tokens)
                modelled = log_chances(model, vocabulary, numbers, bounds, end) - np.where(numbers == 0, rare, 0.0)
                at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
                found = known[at] == tokens if len(known) else np.zeros(len(tokens), dtype=bool)
                base = np.where(found, logs[at], 0.0) if len(known) else np.zeros(len(tokens))
                starts = bounds[:-1]
                columns[0].append(np.diff(bounds))
                columns[1].append(np.add.reduceat(found.astype(np.int64), starts))
                columns[2].append(np.add.reduceat(base, starts))
                columns[3].append(np.add.reduceat(modelled + np.where(numbers == 0, base, 0.0), starts))
                for a, b in zip(starts, bounds[1:], strict=True):
                    token, n = np.unique(tokens[a:b][~found[a:b]], return_counts=True)
                    columns[4].append(token.view(np.int64)), columns[5].append(n)
            numbers = [pa.array(np.concatenate(c)) for c in columns[:4]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *numbers, *(pa.array(c, pa.list_(pa.int64())) for c in columns[4:])],
                names=["id", "held_out", "n_tokens", "n_held", "base", "modelled", "tokens", "counts"])

    scored = staged(texts.mapInArrow(
        score, f"id {kind}, held_out boolean, n_tokens bigint, n_held bigint, base double, modelled double, "
               "tokens array<bigint>, counts array<bigint>").withColumn("row", F.monotonically_increasing_id()), "token-scores")
    others = scored.select("row", F.explode(F.arrays_zip("tokens", "counts")).alias("t")).select(
        "row", F.col("t.tokens").alias("token"), F.col("t.counts").alias("times"))
    n = F.coalesce("n", F.lit(0))
    joined = others.join(counts, "token", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((n + _ADDED) / whole)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("tokens", "counts").join(joined, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_held") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(all_tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("modelled") + more).alias("score"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document."""
    return language_scores(read_corpus(spark, folder, "documents"))
