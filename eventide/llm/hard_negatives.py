"""Hard negatives for contrastive training, mined exactly with one-bit codes.

A vector is rotated at random and stored as the signs of its components plus
its alignment with them: the length of its projection on the sign vector.  For
an anchor, population counts over the bit planes of its rotated components
give the product with every sign vector, and with the alignments an estimate
of the scores.  What the signs leave over stands at a right angle to them, so
Cauchy-Schwarz bounds its share and every score lies in a known interval.  The
remainder is coded again in the same way, which narrows the interval of those
that are still in doubt.  Only rows whose interval can still reach the result
are scored with the full integers, so the result is exact.

Rows are spread over tiles of bounded size.  Every task holds one tile and
reads the anchors as a stream.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import staged

#: Components of the vectors in a tile.
TILE_VALUES = 1 << 19
#: Codes per vector, each of what the ones before it leave over, and bits of an anchor's components.
CODES = 5
QUERY_BITS = 8


@lru_cache(maxsize=2 * CODES)
def _rotation(width: int, number: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng([width, number]).normal(size=(width, width)))[0]


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A list column as rows of integers, filled up with zeros or cut to ``width`` components."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    longest = int(sizes.max(initial=0))
    if (sizes == longest).all():
        rows = values.reshape(len(column), longest)
    else:
        rows = np.zeros((len(column), longest), dtype=np.int64)
        rows[np.arange(longest) < sizes[:, None]] = values
    if width is None or width == longest:
        return rows
    out = np.zeros((len(column), width), dtype=np.int64)
    out[:, :min(width, longest)] = rows[:, :width]
    return out


class SignIndex:
    """One-bit codes of the vectors of a tile."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.width = max(64, -(-values.shape[1] // 64) * 64)
        rest = np.zeros((len(ids), self.width))
        rest[:, :values.shape[1]] = values
        self.longest = float(np.linalg.norm(rest, axis=1).max(initial=0))
        self.codes = []
        for number in range(CODES):
            rest = rest @ _rotation(self.width, number)
            ones = rest >= 0
            bits = np.packbits(ones, axis=1, bitorder="little").view(np.uint64)
            along = np.abs(rest).sum(axis=1) / math.sqrt(self.width)
            rest = rest - np.where(ones, 1, -1) * (along / math.sqrt(self.width))[:, None]
            self.codes.append((bits.T.copy(), ones.sum(axis=1), along, np.linalg.norm(rest, axis=1)))

    def candidates(self, query: np.ndarray, at: np.ndarray,
                   in_doubt: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """The rows among ``at`` whose score interval passes ``in_doubt(low, high)``."""
        rotated = np.zeros(self.width)
        rotated[:len(query)] = query
        length = float(np.linalg.norm(rotated))
        estimate, slack = np.zeros(len(at)), np.full(len(at), 1e-6 * (1 + length * self.longest))
        for number, (bits, ones, along, left) in enumerate(self.codes):
            rotated = rotated @ _rotation(self.width, number)
            low = rotated.min()
            step = max((rotated.max() - low) / ((1 << QUERY_BITS) - 1), 1e-300)
            quantised = np.rint((rotated - low) / step).astype(np.uint8)
            rounded = low + step * quantised
            planes = np.packbits(quantised[None, :] >> np.arange(QUERY_BITS, dtype=np.uint8)[:, None] & 1,
                                 axis=1, bitorder="little").view(np.uint64)
            own, total = bits[:, at], np.zeros(len(at), dtype=np.uint32)
            for plane in range(QUERY_BITS):
                for word in range(len(own)):
                    total += np.bitwise_count(own[word] & planes[plane, word]).astype(np.uint32) << plane
            # product of the anchor with the sign vector of length 1, and how far rounding can move it
            product = (2 * (low * ones[at] + step * total) - rounded.sum()) / math.sqrt(self.width)
            error = np.abs(rotated - rounded).sum() / math.sqrt(self.width)
            estimate = estimate + along[at] * product
            slack = slack + along[at] * error
            across = np.sqrt(np.maximum(length ** 2 - np.maximum(np.abs(product) - error, 0) ** 2, 0))
            reach = slack + left[at] * across
            keep = in_doubt(estimate - reach, estimate + reach)
            at, estimate, slack = at[keep], estimate[keep], slack[keep]
        return at

    def best(self, at: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Places of the ``k`` highest scores, ties by id."""
        if len(at) > k:
            keep = np.flatnonzero(scores >= np.partition(scores, len(at) - k)[len(at) - k])
            return keep[np.lexsort((self.ids[at[keep]], -scores[keep]))[:k]]
        return np.lexsort((self.ids[at], -scores))


def top_rule(k: int, least: float = -math.inf, most: float = math.inf):
    """Which intervals can hold one of the ``k`` highest scores from ``least`` to ``most``."""

    def in_doubt(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        possible = (high >= least) & (low <= most)
        certain = low[(low >= least) & (high <= most)]
        if len(certain) >= k:
            possible &= high >= np.partition(certain, len(certain) - k)[len(certain) - k]
        return possible

    return in_doubt


def _tiles(rows: DataFrame, anchors: DataFrame, tiles: int) -> DataFrame:
    """Every tile's rows, followed by all anchors."""
    own = rows.select(F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int").alias("tile"), F.lit(False).alias("asks"),
                      "id", "label", "vector")
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), F.lit(True).alias("asks"), "*")
    return own.unionByName(asked, allowMissingColumns=True).repartitionById(
        tiles, "tile").sortWithinPartitions("tile", "asks")


def _searched(batches: Iterator[pa.RecordBatch], search: Callable[[SignIndex, pa.RecordBatch], Iterator[tuple]],
              names: list[str]) -> Iterator[pa.RecordBatch]:
    """Index the rows of each tile and search it for the anchors that follow."""
    tile, parts, index = None, [], None
    for batch in batches:
        place = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)], axis=1)
        cuts = [0, *(np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if start == stop:
                continue
            if place[start, 0] != tile:
                tile, parts, index = place[start, 0], [], None
            part = batch.slice(start, stop - start)
            if not place[start, 1]:
                parts.append(part)
                continue
            if parts:
                whole = pa.Table.from_batches(parts).combine_chunks()
                index, parts = SignIndex(whole["id"].to_numpy(), whole["label"].to_numpy(),
                                         matrix(whole["vector"].combine_chunks())), []
            if index is not None:
                found = [np.stack(np.broadcast_arrays(*rows)) for rows in search(index, part)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=names)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The best-scoring vectors of other labels below each of an anchor's positives.

    Components count as ``floor(scale * x)`` and a score is an integer inner
    product, which must fit 53 bits.  Anchors are the vectors whose id is
    divisible by ``every``; an anchor's positives are its ``positives`` best
    other vectors of the same label.  For each of them the first ``negatives``
    vectors of another label are returned whose score is from ``percent[0]`` to
    ``percent[1]`` per cent of the positive's.  Higher scores come first, ties
    go to smaller ids, and fewer rows are returned where there are fewer.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without id, label or
    vector and those with a missing or non-finite component take no part; of
    rows that repeat an id, the one with the smallest label, then vector,
    counts.  Components that a shorter vector lacks count as zero.
    """
    value = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
              .select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).alias("label"), value.alias("vector")).alias("row"))
              .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector"))
    rows = staged(usable, "labelled-vectors")
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    tiles = max(1, -(-size["rows"] * max(size["width"] or 1, 64) // TILE_VALUES))
    anchors = rows.where(F.col("id") % every == 0)

    def near(index: SignIndex, asked: pa.RecordBatch) -> Iterator[tuple]:
        queries = matrix(asked.column("vector"), index.values.shape[1])
        for anchor, label, query in zip(asked.column("id").to_numpy(), asked.column("label").to_numpy(zero_copy_only=False),
                                        queries, strict=True):
            at = index.candidates(query, np.flatnonzero((index.labels == label) & (index.ids != anchor)), top_rule(positives))
            scores = index.values[at] @ query
            best = index.best(at, scores, positives)
            yield anchor, index.ids[at[best]], scores[best]

    def below(index: SignIndex, asked: pa.RecordBatch) -> Iterator[tuple]:
        queries = matrix(asked.column("vector"), index.values.shape[1])
        for anchor, label, goals, query in zip(
                asked.column("id").to_numpy(), asked.column("label").to_numpy(zero_copy_only=False),
                asked.column("positives").to_pylist(), queries, strict=True):
            bounds = {g["score"]: (-(-percent[0] * g["score"] // 100), percent[1] * g["score"] // 100) for g in goals}
            rules = [top_rule(negatives, *b) for b in bounds.values() if b[0] <= b[1]]
            if not rules:
                continue
            at = index.candidates(query, np.flatnonzero(index.labels != label),
                                  lambda low, high: np.logical_or.reduce([rule(low, high) for rule in rules]))
            scores = index.values[at] @ query
            for goal in goals:
                least, most = bounds[goal["score"]]
                fits = np.flatnonzero((scores >= least) & (scores <= most))
                best = fits[index.best(at[fits], scores[fits], negatives)]
                yield anchor, goal["id"], goal["score"], index.ids[at[best]], scores[best]

    def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    nearest = _tiles(rows, anchors, tiles).mapInArrow(
        lambda batches: _searched(batches, near, ["anchor_id", "id", "score"]), "anchor_id bigint, id bigint, score bigint")
    goals = staged(ranked(nearest, ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives")), "positives")
    asked = anchors.join(goals, anchors["id"] == goals["anchor_id"]).drop("anchor_id")
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    found = _tiles(rows, asked, tiles).mapInArrow(
        lambda batches: _searched(batches, below, names), ", ".join(f"{name} bigint" for name in names))
    return ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
