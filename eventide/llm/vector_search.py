"""Exact top-k inner-product search with bit-sliced indexes.

Vectors are turned into integers and packed into blocks.  For every attribute
of a block the index keeps bitmaps, one per bit of its quantised value, with a
bit for every row.  A query adds up the slices of all attributes, weighted by
its own quantised components, with bitmap arithmetic; the sum is again a stack
of slices.  Going from its most significant slice down finds the k-th largest
sum and every row within the quantisation error of it.  Only those boundary
rows are scored with the full integers, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import read_corpus, staged

#: Rows of a block, bits of an attribute's slices and bits of a query's weights.
BLOCK_ROWS = 16384
ATTRIBUTE_BITS = 6
WEIGHT_BITS = 5


def to_integers(vectors: list, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component; shorter vectors are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = np.floor(np.asarray(vector, dtype=np.float64) * scale)
    return out


def slice_block(values: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Bitmaps of the quantised attributes: (attribute, bit, word), the step and each attribute's least value."""
    low = values.min(axis=0)
    step = max(1, int(-(-(int((values.max(axis=0) - low).max()) + 1) // (1 << ATTRIBUTE_BITS))))
    codes = ((values - low) // step).astype(np.uint8)
    bits = (codes.T[:, None, :] >> np.arange(ATTRIBUTE_BITS, dtype=np.uint8)[None, :, None]) & 1
    packed = np.packbits(bits, axis=2, bitorder="little")
    padded = np.zeros((*packed.shape[:2], -(-packed.shape[2] // 8) * 8), dtype=np.uint8)
    padded[:, :, :packed.shape[2]] = packed
    return padded.view(np.uint64), step, low


def add_slices(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum of bitmaps, given by significance: three of one significance become one of it and a carry."""
    total = []
    place = 0
    while place < len(columns):
        waiting = columns[place]
        if len(waiting) > 1 and place + 1 == len(columns):
            columns.append([])
        while len(waiting) > 2:
            a, b, c = waiting.pop(), waiting.pop(), waiting.pop()
            either = a ^ b
            waiting.insert(0, either ^ c)
            columns[place + 1].append((a & b) | (either & c))
        if len(waiting) == 2:
            a, b = waiting
            waiting[:] = [a ^ b]
            columns[place + 1].append(a & b)
        total.append(waiting[0] if waiting else None)
        place += 1
    return total


def kth_largest(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest sum among the rows of a bitmap, from the most significant slice down."""
    value, above = 0, 0
    for place in range(len(total) - 1, -1, -1):
        if total[place] is None:
            continue
        ones = rows & total[place]
        count = int(np.bitwise_count(ones).sum())
        if above + count >= k:
            rows, value = ones, value + (1 << place)
        else:
            rows, above = rows & ~total[place], above + count
    return value


def at_least(total: list[np.ndarray], rows: np.ndarray, bound: int) -> np.ndarray:
    """Bitmap of the rows whose sum reaches ``bound``."""
    if bound <= 0:
        return rows
    if bound >> len(total):
        return np.zeros_like(rows)
    equal, greater = rows, np.zeros_like(rows)
    for place in range(len(total) - 1, -1, -1):
        ones = total[place] if total[place] is not None else np.zeros_like(rows)
        if bound >> place & 1:
            equal = equal & ones
        else:
            greater, equal = greater | (equal & ones), equal & ~ones
    return greater | equal


class BlockIndex:
    """Bit-sliced index of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.slices, self.step, self.low = slice_block(values)
        self.rows = np.zeros(self.slices.shape[2] * 64, dtype=np.uint8)
        self.rows[:len(ids)] = 1
        self.rows = np.packbits(self.rows, bitorder="little").view(np.uint64)
        # an error that all rows share moves all sums alike, so only distances from the mean count
        rounded = (values - self.low) // self.step * self.step
        self.rounding, self.length = (
            float(np.linalg.norm(x - x.mean(axis=0), axis=1).max()) for x in (values - self.low - rounded, rounded))

    def boundary(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of all rows that can be among the ``k`` best of the block."""
        unit = max(1, -(-int(np.abs(query).max(initial=0)) // ((1 << WEIGHT_BITS) - 1)))
        weights = (np.abs(query) + unit // 2) // unit
        if len(self.ids) <= k or not weights.any():
            return np.arange(len(self.ids))
        columns: list[list[np.ndarray]] = [[] for _ in range(ATTRIBUTE_BITS + WEIGHT_BITS)]
        for attribute in np.flatnonzero(weights):
            weight, slices = int(weights[attribute]), self.slices[attribute]
            if query[attribute] < 0:
                slices = ~slices  # counts down from the greatest code, which shifts all sums alike
            for shift in range(WEIGHT_BITS + 1):
                if weight >> shift & 1:
                    for bit in range(ATTRIBUTE_BITS):
                        columns[bit + shift].append(slices[bit])
        total = add_slices(columns)
        # |exact - estimate| by Cauchy-Schwarz, for rounded weights and for rounded attributes
        kept = np.sign(query) * weights * unit
        error = (np.linalg.norm((query - kept).astype(np.float64)) * self.length
                 + np.linalg.norm(query.astype(np.float64)) * self.rounding)
        reach = kth_largest(total, self.rows, k) - int(2 * error / (unit * self.step)) - 2
        found = np.unpackbits(at_least(total, self.rows, reach).view(np.uint8), bitorder="little")
        return np.flatnonzero(found[:len(self.ids)])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, not counting the query's own; ties to smaller ids."""
        width = min(len(query), self.values.shape[1])
        padded = np.zeros(self.values.shape[1], dtype=np.int64)
        padded[:width] = query[:width]
        at = self.boundary(padded, k + 1)
        at = at[self.ids[at] != query_id]
        scores = self.values[at] @ padded
        best = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at][best], scores[best]


def _blocks(vectors: DataFrame, id_col: str, vector_col: str, every: int, scale: int) -> DataFrame:
    """Blocks of usable vectors as packed integers, each with the queries among them."""

    def pack(batches):
        ids, vectors = [], []

        def block():
            keep = np.unique(np.array(ids, dtype=np.int64), return_index=True)[1]  # a repeated row counts once
            values, own = to_integers([vectors[i] for i in keep], scale), np.array(ids, dtype=np.int64)[keep]
            asked = own % every == 0
            return pa.RecordBatch.from_pydict({
                "ids": [own.tobytes()], "vectors": [values.tobytes()],
                "query_ids": [own[asked].tobytes()], "queries": [values[asked].tobytes()]})

        for batch in batches:
            for i, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if i is None or not vector.is_valid or vector.values.null_count:
                    continue
                vector = vector.values.to_numpy(zero_copy_only=False)
                if len(vector) and np.isfinite(vector).all():
                    ids.append(i), vectors.append(vector)
                if len(ids) == BLOCK_ROWS:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return vectors.select(id_col, vector_col).mapInArrow(
        pack, "ids binary, vectors binary, query_ids binary, queries binary")


def nearest_by_product(vectors: DataFrame, k: int = 10, every: int = 100, scale: int = 1024,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for every query.

    Components count as ``floor(scale * x)``.  Queries are the vectors whose
    id is divisible by ``every``; a query never finds itself.  Returns
    ``query_id``, ``rank`` (from 1), the id and ``score``; ties go to smaller
    ids, and all rows are returned if there are fewer than ``k``.  Vectors
    that are null, empty or hold null or non-finite components take no part.
    Components that a shorter vector lacks count as zero.  Rows that repeat an
    id count once.
    """
    blocks = staged(_blocks(vectors, id_col, vector_col, every, scale), "vector-blocks")
    queries = blocks.where(F.length("query_ids") > 0).select("query_ids", "queries")

    def search(batches):
        known, index = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["ids"] != known:
                    known, ids = row["ids"], np.frombuffer(row["ids"], dtype=np.int64)
                    index = BlockIndex(ids, np.frombuffer(row["vectors"], dtype=np.int64).reshape(len(ids), -1))
                asked = np.frombuffer(row["query_ids"], dtype=np.int64)
                for query_id, query in zip(asked, np.frombuffer(row["queries"], dtype=np.int64).reshape(len(asked), -1),
                                           strict=True):
                    found, scores = index.search(query_id, query, k)
                    out.append((np.full(len(found), query_id), found, scores))
            columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", id_col, "score"])

    # every block of rows meets every block of queries: blocks are few and packed
    found = blocks.select("ids", "vectors").crossJoin(queries).mapInArrow(
        search, f"query_id bigint, `{id_col}` bigint, score bigint").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", id_col, "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others."""
    return nearest_by_product(read_corpus(spark, folder, "embeddings"))
