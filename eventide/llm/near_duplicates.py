"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A document is the set of its five-word shingles.  One random permutation
scatters the shingles over a circle of positions; a second one gives every
position a rank.  Turning the circle by one position yields the next
coordinate of the signature, so two permutations stand in for as many as the
signature is long, and the ranks a shingle needs lie side by side in memory.

Documents with equal sets are one node.  Nodes that share a band of their
signatures are candidates.  Each is first compared with the smallest node of
the band; what is connected after that needs no further comparison.  Nodes
that are still apart but have close signatures are then compared inside blocks
of bounded size, which return only the links that connect something new.
Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import smallest_reachable
from eventide.llm.tables import read_corpus, staged
from eventide.llm.text import mix, shingles_of, text_runs, words_of

CIRCLE = 1 << 20
ROWS, BANDS = 4, 32
SHINGLE_WORDS = 5
SIMILARITY = (75, 100)
#: Candidates still apart are compared by longer signatures first. They are read in
#: full from this share of equal coordinates on: 4.7 standard deviations below the
#: similarity that makes a link, so that this loses fewer links than the bands do.
LONG = 512
CLOSE = 0.66
#: Nodes of one band that are compared within one task at a time, and shingles that they hold.
BLOCK, BLOCK_SHINGLES = 2048, 1 << 19
_SLICE = 256


@lru_cache(maxsize=1)
def _ranks() -> np.ndarray:
    """Row ``p`` holds the ranks met from position ``p`` on as the circle turns."""
    ranks = np.random.default_rng(20).permutation(CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:LONG]]), LONG)


def signature(shingles: np.ndarray, coordinates: int = ROWS * BANDS) -> np.ndarray:
    """Circulant MinHash signature of a non-empty set of shingle hashes."""
    ranks = _ranks()[:, :coordinates]
    positions = ((shingles >> np.uint64(20)) & np.uint64(CIRCLE - 1)).astype(np.int64)
    least = [ranks[positions[i:i + _SLICE]].min(axis=0) for i in range(0, len(positions), _SLICE)]
    return least[0] if len(least) == 1 else np.minimum.reduce(least)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per signature and band of ``ROWS`` coordinates; equal keys mean equal bands."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signatures[:, row::ROWS])
    return keys.view(np.int64)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    sets = []
    for run in text_runs(column):
        hashes, texts = shingles_of(words_of(run), SHINGLE_WORDS)
        order = np.argsort(texts, kind="stable")
        hashes, cuts = hashes[order], np.searchsorted(texts[order], np.arange(len(run.offsets)))
        sets += [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return sets


def _sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: size and identity of its shingle set, and band keys."""

    def sketch(batches):
        for batch in batches:
            sets = shingle_sets(batch.column(1))
            sums = [int(s.sum().view(np.int64)) if len(s) else 0 for s in sets]
            others = [int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else 0 for s in sets]
            filled = [i for i, s in enumerate(sets) if len(s)]
            bands = [None] * len(sets)
            if filled:
                for i, keys in zip(filled, band_keys(np.stack([signature(sets[i]) for i in filled])), strict=True):
                    bands[i] = keys
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(others, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc", "n_shingles", "set_sum", "set_mix", "bands"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        sketch, f"doc {kind}, n_shingles bigint, set_sum bigint, set_mix bigint, bands array<bigint>")


def _of_sets(texts: DataFrame, name: str, value: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The bytes of a value of every shingle set; an id has one row per set, and none without words."""

    def values(batches):
        for batch in batches:
            found = [value(s).tobytes() if len(s) else None for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["doc", name])

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.select("doc", "text").mapInArrow(values, f"doc {kind}, {name} binary").where(
        F.col(name).isNotNull()).distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""

    def confirm(batches):
        part, whole = SIMILARITY
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)), strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared > 0 and whole * shared >= part * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first = texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b"))
    kind = texts.schema["doc"].dataType.simpleString()
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        confirm, f"a {kind}, b {kind}").distinct()


def new_links(sets: list[np.ndarray], labels: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets that join all labels that links can join.

    Sets of one label are connected already.  There are fewer links than
    labels, however many pairs of sets are similar.
    """
    part, whole = SIMILARITY
    sizes = np.array([len(s) for s in sets])
    shingles, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    numbers = np.split(numbers, np.cumsum(sizes)[:-1])
    held = np.zeros(len(shingles), dtype=bool)
    apart = np.ones(len(sets), dtype=bool)
    links = []
    while apart.any():
        reached = np.flatnonzero(labels == labels[apart.argmax()]).tolist()
        apart[reached] = False
        changed = True
        while reached and apart.any():
            if changed:
                rest = np.flatnonzero(apart)
                others = np.concatenate([numbers[j] for j in rest])
                starts = np.cumsum(sizes[rest]) - sizes[rest]
            i = reached.pop()
            held[numbers[i]] = True
            shared = np.add.reduceat(held[others], starts, dtype=np.int64)
            held[numbers[i]] = False
            similar = rest[whole * shared >= part * (sizes[i] + sizes[rest] - shared)]
            changed = len(similar) > 0
            for j in similar.tolist():
                if apart[j]:
                    links.append((i, j))
                    joined = np.flatnonzero(labels == labels[j])
                    apart[joined] = False
                    reached += joined.tolist()
    return links


def _close(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Nodes that share a band with a close node of another label.

    ``members`` holds ``key``, ``band``, ``doc``, ``n_shingles`` and ``label``.
    A large band is dealt to cells of two blocks each, so no task holds all of
    it.  Returns ``key``, the cell (``low``, ``high``), ``doc`` and ``label``.  A
    pair counts in the first band that it shares.
    """
    mixed = members.groupBy("key").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        F.min("label").alias("least"), F.max("label").alias("most")).where("least <> most").select("key", "blocks")
    members = staged(members.join(mixed, "key"), "members")
    signatures = _of_sets(texts.join(members.select("doc").distinct(), "doc", "left_semi"), "signature",
                          lambda s: signature(s, LONG).astype(np.uint16))
    dealt = members.join(signatures, "doc").withColumn(
        "block", F.pmod(F.xxhash64("doc"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = dealt.groupBy("key", "band", F.least("block", "other").alias("low"),
                          F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("doc", "label", "signature", "block")).alias("members"))
    kind = members.schema["doc"].dataType.simpleString()

    def compare(batches):
        for batch in batches:
            lists, bands = batch.column(4), batch.column(1).to_numpy()
            within = (batch.column(2).to_numpy() == batch.column(3).to_numpy())
            fields = lists.flatten().flatten()
            labels, blocks = fields[1].to_numpy(zero_copy_only=False), fields[3].to_numpy()
            signatures = np.frombuffer(b"".join(fields[2].to_pylist()), dtype=np.uint16).reshape(-1, LONG)
            sizes = lists.value_lengths().to_numpy()
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            close = np.zeros(len(labels), dtype=bool)
            for cell, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                own, label, block, known = signatures[a:b], labels[a:b], blocks[a:b], close[a:b]
                for i in range(b - a - 1):
                    others = i + 1 + np.flatnonzero((label[i + 1:] != label[i]) & ~(known[i + 1:] & known[i])
                                                    & (within[cell] | (block[i + 1:] != block[i])))
                    if len(others):
                        banded = own[others, :ROWS * BANDS] == own[i, :ROWS * BANDS]
                        shared = banded.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
                        near = others[shared == bands[cell]]
                        near = near[(own[near] == own[i]).mean(axis=1) >= CLOSE]
                        known[near] = True
                        known[i] |= len(near) > 0
            rows, cell = pa.array(np.flatnonzero(close)), pa.array(np.repeat(np.arange(len(sizes)), sizes)[close])
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(cell) for c in (0, 2, 3)),
                                              fields[0].take(rows), fields[1].take(rows)],
                                             names=["key", "low", "high", "doc", "label"])

    return cells.select("key", "band", "low", "high", "members").mapInArrow(
        compare, f"key bigint, low int, high int, doc {kind}, label {kind}")


def _joining(close: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between close nodes, as many as it takes to join their labels."""
    sets = _of_sets(texts.join(close.select("doc").distinct(), "doc", "left_semi"), "shingles", lambda s: s)
    kind = close.schema["doc"].dataType.simpleString()

    def join(cell: pa.Table) -> pa.Table:
        docs = cell.column("doc").combine_chunks()
        links = new_links([np.frombuffer(s, dtype=np.uint64) for s in cell.column("shingles").to_pylist()],
                          cell.column("label").to_numpy())
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": docs.take(pa.array(ends[:, 0])), "b": docs.take(pa.array(ends[:, 1]))})

    return close.join(sets, "doc").groupBy("key", "low", "high").applyInArrow(join, f"a {kind}, b {kind}").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked if 100 times the size of the intersection of
    their shingle sets reaches 75 times that of the union.  Returns one row
    per input row: the id, ``n_shingles``, ``component_id`` (the smallest id
    that links lead to, the own id included) and ``kept`` (whether that is the
    own id).  Null texts and texts without words have no shingles and no
    links.  Rows that repeat an id count as one document.  Rows without an id
    have no component and are kept.
    """
    sketch = staged(_sketches(docs, id_col, text_col), "sketches")
    same_set = ["set_sum", "set_mix", "n_shingles"]
    sets = sketch.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc").alias("node"))
    placed = staged(sketch.select("doc", *same_set).join(sets, same_set), "sets").select("doc", "node").distinct()
    nodes = sketch.join(sets.select("node", *same_set), same_set).where("doc = node")

    bands = nodes.select("doc", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = bands.groupBy("key").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).where("n > 1")
    bands = staged(bands.join(shared.select("key", "hub"), "key"), "bands")
    wanted = bands.select("doc").distinct()
    texts = staged(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(wanted, "doc"), "texts")

    stars = bands.where("doc <> hub").select(F.col("hub").alias("a"), F.col("doc").alias("b")).distinct()
    links = staged(_confirmed(stars, texts), "links")
    labels = smallest_reachable(links)
    label = F.coalesce("label", "doc").alias("label")
    members = bands.join(labels, F.col("doc") == F.col("node"), "left").select(
        "key", "band", "doc", "n_shingles", label)
    more = staged(_joining(staged(_close(members, texts), "close"), texts), "links")
    if more.take(1):
        labels = smallest_reachable(links.union(more))

    # a document is linked with all documents of its set, and an id that has two texts joins their sets
    placed = placed.join(labels, placed.node == labels.node, "left").select(
        "doc", F.coalesce("label", placed.node).alias("label"))
    groups = placed.groupBy("doc").agg(F.min("label").alias("label"))
    component: Column = F.coalesce("label", "id")
    return sketch.select(F.col("doc").alias("id"), "n_shingles").join(groups, F.col("id") == F.col("doc"), "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return near_duplicates(read_corpus(spark, folder, "documents"))
