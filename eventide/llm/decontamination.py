"""Finding benchmark items inside documents, also when they were edited.

Texts are sequences of words.  A random walk (the CGK embedding) reads such a
sequence from one position on: at every step it notes the word under it and
then moves on or stays, as a random bit of that word and step says.  Two
sequences at a small edit distance soon read in step again, so their notes
differ in few places (Hamming distance).  Sampling some of the notes gives a
key; equal keys are candidates.  Several walks with their own random bits and
samples raise the recall.  Keys are taken from every position of an item and
of a document, so any unharmed stretch can give an item away.  Each candidate
is then aligned with the item word by word and kept if the edit distance is
small enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_corpus
from eventide.llm.text import mix, text_runs, words_of

#: Steps of a walk. A walk moves by at most a word a step, so it stays inside
#: an item with that many words; shorter items are read with fewer steps.
STEPS = (16, 8, 4, 2, 1)
#: Notes that make a key, by the number of steps.
SAMPLED = {16: 9, 8: 6, 4: 4, 2: 2, 1: 1}
WALKS = 4
#: Edits allowed per word of an item.
EDITS = 0.15
#: Bytes of items that tasks hold at a time. More items are searched in as many passes as needed.
GROUP_BYTES = 8 << 20
#: Candidates, and words of candidates, that are compared at a time.
BLOCK = 1 << 20


def walk_keys(hashes: np.ndarray, walk: int, steps: set[int]) -> dict[int, np.ndarray]:
    """For each number of steps, the key of the walk from every word on.

    Positions whose walk could leave the sequence get no key, so an array is
    shorter than the sequence by ``steps - 1``.
    """
    rng = np.random.default_rng(100 + walk)
    longest = max(steps)
    moves = np.concatenate([mix(hashes + np.uint64(rng.integers(1 << 62))), np.zeros(longest, dtype=np.uint64)])
    at, seen, bit = np.arange(len(hashes)), np.empty_like(hashes), np.empty_like(hashes)
    # notes are drawn from the whole walk, so an edit near its start harms no more keys than one elsewhere
    sampled = {many: set(rng.permutation(many)[:SAMPLED[many]].tolist()) for many in sorted(STEPS)}
    keys = {many: np.zeros(len(hashes), dtype=np.uint64) for many in steps}
    for step in range(longest):
        np.take(moves, at, out=seen, mode="clip")
        for many, key in keys.items():
            if step in sampled[many]:
                key += seen
                key *= np.uint64(0x9E3779B97F4A7C15)
        np.right_shift(seen, np.uint64(step), out=bit)
        bit &= np.uint64(1)
        at += bit.view(np.int64)
    return {many: mix(key)[:max(len(hashes) - many + 1, 0)] for many, key in keys.items()}


def steps_for(words: int) -> int:
    """Steps of the walks through an item: at most about half its words if it may be edited.

    So walks begin at many of its words, and some of them miss the edits.
    """
    return next(s for s in STEPS if s <= (words if EDITS * words < 1 else (words + 1) // 2))


def best_alignment(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Least edit distance of ``item`` to a stretch of ``region``, and that stretch's bounds."""
    columns = np.arange(len(region) + 1)
    cost, start = np.zeros(len(region) + 1, dtype=np.int64), columns.copy()
    for i, word in enumerate(item, 1):
        change = cost[:-1] + (region != word)
        drop = cost[1:] + 1
        best = np.concatenate([[i], np.minimum(change, drop)])
        origin = np.concatenate([[0], np.where(change <= drop, start[:-1], start[1:])])
        # words that only the region has: carry the cheapest cell on its left
        slack = (best - columns) * (len(region) + 1) + (len(region) - columns)
        source = len(region) - np.minimum.accumulate(slack) % (len(region) + 1)
        cost, start = best[source] + columns - source, origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


class Items(NamedTuple):
    """Benchmark items as word sequences, with the keys of all their walks."""

    ids: list
    words: list[np.ndarray]
    steps: set[int]
    #: per walk and number of steps: sorted keys, item and offset of each, and a filter of their lowest bits
    keys: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def index_items(ids: list, texts: list[str]) -> Items:
    """Index the items that have words."""
    words = []
    for run in text_runs(pa.array(texts, pa.string())):
        found = words_of(run)
        words += [found.hashes[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
    ids, words = [i for i, w in zip(ids, words, strict=True) if len(w)], [w for w in words if len(w)]
    lengths = np.array([steps_for(len(w)) for w in words])
    keys = {}
    for steps in set(lengths.tolist()):
        chosen = np.flatnonzero(lengths == steps)
        sizes = np.array([len(words[i]) for i in chosen])
        item, offset = np.repeat(chosen, sizes), _counting(sizes)
        # all items are read as one sequence; walks that could run into the next item are left out
        inside = np.flatnonzero(offset + steps <= np.repeat(sizes, sizes))
        sequence = np.concatenate([words[i] for i in chosen])
        for walk in range(WALKS):
            flat = walk_keys(sequence, walk, {steps})[steps][inside]
            order = np.argsort(flat)
            present = np.zeros(32 << len(flat).bit_length(), dtype=bool)
            present[flat & np.uint64(len(present) - 1)] = True
            keys[walk, steps] = flat[order], item[inside][order], offset[inside][order], present
    return Items(ids, words, set(lengths.tolist()), keys)


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on up to each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _blocks(sizes: np.ndarray, most: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Cut a sequence so that the sizes in a part add up to about ``most``, or to a single larger one."""
    total = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        reached = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, reached + most, side="right")))
        yield first, last
        first = last


def _candidates(items: Items, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Items and words at which they would begin, where walks agree somewhere; in parts of bounded size."""
    hits, per_word = [], np.zeros(len(hashes), dtype=np.int64)
    for walk in range(WALKS):
        for steps, keys in walk_keys(hashes, walk, items.steps).items():
            known, item, offset, present = items.keys[walk, steps]
            at = np.flatnonzero(present[keys & np.uint64(len(present) - 1)])
            low, high = (np.searchsorted(known, keys[at], side=side) for side in ("left", "right"))
            at, low, count = at[high > low], low[high > low], (high - low)[high > low]
            per_word[at] += count
            hits.append((at, low, count, item, offset))
    width = 2 * len(hashes) + max(map(len, items.words))
    for first, last in _blocks(per_word) if per_word.any() else ():
        found = []
        for at, low, count, item, offset in hits:
            part = slice(*np.searchsorted(at, (first, last)))
            hit = np.repeat(low[part], count[part]) + _counting(count[part])
            found.append(item[hit] * width + np.repeat(at[part], count[part]) - offset[hit] + width // 2)
        item, start = np.divmod(np.unique(np.concatenate(found)), width)
        yield item, start - width // 2


class Places:
    """Where each word of a sequence occurs."""

    def __init__(self, hashes: np.ndarray):
        self.words, number = np.unique(hashes, return_inverse=True)
        self.width = len(hashes) + 1
        self.places = np.sort(number * self.width + np.arange(len(hashes)))

    def between(self, words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Whether each word occurs from ``first`` on and before ``last``."""
        number = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        at = np.searchsorted(self.places, number * self.width + first)
        following = self.places[np.minimum(at, len(self.places) - 1)]
        return (self.words[number] == words) & (at < len(self.places)) & (following < number * self.width + last)


def find_items(items: Items, hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Where texts hold items: (text, item, first word, end word, edits), the best place per text and item."""
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    if not len(hashes) or not items.ids:
        return []
    checked: dict[tuple[int, int], int] = {}
    sizes = np.array([len(w) for w in items.words])
    sequence, begins = np.concatenate(items.words), np.cumsum(sizes) - sizes
    places = None
    for item, start in _candidates(items, hashes):
        places = places or Places(hashes)
        size = sizes[item]
        allowed = np.floor(EDITS * size).astype(np.int64)
        # the text that most of the stretch lies in
        text = np.searchsorted(bounds, np.clip(start + size // 2, 0, len(hashes) - 1), side="right") - 1
        first, last = np.maximum(start - allowed, bounds[text]), np.minimum(start + size + 2 * allowed, bounds[text + 1])
        # each word that the region lacks costs an edit
        lacking = np.concatenate([np.add.reduceat(~places.between(
            sequence[np.repeat(begins[item[a:b]], size[a:b]) + _counting(size[a:b])],
            np.repeat(first[a:b], size[a:b]), np.repeat(last[a:b], size[a:b])), np.cumsum(size[a:b]) - size[a:b], dtype=np.int64)
            for a, b in _blocks(size)])
        able = lacking <= allowed
        for one in zip(*(x[able].tolist() for x in (text, item, start, allowed, first, last)), strict=True):
            _align(items, hashes, one, best, checked)
    return [(text, item, a - int(bounds[text]), b - int(bounds[text]), edits)
            for (text, item), (edits, a, b) in sorted(best.items())]


def _align(items: Items, hashes: np.ndarray, candidate: tuple[int, ...], best: dict, checked: dict) -> None:
    """Align a candidate with its region and keep it if it is the best of its text and item so far."""
    text, item, start, allowed, first, last = candidate
    words, pair = items.words[item], (text, item)
    near = pair in checked and abs(start - checked[pair]) <= allowed // 2
    if near or best.get(pair, (allowed + 1,))[0] == 0 and start >= best[pair][1]:
        return
    checked[pair] = start
    if start >= first and start + len(words) <= last and np.array_equal(hashes[start:start + len(words)], words):
        result = 0, start, start + len(words)
    else:
        edits, a, b = best_alignment(words, hashes[first:last])
        result = edits, first + a, first + b
    if result[0] <= allowed and result < best.get(pair, (allowed + 1, 0, 0)):
        best[pair] = result


def _search(docs: DataFrame, items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = items.collect()
    index = docs.sparkSession.sparkContext.broadcast(([r[0] for r in rows], [r[1] for r in rows]))
    item_type = items.schema[0].dataType

    def search(batches):
        known = index_items(*index.value)
        for batch in batches:
            found = []
            for run in text_runs(batch.column(1)):
                words = words_of(run)
                found += [(run.first + text, *rest) for text, *rest in find_items(known, words.hashes, words.bounds)]
            text, item, first, end, edits = zip(*found, strict=True) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text, pa.int64())),
                 pa.array([known.ids[i] for i in item], item_pa),
                 *(pa.array(x, pa.int64()) for x in (first, end, edits))],
                names=[id_col, "item_id", "first_word", "end_word", "edits"])

    from pyspark.sql.pandas.types import to_arrow_type

    item_pa = to_arrow_type(item_type)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        search, f"`{id_col}` {kind}, item_id {item_type.simpleString()}, first_word bigint, end_word bigint, edits bigint")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, with at most 0.15 word edits per word of the item.

    Returns a row per document and item: both ids, the bounds of the best
    matching stretch in words (end exclusive; the earliest if several match
    equally well) and its ``edits``.  Case and white space do not matter.
    Null and empty texts hold nothing, and items without words are found
    nowhere.  Repeated documents or items give repeated rows.
    """
    items = benchmark.select(item_col, item_text_col).where(F.col(item_text_col).isNotNull())
    size = items.agg(F.sum(F.octet_length(item_text_col) + 16)).first()[0] or 0
    groups = math.ceil(size / GROUP_BYTES) or 1
    found = None
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64(item_col, item_text_col), F.lit(groups)) == group)
        leaks = _search(docs, part, id_col, text_col)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return benchmark_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
