"""Stretches of documents that repeat the same words over and over.

A run of period ``q`` is a longest stretch of consecutive words in which words
``q`` apart are identical.  Its last square (twice ``q`` words) is followed by
a word that breaks the period, so the two halves start suffixes whose longest
common prefix is exactly ``q`` words.  Runs are found there: for every interval
of the suffix array that shares a prefix of ``d`` words, the suffixes of its
smaller part are tested for a partner ``d`` words before or after them in the
other part.  Rotating such a square to the left gives the whole run.

Many texts share one suffix array: suffixes are ordered by text first, so
copies in different texts never meet.  All steps work on whole numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text that share a suffix array; a longer text has one of its own.
BATCH_BYTES = 1 << 20
#: Suffixes that are tested for partners at once.
TESTED = 1 << 20


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """For every place of a sorted array, the first place that holds the same value."""
    places = np.arange(len(keys))
    places[1:][keys[1:] == keys[:-1]] = 0
    return np.maximum.accumulate(places)


class WordSuffixes:
    """Enhanced suffix array over the words of several texts.

    ``levels[k]`` ranks every position by its first ``2**k`` words, so two
    positions share so many words exactly if their ranks there are equal.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray):
        """``words`` are numbers, different in every text; ``ends`` is the end of each word's text."""
        n = len(words)
        order = np.argsort(words, kind="stable")
        rank = np.empty(n, dtype=np.int64)
        rank[order] = _group_starts(words[order])
        self.levels: list[np.ndarray] = []
        tied = np.arange(n)
        size = 1
        while True:
            shared = np.bincount(rank[tied], minlength=n)[rank[tied]] > 1
            tied = tied[shared]
            if not len(tied):
                break
            self.levels.append(np.append(rank, -1).astype(np.int32))
            after = tied + size
            inside = after < ends[tied]
            second = np.zeros(len(tied), dtype=np.int64)
            second[inside] = rank[after[inside]] + 1
            keys = rank[tied] * (n + 1) + second
            order = np.argsort(keys, kind="stable")
            tied, keys = tied[order], keys[order]
            old = rank[tied]
            rank[tied] = old + _group_starts(keys) - _group_starts(old)
            size *= 2
        self.rank = rank
        self.order = np.empty(n, dtype=np.int64)
        self.order[rank] = np.arange(n)

    def shared_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words that the suffixes at ``a`` and ``b`` have in common."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            length += (level[a + length] == level[b + length]).astype(np.int64) << k
        return length

    def shared_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of identical words right before ``a`` and ``b``, where ``a < b``."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level, start = self.levels[k], a - length - (1 << k)
            same = (start >= 0) & (level[start] == level[b - length - (1 << k)])
            length += same.astype(np.int64) << k
        return length

    def common_prefixes(self) -> np.ndarray:
        """Words that each suffix shares with the one before it in the suffix array."""
        lengths = np.zeros(len(self.order), dtype=np.int64)
        if self.levels:
            first = self.levels[0][self.order]
            at = np.flatnonzero(first[1:] == first[:-1]) + 1
            lengths[at] = self.shared_after(self.order[at - 1], self.order[at])
        return lengths


def _intervals(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where common prefixes split the suffix array: (first, split, end) of every interval.

    The suffixes from ``first`` to ``split`` share with those from ``split`` to
    ``end`` exactly ``prefixes[split]`` words.  An interval with several parts
    appears once per split.
    """
    split = np.flatnonzero(prefixes)
    n = len(prefixes)
    depth = prefixes[split]
    least = [prefixes]  # least[k][i]: smallest of the 2**k prefixes from i on
    while (least[-1] > 0).any() and 2 << len(least) - 1 <= n:
        half = 1 << len(least) - 1
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    first, end = split.copy(), split + 1
    for k in range(len(least) - 1, -1, -1):
        table, step = least[k], 1 << k
        at = first - step
        first = np.where((at >= 0) & (table[np.maximum(at, 0)] >= depth), at, first)
        fits = end + step <= n
        end = np.where(fits & (table[np.where(fits, end, 0)] > depth), end + step, end)
    return first - 1, split, end


def _squares(suffixes: WordSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word does not continue."""
    prefixes = suffixes.common_prefixes()
    first, split, end = _intervals(prefixes)
    left = split - first <= end - split
    begin, size = np.where(left, first, split), np.where(left, split - first, end - split)
    other, other_end = np.where(left, split, first), np.where(left, end, split)
    depth = prefixes[split]
    rank = np.append(suffixes.rank, -1)
    n = len(suffixes.rank)
    total = np.cumsum(size)
    starts, periods = [], []
    done = 0
    while done < len(split):
        stop = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + TESTED, side="right")))
        part = slice(done, stop)
        node = np.repeat(np.arange(done, stop), size[part])
        at = np.arange(len(node)) - np.repeat(np.cumsum(size[part]) - size[part], size[part]) + begin[node]
        at, d = suffixes.order[at], depth[node]
        for partner, start in ((np.minimum(at + d, n), at), (np.where(at >= d, at - d, n), at - d)):
            place = rank[partner]
            found = (place >= other[node]) & (place < other_end[node])
            starts.append(start[found])
            periods.append(d[found])
        done = stop
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *starts]), np.concatenate([none, *periods])


def find_runs(texts: list[list[bytes]], least_repeats: int, least_words: int) -> list[np.ndarray]:
    """Runs of every text, given as words: rows of start, length and smallest period, in order."""
    counts = np.array([len(words) for words in texts], dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    runs = np.zeros((0, 3), dtype=np.int64)
    if bounds[-1]:
        coded = pa.array([w for words in texts for w in words], pa.large_binary()).dictionary_encode()
        words = coded.indices.to_numpy().astype(np.int64)
        suffixes = WordSuffixes(words + np.repeat(np.arange(len(texts)), counts) * len(coded.dictionary),
                                np.repeat(bounds[1:], counts))
        start, period = _squares(suffixes)
        end = start + 2 * period
        start = start - suffixes.shared_before(start, start + period)
        keep = end - start >= np.maximum(least_words, least_repeats * period)
        start, end, period = start[keep], end[keep], period[keep]
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        smallest = np.ones(len(start), dtype=bool)  # multiples of a run's period span the same words
        smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        runs = np.stack([start, end - start, period], axis=1)[smallest]
    cuts = np.searchsorted(runs[:, 0], bounds)
    return [runs[a:b] - [first, 0, 0] for a, b, first in zip(cuts, cuts[1:], bounds, strict=False)]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, with only the first period of every run."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def strongest(runs: np.ndarray) -> tuple[int, int, int] | None:
    """The run that repeats its period most often; ties go to the smaller start, then period."""
    best = None
    for start, length, period in runs.tolist():  # in order of start and, for equal starts, of end
        if best is not None:
            ahead = length * best[2] - best[1] * period
            if ahead < 0 or ahead == 0 and (start, period) >= (best[0], best[2]):
                continue
        best = (start, length, period)
    return best


def _batches(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text or b"")
        size += len(batch[-1])
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


RUN = "struct<start:bigint,length:bigint,period:bigint>"


def periodic_runs(docs: DataFrame, least_repeats: int = 4, least_words: int = 6,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All periodic runs of every whole text, and the text without the repetitions.

    Words are separated by white space (space, tab, line feed, vertical tab,
    form feed, carriage return) and compared exactly.  A run counts from
    ``least_repeats`` periods and ``least_words`` words on.  Returns the id,
    ``n_words``, ``runs`` (start as a word number from 0, length, smallest
    period; by start, then period), ``strongest`` (the run with the most
    repetitions; null without runs) and ``collapsed``: the words joined by
    single spaces, each run cut down to its first period.

    One row per input row, in any order of rows: ids may be missing or repeat,
    and null and empty texts have no words, no runs and an empty collapsed
    text.  A text's memory grows with its own length only.
    """

    def find(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            sizes, runs, best, collapsed = [], [], [], []
            for part in _batches(texts):
                words = [text.split() for text in part]
                for own, found in zip(words, find_runs(words, least_repeats, least_words), strict=True):
                    found = found[np.lexsort((found[:, 2], found[:, 0]))]
                    sizes.append(len(own))
                    runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found.tolist()])
                    top = strongest(found)
                    best.append(top and dict(zip(("start", "length", "period"), top, strict=True)))
                    collapsed.append(collapse(own, found).decode())
            run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(best, run),
                 pa.array(collapsed, pa.string())], names=[id_col, "n_words", "runs", "strongest", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        find, f"`{id_col}` {kind}, n_words bigint, runs array<{RUN}>, strongest {RUN}, collapsed string")
