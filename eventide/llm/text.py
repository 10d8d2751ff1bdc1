"""Words of whole text columns, computed on Arrow buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Texts are handled in runs of
about a megabyte (a longer text forms a run of its own), so memory follows the
longest text and not the batch.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Bytes of words made of letters only: ASCII letters and all bytes of other characters.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Texts(NamedTuple):
    """A run of texts: rows ``first`` to ``first + len(offsets) - 1`` of a column."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a run of texts; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column as byte arrays, run by run."""
    n = len(column)
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, side="right")) - 1)
        last = min(last, n)
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A fixed random value per byte, the same for A-Z and a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def words_of(texts: Texts, inside: np.ndarray = ~_SPACES, stem: int | None = None) -> Words:
    """Hash, position and text of every word of a run.

    ``inside`` tells which bytes words are made of.  With ``stem``, only so
    many bytes from the start of a word count for its hash.
    """
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = inside[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[edges] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    size = 1 << max(20, int(len(data) - 1).bit_length())
    powers, inverse = _powers(size)
    total = np.empty(len(data) + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum(_byte_values()[data] * powers[:len(data)], out=total[1:])
    last = ends if stem is None else np.minimum(ends, starts + stem)
    hashes = mix((total[last] - total[starts]) * inverse[starts] + (last - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles_of(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text that each belongs to.

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle.
    """
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    texts = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    n = len(hashes) - size + 1
    if n > 0:
        rolled = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            rolled = rolled * np.uint64(_BASE) + hashes[k:k + n]
        position = np.arange(len(texts)) - np.repeat(
            np.cumsum(np.maximum(counts - size + 1, 0)) - np.maximum(counts - size + 1, 0),
            np.maximum(counts - size + 1, 0))
        rolled = mix(rolled[bounds[texts] + position])
    else:
        rolled = np.zeros(0, dtype=np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = []
        for i in short:
            value = int(counts[i])
            for h in hashes[bounds[i]:bounds[i + 1]].tolist():
                value = (value * _BASE + h) & _MASK
            whole.append(value)
        rolled = np.concatenate([rolled, mix(np.array(whole, dtype=np.uint64))])
        texts = np.concatenate([texts, short])
    return rolled, texts
