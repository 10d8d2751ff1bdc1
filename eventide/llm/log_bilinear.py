"""A log-bilinear language model over a tree of words with similar frequencies.

The vectors of the words before a token, each weighted by its place, add up to
a prediction.  The words are the leaves of a tree with three levels.  At each
level, the products of the prediction with the vectors of all siblings,
normalised, give the chance of the branch that leads to the token.  A
vocabulary of V words thus costs about 3 * V ** (1/3) products a token, not V.

Tokens with the same parent at a level are learned from together, so that a step
is a few products of small matrices and all tokens of a corpus can be used.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from eventide.llm.text import mix

VECTOR, PLACES, LEVELS = 24, 4, 3
#: Tokens learned from together for each parent of words, on average, and tokens at most that move its branches at once.
TOGETHER, STEP, RATE = 128, 1 << 10, 0.1
#: Tokens whose products are held at a time.
CHUNK = 1 << 12


class Vocabulary(NamedTuple):
    """Chances of words by number; every branch of the tree has ``side`` neighbours. Unused numbers have no chance."""

    side: int
    chances: np.ndarray

    @staticmethod
    def of(counts: np.ndarray) -> Vocabulary:
        side = next(s for s in itertools.count(2) if s ** LEVELS >= len(counts))
        padded = np.zeros(side ** LEVELS)
        padded[:len(counts)] = np.maximum(counts, 0.1)
        return Vocabulary(side, padded / padded.sum())


class Model(NamedTuple):
    """Views into one flat array: vectors of words as context, weights of places, vectors and biases of branches."""

    context: np.ndarray
    places: np.ndarray
    levels: list[np.ndarray]


def model_of(flat: np.ndarray, vocabulary: Vocabulary) -> Model:
    side = vocabulary.side
    shapes = [(side ** LEVELS, VECTOR), (PLACES, VECTOR), *((side ** level, VECTOR + 1) for level in range(1, LEVELS + 1))]
    parts = np.split(flat, np.cumsum([a * b for a, b in shapes])[:-1])
    context, places, *levels = (part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
    return Model(context, places, levels)


def _shares(vocabulary: Vocabulary, level: int) -> np.ndarray:
    """The chance of every branch of a level among its siblings."""
    branches = vocabulary.chances.reshape(vocabulary.side ** level, -1).sum(axis=1).reshape(-1, vocabulary.side)
    return (branches / np.maximum(branches.sum(axis=1, keepdims=True), 1e-300)).ravel()


def untrained(vocabulary: Vocabulary, seed: int = 3) -> np.ndarray:
    """A model that gives every word its own chance, whatever stands before it."""
    branches = sum(vocabulary.side ** level for level in range(1, LEVELS + 1))
    flat = np.zeros((len(vocabulary.chances) + PLACES) * VECTOR + branches * (VECTOR + 1), dtype=np.float32)
    model = model_of(flat, vocabulary)
    model.context[:] = np.random.default_rng(seed).normal(0, 0.2, model.context.shape)
    model.places[:] = 1 / np.arange(1, PLACES + 1)[:, None]
    for level, vectors in enumerate(model.levels, 1):
        vectors[:, -1] = np.log(np.maximum(_shares(vocabulary, level), 1e-30))
    return flat


def words_before(numbers: np.ndarray, bounds: np.ndarray, at: np.ndarray, end: int) -> np.ndarray:
    """The words before the tokens ``at``, nearest first; before a text stand ends."""
    first = bounds[np.searchsorted(bounds, at, side="right") - 1]
    places = at[:, None] - np.arange(1, PLACES + 1)
    return np.where(places >= first[:, None], numbers[np.maximum(places, 0)], end)


def _climb(values: np.ndarray, squares: np.ndarray, total: np.ndarray) -> None:
    """Move each row along its summed gradient, in steps that shrink as it gets more of them."""
    squares += np.einsum("ij,ij->i", total, total) / total.shape[1]
    values += RATE * total / np.sqrt(squares)[:, None]


def _grouped(keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal ``keys`` (below ``limit``) together, where each group starts, and its key."""
    order = np.argsort(keys.astype(np.min_scalar_type(limit)), kind="stable")
    keys = np.take(keys, order)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return order, starts, keys[starts]


def _learn_branches(branches: np.ndarray, squares: np.ndarray, taken: np.ndarray, side: int, predicted: np.ndarray) -> np.ndarray:
    """Teach a level which branches were taken; returns how each prediction should have been different."""
    order, starts, parents = _grouped(taken // side, len(branches))
    given, chosen, number = np.take(predicted, order, axis=0), np.take(taken % side, order), np.arange(STEP)
    pull = np.empty_like(given)
    for low, high, parent in zip(starts.tolist(), [*starts[1:].tolist(), len(order)], parents.tolist(), strict=True):
        own = slice(parent * side, parent * side + side)
        siblings, seen = branches[own], squares[own]
        for a in range(low, high, STEP):
            b = min(a + STEP, high)
            error = siblings @ given[a:b].T
            error -= error.max(axis=0)
            np.exp(error, out=error)
            error /= -error.sum(axis=0)
            error[chosen[a:b], number[:b - a]] += 1
            np.matmul(error.T, siblings, out=pull[a:b])
            _climb(siblings, seen, error @ given[a:b])
    back = np.empty_like(pull)
    back[order] = pull
    return back


def train(flat: np.ndarray, vocabulary: Vocabulary, texts: Iterable[tuple[np.ndarray, np.ndarray]], end: int,
          parts: int, part: int) -> np.ndarray:
    """The model after learning from one of the ``parts`` of ``texts`` (word numbers and bounds of texts).

    Each token belongs to exactly one part, chosen by its place in its text.
    """
    flat, rng = flat.copy(), np.random.default_rng(part)
    model, side = model_of(flat, vocabulary), vocabulary.side
    squares = [np.ones(len(rows), dtype=np.float32) for rows in (model.context, model.places, *model.levels)]
    batch = TOGETHER * side ** (LEVELS - 1)
    for numbers, bounds in texts:
        places = np.arange(len(numbers)) - np.repeat(bounds[:-1], np.diff(bounds))
        drawn = rng.permutation(np.flatnonzero(mix(places.astype(np.uint64) + np.uint64(1)) % np.uint64(parts) == part))
        for at in np.array_split(drawn, max(1, round(len(drawn) / batch))) if len(drawn) else ():
            before, real = words_before(numbers, bounds, at, end), numbers[at]
            vectors = [np.take(model.context, words, axis=0) for words in before.T]
            predicted = np.ones((len(at), VECTOR + 1), dtype=np.float32)
            predicted[:, :-1] = sum(v * place for v, place in zip(vectors, model.places, strict=True))
            pull = sum(_learn_branches(branches, squares[level + 1], real // side ** (LEVELS - level), side, predicted)
                       for level, branches in enumerate(model.levels, 1))[:, :-1]
            of_places = np.stack([np.einsum("ij,ij->j", v, pull) for v in vectors])
            of_words = np.zeros_like(model.context)
            for words, place in zip(before.T, model.places, strict=True):
                order, starts, found = _grouped(words, len(of_words))
                of_words[found] += np.add.reduceat(np.take(pull, order, axis=0), starts, axis=0) * place
            _climb(model.context, squares[0], of_words)
            _climb(model.places, squares[1], of_places)
    return flat


def log_chances(model: Model, vocabulary: Vocabulary, numbers: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """Log10 probability of every token after the words before it."""
    result, side = np.empty(len(numbers)), vocabulary.side
    weighted = [model.context * place for place in model.places]
    # tokens with the same branches are scored together, so that a step is one matrix product
    order = np.argsort(numbers, kind="stable")
    for some in np.split(order, range(CHUNK * 16, len(order), CHUNK * 16)):
        before, real = words_before(numbers, bounds, some, end), numbers[some]
        predicted = sum(np.take(vectors, word, axis=0) for vectors, word in zip(weighted, before.T, strict=True))
        total = np.zeros(len(some), dtype=np.float32)
        for level, branches in enumerate(model.levels, 1):
            taken = real // side ** (LEVELS - level)
            cuts = np.flatnonzero(np.diff(taken // side, prepend=-1, append=-1))
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                first = taken[low] // side * side
                siblings = branches[first:first + side]
                for a in range(low, high, CHUNK):
                    b = min(a + CHUNK, high)
                    scores = siblings[:, :-1] @ predicted[a:b].T + siblings[:, -1:]
                    scores -= scores.max(axis=0)
                    total[a:b] += scores[taken[a:b] - first, np.arange(b - a)] - np.log(np.exp(scores).sum(axis=0))
        result[some] = total
    return result / np.log(10)
