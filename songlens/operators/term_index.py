"""An index over the sparse rows of one search cell, which scores in full only rows that can be among the best.

The most common terms hold most of what rows and requests share. Their products are
taken in blocks, for many requests at once; each rarer term has a list of its rows.
Both are added up in single precision. Only rows that can be among the n best within
its error are scored in full, so the result is exact.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np

from songlens.operators.best_scores import possible_best

COMMON_TERMS = 1024  # at most
COMMON_SHARE = 0.02  # of the rows have a common term, at least
REQUESTS_PER_TILE = 256  # that are compared at once
ERROR = (COMMON_TERMS + 16) * 2.0 ** -23  # of sums of positive products that are 1 at most


class TermIndex(ABC):
    """Rows of distinct terms with weights above zero; ``rows_scored`` counts the rows scored in full."""

    def __init__(self, terms: Sequence[np.ndarray], values: Sequence[np.ndarray]):
        self.lengths = np.array([len(t) for t in terms], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.terms, self.term_of = np.unique(np.concatenate([np.zeros(0, np.int64), *terms]), return_inverse=True)
        self.term_of = self.term_of.astype(np.int32)
        self.values = np.concatenate([np.zeros(0), *values])
        rows = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)
        sizes = np.bincount(self.term_of, minlength=len(self.terms))
        common = np.argsort(-sizes, kind="stable")[:COMMON_TERMS]
        common = common[sizes[common] >= COMMON_SHARE * len(self.lengths)]
        self.place = np.full(len(self.terms), -1)  # of a common term in the block
        self.place[common] = np.arange(len(common))
        places = self.place[self.term_of]
        own = places >= 0
        self.block = np.zeros((len(common), len(self.lengths)), np.float32)
        self.block[places[own], rows[own]] = self.values[own]
        rare = np.flatnonzero(~own)
        rare = rare[np.argsort(self.term_of[rare], kind="stable")]
        self.rows, self.weights = rows[rare], self.values[rare].astype(np.float32)
        self.sizes = np.where(self.place < 0, sizes, 0)
        self.ends = np.cumsum(self.sizes)
        self.rows_scored = 0

    @abstractmethod
    def similarity(self, sums: np.ndarray, rows: np.ndarray | slice, size: int) -> np.ndarray:
        """Similarities of rows from their sums of products; it grows with the sum."""

    def _known(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of a request's terms in ``terms``, and their weights, without terms that no row has."""
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        return at[known], weights[known]

    def _rare_sums(self, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self.sizes[at]
        entries = np.arange(sizes.sum()) + np.repeat(self.ends[at] - np.cumsum(sizes), sizes)
        return np.bincount(self.rows[entries], self.weights[entries] * np.repeat(weights, sizes), minlength=len(self.lengths))

    def _full_sums(self, rows: np.ndarray, request: np.ndarray) -> np.ndarray:
        lengths = self.lengths[rows]
        row_of = np.repeat(np.arange(len(rows)), lengths)
        entries = np.arange(len(row_of)) + np.repeat(self.starts[rows] - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(row_of, request[self.term_of[entries]] * self.values[entries], minlength=len(rows))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold the n most similar ones with all ties, and their similarities; of rows that share no term, the first n."""
        return next(self.nearest_of_each([(terms, weights)], n))

    def nearest_of_each(self, requests: Iterable[tuple[np.ndarray, np.ndarray]], n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What ``nearest`` gives for each of many requests."""
        for tile in batched(requests, REQUESTS_PER_TILE):
            known = [self._known(*request) for request in tile]
            asked = np.zeros((len(tile), len(self.block)), np.float32)
            for row, (at, weights) in zip(asked, known):
                common = self.place[at] >= 0
                row[self.place[at[common]]] = weights[common]
            scores = asked @ self.block
            for row, (at, weights), (terms, _) in zip(scores, known, tile):
                row += self._rare_sums(at, weights)
                row[:] = self.similarity(row, slice(None), len(terms))
            for row, possible, (at, weights), (terms, _) in zip(scores, possible_best(scores, n, ERROR), known, tile):
                apart = row[possible] == 0
                possible = np.sort(np.concatenate([possible[~apart], possible[apart][:n]]))
                request = np.zeros(len(self.terms))
                request[at] = weights
                self.rows_scored += len(possible)
                yield possible, self.similarity(self._full_sums(possible, request), possible, len(terms))


class CosineIndex(TermIndex):
    """Cosine similarity; rows and requests without weights have 0 with everything."""

    def __init__(self, terms: Sequence[np.ndarray], values: Sequence[np.ndarray]):
        super().__init__(terms, [unit(v) for v in values])

    def similarity(self, sums: np.ndarray, rows: np.ndarray | slice, size: int) -> np.ndarray:
        return sums


class JaccardIndex(TermIndex):
    """Shared terms by all terms of two sets; two empty sets have 0."""

    def __init__(self, terms: Sequence[np.ndarray]):
        super().__init__(terms, [np.ones(len(t)) for t in terms])

    def similarity(self, sums: np.ndarray, rows: np.ndarray | slice, size: int) -> np.ndarray:
        return sums / np.maximum(self.lengths[rows] + size - sums, 1)


def unit(values: np.ndarray) -> np.ndarray:
    """A vector scaled to length 1; one of length 0 stays."""
    values = np.asarray(values, np.float64)
    return values / (np.sqrt(np.sum(np.square(values))) or 1.0)
