"""The inverted index against scores of all rows, on made-up rows whose terms are as unevenly used as words."""

import numpy as np
import pytest

from songlens.operators.term_index import CosineIndex, JaccardIndex, unit


def rows_of(n: int, seed: int, vocabulary: int = 5000) -> tuple[list, list]:
    pick = np.random.default_rng(seed)
    chance = 1 / np.arange(1, vocabulary + 1)
    drawn = [np.unique(pick.choice(vocabulary, 60, p=chance / chance.sum())) for _ in range(n)]
    rarity = np.log(1 / chance) + 1
    return drawn, [rarity[t] * pick.integers(1, 4, len(t)) for t in drawn]


def similarities(kind: str, terms, values, own, weights) -> np.ndarray:
    if kind == "jaccard":
        return np.array([len(np.intersect1d(t, own)) / max(len(np.union1d(t, own)), 1) for t in terms])
    request = dict(zip(own, unit(weights)))
    return np.array([sum(request.get(t, 0) * v for t, v in zip(ts, unit(vs))) for ts, vs in zip(terms, values)])


@pytest.mark.parametrize("kind", ["cosine", "jaccard"])
def test_the_best_rows_are_those_of_a_full_comparison(kind):
    terms, values = rows_of(600, 1)
    none = np.zeros(0, np.int64)
    terms, values = terms + terms[:30] + [none, none], values + values[:30] + [none, none]
    index = JaccardIndex(terms) if kind == "jaccard" else CosineIndex(terms, values)
    asked = [*zip(*rows_of(25, 2)), (terms[3], values[3]), (none, none), (np.array([10**9]), np.ones(1)), (np.array([4999, 10**9]), np.ones(2))]
    for own, weights in asked:
        every = np.round(similarities(kind, terms, values, own, weights), 12)
        for n in (1, 20, 632, 1000):
            rows, found = index.nearest(own, np.ones(len(own)) if kind == "jaccard" else unit(weights), n)
            best = lambda ids, sims: [ids[i] for i in np.lexsort((ids, -np.round(sims, 12)))[:n]]
            assert best(rows, found) == best(np.arange(len(every)), every)
            assert np.allclose(found, every[rows], atol=1e-11)


@pytest.mark.parametrize("kind", ["cosine", "jaccard"])
def test_most_rows_are_never_scored(kind):
    terms, values = rows_of(20_000, 3)
    index = JaccardIndex(terms) if kind == "jaccard" else CosineIndex(terms, values)
    asked = rows_of(20, 4)
    for own, weights in zip(*asked):
        index.nearest(own, np.ones(len(own)) if kind == "jaccard" else unit(weights), 200)
    assert index.rows_scored < 0.2 * 20 * len(terms)


def test_rows_that_share_no_term_are_not_all_scored():
    terms, values = rows_of(5000, 5)
    rare = np.array([10**6])
    terms[700], values[700] = rare, np.ones(1)
    for index in (JaccardIndex(terms), CosineIndex(terms, values)):
        rows, found = index.nearest(rare, np.ones(1), 20)
        assert {700, *range(19)} <= set(rows) and found[list(rows).index(700)] == 1
        assert index.rows_scored <= 21


def test_requests_compared_together_get_what_each_gets_alone():
    index = CosineIndex(*rows_of(3000, 6))
    asked = [(terms, unit(values)) for terms, values in zip(*rows_of(300, 7))]
    for (own, weights), (rows, found) in zip(asked, index.nearest_of_each(asked, 10), strict=True):
        alone = dict(zip(*index.nearest(own, weights, 10)))
        best = sorted(zip(-np.round(found, 12), rows))[:10]
        assert best == sorted((-np.round(s, 12), r) for r, s in alone.items())[:10]


def test_no_rows_give_no_neighbours():
    rows, found = CosineIndex([], []).nearest(np.array([1]), np.ones(1), 5)
    assert len(rows) == len(found) == 0
