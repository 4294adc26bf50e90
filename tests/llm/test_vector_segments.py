"""Queries that go through a block's posting segments together, against brute force."""

import numpy as np
import pytest

from tributary.llm.vector_search import BlockIndex


def best_by_hand(ids, vectors, query, own, k):
    found = sorted((-int(v @ query), int(i)) for i, v in zip(ids, vectors) if i != own)[:k]
    return [(i, -s) for s, i in found]


def made(kind):
    chance = np.random.default_rng(5)
    if kind == "groups":
        centres = chance.normal(size=(40, 24)) * 1024
        return np.floor(centres[chance.integers(0, 40, 2000)] + chance.normal(size=(2000, 24)) * 100).astype(np.int64)
    if kind == "repeats":
        return chance.integers(-2, 3, (50, 6))[chance.integers(0, 50, 2000)]
    if kind == "large":
        return np.floor(chance.normal(size=(2000, 6)) * 10**8).astype(np.int64)
    return np.zeros((5, 3), np.int64)


@pytest.mark.parametrize("kind", ["groups", "repeats", "large", "zeros"])
def test_equal_to_brute_force_also_with_repeated_ids(kind):
    vectors = made(kind)
    ids = np.arange(len(vectors))[::-1] // 2
    queries = np.vstack([vectors[:15], np.zeros_like(vectors[:1])])
    own = np.append(ids[:15], -1)[-len(queries) :]
    found = BlockIndex(ids, vectors).search_all(queries, own, 10)
    for query, mine, (near, scores) in zip(queries, own, found, strict=True):
        assert list(zip(near.tolist(), scores.tolist())) == best_by_hand(ids, vectors, query, mine, 10)


def test_few_vectors_are_scored_one_by_one():
    vectors = made("groups")
    ids = np.arange(len(vectors))
    assert BlockIndex(ids, vectors).possible(vectors[:8], ids[:8], 10).mean() < 0.05
