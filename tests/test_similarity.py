"""Item similarities against NumPy, with very active users and popular items."""

import numpy as np
import pytest

from tests.conftest import plan_text
from tributary.operators import similarity
from tributary.operators.similarity import most_similar


def by_hand(matrix, k):
    used = np.flatnonzero((matrix**2).sum(axis=0))
    lengths = np.sqrt((matrix**2).sum(axis=0))
    rows = set()
    for i in used:
        near = []
        for j in used:
            common = int(((matrix[:, i] != 0) & (matrix[:, j] != 0)).sum())
            if i != j and common:
                near.append((-round(float(matrix[:, i] @ matrix[:, j] / (lengths[i] * lengths[j])), 9), -common, int(j)))
        rows |= {(int(i), j, -s, -c) for s, c, j in sorted(near)[:k]}
    return rows


@pytest.mark.parametrize("block_items, products", [(2048, 4_000_000), (7, 50)])
def test_equal_to_numpy(spark, monkeypatch, block_items, products):
    monkeypatch.setattr(similarity, "PRODUCTS", products)
    chance = np.random.default_rng(2)
    matrix = chance.integers(1, 11, (120, 40)) / 2 * (chance.random((120, 40)) < 0.1)
    matrix[3] = 2.5  # this user rates everything
    matrix[:, 5] = 4.0  # everybody rates this item
    matrix[:, 7] = 0
    scores = [(int(u), int(i), float(matrix[u, i])) for u, i in zip(*np.nonzero(matrix))]
    scores += [(0, 7, 0.0)]
    frame = spark.createDataFrame(scores, "user long, item long, score double").repartition(5)
    got = most_similar(frame, 4, block_items)
    assert {(r.item, r.similar, round(r.similarity, 9), r.common_users) for r in got.collect()} == by_hand(matrix, 4)
    assert "CartesianProduct" not in plan_text(got) and "NestedLoop" not in plan_text(got)


def test_few_blocks_where_few_items_share_users(spark, monkeypatch):
    """Groups of 10 users and 10 items: there are few products however many groups there are."""
    chance = np.random.default_rng(3)
    matrix = np.kron(np.eye(9), np.ones((10, 10))) * chance.integers(1, 11, (90, 90)) / 2 * (chance.random((90, 90)) < 0.7)
    scores = [(int(u), int(i), float(matrix[u, i])) for u, i in zip(*np.nonzero(matrix))] + [(0, None, 3.0)]
    frame = spark.createDataFrame(scores, "user long, item long, score double").repartition(5)
    monkeypatch.setattr(similarity, "LISTED_PRODUCTS", 1200)
    assert similarity.block_count(frame, 90, 10) == (2, True)
    assert similarity.block_count(frame, 90, 90) == (1, False)
    got = most_similar(frame, 4, 10)
    assert {(r.item, r.similar, round(r.similarity, 9), r.common_users) for r in got.collect()} == by_hand(matrix, 4)


@pytest.mark.parametrize("flip", [False, True])
def test_listed_pairs_have_the_sums_of_the_table(monkeypatch, flip):
    monkeypatch.setattr(similarity, "LISTED_PRODUCTS", 100)
    chance = np.random.default_rng(4)
    table, listed = similarity._PairTable(12), similarity._PairList(12)
    for _ in range(20):
        left, right = chance.integers(0, 12, (2, 30), dtype=np.int32)
        products = chance.integers(0, 9, 30) / 4
        table.add(left, right, products)
        listed.add(left, right, products)
    wanted, got = ({(int(row), int(o), float(d), int(c)) for row, *sums in side.rows(flip) for o, d, c in zip(*sums)} for side in (table, listed))
    assert got == wanted and len(got) > 100


def test_no_scores_and_single_items(spark):
    frame = spark.createDataFrame([(1, 1, 2.0), (2, 2, 3.0)], "user long, item long, score double")
    assert most_similar(frame, 3).count() == 0
    assert most_similar(frame.limit(0), 3).count() == 0
