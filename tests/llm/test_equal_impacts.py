import numpy as np
import pytest

from tributary.llm.vector_search import BlockIndex


@pytest.mark.parametrize("start", [7, 12])
def test_search_is_exact_when_one_value_fills_whole_segments(start):
    """The best rows by id lie in a later one of several segments with equal values."""
    first, later = start * 256, (start + 1) * 256
    vectors, ids = np.zeros((4096, 2), np.int64), np.arange(4096)
    vectors[first:, 0] = 50
    vectors[: 7 * 256 - 24, 1] = 51
    vectors[first : first + 12, 1] = vectors[later : later + 12, 1] = 100
    ids[later : later + 12] -= 10_000
    found, scores = BlockIndex(ids, vectors).search(np.array([1, 1]), -1, 10)
    assert found.tolist() == list(range(later - 10_000, later - 9_990)) and set(scores.tolist()) == {150}
