import random
from collections import Counter

import numpy as np
import pytest

from tributary.llm import spelling
from tributary.llm.spelling import count_words, group_spellings, letter_counts, near_leaves, near_word_counts, one_edit_apart


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    changed = {a + b[1:] for a, b in cuts if b} | {a + c + b[n:] for a, b in cuts for c in letters for n in (0, 1)}
    return changed - {word}


def by_hand(counts: dict[str, int], letters: str) -> dict[str, tuple]:
    near = {word: edits(word, letters) & set(counts) for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {word: (form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


@pytest.mark.parametrize("part", [50_000, 20])
def test_groups_equal_brute_force(spark, monkeypatch, part):
    """Words over few letters, so that many are near each other; also when subtrees are cut into small parts."""
    monkeypatch.setattr(near_word_counts, "__defaults__", (part,))
    monkeypatch.setattr(spelling, "PAIRS", 1000)
    chance = random.Random(4)
    words = {"".join(chance.choices("enxé", k=chance.randint(7, 9))) for _ in range(400)}
    counts = {word: 2 * 10 ** chance.randint(0, 3) for word in words} | {"e" * 3000: 2, "e" * 3001: 50}
    docs = spark.createDataFrame([(f"{word} ".upper().replace("É", "é") * n, 1) for word, n in counts.items()] + [(None, 1), ("", 1), ("once-only", 1)], "text string, n int")
    found = {r.word: tuple(r)[1:] for r in group_spellings(docs).collect()}
    assert found == by_hand(counts, "enxé")


def test_trie_search_reaches_exactly_the_near_paths():
    chance = np.random.default_rng(1)
    paths = np.unique(chance.integers(0, 3, (300, 5)), axis=0)
    difference = paths[None] - paths[:, None]
    near = (difference.clip(0).sum(axis=2) < 2) & ((-difference).clip(0).sum(axis=2) < 2)
    assert set(zip(*near_leaves(paths, paths))) == set(zip(*np.nonzero(near)))


def test_one_edit_apart():
    for a, b, near in [(b"abc", b"abd", 1), (b"abc", b"ab", 1), (b"bc", b"abc", 1), (b"abc", b"abc", 0), (b"abc", b"acb", 0), (b"a", b"abc", 0)]:
        assert one_edit_apart(a, b) is one_edit_apart(b, a) is bool(near)


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([("Straßen straßenł STRAßEN, ÉCOLIER écolier abc", "x"), (None, "x")], "text string, word string")
    assert Counter({r.word: r.n for r in count_words(docs).collect()}) == {"straßen": 3, "Écolier": 1, "écolier": 1}
    assert letter_counts([b"een", b"\xe9z"]).sum(axis=1).tolist() == [3, 2]


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(None,), ("short",)], "text string")).collect() == []
    assert group_spellings(spark.createDataFrame([], "text string")).collect() == []
