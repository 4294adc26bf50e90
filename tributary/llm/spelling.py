"""Groups of spelling variants: every word with its near words, its likely correct form and the root of its chain of forms.

Two words are near if they differ by exactly one inserted, deleted or replaced character. A word's form is its most
frequent near word, provided that it occurs many times as often.

Near words are found in a trie of letter counts. Letters fall into groups, and a word's path is its count in each group,
one level after another. An edit adds at most one letter and takes away at most one, so a depth-first search from each
word's path may leave it by one surplus and one deficit in all. Words in the leaves that it reaches are compared exactly.

The top levels of the trie share out the work: a subtree's words meet only the words whose search enters it. Where many
words lie in a subtree or enter it, both sides are cut into parts and every part meets every other, so that a group
handled at once never holds more than about two parts.

Null texts have no words. Words of equal count tie in code point order. Without words the result is empty.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import stored, text_slices

#: Shorter words have too many near words by chance.
MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times as often as a word its form must occur.
FORM_FACTOR = 10
#: Letter groups in the order of the trie's levels: one for each of these letters, one for the other ASCII letters, one for accented ones.
LEVELS = b"enirtasohdlucgmb"
#: Levels that share out the work.
TOP = 4
#: Words of either side that meet at once in a subtree, and word pairs compared at once.
PART = 50_000
PAIRS = 2_000_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Latin-1 letters with A-Z in lower case; anything else separates words.
LETTER_BYTES = bytes(c if c >= 0xC0 or chr(c).isalpha() and c < 128 else 32 for c in range(256))
LETTER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c for c in LETTER_BYTES)


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF, as Latin-1 with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTER_BYTES).split() if text else []


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """word and n, its occurrences in all whole texts, for words of `min_letters` or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for part in text_slices(batches, "text"):
            for value in part.column("text").to_pylist():
                counts.update([word for word in letter_runs(value) if len(word) >= min_letters])
            if len(counts) > COUNTED:
                yield rows()
                counts.clear()
        yield rows()

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row per word with its number of letters in each group."""
    group = np.full(256, len(LEVELS))
    group[0xC0:] = len(LEVELS) + 1
    group[list(LEVELS)] = range(len(LEVELS))
    groups = len(LEVELS) + 2
    owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
    letters = np.frombuffer(b"".join(words), np.uint8)
    return np.bincount(owner * groups + group[letters], minlength=len(words) * groups).reshape(-1, groups)


def near_leaves(paths: np.ndarray, searched: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in `searched`, place in `paths`) of all paths within one surplus and one deficit; `paths` are distinct."""
    wide = int(max(paths.max(), searched.max())) + 3
    levels, node = [], np.zeros(len(paths), dtype=np.int64)
    for counts in paths.T:
        children, node = np.unique(node * wide + counts + 1, return_inverse=True)
        levels.append(children)
    leaf = np.empty(len(paths), dtype=np.int64)
    leaf[node] = np.arange(len(paths))
    who, at = np.arange(len(searched)), np.zeros(len(searched), dtype=np.int64)
    surplus = deficit = np.ones(len(searched), dtype=bool)
    for level, children in enumerate(levels):
        steps = []
        for step, allowed in ((0, slice(None)), (1, surplus), (-1, deficit)):
            child = at[allowed] * wide + searched[who[allowed], level] + 1 + step
            place = np.minimum(np.searchsorted(children, child), len(children) - 1)
            there = children[place] == child
            steps.append((who[allowed][there], place[there], surplus[allowed][there] & (step != 1), deficit[allowed][there] & (step != -1)))
        who, at, surplus, deficit = (np.concatenate(column) for column in zip(*steps))
    return who, leaf[at]


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


class _Side:
    """Words with their paths in the trie."""

    def __init__(self, words: list[bytes]):
        self.words = np.array(words, dtype=object)
        self.paths, path = np.unique(letter_counts(words), axis=0, return_inverse=True)
        self.members = np.argsort(path.ravel(), kind="stable")
        self.sizes = np.bincount(path.ravel())
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.lengths = self.paths.sum(axis=1)

    def halves(self, less: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first and last letters, half as many as the word has (`less`: without one of them)."""
        cuts = [(word, (len(word) - less) // 2) for word in self.words]
        return np.array([hash(word[:n]) for word, n in cuts]), np.array([hash(word[len(word) - n :]) for word, n in cuts])


def _pairs(left: _Side, right: _Side, who: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every word of each searching path with every word of the leaf it reached, up to `PAIRS` at a time."""
    sizes = left.sizes[who] * right.sizes[leaf]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    for low in range(0, int(sizes.sum()), PAIRS):
        high = min(low + PAIRS, ends[-1])
        run = slice(np.searchsorted(ends, low, "right"), np.searchsorted(ends, high, "left") + 1)
        at = np.repeat(np.arange(run.start, run.stop), np.minimum(ends[run], high) - np.maximum(starts[run], low))
        turn = np.arange(low, high) - starts[at]
        width = right.sizes[leaf[at]]
        yield left.members[left.starts[who[at]] + turn // width], right.members[right.starts[leaf[at]] + turn % width]


def _near_words(left: _Side, right: _Side) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    who, leaf = near_leaves(right.paths, left.paths)
    longer = right.lengths[leaf] - left.lengths[who]
    for difference in (-1, 0, 1):
        # Near words agree in the first or the last letters, half as many as the shorter word has.
        mine, others = left.halves(difference == -1), right.halves(difference == 1)
        for i, j in _pairs(left, right, who[longer == difference], leaf[longer == difference]):
            agree = (mine[0][i] == others[0][j]) | (mine[1][i] == others[1][j])
            i, j = i[agree], j[agree]
            near = np.fromiter(map(one_edit_apart, left.words[i], right.words[j]), bool, len(i))
            yield i[near], j[near]


def _search_subtree(group: pa.Table) -> pa.Table:
    """word, n_near, near_n, near: what this group's words add to each other's number of near words and most frequent one.

    Words that `search` come from this subtree (`home`), where each pair meets twice, or from another one, where it meets once.
    """
    group = group.sort_by([("n", "descending"), ("word", "ascending")])
    search = group.column("search").to_numpy()
    words = np.array([word.encode("latin-1") for word in group.column("word").to_pylist()], dtype=object)
    n, home = group.column("n").to_numpy(), group.column("home").to_numpy()
    asking, found = np.flatnonzero(search), np.flatnonzero(~search)
    n_near = np.zeros(len(words), dtype=np.int64)
    best = np.full(len(words), len(words))
    if len(asking) and len(found):
        for i, j in _near_words(_Side(list(words[asking])), _Side(list(words[found]))):
            i, j = asking[i], found[j]
            foreign = ~home[i]
            for a, b in ((i, j), (j[foreign], i[foreign])):
                n_near += np.bincount(a, minlength=len(words))
                np.minimum.at(best, a, b)
    some = np.flatnonzero(n_near)
    text = group.column("word")
    return pa.table({"word": text.take(some), "n_near": n_near[some], "near_n": n[best[some]], "near": text.take(best[some])})


def near_word_counts(words: DataFrame, part: int = PART) -> DataFrame:
    """n_near, near_n and near of every word that has near words, from `word` and `n`."""
    top = F.array(*[F.length("word") - F.length(F.replace("word", F.lit(chr(letter)))) for letter in LEVELS[:TOP]])
    placed = words.select("word", "n", top.alias("top"))
    subtrees = stored(placed.groupBy("top").agg(F.count(F.lit(1)).alias("size")), "subtrees")
    # A search may leave the path by one surplus and one deficit; of two subtrees, only the first one's words search the other.
    steps = [step for step in product((-1, 0, 1), repeat=TOP) if step.count(1) < 2 and step.count(-1) < 2 and step >= (0,) * TOP]
    entered = subtrees.select("top", "size", F.explode(F.array(*[F.array(*map(F.lit, step)) for step in steps])).alias("step")).select(
        "top", "size", F.zip_with("top", "step", lambda count, step: count + step).alias("node"))
    nodes = subtrees.select(F.col("top").alias("node"), F.ceil(F.col("size") / part).alias("found_parts"))
    entered = entered.join(nodes, "node")
    parts = entered.groupBy("node").agg(F.ceil(F.sum("size") / part).alias("search_parts"))
    entered = entered.join(parts, "node").select("top", "node", "found_parts", "search_parts")

    def spread(rows: DataFrame, own: str, other: str, search: bool) -> DataFrame:
        """Each word in one part of its side, for every part of the other side."""
        own_part = F.pmod(F.xxhash64("word"), F.col(f"{own}s")).alias(own)
        return rows.select("node", "word", "n", F.lit(search).alias("search"), (F.col("top") == F.col("node")).alias("home"),
                           own_part, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other))

    searching = spread(placed.join(entered, "top"), "search_part", "found_part", True)
    found = spread(placed.join(entered.where(F.col("top") == F.col("node")), "top"), "found_part", "search_part", False)
    near = searching.unionByName(found).groupBy("node", "search_part", "found_part").applyInArrow(
        _search_subtree, "word string, n_near bigint, near_n bigint, near string")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", (-F.col("first.order")).alias("near_n"), "first.near")


def _roots(links: DataFrame, steps: int) -> DataFrame:
    """word and root, the last word of the chain that starts with each link from `word` to `root`; chains have at most `steps` links."""
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        following = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return links


def group_spellings(
    docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, factor: int = FORM_FACTOR
) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of at least `min_letters` letters and `min_count` occurrences.

    form: the near word of greatest n, if it occurs at least `factor` times as often, with its count form_n; else null.
    root: where following the forms from the word ends; the word itself without a form. n_near: its number of near words.
    """
    words = stored(count_words(docs, text, min_letters).where(F.col("n") >= min_count), "words")
    has_form = F.col("near_n") >= factor * F.col("n")
    known = stored(words.join(near_word_counts(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("near")).alias("form"), F.when(has_form, F.col("near_n")).alias("form_n")), "near-words")
    greatest = known.agg(F.max("n")).first()[0] or 1
    roots = _roots(known.where("form is not null").select("word", F.col("form").alias("root")), int(math.log(greatest, factor)) + 1)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
