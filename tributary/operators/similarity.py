"""Exact cosine similarity between items that share users, and each item's most similar ones.

Items are dealt into blocks, and a task takes one pair of blocks at a time. Ratings reach it sorted by user, so it adds up
the products of one run of users after another, and then keeps only the best few of each item. So no row is ever written
for a pair of items, a popular item's ratings stream through without being gathered, and a very active user is cut up by
blocks.

Every rating is sent once per block, so there should be few. Where most items share no user, blocks are as large as the
number of products allows, and a task lists the pairs that occur. Elsewhere it holds a table of block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.sources.sinks import stored

#: Items of a block, about, where a task holds a table of 12 bytes for every pair of items of two blocks.
BLOCK_ITEMS = 2048
#: Products of two blocks, about, where a task lists the pairs of items that share a user. That takes as much memory as a table.
LISTED_PRODUCTS = 1_000_000
#: Products added up at once.
PRODUCTS = 4_000_000
DIGITS = 9
RESULT = "item bigint, similar bigint, similarity double, common_users bigint"
#: An item's place in its block, the places of others with which it shares users, and the sums for each of them.
Row = tuple[int, np.ndarray, np.ndarray, np.ndarray]


class _PairTable:
    """Dot products and numbers of common users of all pairs of items of two blocks."""

    def __init__(self, size: int):
        self.dots = np.zeros((size, size))
        self.common = np.zeros((size, size), dtype=np.int32)

    def add(self, left: np.ndarray, right: np.ndarray, products: np.ndarray) -> None:
        cells = left.astype(np.int64) * len(self.dots) + right
        np.add.at(self.dots.reshape(-1), cells, products)
        np.add.at(self.common.reshape(-1), cells, np.int32(1))

    def rows(self, flip: bool) -> Iterator[Row]:
        dots, common = (self.dots.T, self.common.T) if flip else (self.dots, self.common)
        for row in np.flatnonzero(common.any(axis=1)):
            some = np.flatnonzero(common[row])
            yield row, some, dots[row, some], common[row, some]


class _PairList:
    """The same for only those pairs that share a user."""

    def __init__(self, size: int):
        self.size, self.listed, self.most = size, 0, LISTED_PRODUCTS // 2
        self.parts = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int32))]

    def add(self, left: np.ndarray, right: np.ndarray, products: np.ndarray) -> None:
        self.parts.append((left.astype(np.int64) * self.size + right, products, np.ones(len(left), np.int32)))
        self.listed += len(left)
        if self.listed > self.most:
            self._add_up()
            self.most = max(self.most, 2 * self.listed)

    def _add_up(self) -> None:
        cells, dots, common = (np.concatenate(column) for column in zip(*self.parts))
        self.parts = []
        cells, which = np.unique(cells, return_inverse=True)
        self.parts.append((cells, np.bincount(which, dots), np.bincount(which, common).astype(np.int32)))
        self.listed = len(cells)

    def rows(self, flip: bool) -> Iterator[Row]:
        if len(self.parts) > 1:
            self._add_up()
        cells, dots, common = self.parts[0]
        own = (cells % self.size if flip else cells // self.size).astype(np.int32)
        counts, order = np.bincount(own), np.argsort(own, kind="stable")
        ends = np.cumsum(counts)
        for row in np.flatnonzero(counts):
            some = order[ends[row] - counts[row] : ends[row]]
            yield row, cells[some] // self.size if flip else cells[some] % self.size, dots[some], common[some]


class _BlockPair:
    """Sums for the pairs of items of two blocks, and the best of them."""

    def __init__(self, low: int, high: int, size: int, listed: bool):
        self.blocks = low, high
        self.sums = (_PairList if listed else _PairTable)(size)
        self.items = np.zeros((2, size), dtype=np.int64)

    def add(self, rows: dict[str, np.ndarray]) -> None:
        """Whole users, in ascending order."""
        left, right = ({name: column[rows["block"] == block] for name, column in rows.items()} for block in self.blocks)
        for side, ratings in enumerate((left, right)):
            self.items[side, ratings["place"]] = ratings["item"]
        first = np.searchsorted(right["user"], left["user"], "left")
        partners = np.searchsorted(right["user"], left["user"], "right") - first
        ends = np.cumsum(partners)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, done + PRODUCTS, "right")), start + 1)
            own = np.repeat(np.arange(start, end), partners[start:end])
            other = first[own] + np.arange(len(own)) - (ends[own] - partners[own] - done)
            self.sums.add(left["place"][own], right["place"][other], left["value"][own] * right["value"][other])
            start = end

    def best(self, k: int) -> Iterator[pa.RecordBatch]:
        low, high = self.blocks
        for flip in (False, True)[: 1 + (low != high)]:
            items, others = self.items[::-1] if flip else self.items
            rows = self.sums.rows(flip)
            while found := [_top(items[row], others[places], dots, common, k) for row, places, dots, common in islice(rows, BLOCK_ITEMS)]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], names=["item", "similar", "similarity", "common_users"])


def _top(item: int, similar: np.ndarray, dots: np.ndarray, common: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    similarity = np.floor(dots * 10**DIGITS + 0.5) / 10**DIGITS
    order = np.lexsort((similar, -common, -similarity))[: k + 1]
    top = order[similar[order] != item][:k]
    return np.full(len(top), item), similar[top], similarity[top], common[top].astype(np.int64)


def _whole_users(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Runs of rows of one pair of blocks that end where a user does."""
    waiting = None
    for batch in batches:
        rows = {name: batch.column(name).to_numpy() for name in batch.schema.names}
        if waiting:
            rows = {name: np.concatenate([waiting[name], column]) for name, column in rows.items()}
        if not len(rows["user"]):
            continue
        pair_ends = np.flatnonzero((np.diff(rows["low"]) != 0) | (np.diff(rows["high"]) != 0)) + 1
        user_ends = np.flatnonzero(np.diff(rows["user"])) + 1
        last = max([*pair_ends[-1:], *user_ends[-1:]], default=0)
        for start, end in zip([0, *pair_ends], [*pair_ends, last]):
            if start < end:
                yield {name: column[start:end] for name, column in rows.items()}
        waiting = {name: column[last:] for name, column in rows.items()}
    if waiting:
        yield waiting


def block_count(scores: DataFrame, items: int, block_items: int) -> tuple[int, bool]:
    """Into how many blocks to deal the items, and whether to list their pairs instead of holding tables."""
    products = scores.groupBy("user").count().agg(F.sum(F.col("count").cast("double") * F.col("count"))).first()[0] or 0
    tables, lists = -(-items // block_items) or 1, math.ceil(math.sqrt(products / LISTED_PRODUCTS)) or 1
    return min(tables, lists), lists < tables


def most_similar(scores: DataFrame, k: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """item, similar, similarity and common_users: for each item the `k` most similar ones with which it shares a user.

    `scores` hold integer `user` and `item`, each pair once, and a `score`. An item's vector is its scores by user, 0 for
    all other users; similarity is the cosine of two vectors, rounded to 9 digits. Items with a vector of length 0 are left
    out. Equal similarities are ordered by more common users, then by the smaller item.
    """
    scores = stored(scores, "item-scores")
    lengths = scores.groupBy("item").agg(F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("length")).where("length > 0")
    lengths = stored(lengths, "item-lengths")
    blocks, listed = block_count(scores, lengths.count(), block_items)
    placed = lengths.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"))
    placed = stored(placed.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("item")) - 1), "item-places")
    size = (placed.agg(F.max("place")).first()[0] or 0) + 1
    ratings = scores.join(placed, "item").select("user", "item", "block", "place", (F.col("score") / F.col("length")).alias("value"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    paired = ratings.select("*", other).select(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "user", "item", "block", "place", "value")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = None
        for rows in _whole_users(batches):
            blocks = int(rows["low"][0]), int(rows["high"][0])
            if pair is None or pair.blocks != blocks:
                if pair is not None:
                    yield from pair.best(k)
                pair = _BlockPair(*blocks, size, listed)
            pair.add(rows)
        if pair is not None:
            yield from pair.best(k)

    found = paired.repartition("low", "high").sortWithinPartitions("low", "high", "user").mapInArrow(compare, RESULT)
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), F.desc("common_users"), "similar")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")
