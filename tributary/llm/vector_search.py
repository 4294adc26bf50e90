"""Exact top-k inner products with an impact-ordered index.

Vectors are packed into blocks. In a block, the components of all vectors are cut into posting segments of
similar impact, which is their size. Queries go through the segments by falling impact, many at once, and add up
what each gives. They stop only on proof: what a vector has left to give is at most the length of its remaining
part times the query's length, and few vectors could still reach the k-th best score with that. Those are then
scored exactly.

Components are `floor(scale * x)` as whole numbers; a shorter vector counts as zero beyond its end.
Vectors that are null or hold null or non-finite components take no part. Ties go to the smaller id.
A query never finds rows with its own id. Repeated rows are found, and asked, once each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import stored, table

SCALE = 1024
K = 10
BLOCK_ROWS = 16_384
QUERY_ROWS = 1_024
#: Queries that go through a block's segments together.
QUERIES_AT_ONCE = 8
#: Share of a block's vectors that is cheaper to score one by one than to take through another segment.
FEW = 1 / 32


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """id and whole-number components of the rows that take part."""
    v = F.col(vector).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(key).isNotNull() & v.isNotNull() & usable).select(
        F.col(key).cast("long").alias("id"), F.transform(v, lambda x: F.floor(x * scale).cast("long")).alias("vector")
    )


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows of up to `rows` vectors each: their ids, their width, and their components as one array."""
    parts = -(-vectors.count() // rows) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values = [], []

        def block() -> pa.RecordBatch:
            width = max(map(len, values))
            matrix = np.zeros((len(values), width), np.int64)
            for row, v in zip(matrix, values):
                row[: len(v)] = v
            return pa.RecordBatch.from_arrays(
                [pa.array([np.array(ids, np.int64).tobytes()]), pa.array([width], pa.int32()), pa.array([matrix.tobytes()])], names=["ids", "width", "values"]
            )

        for batch in batches:
            ends = batch.column("vector").offsets.to_numpy()
            flat = batch.column("vector").values.to_numpy()
            for i, a, b in zip(batch.column("id").to_pylist(), ends, ends[1:]):
                ids.append(i)
                values.append(flat[a:b])
                if len(ids) == rows:
                    yield block()
                    ids, values = [], []
        if ids:
            yield block()

    return vectors.repartition(parts).mapInArrow(pack, "ids binary, width int, values binary")


class BlockIndex:
    """Posting segments of one block of vectors: the half of all components with the most impact, the next quarter, the rest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        rest = vectors.astype(np.float32)
        places = [rest.size // 2, rest.size // 4]
        self.segments = []
        for least in np.partition(np.abs(rest), places, axis=None)[places]:
            large = np.abs(rest) >= least
            self.segments.append(np.where(large, rest, 0))
            rest[large] = 0
        self.segments.append(rest)
        squares = [np.einsum("vd,vd->v", s, s, dtype=np.float64) for s in self.segments]
        rounding = (vectors.shape[1] + 4) * np.finfo(np.float32).eps * np.sqrt(sum(squares))
        #: Length of what each vector has left after a segment, and the most that rounded sums can be off for a query of length 1.
        self.left = [(np.sqrt(sum(squares[n:])) + rounding).astype(np.float32) for n in range(1, len(squares) + 1)]

    def possible(self, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """For each query (row) the vectors (columns) that may be among its best `k` with other ids."""
        asked = queries.astype(np.float32)
        lengths = np.linalg.norm(queries.astype(np.float64), axis=1).astype(np.float32)[:, None]
        others = possible = self.ids != own[:, None]
        sums = np.where(others, np.float32(0), np.float32(-np.inf))
        for segment, left in zip(self.segments, self.left):
            sums += asked @ segment.T
            # k vectors reach the least of these scores, so one that can't isn't among the best
            leaders = np.argpartition(sums, -min(k, len(self.ids)), axis=1)[:, -k:]
            scores = np.einsum("qkd,qd->qk", self.vectors[leaders], queries)
            bar = np.where(np.take_along_axis(others, leaders, axis=1), scores, -np.inf).min(axis=1).astype(np.float32)
            possible = others & (sums + lengths * left >= bar[:, None])
            if possible.mean() <= FEW:
                break
        return possible

    def search_all(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of the best `k` vectors with other ids."""
        for query, possible in zip(queries, self.possible(queries, own, k)):
            rows = np.flatnonzero(possible)
            scores = self.vectors[rows] @ query
            best = np.lexsort((self.ids[rows], -scores))[:k]
            yield self.ids[rows[best]], scores[best]

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """`search_all` for one query."""
        return next(self.search_all(query[None], np.array([own]), k))


def top_inner_products(queries: DataFrame, rows: DataFrame, k: int = K) -> DataFrame:
    """For each query (id, vector) its `k` best rows (id, vector): query_id, rank, vec_id, score."""
    blocks = stored(packed(rows, BLOCK_ROWS), "vector-blocks").withColumn("place", F.monotonically_increasing_id())
    asked = packed(queries, QUERY_ROWS).withColumn("block", F.xxhash64("ids", "values"))
    shards = max(1, blocks.count())
    pairs = blocks.withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(shards))).join(
        asked.select("block", F.col("ids").alias("q_ids"), F.col("width").alias("q_width"), F.col("values").alias("q_values"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")), "shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                vectors, asked_ = (np.frombuffer(row[v], np.int64).reshape(-1, row[w]) for v, w in (("values", "width"), ("q_values", "q_width")))
                width = min(vectors.shape[1], asked_.shape[1])  # beyond the shorter one all products are zero
                index = BlockIndex(np.frombuffer(row["ids"], np.int64), vectors[:, :width])
                q_ids = np.frombuffer(row["q_ids"], np.int64)
                found = [
                    best for start in range(0, len(q_ids), QUERIES_AT_ONCE)
                    for best in index.search_all(asked_[start : start + QUERIES_AT_ONCE, :width], q_ids[start : start + QUERIES_AT_ONCE], k)
                ]
                sizes = [len(x) for x, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(sum(sizes), row["block"])), pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(np.repeat(q_ids, sizes)),
                     pa.array(np.concatenate([x for x, _ in found])), pa.array(np.concatenate([x for _, x in found]))],
                    names=["block", "place", "query_id", "vec_id", "score"],
                )

    found = pairs.select("ids", "width", "values", "block", "q_ids", "q_width", "q_values").mapInArrow(
        search, "block long, place long, query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 10 best inner products among all embeddings for every hundredth one."""
    vectors = whole_vectors(table(spark, base, "embeddings"), "vec_id", "embedding")
    return top_inner_products(vectors.where("id % 100 = 0"), vectors)
