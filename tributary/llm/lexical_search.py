"""Ranked lexical search: the best documents for each query text, by exact integer scores.

A term is a run of ASCII letters and digits and any characters beyond ASCII, with A-Z in lower case. A
document's impact vector holds, for each query term in it, the term's weight times its saturated frequency.
Its inner product with a query's 0/1 vector is the score.

Each task orders its vectors by length and cuts them into buckets. A first round over only the longest
vectors of every task gives each query a score that its result must reach. Then, bucket by bucket:

- Cauchy-Schwarz skips a query once the bucket's greatest length can't reach that score;
- the greatest value of each coordinate in the bucket splits the query's terms: a vector that holds none of the
  leading ones can't reach the score, and one that does must still reach it with what the other terms could add;
- what is left is scored exactly, in 64-bit integers.

A bound equal to the score to reach never excludes a vector, so ties are settled by the document's key.

Texts that are null or hold no term take no part, on either side; without documents or queries the result is empty. Repeated
query rows are each answered, and repeated documents each take a rank. Keys are integers; a null key comes last among equals.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import stored, table, text_slices

#: Query text searched for in one pass over the documents. It bounds what every task holds of the queries.
BLOCK_BYTES = 4 << 20
#: Vectors of a bucket, and of the first round in each task.
BUCKET = 4096
FIRST = 512
NO_KEY = np.iinfo(np.int64).max
#: ASCII letters and digits, A-Z in lower case, and all bytes beyond ASCII; anything else separates terms.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

DOCUMENT_SEARCH_SQL = r"""
WITH words AS (
    SELECT doc_id AS id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
lengths AS (SELECT id, count(*) AS n FROM words GROUP BY id),
totals AS (SELECT count(*) AS docs, sum(n) AS terms FROM lengths),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
found AS (SELECT id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM found, totals GROUP BY term),
scores AS (
    SELECT item_id, id AS doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN found USING (term) JOIN lengths USING (id), totals GROUP BY item_id, id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split() if text else []


@dataclass
class Queries:
    """One block of queries: `ids` and the places of their distinct terms in `vocabulary`."""

    ids: list[int]
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    for block in range(count):
        vocabulary: dict[bytes, int] = {}
        ids, places = [], []
        for row in queries.where(F.pmod("q", F.lit(count)) == block).select("q", "text").toLocalIterator():
            if own := set(terms(row.text)):
                ids.append(row.q)
                places.append(np.array(sorted(vocabulary.setdefault(term, len(vocabulary)) for term in own)))
        if ids:
            yield Queries(ids, places, vocabulary)


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """id, number of terms, and the document's query terms with their frequencies; documents without any term are left out."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = sent.value
        for part in text_slices(batches, "text"):
            sizes, found, ends = [], [], [0]
            for text in part.column("text").to_pylist():
                words = terms(text)
                sizes.append(len(words))
                found += [(place[word], n) for word, n in Counter(words).items() if word in place]
                ends.append(len(found))
            flat = np.array(found, dtype=np.int64).reshape(-1, 2)
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(column)) for column in (flat[:, 0].astype(np.int32), flat[:, 1])]
            rows = pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), *lists], names=["id", "n", "terms", "tf"])
            yield rows.filter(pa.array(np.array(sizes) > 0))

    return docs.mapInArrow(count, "id bigint, n bigint, terms array<int>, tf array<bigint>")


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of all lists, and the row that each belongs to."""
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())


def _impact_vectors(counted: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """id, length and values by term; a value is the term's share in the document's score."""
    sent = counted.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array([50 + 50 * n * n_docs // n_terms for n in batch.column("n").to_pylist()], dtype=np.int64)
            at, _ = _lists(batch.column("terms"))
            tf, row = _lists(batch.column("tf"))
            values = sent.value[at] * (1_000_000_000 * tf // (1000 * tf + 20 * size[row]))
            length = np.sqrt(np.bincount(row, values.astype(np.float64) ** 2, batch.num_rows))
            lists = pa.ListArray.from_arrays(batch.column("terms").offsets, pa.array(values)) if batch.num_rows else pa.array([], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(length), batch.column("terms"), lists], names=["id", "length", "terms", "values"])

    return counted.where(F.size("terms") > 0).mapInArrow(weigh, "id bigint, length double, terms array<int>, values array<bigint>")


class _Bucket:
    """Vectors by row and by coordinate."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: int):
        self.keys = batch.column("id").fill_null(NO_KEY).to_numpy()
        self.lengths = batch.column("length").to_numpy()
        self.terms, self.rows = _lists(batch.column("terms"))
        self.values, _ = _lists(batch.column("values"))
        self.row_ends = np.concatenate([[0], np.cumsum(batch.column("terms").value_lengths().to_numpy())])
        order = np.argsort(self.terms, kind="stable")
        self.listed_rows, self.listed_values = self.rows[order], self.values[order]
        self.term_ends = np.concatenate([[0], np.cumsum(np.bincount(self.terms, minlength=vocabulary))])
        self.greatest = np.zeros(vocabulary, dtype=np.int64)
        np.maximum.at(self.greatest, self.terms, self.values)
        self.asked = np.zeros(vocabulary, dtype=bool)

    def search(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and exact scores of all vectors that may score `least` or more."""
        query = query[np.argsort(-self.greatest[query], kind="stable")]
        rest = np.cumsum(self.greatest[query][::-1])[::-1]  # what the terms from here on can add at most
        if rest[0] < least or rest[0] == 0:
            return self.keys[:0], self.values[:0]
        leading = int(np.count_nonzero(rest >= max(least, 1)))
        partial = np.zeros(len(self.keys), dtype=np.int64)
        for term in query[:leading]:
            listed = slice(self.term_ends[term], self.term_ends[term + 1])
            partial[self.listed_rows[listed]] += self.listed_values[listed]
        rows = np.flatnonzero(partial)
        if leading == len(query):
            return self.keys[rows], partial[rows]
        # The other terms add at most their greatest values, and by Cauchy-Schwarz no more than the rest of the vector allows.
        others = np.sqrt((len(query) - leading) * np.maximum(self.lengths[rows] ** 2 - partial[rows].astype(np.float64) ** 2 / leading, 0))
        rows = rows[partial[rows] + np.minimum(rest[leading], others * (1 + 1e-9) + 1) >= least]
        if not len(rows):
            return self.keys[:0], self.values[:0]
        self.asked[query] = True
        sizes = self.row_ends[rows + 1] - self.row_ends[rows]
        starts = np.cumsum(sizes) - sizes
        entries = np.arange(sizes.sum()) + np.repeat(self.row_ends[rows] - starts, sizes)
        scores = np.add.reduceat(np.where(self.asked[self.terms[entries]], self.values[entries], 0), starts)
        self.asked[query] = False
        return self.keys[rows], scores


def _search(vectors: DataFrame, queries: Queries, k: int, reach: np.ndarray, first_only: bool) -> DataFrame:
    """q, id, score: in each task, the best `k` vectors of each query that score `reach` or more."""
    sent = vectors.sparkSession.sparkContext.broadcast((queries.ids, queries.terms, len(queries.vocabulary), reach))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places, size, reach = sent.value
        least = reach.copy()
        widths = np.sqrt([len(query) for query in places])
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        for batch in batches:
            if first_only:
                batch = batch.slice(0, FIRST)
            open_queries = np.flatnonzero(widths * batch.column("length")[0].as_py() * (1 + 1e-9) >= least) if batch.num_rows else []
            if not len(open_queries):
                if batch.num_rows:
                    break  # all further vectors are shorter still
                continue
            for start in range(0, batch.num_rows, BUCKET):
                bucket = _Bucket(batch.slice(start, BUCKET), size)
                for i in np.flatnonzero(widths * bucket.lengths[0] * (1 + 1e-9) >= least):
                    keys, scores = bucket.search(places[i], least[i])
                    good = scores >= max(least[i], 1)
                    if not good.any():
                        continue
                    keys, scores = (np.concatenate(pair) for pair in zip(best[i], (keys[good], scores[good])))
                    top = np.lexsort((keys, -scores))[:k]
                    best[i] = keys[top], scores[top]
                    if len(top) == k:
                        least[i] = max(least[i], scores[top[-1]])
            if first_only:
                break
        keys, scores = (np.concatenate([pair[side] for pair in best]) for side in (0, 1))
        owners = np.repeat(np.array(ids, dtype=np.int64), [len(pair[0]) for pair in best])
        yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(keys, mask=keys == NO_KEY), pa.array(scores)], names=["q", "id", "score"])

    return vectors.sortWithinPartitions(F.desc("length")).mapInArrow(search, "q bigint, id bigint, score bigint")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("q").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_texts(
    docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """query_key, rank (from 1), key and score of the `k` best documents of every query."""
    spark = docs.sparkSession
    asked = stored(queries.select(F.monotonically_increasing_id().alias("q"), F.col(query_key).alias("query"), F.col(query_text).alias("text")), "queries")
    narrow = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    results = spark.createDataFrame([], "q bigint, id bigint, score bigint, rank int")
    for block in _blocks(asked):
        counted = stored(_count_terms(narrow, block.vocabulary), "query-terms")
        n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n_docs:
            break
        weights = np.zeros(len(block.vocabulary), dtype=np.int64)
        for row in counted.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
            weights[row.t] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
        vectors = _impact_vectors(counted, weights, n_docs, n_terms)
        reach = np.zeros(len(block.ids), dtype=np.int64)
        number = {q: i for i, q in enumerate(block.ids)}
        for row in _best(_search(vectors, block, k, reach, first_only=True), k).where(F.col("rank") == k).toLocalIterator():
            reach[number[row.q]] = row.score
        results = results.unionByName(_best(_search(vectors, block, k, reach, first_only=False), k))
    return results.join(asked.select("q", "query"), "q").select(F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score")


def run_benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The 50 best documents for every benchmark text."""
    return search_texts(table(spark, base, "documents"), table(spark, base, "benchmark"))
