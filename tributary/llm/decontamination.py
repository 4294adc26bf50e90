"""Find benchmark passages in documents, also reworded ones, by latent semantic retrieval.

Passages are windows of `CELL`-word steps, as TF-IDF vectors over hashed words with weights counted over
all documents. A randomised singular value decomposition, computed by Spark tasks over the windows of all
documents and all benchmark items, gives the latent space. Every window of every document is compared
with the benchmark there; windows near an item are checked word by word: the longest common subsequence
must hold most of the item's words, and a reworded copy must also hold the item's answer, its last sentence.
Places with one of an item's rarest runs of words are checked in the same way, whatever their cosine: so a
verbatim copy is always found.

Documents are turned into hashed words once, and the later passes read those.

Windows whose weight lies mostly on words that no benchmark item has are skipped first: their cosine
with any item is below the threshold whatever the other words are. Null and empty texts match nothing,
and so does an item without words. Repeated rows and items are each reported.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import stored, table, text_slices

#: Hashed word features; the last one is for words without letters or digits.
TERMS = 1 << 15
RANK = 64
#: Words between the starts of neighbouring windows.
CELL = 16
#: For items of up to so many cells, windows start more often: the words between their starts.
STEPS = {1: 4, 2: 8}
#: All window starts are multiples of it.
STEP = min(STEPS.values())
#: Words in a run that leads to an item by itself, and the number of such runs that an item has.
RUN, RUNS = 5, 4
#: Benchmark text searched for at once; a larger benchmark is searched for in several passes.
BLOCK_BYTES = 4 << 20
#: Items that share one latent space, about: many more than its dimensions can't be told apart there.
BLOCK_ITEMS = 4 * RANK
COSINE = 0.7
#: Share of an item's words, in order, that makes a copy, and that makes a reworded copy if the answer is there too.
COPIED, REWORDED = 0.8, 0.6
#: Windows of the latent space's fit handled at once.
FIT_WINDOWS = 4096
#: Text, or kept features, that a task of the fit has, about, if it is too much for one task a core.
FIT_BYTES = 128 << 20
#: ASCII characters that are no part of a word's feature, once it is in lower case.
SIGNS = bytes(c for c in range(128) if not chr(c).isdigit() and not chr(c).islower())


def hash_word(word: bytes) -> int:
    return zlib.crc32(word) % (TERMS - 1)


def _terms_of(texts: pa.Array) -> list[np.ndarray]:
    """For each text its words' features: the hashes of their letters and digits. Kept features (`_kept_terms`) are taken as they are."""
    if pa.types.is_binary(texts.type):
        return [np.frombuffer(t.as_buffer(), np.uint16) if t.is_valid else np.zeros(0, np.uint16) for t in texts]
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = words.flatten().dictionary_encode()
    forms = coded.dictionary.cast(pa.binary()).to_pylist()
    plain = (form.translate(None, SIGNS) for form in forms)
    terms = np.fromiter((hash_word(word) if word else TERMS - 1 for word in plain), np.uint16, len(forms))
    real = np.fromiter(map(bool, forms), bool, len(forms))  # white space at an end of a text leaves an empty word there
    codes = coded.indices.to_numpy()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy())
    kept = np.concatenate([[0], np.cumsum(real[codes])])
    return np.split(terms[codes[real[codes]]], kept[ends[:-1]])


def _kept_terms(rows: DataFrame) -> DataFrame:
    """`key`, and in `text` the words' features, two bytes each."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            terms = pa.array([t.tobytes() for t in _terms_of(part.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("key"), terms], names=["key", "text"])

    return stored(rows.mapInArrow(turn, rows.select("key").schema.add("text", "binary")), "document-terms")


def word_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse frequency of every hashed word over all rows: the log of all words' number over its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TERMS, np.int64)
        for part in text_slices(batches, "text"):
            counts += np.bincount(np.concatenate(_terms_of(part.column("text"))), minlength=TERMS)
        terms = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int32()), pa.array(counts[terms])], names=["term", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(TERMS)
    counts[found["term"]] = found["n"]
    weights = np.log((counts.sum() + 1) / (counts + 1)).astype(np.float32)
    weights[-1] = 0
    return weights


def add_gram(out: np.ndarray, windows: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> None:
    """Add the Gram matrix of windows (a row of terms each), scaled to length one, times the basis to `out`.

    A word of weight zero, the last term, fills up short windows.
    """
    count, width = windows.shape
    ordered = np.sort(windows, axis=1)
    own = weights[ordered]
    fresh = np.ones(ordered.shape, bool)
    fresh[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    starts = np.flatnonzero(fresh)
    times = np.diff(starts, append=ordered.size)  # a term that is repeated in its window counts with its square
    squares = np.add.reduceat((own.ravel()[starts] * times) ** 2, np.searchsorted(starts, np.arange(count) * width))
    vectors = _weighted_sums(own, ordered, basis) / np.maximum(squares, 1e-18).astype(np.float32)[:, None]
    # The same for each term over its windows, with terms of about the same frequency together.
    order, counts = np.argsort(ordered, axis=None, kind="stable"), np.bincount(ordered.ravel(), minlength=len(out))
    first = np.cumsum(counts) - counts
    counts[weights == 0] = 0
    for size in 1 << np.arange(int(counts.max()).bit_length() + 1):
        met = np.flatnonzero((counts > size // 2) & (counts <= size))
        if len(met):
            inside = np.arange(size) < counts[met, None]
            places = order[np.where(inside, first[met, None] + np.arange(size), 0)]
            out[met] += _weighted_sums(np.where(inside, own.ravel()[places], 0), places // width, vectors)


def _weighted_sums(factors: np.ndarray, places: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each row of `places` the sum of these rows of `table`, times their factors."""
    out, some = np.empty((len(places), table.shape[1]), np.float32), 4096 // places.shape[1] + 1  # so many stay in the processor's cache
    for i in range(0, len(places), some):
        np.matmul(factors[i : i + some, None], table.take(places[i : i + some], axis=0, mode="clip"), out=out[i : i + some, None])
    return out


def _whole_windows(texts: list[np.ndarray], width: int) -> np.ndarray:
    """All words of the texts in rows of `width`; none holds words of two texts."""
    sizes = np.array([-(-len(t) // width) for t in texts], np.int64)
    out = np.full((int(sizes.sum()), width), TERMS - 1, np.uint16)
    for t, at in zip(texts, np.cumsum(sizes) - sizes):
        out.reshape(-1)[at * width : at * width + len(t)] = t
    return out


def _in_large_parts(texts: DataFrame) -> DataFrame:
    """The texts in few partitions: each of them returns a table as large as the latent space, however little text it has."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return texts.coalesce(max(texts.sparkSession.sparkContext.defaultParallelism, size // FIT_BYTES))


def latent_space(docs: DataFrame, items: list[np.ndarray], weights: np.ndarray, rank: int = RANK, text: str = "text") -> np.ndarray:
    """Leading right singular vectors (terms x rank) of all documents' windows and the items, by two passes of randomised iteration.

    Items are repeated so that they carry as much weight as the documents: their directions are the ones searched.
    """
    context, texts = docs.sparkSession.sparkContext, _in_large_parts(docs.select(F.col(text).alias("text")))

    def times(basis: np.ndarray) -> np.ndarray:
        sent = context.broadcast(basis)

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros_like(sent.value)
            for batch in text_slices(batches, "text"):
                windows = _whole_windows(_terms_of(batch.column("text")), 3 * CELL)
                for i in range(0, len(windows), FIT_WINDOWS):
                    add_gram(out, windows[i : i + FIT_WINDOWS], weights, sent.value)
            met = np.flatnonzero(out.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(list(out[met]), pa.list_(pa.float32()))], names=["term", "row"])

        each = texts.mapInArrow(part, "term int, row array<float>")
        summed = each.groupBy("term").agg(F.array(*[F.sum(F.col("row")[i]).cast("float") for i in range(rank)]).alias("row"))
        total, own = np.zeros((2, *basis.shape), np.float32)
        found = summed.toArrow()
        if found.num_rows:
            rows = found.column("row").combine_chunks()
            total[found.column("term").to_numpy()] = rows.values.to_numpy().reshape(-1, rank)
        for item in items:
            if len(item):
                add_gram(own, item[None], weights, basis)
        return total + own * max(np.linalg.norm(total) / max(np.linalg.norm(own), 1e-9), 1)

    basis = np.random.default_rng(5).standard_normal((TERMS, rank)).astype(np.float32)
    for _ in range(2):
        basis = np.linalg.qr(times(basis))[0].astype(np.float32)
    return basis


@dataclass
class Item:
    item_id: int
    words: list[int]
    answer: set[int]


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit a word of `a`."""
    at: dict[int, int] = {}
    for i, x in enumerate(a):
        at[x] = at.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        if hit := row & at.get(x, 0):
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _item(item_id: int, text: str) -> Item:
    sentences = [s for s in re.split(r"(?<=[.!?])\s+", text.strip()) if s]
    words, answer = _terms_of(pa.array([text, sentences[-1] if sentences else ""]))
    return Item(item_id, words.tolist(), set(answer.tolist()))


def _runs(terms: np.ndarray, n: int) -> np.ndarray:
    """A number for each run of `n` words."""
    codes = np.zeros(max(0, len(terms) - n + 1), np.uint64)
    for k in range(n):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + terms[k : k + len(codes)].astype(np.uint64) + np.uint64(1)
    return codes


def _rare_runs(items: list[Item], weights: np.ndarray) -> dict[int, dict[int, list[tuple[int, int]]]]:
    """By length and number of a run: the items that it leads to, and its place in each."""
    found: dict[int, dict[int, list[tuple[int, int]]]] = {}
    for i, x in enumerate(items):
        words = np.array(x.words, np.int32)
        n = min(RUN, len(words))
        rarity = np.convolve(weights[words], np.ones(n), "valid")
        codes = _runs(words, n)
        for at in np.argsort(-rarity, kind="stable")[:RUNS]:
            found.setdefault(n, {}).setdefault(int(codes[at]), []).append((i, int(at)))
    return found


def _search(docs: DataFrame, items: list[Item], weights: np.ndarray, text: str) -> DataFrame:
    basis = latent_space(docs, [np.array(x.words, np.int32) for x in items], weights, text=text)
    projected = basis * weights[:, None]
    own = np.zeros(TERMS, np.float32)
    own[[t for x in items for t in x.words]] = 1
    targets = np.stack([projected[x.words].sum(axis=0) for x in items])
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)
    scales: dict[int, list[int]] = {}
    for i, x in enumerate(items):
        scales.setdefault(-(-len(x.words) // CELL), []).append(i)
    sent = docs.sparkSession.sparkContext.broadcast((items, weights**2, projected, own, targets, scales, _rare_runs(items, weights)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, squares, projected, own, targets, scales, runs = sent.value
        owned, present, sought = squares * own, np.zeros(TERMS, bool), [np.array(x.words) for x in items]
        runs = {n: (np.array(sorted(codes), np.uint64), codes) for n, codes in runs.items()}
        for part in text_slices(batches, "text"):
            found, rows = [], []
            texts = _terms_of(part.column("text"))
            cells = [-(-len(t) // CELL) + 1 for t in texts]  # the last one is empty: no window reaches the next text
            first = np.concatenate([[0], np.cumsum(cells)])
            terms = np.full(int(first[-1] + 1) * CELL, TERMS - 1, np.uint16)
            for t, at in zip(texts, first):
                terms[at * CELL : at * CELL + len(t)] = t
            row_of = np.repeat(np.arange(len(texts)), cells)
            row_of[first[1:] - 1] = -1

            def check(row: int, number: int, begin: int, end: int, cosine: float) -> None:
                item, begin = items[number], max(0, begin)
                region = texts[row][begin:end]
                present[region] = True
                shared = np.count_nonzero(present[sought[number]])
                present[region] = False
                if shared < REWORDED * len(item.words):
                    return
                share = common_subsequence(item.words, region.tolist()) / len(item.words)
                if share >= COPIED or share >= REWORDED and len(item.answer.intersection(region.tolist())) >= 0.8 * len(item.answer):
                    rows.append(row)
                    found.append((item.item_id, begin, share, cosine))

            for n, (codes, members) in runs.items():
                met = _runs(terms, n)
                places = np.flatnonzero(codes[np.minimum(np.searchsorted(codes, met), len(codes) - 1)] == met)
                for place in places:
                    if (row := int(row_of[place // CELL])) >= 0:
                        for number, offset in members[int(met[place])]:
                            begin, size = int(place - first[row] * CELL) - offset, len(items[number].words)
                            vector = projected[texts[row][max(0, begin) : begin + size]].sum(axis=0)
                            check(row, number, begin - CELL, begin + size + CELL, float(vector @ targets[number] / max(np.linalg.norm(vector), 1e-9)))

            parts = [x[terms].reshape(-1, STEP) @ np.ones(STEP, np.float32) for x in (owned, squares)]
            for width, members in scales.items():
                for shift in range(0, CELL, STEPS.get(width, CELL)):
                    moved = terms[shift : shift + len(row_of) * CELL]
                    inside = np.zeros((2, len(row_of)), np.float32)
                    for i, x in enumerate(parts):
                        each = x[shift // STEP :][: len(moved) // STEP].reshape(-1, CELL // STEP) @ np.ones(CELL // STEP, np.float32)
                        for k in range(min(width, len(each))):
                            inside[i, : len(each) - k] += np.where(row_of[k:] == row_of[: len(each) - k], each[k:], 0)
                    starts = np.flatnonzero((inside[0] >= COSINE**2 * inside[1] * (1 - 1e-5)) & (inside[1] > 0) & (row_of >= 0))
                    for some in np.array_split(starts, len(starts) // 4096 + 1):
                        vectors = np.zeros((len(some), targets.shape[1]), np.float32)
                        for k in range(width):
                            at = np.minimum(some + k, len(row_of) - 1)
                            words = moved[at[:, None] * CELL + np.arange(CELL)]
                            inner = np.repeat((row_of[at] == row_of[some])[:, None], CELL, axis=1)  # a window ends with its text
                            vectors += _weighted_sums(inner.astype(np.float32), words, projected)
                        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                        cosines = vectors @ targets[members].T
                        for i, j in zip(*np.nonzero(cosines >= COSINE)):
                            row = int(row_of[some[i]])
                            begin = (int(some[i]) - int(first[row])) * CELL + shift
                            check(row, members[j], begin - CELL, begin + (width + 1) * CELL, float(cosines[i, j]))
            item_id, word, share, cosine = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(rows, pa.int64())), pa.array(item_id, pa.int64()), pa.array(word, pa.int64()), pa.array(share, pa.float64()), pa.array(cosine, pa.float64())],
                names=["key", "item_id", "word", "common", "cosine"],
            )

    schema = docs.select("key").schema.add("item_id", "long").add("word", "long").add("common", "double").add("cosine", "double")
    return docs.select("key", "text").mapInArrow(search, schema)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, key: str | Column = "doc_id", text: str = "text") -> DataFrame:
    """Places where a row holds a benchmark item: key, item_id, word (where the region starts), share of the item in common, cosine."""
    rows = docs.select((F.col(key) if isinstance(key, str) else key).alias("key"), F.col(text).alias("text"))
    asked = benchmark.select("item_id", "text").where(r"text rlike '\\w'")
    size = asked.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("items")).first()
    blocks = max((size.bytes or 0) // BLOCK_BYTES, size["items"] // BLOCK_ITEMS) + 1
    rows = _kept_terms(rows)
    weights, out = word_weights(rows), None
    for block in range(blocks):
        items = [_item(r.item_id, r.text) for r in asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        if items:
            found = _search(rows, items, weights, "text")
            out = found if out is None else out.union(found)
    return out if out is not None else rows.limit(0).selectExpr("key", "0L item_id", "0L word", "0D common", "0D cosine")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each benchmark item that a document holds, once, with its best match."""
    found = find_benchmark_text(docs, benchmark)
    return found.groupBy(F.col("key").alias("doc_id"), "item_id").agg(F.max("common").alias("common"), F.max("cosine").alias("cosine"), F.min("word").alias("word"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows, with all columns, that hold no benchmark item."""
    hashed = docs.withColumn("__text", F.xxhash64(text))
    found = find_benchmark_text(hashed, benchmark, "__text", text).select(F.col("key").alias("__text")).distinct()
    return hashed.join(found, "__text", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def run_contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    return contaminated_documents(table(spark, base, "documents"), table(spark, base, "benchmark"))
