"""Pack tokenised documents into training sequences by cutting-stock column generation.

A document is cut only where it fills a whole sequence; what remains has a length class. The histogram
of classes, whose size depends on the sequence length alone, goes to the driver, where a linear program
over patterns (which classes share a sequence) finds the fewest sequences. Patterns are generated as
needed: a knapsack over the current prices finds the pattern that would save most. The solution is
rounded down, and the documents, ranked within their class, fill the patterns' places in rank order.
What is left over, or could only be packed loosely, is laid end to end and cut at sequence borders, so
hardly any place stays empty, whatever the lengths are.

A null or empty text is the end id alone. Repeated rows are packed once each. No rows give no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import stored, table, text_slices
from tributary.llm.tokens import encoder

CAPACITY = 2048
END_ID = 1
#: Lengths are rounded up to multiples of this for the linear program.
GRAIN = 16
#: A pattern must fill this share of a sequence; looser ones are left to be laid end to end.
TIGHT = 0.99
PIECE = "part int, class int, rank long, doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long"


@dataclass
class Pattern:
    """How many pieces of each class share a sequence, and how many sequences use it."""

    pieces: dict[int, int]
    sequences: int


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The counts of items worth most within `room`, by dynamic programming over the room used."""
    worth, chosen = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.flatnonzero(sizes <= space)
        worth[space], chosen[space] = worth[space - 1], -1
        if len(fits):
            sums = prices[fits] + worth[space - sizes[fits]]
            best = sums.argmax()
            if sums[best] > worth[space] + 1e-12:
                worth[space], chosen[space] = sums[best], fits[best]
    counts, space = np.zeros(len(sizes)), room
    while space > 0:
        if chosen[space] < 0:
            space -= 1
        else:
            counts[chosen[space]] += 1
            space -= sizes[chosen[space]]
    return worth[room], counts


def solve_patterns(demand: dict[int, int], room: int, gap: float = 1e-4, max_rounds: int = 1500) -> list[Pattern]:
    """Patterns that cover the demand by class (its size in grains) with nearly the fewest sequences, rounded down.

    Stops when no new pattern can lower the linear program's optimum by more than the share `gap`.
    """
    sizes = np.array(sorted(demand))
    if not len(sizes):
        return []
    need = np.array([float(demand[s]) for s in sizes])
    columns = np.diag((room // sizes).astype(float))  # at first each class has sequences of its own
    inverse = np.diag(1 / columns.diagonal())
    used = inverse @ need
    for _ in range(max_rounds):
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, sizes, room)
        if worth <= 1 + gap:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratios.argmin())
        step = ratios[leaves]
        columns[:, leaves] = pattern
        used -= step * change
        used[leaves] = step
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    return [
        Pattern({int(s): int(n) for s, n in zip(sizes, columns[:, j]) if n}, int(used[j] + 1e-6))
        for j in range(len(sizes)) if used[j] >= 1 - 1e-6
    ]


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row a piece: full sequences and what remains of each document, with the piece's rank in its class within the task."""
    end = end_id.to_bytes(4, "little")
    narrow = docs.select("doc_id", "text")
    schema = PIECE.format(key=narrow.schema["doc_id"].dataType.simpleString()) + ", ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, part, seen = encoder(tokenizer).encode, TaskContext.get().partitionId(), Counter()
        for batch in text_slices(batches, "text"):
            rows, keys = [], []
            for i, text in enumerate(batch.column("text")):
                ids = to_ids(text.as_py()) + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    kind = -(-len(piece) // (4 * GRAIN))
                    keys.append(i)
                    rows.append((part, kind, seen[kind], at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
                    seen[kind] += 1
            part_, kind, rank, start, length, crc, total, piece = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part_, pa.int32()), pa.array(kind, pa.int32()), pa.array(rank, pa.int64()), batch.column("doc_id").take(pa.array(keys)),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc, total)), pa.array(piece, pa.binary())],
                names=["part", "class", "rank", "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
            )

    return narrow.mapInArrow(cut, schema)


def _places(patterns: list[Pattern]) -> dict[int, np.ndarray]:
    """By class: rows of (first rank, pieces a sequence, first sequence) in rank order, then one where its places end."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: Counter = Counter()
    first = 0
    for p in patterns:
        for kind, n in p.pieces.items():
            runs.setdefault(kind, []).append((taken[kind], n, first))
            taken[kind] += n * p.sequences
        first += p.sequences
    return {kind: np.array([*x, (taken[kind], 0, 0)]) for kind, x in runs.items()}


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Place every document's ids: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset; with `ids` on request."""
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id), "pieces")
    counts = pieces.groupBy("part", "class").agg(F.count("*").alias("n"))
    room = capacity // GRAIN
    demand = {min(r["class"], room): r.n for r in counts.groupBy("class").agg(F.sum("n").alias("n")).collect()}
    patterns = [p for p in solve_patterns(demand, room) if sum(k * n for k, n in p.pieces.items()) >= TIGHT * room]
    places, sequences = _places(patterns), sum(p.sequences for p in patterns)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, ranks = (batch.column(c).to_numpy() for c in ("class", "rank"))
            sequence = np.full(len(kinds), -1)
            for kind in np.unique(kinds):
                if (runs := places.get(int(kind))) is None:
                    continue
                rows = np.flatnonzero(kinds == kind)
                own = ranks[rows]
                run = runs[np.searchsorted(runs[:, 0], own, side="right") - 1]
                sequence[rows] = np.where(run[:, 1] > 0, run[:, 2] + (own - run[:, 0]) // np.maximum(run[:, 1], 1), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence)], names=[*batch.schema.names, "sequence_id"])

    before = F.sum("n").over(Window.partitionBy("class").orderBy("part")) - F.col("n")
    ranked = pieces.drop("ids").withColumn("own", F.col("rank")).join(counts.select("part", "class", before.alias("before")), ["part", "class"])
    ranked = ranked.withColumn("rank", F.col("own") + F.col("before")).drop("before")
    placed = stored(ranked.mapInArrow(place, ranked.select("*").schema.add("sequence_id", "long")), "placed")

    in_sequence = Window.partitionBy("sequence_id").orderBy("class", "rank")
    packed = placed.where("sequence_id >= 0").withColumn("offset", F.sum("length").over(in_sequence) - F.col("length"))
    loose = _end_to_end(placed.where("sequence_id < 0"), pieces, capacity, sequences)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if not with_ids:
        return packed.select(columns).union(loose.select(columns))
    packed = packed.join(pieces.select("part", "class", F.col("rank").alias("own"), "ids"), ["part", "class", "own"])
    return packed.select(*columns, "ids").union(loose.select(*columns, "ids"))


def _end_to_end(left: DataFrame, pieces: DataFrame, capacity: int, first: int) -> DataFrame:
    """Lay pieces end to end in sequences from `first` on, cutting those that cross a border."""
    sums = left.groupBy("part").agg(F.sum("length").alias("n"))
    before = sums.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # a row a task
    within = F.sum("length").over(Window.partitionBy("part").orderBy("class", "own")) - F.col("length")
    laid = left.drop("sequence_id").withColumn("within", within).join(before, "part").withColumn("at", F.col("before") + F.col("within"))
    # Places go by rank, so what is left of a class lies in its last tasks: only their ids are moved.
    last = {r["class"]: r.part for r in left.groupBy("class").agg(F.min("part").alias("part")).collect()}
    if last:
        pieces = pieces.where(F.col("part") >= F.create_map(*[F.lit(x) for pair in last.items() for x in pair])[F.col("class")])
    laid = laid.join(pieces.select("part", "class", F.col("rank").alias("own"), "ids"), ["part", "class", "own"])
    head = F.least("length", capacity - F.col("at") % capacity)
    parts = F.array(
        F.struct(F.lit(0).cast("long").alias("from"), head.alias("n")), F.struct(head.alias("from"), (F.col("length") - head).alias("n"))
    )
    cut = laid.withColumn("p", F.explode(parts)).where("p.n > 0")
    ids = F.expr("substring(ids, cast(4 * p.from + 1 as int), cast(4 * p.n as int))")
    return cut.select(
        "doc_id", (F.col("start") + F.col("p.from")).alias("start"), F.col("p.n").alias("length"), F.crc32(ids).alias("ids_crc32"), "doc_tokens",
        (F.floor((F.col("at") + F.col("p.from")) / capacity) + first).alias("sequence_id"),
        ((F.col("at") + F.col("p.from")) % capacity).alias("offset"), ids.alias("ids"),
    )


def run_packed_documents(spark: SparkSession, base: str) -> DataFrame:
    return pack(table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
