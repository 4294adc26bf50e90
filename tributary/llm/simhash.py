"""SimHash near-duplicates through a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint of its word shingles; texts whose fingerprints differ in at most
`distance` bits are linked, and linked texts form groups.

The index works on distinct fingerprints, so exact copies cost nothing. An upper node is a masked bit
pattern shared by all fingerprints below it: the free bits are cut into `distance + 1` ranges, and two
fingerprints within the distance agree in at least one range, so they meet below the node that fixes it.
A node with too many fingerprints is cut again in the same way, which fixes ever more bits, so no task
ever holds an unbounded group and no link is lost. Inside a node, fingerprints are sorted by Gray rank,
neighbours share most bits, and runs of them are factored into patterns of their own: a whole run is
skipped once the differences that its shared bits add up to exceed the distance.

A null or empty text has fingerprint zero and is linked like any other. Repeated rows share a group.
A group is named by the smallest key in it; null keys are ignored for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import byte_words, stored, table, text_slices

BITS = 64
SHINGLE = 3
DISTANCE = 2
SEED = 42
#: Distinct fingerprints that one node joins inside a task; larger nodes are cut again.
NODE_LIMIT = 4096
#: Fingerprints next to each other in Gray order that share one pattern.
RUN = 64


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text: each bit is set if it is set in over half of the shingles' hashes."""
    words = byte_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-shingle]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())], dtype=">u8")
    set_bits = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bits take eight times the hashes' memory
        set_bits += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str | Column = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """`key` and the fingerprint of every row as a signed long `fp`."""
    narrow = docs.select((F.col(key) if isinstance(key, str) else key).alias("key"), F.col(text).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = np.array([fingerprint(t.as_py(), shingle) for t in part.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found.view(np.int64))], names=["key", "fp"])

    return narrow.mapInArrow(compute, narrow.select("key").schema.add("fp", "long"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray order, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_groups(codes: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """Distinct codes, and for each the smallest code of its group when codes within the distance are linked."""
    if len(codes) == 2:
        a, b = codes
        return np.stack([codes, np.full(2, min(a, b)) if np.bitwise_count(a ^ b) <= distance else codes])
    codes = codes[np.argsort(gray_rank(codes))]
    starts = np.arange(0, len(codes), RUN)
    common = np.bitwise_and.reduceat(codes, starts)
    shared = ~(np.bitwise_or.reduceat(codes, starts) ^ common)
    parent = np.arange(len(codes))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, start in enumerate(starts):
        near = i + np.flatnonzero(np.bitwise_count((common[i] ^ common[i:]) & shared[i] & shared[i:]) <= distance)
        others = (starts[near][:, None] + np.arange(RUN)).ravel()
        others = others[others < len(codes)]
        linked = np.bitwise_count(codes[start : start + RUN, None] ^ codes[others]) <= distance
        for row in range(len(linked)):
            own = root(start + row)
            theirs = np.unique(parent[others[linked[row]]])
            for other in theirs[theirs != own]:
                if (top := root(other)) != own:
                    parent[max(own, top)] = own = min(own, top)
    while (parent != parent[parent]).any():
        parent = parent[parent]
    smallest = np.full(len(codes), np.iinfo(np.uint64).max)
    np.minimum.at(smallest, parent, codes)
    return np.stack([codes, smallest[parent]])


def child_masks(mask: int, parts: int) -> list[int]:
    """The masks below a node: its free bits in `parts` even ranges, each fixed in turn."""
    free = [1 << b for b in range(BITS) if not mask >> b & 1]
    cuts = np.linspace(0, len(free), parts + 1).astype(int)
    return [mask | sum(free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(distinct: DataFrame, distance: int = DISTANCE, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links (a, b) between distinct fingerprints `fp` that connect exactly what lies within the distance."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [close_groups(x.values.to_numpy().view(np.uint64), distance) for x in batch.column("members")]
            a, b = np.concatenate(found, axis=1).view(np.int64) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    links, rows, masks = [], distinct.select("fp"), [0]
    while True:
        masks = sorted({m for mask in masks for m in child_masks(mask, distance + 1)})
        last = max(BITS - m.bit_count() for m in masks) <= 13  # so few free bits hold a few thousand patterns at most
        placed = rows.select("fp", F.explode(F.array([F.lit(_signed(m)) for m in masks])).alias("mask"))
        placed = placed.withColumn("pattern", F.col("fp").bitwiseAND(F.col("mask")))
        nodes = placed.groupBy("mask", "pattern").count().where("count > 1")
        crowded = nodes.where(F.col("count") > node_limit).select("mask", "pattern")
        more = [] if last else [r.mask for r in crowded.select("mask").distinct().collect()]
        if more:
            calm = placed.join(crowded, ["mask", "pattern"], "left_anti")
        else:
            calm = placed
        lists = calm.groupBy("mask", "pattern").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
        links.append(lists.select("members").mapInArrow(join, "a long, b long"))
        if not more:
            break
        rows = placed.join(crowded, ["mask", "pattern"], "left_semi").select("fp").distinct()
        masks = [m % (1 << BITS) for m in more]
    out = links[0]
    for x in links[1:]:
        out = out.union(x)
    return out.distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """For links (a, b) of longs: every linked `node` and the smallest node of its group as `root`.

    Alternates two steps that hang all larger neighbours, then all smaller ones, on the smallest
    neighbour, until nothing changes; each round is stored, and the rounds grow with the logarithm of
    the longest chain.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(least.select("u", F.col("m").alias("v")).union(small).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def fingerprint_groups(marked: DataFrame, key: str = "key", distance: int = DISTANCE) -> DataFrame:
    """For every distinct `fp` of the rows: the smallest key of its group, and the smallest fingerprint that has it."""
    distinct = marked.groupBy("fp").agg(F.min(key).alias("first"))
    groups = connected_groups(fingerprint_links(distinct, distance))
    members = distinct.join(groups, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    named = members.groupBy("root").agg(F.min(F.struct(F.col("first").isNull().alias("none"), "first", "fp")).alias("least"))
    return members.join(named, "root").select("fp", F.col("least.first").alias("component_id"), F.col("least.fp").alias("kept_fp"))


def document_fingerprint_groups(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Fingerprint of every document, and the smallest doc_id of the group of near copies that it belongs to."""
    marked = stored(fingerprints(docs), "fingerprints")
    return marked.join(fingerprint_groups(marked, distance=distance), "fp").select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", distance: int = DISTANCE) -> DataFrame:
    """One row of each group of near copies, with all columns: one that has the group's smallest key."""
    row = F.monotonically_increasing_id().alias("row")
    marked = stored(fingerprints(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]), text).select("*", row), "marked")
    narrow = marked.select("row", F.col(f"key.{key}").alias("key"), "fp")
    groups = fingerprint_groups(narrow, distance=distance)
    first = groups.where("fp = kept_fp").select("fp", F.col("component_id").alias("first"))
    # Only row numbers pass through the joins that pick a row, so the texts move once.
    kept = narrow.join(first, "fp").where(F.col("key").eqNullSafe(F.col("first"))).groupBy("fp").agg(F.min("row").alias("row"))
    return marked.join(kept.select("row"), "row", "left_semi").select("key.*")


def run_document_fingerprint_groups(spark: SparkSession, base: str) -> DataFrame:
    return document_fingerprint_groups(table(spark, base, "documents"))
