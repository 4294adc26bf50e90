"""Score texts with a hashed maximum-entropy language model whose softmax is factored by word class.

A word is reached through four choices among 16 each: first its class, which its ending gives, then ever
smaller groups within the class, which its hash gives. Each choice is a softmax that starts from the words'
counts and adds the weights of hashed features: the word before, the one before that with one skipped, and
both together, each crossed with the group reached so far. So the words before decide the class and also the
word within it. Words that share a last group split it by their counts. Without any weights the model is the
smoothed word counts themselves.

The weights are fitted by gradient steps over all training documents. Spark tasks add up what was seen and
what the model expected, a tree of tasks adds up their tables, and each weight moves by the difference
against its own counts. Before the first step the expected shares depend on the group alone, so counting is
enough there. The table of weights grows with the vocabulary, up to `MAX_ROWS`. Words are taken in the order
of their groups, and neighbouring groups have their weights close together: so a task works on a small part of
the table at a time, which stays in the processor's cache. Word counts are exact: documents are
kept in blocks of numbered words, each block asks for the counts of its distinct words once, and the
answers come from buckets of the vocabulary, so no task holds the whole of it.

Words lie between ASCII white space, with A-Z in lower case; each text ends with one end token. Documents
whose key's crc32 is divisible by 10 are held out. A null or empty text is the end token alone. Without
training documents every count is zero and every word is as likely as any other. No rows give none, and
repeated rows each have their score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import remainder, stored, table, text_slices

#: Choices that lead to a word, and the number of groups in each; the first is the word's class.
CHOICES, GROUPS = 4, 16
LEAVES = GROUPS**CHOICES
#: Most rows of weights (one for a feature in a group): 16 MB that every task holds.
MAX_ROWS = 1 << 18
#: Rows that neighbouring groups share, at least: enough to keep their features apart, few enough for a cache.
STRETCH = 1 << 13
#: Training words whose gradients one task adds up before it sends them, about.
TASK_WORDS = 1 << 24
#: Tables that one task of the tree adds up, at most.
FAN_IN = 32
#: Words in a block, about; a task needs some 100 bytes for each.
BLOCK_WORDS = 1 << 19
#: Distinct words of all blocks that one bucket of the vocabulary answers for, about.
BUCKET_WORDS = 2_000_000
#: Words counted at once before the first step.
COUNTED = 1 << 18
SLICES = 8
STEPS = 2
#: Added to a weight's counts, so that what was seen once or twice moves it less.
CAUTION = 1.0
SMOOTHING = 0.1
END = b""
#: Odd numbers that spread hashes.
SPREAD, CROSS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _pack(values: np.ndarray) -> pa.Array:
    return pa.array([values.tobytes()], pa.binary())


def _tokens(texts: pa.Array) -> pa.Array:
    """Each text's words between ASCII white space, with A-Z in lower case, and an empty one as its end."""
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(texts))  # before the cast: lowering a cast slice reads the wrong bytes
    plain = pc.fill_null(plain.cast(pa.large_string()), "")
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(plain, ""), plain, pc.binary_join_element_wise(plain, *pa.array(["", " "], pa.large_string()))))


def number_words(docs: DataFrame) -> DataFrame:
    """Blocks of documents (key, text, held_out): their words as numbers, and the hash and ending of each distinct word."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        keys, held, words, sizes = [], [], [], []

        def block() -> pa.RecordBatch:
            numbered = pa.concat_arrays(words).dictionary_encode()
            forms = numbered.dictionary.cast(pa.large_binary()).to_pylist()
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in forms], np.uint64)
            endings = np.array([zlib.crc32(w[-2:]) % GROUPS for w in forms], np.uint8)
            all_keys = pa.concat_arrays(keys)
            columns = [pa.array([part << 32 | made], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(all_keys)], pa.int32()), all_keys),
                       _pack(np.concatenate(held)), _pack(np.concatenate(sizes)), _pack(numbered.indices.to_numpy().astype(np.uint32)), _pack(hashes), _pack(endings), pa.array([len(forms)], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["block", "keys", "held", "sizes", "words", "hashes", "endings", "distinct"])

        for batch in text_slices(batches, "text"):
            keys.append(batch.column("key"))
            held.append(batch.column("held_out").to_numpy(zero_copy_only=False).astype(np.uint8))
            tokens = _tokens(batch.column("text"))
            words.append(tokens.flatten())
            sizes.append(np.diff(tokens.offsets).astype(np.int64))
            if sum(map(len, words)) >= BLOCK_WORDS:
                yield block()
                made += 1
                keys, held, words, sizes = [], [], [], []
        if keys:
            yield block()

    key = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text", "held_out").mapInArrow(
        number, f"block long, keys array<{key}>, held binary, sizes binary, words binary, hashes binary, endings binary, distinct long"
    )


def _array(row: dict, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(row[name], kind)


@contextmanager
def single_rows(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand rows to Python one by one: a block takes megabytes, and a task's usual batch would hold all of its blocks."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One block after the other: a batch may hold many."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _leaves(row: dict) -> np.ndarray:
    """The last group of each distinct word of a block: the digits of its number are the choices that lead there."""
    inner = LEAVES // GROUPS
    return _array(row, "endings", np.uint8).astype(np.int64) * inner + (_array(row, "hashes", np.uint64) % np.uint64(inner)).astype(np.int64)


def _training(row: dict) -> np.ndarray:
    """Which words of a block belong to training documents."""
    return np.repeat(_array(row, "held", np.uint8) == 0, _array(row, "sizes", np.int64))


def word_counts(blocks: DataFrame) -> DataFrame:
    """For each block and bucket the training counts of the block's words; a row with block -1 sums up the bucket."""
    buckets = int((blocks.agg(F.sum("distinct")).first()[0] or 0) // BUCKET_WORDS) + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(batches):
            hashes, endings = _array(row, "hashes", np.uint64), _array(row, "endings", np.uint8)
            own = np.bincount(_array(row, "words", np.uint32)[_training(row)], minlength=len(hashes))
            for b in range(buckets):
                mine = hashes % np.uint64(buckets) == b
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b], pa.int32()), pa.array([row["block"]], pa.int64()), _pack(hashes[mine]), _pack(own[mine]), _pack(endings[mine])],
                    names=["bucket", "block", "hashes", "own", "endings"],
                )

    def answer(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        hashes, first, at = np.unique(np.concatenate([_array(r, "hashes", np.uint64) for r in rows]), return_index=True, return_inverse=True)
        endings = np.concatenate([_array(r, "endings", np.uint8) for r in rows])[first]
        counts = np.bincount(at, np.concatenate([_array(r, "own", np.int64) for r in rows]), len(hashes)).astype(np.int64)
        ends = np.cumsum([0] + [len(r["hashes"]) // 8 for r in rows])
        leaves = _leaves({"endings": endings, "hashes": hashes})
        sums = [np.bincount(leaves, w, LEAVES).astype(np.int64) for w in (counts, counts > 0)]
        out = {"bucket": [rows[0]["bucket"]] * (len(rows) + 1), "block": [*(r["block"] for r in rows), -1],
               "counts": [*(counts[at[a:b]].tobytes() for a, b in zip(ends, ends[1:])), b""],
               "words": [None] * len(rows) + [sums[0]], "distinct": [None] * len(rows) + [sums[1]]}
        return pa.table(out, schema=pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("counts", pa.binary()), ("words", pa.list_(pa.int64())), ("distinct", pa.list_(pa.int64()))]))

    asked = blocks.select("block", "held", "sizes", "words", "hashes", "endings").mapInArrow(ask, "bucket int, block long, hashes binary, own binary, endings binary")
    schema = "bucket int, block long, counts binary, words array<long>, distinct array<long>"
    return asked.groupBy("bucket").applyInArrow(answer, schema)


class Vocabulary:
    """Training words by last group: their number, their distinct forms and the share of each choice."""

    def __init__(self, counts: DataFrame):
        words, distinct = np.zeros((2, LEAVES))
        for name, into in (("words", words), ("distinct", distinct)):
            each = counts.where("block = -1").select(F.posexplode(name).alias("leaf", "n")).where("n > 0")
            sums = each.groupBy("leaf").agg(F.sum("n").alias("n")).toArrow()
            into[sums["leaf"].to_numpy()] = sums["n"].to_numpy()
        self.total, self.distinct = int(words.sum()), int(distinct.sum())
        room = words + SMOOTHING * distinct
        room[0] += SMOOTHING  # for all words that training lacks
        self.room = np.log10(np.maximum(room, 1e-9))
        self.choices = []
        for depth in range(CHOICES):
            groups = np.maximum(room.reshape(GROUPS ** (depth + 1), -1).sum(axis=1).reshape(-1, GROUPS), 1e-9)
            self.choices.append(np.log(groups / groups.sum(axis=1, keepdims=True)).astype(np.float32))

    def rows(self) -> int:
        """Rows of weights: a power of two, four for each distinct word."""
        return min(MAX_ROWS, 1 << (4 * self.distinct + 1023).bit_length())


def _features(row: dict) -> np.ndarray:
    """Hashes of what stands before each word of a block: the last word, the one before it, and both; texts begin after end tokens."""
    own, sizes = _array(row, "hashes", np.uint64)[_array(row, "words", np.uint32)], _array(row, "sizes", np.int64)
    starts = np.cumsum(sizes) - sizes
    one, two = np.roll(own, 1), np.roll(own, 2)
    one[starts] = two[starts] = two[starts[sizes > 1] + 1] = np.uint64(xxhash.xxh64_intdigest(END))
    return np.stack([one * np.uint64(3), (two * SPREAD ^ two >> np.uint64(29)) * np.uint64(5), (one * SPREAD + two) * SPREAD * np.uint64(7)])


def _by_group(leaves: np.ndarray) -> np.ndarray:
    """The order of words by their last group."""
    return np.argsort(leaves.astype(np.uint16), kind="stable")


def _stretches(size: int, depth: int) -> int:
    """Equal parts of a table of `size` rows that the groups of a depth are dealt over, in their order."""
    return min(GROUPS**depth, max(1, size // STRETCH))


def _steps_to(size: int, leaves: np.ndarray, features: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each choice on the way to the words: the group reached so far, the one taken from there, and the features' rows."""
    for depth in range(CHOICES):
        rest, stretches = GROUPS ** (CHOICES - depth - 1), _stretches(size, depth)
        node, taken = leaves // (rest * GROUPS), leaves // rest % GROUPS
        length = size // stretches
        codes = (features ^ (node + GROUPS**depth).astype(np.uint64) * CROSS) * SPREAD >> np.uint64(65 - length.bit_length())
        yield node, taken, codes.view(np.int64) + node // (GROUPS**depth // stretches) * length


def choose(weights: np.ndarray, choices: list[np.ndarray], leaves: np.ndarray, features: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each choice on the way to the words: the features' rows, every group's share and the log of the taken one's."""
    for start, (node, taken, rows) in zip(choices, _steps_to(len(weights), leaves, features)):
        logits = start.take(node, axis=0)
        for column in rows:
            logits += weights.take(column, axis=0)
        own = logits.ravel()[np.arange(0, logits.size, GROUPS) + taken]
        shares = np.exp(logits, out=logits)
        total = np.einsum("ij->i", shares)
        shares /= total[:, None]
        yield rows, shares, own - np.log(total)


def _pieces(size: int, step: int = 1 << 13) -> list[slice]:
    return [slice(i, i + step) for i in range(0, size, step)]


def add_counts(seen: np.ndarray, expected: np.ndarray, choices: list[np.ndarray], leaves: np.ndarray, features: np.ndarray) -> None:
    """Add what was seen, and what a model without weights expects, for words in the order of their groups."""
    size = len(seen)
    for depth, (start, (node, taken, rows)) in enumerate(zip(choices, _steps_to(size, leaves, features))):
        stretches = _stretches(size, depth)
        groups, length = GROUPS**depth // stretches, size // stretches
        ends = np.searchsorted(node, np.arange(stretches + 1) * groups)
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            if a < b:
                own, part = rows[:, a:b] - i * length, slice(i * length, (i + 1) * length)
                seen[part] += np.bincount((own * GROUPS + taken[a:b]).ravel(), minlength=length * GROUPS).reshape(length, GROUPS)
                met = np.bincount(((node[a:b] - i * groups) * length + own).ravel(), minlength=groups * length).reshape(groups, length)
                expected[part] += met.T.astype(np.float32) @ np.exp(start[i * groups : (i + 1) * groups])


def add_expected(expected: np.ndarray, weights: np.ndarray, choices: list[np.ndarray], leaves: np.ndarray, features: np.ndarray) -> None:
    """Add what the model expects for words in the order of their groups."""
    pairs = expected.ravel().view(np.complex64)  # numpy adds two numbers at once as a complex one
    places = np.arange(GROUPS // 2)
    for piece in _pieces(len(leaves)):
        for rows, shares, _ in choose(weights, choices, leaves[piece], features[:, piece]):
            for column in rows * len(places):
                np.add.at(pairs, (column[:, None] + places).ravel(), shares.ravel().view(np.complex64))


def _pack_sums(sums: np.ndarray) -> pa.Array:
    """Sums as half-precision roots: a quarter of the room of two floats, and exact to a thousandth up to four billion."""
    return _pack(np.sqrt(sums).astype(np.float16))


def _unpack_sums(packed: bytes | pa.Buffer) -> np.ndarray:
    return np.square(np.frombuffer(packed, np.float16).astype(np.float32))


def _add_up(tables: DataFrame, tasks: int) -> DataFrame:
    """Sum of the tables of all tasks, slice by slice; no task adds up more than `FAN_IN` of them."""

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.float32)
        for batch in parts:
            for x in batch.column("counts"):
                total = total + _unpack_sums(x.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([k.as_py()], pa.int32()) for k in key] + [_pack_sums(total)], names=["slice", "task", "counts"])

    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        tables = tables.withColumn("task", F.col("task") % tasks).groupBy("slice", "task").applyInArrow(add, tables.schema)
    return tables


def _own(values: np.ndarray) -> np.ndarray:
    """The same numbers with numpy's own type object: arrays that were sent lack it, and adding them up takes ten times as long."""
    return values.view(np.float32)


def train(blocks: DataFrame, vocabulary: Vocabulary, steps: int = STEPS) -> np.ndarray:
    """Weights (rows x groups) fitted to the training words of all blocks."""
    context = blocks.sparkSession.sparkContext
    tasks = max(context.defaultParallelism, vocabulary.total // TASK_WORDS + 1)
    parts = blocks.select("held", "sizes", "words", "hashes", "endings").coalesce(tasks)
    weights, choices, seen = np.zeros((vocabulary.rows(), GROUPS), np.float32), vocabulary.choices, None
    for step in range(steps):
        sent = context.broadcast(weights)

        def compare(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent, first: bool = step == 0) -> Iterator[pa.RecordBatch]:
            weights, starts = _own(sent.value), [_own(x) for x in choices]
            sums = np.zeros((1 + first, *weights.shape), np.float32)
            for row in _blocks(batches):
                mine = np.flatnonzero(_training(row))
                leaves = _leaves(row)[_array(row, "words", np.uint32)[mine]]
                order = _by_group(leaves)
                leaves, features = leaves[order], _features(row)[:, mine[order]]
                if first:
                    for piece in _pieces(len(leaves), COUNTED):
                        add_counts(*sums, starts, leaves[piece], features[:, piece])
                else:
                    add_expected(sums[0], weights, starts, leaves, features)
            for i, part in enumerate(np.split(sums, SLICES, axis=1)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i], pa.int32()), pa.array([TaskContext.get().partitionId()], pa.int32()), _pack_sums(part)], names=["slice", "task", "counts"]
                )

        summed = sorted(_add_up(parts.mapInArrow(compare, "slice int, task int, counts binary"), tasks).collect())  # one piece of the table a slice
        if summed:
            *first, expected = np.concatenate([_unpack_sums(r.counts).reshape(-1, len(weights) // SLICES, GROUPS) for r in summed], axis=1)
            seen = first[0] if first else seen
            weights = weights + (seen - expected) / ((seen + expected) / 2 + np.float32(CAUTION)) / np.float32(steps**0.5)
        sent.unpersist()
    return weights


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under the model (score) and under smoothed word counts (base_score)."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), (remainder(key, 10) == 0).alias("held_out"))
    kind = rows.schema["key"].dataType.simpleString()
    blocks = stored(number_words(rows), "numbered-words")
    with single_rows(docs.sparkSession):
        counts = stored(word_counts(blocks), "word-counts")
    vocabulary = Vocabulary(counts)
    with single_rows(docs.sparkSession):
        sent = docs.sparkSession.sparkContext.broadcast(train(blocks, vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, choices = _own(sent.value), [_own(x) for x in vocabulary.choices]
        everything = np.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1))
        for batch in batches:
            for i, row in enumerate(_blocks([batch.drop_columns(["keys"])])):
                hashes, numbers = _array(row, "hashes", np.uint64), _array(row, "words", np.uint32)
                found = np.zeros(len(hashes))
                for part in row["answers"]:
                    found[hashes % np.uint64(len(row["answers"])) == part["bucket"]] = np.frombuffer(part["counts"], np.int64)
                leaves = np.where(found > 0, _leaves(row), 0)
                logs = np.log10(found + SMOOTHING)
                scores, features = (logs - vocabulary.room[leaves])[numbers], _features(row)
                order = _by_group(leaves[numbers])
                for piece in _pieces(len(numbers)):
                    some = order[piece]
                    scores[some] += sum(x[-1] for x in choose(weights, choices, leaves[numbers[some]], features[:, some])) / np.log(10)
                sizes = _array(row, "sizes", np.int64)
                starts = np.cumsum(sizes) - sizes
                total = [np.add.reduceat(x, starts) for x in (found[numbers] > 0, logs[numbers] - everything, scores)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[i].values, pa.array(_array(row, "held", np.uint8) == 1), pa.array(sizes), pa.array(total[0].astype(np.int64)),
                     pa.array(np.full(len(sizes), vocabulary.total)), pa.array(total[1]), pa.array(total[2].astype(np.float64))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    answers = counts.where("block >= 0").groupBy("block").agg(F.collect_list(F.struct("bucket", "counts")).alias("answers"))
    scored = blocks.join(answers, "block").select("keys", "held", "sizes", "words", "hashes", "endings", "answers").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    with single_rows(docs.sparkSession):
        return stored(scored, "document-scores")


def run_document_scores(spark: SparkSession, base: str) -> DataFrame:
    return score_documents(table(spark, base, "documents"))
