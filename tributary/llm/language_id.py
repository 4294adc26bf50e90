"""Language identification from word frequencies, backing off to character n-grams.

A word that the model knows is scored by its log frequency in each language. An unseen word is
scored by its longest known character n-grams, from `MAX_GRAM` letters down to one. A text's
language is the one with the highest sum; its score is the softmax of the sums (0 to 1).

A null text, or one without letters, is `und` with score 0, and so is every text if the model has
learned nothing, as from an empty table. Ties go to the language first in alphabetical order. Repeated rows are predicted alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import remainder, stored, table, text_slices

UNDETERMINED = "und"
MAX_GRAM = 4
#: Labelled documents of each language that the model learns from, about: a classifier needs no more, however many there are.
TRAINING_ROWS = 20_000
#: A word or n-gram that a language's training documents hold less often is noise, and is not learned from it.
MIN_COUNT = 2
#: Words whose scores a task remembers before it starts afresh.
REMEMBERED = 300_000
#: Word characters but digits and underscores: letters, and a few other number signs such as fractions.
WORDS = re.compile(r"[^\W\d_]+")


def letter_runs(text: str) -> list[str]:
    words = WORDS.findall(text)
    if "".join(words).isalpha():
        return words
    return "".join(c if c.isalpha() else " " for c in text).split()


def _hashes(items: Iterator[str], count: int) -> np.ndarray:
    """Spark's `xxhash64` of each text."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(item.encode("utf-8", "surrogatepass"), 42) for item in items), np.uint64, count).view(np.int64)


@dataclass
class Scores:
    """Log frequencies of items by language, each less the item's highest, so that no single one outweighs many.

    `keys` holds the items' hashes in ascending order, `values` a row for each.
    """

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def learn(cls, counts: DataFrame, languages: list[str]) -> Scores:
        """From the counts `n` of each item's hash `key` in each language `l`: 16 bytes a row reach the driver."""
        place = F.create_map(*chain.from_iterable((F.lit(x), F.lit(i)) for i, x in enumerate(languages)))
        found = counts.select("key", place[F.col("l")].alias("l"), F.col("n").cast("float")).toArrow()
        keys, row = np.unique(found.column("key").to_numpy(), return_inverse=True)
        values = np.zeros((len(keys), len(languages)), dtype=np.float32)
        values[row, found.column("l").to_numpy()] = found.column("n").to_numpy()
        del found, row
        totals = values.sum(axis=0, dtype=np.float64) + 0.5 * len(keys)
        values += 0.5
        np.log(values, out=values)
        values -= np.log(totals).astype(np.float32)
        return cls(keys, values - values.max(axis=1, keepdims=True)) if len(keys) else cls(keys, values)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash whether it is known, and the row of `values` if so."""
        if not len(self.keys):
            return np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return self.keys[at] == hashes, at


@dataclass
class LanguageModel:
    languages: list[str]
    words: Scores
    grams: Scores

    def score(self, words: list[str]) -> np.ndarray:
        """One row per word: its own scores, or else the mean of its longest known n-grams, or zeros without any."""
        scores = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        known, at = self.words.find(_hashes(words, len(words)))
        scores[known] = self.words.values[at[known]]
        open_words = np.flatnonzero(~known)
        for n in range(MAX_GRAM, 0, -1):
            padded = [f"^{words[i]}$" for i in open_words]
            sizes = np.array([max(len(word) - n + 1, 0) for word in padded], dtype=np.int64)
            pieces = (word[i : i + n] for word in padded for i in range(len(word) - n + 1))
            known, at = self.grams.find(_hashes(pieces, sizes.sum()))
            owners = np.repeat(np.arange(len(padded)), sizes)[known]
            found = np.bincount(owners, minlength=len(padded))
            for language, column in enumerate(self.grams.values[at[known]].T):
                scores[open_words, language] = np.bincount(owners, column, len(padded)) / np.maximum(found, 1)
            open_words = open_words[found == 0]
        return scores


def train_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_rows: int = TRAINING_ROWS, min_count: int = MIN_COUNT,
) -> LanguageModel:
    """Learn from rows that have a text and a language; beyond `max_rows` of a language, from an even share of it chosen by a hash of the key."""
    usable = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")
    rows = {r.l: r["count"] for r in usable.groupBy("l").count().collect()}
    if large := {language: n for language, n in rows.items() if n > max_rows}:
        share = F.lit(1_000_000)
        for language, n in large.items():
            share = F.when(F.col("l") == language, int(1_000_000 * max_rows / n) or 1).otherwise(share)
        usable = usable.where(F.pmod(F.xxhash64("k"), F.lit(1_000_000)) < share)
    counted = stored(
        usable.select("l", F.explode(F.split(F.lower("t"), r"[^\p{L}]+")).alias("w")).where("w != ''").groupBy("l", "w").agg(F.count(F.lit(1)).alias("n")),
        "language-words",
    )
    languages = sorted(r.l for r in counted.select("l").distinct().collect())
    pieces = F.expr(f"""flatten(transform(sequence(1, {MAX_GRAM}), n ->
        transform(filter(sequence(1, length(w) + 2), i -> i + n <= length(w) + 3), i -> substring(concat('^', w, '$'), i, n))))""")
    grams = counted.select("l", "n", F.explode(pieces).alias("w")).groupBy("l", F.xxhash64("w").alias("key")).agg(F.sum("n").alias("n"))
    words = counted.select("l", F.xxhash64("w").alias("key"), "n")
    if not languages:
        nothing = Scores(np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
        return LanguageModel([], nothing, nothing)
    return LanguageModel(languages, *(Scores.learn(counts.where(F.col("n") >= min_count), languages) for counts in (words, grams)))


class _Scorer:
    """Sums of word scores; remembers each distinct word's score, up to a bound."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model.languages)), dtype=np.float32)

    def learn(self, words: set[str]) -> None:
        """Score new words, all in one go: a numpy call costs far more than a row."""
        start, end = len(self.rows), len(self.rows) + len(words)
        self.rows.update(zip(words, range(start, end)))
        if end > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros((end, self.scores.shape[1]), np.float32)])
        self.scores[start:end] = self.model.score(list(words))

    def predict(self, text: str | None) -> tuple[str, float]:
        words = letter_runs(text.lower()) if text else []
        if not self.model.languages or not words:
            return UNDETERMINED, 0.0
        if len(self.rows) > REMEMBERED:
            self.forget()
        if new := set(words).difference(self.rows):
            self.learn(new)
        sums = self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)
        best = int(sums.argmax())
        return self.model.languages[best], float(1 / np.exp(sums - sums[best]).sum())


def identify_languages(docs: DataFrame, model: LanguageModel, key: str | Column = "doc_id", text: str = "text") -> DataFrame:
    """`key` (a column, or a struct of several) with lang_pred and score for every row, from its whole text."""
    narrow = docs.select((F.col(key) if isinstance(key, str) else key).alias("key"), F.col(text).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(sent.value)
        for part in text_slices(batches, "text"):
            found = [scorer.predict(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=["key", "lang_pred", "score"],
            )

    schema = narrow.select("key").schema.add("lang_pred", "string").add("score", "double")
    return narrow.mapInArrow(predict, schema)


def with_known_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows, with all columns, whose language the model can tell."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(sent.value)
        for part in text_slices(batches, text):
            yield part.filter(pa.array([scorer.predict(t)[0] != UNDETERMINED for t in part.column(text).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    Documents whose key's crc32 leaves remainder 1 modulo 3 are held out: they can measure the accuracy.
    """
    model = train_language_model(docs.where(remainder("doc_id", 3) != 1))
    return identify_languages(docs, model).select(
        F.col("key").alias("doc_id"), (remainder("key", 3) == 1).alias("held_out"), "lang_pred", "score"
    )


def run_document_languages(spark: SparkSession, base: str) -> DataFrame:
    return document_languages(table(spark, base, "documents"))
