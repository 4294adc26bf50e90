"""Turn raw documents into packed training sequences.

Each stage works on all rows that the one before it kept, and its result is stored before the next starts:

1. language: leave out documents whose language can't be told
2. near copies: keep one document of each group whose fingerprints almost agree
3. benchmark: leave out documents that hold a benchmark passage, also a reworded one
4. secrets: replace keys, tokens and passwords in the texts
5. packing: place every document's tokens in sequences of equal length
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tributary.llm.common import stored, table
from tributary.llm.decontamination import without_benchmark_text
from tributary.llm.language_id import train_language_model, with_known_language
from tributary.llm.packing import pack
from tributary.llm.secret_scan import without_secrets
from tributary.llm.simhash import without_near_copies


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_known_language(docs, train_language_model(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_copies(docs)


def leave_out_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark_text(docs, table(spark, sf_dir, "benchmark"))


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", leave_out_benchmark),
    ("secrets", replace_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
