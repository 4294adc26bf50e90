"""Token ids of whole texts in Parquet files that allow selective reads.

A file row is a document: its key, its number of tokens and its ids as a list column. Rows lie in
ascending key order; ids are written in 16 or 32 bits' worth of dictionary or delta encoding, row groups
and pages are kept small, and the page indexes that Parquet then holds let a reader fetch the tokens of a
few keys, or the counts alone, without touching the rest.

A null text counts as empty and holds the end id alone. Null keys come first; rows with equal keys lie
next to each other in the order of their text's hash. No rows give files without rows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tributary.llm.common import table, text_slices
from tributary.llm.tokens import encoder
from tributary.session import scratch_path

END_ID = 1
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 2000
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20)},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_tokens and ids of every row's whole text, ending with `end_id`; rows keep their order."""
    end = end_id.to_bytes(4, "little")
    narrow = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(tokenizer).encode
        for part in text_slices(batches, "text"):
            found = [to_ids(t.as_py()) + end for t in part.column("text")]
            sizes = np.array([len(x) // 4 for x in found])
            ids = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.frombuffer(b"".join(found), dtype="<i4"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), ids], names=["doc_id", "n_tokens", "ids"])

    return narrow.mapInArrow(encode, narrow.select("doc_id").schema.add("n_tokens", "long").add("ids", ArrayType(IntegerType())))


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, encoding: str = "dictionary",
    row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES,
) -> None:
    """Write `docs` (doc_id, text) to the new folder `path`, in ascending doc_id order across and within its files."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    tokenize(ordered, tokenizer, end_id).write.options(
        **ENCODINGS[encoding], **{
            "parquet.block.size": str(row_group_bytes), "parquet.page.size": str(page_bytes),
            "parquet.page.row.count.limit": str(PAGE_ROWS), "compression": "zstd",
        }
    ).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("doc_id long, n_tokens long, ids array<int>").parquet(path)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """For each document in the files: its place in the whole stream of ids, its length and its ids' crc32.

    Files are summed on their own; only one row a file is ordered in one task.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "file", "at")), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "file", "at", "n_tokens", "ids_crc32"],
            )

    rows = read_tokens(spark, path).select("doc_id", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"), "ids")
    found = rows.mapInArrow(check, "doc_id long, file string, at long, n_tokens long, ids_crc32 long")
    sizes = read_tokens(spark, path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("n"))
    before = sizes.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("at")) - F.col("n_tokens")
    return found.withColumn("within", within).join(before, "file").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write every document's ids to token files in the shared folder and report what the files hold."""
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer)
    return token_positions(docs.sparkSession, path)


def run_document_token_files(spark: SparkSession, base: str) -> DataFrame:
    return document_token_files(table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
