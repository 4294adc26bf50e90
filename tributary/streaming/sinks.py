"""Streaming sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tributary.sources.sinks import newest_finished, numbered_folders, remove_folder


def stream_table(spark: SparkSession, path: str, schema=None, files_per_batch: int = 1) -> DataFrame:
    """Stream parquet files under `path` (a folder or glob), `files_per_batch` at a time."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def stream_text(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Stream text lines (`value string`) from files arriving under `path`."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("lineSep", "\n").text(path)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream text lines from a TCP socket (no replay: use only where loss on restart is acceptable)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def _start(writer: DataStreamWriter, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_complete_snapshots(result: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Run a complete-mode aggregation, writing each batch's full result to
    `{output_path}/epoch=N`. With `available_now` the query processes what is
    there and stops.

    A running query deletes what it has superseded, but for the result before
    the newest one, which readers may still hold.
    """
    out = output_path.rstrip("/")
    written: list[int] = []

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")
        written.append(epoch_id)
        while len(written) > 2:
            remove_folder(batch.sparkSession, f"{out}/epoch={written.pop(0)}")

    return _start(result.writeStream.outputMode("complete").foreachBatch(write_epoch), checkpoint_path, available_now)


def latest_snapshot(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest complete result that `start_complete_snapshots` has finished writing."""
    newest = newest_finished(spark, output_path, "epoch")
    if newest is None:
        raise FileNotFoundError(f"no finished result in {output_path}")
    return spark.read.parquet(newest)


def start_growing_counts(
    counts: DataFrame, keys: Sequence[str], count: str, least: int, output_path: str, checkpoint_path: str, available_now: bool = True,
    merge_every: int = 100,
) -> StreamingQuery:
    """Keep a table of all keys whose running `count` has reached `least`, while the stream runs.

    Each batch writes only the keys it has changed, to `{output_path}/batch=N`.
    A count never falls, so the greatest one written for a key is its newest,
    whatever was written twice after a restart. Every `merge_every` batches, the
    batch takes in all earlier ones, and those that this query wrote are deleted
    once the next merge has followed, when no reader needs them.
    """
    out = output_path.rstrip("/")
    written: list[int] = []
    merged: list[int] = []

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(count) >= least)
        merging = batch_id % merge_every == merge_every - 1
        if merging and (earlier := _finished_batches(spark, out, before=batch_id)):
            rows = _greatest(rows.unionByName(spark.read.schema(batch.schema).parquet(*earlier)), keys, count)
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        written.append(batch_id)
        if merging:
            for old in merged:
                remove_folder(spark, f"{out}/batch={old}")
            merged[:], written[:] = written[:-1], written[-1:]

    return _start(counts.writeStream.outputMode("update").foreachBatch(write_changes), checkpoint_path, available_now)


def _finished_batches(spark: SparkSession, output_path: str, before: int | None = None) -> list[str]:
    folders = numbered_folders(spark, output_path, "batch")
    return [f"{output_path}/batch={n}" for n, done in sorted(folders.items()) if done and (before is None or n < before)]


def _greatest(rows: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max(count).alias(count))


def read_growing_counts(spark: SparkSession, output_path: str, keys: Sequence[str], count: str) -> DataFrame:
    """The table kept by `start_growing_counts`, as far as its finished batches go."""
    return _greatest(spark.read.parquet(*_finished_batches(spark, output_path.rstrip("/"))), keys, count)


def start_append_parquet(result: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a parquet folder with the exactly-once file sink."""
    return _start(result.writeStream.outputMode("append").format("parquet").option("path", output_path), checkpoint_path, available_now)


def start_complete_console(result: DataFrame, checkpoint_path: str, rows: int = 20):
    """Print the complete result to the console after each batch (for watching a
    stream by hand; the printed rows pass through the driver)."""
    return (
        result.writeStream.outputMode("complete").format("console").option("numRows", rows)
        .option("truncate", "false").option("checkpointLocation", checkpoint_path).start()
    )
