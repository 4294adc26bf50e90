"""Table writers with the guarantees the jobs need.

- `write_new`: write a folder that must not exist yet (fails rather than overwrite).
- `write_replacing_partitions`: overwrite only the partitions present in the
  data (dynamic partition overwrite), so a rerun of some days leaves the other
  days alone.
- `upsert_snapshot`: maintain a keyed table as immutable versions
  `version=N`; a merge writes version N+1 = rows of version N whose key is not
  in the input, plus the input rows. Reading picks the newest finished version, so
  readers never see a half-written table and the same merge twice is a no-op
  on content. Merges into one table must run one at a time (two concurrent
  merges would pick the same next version and the second would fail).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tributary.session import scratch_path


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write `df` to a new folder; fails if `path` already exists."""
    df.write.mode("errorifexists").format(fmt).save(path)


def write_replacing_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write partitioned parquet, replacing only the partitions present in `df`.

    A rebalance on the partition columns gathers each partition value into few
    tasks (few files per partition), and adaptive execution splits a value
    that is too large for one task, so a huge day never lands in one writer.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as parquet in the shared checkpoint folder and read it back.

    Later uses read the stored rows instead of repeating the work, also after
    an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _located(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def numbered_folders(spark: SparkSession, path: str, name: str) -> dict[int, bool]:
    """The subfolders `{name}=N` of `path` by number, and whether each was written to its end.

    Spark leaves a `_SUCCESS` file in a folder only when its whole write succeeded.
    """
    files, pattern = _located(spark, f"{path.rstrip('/')}/{name}=*")
    found = [str(status.getPath()) for status in files.globStatus(pattern) or []]
    return {int(folder.rsplit("=", 1)[1]): files.exists(_located(spark, f"{folder}/_SUCCESS")[1]) for folder in found}


def newest_finished(spark: SparkSession, path: str, name: str) -> str | None:
    """The subfolder `{name}=N` of greatest N that was written to its end."""
    finished = [n for n, done in numbered_folders(spark, path, name).items() if done]
    return f"{path.rstrip('/')}/{name}={max(finished)}" if finished else None


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for folders that the caller has written itself in the same run."""
    files, location = _located(spark, path)
    files.delete(location, True)


def read_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest finished version of a snapshot table, or None when it has none yet."""
    newest = newest_finished(spark, path, "version")
    if newest is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(newest)


def upsert_snapshot(spark: SparkSession, new_rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Merge `new_rows` into the keyed snapshot table at `path` and return the new version.

    `new_rows` must hold at most one row per key. Keys in the input replace
    their rows; other rows stay. A merge that failed half-way leaves an
    unfinished version, which readers and later merges pass over.
    """
    current = read_snapshot(spark, path, new_rows.schema)
    merged = new_rows if current is None else current.join(new_rows.select(*keys), list(keys), "left_anti").unionByName(new_rows)
    version = max(numbered_folders(spark, path, "version"), default=-1) + 1
    merged.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}")
    return read_snapshot(spark, path)
