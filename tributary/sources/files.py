"""File sources: parquet tables, raw text lines (plain or gzip), exact CSV round
trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the parquet table `name` stored as `{base}/{name}.parquet`."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def table_glob(base: str, name: str) -> str:
    """A glob that matches exactly the parquet table `name` under `base`.

    File stream sources list a directory or a glob, never a bare file; a
    one-element `{...}` alternation works for both a file and a folder.
    """
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line as `value string`, splitting on newline only.

    A carriage return before the newline stays part of the line, so parsers can
    decide what to do with it. Files ending in `.gz` are decompressed by the
    codec that matches their extension (each gzip file is one task, since gzip
    cannot be split; compress in many parts for parallelism).
    """
    return spark.read.option("lineSep", "\n").text(path)


def write_lines(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a single string column as text lines, failing if `path` exists."""
    writer = df.write.mode("errorifexists").option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


# CSV options shared by writer and reader so that text survives a round trip
# exactly: no whitespace trimming, RFC 4180 quoting, null as an empty field and
# the empty string as "".
CSV_OPTIONS = {
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Spark's CSV reader turns a quoted empty field into `emptyValue` and then
# treats any value equal to `nullValue` as null, so "" and an empty field would
# both become null. Reading quoted empties as this marker and mapping it back
# keeps the two apart.
_EMPTY_MARKER = "\u0000"


def read_csv_exact(
    spark: SparkSession, path: str, header: bool = True, schema: str | None = None, quoted_line_breaks: bool = False
) -> DataFrame:
    """Read a CSV written with `CSV_OPTIONS`: an empty field is null, "" is the empty string.

    Without a schema every column is a string (no type inference). Large files are split over many tasks.
    With `quoted_line_breaks`, quoted fields may hold line breaks, and each file is read by one task.
    """
    reader = (
        spark.read.options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("inferSchema", "false")
        .option("multiLine", str(quoted_line_breaks).lower())
        .option("emptyValue", _EMPTY_MARKER)
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(
        *[
            (F.when(F.col(c) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(c)).alias(c) if c in string_cols else F.col(c))
            for c in df.columns
        ]
    )


def read_csv_strings(spark: SparkSession, path: str, header: bool = True, quoted_line_breaks: bool = False) -> DataFrame:
    """Read a CSV with every column as a string (no type inference)."""
    return read_csv_exact(spark, path, header=header, quoted_line_breaks=quoted_line_breaks)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a CSV with the round-trip options, failing if `path` exists."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("header", str(header).lower()).csv(path)
