"""Connector-backed tables addressed by a format name and options.

A Cassandra table, for example, is read with format
`org.apache.spark.sql.cassandra` and options {"keyspace": ..., "table": ...}
when that connector is on the classpath. Any other source with a DataFrame
connector works the same way, including plain file formats with a `path`.
Note that appending to a store keyed by primary key (as Cassandra is)
overwrites rows with the same key, while file formats keep both.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def read_external(spark: SparkSession, fmt: str, options: Mapping[str, str]) -> DataFrame:
    """Read a whole table from a connector."""
    return spark.read.format(fmt).options(**dict(options)).load()


def append_external(df: DataFrame, fmt: str, options: Mapping[str, str]) -> None:
    """Append rows to a connector table."""
    df.write.format(fmt).options(**dict(options)).mode("append").save()


def keyspace_options(keyspace: str, table: str) -> dict[str, str]:
    """Options naming a table inside a keyspace, as key-value stores expect."""
    return {"keyspace": keyspace, "table": table}
