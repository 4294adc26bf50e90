"""Catalog tables: recreate typed tables, list a database, run SQL over them.

Tables are created as external tables at an explicit location, so dropping and
recreating one never deletes data files; a session with Hive support uses the
same calls against its metastore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def recreate_table(spark: SparkSession, name: str, columns: str, location: str, fmt: str = "parquet") -> None:
    """Drop `name` if present and create it with the given column DDL at `location`."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} LOCATION '{location}'")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables in a database."""
    return [t.name for t in spark.catalog.listTables(database)]


def fill_table(df: DataFrame, name: str) -> None:
    """Make `df` the whole content of a catalog table, matching columns by position."""
    df.write.insertInto(name, overwrite=True)
