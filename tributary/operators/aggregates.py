"""Grouped aggregates. Spark splits each into a map-side partial and a final
phase, so a hot key is mostly combined before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_distinct_by(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Exact number of distinct non-null values of `col` per key (0 when all are null)."""
    return df.groupBy(*keys).agg(F.count_distinct(F.col(col)).alias(name))


def avg_by(df: DataFrame, keys: Sequence[str], col: str, name: str = "avg") -> DataFrame:
    """Mean of non-null values per key; null when a group has none."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, name: str = "sum") -> DataFrame:
    """Sum of non-null values per key."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def sum_where(df: DataFrame, col: str, predicate: Column | str, name: str = "total", count_name: str = "passing_rows") -> DataFrame:
    """One row: the sum of `col` over rows passing `predicate` (0.0 when none pass
    or all are null) and the number of passing rows. A null predicate fails."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    passing = F.coalesce(pred, F.lit(False))
    return df.agg(
        F.coalesce(F.sum(F.when(passing, F.col(col))), F.lit(0.0)).cast("double").alias(name),
        F.count(F.when(passing, F.lit(1))).alias(count_name),
    )


def count_and_exists(df: DataFrame) -> DataFrame:
    """One row: the number of rows and whether there are any."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", (F.col("rows") > 0).alias("exists"))


def collect_ordered(df: DataFrame, keys: Sequence[str], value: str, order: str, name: str) -> DataFrame:
    """Each key's values gathered into one list ordered by `order`, whatever the input order.

    The group's list is held by one task, so use it only where a group is
    bounded (a matrix column, a short history); never for an open-ended key.
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return df.groupBy(*keys).agg(F.transform(pairs, lambda s: s["v"]).alias(name))
