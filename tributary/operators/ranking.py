"""Ranking within groups and top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank rows within each group; ties share a rank and leave gaps (1, 1, 3)."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(*order)))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """Rows ranked k or better within their group, ties included.

    A filter on `rank <= literal` lets Spark plan a WindowGroupLimit that keeps
    only the leading rows of each group before the window is computed.
    """
    return rank_within(df, keys, order, name).where(F.col(name) <= F.lit(k))


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """First n rows of a total order; give a tiebreak in `order` for a stable answer.

    Spark plans this as a TakeOrderedAndProject: each task keeps its own n best
    and only those reach the final merge.
    """
    return df.orderBy(*order).limit(n)
