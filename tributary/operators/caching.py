"""Keeping a table cached while several actions reuse it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block and release it afterwards.

    Cached blocks lost with an executor are recomputed from the plan, so this
    only saves work and never changes results. Use it when two or more actions
    read the same expensive intermediate result.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
