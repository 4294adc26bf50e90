"""Enrichment from a file shipped to every executor.

Some lookups only exist as a file in a format a library reads (a binary
database, a model, a dictionary). `enrich_with_side_file` ships the file with
`SparkContext.addFile`, opens it once per partition on the executor and applies
a vectorised function to Arrow batches of rows. Prefer a table and a join
whenever the lookup can be expressed as one (the IPv4 range join is such a
case); this is for the rest.

Spark refuses a second `addFile` of the same file name with different
contents in one session, so give each distinct file its own name.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame


def enrich_with_side_file(
    df: DataFrame,
    path: str,
    load: Callable[[str], Any],
    fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Rows of `df` transformed by `fn(lookup, batch)`, where `lookup = load(local_file)`
    is built once per partition from the shipped file. `schema` is the output schema."""
    name = os.path.basename(path.rstrip("/"))
    df.sparkSession.sparkContext.addFile(path)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import SparkFiles

        lookup = load(SparkFiles.get(name))
        for batch in batches:
            yield fn(lookup, batch)

    return df.mapInPandas(per_partition, schema)
