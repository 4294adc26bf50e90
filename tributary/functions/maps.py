"""Dictionary lookups and map construction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.text import ColumnOrName, _col


def recode_by_map(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace a value through a small literal dictionary; unknown or null keys give null."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def entries_to_map(c: ColumnOrName) -> Column:
    """Turn an array of two-field structs (key, value) into a map."""
    return F.map_from_entries(_col(c))
