"""Helpers for checking job results against DuckDB statements.

Rows are compared as multisets. Floats compare by relative tolerance, arrays
and maps are normalised to tuples, and timestamps to ISO text, so results from
two engines can be compared however each orders rows.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence

TABLES = (
    "access_log", "app_metadata", "ip_ranges", "page_views", "market_accounts", "students", "voters",
    "ratings", "flights", "airports", "airlines", "matrix_rows",
)


def duckdb_over(folder: str, tables: Iterable[str] = TABLES):
    """A DuckDB connection with one view per parquet table `{folder}/{name}.parquet`."""
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in tables:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, (int,)):
        return value
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((_norm(k, digits), _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, _dt.date):
        return value.isoformat()
    if hasattr(value, "is_integer"):  # Decimal
        return _norm(float(value), digits)
    return value


def normalise(rows: Iterable[Sequence], digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(left: Iterable[Sequence], right: Iterable[Sequence], digits: int = 9) -> tuple[Counter, Counter]:
    """(rows only on the left, rows only on the right) after normalisation."""
    a, b = normalise(left, digits), normalise(right, digits)
    return a - b, b - a
