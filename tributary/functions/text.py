"""String and array helpers with exact, documented edge-case behaviour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(text: str) -> str:
    """A Java regex matching `text` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_dropping_trailing(c: ColumnOrName, sep: str) -> Column:
    """Split on a literal separator the way Java's `String.split` does.

    Trailing empty tokens are dropped while leading and inner ones stay:
    " p  q " split on " " gives ["", "p", "", "q"]. An empty string gives one
    empty token, and a string made only of separators gives no tokens. Spark's
    own `split` keeps trailing empties, so they are trimmed off first.
    """
    c = _col(c)
    pat = literal_pattern(sep)
    trimmed = F.regexp_replace(c, f"(?:{pat})+\\z", "")
    return (
        F.when((trimmed == F.lit("")) & (c != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pat, -1))
    )


def split_keeping_empty(c: ColumnOrName, sep: str) -> Column:
    """Split on a literal separator keeping every empty token, trailing ones too."""
    return F.split(_col(c), literal_pattern(sep), -1)


def field_at(arr: ColumnOrName, index: int) -> Column:
    """Zero-based array element, or null when the array is shorter (never raises)."""
    return F.get(_col(arr), index)


def text_after_first(c: ColumnOrName, markers: list[str]) -> Column:
    """Text after the first occurrence of any marker, to the end; null if none occurs.

    The earliest occurrence wins whichever marker it is; the result may be ''.
    """
    c = _col(c)
    return F.get(F.split(c, "|".join(literal_pattern(m) for m in markers), 2), 1)


def strip_one_trailing(c: ColumnOrName, suffix: str) -> Column:
    """Remove one trailing occurrence of `suffix`, if present."""
    c = _col(c)
    return F.when(c.endswith(suffix), c.substr(F.lit(1), F.length(c) - F.lit(len(suffix)))).otherwise(c)


def matches_whole(c: ColumnOrName, pattern: str) -> Column:
    """True when the whole value matches `pattern` (Spark's `rlike` alone searches)."""
    return _col(c).rlike(f"\\A(?:{pattern})\\z")


def regex_fields(c: ColumnOrName, pattern: str, names: list[str], missing: str | None = None) -> list[Column]:
    """Capture groups 1..n of the first match of `pattern`, named `names`.

    On no match every field is `missing` (null by default); `regexp_extract`
    alone would give '' and hide the miss.
    """
    c = _col(c)
    found = c.rlike(pattern)
    default = F.lit(missing).cast("string")
    return [
        F.when(found, F.regexp_extract(c, pattern, k)).otherwise(default).alias(name)
        for k, name in enumerate(names, start=1)
    ]
