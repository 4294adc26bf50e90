"""Timestamps in access-log form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.text import ColumnOrName, _col

# The access-log time form 'dd/Mon/yyyy:HH:MM:SS +zzzz' with English month abbreviations.
LOG_TIME_SHAPE = (
    r"\A[0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
    r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
)
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_log_time(c: ColumnOrName) -> Column:
    """Instant of an access-log time, using its own zone offset; null if malformed."""
    c = _col(c)
    return F.when(c.rlike(LOG_TIME_SHAPE), F.try_to_timestamp(c, F.lit(LOG_TIME_FORMAT)))


def utc_day(ts: ColumnOrName) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
