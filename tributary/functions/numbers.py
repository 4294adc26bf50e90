"""Lenient number parsing, rounding and base-2 codes.

ANSI mode makes `cast` raise on bad text, so every parser here validates the
text with a pattern first and then uses `try_cast`; bad input becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.text import ColumnOrName, _col

# Optionally signed decimal integer, e.g. "42", "-7", "+3"; no spaces, no fraction.
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
# Plain decimal number: optional minus sign, digits, optional fraction ("12", "-3.50").
PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
# Decimal number with an optional sign and optional fraction ("3.5", "+4", "-0.25").
SIGNED_DECIMAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
# Base-2 text of at most 64 digits.
BINARY_DIGITS = r"\A[01]{1,64}\z"


def parse_int(c: ColumnOrName) -> Column:
    """Integer from decimal text within int range, else null (never raises)."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_INTEGER), c.try_cast("int"))


def parse_plain_decimal(c: ColumnOrName) -> Column:
    """Double from a plain decimal number (`-?digits(.digits)?`), else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_signed_decimal(c: ColumnOrName) -> Column:
    """Double from an optionally signed decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DECIMAL), c.try_cast("double"))


def round_half_up(c: ColumnOrName) -> Column:
    """Round to a whole number with halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(_col(c), 0)


def encode_binary(c: ColumnOrName) -> Column:
    """Base-2 digits of an integer with no leading zeros; '0' for zero.

    Negative values are written as their 64-bit two's complement.
    """
    return F.bin(_col(c).cast("long"))


def decode_binary(c: ColumnOrName) -> Column:
    """64-bit signed integer from base-2 text (two's complement at 64 digits).

    Empty text, text with any character other than 0 and 1, or more than 64
    digits gives null.
    """
    c = _col(c)
    return F.when(c.rlike(BINARY_DIGITS), F.conv(c, 2, -10).try_cast("long"))
