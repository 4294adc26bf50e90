"""IPv4 address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.text import ColumnOrName, _col

# Four dot-separated decimal parts of 1 to 3 digits each.
DOTTED_QUAD = r"\A([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(c: ColumnOrName) -> Column:
    """Dotted IPv4 text as an unsigned 32-bit number in a bigint.

    Null unless the text is exactly four dot-separated decimal parts of one to
    three digits, each 0 to 255. IPv6 addresses and host names give null.
    One short regex validates the shape; the parts then come from a plain
    split, which keeps the expression cheap wherever the optimizer copies it.
    """
    c = _col(c)
    parts = F.split(c, r"\.", 4)
    octets = [F.get(parts, k).try_cast("long") for k in range(4)]
    in_range = (octets[0] <= 255) & (octets[1] <= 255) & (octets[2] <= 255) & (octets[3] <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(c.rlike(DOTTED_QUAD), F.when(in_range, value))
