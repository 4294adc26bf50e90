"""Dense vector arithmetic on array<double> columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.text import ColumnOrName, _col


def dot_product(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Sum of elementwise products; raises when the two lengths differ.

    `zip_with` alone would pad the shorter vector with nulls and return null,
    hiding the mismatch, so the lengths are checked first.
    """
    a, b = _col(a), _col(b)
    products = F.zip_with(a, b, lambda x, y: x * y)
    total = F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(
        F.size(a) != F.size(b),
        F.raise_error(F.lit("dot_product: vector lengths differ")),
    ).otherwise(total)
