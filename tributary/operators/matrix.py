"""Dense matrices stored as indexed rows `(i bigint, values array<double>)`.

A product multiplies each left row with the columns of the right matrix, which
every task holds if it is small. A larger one is joined to the left matrix by
cells `(row, col, value)` on the inner index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.vectors import dot_product
from tributary.operators.aggregates import collect_ordered
from tributary.sources.sinks import stored


def _fail(message: str):
    return F.raise_error(F.lit(message))


def row_lengths(m: DataFrame):
    """(rows, min length, max length, min index, max index, distinct indices) of a matrix."""
    return m.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.size("values")).alias("min_len"),
        F.max(F.size("values")).alias("max_len"),
        F.min("i").alias("min_i"),
        F.max("i").alias("max_i"),
        F.count_distinct("i").alias("distinct_i"),
    ).first()


def check_uniform_rows(m: DataFrame, name: str = "matrix") -> int:
    """Return the common row length of `m`; raise if rows differ in length."""
    stats = row_lengths(m)
    if stats["rows"] == 0:
        return 0
    if stats["min_len"] != stats["max_len"]:
        raise ValueError(f"{name}: rows have different lengths ({stats['min_len']}..{stats['max_len']})")
    return int(stats["min_len"])


def check_dense_index(m: DataFrame, name: str = "matrix") -> tuple[int, int]:
    """For a right-hand matrix: indices must be exactly 0..k-1 and rows one length m.

    Returns (k, m). Only a single aggregate row reaches the driver.
    """
    stats = row_lengths(m)
    k = int(stats["rows"])
    if k == 0:
        raise ValueError(f"{name}: matrix has no rows")
    if stats["min_i"] != 0 or stats["max_i"] != k - 1 or stats["distinct_i"] != k:
        raise ValueError(f"{name}: row indices are not exactly 0..{k - 1}")
    if stats["min_len"] != stats["max_len"]:
        raise ValueError(f"{name}: rows have different lengths")
    return k, int(stats["min_len"])


def with_length_check(m: DataFrame, length: int, message: str) -> DataFrame:
    """Rows of `m`, failing the job on the first row whose length is not `length`.

    The check is a filter evaluated during the scan, so it adds no pass."""
    return m.where(F.when(F.size("values") != F.lit(length), _fail(message)).otherwise(F.lit(True)))


def to_coordinates(m: DataFrame, row: str = "i", col: str = "j", value: str = "v") -> DataFrame:
    """Explode indexed rows into (row, col, value) coordinates, zeros included."""
    return m.select(F.col("i").alias(row), F.posexplode("values").alias(col, value))


#: Cells of a right-hand matrix that each task may hold (8 bytes each).
HELD_CELLS = 4_000_000


def _held(rows: DataFrame, order: str, value: str) -> Column:
    """All values in order, as one array that every task gets. Only for a number of values that has been checked."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return rows.agg(F.transform(pairs, lambda s: s["v"])).scalar()


def matrix_multiply(a: DataFrame, b: DataFrame, held_cells: int = HELD_CELLS) -> DataFrame:
    """A·B as one (i bigint, j int, v double) row per cell, zero cells included.

    B's indices must be exactly 0..k-1 with rows of one length m, and every A
    row must have length k; otherwise the job fails before or during the
    multiplication. If B has at most `held_cells` cells, every task holds its
    columns and multiplies each row of A with them, so nothing is joined or
    shuffled. Beyond that, cells are joined on the inner index and summed.
    """
    k, m = check_dense_index(b, "right matrix")
    a_checked = with_length_check(a, k, f"matrix_multiply: a left row does not have length {k}")
    if k * m <= held_cells:
        held = a_checked.select("i", "values", _held(matrix_transpose(b), "j", "values").alias("columns"))
        cells = F.posexplode(F.transform("columns", lambda column: dot_product(F.col("values"), column))).alias("j", "v")
        return held.select(F.col("i").cast("long"), cells)
    left = a_checked.select(F.col("i"), F.posexplode("values").alias("r", "a"))
    right = b.select(F.col("i").alias("r"), F.posexplode("values").alias("j", "b"))
    return (
        left.join(right, "r")
        .groupBy("i", "j")
        .agg(F.sum(F.col("a") * F.col("b")).alias("v"))
        .select(F.col("i").cast("long"), F.col("j").cast("int"), F.col("v").cast("double"))
    )


def matrix_transpose(m: DataFrame) -> DataFrame:
    """Indexed rows to indexed columns: one (j bigint, values array<double>) per column.

    values[p] comes from the row with the p-th smallest index, whatever the
    input order or partitioning: the row index travels with each value and the
    gathered list is sorted by it. Rows must all have one length.
    Each output row holds a whole column, so one task gathers as many values
    as the matrix has rows; that is the shape of the result.
    """
    n = check_uniform_rows(m, "matrix_transpose")
    checked = with_length_check(m, n, "matrix_transpose: rows have different lengths")
    cells = checked.select(F.col("i"), F.posexplode("values").alias("j", "v"))
    return collect_ordered(cells, ["j"], "v", "i", "values").select(
        F.col("j").cast("long"), F.col("values").cast("array<double>")
    )


def matrix_vector_multiply(
    m: DataFrame, x: DataFrame
) -> DataFrame:
    """Matrix times vector: one (i bigint, value double) per matrix row.

    `x` holds the vector as rows (r, x) with r exactly 0..k-1. A matrix row whose
    length is not k fails the job. The vector is as long as a row, so every task
    can hold it: each row gives one dot product, without a shuffle.
    """
    stats = x.agg(
        F.count(F.lit(1)).alias("k"), F.min("r").alias("lo"), F.max("r").alias("hi"),
        F.count_distinct("r").alias("nd"),
    ).first()
    k = int(stats["k"])
    if k and (stats["lo"] != 0 or stats["hi"] != k - 1 or stats["nd"] != k):
        raise ValueError(f"matrix_vector_multiply: vector indices are not exactly 0..{k - 1}")
    checked = with_length_check(m, k, f"matrix_vector_multiply: a row does not have length {k}")
    held = checked.select("i", "values", _held(x.select("r", F.col("x").cast("double")), "r", "x").alias("vector"))
    return held.select(F.col("i").cast("long"), dot_product("values", "vector").alias("value"))


#: Partial covariances that are put together in one task, and at last on the driver.
MERGED_AT_ONCE = 32


def _merge_moments(parts: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, their mean, and the products of their deviations from it, of all parts together.

    Only deviations from means are ever multiplied, so a large constant in a column costs no digits.
    """
    n, mean, scatter = 0, None, None
    for more, other_mean, other_scatter in parts:
        if mean is None:
            n, mean, scatter = more, other_mean, other_scatter
            continue
        if len(mean) != len(other_mean):
            raise ValueError("principal_components: rows have different lengths")
        apart = other_mean - mean
        scatter = scatter + other_scatter + np.outer(apart, apart) * (n * more / (n + more))
        n, mean = n + more, mean + apart * (more / (n + more))
    return n, mean, scatter


def _moments_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            rows = batch.column("values")
            lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
            if (lengths != lengths[0]).any():
                raise ValueError("principal_components: rows have different lengths")
            values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            mean = values.mean(axis=0)
            yield len(rows), mean, (values - mean).T @ (values - mean)


def _moments_of_parts(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row in table.to_pylist():
        mean = np.array(row["mean"])
        yield row["n"], mean, np.array(row["scatter"]).reshape(len(mean), -1)


def _as_part(part: int, moments: tuple[int, np.ndarray, np.ndarray]) -> pa.Table:
    n, mean, scatter = moments
    return pa.table({"part": [part], "n": [n], "mean": [mean], "scatter": [scatter.ravel()]}) if n else PARTS.empty_table()


PARTS = pa.schema([("part", pa.int64()), ("n", pa.int64()), ("mean", pa.list_(pa.float64())), ("scatter", pa.list_(pa.float64()))])
PARTS_DDL = "part bigint, n bigint, mean array<double>, scatter array<double>"


def principal_components(m: DataFrame, k: int) -> DataFrame:
    """(component, variance, share, loadings): the `k` directions along which the rows of a tall matrix vary most.

    Each row is an observation. Every task reduces its rows to their mean and the products of their deviations, and these
    are put together in a tree of tasks, so only a few tables of columns by columns reach the driver. share is null if
    nothing varies. Fewer than two rows, rows of different lengths and null or non-finite elements are errors.
    """
    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _as_part(TaskContext.get().partitionId(), _merge_moments(_moments_of_rows(batches))).to_batches()

    def reduce_parts(parts: pa.Table) -> pa.Table:
        return _as_part(parts.column("part")[0].as_py() // MERGED_AT_ONCE, _merge_moments(_moments_of_parts(parts)))

    parts = stored(m.select("values").mapInArrow(reduce_rows, PARTS_DDL), "covariances")
    while parts.count() > MERGED_AT_ONCE:
        parts = stored(parts.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE)).applyInArrow(reduce_parts, PARTS_DDL), "covariances")
    n, _, scatter = _merge_moments(_moments_of_parts(parts.toArrow()))
    if n < 2:
        raise ValueError("principal_components: fewer than two rows")
    if not np.isfinite(scatter).all():
        raise ValueError("principal_components: null or non-finite elements")
    variances, directions = np.linalg.eigh(scatter / (n - 1))
    variances = np.maximum(variances[::-1], 0)
    total = variances.sum()
    rows = [
        (i + 1, float(variance), float(variance / total) if total else None, direction.tolist())
        for i, (variance, direction) in enumerate(zip(variances[:k], directions.T[::-1]))
    ]
    return m.sparkSession.createDataFrame(rows, "component int, variance double, share double, loadings array<double>")
