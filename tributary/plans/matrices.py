"""Dense matrix jobs over a table (matrix string, i bigint, values array<double>)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.matrix import matrix_multiply, matrix_transpose, matrix_vector_multiply, principal_components
from tributary.sources.files import read_table


def matrix(rows: DataFrame, name: str) -> DataFrame:
    """The indexed rows (i, values) of one named matrix."""
    return rows.where(F.col("matrix") == F.lit(name)).select("i", "values")


def first_column_vector(rows: DataFrame, name: str) -> DataFrame:
    """Vector (r, x) with x[r] = element 0 of row r of the named matrix."""
    return matrix(rows, name).select(F.col("i").alias("r"), F.get("values", 0).alias("x"))


def run_matrix_product(spark: SparkSession, base: str) -> DataFrame:
    """Product of matrices 'a' and 'b', one row per output cell."""
    rows = read_table(spark, base, "matrix_rows")
    return matrix_multiply(matrix(rows, "a"), matrix(rows, "b"))


def run_matrix_transpose(spark: SparkSession, base: str, name: str = "a") -> DataFrame:
    return matrix_transpose(matrix(read_table(spark, base, "matrix_rows"), name))


def run_matrix_vector_product(spark: SparkSession, base: str) -> DataFrame:
    """Each row of matrix 'a' times the vector of the first elements of the rows of 'b'."""
    rows = read_table(spark, base, "matrix_rows")
    return matrix_vector_multiply(matrix(rows, "a"), first_column_vector(rows, "b"))


def run_matrix_principal_components(spark: SparkSession, base: str, name: str = "a", k: int = 10) -> DataFrame:
    """The 10 directions along which the rows of matrix 'a' vary most, with their share of the variance."""
    return principal_components(matrix(read_table(spark, base, "matrix_rows"), name), k)
