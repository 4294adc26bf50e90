"""Matrix product, transpose and matrix-vector product against NumPy, on shuffled multi-partition input."""

import numpy as np
import pytest

from tests.conftest import plan_text
from tributary.operators.matrix import matrix_multiply, matrix_transpose, matrix_vector_multiply, principal_components


def as_rows(spark, m, shuffle_seed=0, offset=0):
    rows = [(int(i + offset), [float(x) for x in row]) for i, row in enumerate(m)]
    rng = np.random.default_rng(shuffle_seed)
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "i long, values array<double>").repartition(3)


def to_dense(df, n, m, value="v"):
    out = np.zeros((n, m))
    for r in df.collect():
        out[r.i, r.j] = r[value]
    return out


def test_identity_and_small_product(spark):
    b = np.array([[1, 4, 7, 10], [2, 5, 8, 11], [3, 6, 9, 12]])
    got = matrix_multiply(as_rows(spark, np.eye(3)), as_rows(spark, b))
    assert got.count() == 12
    assert np.array_equal(to_dense(got, 3, 4), b)
    p = matrix_multiply(as_rows(spark, [[1, 2], [3, 4]]), as_rows(spark, [[5, 6], [7, 8]]))
    assert np.array_equal(to_dense(p, 2, 2), [[19, 22], [43, 50]])


def test_product_matches_numpy_with_zero_cells(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(-9, 10, size=(40, 16)) * (rng.random((40, 16)) > 0.3)
    b = rng.integers(-9, 10, size=(16, 8))
    a[5] = 0
    got = matrix_multiply(as_rows(spark, a, 1), as_rows(spark, b, 2))
    assert got.count() == 40 * 8
    assert np.allclose(to_dense(got, 40, 8), a @ b)
    assert "Join" not in plan_text(got) and "CartesianProduct" not in plan_text(got)
    joined = matrix_multiply(as_rows(spark, a, 1), as_rows(spark, b, 2), held_cells=100)
    assert np.array_equal(to_dense(joined, 40, 8), to_dense(got, 40, 8))


def test_product_checks_dimensions(spark):
    with pytest.raises(Exception, match="not exactly 0"):
        matrix_multiply(as_rows(spark, np.eye(2)), as_rows(spark, np.eye(2), offset=1))
    with pytest.raises(Exception, match="length"):
        matrix_multiply(as_rows(spark, np.ones((2, 3))), as_rows(spark, np.eye(2))).collect()


def test_transpose_twice_is_identity(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(-9, 10, size=(12, 5)).astype(float)
    sparse_idx = [(int(k) * 7 + 3, list(map(float, row))) for k, row in enumerate(a)]  # non-contiguous indices
    df = spark.createDataFrame(sparse_idx, "i long, values array<double>").repartition(4)
    t = matrix_transpose(df)
    rows = {r.j: r["values"] for r in t.collect()}
    assert sorted(rows) == list(range(5))
    assert np.array_equal(np.array([rows[j] for j in range(5)]), a.T)
    tt = matrix_transpose(t.withColumnRenamed("j", "i"))
    assert np.array_equal(np.array([r["values"] for r in sorted(tt.collect(), key=lambda r: r.j)]), a)


def test_transpose_rejects_ragged_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0])], "i long, values array<double>")
    with pytest.raises(Exception, match="different lengths"):
        matrix_transpose(df).collect()


def test_matrix_vector(spark):
    rng = np.random.default_rng(9)
    a = rng.integers(-9, 10, size=(20, 6)).astype(float)
    x = rng.integers(-3, 4, size=6).astype(float)
    vec = spark.createDataFrame([(int(r), float(v)) for r, v in enumerate(x)], "r long, x double")
    got = {r.i: r.value for r in matrix_vector_multiply(as_rows(spark, a), vec).collect()}
    assert np.allclose([got[i] for i in range(20)], a @ x)
    ragged = spark.createDataFrame([(0, [1.0] * 5)], "i long, values array<double>")
    with pytest.raises(Exception, match="length"):
        matrix_vector_multiply(ragged, vec).collect()
    twice = as_rows(spark, a[:1]).unionByName(as_rows(spark, a[1:2]))  # two rows with one index stay two rows
    assert sorted(r.value for r in matrix_vector_multiply(twice, vec).collect()) == sorted(a[:2] @ x)
    assert "Join" not in plan_text(matrix_vector_multiply(as_rows(spark, a), vec))


def components(frame, k):
    rows = principal_components(frame, k).orderBy("component").collect()
    return np.array([r.variance for r in rows]), np.array([r.share for r in rows]), np.array([r.loadings for r in rows])


@pytest.mark.parametrize("partitions", [3, 70])
def test_principal_components_equal_numpy_next_to_a_large_constant(spark, partitions):
    rng = np.random.default_rng(1)
    a = rng.normal(size=(300, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0.1]) + 1e7
    variance, share, loadings = components(as_rows(spark, a).repartition(partitions), 4)
    covariance = np.cov(a - 1e7, rowvar=False)
    expected = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(variance, expected[:4], rtol=1e-6) and np.allclose(share, expected[:4] / expected.sum(), rtol=1e-6)
    assert np.allclose(covariance @ loadings.T, loadings.T * variance, atol=1e-5)
    assert np.allclose(loadings @ loadings.T, np.eye(4))


def test_principal_components_edge_cases(spark):
    same = principal_components(as_rows(spark, np.ones((3, 2))), 10).collect()
    assert [(r.component, r.variance, r.share) for r in same] == [(1, 0.0, None), (2, 0.0, None)]
    with pytest.raises(Exception, match="fewer than two rows"):
        principal_components(as_rows(spark, np.ones((1, 2))), 1)
    for partitions in (1, 2):
        ragged = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0])], "i long, values array<double>").repartition(partitions, "i")
        with pytest.raises(Exception, match="different lengths"):
            principal_components(ragged, 1)
    with pytest.raises(Exception, match="non-finite"):
        principal_components(spark.createDataFrame([(0, [1.0]), (1, [None])], "i long, values array<double>"), 1)
