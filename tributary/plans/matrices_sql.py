"""DuckDB SQL stating what the matrix jobs return, over view `matrix_rows`."""

MATRIX_PRODUCT = """
WITH a AS (SELECT i, UNNEST(values) AS x, generate_subscripts(values, 1) - 1 AS r FROM matrix_rows WHERE matrix = 'a'),
b AS (SELECT i AS r, UNNEST(values) AS y, generate_subscripts(values, 1) - 1 AS j FROM matrix_rows WHERE matrix = 'b')
SELECT a.i, CAST(b.j AS INTEGER) AS j, SUM(a.x * b.y) AS v FROM a JOIN b ON a.r = b.r GROUP BY a.i, b.j
"""

MATRIX_TRANSPOSE = """
WITH c AS (SELECT i, UNNEST(values) AS x, generate_subscripts(values, 1) - 1 AS j FROM matrix_rows WHERE matrix = 'a')
SELECT CAST(j AS BIGINT) AS j, list(x ORDER BY i) AS values FROM c GROUP BY j
"""

MATRIX_VECTOR_PRODUCT = """
WITH a AS (SELECT i, UNNEST(values) AS x, generate_subscripts(values, 1) - 1 AS r FROM matrix_rows WHERE matrix = 'a'),
v AS (SELECT i AS r, values[1] AS y FROM matrix_rows WHERE matrix = 'b')
SELECT a.i, SUM(a.x * v.y) AS value FROM a JOIN v ON a.r = v.r GROUP BY a.i
"""
