"""Connector-style reads and appends, exercised with the parquet format."""

from tributary.sources.external import append_external, read_external


def test_append_adds_rows_and_read_returns_them(spark, scratch):
    options = {"path": f"{scratch}/recs"}
    first = spark.createDataFrame([(1, {5: 1.5})], "user_id int, recommendations map<int,float>")
    append_external(first, "parquet", options)
    append_external(first, "parquet", options)
    rows = read_external(spark, "parquet", options).collect()
    assert len(rows) == 2 and all(r.recommendations == {5: 1.5} for r in rows)
