"""Side-file enrichment, caching and ordered collection. Employees and salaries are made up for the test."""

from pyspark.sql import functions as F

from tests.conftest import plan_text
from tributary.operators.aggregates import collect_ordered, count_and_exists, sum_where
from tributary.operators.caching import cached
from tributary.operators.side_files import enrich_with_side_file


def test_side_file_enrichment_equals_join(spark, scratch):
    path = f"{scratch}/capitals-side.tsv"
    with open(path, "w") as fh:
        fh.write("France\tParis\nJapan\tTokyo\n")
    df = spark.createDataFrame([("France",), ("Japan",), ("India",), (None,)], "country string").repartition(3)

    def load(local):
        return dict(line.rstrip("\n").split("\t") for line in open(local))

    def fn(lookup, pdf):
        return pdf.assign(capital=[lookup.get(c) for c in pdf["country"]])

    got = {r.country: r.capital for r in enrich_with_side_file(df, path, load, fn, "country string, capital string").collect()}
    assert got == {"France": "Paris", "Japan": "Tokyo", "India": None, None: None}
    assert "MapInPandas" in plan_text(enrich_with_side_file(df, path, load, fn, "country string, capital string"))


def test_cached_releases(spark):
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    with cached(df) as c:
        assert c.agg(F.sum("x")).first()[0] == 90
        assert c.count() == 10
        assert df.is_cached
    assert not df.is_cached


def test_collect_ordered_ignores_input_order(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("m", 5, None)], "k string, o int, v string")
    got = {r.k: r.vs for r in collect_ordered(df.repartition(4), ["k"], "v", "o", "vs").collect()}
    assert got == {"k": ["a", "b", "c"], "m": [None]}


def test_sum_where_and_exists(spark):
    stock = spark.createDataFrame(
        [("pump", 120, 3), ("valve", 45, 4), ("gauge", 80, 3), ("hose", None, 3)],
        "part string, price int, shelf int")
    assert sum_where(stock, "price", "shelf = 3").first()[0] == 200.0
    assert tuple(sum_where(stock, "price", F.col("shelf") == 99).first()) == (0.0, 0)
    assert tuple(count_and_exists(stock).first()) == (4, True)
    assert tuple(count_and_exists(stock.where("shelf = 99")).first()) == (0, False)


def test_grouped_aggregates_keep_null_groups(spark):
    from tributary.operators.aggregates import avg_by, count_by, count_distinct_by, sum_by

    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, None), (None, 5, "y"), (None, None, "y")], "k string, v int, w string")
    assert {tuple(r) for r in count_by(df, ["k"]).collect()} == {("a", 2), (None, 2)}
    assert {tuple(r) for r in count_distinct_by(df, ["k"], "w", "n").collect()} == {("a", 1), (None, 1)}
    assert {tuple(r) for r in avg_by(df, ["k"], "v").collect()} == {("a", 2.0), (None, 5.0)}
    assert {tuple(r) for r in sum_by(df, ["k"], "v").collect()} == {("a", 4), (None, 5)}


def test_join_on_condition_keeps_both_keys(spark):
    from tributary.operators.joins import join_on_condition

    left = spark.createDataFrame([("ann", 1), ("ann", 2), ("bo", 3)], "name string, s int")
    right = spark.createDataFrame([("ann", "g"), ("ann", "b"), (None, "n")], "vname string, r string")
    rows = join_on_condition(left, right, F.col("name") == F.col("vname")).collect()
    assert len(rows) == 4 and all(r.name == r.vname == "ann" for r in rows)


def test_coordinates_include_zeros(spark):
    from tributary.operators.matrix import to_coordinates

    df = spark.createDataFrame([(7, [0.0, 2.0])], "i long, values array<double>")
    assert sorted(tuple(r) for r in to_coordinates(df).collect()) == [(7, 0, 0.0), (7, 1, 2.0)]


def test_store_visit_regex_agrees_with_substring_test(spark):
    from tributary.plans import weblog

    s = "//play.example.test/store/apps/details"
    values = [f"x&url={sch}{s}?id=a" for sch in ("http:", "https:", "http%3A", "https%3A", "HTTPS:", "ftp:")]
    values += [f"x&url=https:{s.replace('.', 'x')}", f"&url=http%3a{s}", ""]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = df.select(F.col("value").rlike(weblog.store_visit_pattern(s)).alias("a"), weblog.is_store_visit(s).alias("b")).collect()
    assert [r.a for r in got] == [r.b for r in got] == [True, True, True, True, False, False, False, False, False]
