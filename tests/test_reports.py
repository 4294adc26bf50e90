"""Market, page-view and word reports on small tables built here, odd rows included.

All names, ids and amounts are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import plan_text
from tributary.plans import markets, pageviews, words

ACCOUNTS = (
    [("East", "a")] * 3 + [("East", "b")] * 2 + [("East", "c")] * 2 + [("East", "d")]
    + [("West", "e")] + [(None, None)] * 2 + [("east", "a"), ("East ", "a")]
)


def accounts(spark):
    rows = [(f"O{i}", r, m, "A", "1") for i, (r, m) in enumerate(ACCOUNTS)]
    return spark.createDataFrame(rows, "OPPORTUNITY_ID string, REGION string, MARKET string, ACCOUNT_ID string, AMOUNT string")


def test_markets_per_region(spark):
    rows = markets.markets_per_region(accounts(spark)).collect()
    assert {(r.REGION, r.MARKET_COUNT) for r in rows} == {("East", 4), ("West", 1), (None, 0), ("east", 1), ("East ", 1)}
    counts = [r.MARKET_COUNT for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_top_markets_per_region_keeps_ties(spark):
    df = markets.top_markets_per_region(accounts(spark), 2)
    got = {(r.REGION, r.MARKET, r["count"], r["rank"]) for r in df.collect()}
    assert got == {("East", "a", 3, 1), ("East", "b", 2, 2), ("East", "c", 2, 2), ("West", "e", 1, 1),
                   ("east", "a", 1, 1), ("East ", "a", 1, 1)}
    assert "WindowGroupLimit" in plan_text(df)


def test_amount_totals(spark):
    rows = [("1", "R", "m", "a", "10.50"), ("2", "R", "m", "a", "n/a"), ("3", "R", "m", "a", ""), ("4", None, "m", "a", "-2"),
            ("5", "R", "m", "a", "1e3"), ("6", None, None, "a", "0.1")]
    df = spark.createDataFrame(rows, "OPPORTUNITY_ID string, REGION string, MARKET string, ACCOUNT_ID string, AMOUNT string")
    got = {r.REGION: (r.total_amount, r.priced_rows, r.unpriced_rows) for r in markets.amount_totals(df).collect()}
    assert got == {"R": (10.5, 1, 3), None: (-1.9, 2, 0)}


def views(spark):
    d = dt.date
    rows = [(d(2017, 9, 15), 1, ["a", "b", "c"]), (d(2017, 9, 15), 2, ["a", "d", "e"]), (d(2017, 9, 14), 2, ["a", "b", "c"])]
    return spark.createDataFrame(rows, "view_date date, page_id int, user_ids array<string>")


def test_page_views_recorded_answers(spark):
    df = views(spark)
    assert {(r.page_id, r["count"]) for r in pageviews.page_view_counts(df, "2017-09-13").collect()} == {(1, 3), (2, 6)}
    assert [(r.page_id, r.USERS_COUNT) for r in pageviews.page_unique_users(df, "2017-09-13").collect()] == [(2, 5), (1, 3)]
    got = {(r.user_id, r.PAGE_COUNT) for r in pageviews.user_distinct_pages(df, "2017-09-13").collect()}
    assert got == {("a", 2), ("b", 2), ("c", 2), ("d", 1), ("e", 1)}
    assert {(r.page_id, r["count"]) for r in pageviews.page_view_counts(df, "2017-09-14").collect()} == {(1, 3), (2, 3)}


def odd_views(spark):
    d = dt.date
    rows = [(d(2024, 3, 20), 7, ["u1", None, "u1", " U1"]), (d(2024, 3, 20), 7, []), (None, 7, ["u2"]),
            (d(2024, 3, 20), 8, None), (d(2024, 3, 21), 9, [None]), (d(2024, 3, 1), 7, ["u3"])]
    return spark.createDataFrame(rows, "view_date date, page_id int, user_ids array<string>")


def test_page_views_odd_rows(spark):
    df = odd_views(spark)
    assert {(r.page_id, r["count"]) for r in pageviews.page_view_counts(df).collect()} == {(7, 4), (9, 1)}
    assert {(r.page_id, r.USERS_COUNT) for r in pageviews.page_unique_users(df).collect()} == {(7, 2), (9, 0)}
    assert {(r.user_id, r.PAGE_COUNT) for r in pageviews.user_distinct_pages(df).collect()} == {("u1", 1), (None, 2), (" U1", 1)}
    daily = {(r.view_date, r.page_id): (r.source_rows, r.views, r.distinct_users) for r in pageviews.daily_page_views(df).collect()}
    assert daily[(dt.date(2024, 3, 20), 7)] == (2, 4, 2)
    assert daily[(None, 7)] == (1, 1, 1)
    assert daily[(dt.date(2024, 3, 20), 8)] == (1, 0, 0)
    assert daily[(dt.date(2024, 3, 21), 9)] == (1, 1, 0)
    flat = pageviews.flatten(df).collect()
    assert len(flat) == 4 + 1 + 1 + 1
    approx = {r.page_id: r.approx_users for r in pageviews.page_unique_users_approx(df).collect()}
    assert approx == {7: 4}


def test_page_view_counts_needs_no_explode(spark):
    assert "Generate" not in plan_text(pageviews.page_view_counts(odd_views(spark)))


def test_word_count(spark):
    lines = spark.createDataFrame([("one two two",), ("three three three",), (" p  q ",), ("",), ("   ",)], "value string")
    got = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert got == {"one": 1, "two": 2, "three": 3, "": 3, "p": 1, "q": 1}


def test_word_count_keeps_case_tabs_and_punctuation(spark):
    lines = spark.createDataFrame([("Apache spark,\tSpark",), ("apache",)], "value string")
    got = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert got == {"Apache": 1, "spark,\tSpark": 1, "apache": 1}


def test_results_do_not_depend_on_partitioning(spark):
    df = accounts(spark)
    a = sorted(tuple(r) for r in markets.top_markets_per_region(df).collect())
    b = sorted(tuple(r) for r in markets.top_markets_per_region(df.repartition(7, F.col("OPPORTUNITY_ID"))).collect())
    assert a == b
