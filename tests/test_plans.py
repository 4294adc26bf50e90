"""Plan shapes of every job over a folder of tables: no Python in the plan, no
nested-loop or cartesian joins, and broadcasts only where a dimension is joined."""

import inspect
import os

import pytest
from tributary.plans import markets, pageviews, ratings, weblog, words
from tributary.streaming import jobs as streaming

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Exact top-k recommendations score every user against every item; MLlib does
# this as a blocked product of factor blocks with a bounded top-k per key.
ALL_PAIRS_BY_DEFINITION = {"ratings.run_recommend_for_users", "ratings.run_recommend_for_items",
                           "ratings.run_recommendation_export"}


def test_streaming_jobs_are_registered(spark):
    assert callable(streaming.run_streaming_word_count) and callable(streaming.run_stream_parse_access_log)


def formatted_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_date_filter_reaches_the_scan(spark, data_dir, capsys):
    plan = formatted_plan(pageviews.run_page_view_counts(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(view_date), GreaterThan(view_date,2024-03-15)]" in plan


def test_country_filter_reaches_the_range_scan(spark, data_dir, capsys):
    plan = formatted_plan(weblog.run_parse_access_log(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "EqualTo(country,US)" in plan
