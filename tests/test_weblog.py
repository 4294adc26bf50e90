"""Access-log parsing, geolocation and category reports on lines built here.

All addresses, apps and lines below are made up for the test; the ranges use
documentation address blocks.
"""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import plan_text
from tests.log_lines import line_parts
from tributary.plans import weblog
from tributary.plans.loads import load_visit_events, merge_app_dimension

S = "//play.example.test/store/apps/details"
RANGES = [(3221225984, 3221226239, "US"), (3325256704, 3325256959, "DE")]


def line(n, ip, rest):
    return f'{ip} - - [01/Jan/2024:00:00:0{n} +0000] "GET /r?x=1&url={rest} HTTP/1.1" 200'


LOG = [
    line(1, "192.0.2.1", f"https:{S}?id=app.a&z=1"),
    line(2, "192.0.2.1", f"https:{S}?id=app.a&z=2"),
    line(3, "192.0.2.2", f"https%3A{S}%3Fid%3Dapp.a%26hl"),
    line(4, "192.0.2.2", f"http:{S}?id=app.b&z=1"),
    line(5, "198.51.100.1", f"https:{S}?id=app.a&z=1"),
    line(6, "203.0.113.1", f"https:{S}?id=app.a&z=1"),
    line(7, "192.0.2.3", f"https:{S}?id=app.a"),
    line(8, "192.0.2.3", "https://example.com/?id=app.a&z=1"),
    line(9, "192.0.2.4", f"https:{S}&z=1"),
]
META = [f"https:{S}?id=app.a\tA\tdev\t4.1\t10+\tGAME", f"https:{S}?id=app.b\tB", "https://example.com/\tT\td\t1\t1\tTOOLS"]


@pytest.fixture()
def inputs(spark):
    lines = spark.createDataFrame([(v,) for v in LOG], "value string")
    meta = spark.createDataFrame([(v,) for v in META], "value string")
    ranges = spark.createDataFrame(RANGES, "ip_from long, ip_to long, country string")
    return lines, meta, ranges


def test_parse_access_log(inputs):
    lines, _, ranges = inputs
    got = sorted(tuple(r) for r in weblog.parse_access_log(lines, ranges, "US", S).collect())
    assert got == sorted([("192.0.2.1", "US", "app.a"), ("192.0.2.2", "US", "app.a"), ("192.0.2.2", "US", "app.b"),
                          ("192.0.2.4", "US", None)])


def test_store_lines_and_unparsed(inputs):
    lines, _, _ = inputs
    assert weblog.store_visit_lines(lines, S).count() == 8
    unparsed = [r.value for r in weblog.unparsed_store_lines(lines, S).collect()]
    assert unparsed == [LOG[6]]


def test_qualify_rules_odd_lines(spark):
    odd = [
        f"1.1.1.1 - - [t] &url=HTTPS:{S}?id=x&",            # upper-case scheme does not qualify
        f"1.1.1.1 - - [t] &url=https:%2F%2F{S[2:]}?id=x&",   # encoded slashes do not qualify
        f"1.1.1.1 - - [t] &url=https:{S.replace('.', 'x')}?id=x&",  # dots are literal
        f"1.1.1.1 - - [t] &url=https:{S}?id=x&",
        f"nospace&url=https:{S}?id=x&",
        f"1.1.1.1 &url=https:{S}?id=x& [late]",
        "",
    ]
    df = spark.createDataFrame([(v,) for v in odd], "value string")
    parsed = weblog.parse_store_lines(df, S).collect()
    assert [(r.value == odd[3], r.parsed) for r in parsed] == [(True, True), (False, False), (False, False)]


def test_parse_equals_string_methods(spark):
    odd = [
        f"a b [t1] c [t2] &url=http:{S}?id=1%26x",
        f"a  [x &url=http:{S}?id=2 ] &url=http:{S}?id=3&",
        f"ip [t] &url=http:{S}?id=4 &url=q%26",
        f"ip ] [t &url=http:{S}?id=5&",
        f"ip [t]&url=&url=http:{S}&",
    ]
    df = spark.createDataFrame([(v,) for v in odd], "value string")
    rows = weblog.parse_store_lines(df, S).collect()
    assert len(rows) == len(odd)
    for r in rows:
        want = line_parts(r.value)
        assert r.parsed == bool(want)
        assert not want or (r.ip, r.time_text, r.url) == want


def test_parse_app_metadata(inputs, spark):
    _, meta, _ = inputs
    got = [tuple(r) for r in weblog.parse_app_metadata(meta).collect()]
    assert got == [("app.a", "GAME"), ("app.b", None), (None, "TOOLS")]
    odd = spark.createDataFrame([("",), ("\t\t",), ("x?id=a&hl=en\t\t\t\t\t",), ("id=\t1\t2\t3\t4\tC",)], "value string")
    assert [tuple(r) for r in weblog.parse_app_metadata(odd).collect()] == [(None, None), (None, None), ("a&hl=en", None), ("", "C")]


def test_top_app_categories(inputs):
    lines, meta, ranges = inputs
    got = [tuple(r) for r in weblog.top_app_categories_report(lines, meta, ranges, "US", S).collect()]
    assert got == [("GAME", 2), (None, 1)]


def test_category_report_equals_raw_join(inputs, spark):
    lines, meta, ranges = inputs
    meta2 = meta.unionByName(spark.createDataFrame([(f"https:{S}?id=app.a\t\t\t\t\tGAME",)], "value string"))
    visits = weblog.parse_access_log(lines, ranges, "US", S)
    m = weblog.parse_app_metadata(meta2)
    raw = visits.join(m, "address").groupBy("category").count()
    assert sorted((tuple(r) for r in raw.collect()), key=str) == sorted(
        (tuple(r) for r in weblog.category_counts(visits, m).collect()), key=str)


def test_whole_job_writes_one_sorted_csv(inputs, spark, scratch):
    lines, _, _ = inputs
    log_path, meta_path, ranges_path = f"{scratch}/log", f"{scratch}/meta", f"{scratch}/ranges"
    os.makedirs(log_path)
    os.makedirs(meta_path)
    with open(f"{log_path}/part-0.txt", "w") as fh:
        fh.write("\n".join(LOG) + "\n")
    with gzip.open(f"{meta_path}/part-0.txt.gz", "wt") as fh:
        fh.write("\n".join(META) + "\n")
    spark.createDataFrame(RANGES, "ip_from long, ip_to long, country string").write.parquet(ranges_path)
    out = f"{scratch}/out"
    result = weblog.top_app_categories_job(spark, log_path, meta_path, ranges_path, out, "US", S)
    assert [tuple(r) for r in result.collect()] == [("GAME", 2), (None, 1)]
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(f"{out}/{parts[0]}") as fh:
        assert fh.read().splitlines() == ["GAME,2", ",1"]
    with pytest.raises(Exception):
        weblog.top_app_categories_job(spark, log_path, meta_path, ranges_path, out, "US", S)


def test_other_reports(inputs):
    lines, meta, ranges = inputs
    assert {tuple(r) for r in weblog.visits_by_country(lines, ranges, S).collect()} == {("US", 4), ("DE", 1), (None, 1)}
    assert {tuple(r) for r in weblog.apps_without_metadata(lines, meta, ranges, S).collect()} == set()
    rec = {tuple(r) for r in weblog.app_id_reconciliation(lines, meta, ranges, S).collect()}
    assert rec == {("app.a", 4, 1), ("app.b", 1, 1)}
    assert [tuple(r) for r in weblog.top_visited_apps(lines, ranges, "US", 1, S).collect()] == [("app.a", 2)]
    with_meta = sorted(weblog.app_visits_with_metadata(lines, meta, ranges, "US", S).collect(), key=str)
    assert len(with_meta) == 4 and sum(r.category is None for r in with_meta) == 2
    assert sorted((tuple(r) for r in weblog.metadata_apps_visited(lines, meta, ranges, "US", S).collect()), key=str) == [
        ("app.a", "GAME"), ("app.b", None)]
    per_cat = {tuple(r) for r in weblog.top_apps_per_category(lines, meta, ranges, "US", 3, S).collect()}
    assert per_cat == {("GAME", "app.a", 2, 1)}
    days = {tuple(r) for r in weblog.store_visits_per_day(lines, S).collect()}
    assert {(str(d), n, a) for d, n, a in days} == {("2024-01-01", 7, 2)}


def test_ip_lookup_keeps_misses(inputs):
    lines, _, ranges = inputs
    got = {r.ip: (r.ip_num, r.country) for r in weblog.ip_country_lookup(lines, ranges).collect()}
    assert got["198.51.100.1"] == (3325256705, "DE")
    assert got["203.0.113.1"] == (3405803777, None)
    assert len(got) == 6


def test_top_client_ips(spark):
    lines = spark.createDataFrame([("a x",), ("a y",), ("b z",), ("nospace",), ("c",)], "value string")
    got = [tuple(r) for r in weblog.top_client_ips(lines, 2).collect()]
    assert got == [("a", 2, 0.4), ("b", 1, 0.2)]


def test_visit_events_partitioned_and_rerun(inputs, spark, scratch):
    lines, _, ranges = inputs
    extra = spark.createDataFrame(
        [(line(1, "192.0.2.9", f"https:{S}?id=app.z&").replace("01/Jan/2024:00:00:01 +0000", "31/Dec/2023:23:00:00 -0700"),),
         (line(1, "192.0.2.9", f"https:{S}?id=app.y&").replace("01/Jan/2024:00:00:01 +0000", "bad time"),)],
        "value string")
    table, rejected = f"{scratch}/events", f"{scratch}/rejected"
    events = load_visit_events(spark, lines.unionByName(extra), ranges, table, rejected, "first", S)
    assert events.count() == 8
    assert {str(r.day) for r in events.collect()} == {"2024-01-01"}
    assert sorted(os.listdir(table))[0].startswith("day=")
    reasons = sorted(r.reason for r in spark.read.parquet(rejected).collect())
    assert reasons == ["bad_time", "unparsed"]
    again = load_visit_events(spark, lines.limit(1), ranges, table, rejected, "second", S)
    assert again.count() == 1  # only the rerun day is replaced
    assert spark.read.parquet(rejected).count() == 2  # the second load rejects nothing and keeps what the first one rejected
    load_visit_events(spark, extra, ranges, table, rejected, "third", S)
    load_visit_events(spark, extra, ranges, table, rejected, "third", S)
    assert sorted((r.load, r.reason) for r in spark.read.parquet(rejected).collect()) == [("first", "bad_time"), ("first", "unparsed"), ("third", "bad_time")]


def test_app_dimension_upsert(spark, scratch):
    first = spark.createDataFrame([("x?id=a\t1\t2\t3\t4\tB",), ("x?id=a\t1\t2\t3\t4\tA",), ("x?id=b\t1",)], "value string")
    path = f"{scratch}/dim"
    rows = {tuple(r) for r in merge_app_dimension(spark, first, path).collect()}
    assert rows == {("a", "B", 2), ("b", None, 1)}
    assert {tuple(r) for r in merge_app_dimension(spark, first, path).collect()} == rows
    update = spark.createDataFrame([("x?id=b\t1\t2\t3\t4\tC",)], "value string")
    assert {tuple(r) for r in merge_app_dimension(spark, update, path).collect()} == {("a", "B", 2), ("b", "C", 1)}


def test_heavy_parse_is_not_repeated(spark):
    df = spark.createDataFrame([(v,) for v in LOG], "value string")
    ranges = spark.createDataFrame(RANGES, "ip_from long, ip_to long, country string")
    plan = plan_text(weblog.parse_access_log(df, ranges, "US", S))
    assert ".*?" not in plan  # no backtracking line regex
    assert plan.count("split(value") <= 2  # the line is split once per step, not once per use
    assert "NestedLoop" not in plan


def test_client_ip_concentration_with_ties(spark):
    lines = [f"{ip} x" for ip, n in [("a", 5), ("b", 3), ("c", 3), ("d", 1), ("e", 1)] for _ in range(n)] + ["nospace"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    r = weblog.client_ip_concentration(df, 50.0).first()
    assert (r.clients, r.lines, r.top_clients) == (5, 14, 3)
    assert r.top_client_share == 5 / 14 and r.top_clients_share == 11 / 14
    r2 = weblog.client_ip_concentration(df, 30.0).first()
    assert (r2.top_clients, r2.top_clients_share) == (2, 8 / 14)


def test_ip_numbers_are_worked_out_after_repeated_visits_are_dropped(spark, scratch):
    spark.createDataFrame([("x",)], "value string").write.text(f"{scratch}/log")
    ranges = spark.createDataFrame([(0, 9, "US")], "ip_from long, ip_to long, country string")
    plan = weblog.parse_access_log(spark.read.text(f"{scratch}/log"), ranges)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line and "value" in line]
    assert filters and not any("[0-9]{1,3}" in line for line in filters)
