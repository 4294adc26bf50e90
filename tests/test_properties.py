"""Property tests of column functions against plain-Python references, on random inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tributary.functions.net import ipv4_to_long
from tributary.functions.numbers import decode_binary, encode_binary
from tributary.functions.text import split_dropping_trailing

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_split(text: str, sep: str) -> list[str]:
    """String.split with a literal separator: trailing empty tokens dropped."""
    parts = text.split(sep)
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_ipv4(text: str):
    parts = text.split(".")
    if len(parts) != 4 or not all(1 <= len(p) <= 3 and p.isascii() and p.isdigit() for p in parts):
        return None
    nums = [int(p) for p in parts]
    if any(n > 255 for n in nums):
        return None
    return nums[0] * 16777216 + nums[1] * 65536 + nums[2] * 256 + nums[3]


@SETTINGS
@given(st.lists(st.text(alphabet=" ab\t", max_size=8), min_size=1, max_size=40))
def test_split_matches_java_semantics(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(split_dropping_trailing("c", " ")).collect()]
    assert got == [java_split(t, " ") for t in texts]


octet = st.one_of(st.integers(0, 300).map(str), st.sampled_from(["", "01", "007", "x", "1a", "-1", "0"]))


@SETTINGS
@given(st.lists(st.lists(octet, min_size=3, max_size=5).map(".".join), min_size=1, max_size=40))
def test_ipv4_matches_python(spark, ips):
    df = spark.createDataFrame([(ip,) for ip in ips], "c string")
    got = [r[0] for r in df.select(ipv4_to_long("c")).collect()]
    assert got == [python_ipv4(ip) for ip in ips]


@SETTINGS
@given(st.lists(st.integers(-(2 ** 63), 2 ** 63 - 1), min_size=1, max_size=40))
def test_binary_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c long")
    rows = df.select("c", encode_binary("c").alias("b")).select("c", "b", decode_binary("b").alias("d")).collect()
    assert all(r.c == r.d for r in rows)
    assert all(r.b == (format(r.c, "b") if r.c >= 0 else format(r.c + 2 ** 64, "b")) for r in rows)


STORE = "//play.example.test/store/apps/details"
FRAGMENTS = [" ", "[", "]", "&url=", "&", "%26", "https:", "http%3A", STORE, "id=", "id%3D", "a", "1.2.3.4", "x&"]


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1, max_size=60))
def test_line_parse_equals_string_methods(spark, lines):
    from tests.log_lines import line_parts
    from tributary.plans import weblog

    # Every line is made to qualify, so the parse itself is what is compared.
    values = [f"{line}&url=https:{STORE}{tail}" for line, tail in zip(lines, reversed(lines))]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = {r.value: r for r in weblog.parse_store_lines(df, STORE).collect()}
    for v in values:
        want = line_parts(v)
        r = rows[v]
        assert r.parsed == bool(want), v
        if want:
            assert (r.ip, r.time_text, r.url) == want, v


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.integers(0, 5)), min_size=1, max_size=40),
       st.integers(1, 4))
def test_top_k_with_ties_matches_python(spark, rows, k):
    from pyspark.sql import functions as F

    from tributary.operators.ranking import top_k_per_group

    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, g string, v int")
    got = {(r.id, r["rank"]) for r in top_k_per_group(df, ["g"], [F.col("v").desc()], k).collect()}
    want = set()
    for i, g, v in data:
        rank = 1 + sum(1 for _, g2, v2 in data if g2 == g and v2 > v)
        if rank <= k:
            want.add((i, rank))
    assert got == want
