"""Column functions: exact edge cases, including odd rows (all values made up for the test)."""

import pytest

from tributary.functions.maps import recode_by_map
from tributary.functions.net import ipv4_to_long
from tributary.functions.numbers import (
    decode_binary, encode_binary, parse_int, parse_plain_decimal, round_half_up,
)
from tributary.functions.text import field_at, matches_whole, regex_fields, split_dropping_trailing, text_after_first
from tributary.functions.times import parse_log_time, utc_day
from tributary.functions.vectors import dot_product


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {type_}")


def test_split_like_java(spark):
    df = one_col(spark, [" p  q ", "", "   ", "a", "a b  ", None])
    got = [r[0] for r in df.select(split_dropping_trailing("c", " ")).collect()]
    assert got == [["", "p", "", "q"], [""], [], ["a"], ["a", "b"], None]


def test_split_tabs_and_field_at(spark):
    df = one_col(spark, ["u\tt\t\t\t\tGAME\tx\t\t", "\t\t", "only"])
    fields = split_dropping_trailing("c", "\t")
    got = df.select(fields.alias("f"), field_at(fields, 5).alias("cat"), field_at(fields, 0).alias("f0")).collect()
    assert got[0]["f"] == ["u", "t", "", "", "", "GAME", "x"] and got[0]["cat"] == "GAME"
    assert got[1]["f"] == [] and got[1]["f0"] is None
    assert got[2]["cat"] is None


def test_text_after_first(spark):
    df = one_col(spark, ["x?id=a&hl=en", "id%3Db", "a?hl=1&id=c&id=d", "none", "id=", None])
    got = [r[0] for r in df.select(text_after_first("c", ["id=", "id%3D"])).collect()]
    assert got == ["a&hl=en", "b", "c&id=d", None, "", None]


def test_ipv4_to_long(spark):
    df = one_col(spark, ["192.0.2.1", "0.0.0.0", "255.255.255.255", "256.1.1.1", "1.2.3", "1.2.3.4.5",
                         "01.2.3.4", "::1", "", "1.2.3.4 ", "a.b.c.d", None])
    got = [r[0] for r in df.select(ipv4_to_long("c")).collect()]
    assert got == [3221225985, 0, 4294967295, None, None, None, 16909060, None, None, None, None, None]


def test_binary_round_trip(spark):
    df = one_col(spark, [53, 0, 2, -5, 2147483647, -2147483648], "long")
    rows = df.select("c", encode_binary("c").alias("bits")).select("c", "bits", decode_binary("bits").alias("back")).collect()
    assert rows[0]["bits"] == "110101" and rows[1]["bits"] == "0" and rows[2]["bits"] == "10"
    assert rows[3]["bits"] == "1" * 61 + "011"
    assert all(r["c"] == r["back"] for r in rows)


def test_decode_binary_rejects_bad_text(spark):
    df = one_col(spark, ["102", "", "1" * 65, " 1", "10"])
    assert [r[0] for r in df.select(decode_binary("c")).collect()] == [None, None, None, None, 2]


def test_lenient_numbers(spark):
    df = one_col(spark, ["12", "-7", "+3", "1.5", "17.0", "x", "", "n/a", "99999999999", " 4"])
    assert [r[0] for r in df.select(parse_int("c")).collect()] == [12, -7, 3, None, None, None, None, None, None, None]
    df2 = one_col(spark, ["12", "-3.50", "+1", ".5", "1.", "n/a", ""])
    assert [r[0] for r in df2.select(parse_plain_decimal("c")).collect()] == [12.0, -3.5, None, None, None, None, None]


def test_round_half_up(spark):
    df = one_col(spark, [2.5, 3.5, -2.5, 0.49, None], "double")
    assert [r[0] for r in df.select(round_half_up("c")).collect()] == [3.0, 4.0, -3.0, 0.0, None]


def test_recode_by_map(spark):
    df = one_col(spark, ["France", "Japan", "India", None])
    got = [r[0] for r in df.select(recode_by_map("c", {"France": "Paris", "Japan": "Tokyo"})).collect()]
    assert got == ["Paris", "Tokyo", None, None]


def test_log_time_and_utc_day(spark):
    df = one_col(spark, ["01/Mar/2024:20:05:12 -0700", "29/Feb/2024:23:59:59 +0000", "1/Mar/2024:00:00:00 +0000",
                         "31/Feb/2024:00:00:00 +0000", "01/MAR/2024:00:00:00 +0000", "01/Mar/2024:00:00:00"])
    rows = df.select(utc_day(parse_log_time("c")).alias("d")).collect()
    assert [str(r["d"]) if r["d"] else None for r in rows] == ["2024-03-02", "2024-02-29", None, None, None, None]


def test_dot_product_strict(spark):
    df = spark.createDataFrame([([1.0, 2.0], [3.0, 4.0])], "a array<double>, b array<double>")
    assert df.select(dot_product("a", "b")).first()[0] == 11.0
    bad = spark.createDataFrame([([1.0, 2.0], [3.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception, match="lengths differ"):
        bad.select(dot_product("a", "b")).collect()


def test_matches_whole_and_regex_fields(spark):
    df = one_col(spark, ["ab12", "xab12", "ab12\n", None])
    assert [r[0] for r in df.select(matches_whole("c", "ab[0-9]+")).collect()] == [True, False, False, None]
    df2 = one_col(spark, ["k=v", "nothing", "a=", None])
    rows = df2.select(*regex_fields("c", "([a-z]+)=([a-z]*)", ["key", "val"])).collect()
    assert [tuple(r) for r in rows] == [("k", "v"), (None, None), ("a", ""), (None, None)]
    none_rows = df2.select(*regex_fields("c", "([a-z]+)=([a-z]*)", ["key", "val"], missing="None")).collect()
    assert tuple(none_rows[1]) == ("None", "None")
