"""File round trips and table writers."""

import os

import pytest

from tributary.sources.files import read_csv_strings, read_lines, write_csv, write_lines
from tributary.sources.sinks import read_snapshot, upsert_snapshot, write_new, write_replacing_partitions


def test_csv_round_trip_is_exact(spark, scratch):
    rows = [("a", "EMEA "), (None, ""), ("x,y", ' q"uote'), ("", None)]
    df = spark.createDataFrame(rows, "c1 string, c2 string")
    write_csv(df, f"{scratch}/csv")
    back = read_csv_strings(spark, f"{scratch}/csv")
    assert back.columns == ["c1", "c2"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(Exception):
        write_csv(df, f"{scratch}/csv")


def test_lines_round_trip_keeps_carriage_returns(spark, scratch):
    rows = [("a\r",), ("",), ("b\tc",)]
    write_lines(spark.createDataFrame(rows, "value string"), f"{scratch}/t", compression="gzip")
    assert sorted(r.value for r in read_lines(spark, f"{scratch}/t").collect()) == sorted(r[0] for r in rows)


def test_partition_replace_and_snapshots(spark, scratch):
    df = spark.createDataFrame([(1, "d1"), (2, "d2")], "v int, day string")
    write_replacing_partitions(df, f"{scratch}/p", ["day"])
    write_replacing_partitions(spark.createDataFrame([(3, "d2")], "v int, day string"), f"{scratch}/p", ["day"])
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/p").collect()) == [(1, "d1"), (3, "d2")]
    assert read_snapshot(spark, f"{scratch}/none") is None
    first = upsert_snapshot(spark, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), f"{scratch}/s", ["k"])
    assert sorted(map(tuple, first.collect())) == [("a", 1), ("b", 2)]
    second = upsert_snapshot(spark, spark.createDataFrame([("b", 5), ("c", 6)], "k string, v int"), f"{scratch}/s", ["k"])
    assert sorted(map(tuple, second.collect())) == [("a", 1), ("b", 5), ("c", 6)]
    os.makedirs(f"{scratch}/s/version=2")  # what a failed merge leaves behind
    assert sorted(map(tuple, read_snapshot(spark, f"{scratch}/s").collect())) == [("a", 1), ("b", 5), ("c", 6)]
    third = upsert_snapshot(spark, spark.createDataFrame([("a", 7)], "k string, v int"), f"{scratch}/s", ["k"])
    assert sorted(map(tuple, third.collect())) == [("a", 7), ("b", 5), ("c", 6)]
    write_new(df, f"{scratch}/n")
    with pytest.raises(Exception):
        write_new(df, f"{scratch}/n")


def test_csv_with_quoted_line_breaks(spark, scratch):
    write_csv(spark.createDataFrame([("a\nb", "c")], "c1 string, c2 string"), f"{scratch}/csv")
    assert [tuple(r) for r in read_csv_strings(spark, f"{scratch}/csv", quoted_line_breaks=True).collect()] == [("a\nb", "c")]
