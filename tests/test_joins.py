"""Keyed joins of every type, strict and lenient lookups, pair sums and the range join.

Flights, codes and ranges are made up for the test."""

import random
from collections import Counter

import pytest

from tests.conftest import plan_text
from tributary.operators.joins import join_keys, pair_sum_counts, range_lookup

LEFT = [(10, "oak"), (20, "elm"), (30, "fir"), (40, "yew")]
RIGHT = [(30, "fir"), (40, "yew"), (40, "ash"), (50, "box"), (60, "may")]


def values(df):
    return sorted(r["value"] for r in df.collect())


@pytest.mark.parametrize(
    "how, expected",
    [
        ("inner", ["fir", "yew"]), ("semi", ["fir", "yew"]), ("left_semi", ["fir", "yew"]),
        ("outer", ["oak", "elm", "fir", "yew", "ash", "box", "may"]), ("full", ["oak", "elm", "fir", "yew", "ash", "box", "may"]),
        ("full_outer", ["oak", "elm", "fir", "yew", "ash", "box", "may"]),
        ("left", ["oak", "elm", "fir", "yew"]), ("left_outer", ["oak", "elm", "fir", "yew"]),
        ("right", ["fir", "yew", "ash", "box", "may"]), ("right_outer", ["fir", "yew", "ash", "box", "may"]),
        ("anti", ["oak", "elm"]), ("left_anti", ["oak", "elm"]),
    ],
)
def test_join_types_on_all_columns(spark, how, expected):
    left = spark.createDataFrame(LEFT, "id int, value string")
    right = spark.createDataFrame(RIGHT, "id int, value string")
    assert values(join_keys(left, right, ["id", "value"], how)) == sorted(expected)


def test_inner_multiplies_semi_does_not(spark):
    left = spark.createDataFrame(LEFT, "id int, value string")
    right = spark.createDataFrame(RIGHT + [(30, "fir")], "id int, value string")
    assert join_keys(left, right, ["id", "value"], "inner").count() == 3
    assert join_keys(left, right, ["id", "value"], "semi").count() == 2


def test_semi_and_anti_partition_the_left_side(spark):
    left = spark.createDataFrame(LEFT + [(None, "N"), (10, "oak")], "id int, value string")
    right = spark.createDataFrame(RIGHT + [(None, "N")], "id int, value string")
    semi, anti = join_keys(left, right, ["id"], "semi"), join_keys(left, right, ["id"], "anti")
    assert sorted(values(semi) + values(anti)) == values(left)


def test_unknown_join_type(spark):
    df = spark.createDataFrame(LEFT, "id int, value string")
    with pytest.raises(ValueError):
        join_keys(df, df, ["id"], "sideways")


def flight_tables(spark, extra_flights=(), extra_airports=()):
    flights = spark.createDataFrame(
        [("QNB", "RVD", "D7", "31", "5:20"), ("WEX", "TUM", "K2", "702", "13:45"), ("WEX", "RVD", "V9", "6", "13:45"),
         ("RVD", "TUM", "D7", "55", "21:30"), ("TUM", "QNB", "D7", "9004", "21:30"), *extra_flights],
        "origin string, dest string, carrier string, flight string, departs string",
    )
    airports = spark.createDataFrame(
        [("RVD", "Riverdale Airport", "Riverdale", "RD"), ("TUM", "Tumble Creek Airport", "Tumble Creek", "TC"),
         ("QNB", "North Bay Field", "North Bay", "NB"), ("WEX", "West Exe Airfield", "West Exe", "TC"),
         *extra_airports],
        "code string, name string, city string, state string",
    )
    airlines = spark.createDataFrame(
        [("K2", "Kestrel Air"), ("D7", "Dune Wings"), ("V9", "Vole Air")], "code string, name string"
    )
    return flights, airports, airlines


def test_pair_sum(spark):
    odds = spark.createDataFrame([(v,) for v in range(-9, 10, 2)], "v int")
    r = pair_sum_counts(odds, "v", 4).first()
    assert (r.pairs, r.found) == (8, True)
    assert pair_sum_counts(odds, "v", 3).first().found is False
    assert pair_sum_counts(odds, "v", 18).first().pairs == 1
    assert pair_sum_counts(odds, "v", 18, allow_self=False).first().pairs == 0


def test_pair_sum_matches_brute_force(spark):
    rng = random.Random(7)
    vals = [rng.randint(0, 30) for _ in range(300)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    nums = [v for v in vals if v is not None]
    brute = sum(1 for a in nums for b in nums if a + b == 30)
    assert pair_sum_counts(df, "v", 30).first().pairs == brute


def test_range_lookup_matches_brute_force_and_hash_joins(spark):
    rng = random.Random(11)
    bounds = sorted(rng.sample(range(0, 1 << 32), 400))
    ranges = []
    for k in range(0, len(bounds) - 1, 2):
        ranges.append((bounds[k], bounds[k + 1], rng.choice(["US", "DE", None])))
    ranges.append((0, 5, "ZZ"))  # a tiny range at the start, made up for the test
    points = [rng.randrange(0, 1 << 32) for _ in range(2000)] + [lo for lo, _, _ in ranges] + [hi for _, hi, _ in ranges] + [None]
    rdf = spark.createDataFrame(ranges, "ip_from long, ip_to long, country string")
    pdf = spark.createDataFrame([(p,) for p in points], "n long")
    joined = range_lookup(pdf, "n", rdf)
    got = sorted(((r.n, r.country) for r in joined.collect()), key=str)

    def brute(p):
        if p is None:
            return None
        hits = [c for lo, hi, c in ranges if lo <= p <= hi]
        return hits[0] if hits else None

    assert got == sorted(((p, brute(p)) for p in points), key=str)
    plan = plan_text(joined)
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_missing_numbers_are_in_no_range(spark):
    ranges = spark.createDataFrame([(-70_000, 5, "A"), (6, 200_000, "B"), (None, 9, "C")], "ip_from long, ip_to long, country string")
    numbers = spark.createDataFrame([(None,), (None,), (-1,), (5,), (6,), (200_001,)], "n long")
    found = Counter((r.n, r.country) for r in range_lookup(numbers, "n", ranges).collect())
    assert found == Counter([(None, None), (None, None), (-1, "A"), (5, "A"), (6, "B"), (200_001, None)])
