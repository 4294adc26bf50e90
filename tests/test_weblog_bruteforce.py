"""Web-log parsing at sf0.01 against a plain-Python version with string methods, an exact dotted-quad check and a sorted search over the ranges."""

import bisect
import os
import re

import pyarrow.parquet as pq

from tests.log_lines import app_id, line_parts, visits_store
from tributary.plans import weblog

S = weblog.STORE_PATH
QUAD = re.compile(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}")


def column(path, name):
    return pq.read_table(path).column(name).to_pylist()


def python_visits(folder):
    ranges = sorted(zip(*[column(f"{folder}/ip_ranges.parquet", c) for c in ("ip_from", "ip_to", "country")]))
    starts = [r[0] for r in ranges]

    def country(ip):
        if not QUAD.fullmatch(ip):
            return None
        parts = [int(p) for p in ip.split(".")]
        if any(p > 255 for p in parts):
            return None
        n = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
        k = bisect.bisect_right(starts, n) - 1
        return ranges[k][2] if k >= 0 and ranges[k][0] <= n <= ranges[k][1] else None

    visits = set()
    for value in column(f"{folder}/access_log.parquet", "value"):
        if visits_store(value, S) and (parts := line_parts(value)):
            visits.add((parts[0], country(parts[0]), app_id(parts[2])))
    return visits


def python_metadata(folder):
    rows = []
    for value in column(f"{folder}/app_metadata.parquet", "value"):
        fields = value.split("\t")
        while fields and fields[-1] == "" and len(fields) > 1:
            fields.pop()
        if value != "" and all(f == "" for f in fields):
            fields = []
        f0 = fields[0] if fields else None
        address = f0[f0.index("id=") + 3:] if f0 is not None and "id=" in f0 else None
        rows.append((address, fields[5] if len(fields) > 5 else None))
    return rows


def test_parse_access_log_equals_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    want = {v for v in python_visits(folder) if v[1] == "US"}
    got = {tuple(r) for r in weblog.run_parse_access_log(spark, folder).collect()}
    assert got == want


def test_visits_by_country_equals_python(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    counts = {}
    for _, c, _ in python_visits(folder):
        counts[c] = counts.get(c, 0) + 1
    got = {r.country: r.visit_pairs for r in weblog.run_visits_by_country(spark, folder).collect()}
    assert got == counts


def test_parse_app_metadata_equals_python(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = sorted((tuple(r) for r in weblog.run_parse_app_metadata(spark, folder).collect()), key=str)
    assert got == sorted(python_metadata(folder), key=str)
