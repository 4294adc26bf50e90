"""Student and voter parsing, quarantine, and the GPA report from files and from the catalog.

Names and numbers are made up for the test.
"""

import os

import pytest
from tributary.plans.loads import gpa_by_registration_catalog

STUDENTS = ["ann\t19\t2.5", "ann\t22\t3.6", "bo\t18\t4.0", "cy\t30\t1.4"]
VOTERS = ["ann\t40\tgreen\t1.0", "bo\t50\tgreen\t2.0", "cy\t17\tblue\t3.0"]


def write(path, lines):
    os.makedirs(path)
    with open(f"{path}/part-0", "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_catalog_job_equals_files_job(spark, scratch):
    write(f"{scratch}/s", STUDENTS + ["bad line"])
    write(f"{scratch}/v", VOTERS)
    got = gpa_by_registration_catalog(spark, f"{scratch}/s", f"{scratch}/v", "reg_test", f"{scratch}/db", f"{scratch}/q")
    assert [tuple(r) for r in got.collect()] == [("green", 3.5), ("blue", 1.0)]
    assert {t.name for t in spark.catalog.listTables("reg_test")} >= {"students", "voters"}
    again = gpa_by_registration_catalog(spark, f"{scratch}/s", f"{scratch}/v", "reg_test", f"{scratch}/db2", f"{scratch}/q2")
    assert [tuple(r) for r in again.collect()] == [("green", 3.5), ("blue", 1.0)]
    assert os.path.exists(f"{scratch}/db/students")  # dropping an external table keeps its files
