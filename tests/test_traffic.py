"""Traffic reports on log lines that the test makes up."""

import os

from tributary.plans.traffic import traffic_report_job

GOOD = [
    '10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET /r?src=mail&url=x HTTP/1.1" 200 12 "" "agent one"',
    '10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET /r?src=mail&url=x HTTP/1.1" 200 12 "" "agent one"',
    '10.0.0.2 a"b c [any time] "GET /r?a=1&src= HTTP/1.1" 404 - "ref" ""',
    '10.0.0.3 - - [] "" 200 0 "" "agent one"',
    'x - - [t] "GET /?xsrc=1 /?src=a?src=b" 200 1 "" "é"',
]
BAD = [
    "", " ", "10.0.0.1", GOOD[0] + " ", " " + GOOD[0], GOOD[0].replace("200", "20"), GOOD[0].replace(" 12 ", " x "),
    GOOD[0].replace("- -", "-  -"), GOOD[0].replace("agent", 'ag"ent'), GOOD[0].replace("[01", "[]01"),
]


def test_reports_and_lines_set_aside(spark, scratch):
    lines = spark.createDataFrame([(line,) for line in GOOD + BAD], "value string")
    got = {tuple(r) for r in traffic_report_job(spark, lines, f"{scratch}/traffic").collect()}
    assert got == {
        ("status", "200", 4, 3), ("status", "404", 1, 1),
        ("source", "mail", 2, 1), ("source", "", 1, 1), ("source", None, 1, 1), ("source", "a?src=b\""[:-1], 1, 1),
        ("agent", "agent one", 3, 2), ("agent", "", 1, 1), ("agent", "é", 1, 1),
    }
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/traffic/malformed").collect()) == sorted(BAD)
    assert {"status", "source", "agent", "malformed"} == set(os.listdir(f"{scratch}/traffic"))
    assert {r.report for r in spark.read.parquet(f"{scratch}/traffic/agent").collect()} == {"agent"}
