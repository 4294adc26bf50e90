"""Traffic reports from a web server's access log: lines and clients by status, ad source and user agent.

A line has the combined log form, its parts separated by one space each:

    client ident user [time] "request" status size "referer" "agent"

Lines of any other form are set aside unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import regex_fields
from tributary.session import scratch_path
from tributary.sources.files import read_table
from tributary.sources.sinks import stored, write_new

# Each part ends at a character that it can't hold, so a line is read once from left to right.
COMBINED_LINE = r'\A([^ ]+) [^ ]+ [^ ]+ \[[^\]]*\] "([^"]*)" ([0-9]{3}) (?:[0-9]+|-) "[^"]*" "([^"]*)"\z'
# The ad source in a request: the first `src` parameter, up to the next parameter, space or end.
SOURCE = r"[?&]src=([^& ]*)"
REPORTS = ("status", "source", "agent")


def parse_combined_lines(lines: DataFrame) -> DataFrame:
    """client, status, source and agent of every line in the combined form; `malformed` holds any other line."""
    parts = lines.select("value", *regex_fields("value", COMBINED_LINE, ["client", "request", "status", "agent"]))
    return parts.select(
        "client", "status", *regex_fields("request", SOURCE, ["source"]), "agent", F.when(F.col("client").isNull(), F.col("value")).alias("malformed"))


def traffic_reports(parsed: DataFrame) -> DataFrame:
    """(report, item, lines, clients): how many lines, from how many clients, each item of each report has.

    Lines are first counted by item and client, so that an item on most lines is spread over all tasks.
    """
    items = F.explode(F.array(*[F.struct(F.lit(name).alias("report"), F.col(name).alias("item")) for name in REPORTS]))
    by_client = parsed.select("client", items.alias("of")).select("of.*", "client").groupBy("report", "item", "client").agg(F.count(F.lit(1)).alias("n"))
    return by_client.groupBy("report", "item").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("clients"))


def traffic_report_job(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Whole job: parse the log once, write the table `{output}/{report}` of each report and the other lines to
    `{output}/malformed`; returns all reports as written."""
    parsed = stored(parse_combined_lines(lines), "combined-lines")
    write_new(parsed.where("client is null").select(F.col("malformed").alias("value")), f"{output}/malformed")
    reports = stored(traffic_reports(parsed.where("client is not null")), "traffic")
    for name in REPORTS:
        write_new(reports.where(F.col("report") == name), f"{output}/{name}")
    return spark.read.schema(reports.schema).parquet(*[f"{output}/{name}" for name in REPORTS])


def run_traffic_report(spark: SparkSession, base: str) -> DataFrame:
    """Write traffic tables by status, ad source and user agent, and set malformed lines aside."""
    return traffic_report_job(spark, read_table(spark, base, "access_log"), scratch_path(spark, "traffic-reports"))
