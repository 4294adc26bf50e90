"""Loading jobs that write tables: visit events by day, the app dimension,
deduplicated log lines, flattened page views and quarantined TSV lines, and
the catalog-backed GPA report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans import pageviews, registrations, weblog
from tributary.session import scratch_path
from tributary.sources.catalog import ensure_database, fill_table, list_tables, recreate_table
from tributary.sources.files import read_lines, read_table
from tributary.sources.sinks import stored, upsert_snapshot, write_new, write_replacing_partitions
from tributary.sources.tsv import parse_tsv, rejected, well_formed

EVENT_SCHEMA = "event_time timestamp, ip string, country string, address string, day date"
EVENT_COLUMNS = ["event_time", "day", "ip", "country", "address"]


def visit_events(lines: DataFrame, ranges: DataFrame, store_path: str = weblog.STORE_PATH) -> tuple[DataFrame, DataFrame]:
    """(events, rejected) from raw lines, which are parsed once and stored for both.

    events: every parsed store-visit line with a well-formed time, repeats
    kept: event_time (UTC instant), day (its UTC date), ip, country (null when
    no range holds the ip) and address. rejected: qualifying lines that do not
    parse ('unparsed') or whose time is malformed ('bad_time').
    """
    time = F.when(F.col("parsed"), weblog.parse_log_time("time_text"))
    timed = weblog.parse_store_lines(lines, store_path).withColumn("event_time", time)
    reason = F.when(~F.col("parsed"), "unparsed").when(F.col("event_time").isNull(), "bad_time")
    parsed = stored(timed.select(
        "event_time", weblog.utc_day("event_time").alias("day"), "ip", "address", reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("value")), "store-lines")
    events = weblog.geolocate(parsed.where("reason is null"), ranges).select(*EVENT_COLUMNS)
    return events, parsed.where("reason is not null").select("value", "reason")


def load_visit_events(
    spark: SparkSession, lines: DataFrame, ranges: DataFrame, table_path: str, quarantine_path: str, load: str,
    store_path: str = weblog.STORE_PATH,
) -> DataFrame:
    """Write visit events partitioned by day (replacing only the days present)
    and the rejected lines; returns the events table as stored.

    `load` names this input, such as the day or file it comes from. Rejected lines have
    no reliable day of their own, so they are kept by load: repeating a load replaces its
    lines and leaves those of all others.
    """
    events, rejected = visit_events(lines, ranges, store_path)
    write_replacing_partitions(events, table_path, ["day"])
    write_replacing_partitions(rejected.withColumn("load", F.lit(load)), quarantine_path, ["load"])
    return spark.read.schema(EVENT_SCHEMA).parquet(table_path).select(*EVENT_COLUMNS)


def merge_app_dimension(spark: SparkSession, metadata_lines: DataFrame, table_path: str) -> DataFrame:
    """Upsert (address, category, lines) rows built from crawler lines into the app dimension."""
    return upsert_snapshot(spark, weblog.app_category_rows(metadata_lines), table_path, ["address"])


def write_distinct_lines(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write (value, occurrences) for each distinct line and return the stored table."""
    write_new(weblog.dedup_lines(lines), path)
    return spark.read.parquet(path)


def write_flat_page_views(spark: SparkSession, views: DataFrame, path: str) -> DataFrame:
    """Write one row per viewer (view_date, page_id, user_id) and return the stored table."""
    write_new(pageviews.flatten(views), path)
    return spark.read.parquet(path)


def write_malformed_lines(spark: SparkSession, students: DataFrame, voters: DataFrame, path: str) -> DataFrame:
    """Write the rejected student and voter lines with their reason; return the stored table."""
    write_new(registrations.malformed_lines(students, voters), path)
    return spark.read.parquet(path)


def parse_with_quarantine(
    spark: SparkSession, lines: DataFrame, fields, source: str, quarantine_path: str
) -> DataFrame:
    """Typed rows of the well-formed TSV lines; the rejected ones are written to
    `quarantine_path` as (source, value, reason), one row per occurrence."""
    parsed = parse_tsv(lines, fields)
    write_new(rejected(parsed).select(F.lit(source).alias("source"), "value", "reason"), quarantine_path)
    return well_formed(parsed, fields)


def gpa_by_registration_catalog(
    spark: SparkSession,
    students_path: str,
    voters_path: str,
    database: str,
    location: str,
    quarantine_path: str,
    over_age: int = 18,
) -> DataFrame:
    """Whole job: load student and voter TSV files into typed catalog tables,
    then report the mean rounded GPA per registration in SQL.

    Tables are created as external tables under `location`, so dropping and
    recreating them never deletes data files. Malformed lines are quarantined.
    """
    student_lines, voter_lines = read_lines(spark, students_path), read_lines(spark, voters_path)
    ensure_database(spark, database)
    ddl = {
        "students": "name STRING, age INT, gpa DOUBLE",
        "voters": "name STRING, age INT, registration STRING, contributions DOUBLE",
    }
    for table, columns in ddl.items():
        recreate_table(spark, f"{database}.{table}", columns, f"{location.rstrip('/')}/{table}")
    fill_table(registrations.parse_students(student_lines), f"{database}.students")
    fill_table(registrations.parse_voters(voter_lines), f"{database}.voters")
    write_new(registrations.malformed_lines(student_lines, voter_lines), quarantine_path)
    missing = set(ddl) - set(list_tables(spark, database))
    if missing:
        raise RuntimeError(f"catalog tables missing after load: {sorted(missing)}")
    return spark.sql(registrations.GPA_BY_REGISTRATION_SQL.format(db=database, over_age=int(over_age)))


# Jobs over a folder of parquet tables, writing under the checkpoint root.


def run_store_visit_events(spark: SparkSession, base: str) -> DataFrame:
    """Write parsed store visits as timestamped, geolocated events partitioned by UTC day."""
    return load_visit_events(
        spark, read_table(spark, base, "access_log"), read_table(spark, base, "ip_ranges"),
        scratch_path(spark, "visit-events"), scratch_path(spark, "visit-events-rejected"), load=base.rstrip("/").rsplit("/", 1)[-1],
    )


def run_app_category_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the app dimension (one category per app id) from crawler lines."""
    return merge_app_dimension(spark, read_table(spark, base, "app_metadata"), scratch_path(spark, "app-dimension"))


def run_dedup_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Write each distinct log line once with its number of occurrences."""
    return write_distinct_lines(spark, read_table(spark, base, "access_log"), scratch_path(spark, "distinct-lines"))


def run_flatten_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Write page views as one row per viewer."""
    return write_flat_page_views(spark, read_table(spark, base, "page_views"), scratch_path(spark, "flat-page-views"))


def run_malformed_tsv_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write the student and voter lines that fail parsing, with the reason."""
    return write_malformed_lines(
        spark, read_table(spark, base, "students"), read_table(spark, base, "voters"), scratch_path(spark, "malformed")
    )


def run_parse_students(spark: SparkSession, base: str) -> DataFrame:
    """Typed student rows; malformed lines go to a quarantine folder."""
    return parse_with_quarantine(
        spark, read_table(spark, base, "students"), registrations.STUDENT_FIELDS, "students",
        scratch_path(spark, "students-rejected"),
    )


def run_parse_voters(spark: SparkSession, base: str) -> DataFrame:
    """Typed voter rows; malformed lines go to a quarantine folder."""
    return parse_with_quarantine(
        spark, read_table(spark, base, "voters"), registrations.VOTER_FIELDS, "voters",
        scratch_path(spark, "voters-rejected"),
    )
