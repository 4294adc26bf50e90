"""Streaming jobs: running word count, running page-view counts, the running
category report, busy clients by hour, and continuous parsing of log lines into distinct visits.

State notes. Word and page counts keep one row per key for ever (complete
mode), which is bounded by the number of distinct keys. Distinct visits keep
one state row per (ip, app) pair ever seen; the jobs define distinctness over
the whole history, so that state is never expired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans import pageviews, weblog, words
from tributary.session import scratch_path
from tributary.sources.files import read_table, table_glob
from tributary.streaming.sinks import (
    latest_snapshot, read_growing_counts, start_append_parquet, start_complete_snapshots, start_growing_counts, stream_table,
)


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running (word, count) over a stream of lines (complete mode)."""
    return words.word_count(lines)


def page_view_count_stream(rows: DataFrame, day: str = pageviews.DEFAULT_AFTER) -> DataFrame:
    """Running (page_id, count) of views after `day` over a stream of page-view rows."""
    viewed = pageviews.after(rows, day).where(pageviews.views_in_row() > 0)
    return viewed.groupBy("page_id").agg(F.sum(pageviews.views_in_row()).cast("long").alias("count"))


def distinct_visit_stream(lines: DataFrame, ranges: DataFrame, country: str = "US",
                          store_path: str = weblog.STORE_PATH) -> DataFrame:
    """Stream of (ip, country, address) visits, each pair emitted once ever.

    Lines are parsed and geolocated against static ranges (map-side), then
    deduplicated with state keyed by (ip, address)."""
    parsed = weblog.parsed_visit_lines(lines, store_path).select("ip", "address")
    located = weblog.geolocate(parsed, ranges, country=country)
    return located.dropDuplicates(["ip", "address"]).select("ip", "country", "address")


def category_report_stream(lines: DataFrame, metadata_lines: DataFrame, ranges: DataFrame, country: str = "US",
                           store_path: str = weblog.STORE_PATH) -> DataFrame:
    """Running (category, category_count) of distinct visits joined to static metadata.

    Each new distinct (ip, app) visit adds the number of metadata lines of its
    app to each category, so a repeated visit in a later batch adds nothing."""
    visits = distinct_visit_stream(lines, ranges, country, store_path).where(F.col("address").isNotNull())
    meta = (
        weblog.parse_app_metadata(metadata_lines)
        .where(F.col("address").isNotNull())
        .groupBy("address", "category")
        .agg(F.count(F.lit(1)).alias("__lines"))
    )
    return visits.join(meta, "address").groupBy("category").agg(F.sum("__lines").cast("long").alias("category_count"))


#: Columns that name one client's hour.
CLIENT_HOUR = ["ip", "hour_start"]


def client_hour_stream(lines: DataFrame) -> DataFrame:
    """Running (ip, hour_start, lines): log lines of each client in each UTC hour.

    No line is too late for its hour, so there is no watermark: state holds one
    small row for every client and hour ever seen.
    """
    timed = weblog.client_times(lines)
    return timed.groupBy("ip", weblog.utc_hour("event_time").alias("hour_start")).agg(F.count(F.lit(1)).alias("lines"))


def client_bursts_job(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int = 1, least: int = 5) -> DataFrame:
    """Report every client that sends `least` lines or more within one UTC hour, from
    parquet log-line files under `source`.

    The report at `output` grows while the stream runs; after a stop, the same
    call takes up where the checkpoint ends. Returns the report so far.
    """
    counts = client_hour_stream(stream_table(spark, source, files_per_batch=files_per_batch))
    start_growing_counts(counts, CLIENT_HOUR, "lines", least, output, checkpoint).awaitTermination()
    return read_growing_counts(spark, output, CLIENT_HOUR, "lines")


def word_count_job(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Run the word count over parquet line files under `source` until they are
    consumed; returns the latest complete result."""
    lines = stream_table(spark, source, files_per_batch=files_per_batch)
    start_complete_snapshots(word_count_stream(lines), output, checkpoint).awaitTermination()
    return latest_snapshot(spark, output)


def page_view_count_job(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int = 1,
                        day: str = pageviews.DEFAULT_AFTER) -> DataFrame:
    """Run the page-view counts over parquet page-view files under `source`."""
    rows = stream_table(spark, source, files_per_batch=files_per_batch)
    start_complete_snapshots(page_view_count_stream(rows, day), output, checkpoint).awaitTermination()
    return latest_snapshot(spark, output)


def category_report_job(spark: SparkSession, source: str, metadata_lines: DataFrame, ranges: DataFrame, output: str,
                        checkpoint: str, files_per_batch: int = 1, country: str = "US") -> DataFrame:
    """Run the category report over parquet log-line files under `source`."""
    lines = stream_table(spark, source, files_per_batch=files_per_batch)
    report = category_report_stream(lines, metadata_lines, ranges, country)
    start_complete_snapshots(report, output, checkpoint).awaitTermination()
    return latest_snapshot(spark, output)


def distinct_visits_job(spark: SparkSession, source: str, ranges: DataFrame, output: str, checkpoint: str,
                        files_per_batch: int = 1, country: str = "US") -> DataFrame:
    """Append each new distinct visit from parquet log-line files under `source`
    to the parquet folder `output`; returns the folder's rows."""
    lines = stream_table(spark, source, files_per_batch=files_per_batch)
    start_append_parquet(distinct_visit_stream(lines, ranges, country), output, checkpoint).awaitTermination()
    return spark.read.parquet(output)


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    return scratch_path(spark, f"{name}-out"), scratch_path(spark, f"{name}-ckpt")


def run_streaming_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Running word count over a stream of crawler lines."""
    return word_count_job(spark, table_glob(base, "app_metadata"), *_paths(spark, "word-count"))


def run_streaming_page_view_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running page-view counts over a stream of page-view rows."""
    return page_view_count_job(spark, table_glob(base, "page_views"), *_paths(spark, "page-views"))


def run_streaming_top_categories(spark: SparkSession, base: str) -> DataFrame:
    """Running category report over a stream of log lines."""
    return category_report_job(
        spark, table_glob(base, "access_log"), read_table(spark, base, "app_metadata"),
        read_table(spark, base, "ip_ranges"), *_paths(spark, "top-categories"),
    )


def run_stream_parse_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Stream the log and append each new distinct geolocated store visit."""
    return distinct_visits_job(spark, table_glob(base, "access_log"), read_table(spark, base, "ip_ranges"),
                               *_paths(spark, "visits"))


def run_streaming_client_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Clients that send many log lines within one hour, over a stream of log lines."""
    return client_bursts_job(spark, table_glob(base, "access_log"), *_paths(spark, "bursts"))
