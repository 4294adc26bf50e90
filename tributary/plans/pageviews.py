"""Page-view reports over rows (view_date, page_id, user_ids array<string>).

Every element of user_ids is one view, null elements and repeated users
included; empty or null arrays give none. Counts that need no distinctness
sum array sizes instead of exploding; distinct counts explode and let Spark
aggregate distinct (page, user) pairs before counting, which spreads a
popular page over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.numbers import decode_binary, encode_binary
from tributary.sources.files import read_table

DEFAULT_AFTER = "2024-03-15"


def views_in_row() -> F.Column:
    """Number of elements in user_ids; 0 for a null array."""
    return F.coalesce(F.array_size("user_ids"), F.lit(0))


def after(df: DataFrame, day: str) -> DataFrame:
    """Rows with view_date strictly after an ISO date; null dates drop."""
    return df.where(F.col("view_date") > F.to_date(F.lit(day)))


def flatten(df: DataFrame) -> DataFrame:
    """(view_date, page_id, user_id): one row per array element, nulls and repeats kept."""
    return df.select("view_date", "page_id", F.explode("user_ids").alias("user_id"))


def page_view_counts(df: DataFrame, day: str = DEFAULT_AFTER) -> DataFrame:
    """(page_id, count): views after `day`, pages with at least one view."""
    return (
        after(df, day)
        .groupBy("page_id")
        .agg(F.sum(views_in_row()).cast("long").alias("count"))
        .where(F.col("count") > 0)
    )


def page_unique_users(df: DataFrame, day: str = DEFAULT_AFTER) -> DataFrame:
    """(page_id, USERS_COUNT): distinct non-null viewers after `day`, most first."""
    return (
        flatten(after(df, day))
        .groupBy("page_id")
        .agg(F.count_distinct("user_id").alias("USERS_COUNT"))
        .orderBy(F.col("USERS_COUNT").desc())
    )


def user_distinct_pages(df: DataFrame, day: str = DEFAULT_AFTER) -> DataFrame:
    """(user_id, PAGE_COUNT): distinct pages per user after `day` (null user a group), most first."""
    return (
        flatten(after(df, day))
        .groupBy("user_id")
        .agg(F.count_distinct("page_id").alias("PAGE_COUNT"))
        .orderBy(F.col("PAGE_COUNT").desc())
    )


def page_unique_users_approx(df: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """(page_id, approx_users): HyperLogLog estimate of distinct non-null users, all dates."""
    return (
        flatten(df)
        .where(F.col("user_id").isNotNull())
        .groupBy("page_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log2_buckets))).alias("approx_users"))
    )


def daily_page_views(df: DataFrame) -> DataFrame:
    """(view_date, page_id, source_rows, views, distinct_users) per day and page, null day a group.

    One pass: `posexplode_outer` keeps rows with empty or null arrays as a
    single null element, so source rows are the rows at position 0 or null.
    """
    exploded = df.select("view_date", "page_id", F.posexplode_outer("user_ids").alias("pos", "user_id"))
    pos = F.col("pos")
    return exploded.groupBy("view_date", "page_id").agg(
        F.count(F.when(pos.isNull() | (pos == 0), F.lit(1))).alias("source_rows"),
        F.count(pos).alias("views"),
        F.count_distinct("user_id").alias("distinct_users"),
    )



def viewer_retention(df: DataFrame) -> DataFrame:
    """(cohort_date, days_after, viewers, cohort_size, retention): of the viewers first seen on a date, how many view
    any page on each later day.

    Days and viewers without a value don't count. Views are reduced to one row per viewer and day, and a viewer's first
    day is found among these, so no two days of a viewer are ever paired.
    """
    listed = df.where("view_date is not null").select("view_date", F.explode(F.array_distinct("user_ids")).alias("user_id"))
    active = listed.where("user_id is not null").distinct()
    cohort = active.withColumn("cohort_date", F.min("view_date").over(Window.partitionBy("user_id")))
    days = cohort.groupBy("cohort_date", F.date_diff("view_date", "cohort_date").alias("days_after")).agg(F.count(F.lit(1)).alias("viewers"))
    # All of a cohort's viewers are active on its own date.
    size = F.max("viewers").over(Window.partitionBy("cohort_date"))
    return days.withColumn("cohort_size", size).withColumn("retention", F.col("viewers") / F.col("cohort_size"))

def run_page_view_counts(spark: SparkSession, base: str) -> DataFrame:
    return page_view_counts(read_table(spark, base, "page_views"))


def run_page_unique_users(spark: SparkSession, base: str) -> DataFrame:
    return page_unique_users(read_table(spark, base, "page_views"))


def run_user_distinct_pages(spark: SparkSession, base: str) -> DataFrame:
    return user_distinct_pages(read_table(spark, base, "page_views"))


def run_page_unique_users_approx(spark: SparkSession, base: str) -> DataFrame:
    return page_unique_users_approx(read_table(spark, base, "page_views"))


def run_daily_page_views(spark: SparkSession, base: str) -> DataFrame:
    return daily_page_views(read_table(spark, base, "page_views"))


def page_id_binary_codes(df: DataFrame) -> DataFrame:
    """(page_id, bits, decoded): base-2 text of each distinct page id and its decoding."""
    return (
        df.select("page_id").distinct()
        .withColumn("bits", encode_binary("page_id"))
        .withColumn("decoded", decode_binary("bits"))
    )


def run_page_id_binary_codes(spark: SparkSession, base: str) -> DataFrame:
    return page_id_binary_codes(read_table(spark, base, "page_views"))


def run_viewer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each day's new viewers that come back on each later day."""
    return viewer_retention(read_table(spark, base, "page_views"))
