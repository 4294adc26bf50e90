"""Account reports by region and market from a headed CSV of string columns.

Text is compared exactly: case and trailing spaces make separate groups, and
null is its own group where a report keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.numbers import PLAIN_DECIMAL
from tributary.operators.ranking import top_k_per_group
from tributary.sources.files import read_csv_strings, read_table


def read_accounts(spark: SparkSession, csv_path: str) -> DataFrame:
    """The accounts as a headed CSV, every column a string."""
    return read_csv_strings(spark, csv_path, header=True)


def markets_per_region(accounts: DataFrame) -> DataFrame:
    """(REGION, MARKET_COUNT): distinct non-null markets per region, most first; null region kept."""
    return (
        accounts.groupBy("REGION")
        .agg(F.count_distinct("MARKET").alias("MARKET_COUNT"))
        .orderBy(F.col("MARKET_COUNT").desc())
    )


def market_rows(accounts: DataFrame) -> DataFrame:
    """(REGION, MARKET, count): rows per pair, null a value on either side."""
    return accounts.groupBy("REGION", "MARKET").agg(F.count(F.lit(1)).alias("count"))


def top_markets_per_region(accounts: DataFrame, k: int = 2) -> DataFrame:
    """(REGION, MARKET, count, rank): markets ranked by rows within a region, ties kept.

    Pairs with a null region or market are dropped before ranking.
    """
    counts = market_rows(accounts).na.drop(subset=["REGION", "MARKET"])
    return top_k_per_group(counts, ["REGION"], [F.col("count").desc()], k).select(
        "REGION", "MARKET", "count", F.col("rank").cast("int")
    )


def amount_totals(accounts: DataFrame, keys: tuple[str, ...] = ("REGION",)) -> DataFrame:
    """(keys..., total_amount, priced_rows, unpriced_rows) with AMOUNT cast leniently.

    AMOUNT counts when it is a plain decimal number; anything else ('', 'n/a')
    is unpriced. Null keys are groups of their own.
    """
    amount = F.when(F.col("AMOUNT").rlike(PLAIN_DECIMAL), F.col("AMOUNT"))
    return (
        accounts.select(*keys, amount.alias("amount"))
        .groupBy(*keys)
        .agg(
            F.sum(F.col("amount").cast("double")).alias("total_amount"),
            F.count("amount").alias("priced_rows"),
            F.count(F.when(F.col("amount").isNull(), F.lit(1))).alias("unpriced_rows"),
        )
    )


def run_markets_per_region_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    return markets_per_region(read_accounts(spark, csv_path))


def run_top_markets_per_region_csv(spark: SparkSession, csv_path: str, k: int = 2) -> DataFrame:
    return top_markets_per_region(read_accounts(spark, csv_path), k)


def run_market_rows_by_region_market(spark: SparkSession, base: str) -> DataFrame:
    """Account rows per region and market, null a group on either side."""
    return market_rows(read_table(spark, base, "market_accounts"))


def run_market_amount_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total opportunity amount per region, with priced and unpriced row counts."""
    return amount_totals(read_table(spark, base, "market_accounts"))


def run_market_amount_totals_by_market(spark: SparkSession, base: str) -> DataFrame:
    """Total opportunity amount per region and market, with priced and unpriced row counts."""
    return amount_totals(read_table(spark, base, "market_accounts"), ("REGION", "MARKET"))
