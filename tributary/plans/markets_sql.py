"""DuckDB SQL stating what the market jobs return, over view `market_accounts`."""

MARKETS_PER_REGION = """
SELECT "REGION", COUNT(DISTINCT "MARKET") AS "MARKET_COUNT" FROM market_accounts
GROUP BY "REGION" ORDER BY "MARKET_COUNT" DESC
"""

TOP_MARKETS_PER_REGION = """
WITH counts AS (
  SELECT "REGION", "MARKET", COUNT(*) AS count FROM market_accounts
  WHERE "REGION" IS NOT NULL AND "MARKET" IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY "REGION" ORDER BY count DESC) AS INTEGER) AS rank FROM counts
)
SELECT "REGION", "MARKET", count, rank FROM ranked WHERE rank <= 2
"""

MARKET_ROWS_BY_REGION_MARKET = """
SELECT "REGION", "MARKET", COUNT(*) AS count FROM market_accounts GROUP BY 1, 2
"""

MARKET_AMOUNT_TOTALS = r"""
WITH a AS (
  SELECT "REGION",
         CASE WHEN regexp_full_match("AMOUNT", '-?[0-9]+(\.[0-9]+)?') THEN CAST("AMOUNT" AS DECIMAL(38, 12)) END AS amount
  FROM market_accounts
)
SELECT "REGION", CAST(SUM(amount) AS DOUBLE) AS total_amount, COUNT(amount) AS priced_rows,
       COUNT(*) - COUNT(amount) AS unpriced_rows
FROM a GROUP BY "REGION"
"""

MARKET_AMOUNT_TOTALS_BY_MARKET = r"""
WITH a AS (
  SELECT "REGION", "MARKET",
         CASE WHEN regexp_full_match("AMOUNT", '-?[0-9]+(\.[0-9]+)?') THEN CAST("AMOUNT" AS DECIMAL(38, 12)) END AS amount
  FROM market_accounts
)
SELECT "REGION", "MARKET", CAST(SUM(amount) AS DOUBLE) AS total_amount, COUNT(amount) AS priced_rows,
       COUNT(*) - COUNT(amount) AS unpriced_rows
FROM a GROUP BY "REGION", "MARKET"
"""
