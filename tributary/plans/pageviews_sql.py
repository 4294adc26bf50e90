"""DuckDB SQL stating what the page-view jobs return, over view `page_views`."""

_FLAT = """
WITH flat AS (
  SELECT view_date, page_id, UNNEST(user_ids) AS user_id FROM page_views
)
"""

PAGE_VIEW_COUNTS = """
SELECT page_id, SUM(len(user_ids)) AS count FROM page_views
WHERE view_date > DATE '2024-03-15' AND len(user_ids) > 0
GROUP BY page_id
"""

PAGE_UNIQUE_USERS = _FLAT + """
SELECT page_id, COUNT(DISTINCT user_id) AS "USERS_COUNT" FROM flat
WHERE view_date > DATE '2024-03-15' GROUP BY page_id ORDER BY 2 DESC
"""

USER_DISTINCT_PAGES = _FLAT + """
SELECT user_id, COUNT(DISTINCT page_id) AS "PAGE_COUNT" FROM flat
WHERE view_date > DATE '2024-03-15' GROUP BY user_id ORDER BY 2 DESC
"""

DAILY_PAGE_VIEWS = """
WITH per_row AS (
  SELECT view_date, page_id, COALESCE(len(user_ids), 0) AS n, user_ids FROM page_views
), d AS (
  SELECT view_date, page_id, COUNT(DISTINCT u) AS distinct_users
  FROM (SELECT view_date, page_id, UNNEST(user_ids) AS u FROM page_views)
  GROUP BY ALL
)
SELECT p.view_date, p.page_id, COUNT(*) AS source_rows, SUM(p.n) AS views,
       COALESCE(ANY_VALUE(d.distinct_users), 0) AS distinct_users
FROM per_row p LEFT JOIN d ON p.view_date IS NOT DISTINCT FROM d.view_date AND p.page_id = d.page_id
GROUP BY p.view_date, p.page_id
"""

FLATTEN_PAGE_VIEWS = "SELECT view_date, page_id, UNNEST(user_ids) AS user_id FROM page_views"

PAGE_ID_BINARY_CODES = """
SELECT DISTINCT page_id, bin(CAST(page_id AS BIGINT)) AS bits, CAST(page_id AS BIGINT) AS decoded FROM page_views
"""

VIEWER_RETENTION = """
WITH active AS (
  SELECT DISTINCT view_date, user_id
  FROM (SELECT view_date, unnest(user_ids) AS user_id FROM page_views WHERE view_date IS NOT NULL) WHERE user_id IS NOT NULL
), cohorts AS (SELECT user_id, min(view_date) AS cohort_date FROM active GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, CAST(view_date - cohort_date AS INTEGER) AS days_after, count(*) AS viewers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, view_date, cohort_size
"""
