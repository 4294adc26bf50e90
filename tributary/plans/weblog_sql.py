"""DuckDB SQL stating what the web-log jobs return, over views `access_log`,
`app_metadata` and `ip_ranges`. Tests compare each job with its statement."""

# Store detail-page path used by the statements (the jobs' default).
STORE_PATH = "//store.appmarket.test/store/apps/details"

# Common table expressions: qualifying lines with their parse, geolocated
# distinct visits, and parsed metadata.
_VISITS = r"""
WITH store_lines AS (
  SELECT value, position(' ' IN value) AS p1, substr(value, p1 + 1) AS r1, position('[' IN r1) AS p2, substr(r1, p2 + 1) AS r2,
         position(']' IN r2) AS p3, substr(r2, 1, greatest(p3 - 1, 0)) AS time_text, substr(r2, p3 + 1) AS r3,
         position('&url=' IN r3) AS p4, replace(substr(r3, p4 + 5), '%26', '&') AS r4, position('&' IN r4) AS p5,
         split_part(r4, '&', 1) AS url, least(p1, p2, p3, p4, p5) > 0 AS parsed
  FROM access_log
  WHERE regexp_matches(value, '(?s)&url=(?:https?:|https?%3A)\Q__STORE__\E')
),
parsed_lines AS (
  SELECT value, time_text, url,
         split_part(value, ' ', 1) AS ip,
         CASE WHEN regexp_matches(url, 'id(?:=|%3D)') THEN regexp_extract(url, '(?s)id(?:=|%3D)(.*)', 1) END AS address
  FROM store_lines WHERE parsed
),
located AS (
  SELECT p.*, r.country
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                AND TRY_CAST(split_part(ip, '.', 1) AS BIGINT) <= 255
                AND TRY_CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
                AND TRY_CAST(split_part(ip, '.', 3) AS BIGINT) <= 255
                AND TRY_CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
           THEN TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                + TRY_CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip, '.', 4) AS BIGINT)
      END AS ip_num
    FROM parsed_lines
  ) p
  LEFT JOIN ip_ranges r ON p.ip_num BETWEEN r.ip_from AND r.ip_to
),
visits AS (SELECT DISTINCT ip, country, address FROM located),
us_visits AS (SELECT * FROM visits WHERE country = 'US'),
fields AS (
  SELECT CASE WHEN value <> '' AND rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS f
  FROM app_metadata
),
metadata AS (
  SELECT CASE WHEN position('id=' IN f[1]) > 0 THEN substr(f[1], position('id=' IN f[1]) + 3) END AS address,
         f[6] AS category
  FROM fields
)
""".replace("__STORE__", STORE_PATH)

STORE_VISIT_LINES = r"""
SELECT value FROM access_log
WHERE regexp_matches(value, '(?s)&url=(?:https?:|https?%3A)\Q__STORE__\E')
""".replace("__STORE__", STORE_PATH)

PARSE_ACCESS_LOG = _VISITS + "SELECT ip, country, address FROM us_visits"

PARSE_APP_METADATA = _VISITS + "SELECT address, category FROM metadata"

TOP_APP_CATEGORIES = _VISITS + """
SELECT m.category, COUNT(*) AS category_count
FROM us_visits v JOIN metadata m ON v.address = m.address
GROUP BY m.category ORDER BY category_count DESC
"""

CATEGORY_COUNTS_BY_COUNTRY = _VISITS + """
SELECT v.country, m.category, COUNT(*) AS category_count
FROM visits v JOIN metadata m ON v.address = m.address
GROUP BY v.country, m.category
"""

IP_COUNTRY_LOOKUP = r"""
WITH ips AS (SELECT DISTINCT split_part(value, ' ', 1) AS ip FROM access_log WHERE position(' ' IN value) > 0),
nums AS (
  SELECT ip,
    CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND TRY_CAST(split_part(ip, '.', 1) AS BIGINT) <= 255
              AND TRY_CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
              AND TRY_CAST(split_part(ip, '.', 3) AS BIGINT) <= 255
              AND TRY_CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
         THEN TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
              + TRY_CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip, '.', 4) AS BIGINT)
    END AS ip_num
  FROM ips
)
SELECT n.ip, n.ip_num, r.country FROM nums n LEFT JOIN ip_ranges r ON n.ip_num BETWEEN r.ip_from AND r.ip_to
"""

UNPARSED_STORE_LINES = _VISITS + """
SELECT value, COUNT(*) AS line_count FROM store_lines WHERE NOT parsed GROUP BY value
"""

VISITS_BY_COUNTRY = _VISITS + """
SELECT country, COUNT(*) AS visit_pairs FROM visits GROUP BY country ORDER BY visit_pairs DESC
"""

TOP_APPS_PER_CATEGORY = _VISITS + """
, per_app AS (
  SELECT m.category, v.address, COUNT(*) AS visits
  FROM us_visits v JOIN metadata m ON v.address = m.address
  WHERE m.category IS NOT NULL
  GROUP BY m.category, v.address
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY visits DESC) AS INTEGER) AS rank FROM per_app
)
SELECT category, address, visits, rank FROM ranked WHERE rank <= 3
"""

_LOG_TIME = r"""
, timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text,
              '[0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
         THEN timezone('UTC', try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z')) END AS event_time
  FROM located
)
"""

STORE_VISITS_PER_DAY = _VISITS + _LOG_TIME + """
SELECT CAST(event_time AS DATE) AS day, COUNT(*) AS visit_lines, COUNT(DISTINCT address) AS distinct_apps
FROM timed WHERE event_time IS NOT NULL GROUP BY 1
"""

STORE_VISIT_EVENTS = _VISITS + _LOG_TIME + """
SELECT event_time, CAST(event_time AS DATE) AS day, ip, country, address
FROM timed WHERE event_time IS NOT NULL
"""

METADATA_DUPLICATE_APPS = _VISITS + """
SELECT address, COUNT(*) AS line_count, COUNT(DISTINCT category) AS category_count,
       list_sort(list_distinct(list(category))) AS categories
FROM metadata WHERE address IS NOT NULL GROUP BY address HAVING COUNT(*) >= 2
"""

APP_VISITS_WITH_METADATA = _VISITS + """
SELECT v.ip, v.address, m.category
FROM us_visits v LEFT JOIN metadata m ON v.address = m.address
"""

APPS_WITHOUT_METADATA = _VISITS + """
SELECT address, COUNT(DISTINCT ip) AS visitors
FROM visits
WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM metadata WHERE address IS NOT NULL)
GROUP BY address
"""

METADATA_APPS_VISITED = _VISITS + """
SELECT address, category FROM metadata
WHERE address IN (SELECT address FROM us_visits WHERE address IS NOT NULL)
"""

APP_ID_RECONCILIATION = _VISITS + """
, v AS (SELECT address, COUNT(DISTINCT ip) AS visitors FROM visits WHERE address IS NOT NULL GROUP BY address),
m AS (SELECT address, COUNT(*) AS metadata_lines FROM metadata WHERE address IS NOT NULL GROUP BY address)
SELECT COALESCE(v.address, m.address) AS address,
       COALESCE(v.visitors, 0) AS visitors, COALESCE(m.metadata_lines, 0) AS metadata_lines
FROM v FULL OUTER JOIN m ON v.address = m.address
"""

TOP_VISITED_APPS = _VISITS + """
SELECT address, COUNT(DISTINCT ip) AS visitors FROM us_visits WHERE address IS NOT NULL
GROUP BY address ORDER BY visitors DESC, address ASC LIMIT 20
"""

TOP_CLIENT_IPS = """
WITH total AS (SELECT COUNT(*) AS n FROM access_log)
SELECT split_part(value, ' ', 1) AS ip, COUNT(*) AS lines, COUNT(*) / (SELECT n FROM total) AS share
FROM access_log WHERE position(' ' IN value) > 0
GROUP BY 1 ORDER BY lines DESC, ip ASC LIMIT 10
"""

DEDUP_ACCESS_LOG = "SELECT value, COUNT(*) AS occurrences FROM access_log GROUP BY value"

APP_CATEGORY_DIMENSION = _VISITS + """
SELECT address, MAX(category) AS category, COUNT(*) AS lines FROM metadata WHERE address IS NOT NULL GROUP BY address
"""

RECODE_COUNTRY_NAMES = """
SELECT ip_from, ip_to, country,
  CASE country WHEN 'US' THEN 'United States' WHEN 'DE' THEN 'Germany' WHEN 'FR' THEN 'France'
               WHEN 'JP' THEN 'Japan' END AS country_name
FROM ip_ranges
"""

CATEGORY_VISITS_BY_DAY = _VISITS + _LOG_TIME + """
, daily AS (
  SELECT DISTINCT CAST(event_time AS DATE) AS day, ip, address FROM timed
  WHERE event_time IS NOT NULL AND country = 'US'
)
SELECT d.day, m.category, COUNT(*) AS category_count
FROM daily d JOIN metadata m ON d.address = m.address
GROUP BY d.day, m.category
"""

HOURLY_STORE_VISITS = _VISITS + _LOG_TIME + """
SELECT date_trunc('hour', event_time) AS hour, COUNT(*) AS visit_lines, COUNT(DISTINCT ip) AS clients
FROM timed WHERE event_time IS NOT NULL GROUP BY 1
"""

CATEGORY_SHARE_BY_COUNTRY = _VISITS + """
, counts AS (
  SELECT v.country, m.category, COUNT(*) AS category_count
  FROM visits v JOIN metadata m ON v.address = m.address
  GROUP BY v.country, m.category
)
SELECT country, category, category_count,
       category_count / SUM(category_count) OVER (PARTITION BY country) AS share
FROM counts
"""

CLIENT_IP_CONCENTRATION = """
WITH per_ip AS (
  SELECT split_part(value, ' ', 1) AS ip, COUNT(*) AS n FROM access_log WHERE position(' ' IN value) > 0 GROUP BY 1
), ranked AS (
  SELECT n, row_number() OVER (ORDER BY n DESC, ip) AS pos, COUNT(*) OVER () AS clients FROM per_ip
), total AS (SELECT COUNT(*) AS lines FROM access_log)
SELECT MAX(clients) AS clients, (SELECT lines FROM total) AS lines,
       MAX(n) / (SELECT lines FROM total) AS top_client_share,
       CAST(CEIL(MAX(clients) * 1.0 / 100) AS BIGINT) AS top_clients,
       SUM(n) FILTER (WHERE pos <= CEIL(clients * 1.0 / 100)) / (SELECT lines FROM total) AS top_clients_share
FROM ranked
"""

VISITOR_SESSIONS = _VISITS + _LOG_TIME + """
, marked AS (
  SELECT ip, event_time, address, event_time - lag(event_time) OVER w > INTERVAL 30 MINUTES AS rested
  FROM timed WHERE event_time IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY event_time)
), numbered AS (
  SELECT *, count(*) FILTER (rested) OVER (PARTITION BY ip ORDER BY event_time) AS session FROM marked
)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS visits, count(DISTINCT address) AS apps
FROM numbered GROUP BY ip, session
"""

CLIENT_BURSTS = r"""
WITH client_lines AS (
  SELECT split_part(value, ' ', 1) AS ip,
         regexp_extract(value, '(?s)^[^ ]* [^\[]*\[([^]]*)]', 1) AS time_text
  FROM access_log WHERE value LIKE '% %'
), timed AS (
  SELECT ip, timezone('UTC', try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z')) AS event_time
  FROM client_lines
  WHERE regexp_full_match(time_text,
    '[0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
)
SELECT ip, date_trunc('hour', event_time) AS hour_start, count(*) AS lines
FROM timed WHERE event_time IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
"""

TRAFFIC_REPORT = r"""
WITH parsed AS (
  SELECT regexp_extract(value, '^([^ ]+) [^ ]+ [^ ]+ \[[^\]]*\] "([^"]*)" ([0-9]{3}) (?:[0-9]+|-) "[^"]*" "([^"]*)"$',
                        ['client', 'request', 'status', 'agent']) AS f
  FROM access_log
  WHERE regexp_full_match(value, '[^ ]+ [^ ]+ [^ ]+ \[[^\]]*\] "[^"]*" [0-9]{3} (?:[0-9]+|-) "[^"]*" "[^"]*"')
), items AS (
  SELECT 'status' AS report, f.status AS item, f.client FROM parsed
  UNION ALL
  SELECT 'source', CASE WHEN regexp_matches(f.request, '[?&]src=') THEN regexp_extract(f.request, '[?&]src=([^& ]*)', 1) END, f.client FROM parsed
  UNION ALL
  SELECT 'agent', f.agent, f.client FROM parsed
)
SELECT report, item, count(*) AS lines, count(DISTINCT client) AS clients FROM items GROUP BY report, item
"""
