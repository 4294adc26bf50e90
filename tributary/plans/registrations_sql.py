"""DuckDB SQL stating what the student and voter jobs return, over views `students` and `voters`."""

# Typed, well-formed rows and rejected lines of both tables.
_PARSED = r"""
WITH s_raw AS (
  SELECT value, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS f FROM students
), s AS (
  SELECT value, f,
    CASE WHEN len(f) <> 3 THEN 'field_count'
         WHEN (f[2] <> '' AND NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL))
           OR (f[3] <> '' AND NOT regexp_full_match(f[3], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')) THEN 'bad_number'
    END AS reason
  FROM s_raw
), parsed_students AS (
  SELECT NULLIF(f[1], '') AS name, TRY_CAST(NULLIF(f[2], '') AS INTEGER) AS age,
         TRY_CAST(NULLIF(f[3], '') AS DOUBLE) AS gpa
  FROM s WHERE reason IS NULL
), v_raw AS (
  SELECT value, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS f FROM voters
), v AS (
  SELECT value, f,
    CASE WHEN len(f) <> 4 THEN 'field_count'
         WHEN (f[2] <> '' AND NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL))
           OR (f[4] <> '' AND NOT regexp_full_match(f[4], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')) THEN 'bad_number'
    END AS reason
  FROM v_raw
), parsed_voters AS (
  SELECT NULLIF(f[1], '') AS name, TRY_CAST(NULLIF(f[2], '') AS INTEGER) AS age, NULLIF(f[3], '') AS registration,
         TRY_CAST(NULLIF(f[4], '') AS DOUBLE) AS contributions
  FROM v WHERE reason IS NULL
)
"""

PARSE_STUDENTS = _PARSED + "SELECT name, age, gpa FROM parsed_students"

PARSE_VOTERS = _PARSED + "SELECT name, age, registration, contributions FROM parsed_voters"

MALFORMED_TSV_LINES = _PARSED + """
SELECT 'students' AS source, value, reason FROM s WHERE reason IS NOT NULL
UNION ALL
SELECT 'voters', value, reason FROM v WHERE reason IS NOT NULL
"""

GPA_BY_REGISTRATION = _PARSED + """
SELECT pv.registration, AVG(ROUND(ps.gpa)) AS avg
FROM parsed_students ps JOIN parsed_voters pv ON ps.name = pv.name
WHERE ps.age > 18
GROUP BY pv.registration ORDER BY avg DESC
"""

STUDENT_VOTER_MATCHES = _PARSED + """
SELECT ps.name AS student_name, ps.age AS student_age, ps.gpa, pv.name AS voter_name, pv.age AS voter_age,
       pv.registration, pv.contributions
FROM parsed_students ps JOIN parsed_voters pv ON ps.name = pv.name
"""

VOTER_CONTRIBUTIONS_WHERE = _PARSED + """
SELECT COALESCE(SUM(contributions) FILTER (WHERE registration = 'green' AND age > 18), 0.0) AS total_contributions,
       COUNT(*) FILTER (WHERE registration = 'green' AND age > 18) AS passing_rows
FROM parsed_voters
"""

REGISTRATION_CONTRIBUTION_AVG = _PARSED + """
SELECT registration, COUNT(*) AS voters, AVG(contributions) AS avg_contributions
FROM parsed_voters GROUP BY registration
"""
