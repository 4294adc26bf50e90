"""DuckDB SQL stating what the flight jobs return, over views `flights`, `airports`, `airlines`."""

_DIMS = """
WITH cities AS (SELECT code, MAX(city) AS city FROM airports GROUP BY code),
names AS (SELECT code, MAX(name) AS name FROM airlines GROUP BY code)
"""

FLIGHT_ROUTE_LABELS_LENIENT = _DIMS + """
SELECT o.city AS origin_city, d.city AS dest_city, n.name AS airline, f.flight, f.departs
FROM flights f
LEFT JOIN cities o ON f.origin = o.code
LEFT JOIN cities d ON f.dest = d.code
LEFT JOIN names n ON f.carrier = n.code
"""

UNKNOWN_FLIGHT_CODES = """
WITH roles AS (
  SELECT 'origin' AS role, origin AS code FROM flights
  UNION ALL SELECT 'dest', dest FROM flights
  UNION ALL SELECT 'carrier', carrier FROM flights
)
SELECT role, code, COUNT(*) AS flights FROM roles
WHERE (role IN ('origin', 'dest') AND code NOT IN (SELECT code FROM airports))
   OR (role = 'carrier' AND code NOT IN (SELECT code FROM airlines))
GROUP BY role, code
"""

DEPARTURES_BY_ORIGIN_CITY = _DIMS + """
SELECT o.city AS origin_city, COUNT(*) AS departures, COUNT(DISTINCT f.dest) AS distinct_destinations
FROM flights f LEFT JOIN cities o ON f.origin = o.code
GROUP BY o.city
"""

FLIGHTS_PER_AIRLINE = _DIMS + """
SELECT n.name AS airline, COUNT(*) AS flights, COUNT(DISTINCT (f.origin, f.dest)) AS routes
FROM flights f LEFT JOIN names n ON f.carrier = n.code
GROUP BY n.name
"""

DEPARTURES_PER_AIRPORT = _DIMS + """
SELECT c.code, c.city, COUNT(f.origin) AS departures
FROM cities c LEFT JOIN flights f ON f.origin = c.code
GROUP BY c.code, c.city
"""

AIRLINE_TIMETABLE = """
SELECT a.code AS carrier, a.name AS airline, f.origin, f.dest, f.flight, f.departs
FROM flights f RIGHT JOIN airlines a ON f.carrier = a.code
"""
