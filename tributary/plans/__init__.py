"""End-to-end jobs, each a function of DataFrames or of a folder of tables.

- `weblog`: app-store visits from raw access-log lines, geolocated through IPv4
  ranges, joined to crawler metadata for category reports; client reports.
- `flights`: flights labelled with airport and airline names; code checks and
  departure counts.
- `markets`: account counts, ranks and amounts by region and market.
- `pageviews`: views, distinct viewers and daily counts from viewer arrays.
- `registrations`: typed student and voter rows and the GPA-by-registration report.
- `words`: word counts over text lines.
- `matrices`: products and transposes of dense matrices stored as indexed rows.
- `ratings`: rating cleanup, a repeatable split and ALS recommendations.
- `loads`: jobs that write tables (events by day, dimension upserts, quarantines).

Each `*_sql.py` module holds DuckDB statements that state the exact results of
the jobs next to it, used by the tests.
"""
