"""DuckDB SQL stating what the word count returns, over view `app_metadata`."""

WORD_COUNT = """
WITH tokens AS (
  SELECT UNNEST(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM app_metadata
)
SELECT word, COUNT(*) AS count FROM tokens GROUP BY word
"""
