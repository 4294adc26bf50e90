"""DuckDB SQL stating what the exact rating jobs return, over view `ratings`."""

# A user id is the trimmed text when it is an optionally signed integer within int range.
_CLEAN = r"""
WITH r AS (
  SELECT users, movie_id, rating,
    CASE WHEN regexp_full_match(trim(users, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(users, ' ') AS INTEGER) END AS user_id
  FROM ratings
)
"""

RATINGS_CLEAN = _CLEAN + "SELECT user_id, movie_id, rating FROM r WHERE user_id IS NOT NULL"

BAD_USER_IDS = _CLEAN + "SELECT users, COUNT(*) AS rows FROM r WHERE user_id IS NULL GROUP BY users"

MOVIE_RATING_SUMMARY = """
SELECT movie_id, COUNT(rating) AS ratings, AVG(rating) AS avg_rating, COUNT(DISTINCT users) AS raters
FROM ratings GROUP BY movie_id
"""

MOVIE_PAIR_SUM = """
WITH c AS (SELECT movie_id AS v, COUNT(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT CAST(COALESCE(SUM(a.n * b.n), 0) AS BIGINT) AS pairs, COALESCE(SUM(a.n * b.n), 0) > 0 AS found
FROM c a JOIN c b ON a.v + b.v = 301
"""

SIMILAR_MOVIES = f"""
WITH scores AS (
  SELECT user_id, movie_id, avg(CAST(rating AS DOUBLE)) AS score
  FROM ({RATINGS_CLEAN}) WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id, movie_id
), lengths AS (SELECT movie_id, sqrt(sum(score * score)) AS length FROM scores GROUP BY movie_id HAVING length > 0),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, sum(a.score * b.score) AS dot, count(*) AS common_users
  FROM scores a JOIN scores b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
)
SELECT p.movie_id, similar_movie_id, round(dot / (l.length * m.length), 9) AS similarity, common_users
FROM pairs p JOIN lengths l ON p.movie_id = l.movie_id JOIN lengths m ON similar_movie_id = m.movie_id
QUALIFY row_number() OVER (PARTITION BY p.movie_id ORDER BY similarity DESC, common_users DESC, similar_movie_id) <= 10
"""
