"""Plain SQL (DuckDB dialect) of the analyses that follow the rating table through time."""

from __future__ import annotations

from reelstats.plans.reference_sql import FEED_FIELDS

RATED = "rated AS (SELECT DISTINCT user_id, movie_id, ts, rating FROM ratings WHERE rating IS NOT NULL)"

RATINGS_WITH_HISTORY_SQL = f"""WITH {RATED}
SELECT user_id, movie_id, ts, rating, count(*) OVER by_movie AS movie_n, avg(rating) OVER by_movie AS movie_mean,
       count(*) OVER by_user AS user_n, avg(rating) OVER by_user AS user_mean,
       lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY ts) AS own_last
FROM rated
WINDOW by_movie AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_user AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

# Every version's current rating per pair, from all keys present by then; a change is a new current time.
RATING_TABLE_CHANGES_SQL = f"""WITH {FEED_FIELDS.replace("FROM rating_lines", "FROM (FROM rating_lines UNION ALL FROM hourly_lines)")},
days AS (
  SELECT day, CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS version
  FROM (SELECT DISTINCT regexp_extract(file, '(?s)^(.*)/', 1) AS day FROM feed_body)
),
lines AS (SELECT d.version, v.* FROM feed_valid v JOIN days d ON d.day = regexp_extract(v.file, '(?s)^(.*)/', 1)),
keys AS (
  SELECT DISTINCT 0 AS version, user_id, movie_id, ts, rating FROM ratings
  UNION ALL
  SELECT min(version), user_id, movie_id, ts, arg_min(rating, (version, file, line_no)) FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = l.user_id AND r.movie_id = l.movie_id AND r.ts = l.ts)
  GROUP BY user_id, movie_id, ts
),
touched AS (SELECT DISTINCT user_id, movie_id FROM lines),
states AS (
  SELECT v.version, user_id, movie_id, arg_max(rating, ts) AS rating, max(ts) AS ts
  FROM (SELECT 0 AS version UNION ALL SELECT version FROM days) v
  JOIN (SELECT * FROM keys JOIN touched USING (user_id, movie_id) WHERE rating IS NOT NULL) k ON k.version <= v.version
  GROUP BY v.version, user_id, movie_id
)
SELECT n.version, n.user_id, n.movie_id, o.rating AS old_rating, o.ts AS old_ts, n.rating AS new_rating, n.ts AS new_ts
FROM states n LEFT JOIN states o ON o.version = n.version - 1 AND o.user_id = n.user_id AND o.movie_id = n.movie_id
WHERE n.version > 0 AND n.ts IS DISTINCT FROM o.ts"""
