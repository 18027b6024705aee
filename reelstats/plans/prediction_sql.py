"""Plain SQL (DuckDB dialect) of the analyses that use the final model beyond a random split.

As in ``reference_sql``, each query states its result in the most direct way: every pair of user and
movie is scored, every year and every feed file has a fit of its own.
"""

from __future__ import annotations

from reelstats.plans.reference_sql import ENRICHED, FEED_FIELDS, FINAL_LAMBDA, REGULARIZED_EFFECTS

_SCORED_PAIRS = f"""{ENRICHED}, {REGULARIZED_EFFECTS},
candidates AS (
  SELECT m.movie_id, m.title, any_value(e.genres) AS genres, any_value(e.movie_year) AS movie_year, count(*) AS n
  FROM movies m JOIN e ON e.movie_id = m.movie_id GROUP BY m.movie_id, m.title
),
scored AS (
  SELECT u.k AS user_id, c.movie_id, c.title, c.n, (SELECT mu FROM mu) + m.b + u.b + g.b + y.b AS score
  FROM eff_user u CROSS JOIN candidates c
  JOIN eff_movie m ON m.k = c.movie_id
  JOIN eff_genres g ON g.k IS NOT DISTINCT FROM c.genres
  JOIN eff_movie_year y ON y.k IS NOT DISTINCT FROM c.movie_year
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.k AND r.movie_id = c.movie_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank,
         row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) AS popular_rank
  FROM scored
)"""

UNSEEN_RECOMMENDATIONS_SQL = f"""WITH {_SCORED_PAIRS}
SELECT user_id, movie_id, CAST(rank AS INTEGER) AS rank, title, score FROM ranked WHERE rank <= 10"""

_BOTH_FEEDS = FEED_FIELDS.replace("FROM rating_lines", "FROM (FROM rating_lines UNION ALL FROM hourly_lines)")

RECOMMENDATION_CHECK_SQL = f"""WITH {_SCORED_PAIRS}, {_BOTH_FEEDS},
next_ratings AS (
  SELECT user_id, movie_id, arg_min(rating, (-ts, file, line_no)) AS rating FROM feed_valid v
  WHERE user_id IN (SELECT k FROM eff_user) AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = v.user_id AND r.movie_id = v.movie_id)
  GROUP BY user_id, movie_id
),
liked AS (SELECT user_id, movie_id FROM next_ratings WHERE rating > (SELECT mu FROM mu)),
lists AS (
  SELECT 'model' AS method, user_id, movie_id, rank FROM ranked
  UNION ALL SELECT 'popular', user_id, movie_id, popular_rank FROM ranked
),
asked AS (SELECT m.method, CAST(k AS INTEGER) AS k, user_id, count(*) AS n_liked
          FROM liked, range(1, 11) t(k), (VALUES ('model'), ('popular')) m(method) GROUP BY ALL),
hits AS (
  SELECT a.method, a.k, a.user_id, a.n_liked, count(l.movie_id) AS hits
  FROM asked a LEFT JOIN (SELECT * FROM lists JOIN liked USING (user_id, movie_id)) l
    ON l.method = a.method AND l.user_id = a.user_id AND l.rank <= a.k
  GROUP BY ALL
)
SELECT method, k, count(*) AS n_users, CAST(sum(hits) AS BIGINT) AS n_hits, sum(hits) / (k * count(*)) AS precision,
       avg(hits / n_liked) AS recall, avg(CAST(hits > 0 AS INTEGER)) AS hit_rate
FROM hits GROUP BY method, k"""


def _year_effects() -> str:
    """Effects per year ``y``, fitted on ``past``: every rating once for each later year."""
    parts, joins, left = [], "", "p.rating - p.mu"
    for name, column in (("movie", "movie_id"), ("user", "user_id"), ("genres", "genres"), ("movie_year", "movie_year")):
        total = f"avg({left})" if name == "movie_year" else f"sum({left})"
        parts.append(
            f"by_{name} AS (SELECT p.y, p.{column} AS k, {total} / (count(*) + {FINAL_LAMBDA}) AS b FROM past p{joins} GROUP BY ALL)"
        )
        joins += f" JOIN by_{name} ON by_{name}.y = p.y AND by_{name}.k IS NOT DISTINCT FROM p.{column}"
        left += f" - by_{name}.b"
    return ",\n".join(parts)


YEARLY_BACKTEST_SQL = f"""WITH {ENRICHED},
years AS (SELECT DISTINCT rating_year AS y FROM e WHERE rating_year > (SELECT min(rating_year) FROM e)),
means AS (SELECT y, avg(rating) AS mu, count(*) AS n_past FROM years JOIN e ON e.rating_year < y GROUP BY y),
past AS (SELECT means.y, means.mu, e.* FROM means JOIN e ON e.rating_year < means.y),
{_year_effects()},
scored AS (
  SELECT p.y, p.n_past, p.rating, p.mu, by_movie.b + by_user.b + by_genres.b + by_movie_year.b AS effect
  FROM (SELECT means.y, means.mu, means.n_past, e.* FROM means JOIN e ON e.rating_year = means.y) p
  LEFT JOIN by_movie ON by_movie.y = p.y AND by_movie.k = p.movie_id
  LEFT JOIN by_user ON by_user.y = p.y AND by_user.k = p.user_id
  LEFT JOIN by_genres ON by_genres.y = p.y AND by_genres.k IS NOT DISTINCT FROM p.genres
  LEFT JOIN by_movie_year ON by_movie_year.y = p.y AND by_movie_year.k IS NOT DISTINCT FROM p.movie_year
)
SELECT y AS rating_year, n_past, count(*) AS n, count(*) - count(effect) AS n_unscored,
       round(sqrt(avg(power(rating - mu - coalesce(effect, 0), 2))), 6) AS rmse,
       round(sqrt(avg(power(rating - mu, 2))), 6) AS rmse_mean
FROM scored GROUP BY y, n_past"""

# New ratings of each file of both feeds, as if it came alone; then one fit per file over both tables.
EFFECTS_DRIFT_SQL = f"""WITH {_BOTH_FEEDS},
stored AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings),
fresh AS (
  SELECT file, user_id, movie_id, ts, arg_min(rating, line_no) AS rating FROM feed_valid v
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.user_id = v.user_id AND s.movie_id = v.movie_id AND s.ts = v.ts)
  GROUP BY file, user_id, movie_id, ts
),
files AS (SELECT DISTINCT file FROM feed_body),
fits AS (
  SELECT '' AS file, user_id, movie_id, rating FROM stored WHERE rating IS NOT NULL
  UNION ALL SELECT f.file, s.user_id, s.movie_id, s.rating FROM files f CROSS JOIN stored s WHERE s.rating IS NOT NULL
  UNION ALL SELECT file, user_id, movie_id, rating FROM fresh
),
mus AS (SELECT file, avg(rating) AS mu FROM fits GROUP BY file),
movie_effects AS (SELECT file, movie_id, avg(rating - mu) AS b FROM fits JOIN mus USING (file) GROUP BY file, movie_id),
user_effects AS (
  SELECT file, user_id, avg(rating - mu - b) AS b FROM fits JOIN mus USING (file) JOIN movie_effects USING (file, movie_id)
  GROUP BY file, user_id
),
movie_shifts AS (
  SELECT x.file, abs(a.b - o.b) AS shift FROM (SELECT DISTINCT file, movie_id FROM fresh) x
  JOIN movie_effects a USING (file, movie_id) JOIN movie_effects o ON o.file = '' AND o.movie_id = x.movie_id
),
user_shifts AS (
  SELECT x.file, abs(a.b - o.b) AS shift FROM (SELECT DISTINCT file, user_id FROM fresh) x
  JOIN user_effects a USING (file, user_id) JOIN user_effects o ON o.file = '' AND o.user_id = x.user_id
)
SELECT file, (SELECT count(*) FROM fresh n WHERE n.file = f.file) AS n_new,
       (SELECT count(*) FROM movie_shifts m WHERE m.file = f.file) AS n_movies,
       (SELECT count(*) FROM user_shifts u WHERE u.file = f.file) AS n_users,
       (SELECT avg(shift) FROM movie_shifts m WHERE m.file = f.file) AS movie_shift_mean,
       (SELECT max(shift) FROM movie_shifts m WHERE m.file = f.file) AS movie_shift_max,
       (SELECT avg(shift) FROM user_shifts u WHERE u.file = f.file) AS user_shift_mean,
       (SELECT max(shift) FROM user_shifts u WHERE u.file = f.file) AS user_shift_max
FROM files f"""

SIMILAR_MOVIES_SQL = f"""WITH latest AS (
  SELECT user_id, movie_id, arg_max(rating, ts) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY ALL
),
centred AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM latest),
lengths AS (SELECT movie_id, sqrt(sum(d * d)) AS length FROM centred GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_shared, sum(a.d * b.d) AS total
  FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
),
scored AS (
  SELECT p.movie_id, similar_id, n_shared, total / (x.length * y.length) * n_shared / (n_shared + {FINAL_LAMBDA}) AS similarity
  FROM pairs p JOIN lengths x ON x.movie_id = p.movie_id JOIN lengths y ON y.movie_id = p.similar_id
  WHERE x.length > 0 AND y.length > 0
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS INTEGER) AS rank
  FROM scored WHERE round(similarity, 9) > 0
)
SELECT movie_id, similar_id, rank, n_shared, similarity FROM ranked WHERE rank <= 10"""
