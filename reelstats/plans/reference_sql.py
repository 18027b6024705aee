"""Reference definitions in plain SQL (DuckDB dialect) over the tables ``ratings``,
``movie_lines`` and ``rating_lines``.

They state what each analysis returns, row by row, in the most direct way, and serve as
independent checks of the Spark plans. Doubles are rounded to six places as in the plans.
"""

from __future__ import annotations

# Shared definitions, as common table expressions.

# Catalogue lines with a valid id, split into at most three fields.
MOVIE_LINE_FIELDS = r"""
movie_fields AS (
  SELECT line_no,
         trim(split_part(line, '::', 1)) AS id_text,
         coalesce(string_split(line, '::')[2], '') AS title,
         CASE WHEN len(string_split(line, '::')) >= 3
              THEN array_to_string(string_split(line, '::')[3:], '::') ELSE '' END AS genres
  FROM movie_lines
),
movie_candidates AS (
  SELECT line_no, CAST(id_text AS BIGINT) AS movie_id, title, genres
  FROM movie_fields
  WHERE regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) > 0
),
movies AS (
  SELECT movie_id, arg_min(title, line_no) AS title, arg_min(genres, line_no) AS genres
  FROM movie_candidates GROUP BY movie_id
)"""

# Unique ratings joined to the catalogue, with release year and UTC calendar parts.
ENRICHED = (
    MOVIE_LINE_FIELDS
    + r""",
unique_ratings AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
),
enriched AS (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres,
         CASE WHEN regexp_matches(m.title, '\((\d{4})\)')
              THEN CAST(regexp_extract(m.title, '\((\d{4})\)', 1) AS INTEGER) END AS movie_year,
         CAST(year(DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER)) AS INTEGER) AS rating_year,
         CAST(month(DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER)) AS INTEGER) AS rating_month,
         CAST(dayofweek(DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER)) + 1 AS INTEGER) AS rating_day
  FROM unique_ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
),
e AS (SELECT * FROM enriched WHERE rating IS NOT NULL),
genres_long AS (
  SELECT user_id, movie_id, ts, rating,
         unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre
  FROM e
)"""
)

# Feed lines with their parsed fields and the first failed check.
FEED_FIELDS = r"""
feed_body AS (
  SELECT file, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS body
  FROM rating_lines
),
feed_split AS (
  SELECT *, string_split(body, '::') AS f FROM feed_body
),
feed_parts AS (
  SELECT file, line_no, line, body, len(f) AS n_fields,
         trim(f[1]) AS u, trim(f[2]) AS m, trim(f[3]) AS r, trim(f[4]) AS t
  FROM feed_split
),
feed_checked AS (
  SELECT *,
    CASE
      WHEN trim(body) = '' THEN 'blank line'
      WHEN n_fields <> 4 THEN 'not four fields'
      WHEN NOT (regexp_full_match(u, '[0-9]+') AND coalesce(TRY_CAST(u AS BIGINT) > 0, false)) THEN 'bad user_id'
      WHEN NOT (regexp_full_match(m, '[0-9]+') AND coalesce(TRY_CAST(m AS BIGINT) > 0, false)) THEN 'bad movie_id'
      WHEN NOT (regexp_full_match(r, '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                AND TRY_CAST(r AS DOUBLE) BETWEEN 0.5 AND 5.0
                AND floor(TRY_CAST(r AS DOUBLE) * 2) = TRY_CAST(r AS DOUBLE) * 2) THEN 'bad rating'
      WHEN NOT (regexp_full_match(t, '[0-9]+') AND coalesce(TRY_CAST(t AS BIGINT) <= 4102444800, false)) THEN 'bad ts'
    END AS reason
  FROM feed_parts
),
feed_valid AS (
  SELECT file, line_no, CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id,
         CAST(r AS DOUBLE) AS rating, CAST(t AS BIGINT) AS ts
  FROM feed_checked WHERE reason IS NULL
),
feed_new AS (
  SELECT user_id, movie_id, ts, arg_min(rating, (file, line_no)) AS rating
  FROM feed_valid GROUP BY user_id, movie_id, ts
)"""

# Catalogue analyses.

PARSED_MOVIES_SQL = f"WITH {MOVIE_LINE_FIELDS} SELECT movie_id, title, genres FROM movies"

CATALOGUE_CONFLICTS_SQL = f"""WITH {MOVIE_LINE_FIELDS}
SELECT movie_id, count(*) AS n_lines, count(DISTINCT (title, genres)) AS n_variants,
       min(line_no) AS kept_line_no
FROM movie_candidates GROUP BY movie_id HAVING count(*) >= 2"""

MOVIE_YEARS_SQL = f"""WITH {MOVIE_LINE_FIELDS}
SELECT movie_id, title,
       CASE WHEN regexp_matches(title, '\\((\\d{{4}})\\)')
            THEN CAST(regexp_extract(title, '\\((\\d{{4}})\\)', 1) AS INTEGER) END AS movie_year
FROM movies"""

# Feed analyses.

VALID_FEED_ROWS_SQL = f"WITH {FEED_FIELDS} SELECT file, line_no, user_id, movie_id, rating, ts FROM feed_valid"

REJECTED_FEED_LINES_SQL = f"WITH {FEED_FIELDS} SELECT file, line_no, line, reason FROM feed_checked WHERE reason IS NOT NULL"

FEED_FILE_REPORT_SQL = f"""WITH {FEED_FIELDS},
firsts AS (
  SELECT user_id, movie_id, ts, arg_min(file, (file, line_no)) AS file FROM feed_valid
  GROUP BY user_id, movie_id, ts
),
new_keys AS (
  SELECT f.file FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM ratings r
                    WHERE r.user_id = f.user_id AND r.movie_id = f.movie_id AND r.ts = f.ts)
)
SELECT c.file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
       coalesce((SELECT count(*) FROM new_keys n WHERE n.file = c.file), 0) AS n_new,
       min(CASE WHEN reason IS NULL THEN CAST(t AS BIGINT) END) AS min_ts,
       max(CASE WHEN reason IS NULL THEN CAST(t AS BIGINT) END) AS max_ts
FROM feed_checked c GROUP BY c.file"""

KNOWN_FEED_RATINGS_SQL = f"""WITH {FEED_FIELDS}
SELECT user_id, movie_id, ts, rating FROM feed_new n
WHERE user_id IN (SELECT user_id FROM ratings) AND movie_id IN (SELECT movie_id FROM ratings)"""

UNKNOWN_FEED_RATINGS_SQL = f"""WITH {FEED_FIELDS},
flagged AS (
  SELECT user_id, movie_id, ts, rating,
         user_id NOT IN (SELECT user_id FROM ratings) AS unknown_user,
         movie_id NOT IN (SELECT movie_id FROM ratings) AS unknown_movie
  FROM feed_new
)
SELECT * FROM flagged WHERE unknown_user OR unknown_movie"""

MERGED_RATINGS_SQL = f"""WITH {FEED_FIELDS}
SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
UNION ALL
SELECT n.user_id, n.movie_id, n.rating, n.ts FROM feed_new n
WHERE NOT EXISTS (SELECT 1 FROM ratings r
                  WHERE r.user_id = n.user_id AND r.movie_id = n.movie_id AND r.ts = n.ts)"""

# Profile of the wide table.

ENRICHED_RATINGS_SQL = f"WITH {ENRICHED} SELECT * FROM enriched"

RATING_CALENDAR_SQL = """WITH u AS (SELECT DISTINCT user_id, movie_id, ts FROM ratings)
SELECT user_id, movie_id, ts, make_timestamp(ts * 1000000) AS rated_at,
       CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS rating_year,
       CAST(month(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS rating_month,
       CAST(dayofweek(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) + 1 AS INTEGER) AS rating_day,
       DATE '1970-01-01' + CAST(floor((ts + 43200) / 604800) * 7 + 3 AS INTEGER) AS week
FROM u"""

REPEATED_RATINGS_SQL = """SELECT user_id, movie_id, ts, count(*) AS copies FROM ratings
GROUP BY user_id, movie_id, ts HAVING count(*) >= 2"""

ORPHAN_RATINGS_SQL = f"""WITH {ENRICHED}
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM unique_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

TABLE_SHAPE_SQL = f"WITH {ENRICHED} SELECT count(*) AS n_rows, 10 AS n_columns FROM e"

DISTINCT_COUNTS_SQL = f"""WITH {ENRICHED}
SELECT count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users FROM e"""

RATING_MEAN_SD_SQL = f"""WITH {ENRICHED}
SELECT count(*) AS n, round(avg(rating), 6) AS mean, round(stddev_samp(rating), 6) AS sd FROM e"""

RATING_YEAR_RANGE_SQL = f"""WITH {ENRICHED}
SELECT min(rating_year) AS first_year, max(rating_year) AS last_year FROM e"""

RATING_SHARES_SQL = f"""WITH {ENRICHED}
SELECT rating, count(*) AS n, round(count(*) / (SELECT count(*) FROM e), 6) AS share,
       round((SELECT avg(rating) FROM e), 6) AS mean
FROM e GROUP BY rating"""

MOVIES_RATED_ONCE_SQL = f"""WITH {ENRICHED}
SELECT count(*) AS n_movies FROM (SELECT movie_id FROM e GROUP BY movie_id HAVING count(*) = 1)"""


def _filled_histogram(column: str) -> str:
    return f"""WITH {ENRICHED},
counts AS (SELECT {column} AS v, count(*) AS n FROM e WHERE {column} IS NOT NULL GROUP BY 1),
bins AS (SELECT CAST(range AS INTEGER) AS v FROM range((SELECT min(v) FROM counts), (SELECT max(v) FROM counts) + 1))
SELECT bins.v AS {column}, coalesce(counts.n, 0) AS n FROM bins LEFT JOIN counts USING (v)"""


RATINGS_PER_RATING_YEAR_SQL = _filled_histogram("rating_year")
RATINGS_PER_MOVIE_YEAR_SQL = _filled_histogram("movie_year")
RATINGS_PER_MOVIE_SQL = f"WITH {ENRICHED} SELECT movie_id, count(*) AS n FROM e GROUP BY movie_id"
RATINGS_PER_USER_SQL = f"WITH {ENRICHED} SELECT user_id, count(*) AS n FROM e GROUP BY user_id"

GENRE_ROWS_SQL = f"WITH {ENRICHED} SELECT user_id, movie_id, ts, rating, genre FROM genres_long"
GENRE_COUNTS_SQL = f"WITH {ENRICHED} SELECT genre, count(*) AS n FROM genres_long GROUP BY genre"
GENRE_RATING_COUNTS_SQL = f"""WITH {ENRICHED}
SELECT genre, rating, count(*) AS n FROM genres_long GROUP BY genre, rating"""

WEEKLY_MEAN_RATING_SQL = f"""WITH {ENRICHED}
SELECT DATE '1970-01-01' + CAST(floor((ts + 43200) / 604800) * 7 + 3 AS INTEGER) AS week,
       count(*) AS n, round(avg(rating), 6) AS mean_rating
FROM e GROUP BY 1"""


def _group_stats(key: str, source: str = "e") -> str:
    return f"""WITH {ENRICHED}
SELECT {key}, count(*) AS n, round(avg(rating), 6) AS mean,
       round(stddev_samp(rating), 6) AS sd,
       round(avg(rating) - stddev_samp(rating), 6) AS lower,
       round(avg(rating) + stddev_samp(rating), 6) AS upper
FROM {source} GROUP BY {key}"""


STATS_BY_MOVIE_SQL = _group_stats("movie_id")
STATS_BY_USER_SQL = _group_stats("user_id")
STATS_BY_GENRE_SQL = _group_stats("genre", "genres_long")
STATS_BY_MOVIE_YEAR_SQL = _group_stats("movie_year")
STATS_BY_RATING_YEAR_SQL = _group_stats("rating_year")
STATS_BY_RATING_MONTH_SQL = _group_stats("rating_month")
STATS_BY_RATING_DAY_SQL = _group_stats("rating_day")

FIRST_ROWS_SQL = f"WITH {ENRICHED} SELECT * FROM e ORDER BY user_id, movie_id, ts LIMIT 6"

TITLES_WITH_SUPPORT_SQL = f"""WITH {ENRICHED}
SELECT title, count(*) AS n, round(avg(rating), 6) AS mean_rating FROM e GROUP BY title
HAVING count(*) >= 1000"""

MOST_RATED_TITLES_SQL = f"""WITH {ENRICHED},
t AS (SELECT title, count(*) AS n FROM e GROUP BY title),
r AS (SELECT title, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 20"""


def _rated_titles(direction: str) -> str:
    return f"""WITH {ENRICHED},
t AS (SELECT title, count(*) AS n, avg(rating) AS m FROM e GROUP BY title HAVING count(*) >= 1000),
r AS (SELECT title, n, round(m, 6) AS mean_rating,
             CAST(rank() OVER (ORDER BY m {direction}) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 10"""


BEST_RATED_TITLES_SQL = _rated_titles("DESC")
WORST_RATED_TITLES_SQL = _rated_titles("ASC")

GENRES_BY_COUNT_SQL = f"""WITH {ENRICHED},
g AS (SELECT genre, count(*) AS n FROM genres_long GROUP BY genre)
SELECT genre, n, CAST(row_number() OVER (ORDER BY n, CAST(genre AS BLOB) NULLS LAST) AS INTEGER) AS position
FROM g"""

GENRES_BY_MEAN_SQL = f"""WITH {ENRICHED},
g AS (SELECT genre, avg(rating) AS m FROM genres_long GROUP BY genre)
SELECT genre, round(m, 6) AS mean_rating,
       CAST(row_number() OVER (ORDER BY m, CAST(genre AS BLOB) NULLS LAST) AS INTEGER) AS position
FROM g"""

CORRELATION_COLUMNS = ["user_id", "movie_id", "rating", "ts", "movie_year", "rating_year", "rating_month", "rating_day"]


def _correlations() -> str:
    cols = CORRELATION_COLUMNS
    cells = []
    for a in cols:
        for b in cols:
            value = "1.0" if a == b else f"greatest(-1.0, least(1.0, corr({a}, {b})))"
            defined = f"stddev_samp({a}) > 0 AND stddev_samp({b}) > 0"
            cells.append(f"{{'col_a': '{a}', 'col_b': '{b}', 'corr': CASE WHEN {defined} THEN round({value}, 6) END}}")
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"""WITH {ENRICHED},
m AS (SELECT [{", ".join(cells)}] AS cells FROM e WHERE {complete})
SELECT c.col_a, c.col_b, c.corr FROM (SELECT unnest(cells) AS c FROM m)"""


CORRELATIONS_SQL = _correlations()


# Stratified draws and splits. A row's place in the draw of seed s is md5('s:user:movie:ts');
# each stratum holds out its ceil(0.1 n) rows with the lowest hash.


def _strata(source: str, name: str) -> str:
    """CTEs ``{name}_breaks`` (i, v) and ``{name}_rows`` (the rows of ``source`` with ``stratum``)."""
    return f"""{name}_q AS (
  SELECT min(rating) AS lo, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS q2,
         quantile_cont(rating, 0.75) AS q3, max(rating) AS hi FROM {source}
),
{name}_b AS (SELECT DISTINCT unnest([lo, q1, q2, q3, hi]) AS v FROM {name}_q),
{name}_breaks AS (SELECT v, row_number() OVER (ORDER BY v) AS i FROM {name}_b),
{name}_rows AS (
  SELECT s.*, 1 + (SELECT count(*) FROM {name}_breaks b
                   WHERE b.i > 1 AND b.i < (SELECT max(i) FROM {name}_breaks) AND s.rating > b.v) AS stratum
  FROM {source} s
)"""


def _draw(source: str, name: str, seed: int) -> str:
    """CTE ``{name}`` over ``source`` with ``stratum`` and ``drawn``."""
    return f"""{_strata(source, name + "_s")},
{name}_h AS (
  SELECT *, md5('{seed}:' || user_id || ':' || movie_id || ':' || ts) AS h FROM {name}_s_rows
),
{name} AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h) <= ceil(0.1 * count(*) OVER (PARTITION BY stratum))
         AS drawn
  FROM {name}_h
)"""


UNIQUE_RATED = "unique_rated AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings WHERE rating IS NOT NULL)"

RATING_STRATA_SQL = f"""WITH {UNIQUE_RATED},
{_strata("unique_rated", "st")},
counts AS (SELECT stratum, count(*) AS n FROM st_rows GROUP BY stratum),
bounds AS (
  SELECT CAST(a.i AS INTEGER) AS stratum, a.v AS lower, c.v AS upper FROM st_breaks a JOIN st_breaks c ON c.i = a.i + 1
  UNION ALL
  SELECT 1, v, v FROM st_breaks WHERE (SELECT count(*) FROM st_breaks) = 1
)
SELECT b.stratum, b.lower, b.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows,
       CAST(ceil(0.1 * coalesce(c.n, 0)) AS BIGINT) AS draw
FROM bounds b LEFT JOIN counts c USING (stratum)"""

STRATIFIED_SPLIT_SQL = f"""WITH {UNIQUE_RATED},
{_draw("unique_rated", "d", 1)}
SELECT user_id, movie_id, ts, drawn AS held_out FROM d"""

_HOLDOUT = f"""{UNIQUE_RATED},
{_draw("unique_rated", "d1", 1)},
h1 AS (
  SELECT d1.*, CASE WHEN drawn
      AND user_id IN (SELECT user_id FROM d1 WHERE NOT drawn)
      AND movie_id IN (SELECT movie_id FROM d1 WHERE NOT drawn) THEN 'validation' ELSE 'dev' END AS split
  FROM d1
),
dev AS (SELECT user_id, movie_id, rating, ts FROM h1 WHERE split = 'dev'),
{_draw("dev", "d2", 2)},
h2 AS (
  SELECT d2.*, CASE WHEN NOT drawn THEN 'train'
      WHEN user_id IN (SELECT user_id FROM d2 WHERE NOT drawn)
       AND movie_id IN (SELECT movie_id FROM d2 WHERE NOT drawn) THEN 'test' END AS split
  FROM d2
)"""

HOLDOUT_SPLIT_SQL = f"WITH {_HOLDOUT} SELECT user_id, movie_id, ts, split FROM h1"

TRAIN_TEST_SPLIT_SQL = f"WITH {_HOLDOUT} SELECT user_id, movie_id, ts, split FROM h2 WHERE split IS NOT NULL"

# Sequential effects over the wide table without null ratings. Null key values match null.

_EFFECT_KEYS = [("movie", "movie_id"), ("user", "user_id"), ("genres", "genres"),
                ("movie_year", "movie_year"), ("rating_year", "rating_year")]


def _effects(
    keys: list[tuple[str, str]], lam: float, rules: dict[str, str], tag: str = "", with_mu: bool = True, source: str = "e"
) -> str:
    """CTEs ``eff_<key><tag>`` (k, n, b) fitted in order, over ``source`` with mu."""
    parts = [f"mu AS (SELECT avg(rating) AS mu FROM {source})"] if with_mu else []
    earlier: list[tuple[str, str]] = []
    for name, col in keys:
        joins = "".join(
            f" LEFT JOIN eff_{n}{tag} ON eff_{n}{tag}.k IS NOT DISTINCT FROM e.{c}" for n, c in earlier
        )
        resid = "e.rating - (SELECT mu FROM mu)" + "".join(f" - eff_{n}{tag}.b" for n, _ in earlier)
        if rules.get(name, "sum") == "sum":
            effect = f"sum({resid}) / (count(*) + {lam})"
        else:
            effect = f"avg({resid}) / (count(*) + {lam})"
        parts.append(
            f"eff_{name}{tag} AS (SELECT e.{col} AS k, count(*) AS n, {effect} AS b FROM {source} e{joins} GROUP BY e.{col})"
        )
        earlier.append((name, col))
    return ",\n".join(parts)


def _effects_long(keys: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS key, CAST(k AS VARCHAR) AS value, n, b AS effect FROM eff_{name}"
        for name, _ in keys
    )


MOVIE_EFFECTS_SQL = f"""WITH {ENRICHED},
{_effects(_EFFECT_KEYS[:1], 0, {})}
SELECT k AS movie_id, n, b AS effect_movie, (SELECT mu FROM mu) AS mu FROM eff_movie"""

USER_AFTER_MOVIE_EFFECTS_SQL = f"""WITH {ENRICHED},
{_effects(_EFFECT_KEYS[:2], 0, {})}
SELECT k AS user_id, n, b AS effect_user FROM eff_user"""

FIVE_KEY_EFFECTS_SQL = f"""WITH {ENRICHED},
{_effects(_EFFECT_KEYS, 0, {})}
{_effects_long(_EFFECT_KEYS)}"""

# The effects of the final model, for use in other queries.
REGULARIZED_EFFECTS = _effects(_EFFECT_KEYS, 4.75, {"movie_year": "mean", "rating_year": "mean"})

REGULARIZED_EFFECTS_SQL = f"""WITH {ENRICHED},
{REGULARIZED_EFFECTS}
{_effects_long(_EFFECT_KEYS)}"""


# Summary of every column of the wide table: type-7 quartiles are DuckDB's quantile_cont.
_TEXT_COLUMNS = ("title", "genres")
_WIDE_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres", "movie_year", "rating_year", "rating_month", "rating_day"]


def _summary_row(column: str) -> str:
    counts = f"'{column}' AS \"column\", count(*) AS n_rows, count(*) - count({column}) AS n_null"
    if column in _TEXT_COLUMNS:
        nothing = ", ".join(f"CAST(NULL AS DOUBLE) AS {n}" for n in ("min", "q1", "median", "mean", "q3", "max"))
        return f"SELECT {counts}, {nothing} FROM e"
    x = f"CAST({column} AS DOUBLE)"
    return (
        f"SELECT {counts}, min({x}) AS min, quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.5) AS median, "
        f"round(avg({column}), 6) AS mean, quantile_cont({x}, 0.75) AS q3, max({x}) AS max FROM e"
    )


SUMMARY_TABLE_SQL = f"WITH {ENRICHED}\n" + "\nUNION ALL\n".join(_summary_row(c) for c in _WIDE_COLUMNS)

# New feed ratings (one per key) enriched like the wide table, and the final model's predictions.
_NEW_ENRICHED = r"""
new_e AS (
  SELECT n.user_id, n.movie_id, n.rating, n.ts, m.title, m.genres,
         CASE WHEN regexp_matches(m.title, '\((\d{4})\)')
              THEN CAST(regexp_extract(m.title, '\((\d{4})\)', 1) AS INTEGER) END AS movie_year,
         CAST(year(DATE '1970-01-01' + CAST(floor(n.ts / 86400) AS INTEGER)) AS INTEGER) AS rating_year
  FROM feed_new n LEFT JOIN movies m ON n.movie_id = m.movie_id
),
known_new AS (
  SELECT * FROM new_e
  WHERE user_id IN (SELECT user_id FROM e) AND movie_id IN (SELECT movie_id FROM e)
)"""
_REGULARIZED_RULES = {"movie_year": "mean", "rating_year": "mean"}
FINAL_LAMBDA = 4.75
LAMBDA_GRID = [1 + 0.25 * i for i in range(21)]


def _predicted(source: str, tag: str = "", keys: list[tuple[str, str]] | None = None) -> str:
    keys = _EFFECT_KEYS if keys is None else keys
    joins = "".join(f" LEFT JOIN eff_{n}{tag} ON eff_{n}{tag}.k IS NOT DISTINCT FROM s.{c}" for n, c in keys)
    total = "(SELECT mu FROM mu)" + "".join(f" + eff_{n}{tag}.b" for n, _ in keys)
    return f"SELECT s.*, {total} AS prediction FROM {source} s{joins}"


_FINAL_PREDICTIONS = f"""WITH {ENRICHED}, {FEED_FIELDS}, {_NEW_ENRICHED},
{_effects(_EFFECT_KEYS, FINAL_LAMBDA, _REGULARIZED_RULES)},
predicted AS ({_predicted("new_e")})"""

PREDICTED_NEW_RATINGS_SQL = f"""{_FINAL_PREDICTIONS}
SELECT user_id, movie_id, ts, rating, prediction, coalesce(prediction, (SELECT mu FROM mu)) AS filled FROM predicted"""

UNSCORED_NEW_RATINGS_SQL = f"""{_FINAL_PREDICTIONS}
SELECT user_id, movie_id, ts, title, rating FROM predicted WHERE prediction IS NULL"""

PREDICTION_SUMMARY_SQL = f"""{_FINAL_PREDICTIONS}
SELECT min(prediction) AS min, quantile_cont(prediction, 0.25) AS q1, quantile_cont(prediction, 0.5) AS median,
       round(avg(prediction), 6) AS mean, quantile_cont(prediction, 0.75) AS q3, max(prediction) AS max,
       count(*) - count(prediction) AS n_null
FROM predicted"""

_SWEEP = f"""WITH {ENRICHED}, {FEED_FIELDS}, {_NEW_ENRICHED},
mu AS (SELECT avg(rating) AS mu FROM e),
""" + ",\n".join(
    _effects(_EFFECT_KEYS, lam, _REGULARIZED_RULES, f"_{i}", with_mu=False) for i, lam in enumerate(LAMBDA_GRID)
) + ",\nsweep AS (\n" + "\nUNION ALL\n".join(
    f"SELECT {lam} AS \"lambda\", CASE WHEN count(*) = count(prediction) THEN sqrt(avg(power(rating - prediction, 2))) END AS rmse "
    f"FROM ({_predicted('known_new', f'_{i}')})"
    for i, lam in enumerate(LAMBDA_GRID)
) + "\n)"

LAMBDA_SWEEP_SQL = f"""{_SWEEP}
SELECT CAST("lambda" AS DOUBLE) AS "lambda", rmse FROM sweep"""

BEST_LAMBDA_SQL = f"""{_SWEEP}
SELECT CAST("lambda" AS DOUBLE) AS "lambda", rmse FROM sweep WHERE rmse IS NOT NULL
ORDER BY rmse, "lambda" LIMIT 1"""


# The linear model of rating on the ids as numbers: the normal equations of two regressors.
_GLM = """
glm_moments AS (
  SELECT covar_samp(CAST(movie_id AS DOUBLE), CAST(movie_id AS DOUBLE)) AS s11,
         covar_samp(CAST(movie_id AS DOUBLE), CAST(user_id AS DOUBLE)) AS s12,
         covar_samp(CAST(user_id AS DOUBLE), CAST(user_id AS DOUBLE)) AS s22,
         covar_samp(CAST(movie_id AS DOUBLE), rating) AS s1y,
         covar_samp(CAST(user_id AS DOUBLE), rating) AS s2y,
         avg(CAST(movie_id AS DOUBLE)) AS m1, avg(CAST(user_id AS DOUBLE)) AS m2, avg(rating) AS my
  FROM e
),
glm_slopes AS (
  SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
         (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, m1, m2, my
  FROM glm_moments
),
glm AS (SELECT my - b1 * m1 - b2 * m2 AS b0, b1, b2 FROM glm_slopes)"""

FIT_GLM_SQL = f"""WITH {ENRICHED}, {_GLM}
SELECT 'intercept' AS term, b0 AS estimate FROM glm
UNION ALL SELECT 'movie_id', b1 FROM glm
UNION ALL SELECT 'user_id', b2 FROM glm"""

_GLM_NEW_RMSE = """(SELECT sqrt(avg(power(k.rating - (g.b0 + g.b1 * k.movie_id + g.b2 * k.user_id), 2)))
   FROM known_new k, glm g)"""

GLM_NEW_RATINGS_RMSE_SQL = f"""WITH {ENRICHED}, {FEED_FIELDS}, {_NEW_ENRICHED}, {_GLM}
SELECT round({_GLM_NEW_RMSE}, 6) AS rmse, (SELECT count(*) FROM known_new) AS n"""

# The sixteen additive models, each fitted from scratch on ``e`` (shared prefixes give equal effects).
_KEY_COLUMNS = dict(_EFFECT_KEYS)
_ADDITIVE_MODELS = {
    1: [], 2: ["movie"], 3: ["user"], 4: ["movie", "user"], 5: ["movie", "rating_year"],
    6: ["movie", "movie_year"], 7: ["movie", "genres"], 8: ["user", "rating_year"], 9: ["user", "movie_year"],
    10: ["user", "genres"], 11: ["movie", "user", "rating_year"], 12: ["movie", "user", "movie_year"],
    13: ["movie", "user", "genres"], 14: ["movie", "user", "genres", "rating_year"],
    15: ["movie", "user", "genres", "movie_year"], 16: ["movie", "user", "genres", "movie_year", "rating_year"],
}


def _model_rmse(model_id: int, keys: list[str], scored: str, lam: float = 0, rules: dict | None = None) -> tuple[str, str]:
    """CTEs of one model's effects and the SELECT of its RMSE over ``scored``."""
    pairs = [(k, _KEY_COLUMNS[k]) for k in keys]
    tag = f"_m{model_id}"
    ctes = _effects(pairs, lam, rules or {}, tag, with_mu=False) if pairs else ""
    rmse = "CASE WHEN count(*) = count(prediction) THEN sqrt(avg(power(rating - prediction, 2))) END"
    return ctes, f"SELECT {model_id} AS model_id, {rmse} AS rmse FROM ({_predicted(scored, tag, pairs)})"


def _models_sql(scored: str, with_regularized: bool) -> str:
    ctes, selects = [], []
    for model_id, keys in _ADDITIVE_MODELS.items():
        c, q = _model_rmse(model_id, keys, scored)
        if c:
            ctes.append(c)
        selects.append(q)
    if with_regularized:
        c, q = _model_rmse(17, [k for k, _ in _EFFECT_KEYS], scored, FINAL_LAMBDA, _REGULARIZED_RULES)
        ctes.append(c)
        selects.append(q)
    return ",\n".join(ctes) + ",\nscores AS (\n" + "\nUNION ALL\n".join(selects) + "\n)"


IN_SAMPLE_LEADERBOARD_SQL = f"""WITH {ENRICHED},
mu AS (SELECT avg(rating) AS mu FROM e),
{_models_sql("e", True)}
SELECT CAST(model_id AS INTEGER) AS model_id, round(rmse, 6) AS rmse FROM scores"""

# Method labels of the leaderboard rows.
_METHODS = {
    0: "target",
    1: "mean",
    **{k: " + ".join(v) for k, v in _ADDITIVE_MODELS.items() if k > 1},
    17: "regularized movie + user + genres + movie_year + rating_year",
    18: "linear on movie_id and user_id",
}
TARGET_RMSE = 0.86490

_NEW_BOARD = (
    _SWEEP
    + f""",
{_GLM},
{_models_sql("known_new", False)},
board AS (
  SELECT 0 AS model_id, {TARGET_RMSE} AS rmse
  UNION ALL SELECT model_id, rmse FROM scores
  UNION ALL SELECT 17, (SELECT min(rmse) FROM sweep)
  UNION ALL SELECT 18, {_GLM_NEW_RMSE}
),
labelled AS (
  SELECT CAST(model_id AS INTEGER) AS model_id,
         CASE model_id {" ".join(f"WHEN {k} THEN '{v}'" for k, v in _METHODS.items())} END AS method,
         round(rmse, 6) AS rmse,
         CASE WHEN model_id = 0 THEN 0.0 ELSE round(rmse - {TARGET_RMSE}, 6) END AS delta_model_target
  FROM board
)"""
)

LEADERBOARD_ON_NEW_RATINGS_SQL = f"{_NEW_BOARD}\nSELECT * FROM labelled"

BEST_MODEL_SQL = f"""{_NEW_BOARD}
SELECT * FROM labelled WHERE delta_model_target IS NOT NULL ORDER BY delta_model_target, model_id LIMIT 1"""


# The final model fitted on train and scored once on validation, unscored rows falling back to mu.
VALIDATED_FINAL_MODEL_SQL = f"""WITH {ENRICHED}, {_HOLDOUT},
train_e AS (SELECT e.* FROM e JOIN h2 USING (user_id, movie_id, ts) WHERE h2.split = 'train'),
validation_e AS (SELECT e.* FROM e JOIN h1 USING (user_id, movie_id, ts) WHERE h1.split = 'validation'),
{_effects(_EFFECT_KEYS, FINAL_LAMBDA, _REGULARIZED_RULES, source="train_e")},
predicted AS ({_predicted("validation_e")}),
scored AS (
  SELECT sqrt(avg(power(rating - coalesce(prediction, (SELECT mu FROM mu)), 2))) AS rmse,
         count(*) - count(prediction) AS unscored_rows
  FROM predicted
)
SELECT CAST(20 AS INTEGER) AS model_id, 'regularized five keys, validation' AS method, round(rmse, 6) AS rmse,
       round(rmse - {TARGET_RMSE}, 6) AS delta_model_target, unscored_rows
FROM scored"""


# Rows on each side of both splits, with the drawn rows returned to dev and those dropped from test.
SPLIT_COUNTS_SQL = f"""WITH {_HOLDOUT}
SELECT 'dev' AS part, count(*) AS n_rows FROM h1 WHERE split = 'dev'
UNION ALL SELECT 'validation', count(*) FROM h1 WHERE split = 'validation'
UNION ALL SELECT 'returned_to_dev', count(*) FROM h1 WHERE drawn AND split = 'dev'
UNION ALL SELECT 'train', count(*) FROM h2 WHERE split = 'train'
UNION ALL SELECT 'test', count(*) FROM h2 WHERE split = 'test'
UNION ALL SELECT 'dropped_from_test', count(*) FROM h2 WHERE split IS NULL"""


# Ratings per UTC year of rating, and how many of them are not whole stars.
HALF_STARS_BY_YEAR_SQL = """
SELECT CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS rating_year, count(*) AS n,
       count(*) FILTER (rating <> floor(rating)) AS n_half,
       count(*) FILTER (rating <> floor(rating)) / count(*) AS share
FROM (SELECT DISTINCT user_id, movie_id, ts, rating FROM ratings WHERE rating IS NOT NULL) GROUP BY 1"""
