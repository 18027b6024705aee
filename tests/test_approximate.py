"""The approximate profile queries stay within their stated error of the exact answers.

Distinct counts must be within 5% of the exact counts. An approximate quartile must be a
value of its column whose rank among the non-null values is within 1% of their count from
the exact quantile's position; the other summary fields must be exact.
"""

from __future__ import annotations

import pytest

from reelstats.plans import profile
from reelstats.plans import reference_sql as sql
from support import data_folder, duck

SCALES = ["odd", "sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_counts_within_five_percent(spark, scale):
    folder = data_folder(scale)
    got = profile.approx_distinct_counts(spark, folder).collect()[0]
    exact = duck(folder).execute(
        f"WITH {sql.ENRICHED} SELECT count(DISTINCT movie_id), count(DISTINCT user_id), count(DISTINCT title) FROM e"
    ).fetchone()
    for estimate, count in zip([got["n_movies"], got["n_users"], got["n_titles"]], exact):
        assert abs(estimate - count) <= 0.05 * count


@pytest.mark.parametrize("scale", SCALES)
def test_summary_quartiles_within_one_percent_of_rank(spark, scale):
    folder = data_folder(scale)
    con = duck(folder)
    got = {r["column"]: r for r in profile.approx_summary_table(spark, folder).collect()}
    exact = {r[0]: r for r in con.execute(sql.SUMMARY_TABLE_SQL).fetchall()}
    assert set(got) == set(exact)
    for column, row in got.items():
        want = exact[column]
        assert (row["n_rows"], row["n_null"]) == (want[1], want[2])
        if want[3] is None:
            assert row["q1"] is None and row["median"] is None and row["q3"] is None
            continue
        assert (row["min"], row["max"]) == (want[3], want[8])
        assert row["mean"] == pytest.approx(want[6], rel=1e-12)
        n = want[1] - want[2]
        for p, value in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            below, at_most, present = con.execute(
                f"WITH {sql.ENRICHED} SELECT count(*) FILTER (WHERE {column} < ?), "
                f"count(*) FILTER (WHERE {column} <= ?), count(*) FILTER (WHERE {column} = ?) FROM e",
                [value, value, value],
            ).fetchone()
            assert present > 0, f"{column} q{p} = {value} is not a value of the column"
            position = (n - 1) * p + 1
            slack = 0.01 * n
            assert below + 1 <= position + slack and at_most >= position - slack, (column, p, value)
