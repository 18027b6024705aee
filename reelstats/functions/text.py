"""String expressions for titles, genres and delimited lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year is four digits in parentheses, e.g. "(1994)".
YEAR_PATTERN = r"\((\d{4})\)"
# Genre names are separated by a pipe.
GENRE_SEPARATOR = r"\|"
DIGITS = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def movie_year(title: str | Column) -> Column:
    """First '(dddd)' in the title as an integer; null when there is none or no title."""
    t = _col(title)
    return F.when(t.rlike(YEAR_PATTERN), F.regexp_extract(t, YEAR_PATTERN, 1).cast("int"))


def genre_list(genres: str | Column) -> Column:
    """Split a pipe-separated genre string; an empty string gives [''], null gives null."""
    return F.split(_col(genres), GENRE_SEPARATOR, -1)


def positive_id(s: str | Column) -> Column:
    """The value of a string of decimal digits when it is a positive 64-bit integer, else null."""
    c = _col(s)
    v = c.try_cast("long")
    return F.when(c.rlike(DIGITS) & (v > 0), v)


def strip_one_trailing_cr(line: str | Column) -> Column:
    """Remove one trailing carriage return, if present."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
