"""Column expressions shared by the operators."""

from reelstats.functions.calendar import (
    days_since_epoch,
    nearest_sunday,
    rated_at,
    utc_date,
    utc_month,
    utc_weekday,
    utc_year,
)
from reelstats.functions.numeric import round_doubles
from reelstats.functions.text import genre_list, movie_year, positive_id, strip_one_trailing_cr

__all__ = [
    "days_since_epoch",
    "genre_list",
    "movie_year",
    "nearest_sunday",
    "positive_id",
    "rated_at",
    "round_doubles",
    "strip_one_trailing_cr",
    "utc_date",
    "utc_month",
    "utc_weekday",
    "utc_year",
]
