"""The development / validation hold-out and the train / test split of the development set.

The wide table (without null ratings) is written once; the hold-out labels every row ``dev``
or ``validation`` (a drawn row with an unseen user or movie returns to ``dev``), and the
second split labels the development rows ``train`` or ``test`` (a drawn row with an unseen
user or movie is dropped). Both tables are written partitioned by split, so readers of one
side scan only its files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import splits as sp
from reelstats.plans.common import rated, unique_ratings
from reelstats.session import folder_state, materialize

HOLDOUT_SEED = 1
TEST_SEED = 2
KEY = ["user_id", "movie_id", "ts"]


@dataclass(frozen=True)
class ModelSplits:
    """Written split tables with every column of the wide table."""

    dev: DataFrame
    validation: DataFrame
    train: DataFrame
    test: DataFrame
    holdout: DataFrame  # every row with split 'dev' or 'validation' and the flag 'drawn'
    train_test: DataFrame  # every dev row with split 'train', 'test' or null (a dropped test candidate)

    def returned_to_dev(self) -> int:
        """Drawn validation candidates returned to dev because their user or movie was unseen."""
        return self.holdout.where(F.col("drawn") & (F.col("split") == "dev")).count()

    def dropped_from_test(self) -> int:
        """Drawn test candidates dropped because their user or movie was unseen in train."""
        return self.train_test.where(F.col("split").isNull()).count()


_SPLITS: dict[tuple, ModelSplits] = {}
_HOLDOUTS: dict[tuple, DataFrame] = {}
_WIDE: dict[tuple, DataFrame] = {}


def _drop_older(cache: dict[tuple, object], token: tuple) -> None:
    """Forget what was made from earlier states of the folder; ``token`` begins with session, folder and state."""
    for old in [t for t in cache if t[:2] == token[:2] and t[2] != token[2]]:
        del cache[old]


def written_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table without null ratings, written once per session and state of the folder."""
    token = (id(spark), folder, folder_state(spark, folder))
    if token not in _WIDE:
        _drop_older(_WIDE, token)
        _WIDE[token] = materialize(rated(spark, folder), "wide")
    return _WIDE[token]


def holdout_table(spark: SparkSession, folder: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Every rated row with split 'dev' or 'validation' and the flag 'drawn', written once per session and state of the folder."""
    token = (id(spark), folder, folder_state(spark, folder), seed)
    if token not in _HOLDOUTS:
        _drop_older(_HOLDOUTS, token)
        labelled = sp.holdout(written_wide(spark, folder), seed, "return", "validation", "dev")
        _HOLDOUTS[token] = materialize(labelled, "holdout", ["split"])
    return _HOLDOUTS[token]


def model_splits(
    spark: SparkSession, folder: str, holdout_seed: int = HOLDOUT_SEED, test_seed: int = TEST_SEED
) -> ModelSplits:
    """Build (once per session, state of the folder and seeds) and return the written split tables."""
    token = (id(spark), folder, folder_state(spark, folder), holdout_seed, test_seed)
    if token in _SPLITS:
        return _SPLITS[token]
    _drop_older(_SPLITS, token)
    labelled = holdout_table(spark, folder, holdout_seed)
    dev = labelled.where(F.col("split") == "dev").drop("split", "drawn")
    validation = labelled.where(F.col("split") == "validation").drop("split", "drawn")
    tt = materialize(sp.holdout(dev, test_seed, "drop", "test", "train", keep_dropped=True), "train_test", ["split"])
    train = tt.where(F.col("split") == "train").drop("split", "drawn")
    test = tt.where(F.col("split") == "test").drop("split", "drawn")
    out = ModelSplits(dev, validation, train, test, labelled, tt)
    _SPLITS[token] = out
    return out


def rating_strata(spark: SparkSession, folder: str) -> DataFrame:
    """The strata of the stratified split: bounds, rows and rows to hold out."""
    return sp.rating_strata(unique_ratings(spark, folder).where(F.col("rating").isNotNull()))


def stratified_split(spark: SparkSession, folder: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Every unique rating with a non-null rating, flagged when drawn into the seeded 10% sample."""
    rows = materialize(unique_ratings(spark, folder).where(F.col("rating").isNotNull()), "unique-rated")
    return sp.stratified_draw(rows, seed).select(*KEY, "held_out")


def holdout_split(spark: SparkSession, folder: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Every rated row labelled 'dev' or 'validation'."""
    return holdout_table(spark, folder, seed).select(*KEY, "split")


def train_test_split(spark: SparkSession, folder: str, seed: int = TEST_SEED) -> DataFrame:
    """Every kept development row labelled 'train' or 'test'; dropped test candidates are absent."""
    return model_splits(spark, folder, test_seed=seed).train_test.where(F.col("split").isNotNull()).select(*KEY, "split")


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per side of both splits, with the drawn rows returned to dev and dropped from test."""
    s = model_splits(spark, folder)
    rows = [
        ("dev", s.dev.count()),
        ("validation", s.validation.count()),
        ("returned_to_dev", s.returned_to_dev()),
        ("train", s.train.count()),
        ("test", s.test.count()),
        ("dropped_from_test", s.dropped_from_test()),
    ]
    return spark.createDataFrame(rows, "part string, n_rows bigint")
