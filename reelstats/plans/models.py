"""Rating predictors: fitting, scoring, tuning and validating.

The model catalogue is sixteen additive effect models (configurations of the same sequential
fit), the regularized five-key model, a linear model on the ids taken as numbers and a local
linear regression on the movie id. All additive models are fitted together in three passes over
the ratings (see ``operators.joint_effects``), and scored in one.

Two settings are used:

- the held-out setting: fit on ``train``, score on ``test``, validate once on ``validation``
  (see ``plans.splits``);
- the feed setting: fit on the whole wide table and score on the new ratings of the feed.
"""

from __future__ import annotations

from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.numeric import round_doubles
from reelstats.operators import bootstrap as bs
from reelstats.operators import effects as fx
from reelstats.operators import regression as rg
from reelstats.operators.enrich import enrich
from reelstats.operators.joint_effects import Variant, fit_jointly, rating_cells
from reelstats.operators.profile import value_summary
from reelstats.plans.common import new_feed_ratings, parsed_movies
from reelstats.plans.splits import model_splits, written_wide
from reelstats.session import append_rows, materialize, scratch_path

# The RMSE every model is compared with.
TARGET_RMSE = 0.86490
# Shrinkage of the final model, and the grid of the sweep: 1 to 6 in steps of 0.25.
FINAL_LAMBDA = 4.75
LAMBDA_GRID = tuple(1 + 0.25 * i for i in range(21))
# Local regression of rating on movie id: span and degree.
LOESS_SPAN = 0.5
LOESS_DEGREE = 1

# Keys of the sixteen additive models, in fitting order.
ADDITIVE_MODELS: dict[int, tuple[str, ...]] = {
    1: (),
    2: ("movie",),
    3: ("user",),
    4: ("movie", "user"),
    5: ("movie", "rating_year"),
    6: ("movie", "movie_year"),
    7: ("movie", "genres"),
    8: ("user", "rating_year"),
    9: ("user", "movie_year"),
    10: ("user", "genres"),
    11: ("movie", "user", "rating_year"),
    12: ("movie", "user", "movie_year"),
    13: ("movie", "user", "genres"),
    14: ("movie", "user", "genres", "rating_year"),
    15: ("movie", "user", "genres", "movie_year"),
    16: ("movie", "user", "genres", "movie_year", "rating_year"),
}

LEADERBOARD_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.IntegerType()),
        T.StructField("method", T.StringType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("delta_model_target", T.DoubleType()),
    ]
)


def method_name(model_id: int) -> str:
    """Short description of a model of the catalogue."""
    if model_id == 0:
        return "target"
    if model_id == 1:
        return "mean"
    if model_id in ADDITIVE_MODELS:
        return " + ".join(ADDITIVE_MODELS[model_id])
    return {
        17: "regularized movie + user + genres + movie_year + rating_year",
        18: "linear on movie_id and user_id",
        19: "local linear on movie_id",
        20: "regularized five keys, validation",
    }[model_id]


# Fitted models, kept for as long as the table they were fitted on: the queries of one setting share
# their fits. Each entry holds its further inputs too, so their ids stay unique while it lives.
_FITS: WeakKeyDictionary[DataFrame, dict[tuple, tuple]] = WeakKeyDictionary()


def _memo(inputs: tuple, extra: tuple, make):
    train, *others = inputs
    fits = _FITS.setdefault(train, {})
    key = tuple(id(x) for x in others) + extra
    if key not in fits:
        fits[key] = (others, make())
    return fits[key][1]


def _cells(train: DataFrame) -> DataFrame:
    return _memo((train,), ("cells",), lambda: rating_cells(train))


def fit_additive_family(train: DataFrame, mu: float | None = None) -> dict[int, fx.AdditiveModel]:
    """Fit the sixteen additive models, each extending the model of its key prefix."""
    return _memo((train,), ("family", mu), lambda: _fit_additive_family(train, mu))


def _fit_additive_family(train: DataFrame, mu: float | None = None) -> dict[int, fx.AdditiveModel]:
    fit = fit_jointly(train, ADDITIVE_MODELS.values(), mean=mu, cells=_cells(train))
    return {model_id: fit.model(keys) for model_id, keys in ADDITIVE_MODELS.items()}


def fit_regularized(train: DataFrame, lambdas=(FINAL_LAMBDA,), mu: float | None = None) -> fx.AdditiveModel:
    """The five-key model with the per-key shrink rules, for one or more lambdas."""
    lambdas = tuple(float(x) for x in lambdas)

    def make():
        return fit_jointly(train, [fx.FIVE_KEYS], map(Variant, lambdas), fx.REGULARIZED_RULES, mu, _cells(train)).model(fx.FIVE_KEYS)

    return _memo((train,), ("regularized", lambdas, mu), make)


def sweep(train: DataFrame, scored: DataFrame, lambdas=LAMBDA_GRID) -> list[tuple[float, float | None]]:
    """RMSE on ``scored`` of the regularized model for every lambda, fitted together."""
    return _memo((train, scored), ("sweep", tuple(lambdas)), lambda: _sweep(train, scored, lambdas))


def _sweep(train: DataFrame, scored: DataFrame, lambdas=LAMBDA_GRID) -> list[tuple[float, float | None]]:
    model = fit_regularized(train, lambdas)
    predicted = model.predict(scored)
    names = [f"p{j}" for j in range(len(lambdas))]
    row = predicted.agg(*fx.rmse_columns(predicted, names)).collect()[0]
    return [(lam, row[n]) for lam, n in zip(lambdas, names)]


def best_of_sweep(curve: list[tuple[float, float | None]]) -> tuple[float | None, float | None]:
    """The lambda with the smallest RMSE, ties to the smaller lambda; nulls when no lambda has one."""
    valid = [(r, lam) for lam, r in curve if r is not None]
    if not valid:
        return None, None
    rmse, lam = min(valid)
    return lam, rmse


def fit_glm(train: DataFrame) -> dict[str, float]:
    """Least squares of rating on movie_id and user_id as plain numbers, with an intercept."""
    return _memo((train,), ("glm",), lambda: rg.least_squares(train, "rating", ["movie_id", "user_id"]))


def local_curve(train: DataFrame) -> "LocalCurve":
    """The local regression of rating on movie id, fitted once per training table."""
    return _memo((train,), ("loess",), lambda: LocalCurve(train))


class LocalCurve:
    """A local regression of rating on movie id, evaluated at evenly spaced points.

    The rows reduce to one weighted point per distinct movie id, which the distributed plan of
    ``operators.regression.local_fit`` fits. A point without a movie in its window has a null fit.
    """

    def __init__(self, train: DataFrame, span: float = LOESS_SPAN, degree: int = LOESS_DEGREE,
                 count: int = rg.DEFAULT_POINTS):
        points = materialize(rg.reduce_points(train, "movie_id", "rating"), "loess-points")
        bounds = points.agg(F.min("x"), F.max("x")).collect()[0]
        self.lo, self.hi, self.count = bounds[0], bounds[1], count
        at = rg.even_points(self.lo, self.hi, count)
        fitted = rg.local_fit(points, at, span, degree).select("point", F.nanvl("fit", F.lit(None).cast("double")).alias("fit"))
        every = train.sparkSession.createDataFrame([(i, float(x)) for i, x in enumerate(at)], "point int, x double")
        self.curve = materialize(every.join(fitted, "point", "left").select("point", "x", "fit"), "loess-curve")

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return rg.interpolate(df, "movie_id", self.curve, self.lo, self.hi, self.count, name)


def rmse_of(df: DataFrame, prediction) -> float | None:
    scored = df.withColumn("_p", prediction)
    return scored.agg(*fx.rmse_columns(scored, ["_p"])).collect()[0][0]


def leaderboard_frame(spark: SparkSession, rows: list[tuple[int, float | None]]) -> DataFrame:
    """Leaderboard rows (target row first) with method and distance to the target."""
    data = [(0, method_name(0), TARGET_RMSE, 0.0)]
    for model_id, rmse in rows:
        data.append((model_id, method_name(model_id), rmse, None if rmse is None else rmse - TARGET_RMSE))
    return round_doubles(spark.createDataFrame(data, LEADERBOARD_SCHEMA))


def pick_best(board: DataFrame) -> DataFrame:
    """The row with the smallest distance to the target (the target row competes), ties to the lowest id."""
    return board.where(F.col("delta_model_target").isNotNull()).orderBy("delta_model_target", "model_id").limit(1)


# Held-out setting.


def _held_out_board(spark: SparkSession, folder: str) -> list[tuple[int, float | None]]:
    s = model_splits(spark, folder)
    family = fit_additive_family(s.train)
    scores = fx.score_models(s.test, {str(k): m for k, m in family.items()})
    rows = [(k, scores[str(k)]) for k in family]
    best_lambda, best_rmse = best_of_sweep(sweep(s.train, s.test))
    rows.append((17, best_rmse))
    coefficients = fit_glm(s.train)
    rows.append((18, rmse_of(s.test, rg.linear_prediction(coefficients))))
    curve = local_curve(s.train)
    rows.append((19, rmse_of(curve.predict(s.test), F.col("prediction"))))
    return rows


@dataclass(frozen=True)
class WrittenBoard:
    """A leaderboard written under ``base``: ``leaderboard`` and the chosen ``best`` row."""

    base: str
    board: DataFrame
    best: DataFrame

    @property
    def board_path(self) -> str:
        return f"{self.base}/leaderboard"


def write_board(spark: SparkSession, rows: list[tuple[int, float | None]], base: str) -> WrittenBoard:
    """Add the leaderboard of ``rows`` to the table under ``base``, and write its best row beside it."""
    rows_frame = leaderboard_frame(spark, rows)
    append_rows(rows_frame, f"{base}/leaderboard")
    board = spark.read.parquet(f"{base}/leaderboard").where(F.col("model_id").isin([0, *(r[0] for r in rows)]))
    return WrittenBoard(base, board, materialize(pick_best(board), "best", path=f"{base}/best"))


def held_out_folder(spark: SparkSession, train: DataFrame) -> str:
    """Where the held-out leaderboard and the validation of one split are written."""
    return _memo((train,), ("held-out-folder",), lambda: scratch_path(spark, "held-out"))


def held_out_board(spark: SparkSession, folder: str) -> WrittenBoard:
    """The written leaderboard of models 1-19 (train / test), built once per split."""
    s = model_splits(spark, folder)
    base = held_out_folder(spark, s.train)
    return _memo((s.train,), ("held-out-board",), lambda: write_board(spark, _held_out_board(spark, folder), base))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Models 1-19 fitted on train and scored on test, with the target row 0.

    The leaderboard and the row closest below the target are written to the shared folder.
    """
    return held_out_board(spark, folder).board


def validation_predictions(spark: SparkSession, folder: str, lam: float = FINAL_LAMBDA) -> tuple[DataFrame, float]:
    """Validation rows with the final model's prediction (null when unscored), written once, and mu."""
    s = model_splits(spark, folder)

    def make():
        model = fit_regularized(s.train, (lam,))
        predicted = model.predict(s.validation).withColumnRenamed("p0", "prediction")
        cols = ["user_id", "movie_id", "ts", "title", "rating", "prediction"]
        return materialize(predicted.select(*cols), "validation-predictions"), model.mu

    return _memo((s.train, s.validation), ("validation-predictions", lam), make)


def validate_final_model(spark: SparkSession, folder: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """The regularized five-key model, fitted on train, scored once on validation (row 20).

    Unscored rows fall back to mu. In the folder of the held-out leaderboard it writes the unscored
    validation rows (with title and rating) and the summary of the predictions before filling,
    and appends row 20 to the leaderboard table, once per split and lambda. The other models are
    not needed: their rows are in the table if they have been scored, or join it later.
    """
    s = model_splits(spark, folder)
    return _memo((s.train, s.validation), ("validation-row", lam), lambda: _validate(spark, folder, lam))


def _validate(spark: SparkSession, folder: str, lam: float) -> DataFrame:
    predicted, mu = validation_predictions(spark, folder, lam)
    base = held_out_folder(spark, model_splits(spark, folder).train)
    materialize(unscored_validation_rows(spark, folder, lam), "unscored", path=f"{base}/unscored_validation")
    materialize(validation_prediction_summary(spark, folder, lam), "summary", path=f"{base}/validation_summary")
    filled = F.coalesce(F.col("prediction"), F.lit(mu))
    row = predicted.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - filled, 2))).alias("rmse"),
        F.count_if(F.col("prediction").isNull()).alias("unscored_rows"),
    ).collect()[0]
    schema = "model_id int, method string, rmse double, delta_model_target double, unscored_rows bigint"
    delta = None if row["rmse"] is None else row["rmse"] - TARGET_RMSE
    data = [(20, method_name(20), row["rmse"], delta, row["unscored_rows"])]
    result = round_doubles(spark.createDataFrame(data, schema))
    append_rows(result.select(*LEADERBOARD_SCHEMA.fieldNames()), f"{base}/leaderboard")
    return result


def unscored_validation_rows(spark: SparkSession, folder: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Validation rows the final model cannot score, with title and rating."""
    predicted, _ = validation_predictions(spark, folder, lam)
    return predicted.where(F.col("prediction").isNull()).select("user_id", "movie_id", "ts", "title", "rating")


def validation_prediction_summary(spark: SparkSession, folder: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Summary of the final model's validation predictions before missing ones are filled."""
    predicted, _ = validation_predictions(spark, folder, lam)
    return round_doubles(value_summary(predicted, "prediction"))


# Fits on the whole wide table.


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return written_wide(spark, folder)


def fit_movie_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's mean deviation from the overall mean rating, with its row count and mu."""
    model = fx.fit_effects(_wide(spark, folder), ["movie"])
    t = model.stages[0].table
    return t.select(F.col("_k").alias("movie_id"), "n", F.col("e0").alias("effect_movie"), F.lit(model.mu).alias("mu"))


def fit_user_after_movie_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's mean residual after the movie effect."""
    model = fx.fit_effects(_wide(spark, folder), ["movie", "user"])
    t = model.stages[1].table
    return t.select(F.col("_k").alias("user_id"), "n", F.col("e0").alias("effect_user"))


def fit_five_key_effects(spark: SparkSession, folder: str) -> DataFrame:
    """The five sequential effects (movie, user, genres, release year, rating year) in long form."""
    return fx.effects_long(fx.fit_effects(_wide(spark, folder), fx.FIVE_KEYS))


def fit_regularized_effects(spark: SparkSession, folder: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """The five regularized effects at ``lam`` with the per-key shrink rules, in long form."""
    return fx.effects_long(fit_regularized(_wide(spark, folder), (lam,)))


def in_sample_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of models 1-16 and the regularized model on their own training rows."""
    train = _wide(spark, folder)
    family = fit_additive_family(train)
    models = {str(k): m for k, m in family.items()}
    models["17"] = fit_regularized(train, (FINAL_LAMBDA,), family[1].mu)
    scores = fx.score_models(train, models)
    rows = [(int(k), v) for k, v in scores.items()]
    return round_doubles(spark.createDataFrame(rows, "model_id int, rmse double"))


# Feed setting: fit on the wide table, score the new feed ratings.


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """New feed ratings (one per key), enriched like the wide table."""
    return enrich(new_feed_ratings(spark, folder), parsed_movies(spark, folder))


def known_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """New feed ratings whose user and movie each occur in the training table, enriched."""
    train = _wide(spark, folder)
    return _memo((train,), ("known-new", folder), lambda: _known_new_rows(spark, folder, train))


def _known_new_rows(spark: SparkSession, folder: str, train: DataFrame) -> DataFrame:
    rows = new_rows(spark, folder)
    users = train.select("user_id").distinct()
    movie_ids = train.select("movie_id").distinct()
    return materialize(rows.join(users, "user_id", "left_semi").join(movie_ids, "movie_id", "left_semi"), "known-new")


def lambda_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE on the new ratings of the regularized model for lambda 1, 1.25, ..., 6."""
    curve = sweep(_wide(spark, folder), known_new_rows(spark, folder))
    return spark.createDataFrame(curve, "lambda double, rmse double")


def held_out_lambda_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE on the test split for every lambda of the sweep, and which lambda it selects."""
    s = model_splits(spark, folder)
    curve = sweep(s.train, s.test)
    best, _ = best_of_sweep(curve)
    return spark.createDataFrame([(lam, rmse, lam == best) for lam, rmse in curve], "lambda double, rmse double, best boolean")


def best_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """The lambda of the sweep with the lowest RMSE, ties to the smaller lambda."""
    curve = sweep(_wide(spark, folder), known_new_rows(spark, folder))
    return spark.createDataFrame([best_of_sweep(curve)], "lambda double, rmse double")


def new_ratings_board(spark: SparkSession, folder: str) -> WrittenBoard:
    """The written leaderboard of models 1-18 fitted on the wide table and scored on the new ratings."""
    train = _wide(spark, folder)
    return _memo((train,), ("new-ratings-board", folder),
                 lambda: write_board(spark, _new_ratings_rows(spark, folder), scratch_path(spark, "new-ratings")))


def _new_ratings_rows(spark: SparkSession, folder: str) -> list[tuple[int, float | None]]:
    train = _wide(spark, folder)
    new = known_new_rows(spark, folder)
    family = fit_additive_family(train)
    scores = fx.score_models(new, {str(k): m for k, m in family.items()})
    rows = [(k, scores[str(k)]) for k in family]
    _, best_rmse = best_of_sweep(sweep(train, new))
    rows.append((17, best_rmse))
    rows.append((18, rmse_of(new, rg.linear_prediction(fit_glm(train)))))
    return rows


def leaderboard_on_new_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Models 1-18 fitted on the wide table and scored on the new ratings, with the target row.

    The leaderboard and its best row are written to the shared folder.
    """
    return new_ratings_board(spark, folder).board


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard row closest below the target; the target row wins when none beats it."""
    return new_ratings_board(spark, folder).best


def new_predictions(spark: SparkSession, folder: str, lam: float = FINAL_LAMBDA) -> tuple[DataFrame, float]:
    """Every new feed rating with the final model's prediction (null when unscored), written once, and mu."""
    train = _wide(spark, folder)

    def make():
        model = fit_regularized(train, (lam,))
        predicted = model.predict(new_rows(spark, folder)).withColumnRenamed("p0", "prediction")
        cols = ["user_id", "movie_id", "ts", "title", "rating", "prediction"]
        return materialize(predicted.select(*cols), "new-predictions"), model.mu

    return _memo((train,), ("new-predictions", folder, lam), make)


def predict_new_ratings(spark: SparkSession, folder: str, lam: float = FINAL_LAMBDA) -> DataFrame:
    """Every new feed rating predicted by the regularized model; unscored ones filled with mu.

    Reads the prediction table, which is written to the shared folder once per session.
    """
    predicted, mu = new_predictions(spark, folder, lam)
    return round_doubles(
        predicted.select(
            "user_id", "movie_id", "ts", "rating", "prediction",
            F.coalesce(F.col("prediction"), F.lit(mu)).alias("filled"),
        )
    )


def unscored_new_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """New feed ratings the final model cannot score, with the movie's title and the rating."""
    predicted, _ = new_predictions(spark, folder)
    return predicted.where(F.col("prediction").isNull()).select("user_id", "movie_id", "ts", "title", "rating")


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Min, quartiles, mean and max of the final model's predictions before filling, and the unscored count."""
    predicted, _ = new_predictions(spark, folder)
    return round_doubles(value_summary(predicted, "prediction"))


def fit_glm_query(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the linear model of rating on movie_id and user_id as numbers."""
    c = fit_glm(_wide(spark, folder))
    rows = [("intercept", c["intercept"]), ("movie_id", c["movie_id"]), ("user_id", c["user_id"])]
    return spark.createDataFrame(rows, "term string, estimate double")


def glm_new_ratings_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the linear id model on the known new ratings, and the rows scored."""
    c = fit_glm(_wide(spark, folder))
    new = known_new_rows(spark, folder)
    err = F.pow(F.col("rating") - rg.linear_prediction(c), 2)
    return round_doubles(new.agg(F.sqrt(F.avg(err)).alias("rmse"), F.count(F.lit(1)).alias("n")))


def fit_loess(spark: SparkSession, folder: str) -> DataFrame:
    """The local linear fit of rating on movie id (span 0.5) at 129 evenly spaced points."""
    curve = local_curve(_wide(spark, folder))
    return round_doubles(curve.curve.select("point", "x", "fit"))


def loess_new_ratings_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the local regression on the known new ratings, and the rows scored."""
    curve = local_curve(_wide(spark, folder))
    scored = curve.predict(known_new_rows(spark, folder))
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    return round_doubles(scored.agg(F.sqrt(F.avg(err)).alias("rmse"), F.count("prediction").alias("n")))


def bootstrap_metrics(spark: SparkSession, folder: str, resamples: int = bs.RESAMPLES) -> DataFrame:
    """Out-of-bag RMSE, R squared and MAE (mean and sd over Poisson bootstrap resamples) of the
    linear id model and the local regression on movie id, both on the training split."""
    train = model_splits(spark, folder).train.select("user_id", "movie_id", "ts", "rating")
    xs = ["movie_id", "user_id"]
    moments = train.agg(*[F.avg(x).alias(x) for x in xs], F.min("movie_id").alias("lo"), F.max("movie_id").alias("hi"))
    m = moments.collect()[0]
    centre = {x: float(m[x]) for x in xs}
    expanded = bs.with_resamples(train, ["user_id", "movie_id", "ts"], resamples)

    fits = bs.linear_fits(expanded, "rating", xs, centre)
    linear = expanded.where(F.col("w") == 0).withColumn("_p", bs.linear_oob_predictions(expanded, xs, centre, fits))
    local = bs.local_oob_predictions(
        expanded, "movie_id", "rating", LOESS_SPAN, LOESS_DEGREE, float(m["lo"]), float(m["hi"]), rg.DEFAULT_POINTS
    )
    out = bs.summarise(bs.oob_metrics(linear, "rating"), "linear").unionByName(
        bs.summarise(bs.oob_metrics(local, "rating"), "local")
    )
    return round_doubles(out)
