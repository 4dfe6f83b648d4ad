"""Film-rating queries: overview counts, time folds and matrix factorisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.features import prepare_ratings
from quarry.operators.relational import distinct_counts
from quarry.session import cut_lineage, table

RATINGS_OVERVIEW_SQL = """
SELECT COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT movie_id) AS n_movies FROM ratings
"""


def ratings_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ratings and of distinct users and films."""
    counts = distinct_counts(table(spark, data_dir, "ratings"), ["user_id", "movie_id"])
    return counts.select(F.col("n_rows").alias("n_ratings"), F.col("n_user_id").alias("n_users"), F.col("n_movie_id").alias("n_movies"))


RATINGS_FOLDS_SQL = """
SELECT user_id, movie_id, rating, CAST(rated_at % 10 AS INTEGER) AS fold,
       CASE WHEN rating > 2.5 THEN 1.0 ELSE 0.0 END AS implicit_label
FROM (
  SELECT user_id, movie_id, arg_max(rating, rated_at * 100 + rating * 10) AS rating, max(rated_at) AS rated_at
  FROM ratings GROUP BY user_id, movie_id
) WHERE rating > 0
"""


def folds(spark: SparkSession, data_dir: str, positive_only: bool = True) -> DataFrame:
    out = prepare_ratings(table(spark, data_dir, "ratings"), positive_only=positive_only)
    return out


def ratings_folds(spark: SparkSession, data_dir: str, positive_only: bool = True) -> DataFrame:
    """Current rating per (user, film) with ``fold = rated_at mod 10`` and an implicit label.

    Fails when ``positive_only`` leaves no rating.
    """
    out = folds(spark, data_dir, positive_only)
    if positive_only and out.isEmpty():
        raise ValueError("no rating above 0 is left")
    return out


def _als_parts(spark: SparkSession, data_dir: str):
    rows = folds(spark, data_dir).cache()
    return rows.where(F.col("fold") < 8), rows.where(F.col("fold") >= 8)


def ratings_als_explicit(spark: SparkSession, data_dir: str, rank: int = 10, iters: int = 20, reg: float = 1.0, seed: int = 42) -> DataFrame:
    """Explicit ALS predictions for test pairs whose user and film occur in training.

    The factorisation fits ratings centred on the training mean, and the mean
    is added back to every prediction, so the penalty shrinks towards the
    mean rating rather than towards zero.
    """
    from quarry.operators import models

    train, test = _als_parts(spark, data_dir)
    mean = train.agg(F.avg("rating")).first()[0]
    centred = train.select("user_id", "movie_id", (F.col("rating") - F.lit(mean)).alias("rating"))
    model = models.als(centred, rank=rank, iters=iters, reg=reg, seed=seed)
    scored = models.als_predict(model, test.select("user_id", "movie_id", F.col("rating").alias("actual")))
    out = scored.select("user_id", "movie_id", F.col("actual").alias("rating"), (F.col("prediction").cast("double") + F.lit(mean)).alias("prediction")).cache()
    errors = als_errors(out).first()
    from quarry.reporting import report

    report("ratings_als_explicit", test_mse=errors["mse"], test_rmse=errors["rmse"])
    return out


def als_errors(scored: DataFrame, pred: str = "prediction", label: str = "rating") -> DataFrame:
    """Test mean squared error and its root."""
    from quarry.operators.metrics import regression_metrics

    return regression_metrics(scored, pred, label)


def ratings_als_implicit(spark: SparkSession, data_dir: str, rank: int = 10, iters: int = 20, reg: float = 1.0, seed: int = 42,
                         alpha: float = 40.0) -> DataFrame:
    """Implicit-preference ALS (preference = rating - 2.5); predictions clamped to [0, 1].

    ``alpha`` scales the confidence of observed pairs (``1 + alpha * |r|``).
    """
    from quarry.operators import models

    train, test = _als_parts(spark, data_dir)
    prefs = train.select("user_id", "movie_id", (F.col("rating") - 2.5).alias("rating"))
    model = models.als(prefs, rank=rank, iters=iters, reg=reg, implicit=True, seed=seed, alpha=alpha)
    scored = models.als_predict(model, test.select("user_id", "movie_id", F.col("implicit_label").alias("label")))
    clamp = F.least(F.greatest(F.col("prediction").cast("double"), F.lit(0.0)), F.lit(1.0))
    return scored.select("user_id", "movie_id", "label", clamp.alias("prediction"))


def film_recommendations(spark: SparkSession, data_dir: str, k: int = 10, rank: int = 10, iters: int = 10, reg: float = 0.01,
                         seed: int = 42) -> DataFrame:
    """The ``k`` films each user has not rated with the highest predicted rating.

    Also reports the mean squared error of the predictions for all known ratings.
    """
    from quarry.operators import models
    from quarry.operators.recommend import recommend_unseen
    from quarry.reporting import report

    rated = cut_lineage(folds(spark, data_dir).select("user_id", "movie_id", "rating"))
    model = models.als(rated, rank=rank, iters=iters, reg=reg, seed=seed)
    report("film_recommendations", known_mse=als_errors(models.als_predict(model, rated)).first()["mse"])
    seen = rated.select(F.col("user_id").alias("user"), F.col("movie_id").alias("item"))
    best = recommend_unseen(model.userFactors, model.itemFactors, seen, k)
    return best.select(F.col("user").alias("user_id"), "position", F.col("item").alias("movie_id"), "score")
