"""Models updated on every micro-batch: streaming k-means and streaming
gradient-step linear regression.

The model after batch ``b`` is stored as a one-row Parquet folder
``<model_dir>/batch_id=<b>``, computed from the model of the latest earlier
batch.  A batch replayed after a failure therefore recomputes and overwrites
its own model instead of applying its rows twice, and scoring always uses the
last committed model.  Per batch, the rows only meet the model through one
grouped aggregation (cluster sums, or least-squares moments), so the driver
handles ``k x d`` or ``d x d`` numbers whatever the batch size.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.operators.models import Moments, moments, nearest_center


def latest_model(spark: SparkSession, model_dir: str, before: int | None = None):
    """The stored model row of the latest batch (earlier than ``before``), or None."""
    try:
        models = spark.read.parquet(model_dir)
    except AnalysisException:
        return None
    if before is not None:
        models = models.where(F.col("batch_id") < before)
    return models.orderBy(F.col("batch_id").desc()).limit(1).first()


def _save(spark: SparkSession, model_dir: str, batch_id: int, row: dict, schema: str) -> None:
    spark.createDataFrame([row], schema).write.mode("overwrite").parquet(f"{model_dir}/batch_id={batch_id}")


# --- streaming k-means ---------------------------------------------------------------

KMEANS_SCHEMA = "centers array<array<double>>, weights array<double>"


def random_centers(k: int, dims: int, seed: int, lo: float = 0.0, hi: float = 1.0) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    return (lo + (hi - lo) * rng.random((k, dims))).tolist()


def kmeans_update(centers: np.ndarray, weights: np.ndarray, sums: np.ndarray, counts: np.ndarray, decay: float) -> tuple[np.ndarray, np.ndarray]:
    """``c = (c*n*decay + sum_x) / (n*decay + m)``, ``n = n*decay + m``; a dead cluster takes half of the largest."""
    discounted = weights * decay
    new_w = discounted + counts
    safe = np.where(new_w > 0, new_w, 1.0)[:, None]
    new_c = np.where(new_w[:, None] > 0, (centers * discounted[:, None] + sums) / safe, centers)
    largest = int(np.argmax(new_w))
    for i in range(len(new_w)):
        if new_w[i] < 1e-8 * max(new_w[largest], 1e-300) and i != largest and new_w[largest] > 0:
            step = 1e-14 * np.maximum(np.abs(new_c[largest]), 1.0)
            new_c[i] = new_c[largest] + step
            new_c[largest] = new_c[largest] - step
            new_w[i] = new_w[largest] = new_w[largest] / 2.0
    return new_c, new_w


def kmeans_batch_step(batch: DataFrame, batch_id: int, model_dir: str, k: int, dims: int, decay: float, seed: int,
                      features: str = "features", init_range: tuple[float, float] = (0.0, 1.0)) -> None:
    """Folds one micro-batch into the stored k-means model."""
    spark = batch.sparkSession
    prev = latest_model(spark, model_dir, before=batch_id)
    if prev is None:
        centers = np.array(random_centers(k, dims, seed, *init_range))
        weights = np.zeros(k)
    else:
        centers, weights = np.array(prev["centers"]), np.array(prev["weights"])
    assigned = batch.select(nearest_center(features, centers.tolist()).alias("c"), features)
    stats = assigned.groupBy("c").agg(F.count(F.lit(1)).alias("m"), *[F.sum(F.col(features)[j]).alias(f"s{j}") for j in range(dims)]).collect()
    sums, counts = np.zeros((k, dims)), np.zeros(k)
    for r in stats:
        counts[r["c"]] = r["m"]
        sums[r["c"]] = [r[f"s{j}"] for j in range(dims)]
    centers, weights = kmeans_update(centers, weights, sums, counts, decay)
    _save(spark, model_dir, batch_id, {"centers": centers.tolist(), "weights": weights.tolist()}, KMEANS_SCHEMA)


def kmeans_assign(batch: DataFrame, model_dir: str, features: str = "features") -> DataFrame:
    """Nearest centre of the last committed model for each row."""
    model = latest_model(batch.sparkSession, model_dir)
    if model is None:
        raise RuntimeError("no k-means model has been committed yet")
    return batch.withColumn("cluster", nearest_center(features, [list(c) for c in model["centers"]]).cast("int"))


# --- streaming linear regression ---------------------------------------------------------

REGRESSION_SCHEMA = "weights array<double>"


def regression_batch_step(batch: DataFrame, batch_id: int, model_dir: str, dims: int, step: float = 0.1, iterations: int = 50,
                          features: str = "features", label: str = "label") -> None:
    """Continues full-batch gradient steps on one micro-batch from the stored weights.

    The weights vector holds the feature weights followed by the intercept;
    step sizes restart at ``step / sqrt(t)`` on each batch.
    """
    spark = batch.sparkSession
    prev = latest_model(spark, model_dir, before=batch_id)
    theta = np.array(prev["weights"]) if prev is not None else np.zeros(dims + 1)
    m = moments(batch, features, label, dims)
    if m.n > 0:
        theta = _continue(m, theta, step, iterations)
    _save(spark, model_dir, batch_id, {"weights": [float(x) for x in theta]}, REGRESSION_SCHEMA)


def _continue(m: Moments, theta: np.ndarray, step: float, iterations: int) -> np.ndarray:
    out = theta.copy()
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(1, iterations + 1):
            out = out - (step / math.sqrt(t)) * (m.A @ out - m.c)
    return out


def regression_predict(batch: DataFrame, model_dir: str, features: str = "features") -> DataFrame:
    model = latest_model(batch.sparkSession, model_dir)
    if model is None:
        raise RuntimeError("no regression model has been committed yet")
    w = list(model["weights"])
    d = len(w) - 1
    pred = sum((F.col(features)[i] * float(w[i]) for i in range(d)), F.lit(float(w[-1])))
    return batch.withColumn("prediction", pred)

