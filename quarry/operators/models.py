"""Model training and scoring on Spark ML, plus gradient-step linear regression.

Trainers take DataFrames with an ``array<double>`` feature column (turned
into ML vectors at the edge) and return fitted models; scores come back as
DataFrames.

Full-batch gradient steps for least squares only need the moments
``X'X / n`` and ``X'y / n`` of the augmented rows ``(x, 1)``.  They are
aggregated in one pass over the data, after which every step is a
``(d+1) x (d+1)`` matrix product: 200 steps cost one scan instead of 200.
Mini-batch steps (``fraction < 1``) add up the moments of random blocks of rows, aggregated in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def with_vector(df: DataFrame, features: str = "features", out: str = "fvec") -> DataFrame:
    """Adds the ML vector form of an ``array<double>`` feature column."""
    return df.withColumn(out, array_to_vector(F.col(features)))


def positive_probability(col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


# --- gradient-step least squares ---------------------------------------------------------

@dataclass
class Moments:
    """``A = X'X / n`` and ``c = X'y / n`` over rows ``(x, 1)``, with ``n``."""

    A: np.ndarray
    c: np.ndarray
    n: int


def _sums(features: str, label: str, d: int) -> list[F.Column]:
    x = [F.col(features)[i] for i in range(d)] + [F.lit(1.0)]
    aggs = [F.sum(x[i] * x[j]).alias(f"a{i}_{j}") for i in range(d + 1) for j in range(i, d + 1)]
    return aggs + [F.sum(x[i] * F.col(label)).alias(f"c{i}") for i in range(d + 1)] + [F.count(F.lit(1)).alias("_n")]


def _means(row: Row, d: int) -> Moments:
    n = int(row["_n"])
    A = np.zeros((d + 1, d + 1))
    for i in range(d + 1):
        for j in range(i, d + 1):
            A[i, j] = A[j, i] = (row[f"a{i}_{j}"] or 0.0) / max(n, 1)
    c = np.array([(row[f"c{i}"] or 0.0) / max(n, 1) for i in range(d + 1)])
    return Moments(A, c, n)


def moments(df: DataFrame, features: str = "features", label: str = "price", dims: int | None = None) -> Moments:
    """One aggregation pass computing the moments of the augmented rows."""
    d = dims if dims is not None else len(df.select(features).first()[0])
    return _means(df.agg(*_sums(features, label, d)).first(), d)


def random_block(blocks: int, seed: int, features: str = "features", label: str = "price") -> F.Column:
    """The block that a row is dealt into; equal rows share one, and the way the table is stored does not matter."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(features), F.col(label)), F.lit(blocks)).cast("int")


def block_moments(df: DataFrame, blocks: int = 100, seed: int = 42, features: str = "features", label: str = "price") -> list[Moments]:
    """Moments of random blocks of the rows, from one aggregation pass; empty blocks are left out."""
    d = len(df.select(features).first()[0])
    found = df.groupBy(random_block(blocks, seed, features, label).alias("_block")).agg(*_sums(features, label, d)).collect()
    return [_means(row, d) for row in sorted(found, key=lambda r: r["_block"])]


def _step(theta: np.ndarray, g: np.ndarray, e: float, reg: float, penalty: str) -> np.ndarray:
    if penalty == "l2":
        return theta * (1 - e * reg) - e * g
    v = theta - e * g
    if penalty == "l1":
        shrink = e * reg
        return np.sign(v) * np.maximum(np.abs(v) - shrink, 0.0)
    return v


def sgd_from_moments(m: Moments, iterations: int = 100, step: float = 1.0, reg: float = 0.0, penalty: str = "none",
                     intercept_start: float = 1.0) -> np.ndarray:
    """Full-batch gradient steps ``e = step / sqrt(t)`` on least squares; returns ``(w..., b)``.

    Weights start at 0 and the intercept at ``intercept_start``; penalties
    (``l2``: shrink, ``l1``: soft-threshold) apply to the intercept too.
    """
    d1 = len(m.c)
    theta = np.zeros(d1)
    theta[-1] = intercept_start
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(1, iterations + 1):
            e = step / math.sqrt(t)
            g = m.A @ theta - m.c
            theta = _step(theta, g, e, reg, penalty)
    return theta


def batch_steps(blocks: list[Moments], fraction: float, step: float = 1.0, reg: float = 0.0, penalty: str = "none",
                seed: int = 42) -> Iterator[np.ndarray]:
    """The weights ``(w..., b)`` after each gradient step, without end; step ``t`` has size ``step / sqrt(t)``.

    Each step draws about ``fraction`` of the blocks anew and follows the
    gradient over all their rows, which their moments give exactly.
    """
    n = np.array([float(m.n) for m in blocks])
    A = np.stack([m.A for m in blocks]) * n[:, None, None]
    c = np.stack([m.c for m in blocks]) * n[:, None]
    draw, size = np.random.default_rng(seed), max(1, round(fraction * len(blocks)))
    theta = np.zeros(c.shape[1])
    theta[-1] = 1.0
    for t in count(1):
        batch = draw.permutation(len(blocks))[:size]
        with np.errstate(over="ignore", invalid="ignore"):
            g = (A[batch].sum(0) @ theta - c[batch].sum(0)) / n[batch].sum()
            theta = _step(theta, g, step / math.sqrt(t), reg, penalty)
        yield theta


def linear_regression_sgd(df: DataFrame, iterations: int = 100, step: float = 1.0, fraction: float = 1.0, reg: float = 0.0,
                          penalty: str = "none", features: str = "features", label: str = "price", seed: int = 42) -> np.ndarray:
    """Gradient-step least squares; ``fraction < 1`` takes a random batch of blocks of rows every step.

    The table is read once, however many steps there are.
    """
    if fraction >= 1.0:
        return sgd_from_moments(moments(df, features, label), iterations, step, reg, penalty)
    steps = batch_steps(block_moments(df, seed=seed, features=features, label=label), fraction, step, reg, penalty, seed)
    return next(islice(steps, iterations - 1, None))


def ridge_closed_form(m: Moments, reg: float) -> np.ndarray:
    """Unique minimiser of ``mean((w.x + b - y)^2) / 2 + reg * (|w|^2 + b^2) / 2``."""
    return np.linalg.solve(m.A + reg * np.eye(len(m.c)), m.c)


def predict_linear(df: DataFrame, theta: np.ndarray, features: str = "features", out: str = "prediction") -> DataFrame:
    d = len(theta) - 1
    pred = sum((F.col(features)[i] * float(theta[i]) for i in range(d)), F.lit(float(theta[-1])))
    return df.withColumn(out, pred)


def linear_regression_ml(df: DataFrame, reg: float = 0.0, elastic_net: float = 0.0, features: str = "features", label: str = "price"):
    """Converged Spark ML linear regression (``elastic_net`` 0: ridge, 1: lasso)."""
    lr = LinearRegression(featuresCol="fvec", labelCol=label, regParam=reg, elasticNetParam=elastic_net)
    return lr.fit(with_vector(df, features))


# --- classifiers ------------------------------------------------------------------------

def logistic_regression(train: DataFrame, reg: float = 0.01, penalty: str = "l2", iters: int = 500, label: str = "label",
                        features: str = "features", family: str = "auto"):
    lr = LogisticRegression(featuresCol="fvec", labelCol=label, regParam=reg, elasticNetParam=1.0 if penalty == "l1" else 0.0,
                            maxIter=iters, family=family)
    return lr.fit(with_vector(train, features))


def multinomial_regression(train: DataFrame, label: str = "label", features: str = "features", iters: int = 100):
    return logistic_regression(train, reg=0.0, iters=iters, label=label, features=features, family="multinomial")


def one_vs_rest(train: DataFrame, reg: float = 0.001, label: str = "label", features: str = "features"):
    ovr = OneVsRest(classifier=LogisticRegression(regParam=reg, maxIter=100), featuresCol="fvec", labelCol=label)
    return ovr.fit(with_vector(train, features))


def linear_svm(train: DataFrame, iters: int = 100, reg: float = 0.01, label: str = "label", features: str = "features"):
    return LinearSVC(featuresCol="fvec", labelCol=label, maxIter=iters, regParam=reg).fit(with_vector(train, features))


def naive_bayes(train: DataFrame, smoothing: float = 1.0, label: str = "label", features: str = "features"):
    return NaiveBayes(featuresCol="fvec", labelCol=label, smoothing=smoothing, modelType="multinomial").fit(with_vector(train, features))


def decision_tree(train: DataFrame, max_depth: int = 20, max_bins: int = 32, label: str = "label", features: str = "features",
                  seed: int = 42, features_col: str = "fvec", min_instances: int = 1):
    if features_col not in train.columns:
        train = with_vector(train, features, features_col)
    dt = DecisionTreeClassifier(featuresCol=features_col, labelCol=label, maxDepth=max_depth, maxBins=max_bins, impurity="gini",
                                seed=seed, minInstancesPerNode=min_instances)
    return dt.fit(train)


def random_forest(train: DataFrame, max_depth: int = 22, trees: int = 20, label: str = "label", features: str = "features", seed: int = 42):
    rf = RandomForestClassifier(featuresCol="fvec", labelCol=label, maxDepth=max_depth, numTrees=trees, seed=seed)
    return rf.fit(with_vector(train, features))


def root_split(tree_model) -> dict:
    """Feature index, threshold (or categories) of a fitted tree's root split, from its debug text."""
    lines = [ln.strip() for ln in tree_model.toDebugString.splitlines() if ln.strip().startswith("If (")]
    return {"root": lines[0] if lines else None}


def cross_validate(train: DataFrame, reg_params: Sequence[float], folds: int = 5, metric: str = "areaUnderPR", seed: int = 42,
                   iters: int = 1000, label: str = "label", features: str = "features", parallelism: int = 4):
    """Seeded k-fold choice of the logistic penalty by a binary metric, refitted on all of ``train``."""
    lr = LogisticRegression(featuresCol="fvec", labelCol=label, maxIter=iters)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build()
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction", metricName=metric)
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=ev, numFolds=folds, seed=seed, parallelism=parallelism)
    # Every fold keeps its columns in memory, so it gets no others.
    model = cv.fit(with_vector(train, features).select(label, "fvec"))
    return model, [g[lr.regParam] for g in grid]


def kmeans(df: DataFrame, k: int = 10, iters: int = 500, seed: int = 42, init: str = "k-means||", features: str = "features"):
    km = KMeans(featuresCol="fvec", k=k, maxIter=iters, seed=seed, initMode=init, tol=1e-9)
    return km.fit(with_vector(df, features))


def nearest_center(features: str, centers: list[list[float]]) -> F.Column:
    """Index of the nearest centre (squared Euclidean; ties to the smaller index)."""
    dists = []
    for i, c in enumerate(centers):
        lit = F.array(*[F.lit(float(v)) for v in c])
        d2 = F.aggregate(F.zip_with(F.col(features), lit, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
        dists.append(F.struct(d2.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*dists))["i"]


def lloyd_fixpoint(df: DataFrame, centers: list[list[float]], features: str = "features") -> tuple[DataFrame, list[list[float]]]:
    """Lloyd steps from ``centers`` until no row changes its cluster.

    At the fixpoint every centre is the mean of its rows and every row's
    centre is its nearest; an emptied cluster keeps its previous centre.
    """
    data = cut_lineage(df)
    before = None
    while True:
        nearest = nearest_center(features, centers).cast("int")
        moved = F.lit(True) if before is None else nearest != nearest_center(features, before)
        stats = data.select(features, nearest.alias("cluster"), moved.alias("moved")).groupBy("cluster").agg(
            F.count_if("moved").alias("moved"), *[F.avg(F.col(features)[j]).alias(f"m{j}") for j in range(len(centers[0]))]
        ).collect()
        if not any(r["moved"] for r in stats):
            return data.withColumn("cluster", nearest), centers
        before, centers = centers, [list(c) for c in centers]
        for r in stats:
            centers[r["cluster"]] = [float(r[f"m{j}"]) for j in range(len(centers[0]))]


def als(ratings: DataFrame, rank: int = 10, iters: int = 20, reg: float = 1.0, implicit: bool = False, seed: int = 42,
        user: str = "user_id", item: str = "movie_id", rating: str = "rating", alpha: float = 1.0):
    """Alternating least squares; ids must fit in 32 bits."""
    model = ALS(userCol="_u", itemCol="_i", ratingCol=rating, rank=rank, maxIter=iters, regParam=reg, implicitPrefs=implicit,
                seed=seed, coldStartStrategy="drop", alpha=alpha)
    data = ratings.withColumn("_u", F.col(user).cast("int")).withColumn("_i", F.col(item).cast("int"))
    return model.fit(data)


def als_predict(model, pairs: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    data = pairs.withColumn("_u", F.col(user).cast("int")).withColumn("_i", F.col(item).cast("int"))
    return model.transform(data).drop("_u", "_i")


def save_model(model, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(cls, path: str):
    return cls.load(path)


def nominal_metadata(n_features: int, categorical: dict[int, int]) -> dict:
    """ML attribute metadata marking some vector slots as categorical with ``n`` values each."""
    nominal = [{"idx": i, "name": f"f{i}", "vals": [str(v) for v in range(n)]} for i, n in sorted(categorical.items())]
    numeric = [{"idx": i, "name": f"f{i}"} for i in range(n_features) if i not in categorical]
    attrs = {"nominal": nominal} if nominal else {}
    if numeric:
        attrs["numeric"] = numeric
    return {"ml_attr": {"attrs": attrs, "num_attrs": n_features}}

