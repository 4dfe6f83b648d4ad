"""Pen-digit classifiers and clustering: tree, forest, one-vs-rest,
multinomial regression and k-means.

Every classifier uses pix1..pix16 as doubles and a seeded 80/20 split by a
hash of ``digit_id``.
"""

from __future__ import annotations


from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics, models
from quarry.operators.sampling import random_split
from quarry.reporting import report
from quarry.session import scratch_path, table

PIXELS = [f"pix{i}" for i in range(1, 17)]


def labelled(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    digits = table(spark, data_dir, "digits")
    rows = digits.select("digit_id", F.col("label").cast("double").alias("label"),
                         F.array(*[F.col(c).cast("double") for c in PIXELS]).alias("features"))
    return random_split(rows, (0.8, 0.2), seed, key="digit_id")


def _parts(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    rows = labelled(spark, data_dir, seed).cache()
    return rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test")


def _confusion(model, test: DataFrame) -> DataFrame:
    scored = model.transform(models.with_vector(test))
    cm = metrics.confusion_matrix(scored, "prediction", "label")
    return cm.select(F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"), "n")


def digits_decision_tree(spark: SparkSession, data_dir: str, max_depth: int = 20, seed: int = 42) -> DataFrame:
    """Confusion matrix of a depth-20 Gini tree on held-out digits; logs the root split."""
    train, test = _parts(spark, data_dir, seed)
    tree = models.decision_tree(train, max_depth=max_depth, seed=seed)
    cm = _confusion(tree, test).cache()
    tally = cm.agg(F.sum("n").alias("n"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).alias("hit")).first()
    report("digits_decision_tree", root_split=models.root_split(tree)["root"], test_accuracy=(tally["hit"] or 0) / max(tally["n"] or 0, 1))
    return cm


def digits_random_forest(spark: SparkSession, data_dir: str, max_depth: int = 22, trees: int = 20, seed: int = 42) -> DataFrame:
    """Confusion matrix of a seeded 20-tree forest of depth 22."""
    train, test = _parts(spark, data_dir, seed)
    return _confusion(models.random_forest(train, max_depth=max_depth, trees=trees, seed=seed), test)


def digits_one_vs_rest(spark: SparkSession, data_dir: str, reg: float = 0.001, seed: int = 42) -> DataFrame:
    """Per-digit precision, recall, F-measure and support of one logistic model per class."""
    train, test = _parts(spark, data_dir, seed)
    scored = models.one_vs_rest(train, reg=reg).transform(models.with_vector(test))
    out = metrics.class_metrics(scored, "prediction", "label")
    labels = spark.range(10).select(F.col("id").cast("double").alias("label"))
    out = labels.join(out, "label", "left")
    return out.select(F.col("label").cast("int").alias("label"), "precision", F.coalesce("recall", F.lit(None)).alias("recall"),
                      "f_measure", F.coalesce("support", F.lit(0)).cast("bigint").alias("support"))


def digits_multinomial(spark: SparkSession, data_dir: str, seed: int = 42, model_dir: str | None = None) -> DataFrame:
    """Ten-class logistic regression predictions on held-out digits.

    The model is saved and reloaded; the returned predictions come from the
    reloaded model, and a mismatch with the original fails the job.
    """
    train, test = _parts(spark, data_dir, seed)
    model = models.multinomial_regression(train)
    model_dir = model_dir or scratch_path(spark, "digits_multinomial_model")
    models.save_model(model, model_dir)
    reloaded = LogisticRegressionModel.load(model_dir)
    vec = models.with_vector(test)
    a = model.transform(vec).select("digit_id", F.col("prediction").alias("p0"))
    b = reloaded.transform(vec).select("digit_id", "label", F.col("prediction").alias("p1"))
    both = b.join(a, "digit_id")
    checked = both.withColumn("p1", F.when(F.col("p0") == F.col("p1"), F.col("p1")).otherwise(F.raise_error(F.lit("reloaded model disagrees"))))
    return checked.select("digit_id", F.col("label").cast("int").alias("label"), F.col("p1").cast("int").alias("prediction"))


def kmeans_assignments(spark: SparkSession, data_dir: str, k: int = 10, iters: int = 500, seed: int = 42) -> DataFrame:
    """``(digit_id, label, features, cluster, center)`` at a Lloyd fixpoint started from seeded k-means."""
    digits = table(spark, data_dir, "digits")
    rows = digits.select("digit_id", "label", F.array(*[F.col(c).cast("double") for c in PIXELS]).alias("features"))
    fitted = models.kmeans(rows, k=k, iters=iters, seed=seed)
    centers = [[float(v) for v in c] for c in fitted.clusterCenters()]
    assigned, centers = models.lloyd_fixpoint(rows, centers)
    table_of_centers = spark.createDataFrame([(i, c) for i, c in enumerate(centers)], "cluster int, center array<double>")
    return assigned.join(F.broadcast(table_of_centers), "cluster")


def digits_kmeans_purity(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Cluster and centre of every digit; cost, RMS distance and purity are logged."""
    out = kmeans_assignments(spark, data_dir, k=k, seed=seed).cache()
    cost = metrics.cluster_cost(out, "features", "center").first()
    purity = metrics.cluster_purity(out, "cluster", "label").select("purity").first()
    labels = metrics.cluster_purity(out, "cluster", "label")
    report("digits_kmeans_purity", cost=cost["cost"], rms_distance=cost["rms_distance"], purity=purity and purity["purity"],
           label_to_cluster=sorted((r.claimed_label, r.cluster) for r in labels.where("counted").collect()))
    return out.select("digit_id", "cluster", "center")
