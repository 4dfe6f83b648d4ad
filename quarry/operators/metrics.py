"""Model evaluation over any table of predictions and labels.

All metrics are grouped counts or sums in one pass; they take plain columns,
so they can be checked exactly without training a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import error_terms

DEFAULT_THRESHOLDS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.999)


def regression_metrics(df: DataFrame, pred: str, label: str, clamp: tuple[float, float] | None = None) -> DataFrame:
    """MSE and RMSE; both null when not finite (a diverged fit)."""
    _, sq = error_terms(pred, label, clamp)
    mse = df.agg(F.avg(sq).alias("mse"))
    finite = F.col("mse").isNotNull() & ~F.isnan("mse") & (F.abs(F.col("mse")) != float("inf"))
    return mse.select(F.when(finite, F.col("mse")).alias("mse"), F.when(finite, F.sqrt("mse")).alias("rmse"))


def accuracy(df: DataFrame, preds: Sequence[str], label: str) -> DataFrame:
    """Accuracy and error rate of each prediction column."""
    aggs = []
    for p in preds:
        aggs += [F.avg((F.col(p) == F.col(label)).cast("double")).alias(f"{p}_accuracy")]
    out = df.agg(*aggs)
    return out.withColumns({f"{p}_error": 1 - F.col(f"{p}_accuracy") for p in preds})


def confusion_matrix(df: DataFrame, pred: str, label: str) -> DataFrame:
    """Rows per (label, prediction) pair."""
    return df.groupBy(F.col(label).alias("label"), F.col(pred).alias("prediction")).agg(F.count(F.lit(1)).alias("n"))


def class_metrics(df: DataFrame, pred: str, label: str) -> DataFrame:
    """Precision, recall, F-measure and support per label, from one confusion matrix."""
    cm = confusion_matrix(df, pred, label)
    by_label = cm.groupBy("label").agg(F.sum("n").alias("support"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"))
    by_pred = cm.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    out = by_label.join(by_pred, "label", "left")
    precision = F.try_divide(F.col("tp").cast("double"), F.col("predicted"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("support"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    out = out.withColumn("precision", precision).withColumn("recall", recall)
    return out.select("label", "precision", "recall", f1.alias("f_measure"), F.col("support").cast("bigint").alias("support"))


def threshold_curves(df: DataFrame, prob: str, label: str, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Counts, precision, recall (= TPR) and FPR at fixed probability thresholds, one pass.

    A row is positive at ``t`` when its probability exceeds ``t``; precision is
    null when nothing is predicted positive.
    """
    pos = F.col(label) == 1.0
    aggs = []
    for i, t in enumerate(thresholds):
        hit = F.col(prob) > F.lit(float(t))
        aggs += [F.count_if(hit & pos).alias(f"tp{i}"), F.count_if(hit & ~pos).alias(f"fp{i}"),
                 F.count_if(~hit & pos).alias(f"fn{i}"), F.count_if(~hit & ~pos).alias(f"tn{i}")]
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                     F.col(f"fn{i}").alias("fn"), F.col(f"tn{i}").alias("tn")) for i, t in enumerate(thresholds)]
    out = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.select(
        "threshold", "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"),
        F.try_divide(F.col("fp").cast("double"), F.col("fp") + F.col("tn")).alias("fpr"),
    )


def area_under_curves(df: DataFrame, score: str, label: str) -> dict[str, float]:
    """Exact areas under the ROC and precision-recall curves (no binning)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("l"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="l", numBins=0)
    return {
        "areaUnderROC": ev.setMetricName("areaUnderROC").evaluate(data),
        "areaUnderPR": ev.setMetricName("areaUnderPR").evaluate(data),
    }


def cluster_cost(df: DataFrame, features: str, center: str) -> DataFrame:
    """Sum of squared distances to the assigned centre, and ``sqrt(cost / n)``."""
    d2 = F.aggregate(F.zip_with(features, center, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    return df.agg(F.sum(d2).alias("cost"), F.count(F.lit(1)).alias("_n")).select(
        "cost", F.sqrt(F.col("cost") / F.col("_n")).alias("rms_distance")
    )


def cluster_purity(df: DataFrame, cluster: str, label: str) -> DataFrame:
    """Per cluster: size, its majority label (ties: smaller label), the claimed
    rows, whether its claim counts (only the largest claim per label counts,
    ties to the smaller cluster id) and the overall purity."""
    ct = df.groupBy(F.col(cluster).alias("cluster"), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    w_c = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("label").asc())
    sizes = ct.groupBy("cluster").agg(F.sum("n").alias("size"))
    claims = ct.withColumn("_r", F.row_number().over(w_c)).where("_r = 1").select(
        "cluster", F.col("label").alias("claimed_label"), F.col("n").alias("claimed_rows")
    )
    w_l = Window.partitionBy("claimed_label").orderBy(F.col("claimed_rows").desc(), F.col("cluster").asc())
    claims = claims.withColumn("counted", F.row_number().over(w_l) == 1)
    out = claims.join(sizes, "cluster")
    tally = out.agg(F.sum("size").alias("_all"), F.sum(F.when(F.col("counted"), F.col("claimed_rows")).otherwise(0)).alias("_hit")).first()
    purity = (tally["_hit"] / tally["_all"]) if tally["_all"] else None
    return out.select(
        "cluster", F.col("size").cast("bigint").alias("size"), "claimed_label",
        F.col("claimed_rows").cast("bigint").alias("claimed_rows"), "counted", F.lit(purity).cast("double").alias("purity")
    )
