"""Flight queries: delay rankings, busiest routes and delay-model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.operators.features import index_strings
from quarry.operators.sampling import downsample_majority
from quarry.reporting import report
from quarry.session import table

TOP_DELAY_ORIGINS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_dep_delay DESC, origin) AS INTEGER) AS rank, origin, avg_dep_delay
FROM (SELECT origin, AVG(dep_delay) AS avg_dep_delay FROM flights GROUP BY origin HAVING COUNT(dep_delay) > 0)
ORDER BY avg_dep_delay DESC, origin LIMIT 5
"""


def top_delay_origins(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` origins with the highest mean departure delay."""
    means = table(spark, data_dir, "flights").groupBy("origin").agg(F.avg("dep_delay").alias("avg_dep_delay"))
    means = means.where(F.col("avg_dep_delay").isNotNull())
    return rel.top_k(means, k, [F.col("avg_dep_delay").desc(), F.col("origin").asc()]).select("rank", "origin", "avg_dep_delay")


BUSIEST_DAY_DESTINATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, TRY_CAST(day_of_month AS INTEGER), dest) AS INTEGER) AS rank,
       day_of_month, dest, total
FROM (SELECT day_of_month, dest, COUNT(*) AS total FROM flights GROUP BY day_of_month, dest)
ORDER BY total DESC, TRY_CAST(day_of_month AS INTEGER), dest LIMIT 5
"""


def busiest_day_destinations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` (day of month, destination) pairs with the most flights."""
    counts = table(spark, data_dir, "flights").groupBy("day_of_month", "dest").agg(F.count(F.lit(1)).alias("total"))
    order = [F.col("total").desc(), F.col("day_of_month").try_cast("int").asc(), F.col("dest").asc()]
    return rel.top_k(counts, k, order).select("rank", "day_of_month", "dest", "total")


FEATURE_COLUMNS = ("day_of_month", "day_of_week", "sched_dep", "sched_arr", "carrier", "sched_elapsed", "origin", "dest")
CATEGORICAL = (0, 1, 4, 6, 7)


def flight_features(flights: DataFrame, late_minutes: float = 40) -> DataFrame:
    """Labelled delay features: label is ``dep_delay > late_minutes``; carrier,
    origin and dest become frequency codes of the kept rows."""
    kept = flights.where(F.col("dep_delay").isNotNull())
    coded = index_strings(kept, ["carrier", "origin", "dest"])
    features = F.array(
        (F.col("day_of_month").cast("double") - 1),
        (F.col("day_of_week").cast("double") - 1),
        F.col("sched_dep").cast("double"),
        F.col("sched_arr").cast("double"),
        F.col("carrier_code").cast("double"),
        F.col("sched_elapsed").cast("double"),
        F.col("origin_code").cast("double"),
        F.col("dest_code").cast("double"),
    )
    label = F.when(F.col("dep_delay") > late_minutes, 1.0).otherwise(0.0)
    return coded.select(label.alias("label"), features.alias("features"))


def _code_sql(col: str) -> str:
    return f"""(SELECT {col} AS v, row_number() OVER (ORDER BY COUNT(*) DESC, {col}) - 1 AS code
               FROM flights WHERE dep_delay IS NOT NULL GROUP BY {col})"""


FLIGHT_DELAY_FEATURES_SQL = f"""
SELECT CASE WHEN f.dep_delay > 40 THEN 1.0 ELSE 0.0 END AS label,
       [CAST(f.day_of_month AS DOUBLE) - 1, CAST(f.day_of_week AS DOUBLE) - 1, f.sched_dep, f.sched_arr,
        CAST(c.code AS DOUBLE), f.sched_elapsed, CAST(o.code AS DOUBLE), CAST(d.code AS DOUBLE)] AS features
FROM flights f
JOIN {_code_sql('carrier')} c ON f.carrier = c.v
JOIN {_code_sql('origin')} o ON f.origin = o.v
JOIN {_code_sql('dest')} d ON f.dest = d.v
WHERE f.dep_delay IS NOT NULL
"""


def flight_delay_features(spark: SparkSession, data_dir: str, late_minutes: float = 40) -> DataFrame:
    """Labelled feature vectors for departure-delay classification."""
    return flight_features(table(spark, data_dir, "flights"), late_minutes)


def late_flight_downsample(spark: SparkSession, data_dir: str, keep: float = 0.15, seed: int = 7) -> DataFrame:
    """All late flights and about ``keep`` of the others, by seeded sampling."""
    flights = table(spark, data_dir, "flights").where(F.col("dep_delay").isNotNull())
    labelled = flights.withColumn("_late", (F.col("dep_delay") > 40).cast("int"))
    sampled = downsample_majority(labelled, "_late", keep=keep, seed=seed, majority=0)
    return sampled.select("day_of_month", "carrier", "flight_no", "origin", "dest", "dep_delay")


def flight_delay_tree(spark: SparkSession, data_dir: str, keep: float = 0.15, seed: int = 42, max_depth: int = 9,
                      max_bins: int = 7000, min_instances: int = 50) -> DataFrame:
    """Depth-9 Gini tree on downsampled flights; test labels and predictions.

    Features 0, 1, 4, 6 and 7 carry nominal metadata so the tree splits them
    as categories.  ``min_instances`` rows per node keep the many-valued
    airport categories from being split down to single flights.
    """
    from pyspark.ml.functions import array_to_vector

    from quarry.operators import models

    feats = flight_features(table(spark, data_dir, "flights"))
    kept = downsample_majority(feats, "label", keep=keep, seed=seed, majority=0.0).cache()
    train, test = kept.randomSplit([0.7, 0.3], seed)
    sizes = kept.agg(*[(F.max(F.col("features")[i]) + 1).cast("int").alias(f"n{i}") for i in CATEGORICAL]).first()
    meta = models.nominal_metadata(len(FEATURE_COLUMNS), {i: max(int(sizes[f"n{i}"] or 1), 2) for i in CATEGORICAL})
    vec = array_to_vector(F.col("features")).alias("fvec", metadata=meta)
    tree = models.decision_tree(train.select("label", vec), max_depth=max_depth, max_bins=max_bins, seed=seed,
                                min_instances=min_instances)
    scored = tree.transform(test.select("label", vec)).select("label", F.col("prediction").cast("double").alias("prediction"))
    wrong = scored.agg(F.avg((F.col("label") != F.col("prediction")).cast("double"))).first()[0]
    report("flight_delay_tree", root_split=models.root_split(tree), test_error=wrong)
    return scored
