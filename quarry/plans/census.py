"""Census queries: cleaning and category codes, label correlations and the
income classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import format_rows, trimmed
from quarry.operators.relational import filter_between
from quarry.reporting import report
from quarry.session import cut_lineage, table

CATEGORICAL = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country")
NUMERIC = ("age", "fnlwgt", "capital_gain", "capital_loss", "hours_per_week")
MARKED = ("workclass", "occupation", "native_country")

CENSUS_AGE_BAND_SQL = """
SELECT person_id, age, 'Age: ' || CAST(CAST(age AS BIGINT) AS VARCHAR) || ', ' || occupation AS label
FROM census WHERE age BETWEEN 13 AND 19
"""


def census_age_band(spark: SparkSession, data_dir: str, lo: float = 13, hi: float = 19) -> DataFrame:
    """People aged ``lo`` to ``hi`` inclusive, with a display label."""
    people = filter_between(table(spark, data_dir, "census"), "age", lo, hi)
    return people.select("person_id", "age", format_rows("Age: %d, %s", F.col("age").cast("long"), "occupation").alias("label"))


def income_label(c: str = "income") -> F.Column:
    """1.0 when the income, trimmed and without one trailing dot, is ``>50K``."""
    return F.when(F.regexp_replace(trimmed(c), r"\.$", "") == ">50K", 1.0).otherwise(0.0)


def category_counts(census: DataFrame) -> DataFrame:
    """``(column_name, value, n)`` of trimmed values of every categorical column."""
    stacked = census.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), trimmed(c).alias("value")) for c in CATEGORICAL])).alias("s")
    ).select("s.*")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def clean_census(census: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trims strings and replaces ``?`` in workclass, occupation and native_country
    by that column's most frequent other value (ties: smallest value).

    Returns the cleaned rows and the per-column category counts after cleaning.
    """
    counts = category_counts(census)
    best = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    modes = counts.where(F.col("value") != "?").withColumn("_r", F.row_number().over(best)).where("_r = 1")
    mode_of = {r["column_name"]: r["value"] for r in modes.select("column_name", "value").collect()}
    cleaned = census.withColumns({c: trimmed(c) for c in CATEGORICAL})
    cleaned = cleaned.withColumns({c: F.when(F.col(c) == "?", F.lit(mode_of.get(c))).otherwise(F.col(c)) for c in MARKED})
    marked = F.col("value") == "?"
    fixed = counts.join(F.broadcast(modes.select("column_name", F.col("value").alias("_mode"))), "column_name", "left")
    fixed = fixed.withColumn(
        "value", F.when(marked & F.col("column_name").isin(*MARKED), F.col("_mode")).otherwise(F.col("value"))
    ).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    return cleaned, fixed


def code_categories(counts: DataFrame) -> DataFrame:
    order = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("code", (F.row_number().over(order) - 1).cast("int")).select("column_name", "value", "code", "n")


def _census_category_codes_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS value FROM census" for c in CATEGORICAL
    )
    return f"""
WITH raw AS ({parts}),
modes AS (
  SELECT column_name, value AS mode FROM (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY COUNT(*) DESC, value) AS r
    FROM raw WHERE value <> '?' GROUP BY column_name, value) WHERE r = 1),
cleaned AS (
  SELECT r.column_name, CASE WHEN r.value = '?' AND r.column_name IN ('workclass', 'occupation', 'native_country')
                             THEN m.mode ELSE r.value END AS value
  FROM raw r LEFT JOIN modes m USING (column_name))
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY COUNT(*) DESC, value) - 1 AS INTEGER) AS code,
       COUNT(*) AS n
FROM cleaned GROUP BY column_name, value
"""


CENSUS_CATEGORY_CODES_SQL = _census_category_codes_sql()


def census_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency codes of every cleaned census category."""
    _, counts = clean_census(table(spark, data_dir, "census"))
    return code_categories(counts)


def _census_label_correlations_sql() -> str:
    label = "CASE WHEN regexp_replace(regexp_replace(income, '^\\s+|\\s+$', '', 'g'), '\\.$', '') = '>50K' THEN 1.0 ELSE 0.0 END"
    parts = " UNION ALL ".join(
        f"""SELECT '{c}' AS feature, CASE WHEN var_pop({c}) = 0 OR var_pop(label) = 0 THEN NULL ELSE corr({c}, label) END AS correlation
            FROM (SELECT *, {label} AS label FROM census)""" for c in NUMERIC
    )
    return parts


CENSUS_LABEL_CORRELATIONS_SQL = _census_label_correlations_sql()


def label_correlations(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Pearson correlation of each feature with the label, all in one aggregation;
    null when either side has zero variance."""
    aggs = []
    for c in features:
        aggs += [F.corr(c, label).alias(f"c_{c}"), F.var_pop(c).alias(f"v_{c}")]
    stats = df.agg(*aggs, F.var_pop(label).alias("_vl"))
    rows = [
        F.struct(F.lit(c).alias("feature"),
                 F.when((F.col(f"v_{c}") == 0) | (F.col("_vl") == 0), F.lit(None).cast("double")).otherwise(F.col(f"c_{c}")).alias("correlation"))
        for c in features
    ]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def census_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each numeric census column with the income label."""
    census = table(spark, data_dir, "census").withColumn("label", income_label())
    return label_correlations(census, list(NUMERIC), "label")


# --- income models -------------------------------------------------------------------

INDICATORS = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "native_country")
#: Rows of features that one task holds; a row takes about a kilobyte.
TASK_ROWS = 100_000


def income_features(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """``(person_id, part, label, features)``: cleaned census rows with the five
    numeric columns, one indicator per category value of seven columns (none
    dropped) and sex as its frequency code; a seeded 80/20 split by person.

    Rows are dealt out evenly and stay there: the categories go to them, as most
    rows share one country or race, which a shuffle by value would put into one task."""
    from quarry.operators.features import assemble_features, one_hot
    from quarry.operators.sampling import random_split

    cleaned, counts = clean_census(table(spark, data_dir, "census"))
    codes = cut_lineage(code_categories(counts))
    columns = codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("rows")).collect()
    sizes = {r["column_name"]: r["values"] for r in columns}
    tasks = max([spark.sparkContext.defaultParallelism, *[r["rows"] // TASK_ROWS + 1 for r in columns]])
    rows = cleaned.withColumn("label", income_label()).select("person_id", "label", *NUMERIC, *CATEGORICAL).repartition(tasks)
    for c in CATEGORICAL:
        dictionary = codes.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        rows = rows.join(F.broadcast(dictionary), c, "left")
    rows = rows.withColumns({f"{c}_hot": one_hot(rows, f"{c}_code", sizes[c]) for c in INDICATORS})
    cols = list(NUMERIC) + [f"{c}_hot" for c in INDICATORS] + ["sex_code"]
    feats = rows.select("person_id", "label", *cols)
    feats = feats.select("person_id", "label", assemble_features(feats, cols).alias("features"))
    return random_split(feats, (0.8, 0.2), seed, key="person_id")


def income_model(spark: SparkSession, data_dir: str, reg: float = 0.01, iters: int = 500, seed: int = 42):
    """The fitted L2 logistic income model and the scored test rows."""
    from quarry.operators import models

    data = income_features(spark, data_dir, seed).cache()
    train, test = data.where(F.col("part") == "train"), data.where(F.col("part") == "test")
    model = models.logistic_regression(train, reg=reg, iters=iters)
    scored = model.transform(models.with_vector(test)).select(
        "person_id", "label", models.positive_probability().alias("probability")
    )
    return model, scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


def census_income_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out income probabilities and predictions (see :func:`income_areas` for the curve areas)."""
    _, scored = income_model(spark, data_dir)
    scored = scored.cache()
    report("census_income_model", **income_areas(scored))
    return scored


def income_areas(scored: DataFrame) -> dict:
    from quarry.operators.metrics import area_under_curves

    return area_under_curves(scored, "probability", "label")


def census_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and FPR of the income model at fixed probability thresholds."""
    from quarry.operators.metrics import threshold_curves

    _, scored = income_model(spark, data_dir)
    return threshold_curves(scored, "probability", "label")


REG_GRID = (0.0001, 0.001, 0.005, 0.01, 0.05, 0.1, 0.5)


def census_cross_validation(spark: SparkSession, data_dir: str, grid=REG_GRID, folds: int = 5, seed: int = 42) -> DataFrame:
    """Mean cross-validated PR area per penalty; the best (ties: smaller penalty) is refitted."""
    from quarry.operators import models

    data = income_features(spark, data_dir, seed)
    train = data.where(F.col("part") == "train").cache()
    cv, regs = models.cross_validate(train, grid, folds=folds, metric="areaUnderPR", seed=seed)
    from quarry.operators.metrics import area_under_curves

    test = data.where(F.col("part") == "test")
    refit = cv.bestModel.transform(models.with_vector(test)).select(models.positive_probability().alias("p"), "label")
    report("census_cross_validation", test_area_under_roc=area_under_curves(refit, "p", "label")["areaUnderROC"])
    rows = sorted(zip(regs, cv.avgMetrics), key=lambda r: r[0])
    best = max(rows, key=lambda r: (r[1], -r[0]))[0]
    out = [(float(r), float(m), r == best) for r, m in rows]
    return spark.createDataFrame(out, "reg_param double, mean_area_under_pr double, chosen boolean")


def census_linear_svm(spark: SparkSession, data_dir: str, reg: float = 0.01, iters: int = 100, seed: int = 42) -> DataFrame:
    """Hinge-loss classifier margins and labels for the held-out rows."""
    from pyspark.ml.functions import vector_to_array

    from quarry.operators import models

    data = income_features(spark, data_dir, seed).cache()
    train, test = data.where(F.col("part") == "train"), data.where(F.col("part") == "test")
    svm = models.linear_svm(train, iters=iters, reg=reg)
    scored = svm.transform(models.with_vector(test)).select("person_id", "label", vector_to_array("rawPrediction")[1].alias("margin"))
    return scored.withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))
