"""Model queries: the quality and consistency properties their outputs must have."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import recommend
from quarry.plans import census, digit_models, flights, ratings


def _acc(rows, pred="prediction", label="label"):
    return sum(1 for r in rows if r[pred] == r[label]) / len(rows)


def _majority_rate(labels):
    pos = sum(1 for x in labels if x == 1.0)
    return max(pos, len(labels) - pos) / len(labels)


def test_income_model(spark, sf001):
    from quarry.operators.metrics import area_under_curves

    rows = census.census_income_model(spark, sf001).collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in rows)
    df = spark.createDataFrame(rows)
    assert area_under_curves(df, "probability", "label")["areaUnderROC"] >= 0.80
    assert _acc(rows) > _majority_rate([r.label for r in rows])


def test_income_features_lie_evenly_when_most_people_share_their_categories(spark, tmp_path):
    # Made-up people, all but a few of one country and race.
    people = spark.range(4000).select(
        F.col("id").alias("person_id"), *[F.lit(1.0).alias(c) for c in census.NUMERIC],
        *[F.when(F.col("id") < 20, F.lit("b")).otherwise("a").alias(c) for c in census.CATEGORICAL], F.lit("<=50K").alias("income"),
    )
    people.write.parquet(f"{tmp_path}/census.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = [r["count"] for r in census.income_features(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(sizes) == 4000 and max(sizes) <= 2 * 4000 / spark.sparkContext.defaultParallelism


def test_threshold_curves(spark, sf001):
    rows = sorted(census.census_threshold_curves(spark, sf001).collect(), key=lambda r: r.threshold)
    assert len(rows) == 11
    total = rows[0].tp + rows[0].fp + rows[0].fn + rows[0].tn
    for a, b in zip(rows, rows[1:]):
        assert b.tp <= a.tp and b.fp <= a.fp
    for r in rows:
        assert r.tp + r.fp + r.fn + r.tn == total
        assert r.precision is None if r.tp + r.fp == 0 else math.isclose(r.precision, r.tp / (r.tp + r.fp))


def test_linear_svm(spark, sf001):
    rows = census.census_linear_svm(spark, sf001).collect()
    assert len({r.person_id for r in rows}) == len(rows)
    assert all((r.prediction == 1.0) == (r.margin > 0) for r in rows)
    assert _acc(rows) > _majority_rate([r.label for r in rows])


def test_folds_hold_only_labels_and_vectors(spark, monkeypatch):
    from quarry.operators import models

    monkeypatch.setattr(models.CrossValidator, "fit", lambda self, rows: rows)
    people = spark.createDataFrame([(1, 0.0, [1.0, 2.0])], "person_id long, label double, features array<double>")
    assert models.cross_validate(people, [0.1])[0].columns == ["label", "fvec"]


def test_cross_validation(spark, sf001):
    rows = census.census_cross_validation(spark, sf001).collect()
    assert len(rows) == 7 and sum(r.chosen for r in rows) == 1
    best = max(r.mean_area_under_pr for r in rows)
    assert all(0 <= r.mean_area_under_pr <= 1 for r in rows)
    assert [r for r in rows if r.chosen][0].mean_area_under_pr == best


def _test_size_ok(n_test, n_all):
    return abs(n_test - 0.2 * n_all) <= 5 * math.sqrt(n_all * 0.2 * 0.8)


@pytest.mark.parametrize("name,min_acc", [("digits_decision_tree", 0.85), ("digits_random_forest", 0.90)])
def test_digit_trees(spark, sf001, name, min_acc):
    rows = getattr(digit_models, name)(spark, sf001).collect()
    n = sum(r.n for r in rows)
    assert _test_size_ok(n, spark.read.parquet(f"{sf001}/digits.parquet").count())
    assert sum(r.n for r in rows if r.label == r.prediction) / n >= min_acc


def test_one_vs_rest(spark, sf001):
    rows = digit_models.digits_one_vs_rest(spark, sf001).collect()
    assert len(rows) == 10
    total = sum(r.support for r in rows)
    correct = sum(round(r.recall * r.support) for r in rows if r.recall is not None)
    assert correct / total >= 0.80


def test_multinomial(spark, sf001):
    rows = digit_models.digits_multinomial(spark, sf001).collect()
    assert len({r.digit_id for r in rows}) == len(rows)
    assert all(0 <= r.prediction <= 9 for r in rows)
    assert _acc(rows) >= 0.85


def test_kmeans_fixpoint(spark, sf001):
    out = digit_models.kmeans_assignments(spark, sf001).collect()
    centers = {}
    for r in out:
        centers[r.cluster] = np.array(r.center)
    pts = {}
    for r in out:
        pts.setdefault(r.cluster, []).append(np.array(r.features))
        d = {c: float(np.sum((np.array(r.features) - v) ** 2)) for c, v in centers.items()}
        best = min(d.values())
        assert d[r.cluster] <= best * (1 + 1e-6) + 1e-9
    for c, ps in pts.items():
        assert np.allclose(np.mean(ps, axis=0), centers[c], rtol=1e-6)


def test_als_explicit_beats_mean(spark, sf001):
    rows = ratings.ratings_als_explicit(spark, sf001).collect()
    train = ratings.folds(spark, sf001).where("fold < 8")
    mean = train.agg(F.avg("rating")).first()[0]
    users = {r[0] for r in train.select("user_id").distinct().collect()}
    films = {r[0] for r in train.select("movie_id").distinct().collect()}
    assert rows and all(r.user_id in users and r.movie_id in films for r in rows)
    rmse = math.sqrt(np.mean([(r.prediction - r.rating) ** 2 for r in rows]))
    base = math.sqrt(np.mean([(mean - r.rating) ** 2 for r in rows]))
    assert rmse < base


def test_als_implicit_predictions(spark, sf001):
    rows = ratings.ratings_als_implicit(spark, sf001).collect()
    train = ratings.folds(spark, sf001).where("fold < 8")
    users = {r[0] for r in train.select("user_id").distinct().collect()}
    films = {r[0] for r in train.select("movie_id").distinct().collect()}
    assert rows and all(0.0 <= r.prediction <= 1.0 for r in rows)
    assert all(r.user_id in users and r.movie_id in films for r in rows)


@pytest.mark.xfail(strict=True, reason="implicit scores estimate interaction, not liking; they stay below the positive share")
def test_als_implicit_beats_share(spark, sf001):
    rows = ratings.ratings_als_implicit(spark, sf001).collect()
    share = ratings.folds(spark, sf001).where("fold < 8").agg(F.avg("implicit_label")).first()[0]
    assert rows and all(0.0 <= r.prediction <= 1.0 for r in rows)
    rmse = math.sqrt(np.mean([(r.prediction - r.label) ** 2 for r in rows]))
    base = math.sqrt(np.mean([(share - r.label) ** 2 for r in rows]))
    assert rmse < base


def test_flight_tree(spark, data_root):
    # The 0.02 margin over the majority class needs more test rows than sf0.01 holds.
    rows = flights.flight_delay_tree(spark, f"{data_root}/sf0.1").collect()
    assert rows and all(r.prediction in (0.0, 1.0) for r in rows)
    err = 1 - _acc(rows)
    assert err <= (1 - _majority_rate([r.label for r in rows])) - 0.02


def _sgd(X, y, iters, step, reg=0.0, penalty="none"):
    th = np.zeros(X.shape[1] + 1)
    th[-1] = 1.0
    A = np.c_[X, np.ones(len(y))]
    for t in range(1, iters + 1):
        e = step / math.sqrt(t)
        g = A.T @ (A @ th - y) / len(y)
        if penalty == "l2":
            th = th * (1 - e * reg) - e * g
        else:
            th = th - e * g
            if penalty == "l1":
                th = np.sign(th) * np.maximum(np.abs(th) - e * reg, 0)
    return th


def test_recommendations_are_the_best_unseen_items(spark):
    rng = np.random.default_rng(3)
    users, items = rng.integers(-3, 4, (30, 4)).astype(float), rng.integers(-3, 4, (50, 4)).astype(float)
    seen = {(u, i) for u in range(30) for i in range(50) if rng.random() < 0.3 or (u == 7 and i > 4)}
    frames = [spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id int, features array<float>") for x in (users, items)]
    before, recommend.BLOCK = recommend.BLOCK, 16  # several blocks on either side
    try:
        found = recommend.recommend_unseen(*frames, spark.createDataFrame(sorted(seen), "user int, item int"), 10).collect()
    finally:
        recommend.BLOCK = before
    got = {(r.user, r.position): (r.item, r.score) for r in found}
    want = {}
    for u in range(30):
        best = sorted((-float(users[u] @ items[i]), i) for i in range(50) if (u, i) not in seen)[:10]
        want |= {(u, p): (i, -s) for p, (s, i) in enumerate(best, 1)}
    assert got == want


def test_film_recommendations_are_unrated_and_well_liked(spark, sf001):
    best = ratings.film_recommendations(spark, sf001).cache()
    rated = ratings.folds(spark, sf001).cache()
    assert best.join(rated, ["user_id", "movie_id"]).isEmpty()
    assert best.select("user_id").distinct().count() == rated.select("user_id").distinct().count()
    means = rated.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    liked = best.join(means, "movie_id").agg(F.avg("mean")).first()[0]
    assert liked >= rated.agg(F.avg("rating")).first()[0] + 0.3
