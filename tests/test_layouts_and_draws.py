"""Where rows lie and which are drawn: graph rounds without edge shuffles, exact samples,
mini-batches, line positions, file counts, picture pixels and simulated risks."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import graph, models, sampling
from quarry.operators.features import embed_text
from quarry.operators.relational import subtract_rows, zip_rows
from quarry.plans import links, market, sales
from quarry.plans.images import gray_pixels, image_features
from quarry.session import scratch_path
from quarry.sources.files import read_placed_lines


def test_a_pagerank_round_shuffles_only_the_sums(spark):
    edges = spark.createDataFrame([(i, i * 7 % 50) for i in range(200)], "src bigint, dst bigint")
    ids, laid = graph._laid_out(spark.range(200), edges)
    ranks = ids.select("id", F.lit(1.0).alias("rank"))
    for _ in range(2):
        ranks = graph._pagerank_round(ids, ranks, laid, 0.15, 0.85)
    plan = ranks._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(dst") == plan.count("Exchange") == 2


def _cores(edges: set[tuple[int, int]], vertices: set[int]) -> dict[int, tuple[int, int]]:
    around = defaultdict(set)
    for a, b in edges:
        if a != b:
            around[a].add(b)
            around[b].add(a)
    left, k, found = {v: len(around[v]) for v in vertices}, 0, {}
    while left:
        v = min(left, key=left.get)
        k = max(k, left.pop(v))
        found[v] = (len(around[v]), k)
        for u in around[v] & left.keys():
            left[u] -= 1
    return found


def test_core_numbers_equal_those_of_peeling(spark, odd_dir):
    pairs = {(r.src_id, r.dst_id) for r in links.article_link_graph(spark, odd_dir).collect()}
    got = {r.id: (r.neighbours, r.core) for r in links.article_core_numbers(spark, odd_dir).collect()}
    assert got == _cores(pairs, {v for pair in pairs for v in pair})


def test_exact_sample_does_not_depend_on_how_rows_are_stored(spark):
    rows = spark.range(5000).select((F.col("id") % 1700).alias("x"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("label"))
    first, second = (sorted(sampling.sample_n(rows.repartition(n), 3000, seed=5).collect(), key=str) for n in (2, 7))
    assert len(first) == 3000 and first == second
    assert set(first) <= set(rows.collect())


def test_exact_sample_is_uniform_over_repeated_rows(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 300, -1).otherwise(F.col("id")).alias("x"))
    drawn = Counter(r.x for r in sampling.sample_n(rows, 20_000, seed=1).collect())
    assert abs(drawn[-1] / 20_000 - 0.3) < 0.02
    assert len(drawn) == 701
    assert sampling.sample_n(rows.limit(0), 10).count() == 0


def test_exact_strata(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 4).cast("int").alias("label"))
    drawn, summary = sampling.sample_stratified_exact(rows, "label", {0: 0.1, 1: 0.013, 2: 2.0})
    assert {r.label: r["count"] for r in drawn.groupBy("label").count().collect()} == {0: 25, 1: 4, 2: 500}
    assert {r.label: r.n_sampled for r in summary.collect()} == {0: 25, 1: 4, 2: 500, 3: 0}


def test_mini_batch_steps_equal_those_over_the_rows(spark):
    draw = np.random.default_rng(3)
    x, y = draw.normal(size=(200, 2)), draw.normal(size=200)
    df = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, price double")
    dealt = df.select("features", "price", models.random_block(10, 42).alias("b")).collect()
    order = sorted({r.b for r in dealt})
    rows = [np.array([[*r.features, 1.0, r.price] for r in dealt if r.b == b]) for b in order]
    theta, batches = np.array([0.0, 0.0, 1.0]), np.random.default_rng(7)
    for t in range(1, 21):
        batch = np.concatenate([rows[i] for i in batches.permutation(len(order))[: max(1, round(0.3 * len(order)))]])
        theta = theta - 0.5 / math.sqrt(t) * (batch[:, :3] * (batch[:, :3] @ theta - batch[:, 3])[:, None]).mean(0)
    got = next(islice(models.batch_steps(models.block_moments(df, 10), 0.3, 0.5, seed=7), 19, None))
    assert np.allclose(got, theta, atol=1e-9)


def test_rows_are_subtracted_by_columns_and_nulls_are_equal(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, "c")], "k int, v string")
    right = spark.createDataFrame([(None, "x"), (2, "y")], "k int, v string")
    assert [tuple(r) for r in subtract_rows(left, right, ["k"]).collect()] == [(1, "a"), (1, "a")]
    assert subtract_rows(left, right).count() == 4


def test_pairing_tables_of_different_length_fails(spark):
    with pytest.raises(ValueError, match="3 rows with 2"):
        zip_rows(spark.range(3), spark.range(2).withColumnRenamed("id", "other"), ["id"], ["other"])


def test_placed_lines_keep_their_order(spark):
    path = scratch_path(spark, "lines")
    spark.range(100).coalesce(1).select(F.col("id").cast("string").alias("value")).write.text(path)
    assert [int(r.value) for r in read_placed_lines(spark, path).orderBy("place").collect()] == list(range(100))


def test_days_are_written_to_few_files(spark, sf001):
    store = scratch_path(spark, "days")
    sales.sales_day_folder_query(spark, sf001, store_dir=store)
    stored = spark.read.parquet(store)
    assert stored.select(F.input_file_name()).distinct().count() <= 2 * stored.select("sale_day").distinct().count()


def test_gray_values_of_a_known_picture(spark):
    # A picture made up for the test: two rows of two pixels, each blue, green, red.
    pixels = bytes([100, 0, 0, 0, 100, 0, 0, 0, 100, 255, 255, 255])
    assert gray_pixels(pixels, 2, 2, 3, 2, 2).tolist() == [7, 21, 72, 17 + 183 + 53]
    rows = spark.createDataFrame([("a", 1.0, 2, 2, 1, bytes([1, 2, 3, 4]))], "file string, label double, height int, width int, nChannels int, data binary")
    assert image_features(rows, 1, 2).first().features == [1.0, 3.0]


def test_texts_on_the_same_topic_get_similar_vectors(spark):
    # Two made-up topics with words of their own.
    draw = np.random.default_rng(0)
    words = [[f"{topic}{i}" for i in range(12)] for topic in "ab"]
    texts = [(i % 2, draw.choice(words[i % 2], 8).tolist()) for i in range(2000)]
    _, found = embed_text(spark.createDataFrame(texts, "topic int, tokens array<string>"), "tokens", dims=10)
    rows = found.collect()
    x, topic = np.array([r.vector for r in rows]), np.array([r.topic for r in rows])
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = x[topic == 0] @ x[topic == 0].T
    assert same.mean() > (x[topic == 0] @ x[topic == 1].T).mean() + 0.3


def test_simulated_risk_is_near_the_exact_one_for_a_single_day(spark, sf001):
    for r in market.stock_fall_risk(spark, sf001, fall=0.02, days=1).collect():
        if r.deviation > 0:
            assert abs(r.risk - statistics.NormalDist(r.mean_return, r.deviation).cdf(math.log(0.98))) < 0.03


def test_core_numbers_send_no_table_through_the_driver(spark, monkeypatch):
    plans, stored = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda df: plans.append(df) or stored(df))
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4)], "src long, dst long")
    found = graph.core_numbers(spark.range(1, 6), edges)
    assert {r.id: r.core for r in found.collect()} == {1: 2, 2: 2, 3: 2, 4: 1, 5: 0}
    assert len(plans) > 1 and not any("Broadcast" in df._jdf.queryExecution().executedPlan().toString() for df in [*plans, found])
