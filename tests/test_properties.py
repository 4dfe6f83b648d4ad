"""Queries without an exact SQL statement: allowed errors, brute-force checks and repeatability."""

from __future__ import annotations

import math

import numpy as np

from quarry.plans import flights, links, news_topics, online
from tests.oracle import duck


def _n(spark, d, t):
    return spark.read.parquet(f"{d}/{t}.parquet").count()


def test_late_flight_downsample(spark, sf001):
    out = flights.late_flight_downsample(spark, sf001).collect()
    src = spark.read.parquet(f"{sf001}/flights.parquet").where("dep_delay IS NOT NULL")
    late = src.where("dep_delay > 40").count()
    others = src.count() - late
    got_late = sum(1 for r in out if r.dep_delay > 40)
    m = len(out) - got_late
    assert got_late == late
    assert abs(m - others * 0.15) <= 5 * math.sqrt(others * 0.15 * 0.85)


def test_pagerank_top_matches_power_iteration(spark, sf001):
    edges = duck(sf001).execute(links.GRAPH_SQL + " SELECT src, dst FROM edges").fetchall()
    titles = dict(duck(sf001).execute(links.GRAPH_SQL + " SELECT id, title FROM vertices").fetchall())
    ids = sorted(titles)
    pos = {v: i for i, v in enumerate(ids)}
    out = np.zeros(len(ids))
    for s, _ in edges:
        out[pos[s]] += 1
    r = np.ones(len(ids))
    while True:
        inc = np.zeros(len(ids))
        for s, t in edges:
            inc[pos[t]] += r[pos[s]] / out[pos[s]]
        new = 0.15 + 0.85 * inc
        done = np.max(np.abs(new - r)) < 0.001
        r = new
        if done:
            break
    order = sorted(range(len(ids)), key=lambda i: (-r[i], ids[i]))[:10]
    got = sorted(links.article_pagerank_top(spark, sf001).collect(), key=lambda x: x.position)
    assert [g.id for g in got] == [ids[i] for i in order]
    assert all(math.isclose(g.rank, r[pos[g.id]], rel_tol=1e-9) for g in got)
    assert all(g.title == titles[g.id] for g in got)


def test_stream_regression_beats_mean(spark, sf001):
    rows = online.stream_regression_housing(spark, sf001).collect()
    mean = np.mean([r.price for r in rows])
    rmse = math.sqrt(np.mean([(r.prediction - r.price) ** 2 for r in rows]))
    base = math.sqrt(np.mean([(mean - r.price) ** 2 for r in rows]))
    assert rows and rmse < base


def test_news_topics(spark, sf001):
    rows = news_topics.news_topic_clusters(spark, sf001).collect()
    assert rows and all(0 <= r.topic < 100 for r in rows)
    assert all(r.topic_words is None or 1 <= len(r.topic_words) <= 5 for r in rows)
    assert len({r.msg_id for r in rows}) == len(rows)
