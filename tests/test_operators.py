"""Operators on small inputs built here, including odd rows (blanks, nulls, ties, repeats)."""

from __future__ import annotations

import itertools
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import format_rows, java_split
from quarry.operators import graph, layout, metrics, relational, sales, text
from quarry.operators.udf import custom_aggregate
from quarry.session import scratch_path
from quarry.sources import files


def test_sales_parser_reasons(spark):
    # Made-up sales lines for the test, valid and malformed.
    lines = [
        (1, "7,8,9,1.50"), (2, " 7 , 8 , 9 , 1.5 "), (3, "1,2,3,"), (4, ""), (5, ",,,"), (6, "   "),
        (7, "transaction_id,customer_id,item_id,amount"), (8, "1,2,3,4.567"), (9, "1,2,3,-4.50,promo,extra"),
        (10, "t,1,2,+3"), (11, "t,1,2,NaN?"), (12, ",5,6,7"), (13, "1,2,3,4,,"), (14, "1,99999999999999999999,3,4"),
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    got = {r.line_id: (r.reason, r.amount) for r in sales.parse_sales(df).collect()}
    assert got[1] == (None, Decimal("1.50")) and got[2] == (None, Decimal("1.50"))
    assert got[3][0] == got[4][0] == got[5][0] == got[6][0] == "too_few_fields"
    assert got[7][0] == got[8][0] == got[11][0] == got[14][0] == "bad_value"
    assert got[9] == (None, Decimal("-4.50")) and got[10] == (None, Decimal("3.00"))
    assert got[12] == (None, Decimal("7.00")) and got[13] == (None, Decimal("4.00"))


def test_java_split(spark):
    df = spark.createDataFrame([("",), ("   ",), ("a  b",), (" a",), ("a b  ",), (None,)], "t string")
    got = [r[0] for r in df.select(java_split("t")).collect()]
    assert got == [[""], [], ["a", "", "b"], ["", "a"], ["a", "b"], None]


def test_java_split_trims_spaces_without_a_pattern(spark):
    texts = ["a b\t ", "\u3000 a \u3000  ", " \n", "\n  ", "a\u00a0 ", "é  é  "]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(java_split("t").alias("s"), java_split(F.replace("t", F.lit(" "), F.lit(", ")), ", ").alias("other"))
    assert [r.s for r in df.collect()] == [["a", "b\t"], ["\u3000", "a", "\u3000"], ["", "\n"], ["\n"], ["a\u00a0"], ["é", "", "é"]]
    assert df.where("s <=> other").count() == len(texts)
    assert "regexp_replace" not in df.select("s")._jdf.queryExecution().optimizedPlan().toString()


def test_access_log_golden(spark):
    # Made-up log lines for the test: one address and request, two users, an anonymous and a broken line.
    req = "GET /twiki/bin/edit/Main/Double_bounce_sender HTTP/1.1"
    line = '10.1.2.3 - {u} [07/Mar/2004:16:05:49 -0800] "{r}" 401 {b} "-" "Mozilla/4.08"{tail}'
    rows = [
        line.format(u='"frank"', r=req, b=315, tail=""),
        line.format(u='"frank"', r=req, b=306, tail=" trailing text"),
        line.format(u="ann", r=req, b=306, tail=""),
        line.format(u='"-"', r=req, b=999, tail=""),
        line.format(u="bob", r=req, b="-", tail=""),
        "not a log line",
        "",
    ]
    df = spark.createDataFrame([(x,) for x in rows], "line string")
    got = {(r.ip, r.user, r.request): (r.requests, r.bytes) for r in text.access_log_stats(df).collect()}
    assert got[("10.1.2.3", '"frank"', req)] == (2, 621)
    assert got[("10.1.2.3", "ann", req)] == (1, 306)
    assert got[("10.1.2.3", "bob", req)] == (1, 0)
    assert got[(None, None, None)] == (3, 999)


def test_mean_salary_aggregate(spark):
    emp = spark.createDataFrame([("a", 3000), ("b", 4500), ("c", 3500), ("d", 4000)], "name string, salary long")
    out = custom_aggregate(emp.withColumn("k", F.lit(1)), ["k"], "salary", finish=lambda s, n: s / n, result_name="avg")
    assert out.first()["avg"] == 3750.0
    split = custom_aggregate(emp.withColumn("k", F.lit(1)).repartition(4), ["k"], "salary", finish=lambda s, n: s / n, result_name="avg")
    assert split.first()["avg"] == 3750.0


def test_age_band_label(spark):
    people = spark.createDataFrame([(None, "Michael"), (30, "Andy"), (19, "Justin")], "age long, name string")
    out = relational.filter_between(people, "age", 13, 19).select(format_rows("Name: %s", "name").alias("l"))
    assert [r.l for r in out.collect()] == ["Name: Justin"]


def test_merged_schema(spark):
    root = scratch_path(spark, "merged_test")
    spark.createDataFrame([(i, i * i) for i in range(1, 6)], "value int, square int").write.parquet(f"{root}/key=1")
    spark.createDataFrame([(i, i ** 3) for i in range(6, 11)], "value int, cube int").write.parquet(f"{root}/key=2")
    df = files.read_merged(spark, root)
    assert sorted(df.columns) == ["cube", "key", "square", "value"]
    assert df.count() == 10 and df.where("cube IS NULL").count() == 5


def test_team_graph(spark):
    v = spark.createDataFrame([(3, "Manager"), (4, "Dev"), (5, "Dev"), (6, "Lead")], "id long, role string")
    e = spark.createDataFrame([(6, 5), (5, 3), (4, 6)], "src long, dst long")
    c = graph.graph_counts(v, e, F.col("role") == "Manager", F.col("src") > F.col("dst")).first()
    assert (c.n_matching, c.n_down, c.n_triplets) == (1, 2, 3)
    assert graph.triplets(v, e, "role").count() == 3


def test_zip_and_collect(spark):
    shelves = spark.createDataFrame([(0, 30), (1, 10), (2, 30), (3, 20), (4, 10)], "pos long, shelf long")
    tools = spark.createDataFrame(list(enumerate(["saw", "file", "drill", "plane", "clamp"])), "p2 long, tool string")
    zipped = relational.zip_rows(shelves, tools, ["pos"], ["p2"])
    got = {r.shelf: r.items for r in relational.collect_by_key(zipped, "shelf", "tool").collect()}
    assert got == {10: ["clamp", "file"], 20: ["plane"], 30: ["drill", "saw"]}


def test_subtract_keeps_duplicates_of_the_rest(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None), (3, None)], "k int, v string")
    right = spark.createDataFrame([(2, "b"), (3, None)], "k int, v string")
    assert sorted(relational.subtract_rows(left, right).collect()) == [(1, "a"), (1, "a")]


def test_broadcast_lookup_missing_keys(spark):
    facts = spark.createDataFrame([(1, 10), (2, 20), (9, 90)], "k int, x int")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k int, name string")
    assert relational.lookup_join(facts, dim, "k", "drop").count() == 2
    assert relational.lookup_join(facts, dim, "k", "null").where("name IS NULL").count() == 1
    with pytest.raises(Exception):
        relational.lookup_join(facts, dim, "k", "error").collect()


def test_with_index_is_gap_free(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7 % 1000).alias("v"))
    got = sorted(r.idx for r in relational.with_index(df, ["v"]).collect())
    assert got == list(range(1000))


def _brute_components(nodes, edges):
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in nodes:
        comp.setdefault(find(v), []).append(v)
    return {v: min(members) for members in comp.values() for v in members}


def _brute_scc(nodes, edges):
    reach = {v: {v} for v in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            new = reach[b] - reach[a]
            if new:
                reach[a] |= new
                changed = True
    return {v: min(u for u in nodes if u in reach[v] and v in reach[u]) for v in nodes}


def test_components_against_brute_force(spark):
    # A made-up graph with cycles, a sink, an island pair, a self-loop and a long chain.
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (6, 6), (7, 8), (9, 10), (10, 11), (11, 12), (12, 13), (2, 14)]
    nodes = sorted({x for e in edges for x in e})
    v = spark.createDataFrame([(x,) for x in nodes], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    wcc = {r.id: r.component for r in graph.connected_components(v, e).collect()}
    assert wcc == _brute_components(nodes, edges)
    scc = {r.id: (r.component, r.size) for r in graph.strongly_connected_components(v, e).collect()}
    want = _brute_scc(nodes, edges)
    assert {k: c for k, (c, _) in scc.items()} == want
    assert scc[1][1] == 3 and scc[4][1] == 2 and scc[6][1] == 1


def test_triangles_against_brute_force(spark):
    edges = [(1, 2), (2, 3), (3, 1), (1, 4), (4, 3), (2, 1), (5, 5), (4, 5), (3, 5), (6, 7)]
    und = {tuple(sorted(e)) for e in edges if e[0] != e[1]}
    nodes = sorted({x for e in edges for x in e})
    want = {n: 0 for n in nodes}
    for a, b, c in itertools.combinations(nodes, 3):
        if {(a, b), (a, c), (b, c)} <= und:
            for x in (a, b, c):
                want[x] += 1
    v = spark.createDataFrame([(x,) for x in nodes], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    assert {r.id: r.triangles for r in graph.triangle_count(v, e).collect()} == want


def test_threshold_curves_empty_positive_prediction(spark):
    df = spark.createDataFrame([(0.2, 1.0), (0.4, 0.0), (0.95, 1.0)], "p double, label double")
    rows = {r.threshold: r for r in metrics.threshold_curves(df, "p", "label").collect()}
    assert rows[0.999].precision is None and rows[0.999].tp == 0
    assert rows[0.0].tp == 2 and rows[0.0].fp == 1 and math.isclose(rows[0.3].precision, 0.5)


def test_cluster_purity_ties(spark):
    # Cluster 0 ties labels 1 and 2 (smaller label wins); clusters 0 and 1 both claim label 1.
    rows = [(0, 1), (0, 2), (1, 1), (1, 1), (2, 3)]
    df = spark.createDataFrame(rows, "cluster int, label int")
    got = {r.cluster: r for r in metrics.cluster_purity(df, "cluster", "label").collect()}
    assert got[0].claimed_label == 1 and not got[0].counted and got[1].counted
    assert math.isclose(got[0].purity, 3 / 5)


def test_range_and_initial_shards(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (100,), (150,), (None,)], "k long")
    got = {r.k: r.shard for r in df.select("k", layout.range_shard("k", [(">=", 100, 1), ("<", 3, 2)]).alias("shard")).collect()}
    assert got == {1: 2, 2: 2, 3: 0, 100: 1, 150: 1, None: 0}
    s = spark.createDataFrame([("A",), ("G",), ("a",), ("",), ("1x",), ("Éa",)], "s string")
    shards = {r.s: r.x for r in s.select("s", layout.initial_shard("s", 6).alias("x")).collect()}
    assert shards == {"A": 0, "G": 0, "a": (97 - 65) % 6, "": 0, "1x": (49 - 65) % 6, "Éa": (201 - 65) % 6}


def test_discounts_are_exact(spark):
    df = spark.createDataFrame([(1, Decimal("500.00")), (1, Decimal("0.01")), (2, Decimal("500.00")), (3, Decimal("-10.00"))],
                               "customer_id long, amount decimal(12,2)")
    th = {r.customer_id: r.payable for r in sales.threshold_discount(df).collect()}
    assert th == {1: Decimal("450.009"), 2: Decimal("500.000"), 3: Decimal("-10.000")}
    it = {r.customer_id: r.payable for r in sales.item_discount(df).collect()}
    assert it[1] == Decimal("475.0095")


def test_with_index_numbers_every_wide_row_over_many_partitions(spark):
    rows = spark.range(400_000).select((F.col("id") * 7919 % 400_000).alias("k"), F.repeat(F.lit("x"), 200).alias("wide"))
    got = relational.with_index(rows.repartition(16), ["k"], "i").agg(
        F.count("*"), F.countDistinct("i"), F.min("i"), F.max("i"), F.sum((F.col("i") != F.col("k")).cast("int"))
    ).first()
    assert tuple(got) == (400_000, 400_000, 0, 399_999, 0)


def test_strong_components_of_long_chains_and_cycles(spark):
    """A chain of 5,000 pages with a short way back in it, beside a cycle of 3,000."""
    from quarry.operators.graph import strongly_connected_components

    chain = [(i, i + 1) for i in range(4999)] + [(2010, 2000)]
    cycle = [(5000 + i, 5000 + (i + 7) % 3000) for i in range(3000)]
    edges = spark.createDataFrame(chain + cycle, "src long, dst long")
    found = {r.id: (r.component, r.size) for r in strongly_connected_components(spark.range(8000), edges).collect()}
    assert found == {i: (5000, 3000) if i >= 5000 else (2000, 11) if 2000 <= i <= 2010 else (i, 1) for i in range(8000)}


def test_down_sampling_keeps_the_same_rows_however_the_table_is_split(spark):
    from collections import Counter

    from quarry.operators.sampling import downsample_majority

    rows = spark.range(40_000).selectExpr("cast(id % 20 = 0 as int) AS late", "id % 9000 AS flight", "cast(null AS string) AS tail")
    one, other = (Counter(downsample_majority(rows.repartition(n), "late", keep=0.15).collect()) for n in (2, 7))
    everything = Counter(rows.collect())
    assert one == other and not one - everything
    assert all(one[r] == n for r, n in everything.items() if r.late == 1)
    drawn, n = sum(k for r, k in one.items() if r.late == 0), 38_000
    assert abs(drawn - 0.15 * n) < 5 * (n * 0.15 * 0.85) ** 0.5
    same = spark.range(25_000).selectExpr("0 AS late")
    assert abs(downsample_majority(same, "late", keep=0.5).count() - 12_500) < 400
