"""Graph analytics on DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Iterative algorithms are driver loops of joins and grouped aggregations; each
round's result is checkpointed into the shared checkpoint folder every few
rounds, so plans stay short and a lost executor recomputes from the last
checkpoint.  Loops run until no work is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import with_index
from quarry.session import cut_lineage, fresh_table_name, scratch_path, stored
from quarry.sources.tables import save_bucketed

CHECKPOINT_EVERY = 3


# --- construction ---------------------------------------------------------------------

def clean_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Removes trailing spaces, tabs and carriage returns; drops blank and ``#`` lines."""
    stripped = lines.withColumn(col, F.rtrim(F.col(col), F.lit(" \t\r")))
    return stripped.where((F.col(col) != "") & ~F.col(col).startswith("#"))


def number_titles(titles: DataFrame, title: str = "title", order: str = "line_id") -> DataFrame:
    """``(id, title)``: ids are 0-based ranks of each distinct title's first position."""
    first = titles.groupBy(title).agg(F.min(order).alias("_first"))
    return with_index(first, ["_first"], "id").select(F.col("id").cast("bigint").alias("id"), title)


def graph_from_names(names: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolves ``links(source, target)`` against numbered ``names(id, title)``.

    Links naming an unlisted title are dropped; edges are distinct
    ``(src, dst)`` pairs (self-links kept); vertices are titles on an edge.
    """
    src = names.select(F.col("id").alias("src"), F.col("title").alias("source"))
    dst = names.select(F.col("id").alias("dst"), F.col("title").alias("target"))
    edges = links.join(src, "source").join(dst, "target").select("src", "dst").distinct()
    on_edge = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    vertices = names.join(on_edge, "id")
    return vertices, edges


def build_graph(vertices: DataFrame, edges: DataFrame, default: dict) -> DataFrame:
    """Vertices extended with every edge endpoint missing from them, carrying ``default`` attributes."""
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    missing = ends.join(vertices.select("id"), "id", "left_anti")
    filled = missing.select("id", *[F.lit(v).alias(k) for k, v in default.items()])
    return vertices.unionByName(filled, allowMissingColumns=True)


def read_edge_list(lines: DataFrame, col: str = "value", canonical: bool = False) -> DataFrame:
    """Edge-list text (``src dst`` per line, ``#`` comments) to an edge table."""
    kept = lines.where((F.trim(F.col(col)) != "") & ~F.col(col).startswith("#"))
    parts = F.split(F.trim(F.col(col)), r"\s+")
    edges = kept.select(F.get(parts, 0).cast("bigint").alias("src"), F.get(parts, 1).cast("bigint").alias("dst"))
    if canonical:
        edges = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return edges


def lognormal_edges(spark: SparkSession, n: int = 100_000, mu: float = 4.0, sigma: float = 1.3, seed: int = 42,
                    partitions: int | None = None) -> DataFrame:
    """A random graph whose out-degrees are log-normal; targets are uniform over vertices."""
    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(n)
    deg = F.floor(F.exp(F.lit(mu) + F.lit(sigma) * F.randn(seed))).cast("int")
    with_deg = base.select(F.col("id").alias("src"), deg.alias("deg")).where(F.col("deg") > 0)
    fanned = with_deg.select("src", F.explode(F.sequence(F.lit(1), F.col("deg"))).alias("k"))
    h = F.xxhash64(F.lit(seed), F.col("src"), F.col("k"))
    return fanned.select("src", F.pmod(h, F.lit(n)).alias("dst"))


# --- simple statistics ----------------------------------------------------------------

def graph_counts(vertices: DataFrame, edges: DataFrame, vertex_pred=None, edge_pred=None) -> DataFrame:
    """Counts of matching vertices and edges, and of all edges (triplets)."""
    v = vertices.agg(F.count_if(vertex_pred if vertex_pred is not None else F.lit(True))).first()[0]
    e = edges.agg(F.count_if(edge_pred if edge_pred is not None else F.lit(True)).alias("d"), F.count(F.lit(1)).alias("t")).first()
    return vertices.sparkSession.createDataFrame([(v, e["d"], e["t"])], "n_matching bigint, n_down bigint, n_triplets bigint")


def triplets(vertices: DataFrame, edges: DataFrame, attr: str = "title") -> DataFrame:
    """Each edge with both endpoints' attribute."""
    s = vertices.select(F.col("id").alias("src"), F.col(attr).alias(f"src_{attr}"))
    d = vertices.select(F.col("id").alias("dst"), F.col(attr).alias(f"dst_{attr}"))
    return edges.join(s, "src").join(d, "dst")


def degree_histogram(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices per total degree (out + in; a self-link adds 2), degree 0 included."""
    ends = edges.select(F.col("src").alias("id")).unionAll(edges.select(F.col("dst").alias("id")))
    deg = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    per_vertex = vertices.select("id").join(deg, "id", "left").select(F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))
    return per_vertex.groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices"))


# --- PageRank ----------------------------------------------------------------------------

def _laid_out(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertex ids, and edges with their share of the source's rank, in buckets of the vertex id.

    Both are stored once as bucketed tables, in as many buckets as a shuffle has
    partitions.  A round's joins then read them where they lie, and only the sums
    per target are shuffled.
    """
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = edges.join(outdeg, "src").select("src", "dst", (1.0 / F.col("_out")).alias("w"))
    laid = []
    for df, key in ((vertices.select("id"), "id"), (weighted, "src")):
        name = fresh_table_name(f"graph_by_{key}")
        save_bucketed(df.repartition(buckets, key), name, bucket_by=key, n_buckets=buckets, sort_by=key)
        laid.append(spark.table(name))
    return laid[0], laid[1]


def _pagerank_round(ids: DataFrame, ranks: DataFrame, wedges: DataFrame, reset: float, damping: float) -> DataFrame:
    contrib = wedges.hint("merge").join(ranks.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(
        F.sum(F.col("rank") * F.col("w")).alias("_in")
    )
    return ids.hint("merge").join(contrib.withColumnRenamed("dst", "id"), "id", "left").select(
        "id", (F.lit(reset) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")
    )


def pagerank_static(vertices: DataFrame, edges: DataFrame, rounds: int = 10, reset: float = 0.15, damping: float = 0.85) -> DataFrame:
    """``r = 0.15 + 0.85 * sum(r_src / outdeg_src)`` for a fixed number of rounds from 1.0.

    Vertices without out-edges pass nothing on (no redistribution).
    """
    ids, wedges = _laid_out(vertices, edges)
    ranks = ids.select("id", F.lit(1.0).alias("rank"))
    for r in range(1, rounds + 1):
        ranks = _pagerank_round(ids, ranks, wedges, reset, damping)
        if r % CHECKPOINT_EVERY == 0:
            ranks = cut_lineage(ranks)
    return ranks


def pagerank(vertices: DataFrame, edges: DataFrame, tol: float = 0.001,
             reset: float = 0.15, damping: float = 0.85) -> DataFrame:
    """PageRank repeated until no rank changes by ``tol`` or more.

    Each round's ranks are cached for the change check and the next round;
    every few rounds they are checkpointed to cut the lineage.
    """
    ids, wedges = _laid_out(vertices, edges)
    ranks = ids.select("id", F.lit(1.0).alias("rank"))
    for r in count(1):
        new = _pagerank_round(ids, ranks, wedges, reset, damping)
        new = cut_lineage(new) if r % CHECKPOINT_EVERY == 0 else new.cache()
        delta = new.join(ranks.withColumnRenamed("rank", "_old"), "id").agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks.unpersist()
        ranks = new
        if delta is None or delta < tol:
            return ranks


# --- reachability ------------------------------------------------------------------------

def shortest_paths(vertices: DataFrame, edges: DataFrame, landmarks: Sequence[int]) -> DataFrame:
    """Hops from every vertex to each landmark along edge direction (unreachable pairs absent).

    A breadth-first frontier walks the reversed edges from all landmarks at
    once.  Each hop adds a folder with the pairs it reached first; earlier pairs
    are read but never written again.
    """
    spark = vertices.sparkSession
    rev = cut_lineage(edges.select(F.col("dst").alias("at"), F.col("src").alias("id")).distinct())
    start = spark.createDataFrame([(int(x),) for x in landmarks], "id long").distinct().join(vertices.select("id"), "id")
    pairs = start.select("id", F.col("id").alias("landmark"))
    root = scratch_path(spark, "hops")
    for step in count():
        pairs.write.parquet(f"{root}/hops={step}")
        frontier = spark.read.schema("id bigint, landmark bigint").parquet(f"{root}/hops={step}")
        seen = spark.read.schema("id bigint, landmark bigint, hops int").parquet(root)
        if frontier.isEmpty():
            return seen
        onwards = frontier.select(F.col("id").alias("at"), "landmark").join(rev, "at").select("id", "landmark").distinct()
        pairs = onwards.join(seen, ["id", "landmark"], "left_anti")


# --- components --------------------------------------------------------------------------

def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.where(F.col("src") != F.col("dst"))
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).union(e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    nb = _both_ways(e)
    m = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = nb.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    return out.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where(F.col("a") != F.col("b")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    nb = _both_ways(e).where(F.col("v") < F.col("u"))
    m = nb.groupBy("u").agg(F.min("v").alias("m"))
    lower = nb.join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    own = m.select(F.col("u").alias("x"), F.col("m").alias("y"))
    out = lower.union(own)
    return out.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where(F.col("a") != F.col("b")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weak components, each labelled by its smallest vertex id (large-star / small-star).

    Alternating the two star operations turns every component into a star
    around its smallest id in a logarithmic number of rounds; the loop stops
    when the graph is a set of stars: no vertex has both a smaller and a
    larger neighbour, and every non-centre vertex has exactly one edge.
    """
    e = cut_lineage(_undirected(edges))
    while True:
        e = cut_lineage(_small_star(_large_star(e)))
        middle = e.select(F.col("a").alias("x")).join(e.select(F.col("b").alias("x")), "x", "left_semi")
        shared = e.groupBy("b").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        if middle.isEmpty() and shared.isEmpty():
            labels = e.select(F.col("b").alias("id"), F.col("a").alias("component"))
            return vertices.select("id").join(labels, "id", "left").select(
                "id", F.coalesce("component", "id").alias("component")
            )


def _forward_min_label(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``color(v)``: the smallest id among vertices that reach ``v`` (itself included)."""
    color = cut_lineage(vertices.select("id", F.col("id").alias("color")))
    while True:
        pushed = edges.join(color.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(F.min("color").alias("_c"))
        new = color.join(pushed.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", F.least("color", F.coalesce("_c", "color")).alias("color"), (F.col("_c") < F.col("color")).alias("_chg")
        )
        new = cut_lineage(new)
        if new.where("_chg").isEmpty():
            return new.drop("_chg")
        color = new.drop("_chg")


def _follow(step: DataFrame) -> DataFrame:
    """Follows ``step(id, next)`` to the end: ``(id, next, at, low, loops)``.

    ``at`` is the first vertex on the way that has no step itself; ``low`` the
    smallest id before it.  Where the way never ends, ``loops`` is true and
    ``low`` covers the whole cycle it runs into, on which ``at`` lies.  Every
    round doubles the steps taken.
    """
    way = stored(step.select("id", "next", F.col("next").alias("at"), F.col("id").alias("low"), F.lit(True).alias("loops")))
    steps, before, looping = 1, -1, None
    # Ways that end leave fewer to go every round.  A cycle is no longer than the number of vertices on it.
    while looping is None or looping and (looping != before or steps < looping):
        beyond = way.select(F.col("id").alias("at"), F.col("at").alias("_at"), F.col("low").alias("_low"), F.lit(True).alias("_on"))
        way = stored(way.join(beyond, "at", "left").select(
            "id", "next", F.coalesce("_at", "at").alias("at"), F.least("low", "_low").alias("low"), F.col("_on").isNotNull().alias("loops")
        ))
        steps, before, looping = 2 * steps, looping, way.where("loops").count()
    return way


def _contract(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, tuple[DataFrame, DataFrame]]:
    """Takes out vertices with at most one edge onwards, whole chains and trees of them at once.

    Returns the other vertices, the edges between them (those into a tree now
    lead to its root), the components found, and what :func:`_expand` needs to
    place the vertices of the trees: ``(id, next, root)`` and the edges into trees.
    """
    onwards = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.min("dst").alias("next"))
    v = stored(vertices.join(onwards.withColumnRenamed("src", "id"), "id", "left"))
    ends, kept = v.where("n IS NULL").select("id"), v.where("n > 1").select("id")
    way = _follow(v.where("n = 1"))
    cycles = way.where("loops").select(F.col("at").alias("id")).distinct()
    on_cycle = way.join(cycles, "id", "left_semi").select("id", F.col("low").alias("component"))
    # Whatever leads only to an end or a cycle cannot be reached from there.
    lost = way.where("loops").join(cycles, "id", "left_anti").union(
        way.where("NOT loops").join(ends.withColumnRenamed("id", "at"), "at", "left_semi").select(way.columns)
    ).select("id").union(ends)
    found = stored(on_cycle.union(lost.select("id", F.col("id").alias("component"))).repartition("id"))
    trees = way.where("NOT loops").join(kept.withColumnRenamed("id", "at"), "at", "left_semi").select("id", "next", F.col("at").alias("root"))
    between = stored(edges.join(kept.withColumnRenamed("id", "src"), "src", "left_semi").join(
        trees.select(F.col("id").alias("dst"), "root"), "dst", "left"
    ).join(found.select(F.col("id").alias("dst")), "dst", "left_anti"))
    left = between.select("src", F.coalesce("root", "dst").alias("dst")).where("src <> dst").distinct()
    return kept, left, found, (trees, between.where("root IS NOT NULL"))


def _expand(components: DataFrame, trees: DataFrame, into: DataFrame) -> DataFrame:
    """Components of all vertices, once those outside ``trees`` have theirs.

    A tree vertex shares its root's component if the root reaches it: by an edge
    from that component to the vertex or to one that leads to it.
    """
    ends = into.join(components.select(F.col("id").alias("src"), "component"), "src").join(
        components.select(F.col("id").alias("root"), F.col("component").alias("of_root")), "root"
    ).where("component = of_root").select(F.col("dst").alias("id"), F.lit(True).alias("reached")).distinct()
    inner = trees.select(F.col("id").alias("next"), F.lit(True).alias("inner"))
    tree = trees.join(inner, "next", "left").join(ends, "id", "left").select(
        "id", "root", F.when(F.col("inner"), F.col("next")).alias("at"), F.coalesce("reached", F.lit(False)).alias("reached")
    )
    while True:
        tree = stored(tree)
        if tree.where("reached AND at IS NOT NULL").isEmpty():
            break
        onto = tree.where("reached AND at IS NOT NULL").select(F.col("at").alias("id"), F.lit(True).alias("_hit")).distinct()
        beyond = tree.select(F.col("id").alias("at"), F.col("at").alias("_at"))
        tree = tree.join(onto, "id", "left").join(beyond, "at", "left").select(
            "id", "root", F.col("_at").alias("at"), (F.col("reached") | F.col("_hit").isNotNull()).alias("reached")
        )
    placed = tree.join(components.select(F.col("id").alias("root"), "component"), "root")
    placed = placed.select("id", F.when(F.col("reached"), F.col("component")).otherwise(F.col("id")))
    # Unions add up their partitions; a shuffle brings them back to what the rows need.
    return stored(components.union(placed).repartition("id"))


def _coloured(v: DataFrame, e: DataFrame) -> DataFrame:
    """The strong component of every vertex that is the smallest one reaching itself: ``(id, component)``."""
    color = _forward_min_label(v, e)
    same = stored(e.join(color.select(F.col("id").alias("src"), F.col("color").alias("cs")), "src").join(
        color.select(F.col("id").alias("dst"), F.col("color").alias("cd")), "dst"
    ).where("cs = cd").select("src", "dst"))
    frontier = stored(color.where("id = color").select("id", F.col("color").alias("component")))
    member = frontier
    while not frontier.isEmpty():
        onto = same.join(frontier.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "component").distinct()
        frontier = stored(onto.join(member, "id", "left_anti"))
        member = member.union(frontier)
    return stored(member.repartition("id"))


def strongly_connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Strong components labelled by their smallest id, with sizes.

    Vertices with one edge onwards, or one edge back, are contracted into the
    vertex they lead to, which takes chains, cycles and trees of any length in a
    logarithmic number of rounds.  Once that takes out less than a tenth of the
    vertices, the others are coloured by the smallest id reaching them, and each
    colour's first vertex gives a component: the vertices of its colour that
    reach it.  This repeats until no vertex is left; then contracted vertices
    join the component of their root if it reaches them.
    """
    v = stored(vertices.select("id").distinct())
    e = stored(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    back = [F.col("dst").alias("src"), F.col("src").alias("dst")]
    steps: list[tuple[DataFrame, tuple[DataFrame, DataFrame] | None]] = []
    left = v.count()
    while left:
        before = left
        for _ in range(2):  # onwards, then back
            v, e, found, trees = _contract(v, e)
            steps.append((found, trees))
            e = e.select(*back)
        left = v.count()
        if left and left > 0.9 * before:
            found = _coloured(v, e)
            steps.append((found, None))
            v = stored(v.join(found, "id", "left_anti"))
            for end in ("src", "dst"):
                e = e.join(found.select(F.col("id").alias(end)), end, "left_anti").select("src", "dst")
            e, left = stored(e), v.count()
    comp = vertices.sparkSession.createDataFrame([], "id bigint, component bigint")
    for found, trees in reversed(steps):
        comp = comp.union(found)
        if trees is not None and not trees[0].isEmpty():
            comp = _expand(comp, *trees)
    sizes = comp.groupBy("component").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("id", F.col("least").alias("component"), "size")


def triangle_count(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph.

    Edges point from the lower-degree end to the higher (ties by id), so a
    vertex's out-neighbours number at most about ``sqrt(2m)`` even for hubs;
    each wedge of out-neighbours closes into a triangle when its third edge
    exists, and every triangle is found exactly once.
    """
    e = _undirected(edges)
    deg = _both_ways(e).groupBy("u").agg(F.count(F.lit(1)).alias("d"))

    def rank(c: str):
        return F.struct(F.col(f"d_{c}"), F.col(c))

    ed = e.join(deg.select(F.col("u").alias("a"), F.col("d").alias("d_a")), "a").join(deg.select(F.col("u").alias("b"), F.col("d").alias("d_b")), "b")
    oriented = ed.select(
        F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b")).alias("x"),
        F.when(rank("a") < rank("b"), F.col("b")).otherwise(F.col("a")).alias("y"),
    )
    oriented = cut_lineage(oriented)
    wedges = oriented.alias("p").join(oriented.alias("q"), F.col("p.x") == F.col("q.x")).where(F.col("p.y") < F.col("q.y")).select(
        F.col("p.x").alias("u"), F.col("p.y").alias("v"), F.col("q.y").alias("w")
    )
    closing = e.select(F.col("a").alias("v"), F.col("b").alias("w")).union(e.select(F.col("b").alias("v"), F.col("a").alias("w")))
    tri = wedges.join(closing, ["v", "w"], "left_semi")
    per = tri.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return vertices.select("id").join(per, "id", "left").select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def core_numbers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, neighbours, core)`` of the undirected simple graph.

    A vertex's core number is the largest k for which it lies in a set of
    vertices that all have k neighbours in the set.  Starting from the number of
    neighbours, every vertex lowers its value to the largest h such that h of its
    neighbours have at least h, until none changes.  Neighbours are counted per
    value before the shuffle, so a hub costs a row for each value around it.
    The values of a round are joined by merging: sent whole to every task, they
    would pass through the driver once more in each round.
    """
    both = cut_lineage(_both_ways(_undirected(edges)).repartition("v"))
    degree = both.groupBy(F.col("v").alias("id")).agg(F.count(F.lit(1)).alias("neighbours"))
    state = stored(degree.select("id", "neighbours", F.col("neighbours").alias("core"), F.lit(True).alias("changed")))
    levels = Window.partitionBy("u").orderBy(F.desc("level"))
    while not state.where("changed").isEmpty():
        around = both.join(state.select(F.col("id").alias("v"), F.col("core").alias("level")).hint("merge"), "v")
        counted = around.groupBy("u", "level").agg(F.count(F.lit(1)).alias("n"))
        reach = counted.select("u", F.least("level", F.sum("n").over(levels)).alias("h")).groupBy("u").agg(F.max("h").alias("h"))
        state = stored(state.join(reach.withColumnRenamed("u", "id").hint("merge"), "id").select(
            "id", "neighbours", F.least("core", "h").alias("core"), (F.col("h") < F.col("core")).alias("changed")
        ))
    return vertices.select("id").join(state.hint("merge"), "id", "left").select(
        "id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("core", F.lit(0)).cast("int").alias("core")
    )
