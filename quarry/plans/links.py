"""Page-link graph queries over ``link_lines`` (a titles file and a links file).

Graph G: lines lose trailing spaces, tabs and carriage returns; blank and
``#`` lines are dropped.  A title's id is the 0-based rank of its first line
among distinct titles.  A link line splits at its first tab into source and
target and counts only when both titles are listed; edges are the distinct
resolved pairs (self-links kept); vertices are titles on at least one edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.operators.relational import top_k
from quarry.reporting import report
from quarry.session import cut_lineage, scratch_path, table
from quarry.sources.files import read_lines, write_lines


def titles_and_links(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Numbered distinct titles ``(id, title)`` and raw links ``(source, target)``."""
    lines = g.clean_lines(table(spark, data_dir, "link_lines"))
    titles = lines.where(F.col("file_name") == "titles.tsv").select("line_id", F.col("line").alias("title"))
    names = g.number_titles(titles)
    parts = F.split(F.col("line"), "\t", 2)
    links = lines.where((F.col("file_name") == "links.tsv") & F.col("line").contains("\t")).select(
        F.get(parts, 0).alias("source"), F.get(parts, 1).alias("target")
    )
    return names, links


def link_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(names, vertices, edges)`` of graph G."""
    names, links = titles_and_links(spark, data_dir)
    vertices, edges = g.graph_from_names(names, links)
    return names, vertices, edges


# The same graph in DuckDB.
GRAPH_SQL = r"""
WITH RECURSIVE cleaned AS (
  SELECT line_id, file_name, regexp_replace(line, '[ \t\r]+$', '') AS line FROM link_lines
), kept AS (SELECT * FROM cleaned WHERE line <> '' AND NOT starts_with(line, '#')),
names AS (
  SELECT row_number() OVER (ORDER BY first_id) - 1 AS id, title
  FROM (SELECT line AS title, MIN(line_id) AS first_id FROM kept WHERE file_name = 'titles.tsv' GROUP BY line)
), links AS (
  SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS source, substr(line, strpos(line, chr(9)) + 1) AS target
  FROM kept WHERE file_name = 'links.tsv' AND strpos(line, chr(9)) > 0
), edges AS (
  SELECT DISTINCT s.id AS src, d.id AS dst FROM links l JOIN names s ON l.source = s.title JOIN names d ON l.target = d.title
), vertices AS (
  SELECT n.id, n.title FROM names n WHERE n.id IN (SELECT src FROM edges UNION SELECT dst FROM edges)
)
"""

ARTICLE_LINK_GRAPH_SQL = GRAPH_SQL + """
SELECT e.src AS src_id, e.dst AS dst_id, s.title AS src_title, d.title AS dst_title
FROM edges e JOIN names s ON e.src = s.id JOIN names d ON e.dst = d.id
"""


def article_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of graph G with both ids and titles."""
    names, _, edges = link_graph(spark, data_dir)
    t = g.triplets(names, edges, "title")
    return t.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "src_title", "dst_title")


UNLINKED_ARTICLES_SQL = GRAPH_SQL + "SELECT id, title FROM names WHERE id NOT IN (SELECT id FROM vertices)"


def unlinked_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed titles on no resolved link."""
    names, vertices, _ = link_graph(spark, data_dir)
    return names.join(vertices.select("id"), "id", "left_anti").select("id", "title")


ARTICLE_LINK_SENTENCES_SQL = GRAPH_SQL + """
SELECT e.src AS src_id, e.dst AS dst_id, s.title || ' links to ' || d.title AS sentence
FROM edges e JOIN names s ON e.src = s.id JOIN names d ON e.dst = d.id
"""


def article_link_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link written as ``<source> links to <target>``."""
    names, _, edges = link_graph(spark, data_dir)
    t = g.triplets(names, edges, "title")
    return t.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"),
                    F.concat_ws(" links to ", "src_title", "dst_title").alias("sentence"))


ARTICLE_GRAPH_COUNTS_SQL = GRAPH_SQL + """
SELECT (SELECT COUNT(*) FROM vertices WHERE starts_with(title, 'Index_of_')) AS n_matching,
       (SELECT COUNT(*) FROM edges WHERE src > dst) AS n_down,
       (SELECT COUNT(*) FROM edges) AS n_triplets
"""


def article_graph_counts(spark: SparkSession, data_dir: str, prefix: str = "Index_of_") -> DataFrame:
    """Vertices whose title starts with ``prefix``, edges pointing to lower ids, and all edges."""
    _, vertices, edges = link_graph(spark, data_dir)
    return g.graph_counts(vertices, edges, F.col("title").startswith(prefix), F.col("src") > F.col("dst"))


ARTICLE_DEGREE_HISTOGRAM_SQL = GRAPH_SQL + """
SELECT degree, COUNT(*) AS n_vertices FROM (
  SELECT n.id, COUNT(x.id) AS degree FROM names n
  LEFT JOIN (SELECT src AS id FROM edges UNION ALL SELECT dst AS id FROM edges) x ON n.id = x.id GROUP BY n.id
) GROUP BY degree
"""


def article_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages per total degree, every listed title counted (degree 0 included)."""
    names, _, edges = link_graph(spark, data_dir)
    return g.degree_histogram(names, edges)


def _pagerank_rounds_sql(rounds: int = 10) -> str:
    steps = [", w AS (SELECT src, dst, 1.0 / COUNT(*) OVER (PARTITION BY src) AS w FROM edges)",
             ", r0 AS (SELECT id, CAST(1.0 AS DOUBLE) AS rank FROM vertices)"]
    for i in range(1, rounds + 1):
        steps.append(
            f", r{i} AS (SELECT v.id, 0.15 + 0.85 * COALESCE(SUM(p.rank * w.w), 0) AS rank FROM vertices v "
            f"LEFT JOIN w ON w.dst = v.id LEFT JOIN r{i - 1} p ON p.id = w.src GROUP BY v.id)"
        )
    return GRAPH_SQL + "\n".join(steps) + f"\nSELECT id, rank FROM r{rounds}"


ARTICLE_PAGERANK_ROUNDS_SQL = _pagerank_rounds_sql(10)


def article_pagerank_rounds(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """PageRank of every vertex after ``rounds`` rounds (see :func:`total_rank`)."""
    _, vertices, edges = link_graph(spark, data_dir)
    ranks = g.pagerank_static(vertices, edges, rounds).cache()
    report("article_pagerank_rounds", rounds=rounds, total_rank=total_rank(ranks))
    return ranks


def total_rank(ranks: DataFrame) -> float:
    return ranks.agg(F.sum("rank")).first()[0]


def article_pagerank_top(spark: SparkSession, data_dir: str, k: int = 10, tol: float = 0.001) -> DataFrame:
    """The ``k`` highest-ranked pages once PageRank has converged."""
    _, vertices, edges = link_graph(spark, data_dir)
    ranks = g.pagerank(vertices, edges, tol)
    top = top_k(ranks, k, [F.col("rank").desc(), F.col("id").asc()], "position")
    return vertices.join(F.broadcast(top), "id").select("position", "id", "title", "rank")


ARTICLE_HOPS_TO_LANDMARKS_SQL = GRAPH_SQL + """
, lm AS (SELECT id FROM vertices ORDER BY id LIMIT 3),
hop(id, landmark, hops) AS (
  SELECT id, id, 0 FROM lm
  UNION
  SELECT e.src, h.landmark, h.hops + 1 FROM hop h JOIN edges e ON e.dst = h.id
  WHERE h.hops < (SELECT COUNT(*) FROM vertices)
)
SELECT id, landmark, CAST(MIN(hops) AS INTEGER) AS hops FROM hop GROUP BY id, landmark
"""


def article_hops_to_landmarks(spark: SparkSession, data_dir: str, landmarks: list[int] | None = None) -> DataFrame:
    """Fewest hops from each vertex to each landmark (default: the three smallest vertex ids)."""
    _, vertices, edges = link_graph(spark, data_dir)
    if landmarks is None:
        landmarks = [r["id"] for r in vertices.select("id").orderBy("id").limit(3).collect()]
    out = g.shortest_paths(vertices, edges, landmarks)
    return out.select("id", "landmark", F.col("hops").cast("int").alias("hops"))


ARTICLE_COMPONENTS_SQL = GRAPH_SQL + """
, und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
cc(id, root) AS (SELECT id, id FROM vertices UNION SELECT u.b, cc.root FROM cc JOIN und u ON u.a = cc.id)
SELECT id, MIN(root) AS component FROM cc GROUP BY id
"""


def article_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak components of G labelled by their smallest id (see :func:`component_sizes`)."""
    _, vertices, edges = link_graph(spark, data_dir)
    comps = g.connected_components(vertices, edges).cache()
    sizes = component_sizes(comps)
    report("article_components", components=sizes.count(),
           largest=[(r.component, r.size) for r in sizes.orderBy(F.col("size").desc(), "component").limit(10).collect()])
    return comps


def component_sizes(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


ARTICLE_STRONG_COMPONENTS_SQL = GRAPH_SQL + """
, reach(a, b) AS (SELECT id, id FROM vertices UNION SELECT r.a, e.dst FROM reach r JOIN edges e ON e.src = r.b)
SELECT r1.a AS id, MIN(r1.b) AS component, COUNT(*) AS size FROM reach r1 JOIN reach r2 ON r2.a = r1.b AND r2.b = r1.a
GROUP BY r1.a
"""


def article_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong components of G with their sizes."""
    _, vertices, edges = link_graph(spark, data_dir)
    scc = g.strongly_connected_components(vertices, edges).cache()
    report("article_strong_components", larger_than_one=scc.where(F.col("size") > 1).select("component").distinct().count())
    return scc


ARTICLE_TRIANGLES_SQL = GRAPH_SQL + """
, u AS (SELECT DISTINCT LEAST(src, dst) AS a, GREATEST(src, dst) AS b FROM edges WHERE src <> dst),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN u z ON z.a = x.b AND z.b = y.b),
m AS (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t)
SELECT v.id, COUNT(m.id) AS triangles FROM vertices v LEFT JOIN m ON m.id = v.id GROUP BY v.id
"""


def article_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each vertex of G taken as an undirected simple graph."""
    _, vertices, edges = link_graph(spark, data_dir)
    tri = g.triangle_count(vertices, edges).cache()
    report("article_triangles", triangles=(tri.agg(F.sum("triangles")).first()[0] or 0) // 3)
    return tri


def outdegree_lognormal_fit(edges: DataFrame) -> tuple[float, float]:
    """Mean and standard deviation of ``ln(out-degree)`` over vertices with out-edges."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    row = deg.agg(F.avg(F.log("d")).alias("mu"), F.stddev_samp(F.log("d")).alias("sigma")).first()
    return float(row["mu"] or 0.0), float(row["sigma"] or 0.0)


def graph_benchmark(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """Times ``rounds`` PageRank rounds and connected components on an edge table.

    One row per algorithm: vertex and edge counts, seconds, and the result
    summary (total rank, or number of components).
    """
    import time

    spark = edges.sparkSession
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    from quarry.session import cut_lineage

    vertices = cut_lineage(ends)
    e = cut_lineage(edges.select("src", "dst"))
    n_v, n_e = vertices.count(), e.count()
    rows = []
    t0 = time.perf_counter()
    total = total_rank(g.pagerank_static(vertices, e, rounds))
    rows.append(("pagerank", n_v, n_e, time.perf_counter() - t0, float(total)))
    t0 = time.perf_counter()
    n_comp = g.connected_components(vertices, e).select("component").distinct().count()
    rows.append(("connected_components", n_v, n_e, time.perf_counter() - t0, float(n_comp)))
    return spark.createDataFrame(rows, "algorithm string, n_vertices bigint, n_edges bigint, seconds double, result double")


ARTICLE_LINK_AUDIT_SQL = GRAPH_SQL + """
, pairs AS (SELECT DISTINCT source, target FROM links WHERE source <> ''),
seen AS (
  SELECT title, true AS listed, 0 AS i, 0 AS o FROM names
  UNION ALL SELECT source, false, 0, 1 FROM pairs UNION ALL SELECT target, false, 1, 0 FROM pairs
)
SELECT title, bool_or(listed) AS listed, CAST(SUM(i) AS BIGINT) AS links_in, CAST(SUM(o) AS BIGINT) AS links_out FROM seen GROUP BY title
"""


def article_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page that the title or link file names: whether it is listed, and its distinct links in and out."""
    lines = g.clean_lines(table(spark, data_dir, "link_lines"))
    parts = F.split("line", "\t", 2)
    links = lines.where((F.col("file_name") == "links.tsv") & F.col("line").contains("\t") & ~F.col("line").startswith("\t"))
    links = links.select(parts[0].alias("source"), parts[1].alias("target")).distinct()

    def named(title: str, listed: bool, links_in: int, links_out: int) -> F.Column:
        return F.struct(F.col(title).alias("title"), F.lit(listed).alias("listed"), F.lit(links_in).alias("i"), F.lit(links_out).alias("o"))

    listed = lines.where(F.col("file_name") == "titles.tsv").select(F.inline(F.array(named("line", True, 0, 0))))
    ends = links.select(F.inline(F.array(named("source", False, 0, 1), named("target", False, 1, 0))))
    return listed.union(ends).groupBy("title").agg(
        F.bool_or("listed").alias("listed"), F.sum("i").alias("links_in"), F.sum("o").alias("links_out")
    )


def article_core_numbers(spark: SparkSession, data_dir: str, edge_dir: str | None = None) -> DataFrame:
    """How deep every page sits in the densely linked core, from an edge-list file of the undirected links."""
    edge_dir = edge_dir or scratch_path(spark, "undirected_links")
    _, vertices, edges = link_graph(spark, data_dir)
    vertices = cut_lineage(vertices.select("id"))
    simple = edges.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    write_lines(simple, edge_dir, ["src", "dst"], sep=" ")
    return g.core_numbers(vertices, g.read_edge_list(read_lines(spark, edge_dir)))
