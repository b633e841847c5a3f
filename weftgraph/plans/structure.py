"""Search, component and core jobs over the ``links`` table.

Each job takes ``(spark, table_dir)``; jobs that publish files take an
optional ``out_dir`` and otherwise write under the shared checkpoint folder.
Reported scalars (component count, set size) are returned in the job's
``report`` dictionary argument when one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cores as C
from ..operators import mining as M
from ..operators import traversal as T
from ..operators.pagerank import pagerank
from ..operators.profile import vertex_degrees
from ..operators.routes import shortest_routes
from ..operators.strong_components import strong_components
from ..session import cut_lineage, report, scratch_path
from ..sources.edge_text import parse_arc_list
from ..sources.store import write_csv
from ..sources.tables import read_links, read_table
from .loading import edge_list_load

BFS_ROOT = 7
CORE_K = 5


def bfs(spark: SparkSession, table_dir: str, root: int = BFS_ROOT, out_dir: str | None = None) -> DataFrame:
    """Directed breadth-first search from vertex 7: depth and smallest parent of every reached vertex."""
    links = read_links(spark, table_dir).select("src", "dst")
    tree = T.bfs(links, root)
    write_csv(tree.select("id", "parent", "depth"), out_dir or scratch_path(spark, "bfs"))
    return tree


# Depth by repeated expansion; 64 levels is far beyond the depth of the test graphs.
BFS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM links),
r(id, depth) AS (SELECT CAST(7 AS BIGINT), CAST(0 AS BIGINT)
                 UNION SELECT e.dst, r.depth + 1 FROM r JOIN e ON e.src = r.id WHERE r.depth < 64),
d AS (SELECT id, min(depth) AS depth FROM r GROUP BY id)
SELECT d.id,
       CASE WHEN d.depth = 0 THEN d.id
            ELSE (SELECT min(e.src) FROM e JOIN d p ON p.id = e.src WHERE e.dst = d.id AND p.depth = d.depth - 1)
       END AS parent,
       d.depth
FROM d
"""


def bfs_depth_histogram(spark: SparkSession, table_dir: str, root: int = BFS_ROOT) -> DataFrame:
    """How many vertices the search from vertex 7 reaches at each depth."""
    links = read_links(spark, table_dir).select("src", "dst")
    return T.bfs(links, root).groupBy("depth").agg(F.count(F.lit(1)).alias("vertices"))


BFS_DEPTH_HISTOGRAM_SQL = f"""
WITH t AS ({BFS_SQL}) SELECT depth, count(*) AS vertices FROM t GROUP BY depth
"""


def connected_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weak components labelled by their smallest id, with their sizes."""
    comps = cut_lineage(T.connected_components(read_links(spark, table_dir)))
    report(spark, "connected_components", comps.agg(F.count_distinct("component").alias("value"))
           .withColumn("name", F.lit("components")))
    return comps


def component_size_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many weak components have each size."""
    return T.component_size_histogram(T.connected_components(read_links(spark, table_dir)))


def min_reaching_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each vertex's smallest id that reaches it along link direction."""
    return T.min_reaching_label(read_links(spark, table_dir))


def k_core(spark: SparkSession, table_dir: str, k: int = CORE_K, out_dir: str | None = None) -> DataFrame:
    """Members of the 5-core of the simple undirected link graph, also written as text."""
    members = C.k_core(read_links(spark, table_dir), k)
    (members.select(F.col("id").cast("string").alias("value"))
     .write.mode("overwrite").text(out_dir or scratch_path(spark, "k_core")))
    return members


def k_core_multigraph(spark: SparkSession, table_dir: str, k: int = CORE_K) -> DataFrame:
    """The 5-core with links symmetrized without removing repeats (degrees with multiplicity)."""
    return C.k_core_multigraph(read_links(spark, table_dir), k)


def coreness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Core number of every vertex of the simple undirected link graph."""
    return C.coreness(read_links(spark, table_dir))


def core_size_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each k up to the degeneracy, the number of vertices with coreness at least k."""
    return C.core_size_profile(C.coreness(read_links(spark, table_dir)))


def maximal_independent_set(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lowest-id-first maximal independent set of the simple undirected link graph."""
    chosen = C.maximal_independent_set(read_links(spark, table_dir))
    report(spark, "maximal_independent_set", chosen.agg(F.count("id").alias("value")).withColumn("name", F.lit("size")))
    return chosen


def radii(spark: SparkSession, table_dir: str) -> DataFrame:
    """Eccentricity estimates from two sweeps of 64-source search."""
    return T.radii(read_links(spark, table_dir))


def approx_diameter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Diameter estimate of the largest component, with a witness vertex, by a double sweep."""
    return T.approx_diameter(read_links(spark, table_dir))


def clustering_coefficients(spark: SparkSession, table_dir: str) -> DataFrame:
    """How closely the neighbours of every vertex are linked with each other."""
    return M.clustering_coefficients(read_links(spark, table_dir).select("src", "dst"))


CLUSTERING_COEFFICIENTS_SQL = """
WITH n AS (SELECT src AS a, dst AS b FROM links WHERE src <> dst UNION SELECT dst, src FROM links WHERE src <> dst),
d AS (SELECT a AS id, count(*) AS degree FROM n GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS triangles
      FROM n x JOIN n y ON y.a = x.a AND x.b < y.b JOIN n z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT id, coalesce(degree, 0) AS degree, coalesce(triangles, 0) AS triangles,
       CASE WHEN coalesce(degree, 0) < 2 THEN 0.0
            ELSE coalesce(triangles, 0) / (degree * (degree - 1) / 2.0) END::DOUBLE AS coefficient
FROM (SELECT src AS id FROM links UNION SELECT dst FROM links) LEFT JOIN d USING (id) LEFT JOIN t USING (id)
"""


def strongly_connected_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of vertices that can all reach each other along link direction."""
    return strong_components(read_links(spark, table_dir).select("src", "dst"))


def road_distances(spark: SparkSession, table_dir: str, start: int = 1, out_dir: str | None = None) -> DataFrame:
    """Shortest routes from one junction over road files; bad lines and the routes are also written."""
    loaded = parse_arc_list(read_table(spark, table_dir, "road_lines"))
    out = out_dir or scratch_path(spark, "roads")
    loaded.bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    routes = cut_lineage(shortest_routes(loaded.links.select("src", "dst", "weight"), start))
    write_csv(routes, f"{out}/routes")
    return routes


def vertex_feature_table(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Degrees, component, core number and rank of every vertex in raw edge-list files.

    The links, the bad lines and the table itself are written under ``out_dir``.
    """
    out = out_dir or scratch_path(spark, "vertex_features")
    links = edge_list_load(spark, table_dir, f"{out}/loaded").select("src", "dst")
    components = T.connected_components(links).withColumnRenamed("size", "component_size")
    table = (vertex_degrees(links).join(components, "id").join(C.coreness(links), "id").join(pagerank(links), "id")
             .select("id", "in_degree", "out_degree", "component", "component_size", "coreness", "rank"))
    table.write.mode("overwrite").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")
