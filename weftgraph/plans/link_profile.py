"""Jobs over the ``links`` table: edge views, degrees, counts and profiles.

Every job takes ``(spark, table_dir)``, reads ``links`` from that folder and
returns a DataFrame.  Jobs that also publish a file result take an optional
``out_dir``; by default they write under the shared checkpoint folder.

Each ``*_SQL`` constant states the same result as plain SQL over a view
named ``links``; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as G
from ..operators import profile as P
from ..operators.messages import aggregate_messages as _aggregate_messages
from ..operators.messages import aggregate_vertices as _aggregate_vertices
from ..session import scratch_path
from ..sources.store import write_summary_text
from ..sources.tables import read_links

# Every id seen as either end of a link.
_VERTICES = "(SELECT src AS id FROM links UNION SELECT dst FROM links)"


def edges_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per distinct directed pair of the link graph."""
    return G.edges_dedup(read_links(spark, table_dir))


EDGES_DEDUP_SQL = "SELECT DISTINCT src, dst FROM links"


def edges_reverse(spark: SparkSession, table_dir: str) -> DataFrame:
    """The incoming-link view: every link with its ends swapped."""
    return G.edges_reverse(read_links(spark, table_dir).select("eid", "src", "dst", "weight"))


EDGES_REVERSE_SQL = "SELECT eid, dst AS src, src AS dst, weight FROM links"


def edges_symmetrize(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every link and its reverse, repeats kept."""
    return G.edges_symmetrize(read_links(spark, table_dir))


EDGES_SYMMETRIZE_SQL = "SELECT src, dst FROM links UNION ALL SELECT dst AS src, src AS dst FROM links"


def edges_symmetrize_simple(spark: SparkSession, table_dir: str) -> DataFrame:
    """Both directions of every distinct unordered pair, loops and repeats removed."""
    return G.edges_symmetrize_simple(read_links(spark, table_dir))


EDGES_SYMMETRIZE_SIMPLE_SQL = """
WITH p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst)
SELECT a AS src, b AS dst FROM p UNION ALL SELECT b AS src, a AS dst FROM p
"""


def edges_add_weight(spark: SparkSession, table_dir: str, seed: int = 0) -> DataFrame:
    """Every link with a repeatable whole weight 0..99 from ``seed`` and its eid."""
    return G.edges_add_weight(read_links(spark, table_dir), seed)


def out_degree(spark: SparkSession, table_dir: str) -> DataFrame:
    """Outgoing links per source vertex."""
    return P.out_degree(read_links(spark, table_dir))


OUT_DEGREE_SQL = "SELECT src AS id, count(*) AS out_degree FROM links GROUP BY src"


def top_out_degree(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """The 20 vertices with the most outgoing links."""
    return P.top_out_degree(read_links(spark, table_dir), k)


TOP_OUT_DEGREE_SQL = """
SELECT src AS id, count(*) AS out_degree FROM links GROUP BY src
ORDER BY out_degree DESC, id ASC LIMIT 20
"""


def vertex_degrees(spark: SparkSession, table_dir: str) -> DataFrame:
    """In- and out-degree of every vertex, zeros included."""
    return P.vertex_degrees(read_links(spark, table_dir))


VERTEX_DEGREES_SQL = """
SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
FROM (SELECT src AS id, 0 AS i, 1 AS o FROM links UNION ALL SELECT dst AS id, 1 AS i, 0 AS o FROM links)
GROUP BY id
"""


def graph_info(spark: SparkSession, table_dir: str) -> DataFrame:
    """Vertex count, link count and id span of the link graph."""
    return P.graph_info(read_links(spark, table_dir))


GRAPH_INFO_SQL = f"""
SELECT (SELECT count(*) FROM {_VERTICES}) AS n_vertices,
       (SELECT count(*) FROM links) AS n_edges,
       (SELECT max(id) + 1 FROM {_VERTICES}) AS id_span
"""


def no_out_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sink vertices with their number and share of all vertices."""
    return P.no_out_edges(read_links(spark, table_dir))


NO_OUT_EDGES_SQL = f"""
WITH v AS {_VERTICES}, s AS (SELECT id FROM v WHERE id NOT IN (SELECT src FROM links))
SELECT id, (SELECT count(*) FROM s) AS total,
       100.0 * (SELECT count(*) FROM s) / (SELECT count(*) FROM v) AS pct
FROM s
"""


def no_in_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """Source-only vertices with their number and share of all vertices."""
    return P.no_in_edges(read_links(spark, table_dir))


NO_IN_EDGES_SQL = f"""
WITH v AS {_VERTICES}, s AS (SELECT id FROM v WHERE id NOT IN (SELECT dst FROM links))
SELECT id, (SELECT count(*) FROM s) AS total,
       100.0 * (SELECT count(*) FROM s) / (SELECT count(*) FROM v) AS pct
FROM s
"""


def edge_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total, mean, min and max in- and out-degree over all vertices."""
    return P.edge_stats(read_links(spark, table_dir))


EDGE_STATS_SQL = f"""
WITH d AS ({VERTEX_DEGREES_SQL})
SELECT 'in' AS direction, CAST(sum(in_degree) AS BIGINT) AS total, avg(in_degree) AS avg,
       min(in_degree) AS min, max(in_degree) AS max FROM d
UNION ALL
SELECT 'out', CAST(sum(out_degree) AS BIGINT), avg(out_degree), min(out_degree), max(out_degree) FROM d
"""


def symmetry_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether every distinct link has a reverse, and how many do not."""
    return P.symmetry_check(read_links(spark, table_dir))


SYMMETRY_CHECK_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM links),
u AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.src = p.dst AND q.dst = p.src))
SELECT count(*) = 0 AS is_symmetric, count(*) AS n_unmatched FROM u
"""


def adjacency_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sorted out- and in-neighbor lists of every vertex."""
    return P.adjacency_lists(read_links(spark, table_dir))


ADJACENCY_LISTS_SQL = f"""
SELECT v.id, COALESCE(o.l, CAST([] AS BIGINT[])) AS out_ids, COALESCE(i.l, CAST([] AS BIGINT[])) AS in_ids
FROM {_VERTICES} v
LEFT JOIN (SELECT src AS id, list_sort(list(dst)) AS l FROM links GROUP BY src) o ON o.id = v.id
LEFT JOIN (SELECT dst AS id, list_sort(list(src)) AS l FROM links GROUP BY dst) i ON i.id = v.id
"""


def graph_profile(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """One summary row of the link graph, also written as text."""
    summary = P.graph_profile(read_links(spark, table_dir))
    write_summary_text(summary, out_dir or scratch_path(spark, "graph_profile"))
    return summary


GRAPH_PROFILE_SQL = f"""
WITH d AS ({VERTEX_DEGREES_SQL})
SELECT (SELECT count(*) FROM d) AS n_vertices,
       (SELECT count(*) FROM links) AS n_edges,
       (SELECT max(id) + 1 FROM d) AS id_span,
       (SELECT count(*) FROM d WHERE out_degree = 0) AS n_sinks,
       (SELECT count(*) FROM d WHERE in_degree = 0) AS n_sources,
       (SELECT max(in_degree) FROM d) AS max_in,
       (SELECT max(out_degree) FROM d) AS max_out,
       (SELECT count(*) FROM links) / (SELECT count(*) FROM d) AS avg_degree,
       (SELECT count(*) FROM links WHERE src = dst) AS n_loops,
       (SELECT count(*) FROM links) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM links)) AS n_repeats,
       (SELECT is_symmetric FROM ({SYMMETRY_CHECK_SQL})) AS is_symmetric
"""


def spmv(spark: SparkSession, table_dir: str) -> DataFrame:
    """The weighted link matrix times the vector ``x[i] = i``."""
    return P.spmv(read_links(spark, table_dir))


SPMV_SQL = f"""
SELECT v.id, COALESCE(sum(CAST(l.src AS DOUBLE) * CAST(l.weight AS DOUBLE)), 0.0) AS value
FROM {_VERTICES} v LEFT JOIN links l ON l.dst = v.id GROUP BY v.id
"""


def conductance(spark: SparkSession, table_dir: str) -> DataFrame:
    """How strongly the odd-id and even-id vertex sets are cut by the links."""
    return P.conductance(read_links(spark, table_dir))


CONDUCTANCE_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE ((src % 2) + 2) % 2 <> ((dst % 2) + 2) % 2) AS crossing,
         count(*) FILTER (WHERE ((src % 2) + 2) % 2 = 1) AS red,
         count(*) FILTER (WHERE ((src % 2) + 2) % 2 = 0) AS black
  FROM links)
SELECT crossing, red, black,
       CASE WHEN least(red, black) = 0 THEN NULL ELSE crossing / least(red, black) END AS conductance
FROM c
"""


def aggregate_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Heaviest in-link per vertex, counting only links from sources with two or more out-links.

    A worked use of the generic message step: state is each vertex's
    out-degree, the active set is the vertices with out-degree at least 2,
    the message is the link's weight and the combine is ``max``.
    """
    links = read_links(spark, table_dir)
    deg = P.out_degree(links)
    active = deg.filter(F.col("out_degree") >= 2).select("id")
    return _aggregate_messages(links.select("src", "dst", "weight"), deg,
                               F.col("weight").cast("double"), "max", active=active)


AGGREGATE_MESSAGES_SQL = """
WITH a AS (SELECT src AS id FROM links GROUP BY src HAVING count(*) >= 2)
SELECT dst AS id, max(CAST(weight AS DOUBLE)) AS value
FROM links WHERE src IN (SELECT id FROM a) GROUP BY dst
"""


def aggregate_vertices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sum of out-degrees over the vertices that have at least one in-link."""
    deg = P.vertex_degrees(read_links(spark, table_dir))
    active = deg.filter(F.col("in_degree") > 0).select("id")
    return _aggregate_vertices(deg, F.col("out_degree"), active=active)


AGGREGATE_VERTICES_SQL = """
SELECT CAST(sum(out_degree) AS BIGINT) AS value FROM (VERTEX_DEGREES) WHERE in_degree > 0
""".replace("VERTEX_DEGREES", VERTEX_DEGREES_SQL)
