"""Graph profiling: degrees, counts, sinks and sources, symmetry, adjacency.

Every operator here is one or two aggregation passes over the link table.
Degrees come from a single scan that emits both ends of each link and
aggregates partially before shuffling, so hub vertices never concentrate raw
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import vertices_of


def out_degree(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` for every id that is the source of a link."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def top_out_degree(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest out-degrees, ties by smaller id (a top-k, not a full sort)."""
    return (out_degree(edges)
            .orderBy(F.col("out_degree").desc(), F.col("id").asc())
            .limit(k))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree)`` for every id seen as either end, zeros included."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))))
    return ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                  F.sum("o").cast("long").alias("out_degree"))


def graph_info(edges: DataFrame) -> DataFrame:
    """One row: distinct vertex count, link count and largest id plus one."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(F.count_distinct("id").alias("n_vertices"),
                    (F.count(F.lit(1)) / 2).cast("long").alias("n_edges"),
                    (F.max("id") + 1).alias("id_span"))


def _share(edges: DataFrame, degree_col: str) -> DataFrame:
    """Vertices whose ``degree_col`` is 0, with their number and share of all vertices."""
    deg = vertex_degrees(edges)
    stats = deg.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col(degree_col) == 0).alias("total")).first()
    n, total = stats["n"], stats["total"]
    pct = 100.0 * total / n if n else None
    return (deg.filter(F.col(degree_col) == 0)
            .select("id", F.lit(total).cast("long").alias("total"),
                    F.lit(pct).cast("double").alias("pct")))


def no_out_edges(edges: DataFrame) -> DataFrame:
    """Sinks (never a source) with their number and percentage of all vertices."""
    return _share(edges, "out_degree")


def no_in_edges(edges: DataFrame) -> DataFrame:
    """Vertices no link points to, with their number and percentage of all vertices."""
    return _share(edges, "in_degree")


def edge_stats(edges: DataFrame) -> DataFrame:
    """Two rows (in, out): total, mean, min and max degree over all vertices."""
    deg = vertex_degrees(edges)
    summary = deg.agg(
        F.sum("in_degree").alias("ti"), F.avg("in_degree").alias("ai"),
        F.min("in_degree").alias("mi"), F.max("in_degree").alias("xi"),
        F.sum("out_degree").alias("to"), F.avg("out_degree").alias("ao"),
        F.min("out_degree").alias("mo"), F.max("out_degree").alias("xo"))
    return summary.select(F.inline(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("ti").cast("long").alias("total"),
                 F.col("ai").alias("avg"), F.col("mi").cast("long").alias("min"),
                 F.col("xi").cast("long").alias("max")),
        F.struct(F.lit("out").alias("direction"), F.col("to").cast("long").alias("total"),
                 F.col("ao").alias("avg"), F.col("mo").cast("long").alias("min"),
                 F.col("xo").cast("long").alias("max")))))


def unmatched_pairs(edges: DataFrame) -> DataFrame:
    """Distinct directed pairs whose reverse pair is absent, as ``(lo, hi, dirs)``.

    Each link is folded onto its unordered pair with a direction bit (1 for
    ``src < dst``, 2 for ``src > dst``, 3 for a loop); a pair is matched when
    both bits are present.  One aggregation, no self-join.
    """
    bits = (F.when(F.col("src") < F.col("dst"), F.lit(1))
            .when(F.col("src") > F.col("dst"), F.lit(2)).otherwise(F.lit(3)))
    folded = edges.select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"),
                          bits.alias("b"))
    return (folded.groupBy("lo", "hi").agg(F.bit_or("b").alias("dirs"))
            .filter(F.col("dirs") != 3))


def symmetry_check(edges: DataFrame) -> DataFrame:
    """One row: whether every distinct pair has its reverse, and how many do not."""
    return (unmatched_pairs(edges)
            .agg(F.count(F.lit(1)).alias("n_unmatched"))
            .select((F.col("n_unmatched") == 0).alias("is_symmetric"), "n_unmatched"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(id, out_ids, in_ids)``: sorted neighbor lists with one entry per link.

    The lists are the output itself, so a hub's row is as long as its degree;
    ``collect_list`` merges partial lists built on each task.
    """
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("o"), F.lit(None).cast("long").alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(None).cast("long").alias("o"), F.col("src").alias("i")))))
    return ends.groupBy("id").agg(F.sort_array(F.collect_list("o")).alias("out_ids"),
                                  F.sort_array(F.collect_list("i")).alias("in_ids"))


def graph_profile(edges: DataFrame) -> DataFrame:
    """One summary row of counts, sinks, sources, degree extremes, loops, repeats and symmetry.

    Three aggregation jobs over the links (degrees, distinct pairs, the link
    scan itself); only their scalar results meet on the driver.
    """
    spark = edges.sparkSession
    deg = vertex_degrees(edges).agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.sum(F.when(F.col("out_degree") == 0, 1).otherwise(0)).cast("long").alias("n_sinks"),
        F.sum(F.when(F.col("in_degree") == 0, 1).otherwise(0)).cast("long").alias("n_sources"),
        F.max("in_degree").alias("max_in"), F.max("out_degree").alias("max_out"),
        (F.max("id") + 1).alias("id_span")).first()
    scan = edges.agg(F.count(F.lit(1)).alias("n_edges"),
                     F.sum(F.when(F.col("src") == F.col("dst"), 1).otherwise(0)).cast("long")
                     .alias("n_loops")).first()
    pairs = edges.select("src", "dst").distinct().count()
    unmatched = unmatched_pairs(edges).count()
    n_v = deg["n_vertices"]
    n_e = scan["n_edges"]
    row = (n_v, n_e, deg["id_span"], deg["n_sinks"] or 0, deg["n_sources"] or 0,
           deg["max_in"], deg["max_out"], (n_e / n_v) if n_v else None,
           scan["n_loops"] or 0, n_e - pairs, unmatched == 0)
    schema = ("n_vertices bigint, n_edges bigint, id_span bigint, n_sinks bigint, n_sources bigint, "
              "max_in bigint, max_out bigint, avg_degree double, n_loops bigint, n_repeats bigint, "
              "is_symmetric boolean")
    return spark.createDataFrame([row], schema)


def spmv(edges: DataFrame, x: DataFrame | None = None) -> DataFrame:
    """``y[v] = sum over links u->v of x[u] * weight``; 0 without in-links.

    ``x`` is ``(id, x)``; by default ``x[i] = i``, which needs no join at all.
    Links with a null weight contribute nothing.
    """
    if x is None:
        contrib = edges.select(F.col("dst").alias("id"),
                               (F.col("src").cast("double") * F.col("weight").cast("double")).alias("p"))
    else:
        contrib = (edges.join(x.select(F.col("id").alias("src"), F.col("x")), "src", "left")
                   .select(F.col("dst").alias("id"),
                           (F.col("x").cast("double") * F.col("weight").cast("double")).alias("p")))
    sums = contrib.groupBy("id").agg(F.sum("p").alias("s"))
    return (vertices_of(edges).join(sums, "id", "left")
            .select("id", F.coalesce(F.col("s"), F.lit(0.0)).alias("value")))


def conductance(edges: DataFrame, side=None) -> DataFrame:
    """One row: crossing links, links of each side, and crossing / smaller side.

    ``side`` is a boolean column expression on an id column name; by default
    a vertex is red when its id is odd.  A link takes its source's side.
    """
    def red(c: str):
        return side(F.col(c)) if side is not None else (F.pmod(F.col(c), F.lit(2)) == 1)

    agg = edges.agg(
        F.count_if(red("src") != red("dst")).alias("crossing"),
        F.count_if(red("src")).alias("red"),
        F.count_if(~red("src")).alias("black"))
    return agg.select("crossing", "red", "black",
                      F.try_divide(F.col("crossing").cast("double"),
                                   F.nullif(F.least("red", "black"), F.lit(0)).cast("double"))
                      .alias("conductance"))
