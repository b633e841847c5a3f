"""Graph preparation: vertex sets, edge views and skew-aware edge layout.

A graph is a link table ``(src, dst[, eid][, weight])``; its vertex set is,
unless stated otherwise, every id seen as ``src`` or ``dst``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import repeatable_weight
from ..session import persist

# At most this many vertices are treated as hot sources.  Only vertices
# owning at least 1/HOT_LIMIT of all edges qualify, so the set can never
# exceed HOT_LIMIT rows and is safe to broadcast.
HOT_LIMIT = 4096
# Sources with fewer edges than this are never worth a separate path.
MIN_HOT_DEGREE = 100_000


def vertices_of(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ids seen as either end of a link, as ``(id)``.

    Both ends are read in one scan (``explode`` of a two-element array) and
    partially aggregated before the shuffle, so a hub id costs one row per
    task, not one per link.
    """
    return (edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("id"))
            .distinct())


def edges_dedup(edges: DataFrame) -> DataFrame:
    """One row per distinct directed ``(src, dst)`` pair; loops stay."""
    return edges.select("src", "dst").distinct()


def edges_reverse(edges: DataFrame) -> DataFrame:
    """Swap the ends of every link; other columns are kept unchanged."""
    cols = []
    for c in edges.columns:
        if c == "src":
            cols.append(F.col("dst").alias("src"))
        elif c == "dst":
            cols.append(F.col("src").alias("dst"))
        else:
            cols.append(F.col(c))
    return edges.select(*cols)


def edges_symmetrize(edges: DataFrame) -> DataFrame:
    """Each link and its reverse, nothing removed (a loop appears twice)."""
    return edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))))


def edges_symmetrize_simple(edges: DataFrame) -> DataFrame:
    """Both directions of every distinct unordered pair, without loops or repeats.

    The pair is normalized to ``(least, greatest)`` first and deduplicated
    with a partial aggregate, then expanded, so the output has exactly two
    rows per pair.
    """
    pairs = (edges.filter(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .distinct())
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))))


def edges_add_weight(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``new_weight``, a whole number 0..99 fixed by ``seed`` and ``eid``."""
    return edges.select("eid", "src", "dst", repeatable_weight(seed, "eid").alias("new_weight"))


@dataclass
class PreparedEdges:
    """Edges laid out once for many rounds of message passing.

    ``cold`` holds edges of ordinary sources, hash-partitioned by ``src`` and
    persisted, so each round shuffles only the (much smaller) vertex state to
    meet them.  ``hot`` holds the edges of the few sources that own a large
    share of all edges; their state rows are broadcast (``hot_ids`` is
    bounded by ``HOT_LIMIT``) and the hot edges never move.  A single source
    holding a third of all edges is therefore spread over every task that
    holds its edges instead of landing in one partition.
    """

    cold: DataFrame
    hot: DataFrame | None
    hot_ids: DataFrame | None

    def unpersist(self) -> None:
        self.cold.unpersist()
        if self.hot is not None:
            self.hot.unpersist()


def prepare_edges(edges: DataFrame, partitions: int | None = None,
                  hot_limit: int = HOT_LIMIT, min_hot_degree: int = MIN_HOT_DEGREE) -> PreparedEdges:
    """Split ``edges`` into hot-source and cold-source parts and persist them."""
    spark = edges.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("__deg"))
    total = edges.count()
    threshold = max(min_hot_degree, -(-total // hot_limit))
    hot_ids = degrees.filter(F.col("__deg") >= threshold).select("src")
    if hot_ids.isEmpty():
        cold = persist(edges.repartition(n_parts, "src"))
        cold.count()
        return PreparedEdges(cold=cold, hot=None, hot_ids=None)
    hot_ids = persist(F.broadcast(hot_ids))
    cold = persist(edges.join(F.broadcast(hot_ids), "src", "left_anti").repartition(n_parts, "src"))
    hot = persist(edges.join(F.broadcast(hot_ids), "src", "left_semi"))
    cold.count()
    hot.count()
    return PreparedEdges(cold=cold, hot=hot, hot_ids=hot_ids)
