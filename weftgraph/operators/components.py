"""Connected components in about log n rounds by alternating star steps.

A round links every vertex's larger neighbours to the smallest vertex around it
(large star), then does the same for its smaller neighbours (small star).  Trees
flatten into stars centred on the smallest id of their component, so deep graphs
take few rounds.  Both steps are one partially aggregated minimum and one join,
whose hot keys Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import discard, stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """``(v, m)``: v points to m, the smallest vertex around their shared neighbour."""
    if large:
        near = links.select(F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("w")),
                                             F.struct(F.col("m").alias("u"), F.col("v").alias("w")))))
    else:
        near = links.select(F.col("v").alias("u"), F.col("m").alias("w"))
    least = near.groupBy("u").agg(F.least("u", F.min("w")).alias("m"))
    if large:
        moved = near.where(F.col("w") > F.col("u")).join(least, "u").select(F.col("w").alias("v"), "m")
    else:
        moved = (near.join(least, "u").select(F.col("w").alias("v"), "m")
                 .unionAll(least.select(F.col("u").alias("v"), "m")))
    return moved.where(F.col("v") != F.col("m")).distinct()


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, component)`` for every vertex that an edge joins to a smaller one of its component.

    ``component`` is the smallest id of the weak component.  Smallest ids
    themselves, and vertices with loops only, have no row.
    """
    links = stored(edges.where(F.col(src) != F.col(dst))
                   .select(F.greatest(src, dst).alias("v"), F.least(src, dst).alias("m")).distinct(), "components")
    mark = F.struct(F.count("v"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)")))
    before = None
    while (now := links.agg(mark).first()[0]) != before:
        before = now
        joined = stored(_star(_star(links, True), False), "components")
        discard(links)
        links = joined
    return links.select(F.col("v").alias("id"), F.col("m").alias("component"))
