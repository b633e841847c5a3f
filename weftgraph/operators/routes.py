"""Shortest routes over weighted links, by rounds that send on improved lengths only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path

FOUND = "id long, best struct<distance: double, hops: long>"


def shortest_routes(arcs: DataFrame, start: int) -> DataFrame:
    """``(id, distance, hops, previous)`` for ``start`` and every vertex that a route from it reaches.

    ``arcs`` holds ``(src, dst, weight)``; arcs without a weight or with a negative one are closed.
    ``hops`` is the fewest arcs on any shortest route, and ``previous`` the smallest vertex before
    ``id`` on such a route; the start is its own.  Every round appends the vertices whose length
    fell to one folder, so earlier rounds are only read.
    """
    spark = arcs.sparkSession
    arcs = cut_lineage(arcs.where((F.col("weight") >= 0) & (F.col("src") != F.col("dst")))
                       .groupBy("src", "dst").agg(F.min("weight").alias("weight")))
    path, turn = scratch_path(spark, "routes"), 0
    first = F.struct(F.lit(0.0).alias("distance"), F.lit(0).cast("long").alias("hops"))
    spark.range(start, start + 1).select("id", first.alias("best")).write.parquet(f"{path}/turn=0")
    while not (front := spark.read.schema(FOUND).parquet(f"{path}/turn={turn}")).isEmpty():
        known = spark.read.schema(FOUND + ", turn int").parquet(path).groupBy("id").agg(F.min("best").alias("known"))
        offers = _steps(front, arcs).groupBy("id").agg(F.min("best").alias("best"))
        turn += 1
        (offers.join(known, "id", "left").where(F.col("known").isNull() | (F.col("best") < F.col("known")))
         .select("id", "best").write.parquet(f"{path}/turn={turn}"))
    found = cut_lineage(spark.read.schema(FOUND + ", turn int").parquet(path)
                        .groupBy("id").agg(F.min("best").alias("best")))
    before = _steps(found, arcs).join(found, ["id", "best"]).groupBy("id").agg(F.min("src").alias("previous"))
    return found.join(before, "id", "left").select(
        "id", "best.distance", "best.hops",
        F.when(F.col("id") == start, F.col("id")).otherwise(F.col("previous")).alias("previous"))


def _steps(reached: DataFrame, arcs: DataFrame) -> DataFrame:
    """``(src, id, best)``: every open arc out of the reached vertices with the route it offers."""
    onward = F.struct((F.col("best.distance") + F.col("weight")).alias("distance"),
                      (F.col("best.hops") + 1).alias("hops"))
    return (reached.withColumnRenamed("id", "src").join(arcs, "src")
            .select("src", F.col("dst").alias("id"), onward.alias("best")))
