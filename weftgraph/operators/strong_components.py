"""Strongly connected components by colouring along links and searching back.

Every vertex takes the smallest code that reaches it.  A vertex that keeps its own
code is a root, and whoever reaches the root inside its colour is in its component.
Links between colours can't lie on a cycle, so each round drops them together with
the components found.  Codes are hashes of the ids: in that random order a long chain
of single vertices falls apart in about log n rounds instead of one vertex a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path, stored
from .graph import prepare_edges, vertices_of
from .traversal import hops_from, min_label_propagation


def _on_possible_cycles(links: DataFrame) -> DataFrame:
    """Links whose source has a link in and whose target has a link out."""
    return (links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))


def strong_components(edges: DataFrame) -> DataFrame:
    """``(id, component, size)``: groups of vertices that reach each other, named by their smallest id."""
    spark = edges.sparkSession
    # the hash of one 64-bit number is a permutation, so codes are as unique as ids
    codes = cut_lineage(vertices_of(edges).select("id", F.xxhash64("id").alias("code")))
    links = (edges.where("src <> dst").select(F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst"))
             .distinct())
    path, turn = scratch_path(spark, "strong-components"), 0
    spark.createDataFrame([], "code long, root long").write.parquet(f"{path}/turn=0")
    while not (links := stored(_on_possible_cycles(links), "cycle-links")).isEmpty():
        turn += 1
        prepared = prepare_edges(links)
        colours = min_label_propagation(prepared, vertices_of(links))
        prepared.unpersist()
        inside = stored(links.join(colours.select(F.col("id").alias("src"), F.col("label").alias("root")), "src")
                        .join(colours.select(F.col("id").alias("dst"), F.col("label").alias("root")), ["dst", "root"])
                        .select("src", "dst"), "colour-links")
        back = hops_from(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")),
                         colours.where("id = label").select("id"))
        (colours.join(back, "id", "left_semi").select(F.col("id").alias("code"), F.col("label").alias("root"))
         .write.parquet(f"{path}/turn={turn}"))
        done = spark.read.schema("code long").parquet(f"{path}/turn={turn}")
        links = (inside.join(done.withColumnRenamed("code", "src"), "src", "left_anti")
                 .join(done.withColumnRenamed("code", "dst"), "dst", "left_anti"))
    found = spark.read.schema("code long, root long, turn int").parquet(path).select("code", "root")
    members = cut_lineage(codes.join(found, "code", "left").select("id", F.coalesce("root", "code").alias("root")))
    groups = members.groupBy("root").agg(F.min("id").alias("component"), F.count("id").alias("size"))
    return members.join(groups, "root").select("id", "component", "size")
