"""Sinks and round trips: results as delimited text, graphs as Parquet.

Text sinks always carry the vertex id on every line, so a result folder can
be split into any number of files and still be read back correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import vertices_of


def write_tab_text(df: DataFrame, path: str, key: str, value: str, sep: str = "\t") -> None:
    """Write ``key<sep>value`` lines to a text folder, one line per row."""
    (df.select(F.concat_ws(sep, F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
     .write.mode("overwrite").text(path))


def read_tab_text(spark: SparkSession, path: str, key: str, value: str, key_type: str = "bigint",
                  value_type: str = "bigint", sep: str = "\t") -> DataFrame:
    """Parse a folder written by ``write_tab_text`` back into typed columns."""
    parts = F.split(F.col("value"), sep, 2)
    return (spark.read.text(path)
            .select(parts.getItem(0).cast(key_type).alias(key), parts.getItem(1).cast(value_type).alias(value)))


def write_csv(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write a result as headerless delimited text."""
    df.write.mode("overwrite").option("sep", sep).option("header", "false").csv(path)


def write_summary_text(summary: DataFrame, path: str) -> None:
    """Write a one-row summary as ``name<TAB>value`` lines."""
    cols = summary.columns
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in cols])
    (summary.select(F.inline(pairs))
     .select(F.concat_ws("\t", "k", F.coalesce("v", F.lit(""))).alias("value"))
     .coalesce(1).write.mode("overwrite").text(path))


def store_graph(edges: DataFrame, path: str) -> None:
    """Store links and their vertex set as Parquet under ``path``."""
    edges.write.mode("overwrite").parquet(f"{path}/links")
    vertices_of(edges).write.mode("overwrite").parquet(f"{path}/vertices")


def load_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Reload ``(links, vertices)`` stored by ``store_graph``."""
    return spark.read.parquet(f"{path}/links"), spark.read.parquet(f"{path}/vertices")
