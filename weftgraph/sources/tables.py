"""Reading the named Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` file or directory per table.
Every query takes such a folder as an argument; nothing here names a
particular location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``table_dir``."""
    return spark.read.parquet(table_path(table_dir, name))


def read_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """The directed link graph: ``eid, src, dst, weight``."""
    return read_table(spark, table_dir, "links")
