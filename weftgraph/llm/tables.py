"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """The fold 0..folds-1 of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def plain_text(column: str = "text") -> Column:
    """The text with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
