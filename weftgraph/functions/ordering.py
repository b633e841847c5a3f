"""Dense zero-based positions in a total order, computed without a global sort.

Numbering rows ``0..n-1`` in file order is needed whenever order is data:
edge ids of loaded text files, the load order of vertex files, the position
of an arc.  A ``row_number()`` over an unpartitioned window would pull every
row into one task.  Instead the order is cut into blocks of at most
``block_size`` consecutive rows; the per-block counts (one row per block) get
a running sum, and each row adds its rank inside its block to its block's
offset.  The only single-task step works on the block counts, which are
``rows / block_size`` in number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def dense_position(df: DataFrame, prefix: Sequence[str], seq: str, name: str = "pos",
                   block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: the zero-based position of each row ordered by ``prefix`` then ``seq``.

    ``seq`` must be a numeric column that is unique within each ``prefix``
    group (a line number or a row index inside a file), so that every block
    ``(prefix, seq div block_size)`` holds a contiguous run of rows.
    """
    blk = "__blk"
    keyed = df.withColumn(blk, F.floor(F.col(seq) / F.lit(block_size)))
    keys = list(prefix) + [blk]
    order = [F.col(k).asc_nulls_first() for k in keys]
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off",
        F.coalesce(F.sum("__n").over(Window.orderBy(*order)
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__n")
    within = Window.partitionBy(*keys).orderBy(F.col(seq).asc())
    return (keyed.join(offsets, on=keys, how="inner")
            .withColumn(name, (F.col("__off") + F.row_number().over(within) - 1).cast("long"))
            .drop("__off", blk))


def with_stored_order(df: DataFrame, file_col: str = "_file", row_col: str = "_row") -> DataFrame:
    """Attach each Parquet row's file path and row index inside that file.

    Must be applied directly to a ``spark.read.parquet`` result; the pair
    gives the stored order "files by name, then row position" without
    depending on how Spark splits the files.
    """
    return (df.withColumn(file_col, F.col("_metadata.file_path"))
            .withColumn(row_col, F.col("_metadata.row_index")))
