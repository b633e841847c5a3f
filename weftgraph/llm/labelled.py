"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import fold, plain_text

FOLDS, HELD_OUT = 5, 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, text, label, fold)`` of at most ``rows`` labelled documents outside the held-out fold.

    The documents with the smallest hashed ids are taken, so reruns agree.  Labels
    other than 0 and 1, and null ids, are left out.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"),
                            fold(id_col, FOLDS).alias("fold"))
              .where(F.col("fold") != HELD_OUT).where(F.col("label").isin(0, 1)).dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(id_col).alias("id"), plain_text(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id")  # ``rows`` bounds the size of the broadcast side
