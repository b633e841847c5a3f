"""From raw documents to encoded training text, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; the next stage
gets what it wrote.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weftgraph.llm import exact_copies, near_copies, source_mix, subwords, toxicity
from weftgraph.llm.tables import read_table
from weftgraph.session import stored

#: Weights that sources take in turn, in code-point order.
SOURCE_WEIGHTS = [5, 2, 1]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't read as toxic."""
    scored = toxicity.score_toxicity(docs, docs, read_table(spark, folder, "labels"), score_col="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.repeat_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document copy, with the text that they decode to."""
    return subwords.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each on the table that the one before it wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
