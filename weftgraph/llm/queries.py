"""The operators applied to the tables of a data folder: jobs that take ``(spark, folder)``."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (class_model, exact_copies, near_copies, nearest_vectors, quality, secrets, source_mix,
               spelling, subwords, token_counts, toxicity, whitening)
from .tables import fold, plain_text, read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens is every document, and which exceed a context of 2,048?"""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    rows = subwords.encode_texts(read_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold the same text, and which one of each group stays?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return exact_copies.group_copies(docs).select("doc_id", "copies.*")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by quantised inner product, of every fiftieth vector."""
    # Rounding down turns NaN and infinity into whole numbers, so such vectors are dropped before it.
    rows = read_table(spark, folder, "embeddings").where(nearest_vectors.finite("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return nearest_vectors.top_products(rows, rows.where(F.col("vec_id") % 50 == 0), 5)


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near-duplicates, and which one of each group stays?"""
    return near_copies.near_copies(read_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document does a mix with source weights 5, 2, 1 take?"""
    return source_mix.mix_sources(read_table(spark, folder, "documents"), [5, 2, 1]).select(
        "doc_id", "size", "source_size", "target", "taken")


def _verdicts(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document toxic?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _verdicts(toxicity.score_toxicity(docs, docs, read_table(spark, folder, "labels")), 0.5)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document of good quality?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _verdicts(quality.score_quality(docs, docs, read_table(spark, folder, "labels")), 0.3)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document's text, from single words and from word classes?"""
    held_out = fold("doc_id", 7) == 2
    scored = class_model.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first sixteen whitened components of every embedding, in steps of 1/64.

    Vectors take no part if they are null or hold an entry that is null, not finite or
    too large for exact sums.
    """
    fits = F.forall("embedding", lambda c: F.abs(c.cast("double")) < whitening.LARGEST)
    rows = read_table(spark, folder, "embeddings").where(nearest_vectors.finite("embedding") & fits).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("vector"))
    return whitening.whiten(rows, 16).withColumn("deviation", F.col("deviation").cast("long"))


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each document hold passwords, keys and the names and addresses that belong to them?"""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["sure"])), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of seven letters or more are variants of a far more frequent one?

    One run of letters in 31, told by a checksum, first loses a letter, so that every
    corpus holds misspellings with a known origin.
    """
    runs = read_table(spark, folder, "documents").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
        F.explode(F.regexp_extract_all(plain_text(), F.lit(r"[A-Za-z\u00C0-\u00FF]{7,}"), F.lit(0))).alias("run"))
    lowered = runs.select("id", F.translate("run", ascii_uppercase, ascii_lowercase).alias("run"))
    drawn = lowered.select("run", F.crc32(F.concat_ws(":", "id", "run").cast("binary")).alias("h"))
    at = F.expr("int(h % length(run))")
    gapped = F.concat(F.left("run", at), F.substring("run", at + 2, F.length("run")))
    words = drawn.select(F.when(F.col("h") % 31 == 0, gapped).otherwise(F.col("run")).alias("word"))
    return spelling.group_variants(words.where(F.length("word") >= 7).groupBy("word").agg(F.count("word").alias("n"))
                                   .where("n >= 2"))
