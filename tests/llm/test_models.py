"""Classifiers, the class model, vector search and page text on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from weftgraph.llm import class_model, nearest_vectors, quality, queries, toxicity
from weftgraph.llm.tables import fold


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: toxic ones hold an invented insult, poor ones shout."""
    draw = random.Random(1)
    words, docs, labels = [f"{a}{b}er" for a in "bdfgklm" for b in "aeiou"], [], []
    for i in range(600):
        toxic, poor = i % 4 == 0, i % 3 == 0
        text = draw.choices(words, k=draw.randint(5, 60))
        if toxic:
            text.insert(draw.randrange(len(text)), "zorgwit")
        docs.append((i, " ".join(text).upper() if poor else " ".join(text), 0.0))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(1000, None, 0.0), (1001, "", 0.0), (1001, "", 0.0)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score double"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize(("score", "label"), [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_held_out_documents_are_told_apart(labelled, score, label):
    docs, labels = labelled
    found = score(docs, docs, labels).collect()
    truth = {r.doc_id: r[label] for r in labels.collect()}
    assert len(found) == 603 and all(0 <= r.score <= 1 for r in found)
    held = {r.doc_id for r in labels.where(toxicity.held_out()).collect()}
    right = [(r.score >= 0.5) == truth[r.doc_id] for r in found if r.doc_id in held]
    assert sum(right) >= 0.95 * len(right)


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality.score_quality])
def test_scores_without_labels(labelled, score):
    docs, labels = labelled
    assert {r.score for r in score(docs, docs, labels.limit(0)).collect()} <= {0.0, 0.5}


def test_class_model_counts_and_sums(spark):
    texts = ["the Cat sat", "the dog sat", "A cat ran", None, "", "the zebra\x1cran\xa0off", "the cat sat", "the cat sat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = [i for i in range(len(texts)) if i not in (5,)]
    rows = {r.doc_id: r for r in class_model.score_texts(docs, F.col("doc_id") != 5).collect()}
    words = [[w.decode() for w in (t or "").encode().lower().split()] + [""] for t in texts]
    counts: dict = {}
    for i in learned:
        for w in words[i]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, own in enumerate(words):
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(own), total)
        assert rows[i].n_known == sum(w in counts for w in own)
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0
    assert class_model.score_texts(docs, F.lit(False)).where("n_known > 0").count() == 0


def test_rare_words_with_one_ending_have_classes_of_their_own(spark):
    common = " ".join(f"w{i}" for i in range(900))
    texts = [common] * 12 + [f"the n{i % 20} may v{i % 20}" for i in range(2000)]
    texts += [f"the house{i}xx may go{i}xx" for i in range(10) for _ in range(8)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, "the house1xx may go2xx"), (-2, "the go2xx may house1xx")],
                                 "doc_id long, text string")
    scores = {r.doc_id: r.score for r in class_model.score_texts(docs, F.col("doc_id") >= 0).where("doc_id < 0").collect()}
    assert scores[-1] > scores[-2] + 1


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((9, 9))
    pairs[1:5, 5:] = pairs[5:, 1:5] = 10
    of = class_model.exchange_classes(pairs, classes=3)
    assert len(set(of[1:5])) == len(set(of[5:])) == 1 and of[1] != of[5]


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "SHARD", 40)
    draw = np.random.default_rng(2)
    vectors = draw.integers(-9, 9, (150, 6)).astype(float)
    vectors[20:60] = vectors[19]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    vectors, ids = np.r_[vectors, [[1, 0, 0, 0, 0, 0]]], [*range(150), 203]
    wanted = set()
    for q in range(0, 150, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        wanted |= {(q, n, ids[i], int(scores[i])) for n, i in enumerate(best, 1)}
    found = nearest_vectors.top_products(frame, frame.where("vec_id % 10 = 0 AND vec_id < 150"), 5).collect()
    assert set(map(tuple, found)) == wanted
    assert nearest_vectors.top_products(frame.limit(0), frame, 5).count() == 0


def test_vectors_with_nan_or_infinity_are_not_searched(spark, tmp_path):
    rows = [(i, [1.0, i / 64]) for i in range(8)] + [
        (50, [float("nan"), 9.0]), (51, [float("inf"), 1.0]), (52, [float("-inf"), 1.0]), (53, [None, 9.0]), (54, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.nearest_embeddings(spark, str(tmp_path)).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == {(0, n, n) for n in range(1, 6)}


PAGES = [
    ('<body><nav><a href=x>Home</a></nav><article><h1>T &amp; x</h1><p>a <b>b</b><br>c<p>d&nbsp; e<div class="comments">no</div>'
     "</article><footer>f</footer>", "T & x\na b c\nd e"),
    ("<div id=content>k<form>f</form><p hidden>z</p><ul><li>one<li>two</ul></div><script>'<p>'</script>", "k\none\ntwo"),
    (None, ""), ("", ""), ("<script>never closed", "")]


def test_folds_follow_the_crc_of_the_id(spark):
    import zlib

    assert all(r.f == zlib.crc32(str(r.id).encode()) % 5 for r in spark.range(50).withColumn("f", fold("id", 5)).collect())
