"""The corpus pipeline, stage by stage, on small made-up documents."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
import sentencepiece

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark):
    # All texts are made up; "zorgle" and "blixt" stand for abuse.
    draw, path = random.Random(2), tempfile.mkdtemp(prefix="run-pipeline-", dir="/tmp")
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(120)]
    toxic = [" ".join(draw.choices(words, k=30) + ["zorgle", "blixt"] * 5 + draw.choices(words, k=30)) for _ in range(60)]
    rows = texts + toxic + texts[:5] + [t.rsplit(" ", 1)[0] + " changed" for t in texts[5:10]]
    spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(rows)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(120 <= i < 180)) for i in range(180)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_once_and_encode_them(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == set(range(120)) | set(range(180, 190))
    assert left[1] == left[0] - set(range(5))  # of equal texts the largest id stays
    assert left[2] == left[1] - set(range(185, 190))  # of near copies the smallest
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in encoded} <= left[2]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in encoded[:40]:
        ids = library.encode(texts[r.doc_id])
        assert (r.ids, r.decoded) == (",".join(map(str, ids)), library.decode(ids))
