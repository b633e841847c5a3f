"""The words that the spelling job counts, against plain Python over the same documents."""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

from weftgraph.llm import queries


def test_words_and_their_counts(spark, data_root):
    folder, counts = f"{data_root}/sf0.001", Counter()
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{row.doc_id}:{run}".encode())
            counts[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    expected = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert {r.word: r.n for r in queries.spelling_variants(spark, folder).collect()} == expected
