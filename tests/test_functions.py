"""Hash, tokenizer and ordering expressions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from weftgraph.functions.ordering import dense_position
from weftgraph.functions.tokens import non_word_pieces, single_space_tokens, whitespace_words


def test_tokenizers(spark):
    rows = [("  Hello, w\u00f6rld_1 \u3000x ",), ("",), ("a\tb\fc\r",)]
    df = spark.createDataFrame(rows, "line string")
    ws = [r[0] for r in df.select(whitespace_words("line")).collect()]
    assert ws[0] == ["Hello,", "w\u00f6rld_1", "\u3000x"]
    assert ws[1] == [] and ws[2] == ["a", "b", "c"]
    nw = [r[0] for r in df.select(non_word_pieces("line")).collect()]
    assert nw[0] == ["", "Hello", "w\u00f6rld_1", "x", ""]
    assert nw[1] == [""]
    sp = [r[0] for r in df.select(single_space_tokens("line")).collect()]
    assert sp[0][:3] == ["", "", "Hello,"] and sp[1] == [""]


def test_dense_position_matches_sorted_order(spark):
    rnd = random.Random(3)
    rows = [(f"f{rnd.randint(0, 4)}", rnd.randint(1, 10_000)) for _ in range(500)]
    rows = list({r: None for r in rows})
    df = spark.createDataFrame(rows, "file string, line bigint")
    got = dense_position(df, ["file"], "line", block_size=16).select("file", "line", "pos").collect()
    expected = {r: i for i, r in enumerate(sorted(rows))}
    assert {(r.file, r.line): r.pos for r in got} == expected
