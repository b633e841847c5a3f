"""Token counts and subword ids against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random

import pytest

from weftgraph.llm import subwords, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ODD = ["", " ", "\n\t ", "a" * 3000, "ab" * 2000 + " x " * 500, " " * 700 + "the" + " " * 170, "don't they'll x'''s !'s",
       "<|endoftext|>hi<|startoftext|>x", "<s></s><unk><0x41>", "É́ Σς İ ǅ ½ Ⅳ 日本語 🙂　x\x1cy\x85z", "▁▁a▁"]


def random_texts(count: int) -> list[str]:
    draw = random.Random(7)
    signs = "aaaabcdehinorst'' 012éßΣσ日한́🙂\x1c\x85\xa0\n\n\t  !?<|>._-AZ▁"
    return ["".join(draw.choice(signs) for _ in range(draw.randint(0, 60))) for _ in range(count)]


def test_token_counts_match_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        counter = token_counts.TextCounter(f.read())
    texts = ODD + random_texts(3000)
    wanted = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [counter.text(t) for t in texts] == wanted


@pytest.mark.parametrize("size", [1, 2, 5, 17])
def test_chunks_of_any_size_compose_to_the_same_count(size, monkeypatch):
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as f:
        counter = token_counts.TextCounter(f.read())
    texts = [t for t in ODD if len(t) < 100] + random_texts(200)
    whole = [counter.text(t) for t in texts]
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", size)
    assert [counter.text(t) for t in texts] == whole


def test_subwords_match_the_library_and_decode():
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), subwords.SubwordModel(*subwords.read_model(path))
    for text in ODD + random_texts(1500):
        ids = library.encode(text)
        assert model.encode(text) == ids
        assert model.decode(ids) == library.decode(ids)


def test_long_words_match_the_library():
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), subwords.SubwordModel(*subwords.read_model(path))
    draw = random.Random(3)
    for signs, size in [("abcdefghijklmnopqrstuvwxyz", 300_000), ("etaoins", 40_000), ("ab", 20_000), ("é日ab🙂", 5_000)]:
        word = "".join(draw.choices(signs, k=size))
        assert model.encode(f"a {word} b") == library.encode(f"a {word} b")


def test_words_merged_by_places_equal_those_merged_together(monkeypatch):
    model = subwords.SubwordModel(*subwords.read_model(os.path.join(FOLDER, "piece_bpe_32k.model")))
    texts = [t for t in ODD + random_texts(1000) if t]
    together = [model.encode(t) for t in texts]
    monkeypatch.setattr(subwords, "LONG_WORD", 1)
    assert [model.encode(t) for t in texts] == together


def test_rows_with_nulls_repeats_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, None, "q"), (2, "", "q"), (3, "the cat", None), (3, "the cat", "q")],
                                 "doc_id long, text string, n_tokens string")
    counted = token_counts.count_tokens(rows, os.path.join(FOLDER, "word_bpe_49k.json")).collect()
    assert sorted(map(tuple, counted)) == [(1, 0, 0, False), (2, 0, 0, False), (3, 7, 2, False), (3, 7, 2, False)]
    encoded = subwords.encode_texts(rows, os.path.join(FOLDER, "piece_bpe_32k.model")).collect()
    assert sorted((r.doc_id, r.n_tokens, r.decoded) for r in encoded) == [
        (1, 0, ""), (2, 0, ""), (3, 2, "the cat"), (3, 2, "the cat")]
    assert token_counts.count_tokens(rows.limit(0), os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0
