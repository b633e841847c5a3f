"""Copies, near-copies and source mixing against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from weftgraph.llm import exact_copies, near_copies, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def rows_of(texts, source=lambda i: f"s{i % 3}"):
    return [(i, t, "en", source(i), None, "x") for i, t in enumerate(texts)]


def made_up_texts() -> list:
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(20, 90))) for _ in range(20)]
    for base in texts[:6]:  # near-copies: one or two words changed
        for _ in range(5):
            changed = base.split()
            for _ in range(draw.randint(1, 2)):
                changed[draw.randrange(len(changed))] = draw.choice(words)
            texts.append(" ".join(changed))
    return texts + texts[:4] + [None, "", " \n", "one two", "one two", "one"]


@pytest.mark.parametrize("table_bytes", [2000, 1 << 20])
def test_exact_copies_with_tables_that_overflow(spark, table_bytes):
    texts = made_up_texts()
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    groups: dict = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    found = exact_copies.group_copies(docs, table_bytes=table_bytes).select("doc_id", "copies.*").collect()
    assert len(found) == len(texts)
    for r in found:
        same = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = spark.createDataFrame(rows_of(["a", "b", "a", None, ""]) + rows_of(["a"]), SCHEMA)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.n_chars, r.kept) for r in kept.collect()) == [
        (1, "b", None, "x"), (2, "a", None, "x"), (4, "", None, "x")]
    assert exact_copies.drop_copies(docs.limit(0)).count() == 0


def test_near_copies_match_all_pairs(spark):
    texts = made_up_texts()
    runs = []
    for t in texts:
        w = (t or "").split()
        runs.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else None)
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if runs[a] and runs[b] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    found = near_copies.near_copies(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == {
        (i, k, label.count(k), i == k) for i, k in enumerate(label)}


def test_copies_similar_only_to_their_original_form_one_class(spark):
    original = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(200):  # four changed words each, no two copies at the same four places
        copy = list(original)
        for n, at in enumerate((i, i // 15, i + i // 15, i + 2 * (i // 15))):
            copy[4 + 48 * n + at % 15 * 3] = f"x{i}-{n}"
        texts.append(" ".join(copy))
    texts.insert(100, " ".join(original))
    found = near_copies.near_copies(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(0, 201)}


def test_similar_pairs_are_found_among_texts_that_share_a_passage(spark):
    passage = " ".join(f"p{i}" for i in range(176))
    texts = []
    for i in range(400):  # the texts of a pair are 0.81 similar, all others 0.77
        texts += [" ".join([passage, *(f"s{i}-{n}" for n in range(4)), *(f"{side}{i}-{n}" for n in range(21))])
                  for side in "ab"]
    found = near_copies.near_copies(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {(i, i - i % 2, 2) for i in range(800)}


def test_signatures_agree_as_often_as_weighted_sets_are_similar():
    items = near_copies.mix(np.arange(1, 201, dtype=np.uint64))
    weights = np.r_[np.full(200, 2.5), np.full(200, 1.5)]
    a, b = near_copies.dart_signatures(np.r_[items, items], np.repeat([0, 1], 200), weights, 2, 8000)
    assert abs((a == b).mean() - 0.6) < 0.03


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(5)
    texts = ["w " * int(draw.paretovariate(1.2) * 20) for _ in range(1500)] + [None, ""]
    docs = spark.createDataFrame(rows_of(texts, lambda i: [None, "a", "b", "c", "a"][i % 5]), SCHEMA)
    mix = source_mix.mix_sources(docs, [5, 2, 1])
    rows = sorted(mix.select("doc_id", "size", "source_size", "target", "copies", "taken").collect())
    assert rows == sorted(source_mix.mix_sources(docs, [5, 2, 1]).collect())
    assert all(0 <= r.copies <= 3 and r.taken == r.copies * r["size"] for r in rows)
    targets = {r.source_size: r.target for r in rows}
    for size, target in targets.items():
        own = [r for r in rows if r.source_size == size]
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own)
    assert abs(sum(targets.values()) - sum(r["size"] for r in rows)) < 1


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 990)], "source string, source_size long")
    found = {r.source: r.target for r in source_mix.source_targets(sizes, [5, 2, 1], 3).collect()}
    assert found["a"] == 30 and found["b"] == pytest.approx(2970 * 2 / 8) and found[None] == pytest.approx(2970 * 5 / 8)


def test_repeated_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(rows_of(["w " * 30] * 40 + [None]), SCHEMA)
    repeated = source_mix.repeat_documents(docs, [5, 2, 1])
    assert repeated.columns == docs.columns
    assert source_mix.repeat_documents(docs.limit(0), [5, 2, 1]).count() == 0


def test_rows_without_an_id_stand_behind_all_others(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b"), (None, "b"), (5, None)], "doc_id long, text string")
    found = exact_copies.group_copies(docs).select("doc_id", "copies.*").collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == [
        ("3", "3", 2), ("5", "5", 1), ("None", "3", 2), ("None", "None", 2), ("None", "None", 2)]
    kept = exact_copies.drop_copies(docs).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in kept) == [("3", "a"), ("5", ""), ("None", "b")]


@pytest.mark.parametrize("sizes", [[100] * 4, [500, 200, 100], [50, 20, 10, 1000], [5, 2, 1, 5, 2, 1], [1, 0, 900], [0, 0], [7]])
def test_targets_of_tied_sources(spark, sizes):
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    expected, full = [0.0] * len(sizes), set()
    while True:  # share by weight; fill up those above three times their size; share again
        rest = sum(sizes) - 3 * sum(sizes[i] for i in full)
        free = [i for i in range(len(sizes)) if i not in full]
        shared = {i: rest * weights[i] / sum(weights[j] for j in free) for i in free}
        above = {i for i in free if shared[i] > 3 * sizes[i]}
        expected = [3.0 * sizes[i] if i in full else shared[i] for i in range(len(sizes))]
        if not above:
            break
        full |= above
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    found = {r.source: r.target for r in source_mix.source_targets(rows, [5, 2, 1], 3).collect()}
    assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(expected)
