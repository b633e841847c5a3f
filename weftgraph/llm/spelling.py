"""Words one edit apart, found by walking all words through a trie at once.

The trie is a table of edges: node, letter, next node.  A search state is a word, the
letters that it has left, a node and whether an edit was made.  All states of one depth
are joined with that depth's edges to give the states of the next: the letter that the
word has next, or, as the one edit, another letter or an added one; leaving out a letter
needs no edge.  States that reach the end of their word with one edit, at a node where a
word ends, are neighbours.

After its edit a word must go on letter for letter.  So an edge is listed with the few
letters that follow it, and joined on them too: most edits that lead nowhere are never made.

An edit lies in the second half of a word or in the second half of the word read
backwards.  So each word is walked in a trie of words and in one of reversed words, each
time from the node that its first half leads to.  There few branches are left, while near
the root every word would follow all letters.

Walks take a round for each letter.  Words too long for that are compared through
hashes of the word without one letter, which cost a row for each letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import discard, scratch_path, stored

#: Pairs of words with this many letters or fewer are found by the trie.
WALKED = 48
#: A variant's form occurs at least this many times as often.
TIMES = 10
#: Letters after an edge that must agree before a state takes it.
AHEAD = 3
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _node(side: Column, prefix: Column) -> Column:
    return F.xxhash64(side, prefix)


def _sides(words: DataFrame) -> DataFrame:
    """Each word read forwards and backwards: ``(word, side, letters, size)``."""
    return words.select("word", F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("letters")),
                                                  F.struct(F.lit(1).alias("side"), F.reverse("word").alias("letters")))).alias("r")
                        ).select("word", "r.*", F.length("word").alias("size"))


def _gate(node: Column, ahead: Column) -> Column:
    """The join key of an edge: its node and the letters that follow it."""
    return F.xxhash64(node, ahead)


def trie_edges(read: DataFrame) -> DataFrame:
    """``(depth, gate, letter, child)`` of all edges that a search can reach, each once."""
    # A word one letter shorter may start at half its own length.
    first = F.floor((F.col("size") - 1) / 2).cast("int")
    steps = read.select("side", "letters", F.explode(F.sequence(first, F.col("size") - 1)).alias("depth"))
    node = _node(F.col("side"), F.expr("left(letters, depth)"))
    return steps.select("depth", _gate(node, F.expr(f"substring(letters, depth + 2, {AHEAD})")).alias("gate"),
                        F.expr("substring(letters, depth + 1, 1)").alias("letter"),
                        _node(F.col("side"), F.expr("left(letters, depth + 1)")).alias("child")).distinct()


def _walk(words: DataFrame) -> DataFrame:
    """``(word, near)`` candidates among words of at most ``WALKED`` letters."""
    read = stored(_sides(words.where(F.length("word") <= WALKED)), "spelling-words")
    edges = stored(trie_edges(read), "spelling-edges")
    span = read.agg(F.min("size"), F.max("size")).first()
    found = scratch_path(words.sparkSession, "spelling-ends")
    rest, after, own = F.col("rest"), F.expr("substring(rest, 2)"), F.col("letter") == F.expr("left(rest, 1)")

    def state(left: Column, edited: Column) -> Column:
        return F.struct(left.alias("rest"), edited.alias("edited"))

    yes, fresh, added = F.lit(True), ~F.col("edited"), F.col("added")
    start = read.select(F.expr("int(size div 2)").alias("depth"), "word",
                        _node(F.col("side"), F.expr("left(letters, size div 2)")).alias("node"),
                        F.expr("substring(letters, size div 2 + 1)").alias("rest")).select(
        "depth", "word", "node", F.inline(F.array(state(rest, F.lit(False)), state(after, yes))))  # with and without its next letter
    def attempt(ahead: str, is_added: bool) -> Column:
        return F.struct(_gate(F.col("node"), F.expr(ahead)).alias("gate"), F.lit(is_added).alias("added"))

    tries = F.array(F.when(rest != "", attempt(f"substring(rest, 2, {AHEAD})", False)),
                    F.when(fresh, attempt(f"left(rest, {AHEAD})", True)))
    moves = F.array(F.when(added, state(rest, yes)),
                    F.when(~added & own, state(after, F.col("edited"))),
                    F.when(~added & own & fresh & (after != ""), state(F.expr("substring(rest, 3)"), yes)),  # the letter after it left out
                    F.when(~added & ~own & fresh, state(after, yes)))
    states = None
    for depth in range((span[0] or 1) // 2, (span[1] or 0) + 1):
        here = start.where(F.col("depth") == depth).drop("depth")
        if states is not None:
            here = here.unionByName(
                states.select("word", "rest", "edited", F.explode(tries).alias("t")).where("t IS NOT NULL")
                .select("word", "rest", "edited", "t.*").join(edges.where(F.col("depth") == depth - 1), "gate")
                .select("word", F.col("child").alias("node"), F.explode(moves).alias("m")).where("m IS NOT NULL")
                .select("word", "node", "m.rest", "m.edited"))
        reached = stored(here, "spelling-states")
        reached.where("edited AND rest = ''").select("word", "node").write.mode("append").parquet(found)
        if states is not None:
            discard(states)
        states = reached
    ends = read.select(_node(F.col("side"), F.col("letters")).alias("node"), F.col("word").alias("near"))
    if states is None:
        return read.select("word", F.col("word").alias("near")).limit(0)
    return words.sparkSession.read.schema("word string, node long").parquet(found).join(ends, "node").select(
        "word", "near").where(F.levenshtein("word", "near", 1) == 1)  # nodes are hashes, which may agree by chance


def gapped_hashes(word: str) -> tuple[np.ndarray, int]:
    """Hashes of the word without each of its letters in turn, and the hash of the whole word."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
    letters = (letters + np.uint64(1)) * BASE
    letters ^= letters >> np.uint64(29)
    powers = np.cumprod(np.full(len(letters), BASE))
    sums = np.cumsum(letters * powers)
    before = np.concatenate([np.zeros(1, np.uint64), sums[:-1]])
    return (before + (sums[-1] - sums) * UNBASE).view(np.int64), int(sums[-1:].view(np.int64)[0])


def _gapped(words: DataFrame) -> DataFrame:
    """``(word, near)`` candidates among words of at least ``WALKED`` letters."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for word, nr in zip(batch["word"], batch["id"], strict=True):
                gaps, whole = gapped_hashes(word)
                yield pd.DataFrame({"id": nr, "size": len(word) - 1, "at": np.arange(len(word)), "hash": gaps})
                yield pd.DataFrame({"id": [nr], "size": len(word), "at": -1, "hash": whole})

    # Keys carry a number in place of the long word.
    long = stored(words.where(F.length("word") >= WALKED).select("word", F.monotonically_increasing_id().alias("id")), "long-words")
    rows = stored(long.mapInPandas(keys, "id long, size int, at int, hash long"), "gapped-words")
    other = rows.select(F.col("id").alias("near"), "size", F.col("at").alias("there"), "hash")
    # Other letter: the same place left out.  One letter more or less: one word whole.
    pairs = (rows.join(other, ["size", "hash"]).where("id <> near AND (at = there OR at = -1 OR there = -1)")
             .groupBy("id", "near").agg(F.min(F.struct("at", "there")).alias("cut")).select("id", "near", "cut.*"))

    def left_over(word: str, at: str) -> Column:
        return F.expr(f"if({at} < 0, {word}, concat(left({word}, {at}), substring({word}, {at} + 2)))")

    return (pairs.join(long, "id").join(long.select(F.col("id").alias("near"), F.col("word").alias("other")), "near")
            .where(left_over("word", "at") == left_over("other", "there"))  # hashes may agree by chance
            .select("word", F.col("other").alias("near")))


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs ``(word, near)`` of distinct words that one inserted, deleted or replaced letter parts, both ways."""
    return _walk(words).unionByName(_gapped(words)).distinct()


def group_variants(words: DataFrame) -> DataFrame:
    """Each word with its usual form: ``(word, form, root, n, n_near, form_n)``.

    ``words`` holds distinct words of two letters or more and how often they occur, ``n``.
    ``form`` is the word's most frequent neighbour (ties: the first in code-point order) if
    it occurs at least ten times as often, else null; ``root`` is where following forms
    ends.  ``n_near`` counts all neighbours.  Null words are left out; no words give no rows.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")).where("word IS NOT NULL"), "counted-words")
    near = neighbours(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    formed = stored(words.join(near.groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best")), "word", "left")
                    .withColumn("usual", -F.col("best.less") >= TIMES * F.col("n"))
                    .select("word", F.when(F.col("usual"), F.col("best.near")).alias("form"), "n",
                            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                            F.when(F.col("usual"), -F.col("best.less")).alias("form_n")), "spelling-forms")
    # Each step multiplies the count by ten at least, so the largest count bounds the steps.
    most = formed.agg(F.max("n")).first()[0] or 1
    step = formed.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("form").alias("next"))
    out = formed.withColumn("root", F.coalesce("form", "word"))
    for _ in range(len(str(most)) - 1):
        out = out.join(step, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return out.select("word", "form", "root", "n", "n_near", "form_n")
