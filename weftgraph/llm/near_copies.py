"""Near-duplicate texts by weighted MinHash signatures made of darts.

Each element of a text's set (a run of five words) owns a region as wide as its
weight.  Darts fall on regions at random ranks, the same for every text that
holds the element, and each dart aims at one coordinate of the signature, which
keeps the earliest dart that hits it.  Two texts agree on a coordinate with a
probability equal to their weighted Jaccard similarity.  Only the first few darts
matter, so a signature costs about one hash per element plus k log k, not k
hashes per element.

Texts that agree on a band of coordinates meet in a bucket.  There each text is
compared, on complete sets, with the text of the bucket that meets most others: in
a group of copies, the original.  Texts of a bucket that are still in different
classes then go through an exact join.  It orders the runs of words from rare to
common and compares texts that share one of their rarest runs, which all similar
texts do, so a passage that many otherwise different texts share is no key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_labels
from ..session import discard, stored
from .tables import plain_text

SHINGLE, SIMILARITY = 5, 0.8
#: 45 bands of 7 coordinates: texts of similarity 0.8 miss each other once in 40,000 pairs.
BANDS, ROWS = 45, 7
#: Texts hashed together.
TEXTS = 100
PRIME = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word and the number of the text it stands in."""
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    blank = BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    # Sums of bytes times rising powers, scaled back to the start of the word.
    power = np.cumprod(np.full(len(data), PRIME))
    sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * power)]
    back = np.cumprod(np.full(len(data), np.uint64(pow(int(PRIME), -1, 1 << 64))))
    bounds = np.cumsum([1 + len(p) for p in parts])
    return mix((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(bounds, starts, side="right")


def shingle_sets(texts: list[str], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed runs of ``size`` words, their texts and their counts; a shorter text is one run."""
    words, owner = word_hashes(texts)
    total = np.bincount(owner, minlength=len(texts)) if len(words) else np.zeros(len(texts), int)
    first = np.cumsum(total) - total
    runs = np.maximum(total - size + 1, np.minimum(total, 1))
    owner = np.repeat(np.arange(len(texts)), runs)
    start = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    value = np.zeros(len(owner), np.uint64)
    for i in range(size):
        inside = start + i < (first + total)[owner]
        value[inside] = mix(value[inside] + words[(start + i)[inside]] + np.uint64(i + 1))
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])] if len(value) else [])
    return value[new], owner[new], np.diff(np.r_[new, len(value)])


def dart_signatures(elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, sets: int, k: int) -> np.ndarray:
    """The rank of the earliest dart on each of ``k`` coordinates, for every set of weighted elements."""
    weight = np.bincount(owner, weights, sets)
    best = np.full(sets * k, np.inf)
    open_sets, reach = np.flatnonzero(weight > 0), np.log(k) + 4.0
    while len(open_sets):
        chosen = np.isin(owner, open_sets) if len(open_sets) < sets else np.ones(len(owner), bool)
        own, value, size = owner[chosen], elements[chosen], weights[chosen]
        limit = reach / np.maximum(weight, 1e-300)
        low, width, layer = 0.0, 1.0, 0
        while (deep := size > low).any():  # regions are laid out in layers: up to weight 1, 2, 4, ...
            own, value, size = own[deep], value[deep], size[deep]
            seed, o, w, rank, dart = mix(value + np.uint64(layer * int(PRIME) % 2**64)), own, size, np.zeros(len(own)), 0
            while len(o):
                dart += 1
                seed = mix(seed + np.uint64(dart))
                rank = rank - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / (k * width)
                near = rank <= limit[o]
                seed, o, w, rank = seed[near], o[near], w[near], rank[near]
                aim = mix(seed ^ PRIME)
                inside = low + width * (aim >> np.uint64(32)).astype(float) * 2.0**-32 < w
                np.minimum.at(best, (o * k + (aim & np.uint64(0xFFFFFFFF)).astype(np.int64) % k)[inside], rank[inside])
            low, width, layer = low + width, (width if layer == 0 else 2 * width), layer + 1
        open_sets = open_sets[np.isinf(best.reshape(sets, k)[open_sets]).any(axis=1)]
        reach *= 2
    return best.reshape(sets, k)


def _signed(counted: bool, k: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                texts = part.column("text").to_pylist()
                value, owner, count = shingle_sets(texts)
                ranks = dart_signatures(value, owner, count.astype(float) if counted else np.ones(len(value)),
                                        len(texts), k)
                bits = ranks.view(np.uint64).reshape(len(texts), BANDS, ROWS)
                keys = np.zeros(bits.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    keys = mix(keys * PRIME + bits[:, :, row])
                # 32 bits of each hash are enough to compare two sets.
                short = (value & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
                if counted:
                    short = np.repeat(short, count)
                    owner = np.repeat(owner, count)
                cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                content = np.zeros(len(texts), np.uint64)
                np.add.at(content, owner, mix(np.repeat(value, count) if counted else value))
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "content": pa.array(content.view(np.int64)),
                    "items": pa.ListArray.from_arrays(pa.array(cuts), pa.array(short)),
                    "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS),
                                                      pa.array(keys.reshape(-1).view(np.int64)))})

    return signed


def similar(a: Column, b: Column, least: float) -> Column:
    """Whether two sets of hashed runs have a Jaccard similarity of ``least`` or more."""
    both = F.size(F.array_intersect(a, b))
    return both >= F.lit(least) * (F.size(a) + F.size(b) - both)


def compared(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs ``(id, to)`` whose sets are similar, stored.

    Only sets that stand in a pair are sent around: their ids are written first, so Spark
    knows their size and sends the ids to the sets where that is cheaper.
    """
    pairs = stored(pairs, "pairs")
    needed = stored(pairs.select(F.explode(F.array("id", "to")).alias("id")).distinct(), "paired-ids")
    sets = stored(sets.join(needed, "id", "left_semi").select("id", "items"), "paired-sets")
    links = stored(pairs.join(sets.select("id", F.col("items").alias("a")), "id")
                   .join(sets.select(F.col("id").alias("to"), F.col("items").alias("b")), "to")
                   .where(similar(F.col("a"), F.col("b"), least)).select("id", "to"), "links")
    discard(pairs, needed, sets)
    return links


def similar_across(sets: DataFrame, least: float) -> DataFrame:
    """All pairs ``(id, to)`` of similar sets in different parts, from ``(id, part, items)``.

    Similar sets of n and m items share ``least / (1 + least) * (n + m)`` at least.  So
    the first item they share, in any order of all items, stands near the start of
    both, and nearer in the smaller one.  Items within one part come first here, as
    no pair can share them, then rare ones.
    """
    share, slack = least / (1 + least), 1e-6
    items = sets.select("id", "part", F.size("items").alias("n"), F.explode("items").alias("item"))
    common = items.groupBy("item").agg(F.count("id").alias("times"), F.min("part").alias("low"), F.max("part").alias("high")
                                       ).where("low < high").select("item", "times")
    ordered = items.join(common, "item").groupBy("id", "part", "n").agg(
        F.sort_array(F.collect_list(F.struct("times", "item"))).alias("shared"))
    alone = F.col("n") - F.size("shared")
    reach = F.floor(F.col("n") * (1 - least) + 1 + slack).cast("int") - alone
    starts = (ordered.where(reach > 0).select("id", "part", "n", alone.alias("alone"),
                                              F.posexplode(F.slice("shared", F.lit(1), reach)).alias("at", "one"))
              .select("id", "part", "n", F.col("one.item").alias("item"), (F.col("n") - F.col("alone") - F.col("at")).alias("left")))
    first = starts = stored(starts, "starts")
    # Within an item's largest part no pair is needed, so one side of each pair comes from the other parts.
    largest = (starts.groupBy("item", "part").agg(F.count("id").alias("size")).groupBy("item")
               .agg(F.max_by("part", F.struct("size", "part")).alias("largest"), F.count("part").alias("parts"))
               .where("parts > 1").drop("parts"))
    starts = stored(starts.join(largest, "item").withColumn("early", F.col("left") >= 2 * share * F.col("n") - slack),
                    "keys")
    discard(first)
    other, every = starts.where("part != largest").alias("x"), starts.alias("y")
    can_match = ((F.col("x.item") == F.col("y.item")) & (F.col("x.part") != F.col("y.part"))
                 & (F.least("x.left", "y.left") >= share * (F.col("x.n") + F.col("y.n")) - slack))
    pairs = (other.where("early").join(every, can_match).select("x.id", F.col("y.id").alias("to"))
             .unionAll(other.join(every.where("early"), can_match).select("x.id", F.col("y.id").alias("to"))))
    links = compared(pairs.select(F.greatest("id", "to").alias("id"), F.least("id", "to").alias("to")).distinct(), sets, least)
    discard(starts)
    return links


def near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                least: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate texts: ``(id, keep_id, group_size, kept)``, one row per input row.

    Two texts are linked if the Jaccard similarity of their sets of five-word runs
    is ``least`` or more, which equal texts always meet; classes are the connected
    groups of links.  The smallest id of a class is kept.  A text of one to four
    words is a single run.  Null and empty texts, or texts of white space, have no
    runs: each stands alone.  Ids should be unique; rows that repeat an id share
    one decision.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), plain_text(text_col).alias("text"))
    signed = stored(rows.mapInArrow(_signed(False, BANDS * ROWS),
                                    "id long, content long, items array<int>, bands array<long>"), "signatures")
    known = stored(signed.select("id", F.when(F.size("items") > 0, F.col("content")).alias("content")), "contents")
    # Texts with equal sets form one node, named by its smallest id.
    nodes = stored(known.where("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("node"), F.count("id").alias("n")),
                   "nodes")
    copies = stored(known.join(nodes.where("n > 1"), "content").where("id <> node").select("id").distinct(), "equal-sets")
    sets = signed.where(F.size("items") > 0).join(copies, "id", "left_anti")
    dealt = stored(sets.select("id", F.size("items").alias("n"), F.explode("bands").alias("band")), "bands")
    shared = stored(dealt.groupBy("band").agg(F.count("id").alias("met")).where("met > 1"), "shared-bands")
    met = stored(dealt.join(shared, "band"), "met")
    discard(dealt, shared)
    first = (met.join(met.groupBy("id").agg(F.sum("met").alias("meets")), "id").groupBy("band")
             .agg(F.max(F.struct("meets", "id", "n")).alias("first")))
    firsts = stored(met.join(first, "band").where(F.col("id") != F.col("first.id"))
                    .select("band", "id", "n", F.col("first.id").alias("to"), F.col("first.n").alias("m")), "compared")
    discard(met)
    pairs = firsts.where(F.least("n", "m") >= F.lit(least) * F.greatest("n", "m")).select("id", "to").distinct()
    classes = component_labels(compared(pairs, sets, least), "id", "to")
    # All texts of a bucket have met its first one; the others may still be similar to each other.
    parts = firsts.select("band", "id").join(classes, "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("part"))
    mixed = parts.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    left = stored(parts.join(mixed.select("band"), "band").select("id", "part").distinct(), "apart-ids")
    apart = stored(left.join(sets.select("id", "items"), "id"), "apart")
    more = similar_across(apart, least)
    if not more.isEmpty():
        classes = component_labels(classes.select("id", F.col("component").alias("to")).unionAll(more), "id", "to")
    discard(signed, copies, firsts, left, apart)
    classes = classes.withColumnRenamed("id", "node")
    labelled = stored(
        nodes.join(classes, "node", "left").select("content", F.coalesce("component", "node").alias("keep_id"), "n"),
        "classes")
    sizes = labelled.groupBy("keep_id").agg(F.sum("n").alias("group_size"))
    named = labelled.select("content", "keep_id").join(sizes, "keep_id")
    out = known.join(named, "content", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("keep_id", "id").alias("keep_id"),
                      F.coalesce("group_size", F.lit(1)).alias("group_size"),
                      (F.coalesce("keep_id", "id") == F.col("id")).alias("kept"))


def drop_near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near-duplicates; rows without an id stay."""
    # What goes is written first: Spark then knows its size, and texts stay where they are if it is small.
    lost = stored(near_copies(docs, id_col=id_col, text_col=text_col).where("NOT kept").select(id_col), "lost-near-copies")
    return docs.join(lost, id_col, "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])
