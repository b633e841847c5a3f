"""Text likelihoods from a class-based bigram model.

Words belong to classes.  The probability of a word is that of its class after the
class before it, times that of the word within its class.  Classes come from
exchange clustering: starting from classes by frequency, each clustered unit moves
to the class that raises the likelihood of all class pairs most, until none moves.

The first units are the most frequent words, and for all other words their endings,
so the table of unit pairs stays bounded however large the corpus is.  Then every
other word of the training texts moves, on its own, to the class that makes it and
its neighbours likeliest.  Only words never seen keep the class of their ending.
Classes of frequent words are looked up in a bounded table inside the task, those of
the rest are joined from the table of all words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import discard, stored
from .tables import plain_text

#: Units: the end of a text, the most frequent words, and groups of endings.
WORDS, ENDINGS = 768, 255
UNITS = 1 + WORDS + ENDINGS
CLASSES, SWEEPS, SMOOTH = 64, 12, 0.5
#: Words whose counts travel to every task.
FREQUENT = 150_000
#: The token at the end of each text; no word is empty.
END = ""
#: What str.split takes for white space beyond those six.
OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def tokens(text: str) -> list[str]:
    """Words with A-Z in lower case, split at the six ASCII white-space characters."""
    data = text.encode().lower()
    return [w.decode() for w in data.split()] if OTHER_SPACE.search(text) else data.decode().split()


class Endings(dict):
    """From the last two characters of a word outside the frequent ones to its unit."""

    def __missing__(self, ending: str) -> int:
        unit = self[ending] = 1 + WORDS + zlib.crc32(ending.encode()) % ENDINGS
        return unit


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: Counter = Counter()
        for text in batch["text"]:
            seen.update(tokens(text))
        seen[END] = len(batch)
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})


def _pair_counts(units: dict[str, int]):
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, endings = np.zeros(UNITS * UNITS, np.int64), Endings()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                row = [0]
                for text in batch["text"].iloc[at:at + 1000]:
                    row += [units[w] if w in units else endings[w[-2:]] for w in tokens(text)]
                    row.append(0)
                ids = np.array(row)
                pairs += np.bincount(ids[:-1] * UNITS + ids[1:], minlength=len(pairs))
        found = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": found, "n": pairs[found]})

    return counted


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of every unit; unit 0, the end of a text, keeps class 0 for itself."""
    units = len(pairs)
    total = pairs.sum(0) + pairs.sum(1)
    place = np.empty(units, int)
    place[np.argsort(-total, kind="stable")] = np.arange(units)
    of = 1 + place % (classes - 1)
    of[0] = 0
    member = np.eye(classes)[of]
    between = member.T @ pairs @ member

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-300))

    own = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for u in np.argsort(-total, kind="stable"):
            if u == 0 or not total[u]:
                continue
            out = np.bincount(of, pairs[u], classes)
            into = np.bincount(of, pairs[:, u], classes)
            self_pairs, home = pairs[u, u], of[u]
            out[home] -= self_pairs
            into[home] -= self_pairs
            # Take the unit out, then price its return to every class at once.
            between[home] -= out
            between[:, home] -= into
            between[home, home] -= self_pairs
            # Other units' pairs with this one count for their own classes wherever it goes.
            rows, cols = between.sum(1) + into, between.sum(0) + out
            row, col = gain(between + out).sum(1) - gain(between).sum(1), (
                gain(between + into[:, None]) - gain(between)).sum(0)
            cross = between[own, own]
            diagonal = gain(cross + out + into + self_pairs) - gain(cross + out) - gain(cross + into) + gain(cross)
            change = row + col + diagonal - (gain(rows + out.sum() + self_pairs) - gain(rows)) - (
                gain(cols + into.sum() + self_pairs) - gain(cols))
            change[0] = -np.inf
            best = int(change.argmax())
            if change[best] <= change[home] + 1e-9:
                best = home
            between[best] += out
            between[:, best] += into
            between[best, best] += self_pairs
            moved += best != home
            of[u] = best
        if not moved:
            break
    return of


class Numbers(dict):
    """A number for every word met: first the units of their own, then all others, whose ending units are kept."""

    def __init__(self, units: dict[str, int]):
        super().__init__({END: 0} | units)
        self.endings, self.ending_units = Endings(), []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.ending_units.append(self.endings[word[-2:]])
        return number


def _neighbours(units: dict[str, int], of: np.ndarray):
    """How often each word that is no unit of its own follows (0 to 63) and precedes (64 to 127) every class."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, rows = Numbers(units), []
            for at in range(0, len(batch), 500):
                words = [END]
                for text in batch.column("text").slice(at, 500).to_pylist():
                    words += tokens(text)
                    words.append(END)
                rows.append(np.array([numbers[w] for w in words], np.int32))
            if not numbers.ending_units:
                continue
            row = np.concatenate(rows)
            kind = of[np.r_[:len(units) + 1, numbers.ending_units]][row]
            own = np.flatnonzero(row > len(units))
            start = row[own].astype(int) * 2 * CLASSES
            found, n = np.unique(np.r_[start + kind[own - 1], start + CLASSES + kind[own + 1]], return_counts=True)
            word, near = np.divmod(found, 2 * CLASSES)
            starts = np.r_[np.flatnonzero(np.diff(word, prepend=-1)), len(word)].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(numbers)[len(units) + 1:]), pa.ListArray.from_arrays(starts, n * 2 * CLASSES + near)],
                ["word", "found"])

    return counted


def _best_classes(step: np.ndarray):
    """The likeliest class of every word, given log-probabilities ``step`` from class to class."""
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found")
            n, near = np.divmod(found.flatten().to_numpy(), 2 * CLASSES)
            word = np.repeat(np.arange(len(batch)), np.diff(found.offsets.to_numpy())) * 2 * CLASSES
            before, after = np.hsplit(np.bincount(word + near, n, len(batch) * 2 * CLASSES).reshape(-1, 2 * CLASSES), 2)
            fit = before @ step + after @ step.T
            fit[:, 0] = -np.inf
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(before.sum(1).astype(np.int64)), pa.array(fit.argmax(1).astype(np.int32))],
                ["word", "n", "class"])

    return chosen


def _steps(pairs: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Log-probability of one word after a class, without the word's own count: its class's, over that class's mass."""
    pairs = pairs + SMOOTH
    return np.log10(pairs / pairs.sum(1, keepdims=True)) - np.log10(mass)


def _in_a_row(classes: pd.Series) -> np.ndarray:
    """The classes of all texts one after another, with the end of a text (class 0) around each."""
    return np.frombuffer(b"\0" + b"\0".join(classes) + b"\0", np.uint8).astype(int)


def _class_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            row = _in_a_row(batch["classes"])
            pairs = np.bincount(row[:-1] * CLASSES + row[1:], minlength=CLASSES * CLASSES)
            found = np.flatnonzero(pairs)
            yield pd.DataFrame({"pair": found, "n": pairs[found]})


def _table(counts: DataFrame, size: int) -> np.ndarray:
    """Sums of ``(pair, n)`` rows as a square table; at most ``size`` squared rows reach this process."""
    found = counts.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros((size, size))
    pairs.flat[found["pair"].to_numpy(int)] = found["n"]
    return pairs


def score_texts(docs: DataFrame, training: Column, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-probabilities (base 10) of every text, learned from the rows where ``training`` holds.

    Returns ``(id, n_tokens, n_known, train_tokens, base_score, score)``, one row per
    input row, repeated rows included.  Null counts as the empty text, whose only token
    is its end.  ``base_score`` comes from single words with add-one counts, ``score``
    from the class model.  Without training rows every word is unknown to both.
    """
    spark = docs.sparkSession
    text = plain_text(text_col).alias("text")
    learned = docs.where(training).select(text)
    counts = stored(learned.mapInPandas(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")),
                    "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    ends = counts.where(F.col("word") == END).first()
    end_count = ends["n"] if ends else 0
    top = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(WORDS).toPandas()
    discard(counts)
    units = spark.sparkContext.broadcast({w: i for i, w in enumerate(top["word"], 1)})

    def pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _pair_counts(units.value)(batches)

    pairs = _table(learned.mapInPandas(pair_counts, "pair long, n long"), UNITS)
    of = exchange_classes(pairs)
    member = np.eye(CLASSES)[of]
    between = member.T @ pairs @ member

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _neighbours(units.value, of)(batches)

    found = (learned.mapInArrow(neighbours, "word string, found array<long>").repartition("word")
             .groupBy("word").agg(F.flatten(F.collect_list("found")).alias("found")))
    words = stored(found.mapInArrow(_best_classes(_steps(between, between.sum(0) + 1)), "word string, n long, class int"),
                   "word-classes")
    sizes = words.groupBy("class").agg(F.sum(F.col("n") + 1).alias("mass")).toPandas()
    mass = np.bincount(np.r_[0, of[1:len(top) + 1], sizes["class"].to_numpy(int)],
                       np.r_[end_count + 1, top["n"] + 1, sizes["mass"]].astype(float), CLASSES) + 1
    more = words.orderBy(F.desc("n"), "word").limit(FREQUENT - WORDS).toPandas()
    frequent = spark.sparkContext.broadcast((
        {w: i for i, w in enumerate([*top["word"], *more["word"]])}, np.log10(np.r_[top["n"], more["n"]].astype(float) + 1),
        np.r_[of[1:len(top) + 1], more["class"]].astype(np.uint8), of.astype(np.uint8)))

    def classed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, logs, kind, of = frequent.value
        # Words outside the table take the class of their ending until the table of all words is joined.
        kind, logs, size = np.r_[kind, of], np.r_[logs, np.zeros(UNITS)], len(place)
        endings, serial = Endings(), TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = tokens(text)
                ids = np.array([place[w] if w in place else endings[w[-2:]] + size for w in words], int)
                at = np.flatnonzero(ids >= size)
                rows.append((len(words) + 1, len(words) - len(at), float(logs[ids].sum()), kind[ids].tobytes(),
                             at, [words[i] for i in at]))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "counts", "classes", "at", "rare"])
            out["id"], out["row"], out["training"] = batch["id"].array, serial + np.arange(len(batch)), batch["training"]
            serial += len(batch)
            yield out

    def filled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            classes = []
            for known, found in zip(batch["classes"], batch["found"]):
                if found is not None:
                    known = np.frombuffer(known, np.uint8).copy()
                    known[found // CLASSES] = found % CLASSES
                    known = known.tobytes()
                classes.append(known)
            yield batch.drop(columns="found").assign(classes=classes)

    rows = docs.select(F.col(id_col).alias("id"), text, F.coalesce(training, F.lit(False)).alias("training"))
    kind = rows.schema["id"].dataType.simpleString()
    plain = "n_tokens long, n_known long, counts double, classes binary"
    first = stored(rows.mapInPandas(classed, f"{plain}, at array<long>, rare array<string>, id {kind}, row long, "
                                             "training boolean"), "text-words")
    rare = (first.select("row", F.inline(F.arrays_zip("at", "rare"))).withColumnRenamed("rare", "word").join(words, "word")
            .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_counts"),
                                F.collect_list(F.col("at") * CLASSES + F.col("class")).alias("found")))
    rows = stored(first.drop("at", "rare").join(rare, "row", "left").select(
        "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("counts") + F.coalesce("more_counts", F.lit(0.0))).alias("counts"), "classes", "id", "training", "found")
        .mapInPandas(filled, f"{plain}, id {kind}, training boolean"), "text-classes")
    discard(first, words)
    step = _steps(_table(rows.where("training").select("classes").mapInPandas(_class_pairs, "pair long, n long"), CLASSES),
                  mass)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                row = _in_a_row(batch["classes"])
                starts = np.r_[0, batch["n_tokens"].cumsum()[:-1]].astype(int)
                yield batch.drop(columns="classes").assign(steps=np.add.reduceat(step[row[:-1], row[1:]], starts))

    sums = F.col("counts") + float(np.log10(end_count + 1))
    return rows.drop("training").mapInPandas(
        scored, f"n_tokens long, n_known long, counts double, id {kind}, steps double").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + int(end_count > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (sums - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (sums + F.col("steps")).alias("score"))
