"""Toxicity from two Kneser-Ney models, one of toxic and one of ordinary text.

The models spell out the first letters of each word.  Either class discounts its
own counts and hands what that frees to counts shared by both classes, so an
expression that is rare in the sample says nothing and a frequent one that only
toxic text uses says much.  A document is compared passage by passage: its score
comes from the passage of a few words whose toxic log-likelihood per word exceeds
the ordinary one by most, so an insult weighs the same in a short and a long text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import log
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import FOLDS, HELD_OUT, labelled_sample
from .tables import fold, plain_text

#: Labelled documents that the models learn from at most.
SAMPLE = 20_000
LETTERS, DISCOUNT, PASSAGE = 6, 3.0, 3
#: The fold that sets the scale of the score; the models learn from the others.
SCALE_FOLD = 1
KNOWN_WORDS = 300_000


def opening(word: str) -> str:
    """The letters of a word that the models spell, with an end mark if that is all of it."""
    word = word.lower().strip(punctuation)
    return word[:LETTERS] if len(word) >= LETTERS else word + " "


class ClassModels:
    """Log-likelihood ratios of words from the counts ``prefix -> (ordinary, toxic)``."""

    def __init__(self, counts: dict[str, tuple[int, int]]):
        self.counts = counts
        self.followers: dict[str, list[int]] = {}
        for prefix, seen in counts.items():
            if prefix:
                kinds = self.followers.setdefault(prefix[:-1], [0, 0])
                for c in (0, 1):
                    kinds[c] += seen[c] > 0
        self.known: dict[str, float] = {}
        self.openings: dict[str, float] = {}

    def word(self, word: str) -> float:
        """How much likelier the word is in toxic text, as a natural logarithm."""
        if (known := self.known.get(word)) is None:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
                self.openings.clear()
            letters = opening(word)
            if (known := self.openings.get(letters)) is None:
                known = self.openings[letters] = self._spell(letters)
            self.known[word] = known
        return known

    def _spell(self, letters: str) -> float:
        total, before, counts = 0.0, self.counts.get(""), self.counts
        for n in range(1, len(letters) + 1):
            here = counts.get(letters[:n])
            if here is None or before is None:
                break
            shared = sum(here) / sum(before)
            kinds = self.followers[letters[:n - 1]]
            for c, sign in ((0, -1), (1, 1)):
                if before[c]:
                    freed = min(before[c], DISCOUNT * kinds[c])
                    total += sign * log(max((max(here[c] - DISCOUNT, 0) + freed * shared) / before[c], 1e-9))
                else:
                    total += sign * log(shared)
            before = here
        return total

    def text(self, text: str) -> float:
        """The highest ratio per word of any passage; a shorter text is one passage, an empty one says 0."""
        words = text.split()
        if not words:
            return 0.0
        known = self.known
        ratios = np.array([known[w] if w in known else self.word(w) for w in words])
        sums = np.r_[0.0, np.cumsum(ratios)]
        return float((sums[PASSAGE:] - sums[:-PASSAGE]).max() if len(words) >= PASSAGE else sums[-1]) / PASSAGE


def _prefix_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: dict[str, list[int]] = {}
        for text, label in zip(batch["text"], batch["label"], strict=True):
            for letters, times in Counter(map(opening, text.split())).items():
                for n in range(len(letters) + 1):
                    seen.setdefault(letters[:n], [0, 0])[label] += times
        yield pd.DataFrame([(p, *c) for p, c in seen.items()], columns=["prefix", "ordinary", "toxic"])


def fit_scale(values: Iterable[float], labels: Iterable[int]) -> tuple[float, float]:
    """Slope and offset of a logistic curve from values to labels, with a light pull to a flat one."""
    x = np.c_[np.asarray(list(values), float), np.ones(len(list(labels)))]
    y, w = np.asarray(list(labels), float), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (y - p) - 1e-2 * w)
        w = w + np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, *, sample: int = SAMPLE,
                   id_col: str = "doc_id", text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1, labelled toxic where it reaches 0.5.

    The models learn from at most ``sample`` labelled rows of ``learn_from``, none of
    them in the held-out fold.  Only the text enters a score.  Null counts as empty;
    texts without words get the score of a text that says nothing either way.
    Without a toxic and an ordinary example everything scores 0.  Rows and columns
    come back as they were, repeated rows too; ``score_col`` replaces a column of that name.
    """
    spark = docs.sparkSession
    known = labelled_sample(learn_from, labels, "toxic", sample, id_col=id_col, text_col=text_col).persist()
    counts = (known.where(F.col("fold") != SCALE_FOLD).select("text", "label")
              .mapInPandas(_prefix_counts, "prefix string, ordinary long, toxic long").groupBy("prefix")
              .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
              .where(F.col("ordinary") + F.col("toxic") > 1))
    table = counts.toPandas()  # bounded by ``sample``
    model = spark.sparkContext.broadcast(dict(zip(table["prefix"], zip(table["ordinary"], table["toxic"]))))

    def ratio(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        models = ClassModels(model.value)
        for batch in texts:
            yield pd.Series([models.text(t) for t in batch], dtype=float)

    excess = F.pandas_udf(ratio, "double")
    scale = known.where(F.col("fold") == SCALE_FOLD).select("label", excess("text").alias("value")).toPandas()
    known.unpersist()
    value = excess(plain_text(text_col))
    if scale["label"].nunique() == 2 and table["toxic"].sum() and table["ordinary"].sum():
        slope, offset = fit_scale(scale["value"], scale["label"])
        score = 1 / (1 + F.exp(-(value * slope + offset)))
    else:
        score = F.lit(0.0)
    return docs.withColumn(score_col, score)


def held_out(id_col: str = "doc_id"):
    """Whether a document lies in the fold that no classifier learns from."""
    return fold(id_col, FOLDS) == HELD_OUT
