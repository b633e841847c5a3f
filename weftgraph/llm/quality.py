"""Text quality from gradient-boosted trees over document statistics.

Training works on histograms: every statistic is cut into at most 64 bins once, and
each split is found from sums per bin.  The finished trees are flattened into
arrays, so a batch of documents walks down all trees together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample
from .tables import plain_text

#: Labelled documents that the trees learn from at most.
SAMPLE = 20_000
TREES, DEPTH, BINS, RATE, LEAST, RIDGE = 80, 4, 64, 0.15, 10, 1.0

_CODE = np.arange(256)
#: Kinds of bytes whose shares of the text are statistics.
BYTE_KINDS = np.array([
    (_CODE >= 65) & (_CODE <= 90), (_CODE >= 97) & (_CODE <= 122), (_CODE >= 48) & (_CODE <= 57), _CODE >= 128,
    np.isin(_CODE, [9, 11, 12, 13, 32]), _CODE == 10, np.isin(_CODE, list(b".,;:'\"")), np.isin(_CODE, list(b"!?")),
    np.isin(_CODE, list(b"|<>{}[]()=_/\\")), np.isin(_CODE, list(b"#$%&*+@^~`")), np.isin(_CODE, list(b"-")),
    _CODE < 9], float).T


def statistics(text: str) -> list[float]:
    """Statistics of one text; an empty one has zeros."""
    data = text.encode()
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ BYTE_KINDS / max(1, len(data))
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, distinct = len(words), len(set(words))
    return [*shares, float(len(data)), float(n), len(data) / (n + 1), distinct / max(1, n), distinct / (n + 1)**0.7,
            float(len(lines)), len(set(lines)) / max(1, len(lines)), max(map(len, words), default=0)]


@dataclass
class Trees:
    """Trees in flat arrays: node i of tree t has the children 2i+1 and 2i+2; leaves repeat downwards."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    start: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for every row of statistics."""
        tree = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(x), len(self.feature)), int)
        for _ in range(DEPTH):
            right = np.take_along_axis(x, self.feature[tree, node], 1) > self.cut[tree, node]
            node = 2 * node + 1 + right
        return self.start + self.value[tree, node - (2**DEPTH - 1)].sum(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x), -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees on the logistic loss; with one class only, all scores are near that class."""
    rows, width = x.shape
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T] if rows else [np.zeros(1)] * width
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], 1) if rows else None
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    feature, cut = np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf)
    value, odds = np.zeros((TREES, leaves)), (y.sum() + 0.5) / (rows - y.sum() + 0.5)
    start = float(np.log(odds))
    raw, offsets = np.full(rows, start), np.arange(width) * BINS
    for t in range(TREES if rows else 0):
        p = 1 / (1 + np.exp(-raw))
        slope, curve, node = y - p, p * (1 - p), np.zeros(rows, int)
        for level in range(DEPTH):
            width_here, first = 2**level, 2**level - 1
            slot = ((node - first)[:, None] * width * BINS + offsets + binned).ravel()
            shape = (width_here, width, BINS)
            g, h, n = (np.bincount(slot, np.repeat(v, width), width_here * width * BINS).reshape(shape).cumsum(2)
                       for v in (slope, curve, np.ones(rows)))
            all_g, all_h, all_n = g[:, :, -1:], h[:, :, -1:], n[:, :, -1:]
            gain = g**2 / (h + RIDGE) + (all_g - g)**2 / (all_h - h + RIDGE) - all_g**2 / (all_h + RIDGE)
            gain[(n < LEAST) | (all_n - n < LEAST)] = 0
            best = gain.reshape(width_here, -1).argmax(1)
            for i, at in enumerate(best):
                f, b = divmod(int(at), BINS)
                if gain[i, f, b] > 1e-6 and b < len(edges[f]):
                    feature[t, first + i], cut[t, first + i] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(rows), feature[t, node]] > cut[t, node])
        leaf = node - inner
        value[t] = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + RIDGE)
        raw += value[t, leaf]
    return Trees(feature, cut, value, start)


def score_quality(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, *, sample: int = SAMPLE,
                  id_col: str = "doc_id", text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1, higher where label 1 is likelier.

    The trees learn from at most ``sample`` labelled rows of ``learn_from``, none of
    them in the held-out fold.  Only statistics of the text enter a score; null counts
    as empty.  Without labelled rows everything scores 0.5.  Rows and columns come back
    as they were, repeated rows too; ``score_col`` replaces a column of that name.
    """
    measure = F.pandas_udf(lambda texts: pd.Series([statistics(t) for t in texts], dtype=object), "array<double>")
    known = labelled_sample(learn_from, labels, "quality", sample, id_col=id_col, text_col=text_col)
    known = known.select("label", measure("text").alias("x")).toPandas()  # bounded by ``sample``
    width = len(statistics(""))
    x = np.stack(known["x"]) if len(known) else np.zeros((0, width))
    trees = docs.sparkSession.sparkContext.broadcast(fit_trees(x, known["label"].to_numpy(float)))

    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            x = np.array([statistics(t) for t in batch]).reshape(-1, width)
            yield pd.Series(trees.value.score(x))

    return docs.withColumn(score_col, F.pandas_udf(scored, "double")(plain_text(text_col)))
