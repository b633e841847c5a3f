"""Exact top-k inner products by the MaxScore rule, shard by shard.

A vector's components are its terms.  In each shard every query component has a
score bound: the most that any vector of the shard can gain from it.  Components
whose bounds together can't lift a vector over the query's current k-th score are
not essential.  The essential components are summed for all vectors; the others
are probed, strongest first, only for vectors that can still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and vectors that meet in one task.
QUERY_BLOCK, SHARD = 4096, 8192
#: Queries scored together within a task.
TOGETHER = 256
PROBE = 8
FOUND = "query_id long, vec_id long, score long"


def _stack(vectors: pd.Series, width: int) -> np.ndarray:
    """A matrix of the vectors; shorter ones get zeros, which add nothing to a score."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[pd.DataFrame]:
    """Each query's k best vectors of one shard, itself left out; ties go to the smaller id."""
    high, low = vectors.max(axis=0), vectors.min(axis=0)
    seed = vectors[:max(4 * k, 64)]
    for at in range(0, len(queries), TOGETHER):
        block, own = queries[at:at + TOGETHER], query_ids[at:at + TOGETHER]
        bounds = np.maximum(block * high, block * low)
        # A first k-th score from a few vectors, the query's own left out.
        first = np.where(own[:, None] == ids[:len(seed)], -np.inf, block @ seed.T)
        floor = np.partition(first, -k, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(block), -np.inf)
        order = np.argsort(-bounds.sum(axis=0), kind="stable")
        rest = np.cumsum(bounds[:, order[::-1]], axis=1)[:, ::-1]  # what the components from here on can add
        needed = (rest >= floor[:, None]).any(axis=0)
        split = int(needed.sum())
        score = block[:, order[:split]] @ vectors[:, order[:split]].T
        left = rest[:, split] if split < len(order) else np.zeros(len(block))
        score[own[:, None] == ids] = -np.inf
        q, v = np.nonzero(score + left[:, None] >= floor[:, None])
        reached = score[q, v]
        for start in range(split, len(order), PROBE):
            probed = order[start:start + PROBE]
            reached = reached + np.einsum("ij,ij->i", block[np.ix_(q, probed)], vectors[np.ix_(v, probed)])
            after = rest[q, start + PROBE] if start + PROBE < len(order) else 0
            alive = reached + after >= floor[q]
            q, v, reached = q[alive], v[alive], reached[alive]
        alive = np.isfinite(reached)
        found = pd.DataFrame({"query_id": own[q[alive]], "vec_id": ids[v[alive]], "score": reached[alive]})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        yield found.groupby("query_id").head(k).astype("int64")


def finite(vector: str) -> Column:
    """Whether a vector is there and holds neither null nor non-finite components."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def top_products(vectors: DataFrame, queries: DataFrame, k: int, *, id_col: str = "vec_id",
                 vector_col: str = "vector") -> DataFrame:
    """The k highest inner products of every query: ``(query_id, rank, vec_id, score)``.

    Both frames hold a whole-number id and an array of whole numbers as doubles,
    small enough for exact sums (below 2**53).  A query doesn't find the row with
    its own id; ties go to the smaller id; a query with fewer candidates gets them
    all.  Rows whose vector is null or holds a null or non-finite component take no
    part.  Shorter vectors count as if filled up with zeros.
    """
    one, two = (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
                .where(finite("v")) for df in (vectors, queries))
    size = one.agg(F.count("id").alias("n"), F.coalesce(F.max(F.size("v")), F.lit(0)).alias("width")).first()
    asked = two.agg(F.count("id"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(1, size["width"], asked[1])
    shards, blocks = 1 + size["n"] // SHARD, 1 + asked[0] // QUERY_BLOCK

    def matched(asking: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        parts = [] if asking.empty or given.empty else list(search_shard(
            asking["id"].to_numpy(), _stack(asking["v"], width), given["id"].to_numpy(), _stack(given["v"], width), k))
        return pd.concat(parts) if parts else pd.DataFrame({c: np.zeros(0, np.int64) for c in FOUND.split()[::2]})

    def everywhere(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    one = one.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("b", everywhere(blocks))
    two = two.withColumn("b", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", everywhere(shards))
    found = two.groupBy("b", "shard").cogroup(one.groupBy("b", "shard")).applyInPandas(matched, FOUND)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
