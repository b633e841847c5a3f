"""Whitening of vectors with a covariance that weighs each distinct vector once, or by its copies.

Equal vectors are grouped first, so a vector that fills a third of the table costs one
row from there on.  The distinct vectors are centred on the whole numbers nearest to
their mean before they are multiplied: products and sums of whole numbers are exact,
whatever the order of the tasks, and the rest of the mean (less than a half) comes off
at the end.  Every distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

#: Values up to here, and the squares of their differences, add up without loss in the usual case.
LARGEST = 2 ** 40
#: Directions with less than this share of the largest variance hold rounding errors only.
NO_VARIANCE = 1e-12
#: Distinct vectors with at least this share of all rows are sent to every task: 1,024 rows at most.
HOT_SHARE = 1 / 1024


def _matrix(vectors: pd.Series, width: int, dtype: type) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), dtype)
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def sums(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """The total weight of ``vectors (x, weight)`` and the exact weighted sum of each dimension."""
    found = (vectors.select("weight", F.posexplode("x").alias("i", "value")).groupBy("i")
             .agg(F.sum(F.col("value").cast("decimal(38,0)") * F.col("weight")).alias("s")).collect())
    total = [0] * width
    for r in found:
        total[r["i"]] = int(r["s"])
    return vectors.agg(F.sum("weight")).first()[0] or 0, total


def covariance(vectors: DataFrame, column: str, centre: np.ndarray, n: int) -> np.ndarray:
    """The weighted covariance (divisor ``n``), of vectors centred on ``centre`` before multiplying.

    Each task sends one matrix, as cells that Spark adds up; only the sum, whose size
    the dimensions set, reaches the driver.
    """
    width = len(centre)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros((width + 1, width))
        for b in batches:
            y = (_matrix(b[column], width, centre.dtype) - centre).astype(float)
            weight = b["weight"].to_numpy(float)
            cells[:width] += (y * weight[:, None]).T @ y
            cells[width] += weight @ y
        i, j = np.indices(cells.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": cells.ravel()})

    cells = np.zeros((width + 1, width))
    added = (vectors.select(column, "weight").mapInPandas(products, "i int, j int, value double")
             .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas())
    cells[added["i"], added["j"]] = added["value"]
    rest = cells[width] / n
    return cells[:width] / n - np.outer(rest, rest)


def whiten(vectors: DataFrame, components: int = 16, *, id_col: str = "vec_id", vector_col: str = "vector",
           by_copies: bool = False) -> DataFrame:
    """Each row's first whitened components: ``(id, component, n, deviation, whitened, explained, identity_error)``.

    ``vectors`` holds whole numbers below 2**40 as ``array<bigint>``.  The fit takes every
    distinct vector once, or as often as it occurs with ``by_copies``; ``n`` is its total
    weight and ``deviation`` the exact sum over dimensions of (n * x - S)**2, where S are
    the weighted sums.  Components are numbered from 1 by falling variance, and
    ``explained`` is a component's share of it.  ``identity_error`` tells how far the
    covariance of the whitened vectors is from the identity.

    Null vectors and vectors with null entries take no part.  Missing entries of shorter
    vectors count as 0.  Repeated ids keep all their rows.  Directions without variance
    can't be whitened and are left out, so equal vectors alone, or no vectors, give no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("x")).where(
        "x IS NOT NULL AND forall(x, c -> c IS NOT NULL)")
    distinct = stored(rows.groupBy("x").agg(F.count("x").alias("copies"))
                      .withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("bigint")), "distinct-vectors")
    size = distinct.agg(F.max(F.size("x")).alias("width"), F.sum("copies").alias("rows")).first()
    width = size["width"] or 0
    n, total = sums(distinct, width) if width else (0, [])
    nearest = np.array([(2 * s + n) // (2 * n) for s in total], np.int64)
    values, directions = np.linalg.eigh(covariance(distinct, "x", nearest, n)) if width else (np.zeros(0), np.zeros((0, 0)))
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > NO_VARIANCE * values.max()]
    kept, trace = values[order], values.sum()
    scale = directions[:, order] / np.sqrt(kept)
    whole = np.array(total, np.int64)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            away = _matrix(b["x"], width, np.int64) * n - whole  # n times the distance from the mean, exact
            # Squares add up within 64 bits where the distances are small enough, else as Python's whole numbers.
            small = np.abs(away).max(initial=0) < np.sqrt(2.0 ** 62 / max(width, 1))
            squares = (away if small else away.astype(object)) ** 2
            yield b.assign(deviation=[str(s) for s in squares.sum(axis=1)], z=list((away / n) @ scale))

    whitened = stored(distinct.mapInPandas(
        project, "x array<bigint>, copies bigint, weight bigint, deviation string, z array<double>"), "whitened-vectors")
    error = float(np.abs(covariance(whitened, "z", np.zeros(len(order)), n) - np.eye(len(order))).max()) if order else 0.0
    hot = F.col("copies") >= F.lit(max(2.0, HOT_SHARE * (size["rows"] or 0)))
    answers = whitened.select("x", "deviation", "z", hot.alias("hot"))
    often = rows.join(F.broadcast(answers.where("hot")), "x", "left")
    rest = often.where("z IS NULL").select("id", "x").join(answers.where("NOT hot"), "x")
    shares = F.array(*[F.lit(float(v / trace)) for v in kept]) if order else F.array().cast("array<double>")
    return (often.where("z IS NOT NULL").select("id", "deviation", "z").unionByName(rest.select("id", "deviation", "z"))
            .select("id", "deviation", F.posexplode("z").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"),
                    F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
