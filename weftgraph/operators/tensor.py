"""Vectors, matrices and image tensors stored as tables, computed with joins and sums.

* ``vector_sum`` -- element-wise sum of the integer arrays of a run's processes;
* ``matmul`` -- ``C[i, j] = sum_k A[i, k] * B[k, j]`` per pair of matrices;
* ``conv2d`` -- stride-1, unpadded, unflipped convolution of NHWC images with
  an IHWO filter bank, optionally dilated;
* ``batch_norm`` -- per-channel standardization by population statistics.

Each is a join on the shared index followed by a partially aggregated
``groupBy().sum``.  Fixed-size operands (a filter bank, per-channel
statistics) are broadcast only after their row count has been checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a side only when it has at most this many rows.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is at most ``max_rows``; otherwise leave it
    to a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


@dataclass
class Checked:
    """Rows that passed validation and the rejected keys with a reason."""

    good: DataFrame
    rejected: DataFrame


def vector_sum(vectors: DataFrame) -> Checked:
    """``(run_id, pos, total)`` per valid run; invalid runs go to ``rejected`` with a reason.

    A run is valid when no array is null, no element is null and all arrays
    have one length.  Copies of a ``(run_id, proc)`` row count once.  The
    sums are computed for every run and the invalid runs removed afterwards,
    so the raw arrays are never joined.
    """
    rows = vectors.dropDuplicates(["run_id", "proc"])
    checks = rows.groupBy("run_id").agg(
        F.count_if(F.col("vals").isNull()).alias("null_arrays"),
        F.count_if(F.exists("vals", lambda x: x.isNull())).alias("null_elements"),
        F.min(F.size("vals")).alias("min_len"),
        F.max(F.size("vals")).alias("max_len"))
    reason = (F.when(F.col("null_arrays") > 0, F.lit("null array"))
              .when(F.col("null_elements") > 0, F.lit("null element"))
              .when(F.col("min_len") != F.col("max_len"), F.lit("arrays differ in length")))
    status = checks.select("run_id", reason.alias("reason"))
    sums = (rows.filter(F.col("vals").isNotNull())
            .select("run_id", F.posexplode("vals").alias("pos", "v"))
            .groupBy("run_id", "pos").agg(F.sum("v").cast("long").alias("total")))
    good = (sums.join(status.filter(F.col("reason").isNull()).select("run_id"), "run_id", "left_semi")
            .select("run_id", F.col("pos").cast("int").alias("pos"), "total"))
    return Checked(good=good, rejected=status.filter(F.col("reason").isNotNull()))


def matmul(cells: DataFrame) -> DataFrame:
    """``(pair_id, i, j, value)`` for every cell of every product, zeros included.

    ``cells`` is ``(pair_id, side, i, j, value)`` with side ``left`` or
    ``right``; copies of a cell count once and absent or null cells are 0.
    The output grid is ``(max left i + 1) x (max right j + 1)`` per pair.
    """
    cells = cells.dropDuplicates(["pair_id", "side", "i", "j"])
    left = cells.filter(F.col("side") == "left").select("pair_id", "i", F.col("j").alias("k"),
                                                        F.coalesce("value", F.lit(0.0)).alias("a"))
    right = cells.filter(F.col("side") == "right").select("pair_id", F.col("i").alias("k"), "j",
                                                          F.coalesce("value", F.lit(0.0)).alias("b"))
    sums = (left.join(right, ["pair_id", "k"], "inner")
            .groupBy("pair_id", "i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("s")))
    dims = (left.groupBy("pair_id").agg(F.max("i").alias("mi"))
            .join(right.groupBy("pair_id").agg(F.max("j").alias("mj")), "pair_id", "inner"))
    grid = dims.select("pair_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("mi").cast("long"))).alias("i"),
                       "mj")
    grid = grid.select("pair_id", "i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("mj").cast("long")))
                       .alias("j"))
    return (grid.join(sums, ["pair_id", "i", "j"], "left")
            .select("pair_id", "i", "j", F.coalesce("s", F.lit(0.0)).alias("value")))


def complete_images(pixels: DataFrame, height: int, width: int, channels: int) -> Checked:
    """Split NHWC cells into complete images and the ids of incomplete ones.

    Copies of an ``(n, y, x, c)`` cell count once; an image is complete when
    every cell of the ``height x width x channels`` grid holds a value.
    """
    cells = pixels.dropDuplicates(["n", "y", "x", "c"])
    inside = ((F.col("y").between(0, height - 1)) & (F.col("x").between(0, width - 1))
              & (F.col("c").between(0, channels - 1)) & F.col("value").isNotNull())
    full = height * width * channels
    counts = cells.groupBy("n").agg(F.count_if(inside).alias("filled"))
    ok = counts.filter(F.col("filled") == full).select("n")
    bad = counts.filter(F.col("filled") != full).select(
        "n", F.concat(F.lit("has "), F.col("filled").cast("string"), F.lit(f" of {full} cells")).alias("reason"))
    good = cells.join(ok, "n", "left_semi").select("n", "y", "x", "c", "value")
    return Checked(good=good, rejected=bad)


def conv2d(images: DataFrame, filters: DataFrame, height: int, width: int,
           dh: int = 0, dw: int = 0) -> DataFrame:
    """``(n, y, x, c, value)``: ``sum in[n, y + ky(dh+1), x + kx(dw+1), ci] * f[ci, ky, kx, c]``.

    Each input cell meets the filter taps of its channel (a broadcast join
    after a size check) and adds to every output cell it reaches; outputs
    are summed per ``(n, y, x, c)``.  Dilation 0 is plain convolution.
    """
    taps = filters.select("ci", "ky", "kx", "co", "weight")
    kh = taps.agg(F.max("ky")).first()[0] + 1
    kw = taps.agg(F.max("kx")).first()[0] + 1
    out_h = height - (kh - 1) * (dh + 1)
    out_w = width - (kw - 1) * (dw + 1)
    oy = F.col("y") - F.col("ky") * F.lit(dh + 1)
    ox = F.col("x") - F.col("kx") * F.lit(dw + 1)
    contrib = (images.join(broadcast_if_small(taps), images["c"] == taps["ci"], "inner")
               .select("n", oy.alias("oy"), ox.alias("ox"), "co", (F.col("value") * F.col("weight")).alias("p"))
               .filter(F.col("oy").between(0, out_h - 1) & F.col("ox").between(0, out_w - 1)))
    return (contrib.groupBy("n", "oy", "ox", "co").agg(F.sum("p").alias("value"))
            .select("n", F.col("oy").cast("int").alias("y"), F.col("ox").cast("int").alias("x"),
                    F.col("co").cast("int").alias("c"), "value"))


def batch_norm(cells: DataFrame, eps: float = 1e-9) -> DataFrame:
    """``(v - mean_c) / sqrt(var_pop_c + eps)`` per channel c; no scale or shift."""
    stats = cells.groupBy("c").agg(F.avg("value").alias("mu"), F.var_pop("value").alias("var"))
    return (cells.join(broadcast_if_small(stats), "c", "inner")
            .select("n", "y", "x", "c",
                    ((F.col("value") - F.col("mu")) / F.sqrt(F.col("var") + F.lit(eps))).alias("value")))
