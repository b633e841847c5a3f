"""Vector, matrix and image jobs over ``vectors``, ``matrix_cells``, ``image_pixels`` and ``conv_filters``.

Validation failures (inconsistent runs, incomplete images) are written to a
quarantine folder with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tensor as TS
from ..session import cut_lineage, scratch_path
from ..sources.tables import read_table

IMAGE_H = 12
IMAGE_W = 12
IMAGE_C = 4
BANK = 1


def vector_sum(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Element-wise sums of the arrays of each valid run; invalid runs quarantined with the reason."""
    checked = TS.vector_sum(read_table(spark, table_dir, "vectors"))
    checked.rejected.write.mode("overwrite").parquet(out_dir or scratch_path(spark, "vector_quarantine"))
    return checked.good


VECTOR_SUM_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id, proc) run_id, proc, vals FROM vectors),
ok AS (SELECT run_id FROM r GROUP BY run_id
       HAVING count(*) FILTER (WHERE vals IS NULL) = 0
          AND count(*) FILTER (WHERE list_count(vals) <> len(vals)) = 0
          AND min(len(vals)) = max(len(vals)))
SELECT run_id, CAST(pos - 1 AS INTEGER) AS pos, CAST(sum(v) AS BIGINT) AS total
FROM (SELECT run_id, unnest(vals) AS v, unnest(generate_series(1, len(vals))) AS pos
      FROM r WHERE run_id IN (SELECT run_id FROM ok))
GROUP BY run_id, pos
"""


def matmul(spark: SparkSession, table_dir: str) -> DataFrame:
    """The product of the left and right matrix of every pair, zeros included."""
    return TS.matmul(read_table(spark, table_dir, "matrix_cells"))


MATMUL_SQL = """
WITH c AS (SELECT DISTINCT ON (pair_id, side, i, j) pair_id, side, i, j, coalesce(value, 0.0) AS value
           FROM matrix_cells),
l AS (SELECT pair_id, i, j AS k, value AS a FROM c WHERE side = 'left'),
r AS (SELECT pair_id, i AS k, j, value AS b FROM c WHERE side = 'right'),
s AS (SELECT l.pair_id, l.i, r.j, sum(a * b) AS s FROM l JOIN r USING (pair_id, k) GROUP BY ALL),
d AS (SELECT pair_id, (SELECT max(i) FROM l WHERE l.pair_id = p.pair_id) AS mi,
             (SELECT max(j) FROM r WHERE r.pair_id = p.pair_id) AS mj
      FROM (SELECT DISTINCT pair_id FROM l) p),
g AS (SELECT pair_id, i, j FROM d, range(0, mi + 1) t1(i), range(0, mj + 1) t2(j) WHERE mj IS NOT NULL)
SELECT g.pair_id, g.i, g.j, coalesce(s.s, 0.0) AS value FROM g LEFT JOIN s USING (pair_id, i, j)
"""


def _images(spark: SparkSession, table_dir: str, out_dir: str | None, name: str) -> DataFrame:
    checked = TS.complete_images(read_table(spark, table_dir, "image_pixels"), IMAGE_H, IMAGE_W, IMAGE_C)
    checked.rejected.write.mode("overwrite").parquet(out_dir or scratch_path(spark, f"{name}_quarantine"))
    return checked.good


def _bank(spark: SparkSession, table_dir: str, bank: int = BANK) -> DataFrame:
    return (read_table(spark, table_dir, "conv_filters").filter(F.col("bank_id") == bank)
            .dropDuplicates(["ci", "ky", "kx", "co"]))


def conv2d(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Filter bank 1 (3x3, 4 to 8 channels) applied to every complete image; incomplete ones quarantined."""
    return TS.conv2d(_images(spark, table_dir, out_dir, "conv2d"), _bank(spark, table_dir), IMAGE_H, IMAGE_W)


def dilated_conv2d(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Filter bank 1 with one-cell gaps between taps (dilation 1) applied to every complete image."""
    return TS.conv2d(_images(spark, table_dir, out_dir, "dilated_conv2d"), _bank(spark, table_dir),
                     IMAGE_H, IMAGE_W, dh=1, dw=1)


def batch_norm(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every channel of the complete images standardized by its population mean and variance."""
    return TS.batch_norm(_images(spark, table_dir, None, "batch_norm"))


def conv_batch_norm(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dilated convolution with bank 1 followed by per-channel standardization of its output."""
    conv = cut_lineage(TS.conv2d(_images(spark, table_dir, None, "conv_batch_norm"), _bank(spark, table_dir),
                                 IMAGE_H, IMAGE_W, dh=1, dw=1))
    return TS.batch_norm(conv)


_COMPLETE_SQL = """
WITH cells AS (SELECT DISTINCT ON (n, y, x, c) n, y, x, c, value FROM image_pixels),
ok AS (SELECT n FROM cells GROUP BY n
       HAVING count(*) FILTER (WHERE value IS NOT NULL AND y BETWEEN 0 AND 11 AND x BETWEEN 0 AND 11
                                     AND c BETWEEN 0 AND 3) = 576),
img AS (SELECT * FROM cells WHERE n IN (SELECT n FROM ok)),
f AS (SELECT DISTINCT ON (ci, ky, kx, co) ci, ky, kx, co, weight FROM conv_filters WHERE bank_id = 1)
"""


def _conv_sql(step: int, out: int) -> str:
    return _COMPLETE_SQL + f"""
SELECT i.n, CAST(i.y - f.ky * {step} AS INTEGER) AS y, CAST(i.x - f.kx * {step} AS INTEGER) AS x,
       CAST(f.co AS INTEGER) AS c, sum(i.value * f.weight) AS value
FROM img i JOIN f ON f.ci = i.c
WHERE i.y - f.ky * {step} BETWEEN 0 AND {out - 1} AND i.x - f.kx * {step} BETWEEN 0 AND {out - 1}
GROUP BY ALL
"""


CONV2D_SQL = _conv_sql(1, 10)
DILATED_CONV2D_SQL = _conv_sql(2, 8)

BATCH_NORM_SQL = _COMPLETE_SQL + """
, s AS (SELECT c, avg(value) AS mu, var_pop(value) AS v FROM img GROUP BY c)
SELECT n, y, x, c, (value - mu) / sqrt(v + 1e-9) AS value FROM img JOIN s USING (c)
"""

CONV_BATCH_NORM_SQL = f"""
WITH o AS ({DILATED_CONV2D_SQL}),
s AS (SELECT c, avg(value) AS mu, var_pop(value) AS v FROM o GROUP BY c)
SELECT n, y, x, c, (value - mu) / sqrt(v + 1e-9) AS value FROM o JOIN s USING (c)
"""
