"""Tensor operators, word counts and text loaders on small hand-built inputs with odd rows."""

from __future__ import annotations

from weftgraph.operators import tensor as TS
from weftgraph.operators import text as TXT


def test_matmul_with_copies_and_missing_cells(spark):
    rows = [(0, "left", 0, 0, 1.0), (0, "left", 0, 1, 2.0), (0, "left", 1, 0, 3.0), (0, "left", 1, 1, 4.0),
            (0, "right", 0, 0, 5.0), (0, "right", 0, 1, 6.0), (0, "right", 1, 0, 7.0), (0, "right", 1, 1, 8.0),
            (0, "right", 1, 1, 8.0), (1, "left", 1, 0, None), (1, "right", 0, 2, 1.0)]
    df = spark.createDataFrame(rows, "pair_id bigint, side string, i bigint, j bigint, value double")
    got = {(r.pair_id, r.i, r.j): r.value for r in TS.matmul(df).collect()}
    assert {k: v for k, v in got.items() if k[0] == 0} == {(0, 0, 0): 19.0, (0, 0, 1): 22.0,
                                                           (0, 1, 0): 43.0, (0, 1, 1): 50.0}
    assert {k: v for k, v in got.items() if k[0] == 1} == {(1, i, j): 0.0 for i in range(2) for j in range(3)}


def test_conv_and_dilated_conv(spark):
    img = [(0, y, x, 0, float(3 * y + x + 1)) for y in range(3) for x in range(3)]
    pixels = spark.createDataFrame(img, "n bigint, y int, x int, c int, value double")
    f = [(0, 0, 0, 0, 1.0), (0, 0, 1, 0, 2.0), (0, 1, 0, 0, 3.0), (0, 1, 1, 0, 4.0)]
    filt = spark.createDataFrame(f, "ci int, ky int, kx int, co int, weight double")
    plain = {(r.y, r.x): r.value for r in TS.conv2d(pixels, filt, 3, 3).collect()}
    assert plain == {(0, 0): 37.0, (0, 1): 47.0, (1, 0): 67.0, (1, 1): 77.0}
    dil = {(r.y, r.x): r.value for r in TS.conv2d(pixels, filt, 3, 3, dh=1, dw=1).collect()}
    assert dil == {(0, 0): 64.0}


def test_batch_norm_and_complete_images(spark):
    cells = [(0, 0, 0, 0, 1.0), (1, 0, 0, 0, 3.0), (0, 0, 0, 1, 5.0), (1, 0, 0, 1, 5.0),
             (2, 0, 0, 0, None), (2, 0, 0, 1, 1.0), (1, 0, 0, 1, 5.0)]
    df = spark.createDataFrame(cells, "n bigint, y int, x int, c int, value double")
    checked = TS.complete_images(df, 1, 1, 2)
    assert sorted(r.n for r in checked.rejected.collect()) == [2]
    got = {(r.n, r.c): r.value for r in TS.batch_norm(checked.good).collect()}
    assert abs(got[(0, 0)] + 1) < 1e-6 and abs(got[(1, 0)] - 1) < 1e-6
    assert got[(0, 1)] == 0.0 and got[(1, 1)] == 0.0


def test_vector_sum_quarantines_bad_runs(spark):
    rows = [(0, 0, [1, 2, 3, 4, 5]), (0, 1, [1, 1, 1, 1, 1]), (0, 2, [2, 2, 2, 2, 2]), (0, 2, [2, 2, 2, 2, 2]),
            (1, 0, [1, 2]), (1, 1, [1]), (2, 0, [1, None]), (3, 0, None)]
    df = spark.createDataFrame(rows, "run_id bigint, proc int, vals array<bigint>")
    checked = TS.vector_sum(df)
    assert [r.total for r in checked.good.orderBy("run_id", "pos").collect()] == [4, 5, 6, 7, 8]
    assert {r.run_id: r.reason for r in checked.rejected.collect()} == {
        1: "arrays differ in length", 2: "null element", 3: "null array"}


def test_word_count_and_top_words(spark):
    lines = spark.createDataFrame([("aaa",), ("bbb",), ("ccc",), ("aaa",), ("",), (" x  y ",)], "line string")
    assert {r.word: r.cnt for r in TXT.word_count(lines).collect()} == {"aaa": 2, "bbb": 1, "ccc": 1, "x": 1, "y": 1}
    top = [(r.word, r.cnt) for r in TXT.top_words(lines, 3).collect()]
    assert top == [("", 3), ("aaa", 2), ("bbb", 1)]
