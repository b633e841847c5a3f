"""Shortest routes, strong components and binary graph files against plain Python."""

from __future__ import annotations

import heapq
import random
import struct

from conftest import edges_df

from weftgraph.operators.routes import shortest_routes
from weftgraph.operators.strong_components import strong_components
from weftgraph.sources.graph_files import MARK, read_graph_files


def test_routes_match_a_priority_queue(spark):
    rnd = random.Random(3)
    arcs = [(rnd.randrange(30), rnd.randrange(40), rnd.choice([None, -1.0, 0.0, 0.5, 1.0, 2.0, 7.0])) for _ in range(150)]
    best, queue = {}, [(0.0, 0, 1)]
    while queue:
        length, hops, at = heapq.heappop(queue)
        if at not in best:
            best[at] = (length, hops)
            for s, d, w in arcs:
                if s == at and w is not None and w >= 0:
                    heapq.heappush(queue, (length + w, hops + 1, d))
    expected = {(v, *b, v if v == 1 else min(s for s, d, w in arcs if d == v and s in best and w is not None and w >= 0
                                             and (best[s][0] + w, best[s][1] + 1) == b)) for v, b in best.items()}
    got = shortest_routes(spark.createDataFrame(arcs, "src long, dst long, weight double"), 1).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_routes_without_arcs_hold_the_start(spark):
    got = shortest_routes(spark.createDataFrame([], "src long, dst long, weight double"), 1).collect()
    assert [tuple(r) for r in got] == [(1, 0.0, 0, 1)]


def test_strong_components_match_mutual_reach(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(40), rnd.randrange(40)) for _ in range(55)] + [(50 + i, 51 + i) for i in range(12)] + [(70, 70)]
    ids = {v for p in pairs for v in p}
    reach = {}
    for v in ids:
        seen, todo = {v}, [v]
        while todo:
            at = todo.pop()
            for s, d in pairs:
                if s == at and d not in seen:
                    seen.add(d)
                    todo.append(d)
        reach[v] = seen
    groups = {v: [u for u in reach[v] if v in reach[u]] for v in ids}
    got = {tuple(r) for r in strong_components(edges_df(spark, pairs)).collect()}
    assert got == {(v, min(g), len(g)) for v, g in groups.items()}


def graph_bytes(offsets, targets, mark=MARK):
    return struct.pack(f"<{3 + len(offsets) + len(targets)}I", mark, len(offsets), len(targets), *offsets, *targets)


def test_graph_files_in_odd_blocks(spark):
    good = graph_bytes([0, 2, 2, 3], [1, 3, 0, 0, 2])
    files = {"good": good + b"xyz", "empty": graph_bytes([], []), "short": good[:-2], "nothing": b"",
             "swapped": struct.pack(">3I", MARK, 0, 0), "target": graph_bytes([0, 1], [0, 2]),
             "falling": graph_bytes([0, 2, 1], [0, 1, 2]), "beyond": graph_bytes([0, 9], [0, 1]),
             "late": graph_bytes([1, 1], [0, 1])}
    rows = []
    for k, (name, data) in enumerate(files.items()):
        step = [1, 3, 5, 7][k % 4]
        rows += [(name, i, data[at:at + step]) for i, at in enumerate(range(0, max(len(data), 1), step))]
    loaded = read_graph_files(spark.createDataFrame(rows + rows[:2], "file_name string, block_no long, content binary"))
    assert sorted(map(tuple, loaded.links.collect())) == [
        ("good", 0, 0, 1), ("good", 1, 0, 3), ("good", 2, 2, 0), ("good", 3, 3, 0), ("good", 4, 3, 2)]
    assert sorted(map(tuple, loaded.vertices.collect())) == [("good", i) for i in range(4)]
    assert dict(map(tuple, loaded.refused.collect())) == {
        "short": "missing part", "nothing": "wrong mark", "swapped": "wrong mark", "target": "wrong target",
        "falling": "wrong offset", "beyond": "wrong offset", "late": "wrong offset"}
