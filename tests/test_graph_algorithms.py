"""Graph operators against brute-force Python on small graphs with loops, repeats and hubs."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tests.conftest import edges_df
from weftgraph.operators import profile as P

# Five-vertex directed graph 0..4.
FIVE = [(0, 1), (0, 2), (0, 3), (0, 4), (1, 2), (1, 3), (2, 0), (3, 0)]


def random_graph(seed, n=40, m=120):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
    pairs += [(rnd.randrange(n), 7) for _ in range(m // 4)]  # a hub target
    pairs += [pairs[0], (3, 3)]  # a repeat and a loop
    return pairs


def as_dict(rows, key="id", value=None):
    return {r[key]: (r[value] if value else r) for r in rows}


def test_degrees_and_profile(spark):
    e = edges_df(spark, FIVE)
    deg = as_dict(P.vertex_degrees(e).collect())
    assert [deg[i].out_degree for i in range(5)] == [4, 2, 1, 1, 0]
    assert [deg[i].in_degree for i in range(5)] == [2, 1, 2, 2, 1]
    assert [r.id for r in P.no_out_edges(e).collect()] == [4]
    assert P.no_out_edges(e).first().pct == 20.0
    assert P.no_in_edges(e).count() == 0
    assert P.symmetry_check(e).first().is_symmetric is False
    c = P.conductance(e).first()
    assert (c.crossing, c.red, c.black) == (4, 3, 5) and abs(c.conductance - 4 / 3) < 1e-12


def test_spmv_unit_weights(spark):
    e = edges_df(spark, FIVE).withColumn("weight", F.lit(1.0).cast("float"))
    got = as_dict(P.spmv(e).collect(), value="value")
    assert [got[i] for i in range(5)] == [5.0, 0.0, 1.0, 1.0, 0.0]


def brute_pagerank(pairs, d, rounds, tol=0.0):
    verts = sorted({v for p in pairs for v in p})
    n = len(verts)
    out = defaultdict(int)
    for s, _ in pairs:
        out[s] += 1
    r = {v: 1.0 / n for v in verts}
    for _ in range(rounds):
        s_in = defaultdict(float)
        for s, t in pairs:
            s_in[t] += r[s] / out[s]
        sink = sum(r[v] for v in verts if out[v] == 0)
        new = {v: d * s_in[v] + (1 - d) / n + d * sink / n for v in verts}
        change = sum(abs(new[v] - r[v]) for v in verts)
        r = new
        if tol and change < tol:
            break
    return r


def brute_pagerank_links(pairs, d, rounds):
    pairs = sorted(set(pairs))
    srcs = sorted({s for s, _ in pairs})
    n = len(srcs)
    k = defaultdict(int)
    for s, _ in pairs:
        k[s] += 1
    r = {s: 1.0 / n for s in srcs}
    for _ in range(rounds):
        got = defaultdict(float)
        for s, t in pairs:
            if s in r:
                got[t] += r[s] / k[s]
        r = {v: (1 - d) / n + d * x for v, x in got.items()}
    return r


def brute_bfs(pairs, root):
    adj = defaultdict(set)
    for s, t in pairs:
        adj[s].add(t)
    depth = {root: 0}
    q = deque([root])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in depth:
                depth[v] = depth[u] + 1
                q.append(v)
    parent = {root: root}
    for s, t in pairs:
        if t in depth and s in depth and depth[s] == depth[t] - 1 and t != root:
            parent[t] = min(parent.get(t, s), s)
    return depth, parent


def components(pairs):
    verts = {v for p in pairs for v in p}
    adj = defaultdict(set)
    for s, t in pairs:
        adj[s].add(t)
        adj[t].add(s)
    label = {}
    for v in sorted(verts):
        if v in label:
            continue
        stack, seen = [v], {v}
        while stack:
            u = stack.pop()
            for w in adj[u]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        for u in seen:
            label[u] = v
    return label


def brute_coreness(pairs):
    adj = defaultdict(set)
    verts = {v for p in pairs for v in p}
    for s, t in pairs:
        if s != t:
            adj[s].add(t)
            adj[t].add(s)
    core, deg, alive, k = {}, {v: len(adj[v]) for v in verts}, set(verts), 0
    while alive:
        v = min(alive, key=lambda x: deg[x])
        k = max(k, deg[v])
        core[v] = k
        alive.remove(v)
        for w in adj[v]:
            if w in alive:
                deg[w] -= 1
    return core
