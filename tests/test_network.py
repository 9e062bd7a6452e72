"""Tests; every flight row and raw line written inline here is made up for the tests."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np

from aerolag.operators import network
from aerolag.sources.tables import read_flights
from tests.helpers import duck, flights_df


def _bfs_pairs(edges):
    adj = defaultdict(set)
    for o, d in edges:
        adj[o].add(d)
    out = {}
    for start in list(adj):
        seen = {start: 0}
        q = deque([start])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in seen:
                    seen[v] = seen[u] + 1
                    q.append(v)
        for v, k in seen.items():
            if v != start:
                out[(start, v)] = k
    return out


def test_reachability_by_hand(spark):
    # made-up network: a three-airport cycle, a cancelled edge, a 2007 edge and a self-loop
    f = flights_df(spark, """
1,AA,AAA,BBB,2008-01-01,0900,0.00,0.00,0
2,AA,BBB,CCC,2008-01-01,0900,0.00,0.00,0
3,AA,CCC,AAA,2008-01-01,0900,0.00,0.00,0
4,AA,CCC,DDD,2008-01-01,0900,0.00,0.00,1
5,AA,CCC,ddd,2007-01-01,0900,0.00,0.00,0
6,AA,AAA,AAA,2008-01-01,0900,0.00,0.00,0
""")
    got = {(r.origin, r.dest): r.min_legs for r in network.reachable_airports(f, 2008).collect()}
    assert got == {("AAA", "BBB"): 1, ("BBB", "CCC"): 1, ("CCC", "AAA"): 1, ("AAA", "CCC"): 2,
                   ("BBB", "AAA"): 2, ("CCC", "BBB"): 2}


def test_reachability_matches_breadth_first_search(spark, small_dir):
    _, edges = duck(small_dir, "SELECT DISTINCT origin, dest FROM ontime_flights WHERE cancelled = false "
                               "AND origin IS NOT NULL AND dest IS NOT NULL "
                               "AND flight_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31'")
    expected = _bfs_pairs(edges)
    got = {(r.origin, r.dest): r.min_legs
           for r in network.reachable_airports(read_flights(spark, small_dir), 2008).collect()}
    assert got == expected


def test_airport_rank_matches_dense_power_iteration(spark, small_dir):
    _, rows = duck(small_dir, "SELECT origin, dest, count(*) FROM ontime_flights WHERE cancelled = false "
                              "AND origin IS NOT NULL AND dest IS NOT NULL GROUP BY 1, 2")
    nodes = sorted({o for o, _, _ in rows} | {d for _, d, _ in rows})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for o, d, c in rows:
        m[idx[o], idx[d]] += c
    out = m.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = score[out == 0].sum()
        trans = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
        score = 0.15 / n + 0.85 * (score @ trans + dangling / n)
    got = {r.airport: r.score for r in network.airport_rank(read_flights(spark, small_dir)).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, i in idx.items():
        assert abs(got[a] - score[i]) <= 1e-4 * score[i]
