"""Graph jobs against direct computations on the collected (small) test network."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tests.duck import duck_rows
from tripsense.plans import place_graph as pg


def _network(data_dir):
    rows = duck_rows(data_dir, "select origin, destination from trip_log")
    places = sorted({p for r in rows for p in r if p is not None})
    weights = defaultdict(float)
    for o, d in rows:
        if o is not None and d is not None:
            weights[(o, d)] += 1
    return places, weights


def test_components(spark, odd_dir):
    places, weights = _network(odd_dir)
    parent = {p: p for p in places}

    def find(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p

    for a, b in weights:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {p: find(p) for p in places}
    got = {r.place: r.component for r in pg.place_components(spark, odd_dir).collect()}
    assert got == expected


def test_rank(spark, sf_dir):
    places, weights = _network(sf_dir)
    index = {p: i for i, p in enumerate(places)}
    n = len(places)
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    d = 0.85
    # Solve the linear system of the stationary ranks directly.
    g = np.zeros((n, n))
    for j in range(n):
        g[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    a = np.eye(n) - d * g
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    got = {row.place: row.rank for row in pg.place_rank(spark, sf_dir).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1) < 1e-9
    for p, i in index.items():
        assert abs(got[p] - r[i]) < 1e-10
