"""Route-network algorithms against plain Python versions on the same edges."""

from __future__ import annotations

import os
from collections import deque

import numpy as np
import pytest

from logbook_analytics.operators import graph, routes
from logbook_analytics.sources.tables import read_observations


@pytest.fixture(scope="module")
def obs(spark, data_root):
    return read_observations(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def edges(obs):
    return {(r.origin, r.destination): r.n_obs
            for r in routes.directed_route_counts(routes.complete_routes(obs)).collect()}


def test_components(obs, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for p in list(parent):
        members.setdefault(find(p), []).append(p)
    want = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.place: (r.component, r.component_size) for r in graph.place_components(obs).collect()}
    assert got == want


def test_hops(obs, edges):
    per_origin = {}
    for r in routes.observations_per_departure(obs).collect():
        per_origin[r.origin] = r.n_obs
    start = sorted(per_origin.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    adjacency = {}
    for a, b in edges:
        adjacency.setdefault(a, []).append(b)
    dist = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        for v in adjacency.get(u, []):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r.place: r.hops for r in graph.hops_from_top_departure(obs).collect()}
    assert got == dist


def test_place_rank(obs, edges):
    nodes = sorted({p for e in edges for p in e})
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in edges.items():
        w[index[a], index[b]] += c
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.place: row.rank for row in graph.place_rank(obs).collect()}
    assert set(got) == set(nodes)
    for place, i in index.items():
        assert got[place] == pytest.approx(r[i], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-8)
