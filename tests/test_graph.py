"""PageRank and the contact graph against a direct NumPy version of the recurrence."""

import numpy as np
import pytest
from ledgerlake.operators.pagerank import pagerank
from ledgerlake.plans import graph as G
from ledgerlake.sources.lake import Lake


def brute_force_ranks(vertices, edges, tol=1e-4, reset=0.15):
    index = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    src = np.array([index[s] for s, _ in edges], dtype=int)
    dst = np.array([index[d] for _, d in edges], dtype=int)
    out_degree = np.bincount(src, minlength=n)
    rank = np.full(n, reset)
    delta = np.full(n, reset)
    while True:
        sending = (delta > tol) & (out_degree > 0)
        if not sending.any():
            break
        share = np.where(sending, delta / np.maximum(out_degree, 1), 0.0)
        received = np.bincount(dst, weights=share[src], minlength=n)
        delta = (1 - reset) * received
        rank = rank + delta
    return dict(zip(vertices, rank * n / rank.sum()))


def test_pagerank_matches_brute_force(spark, sf0001):
    lake = Lake(spark, sf0001)
    vertices = G.contact_graph_vertices(lake.feed("contacts"), lake.feed("relations"))
    edges = G.contact_graph_edges(lake.feed("relations"))
    ids = [r.contact_id for r in vertices.collect()]
    pairs = [(r.src, r.dst) for r in edges.collect()]
    want = brute_force_ranks(ids, pairs)
    got = {r.contact_id: r.rank for r in G.contact_pagerank(vertices, edges).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_busy_sources_may_be_split(spark):
    links = [(0, k) for k in range(1, 30)] + [(k, 0) for k in range(1, 5)] + [(0, 3), (7, 8)]
    vertices = spark.createDataFrame([(k,) for k in range(30)], "id long")
    edges = spark.createDataFrame(links, "src long, dst long")
    got = {r.id: r["rank"] for r in pagerank(vertices, edges, split=4).collect()}
    assert got == pytest.approx(brute_force_ranks(list(range(30)), links), rel=1e-9)
