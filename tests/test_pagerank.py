"""PageRank against a plain-Python iteration on graphs with a dominant source, plain and grouped."""

from __future__ import annotations

import random

import pytest

from sharedcare.operators.centrality import HOT_LINKS, pagerank


def _python_pagerank(vertices, links, rounds=10, d=0.7, weights=None):
    out = {}
    for (u, v) in links:
        out.setdefault(u, []).append(v)
    score = {v: 1 - d for v in vertices}
    for _ in range(rounds):
        new = {v: 0.0 for v in vertices}
        for u, targets in out.items():
            if weights:
                total = sum(weights[(u, t)] for t in targets)
                for t in targets:
                    new[t] += score[u] * weights[(u, t)] / total
            else:
                for t in targets:
                    new[t] += score[u] / len(targets)
        score = {v: (1 - d) + d * new[v] for v in vertices}
    return score


def _graph(seed):
    rng = random.Random(seed)
    vertices = [f"v{i:03d}" for i in range(80)]
    links = set()
    for t in vertices:  # one source sends to everyone, itself included
        links.add(("v000", t))
    for _ in range(150):
        a, b = rng.choice(vertices), rng.choice(vertices)
        links.add((a, b))
    return vertices, sorted(links)


@pytest.mark.parametrize(("weighted", "hot_links"), [(False, 20), (True, 20), (False, HOT_LINKS)])
def test_dominant_source(spark, weighted, hot_links):
    vertices, links = _graph(3)
    weights = {l: (i % 7) + 1 for i, l in enumerate(links)} if weighted else None
    vdf = spark.createDataFrame([(v,) for v in vertices], "npi string")
    if weighted:
        ldf = spark.createDataFrame([(u, v, weights[(u, v)]) for u, v in links], "src string, dst string, w long")
    else:
        ldf = spark.createDataFrame(links, "src string, dst string")
    got = {r["npi"]: r["score"] for r in pagerank(vdf, ldf, weighted=weighted, hot_links=hot_links).collect()}
    want = _python_pagerank(vertices, links, weights=weights)
    assert got.keys() == want.keys()
    for v in vertices:
        assert got[v] == pytest.approx(want[v], rel=1e-9)


def test_grouped_graphs_iterate_independently(spark):
    rows_v, rows_l, wants = [], [], {}
    for g in range(3):
        vertices, links = _graph(10 + g)
        rows_v += [(g, v) for v in vertices]
        rows_l += [(g, u, v) for u, v in links]
        wants[g] = _python_pagerank(vertices, links)
    vdf = spark.createDataFrame(rows_v, "grp int, npi string")
    ldf = spark.createDataFrame(rows_l, "grp int, src string, dst string")
    for r in pagerank(vdf, ldf, by=("grp",), hot_links=20).collect():
        assert r["score"] == pytest.approx(wants[r["grp"]][r["npi"]], rel=1e-9)
