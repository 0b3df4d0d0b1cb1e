"""Reach, brokers, coverage, cores, circular groups and care teams against plain Python."""

from __future__ import annotations

import heapq
import os
import random
from collections import Counter, defaultdict, deque

import pytest

from sharedcare.operators import teams
from sharedcare.plans import care_teams
from sharedcare.plans.common import graph_of_year


@pytest.fixture(scope="module", params=["made", "odd"])
def graph(request, spark, data_root):
    """Vertices and edges as lists and as tables: a small made-up graph, and that of the dirty tables."""
    if request.param == "odd":
        g = graph_of_year(spark, os.path.join(data_root, "odd"))
        vertices = sorted(r["npi"] for r in g.vertices.select("npi").collect())
        edges = [tuple(r) for r in g.edges.select("src", "dst", "patient_count", "average_day_wait").collect()]
    else:
        dice = random.Random(9)
        vertices = [f"v{i:02}" for i in range(40)]
        # Three loose groups, a chain, a hub that receives from many, and vertices without a partner.
        edges = [(f"v{dice.randrange(a, b):02}", f"v{dice.randrange(a, b):02}", dice.choice([None, 11, 30]), dice.choice([None, -1, 0, 3, 9])) for a, b in [(0, 9), (9, 18), (18, 26)] for _ in range(22)]
        edges += [(f"v{i:02}", f"v{i + 1:02}", 12, 1) for i in range(25, 34)] + [(f"v{i:02}", "v00", 15, 4) for i in range(9, 20)] + [("v03", "v12", 11, 2)]
    table = spark.createDataFrame(edges, "src string, dst string, patient_count int, average_day_wait int")
    return vertices, edges, spark.createDataFrame([(v,) for v in vertices], "npi string"), table


def partners(edges):
    near = defaultdict(set)
    for a, b, *_ in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def reached(edges, start, backwards=False):
    step = defaultdict(set)
    for a, b, *_ in edges:
        step[b if backwards else a].add(a if backwards else b)
    hops, queue = {start: 0}, deque([start])
    while queue:
        v = queue.popleft()
        for w in step[v] - hops.keys():
            hops[w] = hops[v] + 1
            queue.append(w)
    return hops


def betweenness(vertices, edges):
    near, share = partners(edges), Counter()
    for s in vertices:
        hops, paths, order, queue = {s: 0}, Counter({s: 1}), [], deque([s])
        while queue:
            v = queue.popleft()
            order.append(v)
            for w in near[v]:
                if w not in hops:
                    hops[w] = hops[v] + 1
                    queue.append(w)
                if hops[w] == hops[v] + 1:
                    paths[w] += paths[v]
        depends = Counter()
        for w in reversed(order):
            for v in near[w]:
                if hops[v] == hops[w] - 1:
                    depends[v] += paths[v] / paths[w] * (1 + depends[w])
            if w != s:
                share[w] += depends[w]
    n = len(vertices)
    return {v: share[v] / (n * (n - 1)) for v in vertices}


def test_core_numbers_equal_peeling(graph):
    vertices, edges, npis, table = graph
    near = {v: set(partners(edges)[v]) for v in vertices}
    core, k = {}, 0
    while near:
        v = min(near, key=lambda v: len(near[v]))
        k = max(k, len(near[v]))
        core[v] = k
        for w in near.pop(v):
            near[w].discard(v)
    found = {r["npi"]: (r["core"], r["core_size"]) for r in teams.core_numbers(npis, table).collect()}
    assert found == {v: (c, sum(x >= c for x in core.values())) for v, c in core.items()}


def test_circular_groups_equal_mutual_reach(graph):
    vertices, edges, npis, table = graph
    groups = {v: min(reached(edges, v).keys() & reached(edges, v, backwards=True).keys()) for v in vertices}
    assert {r["npi"]: r["group_npi"] for r in teams.circular_groups(npis, table).collect()} == groups


def test_positions_around_the_main_group(spark, data_root):
    folder = os.path.join(data_root, "odd")
    edges = [tuple(r) for r in graph_of_year(spark, folder).edges.select("src", "dst").collect()]
    found = {r["npi"]: r for r in care_teams.circular_referral_groups(spark, folder).collect()}
    sizes = Counter(r["group_npi"] for r in found.values())
    main = min(sizes, key=lambda g: (-sizes[g], g))
    after, before = reached(edges, main), reached(edges, main, backwards=True)
    for v, r in found.items():
        want = {(True, True): "main", (True, False): "receives", (False, True): "sends", (False, False): "apart"}[v in after, v in before]
        assert (r["position"], r["group_size"]) == (want, sizes[r["group_npi"]])


def modularity(team, weights):
    total = 2 * sum(weights.values())
    inner, ends = Counter(), Counter()
    for (a, b), w in weights.items():
        ends[team[a]] += w
        ends[team[b]] += w
        if team[a] == team[b]:
            inner[team[a]] += w
    return sum(2 * inner[t] / total - (ends[t] / total) ** 2 for t in ends)


def test_care_teams_keep_patients_inside(graph):
    vertices, edges, npis, table = graph
    weights = Counter()
    for a, b, patients, _ in edges:
        if a != b and patients:
            weights[min(a, b), max(a, b)] += patients
    weights = Counter({k: w for k, w in weights.items() if w >= 1})
    team = {r["npi"]: r["team"] for r in teams.care_teams(npis, teams.patient_links(table)).collect()}
    assert team.keys() == set(vertices)
    assert all(t == min(v for v in vertices if team[v] == t) for t in set(team.values()))
    start = {v: v for v in vertices}
    for v in vertices:
        joined = [(-w, b if a == v else a) for (a, b), w in weights.items() if v in (a, b)]
        if joined:
            old, new = start[v], start[min(joined)[1]]
            start = {u: new if t == old else t for u, t in start.items()}
    reached_now = modularity(team, weights)
    assert reached_now >= modularity(start, weights) - 1e-12
    for s, t in {tuple(sorted((team[a], team[b]))) for a, b in weights if team[a] != team[b]}:
        assert modularity({v: s if x == t else x for v, x in team.items()}, weights) <= reached_now + 0.001
