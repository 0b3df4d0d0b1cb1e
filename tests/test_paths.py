"""First two-hop paths against brute force when a middle vertex has many outgoing edges."""

from __future__ import annotations

import random

import pytest

from sharedcare.operators.graph import PATH_KEY, first_two_hop_paths

SCHEMA = "src string, dst string, patient_count int, average_day_wait int"


def _brute(edges, starts, limit):
    paths = []
    for i, (n, p, c1, w1) in enumerate(edges):
        if n not in starts:
            continue
        for j, (p2, q, c2, w2) in enumerate(edges):
            if p2 == p and i != j:
                paths.append((n, p, q, c1, w1, c2, w2))
    return sorted(paths)[:limit]


@pytest.mark.parametrize("limit", [1, 3, 7])
def test_hub_middle_and_self_loop(spark, limit):
    rng = random.Random(limit)
    edges = {("a", "h", 30, 1), ("b", "h", 25, 2), ("h", "h", 40, 1), ("h", "a", 21, 3)}
    edges |= {("h", f"z{i:02d}", 21 + i % 5, i % 9) for i in range(40)}
    edges |= {(rng.choice("abcd"), rng.choice("abcdh"), 21 + rng.randint(0, 3), rng.randint(0, 9)) for _ in range(15)}
    edges = sorted(edges)
    df = spark.createDataFrame(edges, SCHEMA)
    starts = spark.createDataFrame([("a",), ("h",)], "npi string")
    got = [tuple(r[c] for c in PATH_KEY) for r in first_two_hop_paths(df, starts, limit).collect()]
    assert sorted(got) == _brute(edges, {"a", "h"}, limit)


def test_rank_within_large_and_null_groups(spark):
    from pyspark.sql import functions as F

    from sharedcare.operators.ranking import rank_within_groups

    rng = random.Random(5)
    # One group holds most rows; scores repeat so the npi tie-break matters; some groups are null.
    rows = [(("big" if rng.random() < 0.7 else rng.choice(["s1", "s2", None])), f"n{i:04d}", rng.randint(0, 20) / 4) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, npi string, score double").repartition(16)
    got = {r["npi"]: r["rank"] for r in rank_within_groups(df, ("g",), [F.col("score").desc(), F.col("npi").asc()]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want.update({r[1]: i + 1 for i, r in enumerate(members)})
    assert got == want
