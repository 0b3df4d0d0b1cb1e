"""Sketch-based jobs checked against exact answers within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from sharedcare.plans import estimates
from sharedcare.plans.network_analytics import COST_PERCENTILES_BY_SPECIALTY_SQL
from sharedcare.plans.sqltext import graph_ctes, sql_trim
from tests.resultcheck import duck_connection


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_distinct_neighbors_within_bounds(spark, folder):
    con = duck_connection(folder)
    exact = dict(
        con.execute(
            f"""SELECT npi, count(DISTINCT partner) FROM (
                  SELECT {sql_trim('from_npi')} AS npi, {sql_trim('to_npi')} AS partner FROM provider_pairs
                  WHERE pair_year = 2017 AND from_npi IS NOT NULL AND to_npi IS NOT NULL
                  UNION ALL SELECT {sql_trim('to_npi')}, {sql_trim('from_npi')} FROM provider_pairs
                  WHERE pair_year = 2017 AND from_npi IS NOT NULL AND to_npi IS NOT NULL) t
                WHERE npi <> partner AND npi <> '' AND partner <> '' GROUP BY npi"""
        ).fetchall()
    )
    got = {r["npi"]: r["est_partners"] for r in estimates.approx_distinct_neighbors(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_blank_endpoints_name_no_provider(spark, tmp_path):
    rows = [("a", "b", 2017), (" ", "b", 2017), ("a", "\t", 2017), (None, "b", 2017), ("c ", " a", 2017), ("d", "d", 2017)]
    spark.createDataFrame(rows, "from_npi string, to_npi string, pair_year int").write.parquet(f"{tmp_path}/provider_pairs.parquet")
    got = estimates.approx_distinct_neighbors(spark, str(tmp_path)).collect()
    assert {r["npi"]: r["est_partners"] for r in got} == {"a": 2, "b": 1, "c": 1}


def test_cost_percentiles_within_rank_bound(spark, folder):
    con = duck_connection(folder)
    values = {}
    for spec, cost in con.execute(
        f"WITH {graph_ctes()} SELECT specialty, cost_per_patient FROM vertices "
        "WHERE specialty IS NOT NULL AND cost_per_patient IS NOT NULL"
    ).fetchall():
        values.setdefault(spec, []).append(cost)
    got = estimates.approx_cost_percentiles(spark, folder).collect()
    assert {r["specialty"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["specialty"]])
        n = len(vals)
        assert r["n"] == n
        slack = math.ceil(0.01 * n)
        for name, p in (("p50", 50), ("p90", 90), ("p99", 99)):
            target = (n * p + 99) // 100
            positions = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert positions and min(abs(pos - target) for pos in positions) <= slack
    assert COST_PERCENTILES_BY_SPECIALTY_SQL


def test_hub_receivers(spark, folder):
    con = duck_connection(folder)
    counts = dict(con.execute("SELECT to_npi, count(*) FROM provider_pairs WHERE to_npi IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r["to_npi"]: r["est_rows"] for r in estimates.approx_hub_receivers(spark, folder).collect()}
    for k, c in counts.items():
        if c > 0.01 * total:
            assert k in got
        if c < 0.009 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * total


def test_distinct_pairs_by_year(spark, folder):
    con = duck_connection(folder)
    exact = dict(
        con.execute(
            f"""SELECT pair_year, count(*) FROM (SELECT DISTINCT pair_year, {sql_trim('from_npi')} AS f, {sql_trim('to_npi')} AS t
                FROM provider_pairs) x WHERE f IS NOT NULL AND f <> '' AND t IS NOT NULL AND t <> '' GROUP BY 1"""
        ).fetchall()
    )
    got = {r["pair_year"]: r["est_pairs"] for r in estimates.approx_distinct_pairs_by_year(spark, folder).collect()}
    assert set(got) == set(exact)
    for y, v in exact.items():
        assert abs(got[y] - v) <= 0.02 * v
