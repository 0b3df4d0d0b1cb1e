"""End-to-end checks on the seven-provider dataset with hand-derived results."""

from __future__ import annotations

import pytest

from sharedcare.plans import influence, network_analytics, network_build, network_view, request_batches, search
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_provider_nodes(spark, golden):
    got = network_build.provider_nodes(spark, golden).collect()
    assert {(r["npi"], r["cost_per_patient"], r["quality_score"], r["zip_code"]) for r in got} == {
        ("1", 200, 88, "02101"),
        ("2", 99, 70, "02101"),
        ("2", 99, 95, "02101"),
        ("3", 250, None, "10001"),
        ("6", None, None, "021"),
        ("7", None, None, None),
    }
    assert len(got) == 6


def test_eligibility_rules(spark, golden):
    default = {r["npi"] for r in network_build.eligible_providers(spark, golden).collect()}
    strict = {r["npi"] for r in network_build.eligible_providers(spark, golden, individuals_only=True).collect()}
    assert default == {"1", "2", "3", "6", "7"}
    assert strict == {"1", "2", "6", "7"}
    assert strict <= default


def test_referral_edges(spark, golden):
    got = rows(network_build.referral_edges(spark, golden), "src", "dst", "patient_count", "average_day_wait")
    assert got == sorted(
        [
            ("1", "2", 25, 3),
            ("1", "3", 20, 5),
            ("1", "98", 60, 2),
            ("2", "1", 30, 9),
            ("2", "2", 22, 2),
            ("2", "3", 21, 0),
            ("3", "7", 40, 10),
            ("4", "1", 50, 1),
            ("6", "1", 11, 30),
        ]
    )


def test_closed_graph(spark, golden):
    v = {r["npi"]: r for r in network_build.closed_vertices(spark, golden).collect()}
    assert set(v) == {"1", "2", "3", "6", "7"}
    assert v["2"]["quality_score"] == 95
    assert v["7"]["total_medicare_allowed_amt"] is None
    e = rows(network_build.closed_edges(spark, golden), "src", "dst")
    assert ("1", "98") not in e and ("4", "1") not in e
    assert len(e) == 7


def test_top_specialists(spark, golden):
    got = search.top_specialists(spark, golden, "Urology").collect()
    assert [(r["rank"], r["npi"], r["total_bene"]) for r in got] == [(1, "1", 10), (2, "2", 2), (3, "6", 0)]
    assert got[0]["cost_per_bene"] == pytest.approx(1000.099)
    assert got[1]["cost_per_bene"] == pytest.approx(499.995)
    assert got[2]["cost_per_bene"] is None
    assert search.top_specialists(spark, golden, "urology").count() == 0


def test_specialty_network_cycles_and_self_loops(spark, golden):
    got = rows(network_view.specialty_network(spark, golden, "Urology"), "n_npi", "p_npi", "q_npi")
    assert got == [("1", "2", "1"), ("1", "2", "2"), ("1", "2", "3"), ("2", "1", "2"), ("2", "2", "1"), ("2", "2", "3")]


def test_neighbor_avg_cost(spark, golden):
    got = {r["npi"]: (r["neighbor_count"], r["neighbor_avg_cost"]) for r in network_analytics.neighbor_avg_cost(spark, golden).collect()}
    assert got == {"1": (3, 174.5), "2": (2, 225.0), "3": (3, 149.5), "6": (1, 200.0), "7": (1, 250.0)}


def test_pagerank(spark, golden):
    got = {r["npi"]: r["score"] for r in influence.provider_pagerank(spark, golden).collect()}
    assert got == {"7": 0.788823, "2": 0.698446, "3": 0.698446, "1": 0.672941, "6": 0.3}


def test_ego_pagerank(spark, golden):
    got = rows(influence.ego_pagerank(spark, golden, seed="1"), "rank", "npi", "score")
    assert got == [(1, "2", 0.461534), (2, "3", 0.461534), (3, "6", 0.3)]
    assert influence.ego_pagerank(spark, golden, seed="404").count() == 0


def test_provider_search(spark, golden):
    got = influence.provider_search(spark, golden, "Urology", "02101").collect()
    assert [(r["rank"], r["npi"]) for r in got] == [(1, "2"), (2, "1")]


def test_batch_requests(spark, golden):
    tops = rows(request_batches.batch_top_specialists(spark, golden), "request_id", "rank", "npi")
    assert {r[0] for r in tops} == {1, 2}
    assert len(tops) == 6
    ego = rows(influence.batch_ego_pagerank(spark, golden), "request_id", "npi")
    assert ego == [(4, "2"), (4, "3"), (4, "6")]
    zips = rows(influence.batch_provider_search(spark, golden), "request_id", "rank", "npi")
    assert zips == [(2, 1, "2"), (2, 2, "1")]


def test_quarantine_leaves_a_usable_clean_folder(spark, golden, tmp_path):
    from sharedcare.plans import data_quality

    out = str(tmp_path / "q")
    data_quality.quarantine_inputs(spark, golden, out)
    reasons = {(r["source"], r["reason"]) for r in spark.read.parquet(f"{out}/quarantine/*").collect()}
    # Golden NPIs are one or two digits, so every row fails the ten-digit NPI rule.
    assert reasons == {("provider_pairs", "bad_npi"), ("provider_utilization", "bad_npi"), ("quality_scores", "bad_npi")}
    assert network_build.closed_vertices(spark, f"{out}/clean").count() == 0
    assert spark.read.parquet(f"{out}/clean/search_requests.parquet").count() == 6
