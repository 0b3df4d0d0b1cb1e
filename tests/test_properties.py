"""Invariants of the graph build on generated inputs (hypothesis), with repeats and odd values."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sharedcare.operators.build import closed_graph, eligible_providers, provider_nodes, referral_edges
from sharedcare.operators.centrality import graph_pagerank
from sharedcare.sources.tables import sql_over_views
from tests.golden import PAIR_SCHEMA, QUALITY_SCHEMA, UTIL_SCHEMA

NPIS = [f"100000000{i}" for i in range(6)] + [" 1000000001", "", None]
MEASURES = ["25", "3.9", "11", " 23 ", "1e2", "NA", "<11", "-5", "", None]
LOAD = dt.datetime(2018, 3, 1)

pair_rows = st.lists(
    st.tuples(st.sampled_from(NPIS), st.sampled_from(NPIS), st.sampled_from(MEASURES), st.sampled_from(MEASURES)),
    min_size=0,
    max_size=25,
)
util_rows = st.lists(
    st.tuples(st.sampled_from(NPIS), st.sampled_from(["I", "O", None]), st.sampled_from(["Urology", "urology ", "Nephrology"]),
              st.sampled_from(MEASURES), st.sampled_from(MEASURES)),
    min_size=0,
    max_size=10,
)
quality_rows = st.lists(st.tuples(st.sampled_from(NPIS), st.sampled_from(MEASURES)), max_size=8)


def _frames(spark, pairs, utils, scores):
    p = spark.createDataFrame([(f, t, c, w, 2017, LOAD) for f, t, c, w in pairs], PAIR_SCHEMA)
    u = spark.createDataFrame(
        [(n, "NAME", None, None, None, e, None, "021011234", None, s, "1", b, a) for n, e, s, a, b in utils], UTIL_SCHEMA
    )
    q = spark.createDataFrame([(n, s, "individual", 2017) for n, s in scores], QUALITY_SCHEMA)
    return p, u, q


def _bag(df):
    return sorted((tuple("" if v is None else str(v) for v in r) for r in df.collect()))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(pair_rows, util_rows, quality_rows)
def test_build_invariants(spark, pairs, utils, scores):
    p, u, q = _frames(spark, pairs, utils, scores)
    g = closed_graph(u, q, p)
    vertices = g.vertices.collect()
    npis = [r["npi"] for r in vertices]
    assert len(npis) == len(set(npis)) and None not in npis
    assert g.edges.join(g.vertices.select(F.col("npi").alias("src")), "src", "left_anti").count() == 0
    assert g.edges.join(g.vertices.select(F.col("npi").alias("dst")), "dst", "left_anti").count() == 0

    # Repeating and reordering input rows changes nothing.
    p2, u2, q2 = _frames(spark, list(reversed(pairs)) * 2, utils * 2, scores + scores)
    assert _bag(provider_nodes(u, q, p)) == _bag(provider_nodes(u2, q2, p2))
    assert _bag(referral_edges(p, u)) == _bag(referral_edges(p2, u2))

    # The strict eligibility rule admits a subset.
    strict = set(_bag(eligible_providers(u, p, individuals_only=True).select("npi")))
    assert strict <= set(_bag(eligible_providers(u, p).select("npi")))

    scores_out = graph_pagerank(g).collect()
    assert len(scores_out) == len(npis)
    assert all(r["score"] >= 0.3 - 1e-12 for r in scores_out)


def test_sql_over_views_takes_values_as_parameters(spark):
    df = spark.createDataFrame([("Urology", 1), ("Nephrology", 2)], "specialty string, n int")
    # A made-up search string that would break a statement built by concatenation.
    hostile = "Urology') OR ('1'='1"
    out = sql_over_views(spark, {"v": df}, "SELECT n FROM v WHERE specialty = :s", {"s": hostile})
    assert out.count() == 0
    assert sql_over_views(spark, {"v": df}, "SELECT n FROM v WHERE specialty = :s", {"s": "Urology"}).count() == 1
