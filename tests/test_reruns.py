"""Jobs that run again on state of earlier runs, and statistics without spread."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sharedcare.__main__ import _value
from sharedcare.operators.build import ProviderGraph
from sharedcare.plans import influence, network_analytics, network_build
from sharedcare.plans.common import inputs
from sharedcare.streaming.refresh import refresh_run, refreshed_closed_edges
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden-reruns")))


def test_refresh_after_a_run_without_records(spark, golden, tmp_path):
    raw, state = inputs(spark, golden), str(tmp_path / "state")
    refresh_run(spark, raw.pairs(), state, until="1999-01-01")
    refresh_run(spark, raw.pairs(), state)
    refresh_run(spark, raw.pairs(), state)
    got = refreshed_closed_edges(spark, raw.utilization(), state)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, network_build.closed_edges(spark, golden).select(*got.columns).collect()), key=str)


def test_year_that_becomes_empty_is_cleared(spark, golden, tmp_path):
    out = str(tmp_path / "years")
    network_build.write_yearly_edges(spark, golden, out)
    read = lambda: {r["pair_year"]: r["count"] for r in spark.read.schema(network_build.YEARLY_EDGE_SCHEMA).parquet(out).groupBy("pair_year").count().collect()}
    before = read()
    empty = str(tmp_path / "emptied")
    for name in ("provider_pairs", "provider_utilization", "quality_scores", "search_requests"):
        table = spark.read.parquet(f"{golden}/{name}.parquet")
        (table.where(F.col("pair_year") != 2017) if name == "provider_pairs" else table).write.parquet(f"{empty}/{name}.parquet")
    network_build.write_yearly_edges(spark, empty, out, years=[2017])
    assert 2017 in before and read() == {y: n for y, n in before.items() if y != 2017}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_correlation_of_constant_scores_is_null(spark, monkeypatch, ansi):
    vertices = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("b", 1, 1), ("b", 2, 2), ("c", 1, 1)], "specialty string, cost_per_patient int, quality_score int")
    monkeypatch.setattr(network_analytics, "graph_of_year", lambda *_: ProviderGraph(vertices, vertices))
    was = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {r["specialty"]: r["correlation"] for r in network_analytics.cost_quality_correlation(spark, "").collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", was)
    assert got == {"a": None, "b": pytest.approx(1.0), "c": None}


def test_parameters_keep_their_declared_type():
    assert _value(influence.provider_search, "zip_code", "02101") == "02101"
    assert _value(influence.ego_pagerank, "k", "7") == 7
