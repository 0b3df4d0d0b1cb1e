"""The edges of a provider with very many are looked up without bringing them together."""

from __future__ import annotations

from pyspark.sql import functions as F

from sharedcare.operators.build import known_ends, restrict_edges

EDGE = "src string, dst string, patient_count int"


def made_up_edges():
    """A hub that receives from 60 providers and sends to 30, some of them unknown, among a few ordinary edges."""
    into = [(f"s{i}", "hub", i % 2) for i in range(60)]
    out = [("hub", f"r{i}", 1) for i in range(30)]
    return into + out + into[:5] + [("s1", "s2", 1), ("s3", "gone", 1), (None, "hub", 1), ("hub", None, 1), (None, None, 1), ("hub", "hub", 1)]


def test_edges_of_a_hub_travel_by_their_other_end(spark):
    edges = spark.createDataFrame(made_up_edges(), EDGE)
    known = [("hub",), *((f"s{i}",) for i in range(50)), *((f"r{i}",) for i in range(20))]
    names = {k for k, in known}
    for hub_known in (True, False):
        table = spark.createDataFrame(known if hub_known else known[1:], "npi string")
        found = known_ends(edges, table, busy_edges=20)
        told = {(r["src"], r["dst"]): (r["src_known"], r["dst_known"]) for r in found.collect()}
        is_known = lambda v: v in names and (hub_known or v != "hub")
        assert told == {(a, b): (is_known(a), is_known(b)) for a, b, _ in made_up_edges()}
        assert found.count() == len(made_up_edges())
        assert found.groupBy("edge_key").count().agg(F.max("count")).first()[0] <= 4


def test_restricted_edges_are_distinct_within_their_group(spark):
    edges = spark.createDataFrame([(2016, "a", "b"), (2016, "a", "b"), (2017, "a", "b"), (2017, "a", None)], "year int, src string, dst string")
    known = spark.createDataFrame([(2016, "a"), (2016, "b"), (2017, "a")], "year int, npi string")
    assert [tuple(r) for r in restrict_edges(edges, known, ("year",)).collect()] == [(2016, "a", "b")]


def test_looked_up_edges_stay_in_all_partitions(spark):
    """Merged partitions would give each task more edges to hold, the larger the input."""
    edges = spark.createDataFrame(made_up_edges(), EDGE)
    found = known_ends(edges, spark.createDataFrame([("hub",), ("s1",)], "npi string")).distinct()
    used = found.select(F.spark_partition_id().alias("p")).distinct().count()
    assert used > int(spark.conf.get("spark.sql.shuffle.partitions")) // 2
