"""Shared wiring for the named jobs: inputs of a data folder and the closed graph of a year."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sharedcare.operators.build import ProviderGraph, closed_graph
from sharedcare.session import stored_table
from sharedcare.sources.tables import DEFAULT_YEAR, RawInputs


def inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    return RawInputs(spark, data_dir)


def graph_of_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> ProviderGraph:
    """The closed provider graph built from one data year of the folder's tables."""
    raw = inputs(spark, data_dir)
    return closed_graph(raw.utilization(), raw.quality(), raw.pairs(year))


def stored_graph(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> ProviderGraph:
    """The closed graph of one year, written once as tables under the checkpoint root.

    Jobs that read the graph several times (paths, PageRank, neighbourhoods,
    iterative algorithms) use this so the build runs once.  Vertices (one row
    per NPI) are bucketed by ``npi``.  Edges are stored unbucketed: bucketing
    them by an endpoint would put every edge of a hub in one file read by one
    task, whereas plain files split evenly and leave skewed joins to adaptive
    execution.
    """
    g = graph_of_year(spark, data_dir, year)
    return ProviderGraph(
        vertices=stored_table(g.vertices, "graph-vertices", ["npi"]),
        edges=stored_table(g.edges, "graph-edges"),
    )
