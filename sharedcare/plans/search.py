"""Specialty search: the costliest providers of a specialty, as the search page lists them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.functions import cost_per_bene
from sharedcare.operators.build import ProviderGraph
from sharedcare.operators.ranking import top_k
from sharedcare.plans.common import graph_of_year
from sharedcare.plans.sqltext import with_graph

DEFAULT_SPECIALTY = "Endocrinology"
TOP_K = 25


def _with_cost_per_bene(vertices: DataFrame) -> DataFrame:
    return vertices.withColumn(
        "cost_per_bene", cost_per_bene("total_medicare_allowed_amt", "total_unique_benes")
    ).withColumnRenamed("total_unique_benes", "total_bene")


def cost_order() -> tuple:
    return (F.col("cost_per_bene").desc_nulls_last(), F.col("npi").asc())


def costliest_specialists(graph: ProviderGraph, specialty: str, k: int = TOP_K) -> DataFrame:
    """Top ``k`` providers of one specialty by allowed amount per beneficiary.

    The specialty matches exactly (case and spaces matter) and is passed as a
    literal value.  Nulls sort last and ties go to the smaller NPI, so the
    list is deterministic.
    """
    chosen = graph.vertices.where(F.col("specialty") == F.lit(specialty))
    ranked = top_k(_with_cost_per_bene(chosen), cost_order(), k)
    return ranked.select("rank", "npi", "last_name", "first_name", "total_bene", "cost_per_bene")


def costliest_by_specialty(graph: ProviderGraph, k: int = TOP_K) -> DataFrame:
    """The costliest-``k`` list of every specialty in one pass, as a serving table."""
    v = _with_cost_per_bene(graph.vertices.where(F.col("specialty").isNotNull()))
    return top_k(v, cost_order(), k, by=("specialty",)).select(
        "specialty", "rank", "npi", "total_bene", "cost_per_bene"
    )


def top_specialists(
    spark: SparkSession, data_dir: str, specialty: str = DEFAULT_SPECIALTY, k: int = TOP_K
) -> DataFrame:
    """The ``k`` providers of a specialty who cost Medicare the most per beneficiary."""
    return costliest_specialists(graph_of_year(spark, data_dir), specialty, k)


_COST_PER_BENE = (
    "CASE WHEN total_unique_benes <> 0 THEN total_medicare_allowed_amt / CAST(total_unique_benes AS DOUBLE) END"
)

TOP_SPECIALISTS_SQL = with_graph(f"""
SELECT CAST(row_number() OVER (ORDER BY cost_per_bene DESC NULLS LAST, npi) AS INTEGER) AS rank,
       npi, last_name, first_name, total_bene, cost_per_bene FROM (
  SELECT npi, last_name, first_name, total_unique_benes AS total_bene, {_COST_PER_BENE} AS cost_per_bene
  FROM vertices WHERE specialty = '{DEFAULT_SPECIALTY}'
  ORDER BY cost_per_bene DESC NULLS LAST, npi LIMIT {TOP_K}) t""")


def top_specialists_all_specialties(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The costliest-25 list for every specialty, precomputed for the search page."""
    return costliest_by_specialty(graph_of_year(spark, data_dir), k)


TOP_SPECIALISTS_ALL_SPECIALTIES_SQL = with_graph(f"""
SELECT specialty, rank, npi, total_bene, cost_per_bene FROM (
  SELECT specialty, CAST(row_number() OVER (PARTITION BY specialty ORDER BY cost_per_bene DESC NULLS LAST, npi) AS INTEGER) AS rank,
         npi, total_bene, cost_per_bene FROM (
    SELECT specialty, npi, total_unique_benes AS total_bene, {_COST_PER_BENE} AS cost_per_bene
    FROM vertices WHERE specialty IS NOT NULL) a) b
WHERE rank <= {TOP_K}""")
