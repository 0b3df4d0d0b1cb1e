"""Approximate answers that keep a small fixed memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.functions import trim_ws
from sharedcare.operators.sketches import distinct_estimate, heavy_hitters, quantile_estimates
from sharedcare.plans.common import graph_of_year, inputs
from sharedcare.sources.tables import DEFAULT_YEAR


def approx_distinct_neighbors(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Estimated number of distinct referral partners of each provider from sketches that start small.

    NPIs are trimmed; rows with a null or blank endpoint name no pair and are left out.
    """
    p = inputs(spark, data_dir).pairs(year)
    f, t = trim_ws("from_npi"), trim_ws("to_npi")
    sides = F.array(F.struct(f.alias("npi"), t.alias("partner")), F.struct(t.alias("npi"), f.alias("partner")))
    links = (
        p.where((f != "") & (t != ""))
        .select(F.inline(sides))
        .where(F.col("npi") != F.col("partner"))
    )
    sketch = F.hll_sketch_agg("partner", F.lit(12))
    return links.groupBy("npi").agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_partners"))


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of cost per patient per specialty, in one pass."""
    v = graph_of_year(spark, data_dir).vertices.where(
        F.col("specialty").isNotNull() & F.col("cost_per_patient").isNotNull()
    )
    return quantile_estimates(v, "specialty", "cost_per_patient", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_hub_receivers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Receivers that account for more than ``share`` of all pair records."""
    p = inputs(spark, data_dir).pairs().select("to_npi").where(F.col("to_npi").isNotNull())
    return heavy_hitters(p, "to_npi", share)


def approx_distinct_pairs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct provider pairs per data year (HyperLogLog++, 0.5% deviation)."""
    p = inputs(spark, data_dir).pairs()
    f, t = trim_ws("from_npi"), trim_ws("to_npi")
    keys = p.select("pair_year", f.alias("f"), t.alias("t")).where(
        F.col("f").isNotNull() & (F.col("f") != "") & F.col("t").isNotNull() & (F.col("t") != "")
    )
    return distinct_estimate(keys, ["pair_year"], F.struct("f", "t"), 0.005).withColumnRenamed("est", "est_pairs")
