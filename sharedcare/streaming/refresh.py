"""Incremental refresh of the closed graph's edges from newly landed pair records.

State kept under one folder:

* ``edge_rows/``  -- distinct typed edge rows of the year seen so far;
* ``roles/``      -- which NPIs send and receive in the year's pairs;
* ``progress/``   -- the latest ``loaded_at`` each run handled.

A run reads only records loaded after the recorded progress, appends their
edge rows and roles, and records its progress last.  Both stores are read
through ``distinct``/``max``, so a run that stopped after writing its rows
but before recording progress is simply repeated on restart without
changing the result.  The closed edges are then derived from the stores,
which are far smaller than the raw records, and equal a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.operators import build
from sharedcare.sources.tables import DEFAULT_YEAR
from sharedcare.streaming.common import read_or_none


def last_progress(spark: SparkSession, state: str) -> DataFrame | None:
    return read_or_none(spark, f"{state}/progress")


def refresh_run(
    spark: SparkSession, pairs: DataFrame, state: str, year: int = DEFAULT_YEAR, until: str | None = None
) -> None:
    """Handle the records loaded after the last recorded progress (and not after ``until``, if given)."""
    progress = last_progress(spark, state)
    new = pairs
    if progress is not None:
        # A run that found no record leaves no time to compare with: nothing is handled yet.
        handled = progress.select(F.max("loaded_at")).scalar()
        new = new.where(handled.isNull() | (F.col("loaded_at") > handled))
    if until is not None:
        new = new.where(F.col("loaded_at") <= F.lit(until).cast("timestamp"))
    of_year = new.where(F.col("pair_year") == F.lit(year))
    build.edge_rows(of_year).distinct().write.mode("append").parquet(f"{state}/edge_rows")
    build.pair_roles(of_year).select("npi", "sends", "receives").write.mode("append").parquet(f"{state}/roles")
    (
        new.agg(F.max("loaded_at").alias("loaded_at"))
        .where(F.col("loaded_at").isNotNull())
        .write.mode("append")
        .parquet(f"{state}/progress")
    )


def refreshed_closed_edges(spark: SparkSession, utilization: DataFrame, state: str) -> DataFrame:
    """The closed edges implied by everything the runs have handled so far."""
    roles = (
        spark.read.parquet(f"{state}/roles")
        .groupBy("npi")
        .agg(F.max("sends").alias("sends"), F.max("receives").alias("receives"))
    )
    individual = F.coalesce(F.col("nppes_entity_code") == F.lit("I"), F.lit(False))
    npis = (
        utilization.join(roles, "npi")
        .where((individual & F.col("sends")) | F.col("receives"))
        .select("npi")
        .distinct()
    )
    return build.restrict_edges(spark.read.parquet(f"{state}/edge_rows"), npis).select(*build.EDGE_COLUMNS)
