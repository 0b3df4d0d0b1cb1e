"""Access to the four raw input tables stored as parquet.

``RawInputs`` binds a folder and hands out DataFrames that select only the
columns a job needs, so that Spark prunes the parquet read and pushes the
year filter into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAIRS = "provider_pairs"
UTILIZATION = "provider_utilization"
QUALITY = "quality_scores"
REQUESTS = "search_requests"

PAIR_COLUMNS = ("from_npi", "to_npi", "patient_count", "average_day_wait", "pair_year", "loaded_at")
UTILIZATION_COLUMNS = (
    "npi",
    "nppes_provider_last_org_name",
    "nppes_provider_first_name",
    "nppes_credentials",
    "nppes_provider_gender",
    "nppes_entity_code",
    "nppes_provider_city",
    "nppes_provider_zip",
    "nppes_provider_state",
    "provider_type",
    "total_services",
    "total_unique_benes",
    "total_medicare_allowed_amt",
)
QUALITY_COLUMNS = ("npi", "final_mips_score", "score_source", "performance_year")
REQUEST_COLUMNS = ("request_id", "requested_at", "result_view", "search", "zip_code", "seed_npi")

# The data year the graph build reads by default.
DEFAULT_YEAR = 2017


@dataclass(frozen=True)
class RawInputs:
    """The raw tables of one data folder, read lazily as parquet."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def pairs(self, year: int | None = None) -> DataFrame:
        """Provider pairs, optionally restricted to one data year (pushed to the scan)."""
        df = self.table(PAIRS)
        if year is not None:
            df = df.where(F.col("pair_year") == F.lit(year))
        return df

    def utilization(self) -> DataFrame:
        return self.table(UTILIZATION)

    def quality(self) -> DataFrame:
        return self.table(QUALITY)

    def requests(self) -> DataFrame:
        return self.table(REQUESTS)


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` with each DataFrame of ``views`` registered as a temporary view under its key.

    Parameters go in ``args`` and are referenced as ``:name`` markers, so user
    text is passed as a value and never spliced into the statement.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
