"""Jobs that build and inspect the provider graph tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.functions import lenient_int
from sharedcare.operators import build
from sharedcare.plans.common import graph_of_year, inputs
from sharedcare.plans.sqltext import graph_ctes, sql_int, with_graph
from sharedcare.session import scratch_folder
from sharedcare.sources.tables import DEFAULT_YEAR


def provider_nodes(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Node table: eligible billing rows with quality scores, cost per patient and five-character zip."""
    raw = inputs(spark, data_dir)
    return build.provider_nodes(raw.utilization(), raw.quality(), raw.pairs(year))


PROVIDER_NODES_SQL = with_graph("SELECT * FROM nodes")


def referral_edges(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Edge table: a year's pairs with at least one billing endpoint, integer measures, deduplicated."""
    raw = inputs(spark, data_dir)
    return build.referral_edges(raw.pairs(year), raw.utilization())


REFERRAL_EDGES_SQL = f"""
SELECT DISTINCT 'REFERRED_TO' AS rel_type, from_npi AS src, to_npi AS dst,
       {sql_int('patient_count')} AS patient_count, {sql_int('average_day_wait')} AS average_day_wait
FROM provider_pairs
WHERE pair_year = {DEFAULT_YEAR}
  AND (from_npi IN (SELECT npi FROM provider_utilization WHERE npi IS NOT NULL)
       OR to_npi IN (SELECT npi FROM provider_utilization WHERE npi IS NOT NULL))
"""


def referral_edges_known_endpoints(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Edge table under the strict rule: both providers of a pair are in the billing data."""
    raw = inputs(spark, data_dir)
    return build.referral_edges(raw.pairs(year), raw.utilization(), endpoints="both")


REFERRAL_EDGES_KNOWN_ENDPOINTS_SQL = f"""
SELECT DISTINCT 'REFERRED_TO' AS rel_type, from_npi AS src, to_npi AS dst,
       {sql_int('patient_count')} AS patient_count, {sql_int('average_day_wait')} AS average_day_wait
FROM provider_pairs
WHERE pair_year = {DEFAULT_YEAR}
  AND from_npi IN (SELECT npi FROM provider_utilization WHERE npi IS NOT NULL)
  AND to_npi IN (SELECT npi FROM provider_utilization WHERE npi IS NOT NULL)
"""


def closed_vertices(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Closed-graph vertices: one row per NPI with the best score and the two billing totals."""
    return graph_of_year(spark, data_dir, year).vertices


CLOSED_VERTICES_SQL = with_graph("SELECT * FROM vertices")


def closed_edges(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Closed-graph edges: referral edges whose two endpoints are vertices."""
    return graph_of_year(spark, data_dir, year).edges


CLOSED_EDGES_SQL = with_graph("SELECT * FROM edges")


def eligible_providers(
    spark: SparkSession, data_dir: str, individuals_only: bool = False, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Billing providers the node build admits, with their sender and receiver flags."""
    raw = inputs(spark, data_dir)
    return build.eligible_providers(raw.utilization(), raw.pairs(year), individuals_only)


ELIGIBLE_PROVIDERS_SQL = f"""WITH {graph_ctes()}
SELECT DISTINCT npi, nppes_entity_code, sends, receives FROM elig"""


def organisation_receivers(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Organisations kept as receivers, dropped as senders only, or absent from the pairs."""
    raw = inputs(spark, data_dir)
    orgs = (
        raw.utilization()
        .where((F.col("nppes_entity_code") == "O") & F.col("npi").isNotNull())
        .select("npi")
        .distinct()
    )
    roles = build.pair_roles(raw.pairs(year))
    status = (
        F.when(F.coalesce(F.col("receives"), F.lit(False)), F.lit("kept"))
        .when(F.coalesce(F.col("sends"), F.lit(False)), F.lit("sender_only"))
        .otherwise(F.lit("absent"))
    )
    return orgs.join(roles, "npi", "left").select("npi", status.alias("status"))


ORGANISATION_RECEIVERS_SQL = f"""WITH {graph_ctes()}
SELECT o.npi,
       CASE WHEN coalesce(r.receives, false) THEN 'kept'
            WHEN coalesce(r.sends, false) THEN 'sender_only' ELSE 'absent' END AS status
FROM (SELECT DISTINCT npi FROM provider_utilization WHERE nppes_entity_code = 'O' AND npi IS NOT NULL) o
LEFT JOIN roles r ON o.npi = r.npi"""


def quality_score_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality score per provider: the highest readable score over all its rows and sources."""
    q = inputs(spark, data_dir).quality().where(F.col("npi").isNotNull())
    return q.groupBy("npi").agg(
        F.max(lenient_int("final_mips_score")).alias("quality_score"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("score_source").alias("sources"),
    )


QUALITY_SCORE_RESOLUTION_SQL = f"""
SELECT npi, max({sql_int('final_mips_score')}) AS quality_score, count(*) AS row_count,
       count(DISTINCT score_source) AS sources
FROM quality_scores WHERE npi IS NOT NULL GROUP BY npi"""


YEARLY_EDGE_SCHEMA = (
    "rel_type string, src string, dst string, patient_count int, average_day_wait int, dangling boolean, pair_year int"
)


def write_yearly_edges(spark: SparkSession, data_dir: str, out: str, years: list[int] | None = None) -> None:
    """Build the edge table of each data year and write it under ``out`` partitioned by ``pair_year``.

    With ``years`` only those years' partitions are replaced, also where a year
    has no edges any more; without, the whole table is.
    """
    raw = inputs(spark, data_dir)
    pairs = raw.pairs()
    if years is not None:
        pairs = pairs.where(F.col("pair_year").isin(list(years)))
    edges = build.referral_edges_flagged(pairs, raw.utilization(), by=("pair_year",))
    if years is None:
        edges.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("pair_year").parquet(out)
        return
    for year in years:
        of_year = edges.where(F.col("pair_year") == F.lit(year)).drop("pair_year")
        of_year.write.mode("overwrite").parquet(f"{out.rstrip('/')}/pair_year={year}")


def yearly_edge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every year's edge table partitioned by year and report edges, self-loops and dangling edges."""
    out = scratch_folder(spark, "yearly-edges")
    write_yearly_edges(spark, data_dir, out)
    return (
        spark.read.schema(YEARLY_EDGE_SCHEMA)
        .parquet(out)
        .groupBy("pair_year")
        .agg(
            F.count(F.lit(1)).alias("edges"),
            F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"),
            F.count(F.when(F.col("dangling"), 1)).alias("dangling"),
        )
    )


YEARLY_EDGE_SNAPSHOTS_SQL = f"""
WITH k AS (SELECT DISTINCT npi FROM provider_utilization WHERE npi IS NOT NULL),
e AS (SELECT DISTINCT pair_year, from_npi AS src, to_npi AS dst,
             {sql_int('patient_count')} AS pc, {sql_int('average_day_wait')} AS w
      FROM provider_pairs WHERE from_npi IN (SELECT npi FROM k) OR to_npi IN (SELECT npi FROM k))
SELECT pair_year, count(*) AS edges, count(*) FILTER (WHERE src = dst) AS self_loops,
       count(*) FILTER (WHERE NOT (coalesce(src IN (SELECT npi FROM k), false) AND coalesce(dst IN (SELECT npi FROM k), false))) AS dangling
FROM e GROUP BY pair_year"""
