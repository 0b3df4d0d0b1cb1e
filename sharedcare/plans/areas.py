"""Local care: the best providers of each area, and the network around the areas people search for.

An area is a specialty within one zip code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharedcare.functions import trim_ws, zip5
from sharedcare.operators.build import ProviderGraph
from sharedcare.operators.centrality import graph_pagerank, rounded
from sharedcare.plans.common import stored_graph
from sharedcare.plans.influence import _PR
from sharedcare.plans.request_batches import _REQ, requests_of_view
from sharedcare.plans.sqltext import sql_trim, with_graph
from sharedcare.session import stored_table

AREA = ("specialty", "zip_code")


def unbeaten(providers: DataFrame, by: tuple[str, ...] = AREA) -> DataFrame:
    """Providers that no other of their group matches or beats on cost, quality and score together.

    ``providers`` has ``cost_per_patient`` (lower is better), ``quality_score``
    and ``score`` (higher is better), none of them null.  Providers equal in
    all three stay or go together.

    Providers are never compared in pairs.  For every quality score that occurs
    in a group, a running maximum over rising cost tells whether a provider
    with that score is beaten by one of at least that quality.  Quality scores
    are whole numbers from 0 to 100, which bounds how often a row is repeated;
    rows beaten by one of the same quality are dropped before.
    """
    best = providers.groupBy(*by, "quality_score", "cost_per_patient").agg(F.max("score").alias("score"))
    cheaper = Window.partitionBy(*by, "quality_score").orderBy("cost_per_patient").rowsBetween(Window.unboundedPreceding, -1)
    ahead = best.withColumn("_best", F.max("score").over(cheaper)).where(F.col("_best").isNull() | (F.col("_best") < F.col("score")))
    ahead = stored_table(ahead.drop("_best"), "unbeaten-at-quality")
    levels = ahead.groupBy(*by).agg(F.collect_set("quality_score").alias("_levels"))
    at_level = ahead.join(levels, list(by)).withColumn(
        "_level", F.explode(F.filter("_levels", lambda level: level <= F.col("quality_score")))
    )
    before = (
        Window.partitionBy(*by, "_level")
        .orderBy("cost_per_patient", F.desc("quality_score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    kept = (
        at_level.withColumn("_best", F.max("score").over(before))
        .where((F.col("_level") == F.col("quality_score")) & (F.col("_best").isNull() | (F.col("_best") < F.col("score"))))
        .select(*by, "quality_score", "cost_per_patient", "score")
    )
    return providers.join(kept, [*by, "quality_score", "cost_per_patient", "score"], "left_semi")


def best_value_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The providers of each area that no other there matches or beats on cost, quality and influence together."""
    g = stored_graph(spark, data_dir)
    complete = g.vertices.dropna(subset=[*AREA, "cost_per_patient", "quality_score"])
    scored = complete.join(rounded(graph_pagerank(g)), "npi")
    return unbeaten(scored).select(*AREA, "npi", "last_name", "first_name", "cost_per_patient", "quality_score", "score")


BEST_VALUE_PROVIDERS_SQL = with_graph(_PR + """
, c AS (SELECT v.specialty, v.zip_code, v.npi, v.last_name, v.first_name, v.cost_per_patient, v.quality_score, round(p.score, 6) AS score
        FROM vertices v JOIN pr10 p ON v.npi = p.npi
        WHERE v.specialty IS NOT NULL AND v.zip_code IS NOT NULL AND v.cost_per_patient IS NOT NULL AND v.quality_score IS NOT NULL)
SELECT * FROM c b WHERE NOT EXISTS (
  SELECT 1 FROM c a WHERE a.specialty = b.specialty AND a.zip_code = b.zip_code
    AND a.cost_per_patient <= b.cost_per_patient AND a.quality_score >= b.quality_score AND a.score >= b.score
    AND (a.cost_per_patient < b.cost_per_patient OR a.quality_score > b.quality_score OR a.score > b.score))""")


def area_links(graph: ProviderGraph, areas: DataFrame) -> DataFrame:
    """Every directed link with an end in one of the ``areas`` (``specialty``, ``zip_code``), with its patients.

    A provider belongs to one area, so a link shows in two areas at most.
    """
    locals_ = graph.vertices.join(areas, list(AREA), "left_semi").select("npi", F.struct(*AREA).alias("area"))
    ends = graph.edges.where(F.col("src") != F.col("dst"))
    for end in ("src", "dst"):
        ends = ends.join(locals_.select(F.col("npi").alias(end), F.col("area").alias(f"_{end}")), end, "left")
    links = ends.where(F.col("_src").isNotNull() | F.col("_dst").isNotNull()).groupBy("src", "dst", "_src", "_dst")
    links = links.agg(F.coalesce(F.sum("patient_count"), F.lit(0)).alias("patients"))
    shown = links.withColumn("_area", F.explode(F.array_distinct(F.array_compact(F.array("_src", "_dst")))))
    return shown.select(
        "_area.specialty", "_area.zip_code", "src", "dst", "patients",
        F.col("_src").eqNullSafe(F.col("_area")).alias("src_local"),
        F.col("_dst").eqNullSafe(F.col("_area")).alias("dst_local"),
    )


def searched_area_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every specialty and zip code that was searched, its providers' links to anyone."""
    asked = requests_of_view(spark, data_dir, None).where(trim_ws("zip_code") != "")
    areas = asked.select("specialty", zip5(trim_ws("zip_code")).alias("zip_code")).distinct()
    return area_links(stored_graph(spark, data_dir), areas)


SEARCHED_AREA_NETWORKS_SQL = with_graph(f"""
, area AS (SELECT DISTINCT specialty, left({sql_trim('zip_code')}, 5) AS zip_code FROM ({_REQ}) q WHERE {sql_trim('zip_code')} <> ''),
  loc AS (SELECT v.npi, a.specialty, a.zip_code FROM vertices v JOIN area a ON v.specialty = a.specialty AND v.zip_code = a.zip_code),
  l AS (SELECT src, dst, CAST(coalesce(sum(patient_count), 0) AS BIGINT) AS patients FROM edges WHERE src <> dst GROUP BY src, dst),
  shown AS (SELECT loc.specialty, loc.zip_code, l.* FROM l JOIN loc ON l.src = loc.npi
            UNION SELECT loc.specialty, loc.zip_code, l.* FROM l JOIN loc ON l.dst = loc.npi)
SELECT s.*, EXISTS (SELECT 1 FROM loc WHERE loc.npi = s.src AND loc.specialty = s.specialty AND loc.zip_code = s.zip_code) AS src_local,
       EXISTS (SELECT 1 FROM loc WHERE loc.npi = s.dst AND loc.specialty = s.specialty AND loc.zip_code = s.zip_code) AS dst_local
FROM shown s""")
