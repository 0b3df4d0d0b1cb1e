"""Network view: strong two-hop referral chains that start in a specialty, and what to draw of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.operators.build import ProviderGraph
from sharedcare.operators.graph import PATH_KEY, first_two_hop_paths, strong_edges
from sharedcare.plans.common import stored_graph
from sharedcare.plans.search import DEFAULT_SPECIALTY
from sharedcare.plans.sqltext import with_graph

PATIENTS_ABOVE = 20
WAIT_BELOW = 10
PATH_LIMIT = 100


def network_paths(
    graph: ProviderGraph,
    specialty: str,
    patients_above: int = PATIENTS_ABOVE,
    wait_below: int = WAIT_BELOW,
    limit: int = PATH_LIMIT,
) -> DataFrame:
    """First ``limit`` strong chains n->p->q with n in ``specialty``, plus the three last names.

    Only n is filtered by specialty.  Names are attached after the limit, so
    the joins touch at most ``limit`` rows.
    """
    strong = strong_edges(graph.edges, patients_above, wait_below)
    starts = graph.vertices.where(F.col("specialty") == F.lit(specialty)).select("npi")
    paths = first_two_hop_paths(strong, starts, limit)
    names = graph.vertices.select("npi", "last_name")
    for role in ("n", "p", "q"):
        paths = paths.join(
            names.select(F.col("npi").alias(f"{role}_npi"), F.col("last_name").alias(f"{role}_last_name")),
            f"{role}_npi",
            "left",
        )
    return paths.select(*PATH_KEY, "n_last_name", "p_last_name", "q_last_name")


def network_paths_by_specialty(
    graph: ProviderGraph,
    specialties: DataFrame | None = None,
    patients_above: int = PATIENTS_ABOVE,
    wait_below: int = WAIT_BELOW,
    limit: int = PATH_LIMIT,
) -> DataFrame:
    """First ``limit`` strong chains for every specialty (or those listed in ``specialties``) in one pass."""
    strong = strong_edges(graph.edges, patients_above, wait_below)
    starts = graph.vertices.where(F.col("specialty").isNotNull()).select("npi", "specialty")
    if specialties is not None:
        starts = starts.join(specialties.select("specialty").distinct(), "specialty", "left_semi")
    return first_two_hop_paths(strong, starts, limit, by=("specialty",)).select("specialty", *PATH_KEY)


def specialty_network(spark: SparkSession, data_dir: str, specialty: str = DEFAULT_SPECIALTY) -> DataFrame:
    """Strong two-hop referral chains starting at a provider of one specialty."""
    return network_paths(stored_graph(spark, data_dir), specialty)


_PATHS_CTE = """
, s AS (SELECT * FROM edges WHERE patient_count > 20 AND average_day_wait < 10),
  allpaths AS (
    SELECT h1.src AS n_npi, h1.dst AS p_npi, h2.dst AS q_npi, h1.patient_count AS hop1_patient_count,
           h1.average_day_wait AS hop1_day_wait, h2.patient_count AS hop2_patient_count,
           h2.average_day_wait AS hop2_day_wait, v.specialty AS specialty
    FROM s h1 JOIN s h2 ON h1.dst = h2.src JOIN vertices v ON v.npi = h1.src
    WHERE NOT (h1.src = h1.dst AND h2.dst = h2.src AND h1.patient_count = h2.patient_count
               AND h1.average_day_wait = h2.average_day_wait))"""

_PATH_ORDER = "n_npi, p_npi, q_npi, hop1_patient_count, hop1_day_wait, hop2_patient_count, hop2_day_wait"

SPECIALTY_NETWORK_SQL = with_graph(_PATHS_CTE.lstrip("\n") + f"""
SELECT p.n_npi, p.p_npi, p.q_npi, p.hop1_patient_count, p.hop1_day_wait, p.hop2_patient_count, p.hop2_day_wait,
       a.last_name AS n_last_name, b.last_name AS p_last_name, c.last_name AS q_last_name
FROM (SELECT * FROM allpaths WHERE specialty = '{DEFAULT_SPECIALTY}' ORDER BY {_PATH_ORDER} LIMIT {PATH_LIMIT}) p
LEFT JOIN vertices a ON a.npi = p.n_npi LEFT JOIN vertices b ON b.npi = p.p_npi LEFT JOIN vertices c ON c.npi = p.q_npi""")


def specialty_network_all_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 strong two-hop chains of every specialty, precomputed in one pass."""
    return network_paths_by_specialty(stored_graph(spark, data_dir))


SPECIALTY_NETWORK_ALL_SPECIALTIES_SQL = with_graph(_PATHS_CTE.lstrip("\n") + f"""
SELECT specialty, {_PATH_ORDER} FROM (
  SELECT *, row_number() OVER (PARTITION BY specialty ORDER BY {_PATH_ORDER}) AS r
  FROM allpaths WHERE specialty IS NOT NULL) t WHERE r <= {PATH_LIMIT}""")


def drawable_elements(paths: DataFrame, graph: ProviderGraph) -> DataFrame:
    """Distinct nodes (caption = last name, size = beneficiaries) and hops (thickness = patients) of paths."""
    nodes = (
        paths.select(F.explode(F.array("n_npi", "p_npi", "q_npi")).alias("npi"))
        .distinct()
        .join(graph.vertices.select("npi", "last_name", "total_unique_benes"), "npi", "left")
        .select(
            F.lit("node").alias("element"),
            F.col("npi").alias("src"),
            F.lit(None).cast("string").alias("dst"),
            F.col("last_name").alias("caption"),
            F.col("total_unique_benes").alias("size"),
            F.lit(None).cast("int").alias("thickness"),
            F.lit(None).cast("int").alias("day_wait"),
        )
    )
    hops = paths.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("n_npi").alias("src"),
                    F.col("p_npi").alias("dst"),
                    F.col("hop1_patient_count").alias("thickness"),
                    F.col("hop1_day_wait").alias("day_wait"),
                ),
                F.struct(
                    F.col("p_npi").alias("src"),
                    F.col("q_npi").alias("dst"),
                    F.col("hop2_patient_count").alias("thickness"),
                    F.col("hop2_day_wait").alias("day_wait"),
                ),
            )
        )
    ).distinct()
    edges = hops.select(
        F.lit("edge").alias("element"),
        "src",
        "dst",
        F.lit(None).cast("string").alias("caption"),
        F.lit(None).cast("int").alias("size"),
        "thickness",
        "day_wait",
    )
    return nodes.unionByName(edges)


def network_elements(spark: SparkSession, data_dir: str, specialty: str = DEFAULT_SPECIALTY) -> DataFrame:
    """Nodes and edges to draw for the specialty network, with caption, size and thickness."""
    g = stored_graph(spark, data_dir)
    return drawable_elements(network_paths(g, specialty), g)


NETWORK_ELEMENTS_SQL = with_graph(_PATHS_CTE.lstrip("\n") + f"""
, p AS (SELECT * FROM allpaths WHERE specialty = '{DEFAULT_SPECIALTY}' ORDER BY {_PATH_ORDER} LIMIT {PATH_LIMIT}),
  ids AS (SELECT n_npi AS npi FROM p UNION SELECT p_npi FROM p UNION SELECT q_npi FROM p),
  hops AS (SELECT n_npi AS src, p_npi AS dst, hop1_patient_count AS t, hop1_day_wait AS w FROM p
           UNION SELECT p_npi, q_npi, hop2_patient_count, hop2_day_wait FROM p)
SELECT 'node' AS element, ids.npi AS src, CAST(NULL AS VARCHAR) AS dst, v.last_name AS caption,
       v.total_unique_benes AS size, CAST(NULL AS INTEGER) AS thickness, CAST(NULL AS INTEGER) AS day_wait
FROM ids LEFT JOIN vertices v ON v.npi = ids.npi
UNION ALL
SELECT 'edge', src, dst, NULL, NULL, t, w FROM hops""")
