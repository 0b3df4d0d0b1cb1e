"""Influence: PageRank over the referral network and the searches ranked by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.functions import trim_ws, zip5
from sharedcare.operators import build
from sharedcare.operators.build import ProviderGraph
from sharedcare.operators.centrality import ego_pagerank as ego_scores
from sharedcare.operators.centrality import graph_pagerank, pagerank, rounded
from sharedcare.operators.graph import neighbor_cost, undirected_pairs
from sharedcare.operators.ranking import rank_within_groups, top_k
from sharedcare.plans.common import graph_of_year, inputs, stored_graph
from sharedcare.plans.request_batches import _REQ, requests_of_view
from sharedcare.plans.search import DEFAULT_SPECIALTY
from sharedcare.plans.sqltext import pagerank_ctes, sql_trim, with_graph

EGO_K = 5


def provider_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds of damped PageRank (d = 0.7) for every provider, rounded to six places."""
    return rounded(graph_pagerank(graph_of_year(spark, data_dir)))


_PR = "\n, links AS (SELECT DISTINCT src, dst FROM edges),\n" + pagerank_ctes("vertices", "links")

PROVIDER_PAGERANK_SQL = with_graph(_PR + "\nSELECT npi, round(score, 6) AS score FROM pr10")


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank where each provider passes influence in proportion to shared patients."""
    return rounded(graph_pagerank(graph_of_year(spark, data_dir), weighted=True))


WEIGHTED_PAGERANK_SQL = with_graph(
    "\n, wl AS (SELECT src, dst, sum(patient_count) AS w FROM edges GROUP BY src, dst HAVING sum(patient_count) > 0),\n"
    + pagerank_ctes("vertices", "wl", weighted=True)
    + "\nSELECT npi, round(score, 6) AS score FROM pr10"
)


def _influence_order() -> list:
    return [F.col("score").desc(), F.col("npi").asc()]


def influence_ranking(graph: ProviderGraph, groups: DataFrame | None = None, with_cost: bool = True) -> DataFrame:
    """Vertices ranked by PageRank within their (specialty, zip_code) group, with neighbour cost if asked for.

    Scores come from the whole graph; only the given ``groups`` are ranked.
    """
    v = graph.vertices
    if groups is not None:
        v = v.join(groups, ["specialty", "zip_code"], "left_semi")
    v = v.join(rounded(graph_pagerank(graph)), "npi")
    if with_cost:
        v = v.join(neighbor_cost(graph), "npi")
    return rank_within_groups(v, ("specialty", "zip_code"), _influence_order(), purpose="influence-ranking")


def influence_rank_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers ranked by PageRank within their specialty and zip code."""
    return influence_ranking(stored_graph(spark, data_dir), with_cost=False).select("specialty", "zip_code", "rank", "npi", "score")


INFLUENCE_RANK_BY_ZIP_SQL = with_graph(_PR + """
SELECT v.specialty, v.zip_code,
       CAST(row_number() OVER (PARTITION BY v.specialty, v.zip_code ORDER BY round(p.score, 6) DESC, v.npi) AS INTEGER) AS rank,
       v.npi, round(p.score, 6) AS score
FROM vertices v JOIN pr10 p ON v.npi = p.npi""")


def busiest_zip(graph: ProviderGraph, specialty: str) -> DataFrame:
    """One-row table: the non-null zip code with the most vertices of ``specialty``, ties to the smallest."""
    per_zip = (
        graph.vertices.where((F.col("specialty") == F.lit(specialty)) & F.col("zip_code").isNotNull())
        .groupBy("zip_code")
        .count()
    )
    return per_zip.orderBy(F.col("count").desc(), F.col("zip_code").asc()).limit(1).select("zip_code")


SEARCH_COLUMNS = (
    "rank",
    "npi",
    "last_name",
    "first_name",
    "cost_per_patient",
    "quality_score",
    "score",
    "neighbor_count",
    "neighbor_avg_cost",
)


def provider_search(
    spark: SparkSession, data_dir: str, specialty: str = DEFAULT_SPECIALTY, zip_code: str | None = None
) -> DataFrame:
    """Providers of a specialty and zip code ranked by influence, with cost, score and neighbours' cost.

    Scores and neighbour cost come from the whole graph; only matching
    providers are ranked.  Without ``zip_code`` the busiest zip code of the specialty is used.
    """
    g = stored_graph(spark, data_dir)
    area = busiest_zip(g, specialty) if zip_code is None else spark.createDataFrame([(zip_code,)], "zip_code string")
    ranked = influence_ranking(g, area.withColumn("specialty", F.lit(specialty)))
    return ranked.select(*SEARCH_COLUMNS).orderBy("rank")


_NAC = """
, und AS (SELECT DISTINCT src AS npi, dst AS nb FROM edges WHERE src <> dst
          UNION SELECT DISTINCT dst AS npi, src AS nb FROM edges WHERE src <> dst),
  nstat AS (SELECT u.npi, count(*) AS cnt, avg(v.cost_per_patient) AS ac
            FROM und u JOIN vertices v ON u.nb = v.npi GROUP BY u.npi),
  nac AS (SELECT v.npi, CAST(coalesce(s.cnt, 0) AS BIGINT) AS neighbor_count, s.ac AS neighbor_avg_cost
          FROM vertices v LEFT JOIN nstat s ON v.npi = s.npi),
  ranked AS (SELECT v.*, round(p.score, 6) AS score, n.neighbor_count, n.neighbor_avg_cost,
       CAST(row_number() OVER (PARTITION BY v.specialty, v.zip_code ORDER BY round(p.score, 6) DESC, v.npi) AS INTEGER) AS rank
     FROM vertices v JOIN pr10 p ON v.npi = p.npi JOIN nac n ON v.npi = n.npi)"""

PROVIDER_SEARCH_SQL = with_graph(_PR + _NAC + f"""
, z AS (SELECT zip_code FROM vertices WHERE specialty = '{DEFAULT_SPECIALTY}' AND zip_code IS NOT NULL
        GROUP BY zip_code ORDER BY count(*) DESC, zip_code LIMIT 1)
SELECT rank, npi, last_name, first_name, cost_per_patient, quality_score, score, neighbor_count, neighbor_avg_cost
FROM ranked WHERE specialty = '{DEFAULT_SPECIALTY}' AND zip_code IN (SELECT zip_code FROM z)""")


def batch_provider_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged search that names a zip code with the influence-ranked providers."""
    reqs = (
        requests_of_view(spark, data_dir, None)
        .withColumn("_zip", trim_ws("zip_code"))
        .where(F.col("_zip") != "")
        .select("request_id", "specialty", zip5("_zip").alias("zip_code"))
        .where(F.col("specialty").isNotNull())
    )
    ranked = influence_ranking(stored_graph(spark, data_dir), reqs.select("specialty", "zip_code").distinct())
    return reqs.join(ranked, ["specialty", "zip_code"]).select("request_id", "rank", "npi", "score", "neighbor_avg_cost")


BATCH_PROVIDER_SEARCH_SQL = with_graph(_PR + _NAC + f"""
, req AS (SELECT request_id, specialty, left({sql_trim('zip_code')}, 5) AS zip FROM ({_REQ}) q
          WHERE {sql_trim('zip_code')} <> '')
SELECT req.request_id, r.rank, r.npi, r.score, r.neighbor_avg_cost
FROM req JOIN ranked r ON req.specialty = r.specialty AND req.zip = r.zip_code""")


def most_connected_vertex(graph: ProviderGraph) -> DataFrame:
    """One-row table ``seed``: the vertex with the most distinct neighbours either way, ties to the smallest NPI."""
    counts = undirected_pairs(graph.edges).groupBy("npi").count()
    return counts.orderBy(F.col("count").desc(), F.col("npi").asc()).limit(1).select(F.col("npi").alias("seed"))


def ego_pagerank(spark: SparkSession, data_dir: str, seed: str | None = None, k: int = EGO_K) -> DataFrame:
    """A seed's top ``k`` neighbours by PageRank within the subgraph they induce.

    Without ``seed`` the most connected vertex is used.
    """
    g = stored_graph(spark, data_dir)
    seeds = most_connected_vertex(g) if seed is None else spark.createDataFrame([(seed,)], "seed string")
    return ego_scores(g.edges, seeds, k).select("rank", "npi", "score")


_EGO = """
, nb AS (SELECT DISTINCT seed, npi FROM (SELECT src AS seed, dst AS npi FROM edges UNION ALL SELECT dst, src FROM edges) t
         WHERE seed IN (SELECT seed FROM seeds)),
  links AS (SELECT DISTINCT src, dst FROM edges),
  sub AS (SELECT a.seed, l.src, l.dst FROM links l JOIN nb a ON l.src = a.npi JOIN nb b ON l.dst = b.npi AND a.seed = b.seed),
""" + pagerank_ctes("nb", "sub", by=("seed",)) + """,
  top AS (SELECT * FROM (SELECT seed, CAST(row_number() OVER (PARTITION BY seed ORDER BY round(score, 6) DESC, npi) AS INTEGER) AS rank,
                npi, round(score, 6) AS score FROM pr10) t WHERE rank <= 5)"""

EGO_PAGERANK_SQL = with_graph("""
, seeds AS (SELECT npi AS seed FROM (SELECT src AS npi, dst AS nb FROM edges UNION SELECT dst, src FROM edges) t
            GROUP BY npi ORDER BY count(*) DESC, npi LIMIT 1)""" + _EGO + """
SELECT rank, npi, score FROM top""")


def batch_ego_pagerank(spark: SparkSession, data_dir: str, k: int = EGO_K) -> DataFrame:
    """Answer every logged influence search with the seed's top neighbours by subgraph PageRank.

    Each distinct seed's neighbourhood is scored once, all seeds together.
    """
    reqs = (
        inputs(spark, data_dir)
        .requests()
        .where(F.col("result_view") == "influence")
        .select("request_id", trim_ws("seed_npi").alias("seed"))
        .where(F.col("seed") != "")
    )
    g = stored_graph(spark, data_dir)
    answers = ego_scores(g.edges, reqs.select("seed").distinct(), k)
    return reqs.join(answers, "seed").select("request_id", "rank", "npi", "score")


BATCH_EGO_PAGERANK_SQL = with_graph(f"""
, req AS (SELECT request_id, {sql_trim('seed_npi')} AS seed FROM search_requests
          WHERE result_view = 'influence' AND {sql_trim('seed_npi')} <> ''),
  seeds AS (SELECT DISTINCT seed FROM req)""" + _EGO + """
SELECT req.request_id, top.rank, top.npi, top.score FROM req JOIN top ON req.seed = top.seed""")


def pagerank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of each data year's closed graph, all years iterated together."""
    raw = inputs(spark, data_dir)
    by = ("pair_year",)
    pairs = raw.pairs()
    vertices = build.vertex_npis(raw.utilization(), pairs, by=by)
    links = build.closed_edges(pairs, raw.utilization(), by=by).select(*by, "src", "dst").distinct()
    return rounded(pagerank(vertices, links, by=by)).select("pair_year", "npi", "score")


def _year_graph_sql() -> str:
    # Year-aware versions of the closed-graph CTEs.
    return f"""roles_y AS (
  SELECT pair_year, npi, bool_or(s) AS sends, bool_or(rv) AS receives FROM (
    SELECT pair_year, from_npi AS npi, true AS s, false AS rv FROM provider_pairs
    UNION ALL SELECT pair_year, to_npi, false, true FROM provider_pairs) t
  WHERE npi IS NOT NULL GROUP BY pair_year, npi),
vy AS (SELECT DISTINCT r.pair_year, u.npi FROM provider_utilization u JOIN roles_y r ON u.npi = r.npi
       WHERE (coalesce(u.nppes_entity_code = 'I', false) AND r.sends) OR r.receives),
ly AS (SELECT DISTINCT p.pair_year, p.from_npi AS src, p.to_npi AS dst FROM provider_pairs p
       JOIN vy a ON a.pair_year = p.pair_year AND a.npi = p.from_npi
       JOIN vy b ON b.pair_year = p.pair_year AND b.npi = p.to_npi),
"""


PAGERANK_BY_YEAR_SQL = (
    "WITH "
    + _year_graph_sql()
    + pagerank_ctes("vy", "ly", by=("pair_year",))
    + "\nSELECT pair_year, npi, round(score, 6) AS score FROM pr10"
)


def requested_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seed NPIs named in search requests, trimmed, empty ones dropped."""
    r = inputs(spark, data_dir).requests().select(trim_ws("seed_npi").alias("seed"))
    return r.where(F.col("seed").isNotNull() & (F.col("seed") != "")).distinct()


def ego_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every seed named in search requests, its direct neighbours in the referral network."""
    from sharedcare.operators.centrality import neighbourhoods

    g = stored_graph(spark, data_dir)
    return neighbourhoods(g.edges, requested_seeds(spark, data_dir)).select("seed", "npi")


EGO_NEIGHBORS_SQL = with_graph(f"""
, s AS (SELECT DISTINCT {sql_trim('seed_npi')} AS seed FROM search_requests)
SELECT DISTINCT t.seed, t.npi FROM (SELECT src AS seed, dst AS npi FROM edges UNION ALL SELECT dst, src FROM edges) t
WHERE t.seed IN (SELECT seed FROM s WHERE seed IS NOT NULL AND seed <> '')""")


LEADERS_K = 10


def specialty_influence_leaders(spark: SparkSession, data_dir: str, k: int = LEADERS_K) -> DataFrame:
    """Per specialty, the ``k`` providers with the highest PageRank, as a serving table for the influence view.

    Scores are computed once on the whole closed graph; specialties are
    taken as stored and null specialties are left out.
    """
    g = stored_graph(spark, data_dir)
    scored = g.vertices.where(F.col("specialty").isNotNull()).select("npi", "specialty").join(
        rounded(graph_pagerank(g)), "npi"
    )
    return top_k(scored, _influence_order(), k, by=("specialty",)).select("specialty", "rank", "npi", "score")


SPECIALTY_INFLUENCE_LEADERS_SQL = with_graph(_PR + f"""
SELECT specialty, rank, npi, score FROM (
  SELECT v.specialty, CAST(row_number() OVER (PARTITION BY v.specialty ORDER BY round(p.score, 6) DESC, v.npi) AS INTEGER) AS rank,
         v.npi, round(p.score, 6) AS score
  FROM vertices v JOIN pr10 p ON v.npi = p.npi WHERE v.specialty IS NOT NULL) t
WHERE rank <= {LEADERS_K}""")
