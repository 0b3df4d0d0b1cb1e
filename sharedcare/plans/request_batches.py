"""Answer the logged search requests in bulk, one Spark job per kind of search.

Each request's specialty is cleaned the way the search form posts it
(white space and one pair of enclosing backticks removed, case kept).  The
answers are computed once per *distinct* requested specialty and then joined
to the requests, so a popular specialty costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.functions import clean_search
from sharedcare.plans.common import graph_of_year, inputs, stored_graph
from sharedcare.plans.network_view import PATH_LIMIT, _PATH_ORDER, _PATHS_CTE, network_paths_by_specialty
from sharedcare.plans.search import _COST_PER_BENE, TOP_K, costliest_by_specialty
from sharedcare.plans.sqltext import sql_clean_search, with_graph
from sharedcare.operators.graph import PATH_KEY


def requests_of_view(spark: SparkSession, data_dir: str, view: str | None) -> DataFrame:
    """Requests (optionally of one ``result_view``) with the cleaned ``specialty``."""
    r = inputs(spark, data_dir).requests()
    if view is not None:
        r = r.where(F.col("result_view") == F.lit(view))
    return r.withColumn("specialty", clean_search("search"))


def batch_top_specialists(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The costliest-25 list for every logged specialists search."""
    reqs = requests_of_view(spark, data_dir, "specialists").where(F.col("specialty").isNotNull())
    g = graph_of_year(spark, data_dir)
    wanted = reqs.select("specialty").distinct()
    lists = costliest_by_specialty(g, k).join(wanted, "specialty", "left_semi")
    return reqs.select("request_id", "specialty").join(lists, "specialty", "inner").select(
        "request_id", "rank", "npi", "cost_per_bene"
    )


_REQ = "SELECT request_id, {clean} AS specialty, result_view, zip_code, seed_npi FROM search_requests".format(
    clean=sql_clean_search("search")
)

BATCH_TOP_SPECIALISTS_SQL = with_graph(f"""
, req AS ({_REQ}),
  lists AS (SELECT * FROM (
    SELECT specialty, CAST(row_number() OVER (PARTITION BY specialty ORDER BY cpb DESC NULLS LAST, npi) AS INTEGER) AS rank,
           npi, cpb AS cost_per_bene
    FROM (SELECT specialty, npi, {_COST_PER_BENE} AS cpb FROM vertices WHERE specialty IS NOT NULL) a) b WHERE rank <= {TOP_K})
SELECT req.request_id, lists.rank, lists.npi, lists.cost_per_bene
FROM req JOIN lists ON req.specialty = lists.specialty WHERE req.result_view = 'specialists'""")


def batch_specialty_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 strong two-hop chains for every logged network-view search."""
    reqs = requests_of_view(spark, data_dir, "network").where(F.col("specialty").isNotNull())
    g = stored_graph(spark, data_dir)
    paths = network_paths_by_specialty(g, reqs.select("specialty").distinct())
    return reqs.select("request_id", "specialty").join(paths, "specialty", "inner").select("request_id", *PATH_KEY)


BATCH_SPECIALTY_NETWORK_SQL = with_graph(_PATHS_CTE.lstrip("\n") + f"""
, req AS ({_REQ}),
  firsts AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY specialty ORDER BY {_PATH_ORDER}) AS r FROM allpaths WHERE specialty IS NOT NULL) t
    WHERE r <= {PATH_LIMIT})
SELECT req.request_id, {", ".join("f." + c for c in PATH_KEY)}
FROM req JOIN firsts f ON req.specialty = f.specialty WHERE req.result_view = 'network'""")


def search_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged searches by cleaned specialty and view, flagging those that match no specialty in the graph."""
    reqs = requests_of_view(spark, data_dir, None).withColumnRenamed("specialty", "search_key")
    known = (
        graph_of_year(spark, data_dir)
        .vertices.where(F.col("specialty").isNotNull())
        .select(F.col("specialty").alias("_known"))
        .distinct()
    )
    summary = reqs.groupBy("search_key", "result_view").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    return summary.join(known, F.col("search_key") == F.col("_known"), "left").select(
        "search_key", "result_view", "requests", "first_at", "last_at", F.col("_known").isNotNull().alias("known")
    )


SEARCH_REQUEST_SUMMARY_SQL = with_graph(f"""
, req AS (SELECT {sql_clean_search("search")} AS search_key, result_view, requested_at FROM search_requests)
SELECT search_key, result_view, count(*) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at,
       coalesce(search_key IN (SELECT specialty FROM vertices WHERE specialty IS NOT NULL), false) AS known
FROM req GROUP BY search_key, result_view""")
