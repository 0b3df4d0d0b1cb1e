"""Care coordination per specialty: how far strong referral chains reach, and whether partners go with better outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharedcare.operators.build import ProviderGraph
from sharedcare.operators.graph import strong_edges, undirected_pairs
from sharedcare.plans.common import stored_graph
from sharedcare.plans.network_view import _PATHS_CTE
from sharedcare.plans.sqltext import with_graph


def chain_reach(graph: ProviderGraph) -> DataFrame:
    """Per specialty: distinct first, reached and last providers of all strong two-hop chains.

    Chains are never listed.  First hops are counted per specialty and middle
    provider; the second hops then follow once per such pair.  Two hops may not
    use the same edge row, which only a self-loop could.
    """
    strong = strong_edges(graph.edges)
    specialties = graph.vertices.where(F.col("specialty").isNotNull()).select("npi", "specialty")
    leaving = strong.groupBy(F.col("src").alias("dst")).agg(F.count("*").alias("_leaving"))
    own = F.col("src") == F.col("dst")
    first = strong.join(specialties.withColumnRenamed("npi", "src"), "src").join(leaving, "dst").where(F.col("_leaving") > own.cast("int"))
    middle = first.groupBy("specialty", F.col("dst").alias("src")).agg(F.count("*").alias("_rows"), F.max(~own).alias("_others"))
    last = strong.select("src", "dst").distinct().join(middle, "src").where(~own | F.col("_others") | (F.col("_rows") > 1))
    role = lambda column, starts, ends: [
        "specialty", F.col(column).alias("npi"), F.lit(starts).alias("starts"), F.lit(not starts).alias("reached"), F.lit(ends).alias("ends"),
    ]
    seen = (
        first.select(*role("src", True, False))
        .unionByName(middle.select(*role("src", False, False)))
        .unionByName(last.select(*role("dst", False, True)))
        .unionByName(specialties.select("specialty", "npi", *(F.lit(False).alias(c) for c in ("starts", "reached", "ends"))))
    )
    once = seen.groupBy("specialty", "npi").agg(*(F.max(c).alias(c) for c in ("starts", "reached", "ends")))
    return once.groupBy("specialty").agg(
        F.count_if("starts").alias("starters"), F.count_if("reached").alias("reached"), F.count_if("ends").alias("chain_ends")
    )


def chain_reach_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many providers the strong two-hop referral chains of each specialty reach."""
    return chain_reach(stored_graph(spark, data_dir))


CHAIN_REACH_BY_SPECIALTY_SQL = with_graph(_PATHS_CTE.lstrip("\n") + """
, r AS (SELECT specialty, p_npi AS npi FROM allpaths UNION SELECT specialty, q_npi FROM allpaths),
  a AS (SELECT specialty, count(DISTINCT n_npi) AS starters, count(DISTINCT q_npi) AS chain_ends FROM allpaths GROUP BY specialty),
  b AS (SELECT specialty, count(*) AS reached FROM r GROUP BY specialty)
SELECT s.specialty, coalesce(a.starters, 0) AS starters, coalesce(b.reached, 0) AS reached, coalesce(a.chain_ends, 0) AS chain_ends
FROM (SELECT DISTINCT specialty FROM vertices WHERE specialty IS NOT NULL) s
LEFT JOIN a ON a.specialty = s.specialty LEFT JOIN b ON b.specialty = s.specialty""")


def rank_correlation(rows: DataFrame, by: str, x: str, y: str) -> DataFrame:
    """``(by, n, correlation)``: Spearman's rank correlation of two columns per group, over rows where neither is null.

    Equal values share their mean rank.  The correlation is null when either
    column has fewer than two values.  Only distinct pairs of values are
    ranked, not rows.  Ranks count from the group's middle, so their mean is zero.
    """
    pairs = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(by, x, y).agg(F.count("*").alias("_n"))
    for column in (x, y):
        counts = pairs.groupBy(by, column).agg(F.sum("_n").alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(by).orderBy(column))
        total = F.sum("_n").over(Window.partitionBy(by))
        ranks = counts.select(by, column, (2 * upto - F.col("_n") - total).cast("double").alias(f"_rank_{column}"))
        pairs = pairs.join(ranks, [by, column])
    a, b, n = F.col(f"_rank_{x}"), F.col(f"_rank_{y}"), F.col("_n")
    sums = pairs.groupBy(by).agg(F.sum("_n").alias("n"), F.sum(n * a * b).alias("_ab"), F.sum(n * a * a).alias("_aa"), F.sum(n * b * b).alias("_bb"))
    within = F.greatest(F.least(F.try_divide("_ab", F.sqrt("_aa") * F.sqrt("_bb")), F.lit(1.0)), F.lit(-1.0))
    return sums.select(by, "n", F.when((F.col("_aa") > 0) & (F.col("_bb") > 0), F.round(within, 6)).alias("correlation"))


def coordination_outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specialty, whether providers with more strong referral partners cost less and score better."""
    g = stored_graph(spark, data_dir)
    partners = undirected_pairs(strong_edges(g.edges), keep_self=False).groupBy("npi").agg(F.count("*").alias("partners"))
    counted = g.vertices.where(F.col("specialty").isNotNull()).join(partners, "npi", "left").fillna(0, ["partners"])
    out = counted.select("specialty").distinct()
    for name, column in (("cost", "cost_per_patient"), ("score", "quality_score")):
        found = rank_correlation(counted, "specialty", "partners", column)
        out = out.join(found.select("specialty", F.col("n").alias(f"{name}_n"), F.col("correlation").alias(f"{name}_correlation")), "specialty", "left")
    return out.fillna(0, ["cost_n", "score_n"])


def _correlation_sql(name: str, column: str) -> str:
    ranks = ", ".join(
        f"rank() OVER (PARTITION BY specialty ORDER BY {c}) + (count(*) OVER (PARTITION BY specialty, {c}) - 1) / 2.0 AS r_{c}"
        for c in ("partners", column)
    )
    return f"""{name} AS (SELECT specialty, count(*) AS n,
    CASE WHEN min(partners) < max(partners) AND min({column}) < max({column}) THEN round(corr(r_partners, r_{column}), 6) END AS c
  FROM (SELECT *, {ranks} FROM counted WHERE {column} IS NOT NULL) t GROUP BY specialty)"""


COORDINATION_OUTCOME_CORRELATION_SQL = with_graph(f"""
, s AS (SELECT src, dst FROM edges WHERE patient_count > 20 AND average_day_wait < 10 AND src <> dst),
  partner AS (SELECT npi, count(*) AS partners FROM (SELECT src AS npi, dst AS nb FROM s UNION SELECT dst, src FROM s) t GROUP BY npi),
  counted AS (SELECT v.*, coalesce(p.partners, 0) AS partners FROM vertices v LEFT JOIN partner p ON v.npi = p.npi WHERE v.specialty IS NOT NULL),
  {_correlation_sql("costs", "cost_per_patient")},
  {_correlation_sql("scores", "quality_score")}
SELECT d.specialty, coalesce(a.n, 0) AS cost_n, a.c AS cost_correlation, coalesce(b.n, 0) AS score_n, b.c AS score_correlation
FROM (SELECT DISTINCT specialty FROM counted) d LEFT JOIN costs a ON a.specialty = d.specialty LEFT JOIN scores b ON b.specialty = d.specialty""")
