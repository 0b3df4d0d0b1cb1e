"""Cost, quality and referral-flow analytics over the closed provider graph.

Per-specialty statistics are plain grouped aggregates joined back to the
vertices (the per-group table is small at run time, so adaptive execution
broadcasts it; no window is partitioned by a large specialty).  Exact
percentiles rank the distinct values of a group rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharedcare.operators.graph import neighbor_cost, strong_edges, undirected_pairs
from sharedcare.operators.ranking import top_k
from sharedcare.plans.common import graph_of_year, stored_graph
from sharedcare.plans.sqltext import with_graph
from sharedcare.session import join_group_values, stored_table

# Percentiles reported by the cost percentile jobs, in hundredths.
PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def specialty_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per patient and quality score summarised for each specialty."""
    v = graph_of_year(spark, data_dir).vertices
    return v.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("providers"),
        F.count("cost_per_patient").alias("with_cost"),
        F.avg("cost_per_patient").alias("avg_cost"),
        F.min("cost_per_patient").alias("min_cost"),
        F.max("cost_per_patient").alias("max_cost"),
        F.count("quality_score").alias("scored"),
        F.avg("quality_score").alias("avg_score"),
        F.coalesce(F.sum("total_unique_benes"), F.lit(0)).cast("bigint").alias("beneficiaries"),
    )


SPECIALTY_COST_SUMMARY_SQL = with_graph("""
SELECT specialty, count(*) AS providers, count(cost_per_patient) AS with_cost, avg(cost_per_patient) AS avg_cost,
       min(cost_per_patient) AS min_cost, max(cost_per_patient) AS max_cost, count(quality_score) AS scored,
       avg(quality_score) AS avg_score, CAST(coalesce(sum(total_unique_benes), 0) AS BIGINT) AS beneficiaries
FROM vertices GROUP BY specialty""")


def cost_quality_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's cost-versus-quality quadrant relative to its specialty's averages."""
    v = stored_table(
        graph_of_year(spark, data_dir)
        .vertices.where(F.col("specialty").isNotNull())
        .select("npi", "specialty", "cost_per_patient", "quality_score"),
        "specialty-vertices",
    )
    means = v.groupBy("specialty").agg(
        F.avg("cost_per_patient").alias("avg_cost"), F.avg("quality_score").alias("avg_score")
    )
    both = v.where(F.col("cost_per_patient").isNotNull() & F.col("quality_score").isNotNull())
    high_cost = F.col("cost_per_patient") > F.col("avg_cost")
    high_quality = F.col("quality_score") >= F.col("avg_score")
    quadrant = F.concat(
        F.when(high_cost, F.lit("high_cost_")).otherwise(F.lit("low_cost_")),
        F.when(high_quality, F.lit("high_quality")).otherwise(F.lit("low_quality")),
    )
    return join_group_values(both, means, "specialty").select(
        "npi", "specialty", "cost_per_patient", "quality_score", "avg_cost", "avg_score", quadrant.alias("quadrant")
    )


COST_QUALITY_QUADRANTS_SQL = with_graph("""
, m AS (SELECT specialty, avg(cost_per_patient) AS avg_cost, avg(quality_score) AS avg_score
        FROM vertices WHERE specialty IS NOT NULL GROUP BY specialty)
SELECT v.npi, v.specialty, v.cost_per_patient, v.quality_score, m.avg_cost, m.avg_score,
       (CASE WHEN v.cost_per_patient > m.avg_cost THEN 'high_cost_' ELSE 'low_cost_' END) ||
       (CASE WHEN v.quality_score >= m.avg_score THEN 'high_quality' ELSE 'low_quality' END) AS quadrant
FROM vertices v JOIN m ON v.specialty = m.specialty
WHERE v.cost_per_patient IS NOT NULL AND v.quality_score IS NOT NULL""".replace("\n, m AS", ", m AS", 1))


def cost_outliers_by_specialty(spark: SparkSession, data_dir: str, z_above: float = 3.0) -> DataFrame:
    """Providers whose cost per patient lies more than ``z_above`` standard deviations above their specialty's mean."""
    v = stored_table(
        graph_of_year(spark, data_dir)
        .vertices.where(F.col("specialty").isNotNull() & F.col("cost_per_patient").isNotNull())
        .select("npi", "specialty", "cost_per_patient"),
        "specialty-costs",
    )
    stats = v.groupBy("specialty").agg(
        F.avg("cost_per_patient").alias("mean"), F.stddev_pop("cost_per_patient").alias("std")
    )
    z = (F.col("cost_per_patient") - F.col("mean")) / F.col("std")
    return (
        join_group_values(v, stats, "specialty")
        .where(F.col("std") > 0)
        .select("npi", "specialty", "cost_per_patient", "mean", "std", z.alias("z"))
        .where(F.col("z") > F.lit(z_above))
    )


COST_OUTLIERS_BY_SPECIALTY_SQL = with_graph("""
, s AS (SELECT specialty, avg(cost_per_patient) AS mean, stddev_pop(cost_per_patient) AS std
        FROM vertices WHERE specialty IS NOT NULL AND cost_per_patient IS NOT NULL GROUP BY specialty)
SELECT * FROM (
  SELECT v.npi, v.specialty, v.cost_per_patient, s.mean, s.std, (v.cost_per_patient - s.mean) / s.std AS z
  FROM vertices v JOIN s ON v.specialty = s.specialty
  WHERE v.cost_per_patient IS NOT NULL AND s.std > 0) t WHERE z > 3""".replace("\n, s AS", ", s AS", 1))


def cost_quality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of cost per patient and quality score within each specialty."""
    v = graph_of_year(spark, data_dir).vertices.where(
        F.col("specialty").isNotNull() & F.col("cost_per_patient").isNotNull() & F.col("quality_score").isNotNull()
    )
    agg = v.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("cost_per_patient", "quality_score").alias("_cov"),
        (F.stddev_pop("cost_per_patient") * F.stddev_pop("quality_score")).alias("_spread"),
    )
    # Null without spread, also where division by zero is an error.
    return agg.select("specialty", "n", F.try_divide("_cov", "_spread").alias("correlation"))


COST_QUALITY_CORRELATION_SQL = with_graph("""
SELECT specialty, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(cost_per_patient) > 0 AND var_pop(quality_score) > 0
            THEN corr(cost_per_patient, quality_score) END AS correlation
FROM vertices WHERE specialty IS NOT NULL AND cost_per_patient IS NOT NULL AND quality_score IS NOT NULL
GROUP BY specialty""")


def nearest_rank_percentiles(values: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    The p-th percentile is the smallest value v with at least ceil(p * n)
    values <= v, computed with integer arithmetic.  Rows are first counted
    per distinct (group, value), so the ordered window runs over distinct
    values only -- a large group of repeated values stays small.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(group))
    )
    aggs = [F.first("_n").alias("n")]
    for name, pct in percents.items():
        target = F.floor((F.col("_n") * F.lit(pct) + F.lit(99)) / F.lit(100))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return running.groupBy(group).agg(*aggs).withColumn("n", F.col("n").cast("bigint"))


def cost_percentiles_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of cost per patient per specialty."""
    v = graph_of_year(spark, data_dir).vertices.where(
        F.col("specialty").isNotNull() & F.col("cost_per_patient").isNotNull()
    )
    return nearest_rank_percentiles(v, "specialty", "cost_per_patient", PERCENTILES).select(
        "specialty", "n", *PERCENTILES
    )


COST_PERCENTILES_BY_SPECIALTY_SQL = with_graph("""
, r AS (SELECT specialty, cost_per_patient AS c,
               row_number() OVER (PARTITION BY specialty ORDER BY cost_per_patient) AS pos,
               count(*) OVER (PARTITION BY specialty) AS n
        FROM vertices WHERE specialty IS NOT NULL AND cost_per_patient IS NOT NULL)
SELECT specialty, max(n) AS n,
       max(CASE WHEN pos = (n * 50 + 99) // 100 THEN c END) AS p50,
       max(CASE WHEN pos = (n * 90 + 99) // 100 THEN c END) AS p90,
       max(CASE WHEN pos = (n * 99 + 99) // 100 THEN c END) AS p99
FROM r GROUP BY specialty""".replace("\n, r AS", ", r AS", 1))


def zip_specialty_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers per zip code and specialty with cost and quality summaries."""
    v = graph_of_year(spark, data_dir).vertices
    return v.groupBy("zip_code", "specialty").agg(
        F.count(F.lit(1)).alias("providers"),
        F.count("quality_score").alias("scored"),
        F.avg("cost_per_patient").alias("avg_cost_per_patient"),
        F.avg("quality_score").alias("avg_quality_score"),
        F.max("cost_per_patient").alias("max_cost_per_patient"),
    )


ZIP_SPECIALTY_DIRECTORY_SQL = with_graph("""
SELECT zip_code, specialty, count(*) AS providers, count(quality_score) AS scored,
       avg(cost_per_patient) AS avg_cost_per_patient, avg(quality_score) AS avg_quality_score,
       max(cost_per_patient) AS max_cost_per_patient
FROM vertices GROUP BY zip_code, specialty""")


def neighbor_avg_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average cost per patient of each provider's distinct network neighbours."""
    return neighbor_cost(stored_graph(spark, data_dir))


NEIGHBOR_AVG_COST_SQL_BODY = """
, und AS (SELECT DISTINCT src AS npi, dst AS nb FROM edges WHERE src <> dst
          UNION SELECT DISTINCT dst AS npi, src AS nb FROM edges WHERE src <> dst),
  nstat AS (SELECT u.npi, count(*) AS cnt, avg(v.cost_per_patient) AS ac
            FROM und u JOIN vertices v ON u.nb = v.npi GROUP BY u.npi),
  nac AS (SELECT v.npi, CAST(coalesce(s.cnt, 0) AS BIGINT) AS neighbor_count, s.ac AS neighbor_avg_cost
          FROM vertices v LEFT JOIN nstat s ON v.npi = s.npi)"""

NEIGHBOR_AVG_COST_SQL = with_graph(NEIGHBOR_AVG_COST_SQL_BODY.lstrip("\n") + "\nSELECT * FROM nac")


def neighbor_cost_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's cost per patient against the mean cost of its neighbours."""
    g = stored_graph(spark, data_dir)
    nc = neighbor_cost(g)
    joined = g.vertices.select("npi", "cost_per_patient").join(nc, "npi", "inner")
    both = joined.where(F.col("cost_per_patient").isNotNull() & F.col("neighbor_avg_cost").isNotNull())
    return both.select(
        "npi",
        "cost_per_patient",
        "neighbor_count",
        "neighbor_avg_cost",
        (F.col("cost_per_patient") - F.col("neighbor_avg_cost")).alias("gap"),
        F.when(F.col("neighbor_avg_cost") != 0, F.col("cost_per_patient") / F.col("neighbor_avg_cost")).alias("ratio"),
    )


NEIGHBOR_COST_GAP_SQL = with_graph(NEIGHBOR_AVG_COST_SQL_BODY.lstrip("\n") + """
SELECT v.npi, v.cost_per_patient, n.neighbor_count, n.neighbor_avg_cost,
       v.cost_per_patient - n.neighbor_avg_cost AS gap,
       CASE WHEN n.neighbor_avg_cost <> 0 THEN v.cost_per_patient / n.neighbor_avg_cost END AS ratio
FROM vertices v JOIN nac n ON v.npi = n.npi
WHERE v.cost_per_patient IS NOT NULL AND n.neighbor_avg_cost IS NOT NULL""")


def undirected_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symmetric neighbour list of the closed graph; a self-loop gives (x, x)."""
    return undirected_pairs(graph_of_year(spark, data_dir).edges)


UNDIRECTED_NEIGHBORS_SQL = with_graph("""
SELECT src AS npi, dst AS neighbor FROM edges UNION SELECT dst AS npi, src AS neighbor FROM edges""")


def _endpoint_attrs(graph, attr: str) -> tuple[DataFrame, DataFrame]:
    src = graph.vertices.select(F.col("npi").alias("src"), F.col(attr).alias(f"from_{attr}"))
    dst = graph.vertices.select(F.col("npi").alias("dst"), F.col(attr).alias(f"to_{attr}"))
    return src, dst


def specialty_referral_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared patients flowing from each specialty to each specialty."""
    g = stored_graph(spark, data_dir)
    src, dst = _endpoint_attrs(g, "specialty")
    e = g.edges.join(src, "src", "inner").join(dst, "dst", "inner")
    return e.groupBy("from_specialty", "to_specialty").agg(
        F.count(F.lit(1)).alias("edges"),
        F.coalesce(F.sum("patient_count"), F.lit(0)).cast("bigint").alias("patients"),
        F.countDistinct("src").alias("senders"),
        F.countDistinct("dst").alias("receivers"),
    )


SPECIALTY_REFERRAL_FLOWS_SQL = with_graph("""
SELECT a.specialty AS from_specialty, b.specialty AS to_specialty, count(*) AS edges,
       CAST(coalesce(sum(e.patient_count), 0) AS BIGINT) AS patients,
       count(DISTINCT e.src) AS senders, count(DISTINCT e.dst) AS receivers
FROM edges e JOIN vertices a ON e.src = a.npi JOIN vertices b ON e.dst = b.npi
GROUP BY a.specialty, b.specialty""")


def zip_referral_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared patients flowing between five-character zip areas."""
    g = stored_graph(spark, data_dir)
    src, dst = _endpoint_attrs(g, "zip_code")
    e = g.edges.join(src, "src", "inner").join(dst, "dst", "inner")
    return (
        e.groupBy(F.col("from_zip_code").alias("from_zip"), F.col("to_zip_code").alias("to_zip"))
        .agg(
            F.count(F.lit(1)).alias("edges"),
            F.coalesce(F.sum("patient_count"), F.lit(0)).cast("bigint").alias("patients"),
        )
        .withColumn("same_zip", F.coalesce(F.col("from_zip") == F.col("to_zip"), F.lit(False)))
    )


ZIP_REFERRAL_FLOWS_SQL = with_graph("""
SELECT a.zip_code AS from_zip, b.zip_code AS to_zip, count(*) AS edges,
       CAST(coalesce(sum(e.patient_count), 0) AS BIGINT) AS patients,
       coalesce(a.zip_code = b.zip_code, false) AS same_zip
FROM edges e JOIN vertices a ON e.src = a.npi JOIN vertices b ON e.dst = b.npi
GROUP BY a.zip_code, b.zip_code, coalesce(a.zip_code = b.zip_code, false)""")


def top_receivers_by_specialty(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each receiving specialty, the ``k`` providers receiving the most shared patients."""
    g = stored_graph(spark, data_dir)
    recv = g.edges.groupBy(F.col("dst").alias("npi")).agg(
        F.sum("patient_count").alias("received"), F.countDistinct("src").alias("senders")
    )
    withspec = recv.join(g.vertices.select("npi", "specialty"), "npi", "inner")
    order = (F.col("received").desc_nulls_last(), F.col("npi").asc())
    return top_k(withspec, order, k, by=("specialty",)).select("specialty", "rank", "npi", "received", "senders")


TOP_RECEIVERS_BY_SPECIALTY_SQL = with_graph("""
, r AS (SELECT dst AS npi, sum(patient_count) AS received, count(DISTINCT src) AS senders FROM edges GROUP BY dst)
SELECT specialty, rank, npi, received, senders FROM (
  SELECT v.specialty, CAST(row_number() OVER (PARTITION BY v.specialty ORDER BY r.received DESC NULLS LAST, r.npi) AS INTEGER) AS rank,
         r.npi, CAST(r.received AS BIGINT) AS received, r.senders
  FROM r JOIN vertices v ON r.npi = v.npi) t WHERE rank <= 10""".replace("\n, r AS", ", r AS", 1))


def _edge_sides(edges: DataFrame, flag=None) -> DataFrame:
    """Every edge row twice: from its sender (``out`` true) and from its receiver, with the partner."""
    extra = flag if flag is not None else F.lit(None).cast("boolean")
    sides = F.array(
        F.struct(F.col("src").alias("npi"), F.col("dst").alias("partner"), F.lit(True).alias("out"), extra.alias("flag"),
                 F.col("patient_count").alias("patients"), F.col("average_day_wait").alias("wait")),
        F.struct(F.col("dst").alias("npi"), F.col("src").alias("partner"), F.lit(False).alias("out"), extra.alias("flag"),
                 F.col("patient_count").alias("patients"), F.col("average_day_wait").alias("wait")),
    )
    return edges.select(F.inline(sides))


def strong_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's strong partners each way and the strong share of its outgoing edges.

    One pass over the edges: each edge row is seen from both endpoints and
    all counts come from one grouped aggregation.
    """
    g = graph_of_year(spark, data_dir)
    strong = (F.col("patient_count") > 20) & (F.col("average_day_wait") < 10)
    sides = _edge_sides(g.edges, F.coalesce(strong, F.lit(False)))
    out, flag = F.col("out"), F.col("flag")
    per = sides.groupBy("npi").agg(
        F.countDistinct(F.when(out & flag, F.col("partner"))).alias("strong_out"),
        F.countDistinct(F.when(~out & flag, F.col("partner"))).alias("strong_in"),
        F.count(F.when(out & flag, 1)).alias("_strong_rows"),
        F.count(F.when(out, 1)).alias("_out_rows"),
    )
    return per.where((F.col("strong_out") > 0) | (F.col("strong_in") > 0)).select(
        "npi",
        "strong_out",
        "strong_in",
        F.when(F.col("_out_rows") > 0, F.col("_strong_rows") / F.col("_out_rows")).alias("strong_share"),
    )


STRONG_PARTNER_COUNTS_SQL = with_graph("""
, s AS (SELECT * FROM edges WHERE patient_count > 20 AND average_day_wait < 10),
  so AS (SELECT src AS npi, count(DISTINCT dst) AS strong_out, count(*) AS rows_out FROM s GROUP BY src),
  si AS (SELECT dst AS npi, count(DISTINCT src) AS strong_in FROM s GROUP BY dst),
  ao AS (SELECT src AS npi, count(*) AS out_rows FROM edges GROUP BY src),
  act AS (SELECT npi FROM so UNION SELECT npi FROM si)
SELECT act.npi, coalesce(so.strong_out, 0) AS strong_out, coalesce(si.strong_in, 0) AS strong_in,
       CASE WHEN ao.out_rows > 0 THEN coalesce(so.rows_out, 0) / ao.out_rows END AS strong_share
FROM act LEFT JOIN so ON act.npi = so.npi LEFT JOIN si ON act.npi = si.npi LEFT JOIN ao ON act.npi = ao.npi""".replace(
    "\n, s AS", ", s AS", 1
))


def sender_top_receiver_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sender, the receiver taking the largest share of its shared patients.

    Grouped aggregates only: the largest volume per sender, then the smallest
    receiver holding it.  No window sorts a sender's whole receiver list, so
    a sender with a huge number of receivers is combined map-side like any other.
    """
    e = graph_of_year(spark, data_dir).edges.where(F.col("src") != F.col("dst"))
    vol = e.groupBy("src", "dst").agg(F.sum("patient_count").alias("volume"))
    per_sender = vol.groupBy("src").agg(
        F.sum("volume").alias("total"), F.count(F.lit(1)).alias("receivers"), F.max("volume").alias("volume")
    )
    top = (
        vol.join(per_sender.where(F.col("total") > 0).select("src", "volume"), ["src", "volume"], "left_semi")
        .groupBy("src", "volume")
        .agg(F.min("dst").alias("dst"))
    )
    return top.join(per_sender.drop("volume"), "src").select(
        F.col("src").alias("npi"),
        F.col("dst").alias("top_receiver"),
        F.col("volume").cast("bigint").alias("top_volume"),
        F.col("total").cast("bigint").alias("total"),
        (F.col("volume") / F.col("total")).alias("top_share"),
        F.col("receivers").cast("bigint").alias("receivers"),
    )


SENDER_TOP_RECEIVER_SHARE_SQL = with_graph("""
, vol AS (SELECT src, dst, sum(patient_count) AS volume FROM edges WHERE src <> dst GROUP BY src, dst),
  ps AS (SELECT src, sum(volume) AS total, count(*) AS receivers FROM vol GROUP BY src),
  top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY volume DESC NULLS LAST, dst) AS r FROM vol) t WHERE r = 1)
SELECT top.src AS npi, top.dst AS top_receiver, CAST(top.volume AS BIGINT) AS top_volume, CAST(ps.total AS BIGINT) AS total,
       top.volume / ps.total AS top_share, ps.receivers
FROM top JOIN ps ON top.src = ps.src WHERE ps.total > 0""".replace("\n, vol AS", ", vol AS", 1))


def two_hop_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong two-hop chains through every provider, counted without listing them.

    paths(p) = strong_in(p) * strong_out(p) - strong self-loops on p, because
    a chain may use any incoming and any outgoing strong edge row except the
    same self-loop twice.
    """
    strong = strong_edges(graph_of_year(spark, data_dir).edges)
    sides = F.array(
        F.struct(F.col("dst").alias("npi"), F.lit(1).alias("i"), F.lit(0).alias("o"), F.lit(0).alias("s")),
        F.struct(
            F.col("src").alias("npi"),
            F.lit(0).alias("i"),
            F.lit(1).alias("o"),
            (F.col("src") == F.col("dst")).cast("int").alias("s"),
        ),
    )
    per = (
        strong.select(F.inline(sides))
        .groupBy("npi")
        .agg(F.sum("i").cast("bigint").alias("strong_in"), F.sum("o").cast("bigint").alias("strong_out"), F.sum("s").alias("_loops"))
    )
    return per.select(
        "npi", "strong_in", "strong_out", (F.col("strong_in") * F.col("strong_out") - F.col("_loops")).alias("paths")
    ).where(F.col("paths") > 0)


TWO_HOP_PATH_COUNTS_SQL = with_graph("""
, s AS (SELECT * FROM edges WHERE patient_count > 20 AND average_day_wait < 10),
  h1 AS (SELECT src AS n, dst AS p, patient_count AS c1, average_day_wait AS w1 FROM s),
  h2 AS (SELECT src AS p, dst AS q, patient_count AS c2, average_day_wait AS w2 FROM s),
  paths AS (SELECT h1.p AS npi, count(*) AS paths FROM h1 JOIN h2 ON h1.p = h2.p
            WHERE NOT (h1.n = h1.p AND h2.q = h2.p AND h1.c1 = h2.c2 AND h1.w1 = h2.w2) GROUP BY h1.p),
  si AS (SELECT dst AS npi, count(*) AS strong_in FROM s GROUP BY dst),
  so AS (SELECT src AS npi, count(*) AS strong_out FROM s GROUP BY src)
SELECT paths.npi, si.strong_in, so.strong_out, paths.paths
FROM paths JOIN si ON paths.npi = si.npi JOIN so ON paths.npi = so.npi WHERE paths.paths > 0""".replace(
    "\n, s AS", ", s AS", 1
))


def provider_degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners, edge rows, shared patients each way and average outgoing wait per provider."""
    g = graph_of_year(spark, data_dir)
    out = F.col("out")
    per = _edge_sides(g.edges).groupBy("npi").agg(
        F.countDistinct(F.when(out, F.col("partner"))).alias("out_partners"),
        F.countDistinct(F.when(~out, F.col("partner"))).alias("in_partners"),
        F.count(F.when(out, 1)).alias("out_edges"),
        F.count(F.when(~out, 1)).alias("in_edges"),
        F.sum(F.when(out, F.col("patients"))).alias("patients_sent"),
        F.sum(F.when(~out, F.col("patients"))).alias("patients_received"),
        F.avg(F.when(out, F.col("wait"))).alias("avg_out_wait"),
    )
    zero = F.lit(0)
    return (
        g.vertices.select("npi")
        .join(per, "npi", "left")
        .select(
            "npi",
            *[
                F.coalesce(c, zero).cast("bigint").alias(c)
                for c in ("out_partners", "in_partners", "out_edges", "in_edges", "patients_sent", "patients_received")
            ],
            "avg_out_wait",
        )
    )


PROVIDER_DEGREE_PROFILE_SQL = with_graph("""
, o AS (SELECT src AS npi, count(DISTINCT dst) AS op, count(*) AS oe, sum(patient_count) AS ps, avg(average_day_wait) AS aw
        FROM edges GROUP BY src),
  i AS (SELECT dst AS npi, count(DISTINCT src) AS ip, count(*) AS ie, sum(patient_count) AS pr FROM edges GROUP BY dst)
SELECT v.npi, coalesce(o.op, 0) AS out_partners, coalesce(i.ip, 0) AS in_partners, coalesce(o.oe, 0) AS out_edges,
       coalesce(i.ie, 0) AS in_edges, CAST(coalesce(o.ps, 0) AS BIGINT) AS patients_sent,
       CAST(coalesce(i.pr, 0) AS BIGINT) AS patients_received, o.aw AS avg_out_wait
FROM vertices v LEFT JOIN o ON v.npi = o.npi LEFT JOIN i ON v.npi = i.npi""".replace("\n, o AS", ", o AS", 1))


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider pairs that share patients in both directions, with the volume each way."""
    e = graph_of_year(spark, data_dir).edges.where(F.col("src") != F.col("dst"))
    a = F.least("src", "dst")
    forward = F.col("src") == a
    per = e.groupBy(a.alias("npi_a"), F.greatest("src", "dst").alias("npi_b")).agg(
        F.coalesce(F.sum(F.when(forward, F.col("patient_count"))), F.lit(0)).cast("bigint").alias("ab_patients"),
        F.coalesce(F.sum(F.when(~forward, F.col("patient_count"))), F.lit(0)).cast("bigint").alias("ba_patients"),
        F.count(F.when(forward, F.lit(1))).alias("ab_edges"),
        F.count(F.when(~forward, F.lit(1))).alias("ba_edges"),
    )
    return per.where((F.col("ab_edges") > 0) & (F.col("ba_edges") > 0))


RECIPROCAL_PAIRS_SQL = with_graph("""
, d AS (SELECT src, dst, CAST(coalesce(sum(patient_count), 0) AS BIGINT) AS p, count(*) AS c FROM edges WHERE src <> dst GROUP BY src, dst)
SELECT x.src AS npi_a, x.dst AS npi_b, x.p AS ab_patients, y.p AS ba_patients, x.c AS ab_edges, y.c AS ba_edges
FROM d x JOIN d y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst""".replace("\n, d AS", ", d AS", 1))


def referral_concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated each sender's shared patients are across its receivers.

    Per sender (closed edges, self-loops excluded, null patient counts
    skipped): receivers, total patients, the Herfindahl-Hirschman index
    sum((volume / total)^2) -- 1.0 when one receiver takes everything, near
    1 / receivers when spread evenly -- and the largest single share.
    Senders whose total is 0 or null are left out.
    """
    e = graph_of_year(spark, data_dir).edges.where(F.col("src") != F.col("dst"))
    vol = e.groupBy("src", "dst").agg(F.sum("patient_count").alias("volume"))
    total = vol.groupBy("src").agg(F.sum("volume").alias("total"), F.count(F.lit(1)).alias("receivers"))
    share = F.col("volume") / F.col("total")
    return (
        vol.join(total.where(F.col("total") > 0), "src")
        .groupBy("src", "total", "receivers")
        .agg(F.sum(share * share).alias("hhi"), F.max(share).alias("top_share"))
        .select(
            F.col("src").alias("npi"),
            F.col("receivers").cast("bigint").alias("receivers"),
            F.col("total").cast("bigint").alias("total"),
            "hhi",
            "top_share",
        )
    )


REFERRAL_CONCENTRATION_INDEX_SQL = with_graph("""
, vol AS (SELECT src, dst, sum(patient_count) AS volume FROM edges WHERE src <> dst GROUP BY src, dst),
  tot AS (SELECT src, sum(volume) AS total, count(*) AS receivers FROM vol GROUP BY src)
SELECT v.src AS npi, t.receivers, CAST(t.total AS BIGINT) AS total,
       sum((v.volume / t.total) * (v.volume / t.total)) AS hhi, max(v.volume / t.total) AS top_share
FROM vol v JOIN tot t ON v.src = t.src WHERE t.total > 0 GROUP BY v.src, t.receivers, t.total""".replace("\n, vol AS", ", vol AS", 1))
