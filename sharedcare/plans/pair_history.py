"""Pair history across data years: the current pair table, trends, churn, activity and load reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharedcare.functions import trim_ws
from sharedcare.operators.pairs import KEY, current_pairs, merge_into_pair_table, pair_versions, read_pair_table
from sharedcare.plans.common import graph_of_year, inputs
from sharedcare.plans.sqltext import graph_ctes, sql_int, sql_trim
from sharedcare.session import join_group_values, scratch_folder, stored_table
from sharedcare.streaming.common import unix_day

LAG_DAYS = 90

CURRENT_PAIRS_CTE = f"""cur AS (
  SELECT from_npi, to_npi, pair_year, patient_count, average_day_wait, loaded_at, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY from_npi, to_npi, pair_year
                ORDER BY loaded_at DESC, patient_count DESC NULLS LAST, average_day_wait DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY from_npi, to_npi, pair_year) AS versions
    FROM (SELECT {sql_trim('from_npi')} AS from_npi, {sql_trim('to_npi')} AS to_npi, pair_year,
                 {sql_int('patient_count')} AS patient_count, {sql_int('average_day_wait')} AS average_day_wait, loaded_at
          FROM provider_pairs) t
    WHERE from_npi IS NOT NULL AND from_npi <> '' AND to_npi IS NOT NULL AND to_npi <> '') u
  WHERE rn = 1)"""


def pair_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivered pair record into a keyed current-pair table and return it.

    The table is written to a fresh folder under the session's checkpoint
    root, partitioned by data year; later loads merge into it with
    ``merge_into_pair_table``, rewriting only the years they touch.
    """
    target = scratch_folder(spark, "pair-table")
    merge_into_pair_table(spark, target, inputs(spark, data_dir).pairs())
    return read_pair_table(spark, target)


PAIR_UPSERT_LATEST_SQL = f"WITH {CURRENT_PAIRS_CTE}\nSELECT * FROM cur"


def write_pair_versions(pairs: DataFrame) -> DataFrame:
    """Store the history of every pair and return it: each value with the time from and until which it held.

    Of records loaded at the same instant one counts, as in the current pair
    table.  ``until`` is null for the value that still holds.
    """
    versions = pair_versions(pairs).groupBy(*KEY, "loaded_at").agg(F.max(F.struct("patient_count", "average_day_wait")).alias("read"))
    following = F.lead("loaded_at").over(Window.partitionBy(*KEY).orderBy("loaded_at"))
    history = versions.select(*KEY, "read.*", F.col("loaded_at").alias("since"), following.alias("until"))
    return stored_table(history, "pair-versions")


def pair_values_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the pair data of every data year said at the end of each month, and how many pairs the month restated.

    Only a pair's last value of a month can be seen at its end, and only months
    in which it changes are looked at: their changes are added up over the calendar.
    """
    history = write_pair_versions(inputs(spark, data_dir).pairs())
    month = lambda c: F.trunc(unix_day(c), "month")
    seen = history.withColumn("month", month("since")).where(F.col("until").isNull() | (month("until") > F.col("month")))
    before = F.lag(F.struct("patient_count", "average_day_wait")).over(Window.partitionBy(*KEY).orderBy("since"))
    seen = seen.withColumn("before", before)
    differs = ~F.col("patient_count").eqNullSafe(F.col("before.patient_count")) | ~F.col("average_day_wait").eqNullSafe(F.col("before.average_day_wait"))
    patients = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    changes = stored_table(seen.groupBy("pair_year", "month").agg(
        F.count_if(F.col("before").isNull()).alias("pairs"), F.sum(patients("patient_count") - patients("before.patient_count")).alias("patients"),
        F.count_if(F.col("before").isNotNull() & differs).alias("restated"),
    ), "pair-changes")
    loads = history.groupBy("pair_year").agg(F.min(month("since")).alias("first"), F.max(month("since")).alias("last"))
    last = F.max("last").over(Window.partitionBy(F.lit(0)))  # one row per data year
    calendar = loads.withColumn("last", last).select("pair_year", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.partitionBy("pair_year").orderBy("month")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c)
    months = calendar.join(changes, ["pair_year", "month"], "left")
    return months.select("pair_year", "month", total("pairs"), total("patients"), F.coalesce("restated", F.lit(0)).alias("restated"))


def referral_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's shared patients against the same pair's count in the year before."""
    cur = current_pairs(inputs(spark, data_dir).pairs())
    w = Window.partitionBy("from_npi", "to_npi").orderBy("pair_year")
    prev_year = F.lag("pair_year").over(w)
    prev_count = F.lag("patient_count").over(w)
    out = cur.select(
        "from_npi",
        "to_npi",
        "pair_year",
        "patient_count",
        F.when(prev_year == F.col("pair_year") - 1, prev_count).alias("prev_patient_count"),
    )
    return out.withColumn("change", F.col("patient_count") - F.col("prev_patient_count"))


REFERRAL_YEAR_TREND_SQL = f"""WITH {CURRENT_PAIRS_CTE}
SELECT c.from_npi, c.to_npi, c.pair_year, c.patient_count, p.patient_count AS prev_patient_count,
       c.patient_count - p.patient_count AS change
FROM cur c LEFT JOIN cur p ON p.from_npi = c.from_npi AND p.to_npi = c.to_npi AND p.pair_year = c.pair_year - 1"""


def _pair_keys(pairs: DataFrame) -> DataFrame:
    f, t = trim_ws("from_npi"), trim_ws("to_npi")
    return (
        pairs.select(f.alias("f"), t.alias("t"), "pair_year")
        .where(F.col("f").isNotNull() & (F.col("f") != "") & F.col("t").isNotNull() & (F.col("t") != ""))
        .distinct()
    )


def new_and_lost_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that appear, disappear or persist from one data year to the next."""
    keys = _pair_keys(inputs(spark, data_dir).pairs())
    shifted = keys.select("f", "t", (F.col("pair_year") + 1).alias("pair_year"), F.lit(True).alias("_before"))
    now = keys.withColumn("_now", F.lit(True))
    both = now.join(shifted, ["f", "t", "pair_year"], "full_outer")
    years = keys.select("pair_year").distinct()
    comparable = years.join(years.select((F.col("pair_year") + 1).alias("pair_year")), "pair_year", "left_semi")
    is_now = F.col("_now").isNotNull()
    was = F.col("_before").isNotNull()
    return (
        both.join(comparable, "pair_year", "left_semi")
        .groupBy("pair_year")
        .agg(
            F.count(F.when(is_now & ~was, 1)).alias("new_pairs"),
            F.count(F.when(~is_now & was, 1)).alias("lost_pairs"),
            F.count(F.when(is_now & was, 1)).alias("kept_pairs"),
        )
        .join(comparable, "pair_year", "right")
        .select(
            "pair_year",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("new_pairs", "lost_pairs", "kept_pairs")],
        )
    )


_KEYS_CTE = f"""keys AS (SELECT DISTINCT f, t, pair_year FROM (
    SELECT {sql_trim('from_npi')} AS f, {sql_trim('to_npi')} AS t, pair_year FROM provider_pairs) x
    WHERE f IS NOT NULL AND f <> '' AND t IS NOT NULL AND t <> '')"""

NEW_AND_LOST_REFERRALS_SQL = f"""WITH {_KEYS_CTE},
years AS (SELECT DISTINCT pair_year FROM keys),
cmp AS (SELECT pair_year FROM years WHERE pair_year - 1 IN (SELECT pair_year FROM years))
SELECT y.pair_year,
  (SELECT count(*) FROM keys k WHERE k.pair_year = y.pair_year
     AND NOT EXISTS (SELECT 1 FROM keys p WHERE p.pair_year = y.pair_year - 1 AND p.f = k.f AND p.t = k.t)) AS new_pairs,
  (SELECT count(*) FROM keys p WHERE p.pair_year = y.pair_year - 1
     AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.pair_year = y.pair_year AND p.f = k.f AND p.t = k.t)) AS lost_pairs,
  (SELECT count(*) FROM keys k JOIN keys p ON p.f = k.f AND p.t = k.t AND p.pair_year = k.pair_year - 1
     WHERE k.pair_year = y.pair_year) AS kept_pairs
FROM cmp y"""


def provider_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and year: partners sent to and received from, and patients shared each way."""
    cur = current_pairs(inputs(spark, data_dir).pairs())
    sides = F.array(
        F.struct(
            F.col("from_npi").alias("npi"),
            F.lit(1).alias("o"),
            F.lit(0).alias("i"),
            F.col("patient_count").alias("ps"),
            F.lit(None).cast("int").alias("pr"),
        ),
        F.struct(
            F.col("to_npi").alias("npi"),
            F.lit(0).alias("o"),
            F.lit(1).alias("i"),
            F.lit(None).cast("int").alias("ps"),
            F.col("patient_count").alias("pr"),
        ),
    )
    return (
        cur.select("pair_year", F.inline(sides))
        .groupBy("npi", "pair_year")
        .agg(
            F.sum("o").cast("bigint").alias("out_partners"),
            F.sum("i").cast("bigint").alias("in_partners"),
            F.coalesce(F.sum("ps"), F.lit(0)).cast("bigint").alias("patients_sent"),
            F.coalesce(F.sum("pr"), F.lit(0)).cast("bigint").alias("patients_received"),
        )
    )


PROVIDER_YEAR_ACTIVITY_SQL = f"""WITH {CURRENT_PAIRS_CTE},
o AS (SELECT from_npi AS npi, pair_year, count(DISTINCT to_npi) AS op, sum(patient_count) AS ps FROM cur GROUP BY 1, 2),
i AS (SELECT to_npi AS npi, pair_year, count(DISTINCT from_npi) AS ip, sum(patient_count) AS pr FROM cur GROUP BY 1, 2),
k AS (SELECT npi, pair_year FROM o UNION SELECT npi, pair_year FROM i)
SELECT k.npi, k.pair_year, coalesce(o.op, 0) AS out_partners, coalesce(i.ip, 0) AS in_partners,
       CAST(coalesce(o.ps, 0) AS BIGINT) AS patients_sent, CAST(coalesce(i.pr, 0) AS BIGINT) AS patients_received
FROM k LEFT JOIN o ON k.npi = o.npi AND k.pair_year = o.pair_year LEFT JOIN i ON k.npi = i.npi AND k.pair_year = i.pair_year"""


def hub_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the receiver with the most distinct senders and its share of all pairs.

    Receivers are counted first and then reduced to one row per year, so
    neither a join nor a window moves a whole year to one task.
    """
    cur = current_pairs(inputs(spark, data_dir).pairs())
    per_receiver = cur.groupBy("pair_year", "to_npi").agg(F.count(F.lit(1)).alias("senders"))
    top = F.min(F.struct((-F.col("senders")).alias("less"), "to_npi", "senders")).alias("_top")
    return (
        per_receiver.groupBy("pair_year")
        .agg(F.sum("senders").alias("pairs"), top)
        .select(
            "pair_year",
            "pairs",
            F.col("_top.to_npi").alias("top_receiver"),
            "_top.senders",
            (F.col("_top.senders") / F.col("pairs")).alias("share"),
        )
    )


HUB_SHARE_BY_YEAR_SQL = f"""WITH {CURRENT_PAIRS_CTE},
r AS (SELECT pair_year, to_npi, count(DISTINCT from_npi) AS senders FROM cur GROUP BY 1, 2),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pair_year ORDER BY senders DESC, to_npi) AS rn FROM r) x WHERE rn = 1),
y AS (SELECT pair_year, count(*) AS pairs FROM cur GROUP BY 1)
SELECT y.pair_year, y.pairs, t.to_npi AS top_receiver, t.senders, t.senders / y.pairs AS share
FROM y JOIN t ON y.pair_year = t.pair_year"""


def wait_trend_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average wait and shared patients by receiving specialty over the data years."""
    cur = current_pairs(inputs(spark, data_dir).pairs())
    spec = graph_of_year(spark, data_dir).vertices.select(F.col("npi").alias("to_npi"), "specialty")
    return (
        cur.join(spec, "to_npi")
        .groupBy("specialty", "pair_year")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.coalesce(F.sum("patient_count"), F.lit(0)).cast("bigint").alias("patients"),
            F.avg("average_day_wait").alias("avg_wait"),
        )
    )


WAIT_TREND_BY_SPECIALTY_SQL = f"""WITH {CURRENT_PAIRS_CTE}, {graph_ctes()}
SELECT v.specialty, c.pair_year, count(*) AS pairs, CAST(coalesce(sum(c.patient_count), 0) AS BIGINT) AS patients,
       avg(c.average_day_wait) AS avg_wait
FROM cur c JOIN vertices v ON c.to_npi = v.npi GROUP BY v.specialty, c.pair_year"""


def late_arrival_report(spark: SparkSession, data_dir: str, lag_days: int = LAG_DAYS) -> DataFrame:
    """How late pair records land relative to the first load of their data year."""
    p = inputs(spark, data_dir).pairs().select("pair_year", "loaded_at")
    first = p.groupBy("pair_year").agg(F.min("loaded_at").alias("first_load"))
    micros = F.unix_micros("loaded_at") - F.unix_micros("first_load")
    late = micros > F.lit(lag_days * 86_400_000_000)
    return (
        join_group_values(p, first, "pair_year")
        .groupBy("pair_year", "first_load")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(late, 1)).alias("late_records"),
            F.max(micros).alias("_max_delay"),
        )
        .select(
            "pair_year",
            "first_load",
            "records",
            "late_records",
            F.floor(F.col("_max_delay") / F.lit(86_400_000_000)).cast("bigint").alias("max_delay_days"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = f"""WITH f AS (SELECT pair_year, min(loaded_at) AS first_load FROM provider_pairs GROUP BY 1)
SELECT p.pair_year, f.first_load, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(p.loaded_at) - epoch_us(f.first_load) > {LAG_DAYS} * 86400000000) AS late_records,
       CAST(floor(max(epoch_us(p.loaded_at) - epoch_us(f.first_load)) / 86400000000) AS BIGINT) AS max_delay_days
FROM provider_pairs p JOIN f ON p.pair_year = f.pair_year GROUP BY p.pair_year, f.first_load"""


def duplicate_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and corrected pairs per data year."""
    p = inputs(spark, data_dir).pairs()
    records = p.groupBy("pair_year").agg(F.count(F.lit(1)).alias("records"))
    distinct_rows = p.distinct().groupBy("pair_year").agg(F.count(F.lit(1)).alias("_distinct"))
    f, t = trim_ws("from_npi"), trim_ws("to_npi")
    valued = (
        p.select(f.alias("f"), t.alias("t"), "pair_year", "patient_count", "average_day_wait")
        .where(F.col("f").isNotNull() & (F.col("f") != "") & F.col("t").isNotNull() & (F.col("t") != ""))
        .distinct()
        .groupBy("pair_year", "f", "t")
        .agg(F.count(F.lit(1)).alias("_values"))
        .groupBy("pair_year")
        .agg(F.count(F.lit(1)).alias("keys"), F.count(F.when(F.col("_values") > 1, 1)).alias("corrected_keys"))
    )
    return (
        records.join(distinct_rows, "pair_year")
        .join(valued, "pair_year", "left")
        .select(
            "pair_year",
            "records",
            (F.col("records") - F.col("_distinct")).alias("repeats"),
            F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
            F.coalesce("corrected_keys", F.lit(0)).cast("bigint").alias("corrected_keys"),
        )
    )


DUPLICATE_CORRECTION_REPORT_SQL = f"""WITH
r AS (SELECT pair_year, count(*) AS records FROM provider_pairs GROUP BY 1),
d AS (SELECT pair_year, count(*) AS n FROM (SELECT DISTINCT * FROM provider_pairs) x GROUP BY 1),
v AS (SELECT pair_year, f, t, count(*) AS nv FROM (
        SELECT DISTINCT pair_year, {sql_trim('from_npi')} AS f, {sql_trim('to_npi')} AS t, patient_count, average_day_wait
        FROM provider_pairs) x
      WHERE f IS NOT NULL AND f <> '' AND t IS NOT NULL AND t <> '' GROUP BY 1, 2, 3),
k AS (SELECT pair_year, count(*) AS keys, count(*) FILTER (WHERE nv > 1) AS corrected_keys FROM v GROUP BY 1)
SELECT r.pair_year, r.records, r.records - d.n AS repeats, coalesce(k.keys, 0) AS keys, coalesce(k.corrected_keys, 0) AS corrected_keys
FROM r JOIN d ON r.pair_year = d.pair_year LEFT JOIN k ON r.pair_year = k.pair_year"""


def unknown_endpoint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per year by how many of their endpoints are known billing providers."""
    raw = inputs(spark, data_dir)
    known = raw.utilization().select("npi").where(F.col("npi").isNotNull()).distinct()
    p = (
        raw.pairs()
        .select("pair_year", "from_npi", "to_npi")
        .join(known.select(F.col("npi").alias("from_npi"), F.lit(1).alias("_kf")), "from_npi", "left")
        .join(known.select(F.col("npi").alias("to_npi"), F.lit(1).alias("_kt")), "to_npi", "left")
    )
    n_known = (F.coalesce("_kf", F.lit(0)) + F.coalesce("_kt", F.lit(0))).cast("int")
    return p.groupBy("pair_year", n_known.alias("known_endpoints")).agg(F.count(F.lit(1)).alias("row_count"))


UNKNOWN_ENDPOINT_REPORT_SQL = """WITH k AS (SELECT DISTINCT npi FROM provider_utilization WHERE npi IS NOT NULL)
SELECT pair_year, CAST(coalesce(from_npi IN (SELECT npi FROM k), false)::INT + coalesce(to_npi IN (SELECT npi FROM k), false)::INT AS INTEGER) AS known_endpoints,
       count(*) AS row_count
FROM (SELECT pair_year, from_npi, to_npi FROM provider_pairs) p
GROUP BY 1, 2"""
