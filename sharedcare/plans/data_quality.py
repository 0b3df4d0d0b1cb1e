"""Input validation and profiling of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharedcare.functions import lenient_double, trim_ws
from sharedcare.operators.validation import RULES, classify
from sharedcare.plans.common import inputs
from sharedcare.plans.sqltext import sql_double, sql_int, sql_trim
from sharedcare.session import scratch_folder

NUMERIC_TEXT_COLUMNS = (
    "patient_count",
    "average_day_wait",
    "total_services",
    "total_unique_benes",
    "total_medicare_allowed_amt",
    "final_mips_score",
)
PROFILED_TABLES = ("provider_pairs", "provider_utilization", "quality_scores", "search_requests")


def quarantine_inputs(spark: SparkSession, data_dir: str, out: str) -> dict[str, str]:
    """Split the raw tables into a clean data folder and a quarantine folder.

    ``out/clean`` receives ``<table>.parquet`` for every input -- rows that
    pass their field rules, original columns unchanged, and the search log as
    it is -- so it can be handed to any job as its ``data_dir``.
    ``out/quarantine/<table>`` holds the rejected rows with ``source`` and
    ``reason``.  Every row is classified once.  Returns the quarantine paths.
    """
    raw = inputs(spark, data_dir)
    paths = {}
    for table in RULES:
        classified = classify(raw.table(table), table)
        original = [c for c in classified.columns if c not in ("source", "reason")]
        clean_path = f"{out}/clean/{table}.parquet"
        quarantine_path = f"{out}/quarantine/{table}"
        classified.where(F.col("reason").isNull()).select(*original).write.mode("error").parquet(clean_path)
        classified.where(F.col("reason").isNotNull()).write.mode("error").parquet(quarantine_path)
        paths[table] = quarantine_path
    raw.requests().write.mode("error").parquet(f"{out}/clean/search_requests.parquet")
    return paths


def raw_input_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three raw inputs, write bad rows to quarantine with a reason, and count them."""
    out = scratch_folder(spark, "quarantine")
    paths = quarantine_inputs(spark, data_dir, out)
    counted = [
        spark.read.parquet(p).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("row_count")) for p in paths.values()
    ]
    return reduce(DataFrame.unionByName, counted)


def _npi_ok(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '^[0-9]{{10}}$'), false)"


RAW_INPUT_QUARANTINE_SQL = f"""
WITH p AS (SELECT CASE
    WHEN NOT {_npi_ok('from_npi')} OR NOT {_npi_ok('to_npi')} THEN 'bad_npi'
    WHEN {sql_int('patient_count')} IS NULL OR {sql_int('patient_count')} < 11 THEN 'bad_patient_count'
    WHEN {sql_double('average_day_wait')} IS NULL OR {sql_double('average_day_wait')} < 0 THEN 'bad_wait' END AS reason
  FROM provider_pairs),
u AS (SELECT CASE
    WHEN NOT {_npi_ok('npi')} THEN 'bad_npi'
    WHEN coalesce(nppes_entity_code NOT IN ('I', 'O'), true) THEN 'bad_entity'
    WHEN {sql_int('total_unique_benes')} IS NULL OR {sql_int('total_unique_benes')} = 0 THEN 'bad_benes'
    WHEN {sql_double('total_medicare_allowed_amt')} IS NULL THEN 'bad_amount' END AS reason
  FROM provider_utilization),
q AS (SELECT CASE
    WHEN NOT {_npi_ok('npi')} THEN 'bad_npi'
    WHEN {sql_double('final_mips_score')} IS NULL OR {sql_double('final_mips_score')} < 0
         OR {sql_double('final_mips_score')} > 100 THEN 'bad_score' END AS reason
  FROM quality_scores)
SELECT 'provider_pairs' AS source, reason, count(*) AS row_count FROM p WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'provider_utilization', reason, count(*) FROM u WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'quality_scores', reason, count(*) FROM q WHERE reason IS NOT NULL GROUP BY reason"""


def distinct_values(df: DataFrame) -> DataFrame:
    """``(column_name, distinct_values)`` for every column of ``df`` that holds a value.

    Values are told apart as text next to their column's number.  Counted in one
    aggregation, each value would carry a copy of the whole row's columns.
    """
    texts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)  # The text of a local time can stand for two instants.
        elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            c = c + F.lit(0.0).cast(field.dataType)  # -0.0 equals 0.0.
        texts.append(c.cast("string"))
    values = df.select(F.posexplode(F.array(*texts)).alias("_column", "_value")).where(F.col("_value").isNotNull())
    names = F.array(*[F.lit(c) for c in df.columns])
    counts = values.distinct().groupBy("_column").agg(F.count(F.lit(1)).alias("distinct_values"))
    return counts.select(names[F.col("_column")].alias("column_name"), "distinct_values")


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: row count, nulls, blanks, distinct values and unreadable numbers.

    All measures but the distinct values come from one aggregation pass.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        c = F.col(field.name)
        is_text = isinstance(field.dataType, T.StringType)
        aggs.append(F.count(c).alias(f"{field.name}__nonnull"))
        blank = F.count(F.when(trim_ws(c) == "", 1)) if is_text else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"{field.name}__blanks"))
        if field.name in NUMERIC_TEXT_COLUMNS:
            bad = F.count(F.when(c.isNotNull() & (trim_ws(c) != "") & lenient_double(c).isNull(), 1))
        else:
            bad = F.lit(None).cast("bigint")
        aggs.append(bad.alias(f"{field.name}__unreadable"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("row_count"),
                (F.col("_rows") - F.col(f"{f.name}__nonnull")).alias("nulls"),
                F.col(f"{f.name}__blanks").cast("bigint").alias("blanks"),
                F.col(f"{f.name}__unreadable").alias("unreadable"),
            )
            for f in df.schema.fields
        ]
    )
    profile = wide.select(F.inline(rows)).join(F.broadcast(distinct_values(df)), "column_name", "left")
    found = F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")
    return profile.select("table_name", "column_name", "row_count", "nulls", "blanks", found, "unreadable")


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of the four input tables."""
    raw = inputs(spark, data_dir)
    return reduce(DataFrame.unionByName, [profile_table(raw.table(t), t) for t in PROFILED_TABLES])


def input_column_profile_sql(columns: dict[str, list[tuple[str, bool]]]) -> str:
    """DuckDB statement of the profile, given each table's ``(column, is_text)`` list."""
    parts = []
    for table, cols in columns.items():
        for name, is_text in cols:
            blanks = f"count(*) FILTER (WHERE {sql_trim(name)} = '')" if is_text else "0"
            unreadable = (
                f"count(*) FILTER (WHERE {name} IS NOT NULL AND {sql_trim(name)} <> '' AND {sql_double(name)} IS NULL)"
                if name in NUMERIC_TEXT_COLUMNS
                else "CAST(NULL AS BIGINT)"
            )
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({name}) AS nulls, CAST({blanks} AS BIGINT) AS blanks, count(DISTINCT {name}) AS distinct_values, "
                f"{unreadable} AS unreadable FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


_TEXT = True
PROFILE_COLUMNS = {
    "provider_pairs": [
        ("from_npi", _TEXT),
        ("to_npi", _TEXT),
        ("patient_count", _TEXT),
        ("average_day_wait", _TEXT),
        ("pair_year", False),
        ("loaded_at", False),
    ],
    "provider_utilization": [(c, _TEXT) for c in (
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
    )],
    "quality_scores": [("npi", _TEXT), ("final_mips_score", _TEXT), ("score_source", _TEXT), ("performance_year", False)],
    "search_requests": [
        ("request_id", False),
        ("requested_at", False),
        ("result_view", _TEXT),
        ("search", _TEXT),
        ("zip_code", _TEXT),
        ("seed_npi", _TEXT),
    ],
}

INPUT_COLUMN_PROFILE_SQL = input_column_profile_sql(PROFILE_COLUMNS)
