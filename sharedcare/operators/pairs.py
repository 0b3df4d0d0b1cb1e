"""The current pair table: one row per (sender, receiver, year) holding the latest delivered values.

Pair records are delivered more than once: exact repeats, and corrections
that carry a later ``loaded_at``.  A key's winner is the record with the
latest ``loaded_at``; among records loaded at the same instant the largest
patient count wins, then the largest wait, null readings losing.  The
reduction is an ordinary grouped ``max`` over a struct (Spark orders struct
fields left to right with nulls lowest), so it runs as one hash-partitioned
aggregation with map-side partial results and no window sort.

Because the reduction is associative, the same function merges a new load
into an existing table: union the stored rows with the new versions and
reduce again.  ``merge_into_pair_table`` does that for the data years a load
touches and rewrites only those year partitions of the stored table.  Every
stored year names the loads it contains, so a load that is merged again, for
example after a failed run, changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sharedcare.functions import lenient_int, trim_ws
from sharedcare.session import scratch_folder

KEY = ("from_npi", "to_npi", "pair_year")
CURRENT_COLUMNS = ("from_npi", "to_npi", "pair_year", "patient_count", "average_day_wait", "loaded_at", "versions")
CURRENT_SCHEMA = (
    "from_npi string, to_npi string, patient_count int, average_day_wait int, loaded_at timestamp, versions bigint, "
    "pair_year int"
)
STORED_SCHEMA = f"loads array<string>, {CURRENT_SCHEMA}"


def pair_versions(pairs: DataFrame) -> DataFrame:
    """Raw records as keyed versions: NPIs trimmed, measures read as integers, ``versions`` = 1.

    Records with a null or empty endpoint after trimming are dropped.
    """
    v = pairs.select(
        trim_ws("from_npi").alias("from_npi"),
        trim_ws("to_npi").alias("to_npi"),
        "pair_year",
        lenient_int("patient_count").alias("patient_count"),
        lenient_int("average_day_wait").alias("average_day_wait"),
        "loaded_at",
        F.lit(1).cast("bigint").alias("versions"),
    )
    return v.where(
        F.col("from_npi").isNotNull() & (F.col("from_npi") != "") & F.col("to_npi").isNotNull() & (F.col("to_npi") != "")
    )


def reduce_versions(versions: DataFrame) -> DataFrame:
    """Collapse keyed versions to one row per key; ``versions`` adds up."""
    best = F.max(F.struct("loaded_at", "patient_count", "average_day_wait")).alias("_best")
    return (
        versions.groupBy(*KEY)
        .agg(best, F.sum("versions").alias("versions"))
        .select(*KEY, "_best.patient_count", "_best.average_day_wait", "_best.loaded_at", "versions")
    )


def current_pairs(pairs: DataFrame) -> DataFrame:
    """The current pair table of raw pair records."""
    return reduce_versions(pair_versions(pairs))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def _of_years(years: Iterable[int | None]) -> Column:
    of_year = F.col("pair_year").isin([y for y in years if y is not None])
    return of_year | F.col("pair_year").isNull() if None in years else of_year


def _load_names(versions: DataFrame) -> dict[int | None, str]:
    """A name for each data year's part of a load, made from its number of rows and 128 bits of their contents."""
    values = ("from_npi", "to_npi", "patient_count", "average_day_wait", "loaded_at")
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    named = versions.groupBy("pair_year").agg(F.concat_ws("/", F.count(F.lit(1)), *sums).alias("load"))
    return {r["pair_year"]: r["load"] for r in named.collect()}


def merge_into_pair_table(spark: SparkSession, target: str, incoming: DataFrame) -> None:
    """Upsert raw pair records into the keyed table stored at ``target`` (parquet, partitioned by year).

    Only the data years present in ``incoming`` are read, merged and
    rewritten (dynamic partition overwrite); other years stay untouched, and
    so do years that already contain the same load.  When the table already
    exists the merged rows are staged in a fresh folder first, because Spark
    cannot overwrite a partition it is reading from.
    """
    versions = pair_versions(incoming)
    loads = _load_names(versions)
    applied: dict[int | None, list[str]] = {}
    stored = _read_or_none(spark, target)
    if stored is not None:
        of_years = stored.where(_of_years(loads)).groupBy("pair_year").agg(F.max("loads").alias("loads"))
        applied = {r["pair_year"]: r["loads"] or [] for r in of_years.collect()}
        loads = {year: load for year, load in loads.items() if load not in applied.get(year, [])}
        if not loads:
            return
    new = reduce_versions(versions.where(_of_years(loads)))
    if stored is not None:
        new = reduce_versions(stored.where(_of_years(loads)).select(*CURRENT_COLUMNS).unionByName(new))
    contained = [
        F.when(F.col("pair_year").eqNullSafe(F.lit(year)), F.array(*map(F.lit, [*applied.get(year, []), load])))
        for year, load in loads.items()
    ]
    source = new.select(F.coalesce(F.lit(None).cast("array<string>"), *contained).alias("loads"), *CURRENT_COLUMNS)
    if stored is not None:
        staging = scratch_folder(spark, "pair-merge")
        source.write.mode("error").parquet(staging)
        source = spark.read.parquet(staging)
    (
        source.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pair_year")
        .parquet(target)
    )


def read_pair_table(spark: SparkSession, target: str) -> DataFrame:
    """The stored current pair table (empty when no load has written a row yet)."""
    return spark.read.schema(CURRENT_SCHEMA).parquet(target).select(*CURRENT_COLUMNS)
