"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

These use Spark's built-in sketches, which merge partial states map-side:
HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size register array
per group whatever its cardinality, and ``percentile_approx`` keeps a
Greenwald-Khanna summary whose rank error is at most ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, group: list[str], value, rsd: float) -> DataFrame:
    """``est`` = HyperLogLog++ estimate of distinct ``value`` per group, relative standard deviation ``rsd``."""
    return df.groupBy(*group).agg(F.approx_count_distinct(value, rsd).cast("double").alias("est"))


def quantile_estimates(df: DataFrame, group: str, value: str, percents: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; each has rank error at most ``n / accuracy``."""
    probs = list(percents.values())
    q = F.percentile_approx(value, probs, accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(percents)]
    )


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their counts (``est_rows``).

    Counts are exact: a grouped count combines map-side, so each task ships
    one row per distinct key it saw, and the total is a scalar subquery.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > total * F.lit(share)).select(key, F.col("_rows").cast("double").alias("est_rows"))
