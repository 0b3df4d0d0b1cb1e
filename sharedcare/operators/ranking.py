"""Ordered results: global and per-group top-k with an explicit ``rank`` column.

Per-group top-k uses ``row_number`` over a partitioned window followed by a
rank filter; Spark turns that into a ``WindowGroupLimit`` that keeps at most
``k`` rows per group in every map task before the shuffle, so a large group
never travels whole.  A global top-k is ``orderBy().limit()``, which Spark
runs as ``TakeOrderedAndProject`` (per-partition top-k, then a small merge);
the rank is numbered only after the limit, over at most ``k`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, by: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group (all rows when ``k`` is None) and number them from 1."""
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = df.withColumn(rank, F.row_number().over(w))
        return ranked.where(F.col(rank) <= k) if k is not None else ranked
    if k is None:
        raise ValueError("an unpartitioned ranking needs a limit k")
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep each key's first row under ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def rank_within_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], rank: str = "rank", purpose: str = "ranking", rank_type: str = "int"
) -> DataFrame:
    """Number every row within its ``by`` group by ``order``, from 1, without sorting a group in one task.

    A window partitioned by the group would hand a group holding a large
    share of all rows to a single task.  Instead the rows are sorted globally
    by (group, order) -- range partitioning splits a large group over many
    tasks -- and stored with their slice number, so every later step sees the
    same slices.  Each row's rank is the number of rows of its group in
    earlier slices plus its position within its own slice; both are computed
    over bounded pieces (one slice, or one count per slice).  Null groups rank
    among themselves.  A group of over two billion rows needs ``rank_type`` ``long``.
    """
    from sharedcare.session import stored_table

    group_order = [F.col(c).asc_nulls_first() for c in by]
    # The range sort samples its input in a job of its own; a stored input
    # keeps that from recomputing everything upstream.
    stored = stored_table(df, f"{purpose}-input")
    sliced = stored_table(
        stored.orderBy(*group_order, *order).withColumn("_slice", F.spark_partition_id()), f"{purpose}-sorted"
    )
    counts = sliced.groupBy("_slice", *by).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", *[F.col(c).alias(f"_g_{c}") for c in by], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    position = F.row_number().over(Window.partitionBy("_slice", *by).orderBy(*order))
    cond = [F.col("_slice") == F.col("_o_slice")] + [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in by]
    return (
        sliced.withColumn("_pos", position)
        .join(offsets.withColumnRenamed("_slice", "_o_slice"), cond)
        .withColumn(rank, (F.col("_offset") + F.col("_pos")).cast(rank_type))
        .drop("_slice", "_o_slice", "_pos", "_offset", *[f"_g_{c}" for c in by])
    )
