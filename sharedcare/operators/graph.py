"""Neighbourhoods, strong edges, two-hop chains and per-vertex edge statistics.

All operators take the closed graph's DataFrames and stay declarative; the
few that expand rows (two-hop paths) filter both hops first and attach
vertex attributes only after any limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharedcare.operators.build import ProviderGraph

PATH_KEY = (
    "n_npi",
    "p_npi",
    "q_npi",
    "hop1_patient_count",
    "hop1_day_wait",
    "hop2_patient_count",
    "hop2_day_wait",
)


def both_directions(a: str, b: str, first: str, second: str):
    """Generator expression emitting each row twice, as (a, b) and (b, a), in one pass over the input."""
    return F.inline(
        F.array(
            F.struct(F.col(a).alias(first), F.col(b).alias(second)),
            F.struct(F.col(b).alias(first), F.col(a).alias(second)),
        )
    )


def undirected_pairs(edges: DataFrame, keep_self: bool = True) -> DataFrame:
    """Distinct ``(npi, neighbor)`` rows for every edge in either direction; symmetric."""
    both = edges.select(both_directions("src", "dst", "npi", "neighbor"))
    if not keep_self:
        both = both.where(F.col("npi") != F.col("neighbor"))
    return both.distinct()


def simple_links(edges: DataFrame) -> DataFrame:
    """The simple undirected graph as ordered links ``(a, b)`` with ``a < b``: one row per vertex pair."""
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    return edges.where(F.col("src") != F.col("dst")).select(a.alias("a"), b.alias("b")).distinct()


def strong_edges(edges: DataFrame, patients_above: int = 20, wait_below: int = 10) -> DataFrame:
    """Edges with more than ``patients_above`` shared patients and a wait under ``wait_below`` days.

    Both bounds are strict and a null measure fails.
    """
    return edges.where(
        (F.col("patient_count") > F.lit(patients_above)) & (F.col("average_day_wait") < F.lit(wait_below))
    )


def two_hop_paths(strong: DataFrame, starts: DataFrame | None = None, second_hop_limit: int | None = None) -> DataFrame:
    """Paths n->p->q over two different edge rows, optionally starting only at ``starts`` (column ``npi``).

    Nodes may repeat (n->p->n is a path) but one edge row is never used twice,
    so a self-loop is not followed by itself.  Parallel edges give separate
    paths.  Extra columns of ``starts`` are carried onto each path.
    """
    hop1 = strong.select(
        F.col("src").alias("n_npi"),
        F.col("dst").alias("p_npi"),
        F.col("patient_count").alias("hop1_patient_count"),
        F.col("average_day_wait").alias("hop1_day_wait"),
    )
    if starts is not None:
        hop1 = hop1.join(starts.withColumnRenamed("npi", "n_npi"), "n_npi", "inner")
    hop2 = strong.select(
        F.col("src").alias("p_npi"),
        F.col("dst").alias("q_npi"),
        F.col("patient_count").alias("hop2_patient_count"),
        F.col("average_day_wait").alias("hop2_day_wait"),
    )
    if second_hop_limit is not None:
        from sharedcare.operators.ranking import top_k

        order = [F.col(c).asc() for c in ("q_npi", "hop2_patient_count", "hop2_day_wait")]
        hop2 = top_k(hop2, order, second_hop_limit, by=("p_npi",), rank="_hop2_rank").drop("_hop2_rank")
    same_edge = (
        (F.col("n_npi") == F.col("p_npi"))
        & (F.col("q_npi") == F.col("p_npi"))
        & (F.col("hop1_patient_count") == F.col("hop2_patient_count"))
        & (F.col("hop1_day_wait") == F.col("hop2_day_wait"))
    )
    return hop1.join(hop2, "p_npi", "inner").where(~same_edge)


def neighbor_cost(graph: ProviderGraph) -> DataFrame:
    """Per vertex: distinct other neighbours in either direction and their mean cost per patient.

    Columns ``npi``, ``neighbor_count`` (0 without neighbours) and
    ``neighbor_avg_cost`` (unweighted, nulls skipped, null if none).
    """
    pairs = undirected_pairs(graph.edges, keep_self=False)
    cost = graph.vertices.select(F.col("npi").alias("neighbor"), "cost_per_patient")
    stats = (
        pairs.join(cost, "neighbor", "inner")
        .groupBy("npi")
        .agg(F.count(F.lit(1)).alias("neighbor_count"), F.avg("cost_per_patient").alias("neighbor_avg_cost"))
    )
    return (
        graph.vertices.select("npi")
        .join(stats, "npi", "left")
        .select(
            "npi",
            F.coalesce(F.col("neighbor_count"), F.lit(0)).cast("bigint").alias("neighbor_count"),
            "neighbor_avg_cost",
        )
    )


def directed_links(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """Collapse parallel edges into one ``(src, dst)`` link; with ``weight``, sum that column as ``w``."""
    if weight is None:
        return edges.select("src", "dst").distinct()
    return (
        edges.groupBy("src", "dst")
        .agg(F.sum(weight).alias("w"))
        .where(F.col("w").isNotNull() & (F.col("w") > 0))
    )


def path_order() -> list:
    return [F.col(c).asc() for c in PATH_KEY]


def first_two_hop_paths(strong: DataFrame, starts: DataFrame, limit: int, by: tuple[str, ...] = ()) -> DataFrame:
    """The first ``limit`` two-hop paths in path-key order, per group ``by`` of the start vertices.

    ``starts`` holds the admissible first vertices (column ``npi``, plus the
    ``by`` columns).  A hub with many strong edges in and out yields
    in-degree x out-degree paths, so instead of listing every path this
    counts the paths of each start vertex exactly (out-degree of the middle
    vertex, less the self-loop that cannot follow itself), keeps the
    smallest start vertices whose paths reach ``limit``, and lists paths for
    those only, through at most ``limit + 1`` second hops per middle vertex.
    The result is the same as sorting all paths.
    """
    from sharedcare.operators.ranking import top_k

    out_rows = strong.groupBy(F.col("src").alias("p_npi")).agg(F.count(F.lit(1)).alias("_out"))
    hop1 = strong.select(F.col("src").alias("n_npi"), F.col("dst").alias("p_npi"))
    per_start = (
        hop1.join(starts.withColumnRenamed("npi", "n_npi"), "n_npi", "inner")
        .join(out_rows, "p_npi", "inner")
        .groupBy(*by, "n_npi")
        .agg(F.sum(F.col("_out") - (F.col("n_npi") == F.col("p_npi")).cast("long")).alias("_paths"))
        .where(F.col("_paths") > 0)
    )
    # Every kept start has at least one path, so the first `limit` starts always suffice.
    first_starts = top_k(per_start, [F.col("n_npi").asc()], limit, by=by, rank="_pos")
    before = (Window.partitionBy(*by) if by else Window).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    needed = (
        first_starts.withColumn("_before", F.coalesce(F.sum("_paths").over(before), F.lit(0)))
        .where(F.col("_before") < F.lit(limit))
        .select(F.col("n_npi").alias("npi"), *by)
    )
    # For a fixed first hop, paths order by the second hop, so only the first
    # limit + 1 second hops of a middle vertex can reach the answer (one more
    # than the limit, in case the self-loop that cannot follow itself is among
    # them).  A middle vertex with a huge out-degree thus adds few rows.
    paths = two_hop_paths(strong, needed, second_hop_limit=limit + 1)
    return top_k(paths, path_order(), limit, by=by, rank="_path_rank").drop("_path_rank")
