"""Build the provider graph from the raw inputs.

The node table holds billing providers that take part in the year's pairs;
the edge table holds the year's pairs as typed ``REFERRED_TO`` edges.  The
*closed* graph tightens both so that graph algorithms can trust them: one
vertex per NPI and only edges whose two endpoints are vertices.

Rules kept from the original job, on purpose:

* Eligibility reads *(individual AND sender) OR receiver*: an organisation
  that receives patients becomes a node, one that only sends does not.
  ``individuals_only=True`` gives *individual AND (sender OR receiver)*.
* An edge needs only one endpoint among the billing NPIs, so the plain edge
  table may dangle; the closed graph removes such edges.
* Node rows collapse only when identical, so an NPI with two different
  readable quality scores gives two node rows; the closed graph keeps the
  best score.

Scale notes: provider roles come from one aggregation over the pairs with
map-side partial aggregation, so the hub receivers that hold a large share
of all pairs collapse to one row per map task before the shuffle.  The ends of
pairs are looked up by ``known_ends``, which never brings a hub's pairs
together in one task.  Other joins are left to Catalyst and adaptive execution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharedcare.functions import cost_per_patient, lenient_double, lenient_int, zip5

NODE_LABEL = "Doctor"
EDGE_TYPE = "REFERRED_TO"

NODE_COLUMNS = (
    "label",
    "npi",
    "specialty",
    "last_name",
    "first_name",
    "cost_per_patient",
    "quality_score",
    "zip_code",
)
EDGE_COLUMNS = ("rel_type", "src", "dst", "patient_count", "average_day_wait")
VERTEX_COLUMNS = NODE_COLUMNS + ("total_unique_benes", "total_medicare_allowed_amt")
#: Edges from which on those of one NPI are too much for one task.
BUSY_EDGES = 50_000


@dataclass(frozen=True)
class ProviderGraph:
    """A property graph as two DataFrames: ``vertices`` keyed by ``npi`` and ``edges`` (``src``, ``dst``)."""

    vertices: DataFrame
    edges: DataFrame


def pair_roles(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per NPI seen in the pairs (per ``by`` group), with how many it sends and how many it receives.

    Columns: ``by`` columns, ``npi``, ``sent``, ``received``, ``sends``, ``receives``.  Null NPIs are dropped.
    """
    sides = F.array(
        F.struct(F.col("from_npi").alias("npi"), F.lit(True).alias("sends"), F.lit(False).alias("receives")),
        F.struct(F.col("to_npi").alias("npi"), F.lit(False).alias("sends"), F.lit(True).alias("receives")),
    )
    return (
        pairs.select(*by, F.inline(sides))
        .where(F.col("npi").isNotNull())
        .groupBy(*by, "npi")
        .agg(F.count_if("sends").alias("sent"), F.count_if("receives").alias("received"))
        .withColumns({"sends": F.col("sent") > 0, "receives": F.col("received") > 0})
    )


def known_ends(edges: DataFrame, known: DataFrame, by: tuple[str, ...] = (), busy_edges: int = BUSY_EDGES) -> DataFrame:
    """``edges`` with ``src_known`` and ``dst_known``: whether each end is in ``known`` (distinct ``npi`` per ``by`` group).

    Edges travel by the NPI that is looked up.  An NPI with more than
    ``busy_edges`` edges is looked up in a broadcast table instead, and its edges
    travel by their other end; so do those whose end is null.  ``edge_key`` is
    what the edges are dealt by in the end, the same for equal edges.  They stay in
    as many partitions as a shuffle makes: merged into larger ones, the edges that a
    task removes repeats from and groups would take memory that grows with the input.
    The few known NPIs of a partition are hashed, so edges need no sorting.
    """
    known = known.select(*by, F.col("npi").alias("edge_key"), F.lit(True).alias("_found")).hint("shuffle_hash")
    roles = pair_roles(edges.select(*by, F.col("src").alias("from_npi"), F.col("dst").alias("to_npi")), by)
    busy = roles.where(F.col("sent") + F.col("received") > busy_edges).select(*by, F.col("npi").alias("edge_key"))
    busy = busy.join(known, [*by, "edge_key"], "left").withColumn("_found", F.coalesce("_found", F.lit(False)))
    ends = {"src": "dst", "dst": "src"}
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for end in ends:
        edges = edges.join(F.broadcast(busy.withColumnsRenamed({"edge_key": end, "_found": f"_{end}"})), [*by, end], "left")
        edges = edges.withColumn(f"_{end}", F.when(F.col(end).isNull(), False).otherwise(F.col(f"_{end}")))
    for end, other in ends.items():
        key = F.when(F.col(f"_{end}").isNull(), F.col(end)).otherwise(F.col(other))
        edges = edges.withColumn("edge_key", key).repartition(parts, *by, "edge_key").join(known, [*by, "edge_key"], "left")
        edges = edges.withColumn(f"{end}_known", F.coalesce(f"_{end}", "_found", F.lit(False))).drop("_found")
    return edges.drop("_src", "_dst")


def eligible_rows(
    utilization: DataFrame, pairs: DataFrame, individuals_only: bool = False, by: tuple[str, ...] = ()
) -> DataFrame:
    """Billing rows admitted to the node table, extended with ``sends`` and ``receives``.

    NPIs compare as exact text; a null NPI is never admitted.  With ``by``
    (for example ``("pair_year",)``) admission is decided per group of pairs.
    """
    roles = pair_roles(pairs, by)
    rows = utilization.join(roles, "npi", "inner")
    individual = F.coalesce(F.col("nppes_entity_code") == F.lit("I"), F.lit(False))
    if individuals_only:
        keep = individual & (F.col("sends") | F.col("receives"))
    else:
        keep = (individual & F.col("sends")) | F.col("receives")
    return rows.where(keep)


def eligible_providers(utilization: DataFrame, pairs: DataFrame, individuals_only: bool = False) -> DataFrame:
    """Distinct admitted ``(npi, nppes_entity_code)`` with their ``sends`` and ``receives`` flags."""
    return (
        eligible_rows(utilization, pairs, individuals_only)
        .select("npi", "nppes_entity_code", "sends", "receives")
        .distinct()
    )


def quality_readings(quality: DataFrame) -> DataFrame:
    """Distinct ``(npi, quality_score)`` readings of the quality file, null scores included."""
    return quality.select("npi", lenient_int("final_mips_score").alias("quality_score")).distinct()


def _node_projection(with_totals: bool) -> list:
    cols = [
        F.lit(NODE_LABEL).alias("label"),
        F.col("npi"),
        F.col("provider_type").alias("specialty"),
        F.col("nppes_provider_last_org_name").alias("last_name"),
        F.col("nppes_provider_first_name").alias("first_name"),
        cost_per_patient("total_medicare_allowed_amt", "total_unique_benes").alias("cost_per_patient"),
        F.col("quality_score"),
        zip5("nppes_provider_zip").alias("zip_code"),
    ]
    if with_totals:
        cols += [
            lenient_int("total_unique_benes").alias("total_unique_benes"),
            lenient_double("total_medicare_allowed_amt").alias("total_medicare_allowed_amt"),
        ]
    return cols


def provider_nodes(
    utilization: DataFrame,
    quality: DataFrame,
    pairs: DataFrame,
    individuals_only: bool = False,
    with_totals: bool = False,
) -> DataFrame:
    """The node table: eligible billing rows with every quality reading of the same NPI.

    Identical rows collapse.  ``with_totals`` adds the two billing totals that
    the search queries read.
    """
    rows = eligible_rows(utilization, pairs, individuals_only)
    scored = rows.join(quality_readings(quality), "npi", "left")
    return scored.select(*_node_projection(with_totals)).distinct()


def edge_rows(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Typed edge rows of the pairs (with the ``by`` columns first), before any filter or deduplication."""
    return pairs.select(
        *by,
        F.lit(EDGE_TYPE).alias("rel_type"),
        F.col("from_npi").alias("src"),
        F.col("to_npi").alias("dst"),
        lenient_int("patient_count").alias("patient_count"),
        lenient_int("average_day_wait").alias("average_day_wait"),
    )


def _npi_set(df: DataFrame, column: str = "npi") -> DataFrame:
    return df.select(F.col(column).alias("npi")).where(F.col("npi").isNotNull()).distinct()


def referral_edges(pairs: DataFrame, utilization: DataFrame, by: tuple[str, ...] = (), endpoints: str = "any") -> DataFrame:
    """The edge table: pairs with ``any`` or ``both`` endpoints among the billing NPIs, deduplicated.

    Waits of 3.1 and 3.9 of one pair merge after truncation; pairs whose
    integer measures differ stay as parallel edges.
    """
    if endpoints == "both":
        return restrict_edges(edge_rows(pairs, by), _npi_set(utilization)).select(*by, *EDGE_COLUMNS)
    if endpoints != "any":
        raise ValueError(f"endpoints is 'any' or 'both', not {endpoints!r}")
    return referral_edges_flagged(pairs, utilization, by).drop("dangling")


def referral_edges_flagged(pairs: DataFrame, utilization: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """As ``referral_edges``, plus ``dangling``: an endpoint is null or not a billing NPI."""
    named = edge_rows(pairs, by).where(F.col("src").isNotNull() | F.col("dst").isNotNull())
    matched = known_ends(named, _npi_set(utilization)).where(F.col("src_known") | F.col("dst_known")).distinct()
    return matched.select(*by, *EDGE_COLUMNS, (~(F.col("src_known") & F.col("dst_known"))).alias("dangling"))


def best_vertex_per_npi(rows: DataFrame) -> DataFrame:
    """Keep one row per NPI: the highest quality score, then the smallest remaining columns.

    Nulls sort last everywhere; text compares by code point (Spark compares
    UTF-8 bytes, which orders the same way).
    """
    order = [F.col("quality_score").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in (
            "specialty",
            "last_name",
            "first_name",
            "zip_code",
            "cost_per_patient",
            "total_unique_benes",
            "total_medicare_allowed_amt",
        )
    ]
    w = Window.partitionBy("npi").orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def closed_vertices(
    utilization: DataFrame, quality: DataFrame, pairs: DataFrame, individuals_only: bool = False
) -> DataFrame:
    """One vertex per NPI of the node table, with the best score and the two billing totals."""
    rows = provider_nodes(utilization, quality, pairs, individuals_only, with_totals=True)
    return best_vertex_per_npi(rows).select(*VERTEX_COLUMNS)


def vertex_npis(
    utilization: DataFrame, pairs: DataFrame, individuals_only: bool = False, by: tuple[str, ...] = ()
) -> DataFrame:
    """The NPIs of the closed graph's vertices (per ``by`` group), without building the vertex rows."""
    return eligible_rows(utilization, pairs, individuals_only, by).select(*by, "npi").distinct()


def restrict_edges(edges: DataFrame, npis: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct edges whose ``src`` and ``dst`` both occur in ``npis`` (distinct ``npi``, matched within ``by``)."""
    named = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    kept = known_ends(named, npis, by).where(F.col("src_known") & F.col("dst_known"))
    return kept.distinct().select(*edges.columns)


def closed_edges(
    pairs: DataFrame, utilization: DataFrame, individuals_only: bool = False, by: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicated edges whose two endpoints are vertices of the closed graph.

    Every vertex is a billing NPI, so the one-known-endpoint test of the plain
    edge table is implied and skipped here.  With ``by`` the graph of each
    group of pairs (for example each data year) is closed separately.
    """
    npis = vertex_npis(utilization, pairs, individuals_only, by)
    return restrict_edges(edge_rows(pairs, by), npis, by).select(*by, *EDGE_COLUMNS)


def closed_graph(
    utilization: DataFrame, quality: DataFrame, pairs: DataFrame, individuals_only: bool = False
) -> ProviderGraph:
    """The closed provider graph of one year's pairs."""
    return ProviderGraph(
        vertices=closed_vertices(utilization, quality, pairs, individuals_only),
        edges=closed_edges(pairs, utilization, individuals_only),
    )
