"""Damped PageRank as a fixed number of synchronous join-and-aggregate rounds.

The recurrence (Brin and Page, 1998, in its unnormalised form) is

    score_0(v)     = 1 - d
    score_{i+1}(v) = (1 - d) + d * sum over links u->v of score_i(u) * share(u, v)

with ``share = 1 / outdegree(u)`` (or ``w(u, v) / W(u)`` when weighted).  Sink
scores are not redistributed and nothing is normalised, so a vertex without
incoming links stays at ``1 - d``.

Every function takes optional ``by`` columns: each group (a seed's
neighbourhood, a data year) is an independent graph, and all groups iterate
together in the same Spark jobs.

Execution: the vertex keys and the link shares are written once as tables
bucketed by ``(by, npi)`` and ``(by, src)`` with as many buckets as shuffle
partitions.  Each round then joins the scores to the links in place and
shuffles only the per-destination partial sums (map-side combined, so a hub
receiving a large share of all links costs one row per map task); the
aggregate comes out hash-partitioned by destination, which is how the next
round's join expects it.  Every few rounds the scores are written as a
bucketed table too, which cuts lineage with a durable copy.

The links of a source that has very many would all lie in one bucket and
fall to one task.  A source with more than ``HOT_LINKS`` links is therefore
*hot*: the same table spreads its links over the buckets by destination, and
each round broadcasts the hot sources' scores to them.  Of m links at most
m / ``HOT_LINKS`` sources can be hot, 50,000 of ten billion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharedcare.operators.graph import both_directions, directed_links
from sharedcare.session import stored_table

ITERATIONS = 10
DAMPING = 0.7
#: Links from which on a source is too much for one task.
HOT_LINKS = 200_000


def link_shares(links: DataFrame, by: tuple[str, ...] = (), weighted: bool = False) -> DataFrame:
    """``(by, src, dst, share, out)``: each link's share of its source's outgoing score, and the source's number of links."""
    out = F.count(F.lit(1)).alias("out")
    if weighted:
        sources = links.groupBy(*by, "src").agg(out, F.sum("w").alias("_w_total"))
        share = F.col("w") / F.col("_w_total")
    else:
        sources = links.groupBy(*by, "src").agg(out)
        share = F.lit(1.0) / F.col("out")
    return links.join(sources, [*by, "src"]).select(*by, "src", "dst", share.alias("share"), "out")


def pagerank(
    vertices: DataFrame,
    links: DataFrame,
    by: tuple[str, ...] = (),
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    weighted: bool = False,
    checkpoint_every: int = 5,
    partitions: int | None = None,
    hot_links: int = HOT_LINKS,
) -> DataFrame:
    """Scores ``(by, npi, score)`` after ``iterations`` rounds, unrounded.

    ``vertices`` has ``(by, npi)``; ``links`` has ``(by, src, dst)`` with one
    row per directed link (and ``w`` when ``weighted``).  Links must join
    vertices of their own group.
    """
    spark = vertices.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = F.lit(1.0 - damping)
    key = [*by, "npi"]

    keys = stored_table(vertices.select(*key), "pagerank-vertices", key, n)
    is_hot = F.col("out") > hot_links
    slot = F.when(is_hot, F.col("dst")).otherwise(F.col("src")).alias("slot")
    hot_source = F.when(is_hot, F.col("src")).alias("src")
    shares = link_shares(links, by, weighted).select(*by, slot, hot_source, "dst", "share", "out")
    shares = stored_table(shares, "pagerank-links", [*by, "slot"], n)
    cold = shares.where(~is_hot).select(*by, F.col("slot").alias("npi"), "dst", "share")
    hot = shares.where(is_hot).select(*by, "src", "dst", "share")
    has_hot = not hot.isEmpty()
    if has_hot:
        hot_sources = stored_table(hot.select(*by, "src").distinct(), "pagerank-hot-sources")

    scores = keys.withColumn("score", base)
    for i in range(1, iterations + 1):
        contributions = scores.join(cold, key).select(
            *by, "dst", (F.col("score") * F.col("share")).alias("_c")
        )
        if has_hot:
            hot_scores = scores.join(F.broadcast(hot_sources.withColumnRenamed("src", "npi")), key, "left_semi")
            from_hot = hot.join(F.broadcast(hot_scores.withColumnRenamed("npi", "src")), [*by, "src"]).select(
                *by, "dst", (F.col("score") * F.col("share")).alias("_c")
            )
            contributions = contributions.unionByName(from_hot)
        incoming = (
            contributions
            .groupBy(*by, "dst")
            .agg(F.sum("_c").alias("_in"))
            .withColumnRenamed("dst", "npi")
        )
        scores = keys.join(incoming, key, "left").select(
            *by, "npi", (base + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("score")
        )
        # With hot sources a round reads the scores twice, so they are stored before the plan can double.
        if i < iterations and (has_hot or (checkpoint_every and i % checkpoint_every == 0)):
            scores = stored_table(scores, "pagerank-scores", key, n)
    # The result is stored too: callers join, rank and filter it several times.
    return stored_table(scores, "pagerank-scores", key, n)


def graph_pagerank(graph, weighted: bool = False, iterations: int = ITERATIONS, damping: float = DAMPING) -> DataFrame:
    """PageRank of the closed graph: parallel edges collapsed (or summed as weights), self-loops kept."""
    links = directed_links(graph.edges, "patient_count" if weighted else None)
    return pagerank(graph.vertices.select("npi"), links, weighted=weighted, iterations=iterations, damping=damping)


def rounded(scores: DataFrame, places: int = 6) -> DataFrame:
    return scores.withColumn("score", F.round("score", places))


def neighbourhoods(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(seed, npi)``: vertices joined to each seed by an edge either way; the seed only through a self-loop."""
    s = seeds.select(F.col("seed")).distinct()
    return edges.select(both_directions("src", "dst", "seed", "npi")).join(s, "seed", "left_semi").distinct()


def ego_pagerank(edges: DataFrame, seeds: DataFrame, k: int = 5, iterations: int = ITERATIONS, damping: float = DAMPING) -> DataFrame:
    """Per seed, the top ``k`` of its neighbourhood by PageRank within the subgraph the neighbourhood induces.

    Each seed's neighbourhood is scored as its own graph (out-degrees within
    the subgraph, parallel edges collapsed, self-loops kept), and all seeds
    iterate together keyed by ``seed``.  Columns: ``seed``, ``rank``, ``npi``, ``score``.

    A link is tried in the neighbourhoods of whichever end belongs to fewer,
    so links of a hub are not repeated for every seed next to the hub.
    """
    from sharedcare.operators.ranking import top_k

    members = stored_table(neighbourhoods(edges, seeds), "neighbourhoods")
    counts = members.groupBy("npi").count()
    src_is_rarer = F.col("_src") <= F.col("_dst")
    tried = (
        directed_links(edges)
        .join(counts.toDF("src", "_src"), "src")
        .join(counts.toDF("dst", "_dst"), "dst")
        .withColumn("npi", F.when(src_is_rarer, F.col("src")).otherwise(F.col("dst")))
        .withColumn("_other", F.when(src_is_rarer, F.col("dst")).otherwise(F.col("src")))
    )
    inside = tried.join(members, "npi").join(members.withColumnRenamed("npi", "_other"), ["seed", "_other"], "left_semi")
    scores = rounded(pagerank(members, inside.select("seed", "src", "dst"), by=("seed",), iterations=iterations, damping=damping))
    return top_k(scores, [F.col("score").desc(), F.col("npi").asc()], k, by=("seed",)).select("seed", "rank", "npi", "score")
