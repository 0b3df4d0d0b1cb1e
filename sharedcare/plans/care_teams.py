"""Care teams: tightly knit cores, groups in which patients can return, and a scorecard of teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.operators import teams
from sharedcare.operators.components import reachable_from
from sharedcare.plans.common import stored_graph
from sharedcare.session import stored_table


def care_team_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each provider sits in a group where everybody shares patients with many of the others."""
    g = stored_graph(spark, data_dir)
    return teams.core_numbers(g.vertices, g.edges)


def circular_referral_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups within which referrals can bring a patient back, and each provider's position to the largest one.

    ``position`` is ``main`` in the largest group, ``sends`` where referrals lead
    into it, ``receives`` where they come from it, else ``apart``.
    """
    g = stored_graph(spark, data_dir)
    groups = stored_table(teams.circular_groups(g.vertices, g.edges), "referral-groups")
    sizes = stored_table(groups.groupBy("group_npi").agg(F.count("*").alias("group_size")), "referral-group-sizes")
    main = stored_table(groups.join(sizes.orderBy(F.desc("group_size"), "group_npi").limit(1), "group_npi").select("npi"), "main-group")
    turned = g.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    after, before = (
        reachable_from(edges, main).select("npi", (F.col("hops") == 0).alias("main"), F.lit(where).alias("where"))
        for edges, where in ((g.edges, "receives"), (turned, "sends"))
    )
    # Nobody outside the main group is on both sides, as it would then belong to it.
    placed = after.unionByName(before.where("not main")).select("npi", F.when(F.col("main"), "main").otherwise(F.col("where")).alias("position"))
    return groups.join(sizes, "group_npi").join(placed, "npi", "left").select("npi", "group_npi", "group_size", F.coalesce("position", F.lit("apart")).alias("position"))


def care_team_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams that share patients mostly among themselves, with their size, cost, quality and inside share."""
    g = stored_graph(spark, data_dir)
    links = stored_table(teams.patient_links(g.edges), "patient-links")
    members = stored_table(teams.care_teams(g.vertices.select("npi"), links), "care-teams")
    team_of = lambda end: members.select(F.col("npi").alias(end), F.col("team").alias(f"team_{end}"))
    ends = links.join(team_of("a"), "a").join(team_of("b"), "b")
    inside = F.col("team_a") == F.col("team_b")
    # A link between two teams counts for both, one inside a team once.
    touched = ends.select("w", inside.alias("inside"), F.explode(F.array_distinct(F.array("team_a", "team_b"))).alias("team"))
    shares = touched.groupBy("team").agg((F.sum(F.when(F.col("inside"), F.col("w")).otherwise(0)) / F.sum("w")).alias("inside_share"))
    means = members.join(g.vertices, "npi").groupBy("team").agg(
        F.count("*").alias("team_size"), F.avg("cost_per_patient").alias("avg_cost"), F.avg("quality_score").alias("avg_quality")
    )
    cards = stored_table(means.join(shares, "team", "left"), "team-cards")
    return members.join(cards, "team").select("npi", "team", "team_size", "inside_share", "avg_cost", "avg_quality")
