"""Groups of providers: how tightly knit they are, where patients can return, and teams that share patients.

Like the other iterative graph algorithms these run in rounds of joins and
aggregates, and every round's state is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharedcare.operators.components import connected_components, neighbour_values, reachable_from, symmetric_links
from sharedcare.operators.graph import both_directions
from sharedcare.session import split_hot_keys, stored_table


def core_numbers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(npi, core, core_size)``: the largest k for which a vertex belongs to a group where all have k partners within.

    Starting from its number of partners, every vertex takes the largest h for
    which h partners hold at least h, until nothing changes (Lü et al. 2016).
    Partners are counted by what they hold, so a hub's are never listed.
    """
    both = symmetric_links(edges)
    cold, hot, hot_keys = split_hot_keys(both, ["nb"], "core-links")
    degree = both.groupBy("npi").agg(F.count("*").cast("int").alias("core"))
    held = stored_table(vertices.select("npi").join(degree, "npi", "left").fillna({"core": 0}), "core-numbers", ["npi"])
    at_least = Window.partitionBy("npi").orderBy(F.desc("core"))
    while True:
        counted = neighbour_values(cold, hot, hot_keys, held, "core").groupBy("npi", "core").agg(F.count("*").alias("n"))
        h = counted.withColumn("n", F.sum("n").over(at_least)).groupBy("npi").agg(F.max(F.least("core", "n")).cast("int").alias("h"))
        after = held.join(h, "npi", "left").select("npi", F.col("core").alias("old"), F.least("core", F.coalesce("h", F.lit(0))).alias("core"))
        after = stored_table(after, "core-numbers", ["npi"])
        held = after.select("npi", "core")
        if after.where("core != old").isEmpty():
            break
    # One row per core number.
    sizes = held.groupBy("core").agg(F.count("*").alias("n")).select("core", F.sum("n").over(Window.orderBy(F.desc("core"))).alias("core_size"))
    return held.join(F.broadcast(sizes), "core").select("npi", "core", "core_size")


def _without(vertices: DataFrame, links: DataFrame, gone: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = stored_table(vertices.join(gone.select("npi"), "npi", "left_anti"), "circular-vertices")
    for end in ("src", "dst"):
        links = links.join(left.withColumnRenamed("npi", end), end, "left_semi")
    return left, stored_table(links, "circular-links")


def circular_groups(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(npi, group_npi)``: vertices that can be reached from each other share the smallest NPI among them.

    What both reaches the busiest vertex and is reached from it is one group,
    mostly a large one.  From what is left, vertices without a way in or out are
    groups of their own and go, over and over.  The rest is split by colouring:
    every vertex takes the smallest NPI that reaches it, and those that reach
    back to it are its group (Orzan 2004).
    """
    turned = lambda e: e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    left = stored_table(vertices.select("npi"), "circular-vertices")
    links = stored_table(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "circular-links")
    ways = links.groupBy(F.col("src").alias("npi")).agg(F.count("*").alias("out")).join(links.groupBy(F.col("dst").alias("npi")).agg(F.count("*").alias("in")), "npi")
    busiest = stored_table(ways.orderBy(F.desc(F.least("out", "in")), "npi").limit(1).select("npi"), "circular-seed")
    around = reachable_from(links, busiest).select("npi").join(reachable_from(turned(links), busiest).select("npi"), "npi")
    found = [stored_table(around.withColumn("group_npi", F.lit(around.agg(F.min("npi")).first()[0])), "circular-groups")]
    left, links = _without(left, links, found[0])
    while not left.isEmpty():
        through = links.select(F.col("src").alias("npi")).distinct().join(links.select(F.col("dst").alias("npi")).distinct(), "npi")
        alone = stored_table(left.join(through, "npi", "left_anti").withColumn("group_npi", F.col("npi")), "circular-groups")
        if alone.isEmpty():
            colours = left.withColumn("colour", F.col("npi"))
            changed = True
            while changed:
                heard = colours.withColumnRenamed("npi", "src").join(links, "src").groupBy(F.col("dst").alias("npi")).agg(F.min("colour").alias("heard"))
                after = colours.join(heard, "npi", "left").select("npi", F.col("colour").alias("old"), F.least("colour", "heard").alias("colour"))
                after = stored_table(after, "circular-colours")
                colours, changed = after.select("npi", "colour"), not after.where("colour != old").isEmpty()
            ends = links.join(colours.toDF("src", "of_src"), "src").join(colours.toDF("dst", "of_dst"), "dst").where("of_src = of_dst")
            back = reachable_from(turned(ends), colours.where("colour = npi").select("npi"))
            alone = stored_table(colours.join(back, "npi", "left_semi").withColumnRenamed("colour", "group_npi"), "circular-groups")
        found.append(alone)
        left, links = _without(left, links, alone)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def patient_links(edges: DataFrame) -> DataFrame:
    """``(a, b, w)`` with ``a < b``: patients shared by two different vertices, both directions together, if any."""
    pairs = edges.where(F.col("src") != F.col("dst")).groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    return pairs.agg(F.sum("patient_count").alias("w")).where("w >= 1")


def _modularity(teams: DataFrame, total: float) -> float:
    return teams.agg(F.sum(2 * F.col("inner") / total - F.pow(F.col("all") / total, F.lit(2)))).first()[0] or 0.0


def _merged(teams: DataFrame, links: DataFrame, into: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Teams and the links between them after every ``team`` of ``into`` has joined its ``head``."""
    head = lambda team: F.coalesce("head", team).alias(team)
    joined = lambda end: into.select(F.col("team").alias(end), "head")
    moved = links.join(joined("a"), "a", "left").select(head("a"), "b", "w").join(joined("b"), "b", "left").select("a", head("b"), "w")
    moved = stored_table(moved.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("w").alias("w")), "team-links")
    within = moved.where("a = b").select(F.col("a").alias("team"), F.col("w").alias("inner"), F.lit(0).cast("long").alias("all"))
    teams = teams.join(into, "team", "left").select(head("team"), "inner", "all").unionByName(within)
    return stored_table(teams.groupBy("team").agg(F.sum("inner").alias("inner"), F.sum("all").alias("all")), "teams"), moved.where("a != b")


def care_teams(vertices: DataFrame, links: DataFrame, least_gain: float = 1e-5) -> DataFrame:
    """``(npi, team)``: teams that share patients mostly among themselves, named by their smallest NPI.

    Every vertex first joins the partner it shares most patients with.  Then
    teams are contracted to single vertices and join the team with which
    modularity gains most, as long as any two would gain ``least_gain``.  So
    that chains and stars merge in few rounds, a coin decides in each round
    which teams stay and which join them; where too many join one team, only
    the best of them does.  Modularity never falls.
    """
    links = stored_table(links, "patient-links")
    total = 2.0 * (links.agg(F.sum("w")).first()[0] or 0)
    both = links.select("w", both_directions("a", "b", "npi", "nb"))
    heaviest = both.groupBy("npi").agg(F.min(F.struct(-F.col("w"), "nb")).alias("first")).select(F.col("npi").alias("src"), F.col("first.nb").alias("dst"))
    members = stored_table(connected_components(vertices, stored_table(heaviest, "heaviest-links")).select("npi", F.col("component").alias("team")), "team-members")
    if not total:
        return members
    alone = both.groupBy(F.col("npi").alias("team")).agg(F.lit(0).cast("long").alias("inner"), F.sum("w").alias("all"))
    teams, links = _merged(alone, links, members.select(F.col("npi").alias("team"), F.col("team").alias("head")))
    quality = _modularity(teams, total)
    turn = 0
    while True:
        turn += 1
        size = lambda end: teams.select(F.col("team").alias(end), F.col("all").alias(f"all_{end}"))
        gain = 2 * F.col("w") / total - 2 * F.col("all_a") * F.col("all_b") / total**2
        gains = links.join(size("a"), "a").join(size("b"), "b").withColumn("gain", gain).where(F.col("gain") > least_gain)
        best = gains.select("gain", both_directions("a", "b", "team", "other")).groupBy("team").agg(F.max(F.struct("gain", "other")).alias("best"))
        best = stored_table(best.select("team", F.col("best.other").alias("head"), "best.gain"), "team-choices")
        if best.isEmpty():
            break
        stays = lambda team: F.pmod(F.xxhash64(team, F.lit(turn)), F.lit(2)) == 0
        joining = best.where(~stays("team") & stays("head"))
        after = _merged(teams, links, joining.select("team", "head"))
        if (reached := _modularity(after[0], total)) < quality:
            joining = joining.groupBy("head").agg(F.max(F.struct("gain", "team")).alias("best")).select("best.team", "head")
            after = _merged(teams, links, joining.select("team", "head"))
            reached = _modularity(after[0], total)
        (teams, links), quality = after, reached
        members = members.join(joining.select("team", "head"), "team", "left").select("npi", F.coalesce("head", "team").alias("team"))
        members = stored_table(members, "team-members")
    named = members.groupBy("team").agg(F.min("npi").alias("name"))
    return members.join(named, "team").select("npi", F.col("name").alias("team"))
