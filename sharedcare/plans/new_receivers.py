"""Suggest providers that each sender is likely to share patients with for the first time next year.

The chance of a new link is modelled as proportional to the receiver's number
of senders, with one factor for receivers that already send patients to this
sender and one for all others.  Both factors are learned from the links that
were new in the last known year, given everything known a year before it.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.functions import trim_ws
from sharedcare.operators.ranking import rank_within_groups, top_k
from sharedcare.plans.common import inputs
from sharedcare.session import stored_table

log = logging.getLogger(__name__)

SUGGESTIONS = 10
#: New links at the overall rate that each factor is mixed with, so that few observations move it little.
PRIOR_LINKS = 10.0
#: Leading places of the popularity list that are broadcast; nearly all suggestions come from them.
BROADCAST_PLACES = 10_000


def yearly_links(pairs: DataFrame) -> DataFrame:
    """Distinct ``(from_npi, to_npi, pair_year)`` with both ends known and different."""
    links = pairs.select(trim_ws("from_npi").alias("from_npi"), trim_ws("to_npi").alias("to_npi"), "pair_year")
    return links.where((F.col("from_npi") != "") & (F.col("to_npi") != "") & (F.col("from_npi") != F.col("to_npi"))).distinct()


def linked_pairs(links: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Every two linked providers ``a < b`` once, and every provider, as known in ``year`` and a year earlier (``_0``).

    Pairs tell since when each sends to the other (``since_ab``, ``since_ba``) and
    what their ends are: ``sends_a`` if ``a`` sends to anybody in the year, and
    ``popularity_a``, its number of senders.  With that in one place, whatever is
    asked about related providers is read from the pairs without moving them again.
    """
    a, years = F.least("from_npi", "to_npi"), {"_0": year - 1, "_1": year}
    ways = {"ab": F.col("from_npi") == a, "ba": F.col("from_npi") != a}
    pairs = links.groupBy(a.alias("a"), F.greatest("from_npi", "to_npi").alias("b")).agg(
        *[F.min(F.when(way, F.col("pair_year"))).alias(f"since_{w}") for w, way in ways.items()],
        *[F.bool_or(way & (F.col("pair_year") == y)).alias(f"{w}{n}") for w, way in ways.items() for n, y in years.items()],
    )
    pairs = stored_table(pairs, "suggestion-links")
    ends = [
        F.struct(F.col(end).alias("npi"), *[F.col(f"{w}{n}").alias(f"{side}{n}") for n in years for side, w in (("out", out), ("in", back))])
        for end, out, back in (("a", "ab", "ba"), ("b", "ba", "ab"))
    ]
    facts = [f for n in years for f in (F.bool_or(f"out{n}").alias(f"sends{n}"), F.count_if(f"in{n}").alias(f"popularity{n}"))]
    providers = stored_table(pairs.select(F.inline(F.array(*ends))).groupBy("npi").agg(*facts), "suggestion-providers")
    for end in ("a", "b"):
        pairs = pairs.join(providers.select(F.col("npi").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in providers.columns[1:]]), end)
    return stored_table(pairs, "suggestion-pairs"), providers


class KnownLinks:
    """What the links up to ``year`` tell about that year's senders and receivers; ``n`` names its columns in ``linked_pairs``."""

    def __init__(self, pairs: DataFrame, providers: DataFrame, year: int, n: str) -> None:
        sends, popularity = F.col(f"sends{n}"), F.col(f"popularity{n}").alias("popularity")
        self.senders = providers.where(sends).select(F.col("npi").alias("from_npi"))
        self.receivers = providers.where(popularity > 0).select(F.col("npi").alias("to_npi"), popularity)
        ways = [
            F.struct(
                F.col(x).alias("from_npi"),
                F.col(y).alias("to_npi"),
                F.col(f"sends{n}_{x}").alias("sends"),
                F.col(f"popularity{n}_{y}").alias("popularity"),
                # Null where neither has sent to the other yet.
                F.when(F.col(f"since_{x}{y}") <= year, True).when(F.col(f"since_{y}{x}") <= year, False).alias("taken"),
                F.coalesce(F.col(f"since_{x}{y}") == year + 1, F.lit(False)).alias("new"),
            )
            for x, y in (("a", "b"), ("b", "a"))
        ]
        oneself = providers.select(F.col("npi").alias("from_npi"), F.col("npi").alias("to_npi"), sends.alias("sends"), popularity, F.lit(True).alias("taken"), F.lit(False).alias("new"))
        eligible = F.col("sends") & (F.col("popularity") > 0)
        #: Links between this year's senders and receivers, ``new`` if the next year brings them first.
        self.links = pairs.select(F.inline(F.array(*ways))).unionByName(oneself).where(eligible).drop("sends")
        #: Receivers that a sender cannot newly link to (``taken``), or that send to it already.
        self.related = self.links.where(F.col("taken").isNotNull())


def learned_factors(known: KnownLinks) -> tuple[float, float]:
    """New links per unit of popularity, for receivers that already send to the sender and for others.

    Both are 1 when no new link was seen.
    """
    taken, volume = F.col("taken"), lambda rows: F.coalesce(F.sum(F.when(rows, F.col("popularity"))), F.lit(0))
    seen = known.links.agg(
        F.count_if("new").alias("new"),
        F.count_if(F.col("new") & taken.isNotNull()).alias("new_returning"),
        volume(taken).alias("taken"),
        volume(~taken).alias("returning"),
    ).first()
    if not seen["new"]:
        return 1.0, 1.0
    possible = known.senders.count() * known.receivers.agg(F.sum("popularity")).first()[0] - seen["taken"]
    prior = PRIOR_LINKS * possible / seen["new"]

    def factor(links: int, chances: int) -> float:
        return (links + PRIOR_LINKS) / (chances + prior)

    return (
        factor(seen["new_returning"], seen["returning"]),
        factor(seen["new"] - seen["new_returning"], possible - seen["returning"]),
    )


def most_popular_unrelated(known: KnownLinks, k: int) -> DataFrame:
    """``(from_npi, to_npi, popularity)``: each sender's ``k`` most popular receivers among those not related to it.

    Receivers are numbered by popularity once.  A sender's m-th free place is
    m plus the number of its related receivers that have fewer than m free
    places before them, so no sender is paired with the whole list.  Only
    senders related to nearly all leading places need to look beyond them.
    """
    places = stored_table(
        rank_within_groups(known.receivers, (), _by_popularity(), rank="place", purpose="suggestion-places"), "suggestion-places"
    )
    leading = F.col("place") <= BROADCAST_PLACES
    related = known.related.select("from_npi", "to_npi")
    near = stored_table(related.join(F.broadcast(places.where(leading).select("to_npi", "place")), "to_npi").select("from_npi", "place"), "suggestion-near")
    # So many links have few senders.
    busy = stored_table(near.groupBy("from_npi").count().where(F.col("count") > BROADCAST_PLACES - k).select("from_npi"), "suggestion-busy")
    others = near
    numbered = None
    if not busy.isEmpty():
        far = related.join(F.broadcast(busy), "from_npi").join(places.where(~leading), "to_npi").select("from_npi", "place")
        of_busy = near.join(F.broadcast(busy), "from_npi").unionByName(far)
        numbered = rank_within_groups(of_busy, ("from_npi",), [F.col("place")], rank="nth", purpose="suggestion-related")
        others = near.join(F.broadcast(busy), "from_npi", "left_anti")
    others = top_k(others, [F.col("place")], None, by=("from_npi",), rank="nth")
    numbered = others if numbered is None else others.unionByName(numbered)
    before = numbered.groupBy("from_npi").agg(*[F.count(F.when(F.col("place") - F.col("nth") < m, 1)).alias(f"_{m}") for m in range(1, k + 1)])
    free = F.array(*[F.lit(m) + F.coalesce(F.col(f"_{m}"), F.lit(0)) for m in range(1, k + 1)])
    wanted = known.senders.join(before, "from_npi", "left").select("from_npi", F.explode(free).alias("place"))
    found = wanted.where(leading).join(F.broadcast(places.where(leading)), "place")
    return found.unionByName(wanted.where(~leading).join(places.where(~leading), "place")).drop("place")


def _by_popularity() -> list[Column]:
    return [F.col("popularity").desc(), F.col("to_npi").asc()]


def suggest_receivers(links: DataFrame, year: int, k: int = SUGGESTIONS) -> DataFrame:
    """``(from_npi, rank, to_npi, score)``: the ``k`` likeliest new receivers of every sender of ``year``.

    Uses links up to ``year`` only.  Receivers of that year to which the
    sender has never linked are eligible; a sender with fewer gets all.
    """
    pairs, providers = linked_pairs(links.where(F.col("pair_year") <= year), year)
    returning, other = learned_factors(KnownLinks(pairs, providers, year - 1, "_0"))
    known = KnownLinks(pairs, providers, year, "_1")
    senders_back = top_k(known.related.where(~F.col("taken")), _by_popularity(), k, by=("from_npi",))
    scored = senders_back.select("from_npi", "to_npi", "popularity", (F.col("popularity") * F.lit(returning)).alias("score")).unionByName(
        most_popular_unrelated(known, k).withColumn("score", F.col("popularity") * F.lit(other))
    )
    return top_k(scored, [F.col("score").desc(), *_by_popularity()], k, by=("from_npi",)).select("from_npi", "rank", "to_npi", "score")


def new_receiver_prediction(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Every sender's likeliest new receivers of the year after ``year``; logs how many came true."""
    links = yearly_links(inputs(spark, data_dir).pairs())
    suggested = stored_table(suggest_receivers(links, year), "suggestions")
    came_true = suggested.join(links.where(F.col("pair_year") == year + 1), ["from_npi", "to_npi"], "left_semi").count()
    log.info("%d of %d suggested receivers are links of %d", came_true, suggested.count(), year + 1)
    return suggested
