"""Suggested receivers against a brute-force scoring of every sender and receiver."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sharedcare import session
from sharedcare.plans import new_receivers
from sharedcare.plans.new_receivers import PRIOR_LINKS, new_receiver_prediction, suggest_receivers, yearly_links


def _candidates(links, year):
    """Per sender of the year: its possible new receivers with popularity and whether they send to it."""
    past = {(a, b) for a, b, y in links if y <= year}
    popularity = Counter(b for _, b, y in links if y == year)
    senders = {a for a, _, y in links if y == year}
    return {a: {b: (n, (b, a) in past) for b, n in popularity.items() if b != a and (a, b) not in past} for a in senders}


def _brute_force(links, year, k):
    before = _candidates(links, year - 1)
    seen = {(a, b) for a, b, y in links if y == year}
    chances, new = Counter(), Counter()
    for a, found in before.items():
        for b, (n, returning) in found.items():
            chances[returning] += n
            new[returning] += (a, b) in seen
    factor = {True: 1.0, False: 1.0}
    if new.total():
        prior = PRIOR_LINKS * chances.total() / new.total()
        factor = {r: (new[r] + PRIOR_LINKS) / (chances[r] + prior) for r in factor}
    rows = []
    for a, found in _candidates(links, year).items():
        best = sorted((-n * factor[r], -n, b) for b, (n, r) in found.items())[:k]
        rows += [(a, i, b, pytest.approx(-s)) for i, (s, _, b) in enumerate(best, 1)]
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("first_year, leading", [(2014, 10_000), (2016, 10_000), (2014, 6)])
def test_equals_brute_force(spark, monkeypatch, first_year, leading):
    monkeypatch.setattr(new_receivers, "BROADCAST_PLACES", leading)
    rng = random.Random(5)
    names = [f"p{i:02d}" for i in range(40)]
    links = {(rng.choice(names), names[int(40 * rng.random() ** 3)], rng.randint(first_year, 2017)) for _ in range(500)}
    links |= {("p39", b, 2016) for b in names[:37]}
    links = {(a, b, y) for a, b, y in links if a != b}
    got = suggest_receivers(spark.createDataFrame(sorted(links), "from_npi string, to_npi string, pair_year int"), 2016, 4)
    assert sorted(tuple(r) for r in got.collect()) == _brute_force(links, 2016, 4)


def test_links_are_stored_few_times(spark, monkeypatch):
    rng = random.Random(7)
    names = [f"p{i:03d}" for i in range(300)]
    links = {(*rng.sample(names, 2), rng.randint(2014, 2016)) for _ in range(6000)}
    stored = []

    def counted(df, purpose, *args, store=session.stored_table):
        out = store(df, purpose, *args)
        stored.append(out.count())
        return out

    monkeypatch.setattr(session, "stored_table", counted)
    monkeypatch.setattr(new_receivers, "stored_table", counted)
    monkeypatch.setattr(new_receivers, "BROADCAST_PLACES", 60)
    suggest_receivers(spark.createDataFrame(sorted(links), "from_npi string, to_npi string, pair_year int"), 2016).count()
    assert sum(stored) < 4 * len(links)


def test_as_good_as_the_most_popular(spark, sf001):
    links = yearly_links(spark.read.parquet(f"{sf001}/provider_pairs.parquet")).toPandas()
    coming = set(links[links.pair_year == 2017][["from_npi", "to_npi"]].itertuples(index=False, name=None))
    past = links[links.pair_year <= 2016]
    known = past.groupby("from_npi").to_npi.agg(set)
    last = past[past.pair_year == 2016]
    popular = sorted(Counter(last.to_npi).items(), key=lambda x: (-x[1], x[0]))
    hits = 0
    for sender in last.from_npi.unique():
        free = (b for b, _ in popular if b != sender and b not in known[sender])
        hits += sum((sender, b) in coming for _, b in zip(range(10), free))
    got = [(r["from_npi"], r["to_npi"]) for r in new_receiver_prediction(spark, sf001).collect()]
    assert len(set(got)) == len(got)
    assert len(coming & set(got)) >= 0.9 * hits
    print("hits", len(coming & set(got)), "popular", hits)


def test_no_links(spark):
    empty = spark.createDataFrame([], "from_npi string, to_npi string, pair_year int")
    assert suggest_receivers(empty, 2016).count() == 0
