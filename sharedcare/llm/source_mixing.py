"""Mixing of sources by temperature: shares raised to an exponent, realised as blocks of permuted documents.

With exponent 1 a source weighs what it holds, with 0 all sources weigh the
same.  The exponent is searched so that the mixture is as even as asked for
while no source repeats more often than allowed.  Each source then runs through
permutations of its documents until its part of the token budget is used, and
every block of the mixture takes its part of each source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharedcare.llm.inputs import corpus_table
from sharedcare.session import stored_table

#: Exponents tried at once, and how often the interval between two of them is searched again.
EXPONENTS_AT_ONCE, SEARCHES = 15, 6
#: Documents per slice of a permutation, so that no task orders a whole source.
DOCS_PER_SLICE = 5000


def token_count(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    space = lambda at: F.substring(text, at, 1).rlike(r"\s").cast("int")
    return F.when(F.length(text) > 0, F.size(F.split(text, r"\s+")) - space(1) - space(-1)).otherwise(0).cast("long")


def _boundary(sources: DataFrame, holds, rises: bool) -> float:
    """The exponent in [0, 1] where a condition that changes once starts (``rises``) or stops to hold."""
    low, high = 0.0, 1.0
    for _ in range(SEARCHES):
        steps = [low + (high - low) * i / (EXPONENTS_AT_ONCE + 1) for i in range(EXPONENTS_AT_ONCE + 2)]
        held = sources.agg(*(holds(t).alias(str(i)) for i, t in enumerate(steps))).first()
        if held[0] == held[-1]:
            return (0.0 if held[0] else 1.0) if rises else (1.0 if held[0] else 0.0)
        turn = next(i for i, x in enumerate(held) if x != held[0])
        low, high = steps[turn - 1], steps[turn]
    return high if rises else low


def mixing_exponent(sources: DataFrame, budget: int, evenness: float, max_repeats: float) -> float:
    """The largest exponent whose mixture is as even as asked for; larger if a source would repeat too often.

    ``sources`` has the column ``share`` (of all tokens) and ``tokens``.
    ``evenness`` is the entropy of the weights against that of equal weights.
    If no exponent keeps the repetition limit, the result is 1.
    """
    log_share = F.log("share")

    def even(t: float) -> Column:
        z = F.sum(F.exp(t * log_share))
        return F.log(z) - F.sum(F.exp(t * log_share) * t * log_share) / z >= evenness * F.log(F.count("*")) - 1e-12

    def within(t: float) -> Column:
        return F.max(F.exp(t * log_share) / F.col("tokens")) * budget / F.sum(F.exp(t * log_share)) <= max_repeats

    return max(_boundary(sources, even, rises=False), _boundary(sources, within, rises=True))


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
    budget: int | None = None,
    evenness: float = 0.9,
    max_repeats: float = 4.0,
    block_tokens: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """The mixture: ``docs``' columns with ``n_tokens``, ``epoch``, ``block`` and ``place``.

    A row is one use of a document: ``epoch`` counts the permutations of its
    source, and reading the rows by ``block`` and ``place`` gives the mixture.
    Each source fills its weight's part of ``budget`` tokens (by default as many
    as there are), exceeded by less than one document.  A null source is a
    source like any other.  Documents without a word are left out.  Repeated rows count each.
    Columns already named like the four are replaced; all others stay, whatever their names.
    An empty table gives an empty mixture.
    """
    named = ["n_tokens", "epoch", "block", "place"]
    docs = docs.drop(*named)
    # Working names, so that no column of the input can meet one of this function's.
    given = {f"given_{i}": c for i, c in enumerate(docs.columns)}
    docs = docs.toDF(*given)
    source, text, key = (next(g for g, c in given.items() if c == name) for name in (source, text, key))
    rows = docs.withColumn("n_tokens", token_count(F.col(text))).where("n_tokens > 0")
    sizes = rows.groupBy(F.col(source).alias("_source")).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs"))
    sizes = stored_table(sizes, "source-sizes")
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget is None else budget
    sizes = sizes.withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    exponent = mixing_exponent(sizes, budget, evenness, max_repeats) if total else 1.0
    norm = sizes.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    weight = F.pow("share", F.lit(exponent)) / norm
    plan = sizes.select(
        "_source", F.col("tokens").alias("_tokens"), F.round(weight * budget).alias("_budget"), (weight * block_tokens).alias("_per_block"),
        F.ceil(F.col("docs") / DOCS_PER_SLICE).alias("_slices"),
    )
    uses = rows.join(plan, F.col(source).eqNullSafe(F.col("_source"))).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("_budget") / F.col("_tokens")) - 1, F.lit(0)).cast("int")))
    )
    uses = uses.withColumn("place", F.xxhash64(F.lit(seed), "epoch", key, text)).withColumn("_slice", F.pmod("place", "_slices"))
    slice_of = ["_source", "epoch", "_slice"]
    # The key is never null, so window and join share one shuffle of the documents.
    uses = uses.withColumn("_in", F.xxhash64(*slice_of))
    before = Window.partitionBy("_source", "epoch").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = uses.groupBy("_in", *slice_of).agg(F.sum("n_tokens").alias("_held"))
    slices = slices.select("_in", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_in").orderBy("place", key).rowsBetween(Window.unboundedPreceding, -1)
    uses = uses.withColumn("_ahead", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    start = F.col("epoch") * F.col("_tokens") + F.col("_before") + F.col("_ahead")
    placed = uses.join(slices, "_in").withColumn("_start", start).where(F.col("_start") < F.col("_budget"))
    return placed.select(
        *(F.col(g).alias(c) for g, c in given.items()), "n_tokens", "epoch",
        F.floor(F.col("_start") / F.col("_per_block")).alias("block"), "place",
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all documents, as document ids."""
    mixed = mix_sources(corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "n_tokens", "epoch", "block", "place")
