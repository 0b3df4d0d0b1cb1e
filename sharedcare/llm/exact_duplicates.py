"""Exact duplicates: frequent texts are settled in place, the others meet in an ordinary shuffle.

A text that a large part of the corpus repeats would send all its copies to one
task.  Misra-Gries summaries, one per task, find the digests that may be that
frequent.  Their copies are counted exactly, and the few results go to every
task, which settles those copies where they lie.  Only the remaining digests,
each of which has few copies, are shuffled.  Texts themselves never are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharedcare.llm.inputs import corpus_table, unused_name
from sharedcare.session import stored_table

#: Counters of a summary: texts with more than 2 / (COUNTERS + 1) of all rows are always found.
COUNTERS = 10_000


def digest_of(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text in which every run of white space is one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def misra_gries(batches: Iterator[pa.RecordBatch], counters: int) -> pa.Table:
    """Counts of at most ``counters`` values of the first column, each too low by at most rows / (counters + 1)."""
    held = pa.table({"item": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
    for batch in batches:
        seen = pa.table({"item": batch.column(0), "n": np.ones(len(batch), dtype=np.int64)})
        summed = pa.concat_tables([held, seen]).group_by("item").aggregate([("n", "sum")])
        held = pa.table({"item": summed["item"], "n": summed["n_sum"]})
        if len(held) > counters:
            n = held["n"].to_numpy()
            n = n - np.partition(n, -counters - 1)[-counters - 1]
            held = pa.table({"item": held["item"], "n": n}).filter(n > 0)
    return held


def frequent_items(rows: DataFrame, item: str, counters: int = COUNTERS) -> DataFrame:
    """``item`` values of a text column that may be frequent: at most ``counters`` rows.

    Every value with more than 2 / (counters + 1) of all rows is among them.
    """
    summaries = rows.select(item).mapInArrow(lambda b: iter(misra_gries(b, counters).to_batches()), "item string, n long")
    # Summed over all tasks a count is still too low by at most this, and no more than `counters` sums exceed it.
    error = rows.count() / (counters + 1)
    return summaries.groupBy(F.col("item").alias(item)).agg(F.sum("n").alias("n")).where(F.col("n") > error).select(item)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are after every run of white space is replaced by
    one space.  Of equal texts the row with the smallest key is kept, and
    ``keep_id`` is its key; a row without a key is kept only if no other has one.
    Exactly one row of a group is ``kept``, also where whole rows are repeated.
    Null and empty texts are equal.  Other columns of ``docs`` are left out; an
    empty table gives an empty result.
    """
    digests = docs.select(F.col(key).alias("key"), digest_of(F.col(text)).alias("digest"), F.monotonically_increasing_id().alias("row"))
    digests = stored_table(digests, "text-digests")
    first, copies = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "row")), F.count("*")
    frequent = digests.join(F.broadcast(frequent_items(digests, "digest", counters)), "digest")
    winners = F.broadcast(stored_table(frequent.groupBy("digest").agg(first.alias("first"), copies.alias("copies")), "frequent-texts"))
    alike = Window.partitionBy("digest")
    others = digests.join(winners, "digest", "left_anti").withColumns({"first": first.over(alike), "copies": copies.over(alike)})
    return digests.join(winners, "digest").unionByName(others).select(
        F.col("key").alias(key), F.col("first.key").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, chosen as in ``exact_duplicates``; all columns stay."""
    kept = exact_duplicates(docs, key, text).where("kept").select(F.col(key).alias("key"), F.col("text_sha256").alias("digest"))
    name, of = unused_name(docs, "this_text"), unused_name(docs, "kept_text")
    kept = kept.select(F.struct("key", "digest").alias(of))
    marked = docs.withColumn(name, F.struct(F.col(key).alias("key"), digest_of(F.col(text)).alias("digest")))
    return marked.join(kept, F.col(name) == F.col(of), "left_semi").dropDuplicates([name]).drop(name)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"))
