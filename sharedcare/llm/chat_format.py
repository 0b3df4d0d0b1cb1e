"""Chat logs rendered for training, after logged snapshots of the same conversation are collapsed.

Chat services log a conversation again after each answer, so the log holds
every conversation together with its own beginnings.  A hash that rolls over
the turns identifies each beginning; conversations that are a beginning of a
longer one are left out by an anti-join, and the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharedcare.llm.inputs import corpus_table
from sharedcare.session import stored_table

#: Turn numbers that one task hashes in a row, however long a conversation is.
TURNS_PER_TASK = 1000


def logged_turns(turns: DataFrame) -> DataFrame:
    """Every different row of a conversation once, stored; nulls are replaced by what they read as."""
    known = turns.where(F.col("conv_id").isNotNull() & F.col("turn").isNotNull())
    return stored_table(known.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct(), "logged-turns")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are not the beginning of a longer one, for rows of ``logged_turns``.

    Of conversations with the same turns, the one with the smallest ``conv_id``
    stays.  Turns count as equal if number, role and text are.
    """
    hashes = ["h1", "h2"]  # 128 bits, so that different beginnings do not meet by chance
    rows = turns.select(
        "conv_id", F.floor(F.col("turn") / TURNS_PER_TASK).alias("part"), "turn",
        F.xxhash64("turn", "role", "text").alias("h1"), F.xxhash64("text", "role", "turn").alias("h2"),
        F.struct("turn", "role", F.xxhash64("text")).alias("at"),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolling = rows.select("conv_id", "part", "at", *(F.bit_xor(h).over(so_far).alias(h) for h in hashes))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.max("at").alias("last"), *(F.bit_xor(h).alias(h) for h in hashes))
    before = parts.select(
        "conv_id", "part", F.max("last").over(Window.partitionBy("conv_id")).alias("last"),
        *(F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"{h}_before") for h in hashes),
    )
    prefixes = rolling.join(before, ["conv_id", "part"]).select(
        "conv_id", (F.col("at") == F.col("last")).alias("whole"), *(F.col(h).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in hashes)
    )
    # One row per beginning, however many conversations share it.
    beginnings = prefixes.groupBy(*hashes).agg(
        F.min(F.when(F.col("whole"), F.col("conv_id"))).alias("conv_id"), F.bool_or(~F.col("whole")).alias("continued")
    )
    whole = beginnings.where(F.col("conv_id").isNotNull())
    return whole.join(beginnings.where("continued").select(*hashes), hashes, "left_anti").select("conv_id")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between control tokens; a control token inside the text is broken up so that it has no effect."""
    plain = lambda c: F.replace(c, F.lit("<|im_"), F.lit("<| im_"))
    return F.concat(F.lit("<|im_start|>"), plain(role), F.lit("\n"), plain(text), F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """Training texts of the maximal conversations: ``conv_id``, ``part``, ``n_turns``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Rows without a conversation or turn number belong to no
    conversation and are left out.  A turn that was logged again in the same
    words counts once.  Different rows with the same turn number, such as two
    answers to one question, all stay, ordered by role and a hash of the text.
    A null role reads ``unknown``, a null text is empty.  A conversation is one row (part 0), or with
    ``turns_per_part`` one row for so many turn numbers.
    """
    logged = logged_turns(turns)
    part = F.lit(0).cast("long") if turns_per_part is None else F.floor(F.col("turn") / turns_per_part)
    kept = logged.join(maximal_conversations(logged), "conv_id", "left_semi").withColumn("part", part)
    line = F.struct("turn", "role", F.xxhash64("text").alias("hash"), rendered_turn(F.col("role"), F.col("text")).alias("line"))
    return kept.groupBy("conv_id", "part").agg(
        F.count("turn").alias("n_turns"), F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda t: t["line"]), "").alias("text")
    )


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation of the chat log, rendered."""
    return format_conversations(corpus_table(spark, data_dir, "conversations"))
