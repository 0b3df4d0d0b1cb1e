"""Field rules for the raw inputs: classify each row with the first rule it breaks.

A row that breaks no rule is clean (``reason`` null).  Repeated rows are
classified independently, so counts include repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharedcare.functions import lenient_double, lenient_int, valid_npi


def _first_broken(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, broken in reversed(rules):
        expr = F.when(broken, F.lit(reason)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def _null_or(c: Column, cond: Column) -> Column:
    return c.isNull() | F.coalesce(cond, F.lit(False))


def pair_reason(df: DataFrame) -> Column:
    pc = lenient_int("patient_count")
    wait = lenient_double("average_day_wait")
    return _first_broken(
        [
            ("bad_npi", ~valid_npi("from_npi") | ~valid_npi("to_npi")),
            ("bad_patient_count", _null_or(pc, pc < 11)),
            ("bad_wait", _null_or(wait, wait < 0)),
        ]
    )


def utilization_reason(df: DataFrame) -> Column:
    benes = lenient_int("total_unique_benes")
    amount = lenient_double("total_medicare_allowed_amt")
    return _first_broken(
        [
            ("bad_npi", ~valid_npi("npi")),
            ("bad_entity", ~F.coalesce(F.col("nppes_entity_code").isin("I", "O"), F.lit(False))),
            ("bad_benes", _null_or(benes, benes == 0)),
            ("bad_amount", amount.isNull()),
        ]
    )


def quality_reason(df: DataFrame) -> Column:
    score = lenient_double("final_mips_score")
    return _first_broken(
        [
            ("bad_npi", ~valid_npi("npi")),
            ("bad_score", _null_or(score, (score < 0) | (score > 100))),
        ]
    )


RULES = {
    "provider_pairs": pair_reason,
    "provider_utilization": utilization_reason,
    "quality_scores": quality_reason,
}


def classify(df: DataFrame, source: str) -> DataFrame:
    """Add ``source`` and ``reason`` (null for a clean row)."""
    return df.withColumn("source", F.lit(source)).withColumn("reason", RULES[source](df))
