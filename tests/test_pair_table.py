"""The current pair table: winner rule, merging later loads, and streaming restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from sharedcare.operators.pairs import current_pairs, merge_into_pair_table, read_pair_table
from tests.golden import PAIR_SCHEMA

T1 = dt.datetime(2018, 3, 1)
T2 = dt.datetime(2018, 9, 1)
T0 = dt.datetime(2016, 3, 1)

# Made-up pair records: repeats, a correction, a tie on loaded_at, junk and blank NPIs.
RECORDS = [
    ("1000000001", "1000000002", "25", "3.9", 2017, T1),
    ("1000000001", "1000000002", "25", "3.9", 2017, T1),
    (" 1000000001 ", "1000000002", "30", "2", 2017, T2),
    ("1000000003", "1000000004", "12", "NA", 2017, T1),
    ("1000000003", "1000000004", "15", None, 2017, T1),
    ("1000000003", "1000000004", "<11", "4", 2017, T1),
    ("1000000005", "1000000006", "40", "1", 2015, T0),
    ("  ", "1000000006", "40", "1", 2015, T0),
    (None, "1000000006", "40", "1", 2015, T0),
]


def _rows(df):
    return {(r["from_npi"], r["to_npi"], r["pair_year"]): (r["patient_count"], r["average_day_wait"], r["versions"]) for r in df.collect()}


def test_winner_rule(spark):
    got = _rows(current_pairs(spark.createDataFrame(RECORDS, PAIR_SCHEMA)))
    assert got == {
        ("1000000001", "1000000002", 2017): (30, 2, 3),
        ("1000000003", "1000000004", 2017): (15, None, 3),
        ("1000000005", "1000000006", 2015): (40, 1, 1),
    }


def test_merge_in_two_loads_equals_one(spark, tmp_path):
    df = spark.createDataFrame(RECORDS, PAIR_SCHEMA)
    one = str(tmp_path / "one")
    merge_into_pair_table(spark, one, df)
    two = str(tmp_path / "two")
    merge_into_pair_table(spark, two, spark.createDataFrame(RECORDS[:4], PAIR_SCHEMA))
    merge_into_pair_table(spark, two, spark.createDataFrame(RECORDS[4:], PAIR_SCHEMA))
    assert _rows(read_pair_table(spark, one)) == _rows(read_pair_table(spark, two)) == _rows(current_pairs(df))


def test_load_merged_again_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    # Made-up loads: the second one also holds rows of a year that the first one lacks.
    loads = [spark.createDataFrame(rows, PAIR_SCHEMA) for rows in (RECORDS[:4], RECORDS[3:], [(*RECORDS[0][:4], None, T1)])]
    for load in (loads[0], loads[0], *loads, loads[1], loads[0].repartition(3)):
        merge_into_pair_table(spark, table, load)
    assert _rows(read_pair_table(spark, table)) == _rows(current_pairs(loads[0].unionByName(loads[1]).unionByName(loads[2])))
