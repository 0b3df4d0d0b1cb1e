"""The column profile counts different values of every type without a copy of the row for each column."""

from __future__ import annotations

from sharedcare.plans.data_quality import profile_table

ROWS = [("a", 1, 0.0, "2024-11-03 05:30:00"), ("a", 2, -0.0, "2024-11-03 06:30:00"), ("", None, 1.5, None), (None, 2, None, "2024-11-03 05:30:00")]


def test_distinct_values_of_every_type(spark, capsys):
    table = spark.createDataFrame(ROWS, "t string, n int, d double, at string").selectExpr("t", "n", "d", "cast(at as timestamp) as at", "cast(null as string) as none")
    profile = profile_table(table, "made_up")
    found = {r["column_name"]: (r["row_count"], r["nulls"], r["blanks"], r["distinct_values"]) for r in profile.collect()}
    assert found == {"t": (4, 1, 1, 2), "n": (4, 1, 0, 2), "d": (4, 1, 0, 2), "at": (4, 1, 0, 2), "none": (4, 4, 0, 0)}
    profile.explain()
    assert "Expand" not in capsys.readouterr().out
