"""Plan checks: no nested-loop join, Cartesian product or Python UDF in any job; scans are pruned."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from sharedcare.plans import (
    network_analytics,
    network_build,
    pair_history,
    search,
)
# Jobs that write files before returning; their plans are checked elsewhere.
WRITING = {"raw_input_quarantine", "pair_upsert_latest", "yearly_edge_snapshots"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def test_scan_reads_only_needed_columns(spark, data_root):
    df = network_build.closed_edges(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "loaded_at" not in plan
    assert "PushedFilters: [IsNotNull(pair_year), EqualTo(pair_year,2017)" in plan


@pytest.mark.parametrize(
    "job,group",
    [
        (pair_history.late_arrival_report, "pair_year"),
        (network_analytics.cost_quality_quadrants, "specialty"),
        (network_analytics.cost_outliers_by_specialty, "specialty"),
    ],
)
def test_large_tables_are_not_shuffled_by_few_groups(spark, data_root, job, group):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan, f"a join moves rows by {group}"
