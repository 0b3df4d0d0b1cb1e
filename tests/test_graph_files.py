"""Whole graph builds from the publisher's files, exact reloads, update files and the yearly summary."""

from __future__ import annotations

import pytest
from sharedcare.plans.areas import unbeaten
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden-files")))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_unknown_endpoint_rule_is_refused(spark, golden):
    from sharedcare.operators.build import referral_edges

    with pytest.raises(ValueError, match="either"):
        referral_edges(spark.range(1), spark.range(1), endpoints="either")


def test_unbeaten_matches_comparing_all_pairs(spark):
    points = [(i % 2, (i * 7) % 5, (i * 11) % 4, float((i * 13) % 6), i) for i in range(60)]
    columns = "area int, cost_per_patient int, quality_score int, score double, id int"
    found = {r["id"] for r in unbeaten(spark.createDataFrame(points, columns), ("area",)).collect()}
    beats = lambda a, b: a[0] == b[0] and a[1] <= b[1] and a[2] >= b[2] and a[3] >= b[3] and a[1:4] != b[1:4]
    assert found == {b[4] for b in points if not any(beats(a, b) for a in points)}
