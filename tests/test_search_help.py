"""Suggested specialties, specialists outside the area, score estimates and analysts' questions."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from sharedcare.functions import clean_search, trim_ws
from sharedcare.plans import quality_estimates, questions, search_help
from sharedcare.plans.common import graph_of_year, inputs
from tests.resultcheck import duck_connection


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_all_distances(spark):
    names = ["Cardiology", "Kardiologie", "ENT", "X", "Oncology", "Neurology", "Nephrology", "Urology", "Hand Surgery"]
    asked = ["cardiology", "urolgy", "Nurology", "EN", "é", "nefrologi", "oncologyst", "hand  surgary", "Surgery", "y" * 4000, "xyz", "ENTs!"]
    table = lambda values, column: spark.createDataFrame([(v,) for v in values], f"{column} string")
    for most in (1, 3):
        found = {tuple(r) for r in search_help.nearest_names(table(asked, "asked"), table(names, "name"), most).collect()}
        near = {(a, n, edits(a.lower(), n.lower())) for a in asked if len(a) < 50 for n in names}
        assert found == {x for x in near if x[2] <= most}


def test_a_specialty_is_spelled_as_most_vertices_spell_it(spark):
    spellings = ["Urology"] * 3 + ["urology "] * 3 + ["UROLOGY"] * 5 + ["ENT", "ent", " ", None]
    found = search_help.specialty_names(spark.createDataFrame([(s,) for s in spellings], "specialty string")).collect()
    assert sorted(map(tuple, found)) == [("ENT", 2), ("UROLOGY", 11)]


def test_unserved_searches_equal_a_plain_search(spark, data_root):
    folder = os.path.join(data_root, "odd")
    g = graph_of_year(spark, folder)
    v = {r["npi"]: (r["specialty"], r["zip_code"]) for r in g.vertices.collect()}
    joined = defaultdict(list)
    for r in g.edges.collect():
        joined[r["src"]].append((r["dst"], r["patient_count"] or 0))
        joined[r["dst"]].append((r["src"], r["patient_count"] or 0))
    want = set()
    asked = inputs(spark, folder).requests().select("request_id", clean_search("search"), trim_ws("zip_code")).collect()
    for request, specialty, area in asked:
        if not specialty or not area or (specialty, area[:5]) in v.values():
            continue
        found = defaultdict(lambda: [0, set()])
        for local in (n for n, (_, z) in v.items() if z == area[:5]):
            for other, patients in joined[local]:
                if v[other][0] == specialty:
                    found[other][0] += patients
                    found[other][1].add(local)
        best = sorted(found, key=lambda n: (-found[n][0], n))[:5]
        want |= {(request, i + 1, n, found[n][0], len(found[n][1])) for i, n in enumerate(best)}
    assert want and {tuple(r) for r in search_help.unserved_area_searches(spark, folder).collect()} == want


def test_an_estimate_does_not_use_the_own_score(spark):
    rows = [(f"v{i}", "ab"[i % 2] if i % 5 else None, (i * 37) % 101 if i % 7 else None) for i in range(40)] + [("odd", "a", 400)]
    estimate = lambda rows: {r["npi"]: r["est_score"] for r in quality_estimates.estimated_scores(spark.createDataFrame(rows, "npi string, specialty string, quality_score int")).collect()}
    first = estimate(rows)
    assert all(0 <= x <= 100 for x in first.values())
    for i in (1, 5):
        changed = estimate([*rows[:i], (*rows[i][:2], 99 - rows[i][2] // 2), *rows[i + 1 :]])
        assert changed[f"v{i}"] == pytest.approx(first[f"v{i}"]) and changed["v11"] != first["v11"]
    assert estimate([("a", "x", 50), ("b", "x", None)]) == {"a": None, "b": 50.0}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_estimates_are_no_worse_than_simple_guesses(spark, data_root, name):
    scores = quality_estimates.estimated_scores(graph_of_year(spark, os.path.join(data_root, name)).vertices)
    errors = quality_estimates.estimate_errors(scores).first()
    assert errors["est_score"] <= 1.05 * min(errors["mean_of_others"], errors["specialty_mean"])


def test_questions_are_answered_and_values_stay_values(spark, data_root):
    folder = os.path.join(data_root, "odd")
    con = duck_connection(folder)
    con.execute("CREATE VIEW dg AS SELECT * FROM provider_pairs WHERE pair_year = 2017")
    con.execute("CREATE VIEW mips AS SELECT * FROM quality_scores; CREATE VIEW utilization AS SELECT * FROM provider_utilization")
    want = con.execute(questions.COVERAGE_BY_STATE_SQL.replace(":entity", "$entity"), {"entity": "I"}).fetchall()
    assert sorted(map(tuple, questions.coverage_by_state(spark, folder).collect()), key=str) == sorted(want, key=str)
    assert questions.coverage_by_state(spark, folder, "I' OR '1' = '1").count() == 0
    with pytest.raises(Exception, match="(?i)syntax|parse"):
        questions.ask(spark, folder, "CREATE TABLE made_for_a_test AS SELECT 1")
