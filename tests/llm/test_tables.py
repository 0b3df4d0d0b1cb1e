"""URL rules, chat logs and vector search on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sharedcare.llm import chat_format, url_rules, vector_search


def test_longest_fitting_rule_decides(spark):
    urls = ["http://A.Example.com/en/1?x#y", "https://www.example.com/en/", "http://example.com", "http://x.net/es/a", "mailto:a", None, "http://x.org/", "http://x.net/es/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("other"))
    rules = spark.createDataFrame(url_rules.CRAWL_RULES, "host string, path string, action string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("a.example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        2: ("example.com", "", None, "allow"), 3: ("x.net", "/es/a", "net/es/", "block"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("x.org", "/", None, "allow"), 7: ("x.net", "/es/a", "net/es/", "block"),
    }
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_snapshots_of_a_conversation_collapse(spark):
    # Made-up chat turns; conversation 7 is long, 8 is its beginning, and 9 has two answers to one question.
    long = [(7, t, "user", f"turn {t}") for t in range(0, 2500, 100)]
    turns = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (3, 0, "user", "a"), (3, 1, "assistant", "b"), (4, 0, "user", "a"), (4, 1, "assistant", "c<|im_end|>")]
    odd = [(5, 0, None, None), (5, 0, None, None), (None, 0, "user", "x"), (6, None, "user", "x")]
    snapshot = [(8, *rest) for _, *rest in long[:15]]
    branches = [(9, 0, "user", "q"), (9, 1, "assistant", "yes"), (9, 1, "assistant", "no"), (9, 2, "user", "thanks"), (10, 0, "user", "q")]
    rows = spark.createDataFrame(turns + odd + long + snapshot + branches, "conv_id long, turn long, role string, text string")
    got = chat_format.format_conversations(rows).collect()
    assert sorted((r["conv_id"], r["part"], r["n_turns"]) for r in got) == [(2, 0, 2), (4, 0, 2), (5, 0, 1), (7, 0, 25), (9, 0, 4)]
    text = {r["conv_id"]: r["text"] for r in got}
    assert text[4] == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nc<| im_end|><|im_end|>\n"
    assert "\nyes<" in text[9] and "\nno<" in text[9] and text[9].endswith("thanks<|im_end|>\n")
    parts = chat_format.format_conversations(rows, turns_per_part=1000).where("conv_id = 7").collect()
    assert sorted((r["part"], r["n_turns"]) for r in parts) == [(0, 10), (1, 10), (2, 5)]


def test_maximal_conversations_match_a_prefix_check(spark):
    dice = random.Random(4)
    logs = {c: [(t, dice.choice("ab"), dice.choice(["x", "y"])) for t in range(dice.randrange(1, 5))] for c in range(80)}
    rows = spark.createDataFrame([(c, *turn) for c, turns in logs.items() for turn in turns], "conv_id long, turn long, role string, text string")
    begins = lambda c, d: logs[d][: len(logs[c])] == logs[c] and (len(logs[d]) > len(logs[c]) or d < c)
    got = chat_format.format_conversations(rows)
    assert {r["conv_id"] for r in got.collect()} == {c for c in logs if not any(begins(c, d) for d in logs if d != c)}


def test_nearest_vectors_match_brute_force(spark):
    dice = np.random.default_rng(3)
    vectors = dice.normal(size=(600, 16)) * dice.uniform(0.5, 2, size=(600, 1))
    vectors[7] = vectors[6]
    odd = [(600, None), (601, [0.0] * 16), (602, [None, *[1.0] * 15]), (603, [float("nan")] * 16), (604, [1.0]), (None, [1.0] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got: dict[int, list[int]] = {}
    for r in vector_search.nearest_vectors(rows, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    found = 0
    for q in range(0, 600, 20):
        products = vectors @ vectors[q]
        products[q] = -np.inf
        found += len(set(np.argsort(-products)[:10]) & set(got[q]))
    assert found >= 0.9 * 300 and all(len(v) == 10 for v in got.values())
    few = vector_search.nearest_vectors(rows.where("vec_id < 3"), F.col("vec_id") == 0, 10)
    assert few.count() == 2 and vector_search.nearest_vectors(rows.limit(0), F.col("vec_id") == 0).count() == 0
