"""Exact copies, the conversation trie and the manifest against plain Python, on small made-up rows."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sharedcare.llm import conversation_trie, dataset_manifest, exact_duplicates


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("counters", [10_000, 3])
def test_exact_copies_match_grouping_by_text(spark, counters):
    texts = ["a b", "a \t\n b", None, "", " ", "é", "long " * 50_000, "a b", *["hot"] * 40, *map(str, range(30))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "hot"), (None, "alone"), (3, ""), (0, "a b")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, row int")
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(digest(re.sub(r"[ \t-\r]+", " ", t or "")), []).append(i)
    found = exact_duplicates.exact_duplicates(docs, counters=counters).collect()
    want = [(i, min((k for k in ids if k is not None), default=None), len(ids), d) for d, ids in groups.items() for i in ids]
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=str) == sorted(want, key=str)
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])
    assert sorted(r["text_sha256"] for r in found if r["kept"]) == sorted(groups)
    kept = exact_duplicates.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted((r["doc_id"] for r in found if r["kept"]), key=str)
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_summaries_hold_every_frequent_value(spark):
    dice = random.Random(2)
    items = [(str(min(int(dice.paretovariate(0.7)), 5000)),) for _ in range(20_000)]
    rows = spark.createDataFrame(items, "item string").repartition(6)
    found = {r["item"] for r in exact_duplicates.frequent_items(rows, "item", 50).collect()}
    assert len(found) <= 50
    assert found >= {i for i, in set(items) if items.count((i,)) > 2 / 51 * len(items)}


def trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^ \t-\r]+", n[-1][1])) for n in below if n)
        ends = digest(",".join(str(c) for c in ids if len(conversations[c]) == len(node)))
        out[ids[0], len(node)] = (members[node[:-1]][0] if node else None, len(ids), len(children), len(leaves), saved, ends)
    return out


@pytest.mark.parametrize(("crowd", "at_once"), [(2000, 200_000), (2000, 5), (4, 20), (0, 1)])
def test_trie_matches_prefix_sets(spark, monkeypatch, crowd, at_once):
    monkeypatch.setattr(conversation_trie, "TURNS_AT_ONCE", at_once)
    dice = random.Random(crowd)
    said = lambda: (dice.choice(["user", ""]), dice.choice(["yes", "no no", "", "a  b c"]))
    conversations = {c: [said() for _ in range(dice.randrange(6))] for c in range(60)}
    conversations[70] = [("user", "again")] * 9
    conversations[71] = [("user", "again")] * 7
    conversations |= {c: [("user", "hot"), ("user", str(c % 7))] for c in range(100, 140)}
    rows = [(c, None if t == 0 else t, role or None, text or None, 0, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", 0, "x"))
    dice.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, a string")
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.conversation_trie(turns, named, crowd).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found} == trie(conversations)
    assert len(found) == len(trie(conversations))


def test_trie_of_an_empty_log_and_of_turnless_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.conversation_trie(turns).count() == 0
    named = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert [tuple(r) for r in conversation_trie.conversation_trie(turns, named).collect()] == [(3, 0, None, 2, 0, 1, 0, digest("3,4"))]


def reduce_all(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("levels", [3, 1])
def test_manifest_matches_a_tree_built_at_once(spark, monkeypatch, levels):
    monkeypatch.setattr(dataset_manifest, "LEVELS", levels)
    sizes = {None: 17, "": 1, "a": 300, "ä": 16, "z": 2, **{f"s{i:02}": 1 for i in range(14)}}
    rows, n = [], 0
    for source, size in sizes.items():
        rows += [(n + i, source, f"é{i}" if i % 3 else None) for i in range(size)]
        n += size
    rows += [(None, "z", ""), (n - 1, rows[-1][1], "again")]
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, source string, text string, place string, tree int")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, t: digest(field(i) + field(t))
    order = {s: sorted(((i is not None, i or 0, leaf(i, t)) for i, source, t in rows if source == s)) for s in sizes}
    subroots = {s: reduce_all([x[2] for x in order[s]]) for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    root = reduce_all(list(subroots.values()))
    altered = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = dataset_manifest.merkle_manifest(docs, dataset_manifest.row_digest(F.col("doc_id"), F.col("text")), dataset_manifest.row_digest(F.col("doc_id"), altered)).collect()
    assert sorted((r["leaf"], r["subroot"]) for r in found) == sorted((leaf(i, t), subroots[s]) for i, s, t in rows)
    assert {r["root"] for r in found} == {root}
    texts = {leaf(i, t): t for i, _, t in rows}
    for r in found:
        assert r["verified"] == (r["folded_root"] == root) == (r["doc_id"] is None or r["doc_id"] % 5 > 0 or texts[r["leaf"]] is None)
        assert dataset_manifest.folded(r["leaf"], r["places"], r["siblings"]) == root
    one = dataset_manifest.merkle_manifest(docs.where("doc_id = 1"), F.sha2("text", 256)).first()
    assert one["leaf"] == one["root"] and one["siblings"] == [] and one["verified"]
    assert dataset_manifest.merkle_manifest(docs.limit(0), F.sha2("text", 256)).count() == 0
