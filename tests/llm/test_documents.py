"""Operators on texts against plain Python, on small rows that hold nulls, empty and long texts, ties and repeated rows.

All texts, names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from sharedcare.llm import decontamination, language_id, near_duplicates, personal_data, quality, repeated_strings, source_mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, segment int"
DICE = random.Random(5)
VOCABULARY = ["".join(DICE.choices("abcdefgh", k=DICE.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(DICE.choices(VOCABULARY, k=n))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base, passage = prose(120), prose(40)
    near = " ".join(["changed", *base.split()[1:]])
    long = prose(30_000)
    return [
        (1, base), (2, near), (3, base), (3, base), (4, None), (5, ""), (6, "?!"), (7, f"{prose(30)} {passage} {prose(30)}"),
        (8, f"{passage} {prose(50)}"), (9, long), (10, f"é{passage}"), (None, prose(60)), (11, "one two"), (12, "ONE, two!"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Two more columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "xx", None, 0, "k", 1) for i, t in texts], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, texts):
    split = [(i, t, words(t)) for i, t in texts]
    sets = [(i, t, {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))}) for i, t, w in split]
    group = {n: n for n in range(len(sets))}
    for a in range(len(sets)):
        for b in range(a):
            (_, ta, sa), (_, tb, sb) = sets[a], sets[b]
            if ta is not None and (ta == tb or (sa and len(sa & sb) >= 0.8 * len(sa | sb))):
                old, new = group[a], group[b]
                group = {n: new if g == old else g for n, g in group.items()}
    want = sorted(((i, min((sets[n][0] for n in group if group[n] == group[k] and sets[n][0] is not None), default=None)) for k, (i, _, _) in enumerate(sets)), key=str)
    got = near_duplicates.near_duplicate_groups(docs).select("doc_id", "group").collect()
    assert sorted(map(tuple, got), key=str) == want


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([1, 4, 5, 6, 7, 8, 9, 10, None, 11], key=str)


def test_crowded_buckets_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    base = prose(200).split()
    rows = [(i, " ".join([*base[:i], "new", *base[i + 1 :]])) for i in range(20)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["group"] for r in got.collect()} == {0}


def test_a_footer_repeated_in_one_copy_only_hides_no_link(spark):
    rows = []
    for i in range(0, 60, 2):
        body, footer = prose(200), prose(40)
        rows += [(i, " ".join([body, *[footer] * 100])), (i + 1, f"{body} {footer} {prose(40)}")]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["group"] for r in got.collect()} == {i: i - i % 2 for i in range(60)}


@pytest.mark.parametrize("key", [1, None])
def test_repeated_rows_are_compared_once(spark, monkeypatch, key):
    compare = near_duplicates.spanning_links

    def compare_different(sets, side, threshold):
        assert len({s.tobytes() for s in sets}) == len(sets)
        return compare(sets, side, threshold)

    monkeypatch.setattr(near_duplicates, "spanning_links", compare_different)
    base = prose(200)
    rows = [*[(key, base)] * 50, (2, f"{base} more")]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r["group"] for r in got.collect()] == [key or 2] * 51


@pytest.mark.parametrize("crowded", [50_000, 0])
def test_repeated_strings_match_every_window(spark, docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeated_strings, "CROWDED", crowded)
    seen: dict[bytes, tuple] = {}
    rows = sorted({(-1 if i is None else i, t or "") for i, t in texts})
    want = {}
    for i, t in rows:
        data, gone = t.encode(), set()
        for k in range(len(data) - 99):
            if seen.setdefault(data[k : k + 100], (i, k)) != (i, k):
                gone |= set(range(k, k + 100))
        want[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    got = repeated_strings.remove_repeated_strings(docs).collect()
    assert len(got) == len(texts)
    assert all(bytes(r["kept"]) == want[-1 if r["doc_id"] is None else r["doc_id"]] for r in got)


def test_a_string_that_stands_everywhere_fills_no_bucket(spark, monkeypatch):
    unpack = repeated_strings._unpack

    def unpack_few(column, dtype):
        rows = unpack(column, dtype)
        assert "content" not in dtype.names or len(rows) < 50
        return rows

    monkeypatch.setattr(repeated_strings, "_unpack", unpack_few)
    passage = prose(60)
    docs = spark.createDataFrame([(i, passage) for i in range(300)] + [(300, "a" * 5000)], "doc_id long, text string").coalesce(1)
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeated_strings.remove_repeated_strings(docs).collect()}
    assert kept == {0: passage, **dict.fromkeys(range(1, 300), ""), 300: "a"}


def test_runs_around_common_samples_are_dealt_out_by_text(spark, docs, monkeypatch):
    want = sorted(map(str, repeated_strings.remove_repeated_strings(docs).collect()))
    monkeypatch.setattr(repeated_strings, "SURVEYED", 1.0)
    monkeypatch.setattr(repeated_strings, "CROWDED", 1)
    assert sorted(map(str, repeated_strings.remove_repeated_strings(docs).collect())) == want


@pytest.mark.parametrize("block", [100_000, 20])
def test_contamination_matches_every_window(spark, docs, texts, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    items = [(1, " ".join(words(texts[8][1])[:40])), (2, "one two"), (2, "one two"), (3, None), (None, "???")]
    windows = {tuple(w[k : k + 13]): i for i, t in items if (w := words(t)) for k in range(max(len(w) - 12, 1))}
    want = []
    for i, t in texts:
        w, hit, sources = words(t), set(), set()
        for window, item in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    sources.add(str(item))
        want.append((i, len(w), len(hit), sorted(sources)))
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.select("doc_id", "n_words", "n_hit", "items").collect()), key=str) == sorted(want, key=str)


def test_one_block_of_passages_is_held_at_a_time(spark, docs, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    send, held = spark.sparkContext.broadcast, []

    def send_one(value):
        assert not held
        shared = send(value)
        destroy = shared.destroy
        shared.destroy = lambda: (held.clear(), destroy())
        held.append(shared)
        return shared

    monkeypatch.setattr(spark.sparkContext, "broadcast", send_one)
    items = spark.createDataFrame([(i, prose(40)) for i in range(3)], "item_id long, text string")
    assert decontamination.contamination(docs, items).count() == docs.count()


def test_a_word_out_of_place_is_near_not_exact(spark):
    passage = prose(13).split()
    moved = [*passage[:6], passage[7], passage[6], *passage[8:]]
    docs = spark.createDataFrame([(1, " ".join(moved))], "doc_id long, text string")
    got = decontamination.contamination(docs, spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")).first()
    assert (got["n_hit"], got["n_near"]) == (0, 13)


def test_personal_data_is_found_and_masked(spark):
    text = "é a.b@c.de x@y.z 10.0.0.256 10.0.0.1 4111 1111 1111 1111 4111 1111 1111 1112 +49 (30) 1234567 GB82 WEST 1234 5698 7654 32"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 50_000), (5, "a" * 50_000)], "doc_id long, text string")
    found = personal_data.find_personal_data(rows).withColumn("clean", personal_data.redacted(F.col("text"), F.col("spans")))
    got = {r["doc_id"]: r for r in found.collect()}
    assert [text[s["start"] : s["end"]] for s in got[1]["spans"]] == ["a.b@c.de", "x@y.z", "10.0.0.1", "+49 (30) 1234567", "GB82 WEST 1234 5698 7654 32"]
    assert got[1]["clean"].startswith("é <EMAIL> <EMAIL> 10.0.0.256 <IP> ")
    assert got[2]["clean"] is None and all(not got[i]["spans"] for i in (2, 3, 4, 5))


def test_base_spans_match_python_patterns_on_crowded_texts(spark):
    # Made-up addresses and numbers, so many that work growing with their square would take hours.
    text = " ".join(f"é{i}@x{i % 7}.org, 10.0.{i % 300}.1; +49 (30) {i:07}" for i in range(7_000))
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = personal_data.find_personal_data(rows).withColumn("clean", personal_data.redacted(F.col("text"), F.col("spans"))).first()
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    sound = {"ip": lambda m: all(int(x) < 256 for x in m.split(".")), "phone": lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15}
    want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if sound.get(k, bool)(m[0])]
    assert [(s["kind"], s["start"], s["end"]) for s in found["spans"] if s["kind"] in patterns] == want
    clean, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in found["spans"]):
        if start >= at:
            clean += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    assert found["clean"] == "".join([*clean, text[at:]])


def test_unknown_scripts_and_rare_languages(spark):
    rows = [(f"{DICE.choice(VOCABULARY)} {DICE.choice(VOCABULARY)} {i}", "big") for i in range(3000)] + [(f"ŵyr{i} llŷn", "rare") for i in range(60)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"), docs_per_language=100)
    assert model.languages == ["big", "rare"]
    assert model.identify("ŵyr llŷn")[0] == "rare"
    known = model.identify(VOCABULARY[0])
    assert known[0] == "big" and model.identify(f"{VOCABULARY[0]} 日本 5²") == known
    assert model.identify("5² ½") == ("und", 0.0)
    assert model.identify("日本") == ("big", 0.5)


def test_columns_of_any_name_stay(spark, docs):
    names = ["text_id", "_key", "_source", "_tokens", "_text", "_found", "_spans", "spans", "found", "this_text", "kept_text"]
    named = docs.withColumns({n: F.lit(n) for n in names})
    for result in (near_duplicates.without_near_duplicates(named), source_mixing.mix_sources(named), personal_data.find_personal_data(named, into="own")):
        row = result.first()
        assert [row[n] for n in names] == names


def test_languages_and_quality_on_held_out_texts(spark):
    # Two made-up languages, and debris that repeats its words.
    tongue = lambda letters: " ".join("".join(DICE.choices(letters, k=4)) for _ in range(30)).capitalize()
    rows = [(i, tongue("abcde") if i % 2 else tongue("mnopq"), "a" if i % 2 else "m") for i in range(200)]
    bad = [(i, " ".join([DICE.choice(VOCABULARY)] * 30), "a") for i in range(200, 300)]
    docs = spark.createDataFrame(rows + bad, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.where("doc_id < 150"))
    assert all(model.identify(t)[0] == lang for i, t, lang in rows if i >= 150)
    assert model.identify(None) == model.identify("") == model.identify("12 ?!") == ("und", 0.0)
    assert language_id.learn_languages(docs.limit(0)).identify("word") == ("und", 0.0)
    labels = docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality")).where("doc_id % 3 > 0")
    judge = quality.learn_quality(docs, labels)
    scored = docs.where("doc_id % 3 = 0").select("doc_id", quality.quality_score(spark, judge, F.col("text")).alias("s")).collect()
    assert sum((r["s"] >= 0.5) == (r["doc_id"] < 200) for r in scored) >= 0.95 * len(scored)
    assert 0 <= judge.probability(judge.pooled(None)[None])[0] <= 1


def test_mixture_fills_the_budget_of_every_source(spark):
    rows = [(i, prose(10), "big" if i < 900 else None if i < 950 else "small") for i in range(1000)] + [(1000, None, "big"), (1001, " ", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(docs, evenness=0.8, max_repeats=6.0, block_tokens=1000)
    got = {r["source"]: r for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.max("epoch").alias("epoch")).collect()}
    assert abs(sum(r["tokens"] for r in got.values()) - 10_000) <= 30
    assert got[None]["tokens"] == got["small"]["tokens"] > 500 and got["small"]["epoch"] < 6
    blocks = mixed.groupBy("block").agg(F.sum("n_tokens").alias("n")).collect()
    assert len(blocks) >= 10 and all(r["n"] <= 1040 for r in blocks)
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0
