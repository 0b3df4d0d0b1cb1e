"""Near-duplicate texts by ProbMinHash signatures, banding and exact verification.

Each shingle of a text sends points on a time line, the denser the more it
weighs, to random registers; a register keeps the shingle of its earliest
point.  Two texts agree in a register with the probability Jaccard similarity
of their weighted shingles; here all shingles weigh the same.  Texts that agree
in a whole band of registers are compared exactly, and linked texts form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.llm.inputs import corpus_table, unused_name
from sharedcare.llm.words import mix, pieces, runs_of_words, words_of
from sharedcare.session import stored_table

#: A pair of similarity 0.8 agrees in one of the bands with probability 0.9993.
BANDS, ROWS = 24, 6
#: Texts of one bucket that are compared at once; a larger bucket is compared block by block.
BLOCK = 400


def prob_minhash(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int, registers: int) -> np.ndarray:
    """Signatures (owners x registers) of weighted sets of 64-bit elements.

    Every element's points are a Poisson process of its weight's rate.  An
    element stops as soon as its next point comes later than all that its
    owner's registers hold.  An owner without elements has zeros.
    """
    earliest = np.full(owners * registers, np.inf)
    time, state = np.zeros(len(elements)), elements.copy()
    alive, burst, seen = np.arange(len(elements)), 1, []
    while len(alive):
        step = np.arange(1, burst + 1, dtype=np.uint64)
        dice = mix(state[alive, None] + step * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log(((dice >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights[alive, None]
        points = time[alive, None] + np.cumsum(gaps, axis=1)
        register = owner[alive, None] * registers + (mix(dice) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, register.ravel(), points.ravel())
        seen.append((register.ravel(), points.ravel(), np.repeat(alive, burst)))
        time[alive], state[alive] = points[:, -1], dice[:, -1]
        latest = earliest.reshape(owners, registers).max(axis=1)
        alive = alive[points[:, -1] < latest[owner[alive]]]
        burst = min(burst * 2, 256)
    out = np.zeros(owners * registers, dtype=np.uint64)
    for register, points, element in seen:
        first = points == earliest[register]
        out[register[first]] = elements[element[first]]
    return out.reshape(owners, registers)


def _shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of several texts: hash and text; ordered by text, then hash."""
    hashes, first = runs_of_words(words_of(data, bounds), size)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def band_keys(texts: pa.Array, size: int) -> pa.Array:
    """For each text one key per band, none for a text without words.

    Every different shingle weighs the same, however often it occurs, so that
    texts agree in a register with the similarity of the plain sets.
    """
    out = []
    for first, last, data, bounds in pieces(texts):
        hashes, owner = _shingles(data, bounds, size)
        signature = prob_minhash(hashes, np.ones(len(hashes)), owner, last - first, BANDS * ROWS)
        keys = np.zeros((last - first, BANDS), dtype=np.uint64)
        for row in range(ROWS):
            keys = mix(keys * np.uint64(31) + signature[:, row::ROWS])
        keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        empty = np.bincount(owner, minlength=last - first) == 0
        out += [[] if e else k for e, k in zip(empty, keys, strict=True)]
    return pa.array(out, pa.list_(pa.int64()))


def shingle_sets(texts: pa.Array, size: int) -> pa.Array:
    """For each text its different shingles as ascending 32-bit hashes, packed."""
    out = []
    for first, last, data, bounds in pieces(texts):
        hashes, owner = _shingles(data, bounds, size)
        small = (hashes >> np.uint64(32)).astype(np.uint32)
        cut = np.searchsorted(owner, np.arange(last - first + 1))
        out += [np.unique(small[a:b]).tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]
    return pa.array(out, pa.binary())


class _Groups:
    """Groups of linked members, joined as links come in."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def top(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i


def spanning_links(sets: list[np.ndarray], side: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which chains of similar pairs connect; as few as possible.

    Pairs are compared between sides 0 and 1, or all of them where there is
    only side 0.  No pair is left out: a pair that is not compared is already
    connected.
    """
    groups = _Groups(len(sets))
    sizes = np.array([len(s) for s in sets])
    within = not side.any()
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    for i in range(len(sets)):
        if side[i]:
            continue
        # Shared shingles of set i with every other set, from the lists of the shingles' owners.
        a, b = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], side="right")
        spread = np.repeat(a - np.concatenate([[0], np.cumsum(b - a)[:-1]]), b - a) + np.arange((b - a).sum())
        shared = np.bincount(owner[spread], minlength=len(sets))
        similar = shared >= threshold * (sizes[i] + sizes - shared) - 1e-9
        similar &= np.arange(len(sets)) > i if within else side == 1
        for j in np.flatnonzero(similar).tolist():
            x, y = groups.top(i), groups.top(j)
            if x != y:
                groups.parent[y] = x
                yield i, j


def group_links(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its group, for links ``a`` - ``b``.

    Every round each node takes the smallest label of its neighbours and then
    that label's own label, until nothing changes.  Links of a node with many
    neighbours are joined like any others, which adaptive execution splits.
    """
    both = stored_table(links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("l")).select("l.*").distinct(), "links")
    labels = stored_table(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("label")), "link-labels")
    while True:
        heard = both.join(labels.select(F.col("node").alias("other"), F.col("label").alias("heard")), "other").groupBy("node").agg(F.min("heard").alias("heard"))
        nearer = labels.join(heard, "node").select("node", F.col("label").alias("old"), F.least("label", "heard").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        after = stored_table(nearer.join(jump, "label", "left").select("node", "old", F.least("label", F.coalesce("jump", "label")).alias("label")), "link-labels")
        labels = after.select("node", "label")
        if after.where("label != old").isEmpty():
            return labels


def text_id_of(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``group``, ``text_id`` and whether the row ``stays`` of its group.

    Texts with at least ``threshold`` of their different ``size``-word shingles
    in common are linked, and linked texts have the same ``group``: the smallest
    key among them.  Equal texts are one text.  A text with fewer words has one
    shingle; one without words is only grouped with equal ones.  A null text is
    in no group but that of its own key.  ``text_id`` is null for a null text and the same for equal ones.
    """
    spark = docs.sparkSession
    sketch = F.arrow_udf(lambda t: band_keys(t, size), "array<long>")
    shingled = F.arrow_udf(lambda t: shingle_sets(t, size), "binary")
    text_id = text_id_of(F.col(text))
    rows = stored_table(docs.select(F.col(key).alias("key"), text_id.alias("text_id"), F.col(text).isNull().alias("no_text"), sketch(F.col(text)).alias("bands")), "text-sketches")
    texts = rows.where(~F.col("no_text")).groupBy("text_id").agg(F.min("key").alias("key"), F.first("bands").alias("bands"))
    placed = texts.select("text_id", "key", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    meeting = placed.join(shared, "bucket").groupBy("text_id", "key").agg(F.collect_list(F.struct("bucket", blocks.alias("blocks"))).alias("buckets"))
    meeting = stored_table(meeting, "meeting-texts")

    # One row stands for each meeting text and brings its shingles, also where rows are equal in key and text.
    source = docs.select(F.col(key).alias("_key"), text_id.alias("_text_id"), F.col(text).alias("_text"))
    members = source.join(meeting, (F.col("_text_id") == F.col("text_id")) & F.col("_key").eqNullSafe(F.col("key")))
    members = members.select("text_id", "buckets", "_text").dropDuplicates(["text_id"]).select("text_id", "buckets", shingled(F.col("_text")).alias("shingles"))
    members = members.select("text_id", "shingles", F.explode("buckets").alias("b")).select("text_id", "shingles", "b.*")
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    members = members.select("text_id", "shingles", F.xxhash64("bucket", low, high).alias("meeting"), ((low != high) & (F.col("own") == high)).cast("int").alias("side"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meeting_rows in _runs(batches, "meeting"):
            ids, side = meeting_rows.column("text_id").to_pylist(), meeting_rows.column("side").to_numpy()
            if len(ids) > 1:
                sets = [np.frombuffer(s.as_buffer(), dtype=np.uint32) for s in meeting_rows.column("shingles")]
                links = [(ids[i], ids[j]) for i, j in spanning_links(sets, side, threshold) if ids[i] != ids[j]]
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(x, node) for x in zip(*links, strict=True)], ["a", "b"])

    node = pa.struct([("x", pa.int64()), ("y", pa.int64())])
    links = members.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a struct<x:long,y:long>, b struct<x:long,y:long>")
    labels = group_links(links).select(F.col("node").alias("text_id"), "label")
    # Of a group, the text with the smallest key stays; one without a key only if none has one.
    own = F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_id")
    named = texts.select("text_id", own.alias("own"))
    linked = named.join(labels, "text_id")
    stays = linked.groupBy("label").agg(F.min("own").alias("stays"))
    linked = linked.join(stays, "label").select("text_id", "stays")
    groups = named.join(linked, "text_id", "left").select("text_id", F.coalesce("stays", "own").alias("stays"))
    found = rows.select("key", F.when(~F.col("no_text"), F.col("text_id")).alias("text_id")).join(groups, "text_id", "left")
    stays_itself = F.col("key").eqNullSafe(F.col("stays.key")) & (F.col("text_id") == F.col("stays.text_id"))
    return found.select(
        F.col("key").alias(key), F.when(F.col("stays").isNull(), F.col("key")).otherwise(F.col("stays.key")).alias("group"),
        "text_id", F.coalesce(stays_itself, F.lit(True)).alias("stays"),
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of every near-duplicate group, that with the smallest key; all columns stay.

    Rows without a text all stay.  Of rows that are equal in key and text one
    stays, and a row without a key only if its whole group has none.  Texts of
    any length are compared as a whole; an empty table stays empty.
    """
    name, of = unused_name(docs, "this_text"), unused_name(docs, "kept_text")
    stays = near_duplicate_groups(docs, key, text).where("stays and text_id is not null")
    stays = stays.select(F.struct(F.col(key).alias("key"), "text_id").alias(of)).distinct()
    marked = docs.withColumn(name, F.struct(F.col(key).alias("key"), text_id_of(F.col(text)).alias("text_id")))
    kept = marked.where(F.col(text).isNotNull()).join(stays, F.col(name) == F.col(of), "left_semi").dropDuplicates([name])
    return kept.unionByName(marked.where(F.col(text).isNull())).drop(name)


def _runs(batches: Iterator[pa.RecordBatch], by: str) -> Iterator[pa.Table]:
    """Consecutive rows with the same value of ``by``, also where a run spans batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(by).to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)] if len(values) else []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[-1].column(by)[0].as_py() != values[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    groups = near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.col("group").alias("class_id"))
