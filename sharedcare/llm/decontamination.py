"""Benchmark passages in training texts, found in a distributed positional inverted index.

The index is cut by documents: each row of the stored index is a segment that
lists, for every word of some whole documents, the positions where it stands.
A passage is looked up in each segment by intersecting the position lists of
its words, moved by their offsets in the passage, from the rarest word on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.llm.inputs import corpus_table
from sharedcare.llm.words import pieces, words_of
from sharedcare.session import scratch_folder, stored_table

#: Bytes of text in a segment (a longer document has a segment of its own).
SEGMENT_BYTES = 1 << 21
#: Words of benchmark text that are sent to the tasks at once.
BLOCK_WORDS = 100_000


def index_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the positional inverted index of whole texts in the shared folder and return it.

    A segment holds its documents' keys, ``bounds`` (each document's first word),
    the hashes of its ``terms``, and for term ``i`` the
    ``positions[first[i]:first[i + 1]]``.
    """
    kind = docs.schema[key].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, bounds in pieces(batch.column(1), SEGMENT_BYTES):
                words = words_of(data, bounds)
                order = np.argsort(words.hashes, kind="stable").astype(np.int32)
                terms, first = np.unique(words.hashes[order], return_index=True)
                keys = batch.column(0).slice(start, stop - start)
                keys = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.concat_arrays([keys]))
                lists = [words.first.astype(np.int64), terms, np.append(first, len(order)).astype(np.int32), order]
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array([x.tobytes()], pa.binary()) for x in lists)], ["keys", "bounds", "terms", "first", "positions"]
                )

    schema = f"keys array<{kind}>, bounds binary, terms binary, first binary, positions binary"
    path = scratch_folder(docs.sparkSession, "word-index")
    docs.select(key, text).mapInArrow(segments, schema).withColumn("segment", F.monotonically_increasing_id()).write.option(
        "compression", "zstd"
    ).parquet(path)
    return docs.sparkSession.read.parquet(path)


class Passages(NamedTuple):
    """Different passages of one length in words, each with the items that hold it."""

    words: np.ndarray
    items: list[list[object]]


def passage_blocks(items: DataFrame, window: int, key: str = "item_id", text: str = "text") -> Iterator[list[Passages]]:
    """Every ``window`` consecutive words of the items, in blocks of bounded size.

    An item with fewer words, but not none, is one passage.
    """
    found: dict[tuple[int, ...], set[object]] = {}
    held = 0
    for row in items.select(key, text).toLocalIterator():
        for _, _, data, bounds in pieces(pa.array([row[text]], pa.string())):
            words = words_of(data, bounds).hashes.tolist()
            for i in range(max(len(words) - window + 1, min(len(words), 1))):
                found.setdefault(tuple(words[i : i + window]), set()).add(row[key])
                held += 1
                if held == BLOCK_WORDS:
                    yield _by_length(found)
                    found, held = {}, 0
    if found:
        yield _by_length(found)


def _by_length(found: dict[tuple[int, ...], set[object]]) -> list[Passages]:
    return [
        Passages(np.array([p for p in found if len(p) == n], dtype=np.uint64), [list(i) for p, i in found.items() if len(p) == n])
        for n in sorted({len(p) for p in found})
    ]


class Segment:
    """One row of the index, ready for lookups."""

    def __init__(self, bounds: bytes, terms: bytes, first: bytes, positions: bytes) -> None:
        self.bounds = np.frombuffer(bounds, dtype=np.int64)
        self.terms = np.frombuffer(terms, dtype=np.uint64)
        self.first = np.frombuffer(first, dtype=np.int32)
        self.positions = np.frombuffer(positions, dtype=np.int32)

    def find(self, passages: Passages, slop: int) -> Iterator[tuple[int, int, int, bool]]:
        """``(passage, document, start, exact)``: each word at its place, or up to ``slop`` words off it."""
        if not len(self.terms):
            return
        size = passages.words.shape[1]
        at = np.minimum(np.searchsorted(self.terms, passages.words), len(self.terms) - 1)
        there = (self.terms[at] == passages.words).all(axis=1)
        for p in np.flatnonzero(there):
            rarest_first = np.argsort(self.first[at[p] + 1] - self.first[at[p]], kind="stable")
            starts, exact = None, None
            for offset in rarest_first:
                listed = self.positions[self.first[at[p, offset]] : self.first[at[p, offset] + 1]]
                if starts is None:
                    starts, exact = listed - offset, np.ones(len(listed), dtype=bool)
                    continue
                place = starts + offset
                near = np.minimum(np.searchsorted(listed, place - slop), len(listed) - 1)
                same = listed[np.minimum(np.searchsorted(listed, place), len(listed) - 1)] == place
                keep = same | (np.abs(listed[near] - place) <= slop)
                starts, exact = starts[keep], (exact & same)[keep]
                if not len(starts):
                    break
            document = np.searchsorted(self.bounds, starts, side="right") - 1
            for d, start, whole in zip(document.tolist(), starts.tolist(), exact.tolist(), strict=True):
                if d >= 0 and start + size <= self.bounds[d + 1]:
                    yield int(p), d, start - int(self.bounds[d]), whole


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(
    index: DataFrame, items: DataFrame, window: int = 13, slop: int = 1, item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per indexed document: ``key``, ``n_words``, ``phrases``, ``items`` and ``near``.

    ``phrases`` are the word ranges (start, end exclusive) that exact
    occurrences of benchmark passages cover, ``items`` the keys of the items
    they come from, and ``near`` the ranges of passages with a word up to
    ``slop`` places off.  Null and empty texts have no words; repeated documents
    and items count each.  Items are sent to the tasks in blocks of bounded size,
    and each block searches the stored index once.  With several blocks, what one
    finds is stored and the block released before the next is sent.
    """
    spark = index.sparkSession
    key_type = index.schema["keys"].dataType.elementType.simpleString()
    item_type = items.schema[item_key].dataType.simpleString()
    ranges = "array<struct<start:long,end:long>>"
    schema = f"segment long, place int, key {key_type}, n_words long, phrases {ranges}, items array<{item_type}>, near {ranges}"
    arrow_range = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def search(shared: Broadcast[list[Passages]]) -> DataFrame:
        def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    keys = batch.column("keys")[i].values
                    segment = Segment(*(batch.column(c)[i].as_py() for c in ("bounds", "terms", "first", "positions")))
                    phrases, near, sources = ([[] for _ in range(len(keys))] for _ in range(3))
                    for passages in shared.value:
                        for p, d, start, exact in segment.find(passages, slop):
                            (phrases if exact else near)[d].append((start, start + passages.words.shape[1]))
                            if exact:
                                sources[d] += passages.items[p]
                    as_ranges = lambda found: pa.array([[{"start": a, "end": b} for a, b in _merged(x)] for x in found], arrow_range)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([batch.column("segment")[i].as_py()] * len(keys), pa.int64()), pa.array(range(len(keys)), pa.int32()), keys,
                            pa.array(np.diff(segment.bounds)), as_ranges(phrases),
                            pa.array([list(set(x)) for x in sources], pa.list_(items_arrow)), as_ranges(near),
                        ],
                        ["segment", "place", "key", "n_words", "phrases", "items", "near"],
                    )

        return index.select("keys", "bounds", "terms", "first", "positions", "segment").mapInArrow(lookup, schema)

    items_arrow = pa.int64() if item_type == "bigint" else pa.int32() if item_type == "int" else pa.string()
    blocks = passage_blocks(items, window, item_key, item_text)
    block, following = next(blocks, []), next(blocks, None)
    if following is None:
        return search(spark.sparkContext.broadcast(block)).drop("segment", "place")
    found = None
    while block is not None:
        shared = spark.sparkContext.broadcast(block)
        # The first block brings every document, the others those where they find something.
        hits = search(shared) if found is None else search(shared).where("size(phrases) + size(near) > 0")
        hits = stored_table(hits, "passages-found")
        shared.destroy()
        found = hits if found is None else found.unionByName(hits)
        block, following = following, next(blocks, None)
    together = lambda c: F.flatten(F.collect_list(c))
    return found.groupBy("segment", "place").agg(
        F.first("key").alias("key"), F.first("n_words").alias("n_words"), together("phrases").alias("phrases"),
        F.array_distinct(together("items")).alias("items"), together("near").alias("near"),
    ).drop("segment", "place")


def words_covered(ranges: Column) -> Column:
    """Number of words in a union of ranges."""
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))

    def step(done: Column, r: Column) -> Column:
        new = F.greatest(r["end"] - F.greatest(r["start"], done["upto"]), F.lit(0).cast("long"))
        return F.struct(F.greatest(done["upto"], r["end"]).alias("upto"), (done["n"] + new).alias("n"))

    return F.aggregate(F.array_sort(ranges), start, step, lambda done: done["n"])


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """Contamination of every document: at least a twentieth of its words stands in benchmark passages."""
    found = find_passages(index_documents(docs, key), items)
    ids = F.array_sort(F.transform(F.filter("items", lambda i: i.isNotNull()), lambda i: i.cast("string")))
    n_hit = words_covered(F.col("phrases"))
    return found.select(
        F.col("key").alias(key), "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"), ids.alias("items"),
        ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"), words_covered(F.col("near")).alias("n_near"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark."""
    found = contamination(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near"
    )
