"""Removal of long strings that already stand earlier in the corpus, by bucketed suffixes.

Only suffixes' first ``length`` bytes matter, so a suffix is a window of that
length.  A cover sample makes windows comparable without their text: among
the positions of a window, one is chosen by its content alone, so equal windows
have their sample at the same place.  Windows around the same sample follow each
other in runs, and one hash of a run's text stands for all of them.

Suffix buckets are keyed by the sample.  In each bucket, runs with equal text
are ties that their hashes resolve at once.  Only where runs of a bucket differ are
their windows sorted one by one, which needs the text of those runs alone.

Ties within a batch of documents are resolved before anything is sent to a
bucket, so a passage that stands everywhere puts one record per batch there.
Runs around a very common sample are dealt out by their own text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.llm.inputs import corpus_table
from sharedcare.llm.words import byte_sums, mix, pieces, string_hashes
from sharedcare.session import stored_table

#: Bytes that choose the sample of a window.
SAMPLE_BYTES = 28
#: Text per bucket of suffixes and per part of documents.
BUCKET_BYTES, PART_BYTES = 8 << 20, 6 << 20
#: A bucket key with more different runs than this has its windows dealt out one by one.
CROWDED = 50_000
#: Share of the documents in which very common samples are looked for.
SURVEYED = 0.01

_PLACE = [("doc", "i8"), ("tag", "u2"), ("start", "i4")]
#: A run of windows; documents with the same key are told apart by a tag made from their text.
_RUN = np.dtype([*_PLACE, ("size", "u1"), ("sample", "u4"), ("content", "u8")])
#: A decided (``open`` 0) or undecided run; 2 marks one of a crowded bucket key.
_FOUND = np.dtype([*_PLACE, ("size", "i4"), ("open", "u1"), ("sample", "u4")])

_PACKED = "bucket int, packed binary"


def _pack(rows: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with all of its records."""
    order = np.argsort(bucket, kind="stable")
    buckets, first = np.unique(bucket[order], return_index=True)
    offsets = np.append(first, len(rows)).astype(np.int64) * rows.dtype.itemsize
    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(buckets), [None, pa.py_buffer(offsets), pa.py_buffer(rows[order].tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), packed.cast(pa.binary())], ["bucket", "packed"])


def _unpack(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def _later(rows: np.ndarray, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have a row with equal keys at an earlier place, and which is the first of its keys."""
    order = np.lexsort([rows["start"], rows["tag"], rows["doc"], *keys])
    new = np.ones(len(rows), dtype=bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(rows), dtype=bool)
    later[order] = np.any([rows[c][order] != rows[c][first] for c in ("doc", "tag", "start")], axis=0)
    leads = np.zeros(len(rows), dtype=bool)
    leads[order[new]] = True
    return later, leads


def _ranges(found: np.ndarray) -> np.ndarray:
    """Runs in the order of their places, where those that follow each other without a gap are one."""
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found["doc"][1:] != found["doc"][:-1]) | (found["tag"][1:] != found["tag"][:-1]) | (found["start"][1:] != found["start"][:-1] + found["size"][:-1])
    at = np.flatnonzero(new)
    out = found[at]
    if len(at):
        out["size"] = np.add.reduceat(found["size"], at)
    return out


def _found(rows: np.ndarray) -> np.ndarray:
    found = np.zeros(len(rows), dtype=_FOUND)
    for c in ("doc", "tag", "start", "size", "sample"):
        found[c] = rows[c]
    return found


def common_samples(source: DataFrame, length: int) -> np.ndarray:
    """Samples that seem to have more than ``CROWDED`` runs, from a share of the documents.

    The result only decides how runs are dealt out, not which strings repeat.
    """

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds, _, _ in _documents(batch):
                seen, n = np.unique(window_runs(data, bounds, length)[3].astype(np.uint64) >> np.uint64(32), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int64)), pa.array(n.astype(np.int64))], ["sample", "n"])

    counted = source.select("doc", "tag", "text").sample(SURVEYED, 1).mapInArrow(samples, "sample long, n long").groupBy("sample").agg(F.sum("n").alias("n"))
    return np.array([r["sample"] for r in counted.where(F.col("n") > CROWDED * SURVEYED).collect()], dtype=np.uint32)


def window_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same sample: text, start in it, size, hash of the sample, hash of the run's text."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = byte_sums(data)
    grams = string_hashes(sums, np.arange(len(data) - SAMPLE_BYTES + 1), SAMPLE_BYTES)
    # The smallest hash in a window wins, on ties the leftmost; the low bits carry its position.
    low = np.uint64((1 << 31) - 1)
    best, have, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, length - SAMPLE_BYTES + 1
    while have < width:
        step = min(have, width - have)
        best, have = np.minimum(best[:-step], best[step:]), have + step
    sample = (best & low).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(len(sample)), side="right") - 1
    fits = np.arange(len(sample)) + length <= bounds[text + 1]
    new = np.ones(len(sample), dtype=bool)
    new[1:] = (sample[1:] != sample[:-1]) | (fits[1:] != fits[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(sample)))
    start, size = start[fits[start]], size[fits[start]]
    content = mix(string_hashes(sums, start, size + length - 1) + (sample[start] - start).astype(np.uint64))
    return text[start], start - bounds[text[start]], size, grams[sample[start]], content


def _documents(batch: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of a batch of (doc, tag, text) with the documents' numbers and tags."""
    doc, tag, text = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in batch.select(["doc", "tag", "text"]).columns)
    doc, tag = doc.to_numpy(), tag.to_numpy().astype(np.uint16)
    for first, last, data, bounds in pieces(text):
        yield first, last, data, bounds, doc[first:last], tag[first:last]


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_bytes``, ``removed`` and ``kept``.

    A byte goes if a string of ``length`` bytes (at most 227) that covers it also starts earlier:
    in a document with a smaller key, or further up in the same one.  ``removed``
    are the byte ranges that go (end exclusive), ``kept`` the rest of the UTF-8 bytes.
    ``key`` is an integer column; a null key comes before all others.  Rows that
    share a key but not the text count as different documents, rows that are equal
    in both as one.  Null texts are empty; shorter texts stay whole.
    """
    least = -(1 << 63)
    source = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), F.lit(least)).alias("doc"),
        F.pmod(F.xxhash64(text), F.lit(1 << 16)).cast("int").alias("tag"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, parts = math.ceil((total + 1) / BUCKET_BYTES), math.ceil((total + 1) / PART_BYTES) | 1

    common = common_samples(source, length)

    # Decided runs go to the part of their document; negative buckets stand for parts.
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for _, _, data, bounds, doc, tag in _documents(batch):
                owner, start, size, sample, content = window_runs(data, bounds, length)
                rows = np.zeros(len(owner), dtype=_RUN)
                rows["doc"], rows["tag"], rows["start"], rows["size"] = doc[owner], tag[owner], start, size
                rows["sample"], rows["content"] = sample >> np.uint64(32), content
                made.append(rows)
            if made and len(rows := np.concatenate(made)):
                later, leads = _later(rows, [rows["content"], rows["sample"]])
                if later.any():
                    gone = _ranges(_found(rows[later]))
                    yield _pack(gone, -1 - gone["doc"] % parts)
                rows = rows[leads]
                yield _pack(rows, np.where(np.isin(rows["sample"], common), rows["content"] % np.uint64(buckets), rows["sample"] % buckets).astype(np.int64))

    def decide(table: pa.Table) -> pa.Table:
        if (bucket := table.column("bucket")[0].as_py()) < 0:
            return pa.table({"bucket": pa.array([-1 - bucket] * len(table), pa.int32()), "packed": table.column("packed")})
        rows = _unpack(table.column("packed"), _RUN)
        later, leads = _later(rows, [rows["content"], rows["sample"]])
        samples, at = np.unique(rows["sample"], return_inverse=True)
        different = np.bincount(at[leads], minlength=len(samples))
        different[np.isin(samples, common)] = CROWDED + 2
        different = different[at]
        found = _found(rows)
        found["open"] = np.where(later, 0, np.where(different > CROWDED, 2, 1))
        found = found[later | (leads & (different > 1))]
        return pa.Table.from_batches([_pack(found, found["doc"] % parts)])

    def open_texts(of: pa.Table, results: pa.Table) -> pa.Table:
        found = _unpack(results.column("packed"), _FOUND)
        found = np.sort(found[found["open"] > 0], order=["doc", "tag"])
        out, earliest = [], {}
        for _, _, data, bounds, doc, tag in _documents(of):
            for i in range(len(doc)):
                same = found[np.searchsorted(found["doc"], doc[i]) : np.searchsorted(found["doc"], doc[i], side="right")]
                for run in same[same["tag"] == tag[i]]:
                    begin = int(bounds[i] + run["start"])
                    if run["open"] == 1:
                        out.append((int(run["sample"]) % buckets, int(doc[i]), int(tag[i]), int(run["start"]), data[begin : begin + run["size"] + length - 1].tobytes()))
                        continue
                    sums = byte_sums(data[begin : begin + run["size"] + length - 1])
                    for k, h in enumerate(string_hashes(sums, np.arange(run["size"]), length).tolist()):
                        place = (int(doc[i]), int(tag[i]), int(run["start"]) + k)
                        window = data[begin + k : begin + k + length].tobytes()
                        held = earliest.setdefault(h, (place, window))
                        if place < held[0]:
                            earliest[h] = (place, window)
                        if place != held[0]:
                            out.append((-1 - int(doc[i]) % parts, *max(place, held[0]), b""))
        out += [(h % buckets, *place, window) for h, (place, window) in earliest.items()]
        return pa.Table.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*out, strict=True) if out else [()] * 5, snippet.types, strict=True)], schema=snippet)

    def sort_windows(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            found = np.zeros(len(table), dtype=_FOUND)
            found["doc"], found["tag"], found["start"], found["size"] = *(table.column(c).to_numpy() for c in ("doc", "tag", "start")), 1
            found = _ranges(found[np.lexsort([found["start"], found["tag"], found["doc"]])])
            return pa.Table.from_batches([_pack(found, found["doc"] % parts)])
        texts = table.column("text").to_pylist()
        data, sizes = np.frombuffer(b"".join(texts), dtype=np.uint8), np.array([len(t) for t in texts])
        windows = sizes - length + 1
        owner = np.repeat(np.arange(len(texts)), windows)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        hashes = string_hashes(byte_sums(data), (np.cumsum(sizes) - sizes)[owner] + within, length)
        found = np.zeros(len(owner), dtype=_FOUND)
        found["doc"], found["tag"] = table.column("doc").to_numpy()[owner], table.column("tag").to_numpy()[owner]
        found["start"], found["size"] = table.column("start").to_numpy()[owner] + within, 1
        later, _ = _later(found, [hashes])
        # Consecutive windows of a run are one range again.
        joined = later[1:] & later[:-1] & (owner[1:] == owner[:-1])
        first = np.flatnonzero(later & ~np.append(False, joined))
        last = np.flatnonzero(later & ~np.append(joined, False))
        found = found[first]
        found["size"] = last - first + 1
        return pa.Table.from_batches([_pack(found, found["doc"] % parts)])

    def cut(of: pa.Table, results: pa.Table) -> pa.Table:
        found = _unpack(results.column("packed"), _FOUND)
        found = np.sort(found[found["open"] == 0], order=["doc", "tag"])
        n_bytes, removed, kept = [], [], []
        for _, _, data, bounds, doc, tag in _documents(of):
            for i in range(len(doc)):
                same = found[np.searchsorted(found["doc"], doc[i]) : np.searchsorted(found["doc"], doc[i], side="right")]
                same = same[same["tag"] == tag[i]]
                change = np.zeros(bounds[i + 1] - bounds[i] + 1, dtype=np.int32)
                np.add.at(change, same["start"], 1)
                np.add.at(change, same["start"] + same["size"] + length - 1, -1)
                gone = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
                n_bytes.append(len(change) - 1)
                removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                kept.append(data[bounds[i] : bounds[i + 1]][~gone[:-1]].tobytes())
        ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.Table.from_arrays([of.column("key"), pa.array(n_bytes, pa.int64()), pa.array(removed, ranges), pa.array(kept, pa.binary())], ["key", "n_bytes", "removed", "kept"])

    snippet = pa.schema([("bucket", pa.int32()), ("doc", pa.int64()), ("tag", pa.int32()), ("start", pa.int32()), ("text", pa.binary())])
    by_part = source.withColumn("bucket", F.pmod("doc", F.lit(parts)).cast("int")).groupBy("bucket")
    found = source.select("doc", "tag", "text").mapInArrow(runs, _PACKED).groupBy("bucket").applyInArrow(decide, _PACKED)
    found = stored_table(found, "string-runs")
    undecided = by_part.cogroup(found.groupBy("bucket")).applyInArrow(open_texts, "bucket int, doc long, tag int, start int, text binary")
    windows = undecided.groupBy("bucket").applyInArrow(sort_windows, _PACKED)
    result = by_part.cogroup(found.unionByName(windows).groupBy("bucket")).applyInArrow(
        cut, f"key {docs.schema[key].dataType.simpleString()}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )
    return result.withColumnRenamed("key", key)


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that stand earlier."""
    cleaned = remove_repeated_strings(corpus_table(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cleaned.select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
