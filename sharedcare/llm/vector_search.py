"""Nearest vectors by multi-index hashing: learned binary codes, cut into indexed substrings.

Vectors get binary codes from a rotation that is learned so that little is lost
by taking signs.  If two codes differ in at most r bits, then one of their m
substrings differs in at most r / m bits: looking up every near value of each
substring finds all codes within the radius.  Those are ranked by the exact
inner product.  Vectors are searched in blocks against blocks of queries.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharedcare.llm.inputs import corpus_table
from sharedcare.session import stored_table

#: Bits of a code; every 8 bits are an indexed substring.
BITS = 128
#: Vectors that the rotation and the radius are learned from, and queries among them.
SAMPLE, SAMPLE_QUERIES = 10_000, 300
#: Share of the sample's true neighbours that the radius must hold.
WITHIN_RADIUS = 0.97
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 4_096

_ONES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class Codes(NamedTuple):
    """A rotation, the longest vector's norm and a Hamming radius."""

    rotation: np.ndarray
    longest: float
    radius: int

    def encode(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as rows of bytes.

        Stored vectors get one more component that gives all the same norm, and
        queries a zero there: the smallest angle is then the largest inner product.
        """
        unit = vectors / max(self.longest, 1e-300)
        rest = np.zeros(len(unit)) if queries else np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1)))
        return np.packbits(np.column_stack([unit, rest]) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, longest: float, neighbours: int, rounds: int = 15) -> Codes:
    """Alternate between taking signs and turning the rotation towards them; then measure the radius."""
    dice = np.random.default_rng(0)
    codes = Codes(np.zeros((sample.shape[1] + 1, BITS)), longest, 0)
    unit = sample / longest
    full = np.column_stack([unit, np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1)))])
    rotation = dice.normal(size=codes.rotation.shape)
    for _ in range(rounds):
        u, _, v = np.linalg.svd(rotation, full_matrices=False)
        rotation = full.T @ np.sign(full @ (u @ v))
    u, _, v = np.linalg.svd(rotation, full_matrices=False)
    codes = codes._replace(rotation=u @ v)
    asked = dice.choice(len(sample), min(SAMPLE_QUERIES, len(sample)), replace=False)
    stored, wanted = codes.encode(sample), codes.encode(sample[asked], queries=True)
    apart = []
    for q, code in zip(asked, wanted, strict=True):
        products = sample @ sample[q]
        products[q] = -np.inf
        nearest = np.argsort(-products)[: min(neighbours, len(sample) - 1)]
        apart += np.bitwise_count(stored[nearest] ^ code).sum(axis=1).tolist()
    return codes._replace(radius=int(np.quantile(apart, WITHIN_RADIUS)) if apart else BITS)


class SubstringIndex:
    """For each substring and each value it may have in a query: the codes that come near it there."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.rows: dict[tuple[int, int, int], np.ndarray] = {}

    def _near(self, substring: int, value: int, apart: int) -> np.ndarray:
        known = self.rows.get((substring, value, apart))
        if known is None:
            known = self.rows[substring, value, apart] = (_ONES[value] <= apart)[self.codes[:, substring]]
        return known

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes that differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), dtype=bool)
        for i, value in enumerate(code.tolist()):
            found |= self._near(i, value, radius // len(code))
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the vectors with the largest inner products.

    Every row is searched but the query's own; equal scores rank by key.  Null
    and zero vectors, those with a null or non-finite component or another
    length than most, and rows with a null key take no part.  A query finds
    fewer than ``neighbours`` only if there are no more vectors.
    """
    spark = vectors.sparkSession
    column = F.col(vector)
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(column, lambda x: x != 0)
    rows = vectors.where(F.col(key).isNotNull() & sound).select(F.col(key).alias("id"), column.cast("array<double>").alias("v"), is_query.alias("asks"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    size = rows.agg(F.mode(F.size("v"), True)).first()[0]
    rows = stored_table(rows.where(F.size("v") == F.lit(size)), "vectors")
    n, n_queries, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(norm)).first()
    result = "query_id long, vec_id long, score double"
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow().column("v").combine_chunks()
    codes = spark.sparkContext.broadcast(learn_codes(sample.values.to_numpy().reshape(-1, size), longest, neighbours))

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table.column("id").to_numpy(), table.column("asks").to_numpy()
        all_vectors = table.column("v").combine_chunks().values.to_numpy().reshape(-1, size)
        stored, stored_ids = all_vectors[~asks], ids[~asks]
        index = SubstringIndex(codes.value.encode(stored))
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query, vector, code in zip(ids[asks], all_vectors[asks], codes.value.encode(all_vectors[asks], queries=True), strict=True):
            radius = codes.value.radius
            while True:
                near = index.within(code, radius)
                near = near[stored_ids[near] != query]
                if len(near) >= neighbours or radius >= BITS:
                    break
                radius = min(BITS, radius + len(code))
            score = (stored[near] * vector).sum(axis=1)
            best = np.lexsort([stored_ids[near], -score])[:neighbours]
            out.append((np.full(len(best), query), stored_ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        return pa.Table.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    # Every block of vectors meets every block of queries.
    stored_blocks, query_blocks = math.ceil(n / VECTORS_PER_BLOCK), math.ceil(n_queries / QUERIES_PER_BLOCK)
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    stored = rows.select("id", "v", F.lit(False).alias("asks"), own(stored_blocks).alias("block"), each(query_blocks).alias("asked"))
    queries = rows.where("asks").select("id", "v", "asks", each(stored_blocks).alias("block"), own(query_blocks).alias("asked"))
    found = stored.unionByName(queries).groupBy("block", "asked").applyInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
