"""Document quality: random-indexing word vectors, pooled per text, and a small calibrated network.

Every word has a sparse random index vector, chosen by its hash.  A word's
vector is the sum of the index vectors of the words seen around it, plus its
own.  A document is the mean of its words' unit vectors; a network of two
layers turns it into a probability, whose temperature is fitted on documents
that the network has not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.llm.inputs import corpus_table
from sharedcare.llm.language_id import held_out
from sharedcare.session import stored_table

#: Length of the vectors, non-zero places of an index vector, words to either side that count as context.
DIMENSIONS, NON_ZERO, AROUND = 96, 6, 2
#: Index vectors to choose from.
POOL = 1 << 14
#: Tasks that sum up context vectors; each sends one matrix to the driver.
TASKS = 8
HIDDEN, STEPS, BATCH, RATE, DECAY = 48, 8000, 128, 2e-3, 1e-4
#: Stands for a word that repeats the one before it.
AGAIN = "\0"

# Words as written, and runs of signs: both tell clean prose from debris.
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def tokens(text: str | None) -> list[str]:
    """Words and runs of signs, in order; an immediate repetition is one and the same token for all words."""
    found = _TOKEN.findall(text) if text else []
    return found[:1] + [b if a != b else AGAIN for a, b in pairwise(found)]


@cache
def _index_pool() -> np.ndarray:
    """Unit vectors with a few places of either sign, the rest zero."""
    dice = np.random.default_rng(1)
    places = dice.random((POOL, DIMENSIONS)).argsort(axis=1)[:, :NON_ZERO]
    out = np.zeros((POOL, DIMENSIONS), dtype=np.float32)
    np.put_along_axis(out, places, dice.choice([-1.0, 1.0], (POOL, NON_ZERO)).astype(np.float32) * NON_ZERO**-0.5, axis=1)
    return out


def index_place(word: str) -> int:
    """Where a word's index vector stands in the pool; it depends on the word alone."""
    return crc32(word.encode("utf-8", "replace")) % POOL


def index_vector(word: str) -> np.ndarray:
    """The sparse random vector of a word."""
    return _index_pool()[index_place(word)]


def _context_sums(vocabulary: list[str], texts: Iterator[str | None]) -> np.ndarray:
    """For each word of the vocabulary, the sum of the index vectors around it."""
    place = {w: i for i, w in enumerate(vocabulary)}
    index = np.array([index_vector(w) for w in vocabulary] + [np.zeros(DIMENSIONS, np.float32)])
    total = np.zeros((len(vocabulary) + 1, DIMENSIONS), dtype=np.float32)
    for text in texts:
        ids = np.array([place.get(w, len(vocabulary)) for w in tokens(text)], dtype=np.int64)
        if not len(ids):
            continue
        own, around = index[ids], np.zeros((len(ids), DIMENSIONS), dtype=np.float32)
        for k in range(1, AROUND + 1):
            around[k:] += own[:-k]
            around[:-k] += own[k:]
        order = ids.argsort(kind="stable")
        words, first = np.unique(ids[order], return_index=True)
        total[words] += np.add.reduceat(around[order], first)
    return total[:-1]


class QualityModel:
    """Word vectors and the network on top of them."""

    def __init__(self, vocabulary: list[str], context: np.ndarray) -> None:
        self.row = {w: i for i, w in enumerate(vocabulary)}
        known = [_unit(_unit(c) + index_vector(w)) for w, c in zip(vocabulary, context, strict=True)]
        # Words that were not seen have the row of their index vector.
        self.vectors = np.concatenate([np.array(known, dtype=np.float32).reshape(-1, DIMENSIONS), _index_pool()])
        self.layers: list[np.ndarray] = []
        self.temperature = 1.0

    def pooled(self, text: str | None) -> np.ndarray:
        """Mean of the unit vectors of all words; zeros for a text without words."""
        words = Counter(tokens(text))
        if not words:
            return np.zeros(DIMENSIONS, dtype=np.float32)
        counts = np.array(list(words.values()), dtype=np.float32)
        row, unseen = self.row, len(self.row)
        rows = [row[w] if w in row else unseen + index_place(w) for w in words]
        return counts @ self.vectors[rows] / counts.sum()

    def fit(self, pooled: np.ndarray, labels: np.ndarray) -> None:
        """Train on nine tenths of the rows; fit the temperature on the rest."""
        dice = np.random.default_rng(0)
        order = dice.permutation(len(labels))
        check, train = order[: len(order) // 10], order[len(order) // 10 :]
        self.layers = [
            dice.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)) * 4, np.zeros(HIDDEN), dice.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
        ]
        first, second = ([np.zeros_like(w) for w in self.layers] for _ in range(2))
        for step in range(1, STEPS + 1):
            rows = dice.choice(train, min(BATCH, len(train)))
            for w, g, m, v in zip(self.layers, self._gradients(pooled[rows], labels[rows]), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8) + DECAY * w)
        if len(check):
            logits = self._logits(pooled[check])
            losses = {t: np.logaddexp(0, -logits / t * (2 * labels[check] - 1)).mean() for t in np.geomspace(0.25, 8, 41)}
            self.temperature = min(losses, key=losses.get)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(x @ w1 + b1) @ w2 + b2

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.layers
        hidden = np.tanh(x @ w1 + b1)
        off = (_sigmoid(hidden @ w2 + b2) - y) / len(y)
        back = off[:, None] * w2 * (1 - hidden**2)
        return [x.T @ back, back.sum(0), hidden.T @ off, off.sum(keepdims=True)]

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        """Calibrated probability of good quality; one half if nothing was learned."""
        return _sigmoid(self._logits(pooled) / self.temperature) if self.layers else np.full(len(pooled), 0.5)


def _unit(v: np.ndarray) -> np.ndarray:
    return v / max(float(np.linalg.norm(v)), 1e-9)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def learn_quality(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", max_docs: int = 20_000, max_words: int = 30_000
) -> QualityModel:
    """Fit on at most ``max_docs`` labelled keys, chosen by a hash, and the most frequent ``max_words`` words.

    ``labels`` has ``key`` and ``label`` (0 or 1).  Keys with null or contradictory labels teach
    nothing.  Without any labelled document every score is one half.
    """
    spark = docs.sparkSession
    agreed = labels.groupBy(F.col(key).alias("_key")).agg(F.min(label).alias("_label"), F.max(label).alias("_most"))
    agreed = agreed.where("_key is not null and _label = _most").orderBy(F.xxhash64("_key"), "_key").limit(max_docs).drop("_most")
    chosen = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(agreed), "_key")
    chosen = stored_table(chosen.select("_text", "_label").repartition(TASKS), "quality-sample")

    words = chosen.select(F.explode(F.regexp_extract_all("_text", F.lit(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+"), F.lit(0))).alias("word"))
    counts = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(max_words)
    vocabulary = spark.sparkContext.broadcast([r["word"] for r in counts.collect()])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _context_sums(vocabulary.value, (t.as_py() for b in batches for t in b.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = np.zeros((len(vocabulary.value), DIMENSIONS), dtype=np.float32)
    for row in chosen.select("_text").coalesce(TASKS).mapInArrow(contexts, "sums binary").toLocalIterator():
        sums += np.frombuffer(row["sums"], dtype=np.float32).reshape(sums.shape)
    model = QualityModel(vocabulary.value, sums)
    shared = spark.sparkContext.broadcast(model)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            vectors = [shared.value.pooled(t.as_py()).tobytes() for t in b.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(vectors, pa.binary()), b.column(1).cast(pa.int32())], ["v", "y"])

    rows = chosen.mapInArrow(pool, "v binary, y int").orderBy("v", "y").collect()
    if rows:
        model.fit(np.array([np.frombuffer(r["v"], dtype=np.float32) for r in rows]), np.array([float(r["y"]) for r in rows]))
    return model


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Probability that a whole text is of good quality; null and empty texts are scored too."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        pooled = np.array([shared.value.pooled(t.as_py()) for t in texts]).reshape(-1, DIMENSIONS)
        return pa.array(shared.value.probability(pooled), pa.float64())

    return F.arrow_udf(score, "double")(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"), 4, 2))
    model = learn_quality(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
