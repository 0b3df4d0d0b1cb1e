"""Language identification: known words first, shorter and shorter character n-grams for the rest.

A word seen in training is scored by its log frequency in each language.  An
unseen word is scored by its longest character n-grams that training has seen;
if it has none of one length, the next shorter length is tried.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.llm.inputs import corpus_table
from sharedcare.session import join_group_values

#: What a text without letters, or any text where nothing was learned, is called.
UNDETERMINED = "und"
#: Longest and shortest character n-grams of unseen words; ``<`` and ``>`` mark a word's ends.
LONGEST, SHORTEST = 5, 1
#: Unseen words whose rows a task keeps.
REMEMBERED = 50_000

_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    """Runs of letters in lower case."""
    found = _WORD.findall(text.lower())
    # The pattern takes signs such as a superscript two for letters.
    return found if all(map(str.isalpha, found)) else "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


class LanguageModel:
    """Log frequencies of words and n-grams per language, learned from counts of (lang, size, unit).

    The size of an n-gram is its length, that of a whole word is 0.
    """

    def __init__(self, languages: list[str], counts: Iterable[tuple[str, int, str, int]]) -> None:
        self.languages = sorted(languages)
        self.unseen: dict[str, list[int]] = {}
        # Every word and n-gram has a row in one table.
        self.words: dict[str, int] = {}
        self.grams: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
        kinds = [self.words, *self.grams[1:]]
        # Flat arrays of numbers, a row of one per language for each unit: lists of them take several times the memory.
        tables = [array("d") for _ in kinds]
        width = len(self.languages)
        nothing = array("d", [0.5] * width)
        columns = {lang: i for i, lang in enumerate(self.languages)}
        for lang, size, unit, n in counts:
            rows, table = kinds[size], tables[size]
            row = rows.setdefault(unit, len(rows))
            if row * width == len(table):
                table.extend(nothing)
            table[row * width + columns[lang]] += n
        start = 0
        for rows, table in zip(kinds, tables, strict=True):
            for unit in rows:
                rows[unit] += start
            start += len(rows)
        counted = [np.frombuffer(t).reshape(-1, width) for t in tables if t]
        self.table = np.concatenate([np.log(t / t.sum(axis=0)) for t in counted]).astype(np.float32) if counted else np.zeros((0, 0))

    def _back_off(self, word: str) -> list[int]:
        """Rows that score an unseen word; those of recent words are remembered."""
        seen = self.unseen.get(word)
        if seen is None:
            if len(self.unseen) >= REMEMBERED:
                self.unseen.clear()
            seen = self.unseen[word] = self._longest_known(word)
        return seen

    def _longest_known(self, word: str) -> list[int]:
        """Rows of the longest n-grams of a word that are known."""
        for size in range(LONGEST, SHORTEST - 1, -1):
            known = self.grams[size]
            seen = [known[g] for g in _grams(word, size) if g in known]
            if seen:
                return seen
        return []

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability among the learned ones.

        Where no part of the text is known, all are equally likely and the first is named.
        """
        words = Counter(_words(text)) if text else None
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        rows: list[int] = []
        weights: list[float] = []
        for word, n in words.items():
            row = self.words.get(word)
            seen = [row] if row is not None else self._back_off(word)
            if not seen:  # a script that training has not seen tells nothing
                continue
            rows += seen
            weights += [n / len(seen)] * len(seen)
        scores = np.array(weights) @ self.table[rows] if rows else np.zeros(len(self.languages))
        odds = np.exp(scores - scores.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _grams(word: str, size: int) -> list[str]:
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _units(word: Column) -> Column:
    """Array of (size, unit): a word with size 0, and its n-grams as ``_grams`` cuts them."""
    whole = F.array(F.struct(F.lit(0).alias("size"), word.alias("unit")))
    return F.concat(whole, *(_units_of_size(word, size) for size in range(SHORTEST, LONGEST + 1)))


def _units_of_size(word: Column, size: int) -> Column:
    marked = F.concat(F.lit("<"), word, F.lit(">")) if size > 1 else word
    last = F.length(marked) - size + 1
    cut = lambda start: F.struct(F.lit(size).alias("size"), F.substring(marked, start, F.lit(size)).alias("unit"))
    return F.transform(F.filter(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda start: start <= last), cut)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 2_000) -> LanguageModel:
    """Fit on every word of about ``docs_per_language`` documents of each language, or all if there are fewer.

    Rows with a null text or language teach nothing, and other columns are
    ignored.  The documents are chosen by a hash of their text, so that the
    choice is the same in every run; equal texts are chosen together.  Without
    any row the model knows no language.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    share = (F.lit(1_000_000.0) * docs_per_language / F.count("*")).alias("share")
    chosen = join_group_values(known, known.groupBy("lang").agg(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share"))
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    units = words.groupBy("lang", "word").count().select("lang", "count", F.inline(_units(F.col("word"))))
    counts = units.groupBy("lang", "size", "unit").agg(F.sum("count").alias("n")).orderBy("lang", "size", "unit").toArrow()
    rows = (row for batch in counts.to_batches(max_chunksize=10_000) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return LanguageModel(counts["lang"].unique().to_pylist(), rows)


def identified(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) of every whole text; ``und`` and 0 if it is null or has no letter.

    A row's result depends on its text alone, so repeated rows get the same; of equally likely languages the first by name is given.
    """
    shared = spark.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"]
        )

    # Filters on the result must not make Spark identify every text once more.
    return F.arrow_udf(identify, "lang string, score double").asNondeterministic()(text)


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row is kept from training, by the checksum of its key as text; never for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = corpus_table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 3, 1))
    model = learn_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", identified(spark, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
