"""From raw documents to a training mixture, in stages that each take and store a table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.llm.decontamination import contamination
from sharedcare.llm.inputs import corpus_table, unused_name
from sharedcare.llm.language_id import UNDETERMINED, identified, learn_languages
from sharedcare.llm.near_duplicates import without_near_duplicates
from sharedcare.llm.personal_data import find_personal_data, redacted
from sharedcare.llm.source_mixing import mix_sources
from sharedcare.session import stored_table

#: Below this probability a document's language counts as unknown.
LEAST_CERTAINTY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that can be told; a missing ``lang`` is filled in.

    Null texts, texts without a letter and those of uncertain language go, of
    any length.  Repeated rows all stay or all go.
    """
    name = unused_name(docs, "found")
    found = docs.withColumn(name, identified(spark, learn_languages(docs), F.col("text")))
    kept = found.where((F.col(name)["lang"] != UNDETERMINED) & (F.col(name)["score"] >= LEAST_CERTAINTY))
    return kept.withColumn("lang", F.coalesce("lang", F.col(name)["lang"])).drop(name)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, that with the smallest ``doc_id``; null texts all stay."""
    return without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark passages.

    Null and empty texts stay.  Equal texts all stay or all go.
    """
    name, found_name = unused_name(docs, "text_digest"), unused_name(docs, "found_digest")
    marked = docs.withColumn(name, F.md5(F.coalesce("text", F.lit(""))))
    found = contamination(marked, corpus_table(spark, data_dir, "benchmark"), key=name).where("contaminated")
    found = found.select(F.col(name).alias(found_name)).distinct()
    return marked.join(found, F.col(name) == F.col(found_name), "left_anti").drop(name)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind; null and empty texts stay as they are."""
    name = unused_name(docs, "spans")
    found = find_personal_data(docs, into=name)
    return found.withColumn("text", redacted(F.col("text"), F.col(name))).withColumn("n_chars", F.length("text").cast("long")).drop(name)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the order and as often as the training mixture takes them; those without a word go."""
    return mix_sources(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("personal data", without_personal_data),
    ("source mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, on the ``documents`` of a data folder."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
