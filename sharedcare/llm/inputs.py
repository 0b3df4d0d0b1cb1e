"""The corpus tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it, for a working column beside columns of any name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
