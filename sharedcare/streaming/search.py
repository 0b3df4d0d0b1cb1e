"""Answer costliest-specialist searches as they arrive, from a ranking table built beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sharedcare.functions import clean_search
from sharedcare.operators.build import ProviderGraph
from sharedcare.plans.search import costliest_by_specialty
from sharedcare.streaming.common import REQUEST_SCHEMA, landing_stream


def write_ranking_table(graph: ProviderGraph, path: str) -> None:
    """Precompute the costliest-25 list of every specialty as a parquet serving table."""
    costliest_by_specialty(graph).write.mode("error").parquet(path)


def start_search_answers(
    spark: SparkSession, landing: str, ranking: str, sink: str, checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Join each arriving specialists request to the ranking table and append its answers to ``sink``.

    A stream-static join: the ranking table is read once per micro-batch
    (and broadcast when small), requests never wait for each other, and the
    file sink's commit log makes every answer land exactly once.
    """
    table = spark.read.parquet(ranking).select("specialty", "rank", "npi", "cost_per_bene")
    requests = (
        landing_stream(spark, landing, REQUEST_SCHEMA, files_per_trigger)
        .where(F.col("result_view") == "specialists")
        .select("request_id", clean_search("search").alias("specialty"))
        .where(F.col("specialty").isNotNull())
    )
    answers = requests.join(table, "specialty").select("request_id", "rank", "npi", "cost_per_bene")
    writer = answers.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


ANSWER_SCHEMA = "request_id bigint, rank int, npi string, cost_per_bene double"


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    """Answers appended so far (through the sink's commit log, so only committed batches count)."""
    return spark.read.schema(ANSWER_SCHEMA).parquet(sink)
