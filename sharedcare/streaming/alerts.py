"""Notice, while pair records land, of receivers that become hubs of their data year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sharedcare.functions import trim_ws
from sharedcare.operators.ranking import top_k
from sharedcare.streaming.common import PAIR_SCHEMA, landing_stream

HUB = ("npi", "pair_year")
SENDERS_SCHEMA = "npi string, pair_year int, sender string, first_at timestamp, hub_at timestamp"
NOTICE_SCHEMA = "npi string, pair_year int, hub_at timestamp"


def first_contacts(pairs: DataFrame) -> DataFrame:
    """When each sender first appears for a receiver in a data year; NPIs trimmed, blanks and self-pairs left out."""
    named = pairs.select(trim_ws("to_npi").alias("npi"), "pair_year", trim_ws("from_npi").alias("sender"), "loaded_at")
    named = named.where("npi != '' and sender != '' and npi != sender")
    return named.groupBy(*HUB, "sender").agg(F.min("loaded_at").alias("first_at"))


def start_hub_alerts(
    spark: SparkSession, landing: str, target: str, checkpoint: str, senders: int = 50, files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Write one notice per receiver and data year as soon as that many distinct senders have landed for it.

    Records are expected in order of ``loaded_at``, from one micro-batch to the
    next; within one the order does not matter.  Between batches the first
    senders of every receiver are kept in ``target/senders``, at most ``senders``
    rows for each; those of a receiver that has become a hub carry ``hub_at`` and
    are left out of the next batch.  A batch reads what the one before has left
    and writes its own copy, and its notices go to a folder of their own, so a
    batch that is run again after a stop replaces its results.
    """

    def notify(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        firsts = first_contacts(batch)
        order = [F.asc("first_at"), F.asc("sender")]
        if batch_id:
            waiting = _kept_senders(session, target, batch_id - 1).where(F.col("hub_at").isNull()).drop("hub_at")
            firsts = firsts.join(read_notices(session, target, before=batch_id), list(HUB), "left_anti").unionByName(waiting)
            # A sender that was waiting can be there twice, so twice as many rows hold enough different ones.
            firsts = top_k(firsts, order, 2 * senders, by=HUB).groupBy(*HUB, "sender").agg(F.min("first_at").alias("first_at"))
        # No receiver needs more than its first senders, so a hub's others stay where they are.
        firsts = top_k(firsts, order, senders, by=HUB)
        of_receiver = Window.partitionBy(*HUB)
        hub_at = F.when(F.max("rank").over(of_receiver) == senders, F.max("first_at").over(of_receiver))
        firsts.withColumn("hub_at", hub_at).drop("rank").write.mode("overwrite").parquet(f"{target}/senders/copy={batch_id % 2}")
        hubs = _kept_senders(session, target, batch_id).where(F.col("hub_at").isNotNull()).select(*HUB, "hub_at").distinct()
        hubs.write.mode("overwrite").parquet(f"{target}/notices/batch_id={batch_id}")

    records = landing_stream(spark, landing, PAIR_SCHEMA, files_per_trigger)
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(notify)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _kept_senders(spark: SparkSession, target: str, batch_id: int) -> DataFrame:
    return spark.read.schema(SENDERS_SCHEMA).parquet(f"{target}/senders/copy={batch_id % 2}")


def read_notices(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The notices given so far, or those of the batches before one."""
    notices = spark.read.schema(f"{NOTICE_SCHEMA}, batch_id bigint").parquet(f"{target}/notices")
    return (notices if before is None else notices.where(F.col("batch_id") < before)).select(*HUB, "hub_at")
