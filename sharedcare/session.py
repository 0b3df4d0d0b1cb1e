"""Session settings the jobs rely on, and the shared folder for checkpoints and state."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings a deployment should carry; the jobs are written for them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  When neither is set -- a local test session --
    a fresh local folder is created and registered; on a cluster that is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current.rsplit("/", 1)[0] if _is_spark_subdir(current) else current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to storage that all executors share")
    local = tempfile.mkdtemp(prefix="sharedcare-ckpt-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s (set shared storage on a cluster)", local)
    sc.setCheckpointDir(local)
    return local


def _is_spark_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the configured path.
    last = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
    except ValueError:
        return False
    return True


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/sharedcare/{purpose}-{uuid.uuid4().hex}"


def stored_table(df, purpose: str, bucket_by: list[str] | tuple[str, ...] = (), buckets: int | None = None):
    """Write ``df`` to a fresh folder under the checkpoint root and return it read back.

    This cuts lineage with a durable copy that survives the loss of any
    executor.  With ``bucket_by`` the copy is a bucketed table (registered
    in the session catalog under a unique name), so later joins and
    aggregations on those columns -- with ``buckets`` equal to the shuffle
    partition count -- read it in place instead of shuffling it again.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    if not bucket_by:
        df.write.mode("error").parquet(path)
        return spark.read.parquet(path)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"sharedcare_{purpose.replace('-', '_')}_{uuid.uuid4().hex}"
    # Hash-partitioning on the bucket columns first gives each task exactly one
    # bucket, so the table has n files rather than up to tasks x n small ones.
    df.repartition(n, *bucket_by).write.mode("error").bucketBy(n, *bucket_by).option("path", path).saveAsTable(name)
    return spark.table(name)


def join_group_values(df, values, key: str, most: int = 100_000):
    """Join ``df`` with ``values``, which holds one row per group ``key``, without moving ``df`` by group.

    Groups such as data years or specialties are few but large, so ``values``
    is stored and, up to ``most`` rows, broadcast.  A longer table has small
    groups and is joined as usual.  Rows without a match are dropped.
    """
    from pyspark.sql import functions as F

    stored = stored_table(values, "group-values")
    return df.join(F.broadcast(stored) if stored.count() <= most else stored, key)


def split_hot_keys(df, key: list[str] | tuple[str, ...], purpose: str, buckets: int | None = None):
    """Store ``df`` for repeated joins on ``key``, splitting off keys that hold too many rows.

    A key with more than 1/n of all rows (n = ``buckets``, default the shuffle
    partition count; at least 2 rows) is *hot*; fewer than n keys can be.
    Rows of other keys are stored bucketed by ``key`` so joins on it read
    them in place; rows of hot keys are stored unbucketed, spread evenly over
    files.  Returns ``(cold, hot, hot_keys)``; ``hot`` and ``hot_keys`` are
    None when no key is hot.  ``hot_keys`` has fewer than n rows, so callers
    may broadcast tables keyed by it.
    """
    from pyspark.sql import functions as F

    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = df.select(F.count(F.lit(1))).scalar()
    threshold = F.greatest(total / F.lit(n), F.lit(1.0))
    hot_keys = stored_table(
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > threshold).select(*key),
        f"{purpose}-hot-keys",
    )
    if hot_keys.isEmpty():
        return stored_table(df, purpose, key, n), None, None
    tagged = stored_table(df.join(F.broadcast(hot_keys.withColumn("_hot", F.lit(True))), list(key), "left"), f"{purpose}-tagged")
    cold = stored_table(tagged.where(F.col("_hot").isNull()).drop("_hot"), purpose, key, n)
    hot = tagged.where(F.col("_hot").isNotNull()).drop("_hot")
    return cold, hot, hot_keys
