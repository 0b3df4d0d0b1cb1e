"""Quality scores for providers who reported none, estimated from everybody else's."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.plans.common import graph_of_year
from sharedcare.session import stored_table

log = logging.getLogger(__name__)

#: As many scores of the specialty as the mean of all providers weighs.
PRIOR = 5.0


def estimated_scores(vertices: DataFrame, prior: float = PRIOR) -> DataFrame:
    """``npi``, ``quality_score``, ``est_score`` and two simple guesses: ``mean_of_others`` and ``specialty_mean``.

    The estimate is the mean score of the others of a specialty, drawn towards
    that of all others the fewer they are.  A provider's own score is taken out
    of both, so that errors on known scores are those on unknown ones.  Scores
    outside 0 to 100 count as unknown; without another known score all three are null.
    """
    score = F.when(F.col("quality_score").between(0, 100), F.col("quality_score"))
    v = stored_table(vertices.select("npi", "specialty", "quality_score", score.alias("known")), "known-scores")
    total, n = v.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count("known")).first()
    by_specialty = v.where("specialty is not null").groupBy("specialty").agg(F.sum("known").alias("sum"), F.count("known").alias("n"))
    own, has = F.coalesce("known", F.lit(0)), F.col("known").isNotNull().cast("int")
    others = v.join(by_specialty, "specialty", "left").select(
        "npi", "quality_score", "known", F.try_divide(F.lit(total) - own, F.lit(n) - has).alias("mean_of_others"),
        (F.coalesce("sum", F.lit(0)) - F.when(F.col("specialty").isNull(), 0).otherwise(own)).alias("sum"),
        (F.coalesce("n", F.lit(0)) - F.when(F.col("specialty").isNull(), 0).otherwise(has)).alias("n"),
    )
    estimate = (F.col("sum") + F.lit(prior) * F.col("mean_of_others")) / (F.col("n") + F.lit(prior))
    return others.select(
        "npi", "quality_score", "known", estimate.alias("est_score"), "mean_of_others", F.coalesce(F.try_divide("sum", "n"), "mean_of_others").alias("specialty_mean")
    )


def estimate_errors(scores: DataFrame) -> DataFrame:
    """Root mean square errors of the estimate and of the two guesses over the known scores."""
    rms = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("known"), F.lit(2)))).alias(c)
    return scores.agg(*(rms(c) for c in ("est_score", "mean_of_others", "specialty_mean")))


def quality_score_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider's quality score as the others' suggest it; the errors on known scores go to the log."""
    scores = stored_table(estimated_scores(graph_of_year(spark, data_dir).vertices), "quality-estimates")
    log.info("root mean square errors: %s", estimate_errors(scores).first().asDict())
    return scores.select("npi", "quality_score", "est_score")
