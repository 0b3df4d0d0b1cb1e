"""An analyst's own SQL over the raw inputs, under the names that the graph build gives them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharedcare.plans.common import inputs
from sharedcare.sources.tables import DEFAULT_YEAR, sql_over_views

#: How well each state's providers are covered by quality scores and by referrals; ``:entity`` is I or O.
COVERAGE_BY_STATE_SQL = """
SELECT u.nppes_provider_state, count(DISTINCT u.npi) AS providers,
       count(DISTINCT CASE WHEN s.npi IS NOT NULL THEN u.npi END) AS scored,
       count(DISTINCT CASE WHEN r.npi IS NOT NULL THEN u.npi END) AS receiving
FROM utilization u
LEFT JOIN (SELECT DISTINCT npi FROM mips WHERE final_mips_score IS NOT NULL) s ON s.npi = u.npi
LEFT JOIN (SELECT DISTINCT to_npi AS npi FROM dg) r ON r.npi = u.npi
WHERE u.nppes_entity_code = :entity AND u.npi IS NOT NULL
GROUP BY u.nppes_provider_state"""


def ask(spark: SparkSession, data_dir: str, sql: str, year: int = DEFAULT_YEAR, **values: object) -> DataFrame:
    """The rows of one query over ``dg`` (a year's pairs), ``mips`` (quality scores) and ``utilization`` (billing totals).

    ``:name`` in the query stands for the value of that name and is only ever
    compared as a value.  Statements that are no query are refused.
    """
    raw = inputs(spark, data_dir)
    views = {"dg": raw.pairs(year), "mips": raw.quality(), "utilization": raw.utilization()}
    # Nothing but a query can stand in a subquery.
    return sql_over_views(spark, views, f"SELECT * FROM (\n{sql}\n)", values)


def coverage_by_state(spark: SparkSession, data_dir: str, entity: str = "I") -> DataFrame:
    """Per state, how many providers there are, how many have a quality score and how many receive patients."""
    return ask(spark, data_dir, COVERAGE_BY_STATE_SQL, entity=entity)
