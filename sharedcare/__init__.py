"""Provider referral-network analytics on Spark.

The package turns three raw inputs -- yearly provider pairs that share
Medicare patients, per-provider billing totals and quality scores -- into a
provider graph held as two DataFrames, and answers the questions a care
network team asks of it: costliest specialists, strong two-hop referral
chains, PageRank influence, neighbourhood cost, communities, year-over-year
trends and data-quality reports.  Everything is expressed with Spark's
DataFrame API so that Catalyst plans it and the work scales with the cluster.

Sub-packages:

* ``functions``  -- column expressions that read the dirty text measures.
* ``sources``    -- parquet and delimited-text readers, bulk-import CSV writer.
* ``operators``  -- DataFrame-to-DataFrame building blocks (graph build,
  paths, ranking, PageRank, components, sketches, pair history).
* ``plans``      -- named end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming ingest and serving jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
