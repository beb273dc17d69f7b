"""propensa: customer propensity scoring and campaign ranking on Spark.

The package turns a monthly customer table and a feed of model scores into
drift and quality monitoring, lifetime-value rankings, campaign exports and a
queryable run history. Every job is a Spark DataFrame plan; customer rows are
never collected to the Spark driver.

Layout:
  sources/    table readers, CSV line parsing, sinks (exports, reports, history)
  functions/  column expressions (rounding, weights, flags, value score)
  operators/  reusable DataFrame operators (latest-row picks, exact ordered
              statistics, binning, AUC and PSI, seeded splits, profiles)
  plans/      the jobs: monitoring, ranking, history, preparation, ingest,
              approximate statistics, model training, the end-to-end campaign
  streaming/  Structured Streaming versions of the feed-driven jobs
"""

__version__ = "0.1.0"
