"""Current-row tables built from append-only feeds.

* The score feed is reduced to one current score per period, customer and
  model and merged into a current-scores table.
* The customer table is reduced to one current row per period and customer.

Both commit a new table version atomically, so readers never see a partially
written table. Merging scores rewrites only the periods that were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensa.functions.expressions import nan_to_null
from propensa.operators.latest import SCORE_KEYS, latest_per_key, latest_scores
from propensa.session import scratch_path
from propensa.sources import period_table, snapshots, tables

SCORE_COLUMNS = [*SCORE_KEYS, "score_id", "prob", "scored_at"]


def merge_current_scores(spark: SparkSession, feed: DataFrame, table_root: str) -> DataFrame:
    """Merge score deliveries into the current-scores table at ``table_root``.

    A delivery replaces the stored score of its period, customer and model
    when it is later (``scored_at``, then ``score_id``). Re-merging the same
    deliveries changes nothing.
    """
    incoming = feed.select(*SCORE_KEYS, "score_id", nan_to_null("prob").alias("prob"), "scored_at")

    def latest(stored: DataFrame, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows.unionByName(stored), SCORE_KEYS, ["scored_at", "score_id"],
                              ["score_id", "prob", "scored_at"]).select(*SCORE_COLUMNS)

    period_table.update(incoming.select(*SCORE_COLUMNS), table_root, latest)
    return period_table.read(spark, table_root)


def score_feed_latest(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """One current score per period, customer and model, merged into a table."""
    feed = tables.model_scores(spark, base_dir)
    root = table_root or scratch_path(spark, "current_scores")
    return merge_current_scores(spark, feed, root)


def current_scores(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """The current score per key computed directly from the feed (no table)."""
    return latest_scores(tables.model_scores(spark, base_dir), model)


def dedup_customer_months(customers: DataFrame) -> DataFrame:
    """One row per (p_codmes, key_value): the latest ``fec_carga`` load."""
    keys = ["p_codmes", "key_value"]
    return latest_per_key(customers, keys, ["fec_carga"]).select(*customers.columns)


def customer_months_dedup(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Current customer rows, committed atomically as a new table version."""
    cm = tables.customer_months(spark, base_dir)
    root = table_root or scratch_path(spark, "customer_months_current")
    path = snapshots.write_version(dedup_customer_months(cm), root)
    return spark.read.parquet(path).select(*cm.columns)
