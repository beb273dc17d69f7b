"""Streaming run counts over the appended run history.

Retried appends repeat a whole row, so runs are de-duplicated on
``run_id`` in the state store before counting. The count per experiment
and status is emitted in update mode, and each micro-batch's changed
counts are merged into a small result table committed once per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from propensa.sources import snapshots

KEYS = ["experiment", "status"]


def run_counts(history: DataFrame) -> DataFrame:
    """Distinct runs per experiment and status (batch or streaming)."""
    return (history.dropDuplicates(["run_id"])
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("runs")))


def start_run_counts(history: DataFrame, results_root: str, checkpoint: str,
                     **trigger) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        if snapshots.has_version(spark, results_root, batch_id):
            return
        previous = snapshots.read_current(spark, results_root)
        fresh = batch.select(*KEYS, F.col("runs").cast("long").alias("runs"))
        if previous is not None:
            fresh = previous.join(fresh.select(*KEYS), KEYS, "left_anti").unionByName(fresh)
        snapshots.write_version(fresh, results_root, version=batch_id)

    writer = (run_counts(history).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_run_counts(spark: SparkSession, results_root: str) -> DataFrame | None:
    df = snapshots.read_current(spark, results_root)
    return None if df is None else df.orderBy(*KEYS)
