"""Streaming ingest of landed extract lines.

Each micro-batch of lines is appended to a landed-line log (one committed
folder per batch id). The files the batch touched are then re-parsed from
the log with their own header, which may have arrived in an earlier batch;
lines of a file whose header has not arrived yet wait in the log. Parsed
rows compete with the current winners per (period, customer) - the latest
``landed_at``, then larger file name, then larger line number - and the
winners are upserted into the customer table copy; both tables rewrite only
the periods a batch touches. Malformed lines of touched files replace that
file's quarantine rows. Every table remembers the batches it holds, so a
replayed batch changes nothing and the result does not depend on how the
stream was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from propensa.operators.latest import latest_per_key
from propensa.plans.ingest import KEYS, OUTPUT_COLUMNS, quarantine, upsert_customers
from propensa.sources import extracts, period_table, snapshots

LINE_SCHEMA = "file_name string, line_no long, line string, landed_at timestamp"
RANK = ["landed_at", "file_name", "line_no"]


def start_extract_ingest(lines: DataFrame, initial_customers: DataFrame, root: str,
                         checkpoint: str, **trigger) -> StreamingQuery:
    """Start the ingest on a streaming extract-line feed; tables live under ``root``."""
    log_root, winners_root = f"{root}/landed", f"{root}/winners"
    target_root, quarantine_root = f"{root}/customer_months", f"{root}/quarantine"

    def best(stored: DataFrame, rows: DataFrame) -> DataFrame:
        pool = stored.unionByName(rows)
        return latest_per_key(pool, KEYS, RANK, [c for c in pool.columns if c not in KEYS]).select(*pool.columns)

    def apply(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        if not snapshots.has_version(spark, log_root, batch_id):
            # Partitioned by file, so re-parsing touched files reads only their lines.
            snapshots.write_version(batch.select("file_name", "line_no", "line", "landed_at"),
                                    log_root, partition_by=["file_name"], version=batch_id)
        touched = batch.select("file_name").distinct()
        log = snapshots.read_all(spark, log_root, LINE_SCHEMA)
        if log is None:
            return
        landed = log.join(touched, "file_name", "left_semi").dropDuplicates(["file_name", "line_no"])
        parsed = extracts.parse_lines(landed).persist()

        if not snapshots.has_version(spark, quarantine_root, batch_id):
            bad, old_bad = quarantine(parsed), snapshots.read_current(spark, quarantine_root)
            if old_bad is not None:
                bad = old_bad.join(touched, "file_name", "left_anti").select(*bad.columns).unionByName(bad)
            snapshots.write_version(bad, quarantine_root, version=batch_id)

        good = parsed.where(F.col("reason").isNull()).withColumn("fec_carga", F.col("landed_at")) \
            .select(*OUTPUT_COLUMNS, "file_name", "line_no", "landed_at")
        period_table.update(good, winners_root, best, batch=("extracts", batch_id))
        # Current rows of the keys seen in this batch; repeating the upsert changes nothing.
        winners = period_table.read(spark, winners_root).join(good.select(*KEYS), KEYS, "left_semi")
        upsert_customers(winners.select(*OUTPUT_COLUMNS), target_root, initial_customers, ("extracts", batch_id))
        parsed.unpersist()

    writer = (lines.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_ingested(spark: SparkSession, root: str) -> DataFrame | None:
    """The ingested rows: one current row per period and customer."""
    df = period_table.read(spark, f"{root}/winners")
    return None if df is None else df.select(*OUTPUT_COLUMNS)
