"""Rewrite the input tables in a layout that lets scans skip data.

Most jobs read one period (the held-out month, a month and its predecessor)
or one model's scores. Written as one flat file per table, every job scans
everything; partitioned by period (and model), Spark reads only the folders
a job's filter keeps, and the files inside are sorted by customer so
Parquet row-group statistics narrow lookups further. Every job accepts the
rewritten folder as its ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from propensa.sources import tables

# Partition columns per table; tables not listed are copied as they are.
PARTITIONS = {
    tables.CUSTOMER_MONTHS: ["p_codmes"],
    tables.MODEL_SCORES: ["model_id", "p_codmes"],
    tables.RUN_HISTORY: ["experiment"],
}
SORT_WITHIN = {
    tables.CUSTOMER_MONTHS: ["key_value"],
    tables.MODEL_SCORES: ["key_value", "scored_at"],
}
ALL_TABLES = [tables.CUSTOMER_MONTHS, tables.MODEL_SCORES, tables.EXTRACT_LINES,
              tables.RUN_HISTORY, tables.CANDIDATE_MODELS, tables.MODEL_REGISTRY]


def write_partitioned_layout(spark: SparkSession, source_dir: str, target_dir: str,
                             names: list[str] | None = None) -> list[str]:
    """Copy the tables from ``source_dir`` to ``target_dir`` partitioned for pruning.

    Rows are shuffled once on the partition columns so each output folder is
    written by few tasks; the target must not exist yet.
    """
    written = []
    for name in names or ALL_TABLES:
        df = tables.read_table(spark, source_dir, name)
        parts = PARTITIONS.get(name)
        path = tables.table_path(target_dir, name)
        if parts:
            order = [*parts, *SORT_WITHIN.get(name, [])]
            (df.repartition(*parts).sortWithinPartitions(*order)
               .write.mode("errorifexists").partitionBy(*parts).parquet(path))
        else:
            df.write.mode("errorifexists").parquet(path)
        written.append(path)
    return written
