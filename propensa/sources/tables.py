"""Readers for the project's Parquet tables.

Each table lives at ``{base_dir}/{name}.parquet``. Readers only declare the
scan; Catalyst prunes columns and pushes filters down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_MONTHS = "customer_months"
MODEL_SCORES = "model_scores"
EXTRACT_LINES = "extract_lines"
RUN_HISTORY = "run_history"
CANDIDATE_MODELS = "candidate_models"
MODEL_REGISTRY = "model_registry"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def customer_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CUSTOMER_MONTHS)


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MODEL_SCORES)


def extract_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXTRACT_LINES)


def run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RUN_HISTORY)


def candidate_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CANDIDATE_MODELS)


def model_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MODEL_REGISTRY)
