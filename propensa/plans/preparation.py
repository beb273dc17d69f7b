"""Cleaning the customer table and splitting it for model fitting.

The order matters and follows the campaign job:

1. profile missing values over *all* rows (before any token replacement)
   and drop columns more than 80 % missing;
2. turn the configured null spellings of text columns into nulls;
3. give features model-ready values (sentinel, 32-bit, four decimals);
4. hold out one period for validation and split the rest into train and
   test with a seeded, exact-size choice.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensa.functions.expressions import (NULL_TOKENS, clean_measure, feature_value,
                                            null_token_to_null)
from propensa.operators.splits import (fraction_split, grouped_folds, stratified_fraction_split,
                                       stratified_folds as fold_split)
from propensa.sources import tables
from propensa.sources.csv_scan import read_csv

log = logging.getLogger(__name__)

TARGET = "target"
PASS_THROUGH = ["p_codmes", "key_value", "grp_campecs06m", "prob_value", "monto"]
REQUIRED = [TARGET, *PASS_THROUGH]
NULL_THRESHOLD_PCT = 80.0
HOLDOUT_PERIOD = 201912.0
TEST_FRACTION = 0.30
EARLY_STOP_FRACTION = 0.15
CV_FOLDS = 3
SEED = 42


def _is_float(dt) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def missing(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    return (c.isNull() | F.isnan(c)) if _is_float(field.dataType) else c.isNull()


def profile_nulls(df: DataFrame, threshold: float = NULL_THRESHOLD_PCT) -> DataFrame:
    """Missing share of every column in one pass: ``column_name, null_pct, dropped``.

    NaN counts as missing in floating-point columns; text such as '' or
    'null' counts as a value.
    """
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                 (F.col(f"_m{i}").cast("double") / F.col("_rows") * F.lit(100.0)).alias("null_pct"))
        for i, f in enumerate(fields)])).alias("p"), "_rows").select("p.*")
    return stacked.select("column_name", "position", "null_pct",
                          F.coalesce(F.col("null_pct") > F.lit(threshold), F.lit(False)).alias("dropped"))


def null_profile(spark: SparkSession, base_dir: str,
                 threshold: float = NULL_THRESHOLD_PCT) -> DataFrame:
    """Missing share of every customer column and whether it is too sparse to keep."""
    prof = profile_nulls(tables.customer_months(spark, base_dir), threshold)
    return prof.orderBy("position").select("column_name", "null_pct", "dropped")


def null_profile_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing share of every customer column per month (null periods grouped)."""
    df = tables.customer_months(spark, base_dir)
    fields = df.schema.fields
    agg = df.groupBy("p_codmes").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)])
    long = agg.select("p_codmes", "rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                 (F.col(f"_m{i}").cast("double") / F.col("rows") * F.lit(100.0)).alias("null_pct"))
        for i, f in enumerate(fields)])).alias("p"))
    return long.select("p_codmes", "p.column_name", "rows", "p.null_pct") \
        .orderBy("p_codmes", "p.position")


def sparse_columns(df: DataFrame, threshold: float = NULL_THRESHOLD_PCT) -> list[str]:
    """Names of the columns to drop; one aggregate row reaches the Spark driver."""
    prof = profile_nulls(df, threshold).where("dropped").orderBy("position")
    return [r["column_name"] for r in prof.select("column_name").collect()]


def feature_names(df: DataFrame, exclude=REQUIRED) -> list[str]:
    """Numeric and boolean columns, in table order, other than the excluded ones."""
    return [f.name for f in df.schema.fields
            if f.name not in exclude
            and isinstance(f.dataType, (T.NumericType, T.BooleanType))]


def drop_sparse(df: DataFrame, threshold: float = NULL_THRESHOLD_PCT,
                required=REQUIRED) -> tuple[DataFrame, list[str]]:
    """Drop columns more than ``threshold`` % missing; fail if a required one would go."""
    dropped = sparse_columns(df, threshold)
    lost = [c for c in required if c in dropped]
    if lost:
        raise ValueError(f"required column(s) too sparse to keep: {', '.join(lost)}")
    return df.drop(*dropped), dropped


def select_features(spark: SparkSession, base_dir: str,
                    threshold: float = NULL_THRESHOLD_PCT) -> DataFrame:
    """The model features after sparse columns are dropped, numbered in table order."""
    kept, _ = drop_sparse(tables.customer_months(spark, base_dir), threshold, required=[])
    names = feature_names(kept)
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)],
                                 "position int, feature string")


def normalize_text(df: DataFrame, columns: list[str] | None = None, tokens=NULL_TOKENS) -> DataFrame:
    """Replace exact null spellings by nulls in the given (default: all) text columns."""
    text = columns if columns is not None else \
        [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.select(*[null_token_to_null(c, tokens).alias(c) if c in text else F.col(c)
                       for c in df.columns])


def normalize_null_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text columns of the customer table with '', 'null' and 'None' as nulls."""
    df = tables.customer_months(spark, base_dir)
    text = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name != "key_value"]
    cleaned = normalize_text(df, text)
    return cleaned.select("p_codmes", "key_value", "fec_carga", *text)


def impute_and_coerce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready values for every f_ column; measures rounded without filling."""
    df = tables.customer_months(spark, base_dir)
    feats = [f.name for f in df.schema.fields if f.name.startswith("f_")]
    return df.select(clean_measure("p_codmes").alias("p_codmes"), "key_value", "target",
                     clean_measure("prob_value").alias("prob_value"),
                     clean_measure("monto").alias("monto"),
                     *[feature_value(f).alias(f) for f in feats])


def period_holdout(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Every customer row flagged when it belongs to the held-out month."""
    df = tables.customer_months(spark, base_dir)
    return df.select("p_codmes", "key_value", "fec_carga",
                     F.coalesce(F.col("p_codmes") == F.lit(period), F.lit(False)).alias("holdout"))


def modelling_rows(df: DataFrame, period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Rows outside the held-out month, null periods included."""
    return df.where(~F.col("p_codmes").eqNullSafe(F.lit(period)))


def train_test_split(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                     test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Modelling rows split into exactly ceil(0.30 n) test rows and train rows."""
    rows = modelling_rows(tables.customer_months(spark, base_dir), period)
    split = fraction_split(rows, test_fraction, seed, "_part")
    return split.select("p_codmes", "key_value", "fec_carga",
                        F.when(F.col("_part") == 0, "test").otherwise("train").alias("split"))


def stratified_holdout(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                       fraction: float = EARLY_STOP_FRACTION, seed: int = SEED) -> DataFrame:
    """Modelling rows with 15 % held out for early stopping, keeping class shares."""
    rows = modelling_rows(tables.customer_months(spark, base_dir), period)
    split = stratified_fraction_split(rows, fraction, seed, TARGET, "_part")
    return split.select("p_codmes", "key_value", "fec_carga", "target",
                        F.when(F.col("_part") == 0, "es").otherwise("fit").alias("part"))


def stratified_folds(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                     k: int = CV_FOLDS, seed: int = SEED) -> DataFrame:
    """Modelling rows in k label-stratified, seeded cross-validation folds."""
    rows = modelling_rows(tables.customer_months(spark, base_dir), period)
    folded = fold_split(rows, k, seed, TARGET, "fold")
    return folded.select("p_codmes", "key_value", "fec_carga", "target",
                         F.col("fold").cast("int").alias("fold"))


def customer_folds(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                   k: int = CV_FOLDS, seed: int = SEED) -> DataFrame:
    """Modelling rows in k folds that never part a customer's months, so that no fold tests a learned customer."""
    rows = modelling_rows(tables.customer_months(spark, base_dir), period)
    return grouped_folds(rows.select("p_codmes", "key_value", "fec_carga", "target"), k, seed, "key_value", TARGET).select(
        "p_codmes", "key_value", "fec_carga", "target", "fold")


@dataclass
class Prepared:
    """Cleaned, split customer rows and what the cleaning decided."""

    rows: DataFrame
    features: list[str]
    dropped: list[str]


def prepare(customers: DataFrame, period: float = HOLDOUT_PERIOD,
            test_fraction: float = TEST_FRACTION, seed: int = SEED,
            threshold: float = NULL_THRESHOLD_PCT, keep: list[str] | None = None) -> Prepared:
    """Clean the table once and label every row train, test or validation.

    Output columns: p_codmes, key_value, grp_campecs06m, prob_value, monto,
    target, features (map of feature name to model-ready value), split, and
    any ``keep`` columns carried through unchanged.
    """
    absent = [c for c in REQUIRED if c not in customers.columns]
    if absent:
        raise ValueError(f"required column(s) missing: {', '.join(absent)}")
    kept, dropped = drop_sparse(customers, threshold)
    log.warning("dropped %d sparse column(s): %s", len(dropped), dropped)
    feats = feature_names(kept)
    cleaned = normalize_text(kept, ["grp_campecs06m"])
    holdout = F.col("p_codmes") == F.lit(period)
    validation = cleaned.where(holdout).withColumn("_part", F.lit(2))
    modelling = fraction_split(modelling_rows(cleaned, period), test_fraction, seed, "_part")
    labelled = modelling.unionByName(validation)
    feature_map = F.map_from_arrays(F.array(*[F.lit(f) for f in feats]),
                                    F.array(*[feature_value(f) for f in feats]))
    split = (F.when(F.col("_part") == 0, "test").when(F.col("_part") == 1, "train")
             .otherwise("validation"))
    out = labelled.select(
        clean_measure("p_codmes").alias("p_codmes"), "key_value", "grp_campecs06m",
        clean_measure("prob_value").alias("prob_value"), clean_measure("monto").alias("monto"),
        "target", feature_map.alias("features"), split.alias("split"), *(keep or []))
    return Prepared(out, feats, dropped)


def prepare_training_data(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                          test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Cleaned customer rows labelled train, test or validation."""
    return prepare(tables.customer_months(spark, base_dir), period, test_fraction, seed).rows


def training_data_from_csv(spark: SparkSession, csv_path: str, period: float = HOLDOUT_PERIOD,
                           test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Cleaned customer rows labelled train, test or validation, from a CSV file with a header.

    Column types follow from the values; the customer number and the freshness
    group stay text. So a text column that holds only numbers becomes a feature.
    """
    customers = read_csv(spark, csv_path, text_columns=("key_value", "grp_campecs06m"))
    return prepare(customers, period, test_fraction, seed).rows


def align_schemas(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give each side the other's missing columns as 0, in the train side's order.

    Existing nulls stay null; only absent columns are filled.
    """
    order = list(train.columns) + [c for c in test.columns if c not in train.columns]

    def shaped(df):
        return df.select(*[F.col(c) if c in df.columns else F.lit(0).alias(c) for c in order])

    return shaped(train), shaped(test)
