"""Approximate statistics for score sets too large for exact order statistics.

Each estimate is one pass of mergeable sketches aggregated partially on the
map side, and each states its error:

* quantile edges from ``percentile_approx`` (Greenwald-Khanna) with a rank
  error of at most 1 / accuracy, always returning actual values;
* PSI cut at those edges, with exact counts;
* AUC from scores bucketed at ~2,000 approximate quantiles, ties inside a
  bucket counting one half;
* distinct customers from HyperLogLog++ at 1 % relative standard deviation;
* execution groups cut at approximate value quantiles.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.operators.metrics import DECILE_QS, bin_histogram, psi_from_histogram
from propensa.operators.ordered import count_edges, join_small
from propensa.plans.monitoring import HOLDOUT_PERIOD, PRODUCTION_MODEL, _split, scored
from propensa.plans.ranking import INNER_GROUP_QUANTILES, held_out_rows

RANK_ERROR = 0.001


def accuracy_for(rank_error: float) -> int:
    """percentile_approx accuracy giving a rank error ten times below the bound."""
    return int(math.ceil(10.0 / rank_error))


def approx_edges(df: DataFrame, value: str, qs, rank_error: float = RANK_ERROR) -> DataFrame:
    """One row ``edges`` (array in q order) of approximate quantiles of ``value``."""
    return df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(value, list(qs), accuracy_for(rank_error)).alias("edges"))


def approx_quantile_edges(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                          period: float = HOLDOUT_PERIOD, rank_error: float = RANK_ERROR) -> DataFrame:
    """Baseline score deciles within a rank error of 0.001 n."""
    baseline, _ = _split(scored(spark, base_dir, model), period)
    edges = approx_edges(baseline, "prob", DECILE_QS, rank_error)
    qs = F.array(*[F.lit(q) for q in DECILE_QS])
    return edges.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("edges").alias("edge"))).alias("p")) \
        .select(F.col("p.q").alias("q"), F.col("p.edge").alias("edge")).orderBy("q")


def approx_psi(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
               period: float = HOLDOUT_PERIOD, rank_error: float = RANK_ERROR) -> DataFrame:
    """PSI cut at approximate baseline deciles; counts stay exact."""
    rows = scored(spark, base_dir, model).persist()
    baseline, current = _split(rows, period)
    base = baseline.select(F.col("prob").alias("_v"))
    edges = approx_edges(base, "_v", DECILE_QS, rank_error)
    hist = bin_histogram(baseline, current, "prob", edges=edges)
    return psi_from_histogram(hist)


AUC_BUCKETS = 2000


def approx_auc(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
               period: float = HOLDOUT_PERIOD, buckets: int = AUC_BUCKETS) -> DataFrame:
    """ROC AUC from scores bucketed at approximate quantiles.

    Pairs in different buckets are ordered exactly; pairs inside one bucket
    count one half, so the error is at most half the share of positive-
    negative pairs sharing a bucket (about 1 / (2 x buckets) for untied
    scores).
    """
    _, current = _split(scored(spark, base_dir, model), period)
    current = current.select("prob", "target").persist()
    qs = [i / buckets for i in range(1, buckets)]
    cuts_row = current.agg(F.percentile_approx("prob", qs, accuracy_for(1.0 / buckets)).alias("c"),
                           F.count(F.lit(1)).alias("n")).collect()[0]
    cuts = sorted(set(cuts_row["c"] or []))
    splits = [-float("inf"), *cuts, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="prob", outputCol="_b",
                          handleInvalid="keep").transform(current)
    # A score equal to a cut point is its own bucket, so exact ties never split.
    exact_cut = F.col("prob").isin(*[F.lit(c) for c in cuts]) if cuts else F.lit(False)
    per = bucketed.groupBy(F.when(exact_cut, F.col("_b") * 2 - 1).otherwise(F.col("_b") * 2)
                           .alias("_k")).agg(
        F.count_if(F.col("target") == 1).alias("_pos"),
        F.count_if(F.col("target") != 1).alias("_neg"))
    # At most 2 x buckets rows remain, so one ordered window is cheap.
    w = Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    out = ranked.agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"),
                     F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("W"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("W") / (F.col("P") * F.col("N")))
    return out.select((F.coalesce("P", F.lit(0)) + F.coalesce("N", F.lit(0))).cast("long").alias("rows"),
                      F.coalesce("P", F.lit(0)).cast("long").alias("positives"),
                      auc.alias("auc"))


def approx_distinct_customers(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct customers per month (HyperLogLog++)."""
    from propensa.sources import tables

    cm = tables.customer_months(spark, base_dir)
    out = cm.groupBy("p_codmes").agg(F.count(F.lit(1)).alias("rows"),
                                     F.approx_count_distinct("key_value", rsd).alias("_est"))
    return out.select("p_codmes", "rows",
                      F.least(F.col("_est"), F.col("rows")).cast("long").alias("customers")
                      ).orderBy("p_codmes")


def approx_execution_groups(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                            model: str = PRODUCTION_MODEL, rank_error: float = RANK_ERROR) -> DataFrame:
    """Execution groups cut at approximate value quantiles (rank error 0.001 n)."""
    rows = held_out_rows(spark, base_dir, period, model) \
        .select("p_codmes", "key_value", "puntuacion_tlv").persist()
    edges = approx_edges(rows, "puntuacion_tlv", INNER_GROUP_QUANTILES, rank_error)
    with_edges = join_small(rows, edges.select(F.col("edges").alias("_e")), [], how="left") \
        if edges.count() == 1 else rows.withColumn("_e", F.array().cast("array<double>"))
    group = (F.lit(10) - count_edges("puntuacion_tlv", F.col("_e"), strict=True)).cast("int")
    return with_edges.select("p_codmes", "key_value", "puntuacion_tlv", group.alias("grupo_ejec_tlv"))
