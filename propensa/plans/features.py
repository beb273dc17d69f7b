"""Features built from a customer's own past, and what single features tell about the response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.operators.metrics import PSI_EPSILON, feature_histogram
from propensa.plans.preparation import drop_sparse, feature_names
from propensa.sources import tables

HOLDOUT_PERIOD = 201912.0


def response_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each customer's earlier months say before every month.

    Rows of one customer and month count as one month, in which the customer
    responded if any row has target 1. Only strictly earlier months count, so
    a row never depends on the label it helps to predict. One shuffle on the
    pair, then one on the customer, who has one row per month at most.
    """
    rows = tables.customer_months(spark, base_dir).where(F.col("p_codmes").isNotNull() & ~F.isnan("p_codmes"))
    months = (rows.groupBy("p_codmes", "key_value").agg(F.max((F.col("target") == 1).cast("int")).alias("responded"))
              .withColumn("month", (F.floor(F.col("p_codmes") / 100) * 12 + F.col("p_codmes") % 100).cast("int")))
    earlier = Window.partitionBy("key_value").orderBy("p_codmes").rowsBetween(Window.unboundedPreceding, -1)
    return months.select(
        "p_codmes", "key_value",
        F.count("month").over(earlier).alias("prior_months"),
        F.coalesce(F.sum("responded").over(earlier), F.lit(0)).cast("long").alias("prior_responses"),
        (F.col("month") - F.max("month").over(earlier)).alias("months_since_seen"),
        (F.col("month") - F.max(F.when(F.col("responded") == 1, F.col("month"))).over(earlier))
        .alias("months_since_response"))


def feature_information_value(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD) -> DataFrame:
    """How well each model feature alone separates responders from others, outside the held-out month.

    Compares the responders' distribution over ten quantile bins and a bin for
    missing values with that of all other rows. Values near zero mark useless
    features, very high ones leaks of the label. Null unless both kinds of rows
    exist.
    """
    customers = tables.customer_months(spark, base_dir)
    kept, _ = drop_sparse(customers, required=[])
    rows = customers.where(~F.col("p_codmes").eqNullSafe(F.lit(period)))
    responded = F.coalesce(F.col("target") == 1, F.lit(False))
    bins = feature_histogram(rows, feature_names(kept), {"responders": responded, "others": ~responded}, F.lit(True))
    per_feature = Window.partitionBy("feature")

    def share(kind: str):
        part = F.try_divide(kind, F.nullif(F.sum(kind).over(per_feature), F.lit(0)))
        return F.when(part == 0, PSI_EPSILON).otherwise(part)

    both = F.col("responders") + F.col("others")
    return (bins.withColumn("p", share("responders")).withColumn("r", share("others"))
            .groupBy("feature").agg(
                F.sum(F.when(F.col("bin") > 0, both).otherwise(0)).alias("value_rows"),
                F.sum(F.when(F.col("bin") == 0, both).otherwise(0)).alias("missing_rows"),
                F.sum((F.col("p") - F.col("r")) * F.log(F.col("p") / F.col("r"))).alias("information_value"))
            .orderBy("feature"))
