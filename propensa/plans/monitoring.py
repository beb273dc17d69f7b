"""Score monitoring: drift (PSI), quality (AUC, recall), deciles and coverage.

Scored rows are customer rows paired with the latest delivered score of one
model for their period and customer (latest ``scored_at``, ties to the
larger ``score_id``; NaN counts as missing). Rows without a score are left
out and repeated customer rows count each time. The baseline is every scored
row outside the monitored period; the current set is the period itself.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.functions.expressions import nan_to_null
from propensa.operators.latest import latest_scores, scored_rows
from propensa.operators.metrics import (DECILE_QS, auc_by_group, bin_histogram, feature_histogram,
                                        psi_from_histogram, recall_at, score_deciles)
from propensa.operators.ordered import exact_quantiles, join_small
from propensa.session import scratch_path
from propensa.sources import sinks, tables

PRODUCTION_MODEL = "prop-gbt-v3"
CHALLENGER_MODEL = "prop-gbt-v4"
HOLDOUT_PERIOD = 201912.0


def scored(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
           columns=("p_codmes", "key_value", "target")) -> DataFrame:
    """Customer rows with a non-null current score of ``model`` (column ``prob``)."""
    return scored_rows(tables.customer_months(spark, base_dir),
                       tables.model_scores(spark, base_dir), model, columns)


def _split(df: DataFrame, period: float):
    current = df.where(F.col("p_codmes") == F.lit(period))
    baseline = df.where(~F.col("p_codmes").eqNullSafe(F.lit(period)))
    return baseline, current


def quantile_edges(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                   period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Exact decile edges (q = 0, 0.1, ..., 1) of the baseline scores."""
    baseline, _ = _split(scored(spark, base_dir, model), period)
    return exact_quantiles(baseline, "prob", DECILE_QS).orderBy("q")


def score_histogram(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                    period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Baseline and current score counts in the ten bins cut at baseline deciles."""
    baseline, current = _split(scored(spark, base_dir, model), period)
    hist = bin_histogram(baseline, current, "prob")
    return hist.select("bin", "baseline_rows", "current_rows",
                       "baseline_share", "current_share").orderBy("bin")


def psi(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
        period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Population stability index of the period against all other periods."""
    baseline, current = _split(scored(spark, base_dir, model), period)
    return psi_from_histogram(bin_histogram(baseline, current, "prob"))


def roc_auc(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
            period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Exact ROC AUC of the model's scores in one period."""
    _, current = _split(scored(spark, base_dir, model), period)
    out = auc_by_group(current)
    # A global aggregate over no rows still yields its one row.
    return out.select(F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      "auc")


def recall_at_threshold(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                        period: float = HOLDOUT_PERIOD, threshold: float = 0.5) -> DataFrame:
    """Share of the period's responders scored at or above the threshold."""
    _, current = _split(scored(spark, base_dir, model), period)
    out = recall_at(current, threshold=threshold)
    return out.select(F.lit(float(threshold)).alias("threshold"),
                      "positives", "hits", "recall")


def deciles(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
            period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Every scored row of the period with its score decile (1 = highest)."""
    _, current = _split(scored(spark, base_dir, model), period)
    return score_deciles(current.select("p_codmes", "key_value", "prob", "target"))


def positives_per_decile(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                         period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Rows and responders per score decile; empty deciles are omitted."""
    return _decile_counts(deciles(spark, base_dir, model, period))


def _decile_counts(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("decil")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("target") == 1).alias("positives"))
            .orderBy("decil"))


def _cumulative_recall(per_decile: DataFrame, top_down: bool, n: int = 10) -> DataFrame:
    """Cumulative recall over at most ``n`` decile rows.

    With no responders at all the curve is deciles 1..n, each 0.0.
    """
    spark = per_decile.sparkSession
    totals = per_decile.agg(F.coalesce(F.sum("positives"), F.lit(0)).alias("_p"))
    with_total = join_small(per_decile, totals, [])
    # The frame holds one row per decile (at most n), so one ordered window is cheap.
    from pyspark.sql import Window
    order = F.col("decil").asc() if top_down else F.col("decil").desc()
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    present = with_total.where(F.col("_p") > 0).select(
        F.col("decil").cast("int").alias("decil"),
        (F.sum("positives").over(w).cast("double") / F.col("_p")).alias("recall_acumulado"))
    empty = join_small(spark.range(1, n + 1).select(F.col("id").cast("int").alias("decil")),
                       totals, []).where(F.col("_p") == 0).select(
        "decil", F.lit(0.0).alias("recall_acumulado"))
    return present.unionByName(empty).orderBy("decil")


def recall_by_decile_top_down(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                              period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Share of responders captured by contacting deciles 1..d."""
    return _cumulative_recall(positives_per_decile(spark, base_dir, model, period), True)


def recall_by_decile_bottom_up(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                               period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Recall accumulated from the lowest decile up (deciles d..10)."""
    return _cumulative_recall(positives_per_decile(spark, base_dir, model, period), False)


def lift_by_decile(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                   period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Response rate per decile relative to the overall response rate."""
    per = positives_per_decile(spark, base_dir, model, period)
    totals = per.agg(F.sum("positives").alias("_p"), F.sum("rows").alias("_r"))
    rate = F.col("positives").cast("double") / F.col("rows")
    overall = F.col("_p").cast("double") / F.col("_r")
    return (join_small(per, totals, [])
            .select("decil", "rows", "positives", rate.alias("positive_rate"),
                    F.when(F.col("_p") > 0, rate / overall).alias("lift"))
            .orderBy("decil"))


def calibration_by_decile(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                          period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Mean predicted probability against observed response rate per decile."""
    rows = deciles(spark, base_dir, model, period)
    out = rows.groupBy("decil").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("prob").alias("mean_prob"),
        F.avg((F.col("target") == 1).cast("double")).alias("positive_rate"))
    return out.select("decil", "rows", "mean_prob", "positive_rate",
                      (F.col("mean_prob") - F.col("positive_rate")).alias("gap")).orderBy("decil")


def monitoring_metrics(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                       period: float = HOLDOUT_PERIOD) -> DataFrame:
    """One row: PSI and flag against the other periods, AUC and recall at 0.5."""
    rows = scored(spark, base_dir, model).persist()
    baseline, current = _split(rows, period)
    drift = psi_from_histogram(bin_histogram(baseline, current, "prob"))
    quality = auc_by_group(current).select("auc")
    recall = recall_at(current).select(F.col("recall").alias("recall_at_0_5"))
    out = join_small(join_small(drift, quality, []), recall, [])
    return out.select("psi_score", "psi_flag", "auc", "recall_at_0_5")


def score_monitoring_report(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                            period: float = HOLDOUT_PERIOD, output_dir: str | None = None,
                            history_path: str | None = None,
                            experiment: str = "propension_tarjeta",
                            run_id: str | None = None) -> DataFrame:
    """Drift and quality of the model on the held-out month, with its reports.

    Writes the report as JSON (``monitoring.json``, with a nested
    ``model_metrics_val`` of ``auc`` and ``recall_at_0.5``), the top-down
    recall-by-decile table as comma-separated text (``recall_by_decile``),
    and appends ``val_psi``, ``val_auc`` and ``val_recall_0.5`` to the run
    history. Without ``output_dir`` a fresh folder under the checkpoint
    folder is used.
    """
    import uuid

    metrics = monitoring_metrics(spark, base_dir, model, period)
    row = metrics.collect()[0]
    out_dir = output_dir or scratch_path(spark, "monitoring")
    report = spark.createDataFrame(
        [(row.psi_score, row.psi_flag, row.auc, row.recall_at_0_5)],
        "psi_score double, psi_flag string, auc double, recall double")
    report = report.select(
        "psi_score", "psi_flag",
        F.struct(F.col("auc"), F.col("recall").alias("recall_at_0.5")).alias("model_metrics_val"))
    sinks.write_json_report(report, f"{out_dir}/monitoring.json")
    sinks.write_delimited(recall_by_decile_top_down(spark, base_dir, model, period),
                          f"{out_dir}/recall_by_decile", order_by=["decil"])
    values = {"val_psi": row.psi_score, "val_auc": row.auc, "val_recall_0.5": row.recall_at_0_5}
    history = spark.createDataFrame(
        [(run_id or uuid.uuid4().hex, experiment, "FINISHED",
          {k: (float(v) if v is not None else None) for k, v in values.items()},
          [f"{out_dir}/monitoring.json", f"{out_dir}/recall_by_decile"])],
        "run_id string, experiment string, status string, metrics map<string,double>, "
        "artifacts array<string>")
    history = history.select(
        "run_id", "experiment", F.current_timestamp().alias("start_time"),
        F.current_timestamp().alias("end_time"), "status",
        F.create_map(F.lit("validation_codmes"), F.lit(str(period))).alias("params"),
        "metrics", F.create_map().cast("map<string,string>").alias("tags"), "artifacts")
    sinks.append_run_history(history, history_path or f"{out_dir}/run_history")
    return metrics


def model_quality_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, responders, exact AUC, recall at 0.5 and mean score per model and month."""
    customers = tables.customer_months(spark, base_dir).select("p_codmes", "key_value", "target")
    current = latest_scores(tables.model_scores(spark, base_dir)) \
        .where(F.col("prob").isNotNull()).select("p_codmes", "key_value", "model_id", "prob")
    rows = customers.join(current, on=["p_codmes", "key_value"]).persist()
    keys = ["model_id", "p_codmes"]
    auc = auc_by_group(rows, by=keys)
    rest = rows.groupBy(*keys).agg(
        F.count_if(F.col("target") == 1).alias("_pos"),
        F.count_if((F.col("target") == 1) & (F.col("prob") >= 0.5)).alias("_hits"),
        F.avg("prob").alias("mean_prob"))
    out = auc.join(rest, on=keys)
    recall = F.coalesce(F.try_divide(F.col("_hits").cast("double"), F.col("_pos")), F.lit(0.0))
    return out.select(*keys, "rows", "positives", "auc", recall.alias("recall_at_0_5"),
                      "mean_prob").orderBy(*keys)


def champion_challenger_comparison(spark: SparkSession, base_dir: str,
                                   production: str = PRODUCTION_MODEL,
                                   challenger: str = CHALLENGER_MODEL) -> DataFrame:
    """Month-by-month exact AUC of two models on the rows both of them scored."""
    scores = tables.model_scores(spark, base_dir)
    prod = latest_scores(scores, production).where(F.col("prob").isNotNull()) \
        .select("p_codmes", "key_value", F.col("prob").alias("prob_production"))
    chal = latest_scores(scores, challenger).where(F.col("prob").isNotNull()) \
        .select("p_codmes", "key_value", F.col("prob").alias("prob_challenger"))
    both = prod.join(chal, on=["p_codmes", "key_value"])
    rows = (tables.customer_months(spark, base_dir).select("p_codmes", "key_value", "target")
            .join(both, on=["p_codmes", "key_value"]).persist())
    a = auc_by_group(rows, "prob_production", by=["p_codmes"]) \
        .select("p_codmes", "rows", "positives", F.col("auc").alias("auc_production"))
    b = auc_by_group(rows, "prob_challenger", by=["p_codmes"]) \
        .select("p_codmes", F.col("auc").alias("auc_challenger"))
    out = a.join(b, on="p_codmes")
    better = (F.when(F.col("auc_production").isNull() | F.col("auc_challenger").isNull(), "tie")
              .when(F.col("auc_production") > F.col("auc_challenger"), "production")
              .when(F.col("auc_challenger") > F.col("auc_production"), "challenger")
              .otherwise("tie"))
    return out.select("p_codmes", "rows", "positives", "auc_production", "auc_challenger",
                      better.alias("better")).orderBy("p_codmes")


def next_month(period) -> F.Column:
    """The calendar month after a YYYYMM period (201812 is followed by 201901)."""
    p = F.col(period) if isinstance(period, str) else period
    month = (p % 100).cast("int")
    return F.when(month == 12, (F.floor(p / 100) + 1) * 100 + 1).otherwise(p + 1).cast("double")


def previous_month(period) -> F.Column:
    p = F.col(period) if isinstance(period, str) else period
    month = (p % 100).cast("int")
    return F.when(month == 1, (F.floor(p / 100) - 1) * 100 + 12).otherwise(p - 1).cast("double")


def psi_by_period(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL) -> DataFrame:
    """PSI of each month's scores against the previous calendar month's."""
    rows = scored(spark, base_dir, model, columns=("p_codmes", "key_value")) \
        .select("p_codmes", "prob").persist()
    return month_over_month_psi(rows)


def month_over_month_psi(rows: DataFrame) -> DataFrame:
    """PSI per period against the previous month, from (p_codmes, prob) rows."""
    baseline = rows.select(next_month("p_codmes").alias("_period"), "prob")
    current = rows.select(F.col("p_codmes").alias("_period"), "prob")
    hist = bin_histogram(baseline, current, "prob", by=["_period"])
    out = psi_from_histogram(hist, by=["_period"]).where(F.col("current_rows") > 0)
    return out.select(F.col("_period").alias("p_codmes"),
                      previous_month("_period").alias("baseline_period"),
                      "baseline_rows", "current_rows", "psi_score", "psi_flag").orderBy("p_codmes")


def feature_columns_for_drift(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.name.startswith("f_")]


def feature_drift_psi(spark: SparkSession, base_dir: str,
                      period: float = HOLDOUT_PERIOD) -> DataFrame:
    """PSI of every f_ feature: held-out month against the modelling months."""
    cm = tables.customer_months(spark, base_dir)
    modelling = ~F.col("p_codmes").eqNullSafe(F.lit(period))
    bins = feature_histogram(cm, feature_columns_for_drift(cm),
                             {"baseline_rows": modelling, "current_rows": F.col("p_codmes") == F.lit(period)}, modelling)
    totals = Window.partitionBy("feature")
    hist = (bins.where("bin > 0")
            .withColumn("_b_total", F.sum("baseline_rows").over(totals))
            .withColumn("_c_total", F.sum("current_rows").over(totals))
            .withColumn("baseline_share", F.try_divide("baseline_rows", F.nullif("_b_total", F.lit(0))))
            .withColumn("current_share", F.try_divide("current_rows", F.nullif("_c_total", F.lit(0)))))
    return (psi_from_histogram(hist, by=["feature"])
            .select("feature", F.col("baseline_rows").alias("baseline_values"),
                    F.col("current_rows").alias("current_values"), "psi_score", "psi_flag").orderBy("feature"))


def score_coverage(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL) -> DataFrame:
    """Per month: customer rows, rows with a current score, and orphan scored keys."""
    cust = tables.customer_months(spark, base_dir).select("p_codmes", "key_value") \
        .where(F.col("p_codmes").isNotNull())
    latest = latest_scores(tables.model_scores(spark, base_dir), model) \
        .select("p_codmes", "key_value", "prob").persist()
    with_score = latest.where(F.col("prob").isNotNull()).select("p_codmes", "key_value")
    customer_counts = cust.groupBy("p_codmes").agg(F.count(F.lit(1)).alias("customer_rows"))
    scored_counts = (cust.join(with_score, on=["p_codmes", "key_value"], how="left_semi")
                     .groupBy("p_codmes").agg(F.count(F.lit(1)).alias("scored_rows")))
    orphans = (latest.select("p_codmes", "key_value")
               .join(cust, on=["p_codmes", "key_value"], how="left_anti")
               .groupBy("p_codmes").agg(F.count_distinct("key_value").alias("orphan_keys")))
    periods = (cust.select("p_codmes").unionByName(latest.select("p_codmes"))
               .where(F.col("p_codmes").isNotNull()).distinct())
    out = (periods.join(customer_counts, "p_codmes", "left")
                  .join(scored_counts, "p_codmes", "left")
                  .join(orphans, "p_codmes", "left"))
    return out.select("p_codmes",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("customer_rows", "scored_rows", "orphan_keys")]).orderBy("p_codmes")


def label_rate_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, positives and positive rate of the label per month (null periods grouped)."""
    cm = tables.customer_months(spark, base_dir)
    out = cm.groupBy("p_codmes").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(F.col("target") == 1).alias("positives"))
    return out.select("p_codmes", "rows", "positives",
                      (F.col("positives").cast("double") / F.col("rows")).alias("positive_rate")
                      ).orderBy("p_codmes")


def gain_by_decile(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                   period: float = HOLDOUT_PERIOD) -> DataFrame:
    """Gain chart: contacting deciles 1..d reaches this share of rows and of responders.

    cumulative_lift is the responder share over the contact share (1.0 means
    no better than random contact).
    """
    per = positives_per_decile(spark, base_dir, model, period)
    totals = per.agg(F.sum("rows").alias("_r"), F.sum("positives").alias("_p"))
    from pyspark.sql import Window
    # One row per decile (at most ten), so one ordered window is cheap.
    w = Window.orderBy("decil").rowsBetween(Window.unboundedPreceding, 0)
    out = join_small(per, totals, []).select(
        "decil", "rows", "positives",
        (F.sum("rows").over(w) / F.col("_r")).alias("contact_share"),
        F.when(F.col("_p") > 0, F.sum("positives").over(w) / F.col("_p")).alias("responder_share"))
    return out.select("*", (F.col("responder_share") / F.col("contact_share")).alias("cumulative_lift")) \
        .orderBy("decil")


def segment_drift_psi(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                      period: float = HOLDOUT_PERIOD, segment: str = "segmento") -> DataFrame:
    """PSI, AUC and rows of the held-out month per customer segment.

    Each segment's held-out scores are compared with the same segment's
    scores in the other months, so drift can be traced to the segments that
    carry it. Segment values are compared as stored (null is a segment).
    """
    rows = scored(spark, base_dir, model, columns=("p_codmes", "key_value", "target", segment)) \
        .persist()
    baseline, current = _split(rows, period)
    drift = psi_from_histogram(bin_histogram(baseline, current, "prob", by=[segment]), by=[segment])
    quality = auc_by_group(current, by=[segment]).select(segment, "auc")
    out = drift.join(quality, on=drift[segment].eqNullSafe(quality[segment]), how="left") \
        .drop(quality[segment])
    return out.select(segment, "baseline_rows", "current_rows", "psi_score", "psi_flag", "auc") \
        .orderBy(segment)


def score_stability_by_customer(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                                jump: float = 0.2) -> DataFrame:
    """Month-to-month change of each customer's current score.

    One row per customer and period whose previous calendar month also has a
    non-null current score for the customer; ``jumped`` flags a change of at
    least ``jump`` in either direction. An equi-join on the customer and the
    following month pairs the months, so no window spans a customer's history.
    """
    current = latest_scores(tables.model_scores(spark, base_dir), model) \
        .where(F.col("prob").isNotNull()).select("p_codmes", "key_value", "prob")
    before = current.select(next_month("p_codmes").alias("p_codmes"), "key_value",
                            F.col("prob").alias("previous_prob"))
    pairs = current.join(before, on=["p_codmes", "key_value"])
    change = F.col("prob") - F.col("previous_prob")
    return pairs.select("p_codmes", "key_value", "previous_prob", "prob", change.alias("change"),
                        (F.abs(change) >= F.lit(jump)).alias("jumped"))


def calibrated_scores(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL,
                      period: float = HOLDOUT_PERIOD) -> DataFrame:
    """The period's scores corrected to the response rates of all other periods.

    The correction is the non-decreasing function of the score with the least
    squared error over the baseline rows, on straight lines between the scores
    seen there. It is fitted on distinct scores with their response rate, so
    its size depends on the scores' precision, not on the number of rows. Null
    without a baseline.
    """
    rows = scored(spark, base_dir, model).persist()
    baseline, current = _split(rows, period)
    current = current.select("p_codmes", "key_value", "prob")
    response = F.coalesce((F.col("target") == 1).cast("double"), F.lit(0.0))
    rates = baseline.groupBy("prob").agg(F.avg(response).alias("rate"), F.count(F.lit(1)).cast("double").alias("rows"))
    if rates.isEmpty():
        return current.withColumn("prob_calibrated", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="prob", labelCol="rate", weightCol="rows",
                               predictionCol="prob_calibrated").fit(rates)
    return curve.transform(current)
