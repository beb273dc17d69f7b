"""Does ranking by lifetime value win more of the responders' amount than ranking by score?

A campaign contacts the best execution groups first. For every month and
every such cut, the amount of the responders reached is compared with that of
as many rows taken by score alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.operators.ordered import join_small, prefix_sums
from propensa.plans.ranking import PRODUCTION_MODEL, assign_groups, score_rows
from propensa.sources import tables


def value_ranking_check(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL) -> DataFrame:
    """Share of each month's responder amount won by value groups and by score, group by group."""
    rows = tables.customer_months(spark, base_dir).where(F.col("p_codmes").isNotNull())
    won = (F.col("target") == 1) & (F.col("monto") > 0) & (F.col("monto") < float("inf"))
    rows = rows.select("p_codmes", "key_value", "grp_campecs06m", "prob_value", "monto",
                       F.when(won, F.col("monto")).otherwise(0.0).alias("amount"))
    scored = score_rows(rows, tables.model_scores(spark, base_dir), model)
    return compare_rankings(scored.select("p_codmes", "prob", "puntuacion_tlv", "amount")
                            .where(F.col("puntuacion_tlv").isNotNull()))


def compare_rankings(rows: DataFrame, **kw) -> DataFrame:
    """Compare the two rankings of ``rows``: ``p_codmes, prob, puntuacion_tlv, amount``, none of them null.

    Returns a row per month and execution group that holds rows: ``contacts``
    (rows in this group and all better ones), ``value_share`` (their share of
    the month's amount) and ``score_share`` (the share of as many rows with
    the highest ``prob``; rows that tie at the cut count in part). Shares are
    null in a month without any amount. ``kw`` goes to the ordered steps.
    """
    grouped = assign_groups(rows, by=["p_codmes"], **kw)
    # At most ten rows a month.
    better = Window.partitionBy("p_codmes").orderBy("grupo_ejec_tlv")
    cuts = (grouped.groupBy("p_codmes", "grupo_ejec_tlv")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
            .select("p_codmes", "grupo_ejec_tlv", F.sum("rows").over(better).alias("contacts"),
                    F.sum("amount").over(better).alias("by_value")))
    asked = cuts.groupBy("p_codmes").agg(F.collect_list(F.struct("grupo_ejec_tlv", "contacts", "by_value")).alias("cuts"))

    ties = rows.groupBy("p_codmes", "prob").agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    ranked = join_small(prefix_sums(ties, [F.desc("prob")], ["rows", "amount"], ["p_codmes"], **kw), asked, ["p_codmes"])
    here = F.filter("cuts", lambda cut: (cut["contacts"] > F.col("rows_before"))
                    & (cut["contacts"] <= F.col("rows_before") + F.col("rows")))
    part = (F.col("cut.contacts") - F.col("rows_before")) / F.col("rows")
    reached = (ranked.withColumn("cut", F.explode(here))
               .select("p_codmes", "cut.*", (F.col("amount_before") + part * F.col("amount")).alias("by_score")))
    month = Window.partitionBy("p_codmes")

    def share(amount: str):
        # The last cut holds the whole month.
        total = F.max(amount).over(month)
        return F.when(total > 0, F.col(amount) / total)

    return reached.select("p_codmes", "grupo_ejec_tlv", "contacts", share("by_value").alias("value_share"),
                          share("by_score").alias("score_share"))
