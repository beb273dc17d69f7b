"""Correcting a running campaign after late correction files have landed.

The month is ranked twice, with and without the corrected customer rows. Only
customers whose execution group changed are listed; the corrected export is
delivered like the first one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.plans.ingest import well_formed_latest
from propensa.plans.ranking import (HOLDOUT_PERIOD, PRODUCTION_MODEL, assign_groups, deliver_export,
                                    export_rows, rank_rows, score_rows)
from propensa.session import checkpoint_dir, scratch_path
from propensa.sources import extracts, tables

RANKED_COLUMNS = ["p_codmes", "key_value", "grp_campecs06m", "prob_value", "monto"]


def corrected_ranking(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                      model: str = PRODUCTION_MODEL, destinations: Sequence[str] | None = None) -> DataFrame:
    """Customers whose execution group changes once the landed lines replace their rows of the month.

    Returns ``key_value, old_group, new_group, old_orden, new_orden,
    corrected``. A customer with several rows counts with its best rank; group
    and rank are null where a ranking lacks the customer. ``corrected`` tells
    whether the files hold a line of the customer; the others moved with the
    cut points. The corrected export goes to ``destinations``, by default three
    folders under the checkpoint folder.
    """
    checkpoint_dir(spark)
    before = (tables.customer_months(spark, base_dir).where(F.col("p_codmes") == F.lit(period))
              .select(*RANKED_COLUMNS))
    landed = (well_formed_latest(extracts.parse_lines(tables.extract_lines(spark, base_dir)))
              .where(F.col("p_codmes") == F.lit(period)).select(*RANKED_COLUMNS).persist())
    after = before.join(landed.select("key_value"), "key_value", "left_anti").select(*RANKED_COLUMNS).unionByName(landed)

    scores = tables.model_scores(spark, base_dir)
    old, new = (export_rows(assign_groups(score_rows(rows, scores, model)), period).persist()
                for rows in (before, after))
    if destinations is None:
        root = scratch_path(spark, "corrected_replica")
        destinations = [f"{root}/s3", f"{root}/athena", f"{root}/onpremise"]
    deliver_export(new, destinations, period=period)

    def placed(ranking: DataFrame, name: str) -> DataFrame:
        return ranking.select(F.col("coddoc").alias("key_value"), F.struct("orden", "grupo_ejec").alias(name))

    places = (placed(old, "old").unionByName(placed(new, "new"), allowMissingColumns=True)
              .unionByName(landed.select("key_value", F.lit(True).alias("landed")), allowMissingColumns=True)
              .groupBy("key_value").agg(F.min("old").alias("old"), F.min("new").alias("new"),
                                        F.coalesce(F.max("landed"), F.lit(False)).alias("corrected")))
    return (places.where(~F.col("old.grupo_ejec").eqNullSafe(F.col("new.grupo_ejec")))
            .select("key_value", F.col("old.grupo_ejec").alias("old_group"), F.col("new.grupo_ejec").alias("new_group"),
                    F.col("old.orden").alias("old_orden"), F.col("new.orden").alias("new_orden"), "corrected"))


def ranking_as_of(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                  moment: datetime = datetime(2020, 1, 10, tzinfo=timezone.utc), model: str = PRODUCTION_MODEL) -> DataFrame:
    """Each customer's place in the month's ranking as it stood at ``moment`` and as it stands today.

    The ranking then counts only customer rows loaded and scores delivered by
    that moment, with cut points of its own. A customer with several rows counts
    with its best rank. ``late_row`` and ``late_score`` tell whether anything of
    the customer arrived afterwards.
    """
    at = F.lit(moment)
    customers = tables.customer_months(spark, base_dir).where(F.col("p_codmes") == F.lit(period)).select(*RANKED_COLUMNS, "fec_carga")
    scores = tables.model_scores(spark, base_dir).where((F.col("p_codmes") == F.lit(period)) & (F.col("model_id") == model))

    def places(rows: DataFrame, delivered: DataFrame, name: str) -> DataFrame:
        valued = score_rows(rows.select(*RANKED_COLUMNS), delivered, model).select("key_value", "puntuacion_tlv")
        ranked = rank_rows(assign_groups(valued), [F.desc_nulls_last("puntuacion_tlv"), F.asc_nulls_first("key_value")])
        return ranked.groupBy("key_value").agg(F.min(F.struct("orden", "grupo_ejec_tlv")).alias(name))

    then = places(customers.where(F.col("fec_carga") <= at), scores.where(F.col("scored_at") <= at), "then")
    late_rows = customers.groupBy("key_value").agg(F.max(F.col("fec_carga") > at).alias("late_row"))
    late_scores = scores.groupBy("key_value").agg(F.max(F.col("scored_at") > at).alias("late_score"))
    return (places(customers, scores, "now").join(then, "key_value", "left").join(late_rows, "key_value")
            .join(late_scores, "key_value", "left")
            .select("key_value", F.col("then.grupo_ejec_tlv").alias("group_then"), F.col("then.orden").alias("orden_then"),
                    F.col("now.grupo_ejec_tlv").alias("group_now"), F.col("now.orden").alias("orden_now"), "late_row",
                    F.coalesce("late_score", F.lit(False)).alias("late_score")))
