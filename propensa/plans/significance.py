"""Whether two models really rank responders differently, or only by chance.

The difference of two AUCs on the same customers has a known variance: it
follows from how each responder is placed among the others by both models, and
each other customer among the responders. Placements come from running sums over
distinct scores, so no pair of customers is ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators.latest import latest_scores
from propensa.operators.ordered import prefix_sums
from propensa.plans.monitoring import CHALLENGER_MODEL, PRODUCTION_MODEL
from propensa.sources import tables

CONFIDENCE = 1.96


def placements(scored: DataFrame, by: list[str]) -> DataFrame:
    """Where a row of each class with this ``prob`` stands in the other class, per group and distinct ``prob``.

    ``among_others`` is the share of non-responders scored lower, ``among_responders``
    the share of responders scored higher; ties count one half.
    """
    counts = scored.groupBy(*by, "prob").agg(F.count_if("responder").alias("p"), F.count_if(~F.col("responder")).alias("n"))
    ranked = prefix_sums(counts, [F.asc("prob")], ["p", "n"], by)
    totals = counts.groupBy(*by).agg(F.sum("p").alias("_p"), F.sum("n").alias("_n"))
    lower = (F.col("n_before") + F.col("n") / 2) / F.nullif("_n", F.lit(0))
    higher = 1 - (F.col("p_before") + F.col("p") / 2) / F.nullif("_p", F.lit(0))
    return ranked.join(totals, by).select(*by, "prob", lower.alias("among_others"), higher.alias("among_responders"))


def challenger_significance(spark: SparkSession, base_dir: str, production: str = PRODUCTION_MODEL,
                            challenger: str = CHALLENGER_MODEL) -> DataFrame:
    """Per month: the challenger's AUC minus the production model's, with its 95 % confidence interval.

    Counts customers that both models scored, each once per month; one that
    responded in any of its rows is a responder. ``verdict`` names the better
    model only if the interval leaves out zero.
    """
    keys = ["p_codmes", "key_value"]
    customers = tables.customer_months(spark, base_dir).groupBy(*keys).agg(
        F.max(F.coalesce(F.col("target") == 1, F.lit(False))).alias("responder"))
    scores = tables.model_scores(spark, base_dir).where(F.col("model_id").isin(production, challenger))
    current = latest_scores(scores).where("prob is not null")
    both = current.groupBy(*keys).agg(F.max(F.when(F.col("model_id") == production, F.col("prob"))).alias("old"),
                                      F.max(F.when(F.col("model_id") == challenger, F.col("prob"))).alias("new"))
    rows = customers.join(both.where("old is not null and new is not null"), keys).persist()
    long = rows.select(*keys, "responder", F.explode(F.array(
        F.struct(F.lit(1.0).alias("sign"), F.col("new").alias("prob")),
        F.struct(F.lit(-1.0).alias("sign"), F.col("old").alias("prob")))).alias("s")).select(*keys, "responder", "s.*")
    placed = long.join(placements(long, ["p_codmes", "sign"]), ["p_codmes", "sign", "prob"])
    gain = placed.groupBy(*keys, "responder").agg(F.sum(F.col("sign") * F.when(
        F.col("responder"), F.col("among_others")).otherwise(F.col("among_responders"))).alias("gain"))
    a, b = F.when(F.col("responder"), F.col("gain")), F.when(~F.col("responder"), F.col("gain"))
    months = gain.groupBy("p_codmes").agg(
        F.count_if("responder").alias("responders"), F.count_if(~F.col("responder")).alias("others"),
        F.avg(a).alias("mean"), F.var_samp(a).alias("var_a"), F.var_samp(b).alias("var_b"))
    enough = (F.col("responders") >= 2) & (F.col("others") >= 2)
    difference = F.when(enough, F.col("mean"))
    error = F.when(enough, F.sqrt(F.col("var_a") / F.col("responders") + F.col("var_b") / F.col("others")))
    lower, upper = difference - CONFIDENCE * error, difference + CONFIDENCE * error
    verdict = F.when(lower > 0, "challenger").when(upper < 0, "production").otherwise("undecided")
    return months.select("p_codmes", "responders", "others", difference.alias("auc_difference"), error.alias("standard_error"),
                         lower.alias("lower"), upper.alias("upper"), verdict.alias("verdict")).orderBy("p_codmes")
