"""Pick the current row of each key from an append-only feed.

Built on ``max_by`` over a struct ordering key, which Spark aggregates
partially on the map side: a key delivered a million times ships one
candidate row per map task, not a million rows, so hot keys do not skew the
shuffle. Ties on the ordering key keep any of the tied rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.functions.expressions import nan_to_null

SCORE_KEYS = ("p_codmes", "key_value", "model_id")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the row with the greatest ``order``.

    ``order`` columns compare left to right (the first decides, the next
    breaks its ties). ``keep`` lists the non-key columns returned; by default
    all of them. Null keys form a group of their own.
    """
    keys = list(keys)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    ranked = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in keep])
    return (df.groupBy(*keys)
              .agg(F.max_by(row, ranked).alias("_latest"))
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in keep]))


def latest_scores(scores: DataFrame, model: str | None = None) -> DataFrame:
    """Current score per period, customer and model of a score feed.

    The latest ``scored_at`` wins, ties go to the larger ``score_id``. A NaN
    probability is returned as null, and a null latest score is not replaced
    by an older one.
    """
    if model is not None:
        # One model: period and customer are the whole key.
        scores = scores.where(F.col("model_id") == F.lit(model))
        latest = latest_per_key(scores, ["p_codmes", "key_value"], ["scored_at", "score_id"],
                                ["score_id", "prob", "scored_at"])
        latest = latest.withColumn("model_id", F.lit(model))
    else:
        latest = latest_per_key(scores, SCORE_KEYS, ["scored_at", "score_id"],
                                ["score_id", "prob", "scored_at"])
    return latest.select(*SCORE_KEYS, "score_id",
                         nan_to_null("prob").alias("prob"), "scored_at")


def attach_scores(customers: DataFrame, scores: DataFrame, model: str,
                  prob_col: str = "prob") -> DataFrame:
    """Every customer row with the model's current score of its period and key.

    A left join: rows without a score (or with a null period) get a null
    probability. Repeated customer rows each keep their copy. Both sides are
    shuffled for the join: Spark normalises the floating-point period in join
    keys, so the partitioning of the score aggregation doesn't serve it.
    """
    current = (latest_scores(scores, model)
               .select("p_codmes", "key_value", F.col("prob").alias(prob_col)))
    return customers.join(current, on=["p_codmes", "key_value"], how="left")


def scored_rows(customers: DataFrame, scores: DataFrame, model: str,
                columns: Sequence[str] = ("p_codmes", "key_value", "target")) -> DataFrame:
    """Customer rows that have a non-null current score of ``model``.

    Repeated customer rows count each time. Returns ``columns`` plus ``prob``.
    """
    current = (latest_scores(scores, model)
               .where(F.col("prob").isNotNull())
               .select("p_codmes", "key_value", "prob"))
    cust = customers.select(*dict.fromkeys(["p_codmes", "key_value", *columns]))
    return cust.join(current, on=["p_codmes", "key_value"], how="inner") \
               .select(*columns, "prob")
