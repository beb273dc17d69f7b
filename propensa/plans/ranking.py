"""Lifetime-value scoring, execution groups, campaign ranking and export.

The lifetime-value score of a customer row is
``prob x prob_value x ln(monto + 1) x freshness weight``. Execution groups
cut the held-out month's scores at fixed, unequal quantiles (group 1 holds
the best 5 %). The campaign export ranks every row 1..N by score.

Ranks are computed over distinct output rows with their multiplicity: the
sort keys are range-partitioned, prefix counts give each distinct row its
first rank, and repeated rows are expanded afterwards. No step sorts the
whole table in one task, and a customer row repeated many times is one row
until the final expansion.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensa.functions.expressions import (clean_measure, freshness_weight, period_label,
                                            tlv_score as tlv_expr, value_multiplier)
from propensa.operators.latest import attach_scores
from propensa.operators.ordered import (count_edges, edges_array, exact_quantiles,
                                        expand_counts, join_small, prefix_sums)
from propensa.session import scratch_path
from propensa.sources import delivery, sinks, tables

PRODUCTION_MODEL = "prop-gbt-v3"
HOLDOUT_PERIOD = 201912.0
EXPORT_TABLE = "EC_OMNICANAL"

# Upper quantile of each execution group, from group 10 (worst) to group 1
# (best); the lowest group also starts at quantile 0.
GROUP_QUANTILES = [0.0, 0.035, 0.087, 0.237, 0.393, 0.529, 0.664, 0.787, 0.862, 0.95, 1.0]
INNER_GROUP_QUANTILES = GROUP_QUANTILES[1:-1]


def score_rows(customers: DataFrame, scores: DataFrame, model: str = PRODUCTION_MODEL) -> DataFrame:
    """Attach the model's current score and compute the lifetime-value score.

    Adds ``prob``, ``prob_frescura``, cleaned ``prob_value`` (rounded, missing
    as 1e-6), cleaned ``monto`` (rounded, NaN as null) and ``puntuacion_tlv``.
    """
    return value_scores(attach_scores(customers, scores, model))


def value_scores(scored: DataFrame) -> DataFrame:
    """Clean the value multiplier and the amount of rows with a ``prob`` and add their lifetime-value score."""
    cleaned = scored.select(
        *[c for c in scored.columns if c not in ("prob_value", "monto")],
        value_multiplier("prob_value").alias("prob_value"),
        clean_measure("monto").alias("monto"),
        freshness_weight("grp_campecs06m").alias("prob_frescura"))
    return cleaned.withColumn("puntuacion_tlv", tlv_expr("prob", "prob_value", "monto",
                                                         "prob_frescura"))


def tlv_score(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL) -> DataFrame:
    """Lifetime-value score of every customer row with a period."""
    cm = tables.customer_months(spark, base_dir).where(F.col("p_codmes").isNotNull())
    scored = score_rows(cm.select("p_codmes", "key_value", "grp_campecs06m", "prob_value", "monto"),
                        tables.model_scores(spark, base_dir), model)
    return scored.select("p_codmes", "key_value", "prob", "prob_frescura", "prob_value",
                         "monto", "puntuacion_tlv")


def assign_groups(df: DataFrame, value: str = "puntuacion_tlv", by: Sequence[str] = (),
                  out: str = "grupo_ejec_tlv", **kw) -> DataFrame:
    """Execution group 1..10 from exact quantile cut points of ``value`` per group.

    The group is 10 minus the number of cut points strictly below the value,
    so equal values share a group and repeated cut points leave groups empty.
    Null values get a null group.
    """
    by = list(by)
    df = df.persist()  # read once for the cut points and once for the groups
    edges = edges_array(exact_quantiles(df, value, INNER_GROUP_QUANTILES, by, **kw), by)
    with_edges = join_small(df, edges, by, how="left")
    group = (F.lit(10) - count_edges(value, F.coalesce(F.col("edges"), F.array().cast("array<double>")),
                                     strict=True)).cast("int")
    return with_edges.select(*df.columns, group.alias(out))


def held_out_rows(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                  model: str = PRODUCTION_MODEL) -> DataFrame:
    cm = tables.customer_months(spark, base_dir).where(F.col("p_codmes") == F.lit(period))
    scored = score_rows(cm.select("p_codmes", "key_value", "grp_campecs06m", "prob_value", "monto"),
                        tables.model_scores(spark, base_dir), model)
    return scored.select("p_codmes", "key_value", "grp_campecs06m", "prob_value", "monto",
                         "prob", "prob_frescura", "puntuacion_tlv")


def value_and_group(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                    model: str = PRODUCTION_MODEL, output_path: str | None = None) -> DataFrame:
    """Held-out rows with score, value score and execution group.

    Also writes the scored table as comma-separated text with a header to
    ``output_path`` (a fresh folder under the checkpoint folder by default).
    """
    rows = assign_groups(held_out_rows(spark, base_dir, period, model))
    sinks.write_delimited(rows, output_path or scratch_path(spark, "scored_table"))
    return rows


SCORED_TABLE_SCHEMA = T.StructType([
    T.StructField("p_codmes", T.DoubleType()), T.StructField("key_value", T.StringType()),
    T.StructField("grp_campecs06m", T.StringType()), T.StructField("prob_value", T.DoubleType()),
    T.StructField("monto", T.DoubleType()), T.StructField("prob", T.DoubleType()),
    T.StructField("prob_frescura", T.DoubleType()), T.StructField("puntuacion_tlv", T.DoubleType()),
    T.StructField("grupo_ejec_tlv", T.IntegerType()),
])


def execution_groups(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                     model: str = PRODUCTION_MODEL) -> DataFrame:
    """The ten execution groups with their value cut points and row counts."""
    rows = assign_groups(held_out_rows(spark, base_dir, period, model)).persist()
    qs = exact_quantiles(rows, "puntuacion_tlv", GROUP_QUANTILES)
    edges = edges_array(qs)
    groups = edges.where(F.size("edges") == len(GROUP_QUANTILES)).select(
        F.explode(F.sequence(F.lit(1), F.lit(10))).alias("grupo_ejec_tlv"), "edges")
    counts = rows.where(F.col("grupo_ejec_tlv").isNotNull()).groupBy("grupo_ejec_tlv") \
        .agg(F.count(F.lit(1)).alias("rows"))
    out = groups.join(counts, on="grupo_ejec_tlv", how="left")
    g = F.col("grupo_ejec_tlv")
    return out.select(g.cast("int").alias("grupo_ejec_tlv"),
                      F.element_at("edges", (F.lit(11) - g).cast("int")).alias("lower_edge"),
                      F.element_at("edges", (F.lit(12) - g).cast("int")).alias("upper_edge"),
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows")).orderBy("grupo_ejec_tlv")


def group_distribution(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                       model: str = PRODUCTION_MODEL, scored_path: str | None = None) -> DataFrame:
    """Rows per execution group, read back from the written scored table."""
    path = scored_path or scratch_path(spark, "scored_table")
    value_and_group(spark, base_dir, period, model, output_path=path)
    table = sinks.read_delimited(spark, path, SCORED_TABLE_SCHEMA)
    return (table.where(F.col("grupo_ejec_tlv").isNotNull())
                 .groupBy("grupo_ejec_tlv").agg(F.count(F.lit(1)).alias("clientes"))
                 .orderBy("grupo_ejec_tlv"))


def group_summary(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                  model: str = PRODUCTION_MODEL) -> DataFrame:
    """Customers and mean probability, amount and value score per execution group."""
    from propensa.functions.expressions import round_half_even

    rows = assign_groups(held_out_rows(spark, base_dir, period, model))
    out = rows.where(F.col("grupo_ejec_tlv").isNotNull()).groupBy("grupo_ejec_tlv").agg(
        F.count("key_value").alias("clientes"),
        round_half_even(F.avg("prob")).alias("score_promedio"),
        round_half_even(F.avg("monto")).alias("monto_promedio"),
        round_half_even(F.avg("puntuacion_tlv")).alias("puntuacion_promedio"))
    return out.orderBy("grupo_ejec_tlv")


def top_customers(spark: SparkSession, base_dir: str, n: int = 20,
                  period: float = HOLDOUT_PERIOD, model: str = PRODUCTION_MODEL) -> DataFrame:
    """The n held-out rows with the highest value score (10 <= n <= 200).

    A top-n: each task keeps its best n rows and only those are merged.
    """
    if not 10 <= n <= 200:
        raise ValueError("n must lie between 10 and 200")
    rows = assign_groups(held_out_rows(spark, base_dir, period, model))
    order = [F.desc_nulls_last("puntuacion_tlv"), F.asc_nulls_first("key_value"),
             F.asc_nulls_first("prob"), F.asc_nulls_first("monto")]
    top = rows.select("key_value", "prob", "monto", "puntuacion_tlv", "grupo_ejec_tlv") \
        .orderBy(*order).limit(n)
    from pyspark.sql import Window
    # At most 200 rows remain, so one ordered window numbers them.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "key_value", "prob", "monto", "puntuacion_tlv", "grupo_ejec_tlv") \
        .orderBy("rank")


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "orden",
              by: Sequence[str] = (), **kw) -> DataFrame:
    """Number rows 1..N per group in ``order`` without gaps.

    Rows are collapsed to distinct rows with a count, the distinct rows are
    ranked by prefix counts (ties broken by every remaining column, so the
    order is total), and each distinct row is expanded back to its copies.
    Copies are identical, so their relative order does not matter.
    """
    by = list(by)
    cols = df.columns
    rest = [F.asc_nulls_first(c) for c in cols if c not in by]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    ranked = prefix_sums(counted, [*order, *rest], ["_copies"], by, **kw)
    expanded = expand_counts(ranked, "_copies")
    rank = (F.col("_copies_before") + F.col("_copy") + F.lit(1)).cast("long")
    return expanded.select(*cols, rank.alias(rank_col))


def export_rows(groups: DataFrame, period: float = HOLDOUT_PERIOD, table: str = EXPORT_TABLE,
                run_ts: datetime | None = None, **kw) -> DataFrame:
    """The ranked 12-column export of scored, grouped held-out rows."""
    stamp = (run_ts or datetime.now()).strftime("%Y-%m-%d %H:%M:%S")
    base = groups.select(
        F.lit(period).cast("double").alias("_p"),
        F.col("key_value").alias("coddoc"),
        F.col("puntuacion_tlv").alias("puntuacion"),
        F.col("grupo_ejec_tlv").alias("grupo_ejec"),
        F.col("prob").alias("score"),
        F.col("grp_campecs06m").alias("variable1"),
        F.col("prob_value").alias("variable2"),
        F.col("monto").alias("variable3"))
    ranked = rank_rows(base, [F.desc_nulls_last("puntuacion"), F.asc_nulls_first("coddoc")], **kw)
    return ranked.select(
        period_label("_p").alias("codmes"), F.lit("DNI").alias("tipdoc"), "coddoc",
        "puntuacion", F.lit(table).alias("modelo"), F.lit(stamp).alias("fec_replica"),
        "grupo_ejec", "score", "orden", "variable1", "variable2", "variable3")


EXPORT_SCHEMA = T.StructType([
    T.StructField("codmes", T.StringType()), T.StructField("tipdoc", T.StringType()),
    T.StructField("coddoc", T.StringType()), T.StructField("puntuacion", T.DoubleType()),
    T.StructField("modelo", T.StringType()), T.StructField("fec_replica", T.StringType()),
    T.StructField("grupo_ejec", T.IntegerType()), T.StructField("score", T.DoubleType()),
    T.StructField("orden", T.LongType()), T.StructField("variable1", T.StringType()),
    T.StructField("variable2", T.DoubleType()), T.StructField("variable3", T.DoubleType()),
])


def deliver_export(export: DataFrame, destinations: Sequence[str], table: str = EXPORT_TABLE,
                   period: float = HOLDOUT_PERIOD, record: str | None = None) -> list[str]:
    """Write the export, in rank order and pipe-delimited, to every destination.

    The export is sorted and checkpointed once so the copies are identical; each
    destination gets ``replica_<table>_<period>`` as a folder of ordered part
    files with a header. With a new folder ``record``, a delivery that stops
    midway can be finished with ``resume_delivery``.
    """
    fixed = export.orderBy("orden").checkpoint(eager=True)
    paths = [f"{dest.rstrip('/')}/replica_{table}_{int(period)}" for dest in destinations]
    if record:
        delivery.start_delivery(fixed, paths, record)
    for path in paths:
        sinks.write_delimited(fixed, path, sep="|")
    return paths


def resume_delivery(spark: SparkSession, record: str) -> DataFrame:
    """Finish a delivery of ``deliver_export`` from its record; complete destinations stay untouched."""
    return delivery.complete_delivery(spark, record, "orden", "puntuacion")


def replica_export(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                   model: str = PRODUCTION_MODEL, table: str = EXPORT_TABLE,
                   destinations: Sequence[str] | None = None,
                   run_ts: datetime | None = None) -> DataFrame:
    """Ranked, pipe-delimited campaign export delivered to three destinations.

    Without ``destinations`` three folders under the checkpoint folder are
    used. Returns the export rows read back from the first destination.
    """
    from propensa.session import checkpoint_dir

    checkpoint_dir(spark)
    groups = assign_groups(held_out_rows(spark, base_dir, period, model))
    export = export_rows(groups, period, table, run_ts)
    if destinations is None:
        root = scratch_path(spark, "replica")
        destinations = [f"{root}/s3", f"{root}/athena", f"{root}/onpremise"]
    paths = deliver_export(export, destinations, table, period)
    return sinks.read_delimited(spark, paths[0], EXPORT_SCHEMA, sep="|")


def tlv_rank_by_period(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL) -> DataFrame:
    """Execution group and rank of every customer row within its own month."""
    rows = tlv_score(spark, base_dir, model).select("p_codmes", "key_value", "puntuacion_tlv")
    grouped = assign_groups(rows, by=["p_codmes"])
    ranked = rank_rows(grouped, [F.desc_nulls_last("puntuacion_tlv"), F.asc_nulls_first("key_value")],
                       by=["p_codmes"])
    return ranked.select("p_codmes", "orden", "key_value", "puntuacion_tlv", "grupo_ejec_tlv")


def group_migration(spark: SparkSession, base_dir: str, from_period: float = 201911.0,
                    to_period: float = 201912.0, model: str = PRODUCTION_MODEL) -> DataFrame:
    """Customers moving between execution groups from one month to the next."""
    rows = tlv_score(spark, base_dir, model).where(F.col("p_codmes").isin(from_period, to_period)) \
        .select("p_codmes", "key_value", "puntuacion_tlv")
    grouped = assign_groups(rows, by=["p_codmes"])
    best = (grouped.where(F.col("grupo_ejec_tlv").isNotNull())
            .groupBy("p_codmes", "key_value").agg(F.min("grupo_ejec_tlv").alias("g")))
    before = best.where(F.col("p_codmes") == from_period).select("key_value", F.col("g").alias("from_group"))
    after = best.where(F.col("p_codmes") == to_period).select("key_value", F.col("g").alias("to_group"))
    return (before.join(after, on="key_value")
            .groupBy("from_group", "to_group").agg(F.count_distinct("key_value").alias("customers"))
            .orderBy("from_group", "to_group"))


def export_reconciliation(spark: SparkSession, base_dir: str, period: float = HOLDOUT_PERIOD,
                          model: str = PRODUCTION_MODEL,
                          destinations: Sequence[str] | None = None) -> DataFrame:
    """Check the delivered export copies against the scored held-out rows.

    Delivers the export, reads every destination back and compares, per
    execution group, the row count, the value-score total and the rank range
    with the scored table. ``matches`` is true when every copy agrees.
    """
    rows = assign_groups(held_out_rows(spark, base_dir, period, model)).persist()
    export = export_rows(rows, period)
    if destinations is None:
        root = scratch_path(spark, "replica")
        destinations = [f"{root}/s3", f"{root}/athena", f"{root}/onpremise"]
    paths = deliver_export(export, destinations, EXPORT_TABLE, period)
    expected = rows.groupBy(F.col("grupo_ejec_tlv").alias("grupo_ejec")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("puntuacion_tlv").alias("_total"))
    copies = None
    for i, path in enumerate(paths):
        back = sinks.read_delimited(spark, path, EXPORT_SCHEMA, sep="|").groupBy("grupo_ejec").agg(
            F.count(F.lit(1)).alias(f"_rows{i}"), F.sum("puntuacion").alias(f"_total{i}"),
            F.min("orden").alias(f"_first{i}"), F.max("orden").alias(f"_last{i}"))
        copies = back if copies is None else copies.join(
            back, copies["grupo_ejec"].eqNullSafe(back["grupo_ejec"]), "full").select(
            F.coalesce(copies["grupo_ejec"], back["grupo_ejec"]).alias("grupo_ejec"),
            *[c for c in copies.columns if c != "grupo_ejec"],
            *[c for c in back.columns if c != "grupo_ejec"])
    both = expected.join(copies, expected["grupo_ejec"].eqNullSafe(copies["grupo_ejec"]), "full")
    n = len(paths)

    def close(a, b):
        return (a.isNull() & b.isNull()) | (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.lit(1.0)))

    ok = F.lit(True)
    for i in range(n):
        ok = ok & F.coalesce(F.col("rows") == F.col(f"_rows{i}"), F.lit(False)) \
            & close(F.col("_total"), F.col(f"_total{i}")) \
            & F.coalesce(F.col("_first0") == F.col(f"_first{i}"), F.lit(False)) \
            & F.coalesce(F.col("_last0") == F.col(f"_last{i}"), F.lit(False))
    return both.select(F.coalesce(expected["grupo_ejec"], copies["grupo_ejec"]).alias("grupo_ejec"),
                       F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                       F.col("_total").alias("puntuacion_total"),
                       F.col("_first0").alias("first_orden"), F.col("_last0").alias("last_orden"),
                       F.lit(n).alias("copies"), ok.alias("matches")).orderBy("grupo_ejec")


def campaign_budget_cut(spark: SparkSession, base_dir: str, budget_share: float = 0.30,
                        period: float = HOLDOUT_PERIOD, model: str = PRODUCTION_MODEL) -> DataFrame:
    """Which execution groups fit a contact budget, best group first.

    Per group: rows, expected responders (sum of scores), observed
    responders, and the running totals from group 1 down. ``in_budget`` is
    true for the groups whose running row count stays within
    ``budget_share`` of the month's scored rows.
    """
    from pyspark.sql import Window

    cm = tables.customer_months(spark, base_dir).where(F.col("p_codmes") == F.lit(period))
    scored = score_rows(cm.select("p_codmes", "key_value", "grp_campecs06m", "prob_value",
                                  "monto", "target"), tables.model_scores(spark, base_dir), model)
    rows = assign_groups(scored.select("key_value", "prob", "target", "puntuacion_tlv"))
    per = rows.where(F.col("grupo_ejec_tlv").isNotNull()).groupBy("grupo_ejec_tlv").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("prob").alias("expected_responders"),
        F.count_if(F.col("target") == 1).alias("responders"))
    # At most ten group rows remain, so one ordered window is cheap.
    w = Window.orderBy("grupo_ejec_tlv").rowsBetween(Window.unboundedPreceding, 0)
    total = per.agg(F.sum("rows").alias("_n"))
    out = join_small(per, total, []).select(
        "grupo_ejec_tlv", "rows", "expected_responders", "responders",
        F.sum("rows").over(w).alias("cumulative_rows"),
        F.sum("expected_responders").over(w).alias("cumulative_expected"),
        F.sum("responders").over(w).alias("cumulative_responders"),
        (F.sum("rows").over(w) <= F.lit(budget_share) * F.col("_n")).alias("in_budget"))
    return out.orderBy("grupo_ejec_tlv")
