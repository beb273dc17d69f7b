"""Run history, candidate models and the model registry.

The run history is append-only and a retried append can write a run twice;
every job here counts a run once. Maps and arrays are carried through
``max_by`` (they cannot be grouping keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.expressions import decay_percent, nan_to_null, psi_flag
from propensa.operators.latest import latest_per_key
from propensa.session import scratch_path
from propensa.sources import sinks, snapshots, tables

DEFAULT_EXPERIMENT = "propension_tarjeta"
DECAY_LIMIT_PCT = 10.0
# Preference among candidates with equal test AUC: first listed wins.
FAMILY_ORDER = ["xgb", "lgbm", "catb"]
RUN_COLUMNS = ["run_id", "experiment", "start_time", "end_time", "status",
               "params", "metrics", "tags", "artifacts"]


def distinct_runs(history: DataFrame) -> DataFrame:
    """One row per run_id (rows sharing a run_id are copies)."""
    return latest_per_key(history, ["run_id"], ["start_time"],
                          [c for c in RUN_COLUMNS if c != "run_id"]).select(*RUN_COLUMNS)


def run_history_dedup(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Compact the history to one row per run, committed as a new version partitioned by experiment."""
    runs = distinct_runs(tables.run_history(spark, base_dir))
    root = output_path or scratch_path(spark, "run_history")
    # A new committed version: readers of the history never see a half-written one.
    path = snapshots.write_version(runs, root, partition_by=["experiment"])
    return spark.read.parquet(path).select(*RUN_COLUMNS)


def _metric(key: str) -> F.Column:
    return nan_to_null(F.try_element_at(F.col("metrics"), F.lit(key)))


def run_timeline(spark: SparkSession, base_dir: str,
                 experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Runs of one experiment with champion, test and validation AUC, PSI and decay."""
    runs = distinct_runs(tables.run_history(spark, base_dir)
                         .where(F.col("experiment") == F.lit(experiment)))
    return runs.select(
        F.substring("run_id", 1, 8).alias("run_id"), "start_time",
        F.try_element_at(F.col("params"), F.lit("validation_codmes")).alias("validation_codmes"),
        F.try_element_at(F.col("tags"), F.lit("champion")).alias("champion"),
        _metric("champion_auc_test").alias("auc_test"),
        _metric("val_auc").alias("auc_val"),
        _metric("val_psi").alias("psi"),
        _metric("champion_decay_pct").alias("decay_pct")).orderBy("start_time", "run_id")


def latest_run_kpis(spark: SparkSession, base_dir: str,
                    experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Headline figures of the experiment's latest run, all from that one row."""
    runs = tables.run_history(spark, base_dir).where(F.col("experiment") == F.lit(experiment))
    latest = runs.agg(F.max_by(F.struct(*RUN_COLUMNS),
                               F.struct("start_time", "run_id")).alias("r")) \
        .where(F.col("r").isNotNull()).select("r.*")
    psi = _metric("val_psi")
    return latest.select(
        "run_id", "start_time",
        F.coalesce(F.try_element_at(F.col("tags"), F.lit("champion")), F.lit("n/a")).alias("champion"),
        psi.alias("psi"), psi_flag(psi).alias("psi_flag"),
        _metric("val_auc").alias("auc_val"),
        _metric("val_recall_0.5").alias("recall_at_0_5"))


def history_coverage(spark: SparkSession, base_dir: str,
                     experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """How many runs an experiment has and which trend metrics any run recorded."""
    runs = tables.run_history(spark, base_dir).where(F.col("experiment") == F.lit(experiment))

    def has(key):
        return F.coalesce(F.max(_metric(key).isNotNull()), F.lit(False))

    return runs.agg(F.count_distinct("run_id").alias("runs"),
                    has("champion_auc_test").alias("has_auc_test"),
                    has("val_auc").alias("has_auc_val"),
                    has("val_psi").alias("has_psi"))


def leaderboard(candidates: DataFrame, decay_limit: float = DECAY_LIMIT_PCT) -> DataFrame:
    """Add ``decay_percent`` and ``eligible`` (decay strictly below the limit)."""
    decay = decay_percent("auc_train", "auc_test")
    return candidates.withColumn("decay_percent", decay).withColumn(
        "eligible", F.coalesce(F.col("decay_percent") < F.lit(decay_limit), F.lit(False)))


def candidate_leaderboard(spark: SparkSession, base_dir: str,
                          decay_limit: float = DECAY_LIMIT_PCT) -> DataFrame:
    """Generalisation decay of every fitted candidate and its eligibility."""
    board = leaderboard(tables.candidate_models(spark, base_dir), decay_limit)
    return board.select("candidate_id", "run_id", "family", "auc_train", "auc_test", "cv_auc",
                        "best_iteration", "decay_percent", "eligible").orderBy("candidate_id")


def family_rank(family: str = "family") -> F.Column:
    expr = None
    for i, name in enumerate(FAMILY_ORDER):
        expr = F.when(F.col(family) == name, F.lit(i)) if expr is None \
            else expr.when(F.col(family) == name, F.lit(i))
    return expr.otherwise(F.lit(len(FAMILY_ORDER)))


def select_champions(board: DataFrame, by: str = "run_id") -> DataFrame:
    """Per group: the eligible candidate with the highest test AUC, or 'none'.

    Ties on test AUC go to the family listed first in ``FAMILY_ORDER``.
    """
    ok = F.col("eligible") & F.col("auc_test").isNotNull()
    rank_key = F.when(ok, F.struct(F.col("auc_test"), (-family_rank()).alias("_pref")))
    picked = board.groupBy(by).agg(
        F.max_by(F.struct("family", "auc_test", "decay_percent"), rank_key).alias("_c"),
        F.max(ok).alias("_any"))
    has = F.coalesce(F.col("_any"), F.lit(False))
    return picked.select(
        by,
        F.when(has, F.col("_c.family")).otherwise(F.lit("none")).alias("champion"),
        F.when(has, F.col("_c.auc_test")).alias("champion_auc_test"),
        F.when(has, F.col("_c.decay_percent")).alias("champion_decay_pct"))


def champion_selection(spark: SparkSession, base_dir: str,
                       decay_limit: float = DECAY_LIMIT_PCT) -> DataFrame:
    """Each run's champion: highest test AUC with decay below the limit, or none."""
    board = leaderboard(tables.candidate_models(spark, base_dir), decay_limit)
    return select_champions(board).orderBy("run_id")


def champion_counts_by_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each family (or none) won a run's champion selection."""
    return (champion_selection(spark, base_dir).groupBy("champion")
            .agg(F.count(F.lit(1)).alias("runs")).orderBy("champion"))


def production_model_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each registered model with its training run and what it has scored."""
    registry = tables.model_registry(spark, base_dir)
    runs = distinct_runs(tables.run_history(spark, base_dir)).select(
        "run_id", "experiment", F.col("start_time").alias("run_start"),
        F.try_element_at(F.col("tags"), F.lit("champion")).alias("run_champion"))
    scores = tables.model_scores(spark, base_dir)
    # Two partial aggregations instead of several distinct counts at once.
    keys = scores.groupBy("model_id", "p_codmes", "key_value").agg(
        F.max("scored_at").alias("_last"))
    periods = keys.groupBy("model_id", "p_codmes").agg(
        F.count(F.lit(1)).alias("_keys"), F.max("_last").alias("_last"))
    usage = periods.groupBy("model_id").agg(
        F.count("p_codmes").alias("scored_periods"),
        F.sum("_keys").alias("scored_keys"),
        F.max("_last").alias("last_scored_at"))
    out = (registry.join(runs, on="run_id", how="left")
                   .join(usage, on="model_id", how="left"))
    return out.select("model_id", "stage", "family", "version", "experiment", "run_start",
                      "run_champion",
                      F.coalesce("scored_periods", F.lit(0)).cast("long").alias("scored_periods"),
                      F.coalesce("scored_keys", F.lit(0)).cast("long").alias("scored_keys"),
                      "last_scored_at").orderBy("model_id")


def record_run(spark: SparkSession, history_path: str, run_id: str, experiment: str,
               start_time, end_time, status: str, params: dict, metrics: dict,
               tags: dict, artifacts: list[str]) -> DataFrame:
    """Append one run row to the history table and return it."""
    row = spark.createDataFrame(
        [(run_id, experiment, start_time, end_time, status,
          {k: str(v) for k, v in params.items()},
          {k: (None if v is None else float(v)) for k, v in metrics.items()},
          {k: str(v) for k, v in tags.items()}, list(artifacts))],
        sinks.RUN_HISTORY_SCHEMA)
    sinks.append_run_history(row, history_path)
    return row
