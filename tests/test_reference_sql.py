"""Each query with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from propensa.plans import features, feeds, history, monitoring, preparation, ranking, value_ranking

from .helpers import SQL_DIR, reference_rows, same_rows

QUERIES = {
    "quantile_edges": monitoring.quantile_edges,
    "score_histogram": monitoring.score_histogram,
    "psi": monitoring.psi,
    "roc_auc": monitoring.roc_auc,
    "recall_at_threshold": monitoring.recall_at_threshold,
    "score_deciles": monitoring.deciles,
    "positives_per_decile": monitoring.positives_per_decile,
    "recall_by_decile_top_down": monitoring.recall_by_decile_top_down,
    "recall_by_decile_bottom_up": monitoring.recall_by_decile_bottom_up,
    "label_rate_by_period": monitoring.label_rate_by_period,
    "tlv_score": ranking.tlv_score,
    "value_and_group": ranking.value_and_group,
    "execution_groups": ranking.execution_groups,
    "group_distribution": ranking.group_distribution,
    "group_summary": ranking.group_summary,
    "top_customers": ranking.top_customers,
    "run_timeline": history.run_timeline,
    "history_coverage": history.history_coverage,
    "latest_run_kpis": history.latest_run_kpis,
    "candidate_leaderboard": history.candidate_leaderboard,
    "champion_selection": history.champion_selection,
    "period_holdout": preparation.period_holdout,
    "score_feed_latest": feeds.score_feed_latest,
    "normalize_null_tokens": preparation.normalize_null_tokens,
    "impute_and_coerce": preparation.impute_and_coerce,
    "null_profile": preparation.null_profile,
    "score_coverage": monitoring.score_coverage,
    "model_quality_by_period": monitoring.model_quality_by_period,
    "champion_challenger_comparison": monitoring.champion_challenger_comparison,
    "champion_counts_by_family": history.champion_counts_by_family,
    "production_model_lookup": history.production_model_lookup,
    "psi_by_period": monitoring.psi_by_period,
    "feature_drift_psi": monitoring.feature_drift_psi,
    "lift_by_decile": monitoring.lift_by_decile,
    "calibration_by_decile": monitoring.calibration_by_decile,
    "tlv_rank_by_period": ranking.tlv_rank_by_period,
    "group_migration": ranking.group_migration,
    "null_profile_by_period": preparation.null_profile_by_period,
    "select_features": preparation.select_features,
    "run_history_dedup": history.run_history_dedup,
    "score_monitoring_report": monitoring.score_monitoring_report,
    "response_history": features.response_history,
    "value_ranking_check": value_ranking.value_ranking_check,
}

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    base = f"{data_root}/{scale}"
    actual = QUERIES[name](spark, base).collect()
    expected = reference_rows(base, name)
    ok, why = same_rows(actual, expected)
    assert ok, f"{name} at {scale}: {why}"


RANGE_PATH = ["quantile_edges", "psi", "roc_auc", "score_deciles", "value_and_group",
              "tlv_rank_by_period", "psi_by_period", "model_quality_by_period", "value_ranking_check"]
