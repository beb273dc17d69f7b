"""Laws of the queries whose output is open, checked on the real tables.

Splits must have exact sizes, approximate statistics must stay within
their stated error of the exact ones, and current-row tables must be
unique on their keys.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from propensa.plans import (approximate, feeds, history, monitoring, preparation,
                            ranking)
from propensa.sources import tables

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def base(request, data_root):
    return f"{data_root}/{request.param}"


def _modelling_count(spark, base):
    cm = tables.customer_months(spark, base)
    return cm.where(~F.col("p_codmes").eqNullSafe(F.lit(201912.0))).count()


def test_train_test_split_sizes(spark, base):
    n = _modelling_count(spark, base)
    out = preparation.train_test_split(spark, base)
    assert out.count() == n
    assert out.where("split = 'test'").count() == math.ceil(0.3 * n)


def test_stratified_holdout_quotas(spark, base):
    out = preparation.stratified_holdout(spark, base)
    n = out.count()
    m = math.ceil(0.15 * n)
    assert out.where("part = 'es'").count() == m
    for r in out.groupBy("target").agg(F.count("*").alias("c"),
                                       F.count_if(F.col("part") == "es").alias("es")).collect():
        assert abs(r["es"] - m * r["c"] / n) < 1


def test_folds_balanced(spark, base):
    out = preparation.stratified_folds(spark, base)
    for r in out.groupBy("target").agg(F.collect_list("fold").alias("f")).collect():
        sizes = [r["f"].count(k) for k in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_prepare_splits_and_features(spark, base):
    out = preparation.prepare_training_data(spark, base)
    n_val = out.where("split = 'validation'").count()
    cm = tables.customer_months(spark, base)
    assert n_val == cm.where(F.col("p_codmes") == 201912.0).count()
    assert out.where("split = 'test'").count() == math.ceil(0.3 * _modelling_count(spark, base))
    feats = [r["feature"] for r in preparation.select_features(spark, base).collect()]
    keys = out.select(F.map_keys("features").alias("k")).first()["k"]
    assert sorted(keys) == sorted(feats)


def test_approx_quantile_edges_rank_bound(spark, base):
    rows = monitoring.scored(spark, base).where(F.col("p_codmes") != 201912.0).select("prob")
    values = sorted(r[0] for r in rows.collect())
    n = len(values)
    import bisect
    for r in approximate.approx_quantile_edges(spark, base).collect():
        below = bisect.bisect_left(values, r["edge"])
        at_or_below = bisect.bisect_right(values, r["edge"])
        assert r["edge"] in values
        assert below <= (r["q"] + 0.001) * n and at_or_below >= (r["q"] - 0.001) * n


def test_approx_psi_close(spark, base):
    exact = monitoring.psi(spark, base).first()["psi_score"]
    approx = approximate.approx_psi(spark, base).first()["psi_score"]
    assert abs(approx - exact) <= max(0.01, 0.1 * abs(exact))


def test_approx_auc_close(spark, base):
    exact = monitoring.roc_auc(spark, base).first()
    approx = approximate.approx_auc(spark, base).first()
    assert approx["rows"] == exact["rows"] and approx["positives"] == exact["positives"]
    assert abs(approx["auc"] - exact["auc"]) <= 0.005


def test_approx_distinct_customers(spark, base):
    exact = {r["p_codmes"]: r["n"] for r in tables.customer_months(spark, base)
             .groupBy("p_codmes").agg(F.count_distinct("key_value").alias("n")).collect()}
    for r in approximate.approx_distinct_customers(spark, base).collect():
        assert abs(r["customers"] - exact[r["p_codmes"]]) <= 0.05 * exact[r["p_codmes"]]
        assert r["customers"] <= r["rows"]


def test_approx_groups_only_move_near_cuts(spark, base):
    exact = ranking.value_and_group(spark, base).select("key_value", "puntuacion_tlv",
                                                       F.col("grupo_ejec_tlv").alias("g"))
    approx = approximate.approx_execution_groups(spark, base).select(
        "key_value", "puntuacion_tlv", F.col("grupo_ejec_tlv").alias("a"))
    values = sorted(r[0] for r in exact.where("puntuacion_tlv is not null")
                    .select("puntuacion_tlv").collect())
    n = len(values)
    import bisect
    cuts = ranking.INNER_GROUP_QUANTILES
    pairs = exact.join(approx, ["key_value", "puntuacion_tlv"]).distinct().collect()
    for r in pairs:
        if r["g"] == r["a"]:
            continue
        assert abs(r["g"] - r["a"]) == 1
        below = bisect.bisect_left(values, r["puntuacion_tlv"])
        assert any(abs(below - q * n) <= 0.001 * n + 1 for q in cuts)


def test_current_tables_unique(spark, base, scratch):
    scores = feeds.score_feed_latest(spark, base, table_root=f"{scratch}/scores")
    assert scores.count() == scores.select("p_codmes", "key_value", "model_id").distinct().count()
    again = feeds.score_feed_latest(spark, base, table_root=f"{scratch}/scores")
    assert again.exceptAll(scores).count() == 0
    cust = feeds.customer_months_dedup(spark, base, table_root=f"{scratch}/cm")
    keys = cust.select("p_codmes", "key_value")
    assert cust.count() == keys.distinct().count()
    runs = history.run_history_dedup(spark, base, output_path=f"{scratch}/rh")
    assert runs.count() == tables.run_history(spark, base).select("run_id").distinct().count()


def test_gain_chart_ends_at_one(spark, base):
    rows = monitoring.gain_by_decile(spark, base).collect()
    assert rows[-1]["contact_share"] == pytest.approx(1.0)
    assert rows[-1]["responder_share"] == pytest.approx(1.0)
    shares = [r["responder_share"] for r in rows]
    assert shares == sorted(shares)


def test_segment_drift_covers_all_rows(spark, base):
    seg = monitoring.segment_drift_psi(spark, base).collect()
    whole = monitoring.psi(spark, base).first()
    assert sum(r["baseline_rows"] for r in seg) == whole["baseline_rows"]
    assert sum(r["current_rows"] for r in seg) == whole["current_rows"]
    assert all(r["psi_score"] is None or r["psi_score"] >= 0 for r in seg)


def test_export_copies_reconcile(spark, base, scratch):
    out = ranking.export_reconciliation(
        spark, base, destinations=[f"{scratch}/a", f"{scratch}/b", f"{scratch}/c"]).collect()
    assert all(r["matches"] for r in out)
    assert sum(r["rows"] for r in out) == ranking.value_and_group(
        spark, base, output_path=f"{scratch}/scored").count()


def test_budget_cut_running_totals(spark, base):
    rows = ranking.campaign_budget_cut(spark, base).collect()
    assert [r["grupo_ejec_tlv"] for r in rows] == sorted(r["grupo_ejec_tlv"] for r in rows)
    running = 0
    for r in rows:
        running += r["rows"]
        assert r["cumulative_rows"] == running
    flags = [r["in_budget"] for r in rows]
    assert flags == sorted(flags, reverse=True)


def test_score_stability_pairs_consecutive_months(spark, base):
    from propensa.operators.latest import latest_scores

    cur = {(r["p_codmes"], r["key_value"]): r["prob"]
           for r in latest_scores(tables.model_scores(spark, base), "prop-gbt-v3").collect()
           if r["prob"] is not None}

    def prev(p):
        p = int(p)
        return float((p // 100 - 1) * 100 + 12 if p % 100 == 1 else p - 1)

    expected = {(p, k): (cur[(prev(p), k)], v) for (p, k), v in cur.items() if (prev(p), k) in cur}
    got = {(r["p_codmes"], r["key_value"]): (r["previous_prob"], r["prob"])
           for r in monitoring.score_stability_by_customer(spark, base).collect()}
    assert got == expected
