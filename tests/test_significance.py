"""Model comparison, customer folds and past rankings against plain versions."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensa.operators.latest import latest_scores
from propensa.plans import corrections, preparation, ranking, significance
from propensa.sources import tables

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_significance_equals_comparing_all_pairs(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    scores = latest_scores(tables.model_scores(spark, base)).toPandas().dropna(subset=["prob"])
    wide = scores.pivot(index=["p_codmes", "key_value"], columns="model_id", values="prob")[["prop-gbt-v3", "prop-gbt-v4"]].dropna()
    customers = tables.customer_months(spark, base).toPandas()
    hit = customers.assign(hit=customers["target"] == 1).groupby(["p_codmes", "key_value"])["hit"].max()
    rows = wide.join(hit, how="inner").reset_index()
    got = {r["p_codmes"]: r for r in significance.challenger_significance(spark, base).collect()}
    assert set(got) == set(rows["p_codmes"])
    for month, own in rows.groupby("p_codmes"):
        wins = []
        for model in ("prop-gbt-v4", "prop-gbt-v3"):
            p, n = own.loc[own["hit"], model].to_numpy(), own.loc[~own["hit"], model].to_numpy()
            wins.append((p[:, None] > n) + 0.5 * (p[:, None] == n))
        gain, r = wins[0] - wins[1], got[month]
        assert (r["responders"], r["others"]) == gain.shape
        if min(gain.shape) < 2:
            assert r["auc_difference"] is None and r["verdict"] == "undecided"
            continue
        error = np.sqrt(gain.mean(1).var(ddof=1) / gain.shape[0] + gain.mean(0).var(ddof=1) / gain.shape[1])
        assert np.allclose([r["auc_difference"], r["standard_error"]], [gain.mean(), error])
        low, high = gain.mean() - 1.96 * error, gain.mean() + 1.96 * error
        assert r["verdict"] == ("challenger" if low > 0 else "production" if high < 0 else "undecided")


@pytest.mark.parametrize("scale", [*SCALES, "sf0.01"])
def test_folds_keep_customers_together_and_labels_balanced(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    folded = preparation.customer_folds(spark, base)
    rows = folded.toPandas()
    source = preparation.modelling_rows(tables.customer_months(spark, base)).select(*folded.columns[:-1])
    assert folded.drop("fold").exceptAll(source).isEmpty() and len(rows) == source.count()
    assert rows.groupby("key_value")["fold"].nunique().max() == 1
    most = rows.groupby("key_value").size().max()
    for _, own in rows.groupby(rows["target"] == 1):
        assert all(abs((own["fold"] == f).sum() - len(own) / 3) <= 2 * most for f in range(3))


@pytest.mark.parametrize("scale", SCALES)
def test_past_ranking_ignores_what_came_later(spark, data_root, scratch, scale):
    base, moment = f"{data_root}/{scale}", datetime(2020, 1, 10, tzinfo=timezone.utc)
    tables.customer_months(spark, base).where(F.col("fec_carga") <= F.lit(moment)).write.parquet(f"{scratch}/customer_months.parquet")
    tables.model_scores(spark, base).where(F.col("scored_at") <= F.lit(moment)).write.parquet(f"{scratch}/model_scores.parquet")

    def best(folder):
        rows = ranking.tlv_rank_by_period(spark, folder).where("p_codmes = 201912")
        picked = rows.groupBy("key_value").agg(F.min(F.struct("orden", "grupo_ejec_tlv")).alias("r")).collect()
        return {r["key_value"]: (r["r"]["grupo_ejec_tlv"], r["r"]["orden"]) for r in picked}

    then, now = best(scratch), best(base)
    rows = corrections.ranking_as_of(spark, base, moment=moment).collect()
    assert {r["key_value"]: (r["group_now"], r["orden_now"]) for r in rows} == now
    assert {r["key_value"]: (r["group_then"], r["orden_then"]) for r in rows if r["orden_then"]} == then
    assert all(r["late_row"] for r in rows if r["orden_then"] is None)
