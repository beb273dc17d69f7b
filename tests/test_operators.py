"""Splits, latest-row picks, recall curves, champion choice, parsing and exports."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from propensa.operators import splits
from propensa.operators.latest import latest_per_key, latest_scores
from propensa.operators.metrics import bin_histogram, psi_from_histogram, recall_at, score_deciles
from propensa.operators.splits import (fraction_split, stratified_fraction_split,
                                       stratified_folds)
from propensa.plans.history import leaderboard, select_champions
from propensa.plans.monitoring import _cumulative_recall
from propensa.plans.ranking import rank_rows


def _rows_with_copies():
    rows = [(i, f"k{i % 37}", i % 2) for i in range(400)]
    rows += [(999, "hot", 1)] * 300  # one row repeated many times
    return rows


@pytest.mark.parametrize("parts", [1, 7])
def test_fraction_split_exact_and_stable(spark, parts):
    df = spark.createDataFrame(_rows_with_copies(), "id long, k string, target long").repartition(parts)
    out = fraction_split(df, 0.30, 42, "_part")
    n = 700
    assert out.where("_part = 0").count() == math.ceil(0.3 * n)
    assert out.count() == n
    again = fraction_split(df.repartition(3, "k"), 0.30, 42, "_part")
    a = out.where("_part = 0").drop("_part")
    b = again.where("_part = 0").drop("_part")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stratified_split_quotas(spark):
    df = spark.createDataFrame(_rows_with_copies(), "id long, k string, target long")
    out = stratified_fraction_split(df, 0.15, 42, "target", "_part")
    n = 700
    m = math.ceil(0.15 * n)
    assert out.where("_part = 0").count() == m
    for t, c in ((0, 200), (1, 500)):
        got = out.where(f"_part = 0 and target = {t}").count()
        assert abs(got - m * c / n) < 1


def test_stratified_folds_balanced(spark):
    df = spark.createDataFrame(_rows_with_copies(), "id long, k string, target long")
    out = stratified_folds(df, 3, 42, "target", "fold")
    sizes = {}
    for r in out.groupBy("target", "fold").count().collect():
        sizes.setdefault(r["target"], []).append(r["count"])
    for counts in sizes.values():
        assert len(counts) == 3 and max(counts) - min(counts) <= 1


def test_latest_score_keeps_null_latest(spark):
    t0 = dt.datetime(2020, 1, 1)
    rows = [(1, 201912.0, "a", "m", 0.4, t0), (2, 201912.0, "a", "m", None, t0 + dt.timedelta(1)),
            (3, 201912.0, "b", "m", float("nan"), t0), (3, 201912.0, "b", "m", float("nan"), t0),
            (4, 201912.0, "c", "m", 0.1, t0), (5, 201912.0, "c", "m", 0.2, t0)]
    df = spark.createDataFrame(rows, "score_id long, p_codmes double, key_value string, "
                                     "model_id string, prob double, scored_at timestamp")
    got = {r["key_value"]: (r["score_id"], r["prob"]) for r in latest_scores(df).collect()}
    assert got == {"a": (2, None), "b": (3, None), "c": (5, 0.2)}


def test_latest_per_key_null_key_group(spark):
    df = spark.createDataFrame([(None, 1, "x"), (None, 2, "y"), (1.0, 1, "z")],
                               "p double, t long, v string")
    got = {r["p"]: r["v"] for r in latest_per_key(df, ["p"], ["t"]).collect()}
    assert got == {None: "y", 1.0: "z"}


def _per_decile(spark, positives):
    df = spark.createDataFrame([(float(s), 1 if s in positives else 0) for s in range(1, 11)],
                               "prob double, target long")
    dec = score_deciles(df)
    return dec.groupBy("decil").agg(F.count("*").alias("rows"),
                                    F.count_if(F.col("target") == 1).alias("positives"))


def test_recall_curves_both_directions(spark):
    per = _per_decile(spark, {9, 10})
    top = {r["decil"]: r["recall_acumulado"] for r in _cumulative_recall(per, True).collect()}
    bottom = {r["decil"]: r["recall_acumulado"] for r in _cumulative_recall(per, False).collect()}
    assert top[1] == 0.5 and all(top[d] == 1.0 for d in range(2, 11))
    assert bottom[1] == 1.0 and bottom[2] == 0.5 and all(bottom[d] == 0.0 for d in range(3, 11))


def test_recall_curve_without_positives(spark):
    per = _per_decile(spark, set())
    got = sorted((r["decil"], r["recall_acumulado"]) for r in _cumulative_recall(per, True).collect())
    assert got == [(d, 0.0) for d in range(1, 11)]


def test_recall_counts_threshold_itself(spark):
    df = spark.createDataFrame([(0.5, 1), (0.2, 0)], "prob double, target long")
    assert recall_at(df).collect()[0]["recall"] == 1.0


def test_psi_identical_sets_is_zero(spark):
    df = spark.createDataFrame([(i / 100,) for i in range(100)], "prob double")
    out = psi_from_histogram(bin_histogram(df, df, "prob")).collect()[0]
    assert out["psi_score"] == pytest.approx(0.0) and out["psi_flag"] == "OK"


def test_histogram_edges_go_up(spark):
    base = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "prob double")
    hist = bin_histogram(base, base, "prob", n_bins=2).collect()
    assert sorted((r["bin"], r["baseline_rows"]) for r in hist) == [(1, 1), (2, 2)]


def test_champion_choice(spark):
    # (family, auc_test, decay_percent): decay exactly 10 is not below the limit.
    cands = [("r", "xgb", 0.90, 10.0), ("r", "lgbm", 0.80, -1.0), ("r", "catb", 0.80, 2.0)]
    df = spark.createDataFrame(cands, "run_id string, family string, auc_test double, "
                                      "decay_percent double")
    board = df.withColumn("eligible", F.col("decay_percent") < 10)
    assert select_champions(board).collect()[0]["champion"] == "lgbm"
    only = board.where("family = 'xgb'")
    assert select_champions(only).collect()[0]["champion"] == "none"


def test_leaderboard_decay(spark):
    df = spark.createDataFrame([(0.0, 0.5), (0.8, None), (0.7, 0.75)],
                               "auc_train double, auc_test double")
    got = [(r["decay_percent"], r["eligible"]) for r in leaderboard(df).collect()]
    assert got[0] == (float("inf"), False) and got[1] == (None, False)
    assert got[2][0] < 0 and got[2][1] is True


def test_rank_ties_by_key(spark):
    df = spark.createDataFrame([("7", 0.5), ("3", 0.5), ("9", None), ("1", 0.9), ("1", 0.9)],
                               "key_value string, v double")
    out = rank_rows(df, [F.desc_nulls_last("v"), F.asc_nulls_first("key_value")])
    got = sorted((r["orden"], r["key_value"]) for r in out.collect())
    assert got == [(1, "1"), (2, "1"), (3, "3"), (4, "7"), (5, "9")]


def test_csv_scan_types_and_keys(spark, scratch):
    from propensa.sources.csv_scan import read_csv

    path = f"{scratch}/c.csv"
    with open(path, "w") as fh:
        fh.write("key_value,amount,flag,count,note\n00123456,1.5,True,3,a\n00000001,NA,False,,null\n")
    df = read_csv(spark, path)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {"key_value": "string", "amount": "double", "flag": "boolean",
                     "count": "bigint", "note": "string"}
    rows = df.orderBy("key_value").collect()
    assert rows[1]["key_value"] == "00123456" and rows[0]["amount"] is None
    assert rows[0]["note"] is None


def test_align_schemas(spark):
    from propensa.plans.preparation import align_schemas

    a = spark.createDataFrame([(1, None)], "a int, b int")
    b = spark.createDataFrame([(2, 3)], "b int, c int")
    x, y = align_schemas(a, b)
    assert x.columns == ["a", "b", "c"] and y.columns == ["a", "b", "c"]
    assert x.collect()[0] == (1, None, 0) and y.collect()[0] == (0, 2, 3)


def test_a_split_ranks_only_hashes_near_its_cuts(spark, monkeypatch):
    ranked, plain = [], splits.prefix_sums
    monkeypatch.setattr(splits, "prefix_sums", lambda df, *args: ranked.append(df.count()) or plain(df, *args))
    parts = splits.fraction_split(spark.range(20_000), 0.3, 42).groupBy("_part").count()
    assert {r["_part"]: r["count"] for r in parts.collect()} == {0: 6_000, 1: 14_000}
    assert max(ranked) < 200
