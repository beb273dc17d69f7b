"""Exact order statistics: both execution paths against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensa.operators.metrics import auc_by_group, score_deciles
from propensa.operators.ordered import bracketed_quantiles, exact_quantiles, expand_counts, prefix_sums


def _values(n, seed, ties=True):
    rng = random.Random(seed)
    vals = [round(rng.random(), 2 if ties else 9) for _ in range(n)]
    vals += [None, None]
    return vals


@pytest.mark.parametrize("single", [None, 0])
def test_quantiles_match_numpy(spark, single):
    vals = _values(500, 1)
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    qs = [0.0, 0.035, 0.1, 0.5, 0.862, 0.95, 1.0]
    got = {r["q"]: r["edge"] for r in
           exact_quantiles(df, "v", qs, single_task_rows=single, rows_per_range=37).collect()}
    ref = np.quantile(np.array([v for v in vals if v is not None]), qs)
    for q, e in zip(qs, ref):
        assert got[q] == pytest.approx(e, rel=1e-12, abs=1e-12)


def test_quantiles_small_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,), (None,)], "v double")
    got = {r["q"]: r["edge"] for r in exact_quantiles(df, "v", [0.5, 0.035]).collect()}
    assert got[0.5] == pytest.approx(3.0)
    assert got[0.035] == pytest.approx(1.105)


def test_grouped_quantiles_both_paths_agree(spark):
    rng = random.Random(7)
    rows = [(g, round(rng.gauss(g, 1), 3)) for g in range(4) for _ in range(200)]
    df = spark.createDataFrame(rows, "g int, v double")
    a = exact_quantiles(df, "v", [0.1, 0.5, 0.9], by=["g"]).collect()
    b = exact_quantiles(df, "v", [0.1, 0.5, 0.9], by=["g"], single_task_rows=0,
                        rows_per_range=50).collect()

    def key(r):
        return r["g"], r["q"]

    assert sorted(a, key=key) == sorted(b, key=key)


def test_prefix_sums_with_null_groups(spark):
    rows = [(None, 1.0, 2), (None, 2.0, 3), (1, 1.0, 5), (1, 3.0, 1)]
    df = spark.createDataFrame(rows, "g int, v double, w long")
    for single in (None, 0):
        out = {(r["g"], r["v"]): r["w_before"] for r in
               prefix_sums(df, [F.col("v").asc()], ["w"], ["g"], single_task_rows=single,
                           rows_per_range=1).collect()}
        assert out == {(None, 1.0): 0, (None, 2.0): 2, (1, 1.0): 0, (1, 3.0): 5}


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("single", [None, 0])
def test_auc_matches_brute_force(spark, single):
    rng = random.Random(3)
    scores = [round(rng.random(), 1) for _ in range(300)]
    labels = [1 if rng.random() < s else 0 for s in scores]
    df = spark.createDataFrame(list(zip(scores, labels)), "prob double, target long")
    got = auc_by_group(df, single_task_rows=single, rows_per_range=3).collect()[0]["auc"]
    assert got == pytest.approx(_brute_auc(scores, labels), abs=1e-12)
    # A strictly increasing transformation leaves AUC unchanged.
    moved = df.withColumn("prob", F.exp(F.col("prob") * 3))
    assert auc_by_group(moved).collect()[0]["auc"] == pytest.approx(got, abs=1e-12)


def test_auc_ties_and_one_class(spark):
    tied = spark.createDataFrame([(0.3, 1), (0.3, 0), (0.3, 1)], "prob double, target long")
    assert auc_by_group(tied).collect()[0]["auc"] == pytest.approx(0.5)
    one = spark.createDataFrame([(0.3, 1), (0.4, 1)], "prob double, target long")
    assert auc_by_group(one).collect()[0]["auc"] is None


def test_deciles_equal_scores_share(spark):
    df = spark.createDataFrame([(0.5,)] * 20 + [(0.9,)], "prob double")
    out = {r["prob"]: r["decil"] for r in score_deciles(df).collect()}
    assert out[0.5] == 10
    assert out[0.9] == 9 or out[0.9] < 10


def test_expand_counts_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 2500), ("b", 1)], "k string, c long")
    out = expand_counts(df, "c", chunk=1000)
    counts = {r["k"]: r["n"] for r in out.groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 2500, "b": 1}
    idx = sorted(r["_copy"] for r in out.where("k = 'a'").select("_copy").collect())
    assert idx == list(range(2500))


def test_rank_rows_range_path_with_hot_copies(spark, monkeypatch):
    from propensa.operators import ordered
    from propensa.plans.ranking import rank_rows

    monkeypatch.setattr(ordered, "SINGLE_TASK_ROWS", 0)
    monkeypatch.setattr(ordered, "ROWS_PER_RANGE", 5)
    rows = [(f"k{i:03d}", float(i % 7) if i % 5 else None) for i in range(60)]
    rows += [("hot", 3.0)] * 250  # one row repeated many times
    df = spark.createDataFrame(rows, "key_value string, v double")
    out = rank_rows(df, [F.desc_nulls_last("v"), F.asc_nulls_first("key_value")]).collect()
    ranks = sorted(r["orden"] for r in out)
    assert ranks == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    got = [(r["key_value"], r["v"]) for r in sorted(out, key=lambda r: r["orden"])]
    assert got == expected


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_bracketed_quantiles_equal_exact_ones(spark, accuracy):
    rng = random.Random(5)
    rows = [(g, rng.gauss(0, 1)) for g in ("a", "b", None) for _ in range(3000)]
    rows += [("ties", float(i % 3)) for i in range(500)] + [("one", 4.0), ("none", None), ("odd", float("nan")), ("odd", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    qs = [0.0, 0.035, 0.5, 0.9, 1.0]
    for by in (["g"], []):
        exact, quick = (sorted(map(repr, f(df, "v", qs, by, **kw).collect()))
                        for f, kw in ((exact_quantiles, {}), (bracketed_quantiles, {"accuracy": accuracy})))
        assert quick == exact
    empty = df.where("v > 100 and not isnan(v)")
    assert bracketed_quantiles(empty, "v", qs, ["g"]).isEmpty() and bracketed_quantiles(empty, "v", qs).isEmpty()


def test_values_outside_the_brackets_are_ranked_again(spark, monkeypatch):
    df = spark.range(1000).select((F.col("id") % 2).alias("g"), F.sqrt("id").alias("v"))
    expected = sorted(exact_quantiles(df, "v", [0.25, 0.5], ["g"]).collect())
    # A sketch that is far off, as if it had promised more than it holds.
    monkeypatch.setattr(F, "percentile_approx", lambda *_: F.when(F.col("g") == 0, F.array(*[F.lit(1.5)] * 4))
                        .otherwise(F.array(*[F.lit(0.0)] * 2, *[F.lit(99.0)] * 2)))
    assert sorted(bracketed_quantiles(df, "v", [0.25, 0.5], ["g"]).collect()) == expected
