"""Campaign corrections, calibration and feature value against plain-Python versions and laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from propensa.plans import corrections, features, monitoring, preparation
from propensa.sources import tables

MONTH = 201912.0
SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_information_value_matches_numpy(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    df = tables.customer_months(spark, base).toPandas()
    df = df[df["p_codmes"] != MONTH]
    hit = (df["target"] == 1).to_numpy()
    names = [r["feature"] for r in preparation.select_features(spark, base).collect()]
    rows = {r["feature"]: r for r in features.feature_information_value(spark, base).collect()}
    assert sorted(rows) == sorted(names)
    for name in names:
        v = pd.to_numeric(df[name].astype("object"), errors="coerce").astype(float).to_numpy()
        known = ~np.isnan(v)
        bins = np.zeros(len(v), int)
        if known.any():
            edges = np.quantile(v[known], [i / 10 for i in range(1, 10)])
            bins[known] = 1 + np.searchsorted(edges, v[known], side="right")
        assert (rows[name]["value_rows"], rows[name]["missing_rows"]) == (known.sum(), (~known).sum())
        p, r = (np.bincount(bins[kind], minlength=11) / kind.sum() for kind in (hit, ~hit))
        p, r = np.where(p == 0, 1e-6, p), np.where(r == 0, 1e-6, r)
        assert math.isclose(rows[name]["information_value"], float(((p - r) * np.log(p / r)).sum()),
                            rel_tol=1e-6, abs_tol=1e-9), name


def pooled(scores, labels):
    """The best non-decreasing fit: merge neighbouring scores while their means are out of order."""
    groups = []
    for score in np.unique(scores):
        own = labels[scores == score]
        groups.append([own.sum(), len(own), 1])
        while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    return np.unique(scores), np.repeat([g[0] / g[1] for g in groups], [g[2] for g in groups])


@pytest.mark.parametrize("scale", SCALES)
def test_calibration_is_the_best_monotone_fit(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    rows = monitoring.scored(spark, base).toPandas()
    old, new = rows[rows["p_codmes"] != MONTH], rows[rows["p_codmes"] == MONTH]
    at, fit = pooled(old["prob"].to_numpy(), (old["target"] == 1).to_numpy().astype(float))
    actual = monitoring.calibrated_scores(spark, base).toPandas()
    assert len(actual) == len(new)
    assert np.allclose(actual["prob_calibrated"], np.interp(actual["prob"], at, fit), atol=1e-9)
