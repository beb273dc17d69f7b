"""Column expressions: rounding, weights, value score, flags."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propensa.functions.expressions import (clean_measure, decay_percent, feature_value,
                                            freshness_weight, psi_flag, tlv_score,
                                            value_multiplier)


def test_feature_values(spark):
    df = spark.createDataFrame([(None,), (16777217.0,), (123456.789,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(feature_value("x")).collect()]
    assert got == [-9999999.0, 16777216.0, 123456.7891, -9999999.0]


def test_booleans_become_numbers(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in df.select(feature_value("b")).collect()] == [1.0, 0.0, -9999999.0]


def test_half_even_rounding_of_measures(spark):
    df = spark.createDataFrame([(0.00015,), (float("nan"),), (None,), (2.00005,)], "x double")
    got = [r[0] for r in df.select(clean_measure("x")).collect()]
    assert got[0] == 0.0001 and got[1] is None and got[2] is None


def test_freshness_and_value_default(spark):
    df = spark.createDataFrame([("G1", None), ("G5", 0.5), ("g1", 0.5), (None, 0.00004)],
                               "g string, v double")
    rows = df.select(freshness_weight("g").alias("w"), value_multiplier("v").alias("v")).collect()
    assert [r["w"] for r in rows] == [0.066, 0.004, 0.004, 0.004]
    assert rows[0]["v"] == 1e-6 and rows[3]["v"] == 0.0


def test_value_score_edge_amounts(spark):
    df = spark.createDataFrame([(0.0,), (None,), (-1.0,), (-2.0,), (9.0,)], "m double")
    got = [r[0] for r in df.select(tlv_score(F.lit(0.5), F.lit(1.0), "m", F.lit(0.066))).collect()]
    assert got[0] == 0.0 and got[1] is None and got[2] is None and got[3] is None
    assert got[4] == pytest.approx(0.5 * 1.0 * 2.302585092994046 * 0.066)


def test_psi_flag_bounds(spark):
    df = spark.createDataFrame([(0.0,), (0.0999,), (0.10,), (0.25,), (None,)], "p double")
    assert [r[0] for r in df.select(psi_flag("p")).collect()] == ["OK", "OK", "WARN", "ALERT", None]


def test_decay(spark):
    df = spark.createDataFrame([(1.0, 0.9), (0.0, 0.5), (0.8, None)], "tr double, te double")
    got = [r[0] for r in df.select(decay_percent("tr", "te")).collect()]
    assert got[0] == pytest.approx(10.0) and got[1] == float("inf") and got[2] is None
