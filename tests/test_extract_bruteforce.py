"""The extract ingest against a plain-Python parse of the same landed lines."""

from __future__ import annotations

import csv
import math

import pytest
from propensa.sources import tables


def _model_value(v):
    import numpy as np

    if v is None or (isinstance(v, float) and math.isnan(v)):
        v = -9999999.0
    if isinstance(v, bool):
        v = 1.0 if v else 0.0
    narrowed = float(np.float32(v))
    return float(np.rint(narrowed * 1e4) / 1e4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_dedup_matches_plain_pick(spark, data_root, scale, scratch):
    from propensa.plans import feeds

    base = f"{data_root}/{scale}"
    raw = tables.customer_months(spark, base).collect()
    groups = {}
    for r in raw:
        groups.setdefault((r["p_codmes"], r["key_value"]), []).append(r)
    got = feeds.customer_months_dedup(spark, base, table_root=f"{scratch}/cm").collect()
    assert len(got) == len(groups)
    for r in got:
        rows = groups[(r["p_codmes"], r["key_value"])]
        latest = max(x["fec_carga"] for x in rows)
        assert r["fec_carga"] == latest
        tied = {tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in x)
                for x in rows if x["fec_carga"] == latest}
        mine = tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
        assert mine in tied
