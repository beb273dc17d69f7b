"""Jobs give the same answers on the partitioned layout, and its scans prune."""

from __future__ import annotations

from pyspark.sql import functions as F

from propensa.plans import monitoring, ranking
from propensa.sources import tables
from propensa.sources.layout import write_partitioned_layout

from .helpers import same_rows


def test_partitioned_layout_same_results(spark, sf0001, scratch):
    target = f"{scratch}/layout"
    write_partitioned_layout(spark, sf0001, target)
    for job in (monitoring.psi, monitoring.roc_auc, ranking.top_customers, monitoring.score_coverage):
        ok, why = same_rows(job(spark, target).collect(), job(spark, sf0001).collect())
        assert ok, f"{job.__name__}: {why}"
    held = tables.customer_months(spark, target).where(F.col("p_codmes") == 201912.0)
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "p_codmes" in plan
    assert tables.customer_months(spark, target).count() == \
        tables.customer_months(spark, sf0001).count()
