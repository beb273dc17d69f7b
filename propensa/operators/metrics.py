"""Model quality and drift metrics as grouped Spark aggregations.

* ROC AUC is exact: rows are aggregated by distinct score into positive and
  negative counts, the negatives below each score come from ordered prefix
  sums, and AUC = sum(pos x (neg_below + neg / 2)) / (P x N).
* Binned histograms and the population stability index cut at exact
  baseline quantiles, with the outer edges open.
* Score deciles count how many decile edges lie strictly below a score, so
  equal scores always share a decile (``ntile`` would split them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.expressions import nan_to_null, psi_flag
from propensa.operators.ordered import (bracketed_quantiles, count_edges, edges_array, exact_quantiles,
                                        join_small, prefix_sums)

PSI_EPSILON = 1e-6
DECILE_QS = [i / 10 for i in range(11)]
INNER_DECILE_QS = [i / 10 for i in range(1, 10)]


def auc_by_group(df: DataFrame, score: str = "prob", label: str = "target",
                 by: Sequence[str] = (), **kw) -> DataFrame:
    """Exact ROC AUC per group, tied scores counting one half.

    Returns ``by..., rows, positives, auc``; auc is null without both
    classes. Only rows with a non-null score are counted.
    """
    by = list(by)
    counts = (df.where(F.col(score).isNotNull())
                .groupBy(*by, score)
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.count_if(F.col(label) == 1).alias("_pos")))
    counts = counts.withColumn("_neg", F.col("_n") - F.col("_pos"))
    ranked = prefix_sums(counts, [F.col(score).asc()], ["_neg"], by, **kw)
    summed = ranked.groupBy(*by).agg(
        F.sum("_n").alias("rows"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("_negatives"),
        F.sum(F.col("_pos").cast("double")
              * (F.col("_neg_before").cast("double") + F.col("_neg").cast("double") / 2))
        .alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("_negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double")
                                   * F.col("_negatives").cast("double")))
    return summed.select(*by, "rows", "positives", auc.alias("auc"))


def recall_at(df: DataFrame, score: str = "prob", label: str = "target",
              threshold: float = 0.5, by: Sequence[str] = ()) -> DataFrame:
    """Positives, positives scored at or above the threshold, and their ratio."""
    positive = F.col(label) == 1
    out = df.groupBy(*by).agg(
        F.count_if(positive).alias("positives"),
        F.count_if(positive & (F.col(score) >= F.lit(threshold))).alias("hits"))
    recall = F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("positives")),
                        F.lit(0.0))
    return out.select(*by, "positives", "hits", recall.alias("recall"))


def bin_histogram(baseline: DataFrame, current: DataFrame, value: str,
                  by: Sequence[str] = (), n_bins: int = 10, edges: DataFrame | None = None,
                  **kw) -> DataFrame:
    """Counts and shares of two value sets in bins cut at baseline quantiles.

    Edges are the exact baseline quantiles at 0, 1/n, ..., 1 with the outer
    two replaced by minus and plus infinity; bin i holds [edge(i-1), edge(i)),
    so a value equal to an inner edge falls in the upper bin. Every bin
    1..n_bins is returned for each group having baseline values, empty bins
    included. Shares are null when their set is empty. ``edges`` may supply
    the cut points instead (``by..., edges`` with n_bins + 1 values).
    """
    by = list(by)
    qs = [i / n_bins for i in range(n_bins + 1)]
    base = baseline.select(*by, F.col(value).alias("_v")).where(F.col("_v").isNotNull()).persist()
    cur = current.select(*by, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    if edges is None:
        edges = edges_array(exact_quantiles(base, "_v", qs, by, **kw), by)
    inner = F.slice(F.col("edges"), 2, n_bins - 1)
    tagged = (base.withColumn("_set", F.lit("b"))
              .unionByName(cur.withColumn("_set", F.lit("c"))))
    binned = join_small(tagged, edges, by).select(
        *by, "_set", (F.lit(1) + count_edges("_v", inner, strict=False)).alias("bin"))
    counts = binned.groupBy(*by, "bin").agg(
        F.count_if(F.col("_set") == "b").alias("baseline_rows"),
        F.count_if(F.col("_set") == "c").alias("current_rows"))
    sizes = counts.groupBy(*by).agg(
        F.sum("baseline_rows").alias("_b_total"), F.sum("current_rows").alias("_c_total"))
    grid = edges.select(*by, F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    grid = join_small(grid, sizes, by, how="left")
    full = _join_null_safe(grid, counts, [*by, "bin"])
    b = F.coalesce(F.col("baseline_rows"), F.lit(0)).cast("long")
    c = F.coalesce(F.col("current_rows"), F.lit(0)).cast("long")
    return full.select(
        *by, F.col("bin").cast("int").alias("bin"),
        b.alias("baseline_rows"), c.alias("current_rows"),
        F.try_divide(b.cast("double"), F.nullif(F.col("_b_total"), F.lit(0))).alias("baseline_share"),
        F.try_divide(c.cast("double"), F.nullif(F.col("_c_total"), F.lit(0))).alias("current_share"),
        F.coalesce(F.col("_b_total"), F.lit(0)).alias("_b_total"),
        F.coalesce(F.col("_c_total"), F.lit(0)).alias("_c_total"))


def feature_histogram(rows: DataFrame, features: Sequence[str], sets: dict[str, Column],
                      reference: Column, n_bins: int = 10) -> DataFrame:
    """Row counts of every feature's bins in each of the named ``sets`` of ``rows``.

    Bins 1..n_bins are cut at the exact quantiles of the feature's values in
    the rows where ``reference`` holds, bin i holding [edge(i-1), edge(i)) with
    open outer edges; bin 0 counts missing values (null or NaN). Every bin of
    every feature is returned: ``feature, bin`` and one count per set. The wide
    rows are read twice for the edges and once for the counts; what is shuffled
    are the values near an edge and bin counts.
    """
    def value(name: str) -> Column:
        return nan_to_null(F.col(name).cast("double"))

    long = rows.where(reference).select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), value(f).alias("value")) for f in features])).alias("v")).select("v.*")
    inner = [i / n_bins for i in range(1, n_bins)]
    edges = edges_array(bracketed_quantiles(long, "value", inner, ["feature"]), ["feature"])
    cuts = {r["feature"]: r["edges"] for r in edges.collect()}
    bins = [F.struct(F.lit(f).alias("feature"), F.coalesce(1 + count_edges(
                value(f), F.array(*map(F.lit, cuts.get(f, []))).cast("array<double>"), strict=False), F.lit(0)).alias("bin"))
            for f in features]
    marked = rows.select(*[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in sets.items()],
                         F.explode(F.array(*bins)).alias("v"))
    counts = marked.groupBy("v.feature", "v.bin").agg(*[F.count_if(F.col(name)).alias(name) for name in sets])
    grid = rows.sparkSession.createDataFrame([(f, b) for f in features for b in range(n_bins + 1)],
                                             "feature string, bin int")
    return grid.join(counts, ["feature", "bin"], "left").fillna(0, list(sets))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(r[f"_k_{k}"])
        cond = part if cond is None else cond & part
    return left.join(r, on=cond, how="left").drop(*[f"_k_{k}" for k in keys])


def psi_from_histogram(hist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Population stability index per group from ``bin_histogram`` output.

    sum over bins of (c - b) x ln(c / b), a share of exactly 0 replaced by
    1e-6, no renormalising; null when either set is empty.
    """
    by = list(by)
    eps = F.lit(PSI_EPSILON)
    b = F.when(F.col("baseline_share") == 0, eps).otherwise(F.col("baseline_share"))
    c = F.when(F.col("current_share") == 0, eps).otherwise(F.col("current_share"))
    term = (c - b) * F.log(c / b)
    out = hist.groupBy(*by).agg(
        F.max("_b_total").alias("baseline_rows"),
        F.max("_c_total").alias("current_rows"),
        F.sum(term).alias("_psi"))
    psi = F.when((F.col("baseline_rows") > 0) & (F.col("current_rows") > 0), F.col("_psi"))
    return out.select(*by, F.col("baseline_rows").cast("long").alias("baseline_rows"),
                      F.col("current_rows").cast("long").alias("current_rows"),
                      psi.alias("psi_score"), psi_flag(psi).alias("psi_flag"))


def score_deciles(df: DataFrame, score: str = "prob", by: Sequence[str] = (),
                  n: int = 10, **kw) -> DataFrame:
    """Add ``decil``: n minus the number of decile edges strictly below the score.

    Decile 1 holds the highest scores and n the lowest, minimum included;
    equal scores share a decile, and repeated edges leave deciles empty.
    """
    by = list(by)
    df = df.persist()  # read once for the edges and once for the deciles
    qs = [i / n for i in range(1, n)]
    edges = edges_array(exact_quantiles(df, score, qs, by, **kw), by)
    withe = join_small(df, edges, by)
    decil = (F.lit(n) - count_edges(score, F.col("edges"), strict=True)).cast("int")
    return withe.select(*df.columns, decil.alias("decil"))
