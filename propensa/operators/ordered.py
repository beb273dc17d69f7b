"""Exact order statistics without a single-partition window.

Ranks, exact quantiles, AUC and seeded splits all need, for each row, how
much weight sorts before it. A window ordered over the whole table would
send every row to one task, so the work is done over *distinct* sort keys
(hot values collapse to one row with a count) in one of two ways:

* When the distinct keys are few (``single_task_rows``) each group is
  handled by one ordered window: one task per group, bounded by the check.
* Otherwise the keys are range-partitioned on the sort order, the range
  assignment is fixed by a checkpoint in the shared checkpoint folder, each
  range computes local running sums, and each range's offset comes from a
  small per-range total table. All ranges run in parallel.

Both ways give identical, exact results.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.session import checkpoint_dir

# Distinct sort keys handled by one ordered window per group.
SINGLE_TASK_ROWS = 2_000_000
# Target distinct keys per range when range-partitioning.
ROWS_PER_RANGE = 1_000_000
# Largest table broadcast to every task without further checks.
BROADCAST_ROWS = 1_000_000


_HELD = threading.local()


@contextmanager
def released():
    """Drop what this module caches for the calling thread's work once the block ends."""
    outer, _HELD.frames = getattr(_HELD, "frames", None), []
    try:
        yield
    finally:
        for df in _HELD.frames:
            df.unpersist()
        _HELD.frames = outer


def persisted(df: DataFrame) -> DataFrame:
    """The frame, cached until the end of the ``released`` block around the call, if there is one."""
    frames = getattr(_HELD, "frames", None)
    if df.is_cached:
        return df
    if frames is not None:
        frames.append(df)
    return df.persist()


def join_small(big: DataFrame, small: DataFrame, keys: Sequence[str],
               small_rows: int | None = None, how: str = "inner") -> DataFrame:
    """Join a small per-group table onto ``big`` by null-safe key equality.

    The small side is broadcast only when its row count is known to be
    within ``BROADCAST_ROWS``; otherwise both sides are shuffled.
    """
    keys = list(keys)
    if not keys:
        # A global (one-row) table: its values become literals.
        rows = small.collect()
        if len(rows) != 1:
            raise ValueError("a table joined without keys must have exactly one row")
        types = {f.name: f.dataType for f in small.schema.fields}
        return big.select("*", *[F.lit(v).cast(types[k]).alias(k)
                                 for k, v in rows[0].asDict().items()])
    if small_rows is None:
        small = persisted(small)
        small_rows = small.count()
    right = small.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                         *[c for c in small.columns if c not in keys])
    if small_rows <= BROADCAST_ROWS:
        right = F.broadcast(right)
    cond = None
    for k in keys:
        part = big[k].eqNullSafe(right[f"_r_{k}"])
        cond = part if cond is None else cond & part
    joined = big.join(right, on=cond, how=how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def prefix_sums(df: DataFrame, order: Sequence[Column], weights: Sequence[str],
                by: Sequence[str] = (), suffix: str = "_before",
                single_task_rows: int | None = None,
                rows_per_range: int | None = None) -> DataFrame:
    """Add ``<weight><suffix>``: the weight of the group's rows sorting strictly before.

    Rows must be unique in ``by`` plus the ``order`` keys (aggregate by the
    sort key first). ``order`` holds sort expressions such as
    ``F.col("v").asc()`` or ``F.desc_nulls_last("v")``.
    """
    by = list(by)
    order = list(order)
    weights = list(weights)
    single = SINGLE_TASK_ROWS if single_task_rows is None else single_task_rows
    per_range = ROWS_PER_RANGE if rows_per_range is None else rows_per_range
    df = persisted(df)
    n = df.count()
    if n <= single:
        w = (Window.partitionBy(*by).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
        return df.select("*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(c + suffix)
                                for c in weights])

    checkpoint_dir(df.sparkSession)
    ranges = max(2, math.ceil(n / per_range))
    by_order = [F.col(b).asc_nulls_first() for b in by]
    ranged = (df.repartitionByRange(ranges, *by_order, *order)
                .withColumn("_range", F.spark_partition_id())
                .checkpoint(eager=True))
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in weights])
    w_off = (Window.partitionBy(*by).orderBy("_range")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*by, "_range",
                            *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}")
                              for c in weights])
    w_in = (Window.partitionBy(*by, "_range").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1))
    inner = ranged.select("*", *[F.coalesce(F.sum(c).over(w_in), F.lit(0)).alias(f"_i_{c}")
                                 for c in weights])
    joined = join_small(inner, offsets, [*by, "_range"])
    return joined.select(*df.columns,
                         *[(F.col(f"_o_{c}") + F.col(f"_i_{c}")).alias(c + suffix)
                           for c in weights])


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (),
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """Distinct non-null values per group with their row count ``_n``."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(*aggs)


def quantile_spots(rows: Column, qs: Sequence[float]) -> Column:
    """Where quantiles lie among ``rows`` sorted values: an array of ``q, low, high, share``.

    Quantile q is x(low) + share (x(high) - x(low)), values counted from 0. The
    position q (rows - 1) is computed in exact decimal arithmetic, so a
    whole-number position never picks up a rounding remainder.
    """
    decimals = [Decimal(str(q)) for q in qs]
    scale = max(1, *(-d.as_tuple().exponent for d in decimals))
    last = (rows - 1).cast("decimal(20,0)")
    return F.transform(
        F.array(*[F.lit(str(d)).cast(f"decimal({scale + 2},{scale})") for d in decimals]),
        lambda q: F.struct(q.cast("double").alias("q"), F.floor(q * last).cast("long").alias("low"),
                           F.ceil(q * last).cast("long").alias("high"),
                           (q * last - F.floor(q * last)).cast("double").alias("share")))


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float],
                    by: Sequence[str] = (), **kw) -> DataFrame:
    """Exact quantiles of ``value`` per group, linearly interpolated.

    With the group's n non-null values sorted as x0 <= ... <= x(n-1) and
    h = q (n - 1), the quantile is x(floor h) + (h - floor h)(x(ceil h) - x(floor h)).
    Returns ``by..., q, edge``; groups without values give no rows.
    """
    return _quantiles_of_counts(value_counts(df, value, by), value, F.col(value), qs, by, **kw)


def _quantiles_of_counts(counts: DataFrame, value: str, shown: Column, qs: Sequence[float],
                         by: Sequence[str], **kw) -> DataFrame:
    """Quantiles of rows counted in ``_n`` and ordered by ``value``; ``shown`` is the value to report."""
    by = list(by)
    ranked = prefix_sums(counts, [F.col(value).asc()], ["_n"], by, **kw)
    totals = counts.groupBy(*by).agg(F.sum("_n").alias("_total"))
    ranked = join_small(ranked, totals, by)

    def here(position: Column) -> Column:
        return (position >= F.col("_n_before")) & (position < F.col("_n_before") + F.col("_n"))

    spots = F.filter(quantile_spots(F.col("_total"), qs), lambda s: here(s["low"]) | here(s["high"]))
    hits = ranked.select(*by, shown.alias("_x"), "_n_before", "_n", F.explode(spots).alias("_spot"))
    grouped = (hits.groupBy(*by, F.col("_spot.q").alias("q"))
                   .agg(F.max(F.when(here(F.col("_spot.low")), F.col("_x"))).alias("_lo"),
                        F.max(F.when(here(F.col("_spot.high")), F.col("_x"))).alias("_hi"),
                        F.max("_spot.share").alias("_share")))
    edge = F.col("_lo") + F.col("_share") * (F.col("_hi") - F.col("_lo"))
    return grouped.select(*by, "q", edge.alias("edge"))


def bracketed_quantiles(df: DataFrame, value: str, qs: Sequence[float], by: Sequence[str] = (),
                        accuracy: int = 10_000, **kw) -> DataFrame:
    """The same rows as ``exact_quantiles``, for values that are mostly distinct.

    A first pass over ``df`` sketches, for each quantile, two values with the
    quantile between them. In the second pass only the values within such a
    bracket are shuffled and ranked, about ``4 / accuracy`` of the rows for each
    quantile; all others are counted where they are read. Groups with a quantile
    outside its bracket are ranked whole, so the result never depends on the sketch.
    ``df`` is read twice and should be cheap to read.
    """
    by = list(by)
    margin = 2 / accuracy
    bounds = [max(0.0, q - margin) for q in qs] + [min(1.0, q + margin) for q in qs]
    known = df.where(F.col(value).isNotNull()).select(*by, value)
    brackets = known.groupBy(*by).agg(F.percentile_approx(value, bounds, accuracy).alias("_bounds"))
    v, k = F.col(value), len(qs)
    passed = count_edges(v, F.slice("_bounds", k + 1, k), strict=True)
    within = count_edges(v, F.slice("_bounds", 1, k), strict=False) > passed
    counts = (join_small(known, brackets, by)
              .groupBy(*by, F.when(within, v).alias("_exact"), F.when(~within, passed).alias("_gap"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias(value), F.max(value).alias("_top"))
              .drop("_exact", "_gap"))
    found = persisted(_quantiles_of_counts(counts, value, F.when(v == F.col("_top"), v), qs, by, **kw))
    missed = found.where(F.col("edge").isNull()).select(*by).distinct()
    if missed.isEmpty():
        return found
    if not by:
        return exact_quantiles(known, value, qs, **kw)
    again = exact_quantiles(join_small(known, missed, by), value, qs, by, **kw)
    return join_small(found, missed.withColumn("_missed", F.lit(True)), by, how="left").where(
        F.col("_missed").isNull()).select(*found.columns).unionByName(again)


def edges_array(quantiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group with its quantile edges as an array in q order."""
    return (quantiles.groupBy(*by)
            .agg(F.array_sort(F.collect_list(F.struct("q", "edge"))).alias("_qe"))
            .select(*by, F.transform("_qe", lambda s: s["edge"]).alias("edges")))


def count_edges(value: str | Column, edges: Column, strict: bool) -> Column:
    """How many edges lie below (``strict``) or at-or-below the value; null for null."""
    v = F.col(value) if isinstance(value, str) else value
    hits = F.filter(edges, (lambda e: e < v) if strict else (lambda e: e <= v))
    return F.when(v.isNotNull(), F.size(hits))


def expand_counts(df: DataFrame, count_col: str, index_col: str = "_copy",
                  chunk: int = 100_000) -> DataFrame:
    """Turn a row with count c into c rows numbered 0 .. c-1.

    Large counts are first split into chunks that are spread over the
    cluster, so a value repeated a billion times is not expanded by one task.
    """
    chunks = (df.withColumn("_chunk", F.explode(F.sequence(
                  F.lit(0).cast("long"),
                  ((F.col(count_col) - 1) / F.lit(chunk)).cast("long"))))
                .withColumn("_from", F.col("_chunk") * F.lit(chunk))
                .withColumn("_to", F.least(F.col(count_col), F.col("_from") + F.lit(chunk)) - 1))
    chunks = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    out = chunks.withColumn(index_col, F.explode(F.sequence(F.col("_from"), F.col("_to"))))
    return out.drop("_chunk", "_from", "_to")
