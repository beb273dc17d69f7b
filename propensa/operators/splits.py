"""Seeded, exact-size splits that do not depend on row order or partitioning.

Every row gets a 64-bit hash of the seed and its values. Rows are ordered
by that hash (ties broken by the values themselves), and cut ranks divide
each stratum into parts of exact sizes. Rows are counted by the
leading bits of their hash, which tells the narrow range of hashes that holds
each cut rank; only rows of these ranges are ranked to find the hashes sitting
at the cut ranks. Every other row is labelled by comparing its hash with those
few threshold hashes, with no join. Rows whose hash equals a threshold hash (almost always copies of one
row) are collapsed to distinct rows with a count and expanded back with
their labels, so even a row repeated a billion times is split exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensa.operators.ordered import expand_counts, persisted, prefix_sums

_SORTABLE = (T.NumericType, T.StringType, T.BooleanType, T.TimestampType, T.DateType,
             T.TimestampNTZType, T.BinaryType)
# Hashes are counted in this many ranges (as a power of two) to find those that hold the cut ranks.
RANGE_BITS = 12


def value_columns(df: DataFrame) -> list[str]:
    """Columns whose values can be hashed and ordered."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _SORTABLE)]


def row_hash(seed: int, cols: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def ceil_fraction(fraction: float, n: int) -> int:
    """ceil(fraction x n) in exact decimal arithmetic."""
    return int((Decimal(str(fraction)) * n).to_integral_value(rounding=ROUND_CEILING))


def split_by_cuts(df: DataFrame, seed: int, cuts: Callable[[dict], dict],
                  part_col: str, strata: str | None = None,
                  hash_cols: Sequence[str] | None = None) -> DataFrame:
    """Label rows with a 0-based part number from cut ranks per stratum.

    ``cuts`` receives ``{stratum: row count}`` and returns
    ``{stratum: [r1, r2, ...]}``: increasing 0-based ranks where a new part
    starts. A row at rank r within its stratum gets part = number of cuts <= r.
    """
    cols = list(df.columns)
    hash_cols = list(hash_cols) if hash_cols is not None else value_columns(df)
    s = F.col(strata) if strata else F.lit(0)
    hashed = df.withColumn("_s", s).withColumn("_h", row_hash(seed, hash_cols))

    counts = {r["_s"]: r["n"] for r in
              hashed.groupBy("_s").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = {k: [int(c) for c in v] for k, v in cuts(counts).items() if k in counts}
    cut_ranks = {k: sorted(set(c for c in v if 0 < c < counts[k])) for k, v in wanted.items()}
    # Cuts at rank 0 or below move a whole stratum up one part each.
    offset = None
    for k, v in wanted.items():
        c = F.col("_s") == F.lit(k)
        n_low = sum(1 for r in v if r <= 0)
        offset = F.when(c, F.lit(n_low)) if offset is None else offset.when(c, F.lit(n_low))
    offset = F.lit(0) if offset is None else offset.otherwise(F.lit(0))
    if not any(cut_ranks.values()):
        return hashed.select(*cols, offset.alias(part_col))

    def holding_cuts(ranked: DataFrame) -> DataFrame:
        """Per stratum the hashes, or ranges of hashes, whose rank range holds a cut rank."""
        cond = None
        for k, ranks in cut_ranks.items():
            for r in ranks:
                c = ((F.col("_s") == F.lit(k)) & (F.col("_n_before") <= r)
                     & (F.col("_n_before") + F.col("_n") > r))
                cond = c if cond is None else cond | c
        return ranked.where(cond)

    lead = F.shiftright("_h", 64 - RANGE_BITS)
    before = Window.partitionBy("_s").orderBy("_lead").rowsBetween(Window.unboundedPreceding, -1)
    ranges = holding_cuts(hashed.groupBy("_s", lead.alias("_lead")).agg(F.count(F.lit(1)).alias("_n"))
                          .withColumn("_n_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))).collect()
    inside = first = None
    for row in ranges:
        c = (F.col("_s") == F.lit(row["_s"])) & (lead == F.lit(row["_lead"]))
        inside = c if inside is None else inside | c
        first = F.when(c, F.lit(row["_n_before"])) if first is None else first.when(c, F.lit(row["_n_before"]))
    near = persisted(hashed.where(inside))
    distinct = near.groupBy("_s", "_h").agg(F.count(F.lit(1)).alias("_n"))
    ranked = prefix_sums(distinct.withColumn("_lead", lead), [F.col("_h").asc()], ["_n"], ["_s", "_lead"])
    thresholds = holding_cuts(ranked.withColumn("_n_before", F.col("_n_before") + first)).select(
        "_s", "_h", "_n_before").collect()
    at = {(row["_s"], row["_h"]): row["_n_before"] for row in thresholds}

    # Literal per-stratum threshold lists.
    part = None
    boundary = None
    for k, ranks in cut_ranks.items():
        if not ranks:
            continue
        hs = sorted({h for (kk, h) in at if kk == k})
        in_stratum = F.col("_s") == F.lit(k)
        # For a non-boundary hash x, its rank range lies entirely between cuts:
        # part = number of cuts <= first rank of x. Every cut r maps to a
        # threshold hash t(r); a cut lies at or before x's first rank exactly
        # when t(r) < x (t(r) == x only for boundary rows).
        cut_hash = [(r, max(h for h in hs if at[(k, h)] <= r)) for r in ranks]
        expr = F.lit(0)
        for _, h in cut_hash:
            expr = expr + F.when(F.col("_h") > F.lit(h), 1).otherwise(0)
        part = F.when(in_stratum, expr) if part is None else part.when(in_stratum, expr)
        isb = in_stratum & F.col("_h").isin(*[F.lit(h) for h in hs])
        boundary = isb if boundary is None else boundary | isb
    part = part.otherwise(F.lit(0))

    plain = hashed.where(~boundary).select(*cols, (part + offset).alias(part_col))

    # Boundary rows: distinct rows with counts, ranked by their values.
    edge_rows = near.where(boundary)
    vcols = value_columns(df)
    other = [c for c in cols if c not in vcols]
    if other:
        raise ValueError(f"split input has columns that cannot be ordered: {other}")
    tuples = edge_rows.groupBy("_s", "_h", *cols).agg(F.count(F.lit(1)).alias("_c"))
    ranked_t = prefix_sums(tuples, [F.asc_nulls_first(c) for c in cols], ["_c"], ["_s", "_h"])
    start = F.col("_c_before")
    base = None
    for (k, h), before in at.items():
        c = (F.col("_s") == F.lit(k)) & (F.col("_h") == F.lit(h))
        base = F.when(c, F.lit(before)) if base is None else base.when(c, F.lit(before))
    ranked_t = ranked_t.withColumn("_first", base + start)
    expanded = expand_counts(ranked_t, "_c")
    rank = F.col("_first") + F.col("_copy")
    rank_part = None
    for k, ranks in cut_ranks.items():
        e = F.lit(0)
        for r in ranks:
            e = e + F.when(rank >= F.lit(r), 1).otherwise(0)
        c = F.col("_s") == F.lit(k)
        rank_part = F.when(c, e) if rank_part is None else rank_part.when(c, e)
    edge = expanded.select(*cols, (rank_part.otherwise(F.lit(0)) + offset).alias(part_col))
    return plain.unionByName(edge)


def fraction_split(df: DataFrame, fraction: float, seed: int, part_col: str = "_part",
                   hash_cols: Sequence[str] | None = None) -> DataFrame:
    """Part 0 holds exactly ceil(fraction x n) rows, part 1 the rest."""
    return split_by_cuts(df, seed, lambda counts: {k: [ceil_fraction(fraction, n)]
                                                   for k, n in counts.items()},
                         part_col, hash_cols=hash_cols)


def stratified_quotas(fraction: float, counts: dict) -> dict:
    """Per-stratum sizes summing to ceil(fraction x n), each within 1 of its share.

    Each stratum gets floor(m c / n); the remaining rows go to the strata
    with the largest fractional remainders (ties to the smaller stratum value).
    """
    n = sum(counts.values())
    m = ceil_fraction(fraction, n)
    exact = {k: Decimal(m) * c / n for k, c in counts.items()}
    quota = {k: int(math.floor(v)) for k, v in exact.items()}
    left = m - sum(quota.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - quota[k]), k))
    for k in order[:left]:
        quota[k] += 1
    return quota


def stratified_fraction_split(df: DataFrame, fraction: float, seed: int, strata: str,
                              part_col: str = "_part",
                              hash_cols: Sequence[str] | None = None) -> DataFrame:
    """Part 0 holds ceil(fraction x n) rows overall, split across strata by share."""
    return split_by_cuts(df, seed, lambda counts: {k: [q] for k, q in
                                                   stratified_quotas(fraction, counts).items()},
                         part_col, strata=strata, hash_cols=hash_cols)


def fold_sizes(n: int, k: int) -> list[int]:
    q, r = divmod(n, k)
    return [q + 1 if i < r else q for i in range(k)]


def stratified_folds(df: DataFrame, k: int, seed: int, strata: str, fold_col: str = "fold",
                     hash_cols: Sequence[str] | None = None) -> DataFrame:
    """Fold 0..k-1 per row; within each stratum fold sizes differ by at most 1."""
    def cuts(counts):
        out = {}
        for key, n in counts.items():
            sizes = fold_sizes(n, k)
            out[key] = [sum(sizes[:i + 1]) for i in range(k - 1)]
        return out
    return split_by_cuts(df, seed, cuts, fold_col, strata=strata, hash_cols=hash_cols)


def balanced_quotas(sizes: dict[tuple[int, int], int], k: int) -> dict[tuple[int, int], list[int]]:
    """How many customers of each kind go to each of ``k`` folds, so that both row counts stay balanced.

    A kind is a pair (rows with the label, other rows) that ``sizes`` counts
    customers of. Every fold gets an equal number of each kind; the few left
    over, the largest first, go one by one to the fold that keeps the largest
    excess over the mean smallest.
    """
    quotas = {kind: [n // k] * k for kind, n in sizes.items()}
    held = [[0, 0] for _ in range(k)]
    for kind in sorted(sizes, key=lambda t: (-max(t), t)):
        for _ in range(sizes[kind] % k):
            def spread(fold: int) -> tuple[int, int]:
                after = [[h + t * (f == fold) for h, t in zip(own, kind)] for f, own in enumerate(held)]
                return max(max(c) - min(c) for c in zip(*after)), quotas[kind][fold]
            best = min(range(k), key=spread)
            quotas[kind][best] += 1
            held[best] = [h + t for h, t in zip(held[best], kind)]
    return quotas


def grouped_folds(df: DataFrame, k: int, seed: int, group: str, label: str, fold_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 per row; rows of one ``group`` share a fold, and each fold has its share of both labels.

    Groups are counted by how many rows they have with ``label`` 1 and without.
    Only these counts, of which there are few kinds, reach the Spark driver;
    within a kind, a seeded hash of the group decides.
    """
    positive = F.coalesce(F.col(label) == 1, F.lit(False))
    groups = df.groupBy(group).agg(F.count_if(positive).alias("_pos"), F.count_if(~positive).alias("_neg")).select(
        group, F.concat_ws(":", "_pos", "_neg").alias("_kind"))

    def cuts(counts: dict[str, int]) -> dict[str, list[int]]:
        kinds = {tuple(map(int, kind.split(":"))): n for kind, n in counts.items()}
        quotas = balanced_quotas(kinds, k)
        return {f"{p}:{n}": [sum(q[:i + 1]) for i in range(k - 1)] for (p, n), q in quotas.items()}

    folds = split_by_cuts(groups, seed, cuts, fold_col, strata="_kind", hash_cols=[group])
    return df.join(folds.select(group, F.col(fold_col).cast("int").alias(fold_col)), group)
