"""Approximate nearest neighbours by cosine, along shifted space-filling curves.

Vectors are projected onto a few random directions; a Hilbert curve through the
shifted projections puts them in an order in which near vectors tend to be
near. Several curves with their own directions and shifts make up for each
other's breaks. Spark range-partitions every order and numbers its vectors;
blocks of neighbouring vectors meet the queries whose window touches them, and
the candidates of all curves are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa.operators.ordered import prefix_sums
from propensa.session import checkpoint_dir

DIRECTIONS, BITS = 12, 5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of non-negative cell coordinates.

    Follows the curve from the coarsest to the finest bit: each level undoes
    the reflections and exchanges of axes that the levels above it made.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            turned = (axis >> level) & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


def nearest_neighbours(vectors: DataFrame, every: int = 50, k: int = 5, curves: int = 16,
                       window: int = 1000, window_share: float = 0.025, block: int = 2048) -> DataFrame:
    """The ``k`` nearest vectors found for every vector whose id is divisible by ``every``.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding`` (numbers). On each
    curve a query meets at least the ``window`` vectors before and after it,
    or ``window_share`` of all if that is more: vectors without low-dimensional
    structure need windows that grow with their number for the same recall.
    Returns ``query_id, rank, vec_id, score``, nearest first, equal cosines by
    smaller id; queries with fewer than ``k`` others get all of them. Null, empty and zero
    vectors, and those with null or non-finite components, take no part; nor do
    vectors of another length than most.
    """
    checkpoint_dir(vectors.sparkSession)
    numbers = F.col("embedding").cast("array<double>")
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding"))
              .where(F.forall("embedding", lambda x: F.coalesce(x.between(-1.7e308, 1.7e308), F.lit(False)))
                     & F.exists("embedding", lambda x: x != 0)))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = lengths["n"] if lengths else 1
    usable = usable.where(F.size("embedding") == dims)

    # Equal vectors go along the curves once, with as many ids as an answer can need.
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = (usable.withColumn("at", first).where(F.col("at") <= k + 1)
                .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                .withColumn("rep", F.element_at("ids", 1)))
    queries = (usable.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "embedding")
               .join(distinct.select("embedding", "rep"), "embedding").select("query_id", "rep").checkpoint())
    asked = queries.select("rep").distinct().withColumn("asked", F.lit(True))
    placed = (distinct.join(asked, "rep", "left").select("rep", "ids", "embedding", F.coalesce("asked", F.lit(False)).alias("asked"))
              .mapInArrow(_along_curves(dims, curves),
                          "curve int, key long, rep long, ids array<long>, embedding array<double>, asked boolean")
              .checkpoint())
    total = max(1, placed.where("curve = 0").count())
    reach = max(window, int(total * window_share))
    order = placed.select("curve", "key", "rep", F.lit(1).alias("one"))
    ranks = prefix_sums(order, [F.col("key").asc(), F.col("rep").asc()], ["one"], ["curve"],
                        single_task_rows=0, rows_per_range=max(block, total * curves // 64))
    ranked = placed.join(ranks.select("curve", "rep", F.col("one_before").alias("place")), ["curve", "rep"])
    own = ranked.withColumn("block", F.floor(F.col("place") / block)).withColumn("query", F.lit(False))
    windows = (ranked.where("asked")
               .withColumn("block", F.explode(F.sequence(
                   F.floor(F.greatest(F.lit(0), F.col("place") - reach) / block),
                   F.floor(F.least(F.lit(total - 1), F.col("place") + reach) / block))))
               .withColumn("query", F.lit(True)))
    found = (own.unionByName(windows).select("curve", "block", "query", "rep", "ids", "embedding")
             .groupBy("curve", "block").applyInArrow(_best_in_block(k + 1), "rep long, vec_id long, score double"))
    best = Window.partitionBy("rep").orderBy(F.desc("score"), "vec_id")
    top = (found.groupBy("rep", "vec_id").agg(F.max("score").alias("score"))
           .withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1).drop("at"))
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.join(top, "rep").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _along_curves(dims: int, curves: int):
    """Each vector once per curve, with its key there."""
    rng = np.random.default_rng(5)
    count = min(DIRECTIONS, dims)
    turns = [np.linalg.qr(rng.normal(size=(dims, dims)))[0][:, :count] for _ in range(curves)]
    shifts = rng.uniform(0, 1, size=(curves, count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch.column("embedding"), batch.num_rows)
            points = points / np.abs(points).max(1, keepdims=True)
            points = points / np.linalg.norm(points, axis=1, keepdims=True) * np.sqrt(dims)
            for curve in range(curves):
                # Projections have unit spread; cells cover five of it on either side.
                cells = ((points @ turns[curve] + 5 + shifts[curve]) / 11 * (1 << BITS)).astype(np.int64)
                keys = hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), curve, np.int32)), pa.array(keys), *[
                        batch.column(c) for c in ("rep", "ids", "embedding", "asked")]],
                    ["curve", "key", "rep", "ids", "embedding", "asked"])

    return run


def _best_in_block(most: int):
    """The nearest ids of each query among the vectors of one block."""
    schema = pa.schema([("rep", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        query = table.column("query").to_numpy()
        there, asked = table.filter(pa.array(~query)), table.filter(pa.array(query))
        if not there.num_rows or not asked.num_rows:
            return schema.empty_table()
        vectors = _matrix(there.column("embedding").combine_chunks(), there.num_rows)
        points = _matrix(asked.column("embedding").combine_chunks(), asked.num_rows)
        lengths = np.sqrt((vectors * vectors).sum(1))
        ids = there.column("ids").to_pylist()
        out = []
        for rep, point in zip(asked.column("rep").to_pylist(), points):
            cosine = (vectors * point).sum(1) / (lengths * np.sqrt((point * point).sum()))
            least = np.partition(cosine, -most)[-most] if len(cosine) > most else -2
            near = sorted((-cosine[i], j) for i in np.flatnonzero(cosine >= least) for j in ids[i])[:most]
            out += [(rep, j, -score) for score, j in near]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return run
