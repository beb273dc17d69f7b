"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct word shingles. Two small collections of
partial keys are computed, each partial key from a few minhashes, and every
pair (one key from each collection) forms one table key. With m partial keys
on each side there are m * m tables, but only 2 * m partial keys to compute:
the minhash work is about the square root of what independent tables need.
A pair of similarity s misses all tables with probability
1 - (1 - (1 - s ** rows) ** m) ** 2, about 0.0009 at 0.85 for the defaults.

Documents that share a table key are candidates; a link is confirmed by exact
intersection and union of the full shingle sets. Buckets are never expanded
into all pairs:

1. Documents with the same set form one class, which one document stands for.
2. Each bucket compares its members with one hub, the member that shares most
   keys with others. Confirmed links give stars of documents that belong together.
3. Members of buckets that hold several stars are compared across stars by an
   exact prefix filter: with shingles in one global order, rare ones first, two
   sets can only reach the similarity if they share a shingle early enough in
   both. Sets that differ too much never meet, however large the bucket, and no
   link between different stars is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm.components import connected_components
from propensa.llm.frequent_keys import join_per_key
from propensa.llm.text_arrays import shingle_sets, text_blocks
from propensa.session import checkpoint_dir

PARTIAL_KEYS = 6
ROWS_PER_PARTIAL = 2


def minhash_components(docs: DataFrame, width: int = 5, percent: int = 80,
                       partial_keys: int = PARTIAL_KEYS, rows: int = ROWS_PER_PARTIAL) -> DataFrame:
    """Group documents whose shingle sets have ``100 * intersection >= percent * union``.

    ``docs`` needs ``doc_id`` (unique integer) and ``text``; other columns are
    ignored. Returns one row per document: ``doc_id``, ``n_shingles`` (set
    size), ``component_id`` (smallest document id reachable by links, itself
    included) and ``kept`` (whether it is that document). A null text or one
    without words has an empty set and is linked with nothing; an empty table
    gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketches = docs.mapInArrow(
        _sketcher(width, partial_keys, rows),
        "doc_id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>",
    ).checkpoint()
    filled = sketches.where("n_shingles > 0")
    classes = (filled.groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("rep"), F.count("doc_id").alias("copies"), F.first("left").alias("left"),
                    F.first("right").alias("right"), F.first("n_shingles").alias("size")))
    shared = _shared_keys(classes).checkpoint()

    central = shared.groupBy("rep").agg(F.sum("members").alias("weight"))
    hubs = (shared.join(central, "rep").groupBy("key")
            .agg(F.max(F.struct("weight", (-F.col("rep")).alias("rep"))).alias("hub"))
            .select("key", (-F.col("hub.rep")).alias("hub")))
    pairs = (shared.join(hubs, "key").where("rep <> hub")
             .select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b")).distinct())
    sets = _sets_of(docs, shared.select(F.col("rep").alias("doc_id")).distinct(), width).checkpoint()
    links = _confirmed(pairs, sets, percent).checkpoint()

    apart = _apart(shared, _stars(links))
    more = _confirmed(_early_matches(sets.join(apart, "doc_id"), percent), sets, percent)
    found = connected_components(links.unionByName(more))

    named = (classes.select("set_a", "set_b", "rep", "copies").join(found.withColumnRenamed("node", "rep"), "rep", "left")
             .select("set_a", "set_b", "copies", F.coalesce("component", "rep").alias("component_id")).checkpoint())
    members = (join_per_key(filled.select("doc_id", "set_a", "set_b"), named, ["set_a", "set_b"], "copies", "doc_id")
               .select("doc_id", "component_id"))
    return (sketches.select("doc_id", "n_shingles").join(members, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _sketcher(width: int, partial_keys: int, rows: int):
    """The set size, a 128-bit digest of the set and its partial keys, per document."""
    rng = np.random.default_rng(11)
    count = 2 * partial_keys * rows
    factors = rng.integers(1, 2**63, size=(count, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 2**63, size=(count, 1), dtype=np.uint64)
    joint = factors[:rows, 0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, partials = [], [], []
            for block in text_blocks(batch.column("text")):
                for shingles in shingle_sets(block, width):
                    sizes.append(len(shingles))
                    if len(shingles):
                        lowest = (((shingles ^ shifts) * factors) >> np.uint64(1)).min(axis=1)
                        partials.append((lowest.reshape(-1, rows) * joint).sum(axis=1))
                        digests.append((shingles.sum(), (shingles * (shingles | np.uint64(1))).sum()))
                    else:
                        partials.append(np.zeros(2 * partial_keys, np.uint64))
                        digests.append((0, 0))
            keys = np.array(partials, np.uint64).reshape(len(sizes), -1).view(np.int64)
            digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            halves = [pa.array(list(keys[:, half]), pa.list_(pa.int64()))
                      for half in (slice(partial_keys), slice(partial_keys, None))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(digest[:, 0]), pa.array(digest[:, 1]), *halves],
                ["doc_id", "n_shingles", "set_a", "set_b", "left", "right"])

    return run


def _shared_keys(classes: DataFrame) -> DataFrame:
    """``key, rep, members``: the table keys that at least two classes have."""
    keys = (classes.select("rep", "right", F.posexplode("left").alias("i", "l"))
            .select("rep", "i", "l", F.posexplode("right").alias("j", "r"))
            .select(F.xxhash64("i", "l", "j", "r").alias("key"), "rep"))
    counts = keys.groupBy("key").agg(F.count("rep").alias("members")).where("members > 1")
    return keys.join(counts, "key")


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``doc_id, shingles`` of the wanted documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for block in text_blocks(batch.column("text")):
                sets = [s.view(np.int64) for s in shingle_sets(block, width)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(block.first, len(block)), pa.array(sets, pa.list_(pa.int64()))],
                    ["doc_id", "shingles"])

    return docs.join(wanted, "doc_id", "left_semi").mapInArrow(run, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(one, "a").join(two, "b")
            .where(_can_reach(F.size("set_a"), F.size("set_b"), percent))
            .where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both))
            .select("a", "b"))


def _can_reach(one: Column, two: Column, percent: int) -> Column:
    return 100 * F.least(one, two) >= percent * F.greatest(one, two)


def _stars(links: DataFrame) -> DataFrame:
    """``rep, star``: the best linked document among each linked one and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degrees = both.groupBy("a").agg(F.count("b").alias("degree"))
    near = both.select("a", F.col("b").alias("c")).unionByName(degrees.select("a", F.col("a").alias("c")))
    return (near.join(degrees.withColumnRenamed("a", "c"), "c").groupBy("a")
            .agg(F.max(F.struct("degree", (-F.col("c")).alias("c"))).alias("best"))
            .select(F.col("a").alias("rep"), (-F.col("best.c")).alias("star")))


def _apart(shared: DataFrame, stars: DataFrame) -> DataFrame:
    """``doc_id, star`` of classes in buckets that hold more than one star."""
    placed = shared.join(stars, "rep", "left").select("key", "rep", F.coalesce("star", "rep").alias("star"))
    mixed = (placed.groupBy("key").agg(F.min("star").alias("low"), F.max("star").alias("high"))
             .where("low <> high").select("key"))
    return placed.join(mixed, "key").select(F.col("rep").alias("doc_id"), "star").distinct()


def _early_matches(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` across stars that share a shingle early enough in both sets.

    If two sets of sizes x and y have an overlap of at least
    o = percent * (x + y) / (100 + percent), their first common shingle lies at
    a place before x - o + 1 in one and y - o + 1 in the other.
    """
    tokens = sets.select("doc_id", "star", F.size("shingles").alias("size"),
                         F.explode("shingles").alias("shingle"))
    spread = tokens.groupBy("shingle").agg(F.count("doc_id").alias("spread"))
    # A shingle of one document only can't match, but takes a place before those that can.
    ordered = (tokens.join(spread, "shingle")
               .groupBy("doc_id", "star", "size")
               .agg(F.sum(F.when(F.col("spread") == 1, 1).otherwise(0)).alias("alone"),
                    F.array_sort(F.collect_list(F.when(F.col("spread") > 1, F.struct("spread", "shingle"))))
                    .alias("rest")))
    within = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    places = (ordered.where(F.col("alone") < within)
              .select("doc_id", "star", "size", "alone",
                      F.posexplode(F.slice("rest", F.lit(1), (within - F.col("alone")).cast("int")))
                      .alias("at", "token"))
              .select("doc_id", "star", "size", (F.col("at") + F.col("alone")).alias("place"),
                      F.col("token.shingle").alias("shingle")))
    a, b = places.alias("a"), places.alias("b")
    needed = F.ceil(percent * (F.col("a.size") + F.col("b.size")) / (100 + percent))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle"))
                   & (F.col("a.doc_id") < F.col("b.doc_id"))
                   & (F.col("a.star") != F.col("b.star"))
                   & _can_reach(F.col("a.size"), F.col("b.size"), percent)
                   & (F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) >= needed))
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())
