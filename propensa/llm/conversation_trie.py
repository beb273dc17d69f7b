"""The prefix trie of a conversation table, with totals rolled up along centroid paths.

Conversations that begin with the same turns share the nodes of these turns, so
the trie tells how much text a prefix cache saves. Every prefix has a fingerprint
that is the running sum of its turns' fingerprints, so nodes are found by one
grouping, whatever the length of a conversation.

Totals over subtrees need the tree's edges. Going up from all leaves edge by
edge would take as many steps as the longest conversation has turns. Instead the
tree is decomposed around its centroids, weighing a node by its conversations:
nodes whose weight lies within the same power of two as their parent's form one
path that leads from a component's centroid up to its top. Removing that path
leaves components of at most half the weight, which are split in the same way.
Totals are taken from the lightest components upwards: each path adds up its
nodes from the centroid to the top, and hands the sum to the node above. There
are at most as many rounds as the number of conversations has binary digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.operators.ordered import prefix_sums
from propensa.session import scratch_path

LANES = 4
# Conversation ids joined into one piece of text before they are hashed in order.
IDS_TOGETHER = 1000
_NODE = ["conv_id", "depth"]


def digest_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role_text`` (two checksums)``, n_bytes`` of every turn, numbered from 1.

    Turns are ordered by ``turn``, null first; turns of one number in the order
    of their checksums. Null role or text counts as empty. Rows without a
    ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.where("conv_id is not null").select(
        "conv_id", F.col("turn").alias("_turn"), F.xxhash64(role, text).alias("_a"), F.xxhash64(F.lit(1), role, text).alias("_b"),
        F.octet_length(text).cast("long").alias("n_bytes"), F.lit(1).cast("long").alias("_one"))
    placed = prefix_sums(rows, [F.asc_nulls_first("_turn"), F.asc("_a"), F.asc("_b")], ["_one"], ["conv_id"])
    return placed.select("conv_id", (F.col("_one_before") + 1).alias("turn"), F.struct("_a", "_b").alias("role_text"), "n_bytes")


def share_openings(turns: DataFrame, opening: Column, source: Column) -> tuple[DataFrame, DataFrame]:
    """Replace the first turns of every conversation by the opening of another one.

    ``opening`` (how many turns, bounded) and ``source`` (whose) are computed
    from ``conv_id``. A source with fewer turns gives all it has, an absent one
    none; the conversation's own turns follow from the one after its opening.
    Returns the new turns and the ``conv_id`` of every conversation, since one
    may be left without turns.
    """
    sizes = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"))
    convs = sizes.select("conv_id", opening.cast("long").alias("h"), source.alias("source"))
    given = sizes.select(F.col("conv_id").alias("source"), "n")
    convs = (convs.join(given, "source", "left")
             .select("conv_id", "source", "h", F.least("h", F.coalesce("n", F.lit(0))).alias("taken")))
    own = (turns.join(convs, "conv_id").where(F.col("turn") > F.col("h"))
           .select("conv_id", (F.col("turn") - F.col("h") + F.col("taken")).alias("turn"), "role_text", "n_bytes"))
    heads = turns.withColumnRenamed("conv_id", "source").join(convs, "source").where(F.col("turn") <= F.col("taken"))
    return own.unionByName(heads.select("conv_id", "turn", "role_text", "n_bytes")), convs.select("conv_id")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix: ``member, depth, node`` and ``parent`` fingerprints, ``n_bytes, last``."""
    lanes = [F.xxhash64(F.lit(k), "turn", "role_text").bitwiseAND(F.lit(0x7FFFFFFF)).alias(f"_g{k}") for k in range(LANES)]
    names = [f"_g{k}" for k in range(LANES)]
    summed = prefix_sums(turns.select("conv_id", "turn", "n_bytes", *lanes), [F.asc("turn")], names, ["conv_id"])

    def fingerprint(sums: list[Column]) -> Column:
        return F.struct(F.xxhash64(*sums).alias("a"), F.xxhash64(F.lit(1), *sums).alias("b"))

    before = [F.col(f"{n}_before") for n in names]
    steps = summed.select(F.col("conv_id").alias("member"), F.col("turn").alias("depth"),
                          fingerprint([b + F.col(n) for b, n in zip(before, names)]).alias("node"),
                          fingerprint(before).alias("parent"), "n_bytes")
    root = fingerprint([F.lit(0).cast("long")] * LANES)
    starts = conversations.select(F.col("conv_id").alias("member"), F.lit(0).cast("long").alias("depth"), root.alias("node"),
                                  root.alias("parent"), F.lit(0).cast("long").alias("n_bytes"))
    lengths = starts.select("member").join(steps.groupBy("member").agg(F.max("depth").alias("length")), "member", "left")
    return (starts.unionByName(steps).join(lengths, "member")
            .withColumn("last", F.col("depth") == F.coalesce("length", F.lit(0))).drop("length"))


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ``member`` ids of every node (``conv_id, depth``).

    Ids are joined a thousand neighbouring values at a time; a node's pieces
    then pass through its hash in order, so none is held whole.
    """
    pieces = (ends.groupBy(*_NODE, F.floor(F.col("member") / IDS_TOGETHER).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("member")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids"))):
                if (conv_id, depth) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv_id, depth), sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield _ended(done)
        if node:
            yield _ended([(*node, digest.hexdigest())])

    def _ended(rows: list[tuple]) -> pa.RecordBatch:
        conv_ids, depths, digests = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(conv_ids, pa.int64()), pa.array(depths, pa.int64()),
                                           pa.array(digests, pa.string())], [*_NODE, "ends_sha256"])

    return (pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece").select(*_NODE, "ids")
            .mapInArrow(run, "conv_id long, depth long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    ``turns`` is as ``digest_turns`` gives it, ``conversations`` holds every
    ``conv_id`` once, also those without turns. A node is named by the smallest
    ``conv_id`` that begins with it and its ``depth``. Returns these and
    ``parent_conv_id`` (null for the root)``, n_convs, n_children``, for its
    subtree ``n_leaves`` and ``saved_tokens`` (bytes of last turns times the
    further conversations that share them), and ``ends_sha256`` over the ids of
    the conversations that end there. Without conversations there is no node.
    """
    spark = turns.sparkSession
    root = scratch_path(spark, "trie")
    _prefixes(turns, conversations).write.parquet(f"{root}/prefixes")
    prefixes = spark.read.parquet(f"{root}/prefixes")

    grouped = prefixes.groupBy("depth", "node").agg(
        F.min("member").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.any_value("parent").alias("parent"),
        F.any_value("n_bytes").alias("n_bytes"))
    grouped.write.parquet(f"{root}/grouped")
    grouped = spark.read.parquet(f"{root}/grouped")
    level = F.floor(F.log2(F.col("n_convs") + F.lit(0.5))).cast("int")
    above = grouped.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"), level.alias("parent_level"))
    named = grouped.withColumn("level", level).join(above, ["depth", "parent"], "left")

    # A node starts a path if it hangs from a heavier one. The root is a path of its own.
    top = (F.col("depth") <= 1) | (F.col("parent_level") != F.col("level"))
    named = named.withColumn("top", top)
    # Any conversation through a path passes its top, so one of them tells every node of the path its name.
    shared = named.where("n_convs > 1").select("depth", "node", "level", F.when(F.col("top"), F.struct(*_NODE)).alias("path"))
    names = (prefixes.where("depth > 0").join(shared, ["depth", "node"]).groupBy(F.col("member").alias("conv_id"), "level")
             .agg(F.max("path").alias("path")))
    ends = prefixes.where("last").join(named.select("depth", "node", "conv_id"), ["depth", "node"])
    children = (named.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    alone = F.struct("conv_id", F.lit(-1).cast("long").alias("depth"))
    nodes = (named.join(names, ["conv_id", "level"], "left").join(children, _NODE, "left").join(_hashed_ends(ends), _NODE, "left")
             .select(*_NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                     F.when(F.col("depth") == 0, F.lit(99)).otherwise(F.col("level")).alias("level"), "top",
                     F.when((F.col("depth") == 0) | (F.col("n_convs") == 1), alone).otherwise(F.col("path")).alias("path"),
                     F.col("n_children").isNull().cast("long").alias("n_leaves"),
                     ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
                     F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")))
    nodes.write.partitionBy("level").parquet(f"{root}/nodes")
    return _rolled_up(spark.read.schema(nodes.schema).parquet(f"{root}/nodes"), root)


def _rolled_up(nodes: DataFrame, root: str) -> DataFrame:
    """Turn every node's own ``n_leaves`` and ``saved_tokens`` into the totals of its subtree, level by level."""
    spark, sums = nodes.sparkSession, ["n_leaves", "saved_tokens"]
    levels = sorted(r["level"] for r in nodes.select("level").distinct().collect())
    lifted = []
    for level in levels:
        own = nodes.where(F.col("level") == level)
        if lifted:
            below = spark.read.parquet(*lifted).where(F.col("to_level") == level).groupBy(*_NODE).agg(
                *[F.sum(s).alias(f"_{s}") for s in sums])
            own = own.join(below, _NODE, "left").withColumns(
                {s: F.col(s) + F.coalesce(f"_{s}", F.lit(0)) for s in sums}).drop(*[f"_{s}" for s in sums])
        # From the centroid up: a node's total is what the nodes below it on the path hold, and its own.
        along = prefix_sums(own, [F.desc("depth")], sums, ["path"])
        along.withColumns({s: F.col(s) + F.col(f"{s}_before") for s in sums}).write.parquet(f"{root}/totals/{level}")
        if level != levels[-1]:
            tops = spark.read.parquet(f"{root}/totals/{level}").where("top").select(
                F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), *sums)
            (tops.groupBy(*_NODE).agg(*[F.sum(s).alias(s) for s in sums])
             .join(nodes.select(*_NODE, F.col("level").alias("to_level")), _NODE).write.parquet(f"{root}/lifted/{level}"))
            lifted.append(f"{root}/lifted/{level}")
    columns = [*_NODE, "parent_conv_id", "n_convs", "n_children", *sums, "ends_sha256"]
    if not levels:
        return nodes.select(*columns)
    return spark.read.parquet(*[f"{root}/totals/{level}" for level in levels]).select(*columns)
