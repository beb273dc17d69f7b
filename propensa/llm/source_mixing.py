"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source has the same expected number of copies: the
source's target size over its size. The whole part is taken as it is; the
fractional parts are rounded together. The largest open document of a block is
paired with the pool of all smaller ones, and words are randomly moved from one
to the other until one of the two is whole. Each document keeps its expectation
and the block its sum of words, however much sizes differ. What stays open of a
block, one document at most and mostly a small one, goes to the next level of a
reduction tree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.frequent_keys import join_per_key
from propensa.session import checkpoint_dir

BLOCK = 256
# Fractions this close to 0 or 1 are whole.
EDGE = 1e-7


def word_count(text: str | Column) -> Column:
    """Runs of characters other than space and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cap: int = 3, cycle: int = 3) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh 1 to ``cycle``, repeating.
    They share the sum of all sizes by weight, but none gets more than ``cap``
    times its size; the excess is shared anew among the others. The result is
    the level at which each source gets the lesser of its cap and level times
    weight. Works on one row per source, in one task.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    by_ratio = Window.orderBy("ratio", F.asc_nulls_last("source"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The level if just the sources before this one are capped; the first that fits its own cap holds.
    return (sizes.withColumn("weight", F.pmod(F.row_number().over(in_order) - 1, F.lit(cycle)) + 1)
            .withColumn("most", F.col("source_size").cast("double") * cap)
            .withColumn("ratio", F.col("most") / F.col("weight"))
            .withColumn("open_level", (F.sum("source_size").over(everything)
                                       - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("level", F.min(F.when(F.col("open_level") <= F.col("ratio"), F.struct(
                F.row_number().over(by_ratio).alias("at"), "open_level"))).over(everything)["open_level"])
            .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, seed: int = 1, cap: int = 3) -> DataFrame:
    """How often the mix takes each document so that sources reach their targets.

    ``docs`` needs ``doc_id`` (unique), ``text`` and ``source``. Returns one row
    per document: ``doc_id, source, size`` (words)``, source_size, target,
    copies, taken`` (size times copies). Texts without words, also null ones,
    have size 0 and are rounded like others, which takes no words. A null
    source is a source of its own. The draw depends on ``seed`` and the
    document ids alone, so reruns agree.
    """
    checkpoint_dir(docs.sparkSession)
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("doc_id").alias("docs"))
               .checkpoint())
    targets = source_targets(sources.select("source", "source_size"), cap)
    targets = targets.join(sources.select(F.col("source").alias("s"), "docs"), F.col("source").eqNullSafe(F.col("s")))
    targets = targets.select(named.alias("name"), "source_size", "target", "docs").checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    units = (join_per_key(sized.withColumn("name", named), targets, ["name"], "docs", "doc_id")
             .withColumn("whole", F.floor(rate + 1e-9).cast("int"))
             .withColumn("part", F.greatest(F.lit(0.0), rate - F.col("whole")))
             .select("doc_id", "source", "size", "source_size", "target", "docs", "whole", "part"))
    largest = sources.agg(F.max("docs")).first()[0] or 0
    levels = max(1, math.ceil(math.log(max(largest, 2), BLOCK)))
    decided = None
    for level in range(levels):
        last = level == levels - 1
        rounded = _round_blocks(units, seed, level, last)
        if not last:
            rounded = rounded.checkpoint()
        done = rounded if last else rounded.where("not open")
        decided = done if decided is None else decided.unionByName(done)
        units = rounded.where("open").drop("open", "up").withColumn("docs", F.ceil(F.col("docs") / BLOCK))
    copies = F.col("whole") + F.col("up")
    return decided.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                          (F.col("size") * copies).alias("taken"))


def _draw(seed: int, level: int, doc_id: Column) -> Column:
    """A number in [0, 1) fixed by the seed, the level and a document."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(level), doc_id), F.lit(1 << 40)) / float(1 << 40)


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once for an expression that needs it several times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _round_blocks(units: DataFrame, seed: int, level: int, last: bool) -> DataFrame:
    """One level of the tree: all but one document of a block become whole.

    Adds ``up`` (0 or 1 more copy) and ``open`` (still a fraction, now in
    ``part``). On the last level a source is one block, whose open document is
    rounded by its own fraction.
    """
    blocks = F.lit(1) if last else F.greatest(F.lit(1), F.ceil(F.col("docs") / BLOCK))
    block = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), F.lit("block"), "doc_id"), blocks)
    unit = F.struct((-F.col("size")).alias("order"), "doc_id", "size", "part", "whole", "docs")
    grouped = (units.groupBy("source", "source_size", "target", block.alias("block"))
               .agg(F.array_sort(F.collect_list(unit)).alias("units"),
                    F.sum(F.col("size") * F.col("part")).alias("mass"),
                    F.sum(F.col("size") * (1 - F.col("part"))).alias("room")))
    # The pool's fractions are base + slope * part; mass and room are the words it can give and take.
    start = F.struct(F.lit(0.0).alias("base"), F.lit(1.0).alias("slope"), "mass", "room", F.lit(-1).alias("open"),
                     F.lit(0.0).alias("part"), F.array().cast("array<int>").alias("ups"))

    def meet(state: Column, unit: Column) -> Column:
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), state["base"] + state["slope"] * unit["part"]))
        return _let(F.struct(part.alias("part"), unit["size"].cast("double").alias("size")), lambda doc: _let(
            F.struct(F.greatest(F.lit(0.0), state["mass"] - doc["size"] * doc["part"]).alias("mass"),
                     F.greatest(F.lit(0.0), state["room"] - doc["size"] * (1 - doc["part"])).alias("room")),
            lambda pool: _let(
                F.struct(F.least(doc["size"] * (1 - doc["part"]), pool["mass"]).alias("take"),
                         F.least(doc["size"] * doc["part"], pool["room"]).alias("give")),
                lambda move: _let(
                    _draw(seed, level, unit["doc_id"]) * (move["take"] + move["give"]) < move["give"],
                    lambda takes: settle(state, doc, pool, move, takes)))))

    def settle(state: Column, doc: Column, pool: Column, move: Column, takes: Column) -> Column:
        words = F.when(takes, move["take"]).otherwise(-move["give"])
        part = F.when(doc["size"] > 0, doc["part"] + words / doc["size"]).otherwise(0.0)
        scale = 1 - F.when(takes, move["take"] / F.greatest(pool["mass"], F.lit(1e-12))).otherwise(
            move["give"] / F.greatest(pool["room"], F.lit(1e-12)))
        opens = part.between(EDGE, 1 - EDGE) & (state["open"] < 0)
        return F.struct(
            F.when(takes, state["base"] * scale).otherwise(1 - scale + state["base"] * scale).alias("base"),
            (state["slope"] * scale).alias("slope"),
            F.greatest(F.lit(0.0), pool["mass"] - words).alias("mass"),
            F.greatest(F.lit(0.0), pool["room"] + words).alias("room"),
            F.when(opens, F.size(state["ups"])).otherwise(state["open"]).alias("open"),
            F.when(opens, part).otherwise(state["part"]).alias("part"),
            F.concat(state["ups"], F.array(F.when(part > 0.5, 1).otherwise(0))).alias("ups"))

    folded = grouped.select("source", "source_size", "target", "units", F.aggregate("units", start, meet).alias("end"))
    each = folded.select("source", "source_size", "target", "end", F.posexplode("units").alias("at", "unit"))
    is_open = F.col("at") == F.col("end.open")
    rounded = (_draw(seed, level + 1000, F.col("unit.doc_id")) < F.col("end.part")).cast("int")
    up = F.when(is_open, rounded).otherwise(F.element_at("end.ups", F.col("at") + 1))
    return each.select("source", "source_size", "target", "unit.doc_id", "unit.size", "unit.whole", "unit.docs",
                       F.when(is_open, F.col("end.part")).otherwise(F.lit(0.0)).alias("part"),
                       up.alias("up"), is_open.alias("open"))
