"""A ranking that is stored in score ranges, so that corrections rank only the ranges they touch.

Each month's customers are parted into ranges of the value score. A stored row
holds its place within its range, and its rank in the month is that place plus
the rows of all higher ranges. When corrected rows arrive, the ranges that they
leave or enter are ranked again; every other folder stays as it is, although all
ranks below may shift. Cut points of the execution groups are looked up by rank,
so reading the ranking needs neither a sort nor a shuffle of its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.operators.ordered import count_edges, join_small, quantile_spots
from propensa.plans.corrections import RANKED_COLUMNS
from propensa.plans.ingest import well_formed_latest
from propensa.plans.ranking import INNER_GROUP_QUANTILES, PRODUCTION_MODEL, rank_rows, score_rows, tlv_score
from propensa.session import scratch_path
from propensa.sources import extracts, period_table, tables

# Rows of a score range, and how many ranges (folders) a month may have.
RANGE_ROWS = 1_000_000
MOST_RANGES = 64
_ROW = ["p_codmes", "key_value", "puntuacion_tlv"]
_STORED = ["slot", "range", *_ROW]


def repaired_ranking(spark: SparkSession, base_dir: str, model: str = PRODUCTION_MODEL, root: str | None = None) -> DataFrame:
    """Every month's ranking after the landed lines have replaced their customers' rows.

    The ranking of the customer table is stored under ``root`` (by default a new
    folder under the checkpoint folder) and then repaired with the landed lines.
    Returns ``p_codmes, orden, key_value, puntuacion_tlv, grupo_ejec_tlv``, as
    ranking the corrected table from the start would.
    """
    root = root or scratch_path(spark, "stored_ranking")
    store_ranking(tlv_score(spark, base_dir, model), root)
    # Cached before it is filtered: a filter pushed below the parser would parse each line once a column.
    parsed = extracts.parse_lines(tables.extract_lines(spark, base_dir)).persist()
    landed = well_formed_latest(parsed).select(*RANKED_COLUMNS)
    repair_ranking(score_rows(landed, tables.model_scores(spark, base_dir), model), root)
    return read_ranking(spark, root)


def store_ranking(rows: DataFrame, root: str, range_rows: int = RANGE_ROWS) -> None:
    """Rank ``rows`` (``p_codmes, key_value, puntuacion_tlv``) by month into a new table under ``root``.

    The largest month gets ranges of about ``range_rows`` rows, but no more than
    ``MOST_RANGES`` of them; the other months get as many.
    """
    rows = rows.select(*_ROW).persist()
    months = rows.groupBy("p_codmes").agg(F.count("puntuacion_tlv").alias("n"))
    ranges = min(MOST_RANGES, math.ceil((months.agg(F.max("n")).first()[0] or 1) / range_rows))
    # Both outer cut points are left out again.
    cuts = rows.groupBy("p_codmes").agg(F.slice(
        F.percentile_approx("puntuacion_tlv", [i / ranges for i in range(ranges + 1)]), 2, ranges - 1).alias("cuts"))
    cuts.write.parquet(f"{root}/cuts")
    placed = _ranked(_in_ranges(rows, root))
    period_table.update(placed, f"{root}/ranking", lambda stored, new: new, period="slot")
    rows.unpersist()


def repair_ranking(rows: DataFrame, root: str) -> None:
    """Let ``rows`` replace all stored rows of the same customers and months.

    Customers that are not stored yet are added. One repair runs at a time.
    """
    spark = rows.sparkSession
    rows = rows.select(*_ROW).persist()
    new = _in_ranges(rows, root)
    stored = period_table.read(spark, f"{root}/ranking")
    left = stored.join(rows.select("p_codmes", "key_value"), ["p_codmes", "key_value"], "left_semi").select(*_STORED)
    moves = (new.withColumn("enters", F.lit(True)).unionByName(left.withColumn("enters", F.lit(False)))
             .persist())

    def merge(held: DataFrame, changes: DataFrame) -> DataFrame:
        rest = held.join(changes.select("p_codmes", "key_value"), ["p_codmes", "key_value"], "left_anti")
        return _ranked(rest.select(*_STORED).unionByName(changes.where("enters").select(*_STORED)))

    period_table.update(moves, f"{root}/ranking", merge, period="slot")
    moves.unpersist()
    rows.unpersist()


def read_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The stored ranking with each row's rank and execution group in its month."""
    stored = period_table.read(spark, f"{root}/ranking")
    # One row per month and range from here to the last joins.
    higher = Window.partitionBy("p_codmes").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (stored.groupBy("p_codmes", "range")
             .agg(F.count(F.lit(1)).alias("rows"), F.count("puntuacion_tlv").alias("valued"))
             .withColumn("above", F.coalesce(F.sum("rows").over(higher), F.lit(0))).persist())
    spots = (sizes.groupBy("p_codmes").agg(F.sum("valued").alias("n")).where("n > 0")
             .select("p_codmes", "n", F.explode(quantile_spots(F.col("n"), INNER_GROUP_QUANTILES)).alias("spot"))
             .select("p_codmes", "spot", F.explode(F.array(F.col("n") - F.col("spot.low"), F.col("n") - F.col("spot.high")))
                     .alias("orden")))
    wanted = (spots.join(sizes, "p_codmes").where("orden > above and orden <= above + rows")
              .select("p_codmes", "range", (F.col("orden") - F.col("above")).alias("place"), "spot").distinct())
    low, high = F.min("puntuacion_tlv"), F.max("puntuacion_tlv")
    edges = (stored.join(F.broadcast(wanted), ["p_codmes", "range", "place"]).groupBy("p_codmes", "spot")
             .agg((low + F.col("spot.share") * (high - low)).alias("edge"))
             .groupBy("p_codmes").agg(F.collect_list("edge").alias("edges")))
    months = join_small(sizes.select("p_codmes", "range", "above"), edges, ["p_codmes"], how="left")
    group = F.lit(10) - count_edges("puntuacion_tlv", F.col("edges"), strict=True)
    return (join_small(stored, months, ["p_codmes", "range"])
            .select("p_codmes", (F.col("above") + F.col("place")).alias("orden"), "key_value", "puntuacion_tlv",
                    group.cast("int").alias("grupo_ejec_tlv")))


def _in_ranges(rows: DataFrame, root: str) -> DataFrame:
    """Add each row's score range, the highest scores in the highest one, and the name of its folder.

    Missing scores have range -1. A month without stored cut points has one range.
    """
    cuts = rows.sparkSession.read.parquet(f"{root}/cuts")
    known = F.coalesce("cuts", F.array().cast("array<double>"))
    number = F.coalesce(count_edges("puntuacion_tlv", known, strict=False), F.lit(-1))
    return (join_small(rows, cuts, ["p_codmes"], how="left").withColumn("range", number)
            .withColumn("slot", F.concat_ws("_", F.col("p_codmes").cast("string"), "range")).select(*_STORED))


def _ranked(rows: DataFrame) -> DataFrame:
    """Add each row's place in its range, and bring together what goes into one file."""
    order = [F.desc_nulls_last("puntuacion_tlv"), F.asc_nulls_first("key_value")]
    ranked = rank_rows(rows, order, "place", by=["slot"])
    return ranked.repartition("slot", F.floor(F.col("place") / RANGE_ROWS))
