"""Joins of many rows with one row per key where a few keys may hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in this many rows is frequent, so there are fewer frequent keys than this.
FREQUENT = 1000
# Tasks that the rows of a frequent key are dealt over.
PARTS = 64


def join_per_key(rows: DataFrame, groups: DataFrame, keys: Sequence[str], uses: str, deal_by: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, one row per combination of the non-null ``keys``.

    ``groups`` has in ``uses`` how many rows each key has; it is read several
    times, so it should be cheap to read. Rows of frequent keys are dealt over
    several tasks by the column ``deal_by``. The columns of both are returned.
    """
    total = groups.agg(F.sum(uses)).first()[0] or 0
    frequent = F.col(uses) * FREQUENT > total
    few = F.broadcast(groups.where(frequent).select(*keys, F.lit(True).alias("_frequent")))
    part = F.when(F.col("_frequent"), F.pmod(F.xxhash64(deal_by), F.lit(PARTS)).cast("int")).otherwise(0)
    dealt = rows.join(few, list(keys), "left").withColumn("_part", part).drop("_frequent")
    parts = F.when(frequent, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(groups.withColumn("_part", F.explode(parts)), [*keys, "_part"]).drop("_part")
