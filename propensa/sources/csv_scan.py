"""Reading a delimited customer file with a header.

With a schema the file is read directly. Without one, every column is read
as text, the pandas null spellings become nulls, and each column's type is
chosen by one aggregate over the whole file: boolean when every value is a
boolean spelling, bigint when every value is an integer, double when every
value parses as a number, text otherwise. A key column stays text, so
leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensa.sources.extracts import NULL_SPELLINGS, PROFILE_BOOLEANS

_INT = r"^-?[0-9]+$"
_DECIMAL = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI]nf(inity)?)$"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             text_columns: tuple[str, ...] = ("key_value",)) -> DataFrame:
    # A quoted field may hold line breaks.
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    raw = reader.option("inferSchema", False).csv(path)
    raw = raw.select(*[F.when(~F.col(c).isin(*NULL_SPELLINGS), F.col(c)).alias(c)
                       for c in raw.columns])
    checks = []
    for i, c in enumerate(raw.columns):
        v = F.col(c)
        checks += [F.count_if(v.isNotNull() & ~v.isin(*PROFILE_BOOLEANS)).alias(f"b{i}"),
                   F.count_if(v.isNotNull() & ~v.rlike(_INT)).alias(f"i{i}"),
                   F.count_if(v.isNotNull() & ~v.rlike(_DECIMAL)).alias(f"d{i}"),
                   F.count(v).alias(f"n{i}")]
    stats = raw.agg(*checks).collect()[0]
    cols = []
    for i, c in enumerate(raw.columns):
        v = F.col(c)
        if c in text_columns:
            cols.append(v.alias(c))
        elif stats[f"n{i}"] == 0:
            cols.append(v.try_cast("double").alias(c))
        elif stats[f"b{i}"] == 0:
            cols.append(F.lower(v).isin("true").alias(c))
        elif stats[f"i{i}"] == 0:
            cols.append(v.try_cast("bigint").alias(c))
        elif stats[f"d{i}"] == 0:
            cols.append(v.try_cast("double").alias(c))
        else:
            cols.append(v.alias(c))
    return raw.select(*cols)
