"""Versioned table snapshots for atomic replace, upsert and exactly-once batches.

A table root holds one folder per written version, ``version=<number>_<id>``,
where the number is a time stamp or a streaming batch id. A version is
visible only once Spark has committed it (its ``_SUCCESS`` marker exists),
so readers always see a whole version, never a partial overwrite. Nothing
is ever rewritten or deleted in place: a retried write goes to a new folder,
and a version number that already has a committed folder is not written
again, so a replayed streaming batch is not applied twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed_names(spark: SparkSession, root: str) -> list[str]:
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(name)
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed versions under ``root`` by number (first committed folder wins)."""
    out: dict[int, str] = {}
    for name in _committed_names(spark, root):
        number = int(name[len(_PREFIX):].split("_", 1)[0])
        out.setdefault(number, f"{root.rstrip('/')}/{name}")
    return dict(sorted(out.items()))


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[max(versions)] if versions else None


def has_version(spark: SparkSession, root: str, version: int) -> bool:
    return int(version) in committed_versions(spark, root)


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  version: int | None = None) -> str:
    """Commit ``df`` as a new version of the table at ``root``.

    ``version`` defaults to the current time in milliseconds; a streaming
    job passes its batch id.
    """
    number = int(time.time() * 1000) if version is None else int(version)
    path = f"{root.rstrip('/')}/{_PREFIX}{number:015d}_{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_version(spark, root)
    return spark.read.parquet(path) if path else None


def read_all(spark: SparkSession, root: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """Every committed version read as one table (a log), one folder per version number.

    Versions may be partitioned; partition filters on the result prune folders.
    """
    paths = list(committed_versions(spark, root).values())
    if not paths:
        return None
    try:
        df = spark.read.option("basePath", root).parquet(*paths)
    except Exception as err:  # committed versions that hold no rows at all
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if schema is None:
        return df.drop("version")
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
