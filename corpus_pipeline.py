"""From raw documents to a training mix, in five stages.

Each stage takes the documents its predecessor kept and returns documents; the
last one adds how often the mix takes each of them. Stages are written as
Parquet and read again, so a lost executor or a restart repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm.decontamination import find_benchmark_items
from propensa.llm.language_id import UNDETERMINED, predict_language, train_languages
from propensa.llm.minhash_dedup import minhash_components
from propensa.llm.source_mixing import mix_sources
from propensa.llm.substring_dedup import remove_repeated_passages
from propensa.session import scratch_path
from propensa.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter."""
    trees = train_languages(docs.select("text", "lang"))
    known = predict_language(docs, trees).where(F.col("lang_pred") != UNDETERMINED).select("doc_id")
    return docs.join(known, "doc_id", "left_semi").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    kept = minhash_components(docs, width=5, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; all documents stay."""
    cut = remove_repeated_passages(docs, min_words=50, cuts="_cuts")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often the training mix takes each document."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
