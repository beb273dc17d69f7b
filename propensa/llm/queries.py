"""The corpus operations applied to whole tables, with production parameters.

Each function takes a Spark session and the folder of the tables. Labels are
learned from three quarters of the documents, chosen by a checksum of their id;
the remaining quarter is held out to measure accuracy.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm.conversation_trie import digest_turns, prefix_trie, share_openings
from propensa.llm.curve_search import nearest_neighbours
from propensa.llm.decontamination import find_benchmark_items
from propensa.llm.html_wrapper import extract_main_text
from propensa.llm.language_id import predict_language, train_languages
from propensa.llm.license_scan import scan_licenses
from propensa.llm.minhash_dedup import minhash_components
from propensa.llm.quality import score_quality, train_quality
from propensa.llm.source_mixing import mix_sources
from propensa.llm.substring_dedup import remove_repeated_passages
from propensa.llm.token_alignment import align_tokenizers
from propensa.llm.token_counts import count_tokens
from propensa.llm.toxicity import score_toxicity, train_toxicity
from propensa.sources.tables import read_table


def held_out() -> Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with repeated passages of 50 words or more cut, and where they were."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, min_words=50)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at 85 % of shared three-word shingles."""
    return minhash_components(read_table(spark, base_dir, "documents"), width=3, percent=85)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, base_dir, "documents")
    trees = train_languages(docs.where(~held_out()).select("text", "lang"))
    return (predict_language(docs, trees)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which benchmark items every document holds."""
    return find_benchmark_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4,096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, base_dir, "documents"), model, limit=4096)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), every=50, k=5)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    model = train_toxicity(docs, labels)
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the training mix takes every document."""
    return mix_sources(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    kept_back = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, base_dir, "labels").where(~kept_back).select("doc_id", "quality"))
    return score_quality(docs, model).select("doc_id", kept_back.alias("held_out"), "score", "predicted")


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document's tokens line up between a byte-level and a SentencePiece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    per_document, _ = align_tokenizers(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                       os.path.join(folder, "piece_bpe_32k.model"))
    return per_document


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prefix trie of all conversations, after neighbouring ones got common openings.

    Conversations as stored rarely begin alike. Each takes up to eight first
    turns from the first conversation of its group of five, as if they had been
    sampled from the same prompts.
    """
    conv_id = F.col("conv_id")
    turns, conversations = share_openings(digest_turns(read_table(spark, base_dir, "conversations")),
                                          opening=F.crc32(conv_id.cast("string")) % 9, source=conv_id - conv_id % 5)
    return prefix_trie(turns, conversations)
