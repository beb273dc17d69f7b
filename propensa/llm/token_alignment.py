"""Aligning two tokenizers over a corpus by the places where both end a token.

Every text is encoded by a byte-level BPE vocabulary (side A) and a
SentencePiece vocabulary (side B). The running byte lengths of each side's
tokens are the keys of a dictionary from end to token index. Ends that both
dictionaries have cut the two id lists into groups that cover the same bytes,
and the tokens that end a group together are linked. Counted over the corpus,
links tell which A token stands for a B token most often.

Encoding is the costly part and happens once: each text's groups are reduced to
its distinct links with their counts, which are written to the checkpoint folder
and read again to count the corpus and to look the counts up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.operators.ordered import join_small
from propensa.session import scratch_path

SPACE = "▁"
# How byte-level vocabularies split a text before they merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts encoded together; the memory of a task follows from these and the longest text.
TOGETHER = 32


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others take the letters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def common_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every end that both sides have, in order, how many tokens of A and of B lie before it."""
    # A text's ends are offsets into it, so an array over its bytes serves as the dictionary from end to index.
    index_a = np.zeros(max(ends_a[-1], ends_b[-1]) + 1 if len(ends_a) and len(ends_b) else 1, np.int64)
    index_a[ends_a] = np.arange(1, len(ends_a) + 1)
    common = np.flatnonzero(index_a[ends_b]) if len(ends_a) else np.zeros(0, np.int64)
    return np.column_stack([index_a[ends_b[common]], common + 1])


class Aligner:
    """Encodes texts with both vocabularies and cuts the ids into groups."""

    def __init__(self, path_a: str, path_b: str):
        with open(path_a, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = byte_letters()
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        ranks = {bytes(letters[c] for c in token): k for token, k in model["vocab"].items()}
        # The same merges in the same order, in a faster encoder.
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.bytes_a[k] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(SPACE, " ").encode()
                        for k, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        if not all(self.bytes_a) or not all(self.bytes_b):
            raise ValueError("a vocabulary holds a token without bytes; its end can't be told from its neighbour's")
        self.lengths = [np.array(list(map(len, table)), np.int64) for table in (self.bytes_a, self.bytes_b)]
        # An id as text: within its group, and as the last one of its side.
        size_a, size_b = len(self.bytes_a), len(self.bytes_b)
        self.names = [f"{k}," for k in range(size_a)] + [f"{k}|" for k in range(size_a)] \
            + [f"{k}," for k in range(size_b)] + [f"{k};" for k in range(size_b)]

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each text's ids on both sides and its groups; all empty where a side changes the text."""
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            data = f" {text}".encode() if text else b""
            a = self.a.encode_ordinary(f" {text}") if text else []
            if (not data or b"".join(map(self.bytes_a.__getitem__, a)) != data
                    or b"".join(map(self.bytes_b.__getitem__, b)) != data):
                a = b = []
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            yield a, b, common_groups(self.lengths[0][a].cumsum(), self.lengths[1][b].cumsum())

    def digest(self, a: np.ndarray, b: np.ndarray, groups: np.ndarray) -> str:
        """SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``; empty without groups."""
        if not len(groups):
            return ""
        sizes_a, sizes_b = np.diff(groups, axis=0, prepend=0).T
        a, b = a.copy(), b + 2 * len(self.bytes_a)
        a[groups[:, 0] - 1] += len(self.bytes_a)
        b[groups[:, 1] - 1] += len(self.bytes_b)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(groups[:, 1] - sizes_b, sizes_a)] = a
        order[np.arange(len(b)) + np.repeat(groups[:, 0], sizes_b)] = b
        return sha256("".join(map(self.names.__getitem__, order.tolist()))[:-1].encode()).hexdigest()


@lru_cache(1)
def _aligner(file_a: str, file_b: str) -> Aligner:
    return Aligner(SparkFiles.get(file_a), SparkFiles.get(file_b))


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> tuple[DataFrame, DataFrame]:
    """Align every text of ``docs`` (``doc_id, text``; other columns are ignored).

    ``path_a`` is a tokenizers file of a byte-level BPE, ``path_b`` a
    SentencePiece model that puts a space before every text; a space is put
    before the texts for A. Returns two tables.

    * Per row of ``docs``: ``doc_id, n_a, n_b`` (tokens)``, n_groups, n_links,
      n_best`` (links to the A token that the corpus links most often to their B
      token, ties included)``, count_sum`` (the corpus counts of its links,
      summed) and ``groups_sha256``. Null and empty texts, and texts that a side
      does not give back byte for byte, have no tokens: zeros and an empty digest.
    * Per linked pair of ids: ``a_id, b_id, links, best``.
    """
    spark = docs.sparkSession
    for path in (path_a, path_b):
        spark.sparkContext.addFile(path)
    files = [p.rstrip("/").rsplit("/", 1)[-1] for p in (path_a, path_b)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for batch in batches:
            for first in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(first, TOGETHER)
                counts, digests, pairs, times = [], [], [], []
                for a, b, groups in aligner.align(part.column("text").to_pylist()):
                    counts.append((len(a), len(b), len(groups), len(groups)))
                    digests.append(aligner.digest(a, b, groups))
                    ends = groups - 1
                    pair, n = np.unique((a[ends[:, 0]] << 32) | b[ends[:, 1]], return_counts=True)
                    pairs.append(pair)
                    times.append(n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(digests, pa.string()),
                     pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
                    ["doc_id", *_COUNTS, "groups_sha256", "pairs", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(c + ' long' for c in _COUNTS)}, groups_sha256 string, pairs array<long>, times array<long>"
    path = scratch_path(spark, "aligned")
    # Numbered before writing: rows may share a doc_id.
    (docs.select("doc_id", "text").mapInArrow(run, schema)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    aligned = spark.read.parquet(path)

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")) \
        .select("row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    totals = links.groupBy("pair").agg(F.sum("times").alias("links"))
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = totals.groupBy(b_id.alias("b_id")).agg(F.max("links").alias("highest"))
    pairs = (totals.withColumn("b_id", b_id).join(highest, "b_id")
             .select("pair", "links", (F.col("links") == F.col("highest")).alias("best")).persist())
    # The pair table is broadcast only if it is small (see join_small), else both sides are shuffled.
    sums = join_small(links, pairs, ["pair"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("links")).alias("count_sum"))
    per_doc = (aligned.drop("pairs", "times").join(sums, "row", "left")
               .select("doc_id", *_COUNTS, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")],
                       "groups_sha256"))
    return per_doc, pairs.select(F.shiftright("pair", 32).alias("a_id"), b_id.alias("b_id"), "links", "best")
