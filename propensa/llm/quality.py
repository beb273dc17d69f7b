"""Quality scores from a factorisation machine over hashed words, text structure and size.

A text becomes a sparse vector. One part holds its hashed words, weighted by
how often they occur. The other part says, for each structure statistic
(upper case, symbols, digits, repeated words, word length) and for the text's
size, which of a few ranges it falls in. The model adds a weight per feature
and, for every pair of features, the product of their factor vectors, so that it
learns which words or sizes matter in which kind of text.

The sum over all pairs is half the difference between the squared sum and the
sum of squares of the factor vectors, so that scoring takes time in proportion
to the words of a text, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.text_arrays import Block, text_blocks
from propensa.session import checkpoint_dir

WORDS = 1 << 12
FACTORS = 8
# Upper ends of the ranges of a share; the last range is open.
SHARES = np.array([0.002, 0.01, 0.03, 0.07, 0.15, 0.3, 0.6])
LENGTHS = np.array([3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 12.0])
SIZES = 4.0 ** np.arange(2, 9)
STATISTICS = 6
RANGES = len(SHARES) + 1
SIZE = WORDS + STATISTICS * RANGES

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~np.isin(_BYTES, list(b".,;:'\"-?"))


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of whole numbers between consecutive edges, zero where two edges are equal."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[edges])


def describe(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sparse vectors of a block's texts: feature numbers, their values, and where each text begins.

    The word part of a text with words has length one, every range counts one.
    """
    begin, end, first = block.words()
    hashes = block.word_hashes(begin, end)
    count, size = np.diff(first), np.diff(block.offsets)
    letters = np.maximum(_sums(_LETTER[block.data], block.offsets), 1)
    repeated = np.zeros(len(hashes), np.int64)
    repeated[1:] = hashes[1:] == hashes[:-1]
    repeated[first[:-1][count > 0]] = 0
    shares = [_sums(_UPPER[block.data], block.offsets) / letters,
              _sums(_SYMBOL[block.data], block.offsets) / np.maximum(size, 1),
              _sums(_DIGIT[block.data], block.offsets) / np.maximum(size, 1),
              _sums(repeated, first) / np.maximum(count, 1)]
    ranges = np.column_stack([*(np.searchsorted(SHARES, s) for s in shares),
                              np.searchsorted(LENGTHS, _sums(end - begin, first) / np.maximum(count, 1)),
                              np.searchsorted(SIZES, size)])
    text = np.arange(len(block))
    words = np.repeat(text, count) * SIZE + (hashes % np.uint64(WORDS)).astype(np.int64)
    places = text[:, None] * SIZE + WORDS + np.arange(STATISTICS) * RANGES + ranges
    keys, times = np.unique(np.concatenate([words, places.ravel()]), return_counts=True)
    edges = np.searchsorted(keys, np.arange(len(block) + 1) * SIZE)
    features = keys % SIZE
    is_word = features < WORDS
    length = np.sqrt(np.add.reduceat(np.where(is_word, times, 0).astype(float) ** 2, edges[:-1]))
    return features, np.where(is_word, times / np.repeat(np.maximum(length, 1), np.diff(edges)), 1.0), edges


@dataclass
class QualityModel:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, block: Block) -> np.ndarray:
        """The probability of good quality of each text of a block."""
        features, values, edges = describe(block)
        margin = self.bias + np.add.reduceat(self.linear[features] * values, edges[:-1])
        for factor in self.factors.T:
            part = factor[features] * values
            margin += (np.add.reduceat(part, edges[:-1]) ** 2 - np.add.reduceat(part ** 2, edges[:-1])) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -700, 700)))


def train_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 3_000, rounds: int = 100) -> QualityModel:
    """Fit the machine to ``doc_id, text`` and their labels ``doc_id, quality`` (0 or 1).

    About ``max_docs`` documents of each label are used, chosen by a hash of
    the id before any text is read. Rows with a null text or label are ignored.
    If one label is missing, every text gets the share of good ones.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    share = (F.when(F.col("quality") == 1, max_docs / max(sizes.get(1, 0), 1))
             .otherwise(max_docs / max(sizes.get(0, 0), 1)))
    few = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                features, values, edges = describe(block)
                lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x)) for x in (features, values)]
                yield pa.RecordBatch.from_arrays(
                    [*lists, batch.column("quality").slice(block.first, len(block)).cast(pa.float64())],
                    ["places", "weights", "label"])

    vector = F.udf(lambda places, weights: Vectors.sparse(SIZE, places, weights), VectorUDT())
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(few), "doc_id")
            .select("text", "quality").mapInArrow(described, "places array<bigint>, weights array<double>, label double")
            .select(vector("places", "weights").alias("features"), "label").checkpoint().persist())
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not good or not bad:
        share = (good + 1) / (good + bad + 2)
        return QualityModel(float(np.log(share / (1 - share))), np.zeros(SIZE), np.zeros((SIZE, FACTORS)))
    fitted = FMClassifier(factorSize=FACTORS, maxIter=rounds, stepSize=0.05, regParam=0.001, initStd=0.05, seed=1).fit(rows)
    rows.unpersist()
    return QualityModel(float(fitted.intercept), fitted.linear.toArray(), fitted.factors.toArray())


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``.

    ``score`` (0 to 1) is the probability that the text is of good quality,
    ``predicted`` is 1 from ``threshold`` on. A null text is scored as an empty
    one. Only ``text`` decides; other columns are ignored. The model has a fixed
    size, so it is sent to every task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, len(block)),
                                                  pa.array(shared.value.scores(block))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
