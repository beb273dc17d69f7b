"""The quality classifier: pair sums against a plain version, held-out accuracy, odd rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from propensa.llm import quality, queries
from propensa.llm.text_arrays import text_blocks

TEXTS = ["", "plain words of a plain text", "LOUD!! LOUD!! WORDS!!", "a | b | c", "übel ñandú " * 50, "\n\t ", "7 7 7 7"]


def test_pair_sums_equal_adding_every_pair():
    rng = np.random.default_rng(1)
    model = quality.QualityModel(0.3, rng.normal(size=quality.SIZE), rng.normal(size=(quality.SIZE, 3)))
    block, = text_blocks(pa.array(TEXTS))
    features, values, edges = quality.describe(block)
    for k, score in enumerate(model.scores(block)):
        own = [(int(f), v) for f, v in zip(features[edges[k]:edges[k + 1]], values[edges[k]:edges[k + 1]])]
        margin = 0.3 + sum(model.linear[f] * v for f, v in own)
        margin += sum(model.factors[f] @ model.factors[g] * v * w for (f, v), (g, w) in combinations(own, 2))
        assert np.isclose(score, 1 / (1 + np.exp(-margin)))


def test_a_text_is_described_alike_in_any_block():
    whole, = text_blocks(pa.array(TEXTS))
    features, values, edges = quality.describe(whole)
    for k, text in enumerate(TEXTS):
        alone, = text_blocks(pa.array([text]))
        own = quality.describe(alone)
        assert own[0].tolist() == features[edges[k]:edges[k + 1]].tolist()
        assert np.allclose(own[1], values[edges[k]:edges[k + 1]])


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    rows = queries.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)


def test_odd_rows_and_missing_labels(spark):
    # Made-up documents; the extra columns have names that the classifier uses itself.
    docs = spark.createDataFrame([(1, None, "x", 0.5), (1, "", "y", 0.1), (2, "some text", None, None), (3, "word " * 100_000, "z", 1.0)],
                                 "doc_id long, text string, label string, score double")
    only_good = spark.createDataFrame([(2, 1), (3, 1), (3, None), (9, 1)], "doc_id long, quality int")
    model = quality.train_quality(docs, only_good)
    rows = quality.score_quality(docs, model).collect()
    assert sorted(r["doc_id"] for r in rows) == [1, 1, 2, 3]
    assert len({r["score"] for r in rows}) == 1 and all(0 < r["score"] < 1 and r["predicted"] == 1 for r in rows)
    assert quality.score_quality(docs.limit(0), model).count() == 0
    assert quality.train_quality(docs.limit(0), only_good.limit(0)).scores(next(text_blocks(pa.array(["a"]))))[0] == 0.5
