"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. The probability
of the next byte comes from the longest context that the language has seen; a
byte that is new there costs an escape and is coded by the next shorter
context. The statistics are frozen after training, so a text's exact code
length in each language is a sum of table entries, and the language that codes
it shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.text_arrays import text_blocks

UNDETERMINED = "und"
_FOLD = np.arange(256)
_FOLD[65:91] += 32


@dataclass
class ContextTrees:
    """Frozen context trees: the cost in bits of each byte after each kept context, per language."""

    languages: list[str]
    symbols: np.ndarray  # byte value -> symbol; 0 for bytes never seen
    contexts: np.ndarray  # three symbols -> longest kept context
    bits: np.ndarray  # kept context, symbol, language -> code length

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text in each language; a text begins after a line feed."""
        size = int(self.symbols.max()) + 1
        coded = self.symbols[data]
        start = self.symbols[10]
        before = [np.concatenate([np.full(k, start), coded])[:len(coded)] for k in (1, 2, 3)]
        for first in offsets[:-1]:
            for k in (1, 2, 3):
                before[k - 1][first:first + k] = start
        state = self.contexts[(before[2] * size + before[1]) * size + before[0]]
        costs = self.bits[state * size + coded]
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            total[filled] = np.add.reduceat(costs, offsets[filled], axis=0, dtype=np.float64)
        return total


def train_languages(labelled: DataFrame, docs_per_language: int = 2000, kept_contexts: int = 12_000) -> ContextTrees:
    """Learn the context trees from ``text`` and ``lang``.

    About ``docs_per_language`` texts of each language are used, chosen by a
    hash of the text; that and ``kept_contexts``, the number of two- and
    three-byte contexts kept (the most frequent of every language), bound the model. Rows with a
    null text or language are ignored. Without any labelled text the trees have
    no language.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    chosen = known.where((F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003) < share[F.col("lang")])

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for block in text_blocks(batch.column("text")):
                data = _FOLD[block.data]
                edge = np.concatenate([np.full(3, 10), data])
                codes = (edge[:-3] << 24) | (edge[1:-2] << 16) | (edge[2:-1] << 8) | data
                own = np.repeat(langs[block.first:block.first + len(block)], np.diff(block.offsets))
                for lang in set(langs[block.first:block.first + len(block)]):
                    gram, count = np.unique(codes[own == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(count)],
                        ["lang", "gram", "n"])

    counted = (chosen.select("lang", "text").mapInArrow(grams, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    which = {lang: k for k, lang in enumerate(languages)}
    lang = np.array([which[x] for x in counted["lang"].to_pylist()], np.int64)
    return _freeze(languages, lang, counted["gram"].to_numpy(), counted["n"].to_numpy(), kept_contexts)


def _freeze(languages: list[str], lang: np.ndarray, gram: np.ndarray, count: np.ndarray,
            kept_contexts: int) -> ContextTrees:
    """Turn counts of four-byte strings into code lengths with escapes."""
    used = np.unique(np.append(gram & 255, 10))
    symbols = np.zeros(256, np.int64)
    symbols[used] = np.arange(1, len(used) + 1)
    size = len(used) + 1
    parts = [symbols[(gram >> shift) & 255] for shift in (24, 16, 8, 0)]
    shape = (size, len(languages))
    flat = np.full(shape, 1 / size)

    def seen(keys: np.ndarray, rows: int) -> np.ndarray:
        table = np.zeros((rows, size, len(languages)))
        np.add.at(table, (keys, parts[3], lang), count)
        return table

    def blend(table: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Seen bytes by their counts, an escape to the shorter context for the rest."""
        total, kinds = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        return table / np.maximum(total + kinds, 1) + escape * shorter

    none = blend(seen(np.zeros(len(gram), np.int64), 1), flat[None])
    one = blend(seen(parts[2], size), none)
    pairs, triples = parts[1] * size + parts[2], (parts[0] * size + parts[1]) * size + parts[2]
    bits, contexts = [one], np.tile(np.arange(size, dtype=np.int32), size * size)
    first = size
    shorter_of = one
    for keys, span in ((pairs, size * size), (triples, size**3)):
        # A context counts by its share in the language that uses it most, so that rarer languages keep theirs.
        weight = np.max([np.bincount(keys[lang == k], count[lang == k], span) / max(count[lang == k].sum(), 1)
                         for k in range(len(languages))], axis=0)
        kept = np.argsort(-weight, kind="stable")[:kept_contexts]
        kept = np.sort(kept[weight[kept] > 0])
        place = np.full(span, -1)
        place[kept] = np.arange(len(kept))
        held = place[keys] >= 0
        table = np.zeros((len(kept), size, len(languages)))
        np.add.at(table, (place[keys[held]], parts[3][held], lang[held]), count[held])
        if span == size * size:
            table = blend(table, one[kept % size])
            contexts = contexts.reshape(size, size * size)
            contexts[:, kept] = first + np.arange(len(kept))
            contexts = contexts.ravel()
        else:
            table = blend(table, np.concatenate(bits)[contexts[kept]])
            contexts[kept] = first + np.arange(len(kept))
        bits.append(table)
        first += len(kept)
    cost = -np.log2(np.concatenate(bits)).astype(np.float32)
    return ContextTrees(languages, symbols, contexts, cost.reshape(-1, len(languages)))


def predict_language(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id, lang_pred, score, bits_per_byte``, one row per row of ``docs``.

    ``score`` is the share of the chosen language when each language weighs
    2 ** -(code length). Texts that are null or without a letter get ``und``
    with score 0, as do all texts if the trees know no language. Only ``text``
    decides; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = np.array([*trees.languages, UNDETERMINED], object)
        for batch in batches:
            column = batch.column("text")
            for block in text_blocks(column, 1 << 20):
                own = column.slice(block.first, len(block)).to_pylist()
                clear = np.array([any(map(str.isalpha, t or "")) for t in own]) & bool(trees.languages)
                best = np.full(len(block), len(trees.languages))
                score, rate = np.zeros(len(block)), np.zeros(len(block))
                if clear.any():
                    bits = trees.code_lengths(_FOLD[block.data], block.offsets)
                    low = bits.min(1)
                    best = np.where(clear, bits.argmin(1), best)
                    score = np.where(clear, 1 / np.exp2(low[:, None] - bits).sum(1), 0)
                    rate = low / np.maximum(np.diff(block.offsets), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)), pa.array(names[best], pa.string()),
                     pa.array(score), pa.array(rate)], ["doc_id", "lang_pred", "score", "bits_per_byte"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, bits_per_byte double")
