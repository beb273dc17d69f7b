"""Finding benchmark items in documents by SimHash and exact similarity.

Where a document shares a word shingle with an item, a window as long as the
item is laid so that the two line up; anywhere else the similarity is zero.
Each window gets a 64-bit SimHash of its shingles. Four 16-bit blocks
index the items' fingerprints: two fingerprints within the radius agree up to
a quarter of it in one block at least, so looking up every block value that
close finds all of them. Items found this way are verified by the exact share
of their shingle weight that the window holds. Shingles weigh more, the fewer items of
the whole benchmark have them, also where it is searched for in parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.text_arrays import mix, text_blocks, window_hashes

RADIUS = 23
# Characters of benchmark text that are sent to the executors at once.
PART_CHARS = 16_000_000
_FILTER_BITS = 22
_MASKS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // 4 + 1)
                   for bits in combinations(range(16), n)], np.int64)


class ItemIndex:
    """Fingerprints and weighted shingles of benchmark items.

    ``spread`` tells how many of the benchmark's ``count`` items have a shingle:
    the shingles of these items in order, and their numbers of items.
    """

    def __init__(self, items: list[tuple[int, str]], width: int, spread: tuple[np.ndarray, np.ndarray], count: int):
        self.width = width
        column = pa.array([text for _, text in items], pa.string())
        self.ids, self.lengths, shingles = [], [], []
        for block in text_blocks(column):
            begin, end, first = block.words()
            words = block.word_hashes(begin, end)
            for k in range(len(block)):
                own = words[first[k]:first[k + 1]]
                if len(own) >= width:
                    self.ids.append(items[block.first + k][0])
                    self.lengths.append(len(own))
                    shingles.append(window_hashes(own, width))
        self.known = spread[0]
        self.weights = np.log1p(count / spread[1])
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.known & np.uint64((1 << _FILTER_BITS) - 1)] = True
        self.sets = [np.searchsorted(self.known, np.unique(s)) for s in shingles]
        self.totals = np.array([self.weights[s].sum() for s in self.sets])
        # For each known shingle: its items and its places in them.
        spots = sorted({(int(np.searchsorted(self.known, h)), item, at)
                        for item, s in enumerate(shingles) for at, h in enumerate(s)})
        self.spots = np.array(spots, np.int64).reshape(-1, 3)
        self.first_spot = np.searchsorted(self.spots[:, 0], np.arange(len(self.known) + 1))
        prints = [self.fingerprint(s) for s in shingles]
        self.blocks = [{} for _ in range(4)]
        for item, fingerprint in enumerate(prints):
            for k in range(4):
                self.blocks[k].setdefault((fingerprint >> 16 * k) & 0xFFFF, []).append(item)
        self.present = np.zeros((4, 1 << 16), bool)
        for k in range(4):
            self.present[k, list(self.blocks[k])] = True
        self.prints = prints

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Index of each shingle among the known ones, -1 for others."""
        found = np.full(len(shingles), -1)
        maybe = np.flatnonzero(self.filter[shingles & np.uint64((1 << _FILTER_BITS) - 1)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.known, shingles[maybe]), len(self.known) - 1)
            same = self.known[at] == shingles[maybe]
            found[maybe[same]] = at[same]
        return found

    def fingerprint(self, shingles: np.ndarray) -> int:
        bits = np.unpackbits(mix(np.unique(shingles)).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return int(np.packbits(2 * bits.sum(0) > len(bits), bitorder="little").view(np.uint64)[0])

    def near(self, fingerprint: int) -> set[int]:
        """All items whose fingerprint is within the radius."""
        found = set()
        for k in range(4):
            values = ((fingerprint >> 16 * k) & 0xFFFF) ^ _MASKS
            for value in values[self.present[k, values]].tolist():
                found.update(i for i in self.blocks[k][value] if (self.prints[i] ^ fingerprint).bit_count() <= RADIUS)
        return found

    def matches(self, shingles: np.ndarray, similarity: float) -> dict[int, tuple[int, int, float]]:
        """Per item found in a text: first word, number of words and similarity of the best window."""
        at = self.places(shingles)
        windows: dict[tuple[int, int], set[int]] = {}
        for place in np.flatnonzero(at >= 0).tolist():
            for _, item, offset in self.spots[self.first_spot[at[place]]:self.first_spot[at[place] + 1]].tolist():
                windows.setdefault((max(0, place - offset), self.lengths[item]), set()).add(item)
        best: dict[int, tuple[int, int, float]] = {}
        for (start, length), aligned in sorted(windows.items()):
            inside = shingles[start:start + length - self.width + 1]
            own = np.unique(at[start:start + len(inside)])
            for item in self.near(self.fingerprint(inside)) & aligned:
                both = np.intersect1d(own, self.sets[item], assume_unique=True)
                share = float(self.weights[both].sum() / self.totals[item])
                if share >= similarity - 1e-12 and share > best.get(self.ids[item], (0, 0, 0.0))[2]:
                    best[self.ids[item]] = (start, length, min(share, 1.0))
        return best


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, width: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """Mark documents that hold benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. An item is found where a window of its
    length holds at least ``similarity`` of its weighted ``width``-word
    shingles. Returns one row per row of ``docs``: ``doc_id, contaminated,
    matches`` (an array of ``item_id, first_word, words, similarity``, empty
    for null texts and clean ones). Items that are null or shorter than a
    shingle identify nothing. A benchmark beyond ``PART_CHARS`` characters is
    searched for in parts, one pass over the documents each.
    """
    kind = "array<struct<item_id:long,first_word:long,words:long,similarity:double>>"
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(chars / PART_CHARS))
    found = docs.select("doc_id", "text", F.array().cast(kind).alias("matches"))
    shingles = items.mapInArrow(_shingles(width), "shingle long, first int")
    spread = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    count = shingles.agg(F.sum("first")).first()[0] or 0
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        table = own.mapInArrow(_shingles(width), "shingle long, first int").select("shingle").distinct().join(spread, "shingle").toArrow()
        known = table["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        rows = [(r[0], r[1]) for r in own.orderBy("item_id").collect()]
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex(rows, width, (known[order], table["n"].to_numpy()[order]), count))
        found = found.mapInArrow(_search(index, similarity), found.schema)
    return found.select("doc_id", (F.size("matches") > 0).alias("contaminated"), "matches")


def _shingles(width: int):
    """Every item's distinct shingles; ``first`` is 1 for one of them, so that its sum counts the items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                begin, end, first = block.words()
                words = block.word_hashes(begin, end)
                for a, b in zip(first[:-1], first[1:]):
                    own = np.unique(window_hashes(words[a:b], width))
                    yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array((np.arange(len(own)) == 0).astype(np.int32))],
                                                     ["shingle", "first"])
    return run


def _search(shared, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            column = batch.column("matches").to_pylist()
            for block in text_blocks(batch.column("text")):
                begin, end, first = block.words()
                shingles = window_hashes(block.word_hashes(begin, end), index.width)
                hits = np.flatnonzero(index.places(shingles) >= 0)
                texts = np.unique(np.searchsorted(first, hits, side="right") - 1)
                for k in texts.tolist():
                    own = shingles[first[k]:max(first[k], first[k + 1] - index.width + 1)]
                    column[block.first + k] += [
                        {"item_id": item, "first_word": at, "words": words, "similarity": share}
                        for item, (at, words, share) in sorted(index.matches(own, similarity).items())]
            yield batch.set_column(2, batch.schema.field("matches"), pa.array(column, batch.schema.field("matches").type))

    return run
