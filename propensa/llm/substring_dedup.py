"""Removal of repeated passages by hashing lines, cut into their sentences.

Passages are often pasted into the middle of a line, so lines alone would miss
them. Every sentence is normalised (white space runs become one space, ends
trimmed, lower case) and reduced to a 128-bit digest. Digests are grouped over
the whole corpus; the earliest sentence, by document id and position, stays and
all others are repeats. A passage is a run of neighbouring repeats. Where it was
pasted into the middle of a sentence, the text around it hides its first or last
sentence, so each run is lengthened word by word as far as the text beside the
earliest sentences agrees. Runs with enough words are then cut from the text.
Short phrases that many documents share on their own therefore stay, and a
passage of several sentences goes as a whole.

Scripts without spaces between words (Chinese, Japanese, Thai, Lao, Burmese and
Khmer) count every character as a word, with the marks that follow it. Their
sentences end at their own full stops without a space after them, and Thai and
its neighbours at spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.frequent_keys import join_per_key
from propensa.session import checkpoint_dir

CUTS = "array<struct<start:int,length:int>>"
_FOUND = "_found_in_passages"
# Thai and Lao; Burmese; Khmer. They put spaces between phrases.
_PHRASED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
# These and kana, Chinese characters and their extensions.
_UNSPACED = _PHRASED + "\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_END = re.compile(rf"[.!?]+[^\w\s]*[^\S\n]+|[。！？｡]+[」』）”’]*[^\S\n]*|(?<=[{_PHRASED}])[^\S\n]+|\n")
_WORD = re.compile(rf"[{_UNSPACED}][^\w\s]*|[^\s{_UNSPACED}]+")
_SPACED_END = re.compile(r"[.!?]+[^\w\s]*[^\S\n]+|\n")
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}。！？｡]")


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, cuts: str = "removed") -> DataFrame:
    """Keep the first occurrence of every repeated passage of at least ``min_words`` words.

    ``docs`` needs ``doc_id`` (unique integer) and ``text``. All its rows and
    columns are returned with the passages cut from ``text``, plus ``cuts``
    (in place of a column of that name): an array of ``start, length`` in characters of the original text, in
    order, each with the white space that ended the passage (empty if nothing was
    cut; null texts stay null).
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop(cuts)
    sentences = docs.select("doc_id", "text").mapInArrow(
        _digests, "high long, low long, doc_id long, at int, words int, before int, after int")
    first = (sentences.groupBy("high", "low")
             .agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("at").alias("uses"))
             .where("uses > 1").checkpoint())
    runs = (join_per_key(sentences, first, ["high", "low"], "uses", "doc_id").where(F.struct("doc_id", "at") != F.col("first"))
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("at", "words", "before", "after", F.col("first.doc_id").alias("source"),
                                         F.col("first.at").alias("place"))).alias("repeats"))
            .mapInArrow(_runs(min_words), "doc_id long, first int, last int, at int, source long, pair int").checkpoint())
    wanted = (runs.where("pair >= 0").groupBy(F.col("source").alias("doc_id"))
              .agg(F.collect_set("pair").alias(_FOUND)))
    # All columns and documents, so that Spark shuffles the texts once for this join and the last one.
    beside = docs.join(wanted, "doc_id", "left").mapInArrow(_pairs, "source long, pair int, text string")
    found = (runs.join(beside, ["source", "pair"], "left")
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "at", "text")).alias(_FOUND)))
    joined = docs.join(found, "doc_id", "left").select(*docs.columns, _FOUND)
    schema = docs.withColumn(_FOUND, F.array().cast(CUTS)).schema
    return joined.mapInArrow(_cutter(min_words), schema).withColumnRenamed(_FOUND, cuts)


def _has_unspaced(text: str) -> bool:
    try:
        text.encode("latin-1")  # far faster than the search, and enough for most texts
        return False
    except UnicodeEncodeError:
        return _ANY_UNSPACED.search(text) is not None


def words_of(text: str) -> list[str]:
    """The words of a text; a character of a script without spaces is one."""
    return _WORD.findall(text) if _has_unspaced(text) else text.split()


def sentence_starts(text: str) -> list[int]:
    """Where each sentence with words starts, and the end of the text; a line feed always ends a sentence."""
    starts, start = [], 0
    end_of = _END if _has_unspaced(text) else _SPACED_END
    for end in [*(m.end() for m in end_of.finditer(text)), len(text)]:
        if text[start:end].strip():
            starts.append(start)
        start = end
    return [*starts, len(text)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest, place and words of every sentence, and the words of its neighbours, one batch per document."""
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            digests, sizes = [], [0]
            text = text.as_py() or ""
            starts = sentence_starts(text)
            split = _WORD.findall if _has_unspaced(text) else str.split
            for start, end in zip(starts, starts[1:]):
                words = split(text[start:end].lower())
                digests.append(blake2b(" ".join(words).encode(), digest_size=16).digest())
                sizes.append(len(words))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            sizes = np.array([*sizes, 0], np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array([doc_id] * len(digests), pa.int64()),
                 pa.array(np.arange(len(digests), dtype=np.int32)), *map(pa.array, (sizes[1:-1], sizes[:-2], sizes[2:]))],
                ["high", "low", "doc_id", "at", "words", "before", "after"])


def _runs(min_words: int):
    """Runs of neighbouring repeats that have enough words together with the sentences beside them.

    There is one row for each end of a run and each place its sentences come
    from: ``at`` is the first of the two sentences that meet at this end, and
    ``pair`` the first of their counterparts in the document ``source``. A run
    without such an end has one row with the pair -1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("repeats")
            flat = lists.flatten()
            at, words, before, after, source, place = (
                flat.field(k).to_numpy(zero_copy_only=False) for k in range(6))
            doc = np.repeat(batch.column("doc_id").to_numpy(), lists.value_lengths().to_numpy())
            order = np.lexsort((at, doc))
            at, words, before, after, source, place, doc = (
                c[order] for c in (at, words, before, after, source, place, doc))
            begins = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)])[:len(doc)])
            ends = np.append(begins[1:], len(doc))
            rows = []
            if len(begins):
                enough = np.add.reduceat(words.astype(np.int64), begins) + before[begins] + after[ends - 1] >= min_words
                for low, high in zip(begins[enough].tolist(), ends[enough].tolist()):
                    own, first, last = int(doc[low]), int(at[low]), int(at[high - 1])
                    shifts = set(zip(source[low:high].tolist(), (place[low:high] - at[low:high]).tolist()))
                    sides = [first - 1] * bool(before[low]) + [last] * bool(after[high - 1])
                    asked = [(own, first, last, k, doc_id, k + shift) for k in sides for doc_id, shift in shifts if k + shift >= 0]
                    rows += asked or [(own, first, last, first, own, -1)]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                ["doc_id", "first", "last", "at", "source", "pair"])

    return run


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted sentence together with the next one."""
    for batch in batches:
        rows = []
        for doc_id, text, wanted in zip(batch.column("doc_id"), batch.column("text"), batch.column(_FOUND)):
            if wanted.is_valid:
                text = text.as_py()
                starts = sentence_starts(text)
                rows += [(doc_id.as_py(), k, text[starts[k]:starts[k + 2]]) for k in wanted.as_py() if k + 2 < len(starts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 3, [pa.int64(), pa.int32(), pa.string()])],
            ["source", "pair", "text"])


def _agreeing(own: list[str], other: list[str]) -> int:
    """How many words two texts share from their start."""
    return next((k for k, (a, b) in enumerate(zip(own, other)) if a != b), min(len(own), len(other)))


def cut_runs(text: str, ends: list[dict], min_words: int) -> tuple[str, list[dict]]:
    """Cut the runs of sentences ``first`` to ``last`` that have enough words once lengthened.

    Each entry also has ``text``, two sentences from elsewhere that may agree
    with the sentences ``at`` and ``at + 1`` at one end of the run.
    """
    starts = sentence_starts(text)
    longer: dict[tuple[int, int], list[int]] = {}
    for end in ends:
        first, last, at = end["first"], end["last"], end["at"]
        extra = longer.setdefault((first, last), [0, 0])
        if end["text"] is not None:
            side, step = (0, -1) if at < first else (1, 1)
            own, other = (words_of(t.lower())[::step] for t in (text[starts[at]:starts[at + 2]], end["text"]))
            inner = first if at < first else last
            extra[side] = max(extra[side], _agreeing(own, other) - len(words_of(text[starts[inner]:starts[inner + 1]])))
    cuts: list[list[int]] = []
    for (first, last), (before, after) in sorted(longer.items()):
        start, end = starts[first], starts[last + 1]
        if len(words_of(text[start:end])) + before + after < min_words:
            continue
        if before:
            start = [m.start() for m in _WORD.finditer(text, starts[first - 1], start)][-before]
        if after:
            end = [*(m.start() for m in _WORD.finditer(text, end, starts[last + 2])), starts[last + 2]][after]
        if cuts and start <= cuts[-1][1]:
            cuts[-1][1] = max(end, cuts[-1][1])
        else:
            cuts.append([start, end])
    kept, done = [], 0
    for start, end in cuts:
        kept.append(text[done:start])
        done = end
    return "".join(kept) + text[done:], [{"start": start, "length": end - start} for start, end in cuts]


def _cutter(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            cuts = [[] for _ in texts]
            for row, ends in enumerate(batch.column(_FOUND).to_pylist()):
                if ends:
                    texts[row], cuts[row] = cut_runs(texts[row], ends, min_words)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
            fixed = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield fixed.set_column(fixed.schema.get_field_index(_FOUND), _FOUND, pa.array(cuts, kind))

    return run
