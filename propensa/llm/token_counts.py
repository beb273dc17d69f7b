"""Exact token counts of a SentencePiece BPE model by a whole-token shortcut.

Merges of a BPE model never cross a place that no vocabulary piece spans. Such
places are proven from the vocabulary itself: before a space mark that follows
another character, and around every character that only stands alone. Texts
are cut there into pre-tokens. Vocabulary strings that the model encodes as
one token are found once by encoding each of them; pre-tokens among them count
as one, and only the rest goes through the merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Pre-tokens remembered per task before the memory is emptied.
REMEMBERED = 500_000


class PieceCounter:
    """Counts the tokens of texts with one model; ``model`` is the serialized model file."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(k) for k in range(self.encoder.get_piece_size())
                  if not (self.encoder.is_control(k) or self.encoder.is_unknown(k) or self.encoder.is_byte(k))]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the model has pieces that span a space; its texts can't be cut at spaces")
        if self._encoded(["a  b", "ﬁ"]) != [len(self._raw(f"{SPACE}a{SPACE}{SPACE}b")), len(self._raw(f"{SPACE}ﬁ"))]:
            raise ValueError("the model changes texts before it encodes them; they can't be cut beforehand")
        self.joined = set(chain.from_iterable(p for p in pieces if len(p) > 1))
        self.alone = "\n" not in self.joined
        cut = "\n" if self.alone else ""
        self.pre_tokens = re.compile(f"{SPACE}+[^{SPACE}{cut}]*|[^{SPACE}{cut}]+" + ("|\n" if cut else ""))
        counts = self._merged(pieces)
        self.single = {p: 1 for p, n in zip(pieces, counts) if n == 1}
        self.known = dict(self.single)

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.encoder.encode(texts, num_threads=1)]

    def _raw(self, piece: str) -> list[int]:
        """Tokens of a string whose leading space mark is already there."""
        return self.encoder.encode(piece[1:])

    def _merged(self, pre_tokens: list[str]) -> list[int]:
        """Token counts of pre-tokens, by the model's merges.

        The model puts a space mark before every text. A pre-token that begins
        with one goes in without it; before any other, a line feed is put that
        stands alone, and the two tokens this adds are taken off.
        """
        texts = [p[1:] if p[0] == SPACE else "\n" + p for p in pre_tokens]
        counts = self._encoded(texts)
        extra = len(self.encoder.encode("\n"))
        return [n if p[0] == SPACE and len(p) > 1 else 1 if p == SPACE else n - extra
                for p, n in zip(pre_tokens, counts)]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text, without special tokens."""
        if not self.alone:
            return self._encoded(texts)
        split = [self.pre_tokens.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = dict(self.single)
        known = self.known
        new = list({p for parts in split for p in parts if p not in known})
        known.update(zip(new, self._merged(new)))
        return [sum(map(known.__getitem__, parts)) for parts in split]


@lru_cache(1)
def _counter(file_name: str) -> PieceCounter:
    with open(SparkFiles.get(file_name), "rb") as file:
        return PieceCounter(file.read())


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, block: int = 64) -> DataFrame:
    """Token count of every document's whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``model_path`` is the model file on the driver, which Spark hands to the
    executors. Returns ``doc_id, n_bytes`` (UTF-8)``, n_tokens, over_limit``
    (more than ``limit`` tokens), one row per row of ``docs``. A null or empty
    text has no bytes and no tokens.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    file_name = model_path.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(file_name)
        for batch in batches:
            for first in range(0, batch.num_rows, block):
                part = batch.slice(first, block)
                counts = counter.count([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (sized.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
