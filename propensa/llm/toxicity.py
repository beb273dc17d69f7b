"""Toxicity scores from a learned lexicon that tolerates misspellings.

The lexicon holds word beginnings that labelled toxic texts have far more often
than others. Levenshtein automata of all its terms, intersected with the trie
of the terms, become one deterministic table; every word of a text walks
through it, so misspelled terms are met at the cost of a table look-up per
letter. A digit or symbol between two letters counts as a wrong letter, since it
often masks one. Each hit is then read in its context: hits inside quotation
marks are counted apart from others, and hits with further hits in the window
around them count once more. A logistic model weighs these counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.session import checkpoint_dir

SHORTEST, LONGEST = 4, 10
# Terms from this length on are also met with one wrong, missing or extra letter.
FUZZY_FROM = 5
WINDOW = 100
FEATURES = 6
_QUOTES = frozenset("\"“”„«»‹›")


@dataclass
class TermAutomaton:
    """``table[state, letter class]`` is the next state, 0 the dead one; ``edits[state]`` 0, 1 or 9 for no match."""

    letters: str
    table: np.ndarray
    edits: np.ndarray


def compile_terms(terms: list[str]) -> TermAutomaton:
    """Intersect the Levenshtein automata of the terms with their trie and make the result deterministic."""
    letters = "".join(sorted(set("".join(terms))))
    children: list[dict[str, int]] = [{}]
    ends = {}
    fuzzy = [False]
    for term in sorted(terms):
        node = 0
        for letter in term:
            fuzzy[node] |= len(term) >= FUZZY_FROM
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                fuzzy.append(False)
            node = children[node][letter]
        fuzzy[node] |= len(term) >= FUZZY_FROM
        ends[node] = 1 if len(term) >= FUZZY_FROM else 0

    def closed(pairs: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by leaving out one letter of a term."""
        return frozenset(pairs | {(child, 1) for node, edits in pairs if edits == 0
                                  for child in children[node].values() if fuzzy[child]})

    def step(state: frozenset, letter: str | None) -> frozenset:
        after = set()
        for node, edits in state:
            if letter in children[node]:
                after.add((children[node][letter], edits))
            if edits == 0 and fuzzy[node]:
                after.add((node, 1))
                after.update((child, 1) for child in children[node].values() if fuzzy[child])
        return closed(after)

    start = closed({(0, 0)})
    states = {frozenset(): 0, start: 1}
    queue, rows = [start], [np.zeros(len(letters) + 2, np.int32)]
    for state in queue:
        row = np.zeros(len(letters) + 2, np.int32)
        for k, letter in enumerate([None, *letters]):
            after = step(state, letter)
            if after not in states:
                states[after] = len(states)
                queue.append(after)
            row[k + 1] = states[after]
        rows.append(row)
    edits = [min((e for node, e in state if node in ends and e <= ends[node]), default=9) for state in states]
    return TermAutomaton(letters, np.array(rows), np.array(edits, np.int8))


@lru_cache(4)
def _letter_classes(letters: str) -> np.ndarray:
    """0 for code points that aren't letters, 1 for letters outside the lexicon, then its own."""
    classes = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
    for k, letter in enumerate(letters):
        classes[ord(letter)] = k + 2
    return classes


@lru_cache(1)
def _spaces() -> np.ndarray:
    return np.fromiter((chr(c).isspace() for c in range(0x110000)), bool, 0x110000)


def count_hits(automaton: TermAutomaton, texts: list[str]) -> np.ndarray:
    """Per text: exact and misspelled hits outside quotation, the same inside, hits with company, words."""
    lowered = [t.lower() for t in texts]
    joined = "\n".join(lowered) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    classes = _letter_classes(automaton.letters)[points]
    starts = np.flatnonzero((classes > 0) & (np.concatenate([[0], classes[:-1]]) == 0))
    edges = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    counts = np.zeros((len(texts), FEATURES))
    counts[:, 5] = np.diff(np.searchsorted(starts, edges))
    masked = np.flatnonzero((classes[1:-1] == 0) & (classes[:-2] > 0) & (classes[2:] > 0)) + 1
    classes[masked[~_spaces()[points[masked]]]] = 1
    alive, state = np.arange(len(starts)), np.ones(len(starts), np.int32)
    best = np.full(len(starts), 9, np.int8)
    for depth in range(LONGEST + 2):
        state = automaton.table[state, classes[np.minimum(starts[alive] + depth, len(classes) - 1)]]
        alive, state = alive[state > 0], state[state > 0]
        if not len(alive):
            break
        best[alive] = np.minimum(best[alive], automaton.edits[state])
    hits = np.flatnonzero(best < 9)
    text = np.searchsorted(edges, starts[hits], side="right") - 1
    for k, (hit, own) in enumerate(zip(hits.tolist(), text.tolist())):
        at = int(starts[hit] - edges[own])
        quoted = _in_quotation(lowered[own], at)
        counts[own, 2 * quoted + int(best[hit])] += 1
        near = [j for j in (k - 1, k + 1) if 0 <= j < len(hits) and text[j] == own
                and abs(int(starts[hits[j]] - starts[hit])) <= WINDOW]
        counts[own, 4] += bool(near)
    return counts


def _in_quotation(text: str, at: int) -> bool:
    """Whether the window holds a quotation mark on either side of a place, on the same line."""
    before = text[max(0, at - WINDOW):at].rpartition("\n")[2]
    after = text[at:at + WINDOW].partition("\n")[0]
    return not _QUOTES.isdisjoint(before) and not _QUOTES.isdisjoint(after)


@dataclass
class ToxicityModel:
    automaton: TermAutomaton
    terms: list[str]
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(features(count_hits(self.automaton, texts)) @ self.weights + self.bias)))


def features(counts: np.ndarray) -> np.ndarray:
    """Dampened hit counts; the last is the share of words that are plain exact hits."""
    return np.column_stack([np.log1p(counts[:, :5]), 20 * counts[:, 0] / np.maximum(counts[:, 5], 1)])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 10_000, min_share: float = 0.01,
                   min_odds: float = 30, evidence: float = 18) -> ToxicityModel:
    """Learn lexicon and weights from ``doc_id, text`` and their labels ``doc_id, toxic`` (0 or 1).

    About ``max_docs`` documents of each label are used, chosen by a hash of
    the id, so the labels sent to every task are few. A term is a beginning of
    ``SHORTEST`` to ``LONGEST`` letters that at least ``min_share`` of the toxic
    texts have (three texts at least), with odds of ``min_odds`` against the
    others, if a likelihood-ratio test finds at least ``evidence`` that the two
    shares differ. Rows with null text or label are
    ignored. If one label is missing, the score is the share of toxic texts for
    every text.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    share = F.when(F.col("toxic") == 1, min(1.0, max_docs / max(toxic, 1))).otherwise(min(1.0, max_docs / max(clean, 1)))
    few = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)
    chosen = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(few), "doc_id")
              .select("text", "toxic").checkpoint())
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        share = (bad + 1) / (bad + good + 2)
        return ToxicityModel(compile_terms([]), [], np.zeros(FEATURES), float(np.log(share / (1 - share))))

    least = max(3, min_share * bad)
    common = (chosen.where("toxic = 1").mapInArrow(_beginnings(None), "term string, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    hits = {r["term"]: r["n"] for r in common.collect()}
    wanted = chosen.sparkSession.sparkContext.broadcast(frozenset(hits))
    others = {r["term"]: r["n"] for r in chosen.where("toxic = 0").mapInArrow(_beginnings(wanted), "term string, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    odds = {t: (n / bad) / ((others.get(t, 0) + 0.5) / good) for t, n in hits.items()}
    terms: list[str] = []
    for term in sorted((t for t in odds if odds[t] >= min_odds and _evidence(hits[t], bad, others.get(t, 0), good) >= evidence), key=lambda t: (len(t), t)):
        if not any(term.startswith(t) for t in terms):
            terms.append(term)
    terms = sorted({_completed(t, hits) for t in terms})
    automaton = compile_terms(terms)
    shared = chosen.sparkSession.sparkContext.broadcast(automaton)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                rows = features(count_hits(shared.value, part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(rows), pa.list_(pa.float64())), part.column("toxic").cast(pa.float64())],
                    ["counts", "label"])

    rows = (chosen.mapInArrow(described, "counts array<double>, label double")
            .select(array_to_vector("counts").alias("features"), "label").persist())
    fitted = LogisticRegression(regParam=0.001, maxIter=50).fit(rows)
    rows.unpersist()
    return ToxicityModel(automaton, terms, fitted.coefficients.toArray(), float(fitted.intercept))


def _evidence(a: int, toxic: int, b: int, clean: int) -> float:
    """Likelihood ratio statistic of ``a`` in ``toxic`` texts against ``b`` in ``clean`` ones having a term."""
    def likelihood(hits: int, texts: int, share: float) -> float:
        return sum(n * np.log(p) for n, p in ((hits, share), (texts - hits, 1 - share)) if n)

    joint = (a + b) / (toxic + clean)
    return 2 * (likelihood(a, toxic, a / toxic) + likelihood(b, clean, b / clean)
                - likelihood(a, toxic, joint) - likelihood(b, clean, joint))


def _completed(term: str, hits: dict[str, int]) -> str:
    """Lengthen a term while nearly all texts that have it agree on the next letter."""
    while longer := [t for t in hits if len(t) == len(term) + 1 and t.startswith(term) and hits[t] >= 0.95 * hits[term]]:
        term = max(longer, key=hits.get)
    return term


def _beginnings(wanted):
    """How many texts have a word with each beginning; only the wanted ones if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column("text").to_pylist():
                text = text.lower()
                words = set(text.translate({ord(c): " " for c in set(text) if not c.isalpha()}).split())
                own = {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
                found.update(own if wanted is None else own & wanted.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["term", "n"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``.

    ``score`` (0 to 1) is the probability that the text is toxic, ``predicted``
    is 1 from ``threshold`` on. Null and empty texts are scored as texts
    without a hit. Only ``text`` decides; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                scores = shared.value.scores([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
