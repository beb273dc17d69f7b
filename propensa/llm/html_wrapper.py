"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page is reduced to its layout: the
tree of distinct block element paths, named by tag, class and id. The host's
most frequent layout is the reference, and simple tree matching aligns every
other layout of the host with it. Aligned nodes whose text never changes on three
different pages or more belong to the template (copies of a page count once); the varying ones are slots. The smallest region that holds all
of the slots' text is the host's content region, which is then read from every page
without its template nodes and without navigation, notices, adverts, forms and
comments.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.session import checkpoint_dir

# Characters of wrappers that are sent to every task at most; more are joined by a shuffle.
BROADCAST_CHARS = 20_000_000

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCKS = _HEADINGS | set(
    "html head body title address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hr legend li main menu nav ol optgroup option p pre section select summary table tbody "
    "td tfoot th thead tr ul caption button label".split())
_RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "object", "math"}
_TEXT_BLOCKS = _HEADINGS | set("p li dd dt td th tr pre blockquote figcaption ul ol dl table tbody".split())
# An open element of the first kind ends where one of the second kind begins.
_ENDED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}, "head": {"body"}}
_SCOPES = {"ul", "ol", "table", "dl", "select"}
# Elements, and words in class and id names, that mark what isn't the article.
_ASIDE_TAGS = {"head", "nav", "menu", "aside", "footer", "form", "fieldset", "select", "button", "dialog", "option", "label"}
# Those that never wrap an article.
_NEVER_AROUND = {"head", "nav", "menu", "aside", "footer", "select", "button", "option", "label"}
_ASIDE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside footer masthead topbar toolbar cookie cookies consent gdpr notice alert popup "
    "modal newsletter subscribe signup login share sharing social related recommended comment comments reply replies "
    "disqus respond pagination pager search widget".split())
# Words that say nothing of their own beside the ones above: "comment-list" is as good as "comments".
_LAYOUT_NAMES = set(
    "area bar block body bottom box button buttons container content form group inner item items left link links list main "
    "outer page panel post posts right row section site slot text top unit wrap wrapper".split())
# In the label of a node: one of its names consists of such words only.
_ONLY_ASIDE = "!"
_MEASURE_NAMES = ("low", "high", "chars", "pages", "first", "last", "ones", "shared")
_MEASURES = ", ".join(f"{name} long" for name in _MEASURE_NAMES)
_MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|$)|<[!?/][^>]*(?:>|$)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Page:
    """A page's layout (``labels`` and ``parents`` by node) and its text blocks (node, text) in order."""

    def __init__(self, source: str):
        self.labels, self.parents, self.blocks = ["#"], [-1], []
        self._children: list[dict[str, int]] = [{}]
        stack, text, at = [("#", 0)], [], 0
        self._open: Counter[str] = Counter()

        def flush() -> None:
            content = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if content:
                self.blocks.append((stack[-1][1], content))

        while True:
            found = _MARKUP.search(source, at)
            text.append(source[at:found.start() if found else len(source)])
            if not found:
                break
            at = found.end()
            tag = (found[2] or "").lower()
            if tag in ("svg", "math") and found[3].endswith("/"):
                text.append(" ")
            elif tag in _RAW and not found[1]:
                end = re.compile(f"</{re.escape(tag)}\\b[^>]*(?:>|$)", re.I).search(source, at)
                at = end.end() if end else len(source)
                text.append(" ")
            elif tag == "br":
                text.append(" ")
            elif tag in _BLOCKS:
                flush()
                if found[1]:
                    if self._open[tag]:
                        self._close(stack, next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
                else:
                    self._end_implied(stack, tag)
                    if tag != "hr":
                        stack.append((tag, self._node(stack[-1][1], tag, found[3])))
                        self._open[tag] += 1
        flush()

    def _close(self, stack: list, first: int) -> None:
        self._open.subtract(tag for tag, _ in stack[first:])
        del stack[first:]

    def _end_implied(self, stack: list, tag: str) -> None:
        if not any(self._open[other] and tag in enders for other, enders in _ENDED_BY.items()):
            return
        for k in range(len(stack) - 1, 0, -1):
            if tag in _ENDED_BY.get(stack[k][0], ()):
                self._close(stack, k)
                return
            if stack[k][0] in _SCOPES:
                return

    def _node(self, parent: int, tag: str, attributes: str) -> int:
        names: set[str] = set()
        for found in _NAMES.finditer(attributes):
            for name in (found[1] or found[2] or found[3] or "").lower().split():
                words = set(re.findall(r"[a-z]+", name))
                names |= words
                if words & _ASIDE_NAMES and words <= _ASIDE_NAMES | _LAYOUT_NAMES:
                    names.add(_ONLY_ASIDE)
        label = ".".join([tag, *sorted(names)])
        if label not in self._children[parent]:
            self._children[parent][label] = len(self.labels)
            self.labels.append(label)
            self.parents.append(parent)
            self._children.append({})
        return self._children[parent][label]

    @property
    def layout(self) -> str:
        return " ".join(f"{p}:{label}" for p, label in zip(self.parents, self.labels))


@lru_cache(2000)
def _tree(layout: str) -> tuple[list[str], list[int], list[list[int]]]:
    parents, labels = zip(*((int(p), label) for p, label in (node.split(":", 1) for node in layout.split(" "))))
    children: list[list[int]] = [[] for _ in labels]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)
    return list(labels), list(parents), children


@lru_cache(2000)
def align(layout: str, reference: str) -> dict[int, int]:
    """Nodes of a layout and their partners in the reference, by simple tree matching.

    The matching pairs equal labels, keeps the order of siblings and has the
    most pairs possible.
    """
    labels, _, children = _tree(layout)
    other_labels, _, other_children = _tree(reference)
    memory: dict[tuple[int, int], tuple[int, list]] = {}

    def match(a: int, b: int) -> int:
        """Pairs in the best matching below two partners; children have higher numbers than parents."""
        ours, theirs = children[a], other_children[b]
        best = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
        for i, x in enumerate(ours):
            for j, y in enumerate(theirs):
                pair = memory[x, y][0] if (x, y) in memory else 0
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + pair)
        chosen, i, j = [], len(ours), len(theirs)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                chosen.append((ours[i], theirs[j]))
        memory[a, b] = (best[-1][-1] + 1, chosen)
        return best[-1][-1] + 1

    # Siblings have different labels, so each node has one possible partner below its parent's.
    possible = [(0, 0)]
    for a, b in possible:
        partners = {other_labels[y]: y for y in other_children[b]}
        possible.extend((x, partners[labels[x]]) for x in children[a] if labels[x] in partners)
    for pair in reversed(possible):
        match(*pair)
    pairs, queue = {0: 0}, [(0, 0)]
    while queue:
        for pair in memory[queue.pop()][1]:
            pairs[pair[0]] = pair[1]
            queue.append(pair)
    return pairs


def _set_aside(labels: list[str], parents: list[int], chars: dict[int, int]) -> list[bool]:
    """Whether each node lies in something that isn't the article, given the characters of its varying text.

    Wrappers of the article are judged by what is inside them: nodes around the
    first main, article or h1 element, forms with most of the text and, on a page without
    such elements, any node with most of the text. Inside a main or article
    element a name counts only if it has no words of its own ("comments", but not
    "search-trees"), and headings are always kept.
    """
    weight = _weights(parents, chars)
    around: set[int] = set()
    for kind in ("main", "article", "h1"):
        node = next((n for n, label in enumerate(labels) if weight[n] and label.split(".")[0] == kind
                     and _ASIDE_NAMES.isdisjoint(label.split(".")[1:])), -1)
        around.update(_path(parents, node))
    marked = bool(around)
    aside: list[bool] = []
    inside: list[bool] = []
    for node, (label, parent) in enumerate(zip(labels, parents)):
        tag, *names = label.split(".")
        article = parent >= 0 and inside[parent]
        inside.append(article or tag in ("main", "article"))
        wraps = node in around or weight[node] * 2 > weight[0] and (tag == "form" or not marked)
        header = tag == "header" and not article
        named = tag not in ("html", "body", "main", "article") and not _ASIDE_NAMES.isdisjoint(names)
        if article:
            named = _ONLY_ASIDE in names and tag not in _HEADINGS
        aside.append(parent >= 0 and (aside[parent] or tag in _NEVER_AROUND
                                      or not wraps and (tag in _ASIDE_TAGS or header or named)))
    return aside


def _weights(parents: list[int], chars: dict[int, int]) -> list[int]:
    """Characters in each node and everything below it."""
    weight = [chars.get(node, 0) for node in range(len(parents))]
    for node in range(len(parents) - 1, 0, -1):
        weight[parents[node]] += weight[node]
    return weight


def _path(parents: list[int], node: int) -> Iterator[int]:
    """A node and all nodes around it."""
    while node >= 0:
        yield node
        node = parents[node]


@lru_cache(2000)
def content_nodes(layout: str, slots: tuple[tuple[int, int, bool], ...]) -> frozenset[int]:
    """Nodes of a layout that hold main text, given (node, characters, whether it varies)."""
    labels, parents, children = _tree(layout)
    aside = _set_aside(labels, parents, {n: c for n, c, varies in slots if varies} or {n: c for n, c, _ in slots})
    varying = any(varies and not aside[node] for node, _, varies in slots)
    template = {node for node, _, varies in slots if varying and not varies}
    weight = _weights(parents, {n: c for n, c, _ in slots if not aside[n] and n not in template})
    # The lowest node with all of the text; other pages can have more text anywhere in an article.
    region: int | None = 0
    while region is not None:
        lowest, tag = region, labels[region].split(".")[0]
        region = next((c for c in children[region] if tag not in ("main", "article") and weight[c] == weight[region] > 0
                       and labels[c].split(".")[0] not in _TEXT_BLOCKS), None)
    inside = [False] * len(labels)
    for node in range(lowest, len(labels)):
        inside[node] = node == lowest or parents[node] >= 0 and inside[parents[node]]
    return frozenset(n for n in range(len(labels)) if inside[n] and not aside[n] and n not in template)


def main_text(page: Page, reference: str | None, slots: tuple[tuple[int, int, bool], ...]) -> str:
    """The page's blocks in the host's content region, or in its own if it has no such region."""
    layout = page.layout
    chars: dict[int, int] = {}
    for node, text in page.blocks:
        chars[node] = chars.get(node, 0) + len(text)
    if reference is not None:
        wanted, pairs = content_nodes(reference, slots), align(layout, reference)
        labels, parents, _ = _tree(layout)
        fixed = {node for node, _, varies in slots if not varies}
        aside = _set_aside(labels, parents, {n: c for n, c in chars.items() if pairs.get(n) not in fixed})
        inside: list[bool] = []
        for node, parent in enumerate(parents):
            # A node the reference lacks goes with the node around it.
            inside.append(pairs[node] in wanted if node in pairs else parent >= 0 and inside[parent] and not aside[node])
        text = "\n".join(t for node, t in page.blocks if inside[node])
        if text:
            return text
    own = content_nodes(layout, tuple((n, c, True) for n, c in sorted(chars.items())))
    return "\n".join(t for node, t in page.blocks if node in own)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, without the site around it.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Returns one row per row of ``pages``: ``page_id, url, text,
    n_chars`` (code points). White space inside a block is one space and blocks
    are joined by a line feed. A null, empty or textless page has an empty
    text. Pages without a host in their URL are treated as one host.
    """
    checkpoint_dir(pages.sparkSession)
    sited = pages.select("page_id", "url", "html", F.coalesce(
        F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("")).alias("host"))
    nodes = (sited.select("host", "html").mapInArrow(
                 _layouts, f"host string, layout string, node int, {_MEASURES}")
             .groupBy("host", "layout", "node")
             .agg(*_merged()).checkpoint())
    references = (nodes.where("node = 0").groupBy("host")
                  .agg(F.max(F.struct(_three_pages(), "pages", "layout"))["layout"].alias("reference")))
    slots = (nodes.where("node > 0").join(references, "host").mapInArrow(
                 _aligned, f"host string, reference string, node int, {_MEASURES}")
             .groupBy("host", "reference", "node")
             .agg(*_merged()).withColumn("varies", (F.col("low") != F.col("high")) | ~_three_pages())
             .groupBy("host", "reference")
             .agg(F.array_sort(F.collect_list(F.struct("node", "chars", "varies"))).alias("slots")).checkpoint())
    size = slots.agg(F.sum(F.length("reference") + 20 * F.size("slots"))).first()[0] or 0
    wrappers = F.broadcast(slots) if size <= BROADCAST_CHARS else slots
    return (sited.join(wrappers, "host", "left").select("page_id", "url", "html", "reference", "slots")
            .mapInArrow(_extracted, pages.select("page_id", "url").withColumn("text", F.lit("")).schema)
            .withColumn("n_chars", F.length("text").cast("long")))


def _merged() -> list[Column]:
    """The measures of several groups of pages as one."""
    return [how(name).alias(name) for name, how in {
        "low": F.min, "high": F.max, "chars": F.sum, "pages": F.sum, "first": F.min, "last": F.max,
        "ones": F.bit_or, "shared": F.bit_and}.items()]


def _three_pages() -> Column:
    """Whether the pages have three different digests or more.

    With two digests at most, the lowest and the highest alone give the bits
    that any digest has and those that all have. A third one changes them
    unless it agrees wherever these two do.
    """
    first, last = F.col("first"), F.col("last")
    return (F.col("ones") != first.bitwiseOR(last)) | (F.col("shared") != first.bitwiseAND(last))


def _digest(texts: list[str]) -> int:
    return int.from_bytes(blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host, layout and node: the lowest and highest digest of its text, characters, pages and digests of whole pages."""
    for batch in batches:
        found: dict[tuple[str, str, int], list[int]] = {}
        for host, source in zip(batch.column("host"), batch.column("html")):
            page = Page(source.as_py() or "")
            texts: dict[int, list[str]] = {0: []}
            for node, text in page.blocks:
                texts.setdefault(node, []).append(text)
            layout, whole = page.layout, _digest([text for _, text in page.blocks])
            for node, parts in texts.items():
                digest = _digest(parts)
                entry = found.setdefault((host.as_py(), layout, node), [digest, digest, 0, 0, whole, whole, whole, whole])
                entry[0], entry[1] = min(entry[0], digest), max(entry[1], digest)
                entry[2] += sum(map(len, parts))
                entry[3] += 1
                entry[4], entry[5] = min(entry[4], whole), max(entry[5], whole)
                entry[6], entry[7] = entry[6] | whole, entry[7] & whole
        rows = [(*key, *value) for key, value in found.items()]
        yield _table(rows, ["host", "layout", "node", *_MEASURE_NAMES])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            partner = align(row["layout"], row["reference"]).get(row["node"])
            if partner is not None:
                rows.append((row["host"], row["reference"], partner, *(row[c] for c in _MEASURE_NAMES)))
        yield _table(rows, ["host", "reference", "node", *_MEASURE_NAMES])


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(_MEASURE_NAMES)]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for source, reference, slots in zip(batch.column("html"), batch.column("reference"), batch.column("slots")):
            known = tuple((s["node"], s["chars"], s["varies"]) for s in slots.as_py() or ())
            texts.append(main_text(Page(source.as_py() or ""), reference.as_py(), known))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])
