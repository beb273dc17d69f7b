"""Tokenizer alignment against a plain version that marks byte offsets."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

from tokenizers import Tokenizer

from propensa.llm.token_alignment import Aligner, align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts: ties, copies, several scripts, special token strings, white space only.
TEXTS = ["The quick brown fox.", "The quick brown fox.", "", None, "naïve café — 東京 🙂🙂", " leading and  double  spaces ",
         "<|endoftext|> is text here, </s> too", "\n\n\t", "unbelievable " * 3000, "ﬁn ½ \u0000 x", "The fox"]


def plain(texts):
    aligner, docs, links = Aligner(*PATHS), [], Counter()
    side_a = Tokenizer.from_file(PATHS[0])
    side_a.encode_special_tokens = True
    for text in texts:
        data = (" " + text).encode() if text else b""
        a = side_a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        ranges = []
        for ids, table in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
            at, own = 0, []
            for k in ids:
                at += len(table[k])
                own.append((k, at))
            ranges.append(own)
        same = all(b"".join(t[k] for k in ids) == data for ids, t in ((a, aligner.bytes_a), (b, aligner.bytes_b)))
        if not same or not data:
            docs.append(([], [], [], ""))
            continue
        pairs = [(i, j) for i, end in ranges[0] for j, other in ranges[1] if end == other] if len(a) < 5000 else None
        both = sorted({end for _, end in ranges[0]} & {end for _, end in ranges[1]})
        if pairs is None:
            ends_a, ends_b = ({end: k for k, end in r} for r in ranges)
            pairs = [(ends_a[e], ends_b[e]) for e in both]
        spans = zip([0, *both], both)
        text_groups = ";".join("|".join(",".join(str(k) for k, end in r if low < end <= high) for r in ranges)
                               for low, high in spans) if len(a) < 5000 else None
        docs.append((a, b, pairs, text_groups and sha256(text_groups.encode()).hexdigest()))
        links.update(pairs)
    return docs, links


def test_alignment_equals_the_plain_version(spark):
    docs, links = plain(TEXTS)
    best = {}
    for (_, b), n in links.items():
        best[b] = max(n, best.get(b, 0))
    frame = spark.createDataFrame([(k // 2, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, row long")
    per_doc, pairs = align_tokenizers(frame, *PATHS)
    expected = []
    for k, (a, b, own, digest) in enumerate(docs):
        expected.append((k // 2, len(a), len(b), len(own), len(own), sum(links[p] == best[p[1]] for p in own),
                         sum(links[p] for p in own), digest))
    got = sorted((tuple(r) for r in per_doc.collect()), key=str)
    assert len(got) == len(TEXTS)
    for g, e in zip(got, sorted(expected, key=str)):
        assert g[:7] == e[:7] and (e[7] is None or g[7] == e[7])
    assert {(r["a_id"], r["b_id"]): (r["links"], r["best"]) for r in pairs.collect()} == \
        {p: (n, n == best[p[1]]) for p, n in links.items()}


def test_no_documents(spark):
    per_doc, pairs = align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *PATHS)
    assert per_doc.count() == 0 and pairs.count() == 0
