"""The text operations on small rows: nulls, empty and long texts, ties, repeats, empty tables, extra columns."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from propensa.llm import language_id, license_scan, source_mixing, substring_dedup, toxicity
from propensa.llm.decontamination import find_benchmark_items
from propensa.llm.minhash_dedup import minhash_components
from propensa.llm.token_counts import count_tokens

from .conftest import WORDS

ODD = [None, "", "   \n\t", "a", "é ü 漢字", "a" * 5000, "x y " * 20000]


def shingles(text, width):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}


def linked(texts, width, percent):
    """Smallest reachable document by comparing every pair."""
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def near_copies(rng, count):
    base = [rng.choice(WORDS) for _ in range(120)]
    for _ in range(count):
        copy = list(base)
        for k in rng.sample(range(120), rng.randint(0, 9)):
            copy[k] = rng.choice(WORDS)
        yield " ".join(copy)


def test_near_duplicates_equal_all_pairs(documents):
    rng = random.Random(3)
    texts = ODD + ["A b", "a  B"] + [t for _ in range(4) for t in near_copies(rng, 30)]
    got = {r["doc_id"]: r for r in minhash_components(documents(texts, rep=texts, key=texts), 3, 85).collect()}
    assert [(got[k]["n_shingles"], got[k]["component_id"]) for k in range(len(texts))] == linked(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_near_duplicates_of_nothing(documents):
    assert minhash_components(documents([None]).limit(0)).count() == 0


def test_repeated_passages_are_cut_once(documents):
    passage = "\n".join(" ".join(WORDS[k:k + 20]) for k in (0, 20, 40))
    texts = [f"one\n{passage}\nend", f"{passage.upper()}\ntwo", f"one\n{passage}", "one", None, "", passage]
    rows = sorted(substring_dedup.remove_repeated_passages(documents(texts, line=texts, digest=texts)).collect())
    assert [r["text"] for r in rows] == [texts[0], "two", "", "one", None, "", ""]
    for row, text in zip(rows, texts):
        cut = "".join(text[c["start"]:c["start"] + c["length"]] for c in row["removed"])
        assert len(cut) + len(row["text"] or "") == len(text or "")
    assert substring_dedup.remove_repeated_passages(documents([None]).limit(0)).count() == 0


def test_passages_inside_lines_are_cut(documents):
    passage = ". ".join(" ".join(WORDS[k:k + 15]) for k in (0, 15, 30, 45)) + "."
    texts = [f"First text. {passage} It goes on.", f"Another text! {passage} Its own end.", f"{passage}\nNext line",
             "First text. It goes on. " * 3]
    rows = sorted(substring_dedup.remove_repeated_passages(documents(texts)).collect())
    assert [r["text"] for r in rows] == [texts[0], "Another text! Its own end.", "Next line", texts[3]]


def test_passages_inside_sentences_are_cut_whole(documents):
    passage = ". ".join(" ".join(WORDS[k:k + 18]) for k in (0, 18, 36))
    texts = [f"Some start {passage} and an end. More.", f"Other words {passage} go on here. Last.", f"{passage}",
             f"Unlike {' '.join(WORDS[10:50])}. {' '.join(WORDS[18:36])}. Nothing"]
    rows = sorted(substring_dedup.remove_repeated_passages(documents(texts, line=texts)).collect())
    assert [r["text"] for r in rows] == [texts[0], "Other words go on here. Last.", "", texts[3]]


def test_languages_are_told_apart(documents):
    rng = random.Random(1)
    speech = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["kraz", "wub", "zwek", "qij"]}
    langs = [lang for lang in speech for _ in range(30)] + [None]
    texts = [" ".join(rng.choices(speech[lang], k=12)) if lang else "kraz" for lang in langs]
    trees = language_id.train_languages(documents(texts, lang=langs))
    new = ["dolor ipsum lorem", "qij zwek wub kraz", None, "", "12 !?", "dolor " * 50000]
    rows = sorted(language_id.predict_language(documents(new, lang_pred=new), trees).collect())
    assert [r["lang_pred"] for r in rows] == ["aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    none = language_id.train_languages(documents(["a"], lang=[None]))
    assert language_id.predict_language(documents(["a"]), none).first()["lang_pred"] == "und"


def test_benchmark_items_are_found(spark, documents):
    item = " ".join(WORDS[:40])
    changed = item.replace("w20 ", "other ")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    texts = [f"before {item.upper()} after", f"x {changed} y", " ".join(WORDS[:15]), None, "", "too short",
             "filler " * 30000 + item]
    rows = sorted(find_benchmark_items(documents(texts, matches=texts), items).collect())
    assert [r["contaminated"] for r in rows] == [True, True, False, False, False, False, True]
    assert (rows[0]["matches"][0]["first_word"], rows[6]["matches"][0]["first_word"]) == (1, 30000)
    assert not find_benchmark_items(documents(texts), items.limit(0)).where("contaminated").count()


def test_token_counts_equal_the_encoder(documents):
    import os

    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ODD + ["<s> </s> <unk>", "a\r\nb\n\n c", "▁▁x ▁", " lead and trail  ", "\n", "ﬁ ½ \x00 ​", "😀 x"]
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = sorted(count_tokens(documents(texts, n_tokens=texts), path, limit=100).collect())
    for row, text in zip(rows, texts):
        tokens = len(encoder.encode(text or ""))
        assert tuple(row) == (row["doc_id"], len((text or "").encode()), tokens, tokens > 100)


def test_licenses_need_their_whole_sequence(documents):
    grant, condition = (license_scan.SENTENCES[k] for k in ("mit-grant", "mit-condition"))
    texts = ["Some text. Licensed under CC BY-NC 4.0.", f"{grant}:\n\n{condition}.", f"{grant}.", None, "",
             "no stop above\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0."]
    rows = sorted(license_scan.scan_licenses(documents(texts, plain=texts, sentences=texts)).collect())
    assert [r["licenses"] for r in rows] == [["CC-BY-NC-4.0"], ["MIT"], [], [], [], ["Apache-2.0", "MIT"]]


def test_wrapped_and_named_licenses_are_found(documents):
    said = license_scan.SENTENCES
    wrapped = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU\n"
               "General Public License as published by the Free\nSoftware Foundation, either version 3 of the License, or\n"
               "(at your option) any later version.")
    terms = f"{said['bsd-grant']}:\n\n1. {said['bsd-source']}.\n2. {said['bsd-binary']}.\n"
    end = said["bsd-endorse"].partition(" nor ")[2]
    warranty = said["bsd-warranty"].upper().replace(" AND ", "\nAND ").replace("COPYRIGHT HOLDERS", "EXAMPLE INC.")
    texts = [wrapped, f"{terms}3. Neither the name of Example Inc. nor {end}.\n\n{warranty}.", f"{terms}\n{warranty}.",
             f"{terms}3. Neither the name of the\nExample Society nor {end}.",
             f"A Title\nReleased under the MIT License\nLicensed under CC BY 4.0\nMore"]
    rows = sorted(license_scan.scan_licenses(documents(texts)).collect())
    assert [r["licenses"] for r in rows] == [["GPL-3.0-or-later"], ["BSD-3-Clause"], ["BSD-2-Clause"], ["BSD-3-Clause"],
                                             ["CC-BY-4.0", "MIT"]]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, last = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_term_automaton_equals_edit_distance():
    rng = random.Random(4)
    terms = ["bandit", "banana", "scam"]
    automaton = toxicity.compile_terms(terms)
    words = {"".join(rng.choices("bandits", k=rng.randint(1, 8))) for _ in range(300)} | {
        t[:k] + c + t[k + d:] for t in terms for k in range(7) for c in ("", "x", "a") for d in (0, 1)}
    for word in sorted(words):
        counts = toxicity.count_hits(automaton, [word])[0]
        near = [min(edits(word[:n], t) for n in range(len(word) + 1)) for t in terms]
        best = min((d for d, t in zip(near, terms) if d <= (len(t) >= toxicity.FUZZY_FROM)), default=9)
        assert [int(counts[0]), int(counts[1])] == [int(best == 0), int(best == 1)], word


def test_masked_terms_are_met():
    automaton = toxicity.compile_terms(["bandit"])
    # Misspelled on purpose, made up for this test.
    masked = ["b4ndit", "ban*it", "$andit", "andit", "a b-ndit", "ban dit", "b**dit"]
    assert toxicity.count_hits(automaton, masked)[:, 1].tolist() == [1, 1, 1, 1, 1, 0, 0]


def test_toxic_texts_score_higher(documents):
    # Made-up insults stand for toxic wording.
    rng = random.Random(5)
    labels = [int(k % 4 == 0) for k in range(200)]
    texts = [" ".join([*rng.choices(["tree", "river", "stone", "cloud"], k=30), *["blorfhead"] * y]) for y in labels]
    docs = documents(texts, toxic=labels)
    model = toxicity.train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    new = ["you blorfhead", "you blorfheed, blorfhead", "a tree", None, ""]
    scores = [r["score"] for r in sorted(toxicity.score_toxicity(documents(new, score=new), model).collect())]
    assert min(scores[:2]) > 0.3 > max(scores[2:]) >= 0


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_targets(documents, seed):
    rng = random.Random(seed)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(600)] + ["d"]
    texts = ["word " * rng.choice([0, 1, 5, 40, 900]) for _ in sources]
    rows = source_mixing.mix_sources(documents(texts, source=sources, size=texts), seed).collect()
    assert len(rows) == len(texts) and all(r["size"] == texts[r["doc_id"]].count("word") for r in rows)
    size, taken = Counter(), Counter()
    for r in rows:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["copies"] <= 3
    weights = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    target, open_, left = {}, set(size), sum(size.values())
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] >= 3 * size[s]}
        for s in full or open_:
            target[s] = 3 * size[s] if full else level * weights[s]
            left -= target[s]
        open_ -= full or open_
    for r in rows:
        assert r["target"] == pytest.approx(target[r["source"]])
    # One document of each source, at most, is rounded without a partner.
    assert all(abs(taken[s] - target[s]) < 900 for s in size)
    assert abs(sum(taken.values()) - sum(size.values())) < 900 * len(size)


def test_mix_of_nothing(documents):
    assert source_mixing.mix_sources(documents([None], source=[None]).limit(0)).count() == 0
    assert source_mixing.mix_sources(documents([None, ""], source=[None, "a"])).agg(F.sum("taken")).first()[0] == 0


def test_a_benchmark_searched_in_parts_gives_the_same_matches(spark, documents, monkeypatch):
    from propensa.llm import decontamination

    rng = random.Random(11)
    common = [rng.choice(WORDS) for _ in range(12)]
    items = [" ".join([*common, *(rng.choice(WORDS) for _ in range(rng.randint(5, 40)))]) for _ in range(40)]
    texts = [None, "", *(" ".join([rng.choice(WORDS), item, rng.choice(WORDS)]) for item in items[:20]), " ".join(common),
             *(" ".join(w if rng.random() < 0.97 else "other" for w in item.split()) for item in items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    whole = sorted(find_benchmark_items(documents(texts), benchmark).collect())
    monkeypatch.setattr(decontamination, "PART_CHARS", 500)
    parts = sorted(find_benchmark_items(documents(texts), benchmark).collect())
    assert [(r["doc_id"], sorted(r["matches"])) for r in parts] == [(r["doc_id"], sorted(r["matches"])) for r in whole]
    assert all(k in {m["item_id"] for m in whole[k + 2]["matches"]} for k in range(20))


def test_notices_and_declared_licenses_are_found(documents):
    later = "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    texts = [f"This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General\n"
             f"Public License {later}",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
             "any later version.",
             "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy is missing, ask.",
             license_scan.SENTENCES["isc-grant"] + ".",
             "To the extent possible under law, Example Society has waived all copyright and related or neighboring rights to "
             "this work.",
             "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
             "License version 2 as published by the Free Software Foundation.",
             "# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\n/* SPDX-License-Identifier: CC0-1.0. */",
             "The words SPDX-License-Identifier:\nMIT alone say nothing"]
    rows = sorted(license_scan.scan_licenses(documents(texts, declared=texts)).collect())
    assert [r["licenses"] for r in rows] == [
        ["LGPL-2.1-or-later"], ["AGPL-3.0-or-later"], ["MPL-2.0"], ["ISC"], ["CC0-1.0"], ["GPL-2.0-only"],
        ["CC0-1.0", "GPL-2.0-only", "MIT"], []]


def test_passages_in_scripts_without_spaces_are_cut(documents):
    japanese = "".join(f"{chr(0x4e00 + k)}{chr(0x3042 + k)}は本を読みます。" for k in range(12))
    thai = " ".join("\u0e01\u0e32\u0e23" * 3 + chr(0x0e01 + k) for k in range(8))
    texts = [f"始まり。{japanese}終わり。", f"別の文です。{japanese}別の終わり。", f"one two {thai} three", f"{thai}\nfour",
             "別の文です。終わり。"]
    rows = sorted(substring_dedup.remove_repeated_passages(documents(texts, removed=texts)).collect())
    assert [r["text"] for r in rows] == [texts[0], "別の文です。別の終わり。", texts[2], "four", texts[4]]
