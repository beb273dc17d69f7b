"""Licence recognition from known sentences.

Texts are cut into sentences, normalised to lower-case words, and matched
against a table of sentences known from licence texts and notices. The
identifiers found, in text order, are then compared with ordered rules: a
licence is reported where its whole sequence of identifiers occurs. Lines that
declare licences by their SPDX identifiers are taken at their word.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-condition": "you may not use this file except in compliance with the License",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-header": "This program is free software",
    "gpl3-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                  "any later version",
    "gpl-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                 "published by the Free Software Foundation",
    "gpl2-later": "either version 2 of the License, or (at your option) any later version",
    "gpl2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
                 "published by the Free Software Foundation",
    "gpl2-version": "version 2 of the License",
    "gpl2-notice": "This work is licensed under the GNU General Public License, version 2",
    "lgpl-header": "This library is free software",
    "lgpl-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                  "published by the Free Software Foundation",
    "lgpl21-later": "either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                   "any later version",
    "agpl3-grant": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                   "any later version",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-old": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                     "hereby granted, provided that the above copyright notice and this permission notice appear in all "
                     "copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0",
    "cc0-waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                  "to this work",
    "cc0-notice": "Licensed under CC0 1.0",
    "cc0-long": "This work is licensed under CC0 1.0 Universal",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following "
                  "acknowledgement",
    "bsd-warranty": "This software is provided by the copyright holders and contributors \"as is\" and any express or "
                    "implied warranties, including, but not limited to, the implied warranties of merchantability and "
                    "fitness for a particular purpose are disclaimed",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License",
}

# SPDX identifiers and the sentence sequences that establish them.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header", "apache-condition"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-header", "gpl3-grant"]),
    ("GPL-2.0-or-later", ["gpl-header", "gpl-grant", "gpl2-later"]),
    ("GPL-2.0-only", ["gpl-header", "gpl2-only"]),
    ("GPL-2.0-only", ["gpl-header", "gpl-grant", "gpl2-version"]),
    ("GPL-2.0-only", ["gpl2-notice"]),
    ("LGPL-2.1-or-later", ["lgpl-header", "lgpl-grant", "lgpl21-later"]),
    ("LGPL-2.1-or-later", ["gpl-header", "lgpl-grant", "lgpl21-later"]),
    ("LGPL-3.0-or-later", ["lgpl-header", "lgpl3-grant"]),
    ("LGPL-3.0-or-later", ["gpl-header", "lgpl3-grant"]),
    ("AGPL-3.0-or-later", ["gpl-header", "agpl3-grant"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-old"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost-notice"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC0-1.0", ["cc0-long"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-4.0", ["cc-by-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-long"]),
]


# What follows the holder's name in sentences that have one; names such as "Example Inc." can also end a sentence.
_AFTER_HOLDER = ("nor the names of its contributors may be used|as is and any express or implied warranties|"
                 "has waived all copyright and related or neighboring rights")
# One licence or exception in an SPDX expression.
_SPDX_ID = r"\(*[A-Za-z0-9+-]+(?:\.[A-Za-z0-9+-]+)*\)*"


def _plain(text: Column) -> Column:
    """Lower-case letters and digits, other characters as single spaces, without the part that names a holder."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(plain, f"^.* (?=(?:{_AFTER_HOLDER}) )", "")


def _passages(text: Column) -> Column:
    """Passages end at . ! ? ; or : before white space or the end of the text, and at blank lines."""
    return F.split(text, r"[.!?;:]+(?=\s|$)|\n\s*(?=\n|$)")


def _sentences(passage: Column) -> Column:
    """What can be a sentence in a passage, with its last line, as an array of ``last, sentence``.

    A line feed before a capital letter can end a sentence or just wrap it.
    Each piece between such line feeds is looked up, and where the passage
    holds a known sentence, so is every join of neighbouring pieces.
    """
    pieces = F.split(passage, r"\n\s*(?=\p{Lu})")
    joined = F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", " ")
    endings = {" ".join(re.findall(r"\w+", s.lower())[-4:]) for s in SENTENCES.values()}
    wrapped = (F.size(pieces) > 1) & joined.rlike("|".join(sorted(endings)))
    most = max(len(s.split()) for s in SENTENCES.values())
    joins = F.flatten(F.transform(F.sequence(F.lit(1), F.size(pieces)), lambda first: F.transform(
        F.sequence(F.lit(1), F.least(F.size(pieces) - first + 1, F.lit(most))),
        lambda n: F.struct((first + n - 1).alias("last"), F.array_join(F.slice(pieces, first, n), " ").alias("sentence")))))
    return F.when(wrapped, joins).otherwise(
        F.transform(pieces, lambda piece, k: F.struct((k + 1).alias("last"), piece.alias("sentence"))))


def _declared(text: Column) -> Column:
    """The licences that SPDX lines name, without the exceptions that follow WITH."""
    lines = F.regexp_extract_all(text, F.lit(
        rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"))
    names = F.transform(lines, lambda line: F.split(
        F.regexp_replace(line, rf"[()]|[ \t]+WITH[ \t]+{_SPDX_ID}", ""), r"[ \t]+(?:AND|OR)[ \t]+"))
    return F.coalesce(F.flatten(names), F.array().cast("array<string>"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each document states.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id, licenses`` (sorted SPDX
    identifiers, by sentences or by SPDX lines) and ``sentences`` (known
    sentence identifiers in text order). Both are empty for null texts and texts without known sentences.
    """
    spark = docs.sparkSession
    known = (spark.createDataFrame(list(SENTENCES.items()), "sentence_id string, sentence string")
             .select("sentence_id", _plain(F.col("sentence")).alias("plain")))
    said = (docs.select("doc_id", F.posexplode(_passages(F.col("text"))).alias("at", "passage"))
            .select("doc_id", "at", F.explode(_sentences(F.col("passage"))).alias("found"))
            .select("doc_id", "at", "found.last", _plain(F.col("found.sentence")).alias("plain"))
            .join(F.broadcast(known), "plain")
            # Joins that begin before the holder's name give the same sentence again.
            .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("at", "last", "sentence_id"))).alias("found"))
            .select("doc_id", F.transform("found", lambda s: s["sentence_id"]).alias("sentences")))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    met = [F.when(sequence.contains(f" {' '.join(ids)} "), F.lit(license)) for license, ids in RULES]
    nothing = F.array().cast("array<string>")
    return (docs.select("doc_id", _declared(F.col("text")).alias("declared")).join(said, "doc_id", "left")
            .select("doc_id", F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*met)), "declared")))
                    .alias("licenses"), F.coalesce("sentences", nothing).alias("sentences")))
