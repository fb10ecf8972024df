"""Licence notices and licence texts in documents, by the Dice coefficient over word bigrams.

Sentences, lines and paragraphs are normalised (lower case, words only) and compared with templates, and so are runs of
words as long as a template inside them. A text that has too few bigrams of every template cannot reach the threshold, so
most texts are compared with no template at all.

Licences of one family differ in a word or a number. So what matches must also have the template's own name words and version,
and no others, and must not be denied ("not licensed under ...").
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SPDX identifiers of common licences, with the names that notices give them.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0 Universal License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
}
NOTICES = [
    "Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}",
    "Distributed under the terms of the {}", "This project uses the {}",
]
# Words and version numbers that tell licences apart, and words that deny one.
NAME_WORDS = {
    "affero", "apache", "bsd", "cc0", "isc", "lesser", "mit", "mozilla", "zero",
    "nc", "noncommercial", "commercial", "nd", "noderivatives", "derivatives", "sa", "sharealike", "alike",
}
VERSIONS = {"1", "2", "3", "4"}
DENIALS = {"not", "never"}
GRANTS = {"licensed", "released", "distributed"}
# Templates with more words number their clauses, so their numbers are no versions.
MOST_WORDS_WITH_VERSION = 60
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
    " conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and"
    " the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES,"
    " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)
CREATIVE_COMMONS = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this"
    " Creative Commons {} 4.0 International Public License (\"Public License\")."
)
# A part of each licence's text that tells it from the others. The BSD texts reach into the disclaimer, as only what stands
# before it differs. Older GNU licences are here so that their texts don't count for the newer ones.
PARAGRAPHS = {
    "Apache-2.0": "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide,"
    " non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly"
    " display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written permission." + BSD_DISCLAIMER,
    "CC0-1.0": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights"
    " (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of authorship"
    " and/or a database (each, a \"Work\").",
    "CC-BY-4.0": CREATIVE_COMMONS.format("Attribution"),
    "CC-BY-NC-4.0": CREATIVE_COMMONS.format("Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": CREATIVE_COMMONS.format("Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": CREATIVE_COMMONS.format("Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": CREATIVE_COMMONS.format("Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": CREATIVE_COMMONS.format("Attribution-ShareAlike"),
    "GPL-1.0": "The General Public License applies to the Free Software Foundation's software and to any other program whose authors"
    " commit to using it. You can use it for your programs, too.",
    "GPL-2.0": "This General Public License applies to most of the Free Software Foundation's software and to any other program"
    " whose authors commit to using it.",
    "GPL-3.0": "The licenses for most software and other practical works are designed to take away your freedom to share and change"
    " the works. By contrast, the GNU General Public License is intended to guarantee your freedom to share and change all versions"
    " of a program--to make sure it remains free software for all its users.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.0": "This license, the Library General Public License, applies to some specially designated Free Software"
    " Foundation software, and to any other libraries whose authors decide to use it.",
    "LGPL-2.1": "This license, the Lesser General Public License, applies to some specially designated software"
    " packages--typically libraries--of the Free Software Foundation and other authors who decide to use it.",
    "LGPL-3.0": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU"
    " General Public License, supplemented by the additional permissions listed below.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
    " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
    " to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "MPL-2.0": "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license: (a) under intellectual property"
    " rights (other than patent or trademark) Licensable by such Contributor to use, reproduce, make available, modify, display,"
    " perform, distribute, and otherwise exploit its Contributions",
}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free"
    " Software Foundation, either version {} of the License, or (at your option) any later version."
)
# What licences ask to put at the head of each file.
HEADERS = {
    "AGPL-3.0": GNU_HEADER.format("Affero General Public License", 3),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with"
    " the License. You may obtain a copy of the License at",
    "GPL-1.0": GNU_HEADER.format("General Public License", 1),
    "GPL-2.0": GNU_HEADER.format("General Public License", 2),
    "GPL-3.0": GNU_HEADER.format("General Public License", 3),
    "LGPL-2.0": GNU_HEADER.format("Library General Public License", 2),
    "LGPL-2.1": GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General Public License", 3),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
    " distributed with this file, You can obtain one at",
}
WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
PARAGRAPH_END = re.compile(r"\n\s*\n")

Bigrams = frozenset[tuple[str, str]]


def templates() -> list[tuple[str, str]]:
    """Pairs of licence and text: every notice with every name, the paragraphs and the headers."""
    notices = [(licence, notice.format(name)) for licence, names in NAMES.items() for name in names for notice in NOTICES]
    return [*notices, *PARAGRAPHS.items(), *HEADERS.items()]


def bigrams(passage: str) -> Bigrams:
    words = WORD.findall(passage.lower())
    return frozenset(zip(words, words[1:]))


def passages(text: str) -> set[str]:
    lines = text.split("\n")
    return {*lines, *(s for line in lines for s in SENTENCE_END.split(line)), *PARAGRAPH_END.split(text)}


class Matcher:
    """Templates sorted by size, so that a passage's candidates stand in a row."""

    def __init__(self, texts: list[tuple[str, str]], threshold: float):
        known = [(len(b), licence, b, len(WORD.findall(text)) - 1) for licence, text in texts if (b := bigrams(text))]
        known.sort(key=lambda t: t[:2])
        self.templates = [t[:3] for t in known]
        # Length of each template in bigrams, repeats included.
        self.lengths = [t[3] for t in known]
        self.telling = []
        for (_, _, own), length in zip(self.templates, self.lengths):
            words = NAME_WORDS if length >= MOST_WORDS_WITH_VERSION else NAME_WORDS | VERSIONS | DENIALS
            self.telling.append((words, words & {word for pair in own for word in pair}))
        self.having: dict[tuple[str, str], list[int]] = {}
        for k, (_, _, own) in enumerate(self.templates):
            for pair in own:
                self.having.setdefault(pair, []).append(k)
        self.sizes = [size for size, _, _ in self.templates]
        self.threshold = threshold
        # Dice is at most 2 * smaller / (smaller + larger).
        self.reach = (2 - threshold) / threshold
        self.largest = max(self.sizes, default=0) * self.reach

    def means(self, k: int, pairs: list[tuple[str, str]]) -> bool:
        """Whether a matched run, from its first to its last bigram of the template, names the template's licence.

        Words before the run may stand in front of ``pairs``, so that a denial is seen.
        """
        own, (words, expected) = self.templates[k][2], self.telling[k]
        hits = [at for at, pair in enumerate(pairs) if pair in own]
        said = {word for pair in pairs[hits[0] : hits[-1] + 1] for word in pair}
        before = [word for word, _ in pairs[: hits[0]] if word not in GRANTS]
        return said & words == expected and before[-1:] not in [[word] for word in DENIALS & words]

    def inside(self, pairs: list[tuple[str, str]], likely: set[int]) -> dict[str, float]:
        """Licences of the runs of words as long as a template that reach the threshold, with their coefficients.

        Runs begin with a bigram of the template. Of overlapping runs, the one that shares most bigrams counts.
        """
        places: dict[int, list[int]] = {k: [] for k in likely}
        for at, pair in enumerate(pairs):
            for k in self.having.get(pair, ()):
                if k in likely:
                    places[k].append(at)
        runs = []
        for k, hits in places.items():
            size, licence, own = self.templates[k]
            length, least = self.lengths[k], max(1, math.ceil(size / self.reach - 1e-9))
            for begin, last in zip(hits, hits[least - 1 :]):
                if last - begin < length:
                    run = set(pairs[begin : begin + length])
                    shared = len(run & own)
                    dice = 2 * shared / (len(run) + size)
                    if dice >= self.threshold and self.means(k, pairs[max(0, begin - 2) : begin + length]):
                        runs.append((-shared, -dice, licence, begin, begin + length))
        found: dict[str, float] = {}
        taken: list[tuple[int, int]] = []
        for _, dice, licence, begin, end in sorted(runs):
            at = bisect_left(taken, (begin, end))
            if (at == 0 or taken[at - 1][1] <= begin) and (at == len(taken) or end <= taken[at][0]):
                taken.insert(at, (begin, end))
                found[licence] = max(-dice, found.get(licence, 0.0))
        return found

    def licences(self, text: str) -> dict[str, float]:
        """The licence nearest to each passage, with the best coefficient that it reaches in the text."""
        words = WORD.findall(text.lower())
        pairs = list(zip(words, words[1:]))
        counts = Counter(k for pair in self.having.keys() & set(pairs) for k in self.having[pair])
        likely = {k for k, n in counts.items() if n >= self.templates[k][0] / self.reach - 1e-9}
        if not likely:
            return {}
        found = self.inside(pairs, likely)
        for passage in passages(text):
            own = bigrams(passage)
            if not own or len(own) > self.largest:
                continue
            low = bisect_left(self.sizes, len(own) / self.reach - 1e-9)
            high = bisect_right(self.sizes, len(own) * self.reach + 1e-9)
            near = []
            for k in range(low, high):
                size, licence, b = self.templates[k]
                dice = 2 * len(own & b) / (len(own) + size)
                if dice >= self.threshold:
                    near.append((-dice, licence, k))
            if near:
                words = WORD.findall(passage.lower())
                in_order = list(zip(words, words[1:]))
                for dice, licence, k in sorted(near):
                    if self.means(k, in_order):
                        found[licence] = max(-dice, found.get(licence, 0.0))
                        break
        return found


def find_licences(docs: DataFrame, texts: list[tuple[str, str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``licence`` and ``dice`` for every licence that a document names or quotes.

    ``texts`` are pairs of licence and template text, by default ``templates()``. A passage counts for its nearest template
    only (ties: the first licence by name); notices and quotations inside longer passages count too. Documents without licences,
    null and empty texts have no row. Very long texts are searched whole. Repeated rows and null ``doc_id`` values are kept; other
    columns are not read. An empty table gives an empty result.
    """
    chosen = templates() if texts is None else texts

    def search(column: pa.Array) -> pa.Array:
        matcher = Matcher(chosen, threshold)
        rows = [sorted(matcher.licences(t.as_py() or "").items()) for t in column]
        return pa.array([[{"licence": k, "dice": d} for k, d in row] for row in rows], pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64())])))

    hits = F.arrow_udf(search, "array<struct<licence: string, dice: double>>")("text")
    return docs.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.licence", "hit.dice")
