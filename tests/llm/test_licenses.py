"""Licence scans against a search without size bounds."""

from __future__ import annotations

from collections import Counter

from corpora import corpus, table

from forkcast.llm import licenses


def test_licences_equal_unpruned_search(spark):
    grant = licenses.PARAGRAPHS["MIT"]
    # Made-up notices: exact, changed, embedded in prose, wrapped over lines, and a mere mention.
    texts = [
        "prose\nReleased under the MIT License.\nmore", "x. licensed UNDER the apache license -- version 2.0! y z",
        "This work is licensed under the GNU General Public License, version 2.", "Licensed under CC BY-NC 4.0.",
        "A b.\n\n" + grant.replace("free of charge", "gratis").replace(" the ", "\n the ") + "\n\nc", "I like the MIT campus license office", None, "",
    ]
    rows = corpus() + list(enumerate(texts, 200)) + [(200, texts[0]), (None, texts[0])]
    want: Counter = Counter()
    for i, text in rows:
        found = set()
        for passage in licenses.passages(text or ""):
            own = licenses.bigrams(passage)
            dice = [(-2 * len(own & b) / (len(own) + len(b)), name) for name, t in licenses.templates() if (b := licenses.bigrams(t))]
            if min(dice)[0] <= -0.8:
                found.add(min(dice)[1])
        want.update((i, name) for name in found)
    got = licenses.find_licences(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.licence) for r in got) == want
    assert {(200, "MIT"), (201, "Apache-2.0"), (202, "GPL-2.0"), (203, "CC-BY-NC-4.0"), (204, "MIT")} == {k for k in want if k[0]}
    assert licenses.find_licences(table(spark, rows).where("false")).collect() == []


def test_notices_and_quotations_inside_longer_passages(spark):
    # Made-up prose around the notices and licence texts.
    before, after = "Some words about a tool that we wrote last year and", "which you may want to read before you go on with it"
    quoted = [*licenses.PARAGRAPHS.items(), *licenses.HEADERS.items()]
    rows = [(k, f"{before} {text} {after}") for k, (_, text) in enumerate(quoted)]
    rows += [(100, "This project is licensed under the MIT License - see the LICENSE file for details"), (101, f"{before} {after}")]
    got = Counter((r.doc_id, r.licence) for r in licenses.find_licences(table(spark, rows)).collect())
    assert got == Counter([(k, name) for k, (name, _) in enumerate(quoted)] + [(100, "MIT")])
    assert {name for name, _ in quoted} >= set(licenses.NAMES)


def test_neighbouring_licences_are_told_apart(spark):
    # Made-up notices.
    cases = {
        licenses.HEADERS["AGPL-3.0"]: ["AGPL-3.0"],
        "Licensed under the GNU Affero General Public License, version 3": ["AGPL-3.0"],
        "This work is licensed under the Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND-4.0"],
        "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.":
            ["CC-BY-NC-SA-4.0"],
        "Some tool. Licensed under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "Licensed under the GNU General Public License, version 7": [],
        "This is not licensed under the MIT License.": [],
        "We say that it is not licensed under the MIT License but under terms that we will tell you later": [],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "This project uses the MIT license.": ["MIT"],
        "Released under the MIT License. Its manual is licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0", "MIT"],
    }
    rows = list(enumerate(cases))
    got = sorted((r.doc_id, r.licence) for r in licenses.find_licences(table(spark, rows)).collect())
    assert got == [(k, name) for k, names in enumerate(cases.values()) for name in names]


def test_coefficients_are_those_of_word_bigrams(spark):
    text = "Released under the terms of the MIT License"
    row, = licenses.find_licences(table(spark, [(1, text)]), [("MIT", "Distributed under the terms of the MIT License")]).collect()
    # The template has seven bigrams. The run that begins at "under" has six of them and no other.
    assert (row.licence, round(row.dice, 9)) == ("MIT", round(12 / 13, 9))
