"""Licence detection on made-up sentences, and its words and phrases against a plain loop."""

import re

from expframe.llm import license_rules, licenses


def _scan(spark, texts, **options):
    documents = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, labels string")
    return licenses.scan_licenses(documents, **options).orderBy("id").collect()


def test_rules_are_well_formed():
    rules = licenses.signature_rules()
    assert len(rules) > 180
    for _, pattern, _, _ in rules:
        re.compile(pattern)
        assert re.match(r"[a-z0-9]+(?: |$|\()", pattern), pattern


def test_overlapping_places(spark):
    texts = ["This program is licensed under the GNU Lesser General Public License, version 2.1 or later.",
             "SPDX-License-Identifier: MIT-0", "It is not licensed under the terms of the MIT license.",
             "Apache License 2.0 and BSD-3-Clause License", "Apache-2.0? No: Apache County.", "", None]
    got = _scan(spark, texts)
    assert [r.labels for r in got] == [["lgpl-2.1-or-later"], ["mit-0"], [], ["apache-2", "bsd-3-clause"], [], [], []]
    assert [(p.start, p.end) for p in got[3].places] == [(0, 4), (5, 9)]
    assert [r.n_words for r in got[-2:]] == [0, 0] and got[-1].score == 0.0 and got[1].score == 1.0


def test_phrases_against_a_loop(spark):
    texts = ["cc by nc cc by nc CC-BY-NC", "xUnder the MIT license", "under_the\tmit\nLICENSE under the mit licenses",
             "é apache license version 2 " * 400, "under the MIT license", "apache licenſe version 2", " ", "mit"]
    for text, row in zip(texts, _scan(spark, texts, phrases=licenses.PHRASES), strict=True):
        lowered = "".join(c.lower() if c.isascii() else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for i in range(len(words)) for phrase, label in licenses.PHRASES.items()
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(words)
        assert [(p.start, p.label) for p in row.phrase_places] == places
        assert {label for _, label in places} <= set(row.labels)


def test_longest_place_bounds_every_rule():
    def most_words(pattern):
        repeated = re.sub(r"\(\?:\\S\+ \)\{\d+,(\d+)\}\??", lambda m: "x " * int(m.group(1)), pattern)
        return repeated.count(" ") + 1
    assert max(most_words(pattern) for _, pattern, _, _ in licenses.signature_rules()) <= license_rules.LONGEST
