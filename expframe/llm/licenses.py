"""Licences that texts state, by ordered signature rules.

A text is cut into words. Where a word is the keyword of some rules, and only
there, their expressions are tried on the words that follow; the first one that
fits names the place. Places overlap, as "GNU General Public License" lies in
"under the terms of the GNU General Public License", so a place within another
one of the same or a higher precedence is dropped.

All of it is one expression per row: nothing is shuffled, and a text with
thousands of licence lines is no group that some task would have to hold.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.llm.common import read_table
from expframe.llm.license_rules import DISCLAIMED, IDENTIFIERS, LONGEST, NAMES, NOTICES

#: Sections in order of precedence, with how sure a place of theirs is to state a licence.
SECTIONS = [(DISCLAIMED, 0.0), (IDENTIFIERS, 1.0), (NOTICES, 0.9), (NAMES, 0.6)]
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def signature_rules() -> list[tuple[str, str, int, float]]:
    """Label, expression, section and certainty of every rule, in order of precedence."""
    lines = [(*line.split(" | ", 1), section, sure)
             for section, (text, sure) in enumerate(SECTIONS) for line in text.strip().splitlines()]
    return [("" if label == "-" else label, *rest) for label, *rest in lines]


def _keyword(pattern: str) -> str:
    return re.match(r"\w+", pattern).group()


def _whole(pattern: str) -> str:
    return f"^(?:{pattern})(?= |$)"


def _fitting_rule(at: Column, rules: list[tuple[str, str, int, float]]) -> Column:
    """Number, from 1, of the first rule that fits where ``at`` starts; null if none does."""
    by_keyword: dict[str, Column] = {}
    for number, (_, pattern, _, _) in enumerate(rules, 1):
        keyword = _keyword(pattern)
        by_keyword[keyword] = by_keyword.get(keyword, F).when(F.rlike(at["words"], F.lit(_whole(pattern))), number)
    found = F
    for keyword, number in by_keyword.items():
        found = found.when(at["keyword"] == keyword, number)
    return found


def _place(at: Column, rules: list[tuple[str, str, int, float]]) -> Column:
    """The words that the fitting rule of ``at`` covers, and what it says of them."""
    labels, patterns, sections, sure = (F.element_at(F.lit(list(values)), at["rule"]) for values in zip(*rules))
    covered = F.regexp_substr(at["words"], F.concat(F.lit("^(?:"), patterns, F.lit(")(?= |$)")))
    return F.struct(at["start"].alias("start"), (at["start"] + F.size(F.split(covered, " "))).alias("end"),
                    labels.alias("label"), sections.alias("section"), sure.alias("sure"))


def _outermost(places: Column) -> Column:
    """``places``, in order of their starts, without those inside another one of no lower precedence.

    A place has at most ``LONGEST`` words, so only that many before it can hold it.
    """
    def inside(place: Column, i: Column) -> Column:
        before = F.slice(places, F.greatest(i - LONGEST, F.lit(0)) + 1, F.least(i, F.lit(LONGEST)))
        return F.exists(before, lambda other: (other["end"] >= place["end"]) & (other["section"] <= place["section"]))
    return F.filter(places, lambda place, i: ~inside(place, i))


def scan_licenses(documents: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None) -> DataFrame:
    """Every row of ``documents`` with the licences that its text states.

    Added columns: ``n_words``; ``places``, the detections in the order of the
    text (``start`` and ``end`` in words from 0, ``label``, ``sure``);
    ``phrase_places``, all places of the given ``phrases`` (words to label), which
    no rule suppresses; ``labels``, the distinct labels of both, sorted; and
    ``score``, how sure the surest of them is, 0 without any.

    Words are runs of digits, letters and characters beyond ASCII; only A-Z is
    lower-cased. A null text is an empty one, with no words and no places. Columns of
    ``documents`` that are named like an added one are replaced.
    """
    rules, phrases = signature_rules(), phrases or {}
    keywords = sorted({*(_keyword(rule[1]) for rule in rules), *(phrase.split(" ")[0] for phrase in phrases)})

    def stretches(words: Column) -> Column:
        hits = F.filter(F.transform(words, lambda w, i: F.when(F.lower(w).isin(*keywords), i)), lambda i: i.isNotNull())
        texts = F.transform(hits, lambda i: F.struct(i.alias("start"), F.translate(
            F.array_join(F.slice(words, i + 1, LONGEST), " "), _UPPER, _LOWER).alias("words")))
        return F.struct(F.size(words).alias("n_words"), F.transform(texts, lambda t: F.struct(
            t["start"].alias("start"), t["words"].alias("words"),
            F.substring_index(t["words"], " ", 1).alias("keyword"))).alias("stretches"))

    def phrase_at(at: Column) -> Column:
        label = F.lit(None).cast("string")
        for phrase, name in phrases.items():
            label = F.when(F.startswith(F.concat(at["words"], F.lit(" ")), F.lit(f"{phrase} ")), name).otherwise(label)
        return F.struct(at["start"].alias("start"), label.alias("label"))

    def judged(scan: Column) -> Column:
        fitting = F.filter(F.transform(scan["stretches"], lambda at: F.struct(
            at["start"].alias("start"), at["words"].alias("words"), _fitting_rule(at, rules).alias("rule"))),
            lambda at: at["rule"].isNotNull())
        places = F.transform(fitting, lambda at: _place(at, rules))
        return F.struct(
            scan["n_words"].alias("n_words"),
            F.filter(_let(places, _outermost), lambda p: p["label"] != "").alias("places"),
            F.filter(F.transform(scan["stretches"], phrase_at), lambda p: p["label"].isNotNull()).alias("phrase_places"))

    added = ("n_words", "places", "phrase_places", "labels", "score")
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), BETWEEN_WORDS), lambda w: w != "")
    scanned = documents.select(*[c for c in documents.columns if c not in added],
                               _let(_let(words, stretches), judged).alias("_scan"))
    places, listed = F.col("_scan.places"), F.col("_scan.phrase_places")
    sure = F.coalesce(F.array_max(places["sure"]), F.lit(0.0))
    return scanned.select(
        "*", F.col("_scan.n_words").alias("n_words"),
        F.transform(places, lambda p: p.dropFields("section")).alias("places"), listed.alias("phrase_places"),
        F.array_sort(F.array_union(places["label"], listed["label"])).alias("labels"),
        F.when(F.size(listed) > 0, F.greatest(sure, F.lit(SECTIONS[2][1]))).otherwise(sure).alias("score")).drop("_scan")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences every document states, with the places of three phrases that always count."""
    found = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"), phrases=PHRASES)
    base = F.col("phrase_places")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).cast("long").alias("first_word"),
        F.array_max(base["start"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base["label"])), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score", "places")
