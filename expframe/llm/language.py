"""Language of texts by Bayesian fusion of evidence.

Three kinds of evidence meet: how likely each language makes the text's
character n-grams, the language that the text's markup or record declares, and
what else the host publishes. Host priors come from a grouped aggregation over
all rows; a host with few texts leans on its address suffix, and the suffix on
the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.llm.common import LOWER, map_batches, read_table, store, sum_rows, text_bytes
from expframe.llm.html import extract_text
from expframe.llm.urls import host_of

BUCKETS = 1 << 14
_LETTER = LOWER.copy()  # letters in lower case; anything else ASCII is a space
_LETTER[[i for i in range(128) if not chr(i).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each hashed character trigram (rows) in each language (columns)."""

    languages: list[str]
    odds: np.ndarray


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams that hold a letter, and how many precede each row."""
    data, offsets = text_bytes(column)
    data = _LETTER[data].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    grams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    used = grams != 0x202020
    cut = offsets[1:-1]
    for back in (1, 2):  # trigrams that run into the next row
        used[(cut - back)[(cut >= back) & (cut - back < len(used))]] = False
    before = np.concatenate([[0], np.cumsum(used)])
    hashed = (grams[used] * np.uint32(2654435761)) >> np.uint32(32 - 14)
    return hashed.astype(np.int64), before[np.minimum(offsets, len(used))]


def _language_of(tag: Column) -> Column:
    """The language of a tag in lower case, without its region or script: ``en`` for ``en-GB``."""
    return F.lower(F.trim(F.regexp_extract(F.coalesce(tag, F.lit("")), "^[^-_,;]+", 0)))


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Learn trigram frequencies from all of ``texts`` (text, lang).

    Every language in ``lang`` is learned; region tags such as ``en-GB`` count as
    their language. Rows without text or language teach nothing.
    """
    texts = texts.select("text", _language_of(F.col("lang")).alias("lang")).where("text is not null and lang != ''")
    languages = sorted(r.lang for r in texts.select("lang").distinct().collect())
    places = {language: i for i, language in enumerate(languages)}

    def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        grams, rows = _trigrams(batch.column(0))
        place = np.array([places.get(x, -1) for x in batch.column(1).to_pylist()])
        cell = np.repeat(place * BUCKETS, np.diff(rows)) + grams
        cell, count = np.unique(cell[cell >= 0], return_counts=True)
        return pa.RecordBatch.from_pydict({"cell": cell, "n": count})

    counts = np.full(len(languages) * BUCKETS, 0.5)
    found = map_batches(texts, work, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts[found["cell"].to_numpy()] += found["n"].to_numpy()
    counts = counts.reshape(-1, BUCKETS)
    return LanguageModel(languages, np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32).copy())


def text_likelihoods(rows: DataFrame, model: LanguageModel, text_col: str, evidence: float = 150.0) -> DataFrame:
    """``rows`` with ``_text``: each language's share of the text's likelihood; null for texts without a letter.

    N-grams of one text are not independent, so a text counts for at most
    ``evidence`` of them.
    """
    names = rows.columns
    at = names.index(text_col)
    broadcast = rows.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        odds = broadcast.value.odds
        grams, bounds = _trigrams(batch.column(at))
        n = np.diff(bounds)[:, None]
        power = np.column_stack([sum_rows(odds[:, i][grams], bounds) for i in range(odds.shape[1])])
        power *= np.minimum(n, evidence) / np.maximum(n, 1)
        share = np.exp(power - power.max(1, keepdims=True))
        share = np.maximum(share / share.sum(1, keepdims=True), 1e-12)
        found = [list(x) if k else None for x, k in zip(share, n[:, 0], strict=True)]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))],
                                          [*names, "_text"])

    schema = "".join(f"`{c}` {kind}, " for c, kind in rows.dtypes)
    return map_batches(rows, work, f"{schema}_text array<double>")


def identify_languages(rows: DataFrame, model: LanguageModel, host: Column, declared: Column, text_col: str = "text",
                       weight: float = 5.0, trust: float = 0.8, least: float = 0.5) -> DataFrame:
    """Every row with ``language``, ``confidence`` and ``identified`` added.

    A host's prior counts its other texts and adds ``weight`` texts' worth of
    its address suffix's prior (what follows the last dot), which leans on the
    corpus in the same way. A declared language that the model knows is right
    with probability ``trust``; region tags such as ``en-GB`` count as their
    language. ``identified`` needs a ``confidence`` of ``least`` or more. Texts
    without letters or of one or two bytes, null ones too, have a null language and are not
    identified. A null host is one host; rows are never merged. Columns named
    like an added one are replaced.
    """
    rows = rows.drop("language", "confidence", "identified")
    n = len(model.languages)
    if not n:
        return rows.select("*", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
                           F.lit(False).alias("identified"))
    languages = F.array(*[F.lit(x) for x in model.languages])
    named = rows.select("*", F.coalesce(host, F.lit("")).alias("_host"),
                        F.array_position(languages, _language_of(declared)).alias("_declared"))  # from 1; 0 if unknown
    sums = [F.sum(F.col("_text")[i]).alias(f"_{i}") for i in range(n)]
    hosts = store(text_likelihoods(named.select("_host", text_col), model, text_col).where("_text is not null")
                  .groupBy("_host").agg(*sums), "hosts")
    hosts = hosts.withColumn("_suffix", F.substring_index("_host", ".", -1))
    whole = hosts.agg(*[F.sum(f"_{i}") for i in range(n)]).first()
    corpus = np.array([(x or 0.0) + 1.0 for x in whole])
    corpus /= corpus.sum()

    def leaning(counts: Column, towards: Column) -> Column:
        return F.zip_with(counts, towards, lambda c, t: c + weight * t)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    counts = F.array(*[f"_{i}" for i in range(n)])
    suffixes = hosts.groupBy("_suffix").agg(*[F.sum(f"_{i}").alias(f"_{i}") for i in range(n)])
    above = leaning(counts, F.array(*[F.lit(float(x)) for x in corpus]))
    suffixes = suffixes.select("_suffix", F.transform(above, lambda x: x / (total(counts) + weight)).alias("_above"))
    priors = hosts.join(suffixes, "_suffix").select("_host", counts.alias("_counts"), "_above")
    scored = text_likelihoods(named, model, text_col).join(priors, "_host", "left")
    others = F.zip_with("_counts", "_text", lambda c, own: F.greatest(c - own, F.lit(0.0)))
    said = F.col("_declared")
    joint = F.transform(  # up to a factor that all languages share
        F.zip_with("_text", leaning(others, F.col("_above")), lambda own, prior: own * prior),
        lambda p, i: p * F.when(said == 0, 1.0).when(said == i + 1, trust).otherwise((1 - trust) / max(1, n - 1)))
    out = scored.withColumn("_joint", joint)
    best = F.array_max(F.zip_with("_joint", languages, lambda p, x: F.struct(p.alias("p"), x.alias("x"))))
    out = out.withColumn("_best", best).withColumn("_sum", total(F.col("_joint")))
    confidence = F.coalesce(F.col("_best.p") / F.col("_sum"), F.lit(0.0))
    return out.select(*[F.col(f"`{c}`") for c in rows.columns],
                      F.when(F.col("_text").isNotNull(), F.col("_best.x")).alias("language"),
                      confidence.alias("confidence"), (confidence >= least).alias("identified"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document from its text, its declared language and its source."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    found = identify_languages(documents, fit_languages(documents), F.col("source"), F.col("lang"))
    return found.select("doc_id", "language", "confidence", "identified", F.col("lang").alias("declared"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page from its main text, its ``html lang`` attribute and its address."""
    pages = read_table(spark, folder, "pages")
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-zA-Z-]+)""", 1)
    pages = extract_text(pages.withColumn("declared", declared), keep=("page_id", "url", "declared"))
    model = fit_languages(read_table(spark, folder, "documents"))
    found = identify_languages(pages, model, host_of(F.col("url")), F.col("declared"))
    return found.select("page_id", "url", "language", "confidence", "identified", "declared")
