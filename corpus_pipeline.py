"""Cleaning of a text corpus for training, as stages that each write their result.

Every stage takes the documents that the one before kept and returns documents
with the same columns; the last one adds the encoded text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.llm.common import read_table, store
from expframe.llm.decontaminate import find_benchmark_items
from expframe.llm.language import fit_languages, identify_languages
from expframe.llm.lines import drop_repeated_lines
from expframe.llm.pieces import encode_pieces, piece_model
from expframe.llm.simhash import first_of_groups


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without a letter, or in a mixture of languages, go."""
    found = identify_languages(docs, fit_languages(docs), F.col("source"), F.col("lang"))
    return found.where("identified").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; those that consist of such lines go."""
    found = drop_repeated_lines(docs)
    left = found.where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).alias("n_chars")
    return left.select(*[n_chars if c == "n_chars" else c for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every near-duplicate group."""
    return first_of_groups(docs, 3, 2)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_benchmark_items(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.size("found") == 0).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the piece ids of their text."""
    return encode_pieces(docs, piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark_items),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
