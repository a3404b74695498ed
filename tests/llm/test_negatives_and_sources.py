"""Hard negatives and source comparison against SQL over the given tables, and on odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from expframe.llm import divergence, negatives
from tests.compare import duck, rows, sql_rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(negatives.embedding_negatives, negatives.EMBEDDING_NEGATIVES_SQL),
                                      (divergence.document_sources, divergence.DOCUMENT_SOURCES_SQL)])
def test_against_sql(spark, data_dir, tables, job, sql):
    got = job(spark, f"{data_dir}/{tables}")
    assert sorted(rows(got, got.columns)) == sorted(sql_rows(duck(f"{data_dir}/{tables}"), sql, got.columns))


def test_bounds_hold_every_score(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(-300, 300, (60, 10)), np.zeros((2, 10), int), np.full((2, 10), 7)])
    items = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(vectors)], "id long, label long, vector array<int>")
    block = negatives._Block(negatives.encode_vectors(items, 10).toArrow(), 10)
    everything = np.arange(len(vectors))
    for anchor in vectors[block.ids]:
        low, high = block.bounds(negatives.rotate(anchor[None], block.size)[0], everything)
        scores = block.scores(anchor, everything)
        assert (low <= scores).all() and (scores <= high).all()


def test_ties_repeats_and_unusable_vectors(spark):
    rows_ = [(0, 1, [2, 2]), (0, 1, [2, 2]), (1, 1, [3, 1]), (2, 1, [1, 3]), (3, 2, [4]), (4, 2, [0, 4]), (5, 2, [9, 9]),
             (6, None, [4, 0]), (7, 2, None), (8, 2, [4, None]), (None, 2, [4, 0]), (9, 2, [1 << 40, 0])]
    items = spark.createDataFrame(rows_, "id long, label int, vector array<long>").withColumn("anchor", F.lit("clash"))
    got = negatives.mine_hard_negatives(items, F.col("id") == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 3, 8, 8), (0, 1, 2, 4, 8, 8), (0, 2, 1, 3, 8, 8), (0, 2, 2, 4, 8, 8)]
    assert negatives.mine_hard_negatives(items.limit(0), F.col("id") == 0).count() == 0


def test_sources_without_terms(spark):
    rows_ = [(None, "a", "Ab ab 7"), ("", "b", None), ("", None, "ab"), ("xx", "a", ""), ("xx", "b", "1 2")]
    documents = spark.createDataFrame(rows_, "lang string, source string, text string").withColumn("p0", F.lit("clash"))
    got = divergence.compare_sources(documents, least_documents=2)
    assert {(r.lang, r.source, r.item) for r in got.where("part = 'pair'").collect()} == {
        ("", "a", "b"), ("", "b", "a"), ("", "a", ""), ("", "", "a"), ("", "b", ""), ("", "", "b"),
        ("xx", "a", "b"), ("xx", "b", "a")}
    assert divergence.compare_sources(documents.limit(0)).count() == 0
