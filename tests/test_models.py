"""Model jobs: quality bars against the majority label, batch scoring, objectives and model calls."""

import os

import pytest
from pyspark.sql import functions as F

from expframe.plans import sweeps, training
from expframe.operators import datasets
from expframe.sources.tables import Tables

FOLDERS = ["sf0.001", "sf0.01"]


def _majority_accuracy(train, test):
    top = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    return test.select(F.avg((F.col("label") == top).cast("double"))).first()[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_text_classifier_beats_majority(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    t = Tables(spark, base)
    data = datasets.labelled_text(t.documents, t.labels)
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    pred = training.text_classifier_finetune(spark, base)
    assert pred.count() == test.count()
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    acc = pred.join(test, "doc_id").select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc >= _majority_accuracy(train, test) - 1e-12


@pytest.mark.parametrize("folder", FOLDERS)
def test_vector_classifier_beats_majority(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    emb = Tables(spark, base).embeddings.where("embedding is not null and label is not null")
    train, val = emb.where("vec_id % 3 != 0"), emb.where("vec_id % 3 = 0")
    pred = training.vector_classifier_train(spark, base)
    assert pred.count() == val.count()
    labels = {r.label for r in train.select("label").distinct().collect()}
    assert {r.predicted for r in pred.select("predicted").distinct().collect()} <= labels
    acc = pred.join(val, "vec_id").select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc >= _majority_accuracy(train, val) - 1e-12


def test_batch_inference_scores_every_row(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    emb = Tables(spark, base).embeddings
    out = training.batch_inference(spark, base)
    assert out.count() == emb.where("embedding is not null").count()
    sums = out.select(F.aggregate("scores", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_run_trials_records_failures(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    trials = Tables(spark, base).trials
    out = sweeps.run_trials(spark, base, lambda params, step: len(params) / (step + 1))
    per = out.groupBy("trial_id").agg(F.count(F.lit(1)).alias("n"), F.max("error").alias("error"))
    assert per.count() == trials.count()
    bad = trials.where(F.col("params").isNull() | F.try_parse_json("params").isNull()).count()
    assert per.where(F.col("error").isNotNull()).count() == bad


def test_model_completions_one_event_per_valid_request(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    from expframe.operators import calls
    valid = calls.classify_prompts(Tables(spark, base).completion_calls).where("valid")

    def client():
        class Fixed:
            def complete(self, prompt, options):
                return {"choices": [{"text": "yes"}], "usage": {"total_tokens": 1}}
        return Fixed()
    out = training.model_completions(spark, base, client)
    assert out.count() == valid.select("request_id").distinct().count()
    assert out.where(F.col("error").isNotNull()).count() == 0
