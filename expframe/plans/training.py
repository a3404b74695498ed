"""Named jobs preparing training data and training or applying models."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.operators import calls, datasets, models, resume, tuning
from expframe.session import fresh_dir
from expframe.sources.evallog import read_clean_log
from expframe.sources.tables import Tables


def read_split(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return datasets.read_split(t.documents, t.labels, "train")


def shuffle_take(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return datasets.shuffle_take(datasets.read_split(t.documents, t.labels, "train"), 4000, seed=42)


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return datasets.holdout_split(Tables(spark, base).embeddings)


def shard_batches(spark: SparkSession, base: str) -> DataFrame:
    return datasets.shard_batches(Tables(spark, base).embeddings, epoch=0, seed=0)


def encode_text(spark: SparkSession, base: str) -> DataFrame:
    docs = Tables(spark, base).documents
    return datasets.encode_text(docs, datasets.build_vocabulary(docs, 30000), vocab_rows_bounded=True)


def predict_labels(spark: SparkSession, base: str) -> DataFrame:
    return datasets.predict_labels(Tables(spark, base).embeddings)


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    emb = Tables(spark, base).embeddings
    return datasets.accuracy(datasets.predict_labels(emb), emb)


def _save_report(spark, label: str, report: dict) -> None:
    path = fresh_dir(spark, label)
    spark.createDataFrame([(json.dumps(report),)], "report string").write.text(path)


def text_classifier_finetune(spark: SparkSession, base: str) -> DataFrame:
    """Train on the training split, report test accuracy and the loss per iteration, save the model."""
    t = Tables(spark, base)
    data = datasets.labelled_text(t.documents, t.labels)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    pred, report = models.train_text_classifier(train, test, model_dir=fresh_dir(spark, "text_model"))
    report["test_accuracy"] = pred.select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    _save_report(spark, "text_model_report", report)
    return pred.select("doc_id", "predicted", "probability")


def vector_classifier_train(spark: SparkSession, base: str) -> DataFrame:
    """Train the MLP on labelled vectors, report validation accuracy and loss history, save the model."""
    emb = Tables(spark, base).embeddings.where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
    val = emb.where(F.col("vec_id") % 3 == 0)
    train = emb.where(F.col("vec_id") % 3 != 0)
    pred, report = models.train_vector_classifier(train, val, model_dir=fresh_dir(spark, "vector_model"))
    report["validation_accuracy"] = pred.select(
        F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    _save_report(spark, "vector_model_report", report)
    return pred.select("vec_id", "predicted", "probability")


def batch_inference(spark: SparkSession, base: str) -> DataFrame:
    """Fit class centroids on the labelled vectors, then score every row in Arrow batches."""
    emb = Tables(spark, base).embeddings
    model = models.centroid_model(emb.where(F.col("embedding").isNotNull() & F.col("label").isNotNull()))
    return models.batch_inference(emb, model)


def model_completions(spark: SparkSession, base: str, model_factory: Callable) -> DataFrame:
    """Call the model once per distinct valid request and write the sampling events once.

    Later jobs read the written events instead of calling the model again.
    """
    cc = calls.classify_prompts(Tables(spark, base).completion_calls).where("valid")
    requests = cc.groupBy("request_id").agg(
        F.min_by(F.struct("run_id", "model_name", "prompt", "options"), "attempt").alias("_r")).select(
        "request_id", "_r.*")
    out = fresh_dir(spark, "sampling_events")
    models.complete(requests, model_factory).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def resume_completions(spark: SparkSession, base: str, answer: Callable, ledger: str) -> DataFrame:
    """Complete the requests that have no answer yet; ``ledger`` keeps the answers between starts."""
    return resume.resume_completions(Tables(spark, base).completion_calls, answer, ledger)


def tune_vector_classifier(spark: SparkSession, base: str) -> DataFrame:
    """A sweep over the labelled vectors with five drawn settings and a broken one; saves the best model."""
    emb = Tables(spark, base).embeddings
    settings = [*tuning.draw_settings(5), {"epochs": 0, "learning_rate": 0.1}]
    return tuning.tune_classifier(emb.where(F.col("vec_id") % 3 != 0), emb.where(F.col("vec_id") % 3 == 0), settings,
                                  fresh_dir(spark, "tuned_model"), fresh_dir(spark, "tuning_losses"))
