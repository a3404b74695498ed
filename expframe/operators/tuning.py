"""Hyperparameter sweeps whose trials are themselves distributed fits.

``run_trials`` spreads cheap objectives over tasks. Here every trial trains on the whole data with
MLlib, so the trials run beside each other as Spark jobs and share the cluster.
"""

from __future__ import annotations

import json
import math
import random
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_PROBABILITY = 1e-7


def draw_settings(n: int, epochs: tuple[int, ...] = (5, 10, 15), learning_rate: tuple[float, float] = (1e-5, 1.0),
                  seed: int = 17) -> list[dict[str, Any]]:
    """``n`` settings from the search space; learning rates are uniform in their logarithm."""
    rng = random.Random(seed)
    low, high = map(math.log, learning_rate)
    return [{"epochs": rng.choice(epochs), "learning_rate": math.exp(rng.uniform(low, high))} for _ in range(n)]


def _descend(train: DataFrame, shares: list[float], epochs: int, learning_rate: float
             ) -> MultilayerPerceptronClassificationModel:
    """Softmax regression by gradient descent over all rows, one step per epoch, from the classes' ``shares``."""
    width = train.select(F.max(F.size(vector_to_array("features")))).first()[0]
    start = [0.0] * (width * len(shares)) + [math.log(max(share, LEAST_PROBABILITY)) for share in shares]
    return MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="class", layers=[width, len(shares)], solver="gd", maxIter=epochs,
        stepSize=learning_rate, tol=0.0, initialWeights=Vectors.dense(start)).fit(train)


def _accuracy() -> Column:
    return F.avg(F.coalesce(F.col("prediction") == F.col("class"), F.lit(False)).cast("double"))


def fit_softmax(train: DataFrame, classes: int, epochs: int, learning_rate: float
                ) -> MultilayerPerceptronClassificationModel:
    """A classifier of ``class`` (0 to ``classes`` - 1) by ``features``, trained on all rows of ``train``.

    Training starts from the shares of the classes, which amounts to predicting the commonest one. Before it
    leaves that start, it has to show on a third of the training rows that what it learns from the
    others predicts better than the commonest class, beyond chance. Otherwise it would fit noise.
    """
    if epochs < 1:
        raise ValueError(f"{epochs} epochs train nothing")
    counts = {int(r["class"]): r["count"] for r in train.groupBy("class").count().collect()}
    shares = [counts.get(i, 0) / sum(counts.values()) for i in range(max(classes, 2))]
    third = F.pmod(F.xxhash64(vector_to_array("features")), F.lit(3)) == 0
    checked = _descend(train.where(~third), shares, epochs, learning_rate).transform(train.where(third))
    commonest = shares.index(max(shares))
    n, learned, common = checked.select(
        F.count("class"), _accuracy(), F.avg((F.col("class") == commonest).cast("double"))).first()
    convincing = n and learned - common > 2 * math.sqrt(max(common * (1 - common), 1 / n) / n)
    return _descend(train, shares, epochs, learning_rate if convincing else 1e-12)


def tune_classifier(train: DataFrame, validation: DataFrame, settings: list[dict[str, Any]], model_dir: str,
                    loss_dir: str, at_once: int = 3) -> DataFrame:
    """Train once per setting, score each model on ``validation`` and save the best one.

    Both inputs have ``embedding`` and ``label``; rows with a null in either are left out. Returns one row per trial: trial
    (from 1), params, state, val_loss, accuracy, best. ``val_loss`` is the mean of -ln(probability of the true label), where
    labels that training has not seen have the least probability. A trial whose training fails or whose loss is NaN
    is ``FAIL`` and stops no other. ``loss_dir`` gets each trial's training loss per epoch. ``at_once`` trials
    train at a time. Without any complete trial no model is saved.
    """
    spark = train.sparkSession
    usable = "embedding is not null and label is not null"
    labels = [r.label for r in train.where(usable).select("label").distinct().orderBy("label").collect()]
    known = spark.createDataFrame([(label, float(i)) for i, label in enumerate(labels)], "label int, class double")
    features = array_to_vector(F.col("embedding").cast("array<double>")).alias("features")
    rows = train.where(usable).join(F.broadcast(known), "label").select(features, "class").persist()
    held_out = validation.where(usable).join(F.broadcast(known), "label", "left").select(features, "class").persist()

    def run(setting: dict[str, Any]) -> tuple[Any, float | None, float | None, list[float]]:
        try:
            model = fit_softmax(rows, len(labels), **setting)
            chance = F.coalesce(F.get(vector_to_array("probability"), F.col("class").cast("int")), F.lit(0.0))
            loss, accuracy = model.transform(held_out).select(
                F.avg(-F.log(F.greatest(chance, F.lit(LEAST_PROBABILITY)))), _accuracy()).first()
            history = list(model.summary().objectiveHistory)
        except Exception:
            return None, None, None, []
        return (model, loss, accuracy, history) if loss is not None and loss == loss else (None, None, None, history)

    with ThreadPoolExecutor(at_once) as pool:
        tried = list(pool.map(inheritable_thread_target(spark)(run), settings))
    rows.unpersist()
    held_out.unpersist()
    complete = [i for i, (model, *_) in enumerate(tried) if model is not None]
    best = min(complete, key=lambda i: (tried[i][1], i), default=None)
    if best is not None:
        tried[best][0].write().save(model_dir)
    losses = [(i, epoch, loss) for i, (*_, history) in enumerate(tried, 1) for epoch, loss in enumerate(history)]
    spark.createDataFrame(losses, "trial int, epoch int, loss double").coalesce(1).write.parquet(loss_dir)
    return spark.createDataFrame(
        [(i + 1, json.dumps(settings[i]), "COMPLETE" if i in complete else "FAIL", loss, accuracy, i == best)
         for i, (_, loss, accuracy, _) in enumerate(tried)],
        "trial int, params string, state string, val_loss double, accuracy double, best boolean")
