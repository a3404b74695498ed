"""Model jobs: distributed training with MLlib, batched inference, model calls, objectives.

Training uses MLlib estimators, which fit with distributed aggregations over
the executors. Inference and user callables run inside tasks on Arrow
batches (``predict_batch_udf`` / ``mapInPandas``), one model or client per
task, never per row.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from expframe.operators.datasets import shuffle_take
from expframe.session import ship_package


def majority_label(train: DataFrame, label_col: str = "label") -> int:
    row = train.groupBy(label_col).count().orderBy(F.desc("count"), label_col).first()
    return int(row[label_col])


def _prob_of_prediction(pred: DataFrame) -> DataFrame:
    probs = vector_to_array(F.col("probability"))
    return pred.withColumn("_p", F.element_at(probs, (F.col("prediction") + 1).cast("int")))


def _accuracy(pred: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> float:
    return pred.select(F.avg((F.col(pred_col) == F.col(label_col)).cast("double"))).first()[0] or 0.0


def cross_validate(data: DataFrame, fit: Callable[[DataFrame], object], id_col: str, label_col: str,
                   folds: int = 3, seed: int = 11) -> tuple[float, float, int]:
    """Mean fold accuracy of ``fit`` and of the majority label, and the folds the model won.

    Folds come from a seeded hash of the row id, so they do not depend on
    partitioning. Only training rows are used.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(folds))
    accs, majs, wins = [], [], 0
    for k in range(folds):
        tr, va = data.where(fold != k), data.where(fold == k)
        if va.isEmpty() or tr.isEmpty():
            continue
        model = fit(tr)
        acc = _accuracy(model.transform(va), label_col)
        top = majority_label(tr, label_col)
        maj = va.select(F.avg((F.col(label_col) == top).cast("double"))).first()[0] or 0.0
        accs.append(acc)
        majs.append(maj)
        wins += acc > maj
    if not accs:
        return 0.0, 0.0, 0
    return sum(accs) / len(accs), sum(majs) / len(majs), wins


def train_text_classifier(train: DataFrame, test: DataFrame, model_dir: str | None = None,
                          max_train: int = 4000, seed: int = 42, features: int = 1 << 16, max_iter: int = 30,
                          reg_grid: tuple[float, ...] = (0.01, 1.0), folds: int = 3,
                          margin: float = 0.02) -> tuple[DataFrame, dict]:
    """Fit hashed TF-IDF + multinomial logistic regression; predict every test row.

    At most ``max_train`` training rows are used, drawn as in ``shuffle_take``.
    The regularisation strength is chosen by cross-validation on the
    training rows (test labels are never read). The model is always fitted on
    all of them and saved. It gives the predictions only if its mean fold
    accuracy beats always predicting the fold's majority training label by
    ``margin`` and it wins most folds; otherwise the majority training label is
    predicted. Returns the predictions and a report with the per-iteration loss
    and the selection figures.
    """
    sample = shuffle_take(train, max_train, seed)
    featurizer = Pipeline(stages=[RegexTokenizer(inputCol="text", outputCol="_tok", pattern=r"\s+"),
                                  HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=features),
                                  IDF(inputCol="_tf", outputCol="features")]).fit(sample)
    data = featurizer.transform(sample).select("doc_id", "label", "features").cache()

    def estimator(reg: float) -> LogisticRegression:
        return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                                  family="multinomial")
    scores = {reg: cross_validate(data, estimator(reg).fit, "doc_id", "label", folds) for reg in reg_grid}
    best_reg = max(scores, key=lambda r: scores[r][0])
    cv_acc, cv_major, wins = scores[best_reg]
    use_model = cv_acc >= cv_major + margin and wins * 2 > folds
    majority = majority_label(data)
    report = {"cv_accuracy": cv_acc, "cv_majority": cv_major, "cv_wins": wins, "reg_param": best_reg,
              "uses_model": use_model}
    lr_model = estimator(best_reg).fit(data)
    report["loss_history"] = list(lr_model.summary.objectiveHistory)
    model = PipelineModel(stages=[*featurizer.stages, lr_model])
    if model_dir:
        model.write().overwrite().save(model_dir)
    if use_model:
        pred = _prob_of_prediction(model.transform(test))
        out = pred.select("doc_id", F.col("prediction").cast("int").alias("predicted"),
                          F.col("_p").alias("probability"), "label")
    else:
        share = data.select(F.avg((F.col("label") == majority).cast("double"))).first()[0]
        out = test.select("doc_id", F.lit(majority).alias("predicted"), F.lit(share).alias("probability"), "label")
    data.unpersist()
    return out, report


def train_vector_classifier(train: DataFrame, validation: DataFrame, hidden: tuple[int, ...] = (32,),
                            max_iter: int = 100, seed: int = 7, model_dir: str | None = None, folds: int = 3,
                            margin: float = 0.02) -> tuple[DataFrame, dict]:
    """Multilayer perceptron over embedding vectors, trained data-parallel by MLlib.

    Labels are mapped to class indices. The network is always fitted on all
    training rows and saved; cross-validation on them decides whether it beats
    the majority label (by ``margin``, winning most folds) and gives the
    predictions, or the majority label does. The loss per iteration is the
    model's ``objectiveHistory``.
    """
    tr = train.withColumn("features", array_to_vector(F.col("embedding").cast("array<double>")))
    va = validation.withColumn("features", array_to_vector(F.col("embedding").cast("array<double>")))
    labels = [r[0] for r in tr.select("label").distinct().orderBy("label").collect()]
    dim = tr.select(F.size("embedding")).first()[0]
    index = {lab: i for i, lab in enumerate(labels)}
    mapping = F.create_map(*[x for lab, i in index.items() for x in (F.lit(lab), F.lit(float(i)))])
    back = F.create_map(*[x for lab, i in index.items() for x in (F.lit(float(i)), F.lit(lab))])
    tr = tr.withColumn("_y", F.element_at(mapping, F.col("label"))).cache()
    majority = majority_label(tr)
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="_y", layers=[dim, *hidden, len(labels)],
                                         maxIter=max_iter, seed=seed, blockSize=128)

    def fit(df: DataFrame):
        model = mlp.fit(df)

        class Relabel:
            def transform(self, x: DataFrame) -> DataFrame:
                return model.transform(x).withColumn("prediction", F.element_at(back, F.col("prediction")))
        return Relabel()
    cv_acc, cv_major, wins = cross_validate(tr, fit, "vec_id", "label", folds)
    use_model = cv_acc >= cv_major + margin and wins * 2 > folds
    report = {"cv_accuracy": cv_acc, "cv_majority": cv_major, "cv_wins": wins, "uses_model": use_model}
    model = mlp.fit(tr)
    report["loss_history"] = list(model.summary().objectiveHistory)
    if model_dir:
        model.write().overwrite().save(model_dir)
    if use_model:
        pred = _prob_of_prediction(model.transform(va))
        out = pred.select("vec_id", F.element_at(back, F.col("prediction")).cast("int").alias("predicted"),
                          F.col("_p").alias("probability"), "label")
    else:
        share = tr.select(F.avg((F.col("label") == majority).cast("double"))).first()[0]
        out = va.select("vec_id", F.lit(majority).alias("predicted"), F.lit(share).alias("probability"), "label")
    tr.unpersist()
    return out, report


def centroid_model(train: DataFrame, label_col: str = "label", vec_col: str = "embedding") -> dict:
    """Class centroids, computed with one distributed aggregation (a bounded table: one row per class)."""
    dim = train.select(F.size(vec_col)).first()[0]
    agg = train.groupBy(label_col).agg(*[F.avg(F.col(vec_col)[i]).alias(f"c{i}") for i in range(dim)])
    rows = agg.orderBy(label_col).collect()
    return {"labels": [r[label_col] for r in rows],
            "centroids": np.array([[r[f"c{i}"] for i in range(dim)] for r in rows], dtype=np.float64)}


def batch_inference(df: DataFrame, model: dict, vec_col: str = "embedding", batch_size: int = 1024) -> DataFrame:
    """Class scores per row from a supplied model, evaluated on Arrow batches.

    ``model`` holds ``labels`` and ``centroids``; the score of a class is the
    softmax of negative squared distances. The model is shipped once per
    task by ``predict_batch_udf``.
    """
    labels = list(model["labels"])
    centroids = np.asarray(model["centroids"])

    def make_predict():
        c = centroids

        def predict(x: np.ndarray) -> np.ndarray:
            d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
            z = -d - (-d).max(axis=1, keepdims=True)
            e = np.exp(z)
            return e / e.sum(axis=1, keepdims=True)
        return predict
    ship_package(df.sparkSession)
    udf = predict_batch_udf(make_predict, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[[centroids.shape[1]]])
    scored = df.where(F.col(vec_col).isNotNull()).withColumn(
        "scores", udf(F.col(vec_col).cast("array<double>")))
    best = F.array_max("scores")
    idx = F.array_position("scores", best)
    lab = F.element_at(F.array(*[F.lit(v) for v in labels]), idx.cast("int"))
    return scored.select("vec_id", "scores", lab.alias("predicted"), best.alias("probability"))


def generate_media(prompts: DataFrame, generator_factory: Callable,
                   prompt_col: str = "prompt", seed_col: str = "seed", id_col: str = "id") -> DataFrame:
    """Generated media (bytes) for every prompt, with a per-row seed, in Arrow batches.

    ``generator_factory()`` gives an object with ``generate(prompt, seed)``.
    One generator is built per task; the same prompt and seed always give
    the same bytes, so a rerun task reproduces its output.
    """
    schema = f"{id_col} long, {seed_col} long, media binary"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gen = generator_factory()
        for pdf in batches:
            media = [gen.generate(p if p is not None else "", int(s)) for p, s in zip(pdf[prompt_col], pdf[seed_col])]
            yield pd.DataFrame({id_col: pdf[id_col], seed_col: pdf[seed_col], "media": media})
    ship_package(prompts.sparkSession)
    return prompts.select(id_col, prompt_col, seed_col).mapInPandas(run, schema)


def _trial_params(text: str | None) -> dict:
    if text is None:
        raise ValueError("trial has no params")
    params = json.loads(text)
    if not isinstance(params, dict):
        raise ValueError("params is not an object")
    return params


def run_trials(trials: DataFrame, objective: Callable[[dict, int], float],
               steps: int = 5, metric: str = "val_loss") -> DataFrame:
    """Evaluate ``objective(params, step)`` for every trial and step; failures become rows.

    The callable runs in ``mapInPandas`` on batches of trials, so trials are
    spread over tasks; a trial whose params do not parse or whose objective
    raises yields one row with ``error`` set.
    """
    schema = "trial_id long, run_id string, _step long, metric string, value double, error string"

    def evaluate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for tid, rid, params in zip(pdf["trial_id"], pdf["run_id"], pdf["params"]):
                try:
                    p = _trial_params(params)
                    for s in range(steps):
                        out.append((tid, rid, s, metric, float(objective(p, s)), None))
                except Exception as exc:
                    out.append((tid, rid, None, metric, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["trial_id", "run_id", "_step", "metric", "value", "error"])
    ship_package(trials.sparkSession)
    return trials.select("trial_id", "run_id", "params").mapInPandas(evaluate, schema)


def run_until_pruned(trials: DataFrame, objective: Callable[[dict, int], float], steps: int) -> DataFrame:
    """Evaluate every trial step by step until its best value falls behind the ``medians`` of its study.

    ``trials`` has study_id, trial_id, number, params, minimize and medians (a JSON
    object of step to value; null: never stop), and maybe ``key``, a text that is kept.
    Adds ``values``, ``pruned_at_step`` and ``error``, one row per trial. NaN never
    counts as a best value.
    """
    keys = ["study_id", "trial_id", "number", "params", *(["key"] if "key" in trials.columns else [])]
    schema = (f"study_id long, trial_id long, number long, params string, {'key string, ' if 'key' in keys else ''}"
              "values array<double>, pruned_at_step int, error string")

    def evaluate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                values, stopped, error, best = [], None, None, math.inf
                medians = json.loads(row.medians) if row.medians else {}
                sign = 1 if row.minimize else -1
                try:
                    params = _trial_params(row.params)
                    for step in range(steps):
                        values.append(float(objective(params, step)))
                        if not math.isnan(values[-1]):
                            best = min(best, sign * values[-1])
                        if str(step) in medians and best > sign * medians[str(step)]:
                            stopped = step
                            break
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                out.append((*row[:len(keys)], values, stopped, error))
            frame = pd.DataFrame(out, columns=[*keys, "values", "pruned_at_step", "error"])
            yield frame.astype({"pruned_at_step": "Int32"})
    ship_package(trials.sparkSession)
    return trials.select(*keys, "minimize", "medians").mapInPandas(evaluate, schema)


def complete(requests: DataFrame, model_factory: Callable, attempts: int = 3,
             fixed_options: dict | None = None) -> DataFrame:
    """Call a model once per request with retries and emit sampling events.

    ``model_factory()`` gives a client with ``complete(prompt, options)``.
    One client is built per task; each request is retried up to ``attempts``
    times and the last error is kept. ``fixed_options`` override the
    request's own options. Requests need stable ids, because Spark may rerun
    a task; results should be written once and read from storage after.
    """
    fixed = dict(fixed_options or {})
    schema = ("request_id long, run_id string, model_name string, prompt string, sampled array<string>, "
              "usage_total_tokens long, attempts int, error string")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = model_factory()
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                err, resp, n = None, None, 0
                try:
                    prompt = json.loads(rec.prompt)
                    opts = json.loads(rec.options) if rec.options else {}
                    opts = (opts if isinstance(opts, dict) else {}) | fixed
                except (TypeError, ValueError) as exc:
                    err = f"{type(exc).__name__}: {exc}"
                for n in range(1, attempts + 1) if err is None else ():
                    try:
                        resp = client.complete(prompt, opts)
                        err = None
                        break
                    except Exception as exc:
                        err = f"{type(exc).__name__}: {exc}"
                sampled, tokens = None, None
                if resp is not None:
                    sampled = [c.get("message", {}).get("content") if isinstance(c.get("message"), dict)
                               else c.get("text") for c in resp.get("choices", [])]
                    sampled = [s for s in sampled if s is not None]
                    tokens = (resp.get("usage") or {}).get("total_tokens")
                rows.append((rec.request_id, rec.run_id, rec.model_name, rec.prompt, sampled, tokens, n, err))
            yield pd.DataFrame(rows, columns=["request_id", "run_id", "model_name", "prompt", "sampled",
                                              "usage_total_tokens", "attempts", "error"])
    ship_package(requests.sparkSession)
    return requests.select("request_id", "run_id", "model_name", "prompt", "options").mapInPandas(call, schema)
