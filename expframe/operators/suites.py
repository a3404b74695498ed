"""Evaluating benchmark suites: the samples of each run's tasks, their answers and scores."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expframe.functions.ordering import positions
from expframe.operators.calls import route_models
from expframe.session import ship_package


def suite_tasks(runs: DataFrame) -> DataFrame:
    """Each run's distinct tasks with the routed model name; runs without a valid model are left out."""
    routed = (route_models(runs.select("run_id", F.col("model").alias("model_name"))).where("valid")
              .select("run_id", F.col("routed").alias("model")))
    tasks = runs.select("run_id", "sample_limit", F.explode(F.array_distinct("tasks")).alias("task"))
    return tasks.where(F.col("task").isNotNull()).join(routed, "run_id")


def limited_samples(tasks: DataFrame, samples: DataFrame) -> DataFrame:
    """The first ``sample_limit`` samples of each run's task by position; an unset limit or one below 1 means all."""
    samples = samples.dropDuplicates(["task", "pos"])
    ranked = positions(samples, ["task"], ["pos"], name="_at")
    limit = F.col("sample_limit")
    return (tasks.join(ranked, "task").where(limit.isNull() | (limit < 1) | (F.col("_at") <= limit))
            .select("run_id", "task", "pos", "sample_id", "model", "input", "target"))


def answer_samples(samples: DataFrame, answer: Callable[[str, str | None], str | None]) -> DataFrame:
    """Call ``answer(model, input)`` for every sample and compare with the target.

    Outer spaces don't count. ``correct`` is null without a target and false
    without an answer.
    """
    schema = "run_id string, task string, pos long, sample_id string, model string, answer string, target string"

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [None if pd.isna(text) else text for text in pdf["input"]]
            yield pdf.drop(columns="input").assign(answer=[answer(m, text) for m, text in zip(pdf["model"], texts)])
    ship_package(samples.sparkSession)
    answered = samples.select("run_id", "task", "pos", "sample_id", "model", "input", "target").mapInPandas(call, schema)
    same = F.coalesce(F.trim("answer") == F.trim("target"), F.lit(False))
    return answered.withColumn("correct", F.when(F.col("target").isNotNull(), same)).drop("target")


def task_accuracy(answers: DataFrame) -> DataFrame:
    """Accuracy and its standard error per run and task, over the samples with a target."""
    right = F.col("correct").cast("int")
    return answers.groupBy("run_id", "task").agg(
        F.count("*").alias("samples"), F.avg(right).alias("accuracy"),
        (F.try_divide(F.stddev_samp(right), F.sqrt(F.count("correct")))).alias("stderr"))
