"""Batches of model calls that can be broken off and go on without paying for an answer twice."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expframe.functions import json as J
from expframe.operators.calls import extract_completions, prompt_kind
from expframe.session import ship_package, work_dir

#: One sampling event per answered request.
EVENT = "request_id long, run_id string, model_name string, prompt string, sampled array<string>, error string"


def _ask(requests: DataFrame, answer: Callable[[str | None, str], list[str]]) -> DataFrame:
    """Sampling events of all requests; one whose call fails has the error instead of an answer."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sampled, errors = [], []
            for model, prompt in zip(batch["model_name"], batch["prompt"], strict=True):
                try:
                    sampled.append(list(answer(model, prompt)))
                    errors.append(None)
                except Exception as error:
                    sampled.append(None)
                    errors.append(f"{type(error).__name__}: {error}")
            yield batch.assign(sampled=sampled, error=errors)
    ship_package(requests.sparkSession)
    return requests.select("request_id", "run_id", "model_name", "prompt").mapInPandas(ask, EVENT)


def answered_events(calls: DataFrame, ledger: str) -> DataFrame:
    """The sampling events that ``ledger`` holds so far, one per request."""
    stored = calls.sparkSession.read.schema(EVENT)
    path = calls.sparkSession._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(calls.sparkSession._jsc.hadoopConfiguration()).exists(path):
        return calls.sparkSession.createDataFrame([], EVENT)
    return stored.parquet(ledger).where("error is null").dropDuplicates(["request_id"])


def resume_completions(calls: DataFrame, answer: Callable[[str | None, str], list[str]], ledger: str,
                       slice_requests: int = 100_000) -> DataFrame:
    """One row per request of ``calls`` with its completions; the model is asked only where there are none.

    A request with a response that is a JSON object is ``kept``: the completions are those of its latest one. Of the
    others, the latest prompt counts. An invalid prompt is ``rejected`` without a call. The rest is ``called``:
    ``answer(model_name, prompt)`` gives the completions.

    Answers go to the folder ``ledger`` in slices of about ``slice_requests``, each committed before the next one starts.
    A job that is started again with the same ledger leaves out what it holds, so a lost driver costs one slice
    at most. Failed calls don't discard the answers beside them: their slice is stored, then the job ends
    with an error, and the next start asks them again.
    """
    work_dir(calls.sparkSession)
    latest = F.struct("attempt", "call_id")
    answered = J.is_object(J.parse("response"))
    requests = calls.groupBy("request_id").agg(
        F.max_by(F.struct("call_id", "response"), F.when(answered, latest)).alias("kept"),
        F.max_by(F.struct("run_id", "model_name", "prompt"), latest).alias("last")).checkpoint()
    kept = requests.where("kept is not null").select("request_id", "kept.*")
    kept = kept.select("request_id", "call_id").join(extract_completions(kept), "call_id")
    open_ = requests.where("kept is null").select("request_id", "last.*").withColumn("kind", prompt_kind(F.col("prompt")))
    valid = open_.where("kind != 'invalid'").drop("kind")

    pending = valid.join(answered_events(calls, ledger), "request_id", "left_anti")
    slices = -(-pending.count() // slice_requests)
    for i in range(slices):
        part = valid.where(F.pmod(F.xxhash64("request_id"), F.lit(slices)) == i)
        part = part.join(answered_events(calls, ledger), "request_id", "left_anti")
        _ask(part, answer).write.mode("append").parquet(ledger)
        failed = (calls.sparkSession.read.schema(EVENT).parquet(ledger).where("error is not null")
                  .join(answered_events(calls, ledger), "request_id", "left_anti").join(part, "request_id", "left_semi"))
        first = failed.select("error").first()
        if first:
            raise RuntimeError(f"{failed.select('request_id').distinct().count()} model calls failed, one with {first.error}")

    called = valid.select("request_id").join(answered_events(calls, ledger), "request_id")
    return (kept.select("request_id", F.lit("kept").alias("status"), "completions")
            .unionByName(called.select("request_id", F.lit("called").alias("status"), F.col("sampled").alias("completions")))
            .unionByName(open_.where("kind = 'invalid'").select(
                "request_id", F.lit("rejected").alias("status"), F.array().cast("array<string>").alias("completions"))))
