"""Judging running sweeps as their metric values arrive.

A stream cannot decide by arrival alone: a late row renumbers the steps of its trial, and a row of a
finished trial changes what others are measured against. So the stream keeps the values it has
seen as a table and, with every batch, judges the studies again that got new values. The verdict on a study depends
on its values only, never on how they were dealt into batches. What is written per batch is the
batch's own values and the alerts that changed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.operators.pruning import best_so_far
from expframe.operators.trials import metric_history_steps, single_objective
from expframe.session import ship_package
from expframe.sources.tables import SCHEMAS
from expframe.streaming.jobs import BATCH_COL, _run, _stream, _write_batch

ALERT = "study_id long, trial_id long, step long, logged_at timestamp, best_so_far double, baseline double"
BUCKETS = 64


def medians_before(values: np.ndarray, finished: np.ndarray, asked: np.ndarray, least: int) -> np.ndarray:
    """For each row the median value of the other rows that had finished when it was asked for.

    ``finished`` is NaN for rows that never finish. Fewer than ``least`` values, NaN not
    counted, give NaN.
    """
    entering = [i for i in np.argsort(finished) if finished[i] == finished[i] and values[i] == values[i]]
    pool: list[float] = []
    out, entered = np.full(len(values), np.nan), 0
    for i in np.argsort(asked, kind="stable"):
        while entered < len(entering) and finished[entering[entered]] < asked[i]:
            insort(pool, values[entering[entered]])
            entered += 1
        own = bisect_left(pool, values[i]) if finished[i] < asked[i] and values[i] == values[i] else len(pool)
        n = len(pool) - (own < len(pool))
        if n >= least:
            low, high = (pool[k + (k >= own)] for k in ((n - 1) // 2, n // 2))
            out[i] = low + (high - low) * 0.5
    return out


def first_losing_values(history: DataFrame, trials: DataFrame, studies: DataFrame, least_trials: int = 5) -> DataFrame:
    """Per trial of a single-objective study, the first step at which it should be stopped.

    A value's baseline is the median at its step of the study's other trials that had finished before it was
    logged; with fewer than ``least_trials`` there is none. The value loses if the best value of its trial so far is
    worse than the baseline, or if there is no best value. A task judges many steps one after the other and holds one step
    of one study at a time, which has one number per trial.
    """
    ship_package(history.sparkSession)
    single = studies.where(F.size("objectives") == 1)
    steps = best_so_far(metric_history_steps(history, trials, single).join(single_objective(single), "study_id"))
    ended = F.when(F.col("run_state") == "finished", F.unix_micros("ended_at")).cast("double").alias("ended")
    rows = steps.join(trials.select("trial_id", ended), "trial_id")

    def judge(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        value, ended, asked = (rows[name].to_numpy(float) for name in ("value", "ended", "logged"))
        baseline = np.full(len(rows), np.nan)
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            if end - start > least_trials:
                one = slice(start, end)
                baseline[one] = medians_before(value[one], ended[one], asked[one], least_trials)
        best = rows["best_so_far"].to_numpy(float)
        worse = np.where(rows["_min"], best > baseline, best < baseline)
        return rows.assign(baseline=baseline).loc[
            ~np.isnan(baseline) & (worse | np.isnan(best)),
            ["study_id", "trial_id", "step", "logged_at", "best_so_far", "baseline"]]

    def judge_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Judge sorted rows a batch at a time; a batch's last step waits for the rows that may follow."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[["study_id", "step"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(rows) else np.array([0])
            if len(starts) > 1:
                yield judge(rows.iloc[:starts[-1]], starts[:-1])
            rest = rows.iloc[starts[-1]:]
        if rest is not None and len(rest):
            yield judge(rest, np.array([0]))

    losing = (rows.select("study_id", "trial_id", "step", "value", "logged_at", F.unix_micros("logged_at").alias("logged"),
                          "ended", "best_so_far", "_min")
              .repartition("study_id", "step").sortWithinPartitions("study_id", "step").mapInPandas(judge_steps, ALERT))
    first = losing.groupBy("trial_id").agg(F.min_by(F.struct("*"), "step").alias("first")).select("first.*")
    return first.withColumn("best_so_far", F.nanvl("best_so_far", F.lit(None)))


def live_pruning_stream(spark: SparkSession, landing: str, trials: DataFrame, studies: DataFrame, out_path: str,
                        checkpoint: str, max_files: int | None = None) -> None:
    """Judge all metric values now in ``landing`` that the stream has not seen, then stop.

    Below ``out_path``, ``values`` holds what has arrived and ``alerts`` what changed with each batch. A batch that is
    replayed after a failure replaces its own rows, so a restart repeats no alert.
    """
    values_path, alerts_path = f"{out_path}/values", f"{out_path}/alerts"
    columns = [column.split(" ")[0] for column in SCHEMAS["metric_history"].split(", ")]

    def judge_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        owners = trials.select("run_id", "study_id")
        arrived = batch.where("value is not null").join(owners, "run_id").withColumn(
            "bucket", F.pmod("study_id", F.lit(BUCKETS)).cast("int"))
        _write_batch(arrived, values_path, batch_id, ["bucket"], spread_by="run_id")

        stored = session.read.parquet(values_path)
        new = stored.where(F.col(BATCH_COL) == batch_id).select("study_id", "bucket").distinct()
        buckets = [r.bucket for r in new.select("bucket").distinct().collect()]
        touched = stored.where(F.col("bucket").isin(buckets)).join(new.select("study_id"), "study_id", "left_semi")
        now = first_losing_values(touched.select(columns), trials, studies)
        before = (read_live_alerts(session, out_path, batch_id).join(new.select("study_id"), "study_id", "left_semi")
                  if batch_id else session.createDataFrame([], ALERT))
        withdrawn = before.join(now, "trial_id", "left_anti").select("study_id", "trial_id", *[
            F.lit(None).cast(kind).alias(name) for name, kind in (c.split(" ") for c in ALERT.split(", ")[2:])])
        _write_batch(now.exceptAll(before).unionByName(withdrawn), alerts_path, batch_id, [])
    _run(_stream(spark, landing, "metric_history", max_files).writeStream.foreachBatch(judge_batch), checkpoint)


def read_live_alerts(spark: SparkSession, out_path: str, before_batch: int | None = None) -> DataFrame:
    """The standing alert of each trial, after all batches or after those before ``before_batch``."""
    rows = spark.read.schema(f"{ALERT}, {BATCH_COL} long").parquet(f"{out_path}/alerts")
    if before_batch is not None:
        rows = rows.where(F.col(BATCH_COL) < before_batch)
    last = rows.groupBy("trial_id").agg(F.max_by(F.struct(*[c.split(" ")[0] for c in ALERT.split(", ")]), BATCH_COL)
                                        .alias("last"))
    return last.select("last.*").where("step is not null")
