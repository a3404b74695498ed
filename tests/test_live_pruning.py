"""Live pruning over made-up sweeps: any order of arrival gives the verdicts of a plain loop."""

import datetime
import random
import statistics

import pytest

from expframe.sources.tables import SCHEMAS
from expframe.streaming import live

START = datetime.datetime(2026, 5, 1)


def _sweeps(seed):
    """Two studies; values repeat, are NaN, null or logged late; some trials finish."""
    rng = random.Random(seed)
    trials, history = [], []
    for trial in range(30):
        ended = rng.randint(5, 60) if rng.random() < 0.8 else None
        state = rng.choice(["finished", "finished", "finished", "killed"]) if ended else "running"
        trials.append((trial, trial % 2, trial, f"run{trial}", state, None, None,
                       START + datetime.timedelta(minutes=ended) if ended else None))
        for step in range(rng.randint(0, 6)):
            value = rng.choice([float("nan"), None] + [float(rng.randint(0, 9)) for _ in range(8)])
            row = (f"run{trial}", step * 10, "loss", value, START + datetime.timedelta(minutes=rng.randint(0, 70)))
            history += [row] * rng.choice([1, 1, 2]) + [(*row[:2], "lr", *row[3:])]
    rng.shuffle(history)
    return trials, history


def _plain(trials, history, minimize):
    steps = {}
    for run, at, metric, value, logged in set(history):
        if metric == "loss" and value is not None:
            steps.setdefault(int(run[3:]), []).append((at, logged, value))
    steps = {trial: sorted(rows, key=lambda r: (r[0], r[1], r[2] != r[2], r[2])) for trial, rows in steps.items()}
    out = {}
    for trial, rows in steps.items():
        for step, (_, logged, _) in enumerate(rows):
            others = [steps[t[0]][step][2] for t in trials
                      if t[0] != trial and t[1] == trial % 2 and t[4] == "finished" and t[7] < logged
                      and len(steps.get(t[0], [])) > step and steps[t[0]][step][2] == steps[t[0]][step][2]]
            best = (min if minimize[trial % 2] else max)((v for *_, v in rows[:step + 1] if v == v), default=None)
            if len(others) >= 5:
                baseline = statistics.median(others)
                if best is None or (best > baseline if minimize[trial % 2] else best < baseline):
                    out[trial] = (trial % 2, trial, step, logged, best, baseline)
                    break
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_follow_late_rows(spark, tmp_path, seed):
    trials, history = _sweeps(seed)
    trial_table = spark.createDataFrame(trials, SCHEMAS["trials"])
    studies = spark.createDataFrame([(0, [("loss", "minimize")]), (1, [("loss", "maximize")])],
                                    "study_id long, objectives array<struct<name:string,goal:string>>")
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for wave in range(3):
        part = spark.createDataFrame(history[wave::3], SCHEMAS["metric_history"])
        part.coalesce(1).write.mode("append").parquet(landing)
        live.live_pruning_stream(spark, landing, trial_table, studies, out, checkpoint, max_files=1)
        arrived = [row for w in range(wave + 1) for row in history[w::3]]
        want = _plain(trials, arrived, [True, False])
        got = {r.trial_id: tuple(r) for r in live.read_live_alerts(spark, out).collect()}
        assert got == want
    assert want
    revisions = spark.read.parquet(f"{out}/alerts").count()
    live.live_pruning_stream(spark, landing, trial_table, studies, out, checkpoint)
    assert spark.read.parquet(f"{out}/alerts").count() == revisions


def test_steps_may_go_on_in_the_next_batch_of_rows(spark):
    trials, history = _sweeps(3)
    studies = spark.createDataFrame([(0, [("loss", "minimize")]), (1, [("loss", "maximize")])],
                                    "study_id long, objectives array<struct<name:string,goal:string>>")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        losing = live.first_losing_values(spark.createDataFrame(history, SCHEMAS["metric_history"]),
                                          spark.createDataFrame(trials, SCHEMAS["trials"]), studies)
        got = {r.trial_id: tuple(r) for r in losing.collect()}
    finally:
        spark.conf.set(setting, before)
    assert got and got == _plain(trials, history, [True, False])
