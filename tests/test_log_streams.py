"""Logs and metric histories that arrive in parts: few files, no repeats, one sorted pass."""

import datetime
import glob

from pyspark.sql import functions as F

from expframe.sources import evallog
from expframe.sources.tables import SCHEMAS


def _lines(spark, n_runs=3, n_lines=60):
    """Made-up log lines; every tenth has broken JSON."""
    rows = [(f"r{run}", line, None, None, line, "s", "match", "{" if line % 10 == 0 else "{}", None)
            for run in range(n_runs) for line in range(n_lines)]
    return spark.createDataFrame(rows, SCHEMAS["eval_log"])


def test_ingestion_makes_no_folders_for_runs_without_invalid_lines(spark, tmp_path):
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    lines = _lines(spark).where((F.col("run_id") == "r0") | (F.col("line_no") % 10 != 0))
    assert evallog.ingest_eval_log(lines, clean, bad).count() == 3 * 54
    assert evallog.read_quarantine(spark, bad).count() == 6
    assert len(glob.glob(f"{bad}/run_id=*")) == 1


START = datetime.datetime(2026, 5, 1)


def _sweep(spark, n_trials=7):
    """Made-up trials of one study that minimizes its loss; the last one is still running and always worse."""
    trials = spark.createDataFrame([(t, 1, t, f"run{t}", "finished" if t < n_trials - 1 else "running", None, None, None)
                                    for t in range(n_trials)], SCHEMAS["trials"])
    studies = spark.createDataFrame([(1, [("loss", "minimize")])],
                                    "study_id long, objectives array<struct<name:string,goal:string>>")
    history = spark.createDataFrame([(f"run{t}", step, "loss", float(t), START) for t in range(n_trials) for step in range(3)],
                                    SCHEMAS["metric_history"])
    return history, trials, studies
