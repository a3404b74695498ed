"""Every study follows its own pruner: compared with each rule applied alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from expframe.operators import pruning

PRUNERS = {
    1: None,
    2: '{"type": "percentile", "percentile": 40, "n_startup_trials": 2, "n_warmup_steps": 2}',
    3: '{"type": "threshold", "upper": 6.5, "n_warmup_steps": 1}',
    4: '{"type": "patient", "patience": 2, "min_delta": 0.5}',
    5: '{"type": "successive_halving", "min_resource": 2, "reduction_factor": 2}',
    6: '{"type": "hyperband", "max_resource": 9, "min_resource": "auto"}',
    7: '{"type": "coin toss"}',
    8: '{"type": "median"',
    9: '{"type": "successive_halving", "reduction_factor": 1}',
}


@pytest.fixture(scope="module")
def sweep(spark):
    """Nine studies of eight trials with one to twelve made-up values each."""
    studies = spark.createDataFrame(
        [(k, [("loss", "minimize" if k % 2 else "maximize")], p) for k, p in PRUNERS.items()],
        "study_id long, objectives array<struct<name string, goal string>>, pruner string")
    trials = spark.createDataFrame([(k * 100 + n, k, n) for k in PRUNERS for n in range(8)],
                                   "trial_id long, study_id long, number long")
    steps = spark.createDataFrame(
        [(k, k * 100 + n, i, float("nan") if (n, i) == (3, 2) else float((n * 7 + i * 5 + k) % 11))
         for k in PRUNERS for n in range(8) for i in range(1 + (n * 5) % 12)],
        "study_id long, trial_id long, step long, value double")
    return steps, studies, trials


def test_each_study_follows_its_pruner(sweep):
    steps, studies, trials = sweep
    got = {r.trial_id: r for r in pruning.configured_pruning(steps, studies, trials).collect()}
    assert len(got) == 72

    def stops(k, decisions):
        if "should_prune" in decisions.columns:
            decisions = decisions.groupBy("trial_id").agg(
                F.min(F.when(F.col("should_prune"), F.col("step"))).alias("pruned_at_step"))
        want = {r.trial_id: r.pruned_at_step for r in decisions.collect()}
        assert any(v is not None for v in want.values())
        assert {t: r.pruned_at_step for t, r in got.items() if r.study_id == k} == want

    own = {k: steps.where(F.col("study_id") == k) for k in PRUNERS}
    stops(1, pruning.prune_median(own[1], studies))
    stops(2, pruning.prune_percentile(own[2], studies, 40, 2, 2))
    stops(3, pruning.prune_threshold(own[3], studies, 0.0, 6.5, 1))
    stops(4, pruning.prune_patient(own[4], studies, 2, 0.5))
    stops(5, pruning.prune_halving(own[5], studies, trials, 2, 2))
    stops(6, pruning.prune_hyperband(own[6], studies, trials, 1, 9, 3))
    for r in got.values():
        n = 1 + (r.trial_id % 100 * 5) % 12
        assert r.n_values == n
        assert r.saved_steps == (0 if r.pruned_at_step is None else n - 1 - r.pruned_at_step)
        if r.study_id > 6:
            assert r.pruned_at_step is None and (r.rule is None) == (r.study_id < 9)
