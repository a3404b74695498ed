"""Named jobs over studies, trials and metric histories."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from expframe.operators import models, pareto, pruning, search, trials, waves
from expframe.sources.tables import Tables


def _t(spark, base):
    t = Tables(spark, base)
    return t.metric_history, t.trials, t.studies


def metric_history_steps(spark: SparkSession, base: str) -> DataFrame:
    return trials.metric_history_steps(*_t(spark, base))


def trial_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return trials.trial_outcomes(*_t(spark, base)).select(
        "study_id", "trial_id", "number", "state", "final_values", "n_values")


def failure_streaks(spark: SparkSession, base: str) -> DataFrame:
    h, t, s = _t(spark, base)
    return trials.failure_streaks(trials.trial_outcomes(h, t, s), s)


def trial_summary(spark: SparkSession, base: str) -> DataFrame:
    h, t, s = _t(spark, base)
    return trials.trial_summary(trials.trial_outcomes(h, t, s), h, t, s)


def recent_trials(spark: SparkSession, base: str) -> DataFrame:
    h, t, s = _t(spark, base)
    return trials.recent_trials(trials.trial_summary(trials.trial_outcomes(h, t, s), h, t, s))


def study_best_trials(spark: SparkSession, base: str) -> DataFrame:
    h, t, s = _t(spark, base)
    return trials.study_best_trials(trials.trial_outcomes(h, t, s), s)


def shared_params(spark: SparkSession, base: str) -> DataFrame:
    h, t, s = _t(spark, base)
    return trials.shared_params(trials.trial_outcomes(h, t, s))


def param_importance(spark: SparkSession, base: str) -> DataFrame:
    h, t, s = _t(spark, base)
    return trials.param_importance(trials.trial_outcomes(h, t, s), s)


def new_trials(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return trials.new_trials(t.trials, t.studies)


def learning_curves(spark: SparkSession, base: str) -> DataFrame:
    return trials.learning_curves(Tables(spark, base).metric_history)


def pareto_rank(spark: SparkSession, base: str) -> DataFrame:
    h, t, s = _t(spark, base)
    return pareto.pareto_rank(trials.trial_outcomes(h, t, s), s)


def _steps(spark, base):
    h, t, s = _t(spark, base)
    return trials.metric_history_steps(h, t, s), t, s


def prune_median(spark: SparkSession, base: str) -> DataFrame:
    st, _, s = _steps(spark, base)
    return pruning.prune_median(st, s)


def prune_median_approx(spark: SparkSession, base: str) -> DataFrame:
    st, _, s = _steps(spark, base)
    return pruning.prune_median_approx(st, s)


def prune_percentile(spark: SparkSession, base: str) -> DataFrame:
    st, _, s = _steps(spark, base)
    return pruning.prune_percentile(st, s)


def prune_threshold(spark: SparkSession, base: str) -> DataFrame:
    st, _, s = _steps(spark, base)
    return pruning.prune_threshold(st, s)


def prune_patient(spark: SparkSession, base: str) -> DataFrame:
    st, _, s = _steps(spark, base)
    return pruning.prune_patient(st, s)


def prune_halving(spark: SparkSession, base: str) -> DataFrame:
    st, t, s = _steps(spark, base)
    return pruning.prune_halving(st, s, t)


def prune_hyperband(spark: SparkSession, base: str) -> DataFrame:
    st, t, s = _steps(spark, base)
    return pruning.prune_hyperband(st, s, t)


def apply_pruning(spark: SparkSession, base: str) -> DataFrame:
    st, _, s = _steps(spark, base)
    return pruning.apply_pruning(pruning.prune_median(st, s))


def configured_pruning(spark: SparkSession, base: str) -> DataFrame:
    st, t, s = _steps(spark, base)
    return pruning.configured_pruning(st, s, t)


def random_trials(spark: SparkSession, base: str) -> DataFrame:
    return search.random_trials(Tables(spark, base).studies, seed=0)


def grid_trials(spark: SparkSession, base: str) -> DataFrame:
    return search.grid_trials(Tables(spark, base).studies)


def qmc_trials(spark: SparkSession, base: str) -> DataFrame:
    return search.qmc_trials(Tables(spark, base).studies)


def tpe_candidates(spark: SparkSession, base: str) -> DataFrame:
    h, t, s = _t(spark, base)
    return search.tpe_candidates(trials.trial_outcomes(h, t, s), s)


def fixed_param_trials(spark: SparkSession, base: str) -> DataFrame:
    """Explore every sweep with four usual parameters held at known good values."""
    fixed = {"optimizer": "sgd", "depth": 4, "learning_rate": 0.01, "dropout": 0.2}
    return search.fixed_param_trials(Tables(spark, base).studies, fixed)


DATABASE_SPACE = [
    {"name": "database-123", "values": ["small", "medium", "large"]},
    {"name": "param1", "min": 0, "max": 10},
    {"name": "batch_size", "min": 16, "max": 64, "when": {"database-123": ["small", "large"]}},
    {"name": "batch_size", "min": 64, "max": 256, "when": {"database-123": ["medium"]}},
    {"name": "randomize", "values": [True, False], "when": {"database-123": ["small", "large"]}},
]


def conditional_trials(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Trials of every study from a space in which the database size decides on the other parameters."""
    return search.conditional_trials(Tables(spark, base).studies, DATABASE_SPACE, seed)


def multi_objective_candidates(spark: SparkSession, base: str) -> DataFrame:
    h, t, s = _t(spark, base)
    ranked = pareto.pareto_rank(trials.trial_outcomes(h, t, s), s).checkpoint()
    return search.multi_objective_candidates(ranked, t, s)


def run_trials(spark: SparkSession, base: str, objective: Callable[[dict, int], float]) -> DataFrame:
    return models.run_trials(Tables(spark, base).trials, objective)


def adaptive_search_waves(spark: SparkSession, base: str, objective: Callable[[dict, int], float]) -> DataFrame:
    """Continue every sweep: propose, run, prune and propose again until its run cap is reached."""
    h, t, s = _t(spark, base)
    return waves.adaptive_search(trials.trial_outcomes(h, t, s), trials.metric_history_steps(h, t, s), s, objective)
