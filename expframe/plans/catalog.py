"""The job catalog: every named job, its DuckDB reference SQL and JSON columns.

``run`` looks jobs up here; the tests use the reference SQL to check each
job against an independent engine over the same Parquet tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from expframe.operators import chat, costs, evallog, health, reports, scoring
from expframe.plans import evals as E


@dataclass(frozen=True)
class Job:
    run: Callable
    sql: str | None = None
    json_cols: tuple[str, ...] = ()
    approx: dict = field(default_factory=dict)


JOBS: dict[str, Job] = {
    "event_rows": Job(E.event_rows, evallog.EVENT_ROWS_SQL),
    "flatten_sampling": Job(E.flatten_sampling, evallog.FLATTEN_SAMPLING_SQL, ("prompt",)),
    "pivot_levels": Job(E.pivot_levels, evallog.PIVOT_LEVELS_SQL,
                        ("prompt", "modelgraded_prompt", "meta_modelgraded_prompt")),
    "merge_on_key": Job(E.merge_on_key, evallog.MERGE_ON_KEY_SQL),
    "run_headers": Job(E.run_headers, evallog.RUN_HEADERS_SQL),
    "annotate_runs": Job(E.annotate_runs, evallog.ANNOTATE_RUNS_SQL),
    "limit_samples": Job(E.limit_samples, evallog.LIMIT_SAMPLES_SQL),
    "run_health": Job(E.run_health, health.RUN_HEALTH_SQL),
    "price_completions": Job(E.price_completions, costs.PRICE_COMPLETIONS_SQL),
    "eval_run_totals": Job(E.eval_run_totals, costs.EVAL_RUN_TOTALS_SQL),
    "eval_run_report": Job(E.eval_run_report),
    "grader_agreement": Job(E.grader_agreement, reports.GRADER_AGREEMENT_SQL),
    "run_regressions": Job(E.run_regressions, reports.RUN_REGRESSIONS_SQL),
    "daily_token_spend": Job(E.daily_token_spend, costs.DAILY_TOKEN_SPEND_SQL),
    "model_scorecard": Job(E.model_scorecard, costs.MODEL_SCORECARD_SQL),
    "token_quantiles_approx": Job(E.token_quantiles_approx),
    "distinct_samples_approx": Job(E.distinct_samples_approx),
    "score_answers": Job(E.score_answers, scoring.SCORE_ANSWERS_SQL),
    "score_bleu": Job(E.score_bleu),
    "compare_prompts": Job(E.compare_prompts, scoring.COMPARE_PROMPTS_SQL),
    "append_completion": Job(E.append_completion),
    "render_markdown": Job(E.render_markdown),
    "render_html": Job(E.render_html),
    "render_chat_template": Job(E.render_chat_template, chat.RENDER_CHAT_TEMPLATE_SQL),
    "override_system_prompt": Job(E.override_system_prompt, chat.OVERRIDE_SYSTEM_PROMPT_SQL),
    "rewrite_jsonl": Job(E.rewrite_jsonl),
    "evals_table": Job(E.evals_table),
    "sample_records": Job(E.sample_records),
    "stringify_nested": Job(E.stringify_nested),
    "split_by_type": Job(E.split_by_type),
}


def _more_jobs() -> dict[str, Job]:
    from expframe.operators import calls, catalog, datasets, latency, leaderboard, pruning, trials
    from expframe.plans import suites as S, sweeps as W, training as R
    from expframe.sources import evallog as ingest
    from expframe.plans import ingest as I
    return {
        "eval_log_ingest": Job(I.eval_log_ingest, ingest.EVAL_LOG_INGEST_SQL),
        "registry_effective": Job(S.registry_effective, catalog.REGISTRY_EFFECTIVE_SQL),
        "resolve_eval_names": Job(S.resolve_eval_names, catalog.RESOLVE_EVAL_NAMES_SQL),
        "resolve_eval_datasets": Job(S.resolve_eval_datasets, catalog.RESOLVE_EVAL_DATASETS_SQL),
        "task_catalog": Job(S.task_catalog, catalog.TASK_CATALOG_SQL),
        "task_status": Job(S.task_status, catalog.TASK_STATUS_SQL),
        "leaderboard_columns": Job(S.leaderboard_columns, leaderboard.LEADERBOARD_COLUMNS_SQL),
        "merge_leaderboard": Job(S.merge_leaderboard, leaderboard.MERGE_LEADERBOARD_SQL),
        "leaderboard_rank": Job(S.leaderboard_rank, leaderboard.LEADERBOARD_RANK_SQL),
        "model_matchups": Job(S.model_matchups, leaderboard.MODEL_MATCHUPS_SQL),
        "classify_prompts": Job(S.classify_prompts, calls.CLASSIFY_PROMPTS_SQL),
        "extract_completions": Job(S.extract_completions, calls.EXTRACT_COMPLETIONS_SQL),
        "completion_retry_stats": Job(S.completion_retry_stats, calls.COMPLETION_RETRY_STATS_SQL),
        "route_models": Job(S.route_models, calls.ROUTE_MODELS_SQL),
        "latency_compare": Job(S.latency_compare, latency.LATENCY_COMPARE_SQL),
        "metric_history_steps": Job(W.metric_history_steps, trials.METRIC_HISTORY_STEPS_SQL),
        "trial_outcomes": Job(W.trial_outcomes, trials.TRIAL_OUTCOMES_SQL),
        "failure_streaks": Job(W.failure_streaks, trials.FAILURE_STREAKS_SQL),
        "trial_summary": Job(W.trial_summary, trials.TRIAL_SUMMARY_SQL),
        "recent_trials": Job(W.recent_trials, trials.RECENT_TRIALS_SQL),
        "study_best_trials": Job(W.study_best_trials, trials.STUDY_BEST_TRIALS_SQL),
        "shared_params": Job(W.shared_params, trials.SHARED_PARAMS_SQL),
        "new_trials": Job(W.new_trials, trials.NEW_TRIALS_SQL),
        "param_importance": Job(W.param_importance, trials.PARAM_IMPORTANCE_SQL),
        "learning_curves": Job(W.learning_curves, trials.LEARNING_CURVES_SQL),
        "pareto_rank": Job(W.pareto_rank),
        "prune_median": Job(W.prune_median, pruning.PRUNE_MEDIAN_SQL),
        "prune_median_approx": Job(W.prune_median_approx),
        "prune_percentile": Job(W.prune_percentile, pruning.PRUNE_PERCENTILE_SQL),
        "prune_threshold": Job(W.prune_threshold, pruning.PRUNE_THRESHOLD_SQL),
        "prune_patient": Job(W.prune_patient, pruning.PRUNE_PATIENT_SQL),
        "prune_halving": Job(W.prune_halving),
        "prune_hyperband": Job(W.prune_hyperband),
        "apply_pruning": Job(W.apply_pruning, pruning.APPLY_PRUNING_SQL),
        "configured_pruning": Job(W.configured_pruning),
        "random_trials": Job(W.random_trials),
        "grid_trials": Job(W.grid_trials),
        "qmc_trials": Job(W.qmc_trials),
        "tpe_candidates": Job(W.tpe_candidates),
        "fixed_param_trials": Job(W.fixed_param_trials),
        "conditional_trials": Job(W.conditional_trials),
        "multi_objective_candidates": Job(W.multi_objective_candidates),
        "read_split": Job(R.read_split, datasets.READ_SPLIT_SQL),
        "shuffle_take": Job(R.shuffle_take),
        "holdout_split": Job(R.holdout_split),
        "shard_batches": Job(R.shard_batches),
        "encode_text": Job(R.encode_text),
        "predict_labels": Job(R.predict_labels, datasets.PREDICT_LABELS_SQL),
        "accuracy": Job(R.accuracy, datasets.ACCURACY_SQL),
        "text_classifier_finetune": Job(R.text_classifier_finetune),
        "vector_classifier_train": Job(R.vector_classifier_train),
        "batch_inference": Job(R.batch_inference),
    }


JOBS.update(_more_jobs())
