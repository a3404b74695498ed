"""Named jobs over registries, benchmark suites, leaderboards, API calls and timings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from expframe.operators import calls, catalog, latency, leaderboard, suites
from expframe.session import fresh_dir
from expframe.sources.tables import Tables


def registry_effective(spark: SparkSession, base: str) -> DataFrame:
    return catalog.registry_effective(Tables(spark, base).eval_registry)


def resolve_eval_names(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return catalog.resolve_eval_names(t.eval_runs, t.eval_registry)


def resolve_eval_datasets(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return catalog.resolve_eval_datasets(t.eval_runs, t.eval_registry)


def task_catalog(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return catalog.task_catalog(t.task_listing, t.task_denylist)


def task_status(spark: SparkSession, base: str) -> DataFrame:
    return catalog.task_status(Tables(spark, base).task_results)


def leaderboard_columns(spark: SparkSession, base: str) -> DataFrame:
    return leaderboard.leaderboard_columns(Tables(spark, base).score_summaries)


def leaderboard_rank(spark: SparkSession, base: str) -> DataFrame:
    return leaderboard.leaderboard_rank(Tables(spark, base).score_summaries)


def model_matchups(spark: SparkSession, base: str) -> DataFrame:
    return leaderboard.model_matchups(Tables(spark, base).score_summaries)


def limit_samples_by_task(spark: SparkSession, base: str, answer: Callable[[str, str | None], str | None]) -> DataFrame:
    """Evaluate every suite run within its limit per task and return the scored answers.

    The answers are written once and read back, so the model is never called
    twice. Beside them stand the accuracy per run and task and the tasks
    that failed because they have no samples.
    """
    t = Tables(spark, base)
    tasks = suites.suite_tasks(t.suite_runs)
    out = fresh_dir(spark, "suite_answers")
    suites.answer_samples(suites.limited_samples(tasks, t.task_samples), answer).write.parquet(f"{out}/answers")
    answers = spark.read.parquet(f"{out}/answers")
    suites.task_accuracy(answers).write.parquet(f"{out}/accuracy")
    tasks.join(t.task_samples, "task", "left_anti").select("run_id", "task").write.parquet(f"{out}/failed_tasks")
    return answers


def publish_leaderboard(spark: SparkSession, summaries: DataFrame, board_dir: str) -> DataFrame:
    """Merge summaries into the latest board version under ``board_dir`` and write a new version.

    Versions live in ``board_dir/v=<n>``. A missing board counts as empty.
    Nothing is written when the merged board equals the latest version, so
    a rerun is idempotent.
    """
    try:
        boards = spark.read.parquet(board_dir)
        latest = boards.agg(F.max("v")).first()[0]
    except AnalysisException:
        boards, latest = None, None
    existing = boards.where(F.col("v") == latest).drop("v") if latest is not None else None
    merged = leaderboard.merge_leaderboard(existing, summaries).cache()
    changed = existing is None or (merged.exceptAll(existing.select(*merged.columns)).count() > 0
                                   or existing.count() != merged.count())
    version = latest or 0
    if changed:
        version += 1
        merged.write.mode("errorifexists").parquet(f"{board_dir}/v={version}")
    merged.unpersist()
    return spark.read.parquet(f"{board_dir}/v={version}")


def merge_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    board_dir = fresh_dir(spark, "leaderboard")
    return publish_leaderboard(spark, Tables(spark, base).score_summaries, board_dir)


def classify_prompts(spark: SparkSession, base: str) -> DataFrame:
    """Tag prompts by shape and write invalid calls to a quarantine table."""
    tagged = calls.classify_prompts(Tables(spark, base).completion_calls)
    tagged.where(~F.col("valid")).write.mode("errorifexists").parquet(fresh_dir(spark, "prompt_quarantine"))
    return tagged.select("call_id", "prompt_kind", "valid")


def extract_completions(spark: SparkSession, base: str) -> DataFrame:
    return calls.extract_completions(Tables(spark, base).completion_calls)


def completion_retry_stats(spark: SparkSession, base: str) -> DataFrame:
    return calls.completion_retry_stats(Tables(spark, base).completion_calls)


def route_models(spark: SparkSession, base: str) -> DataFrame:
    return calls.route_models(Tables(spark, base).eval_runs)


def event_timings(events: DataFrame) -> DataFrame:
    """Timing rows from the shared ``events`` table: model = event_type, even ids 'before'."""
    return events.select(F.col("event_type").alias("model"),
                         F.when(F.col("event_id") % 2 == 0, F.lit("before")).otherwise(F.lit("after")).alias("variant"),
                         F.col("event_id").alias("seq"), F.col("value").alias("time_ms"))


def latency_compare(spark: SparkSession, base: str) -> DataFrame:
    return latency.latency_compare(event_timings(Tables(spark, base).events))
