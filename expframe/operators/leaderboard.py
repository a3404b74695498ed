"""Leaderboard columns, the published board and per-column model ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expframe.functions.ordering import join_null_safe, positions

DESCRIPTOR = ["evaluation_object_ref", "scorer_name", "summary_metric_path", "should_minimize"]


def summary_values(summaries: DataFrame, skip_substring: str = "err") -> DataFrame:
    """One row per (summary row, scorer M, statistic S) whose name does not contain ``skip_substring``."""
    outer = summaries.select("*", F.explode("output").alias("_m", "_stats"))
    inner = outer.select("*", F.explode("_stats").alias("_s", "_value"))
    return inner.where(~F.col("_s").contains(skip_substring)).withColumn(
        "summary_metric_path", F.concat_ws(".", "_m", "_s"))


def leaderboard_columns(summaries: DataFrame, skip_substring: str = "err") -> DataFrame:
    """Distinct column descriptors; every column is higher-is-better."""
    v = summary_values(summaries, skip_substring)
    return v.select("evaluation_object_ref", F.lit("output").alias("scorer_name"), "summary_metric_path",
                    F.lit(False).alias("should_minimize")).distinct()


LEADERBOARD_COLUMNS_SQL = """
with o as (select evaluation_object_ref, unnest(map_keys(output)) as m, unnest(map_values(output)) as st
           from score_summaries where output is not null),
s as (select evaluation_object_ref, m, unnest(map_keys(st)) as s from o)
select distinct evaluation_object_ref, 'output' as scorer_name, m || '.' || s as summary_metric_path,
  false as should_minimize
from s where not contains(s, 'err')
"""


def merge_leaderboard(existing: DataFrame | None, summaries: DataFrame,
                      skip_substring: str = "err") -> DataFrame:
    """Append new descriptors to the board in summary order; duplicates keep their first position.

    Summaries are merged in order of logged_at, run_id, task (nulls last),
    descriptors within a summary by scorer then statistic. The result is the
    same as merging one summary at a time, computed as one aggregation (the
    first occurrence of each descriptor) and one distributed ranking.
    """
    v = summary_values(summaries, skip_substring)
    new = v.select(F.lit(1).alias("_side"), F.lit(None).cast("bigint").alias("_old"),
                   F.col("logged_at").isNull().alias("_n1"), "logged_at", "run_id",
                   F.col("task").isNull().alias("_n2"), "task", "_m", "_s",
                   "evaluation_object_ref", F.lit("output").alias("scorer_name"), "summary_metric_path",
                   F.lit(False).alias("should_minimize"))
    parts = [new]
    if existing is not None:
        parts.append(existing.select(
            F.lit(0).alias("_side"), F.col("pos").cast("bigint").alias("_old"), F.lit(False).alias("_n1"),
            F.lit(None).cast("timestamp").alias("logged_at"), F.lit(None).cast("string").alias("run_id"),
            F.lit(False).alias("_n2"), F.lit(None).cast("string").alias("task"),
            F.lit(None).cast("string").alias("_m"), F.lit(None).cast("string").alias("_s"), *DESCRIPTOR))
    allrows = parts[0] if len(parts) == 1 else parts[1].unionByName(parts[0])
    order = F.struct("_side", "_old", "_n1", "logged_at", "run_id", "_n2", "task", "_m", "_s")
    firsts = allrows.groupBy(*DESCRIPTOR).agg(F.min(order).alias("_o"))
    order_fields = ["_side", "_old", "_n1", "logged_at", "run_id", "_n2", "task", "_m", "_s"]
    ranked = positions(firsts, [], [*[F.col("_o")[f] for f in order_fields], *DESCRIPTOR])
    return ranked.select(F.col("pos").cast("bigint").alias("pos"), *DESCRIPTOR)


MERGE_LEADERBOARD_SQL = """
with o as (select logged_at, run_id, task, evaluation_object_ref, unnest(map_keys(output)) as m,
                  unnest(map_values(output)) as st from score_summaries where output is not null),
s as (select *, unnest(map_keys(st)) as s from o),
d as (select logged_at, run_id, task, m, s, evaluation_object_ref, 'output' as scorer_name,
             m || '.' || s as summary_metric_path, false as should_minimize from s where not contains(s, 'err')),
f as (select evaluation_object_ref, scorer_name, summary_metric_path, should_minimize,
        min((logged_at is null, logged_at, run_id, task is null, task, m, s)) as o from d group by all)
select row_number() over (order by o, evaluation_object_ref, summary_metric_path)::bigint as pos,
  evaluation_object_ref, scorer_name, summary_metric_path, should_minimize from f
"""


def leaderboard_rank(summaries: DataFrame, skip_substring: str = "err") -> DataFrame:
    """Rank models per column by their latest non-NaN value; ties share a rank."""
    v = (summary_values(summaries, skip_substring)
         .where(F.col("model").isNotNull() & F.col("_value").isNotNull() & ~F.isnan("_value")))
    latest = v.groupBy("evaluation_object_ref", "summary_metric_path", "model").agg(
        F.max_by("_value", F.struct("logged_at", "run_id")).alias("value"))
    # rank = 1 + models with a strictly greater value = first position of the
    # value in descending order; positions come from a distributed sort.
    col = ["evaluation_object_ref", "summary_metric_path"]
    ranked = positions(latest, col, [-F.col("value"), "model"], name="_pos")
    first = ranked.groupBy(*col, "value").agg(F.min("_pos").alias("rank"))
    return join_null_safe(ranked, first, [*col, "value"]).select(
        *col, "model", "value", F.col("rank").cast("int").alias("rank"))


LEADERBOARD_RANK_SQL = """
with o as (select run_id, model, logged_at, evaluation_object_ref, unnest(map_keys(output)) as m,
                  unnest(map_values(output)) as st from score_summaries where output is not null),
s as (select *, unnest(map_keys(st)) as s, unnest(map_values(st)) as x from o),
v as (select * from s where not contains(s, 'err') and model is not null and x is not null and not isnan(x)),
l as (select evaluation_object_ref, m || '.' || s as summary_metric_path, model,
        arg_max_null(x, (logged_at, run_id)) as value from v group by all)
select *, (rank() over (partition by evaluation_object_ref, summary_metric_path order by value desc))::int as rank
from l
"""


def model_matchups(summaries: DataFrame) -> DataFrame:
    """Wins, losses, ties and mean score difference of every two models on the tasks both were scored on.

    A model's score on a task and scorer is its latest mean that is a number. The
    result has a row per pair of models, so the join on (task, scorer) makes no
    more pairs than it sums up.
    """
    named = summaries.where(F.col("model").isNotNull() & F.col("task").isNotNull())
    means = named.select("model", "task", "logged_at", "run_id", F.explode("output").alias("scorer", "_stats"))
    means = means.withColumn("_mean", F.try_element_at("_stats", F.lit("mean")))
    means = means.where(F.col("_mean").isNotNull() & ~F.isnan("_mean"))
    scores = means.groupBy("task", "scorer", "model").agg(
        F.max_by("_mean", F.struct("logged_at", "run_id", "_mean")).alias("score"))
    a, b = [scores.select("task", "scorer", F.col("model").alias(f"model_{x}"), F.col("score").alias(f"_{x}"))
            for x in "ab"]
    both = a.join(b, ["task", "scorer"]).where("model_a < model_b")
    return both.groupBy("model_a", "model_b").agg(
        F.count("_a").alias("shared"), F.count_if(F.col("_a") > F.col("_b")).alias("wins_a"),
        F.count_if(F.col("_b") > F.col("_a")).alias("wins_b"), F.count_if(F.col("_a") == F.col("_b")).alias("ties"),
        F.avg(F.col("_a") - F.col("_b")).alias("mean_difference"))


MODEL_MATCHUPS_SQL = """
with o as (select model, task, logged_at, run_id, unnest(map_keys(output)) as scorer, unnest(map_values(output)) as st
           from score_summaries where model is not null and task is not null),
v as (select *, st['mean'] as value from o),
s as (select * from v where value is not null and value::varchar not in ('nan', '-nan')
      qualify row_number() over (partition by model, task, scorer
        order by logged_at desc nulls last, run_id desc nulls last, value desc) = 1)
select a.model as model_a, b.model as model_b, count(*) as shared, count(*) filter (where a.value > b.value) as wins_a,
  count(*) filter (where b.value > a.value) as wins_b, count(*) filter (where a.value = b.value) as ties,
  avg(a.value - b.value) as mean_difference
from s a join s b on a.task = b.task and a.scorer = b.scorer and a.model < b.model group by all
"""
