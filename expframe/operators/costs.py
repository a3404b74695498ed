"""Token usage and completion cost per sample, run, day and model.

A sample is ``(run_id, sample_id)`` with at least one sampling event; its
first model call is the sampling line with the smallest ``line_no``. Grader
calls (later sampling lines) never count towards tokens or cost. A call is
priced by the first rate pattern (smallest ``priority``) that is a
case-sensitive substring of the run's model name; no match costs 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expframe.functions import json as J
from expframe.operators.evallog import _DUCK_INT, _DUCK_LOG, object_events


def match_rates(models: DataFrame, rates: DataFrame, model_col: str = "model_name") -> DataFrame:
    """For each distinct model name, the matching rate with the smallest priority.

    Substring matching is turned into an equi-join: every substring of a
    model name whose length equals some pattern length is a candidate key. An
    empty pattern is in every name. Returns ``model_col, rate_pattern,
    usd_per_1k`` for models with a match.
    """
    small = rates.select("priority", "pattern", "usd_per_1k").where(F.col("pattern").isNotNull())
    lengths = sorted(r[0] for r in small.select(F.length("pattern")).distinct().collect())
    names = models.select(F.col(model_col).alias("_m")).where(F.col("_m").isNotNull()).distinct()
    if not lengths:
        return names.select(F.col("_m").alias(model_col), F.lit(None).cast("string").alias("rate_pattern"),
                            F.lit(None).cast("double").alias("usd_per_1k")).where(F.lit(False))

    def substrings_of_length(size: int):
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length("_m") - size + 1, F.lit(1))),
                           lambda i: F.substring(F.col("_m"), i, F.lit(size)))
    subs = F.flatten(F.array(*[substrings_of_length(L) for L in lengths]))
    cand = names.select("_m", F.explode(F.array_distinct(subs)).alias("_sub"))
    hits = cand.join(small, cand["_sub"] == small["pattern"], "inner")
    best = hits.groupBy("_m").agg(F.min_by(F.struct("pattern", "usd_per_1k"), "priority").alias("_r"))
    return best.select(F.col("_m").alias(model_col), F.col("_r.pattern").alias("rate_pattern"),
                       F.col("_r.usd_per_1k").alias("usd_per_1k"))


def first_calls(log: DataFrame) -> DataFrame:
    """Per sample: the first sampling line's number, time and integer token count."""
    ev = object_events(log).where(F.col("type") == "sampling")
    first = ev.groupBy("run_id", "sample_id").agg(
        F.min_by(F.struct("line_no", "created_at", "_v"), "line_no").alias("_f"))
    return first.select("run_id", "sample_id", F.col("_f.line_no").alias("line_no"),
                        F.col("_f.created_at").alias("created_at"),
                        J.integer_at(F.col("_f._v"), "$.usage_total_tokens").alias("usage_total_tokens"))


def price_completions(log: DataFrame, runs: DataFrame, rates: DataFrame) -> DataFrame:
    """Price each sample's first model call by the run's model name."""
    calls = first_calls(log)
    models = runs.select("run_id", "model_name")
    with_model = calls.join(models, "run_id", "left")
    matched = match_rates(models, rates)
    priced = with_model.join(matched, "model_name", "left")
    tokens = F.col("usage_total_tokens")
    cost = F.when(F.col("rate_pattern").isNull(), F.lit(0.0)).otherwise(F.col("usd_per_1k") / 1000 * tokens)
    return priced.select("run_id", "sample_id", "model_name", "usage_total_tokens", "rate_pattern",
                         cost.alias("completion_cost"), "created_at")


_DUCK_PRICED = _DUCK_LOG + f"""
, fc as (
  select run_id, sample_id, arg_min_null(line_no, line_no) as line_no, arg_min_null(created_at, line_no) as created_at,
    arg_min_null({_DUCK_INT.format(p='$.usage_total_tokens')}, line_no) as usage_total_tokens
  from oev where type = 'sampling' and sample_id is not null group by run_id, sample_id
),
rm as (
  select r.run_id, r.model_name, arg_min_null(p.pattern, p.priority) as rate_pattern,
         arg_min_null(p.usd_per_1k, p.priority) as usd_per_1k
  from eval_runs r left join price_rates p on contains(r.model_name, p.pattern)
  group by r.run_id, r.model_name
),
priced as (
  select fc.run_id, fc.sample_id, rm.model_name, fc.usage_total_tokens, rm.rate_pattern, fc.created_at,
    case when rm.rate_pattern is null then 0.0 else rm.usd_per_1k / 1000 * fc.usage_total_tokens end as completion_cost
  from fc left join rm using (run_id)
)
"""

PRICE_COMPLETIONS_SQL = _DUCK_PRICED + """
select run_id, sample_id, model_name, usage_total_tokens, rate_pattern, completion_cost from priced
"""


def eval_run_totals(log: DataFrame, runs: DataFrame, rates: DataFrame) -> DataFrame:
    """Per run: samples, tokens generated and total completion cost."""
    p = price_completions(log, runs, rates)
    return p.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.coalesce(F.sum("usage_total_tokens"), F.lit(0)).cast("bigint").alias("tokens_generated"),
        F.coalesce(F.sum("completion_cost"), F.lit(0.0)).alias("total_completion_cost"))


EVAL_RUN_TOTALS_SQL = _DUCK_PRICED + """
select run_id, count(*) as samples, coalesce(sum(usage_total_tokens), 0)::bigint as tokens_generated,
  coalesce(sum(completion_cost), 0.0) as total_completion_cost
from priced group by run_id
"""


def utc_day(ts_col: str):
    """Calendar date in UTC of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


def daily_token_spend(log: DataFrame, runs: DataFrame, rates: DataFrame) -> DataFrame:
    """Samples, tokens and cost of first model calls per UTC day and model."""
    p = price_completions(log, runs, rates)
    return p.groupBy(utc_day("created_at").alias("day"), "model_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.coalesce(F.sum("usage_total_tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum("completion_cost"), F.lit(0.0)).alias("cost"))


DAILY_TOKEN_SPEND_SQL = _DUCK_PRICED + """
select (created_at at time zone 'UTC')::date as day, model_name, count(*) as samples,
  coalesce(sum(usage_total_tokens), 0)::bigint as tokens, coalesce(sum(completion_cost), 0.0) as cost
from priced group by all
"""


def model_scorecard(log: DataFrame, runs: DataFrame, rates: DataFrame) -> DataFrame:
    """Per model across runs: runs, samples, match accuracy, tokens and cost."""
    priced = price_completions(log, runs, rates)
    ev = object_events(log).where(F.col("type") == "match")
    first_match = ev.groupBy("run_id", "sample_id").agg(F.min_by("_v", "line_no").alias("_m"))
    flags = first_match.select("run_id", "sample_id", J.boolean_at(F.col("_m"), "$.correct").alias("_correct"))
    known = runs.select("run_id")
    s = priced.join(known, "run_id", "left_semi").join(flags, ["run_id", "sample_id"], "left")
    per_run = s.groupBy("run_id", "model_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("_correct").alias("matched"),
        F.count_if(F.col("_correct")).alias("correct"),
        F.coalesce(F.sum("usage_total_tokens"), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum("completion_cost"), F.lit(0.0)).alias("cost"))
    out = per_run.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("samples").alias("samples"),
        F.sum("matched").alias("matched"), F.sum("correct").alias("correct"),
        F.sum("tokens").cast("bigint").alias("tokens"), F.sum("cost").alias("cost"))
    acc = F.when(F.col("matched") > 0, F.col("correct") / F.col("matched"))
    return out.select("model_name", "runs", "samples", "matched", "correct", acc.alias("accuracy"), "tokens", "cost")


MODEL_SCORECARD_SQL = _DUCK_PRICED + """
, fm as (
  select run_id, sample_id,
    arg_min_null(case when json_type(data, '$.correct') = 'BOOLEAN' then json_extract(data, '$.correct')::boolean end, line_no) as c
  from oev where type = 'match' and sample_id is not null group by run_id, sample_id
),
s as (select p.*, fm.c from priced p left join fm using (run_id, sample_id)
      where p.run_id in (select run_id from eval_runs)),
pr as (select run_id, model_name, count(*) samples, count(c) matched, count(*) filter (where c) correct,
         coalesce(sum(usage_total_tokens), 0) tokens, coalesce(sum(completion_cost), 0.0) cost
       from s group by run_id, model_name)
select model_name, count(*) as runs, sum(samples)::bigint as samples, sum(matched)::bigint as matched,
  sum(correct)::bigint as correct, case when sum(matched) > 0 then sum(correct) / sum(matched) end as accuracy,
  sum(tokens)::bigint as tokens, sum(cost) as cost
from pr group by model_name
"""


def token_quantiles_approx(log: DataFrame, runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of first-call tokens per model, with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    a partial aggregate; its rank error is at most n / accuracy.
    """
    calls = first_calls(log).join(runs.select("run_id", "model_name"), "run_id", "left")
    t = calls.where(F.col("usage_total_tokens").isNotNull())
    q = F.percentile_approx("usage_total_tokens", [0.5, 0.9, 0.99], accuracy)
    agg = t.groupBy("model_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("model_name", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                           for i, name in enumerate(("p50", "p90", "p99"))])


def distinct_samples_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null sample ids per run."""
    lines = log.where(F.col("sample_id").isNotNull())
    return lines.groupBy("run_id").agg(F.approx_count_distinct("sample_id", rsd).cast("bigint").alias("approx_samples"))
