"""Data-quality report per evaluation run, computed from the raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expframe.functions.ordering import running_aggregates
from expframe.operators.evallog import dedupe_lines
from expframe.sources.evallog import line_kind

EVENT_TYPES = ("sampling", "match", "metrics")


def run_health(log: DataFrame) -> DataFrame:
    """Per run: lines, invalid lines, late lines, samples and incomplete samples, spec and report presence.

    A line is late when an earlier line of the run (smaller line_no) was
    created after it; the earlier maximum is a running maximum computed by
    key-range slices, so the largest run is not ordered in one task. A
    sample is incomplete when it lacks one of the main event types its run
    has at least one valid line of.
    """
    lines = dedupe_lines(log)
    lines = lines.withColumn("kind", line_kind(F.col("spec"), F.col("final_report"), F.col("event_id"),
                                               F.col("type"), F.col("data")))
    prior = running_aggregates(lines.select("run_id", "line_no", "created_at", "kind"), ["run_id"], ["line_no"],
                               {"_earlier_max": (F.col("created_at"), "max")}, inclusive=False)
    per_run = prior.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind").isNull()).alias("invalid_lines"),
        F.count_if(F.col("created_at") < F.col("_earlier_max")).alias("late_lines"),
        F.max(F.col("kind") == "spec").alias("has_spec"),
        F.max(F.col("kind") == "report").alias("has_report"))
    ev = (lines.where((F.col("kind") == "event") & F.col("sample_id").isNotNull()
                      & F.col("type").isin(*EVENT_TYPES)).select("run_id", "sample_id", "type"))
    per_sample = ev.groupBy("run_id", "sample_id").agg(
        *[F.max(F.col("type") == t).alias(f"_has_{t}") for t in EVENT_TYPES])
    needs = ev.groupBy("run_id").agg(*[F.max(F.col("type") == t).alias(f"_need_{t}") for t in EVENT_TYPES])
    missing = None
    for t in EVENT_TYPES:
        c = F.col(f"_need_{t}") & ~F.col(f"_has_{t}")
        missing = c if missing is None else (missing | c)
    samples = per_sample.join(needs, "run_id").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(missing).alias("incomplete_samples"))
    out = per_run.join(samples, "run_id", "left")
    return out.select("run_id", "lines", "invalid_lines", "late_lines",
                      F.coalesce("samples", F.lit(0)).alias("samples"),
                      F.coalesce("incomplete_samples", F.lit(0)).alias("incomplete_samples"),
                      F.coalesce("has_spec", F.lit(False)).alias("has_spec"),
                      F.coalesce("has_report", F.lit(False)).alias("has_report"))


RUN_HEALTH_SQL = """
with log as (select distinct on (run_id, line_no) * from eval_log),
k as (select *,
  case when spec is not null and json_valid(spec) and json_type(spec) = 'OBJECT' and final_report is null
            and event_id is null and type is null and data is null then 'spec'
       when final_report is not null and json_valid(final_report) and spec is null and data is null then 'report'
       when spec is null and final_report is null and event_id is not null and type is not null
            and json_valid(data) and json_type(data) = 'OBJECT' then 'event' end as kind,
  max(created_at) over (partition by run_id order by line_no rows between unbounded preceding and 1 preceding)
    as earlier_max
  from log),
per_run as (select run_id, count(*) as lines, count(*) filter (where kind is null) as invalid_lines,
              count(*) filter (where created_at < earlier_max) as late_lines,
              coalesce(bool_or(kind = 'spec'), false) as has_spec, coalesce(bool_or(kind = 'report'), false) as has_report
            from k group by run_id),
ev as (select run_id, sample_id, type from k where kind = 'event' and sample_id is not null
         and type in ('sampling', 'match', 'metrics')),
ps as (select run_id, sample_id, bool_or(type = 'sampling') hs, bool_or(type = 'match') hm,
         bool_or(type = 'metrics') hx from ev group by all),
nd as (select run_id, bool_or(type = 'sampling') ns, bool_or(type = 'match') nm, bool_or(type = 'metrics') nx
       from ev group by run_id),
sm as (select run_id, count(*) as samples,
         count(*) filter (where (ns and not hs) or (nm and not hm) or (nx and not hx)) as incomplete_samples
       from ps join nd using (run_id) group by run_id)
select per_run.run_id, lines, invalid_lines, late_lines, coalesce(samples, 0) as samples,
  coalesce(incomplete_samples, 0) as incomplete_samples, has_spec, has_report
from per_run left join sm using (run_id)
"""
