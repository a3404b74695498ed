"""Evaluation-log operators: from raw log lines to per-sample tables.

An evaluation log mixes three kinds of lines per run: one ``spec`` header,
an optional ``final_report`` and many events (``sampling``, ``match``,
``metrics``, ...) whose ``data`` is JSON text. Copies of a line (equal
``run_id`` and ``line_no``) are one line. "First" always means the smallest
``line_no``, never the order rows happen to arrive in.

Most per-sample results come from one aggregation keyed by
``(run_id, sample_id)`` using ``min_by``; Spark runs it as a partial
aggregate before the shuffle, so a run with a large share of the lines does
not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from expframe.functions import json as J
from expframe.functions.ordering import positions

LEVEL_PREFIXES = ("", "modelgraded_", "meta_modelgraded_")


def dedupe_lines(log: DataFrame) -> DataFrame:
    """One row per (run_id, line_no); copies of a line are identical."""
    return log.dropDuplicates(["run_id", "line_no"])


def event_rows(log: DataFrame) -> DataFrame:
    """Event lines only: spec and final_report null, those two columns dropped."""
    return dedupe_lines(log.where(F.col("spec").isNull() & F.col("final_report").isNull())
                        .select("run_id", "line_no", "event_id", "sample_id", "type", "data", "created_at"))


EVENT_ROWS_SQL = """
select distinct on (run_id, line_no) run_id, line_no, event_id, sample_id, type, data, created_at
from eval_log where spec is null and final_report is null
"""


def object_events(log: DataFrame, need_sample: bool = True) -> DataFrame:
    """Event lines whose data is a JSON object, with the parsed payload in ``_v``."""
    ev = event_rows(log)
    if need_sample:
        ev = ev.where(F.col("sample_id").isNotNull())
    return ev.withColumn("_v", J.parse("data")).where(J.is_object(F.col("_v")))


def sampling_fields(v: Column, prefix: str = "") -> list[Column]:
    """prompt (JSON text), sampled (list of strings) and usage_total_tokens of a sampling payload."""
    return [J.json_text(J.field(v, "$.prompt")).alias(f"{prefix}prompt"),
            J.string_list_at(v, "$.sampled").alias(f"{prefix}sampled"),
            J.integer_at(v, "$.usage_total_tokens").alias(f"{prefix}usage_total_tokens")]


def flatten_sampling(log: DataFrame) -> DataFrame:
    """Typed columns for every sampling event; invalid JSON payloads are left out."""
    ev = object_events(log, need_sample=False).where(F.col("type") == "sampling")
    return ev.select("run_id", "line_no", "event_id", "sample_id", *sampling_fields(F.col("_v")))


_DUCK_LOG = """
with log as (select distinct on (run_id, line_no) * from eval_log),
ev as (
  select *, case when json_valid(data) then json_type(data) end = 'OBJECT' as is_obj
  from log where spec is null and final_report is null
),
oev as (select * from ev where is_obj)
"""

_DUCK_STRING_LIST = """case when json_type(data, '{p}') = 'ARRAY'
   and coalesce(list_bool_and(list_transform(json_extract(data, '{p}[*]'), lambda e: json_type(e) = 'VARCHAR')), true)
  then json_extract_string(data, '{p}[*]') end"""

_DUCK_INT = "case when json_type(data, '{p}') in ('BIGINT', 'UBIGINT') then json_extract(data, '{p}')::bigint end"

FLATTEN_SAMPLING_SQL = _DUCK_LOG + f"""
select run_id, line_no, event_id, sample_id,
  json_extract(data, '$.prompt')::varchar as prompt,
  {_DUCK_STRING_LIST.format(p='$.sampled')} as sampled,
  {_DUCK_INT.format(p='$.usage_total_tokens')} as usage_total_tokens
from oev where type = 'sampling'
"""


def sample_lines(log: DataFrame) -> DataFrame:
    """Per sample, the first line of each main event type, in one aggregation.

    Columns: run_id, sample_id, and for sampling / match / metrics the first
    line as a struct (``line_no``, ``created_at``, ``_v``) or null when the
    sample has none, plus ``first_choice``: the string ``choice`` of the
    first metrics line that has one.
    """
    ev = object_events(log)
    aggs = []
    for t in ("sampling", "match", "metrics"):
        is_t = F.col("type") == t
        aggs.append(F.min_by(F.when(is_t, F.struct("line_no", "created_at", "_v")),
                             F.when(is_t, F.col("line_no"))).alias(f"first_{t}"))
    choice = J.string_at(F.col("_v"), "$.choice")
    has_choice = (F.col("type") == "metrics") & choice.isNotNull()
    aggs.append(F.min_by(F.when(has_choice, choice), F.when(has_choice, F.col("line_no"))).alias("first_choice"))
    return ev.groupBy("run_id", "sample_id").agg(*aggs)


def pivot_levels(log: DataFrame) -> DataFrame:
    """The first three sampling calls of a sample as one row (model, grader, meta-grader).

    ``row_number() <= 3`` over the sample keeps at most three lines per sample
    before the shuffle (a partial window group limit); conditional aggregation
    then turns the levels into columns without a self-join.
    """
    ev = object_events(log).where(F.col("type") == "sampling")
    w = Window.partitionBy("run_id", "sample_id").orderBy("line_no")
    lv = ev.withColumn("_level", F.row_number().over(w)).where(F.col("_level") <= 3)
    cols = [f"{p}{n}" for p in LEVEL_PREFIXES for n in ("prompt", "sampled", "usage_total_tokens")]
    lv = lv.select("run_id", "sample_id", "_level", *[
        c for i, p in enumerate(LEVEL_PREFIXES, start=1)
        for c in sampling_fields(F.when(F.col("_level") == i, F.col("_v")), p)])
    return lv.groupBy("run_id", "sample_id").agg(*[F.max(c).alias(c) for c in cols])


PIVOT_LEVELS_SQL = _DUCK_LOG + f"""
, s as (
  select run_id, sample_id, line_no,
    json_extract(data, '$.prompt')::varchar as prompt,
    {_DUCK_STRING_LIST.format(p='$.sampled')} as sampled,
    {_DUCK_INT.format(p='$.usage_total_tokens')} as usage_total_tokens,
    row_number() over (partition by run_id, sample_id order by line_no) as lvl
  from oev where type = 'sampling' and sample_id is not null
)
select run_id, sample_id,
  max(prompt) filter (where lvl = 1) as prompt,
  max(sampled) filter (where lvl = 1) as sampled,
  max(usage_total_tokens) filter (where lvl = 1) as usage_total_tokens,
  max(prompt) filter (where lvl = 2) as modelgraded_prompt,
  max(sampled) filter (where lvl = 2) as modelgraded_sampled,
  max(usage_total_tokens) filter (where lvl = 2) as modelgraded_usage_total_tokens,
  max(prompt) filter (where lvl = 3) as meta_modelgraded_prompt,
  max(sampled) filter (where lvl = 3) as meta_modelgraded_sampled,
  max(usage_total_tokens) filter (where lvl = 3) as meta_modelgraded_usage_total_tokens
from s group by run_id, sample_id
"""


def merge_on_key(log: DataFrame) -> DataFrame:
    """Join each sample's first sampling call with all its match and metrics lines.

    Each run requires the event types it has at least one line of; a sample
    missing a required type is dropped, repeated match/metrics lines
    multiply rows, and a type the run lacks contributes one null. All joins
    are on (run_id, sample_id), so the sides share one hash partitioning.
    """
    ev = (object_events(log).where(F.col("type").isin("sampling", "match", "metrics"))
          .select("run_id", "sample_id", "type", "line_no"))
    needs = ev.groupBy("run_id").agg(
        *[F.max(F.col("type") == t).alias(f"_need_{t}") for t in ("sampling", "match", "metrics")])
    first_s = (ev.where(F.col("type") == "sampling").groupBy("run_id", "sample_id")
               .agg(F.min("line_no").alias("sampling_line")))
    match = ev.where(F.col("type") == "match").select("run_id", "sample_id", F.col("line_no").alias("match_line"))
    metrics = ev.where(F.col("type") == "metrics").select("run_id", "sample_id",
                                                         F.col("line_no").alias("metrics_line"))
    samples = ev.select("run_id", "sample_id").distinct()
    out = (samples.join(first_s, ["run_id", "sample_id"], "left")
           .join(match, ["run_id", "sample_id"], "left")
           .join(metrics, ["run_id", "sample_id"], "left")
           .join(needs, "run_id"))
    keep = ((~F.col("_need_sampling") | F.col("sampling_line").isNotNull())
            & (~F.col("_need_match") | F.col("match_line").isNotNull())
            & (~F.col("_need_metrics") | F.col("metrics_line").isNotNull()))
    return out.where(keep).select("run_id", "sample_id", "sampling_line", "match_line", "metrics_line")


MERGE_ON_KEY_SQL = _DUCK_LOG + """
, e as (select run_id, sample_id, type, line_no from oev
        where sample_id is not null and type in ('sampling', 'match', 'metrics')),
needs as (select run_id, bool_or(type = 'sampling') ns, bool_or(type = 'match') nm, bool_or(type = 'metrics') nx
          from e group by run_id),
samples as (select distinct run_id, sample_id from e),
fs as (select run_id, sample_id, min(line_no) sampling_line from e where type = 'sampling' group by all),
m as (select run_id, sample_id, line_no match_line from e where type = 'match'),
x as (select run_id, sample_id, line_no metrics_line from e where type = 'metrics')
select s.run_id, s.sample_id, fs.sampling_line, m.match_line, x.metrics_line
from samples s join needs using (run_id)
left join fs using (run_id, sample_id)
left join m using (run_id, sample_id)
left join x using (run_id, sample_id)
where (not ns or sampling_line is not null) and (not nm or match_line is not null)
  and (not nx or metrics_line is not null)
"""


def run_headers(log: DataFrame) -> DataFrame:
    """First spec and first final report per run; a non-object report is wrapped.

    The wrapped form is the text ``{"final_report": X}`` with X the original
    text unchanged.
    """
    lines = dedupe_lines(log.where(F.col("spec").isNotNull() | F.col("final_report").isNotNull()))
    agg = lines.groupBy("run_id").agg(
        F.min_by("spec", F.when(F.col("spec").isNotNull(), F.col("line_no"))).alias("spec"),
        F.min_by("final_report", F.when(F.col("final_report").isNotNull(), F.col("line_no"))).alias("_fr"))
    fr = F.col("_fr")
    wrapped = F.when(fr.isNull(), F.lit(None)).when(J.is_object(J.parse(fr)), fr).otherwise(
        F.concat(F.lit('{"final_report": '), fr, F.lit("}")))
    return agg.select("run_id", "spec", wrapped.alias("final_report"))


RUN_HEADERS_SQL = """
with log as (select distinct on (run_id, line_no) * from eval_log),
h as (
  select run_id,
    arg_min_null(spec, line_no) filter (where spec is not null) as spec,
    arg_min_null(final_report, line_no) filter (where final_report is not null) as fr
  from log where spec is not null or final_report is not null group by run_id
)
select run_id, spec,
  case when fr is null then null
       when json_valid(fr) and json_type(fr) = 'OBJECT' then fr
       else '{"final_report": ' || fr || '}' end as final_report
from h
"""


def run_specs(log: DataFrame) -> DataFrame:
    """Per run, the parsed spec of its first line whose spec is a JSON object."""
    lines = (dedupe_lines(log.where(F.col("spec").isNotNull()))
             .withColumn("_s", J.parse("spec")).where(J.is_object(F.col("_s"))))
    return lines.groupBy("run_id").agg(F.min_by("_s", "line_no").alias("_spec"))


def annotate_runs(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Run settings: completion functions and eval name from the spec, registry
    version, and the override prompt unless the eval is a meta eval."""
    specs = run_specs(log)
    s = F.col("_spec")
    eval_name = J.string_at(s, "$.eval_name")
    op = F.col("override_prompt")
    override = (F.when(op.isNull() | (op == ""), F.lit(None))
                .when(F.coalesce(eval_name.endswith("-meta"), F.lit(False)), F.lit(None))
                .otherwise(op))
    return (runs.join(specs, "run_id", "left")
            .select("run_id", J.string_list_at(s, "$.completion_fns").alias("completion_fns"),
                    eval_name.alias("eval_name"), "registry_version", override.alias("override_prompt")))


ANNOTATE_RUNS_SQL = """
with log as (select distinct on (run_id, line_no) * from eval_log),
sp as (
  select run_id, arg_min_null(spec, line_no) as spec from log
  where spec is not null and json_valid(spec) and json_type(spec) = 'OBJECT' group by run_id
),
j as (
  select r.run_id, r.registry_version, r.override_prompt,
    case when json_type(spec, '$.completion_fns') = 'ARRAY'
      and coalesce(list_bool_and(list_transform(json_extract(spec, '$.completion_fns[*]'), lambda e: json_type(e) = 'VARCHAR')), true)
      then json_extract_string(spec, '$.completion_fns[*]') end as completion_fns,
    case when json_type(spec, '$.eval_name') = 'VARCHAR' then json_extract_string(spec, '$.eval_name') end as eval_name
  from eval_runs r left join sp using (run_id)
)
select run_id, completion_fns, eval_name, registry_version,
  case when override_prompt is null or override_prompt = '' then null
       when coalesce(ends_with(eval_name, '-meta'), false) then null
       else override_prompt end as override_prompt
from j
"""


def limit_samples(log: DataFrame, runs: DataFrame) -> DataFrame:
    """At most ``max_samples`` samples per run, the smallest sample ids first; 0 or unset means all.

    Sample ids are ranked within each run by the distributed sample-sort in
    ``functions.ordering``, so the largest run is split over many tasks.
    """
    samples = (event_rows(log).where(F.col("sample_id").isNotNull())
               .select("run_id", "sample_id").distinct())
    ranked = positions(samples, ["run_id"], ["sample_id"], name="_rank")
    limits = runs.select("run_id", "max_samples")
    n = F.col("max_samples")
    return (ranked.join(limits, "run_id", "left")
            .where(n.isNull() | (n == 0) | (F.col("_rank") <= n))
            .select("run_id", "sample_id"))


LIMIT_SAMPLES_SQL = """
with s as (select distinct run_id, sample_id from eval_log
           where spec is null and final_report is null and sample_id is not null),
r as (select *, row_number() over (partition by run_id order by sample_id) as rk from s)
select r.run_id, r.sample_id from r left join eval_runs e using (run_id)
where e.max_samples is null or e.max_samples = 0 or r.rk <= e.max_samples
"""


def sample_profile(log: DataFrame) -> DataFrame:
    """Per sample, in one pass: the first three sampling payloads, the first match and
    metrics payloads, the first string grader choice, and all events of other types.

    One window per (run_id, sample_id) keeps running counts of each event
    type in line order, so a row knows whether it is the k-th sampling call
    or the first match; the aggregation that follows groups by the same key,
    so it needs no further shuffle. A sample's lines are bounded, so the
    window never holds a hot group.
    """
    ev = object_events(log)
    choice = J.string_at(F.col("_v"), "$.choice")
    w = (Window.partitionBy("run_id", "sample_id").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_s, is_m, is_x = (F.col("type") == "sampling"), (F.col("type") == "match"), (F.col("type") == "metrics")
    has_choice = is_x & choice.isNotNull()
    x = ev.select("run_id", "sample_id", "line_no", "type", "_v", choice.alias("_choice"),
                  F.count(F.when(is_s, 1)).over(w).alias("_ns"), F.count(F.when(is_m, 1)).over(w).alias("_nm"),
                  F.count(F.when(is_x, 1)).over(w).alias("_nx"),
                  F.count(F.when(has_choice, 1)).over(w).alias("_nc"))
    other = ~(is_s | is_m | is_x) & F.col("type").isNotNull()
    keep = (other | (is_s & (F.col("_ns") <= 3)) | (is_m & (F.col("_nm") == 1)) | (is_x & (F.col("_nx") == 1))
            | (has_choice & (F.col("_nc") == 1)))
    pick = lambda cond, col: F.max_by(F.when(cond, col), F.when(cond, F.lit(1)))
    return x.where(keep).groupBy("run_id", "sample_id").agg(
        *[pick(is_s & (F.col("_ns") == k), F.col("_v")).alias(f"_s{k}") for k in (1, 2, 3)],
        pick(is_m & (F.col("_nm") == 1), F.col("_v")).alias("_m1"),
        pick(is_x & (F.col("_nx") == 1), F.col("_v")).alias("_x1"),
        pick(has_choice & (F.col("_nc") == 1), F.col("_choice")).alias("_c1"),
        F.sort_array(F.collect_list(F.when(other, F.struct("line_no", "type", J.json_text(F.col("_v")).alias("data")))))
        .alias("_others"))
