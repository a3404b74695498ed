"""Trial analytics: objective histories, outcomes, summaries and sweep bookkeeping.

Trials belong to studies; a study lists 1-3 objectives with a goal each
(``minimize`` minimizes, any other goal maximizes). A trial's run logs a
metric history keyed by ``run_id``. Per-trial windows are small; anything
ordered over a whole study (which may hold a large share of all trials) uses
the distributed ``running_totals`` / ``positions`` helpers instead of a
per-study window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from expframe.functions import json as J
from expframe.functions.ordering import positions, running_aggregates, running_totals


def round_binary(x: Column, digits: int) -> Column:
    """The number with ``digits`` decimals that is nearest to the exact value of a double; a tie goes to the even digit.

    ``x * 10^digits`` may look like a tie only because the product is rounded, so its error is
    computed too, from the two halves of ``x``. From 2^36 on neighbouring doubles lie further apart than
    five decimals, and numbers stay as they are.
    """
    scale = float(10 ** digits)
    scaled = x * scale
    high = x * 134217729.0 - (x * 134217729.0 - x)
    error = (high * scale - scaled) + (x - high) * scale
    below = F.floor(scaled).cast("double")
    near = (F.when((scaled - below == 0.5) & (error != 0), F.when(error > 0, below + 1).otherwise(below))
            .otherwise(F.rint(scaled)))
    return F.when(F.abs(x) < float(1 << 36), near / scale).otherwise(x)


def minimizes(goal: Column) -> Column:
    return F.coalesce(goal == "minimize", F.lit(False))


def study_objectives(studies: DataFrame) -> DataFrame:
    """One row per (study, objective): name, goal, 0-based index and objective count."""
    return studies.select("study_id", F.size("objectives").alias("n_objectives"),
                          F.posexplode("objectives").alias("obj_index", "_o")).select(
        "study_id", "n_objectives", "obj_index", F.col("_o.name").alias("metric"), F.col("_o.goal").alias("goal"))


def metric_history_steps(history: DataFrame, trials: DataFrame, studies: DataFrame) -> DataFrame:
    """Number each trial's non-null objective values 0, 1, 2, ... by (_step, logged_at, value)."""
    h = history.dropDuplicates().where(F.col("value").isNotNull())
    t = trials.select("trial_id", "study_id", "run_id")
    obj = study_objectives(studies).select("study_id", "metric")
    x = h.join(t, "run_id").join(obj, ["study_id", "metric"])
    ranked = positions(x, ["trial_id", "metric"], ["_step", "logged_at", "value"], name="_pos")
    return ranked.select("study_id", "trial_id", "metric", "_step", "logged_at",
                         (F.col("_pos") - 1).cast("bigint").alias("step"), "value")


STEPS_WITH_NAN_FLAG_SQL = """
with h as (select distinct *, value::varchar in ('nan', '-nan') as vnan from metric_history where value is not null),
o as (select study_id, unnest(objectives).name as metric from studies),
x as (select t.study_id, t.trial_id, h.* from h join trials t using (run_id) join o on o.study_id = t.study_id and o.metric = h.metric)
select study_id, trial_id, metric, _step, logged_at,
  (row_number() over (partition by trial_id, metric order by _step, logged_at, value) - 1)::bigint as step, value,
  vnan
from x
"""

METRIC_HISTORY_STEPS_SQL = ("select study_id, trial_id, metric, _step, logged_at, step, value from ("
                            + STEPS_WITH_NAN_FLAG_SQL + ")")



def trial_outcomes(history: DataFrame, trials: DataFrame, studies: DataFrame) -> DataFrame:
    """Final state per trial: PRUNED, RUNNING, FAIL or COMPLETE with the last objective values."""
    steps = metric_history_steps(history, trials, studies)
    obj = study_objectives(studies)
    per_metric = steps.groupBy("trial_id", "metric").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("value", "step").alias("_last"))
    per_obj = obj.join(trials.select("trial_id", "study_id"), "study_id").join(
        per_metric, ["trial_id", "metric"], "left")
    per_trial = per_obj.groupBy("trial_id").agg(
        F.sort_array(F.collect_list(F.struct("obj_index", "_last", "_n"))).alias("_vals"))
    t = trials.join(per_trial, "trial_id", "left")
    vals = F.coalesce(F.col("_vals"), F.array().cast("array<struct<obj_index:int,_last:double,_n:bigint>>"))
    missing = F.exists(vals, lambda v: v["_n"].isNull())
    state = (F.when(F.col("run_state") == "killed", F.lit("PRUNED"))
             .when(F.col("run_state").isin("running", "pending"), F.lit("RUNNING"))
             .when(missing | (F.size(vals) == 0), F.lit("FAIL"))
             .otherwise(F.lit("COMPLETE")))
    final = F.when(state == "COMPLETE", F.transform(vals, lambda v: v["_last"]))
    n_values = F.coalesce(F.get(vals, F.lit(0))["_n"], F.lit(0)).cast("bigint")
    return t.select("study_id", "trial_id", "number", state.alias("state"), final.alias("final_values"),
                    n_values.alias("n_values"), "run_state", "ended_at", "params")


TRIAL_OUTCOMES_SQL = STEPS_WITH_NAN_FLAG_SQL.replace("select study_id, trial_id, metric, _step, logged_at,", """
, s as (select study_id, trial_id, metric, _step, logged_at,""", 1).replace("from x\n", "from x)\n") + """
, pm as (select trial_id, metric, count(*) as n, arg_max_null(value, step) as last from s group by all),
ob as (select study_id, unnest(objectives).name as metric, generate_subscripts(objectives, 1) as idx from studies),
po as (select t.trial_id, ob.idx, pm.n, pm.last from trials t join ob using (study_id)
       left join pm on pm.trial_id = t.trial_id and pm.metric = ob.metric),
pt as (select trial_id, list(last order by idx) as vals, bool_or(n is null) as missing,
         arg_min_null(n, idx) as n1, count(*) as k from po group by trial_id),
j as (select t.*, pt.vals, pt.missing, pt.n1, pt.k from trials t left join pt using (trial_id)),
st as (select *, case when run_state = 'killed' then 'PRUNED' when run_state in ('running', 'pending') then 'RUNNING'
                      when coalesce(missing, true) or k = 0 then 'FAIL' else 'COMPLETE' end as state from j)
select study_id, trial_id, number, state, case when state = 'COMPLETE' then vals end as final_values,
  coalesce(n1, 0)::bigint as n_values from st
"""


def single_objective(studies: DataFrame) -> DataFrame:
    """study_id and ``_min`` (minimizes) of studies with exactly one objective."""
    return (studies.where(F.size("objectives") == 1)
            .select("study_id", minimizes(F.get("objectives", F.lit(0))["goal"]).alias("_min")))


def failure_streaks(outcomes: DataFrame, studies: DataFrame, limit: int = 3) -> DataFrame:
    """The trial at which ``limit`` misconfigured runs in a row stop each single-objective study.

    A misconfigured run is a finished run that never logged the objective
    (state FAIL). A COMPLETE trial resets the count, other trials leave it.
    Running counts over each study's ended trials come from a distributed
    prefix sum, so a huge study is not ordered inside one task.
    """
    so = single_objective(studies).select("study_id")
    t = (outcomes.join(so, "study_id", "left_semi").where(F.col("ended_at").isNotNull())
         .select("study_id", "trial_id", "number", "ended_at",
                 (F.col("state") == "COMPLETE").cast("int").alias("_c"),
                 ((F.col("state") == "FAIL") & (F.col("run_state") == "finished")).cast("int").alias("_f")))
    cum = running_totals(t, ["study_id"], ["ended_at", F.col("number").isNull(), "number", "trial_id"],
                         {"_cc": F.col("_c"), "_cf": F.col("_f")}, position=None)
    # Misconfigured count at each COMPLETE trial opens an island of the same id.
    resets = cum.where(F.col("_c") == 1).select("study_id", F.col("_cc").alias("_island"),
                                                F.col("_cf").alias("_base"))
    fails = cum.where(F.col("_f") == 1).withColumn("_island", F.col("_cc"))
    x = fails.join(resets, ["study_id", "_island"], "left")
    in_island = F.col("_cf") - F.coalesce(F.col("_base"), F.lit(0))
    hits = x.where(in_island == limit)
    return hits.groupBy("study_id").agg(
        F.min_by(F.struct("trial_id", "number"),
                 F.struct("ended_at", F.col("number").isNull(), "number", "trial_id")).alias("_t")
    ).select("study_id", F.col("_t.trial_id").alias("trial_id"), F.col("_t.number").alias("number"))


def trial_summary(outcomes: DataFrame, history: DataFrame, trials: DataFrame, studies: DataFrame) -> DataFrame:
    """Per COMPLETE trial: number of values and best value (single objective) or final values."""
    steps = metric_history_steps(history, trials, studies)
    so = single_objective(studies)
    best = (steps.join(so, "study_id").where(~F.isnan("value"))
            .groupBy("trial_id").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"),
                                     F.first("_min").alias("_min")))
    c = (outcomes.where(F.col("state") == "COMPLETE").join(so, "study_id", "left")
         .join(best.drop("_min"), "trial_id", "left"))
    single = F.col("_min").isNotNull()
    best_single = F.array(F.when(F.col("_min"), F.col("_lo")).otherwise(F.col("_hi")))
    best_arr = F.when(single, best_single).otherwise(F.col("final_values"))
    return c.select("study_id", "trial_id", "number", "state",
                    F.when(single, F.col("n_values")).cast("bigint").alias("num_metrics"),
                    F.transform(best_arr, lambda x: round_binary(x, 5)).alias("best"))


def recent_trials(summary: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` summarised trials of each study, labelled ``trial-<number+1>``."""
    w = Window.partitionBy("study_id").orderBy(F.desc("number"), F.desc("trial_id"))
    r = summary.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)
    return r.select("study_id", "trial_id", F.concat(F.lit("trial-"), (F.col("number") + 1).cast("string")).alias("label"),
                    F.col("recency").cast("int"))


def study_best_trials(outcomes: DataFrame, studies: DataFrame) -> DataFrame:
    """Best COMPLETE trial per single-objective study (ties: smallest number, then trial_id)."""
    so = single_objective(studies)
    c = outcomes.where(F.col("state") == "COMPLETE").join(so, "study_id")
    v = F.get("final_values", F.lit(0))
    key = F.when(F.col("_min"), v).otherwise(-v)
    cand = F.when(~F.isnan(v), F.struct(key.alias("k"), F.col("number").isNull().alias("_nn"), F.col("number"),
                                        F.col("trial_id")))
    agg = c.groupBy("study_id").agg(
        F.min(cand).alias("_best"), F.count(F.lit(1)).alias("n_complete"),
        F.min_by(F.struct("trial_id", "number", v.alias("value")), cand).alias("_t"))
    return agg.where(F.col("_best").isNotNull()).select(
        "study_id", F.col("_t.trial_id").alias("trial_id"), F.col("_t.number").alias("number"),
        F.col("_t.value").alias("value"), "n_complete")


def shared_params(outcomes: DataFrame) -> DataFrame:
    """Parameters present in every COMPLETE trial of a study, always with one JSON type."""
    c = outcomes.where(F.col("state") == "COMPLETE")
    n = c.groupBy("study_id").agg(F.count(F.lit(1)).alias("_n"))
    params = F.try_variant_get(J.parse("params"), "$", "map<string,variant>")
    kv = c.select("study_id", "trial_id", F.explode(params).alias("param", "_p"))
    t = J.vtype(J.field(F.col("_p"), "$.value"))
    kind = (F.when(t.isin(*J.INTEGER_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE"), F.lit("number"))
            .when(t == "STRING", F.lit("string")).when(t == "BOOLEAN", F.lit("boolean")))
    per = kv.groupBy("study_id", "param").agg(
        F.count(F.lit(1)).alias("_k"), F.count_distinct(kind).alias("_types"),
        F.count_if(kind.isNull()).alias("_other"))
    return (per.join(n, "study_id").where((F.col("_k") == F.col("_n")) & (F.col("_types") == 1)
                                          & (F.col("_other") == 0))
            .select("study_id", "param"))


def value_key(value: Column) -> Column:
    """Text that is equal for equal JSON values, whatever the notation of a number."""
    number = F.try_variant_get(value, "$", "double")
    plain = J.is_number(value) & (F.abs(number) < 2.0 ** 53)
    return F.when(plain, number.cast("string")).otherwise(J.json_text(value))


def canonical_params(params: Column) -> Column:
    """Text that is equal for equal ``{name: {"value": v}}`` objects; null when ``params`` is no object."""
    def entry(e: Column) -> Column:
        value = J.field(e["value"], "$.value")
        return F.struct(e["key"], F.when(J.is_number(value), value_key(value)).otherwise(J.json_text(e["value"])))
    parsed = J.parse(params)
    entries = F.map_entries(F.try_variant_get(parsed, "$", "map<string, variant>"))
    return F.when(J.is_object(parsed), F.to_json(F.array_sort(F.transform(entries, entry))))


def new_trials(trials: DataFrame, studies: DataFrame) -> DataFrame:
    """Drop trials whose params repeat an earlier trial of the study, then cap at ``run_cap``.

    Params compare as JSON values: spacing, the order of keys and the notation
    of numbers don't matter.
    The first occurrence of each distinct params is a partial aggregate; the
    running position among kept trials is a distributed prefix count.
    """
    canon = F.coalesce(canonical_params(F.col("params")), F.col("params"))
    first = (trials.withColumn("_canon", canon).groupBy("study_id", "_canon")
             .agg(F.min(F.struct(F.col("number").isNull().alias("_nn"), "number", "trial_id")).alias("_f")))
    kept = first.select("study_id", F.col("_f.number").alias("number"), F.col("_f.trial_id").alias("trial_id"))
    ranked = positions(kept, ["study_id"], [F.col("number").isNull(), "number", "trial_id"], name="seq")
    caps = studies.select("study_id", "run_cap")
    return (ranked.join(caps, "study_id", "left")
            .where(F.col("run_cap").isNull() | (F.col("seq") <= F.col("run_cap")))
            .select("study_id", "trial_id", "number", F.col("seq").cast("bigint").alias("seq")))


def learning_curves(history: DataFrame) -> DataFrame:
    """Mean and last value per run, metric and epoch from per-step logs.

    A row's epoch is the value of the run's latest ``epoch`` row at or
    before its step: an as-of lookup done as a carry-forward over each run's
    rows ordered by step, with epoch rows sorted ahead of metric rows at the
    same step (ties: the latest logged_at).
    """
    h = history.dropDuplicates()
    is_epoch = F.col("metric") == "epoch"
    rank = F.when(is_epoch, 0).otherwise(1)
    # The latest epoch row at or before a row is the greatest (step, logged_at,
    # value) marker so far in the run's order: a running maximum, computed
    # by slices so a run with a very long history is not one task.
    marker = F.when(is_epoch, F.struct(F.col("_step").alias("s"), F.col("logged_at").alias("t"),
                                       F.col("value").alias("o"), F.col("value").alias("v")))
    x = running_aggregates(h, ["run_id"], ["_step", rank, "logged_at", "value", "metric"],
                           {"_e": (marker, "max")})
    rows = (x.where(~is_epoch & F.col("value").isNotNull() & ~F.isnan("value"))
            .withColumn("epoch", F.col("_e.v").try_cast("bigint")))
    return rows.groupBy("run_id", "metric", "epoch").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"),
        F.max_by("value", F.struct("_step", "logged_at", "value")).alias("last_value"))


LEARNING_CURVES_SQL = """
with h as (select distinct * from metric_history),
e as (select run_id, _step, logged_at, value from h where metric = 'epoch'),
m as (select * from h where metric <> 'epoch' and value is not null and value::varchar not in ('nan', '-nan')),
j as (select m.*, (select try_cast(trunc(e.value) as bigint) from e where e.run_id = m.run_id and e._step <= m._step
                   order by e._step desc, e.logged_at desc, e.value desc limit 1) as epoch from m)
select run_id, metric, epoch, count(*) as n, avg(value) as mean_value,
  arg_max_null(value, (_step, logged_at, value)) as last_value
from j group by all
"""


# Reference SQL for DuckDB, built on the trial outcomes above.
_DUCK_OUTCOMES = TRIAL_OUTCOMES_SQL.replace(
    "select study_id, trial_id, number, state, case when state = 'COMPLETE' then vals end as final_values,\n"
    "  coalesce(n1, 0)::bigint as n_values from st",
    ", outc as (select study_id, trial_id, number, state, run_state, ended_at, params,\n"
    "  case when state = 'COMPLETE' then vals end as final_values, coalesce(n1, 0)::bigint as n_values from st)")
_DUCK_SINGLE = """, so as (select study_id, coalesce(objectives[1].goal = 'minimize', false) as mn from studies
  where len(objectives) = 1)"""

FAILURE_STREAKS_SQL = _DUCK_OUTCOMES + _DUCK_SINGLE + """
, t as (select o.*, (state = 'COMPLETE')::int as c, (state = 'FAIL' and run_state = 'finished')::int as f
        from outc o where study_id in (select study_id from so) and ended_at is not null),
cum as (select *, sum(c) over w as cc, sum(f) over w as cf from t
        window w as (partition by study_id order by ended_at, number, trial_id rows unbounded preceding)),
base as (select study_id, cc as island, cf as b from cum where c = 1),
hits as (select cum.* from cum left join base on cum.study_id = base.study_id and cum.cc = base.island
         where f = 1 and cf - coalesce(b, 0) = 3)
select study_id, arg_min_null(trial_id, (ended_at, number is null, number, trial_id)) as trial_id,
  arg_min_null(number, (ended_at, number is null, number, trial_id)) as number from hits group by study_id
"""

TRIAL_SUMMARY_SQL = _DUCK_OUTCOMES + _DUCK_SINGLE + """
, b as (select s.trial_id, min(value) lo, max(value) hi from s join so using (study_id)
        where not vnan group by s.trial_id)
select o.study_id, o.trial_id, o.number, o.state,
  case when so.study_id is not null then o.n_values end::bigint as num_metrics,
  case when so.study_id is not null then [printf('%.5f', case when so.mn then b.lo else b.hi end)::double]
       else list_transform(o.final_values, lambda x: printf('%.5f', x)::double) end as best
from outc o left join so using (study_id) left join b using (trial_id) where o.state = 'COMPLETE'
"""

RECENT_TRIALS_SQL = TRIAL_SUMMARY_SQL.replace(
    "select o.study_id, o.trial_id, o.number, o.state,", ", summ as (select o.study_id, o.trial_id, o.number, o.state,"
) + """)
, r as (select *, row_number() over (partition by study_id order by number desc, trial_id desc) as rc from summ)
select study_id, trial_id, 'trial-' || (number + 1)::varchar as label, rc::int as recency from r where rc <= 10
"""

STUDY_BEST_TRIALS_SQL = _DUCK_OUTCOMES + _DUCK_SINGLE + """
, c as (select o.*, so.mn, o.final_values[1] as v from outc o join so using (study_id) where state = 'COMPLETE'),
k as (select study_id, count(*) as n_complete,
        arg_min_null(trial_id, (case when mn then v else -v end, number is null, number, trial_id)) filter (where v::varchar not in ('nan', '-nan')) as trial_id
      from c group by study_id)
select k.study_id, k.trial_id, c.number, c.v as value, k.n_complete from k join c using (trial_id)
where k.trial_id is not null
"""

SHARED_PARAMS_SQL = _DUCK_OUTCOMES + """
, c as (select * from outc where state = 'COMPLETE'),
n as (select study_id, count(*) as n from c group by study_id),
kv as (select c.study_id, c.trial_id, unnest(json_keys(params)) as param, params from c
       where json_valid(params) and json_type(params) = 'OBJECT'),
ty as (select study_id, param,
         case when json_type(params, '$."' || param || '".value') in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
              when json_type(params, '$."' || param || '".value') = 'VARCHAR' then 'string'
              when json_type(params, '$."' || param || '".value') = 'BOOLEAN' then 'boolean' end as kind
       from kv),
per as (select study_id, param, count(*) k, count(distinct kind) types, count(*) filter (where kind is null) other
        from ty group by all)
select per.study_id, per.param from per join n using (study_id) where k = n and types = 1 and other = 0
"""

NEW_TRIALS_SQL = """
with t as (select *, coalesce(case when json_valid(params) and json_type(params) = 'OBJECT' then
    array_to_string(list_sort(list_transform(json_keys(params),
      lambda k: k || '=' || json_extract(params, '$."' || k || '"')::varchar)), chr(31))
  when json_valid(params) then json(params)::varchar end, params) as canon from trials),
f as (select study_id, canon, min((number is null, number, trial_id)) as ft from t group by all),
k as (select study_id, ft[2] as number, ft[3] as trial_id from f),
r as (select k.*, row_number() over (partition by study_id order by number, trial_id) as seq from k)
select r.study_id, r.trial_id, r.number, r.seq::bigint as seq from r left join studies s using (study_id)
where s.run_cap is null or r.seq <= s.run_cap
"""


def param_importance(outcomes: DataFrame, studies: DataFrame, min_trials: int = 3) -> DataFrame:
    """How strongly each numeric parameter moves the objective, per single-objective study.

    Over COMPLETE trials with a non-NaN final value, the Pearson correlation
    between a numeric parameter's value and the final objective value (sign
    flipped for maximizing studies, so a negative correlation always means
    "larger values helped"), with the number of trials used. ``corr`` is a
    partial aggregate, so a study with most of the trials is combined before
    the shuffle. Pairs with fewer than ``min_trials`` trials or no spread
    give a null correlation.
    """
    so = single_objective(studies)
    c = (outcomes.where(F.col("state") == "COMPLETE").join(so, "study_id")
         .withColumn("_y", F.get("final_values", F.lit(0))).where(~F.isnan("_y")))
    kv = c.select("study_id", "trial_id", "_min", "_y", F.explode(
        F.try_variant_get(J.parse("params"), "$", "map<string,variant>")).alias("param", "_p"))
    v = J.field(F.col("_p"), "$.value")
    x = kv.where(J.is_number(v)).select("study_id", "param", F.try_variant_get(v, "$", "double").alias("_x"),
                                         F.when(F.col("_min"), F.col("_y")).otherwise(-F.col("_y")).alias("_loss"))
    g = x.groupBy("study_id", "param").agg(
        F.count(F.lit(1)).alias("trials"), F.covar_samp("_x", "_loss").alias("_cov"),
        F.stddev_samp("_x").alias("_sx"), F.stddev_samp("_loss").alias("_sy"))
    # a parameter (or objective) without spread has no correlation
    corr = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    r = F.when((F.col("trials") >= min_trials) & (F.col("_sx") > 0) & (F.col("_sy") > 0), corr)
    return g.select("study_id", "param", "trials", r.alias("correlation"))


PARAM_IMPORTANCE_SQL = _DUCK_OUTCOMES + _DUCK_SINGLE + """
, pc as (select o.*, so.mn, o.final_values[1] as y from outc o join so using (study_id)
        where o.state = 'COMPLETE' and o.final_values[1]::varchar not in ('nan', '-nan')),
pk as (select study_id, mn, y, unnest(json_keys(params)) as param, params from pc
       where json_valid(params) and json_type(params) = 'OBJECT'),
px as (select study_id, param, json_extract(params, '$."' || param || '".value')::double as xv,
        case when mn then y else -y end as loss from pk
      where json_type(params, '$."' || param || '".value') in ('BIGINT', 'UBIGINT', 'DOUBLE')),
pg as (select study_id, param, count(*) as trials, covar_samp(xv, loss) as cv, stddev_samp(xv) as sx,
        stddev_samp(loss) as sy from px group by all)
select study_id, param, trials, case when trials >= 3 and sx > 0 and sy > 0 then cv / (sx * sy) end as correlation
from pg
"""
