"""Pruning rules over metric histories, evaluated for every trial step at once.

Each rule reads ``metric_history_steps`` rows of single-objective studies and
adds a decision per ``(trial, step)``. A rule's settings are numbers, or columns
of those rows where each study has its own. Rules that compare a trial with the
rest of its study (median, percentile) compare against all trials of the
study at that step, so the result is deterministic and parallel; the online,
arrival-order form is ``streaming.prune_alerts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from expframe.functions.ordering import exact_percentiles, positions, running_aggregates
from expframe.functions.json import number_at, parse, string_at
from expframe.operators.trials import STEPS_WITH_NAN_FLAG_SQL as _STEPS_SQL
from expframe.operators.trials import single_objective
from expframe.session import work_dir


def _steps_with_direction(steps: DataFrame, studies: DataFrame) -> DataFrame:
    return steps.join(single_objective(studies), "study_id")


def best_so_far(steps: DataFrame) -> DataFrame:
    """Running best non-NaN value per trial (by the study's direction); needs ``_min``.

    The running extreme is computed on the value turned into "smaller is
    better", by slices when a trial's history is long.
    """
    clean = F.when(~F.isnan("value"), F.when(F.col("_min"), F.col("value")).otherwise(-F.col("value")))
    x = running_aggregates(steps, ["trial_id"], ["step"], {"_best": (clean, "min")})
    return x.withColumn("best_so_far", F.when(F.col("_min"), F.col("_best")).otherwise(-F.col("_best"))).drop("_best")


def _worse(a: Column, b: Column, minimize: Column) -> Column:
    return F.when(minimize, a > b).otherwise(a < b)


def percentile_rule(steps: DataFrame, studies: DataFrame, q_min: float | Column, warmup: int | Column = 0,
                    min_trials: int | Column = 5, approx_accuracy: int | None = None) -> DataFrame:
    """Prune when the best value so far is worse than a percentile of the study at that step.

    ``q_min`` is the fraction used for minimizing studies; maximizing studies
    use ``1 - q_min``. Exact percentiles use a distributed sort; with
    ``approx_accuracy`` a mergeable ``percentile_approx`` sketch is used
    instead (rank error at most n / accuracy), for very large studies.
    """
    s = _steps_with_direction(steps, studies)
    s = best_so_far(s)
    vals = s.where(~F.isnan("value")).withColumn("_q", F.when(F.col("_min"), F.lit(q_min)).otherwise(F.lit(1 - q_min)))
    if approx_accuracy:
        base = _approx_baseline(vals, q_min, approx_accuracy)
    else:
        base = exact_percentiles(vals, ["study_id", "step"], "value", {"baseline": F.col("_q")})
    x = s.join(base.select("study_id", "step", "baseline", F.col("n").alias("_n")), ["study_id", "step"], "left")
    x = x.withColumn("baseline", F.when(F.col("_n") >= min_trials, F.col("baseline")))
    prune = ((F.col("step") >= warmup) & F.col("baseline").isNotNull()
             & (F.col("best_so_far").isNull() | _worse(F.col("best_so_far"), F.col("baseline"), F.col("_min"))))
    return x.select("study_id", "trial_id", "step", "value", "best_so_far", "baseline",
                    F.coalesce(prune, F.lit(False)).alias("should_prune"))


def _approx_baseline(vals: DataFrame, q_min: float, accuracy: int) -> DataFrame:
    # The quantile depends on the study's direction, so one sketch answers
    # both candidates and the direction picks one.
    g = vals.groupBy("study_id", "step").agg(
        F.count(F.lit(1)).alias("n"), F.first("_min").alias("_min"),
        F.percentile_approx("value", [q_min, 1 - q_min], accuracy).alias("_p"))
    return g.select("study_id", "step", "n",
                    F.when(F.col("_min"), F.col("_p")[0]).otherwise(F.col("_p")[1]).alias("baseline"))


def prune_median(steps: DataFrame, studies: DataFrame, warmup: int = 0, min_trials: int = 5) -> DataFrame:
    return percentile_rule(steps, studies, 0.5, warmup, min_trials)


def prune_median_approx(steps: DataFrame, studies: DataFrame, warmup: int = 0, min_trials: int = 5,
                        accuracy: int = 10_000) -> DataFrame:
    return percentile_rule(steps, studies, 0.5, warmup, min_trials, approx_accuracy=accuracy)


def prune_percentile(steps: DataFrame, studies: DataFrame, q: float = 25.0, warmup: int = 0,
                     min_trials: int = 5) -> DataFrame:
    """Percentile rule on a 0-100 scale: q when minimizing, 100 - q when maximizing."""
    return percentile_rule(steps, studies, q / 100.0, warmup, min_trials)


def prune_threshold(steps: DataFrame, studies: DataFrame, lower: float | Column = 0.0,
                    upper: float | Column = 5.0, warmup: int | Column = 0) -> DataFrame:
    s = _steps_with_direction(steps, studies)
    v = F.col("value")
    prune = (F.col("step") >= warmup) & (F.isnan(v) | (v < lower) | (v > upper))
    return s.select("study_id", "trial_id", "step", "value", prune.alias("should_prune"))


def prune_patient(steps: DataFrame, studies: DataFrame, patience: int | Column = 3,
                  min_delta: float | Column = 0.001, inner: DataFrame | None = None) -> DataFrame:
    """Prune when the last ``patience`` steps did not beat the earlier best by ``min_delta``.

    Values are oriented so that smaller is better. The earlier best is a
    running minimum read back ``patience`` steps later (an equi-join), and
    the recent best a minimum over each value fanned out to the next
    ``patience`` steps (a partial aggregate), so no window runs over a
    trial's whole history. With ``inner`` (decisions of another rule:
    trial_id, step, should_prune) a step is pruned only when both agree.
    """
    s = _steps_with_direction(steps, studies)
    # Values turned into "smaller is better"; NaN is skipped.
    oriented = F.when(~F.isnan("value"), F.when(F.col("_min"), F.col("value")).otherwise(-F.col("value")))
    x = s.withColumn("_o", oriented).withColumn("_wait", F.lit(patience).cast("long"))
    # best of steps 0 .. s - patience: the running best, read back `patience` steps later
    prefix = running_aggregates(x.select("trial_id", "step", "_o", "_wait"), ["trial_id"], ["step"],
                                {"_pm": (F.col("_o"), "min")})
    before = prefix.select("trial_id", (F.col("step") + F.col("_wait")).alias("step"), F.col("_pm").alias("_before"))
    # best of steps s - patience + 1 .. s: each value counts for the next `patience` steps
    last = F.col("step") + F.col("_wait") - 1
    recent = (x.where("_wait > 0").select("trial_id", F.explode(F.sequence("step", last)).alias("step"), "_o")
              .groupBy("trial_id", "step").agg(F.min("_o").alias("_recent")))
    x = x.join(before, ["trial_id", "step"], "left").join(recent, ["trial_id", "step"], "left")
    no_gain = F.col("_recent") > F.col("_before") - min_delta
    prune = (F.col("step") >= F.col("_wait")) & F.col("_before").isNotNull() & F.col("_recent").isNotNull() & no_gain
    out = x.select("study_id", "trial_id", "step", "value", F.coalesce(prune, F.lit(False)).alias("should_prune"))
    if inner is not None:
        agree = inner.select("trial_id", "step", F.col("should_prune").alias("_inner"))
        out = out.join(agree, ["trial_id", "step"], "left").select(
            "study_id", "trial_id", "step", "value",
            (F.col("should_prune") & F.coalesce(F.col("_inner"), F.lit(False))).alias("should_prune"))
    return out


def apply_pruning(decisions: DataFrame) -> DataFrame:
    """Cut each trial's history at its first flagged step."""
    cut = F.min(F.when(F.col("should_prune"), F.col("step"))).over(Window.partitionBy("trial_id"))
    x = decisions.withColumn("_cut", cut)
    return (x.where(F.col("_cut").isNull() | (F.col("step") <= F.col("_cut")))
            .select("study_id", "trial_id", "step", "value", F.col("_cut").isNotNull().alias("pruned")))


def successive_halving(steps: DataFrame, studies: DataFrame, trials: DataFrame, group_cols: list[str],
                       r: int | Column = 1, eta: int | Column = 3, first_rung: int | Column = 0) -> DataFrame:
    """Successive halving within each group, from step ``r * eta ** first_rung - 1`` on.

    At every rung the contenders are surviving trials with a value at the rung's
    step; the best ``max(1, n // eta)`` (NaN worst; ties by number, trial_id)
    go on and the others are pruned there. Only rows at rung steps
    (r * eta^j - 1) matter, so they are selected once and checkpointed; the
    number of rungs is logarithmic in the longest history, and each rung's
    decisions are checkpointed to keep the plan short. An ``eta`` of 1 has no rungs.
    """
    work_dir(steps.sparkSession)
    r, eta = F.lit(r), F.lit(eta)
    s = _steps_with_direction(steps, studies).join(trials.select("trial_id", "number"), "trial_id")
    with_values = s.select(*group_cols, "trial_id").distinct()
    j = F.round(F.try_divide(F.log(F.try_divide(F.col("step") + 1, r)), F.log(eta)))
    rung = (j - first_rung).cast("int")
    base = s.where((rung >= 0) & (r * F.pow(eta, j) - 1 == F.col("step"))).select(
        *group_cols, "trial_id", "number", "step", "value", "_min", rung.alias("_rung"), eta.alias("_eta")).checkpoint()
    last = base.agg(F.max("_rung")).first()[0] or 0
    alive = with_values
    results = []
    for k in range(last + 1):
        cont = base.where(F.col("_rung") == k).join(alive, [*group_cols, "trial_id"], "left_semi")
        nan_last = F.isnan("value").cast("int")
        key = F.when(F.col("_min"), F.col("value")).otherwise(-F.col("value"))
        ranked = positions(cont.withColumn("_nan", nan_last).withColumn("_key", key), group_cols,
                           ["_nan", "_key", F.col("number").isNull(), "number", "trial_id"], name="_pos")
        counts = cont.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
        decided = ranked.join(counts, group_cols).withColumn(
            "_survive", F.col("_pos") <= F.greatest(F.lit(1), F.floor(F.col("_n") / F.col("_eta"))))
        decided = decided.select(*group_cols, "trial_id", "step", "_survive", "_rung").checkpoint()
        results.append(decided)
        alive = decided.where("_survive").select(*group_cols, "trial_id")
    allr = results[0]
    for d in results[1:]:
        allr = allr.unionByName(d)
    per_trial = allr.groupBy("trial_id").agg(
        F.max("_rung").cast("int").alias("last_rung"),
        F.min(F.when(~F.col("_survive"), F.col("step"))).alias("pruned_at_step"))
    return with_values.join(per_trial, "trial_id", "left").select(
        *group_cols, "trial_id", "pruned_at_step", "last_rung")


def prune_halving(steps: DataFrame, studies: DataFrame, trials: DataFrame, r: int = 1, eta: int = 3) -> DataFrame:
    out = successive_halving(steps, studies, trials, ["study_id"], r, eta)
    return out.select("study_id", "trial_id", "pruned_at_step", "last_rung")


def _bracket(r: int | Column, max_resource: int | Column, eta: int | Column) -> Column:
    """Bracket of a trial by its ``number``; there are floor(log_eta(max_resource / r)) + 1 of them."""
    size = F.try_divide(F.log(F.try_divide(F.lit(max_resource), F.lit(r))), F.log(F.lit(eta)))
    return (F.col("number") % F.greatest(F.lit(1), F.floor(size + 1e-9) + 1)).cast("int")


def prune_hyperband(steps: DataFrame, studies: DataFrame, trials: DataFrame, r: int = 1, max_resource: int = 60,
                    eta: int = 3) -> DataFrame:
    """Hyperband: bracket b = number mod n_brackets runs halving from step r * eta^b - 1."""
    s = steps.join(trials.select("trial_id", _bracket(r, max_resource, eta).alias("bracket")), "trial_id")
    out = successive_halving(s, studies, trials, ["study_id", "bracket"], r, eta, F.col("bracket"))
    return out.select("study_id", "trial_id", "bracket", "pruned_at_step", "last_rung")


def configured_pruning(steps: DataFrame, studies: DataFrame, trials: DataFrame) -> DataFrame:
    """Where each trial would have stopped under its study's own pruner, and how many values that saves.

    ``studies.pruner`` is JSON with a ``type`` and settings; those left out, or no
    numbers, take the defaults of the rule's own function. A study without a pruner
    follows the median rule. An unknown type or invalid JSON gives a null ``rule``,
    which stops no trial. All studies of one type are decided together.
    """
    work_dir(steps.sparkSession)
    v = parse("pruner")

    def setting(name: str, default: float, kind: str = "long") -> Column:
        return F.coalesce(number_at(v, f"$.{name}"), F.lit(float(default))).cast(kind).alias(f"_{name}")
    named = string_at(v, "$.type")
    known = named.isin("median", "percentile", "threshold", "patient", "successive_halving", "hyperband")
    rules = studies.select(
        "study_id", F.when(F.col("pruner").isNull(), "median").when(known, named).alias("rule"),
        setting("n_startup_trials", 5), setting("n_warmup_steps", 0), setting("percentile", 25, "double"),
        setting("lower", 0, "double"), setting("upper", 5, "double"), setting("patience", 3),
        setting("min_delta", 0.001, "double"), setting("min_resource", 1), setting("reduction_factor", 3),
        setting("max_resource", 60))
    single = steps.join(single_objective(studies).select("study_id"), "study_id", "left_semi")
    rows = single.select("study_id", "trial_id", "step", "value").join(rules, "study_id").checkpoint()

    def under(*names: str) -> DataFrame:
        return rows.where(F.col("rule").isin(*names))
    share = F.when(F.col("rule") == "median", 0.5).otherwise(F.col("_percentile") / 100)
    flagged = percentile_rule(under("median", "percentile"), studies, share, F.col("_n_warmup_steps"),
                              F.col("_n_startup_trials")).select("trial_id", "step", "should_prune")
    for other in (prune_threshold(under("threshold"), studies, F.col("_lower"), F.col("_upper"),
                                  F.col("_n_warmup_steps")),
                  prune_patient(under("patient"), studies, F.col("_patience"), F.col("_min_delta"))):
        flagged = flagged.unionByName(other.select("trial_id", "step", "should_prune"))
    first = flagged.where("should_prune").groupBy("trial_id").agg(F.min("step").alias("pruned_at_step"))

    size, eta = F.col("_min_resource"), F.col("_reduction_factor")
    halved = under("successive_halving", "hyperband").join(trials.select("trial_id", "number"), "trial_id")
    bracket = F.when(F.col("rule") == "hyperband", _bracket(size, F.col("_max_resource"), eta)).otherwise(0)
    halved = successive_halving(halved.withColumn("bracket", bracket).drop("number"), studies, trials,
                                ["study_id", "bracket"], size, eta, F.col("bracket"))
    stops = first.unionByName(halved.select("trial_id", "pruned_at_step"))
    whole = rows.groupBy("study_id", "trial_id", "rule").agg(F.count("step").alias("n_values"))
    saved = F.coalesce(F.col("n_values") - 1 - F.col("pruned_at_step"), F.lit(0))
    return whole.join(stops, "trial_id", "left").select(
        "study_id", "trial_id", "rule", "n_values", "pruned_at_step", saved.alias("saved_steps"))


# Reference SQL for DuckDB.

_DUCK_STEPS = _STEPS_SQL.replace(
    "select study_id, trial_id, metric, _step, logged_at,", ", s0 as (select study_id, trial_id, metric, _step, logged_at,", 1
).replace("from x\n", "from x),\n", 1) + """so as (select study_id, coalesce(objectives[1].goal = 'minimize', false) as mn from studies
  where len(objectives) = 1),
s as (select s0.*, so.mn from s0 join so using (study_id)),
b as (select *, case when mn then min(case when not vnan then value end) over w
                     else max(case when not vnan then value end) over w end as best_so_far
      from s window w as (partition by trial_id order by step rows unbounded preceding))
"""


def _percentile_sql(q_min: float) -> str:
    return _DUCK_STEPS + f"""
, base as (select study_id, step, count(*) as n,
             case when any_value(mn) then quantile_cont(value, {q_min}) else quantile_cont(value, {1 - q_min}) end as q
           from s where not vnan group by all),
j as (select b.*, case when base.n >= 5 then base.q end as baseline from b left join base using (study_id, step))
select study_id, trial_id, step, value, best_so_far, baseline,
  coalesce(step >= 0 and baseline is not null and (best_so_far is null or
    case when mn then best_so_far > baseline else best_so_far < baseline end), false) as should_prune
from j
"""


PRUNE_MEDIAN_SQL = _percentile_sql(0.5)
PRUNE_PERCENTILE_SQL = _percentile_sql(0.25)

PRUNE_THRESHOLD_SQL = _DUCK_STEPS + """
select study_id, trial_id, step, value, (vnan or value < 0.0 or value > 5.0) as should_prune from s
"""

PRUNE_PATIENT_SQL = _DUCK_STEPS + """
, p as (select *,
    case when mn then min(case when not vnan then value end) over wb
         else max(case when not vnan then value end) over wb end as bef,
    case when mn then min(case when not vnan then value end) over wr
         else max(case when not vnan then value end) over wr end as rec
  from s window wb as (partition by trial_id order by step rows between unbounded preceding and 3 preceding),
                wr as (partition by trial_id order by step rows between 2 preceding and current row))
select study_id, trial_id, step, value,
  coalesce(step >= 3 and bef is not null and rec is not null and
    case when mn then rec > bef - 0.001 else rec < bef + 0.001 end, false) as should_prune
from p
"""

APPLY_PRUNING_SQL = PRUNE_MEDIAN_SQL.replace("select study_id, trial_id, step, value, best_so_far, baseline,\n  coalesce(",
                                             ", d as (select study_id, trial_id, step, value, coalesce(", 1) + """)
, c as (select trial_id, min(step) filter (where should_prune) as cut from d group by trial_id)
select d.study_id, d.trial_id, d.step, d.value, c.cut is not null as pruned from d join c using (trial_id)
where c.cut is null or d.step <= c.cut
"""
