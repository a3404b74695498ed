"""Trial generators over each study's search space, for all studies at once.

A search space is JSON ``{"parameters": {name: spec}}``; the first matching
form wins: ``values`` (a non-empty list), ``value`` (a constant, 0
included), a float range ``min``/``max`` (optional ``log``, ``step``) or an
int range (an integer ``min``). Randomness is a hash of
``(seed, study, index, parameter)`` so results do not depend on
partitioning, and ``conv(substr(md5(k), 1, 13), 16, 10) / 2^52`` gives the
same uniform number in Spark and in DuckDB.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from expframe.functions import json as J
from expframe.functions.ordering import first_rows, positions
from expframe.operators.trials import single_objective, value_key

CHUNK = 4096


def uniform(*parts: Column) -> Column:
    """A reproducible uniform number in [0, 1) from the given key parts."""
    key = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("bigint") / F.lit(float(2 ** 52))


def space_params(studies: DataFrame, fixed: dict | None = None, keys: Sequence[str] = ("study_id",)) -> DataFrame:
    """One row per (study, parameter) with the parsed spec and its form.

    A parameter named in ``fixed`` is a constant with the given value, whatever
    its spec says, and has ``held`` set. ``keys`` are the columns that tell the
    rows of ``studies`` apart.
    """
    spec_map = F.try_variant_get(J.field(J.parse("search_space"), "$.parameters"), "$", "map<string,variant>")
    p = studies.select(*keys, "run_cap", F.explode(spec_map).alias("name", "_spec"))
    s = F.col("_spec")
    values = J.elements(s, "$.values")
    has_value = J.field(s, "$.value").isNotNull()
    mn, mx = J.field(s, "$.min"), J.field(s, "$.max")
    form = (F.when(F.size(values) > 0, F.lit("values"))
            .when(has_value, F.lit("value"))
            .when(J.is_number(mn) & ~J.is_integer(mn), F.lit("float"))
            .when(J.is_integer(mn), F.lit("int")))
    step = J.number_at(s, "$.step")
    value, held = J.field(s, "$.value"), F.lit(False)
    if fixed:
        held = F.col("name").isin(*fixed)
        given = F.coalesce(*[F.when(F.col("name") == k, F.parse_json(F.lit(json.dumps(v)))) for k, v in fixed.items()])
        form, value = F.when(held, F.lit("value")).otherwise(form), F.when(held, given).otherwise(value)
    return p.select(*keys, "run_cap", "name", held.alias("held"), form.alias("form"), values.alias("values"),
                    value.alias("value"),
                    J.number_at(s, "$.min").alias("lo"), J.number_at(s, "$.max").alias("hi"),
                    F.coalesce(J.boolean_at(s, "$.log"), F.lit(False)).alias("log"),
                    F.when(step > 0, step).alias("step"))


def value_from_uniform(u: Column) -> Column:
    """Map a uniform number to a parameter value (VARIANT) by the row's spec form.

    Float ranges: uniform or log-uniform, snapped to the ``step`` grid when
    set. Int ranges: uniform over ``lo, lo + step, ... <= hi`` or rounded
    log-uniform.
    """
    lo, hi, step = F.col("lo"), F.col("hi"), F.col("step")
    lin = lo + u * (hi - lo)
    logu = F.exp(F.log(lo) + u * (F.log(hi) - F.log(lo)))
    f = F.when(F.col("log"), logu).otherwise(lin)
    k_float = F.floor(u * (F.floor((hi - lo) / step + F.lit(1e-9)) + 1))
    steps = F.least(F.round((logu - lo) / step), F.floor((hi - lo) / step + F.lit(1e-9)))
    f = F.when(step.isNotNull(), lo + F.when(F.col("log"), steps).otherwise(k_float) * step).otherwise(f)
    istep = F.coalesce(step, F.lit(1.0))
    i_lin = lo + F.floor(u * (F.floor((hi - lo) / istep) + 1)) * istep
    i_log = F.when(step.isNotNull(), lo + steps * step).otherwise(F.round(logu))
    i = F.least(F.greatest(F.when(F.col("log"), i_log).otherwise(i_lin), lo), hi).cast("bigint")
    pick = F.element_at(F.col("values"), (F.floor(u * F.size("values")) + 1).cast("int"))
    return (F.when(F.col("form") == "values", pick)
            .when(F.col("form") == "value", F.col("value"))
            .when(F.col("form") == "float", F.least(f, hi).cast("variant"))
            .when(F.col("form") == "int", i.cast("variant")))


def _as_json_object(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collect (name, value) rows into one JSON object per key; bounded by the parameter count."""
    return df.groupBy(*keys).agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("name", "_val")))).alias("params"))


def random_trials(studies: DataFrame, seed: int | str = 0, default_n: int = 10, n: int | None = None,
                  fixed: dict | None = None) -> DataFrame:
    """``n`` (default: run_cap, else 10) independent random trials per study; ``fixed`` values are never drawn.

    ``seed`` may name a column of ``studies``. A study may then have a row for each of
    several seeds, and the column is kept.
    """
    keys = ["study_id", seed] if isinstance(seed, str) else ["study_id"]
    p = space_params(studies, fixed, keys).where(F.col("form").isNotNull())
    count = F.lit(n) if n is not None else F.coalesce(F.col("run_cap"), F.lit(default_n))
    idx = studies.select(*keys, F.explode(F.when(count > 0, F.sequence(F.lit(1), count))).alias("idx"))
    x = idx.join(p, keys)
    u = uniform(F.col(seed) if isinstance(seed, str) else F.lit(seed), F.col("study_id"), F.col("idx"), F.col("name"))
    drawn = x.withColumn("_val", value_from_uniform(u))
    return _as_json_object(drawn, [*keys, "idx"]).select(*keys, F.col("idx").cast("int"), "params")


def _choices(p: DataFrame) -> DataFrame:
    """Finite choice lists per (study, parameter); null for float ranges."""
    int_grid = F.transform(
        F.sequence(F.lit(0), F.floor((F.col("hi") - F.col("lo")) / F.coalesce(F.col("step"), F.lit(1.0))).cast("bigint")),
        lambda k: (F.col("lo") + k * F.coalesce(F.col("step"), F.lit(1.0))).cast("bigint").cast("variant"))
    ch = (F.when(F.col("form") == "values", F.col("values"))
          .when(F.col("form") == "value", F.array(F.col("value")))
          .when(F.col("form") == "int", int_grid))
    return p.withColumn("_choices", ch)


def grid_trials(studies: DataFrame, fixed: dict | None = None) -> DataFrame:
    """Every combination of a finite space, one row per grid point.

    Grid points are numbered 0..size-1 and decoded in mixed radix. The index
    range is cut into chunks that are spread over tasks before they are
    expanded, so a large grid is generated in parallel. A parameter held at a
    ``fixed`` value has that one choice.
    """
    p = _choices(space_params(studies, fixed))
    per = (p.groupBy("study_id").agg(
        F.array_sort(F.collect_list(F.struct("name", "_choices")),
                     lambda a, b: F.when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1)
                     .otherwise(0)).alias("_ps"),
        F.count_if(F.col("_choices").isNull()).alias("_infinite")).where(F.col("_infinite") == 0))
    sizes = F.transform("_ps", lambda q: F.size(q["_choices"]).cast("bigint"))
    total = F.aggregate(sizes, F.lit(1).cast("bigint"), lambda acc, x: acc * x)
    # stride of parameter i = product of the sizes after it (last parameter varies fastest)
    strides = F.transform(sizes, lambda _, i: F.aggregate(F.slice(sizes, i + 2, F.size(sizes)),
                                                           F.lit(1).cast("bigint"), lambda acc, x: acc * x))
    g = per.select("study_id", "_ps", strides.alias("_strides"), total.alias("_total")).where(F.col("_total") > 0)
    chunks = g.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                F.floor((F.col("_total") - 1) / CHUNK).cast("bigint"))).alias("_c"))
    chunks = chunks.repartition("study_id", "_c")
    pts = chunks.select("study_id", "_ps", "_strides", F.explode(F.sequence(
        F.col("_c") * CHUNK, F.least((F.col("_c") + 1) * CHUNK, F.col("_total")) - 1)).alias("_i"))
    entries = F.transform("_ps", lambda q, j: F.struct(
        q["name"].alias("k"),
        F.element_at(q["_choices"], ((F.col("_i") / F.element_at("_strides", j + 1)).cast("bigint")
                                     % F.size(q["_choices"]) + 1).cast("int")).alias("v")))
    return pts.select("study_id", F.to_json(F.map_from_entries(entries)).alias("params"))


def first_primes(k: int) -> list[int]:
    """The first ``k`` primes (Halton bases), by trial division."""
    out: list[int] = []
    n = 2
    while len(out) < k:
        if all(n % q for q in out if q * q <= n):
            out.append(n)
        n += 1
    return out


def radical_inverse(i: Column, base: Column, digits: int = 40) -> Column:
    """Van der Corput radical inverse of integer ``i`` in ``base`` (unscrambled)."""
    return F.aggregate(F.sequence(F.lit(0), F.lit(digits - 1)), F.lit(0.0),
                       lambda acc, d: acc + (F.floor(i / F.pow(base, d)) % base) / F.pow(base, d + 1))


def qmc_trials(studies: DataFrame, n: int = 16, fixed: dict | None = None) -> DataFrame:
    """The first ``n`` Halton points of each study, dimension d (params by name) in the d-th prime base.

    Parameters held at a ``fixed`` value take no dimension.
    """
    p = space_params(studies, fixed).where(F.col("form").isNotNull())
    w_rank = F.dense_rank().over(Window.partitionBy("study_id").orderBy("held", "name"))
    most = p.groupBy("study_id").count().agg(F.max("count")).first()[0] or 1
    primes = F.array(*[F.lit(q) for q in first_primes(most)])
    p = p.withColumn("_base", F.element_at(primes, w_rank))
    idx = studies.select("study_id", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("i"))
    x = idx.join(p, "study_id")
    u = radical_inverse(F.col("i"), F.col("_base"))
    lo, hi, step = F.col("lo"), F.col("hi"), F.col("step")
    f = F.when(F.col("log"), F.exp(F.log(lo) + u * (F.log(hi) - F.log(lo)))).otherwise(lo + u * (hi - lo))
    f = F.when(step.isNotNull(), lo + F.round((f - lo) / step) * step).otherwise(f)
    istep = F.coalesce(step, F.lit(1.0))
    i_val = F.when(F.col("log"), F.round(F.exp(F.log(lo) + u * (F.log(hi) - F.log(lo))))).otherwise(
        lo + F.floor(u * (F.floor((hi - lo) / istep) + 1)) * istep)
    val = (F.when(F.col("form") == "values",
                  F.element_at("values", (F.floor(u * F.size("values")) + 1).cast("int")))
           .when(F.col("form") == "value", F.col("value"))
           .when(F.col("form") == "float", f.cast("variant"))
           .when(F.col("form") == "int", i_val.cast("bigint").cast("variant")))
    return _as_json_object(x.withColumn("_val", val), ["study_id", "i"]).select(
        "study_id", F.col("i").cast("int"), "params")


def fixed_param_trials(studies: DataFrame, fixed: dict, seed: int = 0) -> DataFrame:
    """Random, grid and Halton trials that explore only the parameters outside ``fixed``.

    Every row carries the fixed values of the parameters that its study's
    space names. ``idx`` is null for grid points.
    """
    parts = {"random": random_trials(studies, seed=seed, fixed=fixed),
             "grid": grid_trials(studies, fixed).withColumn("idx", F.lit(None).cast("int")),
             "qmc": qmc_trials(studies, fixed=fixed).withColumnRenamed("i", "idx")}
    drawn, grid, qmc = [df.select("study_id", F.lit(name).alias("sampler"), "idx", "params")
                        for name, df in parts.items()]
    return drawn.unionByName(grid).unionByName(qmc)


def _param_values(df: DataFrame, *keys: str) -> DataFrame:
    """One row per parameter of the JSON object ``params``: the keys, ``name`` and its value."""
    return df.select(*keys, F.explode(F.try_variant_get(J.parse("params"), "$", "map<string,variant>"))
                     .alias("name", "_val"))


def score_candidates(candidates: DataFrame, outcomes: DataFrame, studies: DataFrame, gamma: float = 0.25,
                     bins: int = 32, space: DataFrame | None = None) -> DataFrame:
    """Add ``score``, the log density ratio of good to bad trials, to candidates (study_id, idx, params and any others).

    Finished trials (COMPLETE, non-NaN final value) of single-objective
    studies are split into the best ``gamma`` share ("good") and the rest.
    Each parameter's density is a smoothed histogram over ``bins`` cells
    (unit interval, log scale for log ranges; one cell per category), so
    candidates meet trials through an equi-join on (study, parameter, cell)
    rather than a pairwise comparison. Studies without such trials score null.
    ``space`` is the result of ``space_params`` for callers that score again and again.
    """
    so = single_objective(studies)
    fin = (outcomes.where(F.col("state") == "COMPLETE").join(so, "study_id")
           .withColumn("_y", F.get("final_values", F.lit(0))).where(~F.isnan("_y")))
    key = F.when(F.col("_min"), F.col("_y")).otherwise(-F.col("_y"))
    ranked = positions(fin.select("study_id", "trial_id", "params", key.alias("_key")), ["study_id"],
                       ["_key", "trial_id"], name="_r").checkpoint()  # read three times below
    n_good = F.least(F.col("_nf"), F.greatest(F.lit(1), F.ceil(F.col("_nf") * gamma)))
    totals = ranked.groupBy("study_id").agg(F.count(F.lit(1)).alias("_nf")).select(
        "study_id", n_good.alias("_ng"), (F.col("_nf") - n_good).alias("_nb"))
    labelled = ranked.join(totals, "study_id").withColumn("_good", F.col("_r") <= F.col("_ng"))
    spec = (space_params(studies) if space is None else space).where(F.col("form").isNotNull()).drop("run_cap")
    obs = (_param_values(labelled, "study_id", "_good")
           .withColumn("_val", J.field(F.col("_val"), "$.value")).join(spec, ["study_id", "name"]))

    def cell(val: Column) -> Column:
        x = F.try_variant_get(val, "$", "double")
        unit = F.when(F.col("log"), F.try_divide(F.log(x) - F.log("lo"), F.log("hi") - F.log("lo"))).otherwise(
            F.try_divide(x - F.col("lo"), F.col("hi") - F.col("lo")))
        unit = F.coalesce(unit, F.lit(0.0))
        num = F.least(F.greatest(F.floor(unit * bins), F.lit(0)), F.lit(bins - 1)).cast("string")
        return F.when(F.col("form").isin("values", "value"), F.to_json(val)).otherwise(
            F.coalesce(num, F.lit("nan")))
    hist = (obs.withColumn("_cell", cell(F.col("_val")))
            .groupBy("study_id", "name", "_cell").agg(F.count_if("_good").alias("_g"), F.count_if(~F.col("_good")).alias("_b")))
    cells = F.when(F.col("form") == "values", F.size("values")).when(F.col("form") == "value", F.lit(1)).otherwise(F.lit(bins))
    cp = (_param_values(candidates, *candidates.columns)
          .join(spec, ["study_id", "name"]).withColumn("_cell", cell(F.col("_val"))))
    scored = (cp.join(hist, ["study_id", "name", "_cell"], "left").join(totals, "study_id", "left")
              .withColumn("_l", (F.coalesce("_g", F.lit(0)) + 1) / (F.col("_ng") + cells))
              .withColumn("_gb", (F.coalesce("_b", F.lit(0)) + 1) / (F.col("_nb") + cells)))
    return scored.groupBy(*candidates.columns).agg(F.sum(F.log("_l") - F.log("_gb")).alias("score"))


def tpe_candidates(outcomes: DataFrame, studies: DataFrame, n_candidates: int = 64, k: int = 5,
                   gamma: float = 0.25, bins: int = 32, seed: int = 7) -> DataFrame:
    """The ``k`` random candidate points per study with the best ``score_candidates``."""
    drawn = random_trials(studies, seed=seed, n=n_candidates)
    scored = score_candidates(drawn, outcomes, studies, gamma, bins).where(F.col("score").isNotNull())
    top = first_rows(scored, ["study_id"], [F.desc("score"), "idx"], k, name="rank")
    return top.select("study_id", F.col("rank").cast("int"), "idx", "params", "score")


def multi_objective_candidates(ranked: DataFrame, trials: DataFrame, studies: DataFrame, n: int = 16,
                               good_share: float = 0.1) -> DataFrame:
    """Rank each study's first ``n`` Halton points by how typical they are of its best trials.

    ``ranked`` holds the front and crowding distance of every finished trial.
    The first ``good_share`` of them by front, greater crowding and trial_id are
    good, the others bad. A point's score is the sum over its parameters of
    ``ln(good density / bad density)``: smoothed shares for choices, Gaussian
    kernels on the parameter's unit scale for ranges. Trials whose value lies
    outside the space don't count. All points of a parameter travel as one list
    and are summed together, so no pair of a trial and a point becomes a row.
    """
    counts = ranked.groupBy("study_id").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    order = positions(ranked, ["study_id"], ["front", -F.col("crowding"), "trial_id"], name="_r")
    # ceil on whole numbers: 0.1 * 30 is a little over 3 in binary
    n_good = F.ceil(F.round(F.col("_n") * good_share, 9))
    labelled = order.join(counts, "study_id").select("study_id", "trial_id", (F.col("_r") <= n_good).alias("_good"))

    spec = space_params(studies.join(counts, "study_id", "left_semi")).where(F.col("form").isNotNull())
    chosen = F.col("form").isin("values", "value")
    choices = F.when(F.col("form") == "values", F.col("values")).otherwise(F.array("value"))
    spec = spec.select("study_id", "name", "lo", "hi", "log", chosen.alias("_chosen"),
                       F.when(chosen, F.array_distinct(F.transform(choices, value_key))).alias("_choices"))

    def unit(x: Column) -> Column:
        plain = (x - F.col("lo")) / (F.col("hi") - F.col("lo"))
        logs = (F.log(x) - F.log("lo")) / (F.log("hi") - F.log("lo"))
        return F.when(F.col("lo") == F.col("hi"), F.lit(0.0)).when(F.col("log"), logs).otherwise(plain)

    halton = qmc_trials(studies.join(counts, "study_id", "left_semi"), n)
    points = (_param_values(halton, "study_id", "i").join(spec, ["study_id", "name"])
              .select("study_id", "name", "i", value_key(F.col("_val")).alias("k"),
                      F.when(~F.col("_chosen"), unit(F.try_variant_get("_val", "$", "double"))).alias("u"))
              .groupBy("study_id", "name").agg(F.sort_array(F.collect_list(F.struct("i", "k", "u"))).alias("_points")))
    spec = spec.join(points, ["study_id", "name"])

    value = J.field(F.col("_val"), "$.value")
    x = F.when(J.is_number(value), F.try_variant_get(value, "$", "double"))
    seen = (_param_values(labelled.join(trials.select("trial_id", "params"), "trial_id"), "study_id", "_good")
            .select("study_id", "_good", "name", value_key(value).alias("_k"), x.alias("_x"))
            .join(spec, ["study_id", "name"])
            .where(F.when(F.col("_chosen"), F.array_contains("_choices", F.col("_k")))
                   .otherwise(F.col("_x").between(F.col("lo"), F.col("hi"))))
            .withColumn("_u", F.when(~F.col("_chosen"), unit(F.col("_x")))))

    def near(j: int) -> Column:
        p = F.get("_points", F.lit(j))
        return F.when(F.col("_chosen"), (p["k"] == F.col("_k")).cast("double")).otherwise(
            F.exp(-50 * F.pow(p["u"] - F.col("_u"), 2)))
    sums = seen.groupBy("study_id", "name").agg(*[
        c for g, good in (("_g", F.col("_good")), ("_b", ~F.col("_good"))) for c in (
            F.count_if(good).alias(f"{g}n"),
            F.array(*[F.coalesce(F.sum(F.when(good, near(j))), F.lit(0.0)) for j in range(n)]).alias(g))])
    extra = F.when(F.col("_chosen"), F.size("_choices")).otherwise(1)

    def density(g: str) -> Column:
        return (1 + F.coalesce(F.get(g, F.col("_j")), F.lit(0.0))) / (F.coalesce(f"{g}n", F.lit(0)) + extra)
    each = (spec.join(sums, ["study_id", "name"], "left")
            .select("*", F.posexplode("_points").alias("_j", "_p"))
            .select("study_id", F.col("_p.i").alias("i"), F.log(density("_g") / density("_b")).alias("_s")))
    scores = each.groupBy("study_id", "i").agg(F.round(F.sum("_s"), 6).alias("score"))
    best_first = Window.partitionBy("study_id").orderBy(F.desc("score"), "i")  # n rows
    return halton.join(scores, ["study_id", "i"]).select(
        "study_id", "i", "params", "score", F.row_number().over(best_first).alias("rank"))


def conditional_trials(studies: DataFrame, space: list[dict], seed: int = 0, default_n: int = 10,
                       n: int | None = None) -> DataFrame:
    """Random trials from one space in which some parameters depend on others.

    Each entry of ``space`` is a parameter's ``name``, its spec as in a search
    space, and optionally ``when``: ``{parent: allowed values}``. A parameter
    exists in a trial if an entry's conditions hold; with several entries the
    first that holds gives its choices or range. Parents stand before the
    entries that name them. Parameters that don't exist are absent.
    """
    specs = {str(i): {k: v for k, v in entry.items() if k not in ("name", "when")} for i, entry in enumerate(space)}
    every = studies.withColumn("search_space", F.lit(json.dumps({"parameters": specs})))
    drawn = random_trials(every, seed=seed, default_n=default_n, n=n).select(
        "study_id", "idx", F.try_variant_get(J.parse("params"), "$", "map<string,variant>").alias("_p"))
    values: dict[str, Column] = {}
    for i, entry in enumerate(space):
        value = F.try_element_at("_p", F.lit(str(i)))
        for parent, allowed in entry.get("when", {}).items():
            if parent not in values:
                raise ValueError(f"{entry['name']} depends on {parent}, which does not stand before it")
            texts = [json.dumps(v, ensure_ascii=False) for v in allowed]
            value = F.when(F.to_json(values[parent]).isin(*texts), value)
        name = entry["name"]
        values[name] = F.coalesce(values[name], value) if name in values else value
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in values.items()])
    there = F.map_from_entries(F.filter(pairs, lambda e: e["value"].isNotNull()))
    return drawn.select("study_id", "idx", F.to_json(there).alias("params"))
