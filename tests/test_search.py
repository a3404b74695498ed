"""Trial generators with held and conditional parameters, candidates from Pareto fronts, adaptive search."""

import json
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from expframe.operators import pareto, search, trials
from expframe.plans import sweeps
from expframe.sources.tables import Tables

SPACE = {"lr": {"min": 0.001, "max": 1.0, "log": True}, "depth": {"min": 1, "max": 4},
         "act": {"values": ["relu", "gelu", 2, 2.0]}, "norm": {"value": "layer"}}
STUDY = ("study_id long, study_name string, objectives array<struct<name string, goal string>>, search_space string, "
         "pruner string, sampler string, run_cap int, created_at timestamp")


def _studies(spark, *rows):
    """Studies from (id, objectives, search space, run cap)."""
    return spark.createDataFrame([(i, None, goals, space, None, None, cap, None) for i, goals, space, cap in rows], STUDY)


def _params(df, *keys):
    return Counter((*[r[k] for k in keys], json.dumps(json.loads(r.params), sort_keys=True)) for r in df.collect())


def test_held_parameters_equal_trials_of_the_reduced_space(spark):
    held = {"depth": 7, "lr": 0.5, "unknown": 1}
    rest = {k: v for k, v in SPACE.items() if k not in held}
    whole = _studies(spark, (1, None, json.dumps({"parameters": SPACE}), 3))
    less = _studies(spark, (1, None, json.dumps({"parameters": rest}), 3))
    got = search.fixed_param_trials(whole, held)
    for name, key, want in (("random", "idx", search.random_trials(less)), ("grid", None, search.grid_trials(less)),
                            ("qmc", "i", search.qmc_trials(less))):
        want = Counter((r[key] if key else None, json.dumps(json.loads(r.params) | {"depth": 7, "lr": 0.5}, sort_keys=True))
                       for r in want.collect())
        assert _params(got.where(F.col("sampler") == name), "idx") == want
    assert sum(_params(got.where("sampler = 'grid'")).values()) == 4


def test_trials_of_several_seeds_are_drawn_at_once(spark):
    space = json.dumps({"parameters": SPACE})
    studies = _studies(spark, (1, None, space, 3), (2, None, space, 2))
    both = search.random_trials(studies.withColumn("draw", F.explode(F.array(F.lit(5), F.lit(6)))), seed="draw")
    want = [(seed, *r) for seed in (5, 6) for r in search.random_trials(studies, seed=seed).collect()]
    assert sorted((r.draw, r.study_id, r.idx, r.params) for r in both.collect()) == sorted(want)


def test_grid_of_a_wholly_held_space_is_one_point(spark):
    studies = _studies(spark, (1, None, '{"parameters": {"lr": {"min": 0.1, "max": 0.2}}}', 2))
    counts = {r.sampler: r["count"] for r in search.fixed_param_trials(studies, {"lr": 0.1}).groupBy("sampler").count().collect()}
    assert counts == {"random": 2, "grid": 1, "qmc": 16}


def test_conditional_parameters_exist_only_under_their_parent(spark):
    studies = _studies(spark, (1, None, None, 400), (2, None, None, 0), (3, None, None, None))
    rows = search.conditional_trials(studies, sweeps.DATABASE_SPACE, seed=5).collect()
    assert Counter(r.study_id for r in rows) == {1: 400, 3: 10}
    sizes = {"small": set(), "medium": set(), "large": set()}
    for p in (json.loads(r.params) for r in rows):
        small = p["database-123"] != "medium"
        assert set(p) == {"database-123", "param1", "batch_size"} | ({"randomize"} if small else set())
        assert (16 if small else 64) <= p["batch_size"] <= (64 if small else 256) and 0 <= p["param1"] <= 10
        sizes[p["database-123"]].add(p["batch_size"])
    assert all(len(s) > 20 for s in sizes.values())
    again = search.conditional_trials(studies.repartition(3), sweeps.DATABASE_SPACE, seed=5)
    assert sorted(again.collect()) == sorted(rows)
    assert sorted(search.conditional_trials(studies, sweeps.DATABASE_SPACE, seed=6).collect()) != sorted(rows)


def test_conditional_parent_must_stand_first(spark):
    with pytest.raises(ValueError):
        search.conditional_trials(_studies(spark, (1, None, None, 1)), [{"name": "a", "value": 1, "when": {"b": [1]}}])


def _score(spec, value, seen):
    """Density of a value among the seen ones, by the definition."""
    if "values" in spec or "value" in spec:
        choices = spec.get("values") or [spec["value"]]
        seen = [v for v in seen if any(v == c for c in choices)]
        distinct = [c for i, c in enumerate(choices) if c not in choices[:i]]
        return (1 + sum(v == value for v in seen)) / (len(seen) + len(distinct))
    lo, hi = spec["min"], spec["max"]
    seen = [v for v in seen if isinstance(v, (int, float)) and lo <= v <= hi]

    def unit(v):
        if lo == hi:
            return 0.0
        return math.log(v / lo) / math.log(hi / lo) if spec.get("log") else (v - lo) / (hi - lo)
    return (1 + sum(math.exp(-50 * (unit(v) - unit(value)) ** 2) for v in seen)) / (len(seen) + 1)


def test_multi_objective_candidates_match_the_definition(spark):
    goals = [("loss", "minimize"), ("acc", "maximize")]
    space = json.dumps({"parameters": SPACE})
    studies = _studies(spark, (1, goals, space, None), (2, goals, space, None))
    values = [{"lr": 0.001 * 1.3 ** i, "depth": i % 6, "act": ["relu", 2, "tanh"][i % 3], "norm": "layer"} for i in range(30)]
    values[4] = {"lr": "text"}
    table = spark.createDataFrame([(i, json.dumps({k: {"value": v} for k, v in p.items()})) for i, p in enumerate(values)]
                                  + [(99, None)], "trial_id long, params string")
    ranked = spark.createDataFrame([(1, i, 1 + i % 7, math.inf if i % 5 == 0 else float(i % 4)) for i in range(30)]
                                   + [(2, 99, 1, math.inf)], "study_id long, trial_id long, front int, crowding double")
    order = sorted(range(30), key=lambda i: (1 + i % 7, -(math.inf if i % 5 == 0 else i % 4), i))
    good, bad = [values[i] for i in order[:3]], [values[i] for i in order[3:]]
    got = search.multi_objective_candidates(ranked, table, studies).orderBy("i").collect()
    assert [r.study_id for r in got] == [1] * 16
    for r in got:
        want = sum(math.log(_score(spec, json.loads(r.params)[k], [v[k] for v in good if k in v])
                            / _score(spec, json.loads(r.params)[k], [v[k] for v in bad if k in v]))
                   for k, spec in SPACE.items())
        assert r.score == pytest.approx(want, abs=2e-6)
    assert [r.i for r in sorted(got, key=lambda r: r["rank"])] == [r.i for r in sorted(got, key=lambda r: (-r.score, r.i))]


def test_multi_objective_candidates_on_the_tables(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    ranked = pareto.pareto_rank(trials.trial_outcomes(t.metric_history, t.trials, t.studies), t.studies)
    counts = {r.study_id: r["count"] for r in ranked.groupBy("study_id").count().collect()}
    out = search.multi_objective_candidates(ranked, t.trials, t.studies).collect()
    assert out and {r.study_id for r in out} <= {k for k, n in counts.items() if n > 1}


OUTCOMES = ("study_id long, trial_id long, number long, state string, final_values array<double>, n_values long, "
            "run_state string, ended_at timestamp, params string")
STEPS = "study_id long, trial_id long, metric string, step long, value double"
