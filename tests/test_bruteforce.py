"""Queries without reference SQL, checked against plain-Python versions on the small and odd tables."""

import itertools
import json
import math
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from expframe.plans import evals, suites, sweeps, training
from expframe.operators import search

FOLDERS = ["sf0.001", "odd"]


def _pd(data_dir, folder, table):
    return pd.read_parquet(os.path.join(data_dir, folder, f"{table}.parquet"))


def _events(data_dir, folder):
    log = _pd(data_dir, folder, "eval_log").drop_duplicates(["run_id", "line_no"])
    log = log[log.spec.isna() & log.final_report.isna() & log.sample_id.notna()]
    out = []
    for r in log.itertuples():
        try:
            d = json.loads(r.data) if r.data is not None else None
        except ValueError:
            continue
        if isinstance(d, dict):
            out.append((r.run_id, r.sample_id, r.line_no, r.type, d))
    return out


def _bleu(cand, refs):
    c_tok = cand.split()
    r_toks = [r.split() for r in refs]
    c = len(c_tok)
    logs, m1 = [], 0
    for n in range(1, 5):
        grams = Counter(tuple(c_tok[i:i + n]) for i in range(c - n + 1))
        best = Counter()
        for rt in r_toks:
            for g, k in Counter(tuple(rt[i:i + n]) for i in range(len(rt) - n + 1)).items():
                best[g] = max(best[g], k)
        m = sum(min(k, best[g]) for g, k in grams.items())
        t = max(c - n + 1, 0)
        if n == 1:
            m1 = m
            if c == 0 or m == 0:
                return 0.0
            logs.append(math.log(m / t))
        else:
            logs.append(math.log((m + 1) / (t + 1)))
    r = min((len(x) for x in r_toks), key=lambda L: (abs(L - c), L))
    bp = 1.0 if c > r else math.exp(1 - r / c)
    return 100 * bp * math.exp(sum(logs) / 4)


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_bleu(spark, data_dir, folder):
    first = {}
    for run, sample, line, typ, d in _events(data_dir, folder):
        ok = (typ == "metrics" and "sacrebleu_sentence_score" in d and isinstance(d.get("sampled"), str)
              and isinstance(d.get("expected"), list) and d["expected"]
              and all(isinstance(x, str) for x in d["expected"]))
        if ok and ((run, sample) not in first or line < first[(run, sample)][0]):
            first[(run, sample)] = (line, d)
    want = {k: _bleu(d["sampled"], d["expected"]) for k, (_, d) in first.items()}
    got = {(r.run_id, r.sample_id): r.bleu for r in evals.score_bleu(spark, os.path.join(data_dir, folder)).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9) for k in want)


def _primes(k):
    out, n = [], 2
    while len(out) < k:
        if all(n % p for p in out):
            out.append(n)
        n += 1
    return out


def _radical_inverse(i, b):
    f, u = 1.0, 0.0
    while i > 0:
        f /= b
        u += f * (i % b)
        i //= b
    return u


def _qmc_value(spec, u):
    if isinstance(spec.get("values"), list) and spec["values"]:
        return spec["values"][int(math.floor(u * len(spec["values"])))]
    if "value" in spec:
        return spec["value"]
    lo, hi, step, log = spec["min"], spec["max"], spec.get("step"), spec.get("log", False)
    if isinstance(lo, float):
        x = math.exp(math.log(lo) + u * (math.log(hi) - math.log(lo))) if log else lo + u * (hi - lo)
        if step:
            x = lo + math.floor((x - lo) / step + 0.5) * step
        return x
    if log:
        return int(math.floor(math.exp(math.log(lo) + u * (math.log(hi) - math.log(lo))) + 0.5))
    s = step or 1
    return lo + int(math.floor(u * (math.floor((hi - lo) / s) + 1))) * s


def _same_json(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same_json(a[k], b[k]) for k in a)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("folder", FOLDERS)
def test_qmc_trials(spark, data_dir, folder):
    studies = _pd(data_dir, folder, "studies")
    want = {}
    for s in studies.itertuples():
        try:
            params = json.loads(s.search_space)["parameters"]
        except (TypeError, ValueError, KeyError):
            continue
        names = sorted(params)
        bases = _primes(len(names))
        for i in range(1, 17):
            want[(s.study_id, i)] = {n: _qmc_value(params[n], _radical_inverse(i, b)) for n, b in zip(names, bases)}
    got = {(r.study_id, r.i): json.loads(r.params)
           for r in sweeps.qmc_trials(spark, os.path.join(data_dir, folder)).collect()}
    assert got.keys() == want.keys()
    assert all(_same_json(got[k], want[k]) for k in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_grid_trials(spark, data_dir, folder):
    want = Counter()
    for s in _pd(data_dir, folder, "studies").itertuples():
        try:
            params = json.loads(s.search_space)["parameters"]
        except (TypeError, ValueError, KeyError):
            continue
        choices = []
        for name in sorted(params):
            spec = params[name]
            if isinstance(spec.get("values"), list) and spec["values"]:
                choices.append(spec["values"])
            elif "value" in spec:
                choices.append([spec["value"]])
            elif isinstance(spec.get("min"), int) and not isinstance(spec.get("min"), bool):
                step = spec.get("step") or 1
                choices.append(list(range(spec["min"], spec["max"] + 1, step)))
            else:
                choices = None
                break
        if choices is None:
            continue
        for combo in itertools.product(*choices):
            want[(s.study_id, json.dumps(dict(zip(sorted(params), combo)), sort_keys=True))] += 1
    got = Counter((r.study_id, json.dumps(json.loads(r.params), sort_keys=True))
                  for r in sweeps.grid_trials(spark, os.path.join(data_dir, folder)).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_random_trials_follow_the_space(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    a = {(r.study_id, r.idx): json.loads(r.params) for r in search.random_trials(
        spark.read.parquet(os.path.join(base, "studies.parquet")), seed=1).collect()}
    b = {(r.study_id, r.idx): json.loads(r.params) for r in search.random_trials(
        spark.read.parquet(os.path.join(base, "studies.parquet")).repartition(3), seed=1).collect()}
    c = {(r.study_id, r.idx): json.loads(r.params) for r in search.random_trials(
        spark.read.parquet(os.path.join(base, "studies.parquet")), seed=2).collect()}
    assert a == b and a != c
    for s in _pd(data_dir, folder, "studies").itertuples():
        try:
            params = json.loads(s.search_space)["parameters"]
        except (TypeError, ValueError, KeyError):
            continue
        n = int(s.run_cap) if not pd.isna(s.run_cap) else 10
        rows = [a[(s.study_id, i)] for i in range(1, n + 1)]
        for row in rows:
            assert set(row) == set(params)
            for name, v in row.items():
                spec = params[name]
                if isinstance(spec.get("values"), list) and spec["values"]:
                    assert v in spec["values"]
                elif "value" in spec:
                    assert v == spec["value"]
                else:
                    assert spec["min"] - 1e-9 <= v <= spec["max"] + 1e-9
                    if isinstance(spec["min"], int):
                        assert float(v).is_integer()


@pytest.mark.parametrize("folder", FOLDERS)
def test_encode_text(spark, data_dir, folder):
    docs = _pd(data_dir, folder, "documents")
    counts = Counter(t for text in docs.text if text for t in text.split())
    vocab = {t: i + 2 for i, (t, _) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:29998])}
    got = {r.doc_id: (list(r.input_ids), list(r.attention_mask))
           for r in training.encode_text(spark, os.path.join(data_dir, folder)).collect()}
    for d in docs.itertuples():
        toks = d.text.split()[:128] if d.text else []
        ids = [vocab.get(t, 1) for t in toks]
        assert got[d.doc_id] == (ids + [0] * (128 - len(ids)), [1] * len(ids) + [0] * (128 - len(ids)))


def _halving_brute(steps, trials, groups_of, rung_steps_of, eta=3):
    number = dict(zip(trials.trial_id, trials.number))
    out = {}
    for g, tids in groups_of.items():
        vals = steps[steps.trial_id.isin(tids)]
        alive = set(tids)
        minimize = bool(vals._min.iloc[0]) if len(vals) else True
        for tid in tids:
            out[tid] = (None, None)
        for k, step in enumerate(rung_steps_of(g)):
            at = vals[(vals.step == step) & vals.trial_id.isin(alive)]
            if at.empty:
                break
            def key(r):
                v = r.value
                nan = v != v
                return (nan, (v if minimize else -v) if not nan else 0,
                        number[r.trial_id] is None or pd.isna(number[r.trial_id]),
                        number[r.trial_id] if not pd.isna(number[r.trial_id]) else 0, r.trial_id)
            ranked = sorted(at.itertuples(), key=key)
            keep = max(1, len(ranked) // eta)
            for i, r in enumerate(ranked):
                out[r.trial_id] = (step if i >= keep else out[r.trial_id][0], k)
            alive = {r.trial_id for r in ranked[:keep]}
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_prune_halving(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    from expframe.operators.trials import metric_history_steps, single_objective
    from expframe.sources.tables import Tables
    t = Tables(spark, base)
    steps = metric_history_steps(t.metric_history, t.trials, t.studies).join(single_objective(t.studies), "study_id")
    sp = steps.toPandas()
    trials = _pd(data_dir, folder, "trials")
    groups = {}
    for sid, tid in sp[["study_id", "trial_id"]].drop_duplicates().itertuples(index=False):
        groups.setdefault(sid, []).append(tid)
    max_step = sp.step.max()
    rungs = [3 ** j - 1 for j in range(0, 20) if 3 ** j - 1 <= max_step]
    want = _halving_brute(sp, trials, groups, lambda g: rungs)
    got = {r.trial_id: (r.pruned_at_step, r.last_rung) for r in sweeps.prune_halving(spark, base).collect()}
    assert got == want


def _dominates(a, b):
    return all(x <= y for x, y in zip(a, b)) and any(x < y for x, y in zip(a, b))


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_pareto_rank(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    from expframe.operators.trials import trial_outcomes
    from expframe.sources.tables import Tables
    t = Tables(spark, base)
    out = trial_outcomes(t.metric_history, t.trials, t.studies).where("state = 'COMPLETE'").toPandas()
    studies = {r.study_id: [o["goal"] == "minimize" for o in r.objectives]
               for r in _pd(data_dir, folder, "studies").itertuples() if r.objectives is not None and len(r.objectives) >= 2}
    want = {}
    for sid, mins in studies.items():
        cand = {r.trial_id: list(r.final_values) for r in out[out.study_id == sid].itertuples()
                if all(v == v for v in r.final_values)}
        f = {k: [v if m else -v for v, m in zip(vals, mins)] for k, vals in cand.items()}
        remaining, front = set(f), 0
        while remaining:
            front += 1
            layer = {k for k in remaining if not any(_dominates(f[j], f[k]) for j in remaining if j != k)}
            for k in layer:
                want[k] = front
            remaining -= layer
    rows = sweeps.pareto_rank(spark, base).collect()
    assert {r.trial_id: r.front for r in rows} == want
    crowd_want = {}
    for sid, mins in studies.items():
        members = {}
        for r in out[out.study_id == sid].itertuples():
            if r.trial_id in want:
                members.setdefault(want[r.trial_id], []).append((r.trial_id, list(r.final_values)))
        for front, items in members.items():
            dist = {tid: 0.0 for tid, _ in items}
            for j in range(len(mins)):
                order = sorted(items, key=lambda it: (it[1][j], it[0]))
                lo, hi = order[0][1][j], order[-1][1][j]
                for pos, (tid, vals) in enumerate(order):
                    if pos == 0 or pos == len(order) - 1:
                        dist[tid] += math.inf
                    elif hi != lo:
                        dist[tid] += (order[pos + 1][1][j] - order[pos - 1][1][j]) / (hi - lo)
            crowd_want.update(dist)
    for r in rows:
        w = crowd_want[r.trial_id]
        assert (math.isinf(w) and math.isinf(r.crowding)) or math.isclose(r.crowding, w, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sampling_and_sharding_properties(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    emb = _pd(data_dir, folder, "embeddings")
    shards = training.shard_batches(spark, base).toPandas()
    assert sorted(shards.vec_id) == sorted(emb.vec_id)
    assert sorted(shards.position) == list(range(len(emb)))
    per_rank = shards.groupby("rank").size()
    assert per_rank.max() - per_rank.min() <= 1
    assert shards.groupby(["rank", "batch"]).size().max() <= 32
    hold = training.holdout_split(spark, base).toPandas().sort_values("vec_id")
    m = min(1200, len(emb))
    assert list(hold.vec_id) == sorted(emb.vec_id)[:m]
    assert (hold.part == "train").sum() == int(m * (1 - 0.33))
    assert list(hold.part[: int(m * (1 - 0.33))]) == ["train"] * int(m * (1 - 0.33))
    take = training.shuffle_take(spark, base).toPandas()
    train = training.read_split(spark, base).toPandas()
    assert len(take) == min(4000, len(train)) and set(take.doc_id) <= set(train.doc_id)
    again = training.shuffle_take(spark, base).toPandas()
    assert sorted(again.doc_id) == sorted(take.doc_id)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_queries_stay_within_bounds(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    log = _pd(data_dir, folder, "eval_log")
    exact = log[log.sample_id.notna()].groupby("run_id").sample_id.nunique()
    for r in evals.distinct_samples_approx(spark, base).collect():
        e = exact[r.run_id]
        assert abs(r.approx_samples - e) <= max(0.05 * e, 2)
    priced = evals.price_completions(spark, base).where("usage_total_tokens is not null").toPandas()
    for r in evals.token_quantiles_approx(spark, base).collect():
        vals = sorted(priced[priced.model_name.isna() if r.model_name is None
                             else priced.model_name == r.model_name].usage_total_tokens)
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    approx = sweeps.prune_median_approx(spark, base).toPandas()
    steps = sweeps.metric_history_steps(spark, base).toPandas()
    for (sid, step), grp in approx.groupby(["study_id", "step"]):
        b = grp.baseline.iloc[0]
        vals = sorted(v for v in steps[(steps.study_id == sid) & (steps.step == step)].value if v == v)
        if len(vals) < 5:
            assert pd.isna(b)
        else:
            ranks = [i + 1 for i, x in enumerate(vals) if x == b]
            assert ranks and min(abs(k - 0.5 * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_prune_hyperband(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    from expframe.operators.trials import metric_history_steps, single_objective
    from expframe.sources.tables import Tables
    t = Tables(spark, base)
    sp = metric_history_steps(t.metric_history, t.trials, t.studies).join(
        single_objective(t.studies), "study_id").toPandas()
    trials = _pd(data_dir, folder, "trials")
    number = dict(zip(trials.trial_id, trials.number))
    n_brackets = int(math.floor(math.log(60, 3) + 1e-9)) + 1
    groups, unbracketed = {}, []
    for sid, tid in sp[["study_id", "trial_id"]].drop_duplicates().itertuples(index=False):
        if pd.isna(number[tid]):
            unbracketed.append(tid)  # no number, no bracket: never a contender
            continue
        b = int(number[tid] % n_brackets)
        groups.setdefault((sid, b), []).append(tid)
    max_step = sp.step.max()
    rungs = lambda g: [3 ** (g[1] + k) - 1 for k in range(0, 20) if 3 ** (g[1] + k) - 1 <= max_step]
    want = _halving_brute(sp, trials, groups, rungs)
    want.update({tid: (None, None) for tid in unbracketed})
    got = {r.trial_id: (r.pruned_at_step, r.last_rung) for r in sweeps.prune_hyperband(spark, base).collect()}
    assert got == want
