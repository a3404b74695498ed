"""Hand-built rows with odd cases, checked against values written out by hand."""

import json
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from expframe.functions import json as J
from expframe.functions import ordering
from expframe.operators import calls, catalog, chat, datasets, evallog, latency, leaderboard, trials
from expframe.sources import evallog as evallog_source
from expframe.sources.tables import SCHEMAS

LOG = SCHEMAS["eval_log"]


def _log(spark, rows):
    full = [dict(run_id=r.get("run_id", "r1"), line_no=r["line_no"], spec=r.get("spec"),
                 final_report=r.get("final_report"), event_id=r.get("event_id"), sample_id=r.get("sample_id"),
                 type=r.get("type"), data=r.get("data"), created_at=None) for r in rows]
    return spark.createDataFrame([Row(**x) for x in full], LOG)


def _sampling(line_no, sample_id, prompt, sampled=("ok",), tokens=10, run_id="r1"):
    return dict(run_id=run_id, line_no=line_no, event_id=line_no, sample_id=sample_id, type="sampling",
                data=json.dumps({"prompt": prompt, "sampled": list(sampled), "usage_total_tokens": tokens}))


def test_override_system_prompt_cases(spark):
    # Chat turns made up for the test.
    prompts = {
        "lead": [{"role": "system", "content": "a"}, {"role": "system", "content": "b"},
                 {"role": "user", "content": "q"}, {"role": "system", "content": "late"}],
        "all_system": [{"role": "system", "content": "a"}, {"role": "system", "content": "b"}],
        "empty": [],
        "user_first": [{"role": "user", "content": "q"}],
        "string": "plain text prompt",
    }
    rows = [_sampling(i, name, p) for i, (name, p) in enumerate(prompts.items())]
    log = _log(spark, rows + rows)  # every line twice: copies count once
    runs = spark.createDataFrame([("r1", "demo", "m", "NEW", None, None, None)], SCHEMAS["eval_runs"])
    got = {r.sample_id: [(m.role, m.content) for m in r.new_prompt]
           for r in chat.override_system_prompt(log, runs).collect()}
    assert got == {
        "lead": [("system", "NEW"), ("user", "q"), ("system", "late")],
        "all_system": [("system", "NEW"), ("system", "b")],
        "empty": [("system", "NEW")],
        "user_first": [("system", "NEW"), ("user", "q")],
    }
    meta = spark.createDataFrame([("r1", " demo-meta ", "m", "NEW", None, None, None)], SCHEMAS["eval_runs"])
    assert chat.override_system_prompt(log, meta).count() == 0


def test_run_headers_wraps_non_object_reports(spark):
    rows = [dict(run_id="a", line_no=0, spec='{"eval_name": "x"}'), dict(run_id="a", line_no=9, final_report="0.75"),
            dict(run_id="a", line_no=10, final_report='{"late": 1}'),
            dict(run_id="b", line_no=3, final_report='{"accuracy": 1}'), dict(run_id="c", line_no=1, final_report="{bad")]
    got = {r.run_id: (r.spec, r.final_report) for r in evallog.run_headers(_log(spark, rows)).collect()}
    assert got == {"a": ('{"eval_name": "x"}', '{"final_report": 0.75}'), "b": (None, '{"accuracy": 1}'),
                   "c": (None, '{"final_report": {bad}')}


def test_markdown_and_completion_flags(spark):
    # Chat turns and grader payloads made up for the test.
    rows = [_sampling(1, "s1", [{"role": "user", "content": "hi"}], sampled=("a", "b")),
            dict(line_no=2, event_id=2, sample_id="s1", type="match", data='{"correct": false}'),
            _sampling(3, "s2", "not a list"),
            _sampling(4, "s3", [{"role": None, "content": None}]),
            dict(line_no=5, event_id=5, sample_id="s3", type="metrics", data='{"choice": "Y"}')]
    conv = chat.append_completion(_log(spark, rows))
    md = {r.sample_id: r.markdown for r in chat.render_markdown(conv).collect()}
    assert md == {"s1": "# user\nhi\n\n# assistant\na\nb\n\n", "s2": "", "s3": "# \n\n\n# assistant\nok\n\n"}
    flags = {r.sample_id: [m.correct for m in r.extended] for r in conv.collect()}
    assert flags == {"s1": [None, False], "s2": [], "s3": [None, True]}


def test_chat_template_strips_trailing_space(spark):
    # Chat turns made up for the test.
    rows = [_sampling(1, "s", [{"role": "system", "content": "be brief  \n"}, {"role": "user", "content": "q"},
                               {"role": "assistant", "content": "a"}, {"role": "tool", "content": "t "}])]
    got = chat.render_chat_template(_log(spark, rows)).first().text
    assert got == "[SYS] be brief [/SYS]\n[USER] q [/USER]\na</s>\nt"


def test_prompt_kinds(spark):
    # Prompt payloads made up for the test, including a truncated one.
    prompts = ['"s"', "[1, 2]", "[]", '["a", "b"]', '[{"role": "u"}]', "[1, true]", "[1.5]", '{"a": 1}', "7",
               "null", "[1, ", None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prompts)], "call_id long, prompt string")
    kinds = [r.prompt_kind for r in calls.classify_prompts(df).orderBy("call_id").collect()]
    assert kinds == ["string", "int_list", "int_list", "string_list", "message_list", "invalid", "invalid",
                     "invalid", "invalid", "invalid", "invalid", "invalid"]


def test_route_models(spark):
    runs = spark.createDataFrame([("1", "Calder/x/y"), ("2", "acme/x"), ("3", "plain"), ("4", None)],
                                 "run_id string, model_name string")
    got = {r.run_id: (r.provider, r.routed, r.valid) for r in calls.route_models(runs).collect()}
    assert got == {"1": ("Calder", "Calder/x/y", True), "2": ("acme", "openai-api/acme/x", True),
                   "3": (None, None, False), "4": (None, None, False)}


def test_predict_labels_ties_and_nan(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, [1.0, 3.0, 3.0] + [0.0] * 7), (2, [nan, 2.0] + [0.0] * 8), (3, [nan] * 10),
                                (4, [1.0] * 5)], "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.pred_index, r.pred_name) for r in datasets.predict_labels(df).collect()}
    assert got == {1: (1, "class_1"), 2: (1, "class_1"), 3: (None, None)}


def test_task_status_last_attempt(spark):
    rows = [("r", "a", 1, False), ("r", "a", 2, True), ("r", "b", 1, True), ("r", "b", 2, None),
            ("r", None, 1, False), ("s", "c", 1, True), ("s", "c", 1, True)]
    df = spark.createDataFrame(rows, "run_id string, task string, attempt int, success boolean")
    got = {r.run_id: (r.tasks, r.failed_tasks, r.run_failed) for r in catalog.task_status(df).collect()}
    assert got == {"r": (3, ["b"], True), "s": (1, [], False)}


def test_leaderboard_merge_is_idempotent_and_keeps_positions(spark):
    schema = SCHEMAS["score_summaries"]
    first = spark.createDataFrame([("r1", "t", "m", "ref", {"acc": {"mean": 1.0, "stderr": 0.1}}, None)], schema)
    second = spark.createDataFrame([("r2", "t", "m", "ref", {"acc": {"mean": 2.0, "max": 3.0, "error_rate": 0.0}},
                                     None)], schema)
    board1 = leaderboard.merge_leaderboard(None, first)
    board2 = leaderboard.merge_leaderboard(board1, second)
    board3 = leaderboard.merge_leaderboard(board2, second)
    rows = [(r.pos, r.summary_metric_path) for r in board2.orderBy("pos").collect()]
    assert rows == [(1, "acc.mean"), (2, "acc.max")]
    assert board3.orderBy("pos").collect() == board2.orderBy("pos").collect()


def test_positions_match_row_number_with_a_hot_group(spark):
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
        (F.col("id") % 50).cast("string")).alias("g"), F.xxhash64("id").alias("k"), "id")
    got = ordering.positions(df, ["g"], ["k", "id"], num_partitions=16)
    from pyspark.sql import Window
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4]] + [("b", 10.0)], "g string, x double")
    got = {r.g: (r.n, r.p50, r.p25) for r in
           ordering.exact_percentiles(df, ["g"], "x", {"p50": 0.5, "p25": 0.25}, count_name="n").collect()}
    assert got == {"a": (4, 2.5, 1.75), "b": (1, 10.0, 10.0)}


def test_running_min_max_exclusive_match_windows(spark):
    df = spark.range(0, 2000).select(F.when(F.col("id") % 4 == 0, F.lit("hot")).otherwise(
        (F.col("id") % 30).cast("string")).alias("g"), "id", (F.xxhash64("id") % 1000).alias("v"))
    got = ordering.running_aggregates(df, ["g"], ["id"], {"lo": (F.col("v"), "min"), "hi": (F.col("v"), "max")},
                                      inclusive=False, num_partitions=12)
    from pyspark.sql import Window
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("*", F.min("v").over(w).alias("lo"), F.max("v").over(w).alias("hi"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_failure_streaks_counts_finished_failures_and_resets_on_complete(spark):
    from expframe.operators.trials import failure_streaks
    import datetime as dt
    t0 = dt.datetime(2026, 6, 1)
    # (trial, number, state, run_state, minutes after t0); PRUNED leaves the count alone,
    # a crashed FAIL does not count, COMPLETE resets.
    rows = [(1, 0, "FAIL", "finished", 1), (2, 1, "FAIL", "finished", 2), (3, 2, "COMPLETE", "finished", 3),
            (4, 3, "FAIL", "finished", 4), (5, 4, "PRUNED", "killed", 5), (6, 5, "FAIL", "crashed", 6),
            (7, 6, "FAIL", "finished", 7), (8, 7, "RUNNING", "running", None), (9, 8, "FAIL", "finished", 9),
            (10, 9, "FAIL", "finished", 10)]
    outcomes = spark.createDataFrame(
        [(1, tid, num, st, rs, t0 + dt.timedelta(minutes=m) if m is not None else None)
         for tid, num, st, rs, m in rows],
        "study_id long, trial_id long, number long, state string, run_state string, ended_at timestamp")
    studies = spark.createDataFrame([(1, [("loss", "minimize")])],
                                    "study_id long, objectives array<struct<name:string,goal:string>>")
    got = [(r.study_id, r.trial_id, r.number) for r in failure_streaks(outcomes, studies).collect()]
    assert got == [(1, 9, 8)]


def test_pareto_fronts_and_crowding_three_objectives(spark):
    from expframe.operators.pareto import pareto_rank
    # Made-up trial outcomes: minimize, maximize, minimize.
    vals = {1: [1.0, 5.0, 1.0], 2: [2.0, 4.0, 2.0], 3: [1.0, 5.0, 1.0], 4: [0.5, 1.0, 3.0],
            5: [3.0, 1.0, 3.0], 6: [float("nan"), 1.0, 1.0]}
    outcomes = spark.createDataFrame([(7, t, "COMPLETE", v) for t, v in vals.items()],
                                     "study_id long, trial_id long, state string, final_values array<double>")
    studies = spark.createDataFrame([(7, [("a", "minimize"), ("b", "maximize"), ("c", "minimize")])],
                                    "study_id long, objectives array<struct<name:string,goal:string>>")
    got = {r.trial_id: (r.front, r.crowding) for r in pareto_rank(outcomes, studies).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: 1, 3: 1, 4: 1, 2: 2, 5: 3}
    assert got[5][1] == float("inf") and got[2][1] == float("inf")
    # front 1 = {1, 3, 4}: trial 1 sits between 4 and 3 on a (0.5, 1, 1) and is an end elsewhere
    assert got[4][1] == float("inf") and got[3][1] == float("inf") and got[1][1] == float("inf")


def test_json_text_is_read_strictly(spark):
    texts = {'{"a":1}': True, '{"a":1} xx': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, "": False,
             '{"a":1,"a":2}': True, ' {"a": null} ': True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", J.is_object(J.parse("t")).alias("ok")).collect()} == texts


def test_studies_without_objectives_and_empty_answers(spark):
    studies = spark.createDataFrame([(1, None), (2, [])], "study_id long, objectives array<struct<name string, goal string>>")
    runs = spark.createDataFrame([(10, 1, 0, "r1", "finished", "{}", None, None), (11, 2, 0, "r2", "finished", "{}", None, None)],
                                 "trial_id long, study_id long, number long, run_id string, run_state string, "
                                 "params string, proposed_at timestamp, ended_at timestamp")
    history = spark.createDataFrame([], "run_id string, _step long, metric string, value double, logged_at timestamp")
    assert {r.trial_id: r.state for r in trials.trial_outcomes(history, runs, studies).collect()} == {10: "FAIL", 11: "FAIL"}


def test_large_integers_and_number_notation(spark):
    calls_df = spark.createDataFrame([("[12345678901234567890]",), ("[1.5]",)], "prompt string")
    assert [r.k for r in calls_df.select(calls.prompt_kind(F.col("prompt")).alias("k")).collect()] == ["int_list", "invalid"]
    same = spark.createDataFrame([('{"lr": {"value": 1e-4}}', '{"lr":{"value":0.0001}}')], "a string, b string")
    assert same.where(trials.canonical_params(F.col("a")) == trials.canonical_params(F.col("b"))).count() == 1


def test_reingestion_replaces_a_run_without_valid_lines(spark, tmp_path):
    schema = ("run_id string, line_no long, spec string, final_report string, event_id long, sample_id string, "
              "type string, data string, created_at timestamp")
    good = spark.createDataFrame([("r", 1, None, None, 1, "s", "match", "{}", None)], schema)
    bad = spark.createDataFrame([("r", 1, None, None, 1, "s", "match", "{", None)], schema)
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    for lines, n_clean in ((good, 1), (bad, 0), (good, 1)):
        assert evallog_source.ingest_eval_log(lines, clean, quarantine).count() == n_clean
        assert evallog_source.read_quarantine(spark, quarantine).count() == 1 - n_clean


@pytest.mark.parametrize("part_trials", [3, 4096])
def test_pareto_fronts_do_not_depend_on_the_parts(spark, part_trials):
    from expframe.operators.pareto import pareto_rank
    rng = random.Random(2)
    points = [[float(rng.randint(0, 4)) for _ in range(3)] for _ in range(40)] + [[0.0, 9.0, float("inf")]] * 2
    left, want = dict(enumerate(points)), {}
    while left:
        front = [i for i, p in left.items() if not any(
            q != p and all(a <= b for a, b in zip(q, p, strict=True)) for q in left.values())]
        want |= dict.fromkeys(front, max(want.values(), default=0) + 1)
        left = {i: p for i, p in left.items() if i not in want}
    studies = spark.createDataFrame([(1, [("a", "minimize")] * 3)],
                                    "study_id long, objectives array<struct<name:string,goal:string>>")
    outcomes = spark.createDataFrame([(1, i, "COMPLETE", p) for i, p in enumerate(points)],
                                     "study_id long, trial_id long, state string, final_values array<double>")
    got = pareto_rank(outcomes, studies, part_trials=part_trials).collect()
    assert {r.trial_id: r.front for r in got} == want


def test_rounding_of_the_exact_value(spark):
    rng = random.Random(1)
    values = [0.015625, 2.133135, 0.046875, -0.015625, 1e300, float("nan"), float("inf"), 0.0, 68719476735.12345]
    values += [round(rng.uniform(-9, 9), 6) for _ in range(3000)] + [rng.randint(-10 ** 6, 10 ** 6) / 64 for _ in range(500)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-8, 12) for _ in range(2000)]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", trials.round_binary(F.col("v"), 5).alias("r"))
    wrong = [r for r in got.collect() if r.r != round(r.v, 5) and r.v == r.v]
    assert not wrong


def test_headers_keep_objects_with_repeated_names(spark):
    repeated = '{"a": 1, "a": 2}'
    log = _log(spark, [dict(line_no=1, spec=repeated), dict(line_no=2, final_report=repeated)])
    assert tuple(evallog.run_headers(log).first()) == ("r1", repeated, repeated)
    assert [r.kind for r in evallog_source.classify_lines(log).collect()] == ["spec", "report"]


def test_warm_up_rounds_of_equal_order_go_by_time(spark):
    rounds = spark.createDataFrame([("m", "before", 1, t) for t in (float("nan"), 3.0, 1.0, 2.0)],
                                   "model string, variant string, seq long, time_ms double")
    assert latency.latency_compare(rounds.where("time_ms < 9"), warmup=2).first().mean_before == 3.0
    assert latency.latency_compare(rounds, warmup=2).first().n_before == 2
