"""Run reports and the evaluation of benchmark suites on small hand-made tables."""

import json

from expframe.operators import reports, suites

LOG = ("run_id string, line_no long, spec string, final_report string, event_id long, sample_id string, type string, "
       "data string, created_at timestamp")
TOTALS = "run_id string, samples long, tokens_generated long, total_completion_cost double"


def test_report_fields_win_over_totals(spark):
    texts = {"plain": '{"accuracy": 0.5, "nested": {"a": [1, null]}, "none": null}',
             "clash": '{"tokens_generated": "many", "Tokens_generated": 1}', "twice": '{"a": 1, "b": 2, "a": {"c": 3}}',
             "number": "0.25", "broken": '{"a": 1', "tail": '{"a": 1} x', "quotes": "{'a': 1}", "empty": "{}"}
    log = spark.createDataFrame([(k, 3, None, v, None, None, None, None, None) for k, v in texts.items()]
                                + [("plain", 9, None, '{"late": 1}', None, None, None, None, None)], LOG)
    totals = spark.createDataFrame([("plain", 2, 7, 0.5), ("silent", 1, 3, 0.0), ("clash", 1, 4, 1.0)], TOTALS)
    got = {r.run_id: json.loads(r.report) for r in reports.eval_run_report(log, totals).collect()}
    none = {"tokens_generated": 0, "total_completion_cost": 0}
    assert got == {
        "plain": {"tokens_generated": 7, "total_completion_cost": 0.5, "accuracy": 0.5, "nested": {"a": [1, None]}, "none": None},
        "silent": {"tokens_generated": 3, "total_completion_cost": 0},
        "clash": {"tokens_generated": "many", "Tokens_generated": 1, "total_completion_cost": 1},
        "twice": none | {"a": {"c": 3}, "b": 2}, "number": none | {"final_report": 0.25},
        "broken": none | {"final_report": '{"a": 1'}, "tail": none | {"final_report": '{"a": 1} x'},
        "quotes": none | {"final_report": "{'a': 1}"}, "empty": none}


def test_suite_runs_take_their_limit_from_each_task(spark):
    runs = spark.createDataFrame([("a", "northwind/m", ["t", "u", "t", None, "none"], 2), ("b", "local/m", ["t"], 0),
                                  ("c", "m", ["t"], None), ("d", "x/m", None, None)],
                                 "run_id string, model string, tasks array<string>, sample_limit long")
    rows = [("t", 5, "s5", "say b", "b"), ("t", 1, "s1", "say a", " A "), ("t", 9, "s9", None, "c"),
            ("u", 2, "s1", "word", None)]
    samples = spark.createDataFrame(rows + rows[:1], "task string, pos long, sample_id string, input string, target string")
    taken = suites.limited_samples(suites.suite_tasks(runs), samples)
    out = suites.answer_samples(taken, lambda model, text: text and text.rsplit(" ", 1)[-1])
    assert {(r.run_id, r.task, r.pos): (r.model, r.answer, r.correct) for r in out.collect()} == {
        ("a", "t", 1): ("northwind/m", "a", False), ("a", "t", 5): ("northwind/m", "b", True),
        ("a", "u", 2): ("northwind/m", "word", None), ("b", "t", 1): ("openai-api/local/m", "a", False),
        ("b", "t", 5): ("openai-api/local/m", "b", True), ("b", "t", 9): ("openai-api/local/m", None, False)}
    assert out.count() == 6
    accuracy = {(r.run_id, r.task): (r.samples, r.accuracy) for r in suites.task_accuracy(out).collect()}
    assert accuracy == {("a", "t"): (2, 0.5), ("a", "u"): (1, None), ("b", "t"): (3, 1 / 3)}
