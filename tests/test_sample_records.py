"""The merge of all event types against a plain Python version, on the given log and on made-up events."""

import itertools
import json
import math
import os
from collections import defaultdict

import pytest

from expframe.operators import records
from expframe.plans import evals
from expframe.sources.tables import SCHEMAS, Tables


def _plain_records(lines):
    """All records as (run, sample, lines, fields), with the rules applied one by one."""
    events, order, owners = {}, defaultdict(list), {}
    for r in sorted({(r.run_id, r.line_no): r for r in lines}.values(), key=lambda r: r.line_no):
        try:
            data = json.loads(r.data) if r.spec is None and r.final_report is None and r.data else None
        except ValueError:
            continue
        if isinstance(data, dict) and r.sample_id is not None and r.type is not None:
            flat = {}

            def walk(value, name, flat=flat):
                if isinstance(value, dict):
                    for k, v in value.items():
                        walk(v, f"{name}.{k}" if name else k)
                else:
                    flat[name] = value
            walk(data, "")
            events.setdefault((r.run_id, r.sample_id), defaultdict(list))[r.type].append((r.line_no, flat))
            if r.type not in order[r.run_id]:
                order[r.run_id].append(r.type)
    prefixes = ["", "modelgraded_", "meta_modelgraded_"]
    for (run, _), by_type in events.items():
        for kind, found in by_type.items():
            for call, (_, flat) in enumerate(found):
                for name in {p + n for p in {"", prefixes[call] if kind == "sampling" and call < 3 else ""} for n in flat}:
                    owners[run, name] = min(kind, owners.get((run, name), kind), key=order[run].index)
    for (run, sample), by_type in events.items():
        if set(by_type) != set(order[run]):
            continue
        choices = [[(kind, *line) for line in (found[:1] if kind == "sampling" else found)]
                   for kind, found in by_type.items()]
        for combined in itertools.product(*choices):
            parts = [("", *part) for part in combined]
            parts += [(p, "sampling", *line) for p, line in zip(prefixes[1:], by_type.get("sampling", [])[1:3])]
            fields = {p + n: v for p, kind, _, flat in parts for n, v in flat.items()
                      if owners[run, p + n] == kind and v is not None and not (isinstance(v, float) and math.isnan(v))}
            yield run, sample, ",".join(map(str, sorted(line for _, line, _ in combined))), fields


def _compare(got, lines):
    found = {(r.run_id, r.sample_id, r.lines): json.loads(r.fields) for r in got}
    expected = {record[:3]: record[3] for record in _plain_records(lines)}
    assert len(found) == len(got) and found == expected
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_log(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = evals.sample_records(spark, base)
    assert _compare(got.collect(), Tables(spark, base).eval_log.collect())
    shared = got.select("run_id", "sample_id", "markdown").distinct()
    assert shared.exceptAll(evals.render_markdown(spark, base)).isEmpty()
    wide = evals.evals_table(spark, base)
    graders = ["run_id", "sample_id", "modelgraded_markdown", "meta_modelgraded_markdown"]
    assert got.where("markdown is not null").select(graders).distinct().exceptAll(wide.select(graders)).isEmpty()


def test_types_and_fields_of_their_own(spark):
    # Made-up events: types of its own per run, clashing and repeated names, NaN, and a late first line.
    events = [("a", 1, "s", "cost", '{"usd": {"in": 1.5, "out": null}, "note": "x"}'),
              ("a", 2, "s", "sampling", '{"prompt": "p", "sampled": ["q"], "note": "lost"}'),
              ("a", 3, "s", "cost", '{"usd": {"in": NaN}, "a\\"b": [1, null, {"c": 2}]}'),
              ("a", 4, "s", "sampling", '{"prompt": [{"role": "user", "content": "g"}], "sampled": ["Y"], "note": 1}'),
              ("a", 5, "t", "sampling", '{"prompt": "no cost line"}'), ("a", 6, "t", "cost", "[1]"),
              ("a", 7, "t", "cost", '{"cut": '), ("b", 1, "s", "check", '{"ok": true, "ok": false}'),
              ("b", 2, "s", "empty", "{}"), ("b", 3, None, "check", '{"ok": true}'), ("b", 4, "s", None, "{}")]
    rows = [(run, line, None, None, line, sample, kind, data, None) for run, line, sample, kind, data in events]
    log = spark.createDataFrame(rows, SCHEMAS["eval_log"])
    got = records.sample_records(log.union(log)).orderBy("run_id", "lines").collect()
    found = _compare(got, log.collect())
    assert found["a", "s", "2,3"] == {"prompt": "p", "sampled": ["q"], 'a"b': [1, None, {"c": 2}],
                                      "modelgraded_prompt": [{"role": "user", "content": "g"}],
                                      "modelgraded_sampled": ["Y"], "modelgraded_note": 1}
    assert found["b", "s", "1,2"] == {"ok": False}
    assert got[0].modelgraded_markdown == "# user\ng\n\n# assistant\nY\n\n" and got[0].meta_modelgraded_markdown is None
    assert records.sample_records(log.limit(0)).count() == 0
