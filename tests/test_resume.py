"""A batch of model calls that is broken off asks for no answer twice."""

from collections import Counter

import pytest

from expframe.operators.resume import answered_events, resume_completions
from expframe.sources.tables import SCHEMAS


def test_no_answer_is_paid_twice(spark, tmp_path):
    # Made-up requests: answered, answered late, failed, never valid, and valid only in an early attempt.
    ok, calls = '{"choices": [{"text": "%s"}, {"message": {"content": "b"}}]}', []
    rows = [(1, 1, 1, ok % "old"), (2, 1, 2, ok % "new"), (3, 1, 3, None), (4, 2, 1, "[1]"), (5, 3, 1, None)]
    calls = [(call, request, "r", "m", '"p"', None, attempt, response, None, None) for call, request, attempt, response in rows]
    calls += [(6, 4, "r", None, '{"no": "prompt"}', None, 1, None, None, None), (7, 5, "r", "m", '"p"', None, 1, None, None, None),
              (8, 5, "r", "m", "[1, \"mixed\"]", None, 2, None, None, None)]
    calls += [(100 + i, 100 + i, "r", None, f'"{i}"', None, 1, None, None, None) for i in range(60)]
    table = spark.createDataFrame(calls, SCHEMAS["completion_calls"])
    asked, broken = tmp_path / "asked", tmp_path / "broken"
    broken.touch()

    def answer(model, prompt):
        if broken.exists() and prompt.endswith('7"'):
            raise TimeoutError("no answer")
        with asked.open("a") as file:
            file.write(f"{prompt}\n")
        return [f"{model}:{prompt}"]

    ledger = str(tmp_path / "ledger")
    for _ in range(2):
        with pytest.raises(RuntimeError, match="no answer"):
            resume_completions(table, answer, ledger, slice_requests=25)
    broken.unlink()
    got = {r.request_id: (r.status, r.completions) for r in resume_completions(table, answer, ledger, 25).collect()}
    again = {r.request_id: (r.status, r.completions) for r in resume_completions(table, answer, ledger).collect()}
    assert got == again and len(got) == 65
    assert got[1] == ("kept", ["new", "b"]) and got[2] == ("called", ['m:"p"']) and got[3] == ("called", ['m:"p"'])
    assert got[4] == got[5] == ("rejected", []) and got[107] == ("called", ['None:"7"'])
    assert Counter(asked.read_text().splitlines()) == Counter([f'"{i}"' for i in range(60)] + ['"p"'] * 2)
    assert answered_events(table, ledger).count() == 62
