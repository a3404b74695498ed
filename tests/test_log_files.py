"""Loading of raw JSON-lines logs: every line keeps its place in the file, however the file is cut."""

import json

from expframe.sources.logfiles import read_log_files


def _write(path, lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_positions_do_not_depend_on_the_splits(spark, tmp_path):
    # Made-up log lines of very different lengths.
    for run, n in (("run a+b é", 300), ("short", 1)):
        _write(tmp_path / f"{run}.jsonl", [json.dumps({"event_id": i, "type": "t", "data": {"text": "ö" * (i * 37 % 501)}},
                                                      ensure_ascii=i % 2 == 0) for i in range(n)])
    got = {}
    for size in ("134217728", "20000", "3333"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            rows = read_log_files(spark, str(tmp_path)).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        got[size] = sorted((r.run_id, r.position, r.event_id, r.data) for r in rows)
        assert [(r[0], r[1] - 1) for r in got[size]] == [(r[0], r[2]) for r in got[size]]
        assert {r[0] for r in got[size]} == {"run a+b é", "short"} and len(got[size]) == 301
    assert got["134217728"] == got["20000"] == got["3333"]


def test_broken_and_odd_lines(spark, tmp_path):
    _write(tmp_path / "r.jsonl", ['{"spec": {"a": 1}, "created_at": "2026-05-01T10:00:00.123456Z"}', '{"data": {"cut": ', "",
                                  '{"final_report": "text", "type": null, "event_id": true}', "[1]", '{"data": {"x": NaN}}',
                                  '{"event_id": 1, "event_id": 2, "data": null, "sample_id": 5}\r', "{}"])
    rows = read_log_files(spark, str(tmp_path)).orderBy("position").collect()
    assert [r.valid for r in rows] == [True, False, False, True, False, True, True, True]
    assert rows[0].spec == '{"a": 1}' and rows[0].created_at.microsecond == 123456
    assert rows[3].final_report == '"text"' and rows[3].event_id is None
    assert rows[5].data == '{"x": NaN}' and rows[6].event_id == 2 and rows[6].sample_id is None
