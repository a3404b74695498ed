"""Published outputs: rewritten JSON-lines files and per-type event tables."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from expframe.operators import chat, evallog, widetable
from expframe.sources.jsonl import read_records_by_run, write_records_by_run
from expframe.sources.tables import Tables


def test_rewritten_records_round_trip_and_keep_nulls(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    before = t.eval_log.count()
    records = chat.rewrite_records(chat.override_system_prompt(t.eval_log, t.eval_runs)).cache()
    path = os.path.join(tempfile.mkdtemp(prefix="jsonl-"), "out")
    write_records_by_run(records, path)
    back = read_records_by_run(spark, path)
    norm = lambda df: sorted((r.run_id, json.dumps(json.loads(r.data), sort_keys=True)) for r in df.collect())
    assert norm(back) == norm(records.select("run_id", "data"))
    assert {d.name.split("=", 1)[1] for d in os.scandir(path) if d.is_dir()} == \
        {r.run_id for r in records.select("run_id").distinct().collect()}
    # every key of the original payload survives, null values included
    originals = {(r.run_id, r.line_no): json.loads(r.data) for r in evallog.event_rows(t.eval_log)
                 .join(records.select("run_id", "line_no"), ["run_id", "line_no"]).collect()}
    for r in records.collect():
        new = json.loads(r.data)
        old = originals[(r.run_id, r.line_no)]
        assert set(new) == set(old) | {"prompt"}
        assert all(new[k] == old[k] for k in old if k != "prompt")
    assert t.eval_log.count() == before


def test_split_by_type_has_one_table_per_type(spark, data_dir):
    log = Tables(spark, os.path.join(data_dir, "sf0.001")).eval_log
    tables = widetable.split_by_type(log)
    ev = (evallog.event_rows(log).where(F.col("type").isNotNull())
          .withColumn("_v", F.try_parse_json("data")).where(F.schema_of_variant("_v").startswith("OBJECT")))
    counts = {r.type: r["count"] for r in ev.groupBy("type").count().collect()}
    assert set(tables) == set(counts)
    firsts = {r.type: r.m for r in ev.groupBy("type").agg(F.min("event_id").alias("m")).collect()}
    assert list(tables) == sorted(counts, key=lambda k: (firsts[k] is None, firsts[k], k))
    for name, df in tables.items():
        assert df.count() == counts[name]
    assert "sampled" in tables["sampling"].columns and "correct" in tables["match"].columns
