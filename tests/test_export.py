"""Round trips of the export sinks on the customer table, and export argument checks."""

import os
import tempfile

import pytest

from expframe.plans import evals
from expframe.sources import export
from expframe.sources.tables import read_table


def _fresh(label):
    return os.path.join(tempfile.mkdtemp(prefix=f"{label}-"), "out")


def test_arrow_ipc_round_trip(spark, data_dir):
    cust = read_table(spark, os.path.join(data_dir, "sf0.001"), "customer").repartition(3)
    path = _fresh("arrow")
    export.export_result(cust, "arrow", path)
    assert len([f for f in os.listdir(path) if f.endswith(".arrow")]) >= 1
    back = export.read_arrow_ipc(spark, path)
    assert back.schema.simpleString() == cust.schema.simpleString()
    assert back.exceptAll(cust).count() == 0 and cust.exceptAll(back).count() == 0


def test_table_round_trip(spark, data_dir):
    cust = read_table(spark, os.path.join(data_dir, "odd"), "customer")
    path = _fresh("table")
    export.export_result(cust, "table", path)
    back = spark.read.parquet(path)
    assert back.exceptAll(cust).count() == 0 and cust.exceptAll(back).count() == 0


def test_unknown_output_type_writes_nothing(spark, data_dir):
    cust = read_table(spark, os.path.join(data_dir, "sf0.001"), "customer")
    path = _fresh("bad")
    with pytest.raises(ValueError):
        export.export_result(cust, "csv", path)
    assert not os.path.exists(path)


def test_missing_credential_variable_is_an_error(spark, monkeypatch):
    # The variable names and the password are made up for the test; no database is contacted.
    monkeypatch.delenv("EXPFRAME_TEST_USER", raising=False)
    monkeypatch.setenv("EXPFRAME_TEST_PASSWORD", "made-up-for-test")
    with pytest.raises(KeyError):
        export.read_sql(spark, "jdbc:none://nowhere", "select 1", "EXPFRAME_TEST_USER", "EXPFRAME_TEST_PASSWORD")


def test_a_new_export_replaces_the_earlier_one(spark):
    path = _fresh("published")
    long = "Größe 東京 " * 200_000
    first = spark.createDataFrame([(i, None, 0.5) for i in range(50)], "id long, text string, x double").repartition(4)
    second = spark.createDataFrame([(1, long, float("nan")), (2, "", None)], first.schema)
    for rows in (first, second, second.limit(0)):
        export.publish_arrow_ipc(rows, path)
        got = export.read_published_arrow_ipc(spark, path, "id long, text string, x double")
        assert got.exceptAll(rows).count() == 0 and got.count() == rows.count()


def test_sample_results(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = evals.export_sample_results(spark, base)
    same = ["run_id", "sample_id", "model_name", "usage_total_tokens", "completion_cost"]
    priced = evals.price_completions(spark, base).select(same)
    assert got.count() == priced.count() > 0 and got.select(same).exceptAll(priced).isEmpty()
    wide = evals.evals_table(spark, base).selectExpr("run_id", "sample_id", "get(sampled, 0)")
    assert got.select("run_id", "sample_id", "answer").exceptAll(wide).isEmpty()
    assert {r.correct for r in got.collect()} == {True, False, None}
