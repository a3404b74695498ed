"""The wide per-sample table agrees with the narrower jobs it combines."""

import os

import pytest

from expframe.operators import widetable
from expframe.plans import evals
from expframe.sources.tables import SCHEMAS
from tests.compare import canon, rows, same

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_wide_table_matches_its_parts(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    wide = evals.evals_table(spark, base).cache()
    key = ["run_id", "sample_id"]
    parts = [
        (evals.pivot_levels(spark, base), ("prompt", "modelgraded_prompt", "meta_modelgraded_prompt")),
        (evals.append_completion(spark, base), ()),
        (evals.render_markdown(spark, base), ()),
        (evals.render_html(spark, base), ()),
        (evals.price_completions(spark, base).drop("usage_total_tokens"), ()),
    ]
    for part, json_cols in parts:
        cols = part.columns
        got = canon(rows(wide.select(*cols), cols), cols, json_cols)
        want = canon(rows(part, cols), cols, json_cols)
        assert len(got) == len(want) and same(got, want), cols
    runs = evals.annotate_runs(spark, base)
    cols = [c for c in runs.columns]
    got = canon(rows(wide.select(*cols).distinct(), cols), cols)
    want = canon(rows(runs.join(wide.select("run_id").distinct(), "run_id", "left_semi"), cols), cols)
    assert same(got, want)
    assert wide.count() == wide.select(*key).distinct().count()
    wide.unpersist()


def test_transcripts_are_made_after_the_join_with_run_settings(spark):
    tables = [spark.createDataFrame([], SCHEMAS[name]) for name in ("eval_log", "eval_runs")]
    rates = spark.createDataFrame([(1, "m", 0.5)], SCHEMAS["price_rates"])
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plan = widetable.evals_table(*tables, rates)._jdf.queryExecution().analyzed().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    above, below = plan.split("Join", 1)
    assert "AS html#" in above and "AS html#" not in below
