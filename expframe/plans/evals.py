"""Named jobs over evaluation logs, run settings and price tables.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the result DataFrame. Jobs whose
purpose is to publish something (a table, JSON-lines files, a quarantine
table) write it under the session's shared work folder and return the
result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.operators import chat, costs, evallog, health, records, reports, scoring, widetable
from expframe.session import fresh_dir, work_dir
from expframe.sources import export
from expframe.sources.jsonl import write_records_by_run
from expframe.sources.tables import Tables


def event_rows(spark: SparkSession, base: str) -> DataFrame:
    return evallog.event_rows(Tables(spark, base).eval_log)


def flatten_sampling(spark: SparkSession, base: str) -> DataFrame:
    return evallog.flatten_sampling(Tables(spark, base).eval_log)


def pivot_levels(spark: SparkSession, base: str) -> DataFrame:
    return evallog.pivot_levels(Tables(spark, base).eval_log)


def merge_on_key(spark: SparkSession, base: str) -> DataFrame:
    return evallog.merge_on_key(Tables(spark, base).eval_log)


def run_headers(spark: SparkSession, base: str) -> DataFrame:
    return evallog.run_headers(Tables(spark, base).eval_log)


def run_health(spark: SparkSession, base: str) -> DataFrame:
    return health.run_health(Tables(spark, base).eval_log)


def limit_samples(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return evallog.limit_samples(t.eval_log, t.eval_runs)


def annotate_runs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return evallog.annotate_runs(t.eval_runs, t.eval_log)


def price_completions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return costs.price_completions(t.eval_log, t.eval_runs, t.price_rates).drop("created_at")


def eval_run_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-run totals, published as a table and read back."""
    t = Tables(spark, base)
    totals = costs.eval_run_totals(t.eval_log, t.eval_runs, t.price_rates)
    out = fresh_dir(spark, "eval_run_totals")
    totals.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def eval_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Each run's totals and final report as one JSON object, published as a table and read back."""
    t = Tables(spark, base)
    report = reports.eval_run_report(t.eval_log, costs.eval_run_totals(t.eval_log, t.eval_runs, t.price_rates))
    out = fresh_dir(spark, "eval_run_report")
    report.write.parquet(out)
    return spark.read.parquet(out)


def grader_agreement(spark: SparkSession, base: str) -> DataFrame:
    return reports.grader_agreement(Tables(spark, base).eval_log)


def run_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Compare each run with the eval's previous one and write the samples that changed to a table."""
    t = Tables(spark, base)
    work_dir(spark)
    flags = reports.sample_flags(t.eval_log).checkpoint()
    pairs = reports.consecutive_runs(flags, t.eval_runs).checkpoint()
    shared = reports.shared_samples(flags, pairs)
    change = F.when(F.col("now"), F.lit("repaired")).otherwise(F.lit("broken"))
    changed = shared.where(F.col("before") != F.col("now")).select("run_id", "previous_run_id", "sample_id",
                                                                   change.alias("change"))
    changed.write.parquet(fresh_dir(spark, "changed_samples"))
    return reports.run_regressions(pairs, shared)


def daily_token_spend(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return costs.daily_token_spend(t.eval_log, t.eval_runs, t.price_rates)


def model_scorecard(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return costs.model_scorecard(t.eval_log, t.eval_runs, t.price_rates)


def token_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return costs.token_quantiles_approx(t.eval_log, t.eval_runs)


def distinct_samples_approx(spark: SparkSession, base: str) -> DataFrame:
    return costs.distinct_samples_approx(Tables(spark, base).eval_log)


def score_answers(spark: SparkSession, base: str) -> DataFrame:
    return scoring.score_answers(Tables(spark, base).eval_log)


def score_bleu(spark: SparkSession, base: str) -> DataFrame:
    return scoring.score_bleu(Tables(spark, base).eval_log)


def compare_prompts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return scoring.compare_prompts(t.eval_log, t.eval_runs)


def append_completion(spark: SparkSession, base: str) -> DataFrame:
    return chat.append_completion(Tables(spark, base).eval_log)


def render_markdown(spark: SparkSession, base: str) -> DataFrame:
    return chat.render_markdown(chat.append_completion(Tables(spark, base).eval_log))


def render_html(spark: SparkSession, base: str) -> DataFrame:
    return chat.render_html(chat.append_completion(Tables(spark, base).eval_log))


def render_chat_template(spark: SparkSession, base: str) -> DataFrame:
    return chat.render_chat_template(Tables(spark, base).eval_log)


def override_system_prompt(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chat.override_system_prompt(t.eval_log, t.eval_runs).drop("_v")


def rewrite_jsonl(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite sampling records with overridden prompts as JSON lines, one file set per run.

    The records are written to a new folder (``run_id=<id>/part-*.txt``);
    the source table is only read. Returns the rewritten records.
    """
    t = Tables(spark, base)
    records = chat.rewrite_records(chat.override_system_prompt(t.eval_log, t.eval_runs))
    write_records_by_run(records, fresh_dir(spark, "rewrite_jsonl"))
    return records


def evals_table(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return widetable.evals_table(t.eval_log, t.eval_runs, t.price_rates)


def sample_records(spark: SparkSession, base: str) -> DataFrame:
    """Every sample's merged events of all types, published as a table and read back."""
    out = fresh_dir(spark, "sample_records")
    records.sample_records(Tables(spark, base).eval_log).write.parquet(out)
    return spark.read.parquet(out)


def export_sample_results(spark: SparkSession, base: str) -> DataFrame:
    """Every sample's result as Arrow IPC files for other tools, read back from these files."""
    t = Tables(spark, base)
    out = fresh_dir(spark, "sample_results")
    export.publish_arrow_ipc(reports.sample_results(t.eval_log, t.eval_runs, t.price_rates), out)
    return export.read_published_arrow_ipc(spark, out, reports.SAMPLE_RESULTS)


def stringify_nested(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return widetable.stringify_nested(widetable.evals_table(t.eval_log, t.eval_runs, t.price_rates))


def split_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Write one flattened table per event type and return their directory."""
    t = Tables(spark, base)
    tables = widetable.split_by_type(t.eval_log)
    out = fresh_dir(spark, "split_by_type")
    rows = []
    for order, (etype, df) in enumerate(tables.items(), start=1):
        path = f"{out}/type={order}"
        df.write.mode("errorifexists").parquet(path)
        rows.append((order, etype, path, [c for c in df.columns]))
    schema = "seen_order int, type string, path string, columns array<string>"
    directory = spark.createDataFrame(rows, schema)
    counts = (evallog.object_events(t.eval_log, need_sample=False).where(F.col("type").isNotNull())
              .groupBy("type").agg(F.count(F.lit(1)).alias("rows")))
    return directory.join(counts, "type", "left").select("seen_order", "type", "rows", "columns", "path")
