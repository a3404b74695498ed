"""Named job: batch ingestion of the evaluation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from expframe.session import fresh_dir
from expframe.sources import evallog
from expframe.sources.tables import table_path


def eval_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Read the raw log with its declared schema and publish the clean, run-partitioned log."""
    raw = evallog.read_eval_log(spark, table_path(base, "eval_log"))
    out = fresh_dir(spark, "eval_log_clean")
    return evallog.ingest_eval_log(raw, f"{out}/clean", f"{out}/quarantine")
