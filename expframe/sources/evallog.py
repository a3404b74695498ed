"""Evaluation-log ingestion: declared schema, de-duplication, validation, quarantine.

Valid lines are a spec header (spec is a JSON object; report, event id,
type and data null), a report (final_report is valid JSON; spec and data
null) or an event (spec and report null; event id and type set; data a JSON
object). Everything else goes to a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.functions import json as J
from expframe.sources.tables import SCHEMAS

CLEAN_COLUMNS = ["run_id", "line_no", "kind", "event_id", "sample_id", "type", "data", "spec", "final_report",
                 "created_at"]
CLEAN_SCHEMA = ("run_id string, line_no bigint, kind string, event_id bigint, sample_id string, type string, "
                "data string, spec string, final_report string, created_at timestamp")


def read_eval_log(spark: SparkSession, paths: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read raw log lines (Parquet or JSON lines) with the declared schema; no inference scan."""
    reader = spark.read.schema(SCHEMAS["eval_log"])
    return reader.json(paths) if fmt == "json" else reader.parquet(*([paths] if isinstance(paths, str) else paths))


def line_kind(spec: Column, report: Column, event_id: Column, etype: Column, data: Column) -> Column:
    is_spec = (J.is_object(J.parse(spec)) & report.isNull() & event_id.isNull() & etype.isNull() & data.isNull())
    is_report = (report.isNotNull() & J.parse(report).isNotNull() & spec.isNull() & data.isNull())
    is_event = (spec.isNull() & report.isNull() & event_id.isNotNull() & etype.isNotNull()
                & J.is_object(J.parse(data)))
    return (F.when(is_spec, F.lit("spec")).when(is_report, F.lit("report"))
            .when(is_event, F.lit("event")))


def invalid_reason(spec: Column, report: Column, event_id: Column, etype: Column, data: Column) -> Column:
    return (F.when(spec.isNotNull() & report.isNotNull(), F.lit("spec and report on one line"))
            .when(spec.isNotNull() & ~J.is_object(J.parse(spec)), F.lit("spec is not a JSON object"))
            .when(spec.isNotNull(), F.lit("spec line carries event fields"))
            .when(report.isNotNull() & J.parse(report).isNull(), F.lit("report is not valid JSON"))
            .when(report.isNotNull(), F.lit("report line carries data"))
            .when(event_id.isNull() | etype.isNull(), F.lit("event without id or type"))
            .when(data.isNull(), F.lit("event without data"))
            .otherwise(F.lit("data is not a JSON object")))


def classify_lines(raw: DataFrame) -> DataFrame:
    """De-duplicated lines with ``kind`` (null when invalid) and ``reason``.

    The range partitioning on (run_id, line_no) both de-duplicates (equal
    keys meet in one partition) and clusters the output by run, so the later
    run-partitioned write produces few files per run and splits a huge run
    over several tasks.
    """
    n = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    lines = raw.repartitionByRange(n, "run_id", "line_no").dropDuplicates(["run_id", "line_no"])
    args = [F.col("spec"), F.col("final_report"), F.col("event_id"), F.col("type"), F.col("data")]
    return lines.withColumn("kind", line_kind(*args)).withColumn(
        "reason", F.when(F.col("kind").isNull(), invalid_reason(*args)))


def ingest_eval_log(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid lines partitioned by run and invalid ones to quarantine; return the clean table.

    Dynamic partition overwrite replaces the runs in this batch. A run that an
    earlier ingestion left there, and that now has no valid (or no invalid) lines,
    gets a row of nulls, so that its old lines go too; the readers below leave such
    rows out. The lines are sorted and parsed once, for both tables.
    """
    spark = raw.sparkSession
    lines = classify_lines(raw).persist()

    def publish(part: DataFrame, path: str) -> None:
        stored = _stored_runs(spark, path)
        if stored is not None:
            emptied = (stored.join(lines.select("run_id").distinct(), "run_id", "left_semi")
                       .join(part.select("run_id").distinct(), "run_id", "left_anti"))
            part = part.unionByName(emptied, allowMissingColumns=True)
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(path))

    publish(lines.where(F.col("kind").isNotNull()).select(*CLEAN_COLUMNS), clean_path)
    publish(lines.where(F.col("kind").isNull()).select(*raw.columns, "reason"), quarantine_path)
    lines.unpersist()
    return read_clean_log(spark, clean_path)


def _stored_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """The runs that have a partition below ``path``; None if nothing was written there yet."""
    try:
        return spark.read.schema("run_id string, line_no long").parquet(path).select("run_id").distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_clean_log(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean log with its declared schema (run_id typed from the schema, not inferred)."""
    lines = spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)
    return lines.where(F.col("kind").isNotNull()).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Lines that ingestion refused, each with its reason."""
    lines = spark.read.schema(f"{SCHEMAS['eval_log']}, reason string").parquet(quarantine_path)
    return lines.where(F.col("reason").isNotNull())


EVAL_LOG_INGEST_SQL = """
with log as (select distinct on (run_id, line_no) * from eval_log),
k as (select *,
  case when spec is not null and json_valid(spec) and json_type(spec) = 'OBJECT' and final_report is null
            and event_id is null and type is null and data is null then 'spec'
       when final_report is not null and json_valid(final_report) and spec is null and data is null then 'report'
       when spec is null and final_report is null and event_id is not null and type is not null
            and json_valid(data) and json_type(data) = 'OBJECT' then 'event' end as kind
  from log)
select run_id, line_no, kind, event_id, sample_id, type, data, spec, final_report, created_at from k
where kind is not null
"""
