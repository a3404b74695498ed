"""JSON-lines file sets, one folder per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_records_by_run(records: DataFrame, path: str, record_col: str = "data", order_col: str = "line_no") -> None:
    """Write each record (JSON text) as one line under ``path/run_id=<id>/``.

    Records are range-partitioned by (run_id, line_no), so a run's files
    hold its records in line order and a large run is split over several
    files. The text is written as given, so keys with null values stay.
    ``path`` must be new: an existing folder is an error, never overwritten.
    """
    (records.repartitionByRange("run_id", order_col).sortWithinPartitions("run_id", order_col)
     .select("run_id", record_col).write.partitionBy("run_id").mode("errorifexists").text(path))


def read_records_by_run(spark: SparkSession, path: str) -> DataFrame:
    """The records written by ``write_records_by_run``: run_id and the JSON text."""
    return spark.read.schema("value string, run_id string").text(path).select(
        "run_id", F.col("value").alias("data"))
