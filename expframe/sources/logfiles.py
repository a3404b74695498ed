"""Raw evaluation logs: JSON-lines files, one per run, whose order of lines carries meaning.

A run's first spec, its first report and the order of its model calls are those of the
file. Spark reads a large file in several splits and promises no order between rows, so every
line gets its number in the file: its number in the split, plus the lines of the splits before it.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from expframe.session import fresh_dir, ship_package

JSON_FIELDS = ("data", "spec", "final_report")
TEXT_FIELDS = ("sample_id", "type", "created_at")
LINE = pa.struct([("event_id", pa.int64()), *((name, pa.string()) for name in TEXT_FIELDS + JSON_FIELDS)])


def parse_line(line: str | None) -> dict | None:
    """The fields of one log line; null if it is no JSON object. NaN is a number; a repeated name keeps its last value."""
    try:
        found = json.loads(line) if line else None
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    event = found.get("event_id")
    whole = isinstance(event, int) and not isinstance(event, bool) and -1 << 63 <= event < 1 << 63
    texts = {name: found[name] for name in TEXT_FIELDS if isinstance(found.get(name), str)}
    values = {name: json.dumps(found[name], ensure_ascii=False) for name in JSON_FIELDS if found.get(name) is not None}
    return {"event_id": event if whole else None} | texts | values


def run_of_file(path: Column, pattern: str) -> Column:
    """What the first group of ``pattern`` finds in a file's path, without its percent encoding."""
    return F.url_decode(F.replace(F.regexp_extract(path, pattern, 1), F.lit("+"), F.lit("%2B")))


def read_log_files(spark: SparkSession, path: str | list[str],
                   run_pattern: str = r"([^/]+?)(?:\.jsonl?)?(?:\.gz)?$") -> DataFrame:
    """All lines of raw log files with their run and their ``position`` in the file, from 1.

    ``run_pattern`` finds the run in a file's path, by default the file's name. ``valid`` tells whether the line is a
    JSON object; broken and blank lines count in ``position`` and have no fields. ``data``, ``spec`` and ``final_report``
    are JSON texts; a field that is missing, null or of the wrong kind is null. However Spark
    cuts the files, the rows are the same.

    The parsed lines are written once to the work folder; only the line counts of the splits are shuffled.
    """
    def parse(lines: pa.Array) -> pa.Array:
        return pa.array([parse_line(line) for line in lines.to_pylist()], LINE)

    ship_package(spark)
    read = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), "value")
    texts = ", ".join(f"{name}: string" for name in TEXT_FIELDS + JSON_FIELDS)
    out = fresh_dir(spark, "log_lines")
    parsed = F.arrow_udf(parse, f"struct<event_id: bigint, {texts}>")("value")
    read.select("file", "split", "row", parsed.alias("line")).write.parquet(out)
    lines = spark.read.parquet(out)

    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.min("row").alias("first"), F.count("row").alias("n")).select(
        "file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    created = F.col("line.created_at").try_cast("timestamp").alias("created_at")
    return lines.join(splits, ["file", "split"]).select(
        run_of_file(F.col("file"), run_pattern).alias("run_id"), (F.col("row") + F.col("shift")).alias("position"),
        F.col("line").isNotNull().alias("valid"), "line.event_id", "line.sample_id", "line.type",
        *[f"line.{name}" for name in JSON_FIELDS], created)
