"""One record per evaluation sample from all its events, whatever types and fields a run has.

Evaluations log what they like: besides model calls and verdicts a run may have event types
and fields of its own. Nothing here names them in advance. Every payload is flattened to
its own fields, and each run decides by its lines which types a sample needs and which type
supplies a field that several have.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from expframe.functions import json as J
from expframe.functions.ordering import join_null_safe
from expframe.operators import chat
from expframe.operators.evallog import LEVEL_PREFIXES, event_rows
from expframe.session import ship_package, work_dir


def _leaves(payload: dict, prefix: str = "") -> Iterator[tuple[str, str | None]]:
    for name, value in payload.items():
        if isinstance(value, dict):
            yield from _leaves(value, f"{prefix}{name}.")
        elif value is None or isinstance(value, float) and math.isnan(value):
            yield prefix + name, None
        else:
            yield prefix + name, json.dumps(value, ensure_ascii=False)


def flat_fields(data: str | None) -> dict[str, str | None] | None:
    """The fields of a JSON object as JSON texts; null if ``data`` is no object.

    Nested objects give dotted names, lists stay whole, and null and NaN give null. Of a
    repeated name the last value counts.
    """
    try:
        payload = json.loads(data) if data else None
    except (ValueError, RecursionError):
        return None
    return dict(_leaves(payload)) if isinstance(payload, dict) else None


def typed_lines(log: DataFrame) -> DataFrame:
    """Event lines of samples with their payload as the map ``fields``; other lines are left out."""
    def flatten(data: pa.Array) -> pa.Array:
        fields = [flat_fields(x) for x in data.to_pylist()]
        return pa.array([None if f is None else list(f.items()) for f in fields], pa.map_(pa.string(), pa.string()))

    ship_package(log.sparkSession)
    lines = event_rows(log).where("sample_id is not null and type is not null")
    return (lines.select("run_id", "sample_id", "type", "line_no",
                         F.arrow_udf(flatten, "map<string,string>")("data").alias("fields"))
            .where("fields is not null"))


def _transcript(fields: Column) -> Column:
    """Markdown of a model call: the messages of its prompt, then the answer; empty for other prompts."""
    messages = chat.messages(J.parse(fields["prompt"]))
    answer = F.array_join(J.string_list_at(J.parse(fields["sampled"]), "$"), "\n")
    talk = F.concat(messages, F.array(F.struct(F.lit("assistant").alias("role"), answer.alias("content"))))
    return F.coalesce(chat.markdown_of(talk), F.lit(""))


def _fields_lost(lines: DataFrame) -> DataFrame:
    """Per run, how many types it has and which fields of which type another type supplies."""
    seen = lines.groupBy("run_id", "type").agg(F.min("line_no").alias("first_line"))
    names = F.map_keys("fields")
    prefixed = F.transform(names, lambda n: F.concat("prefix", n))
    owned = (lines.select("run_id", "type", F.explode(F.array_union(names, prefixed)).alias("name")).distinct()
             .join(seen, ["run_id", "type"]).groupBy("run_id", "name")
             .agg(F.min_by("type", "first_line").alias("owner"), F.collect_set("type").alias("types")))
    lost = (owned.where(F.size("types") > 1)
            .select("run_id", F.explode(F.array_remove("types", F.col("owner"))).alias("type"), "name")
            .groupBy("run_id").agg(F.collect_list(F.struct("type", "name")).alias("lost")))
    return seen.groupBy("run_id").agg(F.count("type").alias("n_types")).join(lost, "run_id", "left")


def sample_records(log: DataFrame) -> DataFrame:
    """All event types of each sample merged into one record, with transcripts of its model calls.

    A sample needs a line of every type that its run has. Its first model call (``sampling``) is combined
    with each line of every other type, so repeated events give several records. ``lines``
    are the numbers of the combined lines. ``fields`` is a JSON object of their payloads, without nulls
    and NaN; the calls of the grader and of the grader's grader add theirs with the prefixes ``modelgraded_``
    and ``meta_modelgraded_``. If types of a run share a field name, the type that the run logs first supplies
    it alone. ``markdown``, ``modelgraded_markdown`` and ``meta_modelgraded_markdown`` are the transcripts.

    A record is put together in its row from the lines of one sample, so the largest run is
    spread by its samples, and neither types nor field names come to the driver.
    """
    work_dir(log.sparkSession)
    order = Window.partitionBy("run_id", "sample_id", "type").orderBy("line_no")
    call = F.when(F.col("type") == "sampling", F.row_number().over(order)).otherwise(0)
    prefix = F.when(F.col("call") == 2, LEVEL_PREFIXES[1]).when(F.col("call") == 3, LEVEL_PREFIXES[2]).otherwise("")
    lines = typed_lines(log).withColumn("call", call).withColumn("prefix", prefix).checkpoint()

    def members(fields: Column, lost: Column) -> Column:
        """The fields as members of a JSON object."""
        def kept(field: Column) -> Column:
            name = F.struct(F.col("type").alias("type"), F.concat("prefix", field["key"]).alias("name"))
            return field["value"].isNotNull() & ~F.coalesce(F.array_contains(lost, name), F.lit(False))

        def member(field: Column) -> Column:
            quoted = F.to_json(F.array(F.concat("prefix", field["key"])))
            return F.concat(F.substr(quoted, F.lit(2), F.length(quoted) - 2), F.lit(": "), field["value"])
        return F.transform(F.filter(F.map_entries(fields), kept), member)

    used = join_null_safe(lines.where("call <= 3"), _fields_lost(lines), ["run_id"])
    markdown = F.when(F.col("call") > 0, _transcript(F.col("fields")))
    samples = used.select("run_id", "sample_id", "n_types", "call", markdown.alias("markdown"),
                          F.struct("line_no", "type", "call", members(F.col("fields"), F.col("lost")).alias("members"))
                          .alias("line"))
    samples = samples.groupBy("run_id", "sample_id").agg(
        F.first("n_types").alias("n_types"), F.sort_array(F.collect_list("line")).alias("_lines"),
        *[F.max(F.when(F.col("call") == k, F.col("markdown"))).alias(f"{name}markdown")
          for k, name in enumerate(LEVEL_PREFIXES, 1)])
    types = F.array_distinct(F.col("_lines")["type"])

    def with_each(combined: Column, event_type: Column) -> Column:
        """Every combination so far with each line of one more type."""
        more = F.filter("_lines", lambda line: (line["type"] == event_type) & (line["call"] <= 1))
        return F.flatten(F.transform(combined, lambda done: F.transform(
            more, lambda line: F.concat(done, F.array(line["line_no"])))))

    def record(numbers: Column) -> Column:
        parts = F.filter("_lines", lambda line: F.array_contains(numbers, line["line_no"]) | (line["call"] > 1))
        return F.struct(F.array_join(F.array_sort(numbers).cast("array<string>"), ",").alias("lines"),
                        F.concat(F.lit("{"), F.array_join(F.flatten(parts["members"]), ", "), F.lit("}")).alias("fields"))
    combinations = F.aggregate(types, F.array(F.array().cast("array<bigint>")), with_each)
    return (samples.where(F.size(types) == F.col("n_types"))
            .select("run_id", "sample_id", F.inline(F.transform(combinations, record)),
                    *[f"{name}markdown" for name in LEVEL_PREFIXES]))
