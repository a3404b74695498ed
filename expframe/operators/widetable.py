"""The wide per-sample table and the per-type event tables behind it."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from expframe.functions import json as J
from expframe.operators import chat, costs, evallog


def _variant_schema_to_ddl(schema: str) -> str:
    """Turn a ``schema_of_variant`` result into a DDL type ``try_variant_get`` accepts."""
    ddl = re.sub(r"\bOBJECT<", "STRUCT<", schema)
    return re.sub(r"\bVOID\b", "STRING", ddl)


def _leaves(dt: T.StructType, prefix: str = "") -> list[tuple[list[str], str]]:
    out = []
    for f in dt.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType) and f.dataType.fields:
            out.extend((([f.name] + p), n) for p, n in _leaves(f.dataType, f"{name}."))
        else:
            out.append(([f.name], name))
    return out


def split_by_type(log: DataFrame, sep: str = ".") -> dict[str, DataFrame]:
    """One table per event type, in first-seen order, payload leaves as columns.

    Only small metadata reaches the driver: one merged payload schema per
    type (``schema_of_variant_agg``) and the type's first event id. Nested
    objects become dotted column names; lists stay whole.
    """
    ev = (evallog.event_rows(log).where(F.col("type").isNotNull())
          .withColumn("_v", J.parse("data")).where(J.is_object(F.col("_v"))))
    meta = (ev.groupBy("type")
            .agg(F.min("event_id").alias("_first"), F.schema_of_variant_agg("_v").alias("_schema"))
            .orderBy(F.col("_first").asc_nulls_last(), "type").collect())
    tables: dict[str, DataFrame] = {}
    for row in meta:
        ddl = _variant_schema_to_ddl(row["_schema"])
        dt = T._parse_datatype_string(ddl)
        typed = ev.where(F.col("type") == row["type"]).withColumn("_s", F.try_variant_get("_v", "$", ddl))
        cols = []
        if isinstance(dt, T.StructType):
            for path, name in _leaves(dt):
                c = F.col("_s")
                for p in path:
                    c = c.getField(p)
                cols.append(c.alias(name.replace(".", sep)))
        tables[row["type"]] = typed.select("run_id", "line_no", "event_id", "sample_id", *cols)
    return tables


def evals_table(log: DataFrame, runs: DataFrame, rates: DataFrame) -> DataFrame:
    """One wide row per sample with a stable schema.

    Columns: the three model-call levels; the first match and metrics events
    flattened under ``match_`` and ``metrics_``; the events of all other types
    in ``other_events``; the conversation with its answer; Markdown and HTML
    transcripts of all three levels; the first call's price; and the run settings. Per-sample values come from one pass over the parsed
    events (``sample_profile``); transcripts and prices are columns of that
    row. Settings and rates are first brought together per run and then joined in one
    step, before transcripts make the rows large: AQE broadcasts them when small, and
    can split a run that is much larger than the others, as no other join follows.
    """
    key = ["run_id", "sample_id"]
    models = runs.select("run_id", "model_name")
    rated = models.join(costs.match_rates(models, rates), "model_name", "left").select(
        "run_id", "model_name", "rate_pattern", "usd_per_1k")
    per_run = rated.join(evallog.annotate_runs(runs, log), "run_id", "left")
    run_cols = [c for c in per_run.columns if c != "run_id"]
    prof = evallog.sample_profile(log).where(F.col("_s1").isNotNull()).join(per_run, "run_id", "left")
    level_cols = [c for i, p in enumerate(evallog.LEVEL_PREFIXES, start=1)
                  for c in evallog.sampling_fields(F.col(f"_s{i}"), p)]
    m = F.col("_m1")
    x = F.col("_x1")
    convo = chat.extended_conversation(F.col("_s1"), m, F.col("_c1"))
    graders, unjudged = {"_s2": "_grader_talk", "_s3": "_meta_talk"}, F.lit(None)
    per_sample = prof.select(
        *key, *level_cols,
        J.boolean_at(m, "$.correct").alias("match_correct"),
        J.string_list_at(m, "$.expected").alias("match_expected"),
        J.string_at(m, "$.picked").alias("match_picked"),
        J.string_at(m, "$.sampled").alias("match_sampled"),
        J.string_at(x, "$.choice").alias("metrics_choice"),
        J.number_at(x, "$.score").alias("metrics_score"),
        J.number_at(x, "$.sacrebleu_sentence_score").alias("metrics_sacrebleu_sentence_score"),
        J.string_list_at(x, "$.expected").alias("metrics_expected"),
        F.transform("_others", lambda e: F.struct(e["type"].alias("type"), e["data"].alias("data"))).alias("other_events"),
        *[F.when(F.col(call).isNotNull(), chat.extended_conversation(F.col(call), unjudged, unjudged)).alias(name)
          for call, name in graders.items()],
        convo.alias("extended"), *run_cols)
    talks = {"extended": ""} | {name: prefix for name, prefix in zip(graders.values(), evallog.LEVEL_PREFIXES[1:])}
    per_sample = per_sample.select("*", *[c for name, prefix in talks.items() for c in (
        chat.markdown_of(F.col(name)).alias(f"{prefix}markdown"), chat.html_of(F.col(name)).alias(f"{prefix}html"))])
    cost = F.when(F.col("rate_pattern").isNull(), F.lit(0.0)).otherwise(
        F.col("usd_per_1k") / 1000 * F.col("usage_total_tokens"))
    sample_cols = [c for c in per_sample.columns if c not in (*graders.values(), *run_cols)]
    return per_sample.select(*sample_cols, "model_name", "rate_pattern", cost.alias("completion_cost"), "completion_fns",
                             "eval_name", "registry_version", "override_prompt")


def stringify_nested(wide: DataFrame, keep: tuple[str, ...] = ("html", "modelgraded_html", "meta_modelgraded_html")) -> DataFrame:
    """JSON text for every nested column (arrays, structs, maps) except ``keep``."""
    cols = []
    for f in wide.schema.fields:
        nested = isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
        if nested and f.name not in keep:
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return wide.select(*cols)
