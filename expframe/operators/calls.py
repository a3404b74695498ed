"""Model API calls: prompt shapes, completions, retries and model routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expframe.functions import json as J

# Providers whose model names are passed through unchanged.
KNOWN_PROVIDERS = ("northwind", "bluefjord", "calder", "dunmore")
COMPATIBLE_PREFIX = "openai-api/"


def prompt_kind(prompt: F.Column) -> F.Column:
    """'string', 'int_list', 'string_list', 'message_list' or 'invalid'."""
    v = J.parse(prompt)
    arr = J.elements(v)
    return (F.when(J.is_string(v), F.lit("string"))
            .when(arr.isNull(), F.lit("invalid"))
            .when(F.forall(arr, J.is_whole_number), F.lit("int_list"))
            .when(F.forall(arr, J.is_string), F.lit("string_list"))
            .when(F.forall(arr, J.is_object), F.lit("message_list"))
            .otherwise(F.lit("invalid")))


def classify_prompts(calls: DataFrame) -> DataFrame:
    """Tag every call's prompt by shape; ``valid`` is false for anything else."""
    k = prompt_kind(F.col("prompt"))
    return calls.select("*", k.alias("prompt_kind")).withColumn("valid", F.col("prompt_kind") != "invalid")


CLASSIFY_PROMPTS_SQL = """
with c as (select call_id, prompt, case when json_valid(prompt) then json_type(prompt) end as t from completion_calls),
e as (select call_id, t, case when t = 'ARRAY' then list_transform(json_extract(prompt, '$[*]'), lambda x: json_type(x)) end as ts from c)
select call_id,
  case when t = 'VARCHAR' then 'string'
       when t = 'ARRAY' and coalesce(list_bool_and(list_transform(ts, lambda x: x in ('BIGINT', 'UBIGINT'))), true) then 'int_list'
       when t = 'ARRAY' and list_bool_and(list_transform(ts, lambda x: x = 'VARCHAR')) then 'string_list'
       when t = 'ARRAY' and list_bool_and(list_transform(ts, lambda x: x = 'OBJECT')) then 'message_list'
       else 'invalid' end as prompt_kind
from e
"""
CLASSIFY_PROMPTS_SQL = f"select call_id, prompt_kind, prompt_kind <> 'invalid' as valid from ({CLASSIFY_PROMPTS_SQL})"


def extract_completions(calls: DataFrame) -> DataFrame:
    """Completion texts (chat ``message.content`` or plain ``text``) and total tokens per response."""
    v = J.parse("response")
    r = calls.select("call_id", v.alias("_r")).where(J.is_object(F.col("_r")))
    choices = F.coalesce(J.elements(F.col("_r"), "$.choices"), F.array().cast("array<variant>"))

    def text_of(c):
        msg = J.field(c, "$.message")
        return F.when(J.is_object(msg), J.as_text(J.field(msg, "$.content"))).otherwise(
            J.as_text(J.field(c, "$.text")))
    texts = F.filter(F.transform(choices, text_of), lambda x: x.isNotNull())
    return r.select("call_id", texts.alias("completions"),
                    J.integer_at(F.col("_r"), "$.usage.total_tokens").alias("total_tokens"))


EXTRACT_COMPLETIONS_SQL = """
with r as (select call_id, response from completion_calls
           where json_valid(response) and json_type(response) = 'OBJECT'),
c as (select call_id, response,
        case when json_type(response, '$.choices') = 'ARRAY' then json_extract(response, '$.choices[*]') else [] end as ch
      from r)
select call_id,
  list_filter(list_transform(ch, lambda x: case when json_type(x, '$.message') = 'OBJECT'
      then (case when json_type(x, '$.message.content') in ('NULL') then null else x->>'$.message.content' end)
      else (case when json_type(x, '$.text') in ('NULL') then null else x->>'$.text' end) end), lambda y: y is not null) as completions,
  case when json_type(response, '$.usage.total_tokens') in ('BIGINT', 'UBIGINT')
       then json_extract(response, '$.usage.total_tokens')::bigint end as total_tokens
from c
"""


def completion_retry_stats(calls: DataFrame) -> DataFrame:
    """Per model of a request's final attempt: requests, calls, failures, retries, successes, tokens."""
    v = J.parse("response")
    c = calls.select("request_id", "call_id", "attempt", "model_name", F.col("response").isNull().alias("_failed"),
                     J.is_object(v).alias("_ok"), J.integer_at(v, "$.usage.total_tokens").alias("_tok"))
    final_key = F.struct("attempt", "call_id")
    per_req = c.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_failed").alias("_fails"),
        F.max_by(F.struct("model_name", "_ok", "_tok"), final_key).alias("_final"))
    ok = F.col("_final._ok")
    return per_req.groupBy(F.col("_final.model_name").alias("model_name")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("_rows").cast("bigint").alias("calls"),
        F.sum("_fails").cast("bigint").alias("failed_calls"),
        F.count_if(F.col("_rows") > 1).alias("retried_requests"),
        F.count_if(ok).alias("succeeded_requests"),
        F.coalesce(F.sum(F.when(ok, F.col("_final._tok"))), F.lit(0)).cast("bigint").alias("tokens"))


COMPLETION_RETRY_STATS_SQL = """
with c as (select *, response is null as failed,
             coalesce(json_valid(response) and json_type(response) = 'OBJECT', false) as ok,
             case when json_valid(response) and json_type(response, '$.usage.total_tokens') in ('BIGINT', 'UBIGINT')
                  then json_extract(response, '$.usage.total_tokens')::bigint end as tok
           from completion_calls),
r as (select request_id, count(*) as n, count(*) filter (where failed) as fails,
        arg_max_null(model_name, (attempt, call_id)) as model_name, arg_max_null(ok, (attempt, call_id)) as ok,
        arg_max_null(tok, (attempt, call_id)) as tok from c group by request_id)
select model_name, count(*) as requests, sum(n)::bigint as calls, sum(fails)::bigint as failed_calls,
  count(*) filter (where n > 1) as retried_requests, count(*) filter (where ok) as succeeded_requests,
  coalesce(sum(tok) filter (where ok), 0)::bigint as tokens
from r group by model_name
"""


def route_models(runs: DataFrame, providers: tuple[str, ...] = KNOWN_PROVIDERS) -> DataFrame:
    """Provider routing: known providers keep the name, others get the compatible-API prefix."""
    known = runs.sparkSession.createDataFrame([(p.lower(),) for p in providers], "_known string")
    name = F.col("model_name")
    has_slash = F.coalesce(name.contains("/"), F.lit(False))
    provider = F.when(has_slash, F.substring_index(name, "/", 1))
    r = runs.select("run_id", "model_name", provider.alias("provider")).join(
        known, F.lower(F.col("provider")) == F.col("_known"), "left")
    routed = (F.when(~has_slash, F.lit(None))
              .when(F.col("_known").isNotNull(), name)
              .otherwise(F.concat(F.lit(COMPATIBLE_PREFIX), name)))
    return r.select("run_id", "model_name", "provider", routed.alias("routed"), has_slash.alias("valid"))


ROUTE_MODELS_SQL = """
select run_id, model_name,
  case when contains(model_name, '/') then split_part(model_name, '/', 1) end as provider,
  case when not coalesce(contains(model_name, '/'), false) then null
       when lower(split_part(model_name, '/', 1)) in ('northwind', 'bluefjord', 'calder', 'dunmore') then model_name
       else 'openai-api/' || model_name end as routed,
  coalesce(contains(model_name, '/'), false) as valid
from eval_runs
"""
