"""Conversation operators: prompt override, transcripts, chat templates.

Conversations are ``array<struct<role, content[, correct]>>`` columns and
every operator here is built from higher-order array functions
(``transform``, ``array_position``, ``slice``, ``array_join``), which run in
the JVM without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from expframe.functions import json as J
from expframe.functions.text import WS_CLASS, html_escape, rstrip_ws, strip_ws
from expframe.operators.evallog import _DUCK_LOG, object_events, sample_lines

MESSAGE = "array<struct<role:string,content:string>>"

# Role prefixes and suffixes of the default chat template.
DEFAULT_TEMPLATE = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[USER] ", " [/USER]"),
    "assistant": ("", "</s>"),
}


def messages(prompt_v: Column) -> Column:
    """A JSON array of message objects as ``array<struct<role, content>>``; null otherwise."""
    arr = J.object_list_at(prompt_v, "$")
    return F.transform(arr, lambda m: F.struct(J.as_text(J.field(m, "$.role")).alias("role"),
                                               J.as_text(J.field(m, "$.content")).alias("content")))


def extended_conversation(sampling_v: Column, match_v: Column, choice: Column) -> Column:
    """The prompt's messages plus the answer as an assistant message flagged with correctness.

    ``sampling_v`` / ``match_v`` are the parsed first sampling and match
    payloads (null when absent) and ``choice`` the first string grader
    choice. A prompt that is not a list of messages gives an empty list.
    """
    prompt_msgs = messages(J.field(sampling_v, "$.prompt"))
    sampled = J.string_list_at(sampling_v, "$.sampled")
    correct = (F.when(match_v.isNotNull(), J.boolean_at(match_v, "$.correct"))
               .when(choice.isNotNull(), choice == "Y"))
    answer = F.struct(F.lit("assistant").alias("role"), F.array_join(sampled, "\n").alias("content"),
                      correct.alias("correct"))
    convo = F.transform(prompt_msgs, lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"),
                                                        F.lit(None).cast("boolean").alias("correct")))
    return F.when(prompt_msgs.isNotNull(), F.concat(convo, F.array(answer))).otherwise(
        F.array().cast("array<struct<role:string,content:string,correct:boolean>>"))


def append_completion(log: DataFrame) -> DataFrame:
    """Each sample's chat prompt followed by its answer as an assistant message.

    The flag on the answer is ``correct`` of the first match line when the
    sample has one, else ``choice == 'Y'`` of its first metrics line with a
    string choice, else null. A prompt that is not a list of messages gives
    an empty conversation.
    """
    s = sample_lines(log).where(F.col("first_sampling").isNotNull())
    return s.select("run_id", "sample_id", extended_conversation(
        F.col("first_sampling._v"), F.col("first_match._v"), F.col("first_choice")).alias("extended"))


def markdown_of(col: Column) -> Column:
    """``# role`` heading, content and a blank line per message, concatenated."""
    return F.array_join(F.transform(col, lambda m: F.concat(
        F.lit("# "), F.coalesce(m["role"], F.lit("")), F.lit("\n"),
        F.coalesce(m["content"], F.lit("")), F.lit("\n\n"))), "")


def render_markdown(convos: DataFrame, col: str = "extended") -> DataFrame:
    """``# role`` headings followed by the content, one block per message."""
    return convos.select("run_id", "sample_id", markdown_of(F.col(col)).alias("markdown"))


# The stylesheet of rendered transcripts; include it once per report page.
HTML_STYLE = """<style>
.chat{font-family:sans-serif;max-width:48em}
.msg{border-radius:.6em;padding:.4em .8em;margin:.3em 0;white-space:pre-wrap}
.role-system{background:#eee}
.role-user{background:#dbeafe;margin-right:4em}
.role-assistant{background:#f3f4f6;margin-left:4em}
.correct{border:2px solid #16a34a}
.incorrect{border:2px solid #dc2626}
</style>"""


def html_of(col: Column) -> Column:
    """One escaped HTML bubble per message, classed by role and correctness."""
    def bubble(m):
        role = F.coalesce(m["role"], F.lit(""))
        role_class = F.regexp_replace(F.lower(role), "[^a-z0-9_-]", "_")
        verdict = (F.when(m["correct"], F.lit(" correct"))
                   .when(~m["correct"], F.lit(" incorrect")).otherwise(F.lit("")))
        return F.concat(F.lit('<div class="msg role-'), role_class, verdict, F.lit('"><b>'),
                        html_escape(role), F.lit("</b><br>"),
                        html_escape(F.coalesce(m["content"], F.lit(""))), F.lit("</div>"))
    return F.concat(F.lit('<div class="chat">\n'), F.array_join(F.transform(col, bubble), "\n"), F.lit("\n</div>"))


def render_html(convos: DataFrame, col: str = "extended") -> DataFrame:
    """One escaped HTML bubble per message, classed by role and correctness.

    A null flag adds no correctness class; the stylesheet is kept apart
    (``HTML_STYLE``) so it is not repeated on every row.
    """
    return convos.select("run_id", "sample_id", html_of(F.col(col)).alias("html"))


def render_chat_template(log: DataFrame, template: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Wrap each turn in its role's prefix and suffix and join turns by newlines."""
    template = template or DEFAULT_TEMPLATE
    ev = object_events(log, need_sample=False).where(F.col("type") == "sampling")
    msgs = messages(J.field(F.col("_v"), "$.prompt"))
    pre = F.create_map(*[x for role, (p, _) in template.items() for x in (F.lit(role), F.lit(p))])
    suf = F.create_map(*[x for role, (_, s) in template.items() for x in (F.lit(role), F.lit(s))])

    def wrap(m):
        role = m["role"]
        p = F.when(role.isNull(), F.lit("")).otherwise(F.coalesce(F.element_at(pre, role), F.lit("")))
        s = F.when(role.isNull(), F.lit("")).otherwise(F.coalesce(F.element_at(suf, role), F.lit("")))
        return F.concat(p, rstrip_ws(F.coalesce(m["content"], F.lit(""))), s)
    text = F.array_join(F.transform(msgs, wrap), "\n")
    return (ev.where(F.size(msgs) > 0)
            .select("run_id", "line_no", text.alias("text")))


RENDER_CHAT_TEMPLATE_SQL = _DUCK_LOG + f"""
, m as (
  select run_id, line_no, json_extract(data, '$.prompt[*]') as msgs from oev
  where type = 'sampling' and json_type(data, '$.prompt') = 'ARRAY'
    and json_array_length(data, '$.prompt') > 0
    and list_bool_and(list_transform(json_extract(data, '$.prompt[*]'), lambda x: json_type(x) = 'OBJECT'))
)
select run_id, line_no, array_to_string(list_transform(msgs, lambda x:
  case x->>'$.role' when 'system' then '[SYS] ' when 'user' then '[USER] ' else '' end
  || regexp_replace(coalesce(x->>'$.content', ''), '{WS_CLASS}+$', '')
  || case x->>'$.role' when 'system' then ' [/SYS]' when 'user' then ' [/USER]' when 'assistant' then '</s>' else '' end
), chr(10)) as text
from m
"""


def override_system_prompt(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Replace the leading system messages of chat prompts with the run's override prompt.

    Runs are affected when the override prompt is neither null nor empty and
    the eval name (trimmed) does not end in ``-meta``. The new prompt is the
    override as one system message followed by everything from the first
    non-system message on; an all-system prompt keeps its last message.
    """
    affected = runs.where(F.col("override_prompt").isNotNull() & (F.col("override_prompt") != "")
                          & ~F.coalesce(strip_ws(F.col("eval_name")).endswith("-meta"), F.lit(False))
                          ).select("run_id", "override_prompt")
    ev = object_events(log, need_sample=False).where(F.col("type") == "sampling")
    ev = ev.withColumn("_msgs", messages(J.field(F.col("_v"), "$.prompt"))).where(F.col("_msgs").isNotNull())
    x = ev.join(affected, "run_id", "inner")
    return x.select("run_id", "line_no", "sample_id",
                    replace_leading_system(F.col("_msgs"), F.col("override_prompt")).alias("new_prompt"), "_v")


def replace_leading_system(msgs: Column, prompt: Column) -> Column:
    first_other = F.array_position(F.transform(msgs, lambda m: F.coalesce(m["role"] != "system", F.lit(True))),
                                   F.lit(True))
    tail = (F.when(first_other > 0, F.slice(msgs, first_other.cast("int"), F.size(msgs)))
            .when(F.size(msgs) > 0, F.slice(msgs, -1, 1))
            .otherwise(F.array().cast(MESSAGE)))
    head = F.array(F.struct(F.lit("system").alias("role"), prompt.alias("content")))
    return F.concat(head, tail)


OVERRIDE_SYSTEM_PROMPT_SQL = _DUCK_LOG + f"""
, aff as (select run_id, override_prompt from eval_runs where override_prompt is not null and override_prompt <> ''
          and not coalesce(ends_with(regexp_replace(eval_name, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g'), '-meta'), false)),
m as (
  select run_id, line_no, sample_id,
    list_transform(json_extract(data, '$.prompt[*]'), lambda x: {{'role': x->>'$.role', 'content': x->>'$.content'}}) as msgs
  from oev where type = 'sampling' and json_type(data, '$.prompt') = 'ARRAY'
    and coalesce(list_bool_and(list_transform(json_extract(data, '$.prompt[*]'), lambda x: json_type(x) = 'OBJECT')), true)
),
k as (select m.*, aff.override_prompt,
        list_position(list_transform(msgs, lambda x: coalesce(x.role <> 'system', true)), true) as fo
      from m join aff using (run_id))
select run_id, line_no, sample_id,
  list_concat([{{'role': 'system', 'content': override_prompt}}],
    case when fo is not null and fo > 0 then msgs[fo:]
         when len(msgs) > 0 then msgs[-1:]
         else [] end) as new_prompt
from k
"""


def rewrite_records(overridden: DataFrame) -> DataFrame:
    """Each record's JSON object with only ``prompt`` replaced; other keys kept, nulls included."""
    others = F.map_filter(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"), lambda k, _: k != "prompt")
    new_prompt = F.to_variant_object(F.col("new_prompt"))
    data = F.to_json(F.map_concat(others, F.create_map(F.lit("prompt"), new_prompt)))
    return overridden.select("run_id", "line_no", data.alias("data"))
