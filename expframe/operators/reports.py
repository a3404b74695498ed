"""What evaluation runs report: final totals, agreement of graders, changes from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expframe.functions import json as J
from expframe.functions.ordering import positions
from expframe.operators.costs import price_completions
from expframe.operators.evallog import _DUCK_LOG, PIVOT_LEVELS_SQL, dedupe_lines, object_events, pivot_levels

_FIELDS = "map<string,variant>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def eval_run_report(log: DataFrame, totals: DataFrame) -> DataFrame:
    """Token and cost totals of each run merged with the fields of its final report.

    A report field wins over a total of the same name, and of a name repeated
    within a report the last value counts. A report that is no JSON object is
    the one field ``final_report``; invalid JSON stands there as a string.
    """
    lines = dedupe_lines(log.where(F.col("final_report").isNotNull()).select("run_id", "line_no", "final_report"))
    reports = lines.groupBy("run_id").agg(F.min_by("final_report", "line_no").alias("_r"))
    parsed = J.parse("_r")
    # The parser of single values refuses a repeated name; a map keeps every entry.
    wrapped = F.from_json(F.concat(F.lit('{"r":'), "_r", F.lit(',"end":1}')), f"r {_FIELDS}, end int", _STRICT)
    entries = (F.when(J.is_object(parsed), F.map_entries(F.try_variant_get(parsed, "$", _FIELDS)))
               .when(parsed.isNotNull(), F.array(F.struct(F.lit("final_report").alias("key"), parsed.alias("value"))))
               .when((wrapped["end"] == 1) & wrapped["r"].isNotNull(), F.map_entries(wrapped["r"]))
               .otherwise(F.array(F.struct(F.lit("final_report").alias("key"), F.col("_r").cast("variant").alias("value")))))
    x = totals.join(reports.select("run_id", entries.alias("_e")), "run_id", "full_outer")
    own = F.array(*[F.struct(F.lit(c).alias("key"), F.coalesce(F.col(c), F.lit(0)).cast("variant").alias("value"))
                    for c in ("tokens_generated", "total_completion_cost")])
    every = F.concat(own, F.coalesce("_e", F.array().cast(f"array<struct<key:string,value:variant>>")))
    x = x.select("run_id", every.alias("_e"))
    names = F.transform("_e", lambda e: e["key"])
    last = F.filter("_e", lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    return x.select("run_id", F.to_json(F.map_from_entries(last)).alias("report"))


def grader_agreement(log: DataFrame) -> DataFrame:
    """Per run, how often the grader and the grader of graders agree, and Cohen's kappa.

    A verdict is the first character of a grader's first answer, Y or N. Samples
    without both verdicts don't count; kappa is null when both graders always
    give the same verdict.
    """
    def verdict(answers: str):
        first = F.substring(F.get(answers, F.lit(0)), 1, 1)
        return F.when(first.isin("Y", "N"), first == "Y")
    both = pivot_levels(log).select("run_id", verdict("modelgraded_sampled").alias("a"),
                                    verdict("meta_modelgraded_sampled").alias("b")).dropna()
    n, yes_a, yes_b = F.col("samples"), F.col("_a"), F.col("_b")
    counts = both.groupBy("run_id").agg(F.count("a").alias("samples"), F.count_if(F.col("a") == F.col("b")).alias("agreed"),
                                        F.count_if("a").alias("_a"), F.count_if("b").alias("_b"))
    by_chance = yes_a * yes_b + (n - yes_a) * (n - yes_b)
    kappa = F.when(by_chance < n * n, (F.col("agreed") * n - by_chance) / (n * n - by_chance))
    return counts.select("run_id", "samples", "agreed", (F.col("agreed") / n).alias("agreement"), kappa.alias("kappa"))


GRADER_AGREEMENT_SQL = f"""
with p as ({PIVOT_LEVELS_SQL}),
v as (select run_id, left(modelgraded_sampled[1], 1) as a, left(meta_modelgraded_sampled[1], 1) as b from p),
c as (select run_id, count(*) as samples, count(*) filter (where a = b) as agreed,
        avg((a = 'Y')::int) * avg((b = 'Y')::int) + avg((a = 'N')::int) * avg((b = 'N')::int) as e
      from v where a in ('Y', 'N') and b in ('Y', 'N') group by run_id)
select run_id, samples, agreed, agreed / samples as agreement,
  case when e < 1 then (agreed / samples - e) / (1 - e) end as kappa from c
"""


def sample_flags(log: DataFrame) -> DataFrame:
    """Whether each sample was right: its first match line with a boolean ``correct``, else its first grader choice."""
    ev = object_events(log.where(F.col("type").isin("match", "metrics")))
    correct = F.when(F.col("type") == "match", J.boolean_at(F.col("_v"), "$.correct"))
    choice = F.when(F.col("type") == "metrics", J.string_at(F.col("_v"), "$.choice"))
    ev = ev.select("run_id", "sample_id", "line_no", correct.alias("_m"), choice.alias("_c"))
    first = ev.groupBy("run_id", "sample_id").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("line_no"))).alias(c) for c in ("_m", "_c")])
    return first.select("run_id", "sample_id", F.coalesce("_m", F.col("_c") == "Y").alias("flag")).dropna(subset=["flag"])


def consecutive_runs(flags: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run that has flagged samples with the run of the same eval just before it."""
    judged = (runs.where(F.col("eval_name").isNotNull()).join(flags, "run_id", "left_semi")
              .select("run_id", "eval_name", "created_at"))
    order = positions(judged, ["eval_name"], ["created_at", "run_id"], name="_at").select("run_id", "eval_name", "_at")
    before = order.select("eval_name", F.col("run_id").alias("previous_run_id"), (F.col("_at") + 1).alias("_at"))
    return order.join(before, ["eval_name", "_at"]).select("run_id", "previous_run_id", "eval_name")


def shared_samples(flags: DataFrame, pairs: DataFrame) -> DataFrame:
    """Samples flagged in both runs of a pair, with the flag ``before`` and ``now``."""
    earlier = flags.select(F.col("run_id").alias("previous_run_id"), "sample_id", F.col("flag").alias("before"))
    return (flags.join(pairs, "run_id").join(earlier, ["previous_run_id", "sample_id"])
            .select("run_id", "previous_run_id", "sample_id", "before", F.col("flag").alias("now")))


def run_regressions(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """Per pair of runs: shared samples, those that broke or were repaired, and accuracy on them."""
    counts = shared.groupBy("run_id").agg(
        F.count("now").alias("shared"), F.count_if(F.col("before") & ~F.col("now")).alias("broken"),
        F.count_if(~F.col("before") & F.col("now")).alias("repaired"),
        F.avg(F.col("before").cast("int")).alias("accuracy_before"), F.avg(F.col("now").cast("int")).alias("accuracy_now"))
    return pairs.join(counts, "run_id", "left").fillna(0, ["shared", "broken", "repaired"])


RUN_REGRESSIONS_SQL = _DUCK_LOG + """
, m as (select run_id, sample_id, arg_min(json_extract(data, '$.correct')::boolean, line_no) as c from oev
        where type = 'match' and sample_id is not null and json_type(data, '$.correct') = 'BOOLEAN' group by all),
x as (select run_id, sample_id, arg_min(json_extract_string(data, '$.choice'), line_no) = 'Y' as y from oev
      where type = 'metrics' and sample_id is not null and json_type(data, '$.choice') = 'VARCHAR' group by all),
f as (select run_id, sample_id, coalesce(c, y) as flag from m full join x using (run_id, sample_id)),
r as (select run_id, eval_name, lag(run_id) over (partition by eval_name order by created_at, run_id) as previous_run_id
      from eval_runs where eval_name is not null and run_id in (select run_id from f)),
b as (select r.run_id, p.flag as before, n.flag as now from r join f n on n.run_id = r.run_id
      join f p on p.run_id = r.previous_run_id and p.sample_id = n.sample_id)
select r.run_id, r.previous_run_id, r.eval_name, count(b.now) as shared, count(*) filter (where before and not now) as broken,
  count(*) filter (where not before and now) as repaired, avg(before::int) as accuracy_before, avg(now::int) as accuracy_now
from r left join b using (run_id) where r.previous_run_id is not null group by all
"""


SAMPLE_RESULTS = ("run_id string, sample_id string, model_name string, answer string, correct boolean, "
                  "usage_total_tokens long, completion_cost double")


def sample_results(log: DataFrame, runs: DataFrame, rates: DataFrame) -> DataFrame:
    """Every evaluated sample with the model's answer, whether it was right, its tokens and its price.

    ``answer`` is the first text of the first model call; ``correct`` is null for samples nobody judged.
    """
    key = ["run_id", "sample_id"]
    answers = pivot_levels(log).select(*key, F.get("sampled", F.lit(0)).alias("answer"))
    flags = sample_flags(log).withColumnRenamed("flag", "correct")
    priced = price_completions(log, runs, rates).join(answers, key, "left").join(flags, key, "left")
    return priced.select(*[column.split(" ")[0] for column in SAMPLE_RESULTS.split(", ")])
