"""Answer scoring: match modes, grader choice, sentence BLEU, prompt comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expframe.functions import json as J
from expframe.functions.ordering import exact_percentiles, join_null_safe
from expframe.functions.text import WS_CLASS, strip_ws, whitespace_tokens
from expframe.operators.evallog import _DUCK_LOG, object_events, sample_lines

MATCH_MODES = ("exact", "prefix", "contains")


def score_answers(log: DataFrame) -> DataFrame:
    """Accuracy and standard error per run for exact, prefix, contains and choice modes.

    The answer is the first string of ``sampled`` in the sample's first
    sampling call; ideals are ``expected`` of its first match line. Both are
    stripped of surrounding white space before comparing. Mode ``choice``
    counts a sample correct when its first metrics line with a string
    ``choice`` says ``Y``.
    """
    s = sample_lines(log)
    answer = F.get(F.filter(J.elements(F.col("first_sampling._v"), "$.sampled"), J.is_string), F.lit(0))
    answer = strip_ws(J.as_text(answer))
    ideals = J.string_list_at(F.col("first_match._v"), "$.expected")
    ideals = F.transform(ideals, strip_ws)
    ev = object_events(log).where(F.col("type") == "metrics")
    ch = J.string_at(F.col("_v"), "$.choice")
    choice = (ev.where(ch.isNotNull()).groupBy("run_id", "sample_id")
              .agg(F.min_by(ch, "line_no").alias("_choice")))
    base = s.select("run_id", "sample_id", answer.alias("_a"), ideals.alias("_i")).join(
        choice, ["run_id", "sample_id"], "full")
    eligible = F.col("_a").isNotNull() & (F.size("_i") > 0)
    tests = {
        "exact": lambda a, i: a == i,
        "prefix": lambda a, i: a.startswith(i),
        "contains": lambda a, i: a.contains(i),
    }
    def mode_flag(mode: str):
        test = tests[mode]
        return F.struct(F.lit(mode).alias("mode"),
                        F.when(eligible, F.exists("_i", lambda i: test(F.col("_a"), i))).alias("flag"))
    flags = [mode_flag(m) for m in tests]
    flags.append(F.struct(F.lit("choice").alias("mode"),
                          F.when(F.col("_choice").isNotNull(), F.col("_choice") == "Y").alias("flag")))
    long = base.select("run_id", F.explode(F.array(*flags)).alias("_f")).where(F.col("_f.flag").isNotNull())
    x = F.col("_f.flag").cast("int")
    agg = long.groupBy("run_id", F.col("_f.mode").alias("mode")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum(x).cast("bigint").alias("correct"),
        F.stddev_samp(x).alias("_sd"))
    return agg.select("run_id", "mode", "samples", "correct",
                      (F.col("correct") / F.col("samples")).alias("accuracy"),
                      F.when(F.col("samples") >= 2, F.col("_sd") / F.sqrt("samples")).alias("stderr"))


SCORE_ANSWERS_SQL = _DUCK_LOG + f"""
, e as (select * from oev where sample_id is not null),
fs as (select run_id, sample_id, arg_min_null(data, line_no) d from e where type = 'sampling' group by all),
fm as (select run_id, sample_id, arg_min_null(data, line_no) d from e where type = 'match' group by all),
fc as (select run_id, sample_id, arg_min_null(json_extract_string(data, '$.choice'), line_no) ch from e
       where type = 'metrics' and json_type(data, '$.choice') = 'VARCHAR' group by all),
ans as (
  select run_id, sample_id,
    regexp_replace(regexp_replace(list_filter(json_extract(d, '$.sampled[*]'), lambda x: json_type(x) = 'VARCHAR')[1]->>'$',
      '^{WS_CLASS}+', ''), '{WS_CLASS}+$', '') as a
  from fs where json_type(d, '$.sampled') = 'ARRAY'
),
ide as (
  select run_id, sample_id,
    list_transform(json_extract_string(d, '$.expected[*]'), lambda x: regexp_replace(regexp_replace(x, '^{WS_CLASS}+', ''), '{WS_CLASS}+$', '')) as i
  from fm where json_type(d, '$.expected') = 'ARRAY'
    and coalesce(list_bool_and(list_transform(json_extract(d, '$.expected[*]'), lambda x: json_type(x) = 'VARCHAR')), true)
),
ai as (select ans.run_id, ans.sample_id, a, i from ans join ide using (run_id, sample_id)
       where a is not null and len(i) > 0),
flags as (
  select run_id, 'exact' as mode, list_bool_or(list_transform(i, lambda x: a = x)) as f from ai
  union all select run_id, 'prefix', list_bool_or(list_transform(i, lambda x: starts_with(a, x))) from ai
  union all select run_id, 'contains', list_bool_or(list_transform(i, lambda x: contains(a, x))) from ai
  union all select run_id, 'choice', ch = 'Y' from fc
)
select run_id, mode, count(*) as samples, sum(f::int)::bigint as correct, avg(f::int) as accuracy,
  case when count(*) >= 2 then stddev_samp(f::int) / sqrt(count(*)) end as stderr
from flags group by run_id, mode
"""


def score_bleu(log: DataFrame, max_n: int = 4) -> DataFrame:
    """Sentence BLEU of each sample's answer against its reference answers.

    Clipped n-gram precision for n = 1..4 with add-one smoothing for n > 1,
    brevity penalty against the closest reference length (shorter on ties),
    white-space tokens. N-grams are exploded into rows and counted with
    aggregations and joins, so long answers spread over tasks.
    """
    ev = object_events(log).where(F.col("type") == "metrics")
    v = F.col("_v")
    ok = (J.field(v, "$.sacrebleu_sentence_score").isNotNull() & J.is_string(J.field(v, "$.sampled"))
          & (F.size(J.string_list_at(v, "$.expected")) > 0))
    first = ev.where(ok).groupBy("run_id", "sample_id").agg(F.min_by("_v", "line_no").alias("_v"))
    samples = first.select("run_id", "sample_id",
                           whitespace_tokens(J.string_at(F.col("_v"), "$.sampled")).alias("_cand"),
                           F.transform(J.string_list_at(F.col("_v"), "$.expected"), whitespace_tokens).alias("_refs"))
    key = ["run_id", "sample_id"]

    def ngrams_of(tokens_col, n: int):
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens_col) - n + 1, F.lit(1))),
                           lambda i: F.struct(F.lit(n).alias("n"),
                                              F.array_join(F.slice(tokens_col, i, F.lit(n)), " ").alias("g"),
                                              (F.size(tokens_col) >= n).alias("ok")))

    def ngrams(tokens_col):
        return F.flatten(F.array(*[ngrams_of(tokens_col, n) for n in range(1, max_n + 1)]))

    cand = (samples.select(*key, F.explode(ngrams(F.col("_cand"))).alias("_x"))
            .where(F.col("_x.ok")).select(*key, F.col("_x.n").alias("n"), F.col("_x.g").alias("g")))
    cand_counts = cand.groupBy(*key, "n", "g").agg(F.count(F.lit(1)).alias("c"))
    refs = samples.select(*key, F.posexplode("_refs").alias("_ri", "_rt"))
    ref_grams = (refs.select(*key, "_ri", F.explode(ngrams(F.col("_rt"))).alias("_x"))
                 .where(F.col("_x.ok")).select(*key, "_ri", F.col("_x.n").alias("n"), F.col("_x.g").alias("g")))
    ref_max = (ref_grams.groupBy(*key, "_ri", "n", "g").agg(F.count(F.lit(1)).alias("rc"))
               .groupBy(*key, "n", "g").agg(F.max("rc").alias("rc")))
    clipped = (cand_counts.join(ref_max, [*key, "n", "g"], "left")
               .groupBy(*key, "n").agg(F.sum(F.least("c", F.coalesce("rc", F.lit(0)))).alias("m")))
    per_n = clipped.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("n", "m"))).alias("_mm"))
    c = F.size("_cand")
    ref_lens = F.transform("_refs", F.size)
    closest = F.aggregate(ref_lens, F.lit(None).cast("int"),
                          lambda acc, x: F.when(acc.isNull(), x)
                          .when(F.abs(x - c) < F.abs(acc - c), x)
                          .when((F.abs(x - c) == F.abs(acc - c)) & (x < acc), x)
                          .otherwise(acc))
    res = samples.join(per_n, key, "left").select(*key, c.alias("_c"), closest.alias("_r"), "_mm")
    m = {n: F.coalesce(F.element_at("_mm", F.lit(n)), F.lit(0)) for n in range(1, max_n + 1)}
    t = {n: F.greatest(F.col("_c") - n + 1, F.lit(0)) for n in range(1, max_n + 1)}
    logs = [F.log(m[1] / t[1])] + [F.log((m[n] + 1) / (t[n] + 1)) for n in range(2, max_n + 1)]
    mean_log = sum(logs[1:], logs[0]) / max_n
    bp = F.when(F.col("_c") > F.col("_r"), F.lit(1.0)).otherwise(F.exp(1 - F.col("_r") / F.col("_c")))
    bleu = F.when((F.col("_c") == 0) | (m[1] == 0), F.lit(0.0)).otherwise(100 * bp * F.exp(mean_log))
    return res.select(*key, bleu.alias("bleu"))


def compare_prompts(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Count, mean and exact median sentence score per override prompt and registry version.

    The median is computed by a distributed sort (``exact_percentiles``), so a
    group with most of the samples is not gathered into one task.
    """
    ev = object_events(log).where(F.col("type") == "metrics")
    score = J.number_at(F.col("_v"), "$.sacrebleu_sentence_score")
    scored = ev.select("run_id", "sample_id", "line_no", score.alias("_s")).where(
        F.col("_s").isNotNull() & ~F.isnan("_s"))
    first = scored.groupBy("run_id", "sample_id").agg(F.min_by("_s", "line_no").alias("score"))
    g = first.join(runs.select("run_id", "override_prompt", "registry_version"), "run_id", "inner")
    keys = ["override_prompt", "registry_version"]
    stats = g.groupBy(*keys).agg(F.count(F.lit(1)).alias("samples"), F.avg("score").alias("mean_score"))
    med = exact_percentiles(g, keys, "score", {"median_score": 0.5}).drop("n")
    return join_null_safe(stats, med, keys, "left").select(*keys, "samples", "mean_score", "median_score")


COMPARE_PROMPTS_SQL = _DUCK_LOG + """
, sc as (
  select run_id, sample_id, line_no, json_extract(data, '$.sacrebleu_sentence_score')::double as s
  from oev where type = 'metrics' and sample_id is not null
    and json_type(data, '$.sacrebleu_sentence_score') in ('BIGINT', 'UBIGINT', 'DOUBLE')
),
f as (select run_id, sample_id, arg_min_null(s, line_no) as score from sc where not isnan(s) group by all)
select r.override_prompt, r.registry_version, count(*) as samples, avg(score) as mean_score,
  quantile_cont(score, 0.5) as median_score
from f join eval_runs r using (run_id) group by all
"""
