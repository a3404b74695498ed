"""Inference latency before and after model optimisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expframe.functions.ordering import exact_percentiles, join_null_safe, positions


def latency_compare(timings: DataFrame, warmup: int = 50) -> DataFrame:
    """Mean, p50, p95 per model and variant after dropping warm-up rounds, plus speed-up.

    ``timings`` has ``model``, ``variant`` ('before'/'after'), ``seq`` (the
    order of rounds) and ``time_ms``, which decides between equal ``seq``, NaN last. Round numbers come from a distributed
    ranking, so a model with most of the rounds is not ordered in one task.
    """
    t = timings.where(F.col("time_ms").isNotNull() & F.col("model").isNotNull())
    ranked = positions(t, ["model", "variant"], ["seq", "time_ms"], name="round")
    kept = ranked.where(F.col("round") > warmup)
    g = kept.groupBy("model", "variant").agg(F.count(F.lit(1)).alias("_n"), F.avg("time_ms").alias("_mean"))
    pct = exact_percentiles(kept, ["model", "variant"], "time_ms", {"_p50": 0.5, "_p95": 0.95}).drop("n")
    stats = join_null_safe(g, pct, ["model", "variant"], "left")
    wide = stats.groupBy("model").pivot("variant", ["before", "after"]).agg(
        F.first("_n").alias("n"), F.first("_mean").alias("mean"), F.first("_p50").alias("p50"),
        F.first("_p95").alias("p95"))
    c = lambda v, s: F.col(f"{v}_{s}")
    speedup = F.when(c("after", "mean").isNotNull() & (c("after", "mean") != 0), c("before", "mean") / c("after", "mean"))
    return wide.select("model",
                       F.coalesce(c("before", "n"), F.lit(0)).cast("bigint").alias("n_before"),
                       F.coalesce(c("after", "n"), F.lit(0)).cast("bigint").alias("n_after"),
                       c("before", "mean").alias("mean_before"), c("after", "mean").alias("mean_after"),
                       c("before", "p50").alias("p50_before"), c("after", "p50").alias("p50_after"),
                       c("before", "p95").alias("p95_before"), c("after", "p95").alias("p95_after"),
                       speedup.alias("speedup"))


LATENCY_COMPARE_SQL = """
with t as (select event_type as model, case when event_id % 2 = 0 then 'before' else 'after' end as variant,
             event_id, value as time_ms from events where value is not null and event_type is not null),
r as (select *, row_number() over (partition by model, variant order by event_id, time_ms) as rnd from t),
k as (select * from r where rnd > 50),
s as (select model, variant, count(*) n, avg(time_ms) m, quantile_cont(time_ms, 0.5) p50,
        quantile_cont(time_ms, 0.95) p95 from k group by all),
b as (select * from s where variant = 'before'), a as (select * from s where variant = 'after'),
ms as (select distinct model from k)
select ms.model, coalesce(b.n, 0)::bigint as n_before, coalesce(a.n, 0)::bigint as n_after,
  b.m as mean_before, a.m as mean_after, b.p50 as p50_before, a.p50 as p50_after, b.p95 as p95_before,
  a.p95 as p95_after, case when a.m is not null and a.m <> 0 then b.m / a.m end as speedup
from ms left join b using (model) left join a using (model)
"""
