"""Non-dominated sorting and crowding distance of multi-objective trials.

Candidates are COMPLETE trials of studies with two or more objectives whose
final values hold no NaN. Fronts are peeled in rounds: in each round a
trial stays in the current front unless another remaining trial of its
study dominates it. For two objectives the dominance test is an exclusive
running minimum over a distributed sort of the distinct points (no pairs
are formed). For more objectives each part of a study is reduced to its own
front before parts meet, so no task holds a whole study.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expframe.functions.ordering import running_aggregates
from expframe.operators.trials import minimizes
from expframe.session import ship_package, work_dir


def _oriented(outcomes: DataFrame, studies: DataFrame) -> DataFrame:
    """Candidates with objectives turned into 'smaller is better' arrays ``_f``."""
    multi = studies.where(F.size("objectives") >= 2).select(
        "study_id", F.transform("objectives", lambda o: minimizes(o["goal"])).alias("_mins"))
    c = outcomes.where(F.col("state") == "COMPLETE").join(multi, "study_id")
    c = c.where(~F.exists("final_values", lambda v: F.isnan(v) | v.isNull()))
    f = F.zip_with("final_values", "_mins", lambda v, m: F.when(m, v).otherwise(-v))
    return c.select("study_id", "trial_id", "final_values", f.alias("_f"), F.size("_mins").alias("_d"))


def _front_2d(rem: DataFrame) -> DataFrame:
    """Trials of ``rem`` (2 objectives) that no other remaining trial dominates.

    Distinct points are sorted by (f1, f2). A point is dominated exactly
    when an earlier distinct point has f2 <= its f2, so the test is an
    exclusive running minimum of f2, computed by key-range slices; trials
    then join back to their point.
    """
    x = rem.select("study_id", "trial_id", F.col("_f")[0].alias("_a"), F.col("_f")[1].alias("_b"))
    pts = x.select("study_id", "_a", "_b").distinct()
    prior = running_aggregates(pts, ["study_id"], ["_a", "_b"], {"_prior": (F.col("_b"), "min")}, inclusive=False)
    front = prior.where(F.col("_prior").isNull() | (F.col("_prior") > F.col("_b")))
    return x.join(front.select("study_id", "_a", "_b"), ["study_id", "_a", "_b"], "left_semi").select(
        "study_id", "trial_id")


def _dominated(f: np.ndarray) -> np.ndarray:
    """Which rows another row dominates: no worse in any column and better in one.

    A row that dominates comes first in lexicographic order, so in this order a row
    has to meet only the undominated ones before it.
    """
    out, front, n = np.zeros(len(f), bool), np.empty_like(f), 0
    for i in np.lexsort(f.T[::-1]):
        out[i] = np.any(np.all(front[:n] <= f[i], 1) & np.any(front[:n] < f[i], 1))
        if not out[i]:
            front[n] = f[i]
            n += 1
    return out


def _front_nd(rem: DataFrame, part_trials: int) -> DataFrame:
    """Trials of ``rem`` (any number of objectives) that no other remaining trial dominates.

    A study is dealt into parts of about ``part_trials``. Each part is reduced to its own front, and only
    these survivors meet, one pair of parts in a task. That loses no dominated trial: whatever
    dominates it is on its part's front or is itself dominated by a trial there.
    """
    ship_package(rem.sparkSession)
    sizes = rem.groupBy("study_id").agg(F.ceil(F.count("trial_id") / part_trials).cast("int").alias("_parts"))
    dealt = rem.join(sizes, "study_id").select(
        "study_id", "trial_id", "_f", "_parts", F.pmod(F.xxhash64("trial_id"), "_parts").cast("int").alias("_part"))

    def local_front(trials: pd.DataFrame) -> pd.DataFrame:
        return trials[~_dominated(np.array(trials["_f"].tolist(), float))]

    def beaten(trials: pd.DataFrame) -> pd.DataFrame:
        return trials.loc[_dominated(np.array(trials["_f"].tolist(), float)), ["study_id", "trial_id"]]

    survivors = dealt.groupBy("study_id", "_part").applyInPandas(local_front, dealt.schema).checkpoint()
    met = (survivors.where("_parts > 1").withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
           .where("_other != _part").groupBy("study_id", F.least("_part", "_other"), F.greatest("_part", "_other"))
           .applyInPandas(beaten, "study_id long, trial_id long"))
    return survivors.select("study_id", "trial_id").join(met, ["study_id", "trial_id"], "left_anti")


def pareto_rank(outcomes: DataFrame, studies: DataFrame, max_rounds: int | None = None,
                part_trials: int = 4096) -> DataFrame:
    """Front number (1 = non-dominated) and crowding distance per candidate trial.

    ``part_trials`` is how many trials of a study with more than two objectives one task compares.
    """
    spark = outcomes.sparkSession
    work_dir(spark)
    cand = _oriented(outcomes, studies).checkpoint()
    remaining = cand
    fronts = []
    k = 0
    while True:
        k += 1
        two = remaining.where(F.col("_d") == 2)
        more = remaining.where(F.col("_d") > 2)
        front = _front_2d(two).unionByName(_front_nd(more, part_trials)).withColumn("front", F.lit(k)).checkpoint()
        if front.isEmpty():
            break
        fronts.append(front)
        remaining = remaining.join(front, ["study_id", "trial_id"], "left_anti").checkpoint()
        if remaining.isEmpty() or (max_rounds and k >= max_rounds):
            break
    if not fronts:
        return spark.createDataFrame([], "study_id long, trial_id long, front int, crowding double")
    allf = fronts[0]
    for f in fronts[1:]:
        allf = allf.unionByName(f)
    ranked = cand.join(allf, ["study_id", "trial_id"])
    return crowding(ranked)


def crowding(ranked: DataFrame) -> DataFrame:
    """Crowding distance within each (study, front), summed over objectives.

    Sorted by (value, trial_id), a trial's previous value is the running
    maximum of the values before it and its next value the running minimum
    of the values after it, so both come from slice-wise running aggregates
    instead of a window over the whole front.
    """
    x = ranked.select("study_id", "trial_id", "front", F.posexplode("final_values").alias("_j", "_v"))
    g = ["study_id", "front", "_j"]
    prev = running_aggregates(x, g, ["_v", "trial_id"], {"_prev": (F.col("_v"), "max")}, inclusive=False)
    both = running_aggregates(prev, g, [-F.col("_v"), -F.col("trial_id")], {"_next": (F.col("_v"), "min")},
                              inclusive=False)
    span = x.groupBy(*g).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    y = both.join(span, g)
    part = (F.when(F.col("_prev").isNull() | F.col("_next").isNull(), F.lit(float("inf")))
            .when(F.col("_hi") == F.col("_lo"), F.lit(0.0))
            .otherwise((F.col("_next") - F.col("_prev")) / (F.col("_hi") - F.col("_lo"))))
    return y.groupBy("study_id", "trial_id", "front").agg(F.sum(part).alias("crowding")).select(
        "study_id", "trial_id", F.col("front").cast("int"), "crowding")
