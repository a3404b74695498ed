"""Properties on generated data: ordering helpers equal plain pandas, at any partitioning."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from expframe.functions import ordering
from expframe.operators import chat

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.integers(min_value=-5, max_value=5),
              st.one_of(st.none(), st.floats(min_value=-100, max_value=100, allow_nan=False))),
    min_size=1, max_size=60)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows, parts):
    df = spark.createDataFrame([(i, g, k, v) for i, (g, k, v) in enumerate(rows)],
                               "id long, g string, k int, v double")
    return df.repartition(parts)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=5), slices=st.integers(min_value=1, max_value=7))
def test_running_aggregates_match_pandas(spark, rows, parts, slices):
    df = _frame(spark, rows, parts)
    got = ordering.running_aggregates(df, ["g"], ["k", "id"],
                                      {"s": (F.col("v"), "sum"), "lo": (F.col("v"), "min"), "n": (F.lit(1), "sum")},
                                      inclusive=True, num_partitions=slices).toPandas()
    # SQL semantics: nulls are skipped, an empty sum is 0, an empty minimum is null
    want = {}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or "", rows[i][1], i))
    state = {}
    for i in order:
        g, _, v = rows[i]
        s_, lo, n = state.get(g, (0.0, None, 0))
        if v is not None:
            s_ += v
            lo = v if lo is None else min(lo, v)
        n += 1
        state[g] = (s_, lo, n)
        want[i] = (s_, lo, n)
    assert len(got) == len(rows)
    for r in got.itertuples():
        s_, lo, n = want[r.id]
        assert r.n == n
        assert math.isclose(r.s, s_, abs_tol=1e-9)
        assert (lo is None and pd.isna(r.lo)) or (lo is not None and math.isclose(r.lo, lo, abs_tol=1e-9))


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=5), q=st.floats(min_value=0, max_value=1))
def test_exact_percentiles_match_pandas(spark, rows, parts, q):
    df = _frame(spark, rows, parts)
    got = {r.g: (r.n, r.p) for r in ordering.exact_percentiles(df, ["g"], "v", {"p": q}).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "k", "v"]).dropna(subset=["v"])
    want = {}
    for g, grp in pdf.groupby(pdf.g.fillna("<null>")):
        want[None if g == "<null>" else g] = (len(grp), float(grp.v.quantile(q, interpolation="linear")))
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][0] == want[g][0] and math.isclose(got[g][1], want[g][1], rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(roles=st.lists(st.sampled_from(["system", "user", "assistant", None]), min_size=0, max_size=6))
def test_override_is_idempotent_when_a_non_system_message_exists(spark, roles):
    # Conversations made up for the test.
    msgs = [Row(role=r, content=f"m{i}") for i, r in enumerate(roles)]
    df = spark.createDataFrame([(msgs,)], "m array<struct<role:string,content:string>>")
    once = df.select(chat.replace_leading_system(F.col("m"), F.lit("NEW")).alias("m"))
    twice = once.select(chat.replace_leading_system(F.col("m"), F.lit("NEW")).alias("m"))
    a, b = once.first().m, twice.first().m
    assert a[0].role == "system" and a[0].content == "NEW"
    if any(r != "system" for r in roles):
        assert a == b
