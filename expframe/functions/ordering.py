"""Order-dependent computations that stay parallel when one group is huge.

A window ``partitionBy(g).orderBy(o)`` sends every row of a group to one
task. When one run or study holds a large share of all rows, that task
becomes the straggler of the whole job. The helpers here instead

1. range-partition the rows by ``(group, order)``: a hot group is spread over
   many partitions and small groups share one;
2. write the rows once with the number of their partition, so that every later
   step and retry sees the same slices;
3. number rows (or sum values) inside each (group, slice), and add the total of
   all earlier slices of the same group. The slice table has at most
   (groups + partitions) rows, however skewed the data is.

Every input takes this one path, whatever its size. Rows with equal keys may
swap positions between runs; add a unique key as the last order column when
that matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from expframe.session import shuffle_partitions, work_dir

_SLICE = "_slice"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other (null is a group)."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, on=cond, how=how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_rk_{k}" for k in keys])


def _window(group: Sequence[str]):
    return Window.partitionBy(*group) if group else Window


def _sliced(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """``df`` in key order over ``n`` partitions, checkpointed with each row's partition as ``_slice``."""
    work_dir(df.sparkSession)
    return df.repartitionByRange(n, *keys).withColumn(_SLICE, F.spark_partition_id()).checkpoint()


_COMBINE = {
    "sum": lambda off, local: F.coalesce(off, F.lit(0)) + F.coalesce(local, F.lit(0)),
    "min": lambda off, local: F.least(off, local),
    "max": lambda off, local: F.greatest(off, local),
}
_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def running_aggregates(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                       aggs: dict[str, tuple[Column, str]], inclusive: bool = True,
                       num_partitions: int | None = None) -> DataFrame:
    """Running sum / min / max of columns within each group, in ascending order.

    ``aggs`` maps output name -> (Column, "sum" | "min" | "max"). With
    ``inclusive`` the current row counts, otherwise only earlier rows (an
    empty prefix gives null, or 0 for sums). Order columns are ascending
    (negate a number for descending order).
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    group = list(group_cols)
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    tmp = {name: f"_v_{i}" for i, name in enumerate(aggs)}
    base = _sliced(df.select("*", *[c.alias(o) for c, o in zip(_cols(order_cols), order_names)],
                             *[c.alias(tmp[name]) for name, (c, _) in aggs.items()]), [*group, *order_names], n)
    upper = Window.currentRow if inclusive else -1

    def finish(name: str, col: Column) -> Column:
        return (F.coalesce(col, F.lit(0)) if aggs[name][1] == "sum" else col).alias(name)
    local_w = Window.partitionBy(*group, _SLICE).orderBy(*order_names).rowsBetween(Window.unboundedPreceding, upper)
    local = base.select("*", *[_AGG[kind](tmp[name]).over(local_w).alias(f"_l_{tmp[name]}")
                               for name, (_, kind) in aggs.items()])
    slice_tot = base.groupBy(*group, _SLICE).agg(*[_AGG[kind](tmp[name]).alias(f"_t_{tmp[name]}")
                                                   for name, (_, kind) in aggs.items()])
    before_w = _window(group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_tot.select(*group, _SLICE, *[_AGG[kind](f"_t_{tmp[name]}").over(before_w).alias(f"_f_{tmp[name]}")
                                                 for name, (_, kind) in aggs.items()])
    joined = join_null_safe(local, offsets, [*group, _SLICE])
    return joined.select(*df.columns, *[
        finish(name, _COMBINE[kind](F.col(f"_f_{tmp[name]}"), F.col(f"_l_{tmp[name]}")))
        for name, (_, kind) in aggs.items()])


def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                   sums: dict[str, Column] | None = None, position: str | None = "pos",
                   num_partitions: int | None = None) -> DataFrame:
    """Add 1-based ``position`` and inclusive running sums within each group, ascending order."""
    aggs = {name: (c, "sum") for name, c in (sums or {}).items()}
    if position:
        aggs[position] = (F.lit(1), "sum")
    return running_aggregates(df, group_cols, order_cols, aggs, True, num_partitions)


def positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
              name: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """1-based row number within each group, computed without a per-group window."""
    return running_totals(df, group_cols, order_cols, None, position=name, num_partitions=num_partitions)


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      quantiles: dict[str, float | Column], count_name: str = "n") -> DataFrame:
    """Exact percentiles with linear interpolation, one row per group.

    For a group of n values and quantile q, the percentile is
    ``v[lo] + (v[hi] - v[lo]) * (r - lo)`` with ``r = q * (n - 1)``,
    ``lo = floor(r)``, ``hi = ceil(r)`` on 0-based ranks. ``quantiles`` maps
    output names to a fraction in [0, 1] or to a Column of the input that
    holds a per-group fraction. Null values are ignored. Equal values are
    counted before anything is ordered, so a very common value is one row.
    """
    group = list(group_cols)
    if not group:
        res = exact_percentiles(df.withColumn("_all", F.lit(0)), ["_all"], value_col, quantiles, count_name)
        return res.drop("_all")
    fractions = {k: (q if isinstance(q, Column) else F.lit(float(q))).cast("double") for k, q in quantiles.items()}
    counted = (df.where(F.col(value_col).isNotNull())
               .select(*group, F.col(value_col).alias("_x"), *[c.alias(f"_q_{k}") for k, c in fractions.items()])
               .groupBy(*group, "_x").agg(F.count(F.lit(1)).alias("_c"),
                                          *[F.max(f"_q_{k}").alias(f"_q_{k}") for k in fractions]))
    ranked = running_aggregates(counted, group, ["_x"], {"_last": (F.col("_c"), "sum")})
    whole = ranked.groupBy(*group).agg(F.sum("_c").alias(count_name),
                                       *[F.max(f"_q_{k}").alias(f"_q_{k}") for k in fractions])
    ranked = join_null_safe(ranked.drop(*[f"_q_{k}" for k in fractions]), whole, group)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("_last") - F.col("_c")) & (rank < F.col("_last")), F.col("_x")))
    r = {k: F.col(f"_q_{k}") * (F.col(count_name) - 1) for k in fractions}
    picked = ranked.groupBy(*group).agg(
        F.first(count_name).alias(count_name),
        *[c for k in r for c in (value_at(F.floor(r[k])).alias(f"_lo_{k}"), value_at(F.ceil(r[k])).alias(f"_hi_{k}"),
                                 F.first(r[k] - F.floor(r[k])).alias(f"_fr_{k}"))])
    return picked.select(*group, count_name, *[
        (F.col(f"_lo_{k}") + (F.col(f"_hi_{k}") - F.col(f"_lo_{k}")) * F.col(f"_fr_{k}")).alias(k) for k in r])


def first_rows(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
               n: int, name: str = "rn") -> DataFrame:
    """The first ``n`` rows per group by ``row_number``.

    With a constant ``n`` Spark plans a partial ``WindowGroupLimit`` before
    the shuffle, so a hot group only ships its local top n rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_cols(order_cols))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
