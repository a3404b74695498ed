"""Eval registry, task catalog and benchmark-suite status.

The registry and the task listing are small configuration tables; they are
broadcast behind a size check when joined to per-run tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from expframe.functions.ordering import positions

# A registry name is versioned when it ends with word characters, '.' or '-',
# 'v' and exactly one digit (e.g. 'a.dev.v0', but not 'a.v10').
VERSIONED_NAME = r"(?U)\w+[.\-]v\d$"


def registry_effective(registry: DataFrame) -> DataFrame:
    """Per path, only the rows of the greatest layer: an overlay file replaces the base file."""
    top = registry.groupBy("path").agg(F.max("layer").alias("_top"))
    kept = registry.join(top, "path").where(F.col("layer") == F.col("_top"))
    return kept.select("path", "pos", "layer", "name", "id", "args", "eval_class")


REGISTRY_EFFECTIVE_SQL = """
select path, pos, layer, name, id, args, eval_class from eval_registry r
where layer = (select max(layer) from eval_registry r2 where r2.path = r.path)
"""


def _stem(path_col):
    return F.regexp_replace(F.element_at(F.split(path_col, "/"), -1), r"\.yaml$", "")


def resolve_eval_names(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid name, file-stem alias, or invalid, per run.

    A file stem maps to the unversioned name with the smallest ``pos`` in
    that file; when several files share a stem the greatest path wins.
    """
    reg = registry_effective(registry)
    unv = reg.where(~F.col("name").rlike(VERSIONED_NAME))
    valid = unv.select(F.col("name").alias("_valid")).distinct()
    by_stem = (unv.groupBy("path").agg(F.min_by("name", "pos").alias("_first"))
               .withColumn("_stem", _stem(F.col("path")))
               .groupBy("_stem").agg(F.max_by("_first", "path").alias("_stem_name")))
    r = (runs.select("run_id", "eval_name")
         .join(valid, F.col("eval_name") == F.col("_valid"), "left")
         .join(by_stem, F.col("eval_name") == F.col("_stem"), "left"))
    resolved = F.when(F.col("_valid").isNotNull(), F.col("eval_name")).otherwise(F.col("_stem_name"))
    status = (F.when(F.col("_valid").isNotNull(), F.lit("valid"))
              .when(F.col("_stem_name").isNotNull(), F.lit("stem")).otherwise(F.lit("invalid")))
    return r.select("run_id", "eval_name", resolved.alias("resolved_name"), status.alias("status"))


_DUCK_REG = """
with reg as (select * from eval_registry r
             where layer = (select max(layer) from eval_registry r2 where r2.path = r.path)),
unv as (select * from reg where not regexp_matches(name, '[\\p{L}\\p{N}_]+[.\\-]v[\\p{N}]$')),
valid as (select distinct name from unv),
firsts as (select path, arg_min_null(name, pos) as first_name,
                  regexp_replace(string_split(path, '/')[-1], '\\.yaml$', '') as stem
           from unv group by path),
stems as (select stem, arg_max_null(first_name, path) as stem_name from firsts group by stem),
res as (
  select r.run_id, r.eval_name,
    case when v.name is not null then r.eval_name else s.stem_name end as resolved_name,
    case when v.name is not null then 'valid' when s.stem_name is not null then 'stem' else 'invalid' end as status
  from eval_runs r left join valid v on r.eval_name = v.name left join stems s on r.eval_name = s.stem
)
"""

RESOLVE_EVAL_NAMES_SQL = _DUCK_REG + "select * from res"


def resolve_eval_datasets(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """The JSON-lines dataset arguments behind each run's resolved eval name."""
    names = resolve_eval_names(runs, registry).where(F.col("resolved_name").isNotNull())
    reg = registry_effective(registry)
    first_file = reg.groupBy(F.col("name").alias("resolved_name")).agg(F.min("path").alias("_file"))
    alias = reg.select(F.col("path").alias("_file"), F.col("name").alias("resolved_name"),
                       F.col("id").alias("_target"))
    entry = reg.select(F.col("path").alias("_file"), F.col("name").alias("_target"), F.col("args").alias("_args"))
    x = (names.join(first_file, "resolved_name", "left")
         .join(alias, ["_file", "resolved_name"], "left")
         .join(entry, ["_file", "_target"], "left"))
    ds = F.map_filter("_args", lambda k, v: v.endswith(".jsonl"))
    x = x.withColumn("_ds", F.when(F.col("_target").isNotNull(), ds))
    ok = (x.where(F.size("_ds") > 0)
          .select("run_id", "resolved_name", F.explode("_ds").alias("arg_name", "arg_value"))
          .withColumn("status", F.lit("ok")))
    missing = (x.where(F.coalesce(F.size("_ds"), F.lit(0)) <= 0)
               .select("run_id", "resolved_name", F.lit(None).cast("string").alias("arg_name"),
                       F.lit(None).cast("string").alias("arg_value"), F.lit("no_dataset").alias("status")))
    return ok.unionByName(missing)


RESOLVE_EVAL_DATASETS_SQL = _DUCK_REG + """
, ff as (select name, min(path) as file from reg group by name),
x as (
  select res.run_id, res.resolved_name, a.id as target, e.args as args
  from res left join ff on res.resolved_name = ff.name
  left join reg a on a.path = ff.file and a.name = res.resolved_name
  left join reg e on e.path = ff.file and e.name = a.id
  where res.resolved_name is not null
),
kv as (select run_id, resolved_name, unnest(map_keys(args)) as k, unnest(map_values(args)) as v from x
       where target is not null and args is not null),
ok as (select run_id, resolved_name, k as arg_name, v as arg_value, 'ok' as status from kv where ends_with(v, '.jsonl'))
select * from ok
union all
select run_id, resolved_name, null, null, 'no_dataset' from x
where not exists (select 1 from ok where ok.run_id = x.run_id)
"""


def task_catalog(listing: DataFrame, denied: DataFrame) -> DataFrame:
    """Sorted runnable tasks: unnamed tasks, sandboxed items and denied names dropped.

    Positions come from a distributed range sort (``positions``), not a
    window over the whole catalog in one task.
    """
    items = listing.where(~F.coalesce(F.map_contains_key("metadata", F.lit("sandbox")), F.lit(False)))
    tasks = (items.select("item_id", F.posexplode("tasks").alias("_i", "_t"))
             .select("item_id", "_i", F.col("_t.name").alias("name")).where(F.col("name").isNotNull()))
    deny = denied.select("name").distinct()
    kept = tasks.join(deny, "name", "left_anti")
    ranked = positions(kept, [], ["name", "item_id", "_i"])
    return ranked.select(F.col("pos").cast("bigint").alias("pos"), "name")


TASK_CATALOG_SQL = """
with items as (select * from task_listing where metadata is null or not map_contains(metadata, 'sandbox')),
t as (select item_id, unnest(tasks).name as name from items),
k as (select * from t where name is not null and name not in (select name from task_denylist))
select row_number() over (order by name, item_id)::bigint as pos, name from k
"""


def task_status(results: DataFrame) -> DataFrame:
    """Per suite run: tasks, the sorted failed task names and whether the run failed.

    A task succeeded if a row with its greatest attempt has ``success``
    true; a lost outcome (null) counts as not succeeded.
    """
    r = results.dropDuplicates()
    per_task = r.groupBy("run_id", "task").agg(
        F.max(F.struct(F.col("attempt"), F.coalesce(F.col("success"), F.lit(False)).alias("ok"))).alias("_last"))
    failed = ~F.col("_last.ok")
    return per_task.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sort_array(F.collect_list(F.when(failed, F.col("task")))).alias("failed_tasks"),
        F.max(failed).alias("run_failed"))


TASK_STATUS_SQL = """
with r as (select distinct * from task_results),
m as (select run_id, task, max(attempt) as a from r group by all),
t as (select r.run_id, r.task, bool_or(coalesce(r.success, false)) as ok
      from r join m on r.run_id = m.run_id and r.task is not distinct from m.task
        and r.attempt is not distinct from m.a
      group by all)
select run_id, count(*) as tasks, list_sort(coalesce(list(task) filter (where not ok and task is not null), [])) as failed_tasks,
  bool_or(not ok) as run_failed
from t group by run_id
"""
