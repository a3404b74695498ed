"""Declared schemas of the experiment tables and a reader that uses them.

Reading with a declared schema skips inference (an extra scan at scale) and
keeps column types stable when a file set holds differently typed columns.
Callers pass the folder holding ``<name>.parquet`` (a file or a folder of
part files); only the columns a job selects are read, because Catalyst
prunes the scan to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "eval_log": ("run_id string, line_no bigint, spec string, final_report string, "
                 "event_id bigint, sample_id string, type string, data string, "
                 "created_at timestamp"),
    "eval_runs": ("run_id string, eval_name string, model_name string, override_prompt string, "
                  "registry_version string, max_samples bigint, created_at timestamp"),
    "price_rates": "priority int, pattern string, usd_per_1k double",
    "eval_registry": ("layer int, path string, pos int, name string, id string, "
                      "args map<string,string>, eval_class string"),
    "task_listing": "item_id bigint, tasks array<struct<name:string>>, metadata map<string,string>",
    "task_denylist": "name string",
    "task_results": ("run_id string, model string, task string, attempt int, success boolean, "
                     "error string, finished_at timestamp"),
    "score_summaries": ("run_id string, task string, model string, evaluation_object_ref string, "
                        "output map<string,map<string,double>>, logged_at timestamp"),
    "studies": ("study_id bigint, study_name string, objectives array<struct<name:string,goal:string>>, "
                "search_space string, pruner string, sampler string, run_cap int, created_at timestamp"),
    "trials": ("trial_id bigint, study_id bigint, number bigint, run_id string, run_state string, "
               "params string, proposed_at timestamp, ended_at timestamp"),
    "metric_history": "run_id string, _step bigint, metric string, value double, logged_at timestamp",
    "completion_calls": ("call_id bigint, request_id bigint, run_id string, model_name string, "
                         "prompt string, options string, attempt int, response string, error string, "
                         "called_at timestamp"),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "customer": ("c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                 "c_mktsegment string"),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).eval_log`` reads one table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
