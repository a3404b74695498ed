"""Registry files, combined pruning rules and generated media."""

import hashlib
import os
import tempfile

import yaml
from pyspark.sql import functions as F

from expframe.operators import catalog, models, pruning, trials
from expframe.sources.registry import read_registry
from expframe.sources.tables import Tables


def test_registry_files_round_trip(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    table = Tables(spark, base).eval_registry
    root = tempfile.mkdtemp(prefix="registry-")
    files = {}
    for r in table.orderBy("layer", "path", "pos").collect():
        spec = {}
        if r.id is not None:
            spec["id"] = r.id
        if r.args is not None:
            spec["args"] = dict(r.args)
        if r.eval_class is not None:
            spec["class"] = r.eval_class
        files.setdefault((r.layer, r.path), []).append((r.name, spec))
    for (layer, path), entries in files.items():
        full = os.path.join(root, "base" if layer == 0 else "overlay", path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as f:
            yaml.safe_dump(dict(entries), f, sort_keys=False)
    got = read_registry(spark, os.path.join(root, "base"), os.path.join(root, "overlay"))
    cols = ["layer", "path", "pos", "name", "id", "args", "eval_class"]
    norm = lambda df: sorted(tuple(sorted(v.items()) if isinstance(v, dict) else v for v in r)
                             for r in df.select(*cols).collect())
    assert norm(got) == norm(table)
    assert norm(catalog.registry_effective(got)) == norm(catalog.registry_effective(table))


def test_patient_rule_with_inner_rule(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    steps = trials.metric_history_steps(t.metric_history, t.trials, t.studies)
    alone = pruning.prune_patient(steps, t.studies)
    inner = pruning.prune_median(steps, t.studies)
    both = pruning.prune_patient(steps, t.studies, inner=inner)
    want = (alone.join(inner.select("trial_id", "step", F.col("should_prune").alias("m")), ["trial_id", "step"])
            .select("study_id", "trial_id", "step", "value", (F.col("should_prune") & F.col("m")).alias("should_prune")))
    assert both.exceptAll(want).count() == 0 and want.exceptAll(both).count() == 0


def test_generated_media_is_reproducible_per_seed(spark, data_dir):
    calls = Tables(spark, os.path.join(data_dir, "sf0.001")).completion_calls

    def generator():
        class Digest:
            def generate(self, prompt, seed):
                return hashlib.sha256(f"{seed}:{prompt}".encode()).digest()
        return Digest()
    prompts = calls.select(F.col("call_id").alias("id"), "prompt", F.lit(1).cast("long").alias("seed"))
    a = {r.id: bytes(r.media) for r in models.generate_media(prompts, generator).collect()}
    b = {r.id: bytes(r.media) for r in models.generate_media(prompts.repartition(3), generator).collect()}
    c = {r.id: bytes(r.media) for r in models.generate_media(prompts.withColumn("seed", F.lit(2).cast("long")), generator).collect()}
    assert a == b and len(a) == calls.count()
    assert all(a[k] != c[k] for k in a)
