"""Sweeps of distributed fits: a learnable task, pure noise, and trials that fail."""

import json
import random

from expframe.operators.tuning import draw_settings, tune_classifier

VECTORS = "vec_id long, embedding array<float>, label int"


def test_best_trial_and_failures(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.3) + (k == i % 3) for k in range(4)], i % 3 + 5) for i in range(300)]
    data = spark.createDataFrame([*rows, (300, None, 5), (301, [0.0] * 4, None)], VECTORS)
    settings = [{"epochs": 0, "learning_rate": 0.1}, {"epochs": 5, "learning_rate": 1e-5}, {"epochs": 10, "learning_rate": 0.9}]
    got = tune_classifier(data.where("vec_id % 4 != 0"), data.where("vec_id % 4 = 0"), settings, f"{tmp_path}/model",
                          f"{tmp_path}/losses").orderBy("trial").collect()
    assert [(r.trial, r.state, r.best) for r in got] == [(1, "FAIL", False), (2, "COMPLETE", False), (3, "COMPLETE", True)]
    assert [json.loads(r.params) for r in got] == settings and got[0].val_loss is got[0].accuracy is None
    assert got[2].val_loss < got[1].val_loss and got[2].accuracy > 0.9
    losses = {r.trial: r["count"] for r in spark.read.parquet(f"{tmp_path}/losses").groupBy("trial").count().collect()}
    assert set(losses) == {2, 3} and losses[3] > losses[2] and (tmp_path / "model").exists()


def test_noise_is_no_worse_than_the_commonest_label(spark, tmp_path):
    rng = random.Random(2)
    data = spark.createDataFrame([(i, [rng.random() for _ in range(8)], rng.choice([0, 1, 2, 2])) for i in range(240)], VECTORS)
    held_out = data.where("vec_id % 3 = 0")
    got = tune_classifier(data.where("vec_id % 3 != 0"), held_out, draw_settings(2), f"{tmp_path}/model", f"{tmp_path}/losses")
    assert got.where("best").first().accuracy >= held_out.where("label = 2").count() / held_out.count()
    assert draw_settings(2) == draw_settings(2) != draw_settings(2, seed=1)
