"""Forest and boosting fold loops on a small table the test builds: held-out accuracy against a
mean predictor, the chosen boosting round against a brute-force minimum, the refit claim, and
permutation importance on a label that depends on one predictor only."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from revcast.operators import models as M
from revcast.plans import pipeline as PI
from revcast.plans.modelling import permutation_increase
from revcast.schema import FEATURES

ROWS = 240


def _rows(seed: int = 7):
    rnd = random.Random(seed)
    out = []
    for i in range(ROWS):
        f = [rnd.uniform(0, 10) for _ in FEATURES]
        # the label follows the first predictor; the others are noise
        label = 3.0 * f[0] + rnd.gauss(0, 0.5)
        if i % 40 == 0:
            f[1] = 0.0  # odd rows: a zero in a noise column
        out.append((f"ch{i // 8:03d}", dt.date(2016, 5 + i % 8, 1), i % 5 + 1, Vectors.dense(f), label))
    return out


@pytest.fixture(scope="module")
def folded(spark):
    schema = StructType([
        StructField("channel_id", StringType()),
        StructField("window_start", DateType()),
        StructField("fold", IntegerType()),
        StructField("features", VectorUDT()),
        StructField("label", DoubleType()),
    ])
    return spark.createDataFrame(_rows(), schema).cache()


def _mean_baseline(folded, k):
    mean = folded.where(F.col("fold") != k).agg(F.avg("label")).first()[0]
    test = folded.where(F.col("fold") == k).withColumn("prediction", F.lit(mean))
    return M.rmse(test)


def test_forest_folds_beat_the_mean(folded):
    results = M.forest_folds(folded, [1, 2, 3, 4, 5], M.ForestSettings(trees=20))
    assert [r.fold for r in results] == [1, 2, 3, 4, 5]
    assert sum(r.test_rows for r in results) == ROWS
    assert all(r.train_rows + r.test_rows == ROWS for r in results)
    for r in results:
        assert math.isfinite(r.rmse) and r.rmse >= 0
        assert r.rmse < 0.5 * _mean_baseline(folded, r.fold)


def test_boosting_best_round_and_refit(folded):
    settings = M.BoostingSettings(rounds=8, max_depth=3)
    results = M.boosting_folds(folded, [1, 2], settings)
    for r in results:
        assert len(r.train_curve) == len(r.test_curve) == 8
        # brute force: the earliest round with the smallest held-out error
        best = min(range(8), key=lambda i: (r.test_curve[i], i)) + 1
        assert r.best_round == best
        assert r.rmse == pytest.approx(r.test_curve[best - 1])
        # a refit with the chosen number of rounds scores the same on the fold
        refit = M.fit_boosting(folded.where(F.col("fold") != r.fold), settings, rounds=r.best_round)
        assert M.rmse(refit.transform(folded.where(F.col("fold") == r.fold))) == pytest.approx(r.rmse, rel=1e-9)
        assert r.rmse < _mean_baseline(folded, r.fold)


def test_learning_rate_one_halves_the_step():
    learner = M.BoostingSettings().learner()
    assert learner.getStepSize() == 0.5 and learner.getMaxIter() == 20 and learner.getLossType() == "squared"


def test_best_round_ties_take_the_earliest():
    assert M.best_round([3.0, 2.0, 2.0, 5.0]) == 2
    assert M.best_round([1.0]) == 1


def test_permutation_ranks_the_signal_first(folded):
    train, test = folded.where(F.col("fold") != 1), folded.where(F.col("fold") == 1)
    model = M.fit_forest(train, M.ForestSettings(trees=20))
    rise = permutation_increase(model, test)
    assert sorted(rise) == list(range(len(FEATURES)))
    assert max(rise, key=rise.get) == 0
    assert rise[0] > 10 * max(abs(v) for j, v in rise.items() if j != 0)


def test_permutation_keeps_each_column_a_permutation(spark, folded):
    # With one bucket, shuffling a column must keep its multiset of values: the error of a model
    # that ignores every predictor does not move.
    test = folded.where(F.col("fold") == 2)
    constant = M.fit_forest(test.withColumn("label", F.lit(4.0)), M.ForestSettings(trees=2))
    rise = permutation_increase(constant, test)
    assert all(abs(v) < 1e-9 for v in rise.values())


def test_forest_parts_predict_as_one_forest(folded):
    parts = M.fit_forest_parts(folded, M.ForestSettings(trees=7, max_depth=3), parts=3)
    assert [m.getNumTrees for m in parts] == [3, 2, 2]
    row = M.mean_prediction(parts, folded).orderBy("channel_id", "window_start").first()
    trees = [t.predict(row["features"]) for m in parts for t in m.trees]
    assert row["prediction"] == pytest.approx(sum(trees) / 7)


def test_training_partitions_follow_the_rows(folded, monkeypatch):
    keys = ["channel_id", "window_start"]
    stored = [PI.ready_to_fit(t, keys) for t in (folded.repartition(50), folded.orderBy(F.desc("label")))]
    assert [t.rdd.getNumPartitions() for t in stored] == [1, 1]
    assert stored[0].collect() == stored[1].collect()
    monkeypatch.setattr(PI, "ROWS_PER_TASK", 100)
    assert PI.ready_to_fit(folded, keys).rdd.getNumPartitions() == 3
