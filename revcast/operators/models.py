"""Regression forests and boosted trees on assembled feature tables, with fold-wise scoring.

Every fit is an MLlib job over a distributed table; only fitted models and one number per fold
or boosting round reach the driver. Fold loops run their independent fits on concurrent threads,
so a cluster (or the local cores) works on all folds at once.

Boosting: the original analysis adds each round's tree at full weight (learning rate 1). MLlib's
squared-error boosting fits each later tree to twice the residual, so the equivalent step size
is half the learning rate.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 100
    max_depth: int = 5
    max_bins: int = 32
    features_per_split: str = "auto"
    min_rows_per_leaf: int = 1
    seed: int = 1
    #: Remember each row's node between levels instead of sending all trees to every task: pays for deep trees.
    cache_nodes: bool = False

    def learner(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol="features",
            labelCol="label",
            numTrees=self.trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            featureSubsetStrategy=self.features_per_split,
            minInstancesPerNode=self.min_rows_per_leaf,
            cacheNodeIds=self.cache_nodes,
            seed=self.seed,
        )


@dataclass(frozen=True)
class BoostingSettings:
    rounds: int = 20
    max_depth: int = 6
    learning_rate: float = 1.0
    max_bins: int = 32
    seed: int = 1

    def learner(self, rounds: int | None = None) -> GBTRegressor:
        return GBTRegressor(
            featuresCol="features",
            labelCol="label",
            lossType="squared",
            maxIter=rounds or self.rounds,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            stepSize=self.learning_rate / 2.0,
            seed=self.seed,
        )


# Settings of the revenue projection: a 100-tree forest, a deep 200-tree forest trying 5 of the
# 15 predictors per split, and 20 unshrunk boosting rounds of depth 6.
FOREST = ForestSettings()
DEEP_FOREST = ForestSettings(trees=200, max_depth=30, features_per_split="5", min_rows_per_leaf=5, cache_nodes=True)
BOOSTING = BoostingSettings()


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Root mean squared error over the rows of a scored table."""
    return scored.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))).first()[0]


def fit_forest(train: DataFrame, settings: ForestSettings = FOREST) -> RandomForestRegressionModel:
    return settings.learner().fit(train)


def fit_forest_parts(train: DataFrame, settings: ForestSettings, parts: int = 8) -> list[RandomForestRegressionModel]:
    """A large forest as ``parts`` smaller ones of differing seeds, fitted at the same time.

    Trees are independent of each other, and the driver grows all trees of one fit on a single thread, which
    takes most of the time for deep ones. :func:`mean_prediction` joins the parts again.
    """
    sizes = [len(range(i, settings.trees, parts)) for i in range(min(parts, settings.trees))]
    members = [replace(settings, trees=n, seed=settings.seed + i) for i, n in enumerate(sizes)]
    return in_parallel(lambda member: fit_forest(train, member), members)


def mean_prediction(models: list[RandomForestRegressionModel], table: DataFrame) -> DataFrame:
    """``table`` with the ``prediction`` of the one forest that ``models`` are parts of: the mean over all trees."""
    trees, names = sum(m.getNumTrees for m in models), [f"_part{i}" for i in range(len(models))]
    for model, name in zip(models, names):
        table = model.copy({model.predictionCol: name}).transform(table)
    total = reduce(lambda a, b: a + b, [F.col(name) * m.getNumTrees for m, name in zip(models, names)])
    return table.withColumn("prediction", total / trees).drop(*names)


def fit_boosting(train: DataFrame, settings: BoostingSettings = BOOSTING, rounds: int | None = None) -> GBTRegressionModel:
    return settings.learner(rounds).fit(train)


def learning_curve(model: GBTRegressionModel, data: DataFrame) -> list[float]:
    """RMSE of the model made of the first 1, 2, ... trees on ``data``."""
    return [math.sqrt(v) for v in model.evaluateEachIteration(data, "squared")]


def best_round(curve: list[float]) -> int:
    """1-based round with the smallest error; the earliest on ties."""
    best = min(curve)
    return next(i for i, v in enumerate(curve, start=1) if v == best)


def in_parallel(fn, items: list, workers: int | None = None) -> list:
    """Apply ``fn`` to each item on concurrent threads (each submits its own Spark jobs)."""
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=workers or len(items)) as pool:
        return list(pool.map(fn, items))


@dataclass
class FoldResult:
    fold: int
    train_rows: int
    test_rows: int
    rmse: float | None
    model: object
    best_round: int | None = None
    train_curve: list[float] | None = None
    test_curve: list[float] | None = None


def forest_folds(folded: DataFrame, folds: list[int], settings: ForestSettings = FOREST) -> list[FoldResult]:
    """Per fold: fit the forest on the other folds and score the fold."""

    def run(k: int) -> FoldResult:
        train = folded.where(F.col("fold") != k)
        test = folded.where(F.col("fold") == k)
        model = fit_forest(train, settings)
        scored = model.transform(test)
        return FoldResult(k, train.count(), test.count(), rmse(scored), model)

    return in_parallel(run, folds)


def boosting_folds(folded: DataFrame, folds: list[int], settings: BoostingSettings = BOOSTING) -> list[FoldResult]:
    """Per fold: fit all rounds on the other folds, record train and held-out curves, and pick
    the round with the lowest held-out error. The fold's score is the curve at that round, which
    equals a refit with that many rounds (same seed, no subsampling)."""

    def run(k: int) -> FoldResult:
        train = folded.where(F.col("fold") != k)
        test = folded.where(F.col("fold") == k)
        model = fit_boosting(train, settings)
        train_curve = learning_curve(model, train)
        test_curve = learning_curve(model, test)
        b = best_round(test_curve)
        return FoldResult(k, train.count(), test.count(), test_curve[b - 1], model, b, train_curve, test_curve)

    return in_parallel(run, folds)
