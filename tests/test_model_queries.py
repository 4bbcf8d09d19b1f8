"""Every model query runs on the small sample tables and keeps what its result promises."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from revcast.plans import modelling as MO
from revcast.schema import FEATURES


@pytest.fixture(scope="module")
def data(spark, small_tables):
    return MO.trimmed_training(spark, small_tables).cache()


@pytest.fixture
def run(spark, small_tables, data, monkeypatch):
    """Runs a query; the training table is built once for all of them."""
    monkeypatch.setattr(MO, "trimmed_training", lambda *_: data)
    return lambda query: query(spark, small_tables).collect()


@pytest.mark.parametrize("query", [MO.rf_fit, MO.rf_fit_mtry, MO.gbt_fit])
def test_fits_beat_the_mean_on_their_training_rows(run, data, query):
    rows, deviation = data.agg(F.count("*"), F.stddev_pop("label")).first()
    (found,) = run(query)
    assert found["rows"] == rows and 0 <= found["train_rmse"] < deviation


def test_every_row_gets_one_prediction(run, data):
    found = run(MO.predict)
    keys = lambda rows: sorted((r["channel_id"], r["window_start"], r["fold"]) for r in rows)
    assert keys(found) == keys(data.collect())
    assert all(math.isfinite(r["prediction"]) for r in found)


def test_importances_cover_all_predictors(run):
    found = run(MO.feature_importance)
    assert [r["feature"] for r in found] == FEATURES
    assert math.isclose(sum(r["importance"] for r in found), 1.0) and all(math.isfinite(r["permutation_increase"]) for r in found)


def test_fold_errors_agree_between_the_boosting_queries(run, data):
    curve = run(MO.gbt_learning_curve)
    assert len(curve) == 5 * 20
    best = {}
    for r in sorted(curve, key=lambda r: r["round"]):
        if r["fold"] not in best or r["test_rmse"] < best[r["fold"]][1]:
            best[r["fold"]] = (r["round"], r["test_rmse"])
    for query in (MO.best_iteration, MO.gbt_cross_validate, MO.gbt_refit_best):
        for fold, rounds, error in run(query):
            assert rounds == best[fold][0] and math.isclose(error, best[fold][1], rel_tol=1e-6)
    forest = run(MO.rf_cross_validate)
    assert sum(r["test_rows"] for r in forest) == data.count() and all(math.isfinite(r["rmse"]) for r in forest)


def test_comparison_summarises_both_models_on_both_tables(run):
    found = run(MO.compare_models)
    assert {(r["model"], r["variant"]) for r in found} == {(m, v) for m in ("random_forest", "boosted_trees") for v in ("raw", "trimmed")}
    assert all(r["folds"] == 5 and 0 <= r["min_rmse"] <= r["mean_rmse"] <= r["max_rmse"] for r in found)


def test_bins_change_the_forest_alone(run):
    found = run(MO.forest_bin_comparison)
    sizes = {b: sorted((r["fold"], r["train_rows"], r["test_rows"]) for r in found if r["max_bins"] == b) for b in (32, 50)}
    assert len(sizes[32]) == 5 and sizes[32] == sizes[50]
