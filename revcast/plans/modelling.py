"""Revenue models: forests and boosted trees on the horizon tables, cross-validated by fold.

Training tables are assembled once per job and checkpointed, then every fold fit reads them.
"""

from __future__ import annotations

import statistics
from dataclasses import replace
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.feature import VectorAssembler

from revcast.operators import folds as FO
from revcast.operators import horizons as H
from revcast.operators import models as M
from revcast.operators import profiles as P
from revcast.plans import horizon_reports as HR
from revcast.plans import profiling as PF
from revcast.plans import validation as VA
from revcast.plans.pipeline import materialized, ready_to_fit, training_panel
from revcast.operators.ordering import with_position
from revcast.schema import FEATURES
from revcast.session import work_dir
from revcast.sources.tables import stage as written_stage
from revcast.sources.tables import write_table

FOLD_IDS = list(range(1, VA.FOLDS + 1))


def folded_vectors(table: DataFrame, refold: bool = True) -> DataFrame:
    """Keys, ``fold``, ``features`` and ``label`` of the usable rows of ``table``.

    With ``refold`` the folds are drawn on the usable rows themselves; otherwise ``table``
    already carries its folds.
    """
    usable = VA.usable_rows(table)
    folded = VA.kfold(usable) if refold else usable
    return ready_to_fit(VA.assemble(folded, keep=VA.KEY + ["fold"]), VA.KEY)


def trimmed_training(spark: SparkSession, tables: str) -> DataFrame:
    """The trimmed 14-day table with the folds of ``kfold_assign``, usable rows assembled."""
    return folded_vectors(VA.kfold(PF.trimmed_14d(spark, tables)), refold=False)


def rf_fit(spark: SparkSession, tables: str) -> DataFrame:
    """A 100-tree regression forest fitted on every trimmed 14-day row; its training error."""
    train = trimmed_training(spark, tables)
    model = M.fit_forest(train)
    rows = train.count()
    err = M.rmse(model.transform(train))
    return spark.createDataFrame(
        [("random_forest", M.FOREST.trees, len(FEATURES), rows, model.getOrDefault("maxDepth"), err)],
        "model string, trees int, features int, rows bigint, max_depth int, train_rmse double",
    )


def rf_fit_mtry(spark: SparkSession, tables: str) -> DataFrame:
    """A deep 200-tree forest choosing among 5 random predictors at each split."""
    train = trimmed_training(spark, tables)
    err = M.rmse(M.mean_prediction(M.fit_forest_parts(train, M.DEEP_FOREST), train))
    return spark.createDataFrame(
        [("random_forest_mtry", M.DEEP_FOREST.trees, int(M.DEEP_FOREST.features_per_split), train.count(), err)],
        "model string, trees int, features_per_split int, rows bigint, train_rmse double",
    )


def permutation_increase(model, test: DataFrame, seed: int = 1) -> dict[int, float]:
    """Rise in held-out mean squared error when each predictor's values are shuffled among the
    held-out rows, for all predictors in one pass.

    Two seeded orders of all rows pair every row with one donor; each predictor in turn is taken
    from the donor. Positions come from a range-partitioned sort, so no task ranks the whole table.
    """
    arr = materialized(test.select(*VA.KEY, vector_to_array("features").alias("f"), "label"))
    takers = with_position(arr.select("f", "label", *VA.KEY), [FO.seeded_hash(seed + 2, *VA.KEY), *VA.KEY])
    donors = with_position(arr.select(F.col("f").alias("d"), *VA.KEY), [FO.seeded_hash(seed + 1, *VA.KEY), *VA.KEY])
    paired = takers.select("position", "f", "label").join(donors.select("position", "d"), "position")
    swapped = F.transform("f", lambda x, i: F.when(i == F.col("j"), F.element_at("d", F.col("j") + 1)).otherwise(x))
    shuffled = paired.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(len(FEATURES) - 1)))).select(
        "j", "label", array_to_vector(swapped).alias("features")
    )
    base = M.rmse(model.transform(test)) ** 2
    scored = model.transform(shuffled).groupBy("j").agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"))
    return {r["j"]: r["mse"] - base for r in scored.collect()}


def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Split-gain and permutation importance of each predictor for a forest trained on folds
    2-5 and judged on fold 1."""
    data = trimmed_training(spark, tables)
    train, test = data.where(F.col("fold") != 1), data.where(F.col("fold") == 1)
    model = M.fit_forest(train)
    gain = model.featureImportances.toArray()
    perm = permutation_increase(model, test)
    rows = [(c, float(gain[j]), perm.get(j)) for j, c in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "feature string, importance double, permutation_increase double")


def out_of_fold(data: DataFrame) -> DataFrame:
    """Every row of a folded table, scored by the forest that was fitted without its fold."""
    scored = [
        r.model.transform(data.where(F.col("fold") == r.fold)).select(
            *VA.KEY, "fold", F.col("label").alias("gross_revenue"), "prediction"
        )
        for r in M.forest_folds(data, FOLD_IDS)
    ]
    return reduce(DataFrame.unionByName, scored)


def predict(spark: SparkSession, tables: str) -> DataFrame:
    """Out-of-fold forest predictions for every trimmed, usable 14-day row."""
    return out_of_fold(trimmed_training(spark, tables))


def fold_error_by_stratum(spark: SparkSession, tables: str, strata: int = 10) -> DataFrame:
    """Out-of-fold forest error per revenue decile, for the raw and the trimmed table.

    Deciles are cut over the raw rows and hold for both variants; equal revenues share one. A revenue
    is in decile 1 + floor(10 k / n) if k of the n rows earn less, which nine order statistics tell,
    so no task ranks all rows.
    """
    variants = variant_tables(spark, tables)
    n = variants["raw"].count()
    ranks = [-(-d * n // strata) for d in range(1, strata)]
    cuts = P.order_statistics(variants["raw"], "label", ranks, n) if n else {}
    above = [F.when(F.col("gross_revenue") > cuts[k], 1).otherwise(0) for k in ranks if k in cuts]
    scored = reduce(DataFrame.unionByName, [out_of_fold(t).withColumn("variant", F.lit(v)) for v, t in variants.items()])
    return scored.withColumn("decile", (F.lit(1) + sum(above, F.lit(0))).cast("int")).groupBy("variant", "decile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("gross_revenue").alias("min_revenue"),
        F.max("gross_revenue").alias("max_revenue"),
        F.sqrt(F.avg(F.pow(F.col("gross_revenue") - F.col("prediction"), 2))).alias("rmse"),
    )


def forest_bin_comparison(spark: SparkSession, tables: str, bins: tuple[int, ...] = (32, 50)) -> DataFrame:
    """Fold errors of the forest on the untrimmed 14-day table at several numbers of bins per feature."""
    data = folded_vectors(PF.table_14d(spark, tables))
    rows = [
        (b, r.fold, r.train_rows, r.test_rows, r.rmse)
        for b in bins
        for r in M.forest_folds(data, FOLD_IDS, replace(M.FOREST, max_bins=b))
    ]
    return spark.createDataFrame(rows, "max_bins int, fold int, train_rows bigint, test_rows bigint, rmse double")


def rf_cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Five-fold cross-validated error of the 100-tree forest on the trimmed 14-day table."""
    results = M.forest_folds(trimmed_training(spark, tables), FOLD_IDS)
    return spark.createDataFrame(
        [(r.fold, r.train_rows, r.test_rows, r.rmse) for r in results],
        "fold int, train_rows bigint, test_rows bigint, rmse double",
    )


def gbt_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Boosted trees (20 unshrunk rounds, depth 6) on every trimmed row; training error."""
    train = trimmed_training(spark, tables)
    model = M.fit_boosting(train)
    return spark.createDataFrame(
        [("boosted_trees", M.BOOSTING.rounds, M.BOOSTING.max_depth, train.count(), M.rmse(model.transform(train)))],
        "model string, rounds int, max_depth int, rows bigint, train_rmse double",
    )


def _boosting_results(spark: SparkSession, tables: str) -> list[M.FoldResult]:
    return M.boosting_folds(trimmed_training(spark, tables), FOLD_IDS)


def gbt_learning_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Training and held-out error after every boosting round, per fold."""
    rows = [
        (r.fold, i, tr, te)
        for r in _boosting_results(spark, tables)
        for i, (tr, te) in enumerate(zip(r.train_curve, r.test_curve), start=1)
    ]
    return spark.createDataFrame(rows, "fold int, round int, train_rmse double, test_rmse double")


def best_iteration(spark: SparkSession, tables: str) -> DataFrame:
    """Per fold, the boosting round with the lowest held-out error (earliest on ties)."""
    rows = [(r.fold, r.best_round, r.rmse) for r in _boosting_results(spark, tables)]
    return spark.createDataFrame(rows, "fold int, best_round int, test_rmse double")


def gbt_refit_best(spark: SparkSession, tables: str) -> DataFrame:
    """Per fold, boosting refitted with that fold's best round count and scored on the fold."""
    data = trimmed_training(spark, tables)
    results = M.boosting_folds(data, FOLD_IDS)

    def refit(r: M.FoldResult):
        model = M.fit_boosting(data.where(F.col("fold") != r.fold), rounds=r.best_round)
        return (r.fold, r.best_round, M.rmse(model.transform(data.where(F.col("fold") == r.fold))))

    return spark.createDataFrame(M.in_parallel(refit, results), "fold int, rounds int, test_rmse double")


def gbt_cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-validated boosting error with the round count chosen on each scored fold."""
    rows = [(r.fold, r.best_round, r.rmse) for r in _boosting_results(spark, tables)]
    return spark.createDataFrame(rows, "fold int, best_round int, rmse double")


def gbt_inner_validation(spark: SparkSession, tables: str, seed: int = VA.SEED) -> DataFrame:
    """Cross-validated boosting error with the round count chosen on a seeded 20% validation
    slice of the training folds, then refitted on all training folds."""
    data = trimmed_training(spark, tables)

    def run(k: int):
        train = data.where(F.col("fold") != k)
        slot = F.pmod(FO.seeded_hash(seed, "channel_id", "window_start", F.lit("validation")), F.lit(5))
        fitting, validation = train.where(slot != 0), train.where(slot == 0)
        curve = M.learning_curve(M.fit_boosting(fitting), validation)
        b = M.best_round(curve)
        model = M.fit_boosting(train, rounds=b)
        return (k, b, M.rmse(model.transform(data.where(F.col("fold") == k))))

    return spark.createDataFrame(M.in_parallel(run, FOLD_IDS), "fold int, best_round int, rmse double")


def variant_tables(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """'raw': usable 14-day rows; 'trimmed': usable rows of the trimmed table; each folded by the
    stratified rule on its own rows."""
    h = PF.table_14d(spark, tables)
    return {"raw": folded_vectors(h), "trimmed": folded_vectors(PF.trim_table(h))}


def fold_metrics(spark: SparkSession, tables: str) -> list[tuple[str, str, int, float]]:
    """(model, variant, fold, rmse) for forest and boosting on both variants."""
    fits = {"random_forest": M.forest_folds, "boosted_trees": M.boosting_folds}
    pairs = [(model, variant, data) for variant, data in variant_tables(spark, tables).items() for model in fits]
    found = M.in_parallel(lambda p: [(p[0], p[1], r.fold, r.rmse) for r in fits[p[0]](p[2], FOLD_IDS)], pairs)
    return [row for rows in found for row in rows]


def _summary(rows: list[tuple[str, str, int, float]]) -> list[tuple]:
    groups: dict[tuple[str, str], list[float]] = {}
    for model, variant, _, err in rows:
        groups.setdefault((model, variant), []).append(err)
    return [
        (m, v, len(e), statistics.fmean(e), statistics.stdev(e) if len(e) > 1 else None, min(e), max(e))
        for (m, v), e in groups.items()
    ]


def compare_models(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, spread and range of fold errors for forest and boosting on raw and trimmed data."""
    return spark.createDataFrame(
        _summary(fold_metrics(spark, tables)),
        "model string, variant string, folds int, mean_rmse double, sd_rmse double, min_rmse double, max_rmse double",
    )


def _horizon_forest(spark: SparkSession, table: DataFrame) -> DataFrame:
    results = M.forest_folds(folded_vectors(materialized(table)), FOLD_IDS)
    return spark.createDataFrame([(r.fold, r.test_rows, r.rmse) for r in results], "fold int, test_rows bigint, rmse double")


def horizon_models_1m_2m(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-validated forest error projecting two months of revenue from the first month."""
    return _horizon_forest(spark, HR.horizon_1m_2m(spark, tables))


def horizon_models_2m_4m(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-validated forest error projecting four months of revenue from the first two."""
    return _horizon_forest(spark, HR.horizon_2m_4m(spark, tables))


def projected(model, table: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``table`` with the model's ``prediction``; trees treat a null predictor
    as a large value, so every row gets one."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    prepared = table.select(*keep, *[F.col(c).cast("double") for c in FEATURES])
    return model.transform(assembler.transform(prepared)).select(*keep, "prediction")


def score_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """January 2017 revenue projected from each complete channel's first 14 January days by a
    forest trained on the trimmed May-December table; actual beside predicted, written out."""
    model = M.fit_forest(trimmed_training(spark, tables))
    scored = projected(model, HR.holdout_horizon(spark, tables), ["channel_id", "window_start", "gross_revenue"])
    return write_table(scored, "holdout_predictions")


def run_projection(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """From raw extracts to cross-validated fold errors, writing every stage under ``output``.

    Stages: clean panel, one table per horizon, trimmed training table, fold assignments and fold
    metrics. A stage that an earlier run completed is read back instead of recomputed, and one that
    it left half written is written anew, so a stopped run restarts from the last completed stage.
    """

    def stage(name: str, build) -> DataFrame:
        return written_stage(spark, f"{output.rstrip('/')}/{name}", build)

    panel = stage("clean_panel", lambda: training_panel(spark, tables))
    h14, *_ = [stage(f"horizon_{s.name}", lambda s=s: H.horizon_table(panel, s)) for s in H.STANDARD_HORIZONS]
    trimmed = stage("trimmed_training", lambda: PF.trim_table(h14))
    variants = {"raw": h14, "trimmed": trimmed}

    def folds() -> DataFrame:
        parts = [VA.kfold(VA.usable_rows(t)).withColumn("variant", F.lit(v)) for v, t in variants.items()]
        return parts[0].unionByName(parts[1])

    folded = stage("folds", folds)

    def metrics() -> DataFrame:
        rows = []
        for v in variants:
            data = ready_to_fit(VA.assemble(folded.where(F.col("variant") == v), keep=VA.KEY + ["fold"]), VA.KEY)
            for r in M.forest_folds(data, FOLD_IDS):
                rows.append(("random_forest", v, r.fold, r.rmse))
            for r in M.boosting_folds(data, FOLD_IDS):
                rows.append(("boosted_trees", v, r.fold, r.rmse))
        return spark.createDataFrame(rows, "model string, variant string, fold int, rmse double")

    return stage("fold_metrics", metrics)


def revenue_projection_end_to_end(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The whole projection run into ``output`` (default: a new folder); returns the fold errors."""
    return run_projection(spark, tables, output or work_dir(spark, "projection"))
