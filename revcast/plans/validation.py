"""Training tables, folds and splits for cross-validating revenue models."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.operators import folds as FO
from revcast.operators import profiles as P
from revcast.plans import profiling as PF
from revcast.plans import sql_fragments as S
from revcast.plans.horizon_reports import HOLDOUT_HORIZON_14D_1M_SQL, holdout_horizon
from revcast.plans.pipeline import materialized
from revcast.plans.profiling import TRIM_BY_QUANTILE_SQL
from revcast.schema import FEATURES, LABEL

KEY = ["channel_id", "window_start"]
ORDER = ["channel_id", "year", "month"]
FOLDS = 5
SEED = 1


def usable_rows(table: DataFrame) -> DataFrame:
    """Rows with every predictor and the label present."""
    cond = F.col(LABEL).isNotNull()
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return table.where(cond)


def assemble(table: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 15 predictors packed, in model order, into a ``features`` vector beside ``label``."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")
    prepared = usable_rows(table).select(
        *(keep or []), *[F.col(c).cast("double").alias(c) for c in FEATURES], F.col(LABEL).alias("label")
    )
    return assembler.transform(prepared).select(*(keep or []), "features", "label")


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Each trimmed 14-day row with a complete set of predictors as an ordered numeric array."""
    vectors = assemble(PF.trimmed_14d(spark, tables), keep=KEY)
    return vectors.select(*KEY, vector_to_array("features").alias("features"), "label")


_ARRAY_SQL = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES) + "]"
_USABLE_SQL = " AND ".join([f"{c} IS NOT NULL" for c in FEATURES] + ["gross_revenue IS NOT NULL"])
_TRIMMED = f"{PF._H14},\n{PF._TRIM_CTES}"

ASSEMBLE_FEATURES_SQL = f"""{_TRIMMED}
SELECT channel_id, window_start, {_ARRAY_SQL} AS features, gross_revenue AS label
FROM trimmed WHERE {_USABLE_SQL}"""


def kfold(table: DataFrame, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Seeded folds stratified by position in (channel_id, year, month) order."""
    return FO.stratified_folds(table, ORDER, KEY, k=k, seed=seed)


def kfold_assign(spark: SparkSession, tables: str) -> DataFrame:
    """Five balanced, reproducible folds of the trimmed 14-day table, stratified by position."""
    return kfold(PF.trimmed_14d(spark, tables)).select(*KEY, "stratum", "fold")


def _hash_sql(*exprs: str) -> str:
    joined = " || '|' || ".join(["'1'"] + [f"CAST({e} AS VARCHAR)" for e in exprs])
    return f"CAST(('0x' || substr(md5({joined}), 1, 8)) AS BIGINT)"


def kfold_sql(source: str, out: str) -> str:
    """CTEs ending in ``out`` (source columns, stratum, fold): the fold rule in SQL."""
    return f"""{out}_pos AS (
  SELECT *, row_number() OVER (ORDER BY channel_id, year, month) AS pos, count(*) OVER () AS n FROM {source}),
{out}_g AS (
  SELECT *, least(5, greatest(2, n // 5)) - 1 AS g FROM {out}_pos),
{out}_s AS (
  SELECT *, CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ((pos - 1) * g + n - 2) // (n - 1)) END AS INTEGER) AS stratum
  FROM {out}_g),
{out}_b AS (
  SELECT *, (pos - min(pos) OVER (PARTITION BY stratum)) // 5 AS block FROM {out}_s),
{out} AS (
  SELECT * EXCLUDE (pos, n, g, block, rk, rot),
         CAST((rk - 1 + rot) % 5 + 1 AS INTEGER) AS fold
  FROM (
    SELECT *, row_number() OVER (PARTITION BY stratum, block
                                 ORDER BY {_hash_sql("channel_id", "window_start")}, channel_id, window_start) AS rk,
           {_hash_sql("stratum", "block")} % 5 AS rot
    FROM {out}_b))"""


KFOLD_ASSIGN_SQL = f"""{_TRIMMED},
{kfold_sql("trimmed", "folded")}
SELECT channel_id, window_start, stratum, fold FROM folded"""


def entity_grouped_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Five folds of the trimmed table in which every channel's rows share one fold."""
    return FO.grouped_folds(PF.trimmed_14d(spark, tables), "channel_id", k=FOLDS, seed=SEED).select(*KEY, "fold")


ENTITY_GROUPED_FOLDS_SQL = f"""{_TRIMMED},
ch AS (
  SELECT channel_id, row_number() OVER (ORDER BY {_hash_sql("channel_id")}, channel_id) AS pos
  FROM (SELECT DISTINCT channel_id FROM trimmed))
SELECT t.channel_id, t.window_start, CAST((ch.pos - 1) % 5 + 1 AS INTEGER) AS fold
FROM trimmed t JOIN ch USING (channel_id)"""


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """For each fold, every trimmed row labelled 'test' (its own fold) or 'train'."""
    folded = kfold(PF.trimmed_14d(spark, tables))
    return FO.split_roles(folded, KEY, k=FOLDS)


TRAIN_TEST_SPLIT_SQL = f"""{_TRIMMED},
{kfold_sql("trimmed", "folded")}
SELECT CAST(k.k AS INTEGER) AS fold, f.channel_id, f.window_start,
       CASE WHEN f.fold = k.k THEN 'test' ELSE 'train' END AS role
FROM folded f CROSS JOIN range(1, 6) k(k)"""


def trim_train_only(spark: SparkSession, tables: str) -> DataFrame:
    """Per fold of the untrimmed 14-day table: trim bounds from the training folds only, the
    training rows they keep, and the fold's held-out rows (left untouched)."""
    folded = materialized(kfold(PF.table_14d(spark, tables)))
    logged = PF.with_log_label(folded)
    sizes = {r["fold"]: r["n"] for r in folded.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for k in range(1, FOLDS + 1):
        train = logged.where(F.col("fold") != k)
        (_, lo), (_, hi) = P.type7_quantiles(train, "x", [PF.TRIM_LOWER, PF.TRIM_UPPER])
        kept = train.where((F.col("x") >= lo) & (F.col("x") <= hi)).count() if lo is not None else 0
        rows.append((k, lo, hi, kept, sizes.get(k, 0)))
    return spark.createDataFrame(rows, "fold int, lower double, upper double, train_rows bigint, test_rows bigint")


TRIM_TRAIN_ONLY_SQL = f"""{PF._H14},
{kfold_sql("h14", "folded")},
logged AS (SELECT *, {S.log_sql("gross_revenue")} AS x FROM folded WHERE gross_revenue >= 0),
per_fold AS (
  SELECT k.k AS fold, l.x FROM logged l CROSS JOIN range(1, 6) k(k) WHERE l.fold <> k.k),
ranked AS (SELECT fold, x, row_number() OVER (PARTITION BY fold ORDER BY x) AS rn, count(*) OVER (PARTITION BY fold) AS n FROM per_fold),
pos AS (
  SELECT DISTINCT fold, n, p, 1 + (n - 1) * p AS r, CAST(floor(1 + (n - 1) * p) AS BIGINT) AS kk
  FROM ranked, (SELECT unnest([CAST('0.2' AS DECIMAL(8,4)), CAST('0.975' AS DECIMAL(8,4))]) AS p)),
q AS (
  SELECT pos.fold, pos.p,
         CASE WHEN lo.x = hi.x OR pos.r = pos.kk OR lo.x = CAST('-inf' AS DOUBLE) THEN lo.x
              ELSE lo.x + CAST(pos.r - pos.kk AS DOUBLE) * (hi.x - lo.x) END AS q
  FROM pos JOIN ranked lo ON lo.fold = pos.fold AND lo.rn = pos.kk
  JOIN ranked hi ON hi.fold = pos.fold AND hi.rn = least(pos.kk + 1, pos.n)),
b AS (
  SELECT fold, max(q) FILTER (WHERE p = 0.2) AS lower, max(q) FILTER (WHERE p = 0.975) AS upper FROM q GROUP BY fold)
SELECT CAST(b.fold AS INTEGER) AS fold, b.lower, b.upper,
       (SELECT count(*) FROM per_fold pf WHERE pf.fold = b.fold AND pf.x >= b.lower AND pf.x <= b.upper) AS train_rows,
       (SELECT count(*) FROM folded f WHERE f.fold = b.fold) AS test_rows
FROM b"""


DRIFT_GRID = [round(i * 0.05, 2) for i in range(21)]


def horizon_drift(training: DataFrame, holdout: DataFrame, probs: list[float] = DRIFT_GRID) -> DataFrame:
    """Per predictor and probability: the quantiles of both tables, and how many holdout values lie
    below and above the training quantile. Values within a billionth of it count as equal."""
    def long(table: DataFrame) -> DataFrame:
        doubles = table.select(*[F.col(c).cast("double").alias(c) for c in FEATURES])
        return doubles.unpivot([], FEATURES, "feature", "x").where(F.col("x").isNotNull())

    values = materialized(long(holdout))
    fitted = materialized(P.grouped_quantiles(long(training), "feature", "x", probs))
    seen = P.grouped_quantiles(values, "feature", "x", probs)
    q = F.col("training_q")
    slack = 1e-9 * F.greatest(F.lit(1.0), F.abs(q))
    # One threshold per predictor and probability: a few hundred rows.
    thresholds = F.broadcast(fitted.withColumnRenamed("q", "training_q"))
    outside = values.join(thresholds, "feature").groupBy("feature", "p").agg(
        F.count_if(F.col("x") < q - slack).alias("holdout_below"), F.count_if(F.col("x") > q + slack).alias("holdout_above"))
    grid = training.sparkSession.createDataFrame([(c, p) for c in FEATURES for p in probs], "feature string, p double")
    both = reduce(lambda a, b: a.join(b, ["feature", "p"], "left"), [
        grid, fitted.withColumnRenamed("q", "training_q"), seen.withColumnRenamed("q", "holdout_q"), outside])
    return both.fillna(0, ["holdout_below", "holdout_above"])


def horizon_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Predictors of January 2017 against those of the rows that the models were fitted on."""
    return horizon_drift(usable_rows(PF.trimmed_14d(spark, tables)), holdout_horizon(spark, tables))


_DRIFT_P = ", ".join(f"CAST('{p}' AS DECIMAL(8,4))" for p in DRIFT_GRID)


def _long_sql(source: str) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM {source} WHERE {c} IS NOT NULL" for c in FEATURES)


def _quantiles_sql(values: str, out: str) -> str:
    """CTEs ending in ``out`` (feature, p, q): type-7 quantiles of x per feature of CTE ``values``."""
    return f"""{out}_ranked AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY x) AS rn FROM {values}),
{out}_pos AS (
  SELECT feature, p, n, 1 + (n - 1) * p AS r, CAST(floor(1 + (n - 1) * p) AS BIGINT) AS k
  FROM (SELECT feature, count(*) AS n FROM {values} GROUP BY feature), ps),
{out} AS (
  SELECT pos.feature, pos.p, lo.x + CAST(pos.r - pos.k AS DOUBLE) * (hi.x - lo.x) AS q FROM {out}_pos pos
  JOIN {out}_ranked lo ON lo.feature = pos.feature AND lo.rn = pos.k
  JOIN {out}_ranked hi ON hi.feature = pos.feature AND hi.rn = least(pos.k + 1, pos.n))"""


HORIZON_DRIFT_REPORT_SQL = f"""WITH t AS MATERIALIZED (SELECT * FROM ({TRIM_BY_QUANTILE_SQL}) WHERE {_USABLE_SQL}),
h AS MATERIALIZED (SELECT * FROM ({HOLDOUT_HORIZON_14D_1M_SQL})),
tv AS ({_long_sql("t")}), hv AS ({_long_sql("h")}),
grid AS (SELECT unnest([{", ".join(f"'{c}'" for c in FEATURES)}]) AS feature), ps AS (SELECT unnest([{_DRIFT_P}]) AS p),
{_quantiles_sql("tv", "tq")},
{_quantiles_sql("hv", "hq")}
SELECT grid.feature, CAST(ps.p AS DOUBLE) AS p, any_value(tq.q) AS training_q, any_value(hq.q) AS holdout_q,
  coalesce(count_if(x < tq.q - 1e-9 * greatest(1.0, abs(tq.q))), 0) AS holdout_below,
  coalesce(count_if(x > tq.q + 1e-9 * greatest(1.0, abs(tq.q))), 0) AS holdout_above
FROM grid CROSS JOIN ps LEFT JOIN tq ON tq.feature = grid.feature AND tq.p = ps.p
LEFT JOIN hq ON hq.feature = grid.feature AND hq.p = ps.p LEFT JOIN hv ON hv.feature = grid.feature
GROUP BY grid.feature, ps.p"""
