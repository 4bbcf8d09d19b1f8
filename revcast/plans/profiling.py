"""Profiles of the 14-day table's revenue and the outlier trim that feeds the models.

x is the natural log of a row's revenue, with zero as minus infinity; rows with a null or
negative revenue have no x. The trim keeps rows whose x lies between the exact type-7 quantiles
at 0.2 and 0.975, bounds included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.dates import log_revenue
from revcast.operators import profiles as P
from revcast.plans import sql_fragments as S
from revcast.plans.horizon_reports import horizon_14d_1m
from revcast.plans.pipeline import materialized
from revcast.schema import FEATURES, HORIZON_COLUMNS, LABEL

TRIM_LOWER = 0.2
TRIM_UPPER = 0.975
RAW_GRID = [round(i * 0.025, 3) for i in range(41)]
TRIMMED_GRID = [round(i * 0.05, 2) for i in range(21)]
CORRELATION_COLUMNS = FEATURES + ["year", "month", LABEL]


def with_log_label(table: DataFrame) -> DataFrame:
    """Rows with a usable label (non-null, not negative) and their log revenue ``x``."""
    return table.where(F.col(LABEL) >= 0).withColumn("x", log_revenue(LABEL))


def trim_bounds(table: DataFrame, lower: float = TRIM_LOWER, upper: float = TRIM_UPPER) -> tuple[float, float]:
    """Exact type-7 quantiles of log revenue at ``lower`` and ``upper``."""
    (_, lo), (_, hi) = P.type7_quantiles(with_log_label(table), "x", [lower, upper])
    return lo, hi


def trim_table(table: DataFrame, lower: float = TRIM_LOWER, upper: float = TRIM_UPPER) -> DataFrame:
    """Rows whose log revenue lies within the exact percentile bounds (inclusive)."""
    lo, hi = trim_bounds(table, lower, upper)
    return with_log_label(table).where((F.col("x") >= lo) & (F.col("x") <= hi)).drop("x")


def table_14d(spark: SparkSession, tables: str) -> DataFrame:
    """The 14-day table, materialized once because profiles read it several times."""
    return materialized(horizon_14d_1m(spark, tables))


def trimmed_14d(spark: SparkSession, tables: str) -> DataFrame:
    return trim_table(table_14d(spark, tables))


def trim_by_quantile(spark: SparkSession, tables: str) -> DataFrame:
    """14-day rows with log revenue between its 20th and 97.5th percentiles, bounds included."""
    return trimmed_14d(spark, tables).select(*HORIZON_COLUMNS)


def type7_sql(values: str, probs: list[float], out: str) -> str:
    """CTEs ending in ``out`` (p, q): type-7 quantiles of column x of CTE ``values``."""
    grid = ", ".join(f"CAST('{p}' AS DECIMAL(8,4))" for p in probs)
    return f"""{out}_ranked AS (SELECT x, row_number() OVER (ORDER BY x) AS rn FROM {values}),
{out}_n AS (SELECT count(*) AS n FROM {values}),
{out}_pos AS (
  SELECT p, 1 + (n - 1) * p AS r, CAST(floor(1 + (n - 1) * p) AS BIGINT) AS k, n
  FROM (SELECT unnest([{grid}]) AS p), {out}_n),
{out} AS (
  SELECT CAST(pos.p AS DOUBLE) AS p,
         CASE WHEN lo.x = hi.x OR pos.r = pos.k OR lo.x = CAST('-inf' AS DOUBLE) THEN lo.x
              ELSE lo.x + CAST(pos.r - pos.k AS DOUBLE) * (hi.x - lo.x) END AS q
  FROM {out}_pos pos
  JOIN {out}_ranked lo ON lo.rn = pos.k
  JOIN {out}_ranked hi ON hi.rn = least(pos.k + 1, pos.n))"""


_H14 = f"WITH {S.TRAINING_COMPLETE_CTES},\n{S.HORIZON_14D_1M_CTE}"
_LOGGED = f"""logged AS (SELECT *, {S.log_sql("gross_revenue")} AS x FROM h14 WHERE gross_revenue >= 0)"""
_TRIM_CTES = f"""{_LOGGED},
{type7_sql("logged", [TRIM_LOWER, TRIM_UPPER], "bounds")},
trimmed AS (
  SELECT * FROM logged
  WHERE x >= (SELECT q FROM bounds WHERE p = {TRIM_LOWER})
    AND x <= (SELECT q FROM bounds WHERE p = {TRIM_UPPER}))"""

TRIM_BY_QUANTILE_SQL = f"{_H14},\n{_TRIM_CTES}\nSELECT * EXCLUDE (x) FROM trimmed"


def quantile_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Exact quantiles of log revenue: a 2.5% grid before the trim and a 5% grid after it."""
    table = table_14d(spark, tables)
    raw = P.type7_quantiles(with_log_label(table), "x", RAW_GRID)
    trimmed = P.type7_quantiles(with_log_label(trim_table(table)), "x", TRIMMED_GRID)
    rows = [("raw", p, q) for p, q in raw] + [("trimmed", p, q) for p, q in trimmed]
    return spark.createDataFrame(rows, "stage string, p double, q double")


QUANTILE_GRID_SQL = f"""{_H14},
{_TRIM_CTES},
trimmed_x AS (SELECT x FROM trimmed),
{type7_sql("logged", RAW_GRID, "raw_q")},
{type7_sql("trimmed_x", TRIMMED_GRID, "trim_q")}
SELECT 'raw' AS stage, p, q FROM raw_q UNION ALL SELECT 'trimmed' AS stage, p, q FROM trim_q"""


def histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Bin counts and densities of the trimmed table's finite log revenue, rounded bin widths."""
    bins = P.histogram_bins(with_log_label(trimmed_14d(spark, tables)), "x")
    return spark.createDataFrame(bins, "lo double, hi double, count bigint, density double")


HISTOGRAM_SQL = f"""{_H14},
{_TRIM_CTES},
fin AS (SELECT x FROM trimmed WHERE isfinite(x)),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi FROM fin),
w1 AS (SELECT *, (hi - lo) / ceil(log2(n) + 1) AS raw FROM s),
w2 AS (SELECT *, floor(log10(raw)) AS e FROM w1),
w3 AS (SELECT *, raw / power(10, e) AS c FROM w2),
w4 AS (SELECT n, lo, hi, CASE WHEN c >= 10 THEN c / 10 ELSE c END AS c, CASE WHEN c >= 10 THEN e + 1 ELSE e END AS e FROM w3),
w5 AS (SELECT *, (CASE WHEN c <= 1.4 THEN 1 WHEN c <= 2.8 THEN 2 WHEN c <= 7 THEN 5 ELSE 10 END) * power(10.0, e) AS width FROM w4),
w6 AS (SELECT *, CAST(floor(lo / width) AS BIGINT) AS f0, CAST(ceil(hi / width) AS BIGINT) AS l0 FROM w5),
w7 AS (SELECT *, CASE WHEN f0 * width > lo THEN f0 - 1 ELSE f0 END AS f, CASE WHEN l0 * width < hi THEN l0 + 1 ELSE l0 END AS l FROM w6),
bins AS (SELECT j * width AS b_lo, (j + 1) * width AS b_hi, j = f AS is_first, n, width FROM w7, range(f, l) t(j))
SELECT b_lo AS lo, b_hi AS hi,
       CAST(count(fin.x) AS BIGINT) AS count, count(fin.x) / (n * width) AS density
FROM bins LEFT JOIN fin ON fin.x <= b_hi AND (fin.x > b_lo OR (is_first AND fin.x >= b_lo))
GROUP BY b_lo, b_hi, n, width"""


def boxplot_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Tukey box-plot numbers of the trimmed table's finite log revenue."""
    row = P.boxplot_numbers(with_log_label(trimmed_14d(spark, tables)), "x")
    rows = [row] if row else []
    return spark.createDataFrame(
        rows,
        "n bigint, lower_whisker double, lower_hinge double, median double, "
        "upper_hinge double, upper_whisker double, n_outliers bigint",
    )


BOXPLOT_STATS_SQL = f"""{_H14},
{_TRIM_CTES},
fin AS (SELECT x, row_number() OVER (ORDER BY x) AS rn FROM trimmed WHERE isfinite(x)),
cnt AS (SELECT count(*) AS n, floor((count(*) + 3) / 2) / 2 AS h FROM fin),
hinges AS (
  SELECT n,
    (SELECT avg(x) FROM fin WHERE rn IN (floor(h), ceil(h))) AS lh,
    (SELECT avg(x) FROM fin WHERE rn IN (floor((n + 1) / 2.0), ceil((n + 1) / 2.0))) AS med,
    (SELECT avg(x) FROM fin WHERE rn IN (floor(n + 1 - h), ceil(n + 1 - h))) AS uh
  FROM cnt),
wh AS (
  SELECT hinges.*,
    (SELECT min(x) FROM fin WHERE x >= lh - 1.5 * (uh - lh)) AS lw,
    (SELECT max(x) FROM fin WHERE x <= uh + 1.5 * (uh - lh)) AS uw
  FROM hinges)
SELECT CAST(n AS BIGINT) AS n, lw AS lower_whisker, lh AS lower_hinge, med AS median,
       uh AS upper_hinge, uw AS upper_whisker,
       (SELECT count(*) FROM fin WHERE x < lw OR x > uw) AS n_outliers
FROM wh"""


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 14-day table's numeric columns."""
    rows = P.pearson_matrix(table_14d(spark, tables), CORRELATION_COLUMNS)
    return spark.createDataFrame(rows, "a string, b string, r double")


_CORR_COLS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CORRELATION_COLUMNS)
CORRELATION_MATRIX_SQL = f"""{_H14},
wide_rows AS (SELECT row_number() OVER () AS rid, {_CORR_COLS} FROM h14),
long AS (SELECT * FROM wide_rows UNPIVOT INCLUDE NULLS (v FOR col IN ({", ".join(CORRELATION_COLUMNS)}))),
total AS (SELECT count(*) AS n FROM wide_rows),
stats AS (SELECT col, count(v) AS nn, var_samp(v) AS var FROM long GROUP BY col),
pairs AS (
  SELECT a.col AS a, b.col AS b, covar_samp(a.v, b.v) AS cov
  FROM long a JOIN long b ON a.rid = b.rid GROUP BY a.col, b.col)
SELECT p.a, p.b,
  CASE WHEN sa.nn = (SELECT n FROM total) AND sb.nn = (SELECT n FROM total) AND sa.var > 0 AND sb.var > 0
       THEN CASE WHEN p.a = p.b THEN 1.0 ELSE greatest(-1.0, least(1.0, p.cov / sqrt(sa.var * sb.var))) END
  END AS r
FROM pairs p JOIN stats sa ON sa.col = p.a JOIN stats sb ON sb.col = p.b"""


def approx_quantile_grid(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate log-revenue quantiles on the 2.5% grid from one mergeable sketch."""
    x = with_log_label(table_14d(spark, tables))
    qs = x.agg(F.percentile_approx("x", RAW_GRID, accuracy).alias("q")).first()["q"] or [None] * len(RAW_GRID)
    return spark.createDataFrame(list(zip(RAW_GRID, qs)), "p double, q double")


def approx_trim_bounds(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """The outlier trim with approximate percentile bounds (rank error within 1/accuracy)."""
    x = with_log_label(table_14d(spark, tables))
    b = x.agg(F.percentile_approx("x", [TRIM_LOWER, TRIM_UPPER], accuracy).alias("q")).scalar()
    return x.where((F.col("x") >= b[0]) & (F.col("x") <= b[1])).select(*HORIZON_COLUMNS)


def project_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The trimmed table reduced to the 15 predictors and the label, keys dropped."""
    return trimmed_14d(spark, tables).select(*FEATURES, LABEL)


PROJECT_COLUMNS_SQL = f"{_H14},\n{_TRIM_CTES}\nSELECT {', '.join(FEATURES)}, gross_revenue FROM trimmed"
