"""Horizon tables of the training period and the reports built on them.

All three observe-then-predict tables come from one reduction of the complete panel to
channel-month partials (see :mod:`revcast.operators.horizons`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.functions.dates import log_revenue as ln_revenue
from revcast.operators import horizons as H
from revcast.operators.ordering import with_position
from revcast.operators.panel import clean_panel
from revcast.plans import sql_fragments as S
from revcast.plans.pipeline import complete_panel, horizon, stored_panel, training_panel
from revcast.schema import FEATURES, HORIZON_COLUMNS, LABEL
from revcast.sources.extracts import Extracts
from revcast.sources.tables import write_table


def horizon_14d_1m(spark: SparkSession, tables: str) -> DataFrame:
    """Per complete channel and month: predictors of days 1-14 beside the month's revenue."""
    return horizon(spark, tables, H.H14D_1M)


HORIZON_14D_1M_SQL = f"WITH {S.TRAINING_COMPLETE_CTES},\n{S.HORIZON_14D_1M_CTE}\nSELECT * FROM h14"


def horizon_1m_2m(spark: SparkSession, tables: str) -> DataFrame:
    """Per complete channel and month M: predictors of M beside revenue of M and M+1."""
    return horizon(spark, tables, H.H1M_2M)


HORIZON_1M_2M_SQL = f"WITH {S.TRAINING_COMPLETE_CTES},\n{S.HORIZON_1M_2M_CTE}\nSELECT * FROM h1m"


def horizon_2m_4m(spark: SparkSession, tables: str) -> DataFrame:
    """Per complete channel and start month M (all but the period's last four): predictors of
    M and M+1 beside revenue of M to M+3."""
    return horizon(spark, tables, H.H2M_4M)


HORIZON_2M_4M_SQL = f"WITH {S.TRAINING_COMPLETE_CTES},\n{S.HORIZON_2M_4M_CTE}\nSELECT * FROM h2m"


def horizon_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The three horizon tables from one pass, tagged ``14d_1m``, ``1m_2m`` or ``2m_4m``."""
    return H.horizon_tables(training_panel(spark, tables))


def build_horizon_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write the three horizon tables, one folder per horizon, from one combined run, and return
    their union tagged by horizon."""
    combined = write_table(horizon_tables(spark, tables), "horizon_tables", partition_by=["horizon"])
    return combined.select("horizon", *HORIZON_COLUMNS)


BUILD_HORIZON_TABLES_SQL = f"WITH {S.TRAINING_COMPLETE_CTES},\n{S.ALL_HORIZONS_CTE}\nSELECT * FROM all_horizons"


def horizon_label(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per complete channel and calendar month, with the number of days it covers."""
    partials = H.monthly_partials(training_panel(spark, tables))
    full = H.complete_partials(partials, H.period_months(partials))
    return full.select(
        "channel_id",
        F.make_date("year", "month", F.lit(1)).alias("window_start"),
        F.col("days__m").alias("days"),
        F.when(F.col(f"{LABEL}__mn") == 0, F.col(f"{LABEL}__m").cast("double")).alias(LABEL),
    )


HORIZON_LABEL_SQL = f"""WITH {S.TRAINING_COMPLETE_CTES}
SELECT channel_id, make_date(year, month, 1) AS window_start, count(*) AS days,
       {S.LABEL_AGGREGATE}
FROM complete GROUP BY channel_id, year, month"""


def observation_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 15 predictors of each complete channel-month's first 14 days, without the label."""
    return horizon_14d_1m(spark, tables).drop(LABEL)


OBSERVATION_FEATURES_SQL = (
    f"WITH {S.TRAINING_COMPLETE_CTES},\n{S.HORIZON_14D_1M_CTE}\nSELECT * EXCLUDE (gross_revenue) FROM h14"
)


def attach_label(spark: SparkSession, tables: str) -> DataFrame:
    """First-14-day views beside the month's revenue, per complete channel and month."""
    return horizon_14d_1m(spark, tables).select(
        "channel_id", "window_start", F.col("views").alias("views_14d"), LABEL
    )


ATTACH_LABEL_SQL = (
    f"WITH {S.TRAINING_COMPLETE_CTES},\n{S.HORIZON_14D_1M_CTE}\n"
    "SELECT channel_id, window_start, views AS views_14d, gross_revenue FROM h14"
)


def tag_observation(spark: SparkSession, tables: str, observe_days: int = 14) -> DataFrame:
    """Each complete-panel day flagged as inside the observation part of its monthly window."""
    panel = complete_panel(stored_panel(spark, tables))
    return panel.select(
        "channel_id",
        "datestamp",
        F.trunc("datestamp", "month").alias("window_start"),
        (F.dayofmonth("datestamp") <= observe_days).alias("observed"),
    )


TAG_OBSERVATION_SQL = f"""WITH {S.TRAINING_COMPLETE_CTES}
SELECT channel_id, datestamp, CAST(date_trunc('month', datestamp) AS DATE) AS window_start,
       day(datestamp) <= 14 AS observed
FROM complete"""


def sort_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Position of each 14-day row in (channel_id, year, month) order."""
    h = horizon_14d_1m(spark, tables).select("channel_id", "window_start", "year", "month")
    return with_position(h, ["channel_id", "year", "month"]).select("channel_id", "window_start", "position")


SORT_BY_KEY_SQL = f"""WITH {S.TRAINING_COMPLETE_CTES},\n{S.HORIZON_14D_1M_CTE}
SELECT channel_id, window_start, row_number() OVER (ORDER BY channel_id, year, month) AS position FROM h14"""


#: First day of the month that the holdout extract was delivered for.
HOLDOUT_MONTH = "2017-01-01"


def holdout_horizon(spark: SparkSession, tables: str, month: str = HOLDOUT_MONTH) -> DataFrame:
    """The 14-day table of one month of the holdout extract, cleaned and completed by the training
    rules. Rows dated outside the month do not count towards completeness."""
    first = F.lit(month).cast("date")
    panel = clean_panel(Extracts(spark, tables).holdout()).where(F.col("datestamp").between(first, F.last_day(first)))
    return H.horizon_table(panel, H.H14D_1M)


def holdout_horizon_14d_1m(spark: SparkSession, tables: str) -> DataFrame:
    """The 14-day-to-month table of January 2017 built from the holdout extract alone."""
    return holdout_horizon(spark, tables)


_HOLDOUT_MONTH_SQL = f"""SELECT * FROM ({S.HOLDOUT_RAW_SQL})
  WHERE date_trunc('month', {S.date_sql("datestamp")}) = DATE '{HOLDOUT_MONTH}'"""

HOLDOUT_HORIZON_14D_1M_SQL = (
    f"WITH {S.panel_ctes(_HOLDOUT_MONTH_SQL)},\n{S.complete_ctes()},\n{S.HORIZON_14D_1M_CTE}\nSELECT * FROM h14"
)


def horizon_null_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per horizon: rows, rows with a null predictor, rows with a null label, usable rows."""
    t = horizon_tables(spark, tables)
    any_null = F.lit(False)
    for c in FEATURES:
        any_null = any_null | F.col(c).isNull()
    return t.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null).alias("null_feature_rows"),
        F.count_if(F.col(LABEL).isNull()).alias("null_label_rows"),
        F.count_if(~any_null & F.col(LABEL).isNotNull()).alias("usable_rows"),
    )


_ANY_NULL_SQL = " OR ".join(f"{c} IS NULL" for c in FEATURES)

HORIZON_NULL_REPORT_SQL = f"""WITH {S.TRAINING_COMPLETE_CTES},
{S.ALL_HORIZONS_CTE}
SELECT horizon, count(*) AS rows, count_if({_ANY_NULL_SQL}) AS null_feature_rows,
       count_if(gross_revenue IS NULL) AS null_label_rows,
       count_if(NOT ({_ANY_NULL_SQL}) AND gross_revenue IS NOT NULL) AS usable_rows
FROM all_horizons GROUP BY horizon"""


def run_rate_rmse(spark: SparkSession, tables: str, observe_days: int = 14) -> DataFrame:
    """Error of a naive run-rate projection per month: revenue of the first ``observe_days`` days
    scaled to the month's length, against the month's actual revenue."""
    partials = H.monthly_partials(training_panel(spark, tables), observe_days=observe_days)
    full = H.complete_partials(partials, H.period_months(partials))
    actual = F.when(F.col(f"{LABEL}__mn") == 0, F.col(f"{LABEL}__m").cast("double"))
    early = F.when(F.col(f"{LABEL}__on") == 0, F.col(f"{LABEL}__o").cast("double"))
    run_rate = early / F.lit(float(observe_days)) * F.col("month_days").cast("double")
    scored = full.select(
        F.make_date("year", "month", F.lit(1)).alias("window_start"),
        actual.alias("actual"),
        run_rate.alias("run_rate"),
    ).where(F.col("actual").isNotNull() & F.col("run_rate").isNotNull())
    months = full.select(F.make_date("year", "month", F.lit(1)).alias("window_start")).distinct()
    errors = scored.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("actual") - F.col("run_rate"), 2))).alias("rmse"),
    )
    return months.join(errors, "window_start", "left").select(
        "window_start", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "rmse"
    )


RMSE_SQL = f"""WITH {S.TRAINING_COMPLETE_CTES},
m AS (
  SELECT make_date(year, month, 1) AS window_start,
    CASE WHEN count_if(gross_revenue IS NULL) = 0 THEN CAST(sum(CAST(gross_revenue AS DECIMAL(38,12))) AS DOUBLE) END AS actual,
    CASE WHEN count_if(day(datestamp) <= 14 AND gross_revenue IS NULL) = 0
      THEN CAST(sum(CAST(gross_revenue AS DECIMAL(38,12))) FILTER (WHERE day(datestamp) <= 14) AS DOUBLE)
           / 14.0 * CAST(day(last_day(make_date(year, month, 1))) AS DOUBLE) END AS run_rate
  FROM complete GROUP BY channel_id, year, month)
SELECT window_start, count(*) FILTER (WHERE actual IS NOT NULL AND run_rate IS NOT NULL) AS rows,
       sqrt(avg(power(actual - run_rate, 2)) FILTER (WHERE actual IS NOT NULL AND run_rate IS NOT NULL)) AS rmse
FROM m GROUP BY window_start"""


def log_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Natural log of each 14-day row's revenue, minus infinity for zero, null when negative."""
    return horizon_14d_1m(spark, tables).select(
        "channel_id", "window_start", LABEL, ln_revenue(LABEL).alias("log_gross_revenue")
    )


LOG_REVENUE_SQL = (
    f"WITH {S.TRAINING_COMPLETE_CTES},\n{S.HORIZON_14D_1M_CTE}\n"
    f"SELECT channel_id, window_start, gross_revenue, {S.log_sql('gross_revenue')} AS log_gross_revenue FROM h14"
)


def channel_revenue_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Each complete channel's monthly revenue beside that of the calendar month before."""
    months = horizon_label(spark, tables)
    by_channel = Window.partitionBy("channel_id").orderBy("window_start")
    follows = F.lag("window_start").over(by_channel) == F.add_months("window_start", -1)
    previous = F.when(follows, F.lag(LABEL).over(by_channel))
    change = F.col(LABEL) - F.col("previous_revenue")
    return months.select("channel_id", "window_start", LABEL, previous.alias("previous_revenue")).select(
        "*", change.alias("change"), F.when(F.col("previous_revenue") > 0, change / F.col("previous_revenue")).alias("change_ratio")
    )


CHANNEL_REVENUE_TREND_SQL = f"""SELECT m.channel_id, m.window_start, m.gross_revenue, p.gross_revenue AS previous_revenue,
  m.gross_revenue - p.gross_revenue AS change,
  CASE WHEN p.gross_revenue > 0 THEN (m.gross_revenue - p.gross_revenue) / p.gross_revenue END AS change_ratio
FROM ({HORIZON_LABEL_SQL}) m LEFT JOIN ({HORIZON_LABEL_SQL}) p
  ON p.channel_id = m.channel_id AND p.window_start = m.window_start - INTERVAL 1 MONTH"""
