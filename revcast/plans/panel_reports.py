"""Panel-level jobs: cleaning, completeness, calendar helpers and delivery audits.

Every function takes a SparkSession and the folder holding the delivered tables and returns a
DataFrame; jobs that maintain a table also write it. ``*_SQL`` constants state the same results
in DuckDB SQL over the delivered tables, for the library's own tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.functions.dates import (
    days_in_month as month_length,
)
from revcast.functions.dates import (
    normalize_date,
    whole_months_between,
    year_month_key,
)
from revcast.operators import horizons as H
from revcast.operators.ordering import with_position
from revcast.operators.panel import (
    clean_panel,
    merge_version_state,
    panel_from_versions,
    parse_rows,
    quarantined_rows,
    resolve_versions,
    unreadable_rows,
    version_contributions,
    version_state,
    versions_from_state,
)
from revcast.plans import sql_fragments as S
from revcast.plans.pipeline import complete_channels, complete_panel, stored_panel, training_panel, training_rows
from revcast.schema import PANEL_COLUMNS
from revcast.sources.extracts import Extracts
from revcast.session import work_dir
from revcast.sources.tables import replace_table, stage, write_table

# ---------------------------------------------------------------------------------------------
# Clean panel and its faults


def build_clean_panel(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write and return the clean daily panel of the training extracts (one row per channel and
    date, latest delivery wins, conflicts and unreadable dates left out).

    The tables ``clean_panel`` and ``quarantine`` (the rows left out for a fault, with the reason)
    lie under ``output`` (default: a new folder); a rerun replaces both.
    """
    root = output or work_dir(spark, "panel")
    replace_table(quarantined_rows(training_rows(spark, tables)), f"{root}/quarantine")
    return replace_table(training_panel(spark, tables), f"{root}/clean_panel")


BUILD_CLEAN_PANEL_SQL = f"WITH {S.TRAINING_PANEL_CTES}\nSELECT * FROM panel"


def quarantine_bad_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Delivered training rows the clean panel leaves out, with the reason."""
    return quarantined_rows(training_rows(spark, tables))


QUARANTINE_BAD_ROWS_SQL = f"""WITH {S.parsed_ctes(S.TRAINING_RAW_SQL)},
latest AS (
  SELECT channel_key, date, max(received_at) AS latest_at
  FROM parsed WHERE date IS NOT NULL GROUP BY channel_key, date),
latest_rows AS (
  SELECT p.* FROM parsed p JOIN latest l
    ON p.channel_key = l.channel_key AND p.date = l.date AND p.received_at = l.latest_at),
conflicts AS (
  SELECT channel_key, date FROM (SELECT DISTINCT channel_key, date, {", ".join(S.PAYLOAD)} FROM latest_rows)
  GROUP BY channel_key, date HAVING count(*) > 1)
SELECT channel_id, datestamp, received_at, 'unreadable_date' AS reason FROM parsed WHERE date IS NULL
UNION ALL
SELECT channel_id, datestamp, received_at, 'conflicting_restatement' AS reason
FROM latest_rows SEMI JOIN conflicts USING (channel_key, date)"""


def restatement_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Channel-days delivered in two or more different versions, with first and final revenue.

    Versions are distinct rows after trimming the channel id; first and final revenue are null
    when several different rows share the first (or last) delivery time.
    """
    contrib = version_contributions(parse_rows(training_rows(spark, tables))).select(
        "channel_id",
        "datestamp",
        F.struct("hi.t", "hi.print", "hi.gross_revenue").alias("up"),
        F.col("lo").alias("down"),
    )
    agg = contrib.groupBy("channel_id", "datestamp").agg(
        F.count_distinct("down").alias("versions"),
        F.max("up").alias("last_hi"),
        F.min("down").alias("last_lo"),
        F.min("up").alias("first_hi"),
        F.max("down").alias("first_lo"),
    )

    def same(a: str, b: str):
        return F.col(f"{a}.print") == F.col(f"{b}.print")

    out = agg.where(F.col("versions") >= 2).select(
        "channel_id",
        "datestamp",
        F.col("versions").cast("bigint").alias("versions"),
        F.col("first_hi.t").alias("first_received_at"),
        F.col("last_hi.t").alias("last_received_at"),
        F.when(same("first_hi", "first_lo"), F.col("first_hi.gross_revenue")).alias("first_revenue"),
        F.when(same("last_hi", "last_lo"), F.col("last_hi.gross_revenue")).alias("final_revenue"),
    )
    return out.withColumn("revenue_change", F.col("final_revenue") - F.col("first_revenue"))


RESTATEMENT_AUDIT_SQL = f"""WITH {S.parsed_ctes(S.TRAINING_RAW_SQL)},
versions AS (
  SELECT DISTINCT channel_key, date, received_at, {", ".join(S.PAYLOAD)}
  FROM parsed WHERE date IS NOT NULL),
spans AS (
  SELECT channel_key, date, count(*) AS versions,
         min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM versions GROUP BY channel_key, date HAVING count(*) >= 2),
firsts AS (
  SELECT v.channel_key, v.date, CASE WHEN count(*) = 1 THEN min(v.gross_revenue) END AS first_revenue
  FROM versions v JOIN spans s ON v.channel_key = s.channel_key AND v.date = s.date
   AND v.received_at = s.first_received_at GROUP BY v.channel_key, v.date),
finals AS (
  SELECT v.channel_key, v.date, CASE WHEN count(*) = 1 THEN min(v.gross_revenue) END AS final_revenue
  FROM versions v JOIN spans s ON v.channel_key = s.channel_key AND v.date = s.date
   AND v.received_at = s.last_received_at GROUP BY v.channel_key, v.date)
SELECT s.channel_key AS channel_id, s.date AS datestamp, CAST(s.versions AS BIGINT) AS versions,
       s.first_received_at, s.last_received_at, f.first_revenue, l.final_revenue,
       l.final_revenue - f.first_revenue AS revenue_change
FROM spans s JOIN firsts f USING (channel_key, date) JOIN finals l USING (channel_key, date)"""


#: First day after the early extract's period.
EARLY_PERIOD_END = "2016-09-01"


def late_row_report(spark: SparkSession, tables: str, period_end: str = EARLY_PERIOD_END) -> DataFrame:
    """Channel-days of the early extract's period that arrived only with the later deliveries.

    The early period ends before ``period_end``.
    Per (year, month): rows of the later extract dated in the early period, their distinct
    channels, and ``filled_gaps``: distinct channel-days among them absent from the early extract.
    """
    ex = Extracts(spark, tables)
    early = parse_rows(ex.early()).where(F.col("date").isNotNull())
    main = parse_rows(ex.main()).where(F.col("date").isNotNull() & (F.col("date") < F.lit(period_end).cast("date")))
    early_keys = early.select("channel_key", "date").distinct()
    gaps = (
        main.select("channel_key", "date")
        .distinct()
        .join(early_keys, ["channel_key", "date"], "left_anti")
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("filled_gaps"))
    )
    counts = main.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("channel_key").alias("channels")
    )
    return counts.join(gaps, ["year", "month"], "left").select(
        "year",
        "month",
        "rows",
        "channels",
        F.coalesce(F.col("filled_gaps"), F.lit(0)).cast("bigint").alias("filled_gaps"),
    )


LATE_ROW_REPORT_SQL = f"""WITH
early AS (SELECT {S.strip_sql("channel_id")} AS channel_key, {S.date_sql("datestamp")} AS date FROM ({S.EARLY_NAMED_SQL})),
main AS (SELECT {S.strip_sql("channel_id")} AS channel_key, {S.date_sql("datestamp")} AS date FROM channel_report),
late AS (SELECT * FROM main WHERE date IS NOT NULL AND date < DATE '{EARLY_PERIOD_END}'),
gaps AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS filled_gaps
  FROM (SELECT DISTINCT channel_key, date FROM late) l
  WHERE NOT EXISTS (SELECT 1 FROM early e WHERE e.channel_key = l.channel_key AND e.date = l.date)
  GROUP BY ALL)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS rows, count(DISTINCT channel_key) AS channels,
       CAST(coalesce(max(g.filled_gaps), 0) AS BIGINT) AS filled_gaps
FROM late LEFT JOIN gaps g ON g.year = year(late.date) AND g.month = month(late.date)
GROUP BY 1, 2"""


# ---------------------------------------------------------------------------------------------
# Completeness


def _expected(panel: DataFrame) -> DataFrame:
    partials = panel.select("channel_id", "year", "month").distinct()
    return H.expected_days(H.period_months(partials))


def expected_days(spark: SparkSession, tables: str) -> DataFrame:
    """One row: distinct months of the panel and the days a fully observed channel must have."""
    return _expected(training_panel(spark, tables))


EXPECTED_DAYS_SQL = f"WITH {S.TRAINING_COMPLETE_CTES}\nSELECT CAST(months AS BIGINT) AS months, expected_days FROM expected"


def channel_coverage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per channel: first and last date, days present, expected and missing days, completeness."""
    panel = stored_panel(spark, tables)
    exp = _expected(panel).select("expected_days").scalar()
    per = panel.groupBy("channel_id").agg(
        F.min("datestamp").alias("first_date"),
        F.max("datestamp").alias("last_date"),
        F.count(F.lit(1)).alias("days_present"),
    )
    return (
        per.withColumn("expected_days", exp)
        .withColumn("missing_days", F.col("expected_days") - F.col("days_present"))
        .withColumn("complete", F.col("missing_days") == 0)
        .select("channel_id", "first_date", "last_date", "days_present", "expected_days", "missing_days", "complete")
    )


CHANNEL_COVERAGE_REPORT_SQL = f"""WITH {S.TRAINING_COMPLETE_CTES}
SELECT channel_id, min(datestamp) AS first_date, max(datestamp) AS last_date,
       count(*) AS days_present, (SELECT expected_days FROM expected) AS expected_days,
       (SELECT expected_days FROM expected) - count(*) AS missing_days,
       (SELECT expected_days FROM expected) - count(*) = 0 AS complete
FROM panel GROUP BY channel_id"""


def filter_complete_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Channels whose panel row count and distinct-day count both equal the expected days."""
    return complete_channels(stored_panel(spark, tables))


FILTER_COMPLETE_COUNTS_SQL = f"WITH {S.TRAINING_COMPLETE_CTES}\nSELECT channel_id, counts FROM complete_ids"


def select_complete_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return every panel row of every fully observed channel."""
    return write_table(complete_panel(stored_panel(spark, tables)), "complete_panel")


SELECT_COMPLETE_CHANNELS_SQL = f"WITH {S.TRAINING_COMPLETE_CTES}\nSELECT * FROM complete"


def _readable(spark: SparkSession, tables: str) -> DataFrame:
    return parse_rows(training_rows(spark, tables)).where(F.col("date").isNotNull())


def count_by_entity(spark: SparkSession, tables: str) -> DataFrame:
    """Delivered rows with a readable date per trimmed channel id, repeats and restatements
    included (the row-count view of coverage)."""
    return (
        _readable(spark, tables)
        .groupBy(F.col("channel_key").alias("channel_id"))
        .agg(F.count(F.lit(1)).alias("counts"))
    )


_READABLE_SQL = f"""WITH {S.parsed_ctes(S.TRAINING_RAW_SQL)},
readable AS (SELECT * FROM parsed WHERE date IS NOT NULL)"""

COUNT_BY_ENTITY_SQL = f"""{_READABLE_SQL}
SELECT channel_key AS channel_id, count(*) AS counts FROM readable GROUP BY channel_key"""


def sort_by_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts per channel ranked from least to most covered (ties by channel id)."""
    counts = count_by_entity(spark, tables)
    return with_position(counts, ["counts", "channel_id"]).select("channel_id", "counts", "position")


SORT_BY_COVERAGE_SQL = f"""{_READABLE_SQL},
counts AS (SELECT channel_key AS channel_id, count(*) AS counts FROM readable GROUP BY channel_key)
SELECT channel_id, counts, row_number() OVER (ORDER BY counts, channel_id) AS position FROM counts"""


def complete_panel_by_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """The row-count completeness rule on raw rows: all readable rows (repeats included) of each
    channel whose row count equals the expected days of the rows' distinct months."""
    rows = _readable(spark, tables)
    months = rows.select(F.year("date").alias("year"), F.month("date").alias("month")).distinct()
    exp = months.agg(
        F.sum(month_length(F.make_date("year", "month", F.lit(1)))).cast("bigint").alias("expected_days")
    )
    counts = rows.groupBy("channel_key").agg(F.count(F.lit(1)).alias("counts"))
    keep = counts.where(F.col("counts") == exp.scalar())
    return rows.join(keep.select("channel_key"), "channel_key", "left_semi").select(
        F.col("channel_key").alias("channel_id"),
        F.col("date").alias("datestamp"),
        "received_at",
        "gross_revenue",
    )


COMPLETE_PANEL_SQL = f"""{_READABLE_SQL},
months AS (SELECT DISTINCT year(date) AS y, month(date) AS m FROM readable),
expected AS (SELECT sum(day(last_day(make_date(y, m, 1)))) AS expected_days FROM months),
keep AS (SELECT channel_key FROM readable GROUP BY channel_key HAVING count(*) = (SELECT expected_days FROM expected))
SELECT channel_key AS channel_id, date AS datestamp, received_at, gross_revenue
FROM readable SEMI JOIN keep USING (channel_key)"""


# ---------------------------------------------------------------------------------------------
# Calendar helpers


def month_order(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct panel date with 1 + the whole calendar months since the earliest date."""
    dates = training_panel(spark, tables).select("datestamp").distinct()
    first = dates.agg(F.min("datestamp")).scalar()
    return dates.select("datestamp", (whole_months_between(F.col("datestamp"), first) + 1).alias("month_order"))


MONTH_ORDER_SQL = f"""WITH {S.TRAINING_PANEL_CTES},
dates AS (SELECT DISTINCT datestamp FROM panel),
first AS (SELECT min(datestamp) AS d0 FROM dates)
SELECT datestamp,
       CAST(1 + (year(datestamp) * 12 + month(datestamp)) - (year(d0) * 12 + month(d0))
            - CASE WHEN day(datestamp) < day(d0)
                        AND NOT (datestamp = last_day(datestamp) AND d0 = last_day(d0))
                   THEN 1 ELSE 0 END AS INTEGER) AS month_order
FROM dates, first"""


def distinct_periods(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct months of the clean panel with their order numbers, keys and lengths."""
    return (
        training_panel(spark, tables)
        .select("year", "month", "month_order", "y_m", "num_days_in_month")
        .distinct()
    )


DISTINCT_PERIODS_SQL = f"""WITH {S.TRAINING_PANEL_CTES}
SELECT DISTINCT year, month, month_order, y_m, num_days_in_month FROM panel"""


def count_distinct_entities(spark: SparkSession, tables: str) -> DataFrame:
    """One row: channels, complete channels, months and rows of the training panel."""
    panel = stored_panel(spark, tables)
    totals = panel.agg(
        F.count_distinct("channel_id").alias("panel_channels"),
        F.count_distinct("year", "month").alias("months"),
        F.count(F.lit(1)).alias("panel_rows"),
    )
    complete = complete_channels(panel).agg(F.count(F.lit(1))).scalar()
    return totals.select(
        "panel_channels", complete.alias("complete_channels"), "months", "panel_rows"
    )


COUNT_DISTINCT_ENTITIES_SQL = f"""WITH {S.TRAINING_COMPLETE_CTES}
SELECT (SELECT count(DISTINCT channel_id) FROM panel) AS panel_channels,
       (SELECT count(*) FROM complete_ids) AS complete_channels,
       (SELECT count(*) FROM months) AS months,
       (SELECT count(*) FROM panel) AS panel_rows"""


def date_span_months(spark: SparkSession, tables: str) -> DataFrame:
    """First and last panel date, the span in days and in average-length months (half-even)."""
    span = training_panel(spark, tables).agg(
        F.min("datestamp").alias("first_date"), F.max("datestamp").alias("last_date")
    )
    days = F.datediff("last_date", "first_date")
    return span.select(
        "first_date",
        "last_date",
        days.cast("int").alias("span_days"),
        F.bround(days / F.lit(30.4375), 0).cast("int").alias("span_months"),
    )


DATE_SPAN_MONTHS_SQL = f"""WITH {S.TRAINING_PANEL_CTES}
SELECT min(datestamp) AS first_date, max(datestamp) AS last_date,
       CAST(max(datestamp) - min(datestamp) AS INTEGER) AS span_days,
       CAST(round_even(CAST(max(datestamp) - min(datestamp) AS DOUBLE) / 30.4375, 0) AS INTEGER) AS span_months
FROM panel"""


def days_in_month(spark: SparkSession, tables: str) -> DataFrame:
    """Length of every month with a readable date in the training or holdout extracts."""
    ex = Extracts(spark, tables)
    texts = ex.main().select("datestamp").unionAll(ex.early().select("datestamp")).unionAll(
        ex.holdout().select("datestamp")
    )
    dates = texts.select(normalize_date("datestamp").alias("d")).where(F.col("d").isNotNull())
    months = dates.select(F.year("d").alias("year"), F.month("d").alias("month")).distinct()
    return months.select(
        "year", "month", month_length(F.make_date("year", "month", F.lit(1))).alias("days")
    )


DAYS_IN_MONTH_SQL = f"""WITH t AS (
  SELECT {S.date_sql("datestamp")} AS d FROM ({S.ALL_RAW_SQL}))
SELECT DISTINCT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(last_day(d)) AS INTEGER) AS days
FROM t WHERE d IS NOT NULL"""


def year_month_key_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct panel date with its unpadded year-month text."""
    dates = training_panel(spark, tables).select("datestamp").distinct()
    return dates.select("datestamp", year_month_key("datestamp").alias("y_m"))


YEAR_MONTH_KEY_SQL = f"""WITH {S.TRAINING_PANEL_CTES}
SELECT DISTINCT datestamp, y_m FROM panel"""


def encode_category(spark: SparkSession, tables: str) -> DataFrame:
    """1-based codes of the year-month texts in ascending text order (code point order)."""
    keys = training_panel(spark, tables).select("y_m").distinct()
    # One row per month of the period: bounded by the calendar, so one task is enough.
    return keys.select("y_m", F.row_number().over(Window.orderBy("y_m")).cast("int").alias("code"))


ENCODE_CATEGORY_SQL = f"""WITH {S.TRAINING_PANEL_CTES}
SELECT y_m, CAST(row_number() OVER (ORDER BY y_m) AS INTEGER) AS code
FROM (SELECT DISTINCT y_m FROM panel)"""


def shift_months(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct panel date with the same day one to four calendar months later (clamped to
    the last day of shorter months)."""
    dates = training_panel(spark, tables).select("datestamp").distinct()
    return dates.select(
        "datestamp", *[F.add_months("datestamp", n).alias(f"plus_{n}m") for n in range(1, 5)]
    )


SHIFT_MONTHS_SQL = f"""WITH {S.TRAINING_PANEL_CTES}
SELECT datestamp,
       CAST(datestamp + INTERVAL 1 MONTH AS DATE) AS plus_1m,
       CAST(datestamp + INTERVAL 2 MONTH AS DATE) AS plus_2m,
       CAST(datestamp + INTERVAL 3 MONTH AS DATE) AS plus_3m,
       CAST(datestamp + INTERVAL 4 MONTH AS DATE) AS plus_4m
FROM (SELECT DISTINCT datestamp FROM panel)"""


def rows_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and distinct channels per numbered month of the clean panel."""
    return (
        training_panel(spark, tables)
        .groupBy("month_order", "y_m")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("channel_id").alias("channels"))
    )


ROWS_PER_MONTH_SQL = f"""WITH {S.TRAINING_PANEL_CTES}
SELECT month_order, y_m, count(*) AS rows, count(DISTINCT channel_id) AS channels
FROM panel GROUP BY month_order, y_m"""


def head_rows(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The first ``n`` panel rows in channel and date order, with their position."""
    top = training_panel(spark, tables).orderBy("channel_id", "datestamp").limit(n)
    w = Window.orderBy("channel_id", "datestamp")
    # At most n rows after the limit, so ranking them in one task is bounded.
    return top.withColumn("position", F.row_number().over(w).cast("int"))


HEAD_ROWS_SQL = f"""WITH {S.TRAINING_PANEL_CTES}
SELECT *, CAST(row_number() OVER (ORDER BY channel_id, datestamp) AS INTEGER) AS position
FROM panel ORDER BY channel_id, datestamp LIMIT 20"""


def filter_month_range(spark: SparkSession, tables: str, first: int = 3, months: int = 2) -> DataFrame:
    """Complete-panel rows of ``months`` consecutive numbered months starting at ``first``."""
    panel = complete_panel(stored_panel(spark, tables))
    return panel.where(F.col("month_order").between(first, first + months - 1))


FILTER_MONTH_RANGE_SQL = f"""WITH {S.TRAINING_COMPLETE_CTES}
SELECT * FROM complete WHERE month_order BETWEEN 3 AND 4"""


def approx_distinct_channels(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct channels per month of the clean panel (HyperLogLog++ sketch)."""
    return (
        training_panel(spark, tables)
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("channel_id", rsd=rsd).alias("channels"))
    )


# ---------------------------------------------------------------------------------------------
# Raw-row transforms


def derive_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Month length, net subscriber change and year-month text of each readable training row."""
    rows = _readable(spark, tables)
    return rows.select(
        "channel_id",
        F.col("date").alias("datestamp"),
        "received_at",
        month_length("date").alias("num_days_in_month"),
        (F.col("subscribers_gained") + F.col("subscribers_lost")).alias("net_sub_gain"),
        year_month_key("date").alias("y_m"),
    )


DERIVE_COLUMNS_SQL = f"""{_READABLE_SQL}
SELECT channel_id, date AS datestamp, received_at,
       CAST(day(last_day(date)) AS INTEGER) AS num_days_in_month,
       subscribers_gained + subscribers_lost AS net_sub_gain,
       CAST(year(date) AS VARCHAR) || '-' || CAST(month(date) AS VARCHAR) AS y_m
FROM readable"""


def normalize_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct date text of the extracts with the date it names, or null."""
    ex = Extracts(spark, tables)
    texts = (
        ex.main().select("datestamp")
        .unionAll(ex.holdout().select("datestamp"))
        .unionAll(ex.early().select("datestamp"))
        .distinct()
    )
    return texts.select(F.col("datestamp").alias("datestamp_text"), normalize_date("datestamp").alias("date"))


NORMALIZE_DATES_SQL = f"""SELECT datestamp AS datestamp_text, {S.date_sql("datestamp")} AS date
FROM (SELECT DISTINCT datestamp FROM ({S.ALL_RAW_SQL}))"""


def owner_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Gross revenue, distinct channels and the owner's share per content owner and month, over
    the training and holdout extracts cleaned as one panel."""
    ex = Extracts(spark, tables)
    raw = ex.training().unionByName(ex.holdout())
    chosen = resolve_versions(parse_rows(raw)).where(F.col("resolved"))
    d = F.col("datestamp")
    monthly = chosen.groupBy("owner_id", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count_distinct("channel_id").alias("channels"),
        F.sum(F.col("gross_revenue").cast(H.MONEY)).alias("_revenue"),
    )
    owners = ex.owners().select("owner_id", "revenue_share")
    return monthly.join(owners, "owner_id", "left").select(
        "owner_id",
        "year",
        "month",
        "channels",
        F.col("_revenue").cast("double").alias("gross_revenue"),
        (F.col("_revenue").cast("double") * F.col("revenue_share")).alias("owner_revenue"),
    )


OWNER_MONTHLY_REVENUE_SQL = f"""WITH {S.panel_ctes(S.ALL_RAW_SQL)},
monthly AS (
  SELECT owner_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         count(DISTINCT channel_key) AS channels,
         CAST(sum(CAST(gross_revenue AS DECIMAL(38,12))) AS DOUBLE) AS gross_revenue
  FROM chosen GROUP BY ALL)
SELECT m.owner_id, m.year, m.month, m.channels, m.gross_revenue,
       m.gross_revenue * o.revenue_share AS owner_revenue
FROM monthly m LEFT JOIN content_owner o ON o.owner_id = m.owner_id"""


# ---------------------------------------------------------------------------------------------
# Incremental maintenance


def merge_delivery(state: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery of raw rows into a version state; returns the new state.

    Latest delivery per channel-day wins, exact repeats change nothing, and applying the same
    delivery twice (or deliveries in any split or order) gives the same state.
    """
    contrib = version_contributions(parse_rows(delivery))
    return merge_version_state(state.unionByName(contrib))


def merge_restated_extract(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Build the panel state from the early extract, write it, then upsert the later deliveries
    (new months, late rows, restatements) and rewrite the panel.

    The tables ``early_state``, ``merged_state``, ``quarantine`` (rows with unreadable dates) and
    ``clean_panel`` lie under ``output`` (default: a new folder). A run that was stopped resumes after
    the last table it completed, without losing or doubling rows.
    """
    ex = Extracts(spark, tables)
    root = output or work_dir(spark, "merged_panel")
    initial = stage(spark, f"{root}/early_state", lambda: version_state(parse_rows(ex.early())))
    merged = stage(spark, f"{root}/merged_state", lambda: merge_delivery(initial, ex.main()))
    stage(spark, f"{root}/quarantine", lambda: unreadable_rows(parse_rows(training_rows(spark, tables))))
    panel = stage(spark, f"{root}/clean_panel", lambda: panel_from_versions(versions_from_state(merged)))
    return panel.select(*PANEL_COLUMNS)


MERGE_RESTATED_EXTRACT_SQL = BUILD_CLEAN_PANEL_SQL
