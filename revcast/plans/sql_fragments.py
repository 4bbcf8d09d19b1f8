"""Reference SQL (DuckDB dialect) shared by the queries' own tests.

Each query module holds a ``*_SQL`` constant stating, independently of the DataFrame code, what
that query returns; these builders supply the common steps (positional naming, date parsing,
version resolution, the clean panel, complete channels and the horizon tables). Tables are
referenced by their delivered names.
"""

from __future__ import annotations

from revcast.schema import (
    DOUBLE_FEATURES,
    EXTRACT_NAMES,
    FEATURES,
    MEAN_FEATURES,
    PANEL_METRICS,
)

PAYLOAD = [c for c in EXTRACT_NAMES if c not in ("channel_id", "datestamp", "received_at")]

EARLY_NAMED_SQL = (
    "SELECT "
    + ", ".join(f'V{i} AS "{n}"' for i, n in enumerate(EXTRACT_NAMES, start=1))
    + " FROM channel_report_early"
)

TRAINING_RAW_SQL = f"SELECT * FROM ({EARLY_NAMED_SQL}) UNION ALL SELECT * FROM channel_report"
HOLDOUT_RAW_SQL = "SELECT * FROM holdout_report"
ALL_RAW_SQL = f"{TRAINING_RAW_SQL} UNION ALL SELECT * FROM holdout_report"


def strip_sql(expr: str) -> str:
    """Text without outer white space of any kind."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def date_sql(expr: str) -> str:
    """The date-text rule of the extracts as a DuckDB expression."""
    s = strip_sql(expr)
    dashed = (
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{8}}') "
        f"THEN substr({s}, 1, 4) || '-' || substr({s}, 5, 2) || '-' || substr({s}, 7, 2) "
        f"ELSE replace({s}, '/', '-') END"
    )
    return (
        f"CASE WHEN regexp_full_match({dashed}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({dashed}, '%Y-%m-%d') AS DATE) END"
    )


def parsed_ctes(raw_sql: str) -> str:
    """CTEs ``raw`` and ``parsed`` (adds ``channel_key`` and ``date``)."""
    return (
        f"raw AS ({raw_sql}),\n"
        f"parsed AS (SELECT *, {strip_sql('channel_id')} AS channel_key, {date_sql('datestamp')} AS date "
        f"FROM raw)"
    )


def panel_ctes(raw_sql: str) -> str:
    """CTEs down to ``chosen`` (winning rows, with every payload column) and ``panel``."""
    payload = ", ".join(f"p.{c}" for c in PAYLOAD)
    metrics = ", ".join(PANEL_METRICS)
    return f"""{parsed_ctes(raw_sql)},
latest AS (
  SELECT channel_key, date, max(received_at) AS latest_at
  FROM parsed WHERE date IS NOT NULL GROUP BY channel_key, date),
latest_rows AS (
  SELECT DISTINCT p.channel_key, p.date, p.received_at, {payload}
  FROM parsed p JOIN latest l
    ON p.channel_key = l.channel_key AND p.date = l.date AND p.received_at = l.latest_at),
unique_keys AS (
  SELECT channel_key, date FROM latest_rows GROUP BY channel_key, date HAVING count(*) = 1),
chosen AS (SELECT * FROM latest_rows SEMI JOIN unique_keys USING (channel_key, date)),
panel AS (
  SELECT channel_key AS channel_id, date AS datestamp,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         {metrics},
         CAST(day(last_day(date)) AS INTEGER) AS num_days_in_month,
         subscribers_gained + subscribers_lost AS net_sub_gain,
         CAST(year(date) AS VARCHAR) || '-' || CAST(month(date) AS VARCHAR) AS y_m,
         CAST(year(date) * 12 + month(date)
              - min(year(date) * 12 + month(date)) OVER () + 1 AS INTEGER) AS month_order
  FROM chosen)"""


def complete_ctes() -> str:
    """CTEs ``months``, ``expected``, ``complete_ids`` and ``complete`` over ``panel``."""
    return """months AS (SELECT DISTINCT year, month FROM panel),
expected AS (
  SELECT count(*) AS months,
         CAST(sum(day(last_day(make_date(year, month, 1)))) AS BIGINT) AS expected_days
  FROM months),
complete_ids AS (
  SELECT channel_id, count(*) AS counts FROM panel GROUP BY channel_id
  HAVING count(*) = (SELECT expected_days FROM expected)
     AND count(DISTINCT datestamp) = (SELECT expected_days FROM expected)),
complete AS (SELECT * FROM panel SEMI JOIN complete_ids USING (channel_id))"""


TRAINING_PANEL_CTES = panel_ctes(TRAINING_RAW_SQL)
TRAINING_COMPLETE_CTES = f"{TRAINING_PANEL_CTES},\n{complete_ctes()}"


def _feature_aggregates(cond: str) -> str:
    """Predictor columns of rows of ``complete`` matching ``cond``, grouped per channel-month."""
    out = []
    for c in FEATURES:
        guard = f"count_if(({cond}) AND {c} IS NULL) = 0"
        if c in MEAN_FEATURES:
            value = (
                f"CAST(sum(CAST({c} AS DECIMAL(38,12))) FILTER (WHERE {cond}) AS DOUBLE)"
                f" / CAST(count(*) FILTER (WHERE {cond}) AS DOUBLE)"
            )
        elif c in DOUBLE_FEATURES:
            value = f"CAST(sum(CAST({c} AS DECIMAL(38,12))) FILTER (WHERE {cond}) AS DOUBLE)"
        else:
            value = f"CAST(sum({c}) FILTER (WHERE {cond}) AS BIGINT)"
        out.append(f"CASE WHEN {guard} THEN {value} END AS {c}")
    return ",\n  ".join(out)


LABEL_AGGREGATE = (
    "CASE WHEN count_if(gross_revenue IS NULL) = 0 "
    "THEN CAST(sum(CAST(gross_revenue AS DECIMAL(38,12))) AS DOUBLE) END AS gross_revenue"
)

HORIZON_14D_1M_CTE = f"""h14 AS (
  SELECT channel_id, make_date(year, month, 1) AS window_start, year, month,
  {_feature_aggregates("day(datestamp) <= 14")},
  {LABEL_AGGREGATE}
  FROM complete GROUP BY channel_id, year, month)"""


def _monthly_cte() -> str:
    cols = []
    for c in FEATURES:
        v = f"CAST({c} AS DECIMAL(38,12))" if c in DOUBLE_FEATURES else c
        cols.append(f"sum({v}) AS {c}, count_if({c} IS NULL) AS {c}_n")
    return f"""mp AS (
  SELECT channel_id, year, month, year * 12 + month - 1 AS mi, count(*) AS days,
  {", ".join(cols)},
  sum(CAST(gross_revenue AS DECIMAL(38,12))) AS gross_revenue,
  count_if(gross_revenue IS NULL) AS gross_revenue_n
  FROM complete GROUP BY channel_id, year, month),
month_ranks AS (
  SELECT year, month, row_number() OVER (ORDER BY year, month) AS month_rank FROM months)"""


def _sliding_select(feature_aliases: list[str], label_aliases: list[str]) -> str:
    """Columns of a horizon row built from joined monthly partials."""
    out = []
    days = " + ".join(f"{a}.days" for a in feature_aliases)
    for c in FEATURES:
        nulls = " + ".join(f"{a}.{c}_n" for a in feature_aliases)
        total = " + ".join(f"{a}.{c}" for a in feature_aliases)
        if c in MEAN_FEATURES:
            value = f"CAST({total} AS DOUBLE) / CAST({days} AS DOUBLE)"
        elif c in DOUBLE_FEATURES:
            value = f"CAST({total} AS DOUBLE)"
        else:
            value = f"CAST({total} AS BIGINT)"
        out.append(f"CASE WHEN {nulls} = 0 THEN {value} END AS {c}")
    ln = " + ".join(f"{a}.gross_revenue_n" for a in label_aliases)
    lt = " + ".join(f"{a}.gross_revenue" for a in label_aliases)
    out.append(f"CASE WHEN {ln} = 0 THEN CAST({lt} AS DOUBLE) END AS gross_revenue")
    return ",\n  ".join(out)


MONTHLY_CTE = _monthly_cte()

H1M_CTE = f"""h1m AS (
  SELECT a.channel_id, make_date(a.year, a.month, 1) AS window_start, a.year, a.month,
  {_sliding_select(["a"], ["a", "b"])}
  FROM mp a JOIN mp b ON b.channel_id = a.channel_id AND b.mi = a.mi + 1)"""

H2M_CTE = f"""h2m AS (
  SELECT a.channel_id, make_date(a.year, a.month, 1) AS window_start, a.year, a.month,
  {_sliding_select(["a", "b"], ["a", "b", "c", "d"])}
  FROM mp a
  JOIN mp b ON b.channel_id = a.channel_id AND b.mi = a.mi + 1
  JOIN mp c ON c.channel_id = a.channel_id AND c.mi = a.mi + 2
  JOIN mp d ON d.channel_id = a.channel_id AND d.mi = a.mi + 3
  JOIN month_ranks r ON r.year = a.year AND r.month = a.month
  WHERE r.month_rank <= (SELECT months FROM expected) - 4)"""

HORIZON_1M_2M_CTE = f"{MONTHLY_CTE},\n{H1M_CTE}"
HORIZON_2M_4M_CTE = f"{MONTHLY_CTE},\n{H2M_CTE}"
ALL_HORIZONS_CTE = f"""{HORIZON_14D_1M_CTE},
{MONTHLY_CTE},
{H1M_CTE},
{H2M_CTE},
all_horizons AS (
  SELECT '14d_1m' AS horizon, * FROM h14
  UNION ALL SELECT '1m_2m' AS horizon, * FROM h1m
  UNION ALL SELECT '2m_4m' AS horizon, * FROM h2m)"""


def log_sql(x: str) -> str:
    """Natural log with zero as minus infinity and negative values as null."""
    return f"CASE WHEN {x} = 0 THEN CAST('-inf' AS DOUBLE) WHEN {x} > 0 THEN ln({x}) END"
