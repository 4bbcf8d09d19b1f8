"""Each query with a SQL statement of its result is compared, row for row, with DuckDB running
that statement over the same Parquet tables: the smallest delivered tables and the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from revcast.plans import horizon_reports as HR
from revcast.plans import ingest as IN
from revcast.plans import panel_reports as PR
from revcast.plans import profiling as PF
from revcast.plans import settlement as SE
from revcast.plans import validation as VA

TABLES = ["channel_report", "channel_report_early", "holdout_report", "holdout_report_feb", "content_owner"]

CASES = [
    (IN.scan_csv, IN.SCAN_CSV_SQL),
    (IN.scan_csv_headerless, IN.SCAN_CSV_HEADERLESS_SQL),
    (IN.union_by_name, IN.UNION_BY_NAME_SQL),
    (IN.union_by_position, IN.UNION_BY_POSITION_SQL),
    (IN.ingest_daily_extracts, IN.INGEST_DAILY_EXTRACTS_SQL),
    (IN.load_holdout_extract, IN.LOAD_HOLDOUT_EXTRACT_SQL),
    (IN.playback_cpm_report, IN.PLAYBACK_CPM_SQL),
    (IN.missing_profile, IN.MISSING_PROFILE_SQL),
    (IN.missing_patterns, IN.MISSING_PATTERNS_SQL),
    (PR.build_clean_panel, PR.BUILD_CLEAN_PANEL_SQL),
    (PR.quarantine_bad_rows, PR.QUARANTINE_BAD_ROWS_SQL),
    (PR.restatement_audit, PR.RESTATEMENT_AUDIT_SQL),
    (PR.late_row_report, PR.LATE_ROW_REPORT_SQL),
    (PR.merge_restated_extract, PR.MERGE_RESTATED_EXTRACT_SQL),
    (PR.owner_monthly_revenue, PR.OWNER_MONTHLY_REVENUE_SQL),
    (SE.owner_revenue_by_delivery, SE.OWNER_REVENUE_BY_DELIVERY_SQL),
    (PR.derive_columns, PR.DERIVE_COLUMNS_SQL),
    (PR.normalize_dates, PR.NORMALIZE_DATES_SQL),
    (PR.expected_days, PR.EXPECTED_DAYS_SQL),
    (PR.channel_coverage_report, PR.CHANNEL_COVERAGE_REPORT_SQL),
    (PR.filter_complete_counts, PR.FILTER_COMPLETE_COUNTS_SQL),
    (PR.select_complete_channels, PR.SELECT_COMPLETE_CHANNELS_SQL),
    (PR.complete_panel_by_row_count, PR.COMPLETE_PANEL_SQL),
    (PR.count_by_entity, PR.COUNT_BY_ENTITY_SQL),
    (PR.sort_by_coverage, PR.SORT_BY_COVERAGE_SQL),
    (PR.month_order, PR.MONTH_ORDER_SQL),
    (PR.distinct_periods, PR.DISTINCT_PERIODS_SQL),
    (PR.count_distinct_entities, PR.COUNT_DISTINCT_ENTITIES_SQL),
    (PR.date_span_months, PR.DATE_SPAN_MONTHS_SQL),
    (PR.days_in_month, PR.DAYS_IN_MONTH_SQL),
    (PR.year_month_key_report, PR.YEAR_MONTH_KEY_SQL),
    (PR.encode_category, PR.ENCODE_CATEGORY_SQL),
    (PR.shift_months, PR.SHIFT_MONTHS_SQL),
    (PR.rows_per_month, PR.ROWS_PER_MONTH_SQL),
    (PR.head_rows, PR.HEAD_ROWS_SQL),
    (PR.filter_month_range, PR.FILTER_MONTH_RANGE_SQL),
    (HR.horizon_14d_1m, HR.HORIZON_14D_1M_SQL),
    (HR.horizon_1m_2m, HR.HORIZON_1M_2M_SQL),
    (HR.horizon_2m_4m, HR.HORIZON_2M_4M_SQL),
    (HR.build_horizon_tables, HR.BUILD_HORIZON_TABLES_SQL),
    (HR.horizon_label, HR.HORIZON_LABEL_SQL),
    (HR.observation_features, HR.OBSERVATION_FEATURES_SQL),
    (HR.attach_label, HR.ATTACH_LABEL_SQL),
    (HR.tag_observation, HR.TAG_OBSERVATION_SQL),
    (HR.sort_by_key, HR.SORT_BY_KEY_SQL),
    (HR.holdout_horizon_14d_1m, HR.HOLDOUT_HORIZON_14D_1M_SQL),
    (HR.horizon_null_report, HR.HORIZON_NULL_REPORT_SQL),
    (HR.run_rate_rmse, HR.RMSE_SQL),
    (HR.log_revenue, HR.LOG_REVENUE_SQL),
    (HR.channel_revenue_trend, HR.CHANNEL_REVENUE_TREND_SQL),
    (PF.trim_by_quantile, PF.TRIM_BY_QUANTILE_SQL),
    (PF.quantile_grid, PF.QUANTILE_GRID_SQL),
    (PF.histogram, PF.HISTOGRAM_SQL),
    (PF.boxplot_stats, PF.BOXPLOT_STATS_SQL),
    (PF.correlation_matrix, PF.CORRELATION_MATRIX_SQL),
    (PF.project_columns, PF.PROJECT_COLUMNS_SQL),
    (VA.assemble_features, VA.ASSEMBLE_FEATURES_SQL),
    (VA.kfold_assign, VA.KFOLD_ASSIGN_SQL),
    (VA.entity_grouped_folds, VA.ENTITY_GROUPED_FOLDS_SQL),
    (VA.train_test_split, VA.TRAIN_TEST_SPLIT_SQL),
    (VA.trim_train_only, VA.TRIM_TRAIN_ONLY_SQL),
    (VA.horizon_drift_report, VA.HORIZON_DRIFT_REPORT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6) + 0.0
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, _duck(path)


@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    path, con = folder
    df = query(spark, path)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    rel = con.sql(sql)
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
