import datetime as dt

from pyspark.sql import functions as F

from revcast.operators import horizons as H
from revcast.operators.panel import clean_panel
from tests.helpers import all_ones, days, extract_frame, extract_row

MAY, DEC = dt.date(2016, 5, 1), dt.date(2016, 12, 31)


def _table(spark, raw, spec, **kw):
    rows = H.horizon_table(clean_panel(raw), spec, **kw).orderBy("window_start").collect()
    return rows


def test_ones_14d(spark):
    rows = _table(spark, all_ones(spark, MAY, DEC), H.H14D_1M)
    assert len(rows) == 8
    assert all(r["views"] == 14 and r["net_sub_gain"] == 28 and r["average_view_duration"] == 1.0 for r in rows)
    assert [r["gross_revenue"] for r in rows] == [31, 30, 31, 31, 30, 31, 30, 31]


def test_ones_1m(spark):
    rows = _table(spark, all_ones(spark, MAY, DEC), H.H1M_2M)
    assert [r["views"] for r in rows] == [31, 30, 31, 31, 30, 31, 30]
    assert [r["gross_revenue"] for r in rows] == [61, 61, 62, 61, 61, 61, 61]


def test_ones_2m_drops_last_window(spark):
    rows = _table(spark, all_ones(spark, MAY, DEC), H.H2M_4M)
    assert [r["views"] for r in rows] == [61, 61, 62, 61]
    assert [r["gross_revenue"] for r in rows] == [123, 122, 123, 122]
    keep_all = H.HorizonSpec("2m_4m", label_months=4, feature_months=2, drop_last=0)
    rows = _table(spark, all_ones(spark, MAY, DEC), keep_all)
    assert (rows[-1]["views"], rows[-1]["gross_revenue"]) == (61, 122)


def test_two_month_mean_weights_days(spark):
    raw = extract_frame(
        spark,
        [extract_row("ch1", d, average_view_duration=0.0 if d.month == 5 else 61.0) for d in days(MAY, DEC)],
    )
    first = _table(spark, raw, H.H2M_4M)[0]
    assert first["average_view_duration"] == 30.0


def test_gap_drops_channel(spark):
    raw = extract_frame(spark, [extract_row("ch1", d) for d in days(MAY, DEC) if d != dt.date(2016, 7, 4)]
                        + [extract_row("ch2", d) for d in days(MAY, DEC)])
    assert {r["channel_id"] for r in _table(spark, raw, H.H14D_1M)} == {"ch2"}


def test_leap_february_is_complete(spark):
    rows = _table(spark, all_ones(spark, dt.date(2016, 1, 1), dt.date(2016, 3, 31)), H.H14D_1M)
    assert [r["gross_revenue"] for r in rows] == [31, 29, 31]


def test_null_metric_propagates_or_skips(spark):
    nulls = {dt.date(2016, 5, 3), dt.date(2016, 6, 20)}
    raw = extract_frame(spark, [extract_row("ch1", d, views=None if d in nulls else 1) for d in days(MAY, DEC)])
    may, june = _table(spark, raw, H.H14D_1M)[:2]
    assert may["views"] is None and june["views"] == 14
    may, june = _table(spark, raw, H.H14D_1M, nulls="skip")[:2]
    assert may["views"] == 13


def test_year_boundary_keys(spark):
    rows = _table(spark, all_ones(spark, dt.date(2016, 12, 1), dt.date(2017, 4, 30)), H.H2M_4M)
    first = rows[0]
    assert (first["window_start"], first["year"], first["month"]) == (dt.date(2016, 12, 1), 2016, 12)
    assert (first["views"], first["gross_revenue"]) == (62, 121)


def test_combined_run_equals_single_tables(spark):
    raw = all_ones(spark, MAY, DEC)
    panel = clean_panel(raw)
    combined = H.horizon_tables(panel)
    for spec in H.STANDARD_HORIZONS:
        single = sorted(tuple(r) for r in H.horizon_table(panel, spec).collect())
        part = sorted(tuple(r) for r in combined.where(F.col("horizon") == spec.name).drop("horizon").collect())
        assert single == part


def test_monthly_sums_convert_each_double_once(spark):
    panel = clean_panel(all_ones(spark, MAY, MAY))
    plan = H.monthly_partials(panel)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(f"as {H.MONEY})") == len(H.DOUBLE_FEATURES) + 1
