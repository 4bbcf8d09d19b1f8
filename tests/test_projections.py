"""Projections beyond the training period, on panels the tests build and on the small sample tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from revcast.operators import horizons as H
from revcast.operators.panel import clean_panel
from revcast.operators.profiles import grouped_quantiles
from revcast.plans import horizon_reports as HR
from revcast.plans import modelling as MO
from revcast.plans import validation as VA
from revcast.schema import FEATURES
from tests.helpers import days, extract_frame, extract_row

NOV1, FEB28 = dt.date(2016, 11, 1), dt.date(2017, 2, 28)


@pytest.fixture(scope="module")
def partials(spark):
    # Made-up channels: one has all days, one misses a day in November, one a day in February.
    rows = [extract_row("all", d, 1.0) for d in days(NOV1, FEB28)]
    rows += [extract_row("no5nov", d, 2.0) for d in days(NOV1, FEB28) if d != dt.date(2016, 11, 5)]
    rows += [extract_row("to20feb", d, 3.0) for d in days(NOV1, FEB28) if d <= dt.date(2017, 2, 20)]
    return H.monthly_partials(clean_panel(extract_frame(spark, rows))).cache()


def test_gaps_outside_the_window_do_not_matter(partials):
    two = {r["channel_id"]: r for r in H.window_rows(partials, "2017-01-01", H.H1M_2M).collect()}
    assert {c: (r["views"], r["average_view_duration"], r["gross_revenue"]) for c, r in two.items()} == {
        "all": (31, 1.0, 59.0), "no5nov": (62, 2.0, 118.0)}
    four = H.window_rows(partials, "2016-11-01", H.H2M_4M).collect()
    assert [(r["channel_id"], r["views"], r["gross_revenue"]) for r in four] == [("all", 61, 120.0)]


def test_months_count_alone_and_open_months_need_their_first_days(partials):
    done = {(r["channel_id"], r["month"]): (r["views"], r["revenue_to_date"], r["gross_revenue"]) for r in H.month_rows(partials).collect()}
    assert len(done) == 10 and ("no5nov", 11) not in done and ("to20feb", 2) not in done
    assert done["no5nov", 12] == (28, 28.0, 62.0)
    started = {(r["channel_id"], r["month"]) for r in H.month_rows(partials, finished=False).collect()}
    assert started == set(done) | {("to20feb", 2)}


def _monthly(spark, months, revenue):
    rows = []
    for m in months:
        for i in range(60):
            views = (i * 37 + m * 11) % 60
            rows.append((f"ch{i:02d}", dt.date(2016, m, 1), 2016, m, *[float(views)] * len(FEATURES), revenue(m, views), views * 0.5))
    kinds = ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(rows, f"channel_id string, window_start date, year int, month int, {kinds}, gross_revenue double, revenue_to_date double")


def test_quantiles_equal_a_plain_sort(spark):
    values = {"a": [5.0, 1.0, 1.0, 9.0, 2.5], "b": [7.0], "c": [float(x * x % 101) for x in range(100)]}
    rows = [(g, x) for g, xs in values.items() for x in xs] + [("a", None)]
    probs = [0.0, 0.05, 0.5, 0.9, 1.0]
    found = {(r["g"], r["p"]): r["q"] for r in grouped_quantiles(spark.createDataFrame(rows, "g string, x double"), "g", "x", probs).collect()}
    for g, xs in values.items():
        xs = sorted(xs)
        for p in probs:
            at = (len(xs) - 1) * p
            low = math.floor(at + 1e-12)
            assert math.isclose(found[g, p], xs[low] + (at - low) * (xs[min(low + 1, len(xs) - 1)] - xs[low]), abs_tol=1e-9)


def test_drift_counts_values_outside_the_training_range(spark):
    table = lambda xs: spark.createDataFrame([[float(x)] * len(FEATURES) for x in xs], ", ".join(f"{c} double" for c in FEATURES))
    found = {r["p"]: r for r in VA.horizon_drift(table(range(11)), table([-1, 0, 5, 5 + 1e-12, 10, 11, 12]), [0.0, 0.5, 1.0]).where("feature = 'views'").collect()}
    assert {p: (r["training_q"], r["holdout_below"], r["holdout_above"]) for p, r in found.items()} == {
        0.0: (0.0, 1, 5), 0.5: (5.0, 2, 3), 1.0: (10.0, 4, 2)}


# --- the queries on the sample tables


def test_fold_errors_by_decile_cover_all_rows(spark, small_tables):
    found = MO.fold_error_by_stratum(spark, small_tables).collect()
    raw = sorted(r["gross_revenue"] for r in VA.usable_rows(HR.horizon_14d_1m(spark, small_tables)).collect())
    plain: dict[int, int] = {}
    for x in raw:
        decile = 1 + 10 * sum(y < x for y in raw) // len(raw)
        plain[decile] = plain.get(decile, 0) + 1
    rows = {(r["variant"], r["decile"]): r["rows"] for r in found}
    assert {d: n for (v, d), n in rows.items() if v == "raw"} == plain
    assert all(n <= plain[d] for (_, d), n in rows.items())
    assert all(math.isfinite(r["rmse"]) and r["min_revenue"] <= r["max_revenue"] for r in found)
