import datetime as dt

from pyspark.sql import functions as F

from revcast.operators.panel import clean_panel, quarantined_rows, version_state, parse_rows
from revcast.plans.panel_reports import merge_delivery
from revcast.operators.panel import panel_from_versions, versions_from_state
from tests.helpers import BASE_TIME, extract_frame, extract_row

D1, D2 = dt.date(2016, 5, 1), dt.date(2016, 5, 2)
LATER = BASE_TIME + dt.timedelta(days=3)


def _rows(spark):
    # Made-up deliveries: a repeat, a restatement, a conflict, a padded id and unreadable dates.
    return extract_frame(
        spark,
        [
            extract_row("chA", D1, 1.0),
            extract_row("chA", D1, 1.0),  # exact repeat
            extract_row("chA", D2, 1.0),
            extract_row("chA", D2, 5.0, received=LATER),  # restatement wins
            extract_row("chB", D1, 2.0),
            extract_row("chB", D1, 3.0),  # conflict: same delivery time, different figures
            extract_row("chC ", D1, 4.0),  # padded id
            extract_row("chC", D2, 4.0, datestamp="2016-05-32"),
            extract_row("chC", D2, 4.0, datestamp="NA"),
        ],
    )


def test_latest_delivery_wins_and_faults_are_left_out(spark):
    panel = {(r["channel_id"], r["datestamp"]): r for r in clean_panel(_rows(spark)).collect()}
    assert set(panel) == {("chA", D1), ("chA", D2), ("chC", D1)}
    assert panel[("chA", D2)]["gross_revenue"] == 5.0
    assert panel[("chA", D1)]["net_sub_gain"] == 2
    assert panel[("chC", D1)]["y_m"] == "2016-5" and panel[("chC", D1)]["month_order"] == 1


def test_quarantine_lists_conflicts_and_unreadable_dates(spark):
    got = sorted((r["channel_id"], r["reason"]) for r in quarantined_rows(_rows(spark)).collect())
    assert got == [("chB", "conflicting_restatement")] * 2 + [("chC", "unreadable_date")] * 2


def test_merge_is_idempotent_and_order_free(spark):
    rows = _rows(spark)
    first, second = rows.where(F.col("gross_revenue") < 3), rows.where(F.col("gross_revenue") >= 3)
    state = version_state(parse_rows(first))
    once = merge_delivery(state, second)
    twice = merge_delivery(once, second)
    reverse = merge_delivery(version_state(parse_rows(second)), first)

    def panel(s):
        return sorted(tuple(r) for r in panel_from_versions(versions_from_state(s)).collect())

    expected = sorted(tuple(r) for r in clean_panel(rows).collect())
    assert panel(once) == panel(twice) == panel(reverse) == expected


def test_zero_signs_are_one_version_and_null_is_another(spark):
    # Made-up repeats that share a delivery time.
    rows = extract_frame(spark, [extract_row("chA", D1, 0.0), extract_row("chA", D1, -0.0), extract_row("chB", D1, 0.0)])
    unknown = extract_frame(spark, [extract_row("chB", D1, 0.0)]).withColumn("gross_revenue", F.lit(None).cast("double"))
    assert [r["channel_id"] for r in clean_panel(rows.union(unknown)).collect()] == ["chA"]
