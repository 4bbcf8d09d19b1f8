"""Small rates, stray months, outer white space and misdated rows, on extracts altered for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revcast.functions.dates import normalize_date, strip_text
from revcast.operators import horizons as H
from revcast.plans import horizon_reports as HR
from revcast.plans import panel_reports as PR


@pytest.fixture
def altered(spark, small_tables, tmp_path):
    """A folder with the delivered tables, one of them with made-up rows added."""

    def make(table: str, change) -> str:
        for name in os.listdir(small_tables):
            if name != f"{table}.parquet":
                os.symlink(os.path.join(small_tables, name), tmp_path / name)
        rows = spark.read.parquet(f"{small_tables}/{table}.parquet")
        change(rows).write.parquet(str(tmp_path / f"{table}.parquet"))
        return str(tmp_path)

    return make


def test_small_rates_are_summed_in_full(spark):
    rates = spark.createDataFrame([(0.0000004,)] * 14, "annotation_close_rate double")
    total = rates.agg(F.sum(H._value("annotation_close_rate")).cast("double")).first()[0]
    assert total == pytest.approx(0.0000056, rel=1e-9)


def test_a_stray_month_leaves_the_holdout_table_unchanged(spark, small_tables, altered):
    def stray(rows):
        one = rows.limit(1).withColumn("channel_id", F.lit("CHstray")).withColumn("datestamp", F.lit("2017-02-01"))
        return rows.unionByName(one)

    expected = HR.holdout_horizon_14d_1m(spark, small_tables).collect()
    found = HR.holdout_horizon_14d_1m(spark, altered("holdout_report", stray)).collect()
    assert len(expected) > 0
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_outer_white_space_of_any_kind_is_removed(spark):
    row = spark.createDataFrame([("\t CH1\r\n", "\t2016-05-03\r")], "id string, d string")
    found = row.select(strip_text("id"), normalize_date("d").cast("string")).first()
    assert tuple(found) == ("CH1", "2016-05-03")


def test_a_misdated_early_row_does_not_move_the_late_row_report(spark, small_tables, altered):
    def misdated(rows):
        return rows.unionByName(rows.limit(1).withColumn("V2", F.lit("2016-11-30")))

    expected = PR.late_row_report(spark, small_tables).collect()
    found = PR.late_row_report(spark, altered("channel_report_early", misdated)).collect()
    assert sorted(map(str, found)) == sorted(map(str, expected))
