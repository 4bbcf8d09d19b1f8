"""The streamed panel equals the batch panel over the same deliveries, whatever the batch
boundaries, including when the stream stops and resumes from its checkpoint."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array

from revcast.operators import horizons as H
from revcast.operators.panel import clean_panel
from revcast.sources.tables import latest_version
from revcast.streaming import panel_stream as PS
from tests.helpers import BASE_TIME, days, extract_frame, extract_row

MAY1, MAY31 = dt.date(2016, 5, 1), dt.date(2016, 5, 31)


def _deliveries():
    # Made-up deliveries of two channels over May: the second delivery restates a day and
    # brings a late day; the third repeats a row and carries an unreadable date.
    first = [extract_row("chA", d, 1.0) for d in days(MAY1, MAY31) if d.day != 20]
    first += [extract_row("chB", d, 2.0) for d in days(MAY1, MAY31)]
    later = BASE_TIME + dt.timedelta(days=2)
    second = [
        extract_row("chA", dt.date(2016, 5, 20), 1.0, received=later),
        extract_row("chB", dt.date(2016, 5, 3), 9.0, received=later),
    ]
    third = [
        extract_row("chB", dt.date(2016, 5, 3), 9.0, received=later),
        extract_row("chA", dt.date(2016, 5, 4), 1.0, datestamp="2016-13-45"),
    ]
    return [first, second, third]


def _write(spark, rows, folder):
    extract_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_and_resumes(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    batches = _deliveries()
    for rows in batches[:2]:
        _write(spark, rows, landing)
    PS.run_panel_stream(spark, landing, None, work)
    _write(spark, batches[2], landing)
    PS.run_panel_stream(spark, landing, None, work)

    everything = extract_frame(spark, [r for b in batches for r in b])
    assert _sorted(PS.current_panel(spark, work)) == _sorted(clean_panel(everything))
    streamed_h14 = PS.current_horizon_14d_1m(spark, work)
    assert _sorted(streamed_h14) == _sorted(H.horizon_table(clean_panel(everything), H.H14D_1M))
    by_channel = {r["channel_id"]: r["gross_revenue"] for r in streamed_h14.collect()}
    assert by_channel == {"chA": 31.0, "chB": 2.0 * 30 + 9.0}
    assert [r["reason"] for r in PS.quarantined(spark, work).collect()] == ["unreadable_date"]


def test_rerun_without_new_files_changes_nothing(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for rows in _deliveries():
        _write(spark, rows, landing)
    PS.run_panel_stream(spark, landing, None, work, files_per_batch=2)
    before = _sorted(PS.current_panel(spark, work))
    PS.run_panel_stream(spark, landing, None, work)
    assert _sorted(PS.current_panel(spark, work)) == before


def test_snapshots_and_replayed_batches_change_nothing(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for rows in _deliveries():
        _write(spark, rows, landing)
    PS.run_panel_stream(spark, landing, None, work, snapshot_every=2)
    everything = extract_frame(spark, [r for b in _deliveries() for r in b])
    assert latest_version(spark, f"{work}/snapshots")[0] == 1
    PS._append_batch(work, 20)(everything, 2)  # as after a stop between the write and its checkpoint
    PS._append_batch(work, 20)(everything, 2)
    assert _sorted(PS.current_panel(spark, work)) == _sorted(clean_panel(everything))
    assert len({r["datestamp"] for r in PS.quarantined(spark, work).collect()}) == PS.quarantined(spark, work).count() == 1


def test_open_months_are_projected_and_restated(spark, tmp_path):
    # A made-up model that doubles the views of the first 14 days.
    class Doubling:
        def transform(self, table):
            return table.withColumn("prediction", vector_to_array("features")[0] * 2)

    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    first = [extract_row("chA", d, 1.0) for d in days(MAY1, dt.date(2016, 5, 16))]
    _write(spark, first + [extract_row("chB", d, 1.0) for d in days(MAY1, dt.date(2016, 5, 13))], landing)
    PS.run_panel_stream(spark, landing, None, work)
    projected = lambda: sorted(map(tuple, PS.current_projections(spark, work, Doubling(), "2016-05-01", "2016-05-31").collect()))
    assert projected() == [("chA", MAY1, 14.0, 28.0)]
    later = BASE_TIME + dt.timedelta(days=1)
    _write(spark, [extract_row("chA", MAY1, 11.0, received=later), extract_row("chB", dt.date(2016, 5, 14), 1.0, received=later), first[3]], landing)
    PS.run_panel_stream(spark, landing, None, work)
    assert projected() == [("chA", MAY1, 24.0, 48.0), ("chB", MAY1, 14.0, 28.0)]


def test_a_batch_from_one_file_uses_all_cores(spark, tmp_path):
    _write(spark, _deliveries()[0], str(tmp_path))
    rows = spark.read.parquet(str(tmp_path))
    assert rows.rdd.getNumPartitions() == 1
    assert PS.spread(rows).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism > 1
