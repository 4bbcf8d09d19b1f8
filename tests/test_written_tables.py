"""Writing jobs that were stopped are run again, and CSV files load unchanged or not at all."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from revcast.plans import ingest as IN
from revcast.plans import panel_reports as PR
from revcast.plans.csv_delivery import CsvFile, load_csv_files
from revcast.schema import EXTRACT_NAMES, POSITIONAL_NAMES
from revcast.sources.extracts import read_csv_extract
from revcast.sources.tables import latest_version, read_current, replace_table, stage
from tests.helpers import days, extract_frame, extract_row


def _rows(df):
    return sorted(map(str, df.collect()))


def _half_written(folder):
    """A version as a stopped write leaves it: a part file, but no mark of success."""
    os.makedirs(f"{folder}/version=000000000009-stopped")
    with open(f"{folder}/version=000000000009-stopped/part-00000.parquet", "w") as part:
        part.write("cut off")


def test_a_table_is_replaced_in_full_or_not_at_all(spark, tmp_path):
    place = f"{tmp_path}/table"
    assert read_current(spark, place) is None
    assert replace_table(spark.range(3), place).count() == 3
    _half_written(place)
    assert read_current(spark, place).count() == 3
    assert replace_table(read_current(spark, place).where("id > 0"), place).count() == 2
    assert latest_version(spark, place)[0] == 2 and read_current(spark, place).count() == 2
    assert stage(spark, place, lambda: pytest.fail("built again")).count() == 2


def test_panel_jobs_give_the_same_tables_after_a_stop(spark, small_tables, tmp_path, monkeypatch):
    whole = _rows(PR.merge_restated_extract(spark, small_tables, f"{tmp_path}/whole"))
    bad = _rows(read_current(spark, f"{tmp_path}/whole/quarantine"))
    merge = PR.merge_delivery

    def stopped(*_):
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(PR, "merge_delivery", stopped)
    with pytest.raises(InterruptedError):
        PR.merge_restated_extract(spark, small_tables, f"{tmp_path}/again")
    _half_written(f"{tmp_path}/again/merged_state")
    monkeypatch.setattr(PR, "merge_delivery", merge)
    early = latest_version(spark, f"{tmp_path}/again/early_state")
    for _ in range(2):
        assert _rows(PR.merge_restated_extract(spark, small_tables, f"{tmp_path}/again")) == whole
        assert _rows(read_current(spark, f"{tmp_path}/again/quarantine")) == bad
    assert latest_version(spark, f"{tmp_path}/again/early_state") == early

    for _ in range(2):
        assert _rows(PR.build_clean_panel(spark, small_tables, f"{tmp_path}/panel")) == whole
    assert {r["reason"] for r in read_current(spark, f"{tmp_path}/panel/quarantine").collect()} >= {"unreadable_date"}
    counts = {IN.ingest_daily_extracts(spark, small_tables, f"{tmp_path}/raw").count() for _ in range(2)}
    assert counts == {read_current(spark, f"{tmp_path}/raw").count()}


def test_complete_channels_are_written_with_all_their_days(spark, tmp_path):
    august, september = days(dt.date(2016, 8, 1), dt.date(2016, 8, 31)), days(dt.date(2016, 9, 1), dt.date(2016, 9, 30))
    early = [extract_row(c, d) for c in ("whole", "gap") for d in august]
    main = [extract_row("whole", d) for d in september] + [extract_row("gap", d) for d in september[1:]]
    extract_frame(spark, early).toDF(*POSITIONAL_NAMES).write.parquet(f"{tmp_path}/channel_report_early.parquet")
    extract_frame(spark, main).write.parquet(f"{tmp_path}/channel_report.parquet")
    kept = PR.select_complete_channels(spark, str(tmp_path))
    assert sorted((r["channel_id"], r["datestamp"]) for r in kept.collect()) == [("whole", d) for d in august + september]
    assert kept.inputFiles()


# CSV rows made up for the test: quoted texts with a comma, a quote, line breaks and outer spaces.
HEADER = ",".join(EXTRACT_NAMES)
NUMBERS = "2016,9,3" + ",7" * 8 + ",1.5,2.5,0.25,0.5,1,2,3,-1,,,"
ROW = f'" CH,""ä""\r\n日本 ",2016-09-03,{NUMBERS},0.000001,,5,2016-10-01T00:00:00.123456Z'
BLANK = f'CHb,"",{NUMBERS},,,,2016-10-02T00:00:00Z'


def _file(folder, name, *lines):
    path = f"{folder}/{name}.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_csv_files_load_unchanged(spark, tmp_path):
    files = [CsvFile("main", "2016-10-01", _file(tmp_path, "headed", HEADER, ROW, ROW, BLANK)),
             CsvFile("early", "2016-09-01", _file(tmp_path, "headerless", ROW), header=False)]
    for _ in range(2):
        receipts = {r["extract"]: tuple(r)[1:] for r in load_csv_files(spark, files, f"{tmp_path}/raw").collect()}
    assert receipts == {"main": (dt.date(2016, 10, 1), 3, 2, 2 * 4 + 6, 1, 0.000002), "early": (dt.date(2016, 9, 1), 1, 1, 4, 0, 0.000001)}
    raw = read_current(spark, f"{tmp_path}/raw").where("extract = 'main'").orderBy("received_at").collect()
    assert raw[0]["channel_id"] == ' CH,"ä"\r\n日本 ' and raw[0]["received_at"].microsecond == 123456
    assert raw[2]["datestamp"] == "" and raw[2]["gross_revenue"] is None


def test_a_csv_file_is_split_among_tasks_at_any_byte(spark, tmp_path):
    # Texts made up for the test: some look like records, hold stray quotes or are longer than a block.
    texts = ['a', ' x,"y"\n', '"\n",\n\n"', 'b"c', f'\r\n{ROW}\n', '', '\n' * 90, 'ä"",\n日本' * 40, 'plain'] * 3
    lines = [",".join([t if t == 'b"c' else '"' + t.replace('"', '""') + '"', f"d{i}", NUMBERS, ",,,2016-10-01T00:00:00Z"])
             for i, t in enumerate(texts)]
    path = _file(tmp_path, "wide", HEADER, *lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (61, 200, 1000, 10**6):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_csv_extract(spark, path)
            assert size > 1000 or rows.rdd.getNumPartitions() > 4
            assert sorted((int(r["datestamp"][1:]), r["channel_id"]) for r in rows.collect()) == list(enumerate(texts))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("lines, header", [
    ((HEADER.replace(",views", ""), ROW), True),
    ((HEADER + ",more", ROW + ",1"), True),
    ((HEADER.replace("likes,dislikes", "dislikes,likes"), ROW), True),
    ((HEADER, ROW.replace("2016,9,3", "2016,x,3")), True),
    ((ROW + ",1",), False),
    ((ROW.replace(",7,7", ",7", 1),), False),
])
def test_other_columns_stop_the_load(spark, tmp_path, lines, header):
    with pytest.raises(Exception):
        load_csv_files(spark, [CsvFile("x", "2016-10-01", _file(tmp_path, "bad", *lines), header)], f"{tmp_path}/raw")
    assert read_current(spark, f"{tmp_path}/raw") is None
