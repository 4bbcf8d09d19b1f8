from pyspark.sql import functions as F

from revcast.functions.dates import days_in_month, log_revenue, normalize_date, year_month_key


def test_date_texts(spark):
    texts = ["2016-05-01", "2016-5-1", "2016/05/01", "20160501", "2016-02-30", "2016-09-31",
             "2016-05-32", "", "NA", "0000-00-00", "#VALUE!", " 2016-5-1 ", "2016-005-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(normalize_date("t").alias("d")).collect()]
    may1 = __import__("datetime").date(2016, 5, 1)
    assert got == [may1] * 4 + [None] * 7 + [may1, None, None]


def test_mixed_separators_and_longer_texts(spark):
    texts = ["2016/5-1", "2016-05-01T00:00:00", "2016-05-01 x", "2016-05", "+2016-05-01", "20161301", "1900-02-29"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(normalize_date("t").alias("d")).collect()
    assert [r["d"] and r["d"].isoformat() for r in rows] == ["2016-05-01"] + [None] * 6


def test_calendar_helpers(spark):
    df = spark.createDataFrame([("2016-02-10",), ("2015-02-10",), ("2016-12-31",)], "t string")
    rows = df.select(days_in_month(normalize_date("t")).alias("n"), year_month_key(normalize_date("t")).alias("k")).collect()
    assert [(r["n"], r["k"]) for r in rows] == [(29, "2016-2"), (28, "2015-2"), (31, "2016-12")]


def test_log_revenue_keeps_zero_as_minus_infinity(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (-2.0,), (None,)], "x double")
    got = [r["y"] for r in df.select(log_revenue("x").alias("y")).collect()]
    assert got[0] == float("-inf") and got[1] == 0.0 and got[2] is None and got[3] is None
