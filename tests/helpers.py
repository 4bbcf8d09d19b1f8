"""Builders of small daily panels for edge-case tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revcast.schema import EXTRACT_NAMES, EXTRACT_SCHEMA

BASE_TIME = dt.datetime(2017, 1, 5, 12, 0, 0)


def days(start: dt.date, end: dt.date) -> list[dt.date]:
    out, d = [], start
    while d <= end:
        out.append(d)
        d += dt.timedelta(days=1)
    return out


def extract_row(channel: str, day: dt.date, value: float = 1.0, received: dt.datetime = BASE_TIME, **over) -> dict:
    """One delivered row with every metric equal to ``value`` (revenue included)."""
    row = {name: None for name in EXTRACT_NAMES}
    row.update(
        channel_id=channel,
        datestamp=day.isoformat(),
        year=day.year,
        month=day.month,
        day=day.day,
        received_at=received,
        owner_id=None,
    )
    for c in [
        "views", "likes", "dislikes", "comments", "monetized_playbacks", "impressions", "shares",
        "estimated_minutes_watched", "annotation_clicks", "annotation_impressions",
        "subscribers_gained", "subscribers_lost",
    ]:
        row[c] = int(value)
    for c in [
        "average_view_duration", "average_view_percentage", "annotation_click_through_rate",
        "annotation_close_rate", "gross_revenue", "impression_based_cpm",
    ]:
        row[c] = float(value)
    row.update(over)
    return row


def extract_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[n] for n in EXTRACT_NAMES) for r in rows], EXTRACT_SCHEMA)


def all_ones(spark: SparkSession, start: dt.date, end: dt.date, channel: str = "ch1") -> DataFrame:
    return extract_frame(spark, [extract_row(channel, d) for d in days(start, end)])
