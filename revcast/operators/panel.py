"""From delivered extract rows to the clean daily panel (one row per channel and date).

Cleaning rules:

* ``channel_id`` loses outer white space (case is kept); the date text is parsed by
  :func:`revcast.functions.dates.normalize_date`, and rows without a real date are quarantined.
* Per channel and date, the row with the latest ``received_at`` wins; exact repeats count once.
  When different rows share that latest time the pair is a conflict and is quarantined.
* Derived columns: calendar ``year``/``month`` from the date, ``num_days_in_month``,
  ``net_sub_gain`` (gained plus lost, as losses are delivered as zero or negative), the unpadded
  ``y_m`` key and ``month_order`` (calendar months counted from the earliest month present).

Version resolution is one aggregate keyed by channel and date whose buffers are fixed-size
structs, so Spark combines repeats map-side before the shuffle and a hot key never holds more
than one buffer per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from revcast.functions.dates import days_in_month, month_index, normalize_date, strip_text, year_month_key
from revcast.schema import EXTRACT_COLUMNS, EXTRACT_NAMES, PANEL_COLUMNS, PANEL_METRICS

KEY = ["channel_id", "datestamp"]
# Columns that identify a delivered version beyond its key and delivery time.
PAYLOAD = [c for c in EXTRACT_NAMES if c not in ("channel_id", "datestamp", "received_at")]
_DOUBLES = {c for c, kind in EXTRACT_COLUMNS if kind == DoubleType()}


def parse_rows(raw: DataFrame) -> DataFrame:
    """Add ``channel_key`` (trimmed id) and ``date`` (parsed, null when unreadable) to raw rows."""
    return raw.withColumn("channel_key", strip_text("channel_id")).withColumn(
        "date", normalize_date(F.col("datestamp"))
    )


def fingerprint() -> Column:
    """SHA-256 of a row's payload, which tells different versions apart without carrying them.

    Null and 0 differ; -0.0 and 0.0 are equal, as they are in comparisons.
    """
    values = [(F.col(c) + F.lit(0.0) if c in _DOUBLES else F.col(c)).alias(c) for c in PAYLOAD]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def version_contributions(parsed: DataFrame) -> DataFrame:
    """Each readable row as a contribution to its channel-day's version state.

    ``hi`` orders by delivery time then payload fingerprint, and carries the payload. ``lo`` has the
    negated time and the fingerprint alone, so its minimum is the smallest fingerprint among the
    latest deliveries: it differs from that of ``hi`` when their payloads differ.
    """
    valid = parsed.where(F.col("date").isNotNull()).withColumn("print", fingerprint())
    return valid.select(
        F.col("channel_key").alias("channel_id"),
        F.col("date").alias("datestamp"),
        F.struct(F.col("received_at").alias("t"), "print", *PAYLOAD).alias("hi"),
        F.struct((-F.unix_micros(F.col("received_at"))).alias("t"), "print").alias("lo"),
    )


def merge_version_state(contributions: DataFrame, *by: Column) -> DataFrame:
    """Reduce contributions (rows or earlier states, in any mix) to one state per channel-day, or per
    channel-day and ``by``.

    The reduction is associative, commutative and idempotent, so deliveries can be merged in any
    split or order, and merging the same delivery twice changes nothing.
    """
    return contributions.groupBy("channel_id", "datestamp", *by).agg(
        F.max("hi").alias("hi"), F.min("lo").alias("lo")
    )


def version_state(parsed: DataFrame) -> DataFrame:
    """Version state (``channel_id``, ``datestamp``, ``hi``, ``lo``) of parsed rows."""
    return merge_version_state(version_contributions(parsed))


def versions_from_state(state: DataFrame) -> DataFrame:
    """Flatten a version state: ``latest_at``, ``resolved`` and the winning payload columns."""
    return state.select(
        "channel_id",
        "datestamp",
        F.col("hi.t").alias("latest_at"),
        (F.col("hi.print") == F.col("lo.print")).alias("resolved"),
        *[F.col(f"hi.{c}").alias(c) for c in PAYLOAD],
    )


def resolve_versions(parsed: DataFrame) -> DataFrame:
    """One row per (channel_key, date) of rows with a readable date.

    Columns: ``channel_id`` (trimmed), ``datestamp`` (date), ``latest_at`` (latest delivery),
    ``resolved`` (false when different rows share the latest delivery) and the winning row's
    payload columns.
    """
    return versions_from_state(version_state(parsed))


def add_month_order(panel: DataFrame) -> DataFrame:
    """Number calendar months from 1 at the earliest month present in ``panel``."""
    mi = month_index(F.col("year"), F.col("month"))
    first = panel.agg(F.min(mi)).scalar()
    return panel.withColumn("month_order", (mi - first + 1).cast("int"))


def panel_from_versions(versions: DataFrame, lost_sign: int = 1) -> DataFrame:
    """Clean panel rows from resolved versions (conflicts dropped), with derived columns."""
    d = F.col("datestamp")
    rows = versions.where(F.col("resolved")).select(
        "channel_id",
        "datestamp",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        *[F.col(c) for c in PANEL_METRICS],
        days_in_month(d).alias("num_days_in_month"),
        (F.col("subscribers_gained") + F.lit(lost_sign) * F.col("subscribers_lost")).alias(
            "net_sub_gain"
        ),
        year_month_key(d).alias("y_m"),
    )
    return add_month_order(rows).select(*PANEL_COLUMNS)


def clean_panel(raw: DataFrame, lost_sign: int = 1) -> DataFrame:
    """The clean daily panel of delivered rows (any mix of extracts, repeats included).

    ``lost_sign=-1`` subtracts ``subscribers_lost`` for sources that deliver losses as positive
    counts.
    """
    return panel_from_versions(resolve_versions(parse_rows(raw)), lost_sign=lost_sign)


def unreadable_rows(parsed: DataFrame) -> DataFrame:
    """Delivered rows whose date text is not a real date, with that reason."""
    return parsed.where(F.col("date").isNull()).select(
        "channel_id", "datestamp", "received_at", F.lit("unreadable_date").alias("reason")
    )


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Delivered rows the clean panel leaves out for a fault, with the reason.

    ``unreadable_date``: the date text is not a real date. ``conflicting_restatement``: the row
    is one of several different rows sharing its channel-day's latest delivery time. Rows that a
    later delivery merely superseded are not faults and are not listed.
    """
    parsed = parse_rows(raw)
    conflicts = (
        resolve_versions(parsed)
        .where(~F.col("resolved"))
        .select(
            F.col("channel_id").alias("channel_key"),
            F.col("datestamp").alias("date"),
            F.col("latest_at").alias("received_at"),
        )
    )
    conflicting = parsed.join(conflicts, ["channel_key", "date", "received_at"], "left_semi").select(
        "channel_id", "datestamp", "received_at", F.lit("conflicting_restatement").alias("reason")
    )
    return unreadable_rows(parsed).unionByName(conflicting)
