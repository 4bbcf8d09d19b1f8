"""Shared stages of the revenue projection, each a lazy DataFrame over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.operators import horizons as H
from revcast.operators.panel import clean_panel, panel_from_versions, parse_rows, resolve_versions
from revcast.schema import FEATURES, LABEL
from revcast.session import cut_lineage
from revcast.sources.extracts import Extracts
from revcast.sources.tables import write_table


def training_rows(spark: SparkSession, tables: str, tag: bool = False) -> DataFrame:
    """Every delivered training row, early extract named by position, repeats kept."""
    return Extracts(spark, tables).training(tag=tag)


def training_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The clean daily panel of the May to December training extracts."""
    return clean_panel(training_rows(spark, tables))


def stored_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The training panel over versions that are resolved once and written to a new folder.

    For jobs that read the panel several times (its first month, expected days, counts per channel
    and rows): each pass then scans only the columns it needs instead of cleaning the extracts again.
    """
    versions = resolve_versions(parse_rows(training_rows(spark, tables)))
    return panel_from_versions(write_table(versions, "panel_versions"))


def complete_channels(panel: DataFrame) -> DataFrame:
    """Channels whose panel rows cover every day of every month of the period:
    ``channel_id`` and ``counts`` (their number of panel rows, equal to the expected days)."""
    partials = H.monthly_partials(panel.select("channel_id", "datestamp", "year", "month", *FEATURES, LABEL))
    expected = H.expected_days(H.period_months(partials)).select("expected_days").scalar()
    per_channel = panel.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("counts"), F.count_distinct("datestamp").alias("_dates")
    )
    return per_channel.where((F.col("counts") == expected) & (F.col("_dates") == expected)).select(
        "channel_id", "counts"
    )


def complete_panel(panel: DataFrame) -> DataFrame:
    """Every panel row of every complete channel (a semi join on the complete channel ids)."""
    return panel.join(complete_channels(panel).select("channel_id"), "channel_id", "left_semi")


def stored_months(panel: DataFrame) -> DataFrame:
    """The panel's sums per channel and month (:func:`revcast.operators.horizons.monthly_partials`), written
    to a new folder: horizon tables read them several times, and they are a small part of the panel."""
    return write_table(H.monthly_partials(panel), "monthly_partials")


def horizon(spark: SparkSession, tables: str, spec: H.HorizonSpec) -> DataFrame:
    """One horizon table of the training period, over complete channels."""
    return H.horizon_of_months(stored_months(training_panel(spark, tables)), spec)


def horizon_14d_1m_table(spark: SparkSession, tables: str) -> DataFrame:
    return horizon(spark, tables, H.H14D_1M)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the reliable checkpoint folder, for jobs that read it repeatedly."""
    return cut_lineage(df)


#: Rows of a training table that one task takes in every pass of a fit.
ROWS_PER_TASK = 50_000


def ready_to_fit(table: DataFrame, key: list[str]) -> DataFrame:
    """``table`` stored in as many partitions as its rows need, dealt and sorted by ``key`` alone.

    A fit passes over its rows for every level of its trees, and each partition then costs a task and a
    shuffled set of split statistics, however few rows it has. The order makes the same rows give the
    same fit, whatever else the table they come from holds.
    """
    stored = materialized(table)
    parts = max(1, -(-stored.count() // ROWS_PER_TASK))
    return materialized(stored.repartition(parts, *key).sortWithinPartitions(*key))
