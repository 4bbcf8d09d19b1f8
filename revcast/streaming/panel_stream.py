"""Structured Streaming maintenance of the clean daily panel and the 14-day horizon table.

Delivered extract files land in two folders (headed files, and headerless files whose columns are
named by position). A file stream reads both; each micro-batch turns its rows into version-state
contributions (see :mod:`revcast.operators.panel`), reduces them per channel-day and appends the
result to a state folder, with rows whose date is unreadable appended to a quarantine folder.

Why this survives restarts and replays without loss or double counting:

* the stream's checkpoint records which files each batch consumed, so a restart resumes after the
  last committed batch;
* a batch writes into its own ``batch=<id>/attempt=<uuid>`` folder and never deletes anything; if
  a batch is replayed after a failure the replay adds a second copy, and because the state merge
  (latest delivery wins, conflicts detected by max/min of the versions) is idempotent, copies
  change nothing; of quarantined rows, readers take one copy per batch;
* late rows of any age and restatements simply contribute to their channel-day's state, whichever
  batch they arrive in.

Every few batches the merged state is written as a snapshot. Readers start from the latest one and add
only later batches, so a read doesn't slow down as the stream grows older.

The panel and the horizon table are read from the merged state, so the result after the whole
stream equals the batch build over the same rows, whatever the batch boundaries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.operators import horizons as H
from revcast.operators.panel import (
    merge_version_state,
    panel_from_versions,
    parse_rows,
    version_contributions,
    versions_from_state,
)
from revcast.plans.projections import project_open_months
from revcast.schema import EXTRACT_NAMES, EXTRACT_SCHEMA, POSITIONAL_SCHEMA
from revcast.sources.tables import latest_version, replace_table


def delivery_stream(
    spark: SparkSession, headed: str, positional: str | None = None, files_per_batch: int = 1
) -> DataFrame:
    """One stream of delivered rows from a folder of headed Parquet files and, optionally, a
    folder of headerless ones (named by position)."""
    main = (
        spark.readStream.schema(EXTRACT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(headed)
    )
    if positional is None:
        return main
    early = (
        spark.readStream.schema(POSITIONAL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(positional)
        .toDF(*EXTRACT_NAMES)
    )
    return early.unionByName(main)


#: Batches between two snapshots of the merged state.
SNAPSHOT_EVERY = 20


def spread(batch: DataFrame) -> DataFrame:
    """The rows of a batch dealt over all cores. A delivered file can be one block that a single task reads;
    parsing and comparing its rows takes far longer than reading them."""
    return batch.repartition(batch.sparkSession.sparkContext.defaultParallelism)


def _append_batch(work: str, snapshot_every: int):
    state_dir, quarantine_dir = f"{work}/state", f"{work}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = f"batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        parsed = parse_rows(spread(batch)).persist()
        try:
            merge_version_state(version_contributions(parsed)).write.parquet(f"{state_dir}/{attempt}")
            parsed.where(F.col("date").isNull()).select(
                "channel_id", "datestamp", "received_at", F.lit("unreadable_date").alias("reason")
            ).write.parquet(f"{quarantine_dir}/{attempt}")
        finally:
            parsed.unpersist()
        if (batch_id + 1) % snapshot_every == 0:
            replace_table(merge_version_state(_state(batch.sparkSession, work)), f"{work}/snapshots", number=batch_id)

    return handle


def run_panel_stream(
    spark: SparkSession,
    headed: str,
    positional: str | None,
    work: str,
    files_per_batch: int = 1,
    until_caught_up: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
):
    """Start (or resume) the panel stream with its checkpoint and state under ``work``.

    With ``until_caught_up`` the stream processes every file present and stops (an
    available-now trigger); otherwise it keeps running and the query handle is returned.
    """
    rows = delivery_stream(spark, headed, positional, files_per_batch)
    writer = (
        rows.writeStream.foreachBatch(_append_batch(work, snapshot_every))
        .option("checkpointLocation", f"{work}/checkpoint")
        .queryName(f"panel_stream_{uuid.uuid4().hex[:8]}")
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _state(spark: SparkSession, work: str) -> DataFrame:
    """The latest snapshot with the state of the batches after it."""
    columns = ["channel_id", "datestamp", "hi", "lo"]
    batches = spark.read.parquet(f"{work}/state")
    found = latest_version(spark, f"{work}/snapshots")
    if found is None:
        return batches.select(*columns)
    number, path = found
    return spark.read.parquet(path).select(*columns).unionByName(batches.where(F.col("batch") > number).select(*columns))


def current_panel(spark: SparkSession, work: str) -> DataFrame:
    """The clean panel of everything the stream has consumed so far."""
    return panel_from_versions(versions_from_state(merge_version_state(_state(spark, work))))


def current_horizon_14d_1m(spark: SparkSession, work: str) -> DataFrame:
    """The 14-day-to-month table of the current panel; completeness is judged on the whole
    panel, so a channel-month appears once its channel is fully observed and changes in place
    when a later delivery restates one of its days."""
    return H.horizon_table(current_panel(spark, work), H.H14D_1M)


def quarantined(spark: SparkSession, work: str) -> DataFrame:
    """Rows with unreadable dates seen by the stream, each delivered row once."""
    rows = spark.read.parquet(f"{work}/quarantine")
    one = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(one, ["batch", "attempt"], "left_semi").select("channel_id", "datestamp", "received_at", "reason")


def current_projections(spark: SparkSession, work: str, model, first: str, last: str) -> DataFrame:
    """Whole-month revenue by ``model`` for every channel-month between two dates whose first 14 days
    have streamed in. A restated day changes its row when this is next read, and never adds one."""
    return project_open_months(model, current_panel(spark, work), first, last)
