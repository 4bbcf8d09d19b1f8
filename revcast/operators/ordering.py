"""Global positions in a sort order without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single task. Instead the rows
are range-partitioned on the sort keys and sorted within partitions; each partition's row count
(one number per partition) gives its offset, and a row's position is its partition's offset plus
its index inside the partition. The sorted frame is checkpointed first, so the counts and the rows
come from the same materialization even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.session import cut_lineage


def with_position(
    df: DataFrame,
    order: list[Column | str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based bigint ``name``: the row's rank in ``order`` (ascending, nulls first).

    Ties are broken arbitrarily, so ``order`` should identify rows uniquely when positions must be
    reproducible.
    """
    spark = df.sparkSession
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols)
    tagged = cut_lineage(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_mid", F.monotonically_increasing_id()
        )
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets: list[tuple[int, int, int]] = []
    running = 0
    for row in sorted(counts.collect(), key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running, row["_first"]))
        running += row["_n"]
    if not offsets:
        return tagged.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("bigint"))
    table = spark.createDataFrame(offsets, "_pid int, _offset bigint, _first bigint")
    # One row per partition: bounded by the partition count, not by the data.
    joined = tagged.join(F.broadcast(table), "_pid")
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    ).drop("_pid", "_mid", "_offset", "_first")
