"""Writing result tables.

Every write goes to a new folder, so a rerun never appends to or deletes an earlier result; the
returned frame reads back exactly the rows just written.

A table at a named location is a folder of numbered versions. A rerun writes the next version and
readers take the latest complete one, so a table is replaced at once, a write that was stopped is
never seen, and nothing that someone may still read is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revcast.session import work_dir


def write_table(
    df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (default: a new folder for ``name``) and read it back."""
    spark = df.sparkSession
    target = path or work_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    out = spark.read.parquet(target)
    return out.select(*df.columns)


def latest_version(spark: SparkSession, location: str) -> tuple[int, str] | None:
    """Number and folder of the latest complete version of the table at ``location``, on any
    Hadoop-compatible file system; None if there is none."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = paths(location)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    found = [str(f.getPath().toString()) for f in fs.listStatus(root) if f.getPath().getName().startswith("version=")]
    for path in sorted(found, reverse=True):
        if fs.exists(paths(f"{path}/_SUCCESS")):
            return int(path.rsplit("version=", 1)[1].split("-")[0]), path
    return None


def read_current(spark: SparkSession, location: str) -> DataFrame | None:
    """The table at ``location`` as last written in full, or None."""
    found = latest_version(spark, location)
    return spark.read.parquet(found[1]) if found else None


def replace_table(
    df: DataFrame, location: str, number: int | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as the table at ``location`` in place of what it held, and read it back.

    ``df`` may be made from the table's present rows. ``number`` is the version's (default: the next).
    """
    spark = df.sparkSession
    if number is None:
        found = latest_version(spark, location)
        number = found[0] + 1 if found else 1
    path = f"{location.rstrip('/')}/version={number:012d}-{uuid.uuid4().hex[:8]}"
    return write_table(df, location, path, partition_by)


def stage(spark: SparkSession, location: str, build) -> DataFrame:
    """The table at ``location``, built and written first if no run has completed it yet."""
    found = read_current(spark, location)
    return replace_table(build(), location) if found is None else found
