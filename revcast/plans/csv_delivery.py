"""Loading extracts that are delivered as CSV files, with a receipt per file."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.dates import normalize_date
from revcast.operators.horizons import MONEY
from revcast.schema import EXTRACT_NAMES
from revcast.session import work_dir
from revcast.sources.extracts import name_by_position, read_csv_extract
from revcast.sources.tables import replace_table


@dataclass(frozen=True)
class CsvFile:
    """One delivered file: its extract, the first day of its delivery month, and where it lies."""

    extract: str
    delivered: str
    path: str
    header: bool = True


def load_csv_files(spark: SparkSession, files: list[CsvFile], output: str | None = None) -> DataFrame:
    """Write the rows of all files to one typed raw table and return a receipt per file.

    Headed files must have the declared columns by name, headerless ones by position and number; a
    missing, extra or mistyped value stops the load before the table at ``output`` (default: a new
    folder) changes. A rerun replaces the table. Receipts are taken from the stored rows.
    """
    def rows(file: CsvFile) -> DataFrame:
        named = name_by_position(read_csv_extract(spark, file.path, header=file.header), EXTRACT_NAMES)
        return named.select("*", F.lit(file.extract).alias("extract"), F.lit(file.delivered).cast("date").alias("delivered"))

    raw = replace_table(reduce(DataFrame.unionByName, map(rows, files)), output or work_dir(spark, "raw_csv_rows"))
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in EXTRACT_NAMES])
    return raw.groupBy("extract", "delivered").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("channel_id").alias("channels"),
        F.sum(nulls).alias("null_cells"),
        F.count_if(normalize_date("datestamp").isNull()).alias("unreadable_dates"),
        F.sum(F.col("gross_revenue").cast(MONEY)).cast("double").alias("gross_revenue"),
    )
