"""Readers for the daily channel extracts: headed, headerless, holdout and the owner dimension.

Every reader checks the declared column layout and fails on a missing, extra or mistyped
column, so a changed delivery never flows silently into the panel.
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.schema import (
    CONTENT_OWNER_SCHEMA,
    EXTRACT_SCHEMA,
    POSITIONAL_NAMES,
    POSITIONAL_SCHEMA,
)
from revcast.sources.csv_records import csv_records

# Table names of the delivered extracts.
MAIN = "channel_report"
EARLY = "channel_report_early"
HOLDOUT = "holdout_report"
HOLDOUT_FEB = "holdout_report_feb"
OWNERS = "content_owner"


#: Stands for an empty text while a CSV file is read; no delivered text holds a null character.
_EMPTY_TEXT = "\0empty"


class SchemaMismatch(ValueError):
    """A delivered table does not have the declared columns and types."""


def _same_type(actual: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, T.TimestampType)
    return actual == declared


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Return ``df`` projected to ``schema``'s order, or raise when names or types differ."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    if len(df.columns) != len(schema.fields):
        raise SchemaMismatch(
            f"{what}: expected {len(schema.fields)} columns, found {len(df.columns)}"
        )
    for field in schema.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{what}: missing column {field.name}")
        if not _same_type(actual[field.name], field.dataType):
            raise SchemaMismatch(
                f"{what}: column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*[F.col(f.name) for f in schema.fields])


def table_path(base: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet") if "://" not in base else f"{base}/{name}.parquet"


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    return check_schema(spark.read.parquet(path), schema, what)


def read_csv_extract(
    spark: SparkSession, paths: str | list[str], header: bool = True, schema: T.StructType | None = None
) -> DataFrame:
    """Read CSV extracts against the declared schema.

    Headed files must carry exactly the declared names (checked against the header); headerless
    files take the positional names ``V1``..``V28``. Malformed values and rows with a missing or
    extra value fail the read. Texts may be quoted and hold quotes (doubled), commas and line
    breaks; an unquoted empty value is null and a quoted one an empty text. A large file is read by many tasks.
    """
    declared = schema or (EXTRACT_SCHEMA if header else POSITIONAL_SCHEMA)
    records, headers = csv_records(spark, paths, header)
    names = [f.name.lower() for f in declared.fields]
    for line in headers:
        found = next(csv.reader([line]))
        if [name.lower() for name in found] != names:
            raise SchemaMismatch(f"CSV header: expected {declared.names}, found {found}")
    options = {
        "mode": "FAILFAST",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
        "escape": '"',
        "emptyValue": _EMPTY_TEXT,  # Spark would read it as null
    }
    layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in declared.fields)
    rows = records.select(F.from_csv("value", layout, options).alias("row")).select("row.*")
    texts = [f.name for f in declared.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def name_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Give a headerless table the names of another table, column for column."""
    if len(df.columns) != len(names):
        raise SchemaMismatch(
            f"cannot name {len(df.columns)} columns by position from {len(names)} names"
        )
    return df.toDF(*names)


class Extracts:
    """The delivered tables in one folder of Parquet files."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def main(self) -> DataFrame:
        """Headed training extracts (September to December)."""
        return read_parquet_table(self.spark, table_path(self.base, MAIN), EXTRACT_SCHEMA, MAIN)

    def early_positional(self) -> DataFrame:
        """The headerless early extract with its positional names V1..V28."""
        return read_parquet_table(
            self.spark, table_path(self.base, EARLY), POSITIONAL_SCHEMA, EARLY
        )

    def early(self) -> DataFrame:
        """The headerless early extract named by position after the headed one."""
        return name_by_position(self.early_positional(), self.main().columns)

    def holdout(self) -> DataFrame:
        return read_parquet_table(
            self.spark, table_path(self.base, HOLDOUT), EXTRACT_SCHEMA, HOLDOUT
        )

    def holdout_feb(self) -> DataFrame:
        """The second holdout extract, which also re-sends some January days."""
        return read_parquet_table(
            self.spark, table_path(self.base, HOLDOUT_FEB), EXTRACT_SCHEMA, HOLDOUT_FEB
        )

    def everything(self) -> DataFrame:
        """Every delivered row of the training and holdout extracts."""
        return self.training().unionByName(self.holdout()).unionByName(self.holdout_feb())

    def owners(self) -> DataFrame:
        return read_parquet_table(
            self.spark, table_path(self.base, OWNERS), CONTENT_OWNER_SCHEMA, OWNERS
        )

    def training(self, tag: bool = False) -> DataFrame:
        """Every delivered training row (early, then main), optionally tagged by extract."""
        early, main = self.early(), self.main()
        if tag:
            early = early.withColumn("extract", F.lit("early"))
            main = main.withColumn("extract", F.lit("main"))
        return early.unionByName(main)
