"""Intermediate tables of the operators, kept where every executor can read them."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.session import work_dir


#: Bytes of one Arrow batch while a table is written. By default 10,000 rows travel at once, which
#: for long texts takes tens of megabytes in each task and again in its Python worker.
ARROW_BATCH = "4m"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage, so a lost executor never recomputes what came before, and it gives the
    optimizer the true size of the table, so a join broadcasts it only when it is small.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, ARROW_BATCH)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def apart(df: DataFrame, used: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``df`` after ``step``, which sees all but the ``used`` ones under other names, so
    that none clashes with a name of its own."""
    names = {c: f"_extra{i}" for i, c in enumerate(df.columns) if c not in used}
    return step(df.withColumnsRenamed(names)).select(*(F.col(names.get(c, c)).alias(c) for c in df.columns))


def tokenizer_dir(folder: str | None = None) -> str:
    """The folder of tokenizer files: the argument, else the environment variable TOKENIZER_DIR."""
    found = folder or os.environ.get("TOKENIZER_DIR")
    if not found:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return found
