"""Splitting CSV files into records, with any number of tasks on one file.

A quoted text may hold line breaks, so where a record ends depends on all quotes before it. Spark's reader
therefore gives such a file to a single task. Here every block of a file is first summed up by what it does to
an open text: whether one is open at its end if none, or if one, was open at its start. From these few values
follows how each block starts, and all blocks can then be split at the same time. A record that goes on in the
next block is put together from its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
#: Matches a line whose last field is a quoted text that the line doesn't close.
_OPEN_AT_END = rf'^(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines with their file and block. ``opens``: a text is open after the line if none was before it;
    ``stays``: if one was."""
    lines = spark.read.text(paths, lineSep="\n")
    quote, value = F.col("value").contains('"'), F.col("value")
    return lines.select(
        "value",
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (quote & value.rlike(_OPEN_AT_END)).alias("opens"),
        (~quote | F.concat(F.lit('"'), value).rlike(_OPEN_AT_END)).alias("stays"),
    )


def _blocks(lines: DataFrame) -> list:
    """Per block, in order: its first line that isn't blank, and whether a text is open at its end if none
    (``after_closed``) or one (``after_open``) was open at its start."""
    changes = F.when(F.col("opens") | ~F.col("stays"), F.struct("row", "opens", "stays"))

    def end(start: bool) -> Column:
        return F.aggregate("changes", F.lit(start), lambda is_open, x: F.when(is_open, x["stays"]).otherwise(x["opens"]))

    summed = lines.withColumn("row", F.monotonically_increasing_id()).groupBy("file", "block").agg(
        F.sort_array(F.collect_list(changes)).alias("changes"),
        F.min_by("value", F.when((F.col("block") == 0) & ~F.col("value").isin("", "\r"), F.col("row"))).alias("first"),
    )
    found = summed.select("file", "block", "first", end(False).alias("after_closed"), end(True).alias("after_open"))
    return sorted(found.collect(), key=lambda b: (b["file"], b["block"]))


def _starting_open(blocks: list) -> set[tuple[int, int]]:
    """File and start of the blocks that begin inside a quoted text."""
    found, file, is_open = set(), None, False
    for b in blocks:
        is_open = is_open and b["file"] == file
        if is_open:
            found.add((b["file"], b["block"]))
        file, is_open = b["file"], b["after_open"] if is_open else b["after_closed"]
    return found


def _join_lines(open_blocks: set[tuple[int, int]], header: bool):
    """A function for ``mapInArrow`` that joins the lines of each record. ``starts`` is null for whole records,
    true for the start of one that the block doesn't end and false for what continues an earlier block's."""

    def rows(values: list, place: tuple[int, int], starts: bool | None) -> pa.RecordBatch:
        n = len(values)
        return pa.RecordBatch.from_arrays(
            [pa.array(values, pa.binary()), pa.array([place[0]] * n, pa.int64()), pa.array([place[1]] * n, pa.int64()),
             pa.array([starts] * n, pa.bool_())], ["value", "file", "block", "starts"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, is_open, continues, skip = None, [], False, False, False
        for batch in batches:
            if not batch.num_rows:
                continue
            files, starts = batch["file"].to_numpy(), batch["block"].to_numpy()
            borders = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
            for a, b in pairwise([0, *borders.tolist(), batch.num_rows]):
                here = (int(files[a]), int(starts[a]))
                if here != place:
                    if held:
                        yield rows([b"\n".join(held)], place, not continues)
                    place, held, is_open = here, [], here in open_blocks
                    continues, skip = is_open, header and here[1] == 0
                while skip and a < b:
                    skip = batch["value"][a].as_py() in (b"", b"\r")
                    a += 1
                part = batch.slice(a, b - a)
                opens = part["opens"].to_numpy(zero_copy_only=False)
                if not is_open and not opens.any():
                    yield pa.RecordBatch.from_arrays(
                        [part["value"], part["file"], part["block"], pa.nulls(b - a, pa.bool_())],
                        ["value", "file", "block", "starts"])
                    continue
                whole = []
                for value, opened, stays in zip(part["value"].to_pylist(), opens.tolist(), part["stays"].to_pylist()):
                    held.append(value)
                    is_open = stays if is_open else opened
                    if is_open:
                        continue
                    if continues:
                        yield rows([b"\n".join(held)], place, False)
                    else:
                        whole.append(b"\n".join(held))
                    held, continues = [], False
                yield rows(whole, place, None)
        if held:
            yield rows([b"\n".join(held)], place, not continues)

    return join


def csv_records(spark: SparkSession, paths: str | list[str], header: bool) -> tuple[DataFrame, list[str]]:
    """The records of CSV files, one text ``value`` each without its final line break, and the distinct
    header lines, which are no records. Lines end in ``\\n`` or ``\\r\\n``; blank ones are left out."""
    lines = _lines(spark, paths)
    blocks = _blocks(lines)
    open_blocks = _starting_open(blocks)
    joined = lines.withColumn("value", F.col("value").cast("binary")).mapInArrow(
        _join_lines(open_blocks, header), "value binary, file bigint, block bigint, starts boolean"
    ).withColumn("value", F.col("value").cast("string"))
    records = joined.where("starts is null").select("value")
    if open_blocks:
        # At most two pieces per block.
        order = Window.partitionBy("file").orderBy("block", "starts")
        numbered = joined.where("starts is not null").withColumn("record", F.sum(F.col("starts").cast("int")).over(order))
        pieces = F.sort_array(F.collect_list(F.struct("block", "starts", "value")))
        records = records.unionByName(
            numbered.groupBy("file", "record").agg(F.array_join(pieces["value"], "\n").alias("value")).select("value"))
    ended = F.when(F.col("value").endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    headers = {b["first"].removesuffix("\r") for b in blocks if b["first"] is not None} if header else set()
    return records.select(ended.alias("value")).where("value != ''"), sorted(headers)
