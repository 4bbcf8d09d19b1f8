"""Removes every byte covered by a long string that also starts somewhere else in the corpus.

The repeats are found in a suffix order of the whole corpus, built by external induced sorting:

1. Only sampled suffixes are sorted first: those whose start has the smallest hash among the starts
   of half a span. The choice depends on the text alone, so equal passages have equal samples, about
   one for every hundred bytes when spans have 400.
2. A suffix travels as a tuple of names (hashes): of its first half span, and of all the text that it
   decides on. Spark's external sort, which merges sorted runs from disk, puts the tuples in order
   over all tasks. What a tuple shares with its neighbours is its common prefix.
3. Where neighbours share the first name only, the suffixes between the samples are induced: each
   gets the sample's name before its own, and the same sort and comparison decide on it.

Any number of equal tuples spread over the tasks, because the sort goes on by document. Nothing but
the two outer tuples of each task reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.storage import stored
from revcast.llm.textarrays import BYTE_VALUES, SpanHashes, Texts, chunks

#: Bytes whose hash decides whether a suffix is sampled.
SEED_BYTES = 24
_KEY = ["own", "print"]
#: What changes from one induced suffix to the next comes last, so that shuffled tuples compress well.
_TUPLE = "own bigint, print bigint, first bigint, sample int, length int, whole bigint, start int"
_UNKNOWN = -1


def _least_within(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive keys, by doubling."""
    least, reach = keys, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _samples(texts: Texts, hashes: SpanHashes, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled starts, with the first and last start of a whole span that each decides on."""
    n, half = len(texts.data), span // 2
    none = np.zeros(0, dtype=np.int64)
    if n < span:
        return none, none, none
    bits = np.uint64(n.bit_length())
    at = np.arange(n - SEED_BYTES + 1)
    keys = (hashes.of(at, at + SEED_BYTES) >> bits << bits) | at.astype(np.uint64)
    chosen = (_least_within(keys, span - half + 1)[: n - span + 1] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.ones(n + 1, dtype=bool)
    for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
        inside[max(start, end - span + 1) : end] = False  # a span would leave its text
    starts = np.flatnonzero(inside[: n - span + 1])
    if not len(starts):
        return none, none, none
    chosen = chosen[starts]
    new = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    return chosen[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]


def _tuples(block: pa.RecordBatch, row: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    keys = [block.column(c).take(pa.array(row)) for c in _KEY]
    rest = [pa.array(x.view(np.int64) if name in ("first", "whole") else x.astype(np.int32)) for name, x in columns.items()]
    return pa.RecordBatch.from_arrays([*keys, *rest], names=[*_KEY, *columns])


def _sampled_suffixes(texts: DataFrame, span: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunks(batches, "text"):
            t = Texts(block.column("text"))
            hashes = SpanHashes(BYTE_VALUES[t.data])
            sample, low, high = _samples(t, hashes, span)
            row = np.searchsorted(t.offsets, sample, side="right") - 1
            begin = t.offsets[row]
            yield _tuples(block, row, first=hashes.of(sample, sample + span // 2), sample=sample - begin,
                          length=high + span - low, whole=hashes.of(low, high + span), start=low - begin)

    return texts.mapInArrow(run, _TUPLE)


def _induced_suffixes(texts: DataFrame, undecided: DataFrame, span: int) -> DataFrame:
    """Every start of a whole span that the undecided samples stand for."""
    ranges = undecided.groupBy(*_KEY).agg(F.collect_set(F.struct("first", "sample", "start", "length")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunks(batches, "text"):
            t = Texts(block.column("text"))
            hashes = SpanHashes(BYTE_VALUES[t.data])
            lists = block.column("ranges")
            row = np.repeat(np.arange(len(t)), lists.value_lengths().to_numpy())
            entries = lists.flatten()
            first, sample, low, length = (entries.field(i).to_numpy() for i in range(4))
            width = length - span + 1
            each = np.repeat(np.arange(len(low)), width)
            start = low[each] + np.arange(len(each)) - np.repeat(np.cumsum(width) - width, width)
            at = t.offsets[row[each]] + start
            for k in range(0, len(each), 100_000):
                part = slice(k, k + 100_000)
                yield _tuples(block, row[each[part]], first=first[each[part]], sample=sample[each[part]],
                              length=np.full(len(at[part]), span), whole=hashes.of(at[part], at[part] + span), start=start[part])

    return texts.join(ranges, _KEY).select("text", *_KEY, "ranges").mapInArrow(run, _TUPLE)


def _common_names(a: tuple[int, int], b: tuple[int, int]) -> int:
    return 0 if a[0] != b[0] else 1 if a[1] != b[1] else 2


def with_neighbours(suffixes: DataFrame, name: str) -> DataFrame:
    """The tuples that share names with a neighbour in the order of all tuples.

    ``before`` and ``after`` count the leading names (0 to 2) in common with either neighbour.
    """
    order = ["first", "whole", *_KEY, "start"]
    parts = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, _UNKNOWN

        def compared(batch: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
            first, whole = batch.column("first").to_numpy(), batch.column("whole").to_numpy()
            same = first[1:] == first[:-1]
            common = same.astype(np.int8) + (same & (whole[1:] == whole[:-1]))
            left, right = np.append(np.int8(before), common), np.append(common, np.int8(after))
            found = pa.RecordBatch.from_arrays([*batch.columns, pa.array(left), pa.array(right)], names=[*batch.schema.names, "before", "after"])
            return found.filter(pa.array((left != 0) | (right != 0)))

        for batch in batches:
            if batch.num_rows == 0:
                continue
            if held is not None:
                ends = [(b.column("first")[i].as_py(), b.column("whole")[i].as_py()) for b, i in ((held, held.num_rows - 1), (batch, 0))]
                yield compared(held, before, common := _common_names(*ends))
                before = common
            held = batch
        if held is not None:
            yield compared(held, before, _UNKNOWN)

    found = stored(in_order.mapInArrow(run, f"{_TUPLE}, task int, before tinyint, after tinyint"), name)
    # The first and last tuple of every task meet their neighbours here.
    outer = [r.asDict() for r in found.where("before = -1 or after = -1").orderBy("task", *order).collect()]
    for r, following in zip(outer, [*outer[1:], None]):
        if r["after"] == _UNKNOWN:
            r["after"] = _common_names(*((x["first"], x["whole"]) for x in (r, following))) if following else 0
            if following:
                following["before"] = r["after"]
    if outer:
        outer[0]["before"] = 0
    met = suffixes.sparkSession.createDataFrame([tuple(r[c] for c in found.columns) for r in outer], found.schema)
    return found.where("before >= 0 and after >= 0").unionByName(met)


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in chunks(batches, "text"):
        spans, kept = [], []
        for text, covered in zip(block.column("text"), block.column("covered").to_pylist()):
            data = text.as_buffer() if text.is_valid else b""
            runs: list[dict] = []
            for c in sorted(covered or [], key=lambda c: c["start"]):
                if runs and c["start"] <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(runs[-1]["stop"], c["stop"])
                else:
                    runs.append(dict(c))
            edges = [0, *(x for r in runs for x in (r["start"], r["stop"])), len(data)]
            kept.append(b"".join(memoryview(data)[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append(runs)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["id", "spans", "kept"])


def without_repeats(docs: DataFrame, span: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans, kept): the removed byte ranges of every text and the UTF-8 bytes that are left.

    A byte is removed if a string of ``span`` bytes that covers it starts at two places or more, in
    one document or several, whether they overlap or not. Strings never cross documents and are
    judged on the input. Ranges are in order and do not touch. Null and empty texts have neither
    ranges nor bytes, texts shorter than a span stay whole. Repeated rows count as documents of their
    own, so they lose all text of a span or more. Ids may be null. Extra columns are ignored, and an
    empty table gives an empty result.
    """
    if span < 2 * SEED_BYTES:
        raise ValueError(f"spans must have {2 * SEED_BYTES} bytes or more")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .withColumn("own", F.xxhash64("id", "text")).withColumn("print", F.xxhash64("text"))
    long = texts.where(F.octet_length("text") >= span).drop("id")
    samples = with_neighbours(_sampled_suffixes(long, span), "sample-neighbours")
    undecided = samples.where("before = 1 or after = 1")
    induced = with_neighbours(stored(_induced_suffixes(long, undecided, span), "induced-suffixes"), "induced-neighbours")
    # All spans that a sample decides on overlap, so the outer ones tell what is covered.
    repeated = samples.unionByName(induced).where("before = 2 or after = 2").groupBy(*_KEY, "sample") \
        .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("stop"))
    covered = repeated.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "stop")).alias("covered"))
    kind = docs.schema[id_column].dataType.simpleString()
    return texts.join(covered, _KEY, "left").select("id", "text", "covered").mapInArrow(
        _strip, f"id {kind}, spans array<struct<start:int,stop:int>>, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text of the documents table after removing repeats of 400 bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["stop"] - s["start"])
    return without_repeats(docs).select(
        F.col("id").alias("doc_id"),
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
