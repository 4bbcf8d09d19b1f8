"""Quality rules judged per host: documents that fail base rules also tell on where they came from.

Each text is measured once (words, symbols, repeated lines, repeated word windows). The share of a
host's documents that fail the base rules is shrunk towards the shares of all hosts with a beta
prior fitted to those shares, so that a host with three documents is not condemned by two of them.
A host whose shrunk share exceeds ``max_failure_share`` loses its remaining documents too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.storage import stored
from revcast.llm.textarrays import SPACE, SpanHashes, Texts, BYTE_VALUES, chunks, mix, per_text

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeats(texts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows share their key with another row of the same text, and which of those are not
    the first; ``texts`` ascends."""
    marked = mix(keys ^ mix(texts.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(marked, kind="stable")
    same = marked[order][1:] == marked[order][:-1]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return shared, later


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The five measures of every text in an Arrow column; a null text measures 0 throughout."""
    texts = Texts(column)
    data, offsets = texts.data, texts.offsets
    starts, ends, before = texts.words()
    hashes = SpanHashes(BYTE_VALUES[data])
    n_words = np.diff(before)
    points = (data & 0xC0) != 0x80
    out = {
        "n_words": n_words,
        "word_chars": per_text(points & ~SPACE[data], offsets),
        "n_symbols": per_text(_SYMBOL[data], offsets),
    }

    breaks = np.flatnonzero(data == 0x0A)
    begins = np.sort(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    # A break that ends a text opens an empty last line, which may coincide with the next text's
    # first line; an empty line has no word and a repeated start is the same line, so both go.
    begins = np.unique(begins[begins < len(data)])
    line_ends = np.minimum(
        np.append(breaks, len(data))[np.searchsorted(breaks, begins)],
        offsets[np.searchsorted(offsets, begins, side="right")] if len(begins) else begins,
    )
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, begins)
    begins, line_ends = begins[worded], line_ends[worded]
    line_text = np.searchsorted(offsets, begins, side="right") - 1
    _, later = _repeats(line_text, hashes.of(begins, line_ends))
    out["n_dup_lines"] = np.bincount(line_text[later], minlength=len(texts))

    word_text = np.repeat(np.arange(len(texts)), n_words)
    whole = np.flatnonzero(word_text[: 1 - WINDOW_WORDS] == word_text[WINDOW_WORDS - 1 :]) \
        if len(starts) >= WINDOW_WORDS else np.zeros(0, np.int64)
    words = hashes.of(starts, ends)
    window = np.zeros(len(whole), dtype=np.uint64)
    for k in range(WINDOW_WORDS):
        window = mix(window + words[whole + k])
    shared, _ = _repeats(word_text[whole], window)
    steps = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(steps, whole[shared], 1)
    np.add.at(steps, whole[shared] + WINDOW_WORDS, -1)
    out["n_repeat_words"] = per_text(np.cumsum(steps[:-1]) > 0, before)
    return out


def measured(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    """One row per document: its id, host and the five measures of its whole text."""
    source = docs.select(
        F.col(id_column).alias("doc_id"), F.col(host_column).cast("string").alias("host"),
        F.col(text_column).alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            found = measure(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("host")]
                + [pa.array(found[m].astype(np.int64)) for m in MEASURES],
                names=["doc_id", "host", *MEASURES],
            )

    id_type = source.schema["doc_id"].dataType.simpleString()
    kinds = ", ".join(f"{m} bigint" for m in MEASURES)
    return source.mapInArrow(run, f"doc_id {id_type}, host string, {kinds}")


def host_failure_shares(judged: DataFrame) -> DataFrame:
    """Per host: documents, failures, and the failure share under a beta prior fitted to all hosts.

    The prior's mean is the overall share; its strength follows from how far the hosts' own shares
    spread beyond what chance alone gives (method of moments). Hosts that do not differ beyond
    chance get a strong prior, so all of them sit near the overall share.
    """
    hosts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
    )
    n, f = F.col("n_docs"), F.col("n_failed")
    totals = hosts.agg(F.sum(n).alias("n"), F.sum(f).alias("f"), F.count(F.lit(1)).alias("hosts"),
                       F.sum(n.cast("double") * n).alias("nn"),
                       F.sum(f.cast("double") * f / n).alias("ff")).first()
    mean, strength = 0.5, 1.0
    if totals["n"]:
        # One success and one failure more keep the mean inside (0, 1).
        mean = (totals["f"] + 1) / (totals["n"] + 2)
        within = totals["n"] - totals["nn"] / totals["n"]
        scatter = totals["ff"] - totals["f"] ** 2 / totals["n"]
        chance = (totals["hosts"] - 1) * mean * (1 - mean)
        between = max(0.0, (scatter - chance) / within) if within > 0 else 0.0
        strength = min(1e6, max(1.0, mean * (1 - mean) / between - 1)) if between > 0 else 1e6
    return hosts.withColumn("failure_share", (f + mean * strength) / (n + strength))


def apply_host_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_failure_share: float = 0.5,
) -> DataFrame:
    """Measure every document, judge every host, and decide which documents stay.

    Returns doc_id, the measures, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated five-word windows), ``failure_share`` of the
    document's host and ``kept``. Null and empty texts fail. Documents without a host form one
    host of their own. Repeated rows are judged alike and each is returned. Extra columns are
    ignored, and an empty table gives an empty result.
    """
    table = measured(docs, id_column, text_column, host_column).withColumn(
        "base_failed",
        (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    )
    table = stored(table, "text-measures")
    shares = host_failure_shares(table).select(F.col("host").alias("judged_host"), "failure_share")
    shares = stored(shares, "host-shares")
    return table.join(shares, F.col("host").eqNullSafe(F.col("judged_host")), "left").select(
        "doc_id", *MEASURES, "base_failed", "failure_share",
        (~F.col("base_failed") & (F.col("failure_share") <= max_failure_share)).alias("kept"),
    )


def documents_by_host_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table judged by host, with ``source`` as the host."""
    return apply_host_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))
