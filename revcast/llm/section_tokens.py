"""Token counts per section of a document, from one encoding of the whole document.

Encoding sections separately gives other tokens than encoding the document, and sums that do not
add up. Here every document is encoded once; the tokens' spans are joined with the spans of the
sections, and a token that crosses a boundary is allocated by rule. Counts therefore add up to the
document's.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.storage import tokenizer_dir
from revcast.llm.token_ids import RANK_FILE, Encoder, read_ranks

RULES = ("largest", "first", "last")


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, given the end bytes of consecutive tokens and consecutive sections.

    A token in several sections counts for the one that holds most of its bytes, the earlier if
    equal ("largest"), or for the one where it starts ("first") or ends ("last").
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    head = np.searchsorted(section_ends, starts, side="right")
    tail = np.searchsorted(section_ends, token_ends - 1, side="right")
    if rule == "last":
        head = tail
    elif rule == "largest":
        begins = np.concatenate([[0], section_ends[:-1]])
        for k in np.flatnonzero(head != tail):
            own = slice(head[k], tail[k] + 1)
            held = np.minimum(section_ends[own], token_ends[k]) - np.maximum(begins[own], starts[k])
            head[k] += int(np.argmax(held))
    return np.bincount(head, minlength=len(section_ends))


def section_tokens(
    docs: DataFrame,
    rank_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    rule: str = "largest",
) -> DataFrame:
    """(doc_id, section, start, n_chars, n_tokens) for every line of every document.

    A section is a line with its line feed; ``section`` counts from 0 and ``start`` is its first
    character. Null and empty texts have one section without tokens. Repeated rows are each
    counted. Extra columns are ignored, and an empty table gives an empty result.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(rank_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        width = np.zeros(max(encoder.ranks.values()) + 1, dtype=np.int64)
        for token, rank in encoder.ranks.items():
            width[rank] = len(token)
        for batch in batches:
            if not batch.num_rows:
                continue
            found = []
            for text in batch.column("text").to_pylist():
                lines = _lines(text)
                chars = np.array([len(x) for x in lines], dtype=np.int64)
                size = chars if text.isascii() else np.array([len(x.encode()) for x in lines], dtype=np.int64)
                ids = encoder.encoding.encode_to_numpy(text, disallowed_special=())
                tokens = allocate(np.cumsum(width[ids]), np.cumsum(size), rule) if text else np.zeros(1, np.int64)
                found.append((np.arange(len(chars)), np.cumsum(chars) - chars, chars, tokens))
            rows = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found))],
                names=["doc_id", "section", "start", "n_chars", "n_tokens"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, section bigint, start bigint, n_chars bigint, n_tokens bigint")


def _lines(text: str) -> list[str]:
    """The lines of a text with their line feeds; an empty text has one empty line."""
    lines = [line + "\n" for line in text.split("\n")]
    lines[-1] = lines[-1][:-1]
    return lines if lines[-1] or len(lines) == 1 else lines[:-1]


def documents_section_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every line of the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return section_tokens(docs, os.path.join(tokenizer_dir(tokenizers), RANK_FILE))
