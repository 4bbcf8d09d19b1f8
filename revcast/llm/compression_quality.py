"""Quality by compression: a text that a dictionary of good texts compresses better is good.

One zstandard dictionary is trained on good and one on bad labelled texts. Every text is cut into
short blocks, so that it cannot serve as its own dictionary, and all blocks are compressed with
both. The difference of the compressed sizes, relative to the text's length, is put on a logistic
scale together with how far the text compresses at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.calibration import calibrate, labelled_sample, remainder, score_texts

BLOCK_BYTES = 512
DICTIONARY_BYTES = 1 << 16


def _blocks(data: bytes) -> list[bytes]:
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def train_dictionary(blocks: list[bytes]) -> bytes:
    """A dictionary of the blocks; with too few of them to train on, the blocks themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


class CompressedSizes:
    """Features of a text from its sizes under the good and the bad dictionary, and under none."""

    def __init__(self, good: bytes, bad: bytes):
        self.dictionaries, self._compressors = (good, bad), None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def _ready(self) -> list[zstandard.ZstdCompressor]:
        if self._compressors is None:
            lean = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self._compressors = [zstandard.ZstdCompressor(level=3)]
            for data in self.dictionaries:
                if data:
                    dictionary = zstandard.ZstdCompressionDict(data)
                    dictionary.precompute_compress(level=1)
                    self._compressors.append(zstandard.ZstdCompressor(level=1, dict_data=dictionary, **lean))
                else:
                    self._compressors.append(zstandard.ZstdCompressor(level=1, **lean))
        return self._compressors

    def __call__(self, text: str) -> list[float]:
        plain, good, bad = self._ready()
        data = text.encode()
        blocks, size = _blocks(data), len(data) + 50
        with_good = sum(len(good.compress(b)) for b in blocks)
        with_bad = sum(len(bad.compress(b)) for b in blocks)
        difference = (with_good - with_bad) / size
        return [1.0, 10 * difference, 10 * with_good / size, 10 * len(plain.compress(data)) / size,
                100 * difference**2, 1000 / (len(data) + 1000)]


def sampled_blocks(sample: DataFrame, per_text: int) -> dict[tuple[int, int], list[bytes]]:
    """At most ``per_text`` blocks of each sampled text by (half, label), evenly spaced within it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_blocks(t.encode()) for t in batch.column("text").to_pylist()]
            few = [b[:: max(1, -(-len(b) // per_text))] for b in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("half"), batch.column("label"), pa.array(few, pa.list_(pa.binary()))], names=["half", "label", "blocks"])

    found: dict[tuple[int, int], list[bytes]] = {}
    rows = sample.mapInArrow(run, "half int, label int, blocks array<binary>").select("half", "label", F.explode("blocks").alias("block"))
    for row in rows.orderBy(F.xxhash64("block"), "block").toLocalIterator():
        found.setdefault((row["half"], row["label"]), []).append(bytes(row["block"]))
    return found


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 4,
    held_out_fold: int = 2,
    threshold: float = 0.7,
    max_train_docs: int = 6_000,
    blocks_per_text: int = 8,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """held_out, score and predicted for every document (doc_id, text), after its columns ``keep``.

    ``labels`` (doc_id, quality) are learned from only outside the held-out fold of ids, and from
    about ``max_train_docs`` documents at most. Of each of them, at most ``blocks_per_text`` blocks of
    512 bytes enter a dictionary, so that long texts do not fill it alone; every text is scored whole. Null and empty texts are scored as texts of length
    0. Repeated rows score alike. Without labels of both kinds every document gets the labels'
    share, and without any label it passes. Extra columns are ignored, and an empty table gives an empty result.
    """
    fold_of = remainder("doc_id", folds)
    sample = labelled_sample(docs, labels, "quality", fold_of != held_out_fold, max_train_docs)
    blocks = sampled_blocks(sample, blocks_per_text)

    def learned(halves: tuple[int, ...]) -> CompressedSizes:
        return CompressedSizes(*(train_dictionary([b for h in halves for b in blocks.get((h, label), [])]) for label in (1, 0)))

    weights = calibrate(sample, [learned((1,)), learned((0,))], prior=0.99)
    return score_texts(docs, learned((0, 1)), weights, fold_of == held_out_fold, threshold, keep)


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return quality_scores(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
