"""Byte-level BPE over a corpus in which every distinct word is encoded once.

Pre-tokens ("words") repeat endlessly, so the merges run on distinct words:

1. The most frequent words of a bounded sample are encoded up front. They reach every task as one
   table of bounded size, which also keeps them out of the shuffle, where each would be a hot key.
2. All other words are sent out with their document and position, meet their equals in one task,
   are encoded once there, and their ids return to the document by position.
3. Each document is put together from both, as a list of token ids.

The sample only decides which way a word takes; the ids are the same either way.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.pretokens import SPLIT_PATTERN, PreTokens
from revcast.llm.storage import stored, tokenizer_dir
from revcast.llm.textarrays import chunks

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_OUTPUT_BYTES = 16 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Rank table that travels to tasks once and builds the encoder there on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        #: The narrowest type that holds every id; packed ids use it.
        self.id_type = np.uint16 if max(ranks.values()) < 1 << 16 else np.uint32
        self._encoding = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoding": None}

    @property
    def encoding(self) -> tiktoken.Encoding:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding(
                "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return self._encoding

    def ids(self, word: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(word), dtype=self.id_type)


class FrequentWords:
    """Ids of the most frequent words, found by word hash; a word's code is its place plus one."""

    def __init__(self, table: pa.Table, id_type: type):
        """``table`` has a word's hash, its count n and its packed ids."""
        table = table.sort_by([("n", "descending"), ("hash", "ascending")]).combine_chunks()
        hashes = table["hash"].to_numpy().view(np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        packed = table["ids"].to_pylist()
        self.ids = np.frombuffer(b"".join(packed), dtype=id_type)
        self.offsets = np.cumsum([0, *map(len, packed)], dtype=np.int64) // self.ids.itemsize

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The code of each word by its hash, 0 for a word that is not in the table."""
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at] + 1, 0).astype(np.uint32)


def frequent_words(texts: DataFrame, encoder: Encoder, sample_rows: int, limit: int) -> FrequentWords:
    """About the ``limit`` words found most often in about ``sample_rows`` texts, encoded.

    Words are ranked by a count of their counts, so that neither a sort nor the words themselves
    pass through the driver, only hashes and ids.
    """
    spark = texts.sparkSession
    share = min(1.0, sample_rows / max(1, texts.count()))
    shared = spark.sparkContext.broadcast(encoder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            words = PreTokens(part.column("text"))
            _, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([words.word(k) for k in first], pa.string()), pa.array(times)], names=["word", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "word"):
            # Each word is a text of its own here, and exactly one pre-token.
            ids = [shared.value.ids(w).tobytes() for w in part.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(PreTokens(part.column("word")).hashes.view(np.int64)), part.column("n"), pa.array(ids, pa.binary())],
                names=["hash", "n", "ids"])

    sample = texts.where(F.pmod(F.hash("row_hash"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    counted = stored(sample.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    left, least, part = limit, 1 << 62, 0.0
    for row in counted.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).collect():
        least, part = row["n"], min(1.0, left / row["words"])
        left -= row["words"]
        if left <= 0:
            break
    some = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(part * 1_000_000)
    chosen = counted.where((F.col("n") > least) | ((F.col("n") == least) & some))
    return FrequentWords(chosen.mapInArrow(encode, "hash bigint, n bigint, ids binary").toArrow(), encoder.id_type)


def _pack(codes: np.ndarray) -> bytes:
    """Codes as compressed bytes: low bytes first, so that equal planes compress well."""
    planes = [(codes >> np.uint32(8 * k)).astype(np.uint8).tobytes() for k in range(3)]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8)
    low, middle, high = planes.reshape(3, -1).astype(np.uint32)
    return low | (middle << np.uint32(8)) | (high << np.uint32(16))


def token_ids(
    docs: DataFrame,
    rank_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    frequent: int = 1 << 18,
    sample_rows: int = 20_000,
    digests: bool = False,
) -> tuple[DataFrame, Encoder]:
    """(doc_id, ids) for every document, ids packed as numbers of the encoder's
    ``id_type``, and the encoder. With ``digests``, each document's ids are also decoded and
    described as by :func:`token_digests`, in the task that puts them together.

    A null or empty text has no ids. Repeated rows are encoded alike and each is returned. Special
    tokens' strings are ordinary text. ``frequent`` (below 2**24) and ``sample_rows`` bound the
    table of frequent words and what it is chosen from.
    """
    spark = docs.sparkSession
    encoder = Encoder(read_ranks(rank_path))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    # Words find their row again by its id and a short hash of its text, which tells rows with the
    # same id apart; a row without an id goes by a long hash of its text instead.
    own_key = F.col("doc_id").cast("bigint") if id_type in ("bigint", "int") else F.xxhash64("doc_id")
    texts = texts.withColumn("row_key", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(own_key)) \
        .withColumn("row_hash", F.hash("text"))
    known = frequent_words(texts, encoder, sample_rows, frequent)
    shared = spark.sparkContext.broadcast((encoder, known))
    piece_names = ["row_key", "row_hash", "position", "ids"]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value[1]
        for part in chunks(batches, "text"):
            words = PreTokens(part.column("text"))
            codes = table.codes(words.hashes)
            bounds = words.before.tolist()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row_key"), part.column("row_hash"),
                 pa.nulls(part.num_rows, pa.int32()),
                 pa.array([_pack(codes[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())],
                names=["doc_id", *piece_names])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value[1]
        for part in chunks(batches, "text"):
            words = PreTokens(part.column("text"))
            at = np.flatnonzero(table.codes(words.hashes) == 0)
            doc = np.searchsorted(words.before, at, side="right") - 1
            rows = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [pa.array([words.word(k) for k in at], pa.string()), part.column("row_key").take(rows),
                 part.column("row_hash").take(rows), pa.array((at - words.before[doc]).astype(np.int32))],
                names=["word", "row_key", "row_hash", "position"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value[0]
        word, ids = None, b""
        for batch in batches:
            out = []
            for w in batch.column("word").to_pylist():
                if w != word:  # equal words follow each other
                    word, ids = w, encoder.ids(w).tobytes()
                out.append(ids)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in piece_names[:3]), pa.array(out, pa.binary())], names=piece_names)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value[1]
        key, placed = None, {}
        for batch in batches:
            done, out, size = [], [], 0

            def ready() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [pa.array(done, batch.schema.field("doc_id").type), pa.array(out, pa.binary())], names=["doc_id", "ids"])

            columns = ("doc_id", *piece_names)
            for doc, row, text, position, ids in zip(*(batch.column(c).to_pylist() for c in columns)):
                if (row, text) != key:
                    key, placed = (row, text), {}
                if position is not None:
                    placed[position] = ids
                    continue
                done.append(doc)
                out.append(_fill(_unpack(ids), placed, table).tobytes())
                size += len(out[-1])
                if size > _OUTPUT_BYTES:
                    yield ready()
                    done, out, size = [], [], 0
            yield ready()

    piece = "row_key bigint, row_hash int, position int, ids binary"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = texts.select("text", "row_key", "row_hash").mapInArrow(
        rare, "word string, row_key bigint, row_hash int, position int")
    words = words.repartition(parts, "word").sortWithinPartitions("word").mapInArrow(encode, piece)
    both = texts.mapInArrow(whole, f"doc_id {id_type}, {piece}").unionByName(words, allowMissingColumns=True)
    both = both.repartition(parts, "row_key", "row_hash") \
        .sortWithinPartitions("row_key", "row_hash", F.asc_nulls_last("position"))
    if digests:
        return both.mapInArrow(lambda batches: _described(assemble(batches), shared.value[0]), _digest_columns(id_type)), encoder
    return both.mapInArrow(assemble, f"doc_id {id_type}, ids binary"), encoder


def _spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of every span, end to end."""
    ahead = np.cumsum(sizes) - sizes
    return np.repeat(begins - ahead, sizes) + np.arange(int(sizes.sum()))


def _fill(codes: np.ndarray, placed: dict[int, bytes], table: FrequentWords) -> np.ndarray:
    """The ids of one document from its words' codes and the separately encoded words."""
    rare = np.flatnonzero(codes == 0)
    own = [np.frombuffer(placed[k], dtype=table.ids.dtype) for k in rare.tolist()]
    known = np.flatnonzero(codes)
    word = codes[known].astype(np.int64) - 1
    sizes = np.empty(len(codes), dtype=np.int64)
    sizes[known] = table.offsets[word + 1] - table.offsets[word]
    sizes[rare] = [len(x) for x in own]
    begins = np.cumsum(sizes) - sizes
    out = np.empty(int(sizes.sum()), dtype=table.ids.dtype)
    out[_spread(begins[known], sizes[known])] = table.ids[_spread(table.offsets[word], sizes[known])]
    if own:
        out[_spread(begins[rare], sizes[rare])] = np.concatenate(own)
    return out


def _described(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[pa.RecordBatch]:
    """Batches of (doc_id, ids) with the columns of :func:`token_digests`."""
    tokens = [b""] * (max(encoder.ranks.values()) + 1)
    for token, rank in encoder.ranks.items():
        tokens[rank] = token
    sizes = np.array([len(t) for t in tokens], dtype=np.int64)
    begins, joined = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), dtype=np.uint8)
    # Fixed-width "id,": numpy pads with zero bytes, which are taken out again after the lookup.
    decimal = np.array([f"{rank},".encode() for rank in range(len(tokens))])
    for batch in batches:
        counts, listed, decoded = [], [], []
        for packed in batch.column("ids"):
            ids = np.frombuffer(packed.as_py(), dtype=encoder.id_type)
            text = decimal[ids].tobytes().translate(None, b"\0")[:-1]
            counts.append(len(ids))
            listed.append(hashlib.sha256(text).hexdigest())
            decoded.append(hashlib.sha256(joined[_spread(begins[ids], sizes[ids])].tobytes()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(listed, pa.string()),
             pa.array(decoded, pa.string()), batch.column("ids")],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])


def _digest_columns(id_type: str) -> str:
    return f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids binary"


def token_digests(encoded: DataFrame, encoder: Encoder) -> DataFrame:
    """Decode packed ids with the token-byte table and describe both: the number of ids, the
    SHA-256 of the decimal ids joined by commas, and that of the decoded bytes; ``ids`` come last."""
    table = encoded.sparkSession.sparkContext.broadcast(encoder)
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(lambda batches: _described(batches, table.value), _digest_columns(id_type))


def documents_as_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The documents table encoded and decoded again, as counts and digests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    described, _ = token_ids(docs, os.path.join(tokenizer_dir(tokenizers), RANK_FILE), digests=True)
    return described.drop("ids")
