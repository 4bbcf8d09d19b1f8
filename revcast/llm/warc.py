"""WARC archives of a table of pages: sharded, repeatable and safe against lost executors.

Pages are range-sorted by id, so a shard holds a run of ids and a rerun makes the same files byte
for byte. Each task writes its shard under temporary names, starts a new file when the compressed
size is reached, and lists what it wrote. The list of the attempts that succeeded is the manifest;
only the files it names get their final names, and it is stored last. Equal payloads are written
once: the page with the smallest id holds the response, and the others become revisits of it.

Files are opened by URI through Arrow, so the folder may be in any store that Arrow can reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.storage import stored
from revcast.session import work_dir

MANIFEST = "file string, temporary string, records bigint, bytes bigint, sha256 string"
RECORDS = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
           "refers_to bigint, url string, file string")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTROL = re.compile("[\\x00-\\x20\\x7f-\\xa0\\u2028\\u2029]")


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(header: str | None) -> int | None:
    digits = (header or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def record(kind: str, date: str, block: bytes, headers: dict[str, str]) -> bytes:
    """One record as a gzip member of its own; the headers are made anew from the block."""
    lines = {"WARC-Type": kind, "WARC-Date": date, **headers,
             "WARC-Block-Digest": f"sha1:{base32_sha1(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


class _Shard:
    """The files of one range of ids, rolled by compressed size."""

    def __init__(self, store: fs.FileSystem, folder: str, number: int, date: str, roll_bytes: int):
        self.store, self.folder, self.number, self.date, self.roll_bytes = store, folder, number, date, roll_bytes
        self.attempt, self.out, self.listed = uuid.uuid4().hex, None, []

    def write(self, data: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.number:05d}-{len(self.listed):05d}.warc.gz"
            self.temporary = f"_temporary/{self.attempt}-{self.name}"
            self.out = self.store.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            self.records, self.bytes, self.sum = 0, 0, hashlib.sha256()
            info = f"format: WARC File Format 1.1\r\nfilename: {self.name}\r\n".encode()
            self._put(record("warcinfo", self.date, info, {
                "WARC-Record-ID": f"<urn:file:{self.name}>", "Content-Type": "application/warc-fields"}))
        self._put(data)
        self.records += 1
        if self.bytes >= self.roll_bytes:
            self.close()

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.sum.update(data)
        self.bytes += len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.listed.append((self.name, self.temporary, self.records, self.bytes, self.sum.hexdigest()))
            self.out = None


def id_bounds(ids: DataFrame, shards: int) -> np.ndarray:
    """Ids that cut the column ``page_id`` into ``shards`` ranges of about as many rows.

    They come from about a hundred ids per shard, chosen by their hash, so the same table always has
    the same ranges.
    """
    step = max(1, ids.count() // (100 * shards))
    chosen = ids.where("page_id is not null").where(F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0).toPandas()["page_id"].sort_values().to_numpy()
    return np.unique(chosen[[len(chosen) * i // shards for i in range(1, shards)]]) if len(chosen) else chosen.astype(np.int64)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    roll_bytes: int = 1 << 30,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page under ``folder`` (a new or empty one) and return the manifest.

    Payloads are the page's HTML in UTF-8, empty for null. Payloads shorter than
    ``min_revisit_bytes`` are always responses. Rows that repeat the response's page, id and payload
    alike, are responses too. Null ids sort first and revisit any other page with their payload. ``date`` is
    written to every record, as the table has no time of capture. An empty table writes no file.
    Runs with the same rows and number of shuffle partitions write the same files, byte for byte.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))

    # Only ids and digests are compared, and only revisits go on: each travels as a mark that sorts
    # right before its page, so the payloads themselves are shuffled just once.
    narrow = rows.where(F.length("payload") >= min_revisit_bytes).select("page_id", "digest")
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    marks = narrow.join(first.select(F.col("digest").alias("d"), "first"), F.col("digest") == F.col("d")) \
        .where(~F.col("page_id").eqNullSafe(F.col("first"))).groupBy("page_id", "digest").agg(F.min("first").alias("refers_to"))
    marks = stored(marks, "revisits")
    both = rows.withColumn("refers_to", F.lit(None).cast("bigint")).withColumn("is_page", F.lit(True)).unionByName(
        marks.withColumn("is_page", F.lit(False)), allowMissingColumns=True)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = id_bounds(rows.select("page_id"), shards)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right"))

    least = F.lit(-(1 << 63)).cast("bigint")  # null ids sort first
    sharded = both.withColumn("shard", shard_of(F.coalesce("page_id", least)))
    order = sharded.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "page_id", "digest", "is_page", "url")

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/_temporary", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        shard, listed, marked, refers_to = None, [], None, None
        for batch in batches:
            for i in range(batch.num_rows):
                page, url, data, digest, to, is_page, number = (batch.column(c)[i].as_py() for c in (
                    "page_id", "url", "payload", "digest", "refers_to", "is_page", "shard"))
                if shard is None or shard.number != number:
                    if shard:
                        shard.close()
                        listed += shard.listed
                    shard = _Shard(store, root, number, date, roll_bytes)
                if not is_page:
                    marked, refers_to = (page, digest), to
                    continue
                revisit = marked == (page, digest)
                headers = {
                    "WARC-Record-ID": _id(page), "Content-Type": "application/http;msgtype=response",
                    "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
                if url is not None:
                    headers["WARC-Target-URI"] = _CONTROL.sub(lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)
                if revisit:
                    headers["WARC-Refers-To"] = _id(refers_to)
                    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                block = _HTTP % len(data) + (b"" if revisit else data)
                shard.write(record("revisit" if revisit else "response", date, block, headers))
        if shard:
            shard.close()
            listed += shard.listed
        columns = list(zip(*listed)) or [[]] * 5
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["file", "temporary", "records", "bytes", "sha256"])

    written = stored(order.mapInArrow(write, MANIFEST), "written-archives")

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch.column("file").to_pylist(), batch.column("temporary").to_pylist()):
                # A task that runs again finds its files already moved.
                if store.get_file_info(f"{root}/{temporary}").type == fs.FileType.File:
                    store.move(f"{root}/{temporary}", f"{root}/{name}")
                elif store.get_file_info(f"{root}/{name}").type != fs.FileType.File:
                    raise FileNotFoundError(f"{folder}/{name}")
            yield batch

    target = folder.rstrip("/") + "/manifest"
    written.mapInArrow(publish, MANIFEST).drop("temporary").write.parquet(target)
    store.delete_dir(f"{root}/_temporary")  # made above; holds only what failed attempts left
    return spark.read.parquet(target)


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.strip()] = value.strip()
    return found


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The page records of all files a manifest names, each payload checked against its digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        names = [f.split()[0] for f in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    while stream.readline():
                        head = _headers(stream)
                        size, kind = int(head["Content-Length"]), head["WARC-Type"]
                        block = stream.read(size)
                        stream.read(4)
                        if kind == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and base32_sha1(payload) != digest:
                            raise ValueError(f"{name}: the payload of {head['WARC-Record-ID']} does not match its digest")
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        rows.append((_page(head["WARC-Record-ID"]), length, digest, kind, _page(head.get("WARC-Refers-To")),
                                     head.get("WARC-Target-URI"), name))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    files = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("file").repartition(files, "file").mapInArrow(read, RECORDS)


def pages_as_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the pages table in 64 MB files under the shared folder, and read the records back."""
    folder = work_dir(spark, "archives")
    manifest = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder, roll_bytes=64 << 20)
    return read_archives(manifest, folder)
