"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. Every text becomes a set of word shingles, hashed to 64 bits. Texts with equal sets form one
   class, and only the class's smallest id goes on.
2. MinHash minima are cut into bands; texts that share a band are candidates. Each band links its
   members to one of them, so a band of n members costs n links, not n * n.
3. The candidate links' connected components (blocks) bring together all texts that can be linked
   at all. A block too large for one task is dealt into slices, and every two slices meet.
4. Within a block, packed low bits of the minima give each pair's similarity by counting equal
   bits, corrected for chance. Pairs are taken from the most similar down; a pair that earlier
   links already connect is skipped, and every other pair is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.components import connected_components
from revcast.llm.storage import stored
from revcast.llm.textarrays import BYTE_VALUES, SpanHashes, Texts, chunks, mix

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class MinHashSettings:
    """``threshold_percent`` and ``shingle_words`` define a link; the rest only sets the cost.

    Bands are as long as ``hashes`` minima allow while a pair at the threshold misses every band
    with a probability of at most ``miss``. A pair is confirmed on full sets unless its estimate
    is more than ``margin`` below the threshold (over 5 standard errors with 144 minima or more).
    ``slice_shingles`` bounds the shingles of one slice of a block, hence a task's memory; a member
    counts as ``member_cost`` shingles more, which bounds the members compared with each other.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    hashes: int = 150
    miss: float = 2e-5
    bits: int = 4
    margin: float = 0.2
    slice_shingles: int = 2_000_000
    member_cost: int = 400

    @cached_property
    def bands(self) -> tuple[int, int]:
        """Number of bands and minima in each."""
        s = self.threshold_percent / 100
        for rows in range(12, 0, -1):
            count = self.hashes // rows
            if (1 - s**rows) ** count <= self.miss:
                return count, rows
        return self.hashes, 1


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, end to end and ascending within a text, and
    their offsets. A text with fewer words than a shingle has one shingle: all its words."""
    texts = Texts(column)
    starts, ends, before = texts.words()
    counts = np.diff(before)
    hashes = SpanHashes(BYTE_VALUES[_LOWER[texts.data]]).of(starts, ends)
    n = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    text = np.repeat(np.arange(len(texts)), n)
    first = before[:-1][text] + np.arange(len(text)) - offsets[:-1][text]
    length = np.minimum(counts[text], words)
    out = mix(length.astype(np.uint64))
    for k in range(words):
        has = length > k
        out[has] = mix(out[has] * np.uint64(3) + hashes[first[has] + k])
    sets = [np.unique(out[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    joined = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return joined, np.concatenate([[0], np.cumsum(sizes)])


def minima(sets: np.ndarray, offsets: np.ndarray, hashes: int) -> np.ndarray:
    """MinHash minima, one row per non-empty set: multiply by an odd constant, keep the least."""
    begins = offsets[:-1][np.diff(offsets) > 0]
    factors = mix(np.arange(1, hashes + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    out = np.empty((len(begins), hashes), dtype=np.uint64)
    if len(begins):
        work = np.empty_like(sets)
        for k in range(hashes):
            np.multiply(sets, factors[k], out=work)
            out[:, k] = np.minimum.reduceat(work, begins)
    return mix(out)


def pack(least: np.ndarray, bits: int) -> np.ndarray:
    """The low ``bits`` of each minimum as bit planes: plane p holds bit p of all minima."""
    planes = [np.packbits((least >> np.uint64(p)) & np.uint64(1) != 0, axis=1) for p in range(bits)]
    return np.concatenate(planes, axis=1)


def estimates(one: np.ndarray, many: np.ndarray, hashes: int, bits: int) -> np.ndarray:
    """Estimated similarity of one packed signature to each of many.

    Two minima agree if no plane differs; unequal minima agree by chance once in 2**bits.
    """
    differ = (one ^ many).reshape(len(many), bits, -1)
    unequal = np.bitwise_count(np.bitwise_or.reduce(differ, axis=1)).sum(axis=1)
    chance = 1 / 2**bits
    return (1 - unequal / hashes - chance) / (1 - chance)


def signatures(docs: DataFrame, s: MinHashSettings) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands, packed) of every document; empty sets have no set_id."""
    count, rows = s.bands
    salts = mix(np.arange(1, count + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            sets, offsets = shingle_sets(part.column("text"), s.shingle_words)
            sizes = np.diff(offsets)
            full = sizes > 0
            least = minima(sets, offsets, s.hashes)
            keys = np.broadcast_to(salts, (len(least), count)).copy()
            for k in range(rows):
                keys = mix(keys * np.uint64(3) + least[:, k : count * rows : rows])
            packed, bands, ids = iter(pack(least, s.bits)), iter(keys.view(np.int64)), []
            lows = np.add.reduceat(mix(sets), offsets[:-1][full]) if full.any() else []
            highs = np.add.reduceat(mix(sets ^ np.uint64(0x5DEECE66D)), offsets[:-1][full]) if full.any() else []
            ids = iter([f"{a:016x}{b:016x}{n:x}" for a, b, n in zip(lows, highs, sizes[full])])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes),
                 pa.array([next(ids) if f else None for f in full], pa.string()),
                 pa.array([next(bands) if f else None for f in full], pa.list_(pa.int64())),
                 pa.array([next(packed).tobytes() if f else None for f in full], pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "bands", "packed"],
            )

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_id string, bands array<bigint>, packed binary")


class _Forest:
    """Union-find over the members of one block."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, x: int) -> int:
        p = self.parent
        while p[x] != x:
            p[x] = p[p[x]]
            x = p[x]
        return x

    def roots(self) -> np.ndarray:
        p = self.parent
        while True:
            up = p[p]
            if np.array_equal(up, p):
                return p
            p[:] = up


def link_block(sets: list[np.ndarray], packed: np.ndarray, s: MinHashSettings) -> np.ndarray:
    """For each member of a block, the position of the first member it is linked with.

    Exact for all pairs whose estimate is within the margin. Rows of the similarity matrix are made
    one at a time, so memory follows the number of members and of undecided pairs that are left.
    """
    forest, n = _Forest(len(sets)), len(sets)
    floor = s.threshold_percent / 100 - s.margin
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=n)

    def linked(i: int, j: int) -> bool:
        low, high = sorted((int(sizes[i]), int(sizes[j])))
        if 100 * low < s.threshold_percent * high:
            return False
        both = np.concatenate([sets[i], sets[j]])
        both.sort()
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= s.threshold_percent * (low + high - shared)

    def join(i: int, j: int) -> bool:
        a, b = forest.root(i), forest.root(j)
        if a != b and linked(i, j):
            forest.parent[max(a, b)] = min(a, b)
            return True
        return False

    for i in range(1, n):  # first each member's most similar predecessor: this joins most of a group
        join(i, int(np.argmax(estimates(packed[i], packed[:i], s.hashes, s.bits))))
    for i in range(1, n):  # then whatever is still apart and may be linked
        roots = forest.roots()[:i]
        apart = np.flatnonzero(roots != forest.root(i))
        if len(apart):
            near = estimates(packed[i], packed[apart], s.hashes, s.bits)
            for k in np.argsort(-near, kind="stable"):
                if near[k] < floor:
                    break
                join(i, int(apart[k]))
    return forest.roots()


def _linked_members(dealt: DataFrame, s: MinHashSettings) -> DataFrame:
    """Links (a, b) within each (block, left, right) of ``dealt``, whose rows are sorted by them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, packed = None, [], [], []

        def done() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                first = link_block(sets, np.stack(packed), s)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([ids[k] for k in first], pa.int64())], names=["a", "b"])

        for part in chunks(batches, "text"):
            found, offsets = shingle_sets(part.column("text"), s.shingle_words)
            keys = zip(*(part.column(c).to_pylist() for c in ("block", "left", "right")))
            for i, (k, doc, bits) in enumerate(zip(keys, part.column("doc_id").to_pylist(), part.column("packed").to_pylist())):
                if k != key:
                    yield from done()
                    key, ids, sets, packed = k, [], [], []
                own = found[offsets[i] : offsets[i + 1]]
                if ids and ids[-1] == doc and np.array_equal(sets[-1], own):
                    continue  # a repeated row
                ids.append(doc)
                sets.append(own.copy())
                packed.append(np.frombuffer(bits, dtype=np.uint8))
        yield from done()

    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when the similarity of their shingle sets is at least the threshold; a
    component holds all documents reachable over links, is named by its smallest id, and keeps the
    document of that id. Null, empty and blank texts have an empty set and stay alone. Repeated
    rows are judged alike and each is returned. A null id is never linked and always kept. Extra
    columns are ignored, and an empty table gives an empty result.
    """
    s = settings
    source = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    signed = stored(signatures(source, s), "minhash-signatures")
    usable = signed.where("set_id is not null and doc_id is not null")
    classes = stored(usable.groupBy("set_id").agg(F.min("doc_id").alias("class_id")), "equal-sets")
    chosen = usable.join(classes, (F.col("doc_id") == F.col("class_id")) & (usable.set_id == classes.set_id)) \
        .select("doc_id", classes.set_id, "n_shingles", "packed", "bands").dropDuplicates(["doc_id", "set_id"])
    chosen = stored(chosen, "class-representatives")

    banded = chosen.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")) \
        .where("hub < last").select(F.col("band").alias("k"), "hub")
    candidates = banded.join(hubs, F.col("band") == F.col("k")).where("doc_id > hub") \
        .select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    blocks = stored(connected_components(candidates), "candidate-blocks")

    members = chosen.drop("bands", "set_id").join(blocks, F.col("doc_id") == F.col("id")).drop("id")
    slices = members.groupBy("component").agg(
        F.ceil(F.sum(F.col("n_shingles") + s.member_cost) / s.slice_shingles).cast("int").alias("slices")).withColumnRenamed("component", "block")
    members = members.join(slices, F.col("component") == F.col("block")).drop("component", "n_shingles")
    own = F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int")
    # Slices i <= j meet in task (i, j); a member of slice i goes to all tasks that name i.
    met = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    met = met.select("doc_id", "packed", "block", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    with_text = met.join(source.withColumnRenamed("doc_id", "of"), F.col("doc_id") == F.col("of")).drop("of")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["block", "left", "right", "doc_id"]
    dealt = with_text.repartition(parts, "block", "left", "right").sortWithinPartitions(*order)
    found = connected_components(stored(_linked_members(dealt, s), "confirmed-links"))

    named = classes.join(found, F.col("class_id") == F.col("id"), "left").select(
        F.col("set_id").alias("k"), F.coalesce("component", "class_id").alias("component"))
    return signed.join(named, (F.col("set_id") == F.col("k")) & F.col("doc_id").isNotNull(), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, similarity 0.85 or more."""
    settings = MinHashSettings(shingle_words=3, threshold_percent=85)
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), settings)
