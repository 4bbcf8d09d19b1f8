"""Hard negatives: rows of another label that score close below an anchor's true matches.

Every row stores its angles to a few reference directions. By the triangle inequality, the angle
between two rows lies between the difference and the sum of their angles to any one reference. The
cosines of these limits times the rows' norms bound the score from both sides. Rows are kept in
windows of neighbouring angles; a window is scored, in whole numbers, only for the anchors whose
bounds overlap the scores still wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.llm.storage import stored
from revcast.llm.vector_search import integer_vectors
from revcast.session import work_dir

WINDOW_ROWS = 256
#: Added to every angle bound, in radians: far above the rounding of arccos and cos.
ANGLE_SLACK = 1e-6
_EXACT = float(1 << 53)
_POSITIVES = "anchor bigint, vec_id bigint, score bigint"
_NEGATIVES = "anchor bigint, positive bigint, vec_id bigint, score bigint"


def _angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of every vector (row) to every reference; a zero vector is at a right angle to all."""
    norms = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(references, axis=1)[None, :]
    cosine = np.divide(vectors @ references.T, norms, out=np.zeros_like(norms), where=norms > 0)
    return np.arccos(np.clip(cosine, -1, 1))


def indexed(vectors: DataFrame, references: np.ndarray, partitions: int) -> DataFrame:
    """``vectors`` (vec_id, label, v) of one length with ``angles`` and ``norm``, sorted so that rows
    near the same reference and at a like angle follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            v = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
            angles = _angles(v, references)
            nearest = angles.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([
                *[batch.column(c) for c in ("vec_id", "label", "v")],
                pa.FixedSizeListArray.from_arrays(pa.array(angles.ravel()), len(references)).cast(pa.list_(pa.float64())),
                pa.array(np.linalg.norm(v, axis=1)),
                pa.array(nearest.astype(np.int32)),
                pa.array(angles.min(axis=1)),
            ], names=["vec_id", "label", "v", "angles", "norm", "nearest", "angle"])

    types = "vec_id bigint, label bigint, v array<double>, angles array<double>, norm double, nearest int, angle double"
    found = stored(vectors.select("vec_id", "label", "v").mapInArrow(run, types), "vector-angles")
    order = ["nearest", "angle", "vec_id"]
    return stored(found.repartitionByRange(partitions, *order).sortWithinPartitions(*order).drop("nearest", "angle"), "angle-windows")


class _Anchors:
    """A block of anchors of one length, against which tasks compare windows of rows."""

    def __init__(self, rows):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.angles = np.stack(rows["v"].to_list()), np.stack(rows["angles"].to_list())
        self.norms = rows["norm"].to_numpy()

    def bounds(self, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per anchor, no score with a row of the window is below the first or above the second."""
        low, high = angles.min(axis=0), angles.max(axis=0)
        nearest = np.maximum(np.maximum(self.angles - high, low - self.angles), 0).max(axis=1) - ANGLE_SLACK
        farthest = np.minimum(self.angles + high, 2 * np.pi - self.angles - low).min(axis=1) + ANGLE_SLACK
        most, least = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
        top = self.norms * np.where(most > 0, norms.max(), norms.min()) * most
        bottom = self.norms * np.where(least > 0, norms.min(), norms.max()) * least
        slack = 1 + 1e-9 * self.norms * norms.max()
        return np.floor(bottom - slack), np.ceil(top + slack)

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Ids, labels, vectors and score bounds of every window of rows."""
        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW_ROWS):
                part = batch.slice(at, WINDOW_ROWS)
                v = part.column("v").flatten().to_numpy().reshape(part.num_rows, -1)
                angles = part.column("angles").flatten().to_numpy().reshape(part.num_rows, -1)
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                yield ids, labels, v, *self.bounds(angles, part.column("norm").to_numpy())

    def scores(self, chosen: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Whole-number scores of the chosen anchors (rows) with the vectors of a window (columns)."""
        a = self.vectors[chosen]
        if len(a) and np.abs(a).max() * np.abs(v).max() * v.shape[1] >= _EXACT:  # beyond what doubles hold exactly
            a, v = a.astype(np.int64), v.astype(np.int64)
        return (a @ v.T).astype(np.int64)


class _Leaders:
    """The ``k`` best entries of every query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k, self.entries = k, tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        self.floor = np.full(queries, -np.inf)  # the score of the k-th

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(x) for x in zip(self.entries, (query, ids, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.entries = query[rank < self.k], ids[rank < self.k], scores[rank < self.k]
        full = rank == self.k - 1
        self.floor[query[full]] = scores[full]


def _positives(rows: DataFrame, anchors: _Anchors, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Leaders(len(anchors.ids), k)
        for ids, labels, v, _, most in anchors.windows(batches):
            chosen = np.flatnonzero((most >= best.floor) & np.isin(anchors.labels, labels))
            scores = anchors.scores(chosen, v)
            fits = (anchors.labels[chosen, None] == labels) & (anchors.ids[chosen, None] != ids) & (scores >= best.floor[chosen, None])
            a, b = np.nonzero(fits)
            if len(a):
                best.add(chosen[a], ids[b], scores[a, b])
        query, ids, scores = best.entries
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, ids, scores)], names=["anchor", "vec_id", "score"])

    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id"))
    return rows.mapInArrow(run, _POSITIVES).withColumn("place", place).where(F.col("place") <= k)


def _negatives(rows: DataFrame, anchors: _Anchors, wanted: tuple[np.ndarray, ...], k: int, percent: tuple[int, int]) -> DataFrame:
    """The best ``k`` rows of another label between the two shares of every positive's score."""
    anchor, positive, reached = wanted
    low, high = -(-percent[0] * reached // 100), percent[1] * reached // 100  # whole scores within the shares

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Leaders(len(anchor), k)
        for ids, labels, v, least, most in anchors.windows(batches):
            overlap = np.flatnonzero((most[anchor] >= np.maximum(low, best.floor)) & (least[anchor] <= high) & (low <= high))
            if not len(overlap):
                continue
            chosen, own = np.unique(anchor[overlap], return_inverse=True)
            scores = anchors.scores(chosen, v)
            scores = np.where(anchors.labels[chosen, None] != labels, scores, np.iinfo(np.int64).min)[own]
            a, b = np.nonzero((scores >= np.maximum(low, best.floor)[overlap, None]) & (scores <= high[overlap, None]))
            if len(a):
                best.add(overlap[a], ids[b], scores[a, b])
        query, ids, scores = best.entries
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchor[query], query, ids, scores)], names=["anchor", "positive", "vec_id", "score"])

    place = F.row_number().over(Window.partitionBy("positive").orderBy(F.desc("score"), "vec_id"))
    return rows.mapInArrow(run, _NEGATIVES).withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(
    df: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    n_references: int = 8,
    block_anchors: int = 2048,
) -> DataFrame:
    """For every row that meets ``is_anchor`` (SQL on ``vec_id``) and each of its best ``positives``
    rows of the same label, the best ``negatives`` rows of other labels that score between the two
    shares ``percent`` of the positive's score.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score.
    Ties go to the smaller id; fewer rows than asked for are all returned. Rows without id or label,
    and vectors that are null, empty or hold a null or non-finite component, take no part. Vectors are
    compared with those of their own length. A repeated row is one anchor, and as a match it counts
    each time. Extra columns are ignored, and an empty table gives an empty result.

    Anchors are taken in blocks of bounded size. Each block's result is written before the next
    begins, so the memory of Spark's driver does not grow with the number of anchors.
    """
    spark = df.sparkSession
    source = df.select(F.col(id_column).alias("vec_id"), F.col(label_column).cast("bigint").alias("label"), F.col(vector_column).alias("x"))
    usable = integer_vectors(source.where("label is not null"), "vec_id", "x", scale, keep=("label",))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    out = work_dir(spark, "hard-negatives")
    spark.createDataFrame([], result).write.parquet(f"{out}/part=0")
    done = 1
    for row in usable.groupBy(F.size("v").alias("n")).count().orderBy("n").collect():  # few lengths
        same = usable.where(F.size("v") == row["n"])
        directions = same.where(F.exists("v", lambda x: x != 0)).select("v").distinct().orderBy(F.xxhash64("v"), "v").limit(n_references).collect()
        references = np.array([r["v"] for r in directions]) if directions else np.ones((1, row["n"]))
        rows = indexed(same, references, parts)
        chosen = rows.where(is_anchor).distinct()
        blocks = -(-chosen.count() // block_anchors)
        for b in range(blocks):
            block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).orderBy("vec_id", "label", "v").toPandas()
            if block.empty:
                continue
            anchors = _Anchors(block)
            found = _positives(rows, anchors, positives).orderBy("anchor", "place").toPandas()  # a few per anchor
            wanted = tuple(found[c].to_numpy() for c in ("anchor", "vec_id", "score"))
            pairs = spark.createDataFrame(
                [(i, int(anchors.ids[a]), int(p), int(s)) for i, (a, p, s) in enumerate(zip(*wanted))],
                "positive bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
            _negatives(rows, anchors, wanted, negatives, percent).join(pairs, "positive").select(
                "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            ).write.parquet(f"{out}/part={done}")
            done += 1
    return spark.read.schema(result).parquet(out).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embeddings_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector of the embeddings table, where the label of every
    seventh vector first moves on by one."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table.withColumn("label", moved), "vec_id % 50 = 0")
