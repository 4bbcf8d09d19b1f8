"""Exact top-k search by inner product with a uniform threshold, in three phases.

A score is the sum of the partial scores of ``segments`` groups of components. If it reaches a
cutoff, one of the partial scores reaches the cutoff's equal share. So:

1. every task lists, per query and segment, its rows with the highest partial scores, and reports
   the best full scores among them; the k-th best of all reports is a safe cutoff for the query;
2. the cutoffs go to all tasks, which collect the entries with a partial score of at least the
   cutoff's share;
3. only those entries' scores are resolved in full, and each task passes on its k best per query.

Queries are taken in blocks of bounded size; only a block and its cutoffs are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.llm.storage import stored
from revcast.session import work_dir

#: Entries of one score matrix: bounds a task's memory whatever the number of queries in a block.
MATRIX_ENTRIES = 1 << 20
_EXACT = float(1 << 53)


def integer_vectors(df: DataFrame, id_column: str, vector_column: str, scale: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """(vec_id, v) with v = floor(scale * x) per component, as doubles holding whole numbers, and the
    columns to ``keep``.

    Rows without an id and vectors that are null, empty or hold a null or non-finite component
    take no part.
    """
    x = F.col(vector_column).cast("array<double>")
    usable = F.forall(x, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    return df.where(F.col(id_column).isNotNull() & (F.size(x) > 0) & usable).select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"), *keep)


class _Block:
    """A block of queries of one length, with the slices of their components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, segments: int):
        self.ids, self.vectors = ids, vectors
        bounds = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
        self.slices = [slice(a, b) for a, b in zip(bounds, bounds[1:])]

    def matrices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of the rows of the queries' length, and their partial scores (segment, row, query)."""
        width, rows = self.vectors.shape[1], max(1, MATRIX_ENTRIES // len(self.ids))
        for batch in batches:
            column = batch.column("v")
            fits = np.flatnonzero(column.value_lengths().to_numpy(zero_copy_only=False) == width)
            for at in range(0, len(fits), rows):
                take = pa.array(fits[at : at + rows])
                ids = batch.column("vec_id").take(take).to_numpy()
                v = column.take(take).flatten().to_numpy().reshape(-1, width)
                q = self.vectors
                if np.abs(v).max() * np.abs(q).max() * width >= _EXACT:  # beyond what doubles hold exactly
                    v, q = v.astype(np.int64), q.astype(np.int64)
                yield ids, np.stack([v[:, s] @ q[:, s].T for s in self.slices])


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best entries of every query: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], scores[rank < k]


def _search(vectors: DataFrame, block: _Block, k: int) -> DataFrame:
    def kept(parts: list[tuple], names: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in parts], names=names)

    names = ["query", "vec_id", "score"]
    nothing = tuple(np.zeros(0, dtype=np.int64) for _ in names)

    def leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = nothing
        for ids, partial in block.matrices(batches):
            first = min(k + 1, len(ids))  # one more, as a query's own row does not count
            top = np.argpartition(-partial, first - 1, axis=1)[:, :first]
            seen = np.zeros(partial.shape[1:], dtype=bool)
            for s in range(len(partial)):
                np.put_along_axis(seen, top[s], True, axis=0)
            seen &= ids[:, None] != block.ids[None, :]
            row, query = np.nonzero(seen)
            entries = (query, ids[row], partial[:, row, query].sum(axis=0))
            best = _best(*(np.concatenate(x) for x in zip(best, entries)), k)
        yield kept(best, names)

    reported = vectors.mapInArrow(leaders, "query bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    cutoffs = np.full(len(block.ids), -np.inf)
    for row in reported.withColumn("place", place).where(F.col("place") == k).collect():  # one per query
        cutoffs[row["query"]] = row["score"]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = nothing
        for ids, partial in block.matrices(batches):
            enough = (partial * len(partial) >= cutoffs).any(axis=0) & (ids[:, None] != block.ids[None, :])
            row, query = np.nonzero(enough)
            score = partial[:, row, query].sum(axis=0)
            reach = score >= cutoffs[query]
            found = (query[reach], ids[row[reach]], score[reach])
            best = _best(*(np.concatenate(x) for x in zip(best, found)), k)
        yield kept((block.ids[best[0]], best[1], best[2]), ["query_id", "vec_id", "score"])

    found = vectors.mapInArrow(entries, "query_id bigint, vec_id bigint, score bigint")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k(
    df: DataFrame,
    is_query: str,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 1024,
    segments: int = 4,
    block_queries: int = 4096,
) -> DataFrame:
    """The k best rows for every row that meets ``is_query`` (SQL on ``vec_id``), never itself.

    Returns query_id, rank from 1, vec_id and the integer score; ties go to the smaller id. Fewer
    than k rows to choose from are all returned. Vectors are compared with those of their own
    length. A repeated row is one query, and as a candidate it counts each time. Extra columns are
    ignored, and an empty table, or one without queries, gives an empty result.

    Each block's result is written before the next begins, so the memory of Spark's driver does not
    grow with the number of queries.
    """
    spark = df.sparkSession
    vectors = stored(integer_vectors(df, id_column, vector_column, scale), "integer-vectors")
    queries = vectors.where(is_query).distinct()
    lengths = queries.groupBy(F.size("v").alias("n")).count().orderBy("n").collect()  # few lengths
    result = "query_id bigint, rank int, vec_id bigint, score bigint"
    out = work_dir(spark, "top-k")
    spark.createDataFrame([], result).write.parquet(f"{out}/part=0")
    done = 1
    for length in lengths:
        blocks = -(-length["count"] // block_queries)
        for b in range(blocks):
            own = queries.where((F.size("v") == length["n"]) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b))
            rows = own.orderBy("vec_id").toPandas()
            if len(rows):
                block = _Block(rows["vec_id"].to_numpy(), np.stack(rows["v"].to_list()), segments)
                _search(vectors, block, k).write.parquet(f"{out}/part={done}")
                done += 1
    return spark.read.schema(result).parquet(out).select("query_id", "rank", "vec_id", "score")


def embeddings_top_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector of the embeddings table, its ten best matches among all others."""
    return top_k(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 100 = 0")
