"""From raw documents to token ids: the cleaning pipeline of a training corpus.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) with the documents that
the previous step kept, and all but the last return documents of the same columns. ``run`` applies
them to the documents table and stores every step's result, so a later step never repeats an
earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.compression_quality import quality_scores
from revcast.llm.near_duplicates import near_duplicates
from revcast.llm.source_mixing import mix_sources, mixed_rows
from revcast.llm.storage import apart, stored, tokenizer_dir
from revcast.llm.token_ids import RANK_FILE, token_ids
from revcast.llm.toxicity import toxicity_scores


#: Columns that the stages read; any others pass through.
USED = ("doc_id", "text", "source")


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    labels = _labels(spark, tables_dir)
    return apart(docs, USED, lambda d: toxicity_scores(d, labels, keep=tuple(d.columns)).where("predicted = 0"))


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that compression finds closer to good texts than to bad ones."""
    labels = _labels(spark, tables_dir)
    return apart(docs, USED, lambda d: quality_scores(d, labels, keep=tuple(d.columns)).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates (five-word shingles, similarity 0.8 or more),
    once if its row is repeated."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    chosen = docs.join(kept, F.col("doc_id") == F.col("_kept"), "left")
    return chosen.where("_kept is not null or doc_id is null").drop("_kept").dropDuplicates(["doc_id", "text"])


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of the mix, repeated or cut as it takes them."""
    mixed = apart(docs, USED, lambda d: mixed_rows(mix_sources(d)))
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with their count and digests of the ids and the decoded text."""
    described, _ = token_ids(docs, os.path.join(tokenizer_dir(), RANK_FILE), digests=True)
    return described


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
