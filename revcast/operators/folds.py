"""Reproducible cross-validation folds that never rank a whole table in one task.

:func:`stratified_folds` cuts the table, in key order, into up to four position strata and
deals each stratum evenly over the folds: consecutive blocks of ``k`` rows inside a stratum each
receive a seeded permutation of the folds, so fold sizes within a stratum differ by at most one.
Positions come from :func:`revcast.operators.ordering.with_position`; the permutation within a
block is ranked over groups of ``k`` rows only. The result depends only on the seed and the
table's keys, never on partitioning.

:func:`grouped_folds` deals whole entities over the folds by a seeded hash order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.operators.ordering import with_position


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 32-bit integer from the first 8 hex digits of md5('seed|c1|c2|...')."""
    parts = [F.lit(str(seed))] + [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8), 16, 10).cast("bigint")


def strata_count(n: int) -> int:
    """Strata of a row-position split: 4 from 25 rows up, fewer below, at least 1."""
    return min(5, max(2, n // 5)) - 1


def stratified_folds(
    df: DataFrame,
    order: list[str],
    key: list[str],
    k: int = 5,
    seed: int = 1,
) -> DataFrame:
    """``df`` with ``stratum`` and ``fold`` (1..k) columns; see the module notes."""
    pos = with_position(df, order, name="_pos")
    n = pos.count()
    g = strata_count(n)
    if n <= 1:
        stratum = F.lit(1)
    else:
        # Smallest j with pos <= 1 + (n - 1) j / g, in integer arithmetic.
        stratum = F.greatest(F.lit(1), F.expr(f"((_pos - 1) * {g} + {n - 2}) div {n - 1}"))
    with_stratum = pos.withColumn("stratum", stratum.cast("int"))
    starts = with_stratum.groupBy("stratum").agg(F.min("_pos").alias("_start"))
    # At most four strata: a bounded table.
    blocked = with_stratum.join(F.broadcast(starts), "stratum").withColumn(
        "_block", F.floor((F.col("_pos") - F.col("_start")) / k).cast("bigint")
    )
    w = Window.partitionBy("stratum", "_block").orderBy(seeded_hash(seed, *key), *key)
    rotation = F.pmod(seeded_hash(seed, F.col("stratum"), F.col("_block")), F.lit(k))
    folded = blocked.withColumn(
        "fold", (F.pmod(F.row_number().over(w) - 1 + rotation, F.lit(k)) + 1).cast("int")
    )
    return folded.drop("_pos", "_start", "_block")


def grouped_folds(df: DataFrame, entity: str, k: int = 5, seed: int = 1) -> DataFrame:
    """``df`` with ``fold`` (1..k) such that all rows of an entity share one fold and the number of
    entities per fold differs by at most one."""
    entities = df.select(entity).distinct()
    ordered = with_position(
        entities.withColumn("_h", seeded_hash(seed, entity)), ["_h", entity], name="_pos"
    )
    folds = ordered.select(entity, (F.pmod(F.col("_pos") - 1, F.lit(k)) + 1).cast("int").alias("fold"))
    return df.join(folds, entity)


def split_roles(folded: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """One row per fold 1..k and table row: ``role`` is 'test' in the row's own fold, else
    'train'."""
    ks = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_k")
    return folded.select(*keys, "fold", ks).select(
        F.col("_k").cast("int").alias("fold"),
        *keys,
        F.when(F.col("fold") == F.col("_k"), "test").otherwise("train").alias("role"),
    )
