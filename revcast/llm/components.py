"""Connected components of a table of links, by repeated joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.storage import stored


#: The links of one id meet in this many parts, which go to tasks of their own.
PARTS = 64


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Each directed link (a, b) with ``least``, the smallest id among a and its neighbours.

    Links are joined by id and part, so those of a hub spread over many tasks. An id is handed only to
    the parts that hold links of it, never to more than it has links.
    """
    parted = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    known = parted.groupBy("a").agg(F.min("b").alias("least"), F.collect_set("part").alias("parts")).select(
        F.col("a").alias("k"), F.least("a", "least").alias("least"), F.explode("parts").alias("p"))
    return parted.join(known, (F.col("a") == F.col("k")) & (F.col("part") == F.col("p"))).select("a", "b", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Alternates the two star steps of Kiveris et al. (2014): every id hands its larger neighbours,
    then its smaller ones, to the smallest id it knows. Links only ever shrink towards stars, so a
    chain of n ids takes O(log^2 n) rounds, and no task joins all links of a hub.
    Loops (a = b) and repeated links are allowed; null ids are dropped.
    """
    def oriented(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    seen = links.where("a is not null and b is not null")
    alone = seen.where("a = b").select(F.col("a").alias("id"))
    stars, state = stored(oriented(seen), "component-links"), None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _with_least_neighbour(oriented(large))
        nxt = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            small.select("a", F.col("least").alias("b")))
        stars = stored(oriented(nxt), "component-links")
    members = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    rest = alone.union(stars.select(F.col("b").alias("id"))).distinct().withColumn("component", F.col("id"))
    return members.union(rest).groupBy("id").agg(F.min("component").alias("component"))
