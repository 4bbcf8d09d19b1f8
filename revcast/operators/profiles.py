"""Distribution profiles of a numeric column, computed without gathering the column in one task.

* :func:`order_statistics` finds exact k-th smallest values. Spark's exact ``percentile`` keeps
  every value of the group in one buffer; here each wanted rank is first bracketed with
  ``percentile_approx`` (a bounded sketch merged map-side), the bracket is checked with counts,
  and only the rows strictly inside a bracket (a small fraction of the column, set by the sketch
  accuracy) are ranked, one task per wanted rank. Ties at a bracket end, such as a heavy run of
  minus infinity, are resolved by the counts and never ranked.
* :func:`type7_quantiles` interpolates order statistics at rank ``1 + (n - 1) p``.
* :func:`histogram_bins`, :func:`boxplot_numbers` and :func:`pearson_matrix` build on these with
  single-pass aggregates.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.operators.ordering import with_position


def _values(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())


def order_statistics(
    df: DataFrame, col: str, ranks: list[int], n: int | None = None, accuracy: int = 10000
) -> dict[int, float]:
    """Exact k-th smallest non-null values of ``col`` for each 1-based k in ``ranks``."""
    x = _values(df, col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _order_statistics(x, ranks, n if n is not None else x.count(), accuracy)
    finally:
        x.unpersist()


def _order_statistics(x: DataFrame, ranks: list[int], n: int, accuracy: int) -> dict[int, float]:
    wanted = sorted({k for k in ranks if 1 <= k <= n})
    result: dict[int, float] = {}
    margin = 3.0 / accuracy
    while wanted:
        lo_p = [max(0.0, (k - 1) / n - margin) for k in wanted]
        hi_p = [min(1.0, k / n + margin) for k in wanted]
        approx = x.agg(F.percentile_approx("x", lo_p + hi_p, accuracy).alias("q")).first()["q"]
        lo = approx[: len(wanted)]
        hi = approx[len(wanted) :]
        counts = x.agg(
            *[
                F.struct(
                    F.count_if(F.col("x") < F.lit(a)).alias("lt_lo"),
                    F.count_if(F.col("x") <= F.lit(a)).alias("le_lo"),
                    F.count_if(F.col("x") < F.lit(b)).alias("lt_hi"),
                    F.count_if(F.col("x") <= F.lit(b)).alias("le_hi"),
                ).alias(f"c{i}")
                for i, (a, b) in enumerate(zip(lo, hi))
            ]
        ).first()
        retry: list[int] = []
        inside: list[tuple[int, float, float, int]] = []
        for i, k in enumerate(wanted):
            c = counts[f"c{i}"]
            if not (c["lt_lo"] < k <= c["le_hi"]):
                retry.append(k)
            elif k <= c["le_lo"]:
                result[k] = lo[i]
            elif k > c["lt_hi"]:
                result[k] = hi[i]
            else:
                inside.append((k, lo[i], hi[i], k - c["le_lo"]))
        if inside:
            result.update(_rank_inside(x, inside))
        wanted = retry
        margin = min(1.0, margin * 10)
    return result


def _rank_inside(x: DataFrame, brackets: list[tuple[int, float, float, int]]) -> dict[int, float]:
    """The r-th smallest value strictly inside (lo, hi), for each (k, lo, hi, r) bracket."""
    spec = F.array(
        *[
            F.struct(F.lit(k).alias("k"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.lit(r).alias("r"))
            for k, lo, hi, r in brackets
        ]
    )
    hits = x.select(
        "x", F.explode(F.filter(spec, lambda b: (b["lo"] < F.col("x")) & (F.col("x") < b["hi"]))).alias("b")
    )
    w = Window.partitionBy(F.col("b.k")).orderBy("x")
    picked = (
        hits.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == F.col("b.r"))
        .select(F.col("b.k").alias("k"), "x")
        .collect()
    )
    return {row["k"]: row["x"] for row in picked}


def type7_ranks(n: int, p: float) -> tuple[int, int, Fraction]:
    """Lower and upper 1-based ranks and the interpolation weight for probability ``p``."""
    r = 1 + (n - 1) * Fraction(str(p))
    k = math.floor(r)
    return k, min(k + 1, n), r - k


def _interpolate(lo: float, hi: float, h: Fraction) -> float:
    if h == 0 or lo == hi or math.isinf(lo):
        return lo
    return lo + float(h) * (hi - lo)


def type7_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 10000) -> list[tuple[float, float | None]]:
    """Exact quantiles (Hyndman-Fan type 7) of the non-null values of ``col``.

    Minus infinity counts as a value and may be returned. Empty input gives null quantiles.
    """
    x = _values(df, col)
    n = x.count()
    if n == 0:
        return [(p, None) for p in probs]
    plan = {p: type7_ranks(n, p) for p in probs}
    stats = order_statistics(x, "x", [k for k, k2, _ in plan.values()] + [k2 for _, k2, _ in plan.values()], n, accuracy)
    return [(p, _interpolate(stats[k], stats[k2], h)) for p, (k, k2, h) in plan.items()]


def histogram_breaks(n: int, lo: float, hi: float) -> tuple[float, list[float]]:
    """Bin width and breaks for ``n`` values between ``lo`` and ``hi``.

    Aim for ceil(log2(n) + 1) bins; round the raw width c * 10^e up to 1, 2, 5 or 10 times 10^e;
    breaks are the multiples of the width covering [lo, hi].
    """
    k = math.ceil(math.log2(n) + 1)
    raw = (hi - lo) / k
    e = math.floor(math.log10(raw))
    c = raw / 10**e
    if c >= 10:
        c, e = c / 10, e + 1
    step = 1 if c <= 1.4 else 2 if c <= 2.8 else 5 if c <= 7 else 10
    width = step * 10.0**e
    first = math.floor(lo / width)
    last = math.ceil(hi / width)
    if first * width > lo:
        first -= 1
    if last * width < hi:
        last += 1
    return width, [j * width for j in range(first, last + 1)]


def histogram_bins(df: DataFrame, col: str) -> list[tuple[float, float, int, float | None]]:
    """Bins (lo, hi] of the finite values of ``col`` (the first bin also holds its lo), with
    counts and densities; empty bins are included."""
    x = _values(df, col).where(~F.col("x").isin(float("inf"), float("-inf")))
    s = x.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n = s["n"]
    if n == 0:
        return []
    if s["lo"] == s["hi"]:
        return [(s["lo"], s["hi"], n, None)]
    width, breaks = histogram_breaks(n, s["lo"], s["hi"])
    edges = F.array(*[F.lit(b) for b in breaks[1:]])
    # Index of the first upper edge >= x: the bin (edge_{j-1}, edge_j] holding x.
    idx = F.array_position(F.transform(edges, lambda e: F.col("x") <= e), True)
    counts = {r["bin"]: r["count"] for r in x.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count")).collect()}
    out = []
    for j in range(1, len(breaks)):
        c = counts.get(j, 0)
        out.append((breaks[j - 1], breaks[j], c, c / (n * width)))
    return out


def boxplot_numbers(df: DataFrame, col: str, accuracy: int = 10000) -> tuple | None:
    """(n, lower_whisker, lower_hinge, median, upper_hinge, upper_whisker, n_outliers) of the
    finite values of ``col``, with Tukey hinges and whiskers at 1.5 hinge spreads."""
    x = _values(df, col).where(~F.col("x").isin(float("inf"), float("-inf")))
    n = x.count()
    if n == 0:
        return None
    h = Fraction(math.floor(Fraction(n + 3, 2)), 2)
    ranks = {"lh": h, "med": Fraction(n + 1, 2), "uh": n + 1 - h}
    needed = set()
    for r in ranks.values():
        needed.update({math.floor(r), math.ceil(r)})
    stats = order_statistics(x, "x", sorted(needed), n, accuracy)

    def at(r: Fraction) -> float:
        a, b = stats[math.floor(r)], stats[math.ceil(r)]
        return a if a == b else (a + b) / 2

    lh, med, uh = at(ranks["lh"]), at(ranks["med"]), at(ranks["uh"])
    spread = uh - lh
    lo_fence, hi_fence = lh - 1.5 * spread, uh + 1.5 * spread
    w = x.agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("lw"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("uw"),
    ).first()
    outliers = x.where((F.col("x") < w["lw"]) | (F.col("x") > w["uw"])).count()
    return (n, w["lw"], lh, med, uh, w["uw"], outliers)


def pearson_matrix(df: DataFrame, cols: list[str]) -> list[tuple[str, str, float | None]]:
    """Pearson correlation of every ordered pair of ``cols``.

    Two passes of plain sums: column means, counts and ranges first, then sums of products of
    the mean-centred values (numerically stable, and cheap to generate code for). A pair is null
    when either column has a null anywhere or is constant. The diagonal is 1 and the matrix is
    symmetric by construction.
    """
    v = {c: F.col(c).cast("double") for c in cols}
    first = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(v[c]).alias(f"n__{c}") for c in cols],
        *[F.avg(v[c]).alias(f"m__{c}") for c in cols],
        *[(F.min(v[c]) == F.max(v[c])).alias(f"k__{c}") for c in cols],
    ).first()
    usable = [
        c for c in cols if first[f"n__{c}"] == first["_n"] and first["_n"] > 1 and first[f"k__{c}"] is False
    ]
    centred = {c: v[c] - F.lit(first[f"m__{c}"]) for c in usable}
    pairs = [(a, b) for i, a in enumerate(usable) for b in usable[i:]]
    sums = df.agg(*[F.sum(centred[a] * centred[b]).alias(f"s{i}") for i, (a, b) in enumerate(pairs)]).first() if pairs else None
    ss = {(a, b): sums[f"s{i}"] for i, (a, b) in enumerate(pairs)} if pairs else {}
    out: dict[tuple[str, str], float | None] = {}
    for a in cols:
        for b in cols:
            out[(a, b)] = None
    for a in usable:
        out[(a, a)] = 1.0
    for a, b in pairs:
        if a != b:
            r = ss[(a, b)] / math.sqrt(ss[(a, a)] * ss[(b, b)])
            out[(a, b)] = out[(b, a)] = max(-1.0, min(1.0, r))
    return [(a, b, out[(a, b)]) for a in cols for b in cols]


def grouped_quantiles(df: DataFrame, group: str, col: str, probs: list[float]) -> DataFrame:
    """(group, p, q): exact type-7 quantiles of the non-null values of every group, all from one
    distributed sort. ``df`` has few groups: a row per group and probability reaches every task."""
    x = df.select(F.col(group).alias("g"), F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    placed = with_position(x, ["g", "x"])
    ranks = []
    for r in placed.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("first")).collect():
        for p in probs:
            low, high, weight = type7_ranks(r["n"], p)
            ranks.append((r["g"], p, float(weight), r["first"] + low - 1, r["first"] + high - 1))
    kind = f"g {df.schema[group].dataType.simpleString()}, p double, weight double, low bigint, high bigint"
    wanted = df.sparkSession.createDataFrame(ranks, kind)
    places = wanted.select("g", "p", "weight", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("position"))
    found = placed.select("position", "x").join(F.broadcast(places), "position").groupBy("g", "p").agg(
        F.max(F.when(F.col("position") == F.col("low"), F.col("x"))).alias("a"),
        F.max(F.when(F.col("position") == F.col("high"), F.col("x"))).alias("b"),
        F.first("weight").alias("weight"),
    )
    between = F.col("a") + F.col("weight") * (F.col("b") - F.col("a"))
    return found.select(F.col("g").alias(group), "p", F.when((F.col("weight") == 0) | (F.col("a") == F.col("b")), F.col("a")).otherwise(between).alias("q"))
