"""What the text classifiers share: a bounded labelled sample, and a logistic scale for scores."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm.storage import stored


def remainder(id_column: str, by: int) -> Column:
    """CRC-32 of the id as text, modulo ``by``: a fixed split that no other column enters."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % by, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int) -> DataFrame:
    """(text, label, half) of about ``max_rows`` labelled documents at most, chosen by their ids.

    ``usable`` says which ids may be learned from. ``half`` splits the sample in two, so that what
    one half teaches can be tried on the other. Ids with contradictory labels are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable).groupBy("doc_id").agg(
        F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other")).where("label = other")
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(F.lit(29), "doc_id"), F.lit(1_000_000))
    chosen = known.where(drawn < int(share * 1_000_000)).select(
        F.col("doc_id").alias("of"), "label", F.pmod(F.xxhash64(F.lit(31), "doc_id"), F.lit(2)).cast("int").alias("half"))
    chosen = stored(chosen, "labelled-ids")
    # At most about max_rows ids, so their table may go to every task.
    texts = docs.select("doc_id", "text")
    joined = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("of"))
    return stored(joined.select(F.coalesce("text", F.lit("")).alias("text"), "label", "half"), "labelled-texts")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression (the first feature is the constant 1), by Newton steps that
    are halved until they help. Without both labels the constant alone carries the (smoothed) share."""
    weights = np.zeros(features.shape[1])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights[0] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return weights
    penalty = np.full(len(weights), ridge)
    penalty[0] = 1e-6

    def loss(w: np.ndarray) -> float:
        z = features @ w
        return float(np.sum(np.logaddexp(0, z) - labels * z) + 0.5 * np.sum(penalty * w * w))

    now = loss(weights)
    for _ in range(100):
        p = probability(features, weights)
        slope = features.T @ (p - labels) + penalty * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        size = 1.0
        while size > 1e-6 and loss(weights - size * step) > now:
            size /= 2
        weights = weights - size * step
        before, now = now, loss(weights)
        if before - now < 1e-9 * (1 + abs(now)):
            break
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -40, 40)))


def calibrate(sample: DataFrame, measures: list[Callable[[str], list[float]]], prior: float) -> np.ndarray:
    """Logistic weights from the sample, each half measured with what the other half taught; for an
    empty sample, a constant that gives every text the score ``prior``.

    ``measures[h]`` gives the features of a text of half h. Only the features reach the driver.
    """
    shared = sample.sparkSession.sparkContext.broadcast(measures)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, halves = batch.column("text").to_pylist(), batch.column("half").to_pylist()
            found = [shared.value[h](t) for t, h in zip(texts, halves)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column("label")], names=["x", "label"])

    rows = sample.mapInArrow(run, "x array<double>, label int").toPandas()
    if rows.empty:
        return np.array([np.log(prior / (1 - prior))])
    order = sorted(range(len(rows)), key=lambda k: (rows["label"][k], tuple(rows["x"][k])))
    return fit_logistic(np.stack(rows["x"].to_list())[order], rows["label"].to_numpy()[order].astype(float))


def score_texts(
    docs: DataFrame, measure: Callable[[str], list[float]], weights: np.ndarray, held_out: Column, threshold: float,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """The columns ``keep`` of every document with held_out, score and predicted for its whole text;
    null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((measure, weights))
    source = docs.select(*keep, F.col("text").alias("_text"), held_out.alias("held_out"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure, weights = shared.value
        for batch in batches:
            if batch.num_rows:
                features = np.array([measure(t or "")[: len(weights)] for t in batch.column("_text").to_pylist()])
                names = [*keep, "held_out"]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in names), pa.array(probability(features, weights))], names=[*names, "score"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema if f.name != "_text")
    scored = source.mapInArrow(run, f"{kinds}score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
