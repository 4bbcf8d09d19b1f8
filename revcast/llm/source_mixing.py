"""Mixing sources to target weights, with DataFrame operations only.

Every source gets a target number of words by weight, at most ``max_epochs`` times its own size. A
target is met by complete passes over the source (epochs) first; for what is left, documents are
drawn by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each gets an
exponential key divided by its quality weight, and the smallest keys are taken until their words
fill the budget. The last document is cut where the budget ends.

The draw comes down to one row per source: the number of epochs, the key at which the budget is
full, and how much of the document with that key still fits. To find that key, documents are
counted in key ranges of about equal numbers of documents, and only the range in which the budget
ends is sorted, so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
_UNIT = 1 << 53


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def quality_weight(text: Column) -> Column:
    """Between 0.05 and 1: falls as the share of marks that prose seldom has grows."""
    marks = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}=!", ""))
    return F.greatest(F.lit(0.05), 1 - 5 * F.coalesce(marks / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def with_size_and_key(docs: DataFrame, id_column: str, text_column: str, seed: int) -> DataFrame:
    """Adds ``_size`` in words, the quality ``_weight``, and ``_key``, an exponential number by id
    and text divided by that weight. Only fully repeated rows share a key.
    """
    text = F.col(text_column)
    drawn = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), text), F.lit(_UNIT)) + 0.5) / _UNIT
    return docs.withColumns({"_size": word_count(text), "_weight": quality_weight(text)}).withColumn(
        "_key", -F.log(drawn) / F.col("_weight"))


def key_range(key: Column, profile: Column, range_rows: int) -> Column:
    """The range of a key, such that each holds about ``range_rows`` documents of the source.

    ``profile`` has the number ``n`` of the source's documents by ``weight``. It gives the number of
    documents to expect below the key, which grows with the key.
    """
    below = F.aggregate(profile, F.lit(0.0), lambda n, p: n + p["n"] * (1 - F.exp(-key * p["weight"])))
    return F.floor(below / range_rows)


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources by code point, null last, take the weights in turn. Their common rate per unit of
    weight is the largest that any split into capped and uncapped sources gives, going by the
    weight at which each would reach its cap; this is where resharing the excess ends.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)) \
        .withColumn("cap", (max_epochs * F.col("source_size")).cast("double"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    rates = weighted.withColumn("rate", (total - before) / rest)
    return rates.withColumn("target", F.least("cap", F.max("rate").over(everything) * F.col("weight"))) \
        .drop("weight", "cap", "rate")


def mixing_plan(sized: DataFrame, weights: tuple[int, ...], max_epochs: int, range_rows: int) -> DataFrame:
    """One row per source: its size and target, complete ``epochs``, and the draw's end: the key
    ``cut_key`` and the ``cut_words`` that a document with that key still gives."""
    weighed = sized.groupBy("source", F.floor(20 * F.col("_weight")).alias("class")).agg(
        F.sum("_size").alias("size"), F.avg("_weight").alias("weight"), F.count(F.lit(1)).alias("n"))
    sources = weighed.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sort_array(F.collect_list(F.struct("weight", "n"))).alias("profile"))
    plan = source_targets(sources, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("epochs", epochs.cast("bigint")).withColumn(
        "budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint"))
    plan = stored(plan, "source-targets")

    of = plan.select(F.col("source").alias("of"), "budget", "profile").where("budget > 0")
    drawn = sized.join(of, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "range", key_range(F.col("_key"), F.col("profile"), range_rows))
    filled = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ends = drawn.groupBy("of", "budget", "range").agg(F.sum("_size").alias("words")) \
        .withColumn("upto", F.sum("words").over(filled)) \
        .where("upto >= budget and upto - words < budget") \
        .select(F.col("of").alias("end_of"), F.col("range").alias("end_range"), (F.col("upto") - F.col("words")).alias("base"))
    ends = stored(ends, "budget-ends")
    last = drawn.join(ends, F.col("of").eqNullSafe(F.col("end_of")) & (F.col("range") == F.col("end_range")))
    # Rows with equal keys are repeated rows; they share what is left of the budget.
    steps = last.groupBy("of", "budget", "base", "_key").agg(F.sum("_size").alias("words"), F.count(F.lit(1)).alias("times"))
    filled = Window.partitionBy("of").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    cuts = steps.withColumn("upto", F.col("base") + F.sum("words").over(filled)) \
        .where("upto >= budget and upto - words < budget") \
        .select("of", F.col("_key").alias("cut_key"),
                F.floor((F.col("budget") - F.col("upto") + F.col("words")) / F.col("times")).alias("cut_words"))
    return stored(plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("planned"), "source_size", "target", "epochs", "cut_key", "cut_words"), "mixing-plan")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    max_epochs: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 17,
    range_rows: int = 2_000,
) -> DataFrame:
    """All rows and columns of ``docs`` with mix_size, mix_source_size, mix_target, mix_epochs
    (complete copies) and mix_words (words of one more, partial or complete copy).

    Null and empty texts have size 0 and give nothing. Null sources form one source, the last.
    Repeated rows are drawn alike. An empty table gives an empty result. Reruns agree.
    """
    keyed = with_size_and_key(docs, id_column, text_column, seed)
    sized = stored(keyed.select(F.col(source_column).alias("source"), "_size", "_weight", "_key"), "document-sizes")
    plan = mixing_plan(sized, weights, max_epochs, range_rows)
    plan = plan.select(*(F.col(c).alias(f"_{c}") for c in plan.columns))
    key, cut = F.col("_key"), F.col("_cut_key")
    part = F.when(key < cut, F.col("_size")).when(key == cut, F.least("_size", "_cut_words")).otherwise(0)
    return keyed.join(plan, F.col(source_column).eqNullSafe(F.col("_planned")), "left").select(
        *(docs[c] for c in docs.columns), F.col("_size").alias("mix_size"),
        F.col("_source_size").alias("mix_source_size"), F.col("_target").alias("mix_target"),
        F.col("_epochs").alias("mix_epochs"), part.cast("bigint").alias("mix_words"))


def mixed_rows(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """The mix itself: every document as often as it is taken, the last copy cut to its words."""
    text, words, size = F.col(text_column), F.col("mix_words"), F.col("mix_size")
    copies = F.col("mix_epochs") + F.when(words > 0, 1).otherwise(0)
    # Pieces end where white space meets a word; a text that starts with white space has one more.
    pieces = F.split(text, f"(?<={SPACES})(?={WORD[:-1]})")
    leading = F.when(text.rlike(f"^{SPACES}"), 1).otherwise(0)
    cut = F.rtrim(F.array_join(F.slice(pieces, F.lit(1), (words + leading).cast("int")), ""))
    copy = mixed.where((size > 0) & (copies > 0)).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    partial = (F.col("_copy") > F.col("mix_epochs")) & (words < size)
    return copy.withColumn(text_column, F.when(partial, cut).otherwise(text)).drop(
        "_copy", "mix_size", "mix_source_size", "mix_target", "mix_epochs", "mix_words")


def documents_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the documents table's sources takes."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_epochs") * F.col("mix_size") + F.col("mix_words")).alias("taken"))
