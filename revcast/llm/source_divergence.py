"""How far the wording of each source departs from its language and from the other sources.

Texts are cut at white space into chunks and factorized: slices of some megabytes of text keep one
dictionary of their chunks, and per source the numbers of the chunks in every document. Every
distinct chunk of the whole table, without outer punctuation, is then cut into terms once. Terms that
may be frequent enough are joined back to the slices' dictionaries, and each slice counts occurrences
and documents, so that a document that holds a term in several chunks ("word", "word-play") counts once.

Term frequencies are compared as whole numbers of billionths, so results never depend on the order
of a sum.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.llm.storage import stored
from revcast.llm.textarrays import BYTE_VALUES, SpanHashes, Texts, chunks

#: A term is a run of ASCII letters and characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text that share a dictionary: bounds the memory of a task.
SLICE_BYTES = 32_000_000
#: Rows with ``entries`` hold the chunks of a source's documents, rows with ``chunk`` the dictionary.
_FACTORS = "slice int, lang string, source string, entries binary, place bigint, chunk string, documents int"
_COUNTS = "lang string, source string, term string, occurrences bigint, documents bigint"
#: Slices that are counted together: fewer rows to add up afterwards.
SLICES_TOGETHER = 4
SLICES_IN_PARTITION = 1 << 10
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = (np.arange(256) >= 128) | ((_LOWER >= 97) & (_LOWER <= 122))
GROUP = ["lang", "source"]


def _packed(chunk: np.ndarray, doc: np.ndarray, count: np.ndarray) -> bytes:
    """Entries in order of chunk and document, as 32-bit numbers whose like bytes are compressed together."""
    numbers = np.concatenate([np.diff(chunk, prepend=0), doc, count]).astype("<i4")
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(entries: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numbers = np.frombuffer(zlib.decompress(entries), np.uint8).reshape(4, -1).T.copy()
    step, doc, count = numbers.view("<i4").reshape(3, -1)
    return np.cumsum(step), doc, count


class _Slice:
    """The words of some megabytes of text, gathered block by block."""

    def __init__(self, number: int):
        self.number, self.size, self.rows, self.parts = number, 0, 0, []
        self.groups: dict[tuple[str, str], list[int]] = {}  # the rows of each source

    def add(self, block: pa.RecordBatch) -> None:
        texts = Texts(block.column("text"))
        starts, ends, before = texts.words()
        doc = np.repeat(np.arange(self.rows, self.rows + len(texts), dtype=np.int32), np.diff(before))
        for row, group in enumerate(zip(block.column("lang").to_pylist(), block.column("source").to_pylist()), self.rows):
            self.groups.setdefault(group, []).append(row)
        data = _LOWER[texts.data]
        letters = np.append(np.flatnonzero(_IN_TERM[data]), len(data))
        starts, last = letters[np.searchsorted(letters, starts)], letters[np.searchsorted(letters, ends) - 1]
        some = starts < ends  # the rest have no term
        doc, starts, ends = doc[some], starts[some], last[some] + 1
        hashes = SpanHashes(BYTE_VALUES[data]).of(starts, ends)
        self.parts.append((data, hashes, doc, (starts + self.size).astype(np.int32), (ends - starts).astype(np.int32)))
        self.size += len(data)
        self.rows += len(texts)

    def factors(self) -> Iterator[pa.RecordBatch]:
        data, hashes, doc, starts, lengths = (np.concatenate(x) for x in zip(*self.parts))
        self.parts.clear()
        _, first, chunk = np.unique(hashes, return_index=True, return_inverse=True)
        held = np.zeros(len(first), dtype=np.int64)
        begins = np.searchsorted(doc, np.arange(self.rows + 1))
        for (lang, source), rows in self.groups.items():
            words = np.concatenate([chunk[begins[r] : begins[r + 1]] for r in rows])
            numbered = np.repeat(np.arange(len(rows)), [begins[r + 1] - begins[r] for r in rows])
            entry, count = np.unique(words << 32 | numbered, return_counts=True)
            numbers = entry >> 32
            held += np.bincount(numbers, minlength=len(held))
            yield self._rows(1, lang=pa.array([lang]), source=pa.array([source]),
                             entries=pa.array([_packed(numbers, entry & 0xFFFFFFFF, count)], pa.binary()))
        for at in range(0, len(first), 50_000):
            part = first[at : at + 50_000]
            offsets = np.concatenate([[0], np.cumsum(lengths[part])]).astype(np.int32)
            letters = np.repeat(starts[part].astype(np.int64) - offsets[:-1], lengths[part]) + np.arange(offsets[-1])
            words = pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(data[letters]))
            yield self._rows(len(part), place=pa.array((self.number << 32) + np.arange(at, at + len(part))), chunk=words,
                             documents=pa.array(held[at : at + 50_000].astype(np.int32)))

    def _rows(self, n: int, **columns: pa.Array) -> pa.RecordBatch:
        kinds = {"lang": pa.string(), "source": pa.string(), "entries": pa.binary(), "place": pa.int64(), "chunk": pa.string(), "documents": pa.int32()}
        rest = [columns[c] if c in columns else pa.nulls(n, kind) for c, kind in kinds.items()]
        return pa.RecordBatch.from_arrays([pa.array(np.full(n, self.number, dtype=np.int32)), *rest], names=["slice", *kinds])


def _factorized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() * SLICES_IN_PARTITION
    held = _Slice(first)
    for batch in batches:
        for block in chunks(iter([batch]), "text"):
            held.add(block)
            if held.size >= SLICE_BYTES:
                yield from held.factors()
                held = _Slice(held.number + 1)
                if held.number >= first + SLICES_IN_PARTITION:
                    raise ValueError("a partition has over 30 GB of text: deal the documents to more")
    if held.parts:
        yield from held.factors()


def _slice_counts(entries: pa.Table, terms: pa.Table) -> pa.Table:
    """Occurrences and documents of every term in each source of a few slices."""
    found = pc.dictionary_encode(terms.column("term").combine_chunks())
    names, code, place = found.dictionary, found.indices.to_numpy().astype(np.int64), terms.column("place").to_numpy()
    order = np.argsort(place, kind="stable")
    code, place = code[order], place[order]
    groups: dict[tuple[str, str], list[dict]] = {}
    for row in entries.select(["slice", "lang", "source", "entries"]).to_pylist():
        groups.setdefault((row["lang"], row["source"]), []).append(row)
    out = []
    for (lang, source), rows in groups.items():
        occurrences, documents = np.zeros((2, len(names)), dtype=np.int64)
        for row in rows:
            number, doc, count = _unpacked(row["entries"])
            own = (row["slice"] << 32) + number
            low, high = np.searchsorted(place, own, "left"), np.searchsorted(place, own, "right")
            each = np.repeat(np.arange(len(own)), high - low)  # an entry for every term of the chunk
            term = code[np.repeat(high - np.cumsum(high - low), high - low) + np.arange(len(each))]
            occurrences += np.bincount(term, weights=count[each], minlength=len(names)).astype(np.int64)
            documents += np.bincount(np.unique(term << 32 | doc[each]) >> 32, minlength=len(names))
        seen = np.flatnonzero(documents)
        out.append(pa.table({
            "lang": pa.array([lang] * len(seen), pa.string()), "source": pa.array([source] * len(seen), pa.string()),
            "term": names.take(pa.array(seen)), "occurrences": occurrences[seen], "documents": documents[seen]}))
    kind = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("occurrences", pa.int64()), ("documents", pa.int64())])
    return pa.concat_tables(out) if out else kind.empty_table()


def frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """(lang, source, term, occurrences, in_lang) of the terms in ``min_documents`` documents of their
    language or more, over whole texts; null values read as ''."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    factors = stored(texts.mapInArrow(_factorized, _FACTORS), "chunk-factors")
    dictionary = factors.where("chunk is not null").select("place", "chunk", "documents")
    found = F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term")
    terms = dictionary.groupBy("chunk").agg(F.sum("documents").alias("most")).select("chunk", "most", found)
    # A term is in no more documents than all its chunks together.
    useful = terms.withColumn("most", F.sum("most").over(Window.partitionBy("term"))).where(F.col("most") >= min_documents)
    in_slices = dictionary.select("place", "chunk").join(useful.select("chunk", "term"), "chunk").select("place", "term")
    entries = factors.where("entries is not null").select("slice", *GROUP, "entries")

    def together(number) -> list:  # the n-th slices of some successive partitions
        return [F.floor(number / (SLICES_TOGETHER * SLICES_IN_PARTITION)).alias("partitions"), (number % SLICES_IN_PARTITION).alias("n")]

    counted = entries.groupBy(*together(F.col("slice").cast("bigint"))).cogroup(in_slices.groupBy(*together(F.shiftright("place", 32)))) \
        .applyInArrow(_slice_counts, _COUNTS)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt by term alone, so that its sources and its language are added up in the same task.
    summed = counted.repartition(parts, "lang", "term").groupBy(*GROUP, "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
    of_lang = Window.partitionBy("lang", "term")
    return summed.withColumns({"in_lang": F.sum("occurrences").over(of_lang), "documents": F.sum("documents").over(of_lang)}) \
        .where(F.col("documents") >= min_documents).drop("documents")


def _share(count: str, total: str, terms: str):
    """The smoothed share of a term in billionths, rounded down, plus one."""
    return F.expr(f"1 + (1000000000 * cast({count} + 5 as decimal(28,0))) div cast({total} + 5 * {terms} as decimal(28,0))")


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, total): differences of the shares of two sources, summed over all terms.

    ``groups`` has a row per source with ``unseen``, its share of a term it lacks. These rows go to
    all tasks; the result has a row for every two of them, so they are always few beside it.
    """
    sources: dict[str, list] = {}
    for g in groups.orderBy(*GROUP).collect():
        sources.setdefault(g["lang"], []).append((g["source"], g["unseen"] or 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        places = {lang: {s: i for i, (s, _) in enumerate(own)} for lang, own in sources.items()}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                seen = batch.filter(pa.array(langs == lang)).column("seen").to_pylist()
                unseen = np.array([p for _, p in sources[lang]], dtype=np.int64)
                for at in range(0, len(seen), 1000):
                    part = seen[at : at + 1000]
                    share = np.tile(unseen, (len(part), 1))
                    for row, entries in enumerate(part):
                        for e in entries:
                            share[row, places[lang][e["source"]]] = e["p"]
                    total = totals.setdefault(lang, np.zeros((len(unseen),) * 2, dtype=np.int64))
                    for i in range(len(unseen)):
                        total[i] += np.abs(share - share[:, [i]]).sum(axis=0)
        for lang, total in totals.items():
            names = [s for s, _ in sources[lang]]
            for i, name in enumerate(names):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(names)), pa.array([name] * len(names)), pa.array(names), pa.array(total[i])],
                    names=["lang", "source", "item", "total"])

    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("seen"))
    parts = by_term.select("lang", "seen").mapInArrow(run, "lang string, source string, item string, total bigint")
    return parts.groupBy(*GROUP, "item").agg(F.sum("total").alias("total"))


def source_divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Terms found in fewer than ``min_documents`` documents of their language are left out. Part
    'pair' ranks the other sources by the summed difference of their term shares; part 'term' ranks
    the ``top_terms`` terms that a source uses more than its language does. Ties go by name. Null
    lang, source and text read as '', repeated rows count each time, extra columns are ignored. A
    language without terms has pairs of value 0, and an empty table gives an empty result.
    """
    seen = stored(frequent_terms(docs, min_documents), "frequent-terms")
    sizes = seen.select("lang", "term", "in_lang").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("in_lang").alias("lang_total"))
    totals = seen.groupBy(*GROUP).agg(F.sum("occurrences").alias("total"))
    every = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP]).distinct()
    groups = stored(
        every.join(totals, GROUP, "left").join(sizes, "lang", "left").withColumn("total", F.coalesce("total", F.lit(0)))
        .withColumn("none", F.lit(0)).withColumn("unseen", _share("none", "total", "n_terms")).drop("none"), "source-sizes")

    shares = seen.join(groups, GROUP).select(
        *GROUP, "term", _share("occurrences", "total", "n_terms").alias("p"), _share("in_lang", "lang_total", "n_terms").alias("q"))
    more = shares.where("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select(*GROUP).join(others, "lang").where("source != item").join(_pair_sums(shares, groups), [*GROUP, "item"], "left") \
        .select(*GROUP, F.lit("pair").alias("part"), "item", F.coalesce("total", F.lit(0)).alias("value"))

    def ranked(part: DataFrame) -> DataFrame:
        return part.withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")))

    return ranked(pairs).unionByName(ranked(more).where(F.col("rank") <= top_terms))


def documents_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of the documents table."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
