"""Toxicity by a weighted lexicon, learned from labelled texts and matched with Aho-Corasick.

Texts are folded first: case, look-alike letters of other scripts, digits and signs that stand in
for letters, and invisible characters no longer hide a word. The lexicon holds word beginnings that
mark toxic documents, so it covers inflected forms. Exception phrases are learned too: pairs of words
that hold a term but are at home in harmless texts. A document's hits are summed, less those inside
exception phrases, and set against its length; a logistic scale turns both into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.calibration import calibrate, labelled_sample, remainder, score_texts

#: Letters of other scripts that look like Latin ones, and the letters they stand for.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁԛԝαβεικνορτυχγ", "abekmhopctyxijsdqwabeikvoptuxy"))
#: Digits and signs that stand in for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

STEM_LENGTHS = range(3, 9)


class _Folding(dict):
    """Code point to folded character, worked out when first met; anything but letters is a space."""

    def __missing__(self, point: int) -> str:
        char = chr(point)
        low = char.lower()
        if char in INVISIBLE:
            found = ""
        elif char in SUBSTITUTES:
            found = SUBSTITUTES[char]
        elif low in HOMOGLYPHS:
            found = HOMOGLYPHS[low]
        else:
            found = low[0] if char.isalpha() else " "
        self[point] = found
        return found


_FOLDING = _Folding()


def fold(text: str) -> str:
    return text.translate(_FOLDING)


class Lexicon:
    """Weighted word beginnings and exception phrases in one automaton."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = ()):
        self.weights, self.exceptions, self._automaton = weights, exceptions, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def total(self, folded: str) -> float:
        """The weights of all hits in a folded text, without those inside exception phrases."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                self._automaton.add_word(" " + stem, (len(stem) + 1, weight))
            for phrase in self.exceptions:
                phrase = " " + fold(phrase) + " "
                self._automaton.add_word(phrase, (len(phrase), None))
            self._automaton.make_automaton()
        if not self.weights:
            return 0.0
        hits: list[tuple[int, float]] = []
        for end, (size, weight) in self._automaton.iter(f" {' '.join(folded.split())} "):
            start = end - size + 1
            if weight is None:
                while hits and hits[-1][0] >= start:
                    hits.pop()
            else:
                hits.append((start, weight))
        return math.fsum(w for _, w in hits)

    def __call__(self, text: str) -> list[float]:
        """Features of a text: 1, the hits' weight, and that weight per about 50 words."""
        total = self.total(fold(text))
        return [1.0, math.log1p(total), math.log1p(total / (1 + len(text) / 350))]


def _stems(word: str) -> Iterator[str]:
    return (word[:n] for n in STEM_LENGTHS if len(word) >= n)


def stems_of(folded: str) -> set[str]:
    return {stem for word in set(folded.split()) for stem in _stems(word)}


def phrases_of(folded: str, terms: frozenset[str]) -> set[str]:
    """Every two neighbouring words of which at least one begins with a term."""
    words = folded.split()
    hit = [not terms.isdisjoint(_stems(w)) for w in words]
    return {f"{a} {b}" for a, b, x, y in zip(words, words[1:], hit, hit[1:]) if x or y}


def document_counts(sample: DataFrame, parts: Callable[[str], set[str]]) -> DataFrame:
    """Per part that ``parts`` finds in folded texts: toxic and other documents of either half that hold it."""
    names = ["other0", "toxic0", "other1", "toxic1"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in names]
        for batch in batches:
            for text, label, half in zip(*(batch.column(c).to_pylist() for c in ("text", "label", "half"))):
                counts[2 * half + label].update(parts(fold(text)))
        found = list(set().union(*counts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), *(pa.array([c[s] for s in found], pa.int64()) for c in counts)], names=["part", *names])

    counted = sample.where("label in (0, 1)").mapInArrow(run, "part string, " + ", ".join(f"{n} bigint" for n in names))
    return counted.groupBy("part").agg(*(F.sum(n).alias(n) for n in names))


def log_odds(hits: int, misses: int, toxic: int, other: int) -> float:
    """How much likelier a toxic document holds a part than another one, as a logarithm."""
    return math.log((hits + 0.5) / (toxic + 1)) - math.log((misses + 0.5) / (other + 1))


def choose_stems(
    counts: list[tuple[str, int, int]], toxic: int, other: int, min_docs: int, min_weight: float, min_evidence: float
) -> dict[str, float]:
    """Stems in at least ``min_docs`` toxic documents whose log odds reach ``min_weight`` and whose
    likelihood ratio against chance reaches ``min_evidence``. A longer stem must clearly beat the
    ones it starts with."""
    found: dict[str, float] = {}
    everything = toxic + other
    for stem, hits, misses in sorted(counts, key=lambda c: (len(c[0]), c[0])):
        if hits < min_docs:
            continue
        weight = log_odds(hits, misses, toxic, other)
        held = hits + misses
        cells = ((hits, held * toxic), (misses, held * other),
                 (toxic - hits, (everything - held) * toxic), (other - misses, (everything - held) * other))
        evidence = 2 * sum(n * math.log(n * everything / e) for n, e in cells if n > 0)
        shorter = max((found.get(stem[:n], 0.0) for n in STEM_LENGTHS if n < len(stem)), default=0.0)
        if weight >= min_weight and evidence >= min_evidence and weight > shorter + (0.5 if shorter else 0):
            found[stem] = weight
    return found


def choose_exceptions(counts: list[tuple[str, int, int]], toxic: int, other: int, min_docs: int) -> tuple[str, ...]:
    """Phrases in at least ``min_docs`` other documents that toxic ones are no likelier to hold."""
    return tuple(sorted(p for p, hits, misses in counts if misses >= min_docs and log_odds(hits, misses, toxic, other) <= 0))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 5,
    held_out_fold: int = 0,
    threshold: float = 0.5,
    max_train_docs: int = 10_000,
    min_docs: int = 3,
    min_weight: float = 1.5,
    min_evidence: float = 10.0,
    exceptions: tuple[str, ...] = (),
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """held_out, score and predicted for every document (doc_id, text), after its columns ``keep``.

    ``labels`` (doc_id, toxic) are learned from only outside the held-out fold of ids, and from
    about ``max_train_docs`` documents at most. ``exceptions`` are harmless phrases to know beside the
    learned ones. Null and empty texts have no hits and get the lowest score. Repeated rows score
    alike. Without labels of both kinds every document gets the labels' share, and without any label
    it passes. Extra columns are ignored, and an empty table gives an empty result.
    """
    fold_of = remainder("doc_id", folds)
    sample = labelled_sample(docs, labels, "toxic", fold_of != held_out_fold, max_train_docs)
    sizes = {(r["half"], r["label"]): r["count"] for r in sample.groupBy("half", "label").count().collect()}

    def counts(rows: list, halves: tuple[int, ...]) -> tuple[list[tuple[str, int, int]], int, int]:
        toxic, other = (sum(sizes.get((h, label), 0) for h in halves) for label in (1, 0))
        return [(r["part"], sum(r[f"toxic{h}"] for h in halves), sum(r[f"other{h}"] for h in halves)) for r in rows], toxic, other

    # The sample bounds both collections; parts of too few documents to qualify stay behind.
    stems = document_counts(sample, stems_of).where(F.col("toxic0") + F.col("toxic1") >= min_docs).collect()
    taught = ((1,), (0,), (0, 1))
    terms = [choose_stems(*counts(stems, halves), min_docs, min_weight, min_evidence) for halves in taught]
    known = frozenset().union(*terms)
    phrases = document_counts(sample, lambda folded: phrases_of(folded, known)).where(
        F.col("other0") + F.col("other1") >= min_docs).collect()
    one, two, both = (
        Lexicon(found, exceptions + choose_exceptions(*counts(phrases, halves), min_docs)) for found, halves in zip(terms, taught))
    weights = calibrate(sample, [one, two], prior=0.01)
    return score_texts(docs, both, weights, fold_of == held_out_fold, threshold, keep)


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return toxicity_scores(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
