"""Source divergence, hard negatives and repeated passages against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from revcast.llm.hard_negatives import hard_negatives
from revcast.llm.repeated_passages import without_repeats
from revcast.llm.source_divergence import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain_divergence(rows, min_documents, top):
    rows = [tuple(v or "" for v in r) for r in rows]
    terms = [Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t.translate(LOWER))) for _, _, t in rows]
    in_documents, counts, out = Counter(), defaultdict(Counter), []
    for (lang, source, _), found in zip(rows, terms):
        in_documents.update((lang, t) for t in found)
        counts[lang, source] += found
        counts[lang, None] += found
    for lang in {r[0] for r in rows}:
        kept = [t for (own, t), n in in_documents.items() if own == lang and n >= min_documents]
        share = {}
        for (own, source), c in counts.items():
            if own == lang:
                total = sum(c[t] for t in kept)
                share[source] = {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source in share.keys() - {None}:
            p, q = share[source], share[None]
            pairs = [(sum(abs(p[t] - other[t]) for t in kept), s) for s, other in share.items() if s not in (None, source)]
            more = [(p[t] - q[t], t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", more, top)):
                best = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(best, 1)]
    return sorted(out)


def test_divergence_equals_a_plain_count(spark):
    r = random.Random(8)
    words = ["Apple", "apple,", "pear-Tree", "(pear)", "42", "É é", "é", "日本", "a1b2a", "--", "plum"]
    rows = [(r.choice(["en", "de", None]), r.choice(["x", "y", "z", None]), " \n".join(r.choices(words, k=r.randint(1, 9)))) for _ in range(150)]
    rows += [("en", "x", None), ("en", "only", ""), ("fr", "a", "rare"), ("fr", "b", None), ("", "x", "apple " * 3000), *rows[:9]]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "lang string, source string, text string, term string, p int")
    found = source_divergence(docs, min_documents=20, top_terms=3)
    assert sorted(map(tuple, found.collect())) == _plain_divergence(rows, 20, 3)
    assert source_divergence(docs.limit(0)).collect() == []


def test_hard_negatives_equal_a_full_comparison(spark):
    r = random.Random(4)
    rows = [(i, r.randint(0, 2), [float(r.choice([-3, -1, 0, 1, 2, 2])) for _ in range(5)]) for i in range(260)]
    rows += [(300, 1, [0.0] * 5), (310, 0, [9.0] * 5), rows[7], rows[20]]
    odd = [(400, None, [1.0] * 5), (410, 1, None), (420, 1, [float("inf")] * 5), (430, 1, [None] * 5), (None, 1, [1.0] * 5), (440, 1, [1.0, 2.0]), (450, 1, [])]
    table = spark.createDataFrame([(*row, 0, 0) for row in rows + odd], "vec_id bigint, label int, embedding array<double>, v int, score int")
    scaled = [(i, label, [int(4 * x) for x in v]) for i, label, v in rows]
    expected = []
    for anchor, label, a in {(i, b, tuple(v)) for i, b, v in scaled if i % 10 == 0}:
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i, b) for i, b, v in scaled if i != anchor)
        for p, positive in [(-s, i) for s, i, b in scores if b == label][:4]:
            fits = [(-s, i) for s, i, b in scores if b != label and 50 * p <= -100 * s <= 95 * p][:3]
            expected += [(anchor, positive, n, i, p, s) for n, (s, i) in enumerate(fits, 1)]
    found = hard_negatives(table, "vec_id % 10 = 0", positives=4, scale=4, n_references=3, block_anchors=9)
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives(table.limit(0), "true").collect() == []


def _plain_spans(texts, span):
    starts = Counter(t[i : i + span] for t in texts for i in range(len(t) - span + 1))
    out = []
    for t in texts:
        covered = bytearray(len(t))
        for i in range(len(t) - span + 1):
            if starts[t[i : i + span]] > 1:
                covered[i : i + span] = b"\1" * span
        out.append(([m.span() for m in re.finditer(b"\1+", covered)], bytes(b for b, c in zip(t, covered) if not c)))
    return out


def test_repeats_equal_a_full_comparison(spark):
    r = random.Random(2)
    letters = lambda n: "".join(r.choices("abcdefgé ", k=n))
    passage = letters(300)
    texts = [letters(r.randint(0, 400)) for _ in range(30)]
    for length in (59, 60, 61, 90, 119, 120, 150, 299):  # parts of one passage in many surroundings
        for _ in range(4):
            at = r.randint(0, 300 - length)
            texts.append(letters(r.randint(0, 90)) + passage[at : at + length] + letters(r.randint(0, 90)))
    for _ in range(12):  # near copies
        copy = list(passage)
        copy[r.randrange(300)] = "#"
        texts.append("".join(copy))
    texts += [passage, passage, "x" * 500, "xy" * 100, "yx" * 40, "日本" * 30, "", "short", passage[:60] * 3]
    rows = [(i, t, 1, 1) for i, t in enumerate(texts)] + [(900, None, 1, 1), (None, texts[0], 1, 1), (5, texts[5], 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, own int, start int")
    found = without_repeats(docs, span=60)
    expected = _plain_spans([(t or "").encode() for _, t, *_ in rows], 60)
    assert sorted(((r["id"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in found.collect()), key=str) == sorted(
        ((i, *e) for (i, *_), e in zip(rows, expected)), key=str)
    assert without_repeats(docs.limit(0)).collect() == []
