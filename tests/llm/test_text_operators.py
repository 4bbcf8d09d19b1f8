"""Text operators against brute-force versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revcast.llm.components import connected_components
from revcast.llm.near_duplicates import MinHashSettings, near_duplicates
from revcast.llm.pretokens import SPLIT_PATTERN, PreTokens
from revcast.llm.quality_rules import MEASURES, apply_host_rules
from revcast.llm.section_tokens import section_tokens
from revcast.llm.source_mixing import key_range, mix_sources, mixed_rows, with_size_and_key
from revcast.llm.token_ids import RANK_FILE, Encoder, read_ranks, token_digests, token_ids

DOCS = "doc_id bigint, text string, source string, host string, target string"


def _docs(spark, texts, source=lambda i: f"s{i % 3}"):
    return spark.createDataFrame([(i, t, source(i), "clash", "clash") for i, t in enumerate(texts)], DOCS)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def odd_texts():
    r = random.Random(5)
    vocabulary = ["ab", "Cd", "é", "日本", "x'll", "#*", "1²", "end."]
    texts = [" ".join(r.choices(vocabulary, k=r.randint(1, 40))) for _ in range(40)]
    line = "one two three four five six"
    return [None, "", " \n\t", "a", "a", f"{line}\n{line}\n\n \n{line} ", "word " * 5000, *texts, *texts[:3]]


def test_measures_equal_a_plain_count(spark, odd_texts):
    def plain(text):
        text, words = text or "", _words(text)
        seen, repeated = set(), 0
        for line in text.split("\n"):
            if _words(line):
                repeated += line in seen
                seen.add(line)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered))

    found = {r["doc_id"]: tuple(r[m] for m in MEASURES) for r in apply_host_rules(_docs(spark, odd_texts)).collect()}
    assert found == {i: plain(t) for i, t in enumerate(odd_texts)}


def test_a_host_of_failures_loses_its_other_documents(spark):
    good = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(60)]
    texts = [t if i % 3 else ("short" if i < 57 else t) for i, t in enumerate(good)]
    kept = {r["doc_id"]: r["kept"] for r in apply_host_rules(_docs(spark, texts)).collect()}
    assert kept == {i: i % 3 != 0 for i in range(60)}


def test_components_equal_all_pairs(spark):
    r = random.Random(2)
    base = [f"w{k}" for k in range(60)]
    texts = [None, "", "a b", "A  b", "a b c"]
    for _ in range(60):  # a chain of small edits: neighbours are linked, distant copies are not
        base[r.randrange(60)] = f"v{r.random()}"
        texts += [" ".join(base)]
    texts += texts[-2:]
    sets = []
    for text in texts:
        w = [x.lower() for x in _words(text)]
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    # Slices this small make every large block meet in several tasks.
    settings = MinHashSettings(shingle_words=3, threshold_percent=85, slice_shingles=4000)
    found = {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in near_duplicates(_docs(spark, texts), settings).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_components_with_hubs_and_chains(spark):
    r = random.Random(4)
    links = [(1000, i) for i in range(1001, 3000)] + [(i, i + 1) for i in range(40)] + [(7, 7), (5000, 5000), (3, None)]
    links += [(r.randrange(6000, 9000), r.randrange(6000, 9000)) for _ in range(1200)] + [(2500, 6001)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if b is not None:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(found) == len(parent) and all(x["component"] == root(x["id"]) for x in found)


def test_character_classes_are_those_of_tiktoken():
    import pyarrow as pa
    import tiktoken

    # New letters, digits and signs that Python's own tables may not know yet.
    text = "".join(f"a{chr(p)}1{chr(p)} " for p in [*range(0x1C80, 0x1C90), *range(0x10D40, 0x10D90), *range(0x1CC00, 0x1CD00), *range(0x2EBF0, 0x2EC00)])
    ranks = {bytes([b]): b for b in range(256)}
    found = PreTokens(pa.array([text]))
    words = [found.word(k) for k in range(len(found.starts))]
    assert "".join(words) == text
    # With every pre-token known as a whole, tiktoken's ids tell its own split.
    ranks |= {w.encode(): 256 + i for i, w in enumerate(dict.fromkeys(w for w in words if len(w.encode()) > 1))}
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert [whole.decode([i]) for i in whole.encode_ordinary(text)] == words


def test_pre_tokens_equal_the_pattern():
    import pyarrow as pa
    import regex

    r, pieces = random.Random(4), ["'", "'s", "'ll", "s", "é", " ", "  ", "\n", "\t", "1", "½", "!", "\xa0", "\x1c", "日", "́"]
    texts = [None, "", *("".join(r.choices(pieces, k=r.randint(1, 12))) for _ in range(3000))]
    found, pattern = PreTokens(pa.array(texts)), regex.compile(SPLIT_PATTERN)
    for i, text in enumerate(texts):
        assert [found.word(k) for k in range(found.before[i], found.before[i + 1])] == pattern.findall(text or "")


@pytest.mark.parametrize("frequent", [0, 5, 1000])
def test_token_ids_equal_direct_encoding(spark, odd_texts, frequent):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoding = Encoder(read_ranks(path)).encoding
    docs = _docs(spark, odd_texts).withColumn("doc_id", F.when(F.col("doc_id") % 7 > 0, F.col("doc_id")))
    found = token_digests(*token_ids(docs, path, frequent=frequent)).drop("ids").collect()
    at_once, _ = token_ids(docs, path, frequent=frequent, digests=True)
    assert sorted(map(str, at_once.drop("ids").collect())) == sorted(map(str, found))
    expected = []
    for i, text in enumerate(odd_texts):
        ids = encoding.encode_ordinary(text or "")
        expected.append((i if i % 7 else None, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_section_tokens_add_up(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoding = Encoder(read_ranks(path)).encoding
    for rule in ("largest", "first", "last"):
        sums = section_tokens(_docs(spark, odd_texts), path, rule=rule).groupBy("doc_id").agg(
            F.sum("n_tokens"), F.sum("n_chars")).collect()
        assert {r[0]: (r[1], r[2]) for r in sums} == {
            i: (len(encoding.encode_ordinary(t or "")), len(t or "")) for i, t in enumerate(odd_texts)}


def test_mix_meets_its_targets_and_cuts_only_the_last_document(spark, odd_texts):
    docs = _docs(spark, odd_texts, source=lambda i: [None, "a", "b", "b", "b"][i % 5])
    mixed = mix_sources(docs, range_rows=4)
    rows = mixed.collect()
    taken, target = Counter(), {}
    for r in rows:
        words = r["mix_epochs"] * r["mix_size"] + r["mix_words"]
        assert r["mix_size"] == len(_words(r["text"])) and 0 <= words <= 3 * r["mix_size"]
        taken[r["source"]] += words
        target[r["source"]] = r["mix_target"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(len(_words(r["text"])) for r in mixed_rows(mixed).collect()) == sum(taken.values())


def test_mix_cuts_one_document_of_the_lowest_quality(spark):
    docs = _docs(spark, [f"#### #### #### #### #{i}" for i in range(400)], source=lambda i: "ab"[i % 2])
    rows = [r for r in mix_sources(docs, weights=(95, 105), range_rows=20).collect() if r["source"] == "a"]
    assert sum(r["mix_words"] for r in rows) == 950 and sum(0 < r["mix_words"] < r["mix_size"] for r in rows) <= 1


def test_key_ranges_hold_about_equal_numbers(spark):
    keyed = with_size_and_key(_docs(spark, [f"#### {i}" for i in range(2000)]), "doc_id", "text", 17)
    profile = F.array(F.struct(F.lit(0.05).alias("weight"), F.lit(2000).alias("n")))
    sizes = [r["count"] for r in keyed.groupBy(key_range(F.col("_key"), profile, 200)).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 300


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    for result in (apply_host_rules(none), near_duplicates(none), token_ids(none, path)[0], section_tokens(none, path), mix_sources(none)):
        assert result.count() == 0
