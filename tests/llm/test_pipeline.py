"""The pipeline's stages, each on its own input, with columns named like those the stages add."""

from __future__ import annotations

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Documents made up for the test: prose, toxic prose with one telling word, and junk.
    r, folder = random.Random(6), str(tmp_path_factory.mktemp("tables"))
    words = ["".join(r.choices("abcdefghijklmnop", k=r.randint(2, 8))) for _ in range(300)]
    prose = lambda: " ".join(r.choices(words, k=60))
    rows = [(i, prose() + (" zorkel you zorkel" if i % 5 == 0 else "") if i % 4 else "#$% 0 " * r.randint(40, 70), int(i % 5 == 0 and i % 4 > 0), int(i % 4 > 0)) for i in range(500)]
    rows += [(1000, rows[1][1], 0, 1), (1001, rows[1][1] + " end", 0, 1), (1002, None, 0, 0), (1003, "", 0, 0)]
    clash = "score double, held_out boolean, predicted int, _size int, mix_size int, _extra0 string"
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), 0.5, True, 7, 8, 9, "own") for i, t, *_ in rows],
                                 f"doc_id bigint, text string, lang string, source string, n_chars bigint, {clash}")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q, t) for i, _, t, q in rows[:500]], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs, folder, {i: (t, q) for i, _, t, q in rows}


def test_scoring_stages_drop_what_they_reject(spark, tables):
    docs, folder, truth = tables
    for stage, place, bad in ((pipeline.drop_toxic, 0, 1), (pipeline.drop_poor, 1, 0)):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        found = {r["doc_id"]: r for r in kept.collect()}
        wrong = sum((i in found) == (truth[i][place] == bad) for i in range(500))
        assert wrong < 15 and all((r["score"], r["mix_size"], r["_extra0"]) == (0.5, 9, "own") for r in found.values())


def test_one_of_each_group_of_copies_stays(spark, tables):
    docs, folder, _ = tables
    kept = pipeline.drop_near_duplicates(spark, docs.where("doc_id in (1, 2, 1000, 1001, 1002, 1003)"), folder)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 1002, 1003]


def test_mix_repeats_and_cuts_whole_rows(spark, tables):
    docs, folder, _ = tables
    mixed = pipeline.mix(spark, docs, folder)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert all(r["n_chars"] == len(r["text"]) and r["_size"] == 8 and r["mix_size"] == 9 for r in rows)
    words = {s: sum(len(r["text"].split()) for r in rows if r["source"] == s) for s in ("s0", "s1", "s2")}
    assert words["s0"] > words["s1"] > words["s2"] > 0
