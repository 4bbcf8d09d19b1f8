"""Classifiers by held-out accuracy, archives by a round trip, search by brute force."""

from __future__ import annotations

import math
import random

from revcast.llm.compression_quality import quality_scores
from revcast.llm.page_text import main_texts
from revcast.llm.toxicity import Lexicon, toxicity_scores
from revcast.llm.vector_search import top_k
from revcast.llm.warc import base32_sha1, read_archives, write_archives

# Pages made up for the test: one template with a menu, a constant note and reader comments.
PAGE = """<html><head><title>t</title></head><body><div class="menu"><a href="/">Home</a></div>
<div class="body"><h1>Story {0}</h1><p>Text &lt;{0}&gt;&nbsp; a<b>b</b><br>c<p>More {0}</div>
<div class="small">All rights reserved</div><div id="comments"><p>Nice {0}</p></div></body></html>"""


def _labelled(spark, texts):
    docs = spark.createDataFrame(list(enumerate(t for t, _ in texts)), "doc_id bigint, text string")
    return docs, [(i, label) for i, (_, label) in enumerate(texts)]


def test_toxic_words_are_learned_and_found_in_disguise(spark):
    r = random.Random(1)
    words = ["".join(r.choices("abcdefgh", k=6)) for _ in range(200)]
    texts = []
    for i in range(400):
        own = r.choices(words, k=30)
        if i % 4 == 0:
            own[r.randrange(30)] = r.choice(["zorkel", "Zorkels", "z0rkel", "zоrkeling"])  # the last has a Cyrillic o
        texts.append((" ".join(own), int(i % 4 == 0)))
    docs, labels = _labelled(spark, texts + [(None, 0), ("", 0)])
    scored = toxicity_scores(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    held = [r["predicted"] == dict(labels)[r["doc_id"]] for r in scored if r["held_out"]]
    assert len(scored) == 402 and sum(held) / len(held) > 0.95


def test_exception_phrases_cancel_their_terms():
    lexicon = Lexicon({"trash": 2.0}, exceptions=("trash can",))
    assert lexicon.total("a trash can and trash") == 2.0 and lexicon.total("the trash can") == 0.0


def test_harmless_phrases_are_learned(spark):
    # Made-up texts: "zorkel" marks toxic ones, but "zorkel soup" is a dish.
    r = random.Random(3)
    words = ["".join(r.choices("abcdefgh", k=6)) for _ in range(200)]
    texts = []
    for i in range(1200):
        mark = {0: "zorkel", 1: "zorkel,  soup", 12: "zorkel", 13: "Z0rkel soup"}.get(i % 24, "")
        texts.append((" ".join([*r.choices(words, k=15), mark, *r.choices(words, k=15)]), int(i % 12 == 0)))
    docs, labels = _labelled(spark, texts)
    scored = toxicity_scores(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    held = [r["predicted"] == dict(labels)[r["doc_id"]] for r in scored if r["held_out"]]
    assert sum(held) / len(held) > 0.95


def test_compression_tells_noise_from_prose(spark):
    r = random.Random(1)
    words = ["".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(300)]
    texts = []
    for i in range(400):
        mark = r.choice(["!! ", "*** ", " | "]) if i % 4 == 0 else " "
        texts.append((mark.join(r.choices(words, k=r.randint(20, 200))), int(i % 4 > 0)))
    docs, labels = _labelled(spark, texts + [(None, 1)])
    scored = quality_scores(docs, spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()
    held = [r["predicted"] == dict(labels)[r["doc_id"]] for r in scored if r["held_out"]]
    assert len(scored) == 401 and sum(held) / len(held) > 0.95


def test_scores_without_labels_let_documents_pass(spark):
    docs = spark.createDataFrame([(1, "a b c"), (None, None)], "doc_id bigint, text string")
    assert {r["predicted"] for r in toxicity_scores(docs, spark.createDataFrame([], "doc_id bigint, toxic int")).collect()} == {0}
    assert {r["predicted"] for r in quality_scores(docs, spark.createDataFrame([], "doc_id bigint, quality int")).collect()} == {1}


def test_page_text_leaves_the_template_out(spark):
    pages = [(i, f"http://host.test/{i}", PAGE.format(i)) for i in range(8)] + [(8, None, None), (9, "no url", "")]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"Story {i}\nText <{i}> ab c\nMore {i}" for i in range(8)} | {8: "", 9: ""}


def _texts(spark, *bodies):
    """Main text of each page, in order; every list of bodies is a host of its own."""
    pages = [(f"http://host{h}.test/{i}", b) for h, host in enumerate(bodies) for i, b in enumerate(host)]
    table = spark.createDataFrame([(n, *p) for n, p in enumerate(pages)], "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_texts(table).collect()}
    return [found[n] for n in range(len(pages))]


def test_copies_of_an_article_do_not_make_it_template(spark):
    # Pages made up for the test: one article under changing adverts, and two others.
    stories = ["The same long story, told again and again. " * 3] * 40 + ["Another story of some length. " * 3, "A third one. " * 9]
    marked = [f"<div class=x>Buy {i}</div><article><h2>News</h2><p>{s}</article>" for i, s in enumerate(stories)]
    plain = [f"<div class=ad>Buy {i}</div><div class=text><p>{s}</div><footer>{i}</footer>" for i, s in enumerate(stories)]
    assert _texts(spark, marked, plain) == [f"News\n{s.strip()}" for s in stories] + [s.strip() for s in stories]


def test_linked_text_of_articles_stays_and_menus_go(spark):
    # Pages made up for the test: a menu for each half of the site, and paragraphs that are mostly links.
    menu = "<div class=x><ul><li><a href=/>Part {}</a></ul></div>"
    pages = [menu.format(i % 2) + f"<div class=text><p><a href=/{i}>Linked source {i}</a><p>Told {i}</div>" for i in range(12)]
    marked = ["<article><p>Text<ul><li><a href=/>Source</a></ul></article>"] * 2
    assert _texts(spark, pages, marked) == [f"Linked source {i}\nTold {i}" for i in range(12)] + ["Text\nSource"] * 2


def test_articles_in_comments_and_asides_mark_nothing(spark):
    # Pages made up for the test.
    text = "<div class=entry-content><p>Story</div>"
    bodies = [f"{text}<div id=comments><article><p>Nice</article></div>", f"{text}<aside><article>Teaser</article></aside>",
              f"<main></main>{text}", f"{text}<main><p>Marked</main>"]
    assert _texts(spark, *([b] for b in bodies)) == ["Story", "Story", "Story", "Marked"]


def test_names_of_topics_and_of_article_containers_are_no_hints(spark):
    # Pages made up for the test.
    topic = ['<div class="post category-social tag-search"><p>Story</div><div class="site-footer">Imprint</div>']
    social = [f"<div class='social'><p>A story about {i} of some length</div><div id=comments>Nice {i}</div>" for i in range(6)]
    assert _texts(spark, topic, social) == ["Story"] + [f"A story about {i} of some length" for i in range(6)]


def test_deeply_nested_pages_have_a_text(spark):
    # A page made up for the test.
    assert _texts(spark, ["<div>Line" * 3000]) == ["\n".join(["Line"] * 3000)]


def test_archives_return_every_page(spark, tmp_path):
    pages = [(1, "http://a/ 1\n", "same"), (2, None, "same"), (3, "http://a/3", None), (4, "http://a/4", ""), (5, "u", "é" * 5000), (5, "u", "é" * 5000)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")

    def written(name):
        manifest = write_archives(table, f"file://{tmp_path}/{name}", roll_bytes=200)
        rows = read_archives(manifest, f"file://{tmp_path}/{name}").collect()
        return sorted(map(str, manifest.collect())), sorted((tuple(r)[:5] for r in rows), key=str)

    files, rows = written("one")
    first = {"same": 1, "": 3}
    expected = []
    for page, _, html in pages:
        data, response = (html or "").encode(), first.get(html or "", page)
        expected.append((page, len(data), base32_sha1(data), "response" if response == page else "revisit", None if response == page else response))
    assert rows == sorted(expected, key=str)
    assert written("two") == (files, rows)  # byte for byte the same files


def test_top_k_equals_a_full_comparison(spark):
    r = random.Random(3)
    vectors = [(i, [float(r.choice([-2, -1, 0, 1])) for _ in range(6)]) for i in range(120)]
    vectors += [(200, None), (201, [1.0, None] * 3), (202, [float("nan")] * 6), (203, [1.0, 2.0])]
    found = top_k(spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>"), "vec_id % 10 = 0", k=5, block_queries=5).collect()
    expected = []
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors[:120]]
    for q, a in usable[::10]:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_articles_survive_loose_markup(spark):
    # Pages made up for the test, each the only one of its host.
    bodies = ["<html><head><title>T</title><meta charset=utf-8><body><article><p>Story</article>",  # no </head>
              "<article><p>One<svg width='1' /><p>Two<svg><title>x</title></svg><p>Three<svg><p>Four</article>",
              "<body><form id=aspnetForm><div class=menu>Home</div><div><p>Story</div></form>",
              "<body><form><nav>Home</nav><div>Story</div></form><script>x</script>",
              "<article class='recipe cookies'><p>Mix</article><div class=cookies>Accept</div><form><p>Mail</form>"]
    assert _texts(spark, *([b] for b in bodies)) == ["Story", "One\nTwo\nThree\nFour", "Story", "Story", "Mix"]


def test_numbered_elements_align(spark):
    # Pages made up for the test: no mark but a number of its own on every page.
    pages = [f"<div id=post-{i * 7} class='post-{i * 7} big'><div><p>A story about {i} of some length</div><div class=x>All rights reserved</div></div>" for i in range(8)]
    assert _texts(spark, pages) == [f"A story about {i} of some length" for i in range(8)]


def test_reruns_write_the_same_archives(spark, tmp_path):
    pages = spark.range(20_000).selectExpr("id * 7 % 20011 as page_id", "concat('http://h/', id) as url", "repeat(cast(id % 9000 as string), 9) as html")

    def files(name):
        return sorted(map(tuple, write_archives(pages, f"file://{tmp_path}/{name}", roll_bytes=40_000).collect()))

    first = files("one")
    assert len(first) > 8 and files("two") == first
