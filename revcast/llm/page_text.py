"""Main text of web pages by wrapper induction over the pages of each host.

Pages of one host share a template. Each page is reduced to its tree of block elements, in which
siblings of one kind are one node. The host's most common tree serves as reference, and every
page's tree is aligned with it by simple tree matching (Yang, 1991). A node that holds the same
text on nearly all pages with different articles belongs to the template, and so does one of mostly
links that recur from page to page; a node whose text varies holds content. What elements and class names say about themselves (menus, adverts,
comments) is heeded too, unless a host's articles stand there. Where a page marks its article, nothing outside it counts, and what the host
repeats inside it stays.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.storage import stored

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # A drawing may close itself, and one that is left open ends with its own tag.
    rf"|<(?P<drawing>svg)\b{_ATTRIBUTES}(?:(?<=/)>|>(?:.*?</svg\s*>)?)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>"
    r"|<[!?][^>]*>|[^<]+|<", re.I | re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr link meta param source track".split())
ARTICLE = frozenset("article main".split())
#: Elements whose text is never part of an article.
ASIDE = frozenset("nav footer aside form button menu dialog".split())
#: Parts of a whole page: a form around one of them holds the page, not fields.
LANDMARKS = frozenset("article main nav header footer aside".split())
#: Words for parts of a page other than its article, in class, id or role.
_NEVER = r"ads?|adsense|advert[a-z]*|comments?|replies|disqus|respond"
#: Words that say the same as a rule, but are also given to what holds an article.
_SELDOM = (r"cookies?|consent|sponsor[a-z]*|promo[a-z]*|banner|side-?bar|menu|nav[a-z]*|footer|notices?|share|social|related|newsletter|"
           r"subscri[a-z]*|popup|modal|breadcrumbs?|login|search|contentinfo|complementary")
#: Words that go with them in one name, as in site-footer. Names with others, such as category-social, tell the topic.
_WITH = (r"site|main|page|top|bottom|left|right|primary|secondary|global|header|mobile|sticky|list|area|section|form|box|"
         r"bar|links?|buttons?|icons?|container|wrapper|wrap|block|widget|slot|unit|items?|posts|articles|inner|outer|\d+")


def _names_with(words: str) -> re.Pattern:
    other = f"(?:{_NEVER}|{_SELDOM}|{_WITH})"
    return re.compile(rf"(?<!\S)(?:{other}[-_]+)*(?:{words})(?:[-_]+{other})*(?!\S)")


NEVER, SELDOM = _names_with(_NEVER), _names_with(_SELDOM)
#: How far text under the latter names counts in the search for a host's articles.
DOUBTED = 0.1
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}


def _kind(attributes: str) -> str:
    """Class, id and role of an element, without the numbers that tell pages of one kind apart."""
    named = [(name.lower(), word) for name, *values in _NAMES.findall(attributes) for word in "".join(values).lower().split()]
    own = {word for name, word in named if name == "id"}
    return " ".join(re.sub(r"\d+" if word in own else r"\d{3,}", "0", word) for _, word in named)


class Page:
    """Block elements of a page as a tree of merged siblings, and its texts in page order."""

    def __init__(self, source: str):
        self.labels, self.parents = ["#"], [-1]
        self.texts: list[tuple[int, str, int]] = []  # node, text, characters inside links
        self._nodes: dict[tuple[int, str], int] = {}
        stack, parts, links, linked = [("#", 0)], [], 0, False

        def flush() -> None:
            nonlocal parts, links
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                self.texts.append((stack[-1][1], text, links))
            parts, links = [], 0

        for token in _TOKEN.finditer(source):
            tag = token["tag"]
            if tag is None:
                piece = token[0]
                if not (token["raw"] or token["drawing"] or piece.startswith(("<!", "<?"))):
                    parts.append(piece)
                    links += len(piece) if linked else 0
                continue
            tag = tag.lower()
            if tag in INLINE:
                linked = (not token["close"]) if tag == "a" else linked
                if tag == "br":
                    parts.append(" ")
                continue
            flush()
            if tag in VOID:
                continue
            linked = False
            if token["close"]:
                at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), None)
                if at is not None:
                    del stack[at:]
                continue
            closes = _CLOSES.get(tag, {"p"})
            while len(stack) > 1 and stack[-1][0] in closes | {"p"}:
                stack.pop()
            if token["attributes"]:
                label = f"{tag} {_kind(token['attributes'])}".strip()
            else:
                label = tag
            key = (stack[-1][1], label)
            node = self._nodes.get(key)
            if node is None:
                node = self._nodes[key] = len(self.labels)
                self.labels.append(label)
                self.parents.append(stack[-1][1])
            stack.append((tag, node))
        flush()

    @property
    def tree(self) -> str:
        """Labels and parents of all nodes; equal for pages of equal structure."""
        return "\n".join(f"{p}\t{label}" for p, label in zip(self.parents, self.labels))


@lru_cache(maxsize=4096)
def _children(tree: str) -> tuple[tuple[str, ...], tuple[tuple[int, ...], ...]]:
    below, labels = defaultdict(list), []
    for node, line in enumerate(tree.split("\n")):
        parent, _, label = line.partition("\t")
        labels.append(label)
        below[int(parent)].append(node)
    return tuple(labels), tuple(tuple(below[n]) for n in range(len(labels)))


@lru_cache(maxsize=4096)
def align(tree: str, reference: str) -> tuple[int, ...]:
    """For each node of a tree, the reference node it matches, or -1 (simple tree matching)."""
    (names, below), (ref_names, ref_below) = _children(tree), _children(reference)
    # Pairs of nodes that can match, each after the pair of their parents.
    able = [(0, 0)]
    for a, b in able:
        able += [(x, y) for x in below[a] for y in ref_below[b] if names[x] == ref_names[y]]
    # Per pair the size of the largest order-keeping match of the subtrees, and the children it pairs.
    sizes: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}
    for a, b in reversed(able):
        xs, ys = below[a], ref_below[b]
        best = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
        for i, x in enumerate(xs, 1):
            for j, y in enumerate(ys, 1):
                both = sizes[x, y][0] if (x, y) in sizes else 0
                best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + both)
        pairs, i, j = [], len(xs), len(ys)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((xs[i], ys[j]))
        sizes[a, b] = best[-1][-1] + 1, pairs

    found, todo = [-1] * len(names), [(0, 0)]
    while todo:
        a, b = todo.pop()
        found[a] = b
        todo += sizes[a, b][1]
    return tuple(found)


def _holds_the_page(node: int, parent: int, names: tuple[str, ...], below: tuple[tuple[int, ...], ...]) -> bool:
    """Whether a form is wrapped around the page: it holds parts of one, or paragraphs and
    nothing stands beside it."""
    inside, alone = list(below[node]), below[parent] == (node,) and names[parent].partition(" ")[0] in ("#", "html", "body")
    for child in inside:
        tag = names[child].partition(" ")[0]
        if tag in LANDMARKS or (tag == "p" and alone):
            return True
        inside += below[child]
    return False


@lru_cache(maxsize=4096)
def regions(tree: str, marks: bool = True, trusted: frozenset[int] = frozenset()) -> tuple[tuple[float, bool], ...]:
    """For each node, how far elements and names let its text count (1, DOUBTED or 0), and whether it
    is in the marked article: an article element, or a main element on a page without one.

    Article and main elements inside menus, comments and the like mark nothing. Without ``marks``
    none does. Names that are seldom given to articles are ignored at ``trusted`` nodes.
    """
    names, below = _children(tree)
    found, accepted = [(0.0, "")] * len(names), set()
    todo = [(0, 0, 1.0, "")]
    while todo:
        node, parent, counts, mark = todo.pop()
        tag, _, given = names[node].partition(" ")
        aside = tag in ASIDE and not (tag == "form" and _holds_the_page(node, parent, names, below))
        if aside or (tag == "header" and not mark) or (NEVER.search(given) and tag not in ("html", "body", "main")):
            counts = 0.0
        elif SELDOM.search(given) and tag not in ARTICLE | {"html", "body"} and node not in trusted:
            counts = min(counts, DOUBTED)
        if tag in ARTICLE:
            mark = "article" if "article" in (tag, mark) else "main"
            accepted |= {mark} if counts == 1 and marks else set()
        found[node] = counts, mark
        todo += [(child, node, counts, mark) for child in below[node]]
    article = min(accepted, default="")
    return tuple((counts if mark or not article else 0.0, bool(article) and mark == article) for counts, mark in found)


@lru_cache(maxsize=4096)
def content_nodes(tree: str, reference: str, template: tuple[int, ...], main: int | None, marks: bool = True) -> tuple[bool, ...]:
    """Whether each node of a tree holds content, given the reference nodes of the template and the
    one where the host's articles stand."""
    matched, fixed, above = align(tree, reference), set(template), set()
    parents = [int(line.partition("\t")[0]) for line in reference.split("\n")]
    while main is not None and main >= 0:
        above.add(main)
        main = parents[main]
    trusted = frozenset(node for node, match in enumerate(matched) if match in above)
    return tuple(counts == 1 and (marked or match not in fixed)
                 for (counts, marked), match in zip(regions(tree, marks, trusted), matched))


def text_of(page: Page, *wrapper) -> str:
    """The main text of a page; where its marked article is empty, that of the whole page."""
    for marks in (True, False):
        content = content_nodes(page.tree, *wrapper, marks)
        text = "\n".join(text for node, text, _ in page.texts if content[node])
        if text:
            break
    return text


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]+)", 1))


def reference_trees(pages: DataFrame) -> DataFrame:
    """(of, reference): the most common tree of every host."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [Page(x).tree for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(trees, pa.string())], names=["host", "tree"])

    counted = pages.select("host", "html").mapInArrow(run, "host string, tree string").groupBy("host", "tree").count()
    return counted.groupBy(F.col("host").alias("of")).agg(F.max_by("tree", F.struct("count", "tree")).alias("reference"))


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def page_slots(pages: DataFrame) -> DataFrame:
    """(host, page, slots): a digest of every page's text, and what it holds at each reference node.

    ``pages`` has host, html and reference.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, found = [], []
            for source, reference in zip(batch.column("html").to_pylist(), batch.column("reference").to_pylist()):
                page = Page(source)
                matched, known = align(page.tree, reference), regions(reference)
                slots: dict[int, list] = defaultdict(lambda: [[], 0, 0])
                for node, text, links in page.texts:
                    if matched[node] >= 0:
                        slot = slots[matched[node]]
                        slot[0].append(text)
                        slot[1] += len(text)
                        slot[2] += links
                digests.append(_digest("\n".join(t for _, t, _ in page.texts)))
                found.append([(node, _digest("\n".join(texts)), size, links, known[node][0])
                              for node, (texts, size, links) in slots.items()])
            kind = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.int64()), ("size", pa.int64()),
                                       ("links", pa.int64()), ("counts", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(digests, pa.int64()), pa.array(found, kind)],
                                             names=["host", "page", "slots"])

    return pages.select("host", "html", "reference").mapInArrow(
        run, "host string, page bigint, slots array<struct<node:int,text:bigint,size:bigint,links:bigint,counts:double>>")


def main_nodes(slots: DataFrame, min_pages: int) -> DataFrame:
    """(of, main): the reference node of every host where its articles stand.

    Of the nodes that may hold content it is the one with the longest texts outside links, and
    different texts speak for it too. Copies of a text count once. Where names make content unlikely,
    at least ``min_pages`` different texts are needed.
    """
    each = slots.select("host", F.inline("slots")).where("counts > 0").groupBy("host", "node", "counts", "text").agg(
        F.max(F.greatest(F.col("size") - F.col("links"), F.lit(0))).alias("size"))
    nodes = each.groupBy("host", "node", "counts").agg(F.count(F.lit(1)).alias("texts"), F.avg("size").alias("size")) \
        .withColumn("weight", F.col("counts") * F.col("size") * F.log2(F.col("texts") + 1))
    return nodes.where((F.col("counts") == 1) | (F.col("texts") >= min_pages)).groupBy(F.col("host").alias("of")).agg(F.max_by("node", F.struct("weight", "node")).alias("main"))


def templates(slots: DataFrame, mains: DataFrame, min_pages: int, same_share: float, link_share: float) -> DataFrame:
    """(of, template): the reference nodes of every host that belong to its template.

    Pages with the same text at the main node count once, whatever surrounds it, so that a host full
    of copies does not turn its articles into template. Menus differ between the parts of a site, so
    for nodes of mostly links it is enough that each text is on two pages on average.
    """
    article = F.get(F.filter("slots", lambda slot: slot["node"] == F.col("main")), F.lit(0))["text"]
    different = slots.join(mains, F.col("host") == F.col("of"), "left").groupBy(
        "host", F.coalesce(article, F.col("page")).alias("article")).agg(F.min(F.struct("page", "slots")).alias("first"))
    same = different.select("host", F.inline("first.slots")).groupBy("host", "node", "text").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.sum("links").alias("links"))
    nodes = same.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.max("n").alias("same"), F.count(F.lit(1)).alias("texts"),
                                             F.sum("size").alias("size"), F.sum("links").alias("links"))
    menu = (F.col("links") > link_share * F.col("size")) & (2 * F.col("texts") <= F.col("pages"))
    return nodes.where((F.col("pages") >= min_pages) & ((F.col("same") >= same_share * F.col("pages")) | menu)).groupBy(F.col("host").alias("of")).agg(
        F.sort_array(F.collect_set("node")).alias("template"))


def main_texts(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_pages: int = 5,
    same_share: float = 0.9,
    link_share: float = 0.6,
) -> DataFrame:
    """(page_id, url, text, n_chars) for every page.

    Blocks come in page order, one per line, with character references decoded and white space made
    single spaces. Null and empty pages have an empty text. Pages without a host form one group.
    Hosts with fewer than ``min_pages`` different articles have no constant nodes. Repeated rows are
    each returned. Extra columns are ignored, and an empty table gives an empty result.
    """
    source = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"),
        F.coalesce(host_of(F.col(url_column)), F.lit("")).alias("host"))
    references = stored(reference_trees(source), "reference-trees")
    referred = source.join(references, F.col("host") == F.col("of"))
    slots = stored(page_slots(referred), "page-slots")
    mains = stored(main_nodes(slots, min_pages), "main-nodes")
    fixed = stored(templates(slots, mains, min_pages, same_share, link_share), "templates")
    wrappers = stored(references.join(fixed, "of", "left").join(mains, "of", "left"), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for markup, reference, template, main in zip(*(batch.column(c).to_pylist() for c in ("html", "reference", "template", "main"))):
                texts.append(text_of(Page(markup), reference, tuple(template or ()), main))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    id_type = source.schema["page_id"].dataType.simpleString()
    ready = source.join(wrappers, F.col("host") == F.col("of")).select("page_id", "url", "html", "reference", "template", "main")
    return ready.mapInArrow(run, f"page_id {id_type}, url string, text string, n_chars bigint")


def pages_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
