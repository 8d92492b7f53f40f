"""Main text of web pages, by site style trees.

The pages of a host are merged into one tree of their elements: an element's place is the chain of tags and classes
above it. For each place two measures tell how it varies over the host's pages. Presentation: the entropy of the layouts
found there. Content: how little its texts are shared, one minus the mean entropy of each text over the pages. A menu or
notice looks and reads the same everywhere and scores low; an article differs from page to page.

A page loses its branches of low importance. On hosts of a few pages, and where menus are different on every page, the
entropies cannot tell, so what an element says of itself counts first: ``nav``, ``footer`` or a class such as
``sidebar`` is never main text, and inside ``article`` or ``main`` plain paragraphs always are.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaspark.llm.urls import host_of
from aulaspark.session import run_folder

MIN_PAGES = 10
LEAST_IMPORTANCE = 0.35
DEPTH = 24

#: Elements that have no content and no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not page text.
HIDDEN = frozenset("script style head title template noscript iframe svg math canvas object audio video map".split())
#: Elements that are never part of the main text.
OUTSIDE = frozenset("nav footer aside form button select textarea option menu dialog label fieldset datalist".split())
#: Elements inside a line of text.
INLINE = frozenset(("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark meter nobr q ruby rt rp "
                    "s samp small span strike strong sub sup time tt u var wbr").split())
#: Block elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(("address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
                            "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul").split())
#: Elements closed by the next one of their kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
ROLES_OUTSIDE = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alert toolbar".split())
#: Words in classes and ids of what surrounds an article.
NAMES_OUTSIDE = frozenset((
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner nav navbar "
    "navigation menu menus submenu breadcrumb breadcrumbs footer footnav sidebar sidebars aside widget widgets cookie "
    "cookies consent gdpr notice notices notification alert disclaimer popup modal overlay comment comments commentlist "
    "disqus respond reply replies share sharing social related recommended recommendations newsletter subscribe "
    "subscription signup login search pagination pager toolbar masthead topbar copyright legal skip hidden").split())
NAMES_MAIN = frozenset("articlebody entry-content post-content article-body article-content post-body main-content".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(>|\Z)?""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_NAME = re.compile(r"[a-z]+|[^a-z]+")
_SPACE = re.compile(r"[\s​]+")


@dataclass
class Node:
    """An element: ``place`` identifies its chain of tags and classes on the host; ``parts`` are texts and elements."""

    tag: str
    place: int
    parent: Node | None
    named: bool = False
    outside: bool = False
    main: bool = False
    depth: int = 0
    parts: list[str | Node] = field(default_factory=list)


def _names(value: str) -> set[str]:
    """Words of a class or id: ``topNav-2`` has top and nav."""
    spaced = re.sub(r"([a-z])([A-Z])", r"\1 \2", value)
    return set(re.findall(r"[a-z]+", spaced.lower()))


def parse(html: str | None) -> Node:
    """The elements of a page as browsers nest them, without comments, scripts and other hidden parts.

    A tag cut off by the end of the page is dropped.
    """
    html = html or ""
    root = node = Node("", 0, None)
    at = 0
    while at < len(html):
        found = _TOKEN.search(html, at)
        if found is None:
            node.parts.append(html[at:])
            break
        if found.start() > at:
            node.parts.append(html[at : found.start()])
        at = found.end()
        closing, tag, attributes, end = found.groups()
        if tag is None:
            continue
        if not end:
            break
        tag = tag.lower()
        if closing:
            above = node
            while above.parent and above.tag != tag:
                above = above.parent
            if above.parent and not (tag in INLINE and _crosses_block(node, above)):
                node = above.parent
            continue
        if tag in HIDDEN and tag != "head":
            if not attributes.endswith("/") or tag in ("script", "style", "title"):
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else len(html)
            continue
        if tag in ENDS_PARAGRAPH:
            open_ = node
            while open_.parent and open_.tag in INLINE:
                open_ = open_.parent
            if open_.tag == "p" and open_.parent:
                node = open_.parent
        elif tag in SIBLINGS:
            open_ = node
            while open_.parent and open_.tag in INLINE | {"p"}:
                open_ = open_.parent
            while open_.parent and open_.tag in SIBLINGS[tag]:
                open_ = node = open_.parent
        child = _element(tag, attributes, node)
        node.parts.append(child)
        if tag not in VOID and not attributes.endswith("/"):
            node = child
    return root


def _crosses_block(node: Node, above: Node) -> bool:
    while node is not above:
        if node.tag not in INLINE:
            return True
        node = node.parent
    return False


def _element(tag: str, attributes: str, parent: Node) -> Node:
    found = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)} if attributes else {}
    names = _names(found.get("class", "")) | _names(found.get("id", ""))
    styled = f"{tag}.{found.get('class', '')}" if parent.depth < DEPTH else tag
    place = parent.place if tag in INLINE else xxhash.xxh64_intdigest(f"{parent.place}>{styled}") >> 1
    whole = (found.get("class", "") + " " + found.get("itemprop", "")).lower().split()
    main = tag in ("article", "main") or found.get("role") in ("main", "article") or not NAMES_MAIN.isdisjoint(whole)
    outside = (
        tag in OUTSIDE or tag == "header" and not parent.main or found.get("role", "").lower() in ROLES_OUTSIDE
        or tag not in ("html", "body") and not names.isdisjoint(NAMES_OUTSIDE)
        or "hidden" in found or found.get("aria-hidden") == "true"
        or re.search(r"display\s*:\s*none", found.get("style", "")) is not None)
    return Node(tag, place, parent, named=bool(names) or parent.named and not main, outside=outside or parent.outside,
                main=(main or parent.main) and not outside, depth=parent.depth + 1)


def blocks(root: Node) -> Iterator[tuple[Node, str]]:
    """The page's texts in order, each with the block element it stands in; white space is one space, ends trimmed."""
    stack: list[tuple[Node, Iterator]] = [(root, iter(root.parts))]
    open_: list[str] = []

    def flush(owner: Node) -> Iterator[tuple[Node, str]]:
        text = _SPACE.sub(" ", entities.unescape("".join(open_))).strip()
        open_.clear()
        if text:
            yield owner, text

    owner = root
    while stack:
        node, parts = stack[-1]
        part = next(parts, None)
        if part is None:
            stack.pop()
            if node.tag not in INLINE:
                yield from flush(owner)
                owner = next((n for n, _ in reversed(stack) if n.tag not in INLINE), root)
        elif isinstance(part, str):
            open_.append(part)
        elif part.tag in INLINE and part.outside == node.outside:
            stack.append((part, iter(part.parts)))
        elif part.tag in ("br", "hr") or part.tag in VOID:
            open_.append(" ")
        else:
            yield from flush(owner)
            owner = part
            stack.append((part, iter(part.parts)))


def layout(node: Node) -> int:
    """Digest of the tags of an element's children, runs of one tag counted once."""
    tags = [p.tag for p in node.parts if isinstance(p, Node) and p.tag not in INLINE]
    return xxhash.xxh64_intdigest(" ".join(t for t, last in zip(tags, [None, *tags]) if t != last)) >> 1


def describe(html: str | None) -> list[tuple[int, bool, int]]:
    """What a page adds to its host's tree: (place, whether content, digest of the layout or text), each once."""
    root, out = parse(html), set()
    for node, text in blocks(root):
        if not node.outside and (node.named or not node.main):
            out.add((node.place, True, xxhash.xxh64_intdigest(text) >> 1))
            above = node
            while above.parent:
                out.add((above.place, False, layout(above)))
                above = above.parent
    return list(out)


def main_text(html: str | None, importance: dict[int, float] | None = None) -> str:
    """The main text of a page, its blocks joined by a space.

    ``importance`` gives the places of the host's tree. Where a page marks an article or main part, only that counts;
    elsewhere, and in parts with a class of their own, blocks of low importance go. If that left nothing, all blocks
    outside menus and the like stay.
    """
    found = [(node, text) for node, text in blocks(parse(html)) if not node.outside]
    if any(node.main for node, _ in found):
        found = [(node, text) for node, text in found if node.main]
    known = importance or {}
    kept = [text for node, text in found if node.main and not node.named or known.get(node.place, 1.0) >= LEAST_IMPORTANCE]
    return " ".join(kept or [text for _, text in found])


def site_importance(pages: DataFrame) -> DataFrame:
    """Importance, from 0 to 1, of the places of each host's style tree: (host, place, importance).

    ``pages`` is (host, html). Only places on at least ``MIN_PAGES`` pages are judged. With m pages, a text on k of
    them has entropy log k / log m, and content scores one minus the mean; presentation scores the entropy of the
    layouts. A place with texts takes its content's score, raised by its presentation's by a tenth.
    """
    @F.pandas_udf("array<struct<place:bigint,content:boolean,digest:bigint>>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("place", "content", "digest"), x)) for x in describe(t)] for t in texts])

    found = pages.select("host", F.explode(described("html")).alias("f")).select("host", "f.*")
    counts = found.groupBy("host", "place", "content", "digest").agg(F.count("*").alias("k"))
    sums = counts.groupBy("host", "place").agg(
        F.sum(F.when(~F.col("content"), F.col("k"))).alias("m"),
        F.avg(F.when(F.col("content"), F.log("k"))).alias("shared"),
        F.sum(F.when(~F.col("content"), F.col("k") * F.log("k"))).alias("same"))
    pages_log = F.log("m")
    content = 1 - F.col("shared") / pages_log
    presentation = 1 - F.col("same") / F.col("m") / pages_log
    return sums.where((F.col("m") >= MIN_PAGES) & F.col("shared").isNotNull()).select(
        "host", "place", F.least(F.lit(1.0), 0.9 * content + 0.1 * F.greatest(content, presentation)).alias("importance"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``text`` and ``n_chars`` to every row of ``pages`` (url, html), replacing earlier columns of these names.

    Pages without a host share one tree. A null or empty page has an empty text. Repeated rows are all returned.
    """
    spark = pages.sparkSession
    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    hosted = pages.select(*kept, host_of(F.col("url")).alias("__host"))
    places = site_importance(hosted.select(F.col("__host").alias("host"), "html"))
    path = f"{run_folder(spark, 'style_trees')}/low"
    places.where(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "importance"))).alias("__low")).write.parquet(path)
    # Written, so that the planner knows its size: it is sent to all tasks only if it is small.
    low = spark.read.parquet(path).withColumnRenamed("host", "__of")

    @F.pandas_udf("string")
    def extracted(texts: pd.Series, importance: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, dict(i) if i is not None else None)
                          for t, i in zip(texts, importance, strict=True)], dtype="object")

    out = hosted.join(low, F.col("__host") == F.col("__of"), "left")
    out = out.select(*kept, extracted("html", "__low").alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))
