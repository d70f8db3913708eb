"""The main text of web pages, by a style tree of each site.

The element trees of all pages of a host are merged: elements with the same path
of tags and classes are one node.  A node matters as far as pages differ in it,
in the words it holds (content) or in how its children are laid out
(presentation); both are measured as entropy over the pages.  Branches that
look and read the same on every page are the site's frame and are removed, also
inside articles, such as a box about the author.  Pages with equal texts count as
one page, so an article that a site shows at many addresses is not its frame.

What elements say about themselves is a hint.  Menus, adverts, comments and the
like go without being measured, as their words may differ from page to page; but
a branch that holds the only article of its page stays, whatever it is called.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.batches import map_frames
from lakecheck.sources.tables import read_input, run_folder

# Nodes of lower importance (0: the same on all pages, 1: different on each) are removed,
# where they were seen on this many pages at least.
MIN_IMPORTANCE = 0.3
MIN_PAGES = 5

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# An open paragraph ends where one of these begins.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section table ul".split()
)
_ENDS_OWN_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS_OWN_KIND = frozenset("ul ol dl table tbody thead tfoot select menu".split())

_ARTICLE = frozenset(("article", "main"))
_NEVER_TEXT = frozenset(
    "head title script style template noscript iframe object svg math canvas audio video button select textarea "
    "input aside nav menu dialog".split()
)
# Words in a class, id or role that name something other than the article ...
_APART = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal newsletter subscribe subscription signup comment comments disqus reply replies "
    "respond related recommended recommendations share sharing social breadcrumb breadcrumbs pagination pager".split()
)
# ... and words that name the frame around it, which may hold the article.
_FRAME = frozenset("header masthead footer nav navbar navigation menu sidebar aside toolbar complementary contentinfo".split())
# An article has a heading of its own.
_NOT_IN_ARTICLES = _APART | _FRAME - {"header", "masthead"}
# Names with one of these tell a state, such as comments-open or with-sidebar.
_STATES = frozenset("has with no non without open opened closed enabled disabled free".split())
_WORD = re.compile(r"[a-z]+")


def _named(attrs: list[tuple[str, str | None]]) -> set[str]:
    """Words by which an element names itself."""
    names = (_WORD.findall(name) for k, v in attrs if v and k in ("class", "id", "role") for name in v.lower().split())
    return {word for name in names if len(name) == 1 or _STATES.isdisjoint(name) for word in name}


class _Element:
    __slots__ = ("tag", "path", "role", "doubt", "children")

    def __init__(self, tag: str, path: str, role: str, doubt: int) -> None:
        self.tag, self.path, self.role, self.doubt, self.children = tag, path, role, doubt, []


class PageBlocks(HTMLParser):
    """Blocks of text of a page, as (path, role, doubt, text); ``styles`` has the children of each path.

    The role is ``article``, ``frame`` or empty (not said).  Text of elements that
    are apart from any article is left out.  The doubt about an article is the
    number of elements around it that name themselves something else.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", "", "", 0)]
        self.parts: list[str] = []
        self.blocks: list[tuple[str, str, int, str]] = []
        self.styles: list[tuple[str, str]] = []
        self.feed(html)
        self.close()
        while self.open:
            self._leave()

    def _flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            self.parts = []
            if text:
                # Inline elements are part of the block around them.
                block = next(e for e in reversed(self.open) if e.tag not in _INLINE)
                self.blocks.append((block.path, block.role, block.doubt, text))

    def _leave(self) -> None:
        if self.open[-1].tag not in _INLINE:
            self._flush()
        element = self.open.pop()
        if element.children:
            self.styles.append((element.path, " ".join(element.children)))

    def _role(self, tag: str, attrs: list[tuple[str, str | None]], parent: _Element) -> tuple[str, int]:
        """Role of a new element, and the doubt about articles in it."""
        if parent.role == "never" or tag in _NEVER_TEXT:
            return "never", 0
        if tag in ("html", "body"):
            return parent.role, parent.doubt
        named = _named(attrs)
        inside = parent.role == "article"
        apart = not named.isdisjoint(_NOT_IN_ARTICLES if inside else _APART)
        if inside and (apart or tag in ("footer", "form")):
            return "never", 0
        doubt = parent.doubt + apart
        if tag in _ARTICLE:
            return "article", doubt
        if inside:
            return "article", doubt
        if apart or parent.role == "apart":
            return "apart", doubt
        return "frame" if tag in ("header", "footer", "form") or named & _FRAME else parent.role, doubt

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._flush()
        if tag in _ENDS_PARAGRAPH and any(e.tag == "p" for e in self.open):
            while self._leave_tag() != "p":
                pass
        closes = _ENDS_OWN_KIND.get(tag)
        if closes:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in _HOLDS_OWN_KIND:
                    break
                if self.open[depth].tag in closes:
                    while len(self.open) > depth:
                        self._leave()
                    break
        if tag in _VOID:
            if tag == "br":
                self.parts.append("\n")
            return
        parent = self.open[-1]
        style = tag + "".join(f".{v}" for k, v in attrs if k == "class" and v)
        parent.children.append(style)
        self.open.append(_Element(tag, f"{parent.path}/{style}", *self._role(tag, attrs, parent)))

    def _leave_tag(self) -> str:
        tag = self.open[-1].tag
        self._leave()
        return tag

    def handle_endtag(self, tag: str) -> None:
        if any(e.tag == tag for e in self.open[1:]):
            while self._leave_tag() != tag:
                pass
        elif tag not in _INLINE:
            self._flush()

    def handle_data(self, data: str) -> None:
        if self.open[-1].role not in ("never", "apart"):
            self.parts.append(data)


def candidates(html: str | None) -> tuple[bool, list[tuple[str, str]], list[tuple[str, str]]]:
    """What may be main text: whether it is an article, its blocks as (path, text), and the children of their paths.

    Of several articles those count about which there is least doubt.  A page
    without any has the blocks that do not say what they are.
    """
    if not html:
        return False, [], []
    parsed = PageBlocks(html)
    least = min((doubt for _, role, doubt, _ in parsed.blocks if role == "article"), default=None)
    wanted = ("", 0) if least is None else ("article", least)
    blocks = [(path, text) for path, role, doubt, text in parsed.blocks if (role, doubt) == wanted]
    paths = {path for path, _ in blocks}
    return least is not None, blocks, [(path, style) for path, style in parsed.styles if path in paths]


_PARSED = (
    "page_id long, url string, host string, article boolean, variant long, "
    "paths array<long>, texts array<string>, nodes array<long>, layouts array<long>"
)


def _key(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.encode("utf-8", "surrogatepass")) >> 1


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [part.split()[0] for part in _PARSED.split(", ")]
    for batch in batches:
        rows = []
        for page, url, host, html in zip(batch["page_id"], batch["url"], batch["host"], batch["html"]):
            article, blocks, styles = candidates(html)
            texts = [text for _, text in blocks]
            own = sorted({(_key(path), _key(style)) for path, style in styles})
            variant = _key("\n".join(texts))
            rows.append((page, url, host, article, variant, [_key(p) for p, _ in blocks], texts, [p for p, _ in own], [x for _, x in own]))
        yield pd.DataFrame(rows, columns=columns, dtype=object)


def site_frames(parsed: DataFrame) -> DataFrame:
    """Nodes of low importance by host: (host, frame), an array of paths.

    The importance of a node is the mean over its texts (or layouts) of
    1 - log(pages with it) / log(pages with the node); the higher of content and
    presentation counts.  Pages with equal texts are one page.
    """

    def features(kind: str, paths: str, values: str) -> DataFrame:
        return parsed.select("host", "variant", F.lit(kind).alias("kind"), F.inline(F.arrays_zip(F.col(paths).alias("path"), F.col(values).alias("value"))))

    content = features("content", "paths", "texts").withColumn("value", F.xxhash64("value"))
    found = content.union(features("layout", "nodes", "layouts")).where("host is not null").distinct()
    # Partial sums keep a large host from one task.
    counted = found.groupBy("host", "path", "kind", "value").agg(F.count("*").alias("pages"))
    seen = content.where("host is not null").select("host", "path", "variant").distinct()
    nodes = seen.groupBy("host", "path").agg(F.count("*").alias("node_pages")).where(F.col("node_pages") >= MIN_PAGES)
    return (
        counted.join(nodes, ["host", "path"])
        .groupBy("host", "path", "kind")
        .agg((F.sum(F.col("pages") * (1 - F.log("pages") / F.log("node_pages"))) / F.sum("pages")).alias("importance"))
        .groupBy("host", "path")
        .agg(F.max("importance").alias("importance"))
        .where(F.col("importance") < MIN_IMPORTANCE)
        .groupBy("host")
        .agg(F.collect_set("path").alias("frame"))
    )


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html, ...): (page_id, url, text, n_chars).

    Null and empty pages have an empty text.  Pages without a usable url belong
    to no site and lose only what says itself that it is not article text.  An
    article of which nothing would be left stays whole.  Repeated rows are pages
    of their own.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "main-text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := os.path.join(folder, name))
        return spark.read.parquet(path)

    hosted = pages.select("page_id", "url", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), "html")
    parsed = stored(map_frames(hosted, _parse, _PARSED), "parsed")
    # As a table of known size, Spark can send few frames to the pages instead of moving all pages by host.
    frames = stored(site_frames(parsed), "frames")
    kept = F.filter("texts", lambda _, i: ~F.array_contains("frame", F.get("paths", i)))
    whole = F.col("frame").isNull() | (F.col("article") & (F.size("kept") == 0))
    return (
        parsed.join(frames, "host", "left")
        .withColumn("kept", kept)
        .select("page_id", "url", F.array_join(F.when(whole, F.col("texts")).otherwise(F.col("kept")), "\n\n").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in ``folder``."""
    return main_texts(read_input(spark, folder, "pages"))
