"""The main text of web pages, without what a site repeats around it.

Every element of a page is hashed with all it holds.  Spark counts for each host under
how many different page titles an element occurs; what recurs under many is the site's
template, such as menus, notices and footers, and is cut out of its pages.  Counting
titles rather than pages keeps an article that is reprinted under many addresses.  Plain
prose inside an article is never template, as writers repeat sentences too.

A host with few pages repeats too little to be counted, so elements whose tag, class or
role says that they are no main text are left out everywhere.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from campaign_lake.llm.tables import stored

#: Elements without content, and those that begin and end a block of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never hold main text, and words in a class, id or role that say the same.
NEVER = frozenset("""aside button canvas dialog footer form head iframe input menu nav noscript object script select style svg
template textarea title""".split())
NOT_MAIN = frozenset("""ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu modal nav navbar navigation
newsletter notice notices pager pagination popup promo promotion recommended related replies reply search share sharing sidebar social
sponsor sponsored subscribe subscription toolbar widget widgets""".split())
_MAIN = ("article", "main")
#: Open elements that a new one ends: a paragraph ends before any block, an item before the next.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
         "option": ("option",)}
_CONTAINERS = frozenset("ul ol dl table li td th tr dd dt".split())


class Element:
    """An element with its parts, texts and elements in order, and what is known of it."""

    __slots__ = ("tag", "words", "parts", "in_main", "holds_main", "digest", "filled")

    def __init__(self, tag: str, words: frozenset, in_main: bool):
        self.tag, self.words, self.parts, self.in_main = tag, words, [], in_main
        self.holds_main, self.digest, self.filled = tag in _MAIN, b"", False

    def countable(self) -> bool:
        """Whether the element may be template: a block with text, and inside an article one that is more than prose."""
        return (self.filled and self.tag in BLOCKS and not self.holds_main and self.tag not in ("html", "body")
                and (not self.in_main or bool(self.words)))

    def left_out(self) -> bool:
        """Whether the element's own markup says that it is no main text."""
        return (self.tag in NEVER or self.tag == "header" and not self.in_main and not self.holds_main
                or not self.words.isdisjoint(NOT_MAIN) and (not self.holds_main or self.tag in _MAIN))


class Page(HTMLParser):
    """A page as a tree; unclosed and misplaced tags end where browsers end them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("", frozenset(), False)
        self.open, self.closed, self.title = [self.root], [], ""
        self.feed(html)
        self.close()
        while self.open:
            self._end()

    def _end(self) -> None:
        element = self.open.pop()
        digest = blake2b(" ".join((element.tag, *sorted(element.words))).encode(), digest_size=8)
        for part in element.parts:
            if isinstance(part, str):
                digest.update(" ".join(part.split()).encode("utf-8", "replace"))
            else:
                digest.update(b"<" + part.digest)
        element.digest = digest.digest()
        element.filled = any(p.filled if isinstance(p, Element) else not p.isspace() for p in element.parts)
        if element.tag in ("title", "h1") and not self.title:
            self.title = " ".join("".join(p for p in element.parts if isinstance(p, str)).split())
        if self.open:
            self.open[-1].holds_main |= element.holds_main
        self.closed.append(element)

    def _end_open(self, tags: tuple, within: frozenset) -> None:
        """End the innermost open element of these tags, unless one of `within` lies inside it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                while len(self.open) > at:
                    self._end()
                return
            if self.open[at].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._end_open(("p",), BLOCKS - {"p"})
        if tag in _ENDS:
            self._end_open(_ENDS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        above = self.open[-1]
        if tag in VOID:
            above.parts.append(Element(tag, frozenset(), above.in_main) if tag == "hr" else " " if tag == "br" else "")
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        words = frozenset("".join(c if c.isalnum() else " " for c in named).split()) if named else frozenset()
        element = Element(tag, words, above.in_main or above.tag in _MAIN)
        above.parts.append(element)
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end_open((tag,), frozenset())

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def main_text(page: Page, template: Callable[[Element], bool] = lambda element: False) -> str:
    """The blocks of the main text, parted by an empty line.

    It lies in the outermost article or main elements, or anywhere in a page without any.
    """
    blocks, words = [], []

    def end_block():
        if text := " ".join("".join(words).split()):
            blocks.append(text)
        words.clear()

    wanted = page.root.holds_main
    todo = [page.root]
    while todo:
        part = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            words.append(part)
        elif not (part.left_out() or template(part)):
            inside = not wanted or part.in_main or part.tag in _MAIN
            parts = part.parts if inside else [p for p in part.parts if isinstance(p, Element) and p.holds_main]
            if part.tag in BLOCKS:
                end_block()
                todo.append(None)
            todo += reversed(parts)
    end_block()
    return "\n\n".join(blocks)


def _mark(host: str, element: Element) -> int:
    """An element's number within its host."""
    return int.from_bytes(blake2b(element.digest + host.encode(), digest_size=8).digest(), signed=True)


def _host(url_col: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1))


@F.arrow_udf(StructType().add("title", LongType()).add("elements", ArrayType(LongType())))
def _elements(html: pa.Array, host: pa.Array) -> pa.Array:
    """A page's title, as a number, and the numbers of its elements that may be template."""
    titles, marks = [], []
    for text, own in zip(html.to_pylist(), host.to_pylist()):
        page = Page(text)
        titles.append(int.from_bytes(blake2b((page.title or text).encode("utf-8", "replace"), digest_size=8).digest(), signed=True))
        marks.append(list({_mark(own, e) for e in page.closed if e.countable()}))
    return pa.StructArray.from_arrays([pa.array(titles, pa.int64()), pa.array(marks, pa.list_(pa.int64()))], ["title", "elements"])


def _pages(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    return pages.select(F.coalesce(F.col(html_col), F.lit("")).alias("html"), _host(url_col).alias("host"))


def site_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html", min_titles: int = 10) -> DataFrame:
    """Elements that recur under at least `min_titles` titles of one host: host, element, titles.

    Pages without a host belong to no site.
    """
    found = _pages(pages, url_col, html_col).filter("host != ''").select("host", _elements("html", "host").alias("page"))
    seen = found.select("host", "page.title", F.explode("page.elements").alias("element"))
    return (seen.distinct().groupBy("host", "element").agg(F.count(F.lit(1)).alias("titles"))
            .filter(F.col("titles") >= min_titles))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", into: str = "text", min_titles: int = 10,
                 broadcast_elements: int = 4_000_000) -> DataFrame:
    """The pages with their main text in the column `into`; one of that name is replaced, all others stay.

    White space within a block becomes one space, and blocks are parted by an empty
    line.  NULL and empty pages have the text "".  Repeated rows stay as they are.

    Up to `broadcast_elements` template elements, 8 bytes each, go to every task; more
    are joined to the pages that hold them.
    """
    templates = stored(site_templates(pages, url_col, html_col, min_titles).select("element"), "site-templates")
    html, host = F.coalesce(F.col(html_col), F.lit("")), _host(url_col)
    if templates.count() <= broadcast_elements:
        known = np.sort(np.array([r[0] for r in templates.toLocalIterator()], np.int64))
        sent = pages.sparkSession.sparkContext.broadcast(known)

        @F.arrow_udf("string")
        def text(html: pa.Array, host: pa.Array) -> pa.Array:
            known, out = sent.value, []

            def template(element: Element) -> bool:
                if not len(known) or not element.countable():
                    return False
                mark = _mark(own, element)
                at = np.searchsorted(known, mark)
                return at < len(known) and known[at] == mark

            for page, own in zip(html.to_pylist(), host.to_pylist()):
                out.append(main_text(Page(page), template))
            return pa.array(out, pa.string())

        return pages.withColumn(into, text(html, host))

    @F.arrow_udf("string")
    def text_without(html: pa.Array, host: pa.Array, elements: pa.Array) -> pa.Array:
        return pa.array([main_text(Page(page), lambda e: bool(own) and e.countable() and _mark(name, e) in own)
                         for page, name, own in zip(html.to_pylist(), host.to_pylist(), map(set, elements.to_pylist()))], pa.string())

    key = F.sha2(F.concat(host, F.lit("\n"), html).cast("binary"), 256)
    held = pages.select(key.alias("page"), F.explode(_elements(html, host)["elements"]).alias("element")).distinct()
    held = held.join(templates, "element").groupBy("page").agg(F.collect_list("element").alias("elements"))
    rows = pages.select(F.struct("*").alias("row"), key.alias("page")).join(held, "page", "left").select("row", "elements")
    html, host = (F.coalesce(F.col("row")[html_col], F.lit("")), F.lower(F.regexp_extract(
        F.coalesce(F.col("row")[url_col], F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1)))
    none = F.array().cast("array<bigint>")
    rows = rows.withColumn("text", text_without(html, host, F.coalesce("elements", none)))
    return rows.select(*[F.col("row")[c].alias(c) for c in pages.columns if c != into], F.col("text").alias(into))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
