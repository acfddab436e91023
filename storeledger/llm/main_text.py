"""Main text of web pages, found by removing each site's template.

What a site repeats on its pages is its template: menus, boxes, notices.
Every element is hashed with all it contains, Spark counts on how many
different pages of a host each hash occurs, and elements that many pages share
are deleted. Sentences of an article stay even if other articles have them
too. Markup that names its purpose (``nav``, ``aside``, forms, scripts, blocks
classed as adverts or comments) is deleted wherever it stands, and on pages
that mark their article, nothing outside it is kept. A class or id never
deletes what holds the article or most of the page's text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.settings import ensure_checkpoint_dir
from storeledger.sources.raw import read_raw

# An element belongs to the template when at least so many different pages of
# its host hold it, and at least this share of them. What many pages hold belongs
# to it however large the host is: a section's menu may be on few of all pages.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.2
MANY_PAGES = 100
# Template hashes sent to the tasks at once; with more, hosts are handled in several blocks.
BLOCK_HASHES = 2_000_000

ARTICLE_TAGS = {"article", "main"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK_TAGS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
    "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
    "thead", "tr", "ul",
}
# What can be a template's box. Other blocks, such as paragraphs and headings, are text, however many pages share them.
BOX_TAGS = {"address", "details", "div", "dl", "fieldset", "figure", "header", "ol", "section", "table", "ul"}
# Never part of a main text.
UNWANTED_TAGS = {
    "aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script",
    "select", "style", "svg", "template", "textarea",
}
# Classes, ids and roles that tell the same.
UNWANTED_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
# Start tags that end an open element of the second set, as browsers do.
_ENDS_P = BLOCK_TAGS - {"td", "th", "tr", "tbody", "thead", "tfoot", "html", "body"}
_ENDS_SAME = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}


class _Element:
    __slots__ = ("tag", "unwanted", "inside", "digest", "first", "never", "named")

    def __init__(self, tag: str, unwanted: bool, inside: bool, digest, first: int, never: bool, named: tuple[int, int] | None):
        self.tag, self.unwanted, self.inside, self.digest, self.first = tag, unwanted, inside, digest, first
        # Unwanted by a tag, whatever the names; start tag and characters before it, if the name is unwanted.
        self.never, self.named = never, named


class PageReader(HTMLParser):
    """Splits a page into blocks of text and hashes the elements that may belong to a template.

    ``blocks`` holds (in article, parts of text), ``elements`` holds (hash,
    first block, end block).
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)

    def read(self, html: str) -> PageReader:
        """Read a page, and once more if an element deleted by its name holds the article or most of the text."""
        self._read(html, set())
        if spared := {
            start for start, last, first, end in self.named
            if 2 * (end - first) > self.chars or start < self.article <= last
        }:
            self._read(html, spared)
        return self

    def _read(self, html: str, spared: set[int]) -> None:
        self.reset()
        # Start tags so far, characters outside of unwanted tags, and the start tag of the article, 0 if there is none.
        self.starts = self.chars = self.article = 0
        self.spared = spared
        # Elements to delete by name: (start tag, last start tag inside, characters before and after).
        self.named: list[tuple[int, int, int, int]] = []
        self.blocks: list[tuple[bool, list[str]]] = [(False, [])]
        self.elements: list[tuple[int, int, int]] = []
        self.open: list[_Element] = [_Element("", False, False, blake2b(digest_size=8), 0, False, None)]
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end()

    def _break(self) -> None:
        inside = self.open[-1].inside
        if self.blocks[-1][1]:
            self.blocks.append((inside, []))
        else:
            self.blocks[-1] = (inside, [])

    def _end(self) -> None:
        element = self.open.pop()
        if element.named:
            start, chars = element.named
            self.named.append((start, self.starts, chars, self.chars))
        if element.tag in BLOCK_TAGS:
            self._break()
        if element.digest is not None:
            digest = element.digest.digest()
            if self.open[-1].digest is not None:
                self.open[-1].digest.update(digest)
            if element.tag in BOX_TAGS:
                # The last block is the empty one that what follows will fill.
                self.elements.append((int.from_bytes(digest, "little", signed=True), element.first, len(self.blocks) - 1))

    def _close_to(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` encloses it more closely."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                while len(self.open) > at:
                    self._end()
                return
            if self.open[at].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ENDS_P:
            self._close_to({"p"}, BLOCK_TAGS - {"p"})
        if tag in _ENDS_SAME:
            self._close_to({"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}, _ENDS_SAME[tag])
        if tag == "body":
            self._close_to({"head"}, set())
        if tag in VOID_TAGS:
            if tag in BLOCK_TAGS:
                self._break()
            elif tag == "br":
                self.handle_data(" ")
            return
        above = self.open[-1]
        self.starts += 1
        never = above.never or tag in UNWANTED_TAGS or (tag == "header" and not above.inside)
        if tag in ARTICLE_TAGS and not never and not self.article:
            self.article = self.starts
        named = (
            not never and tag not in ("html", "body", *ARTICLE_TAGS) and self.starts not in self.spared
            and any(not UNWANTED_NAMES.isdisjoint(v.lower().split()) for k, v in attrs if k in ("class", "id", "role") and v)
        )
        unwanted = above.unwanted or never or named
        inside = not unwanted and (above.inside or tag in ARTICLE_TAGS)
        digest = None if unwanted else blake2b(tag.encode(), digest_size=8)
        self.open.append(_Element(tag, unwanted, inside, digest, len(self.blocks), never, (self.starts, self.chars) if named else None))
        if tag in BLOCK_TAGS:
            self._break()
            self.open[-1].first = len(self.blocks) - 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close_to({tag}, ARTICLE_TAGS - {tag} if tag not in ("body", "html") else set())

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.never:
            self.chars += len(data) - data.count(" ") - data.count("\n")
        if element.unwanted:
            return
        if element.digest is not None:
            element.digest.update(data.encode("utf-8", "replace"))
        self.blocks[-1][1].append(data)

    def text(self, template: np.ndarray, site: int) -> str:
        """The blocks outside the template; of a page with an article, those of the article."""
        marked = any(inside and parts for inside, parts in self.blocks)
        kept = [inside or not marked for inside, _ in self.blocks]
        keys = np.array([site_key(site, h) for h, _, _ in self.elements], dtype=np.int64)
        for i in np.flatnonzero(np.isin(keys, template)):
            _, first, end = self.elements[i]
            kept[first:end] = [False] * (end - first)
        blocks = (" ".join("".join(parts).split()) for keep, (_, parts) in zip(kept, self.blocks) if keep)
        return "\n\n".join(b for b in blocks if b)


def site_key(site: int, element: int) -> int:
    """One signed 64-bit key for an element's hash on a host."""
    value = ((site ^ element) * 0x9E3779B97F4A7C15 + element) & (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


def template_elements(pages: DataFrame) -> DataFrame:
    """(site, element): keys of the elements that many pages of a host share.

    ``pages`` has html and site, a 64-bit hash of the host. Pages with equal
    html count once, so copies of one page do not make it a template.
    """

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PageReader()
        for batch in batches:
            rows = []
            for site, page, html in zip(*(batch[c].to_pylist() for c in ("site", "page", "html"))):
                found = {site_key(site, h) for h, _, _ in reader.read(html or "").elements}
                rows += [(site, page, e) for e in found] + [(site, page, None)]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["site", "page", "element"])

    found = pages.select("site", F.xxhash64("html").alias("page"), "html").mapInArrow(
        elements, "site long, page long, element long"
    )
    # The row without an element stands for the page itself.
    counts = found.distinct().groupBy("site", "element").agg(F.count(F.lit(1)).alias("pages"))
    sites = counts.where("element IS NULL").select("site", F.col("pages").alias("all_pages"))
    return counts.where(F.col("element").isNotNull() & (F.col("pages") >= TEMPLATE_PAGES)).join(sites, "site").where(
        F.col("pages") >= F.least(TEMPLATE_SHARE * F.col("all_pages"), F.lit(float(MANY_PAGES)))
    ).select("site", "element")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, replacing a column of that name.

    Needs url and html. A NULL html counts as empty and gives an empty text;
    pages whose url names no host form one site. Blocks are joined by two line
    breaks, white space inside a block becomes one blank, character references
    are decoded.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))
    site = F.xxhash64(host)
    ensure_checkpoint_dir(pages.sparkSession)
    shared = template_elements(pages.select("html", site.alias("site"))).checkpoint()
    blocks = shared.count() // BLOCK_HASHES + 1

    def texts(block: int):
        template = shared.where(F.pmod("site", F.lit(blocks)) == block).select("element").toArrow()["element"].to_numpy()

        @F.arrow_udf("string")
        def text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            reader = PageReader()
            for sites, htmls in batches:
                rows = zip(sites.to_pylist(), htmls.to_pylist())
                yield pa.array([reader.read(h or "").text(template, s) for s, h in rows], pa.string())

        return text(site, F.col("html"))

    if blocks == 1:
        return pages.withColumn("text", texts(0))
    parts = [pages.where(F.pmod(site, F.lit(blocks)) == b).withColumn("text", texts(b)) for b in range(blocks)]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_raw(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
