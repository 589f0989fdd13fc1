"""Main text of web pages, after removing what a site repeats on its pages.

Menus, banners and footers of a site are the same element subtrees on page
after page. Every element outside the running text is hashed with all it
holds; Spark counts on how many different pages of a host each hash occurs,
and subtrees that recur are deleted from that host's pages. What tags and
class names declare to be no part of the article goes as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.storage import ship_code, written

#: A subtree on so many different pages of a host belongs to the site.
PAGES = 5

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output picture progress q"
    " ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements of running text; within an article they are the author's, however often they are quoted.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption ul ol li dl dt dd table thead tbody tfoot tr td th caption br hr".split())
_ARTICLE = frozenset(("article", "main"))
_ASIDE = frozenset(
    "head nav header footer aside form button select option dialog menu svg math canvas audio video object applet map".split()
)
_ASIDE_WORD = (
    "(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?s?|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|sidebar"
    "|widget|menu|nav(?:bar|igation)?|breadcrumbs?|pagination|footer|masthead|comments?|disqus|replies|respond|share|sharing|social|related"
    "|recommended|newsletter|subscribe|signup|login|search)"
)
#: A name must say as a whole that the part is not the author's text: a search result may be an article.
_ASIDE_PART = re.compile(
    rf"(?:(?:site|page|post|entry|article|blog|user|google|main|top|bottom)[_-]+)*(?:site-header|{_ASIDE_WORD})"
    r"(?:[_-]+(?:area|bar|block|body|box|buttons?|container|content|form|icons?|inner|item|left|links?|list|media|posts?|articles?|reading"
    rf"|right|section|slot|stories|thread|unit|wrapper|\d+|{_ASIDE_WORD}))*",
    re.IGNORECASE,
)
_ASIDE_ROLE = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.DOTALL)
_NAME = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)

#: What a start tag closes if it is open: paragraphs end before blocks, items before items.
_ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",), "tbody": ("tr", "td", "th", "thead"), "tfoot": ("tr", "td", "th", "tbody"),
}
_HOLDS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",), "tbody": ("table",), "tfoot": ("table",)}

_PRIME = (1 << 61) - 1
_BASE = 1_000_003


def _named_aside(name: str, named: dict[str, str]) -> bool:
    """Whether an element's class or id declares it no part of the article.

    Ids of sections, headings and other prose are often made from the words
    of a heading, so they say nothing.
    """
    names = named.get("class", "").split()
    if name != "section" and name not in _PROSE and "section" not in names:
        names += named.get("id", "").split()
    return any(map(_ASIDE_PART.fullmatch, names))


class Page:
    """A page as a list of texts and the elements around them.

    ``texts`` holds the texts between tags; None stands for a break between
    blocks. An element is (name, first text, end of texts, subtree hash,
    whether it is declared no part of the article, whether it is prose inside
    an article).
    """

    def __init__(self, source: str):
        self.texts: list[str | None] = []
        self.elements: list[tuple[str, int, int, int, bool, bool]] = []
        self.prefix = [0]
        self.open: list[tuple[str, int, int, bool, bool]] = []
        self.articles = 0
        # No tag ends after the last ">", which keeps the search short on broken markup.
        at, last = 0, source.rfind(">") + 1
        while True:
            found = _TOKEN.search(source, at, last)
            if not found or found[0].startswith("<!--") and not found[0].endswith("-->"):
                self._text(source[at : found.start()] if found else source[at:].partition("<!--")[0])
                break
            self._text(source[at : found.start()])
            at = found.end()
            if found[2]:
                name = found[2].lower()
                if found[1]:
                    self._close(name)
                elif name in _RAW:
                    end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(source, at)
                    at = end.end() if end else len(source)
                else:
                    self._start(name, found[3])
        self._pop(0)

    def _note(self, token: str) -> None:
        self.prefix.append((self.prefix[-1] * _BASE + xxhash.xxh3_64_intdigest(token.encode("utf-8", "surrogatepass"))) % _PRIME)

    def _text(self, text: str) -> None:
        if text:
            self.texts.append(text)
            if words := " ".join(text.split()):
                self._note(words)

    def _start(self, name: str, attributes: str) -> None:
        block = name not in _INLINE
        if block and name != "br":  # a line break stays in its paragraph
            self._end_before(("p",), ("article", "main", "section", "div", "td", "th", "li", "body", "button"))
        if name in _ENDS:
            self._end_before(_ENDS[name], _HOLDS.get(name, ("select",)))
        if block:
            self.texts.append(None)
        if name in _VOID or attributes.endswith("/") and name in ("svg", "path"):
            return
        aside = name in _ASIDE
        if attributes:
            named = {k.lower(): a or b or c for k, a, b, c in _NAME.findall(attributes)}
            aside = (
                aside
                or "hidden" in named
                or named.get("aria-hidden") == "true"
                or named.get("role", "").lower() in _ASIDE_ROLE
                or name not in ("html", "body", "main") and _named_aside(name, named)
            )
        prose = name in _PROSE and self.articles > 0
        self.open.append((name, len(self.texts), len(self.prefix) - 1, aside, prose))
        self.articles += name in _ARTICLE
        self._note(f"<{name}>")

    def _end_before(self, names: tuple[str, ...], holders: tuple[str, ...]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in names:
                self._pop(i)
                return
            if self.open[i][0] in holders:
                return

    def _close(self, name: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == name:
                self._pop(i)
                return
            if self.open[i][0] in _ARTICLE and name in _INLINE | _PROSE:
                return

    def _pop(self, depth: int) -> None:
        while len(self.open) > depth:
            name, first, start, aside, prose = self.open.pop()
            self.articles -= name in _ARTICLE
            if name not in _INLINE:
                mark = (self.prefix[-1] - self.prefix[start] * pow(_BASE, len(self.prefix) - 1 - start, _PRIME)) % _PRIME
                self.elements.append((name, first, len(self.texts), mark, aside, prose))
                self.texts.append(None)

    def subtrees(self) -> set[int]:
        """Hashes of the elements that a site might repeat: none that holds or is an article's own text."""
        articles = [(a, b) for name, a, b, *_ in self.elements if name in _ARTICLE]
        return {
            mark
            for name, a, b, mark, _, prose in self.elements
            if not prose and name not in ("html", "body", "head") and a < b and not any(a <= x and y <= b for x, y in articles)
        }

    def text(self, template: set[int]) -> str:
        """The page's text without the subtrees in ``template`` and what is declared no part of the article."""
        keep = [True] * len(self.texts)
        if any(name in _ARTICLE and not aside for name, _, _, _, aside, _ in self.elements):
            wanted = "article" if any(e[0] == "article" and not e[4] for e in self.elements) else "main"
            keep = [False] * len(self.texts)
            for name, a, b, *_ in self.elements:
                if name == wanted:
                    keep[a:b] = [True] * (b - a)
        allowed = self.subtrees() & template
        for _, a, b, mark, aside, prose in self.elements:
            if aside or mark in allowed and not prose:
                keep[a:b] = [False] * (b - a)
        parts = [" " if t is None else html.unescape(t) for t, k in zip(self.texts, keep, strict=True) if k or t is None]
        return " ".join("".join(parts).split())


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: page mark, host and html to the page's subtree hashes, with a hash of the whole page."""
    for batch in batches:
        pages, hosts, wholes, marks = [], [], [], []
        for page, host, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            parsed = Page(source)
            found = parsed.subtrees()
            pages += [page] * len(found)
            hosts += [host] * len(found)
            wholes += [parsed.prefix[-1]] * len(found)
            marks += found
        yield pa.RecordBatch.from_arrays(
            [pa.array(pages, pa.int64()), pa.array(hosts, pa.string()), pa.array(wholes, pa.int64()), pa.array(marks, pa.int64())],
            names=["page", "host", "whole", "subtree"],
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: id, url, html and the page's recurring subtrees to its text."""
    for batch in batches:
        sources, templates = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        texts = [Page(source).text(set(template or ())) for source, template in zip(sources, templates, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_pages: int = PAGES) -> DataFrame:
    """The article of every page, as plain text.

    Returns one row per row of ``pages``: the id, the url, ``text`` and
    ``n_chars`` (its code points). Blocks follow in page order with one space
    between them; character references are decoded. Copies of a page count
    once when a host's subtrees are counted. A null or empty page, and one
    without an article's text, gives an empty text. Pages without a url share
    no host with others, so only tags and names decide there.
    """
    ship_code(pages.sparkSession)
    source = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
    ).withColumn("page", F.xxhash64("id", "html"))
    host = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    marked = written(
        source.select("page", host.alias("host"), "html").mapInArrow(_marks, "page long, host string, whole long, subtree long"),
        "subtrees",
    ).where("host <> ''")
    template = written(
        marked.select("host", "subtree", "whole")
        .distinct()
        .groupBy("host", "subtree")
        .count()
        .where(F.col("count") >= least_pages)
        .select("host", "subtree"),
        "template",
    )
    recurring = marked.join(template, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("template"))
    found = source.join(recurring, "page", "left").select("id", "url", "html", "template")
    texts = found.mapInArrow(_texts, "id long, url string, text string")
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
