"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered by the share that lies in links. Content sits where many
dense elements share a parent, so the element whose children's densities add up to the most holds the article. The
lowest density on the way from it up to the body is the least that neighbours need to count as parts of the same
article.

Tags and names such as "sidebar" mark what surrounds an article, but also wrappers of whole pages ("has-sidebar"). So the
article's place is looked for first, and marked elements around it are kept.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from msgsql.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements whose text isn't part of what a page says.
UNREAD = frozenset("head script style noscript template button select textarea iframe object svg canvas audio video title".split())
#: Elements that surround an article.
ASIDE = frozenset("nav footer aside dialog menu".split())
#: Words in a class, id or role that mark what surrounds an article.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?s?|banner|cookies?|consent|gdpr|notices?|"
    r"alert|popup|modal|newsletter|subscribe|subscription|paywall|nav(?:bar|igation)?|menu|breadcrumbs?|sidebar|side|footer|masthead|"
    r"comments?|commentlist|disqus|replies|respond|responses|discussion|related|recommended|share|sharing|social|toolbar|pagination|"
    r"complementary|contentinfo|search|login|widget|hidden)(?=$|[\s_-]|\d)", re.I)
#: Of these words, the ones that hardly ever name what an article is about. Others, such as "discussion", may be the name of
#: one of its sections.
SURROUNDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|sponsor(?:ed)?|cookies?|gdpr|popup|modal|newsletter|paywall|nav(?:bar|igation)?|menu|breadcrumbs?|"
    r"sidebar|footer|masthead|comments?|commentlist|disqus|respond|share|sharing|toolbar|pagination|complementary|contentinfo|widget)"
    r"(?=$|[\s_]|-(?!\w*by-)|\d)", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A part of an article with a name that may be its topic is prose if it has so many characters per tag, and at most this
#: share of them in links.
PROSE_DENSITY, PROSE_LINKS = 20, 0.3
#: How surely an element is none of the article: a name that only holds such a word is often a wrapper's.
PERHAPS, LIKELY = 1, 2
#: Start tags that end an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("html body table ul ol dl div article section main".split())


class Element:
    __slots__ = ("tag", "parent", "unread", "mark", "topic", "skip", "link", "children", "own_chars", "own_tags", "chars", "link_chars", "tags", "link_tags",
                 "density", "total", "first", "last")

    def __init__(self, tag: str, parent: Element | None, unread: bool, mark: int, link: bool):
        self.tag, self.parent, self.unread, self.mark, self.link = tag, parent, unread, mark, link
        self.skip, self.topic = unread, False
        self.children: list[Element] = []
        self.own_chars = self.own_tags = self.chars = self.link_chars = self.tags = self.link_tags = self.first = self.last = 0
        self.density = self.total = 0.0


class PageReader(HTMLParser):
    """Collects a page's elements and its blocks of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = self.top = Element("html", None, False, 0, False)
        self.order = [self.top]
        self.texts: list[str | None] = []  # None parts two blocks

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag in VOID:
            if tag not in INLINE:
                self.texts.append(None)
            elif tag in ("br", "wbr"):
                self.texts.append(" " if tag == "br" else "")
            self.at.own_tags += 1
            return
        block = tag not in INLINE
        if block:
            self._end_open({"p"} | ENDS.get(tag, set()))
            self.texts.append(None)
        up = self.at
        aside = tag in ASIDE or (tag == "header" and not self._inside("article"))
        self.at = Element(tag, up, up.unread or tag in UNREAD, LIKELY if aside else self._mark(tag, attrs), up.link or tag == "a")
        self.at.topic = bool(self.at.mark) and not aside and self._may_be_topic(attrs)
        self.at.first = len(self.texts)
        up.children.append(self.at)
        self.order.append(self.at)

    def _mark(self, tag: str, attrs: list) -> int:
        if tag in ("article", "main", "p") or tag in INLINE or tag in HEADINGS:
            return 0
        mark = PERHAPS if tag == "form" else 0
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and value and re.search(r"display\s*:\s*none", value):
                return LIKELY
            if name in ("class", "id", "role") and value and MARKS.search(value):
                if any(MARKS.match(word) for word in value.split()):
                    return LIKELY
                mark = PERHAPS
        return mark

    def _may_be_topic(self, attrs: list) -> bool:
        """Whether the marks may name the topic of a section instead of what it is for."""
        for name, value in attrs:
            if name in ("hidden", "aria-hidden") or name == "style" and value and "none" in value:
                return False
            if name in ("class", "id", "role") and value and SURROUNDS.search(value):
                return False
        return True

    def _inside(self, tag: str) -> bool:
        x = self.at
        while x and x.tag != tag:
            x = x.parent
        return x is not None

    def _end_open(self, tags: set[str]) -> None:
        x = self.at
        while x.parent and x.tag not in tags and x.tag not in SCOPES:
            x = x.parent
        if x.parent and x.tag in tags:
            self._close(x)

    def _close(self, element: Element) -> None:
        while True:
            x, self.at = self.at, self.at.parent
            x.last = len(self.texts)
            if x is element:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.texts.append(None)
        x = self.at
        while x.parent and x.tag != tag:
            x = x.parent
        if x.parent:
            self._close(x)

    def handle_data(self, data: str) -> None:
        if self.at.unread:
            return
        self.texts.append(data)
        self.at.own_chars += len(data) - data.count(" ")

    def finish(self) -> None:
        self.close()
        while self.at.parent:
            self._close(self.at)
        self.top.last = len(self.texts)


def measure(page: PageReader) -> None:
    """Densities of all elements, children before parents. Skipped ones count as if they had no text."""
    for x in page.order:
        x.chars = 0 if x.skip else x.own_chars
        x.link_chars, x.tags, x.link_tags = x.chars * x.link, x.own_tags, 0
        x.density = x.total = 0.0
    for x in reversed(page.order):
        if x.parent:
            up = x.parent
            up.chars, up.link_chars = up.chars + x.chars, up.link_chars + x.link_chars
            up.tags, up.link_tags = up.tags + x.tags + 1, up.link_tags + x.link_tags + x.link
    body = page.top
    linked = body.link_chars / max(1, body.chars)
    for x in page.order:
        if x.chars:
            plain = max(1, x.chars - x.link_chars)
            base = math.log(x.chars * x.link_chars / plain + linked * x.chars + math.e)
            ratio = x.chars / max(1, x.link_chars) * max(1, x.tags) / max(1, x.link_tags)
            x.density = x.chars / max(1, x.tags) * max(0.0, math.log(max(ratio, 1.0)) / base)
        if x.parent:
            x.parent.total += x.density


def skip_marked(page: PageReader, least: int) -> None:
    """Skips all elements with such a mark, and what is in them."""
    for x in page.order:
        x.skip = x.unread or x.mark >= least or (x.parent is not None and x.parent.skip)


def keep_wrappers(page: PageReader) -> None:
    """Takes the marks off the elements around the article, and skips all others that have one."""
    for least in (PERHAPS, LIKELY, LIKELY + 1):
        skip_marked(page, least)
        measure(page)
        # A main or article element says where the article is; without one it is where the text is densest.
        named = [x for tag in ("main", "article") for x in page.order if x.tag == tag and not x.skip and x.chars]
        if named and least == PERHAPS:
            if keep_topics(page):
                skip_marked(page, PERHAPS)
                measure(page)
            return  # no marks around it
        if named or least > PERHAPS:
            core = max(named or page.order, key=lambda x: x.chars if named else x.total)
            if core.chars:
                break
    else:
        return
    around = core
    while around:
        around.mark, around = 0, around.parent
    keep_topics(page, core)
    skip_marked(page, PERHAPS)
    measure(page)


def keep_topics(page: PageReader, core: Element | None = None) -> bool:
    """Takes the marks off parts of the article that may be named by their topic and read as prose.

    The article is ``core`` and every article or main element. Returns whether there were such parts; then the page must
    be measured again.
    """
    maybe = [x for x in page.order if x.topic and x.mark and (page_part(x) or core and core.first <= x.first < core.last)]
    if maybe:
        skip_marked(page, LIKELY + 1)
        measure(page)
        for x in maybe:
            if x.chars >= PROSE_DENSITY * max(1, x.tags) and x.link_chars <= PROSE_LINKS * x.chars:
                x.mark = 0
    return bool(maybe)


def main_text(html: str | None) -> str:
    """The article of a page, its blocks parted by line feeds; empty if there is none."""
    if not html:
        return ""
    page = PageReader()
    page.feed(html)
    page.finish()
    keep_wrappers(page)
    for x in page.order:
        if x.skip and not x.parent.skip:
            page.texts[x.first:x.last] = [None] * (x.last - x.first)
    shown = [x for x in page.order if not x.skip]
    best = max(shown, key=lambda x: x.total)  # of equals the outermost
    if not best.total:
        best = page.top
    x, least = best, best.density
    while x.parent:
        x = x.parent
        least = min(least, x.density)
    # Neighbours that are as dense as the way to the body belong to the same article, as do those in the same article element.
    while best.parent and best.tag not in ("article", "main") and (
            best.tag in INLINE or page_part(best) or all(c.density >= least for c in best.parent.children if c.chars and c.tag not in INLINE)):
        best = best.parent
    blocks = "".join("\0" if t is None else t.replace("\0", " ") for t in page.texts[best.first:best.last]).split("\0")
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def page_part(x: Element) -> bool:
    """Whether an article or main element lies around this one."""
    while x.parent:
        x = x.parent
        if x.tag in ("article", "main"):
            return True
    return False


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replaces the markup of each row by its article: ``text`` (empty if there is none) and ``n_chars``.

    Other columns stay, but for any of these names. Null and empty pages give empty texts.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*kept, "text", "n_chars"])

    rows = pages.select(*kept, html)
    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(extract, f"{fields}{', ' * bool(kept)}text string, n_chars long")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
