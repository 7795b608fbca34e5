"""Main text of web pages by scoring the elements that hold its paragraphs."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.llm.batches import add_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
# Elements that never hold article text.
SKIPPED = frozenset(
    "head title script style noscript template nav aside footer button select textarea option iframe object svg "
    "canvas audio video map dialog menu".split()
)
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary dialog alert alertdialog search menu".split())
# Words in a class or id that mark page furniture.
FURNITURE = frozenset(
    "ad ads adv advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner menu nav "
    "navbar navigation breadcrumb breadcrumbs sidebar footer cookie cookies consent gdpr notice notices popup modal overlay "
    "newsletter subscribe subscription signup login social share sharing related recommended recommendations comment "
    "comments disqus replies respond pagination pager toolbar widget search masthead topbar".split()
)
# Of these, the words that mark what readers wrote, often more than the article.
READERS = frozenset("comment comments disqus replies respond".split())
# Names that begin so tell what a page has or is about, not what the element is: has-sidebar, no-comments, tag-social.
ABOUT = frozenset("has no not with without tag category".split())
ARTICLE = frozenset(("article", "main"))
ROOTS = frozenset(("html", "body"))
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr main menu nav ol p pre section table ul".split()
)
# An opening tag ends an open element of the same family, unless a nearer element of the second set holds it.
SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
}
# Tags that tell an element's kind without attributes.
TELLING = SKIPPED | {"header", "form"}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# Characters of a paragraph that tells a story by itself, and the share of link text from which a section is a list of links.
PARAGRAPH = 100
MANY_LINKS = 0.3

_NAMES = re.compile(r"[^0-9A-Za-z]+|(?<=[a-z])(?=[A-Z])")
_TAG = re.compile(r"<[A-Za-z/!?]")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


# What an element is taken for by its tag and attributes.
TEXT, DOUBTED, READER_TEXT, NEVER = range(4)


class Element:
    __slots__ = ("tag", "parent", "number", "kind", "skipped", "doubted", "block", "aside", "main", "article", "points", "chars", "link_chars", "weight")

    def __init__(self, tag: str, parent: Element | None, number: int = 0, kind: int = TEXT, aside: bool = False) -> None:
        self.tag, self.parent, self.number, self.kind = tag, parent, number, kind
        self.skipped = kind == NEVER or parent is not None and parent.skipped
        # The nearest element from here outwards that looks like furniture.
        self.doubted = self if kind in (DOUBTED, READER_TEXT) else parent and parent.doubted
        # The nearest element from here outwards that isn't inline.
        self.block = parent.block if parent and tag in INLINE else self
        self.aside = aside
        # Whether it is or holds a ``main`` or an ``article`` that its surroundings cast doubt on.
        self.main = self.article = False
        self.points = self.weight = 0.0
        self.chars = self.link_chars = 0

    def ancestors(self) -> list[Element]:
        """The element and all that hold it, the nearest first."""
        found, element = [], self
        while element:
            found.append(element)
            element = element.parent
        return found

    def link_share(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


def paragraph_points(text: str, linked: int) -> float:
    """Points for a text's length and commas, less the share of its ``linked`` characters."""
    return (1 + text.count(",") + min(len(text) // 100, 3)) * (1 - min(linked / len(text), 1.0))


class PageReader(HTMLParser):
    """Collects a page's blocks of text, each with the element that holds it.

    Text in elements that look like furniture is only weighed, except in those
    whose numbers are in ``spared``.
    """

    def __init__(self, spared: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.spared = spared
        self.elements = [Element("#page", None)]  # in page order, so each before what it holds
        self.open = self.elements[:]
        self.open_tags: Counter[str] = Counter()
        self.total = 0.0
        self.aside: list[str] = []
        self.aside_linked = 0
        self.aside_in: Element | None = None
        self.blocks: list[tuple[Element, str, int]] = []
        self.words: list[str] = []
        self.linked = 0
        self.comments_end = True

    def parse_comment(self, i: int, report: int = 1) -> int:
        """A comment without an end stops at the next tag's end; the page is searched for a missing end once."""
        end = super().parse_comment(i, report) if self.comments_end else -1
        self.comments_end = end >= 0
        return end if end >= 0 else self.parse_bogus_comment(i, report)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def _within_article(self) -> bool:
        return any(self.open_tags[tag] for tag in ARTICLE)

    def _kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, bool]:
        """What an element is taken for, and whether its names tell of page furniture."""
        if tag in SKIPPED or tag == "header" and not self._within_article():
            return NEVER, True
        if tag in ROOTS:
            return TEXT, False
        given = {k: v or "" for k, v in attrs}
        if "hidden" in given or given.get("aria-hidden") == "true" or _HIDDEN.search(given.get("style", "")):
            return NEVER, True
        role = given.get("role", "").lower()
        if role in SKIPPED_ROLES:
            return NEVER, True
        found = set()
        for name in f"{given.get('class', '')} {given.get('id', '')}".split():
            words = [w.lower() for w in _NAMES.split(name) if w]
            if words and (len(words) == 1 or words[0] not in ABOUT):
                found.update(FURNITURE.intersection(words))
        if len(self.elements) in self.spared or tag == "main" or tag == "article" and not self.open_tags["article"]:
            return TEXT, bool(found)
        if found & READERS:
            return READER_TEXT, True
        return DOUBTED if found or tag == "form" or role == "form" else TEXT, bool(found)

    def _weigh_aside(self) -> None:
        """Give the paragraph points of text in doubted elements to the nearest of them."""
        text = " ".join("".join(self.aside).split())
        if text:
            points = paragraph_points(text, self.aside_linked)
            self.total += points
            self.aside_in.weight += points
        self.aside, self.aside_linked = [], 0

    def end_block(self) -> None:
        if self.aside:
            self._weigh_aside()
        text = " ".join("".join(self.words).split())
        if text:
            holder = self.open[-1].block
            linked = min(self.linked, len(text))
            self.blocks.append((holder, text, linked))
            points = paragraph_points(text, self.linked)
            self.total += points
            holder.chars += len(text)
            holder.link_chars += linked
            own = holder.tag not in PARAGRAPH_ENDS or holder.tag in ("div", "section", *ARTICLE) or not holder.parent
            (holder if own else holder.parent).points += points
        self.words, self.linked = [], 0

    def end_page(self) -> None:
        """Pass what elements have gathered to those around them, half of the points with each step."""
        self.end_block()
        for element in reversed(self.elements[1:]):
            around = element.parent
            around.points += element.points / 2
            around.chars += element.chars
            around.link_chars += element.link_chars
            around.main |= element.main
            around.article |= element.article
            if element.weight and around.doubted:
                around.doubted.weight += element.weight

    def _pop_to(self, at: int) -> None:
        closed = self.open[at:]
        if any(e.tag not in INLINE for e in closed):
            self.end_block()
        self.open_tags.subtract(e.tag for e in closed)
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
            return
        ends, within = (("p",), ("button", "table", "td", "th", *ARTICLE)) if tag in PARAGRAPH_ENDS else SIBLINGS.get(tag, ((), ()))
        if any(self.open_tags[e] for e in ends):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in ends:
                    self._pop_to(at)
                    if tag != "tr":
                        break
                elif self.open[at].tag in within:
                    break
        if tag not in INLINE:
            self.end_block()
        if tag not in VOID:
            holder = self.open[-1]
            kind, aside = (NEVER, True) if holder.skipped else self._kind(tag, attrs) if attrs or tag in TELLING else (TEXT, False)
            element = Element(tag, holder, len(self.elements), kind, aside)
            self.elements.append(element)
            self.open.append(element)
            self.open_tags[tag] += 1
            if tag in ARTICLE and element.doubted and not element.skipped:
                element.main, element.article = tag == "main", True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes only void elements, as in browsers

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._pop_to(at)
                return
            if tag in INLINE and self.open[at].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        holder = self.open[-1]
        if holder.skipped:
            return
        if holder.doubted:
            self.aside.append(data)
            self.aside_in = holder.doubted
            self.aside_linked += len(data) if self.open_tags["a"] else 0
            return
        self.words.append(data)
        if self.open_tags["a"]:
            self.linked += len(data)

    def misjudged(self) -> frozenset[int]:
        """The numbers of doubted elements that hold the article after all.

        These hold ``main``, or most of the page's paragraph points while no
        other article is in sight.  Readers' comments can outweigh an article
        without tags of its own, so a paragraph of some length outside also
        counts as one for them.
        """

        def holds_main(e: Element) -> bool:
            return e.main or e.tag == "form" and e.article

        heavy = [e for e in self.elements if e.doubted is e and e.weight and (holds_main(e) or 2 * e.weight > self.total)]
        if not heavy:
            return frozenset()
        articles = [e.number for e in self.elements if e.tag in ARTICLE and e.chars]
        around = {self.elements[0].number: 0}  # how many of these hold each element
        for e in self.elements[1:]:
            around[e.number] = around[e.parent.number] + (e.tag in ARTICLE and e.chars > 0)
        story = any(len(text) >= PARAGRAPH and holder.link_share() < MANY_LINKS for holder, text, _ in self.blocks)
        return frozenset(
            e.number for e in heavy if holds_main(e) or around[e.number] == len(articles) and not (story and e.kind == READER_TEXT)
        )


def read_page(html: str) -> PageReader:
    """Read a page, and once more if elements that looked like furniture turn out to hold the article."""
    # A tag that the page ends in is no text.
    unfinished = _TAG.search(html, html.rfind(">") + 1)
    html = html[: unfinished.start()] if unfinished else html

    def read(spared: frozenset[int]) -> PageReader:
        page = PageReader(spared)
        page.feed(html)
        page.close()
        page.end_page()
        return page

    page = read(frozenset())
    spared = page.misjudged()
    return read(spared) if spared else page


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by empty lines; empty if there is none."""
    page = read_page(html or "")
    if not page.blocks:
        return ""
    holders: dict[Element, None] = {}
    for holder, _, _ in page.blocks:
        while holder and holder not in holders:
            holders[holder] = None
            holder = holder.parent
    best = max((e for e in holders if e.tag not in INLINE), key=Element.score)
    path = best.ancestors()
    whole = next((e for e in reversed(path) if e.tag in ARTICLE), None)

    # Other articles right beside it belong to the page's text too, and alone if this one's names tell of furniture.
    beside = {e for e in holders if whole and e.tag == whole.tag and e.parent is whole.parent and not e.aside and e.link_share() < MANY_LINKS}
    articles = beside if beside and whole.aside else beside | {whole}
    around = set(path)
    # For each element the outermost one around it that counts as a part of the page.
    parts: dict[Element, Element | None] = {page.elements[0]: None if whole or best.parent else best}
    for e in page.elements[1:]:
        parts[e] = parts[e.parent] or (e if (e in articles if whole else e is best or e not in around) else None)

    def belongs(holder: Element, text: str, linked: int) -> bool:
        """Whether a block is in the article, or else in the best element or a part around it that isn't mostly links."""
        part = parts[holder]
        if whole or part is best:
            return part is not None
        if part is None:
            return linked < MANY_LINKS * len(text)
        return part.link_share() < MANY_LINKS or part.tag in HEADINGS and part.parent is best.parent

    return "\n\n".join(block[1] for block in page.blocks if belongs(*block))


def extract_main_text(df: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each whole page.

    Menus, headers, footers, side columns, notices, adverts, forms, scripts,
    comments of readers and hidden elements are left out.  A class, id or form
    tag never drops an ``article``, ``main`` or an element that holds most of
    the page's text.  Paragraphs pass
    points for their length and commas to the elements around them, discounted
    by the share of link text.  The whole ``article`` or ``main`` around the
    best element is kept, and others right beside it; without one, the best
    element and all text outside it that isn't mostly links.
    Null and empty pages, and pages without text, give an empty text.  The time
    a page takes grows with its length, however deep or broken its markup is.
    """

    def compute(pages: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(p.as_py()) for p in pages], pa.string())]

    return add_columns(df, html, "text string", compute, keep)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page its address, main text and length in characters."""
    found = extract_main_text(pages, keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
