"""Main text of web pages by two passes over their text blocks.

The first pass labels each block by stop-word density, length and link density;
short blocks it cannot decide take the label of the nearest decided neighbour.
Markup narrows the choice beforehand: blocks inside menus, page headers and
footers, side columns, forms, adverts, notices and reader comments are out. Where
a page marks its article, the rest of the article is the main text as it stands.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from growthlens.llm.frames import add_columns

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was we were which with you "
    "aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für ich im ist mit nach nicht noch sich sie sind so um und von war wie wird zu zum zur "
    "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que qui sa se ses son sur un une vous "
    "al como con del el ella en es esta este la las lo los más me mi no nos o para pero por que se si sin sobre su sus también una uno y ya".split()
)
# Elements whose text is never shown as prose.
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas audio video select option button textarea datalist".split())
# Elements that may stand in the head; anything else ends it, as its end tag may be left out.
HEAD_PARTS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
# Elements that hold the page's frame rather than its article.
FRAME = frozenset("nav footer aside menu dialog header".split())
# Whole class, id and role names that mark such parts, with "-" for "_".
FRAME_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts adbox banner breadcrumb breadcrumbs comment comments commentlist complementary contentinfo cookie cookies consent "
    "disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup "
    "promo promoted promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets "
    "ad-banner ad-container ad-slot ad-unit comment-list comments-area cookie-banner cookie-bar cookie-consent cookie-notice main-nav nav-menu related-articles related-posts "
    "share-buttons sidebar-left sidebar-right site-footer site-header site-nav site-navigation social-links social-share widget-area".split()
)
# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a start tag of the same kind closes.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

LONG_CHARS = 140
STOP_HIGH, STOP_LOW = 0.20, 0.05
LINKS_HIGH = 0.5


class _Place(NamedTuple):
    """What the open elements say of the text inside them."""

    tag: str = ""
    hidden: bool = False
    heading: bool = False
    article: bool = False
    framed: bool = False
    framed_outside: bool = False
    form: bool = False


class Block(NamedTuple):
    text: str
    linked: int
    place: _Place


class _Blocks(HTMLParser):
    """Splits a page into blocks of text with what the markup says of each.

    Each open element keeps what holds for everything inside it, so the work
    does not depend on how deeply a page is nested.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Place] = [_Place()]
        self.count: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD_PARTS and self.open[-1].tag == "head":
            self.pop()
        if tag in BLOCKS:
            self.end_block()
            if any(place.tag == "p" for place in self.open[-8:]):
                self.close_tag("p")
        elif tag == "br":
            self.parts.append(" ")
        if tag in SIBLINGS and self.open[-1].tag in SIBLINGS[tag]:
            self.pop()
        if tag not in VOID:
            self.push(tag, attrs)

    def push(self, tag: str, attrs: list) -> None:
        around = self.open[-1]
        framed = tag in FRAME and not (tag == "header" and around.article) or self.marked_frame(tag, attrs)
        inner = tag in ("article", "main")
        self.count[tag] += 1
        self.open.append(_Place(
            tag, around.hidden or tag in HIDDEN, around.heading or tag in HEADINGS, around.article or inner,
            framed if inner else around.framed or framed, around.framed_outside or inner and around.framed, tag == "form" or around.form and not inner))

    def pop(self) -> None:
        self.count[self.open.pop().tag] -= 1

    def marked_frame(self, tag: str, attrs: list) -> bool:
        """Whether attributes mark a part of the frame; names never mark an outermost article or its header."""
        if tag in ("html", "body", "main") or tag == "header" and self.open[-1].article:
            return False
        named = tag != "article" or self.count["article"] > 0
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if named and name in ("class", "id", "role") and value and FRAME_NAMES.intersection(value.lower().replace("_", "-").split()):
                return True
        return False

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # the only elements that a slash closes
            self.close_tag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.close_tag(tag)

    def close_tag(self, tag: str) -> None:
        while self.count[tag]:
            last = self.open[-1].tag
            self.pop()
            if last == tag:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.pop()
        if self.open[-1].hidden:
            return
        self.parts.append(data)
        if self.count["a"]:
            self.linked += len(data.strip())

    def end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        self.parts = []
        linked, self.linked = self.linked, 0
        if text:
            self.blocks.append(Block(text, linked, self.open[-1]))

    def finish(self) -> list[Block]:
        self.close()
        self.end_block()
        return self.blocks


def decide(block: Block) -> bool | None:
    """First pass: True for main text, False for the rest, None if the block is too short to tell."""
    words = block.text.lower().split()
    if block.linked > LINKS_HIGH * len(block.text) and not block.place.heading:
        return False
    density = sum(w.strip(".,;:!?()\"'»«") in STOP_WORDS for w in words) / len(words)
    if len(block.text) >= LONG_CHARS:
        return True if density >= STOP_LOW else None
    return True if density >= STOP_HIGH and len(words) >= 10 else None


def main_text(html: str | None) -> str:
    """Main text of one page: its blocks in page order, one per line; empty if there is none."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    blocks = parser.finish()
    blocks = [b for b in blocks if not b.place.framed]
    blocks = [b for b in blocks if not b.place.framed_outside] or blocks
    # A form is part of the frame, unless it holds the article or the whole page.
    blocks = [b for b in blocks if not b.place.form] or blocks
    if marked := [b.text for b in blocks if b.place.article]:
        return "\n".join(marked)
    labels = [decide(b) for b in blocks]
    if True not in labels:  # perhaps a language without known stop words: long blocks are the main text
        labels = [True if x is None and len(b.text) >= LONG_CHARS else x for x, b in zip(labels, blocks, strict=True)]
    decided = [k for k, x in enumerate(labels) if x is not None]
    kept, after = [], 0
    for k, block in enumerate(blocks):
        label = labels[k]
        if label is None:
            while after < len(decided) and decided[after] < k:
                after += 1
            near = [(abs(d - k), not labels[d]) for d in decided[max(0, after - 1) : after + 1]]
            label = not min(near)[1] if near else True
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_pages(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole html.

    Null, empty and text-free pages give an empty text. Character references are
    decoded and white space inside a block becomes one space. A page whose
    blocks are all too short to decide keeps them all. Of two equally near
    decided neighbours, main text wins. Equal pages give equal texts.
    """
    return add_columns(pages, "text string", lambda batch: [pa.array([main_text(x.as_py()) for x in batch.column(html)], pa.string())], keep)
