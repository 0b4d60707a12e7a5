"""Main text of web pages by two passes over their blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.tables import without

#: Frequent function words of English, German, French, Spanish and Portuguese.
STOP_WORDS = frozenset(
    """the of and to in is that for it was on are with as be by at this from or
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un une du que est pour qui dans par plus pas au sur
    el los las del se con por una para es al lo como más su
    o a os as do da em um uma não dos ao na no""".split()
)
#: Elements whose text is never read.
UNREAD = frozenset("script style noscript template svg math iframe object canvas button select textarea title".split())
#: Elements that end a block of text where they begin and end.
BLOCKS = frozenset(
    """address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: The open elements that a start tag ends, as their end tags may be left out.
ENDS = {
    "li": frozenset(["li"]),
    **dict.fromkeys(("dt", "dd"), frozenset(["dt", "dd"])),
    **dict.fromkeys(("td", "th"), frozenset(["td", "th"])),
    "tr": frozenset(["td", "th", "tr"]),
    **dict.fromkeys(("thead", "tbody", "tfoot"), frozenset(["td", "th", "tr", "thead", "tbody", "tfoot"])),
}
#: Elements that an item of a list may have left open when the next one ends it.
LOOSE = frozenset("address div p".split())
OUTSIDE = frozenset("nav footer aside form dialog".split())
#: Words that tell what a container is for.  They count if they are a whole class name or id, alone or with words
#: of place and form: ``widget-area`` and ``site-footer``, but not ``has-sidebar`` or ``elementor-widget``.
TALK = r"comments?|disqus|replies"
ASIDE = (
    r"ads?|advert\w*|sponsor\w*|banner|cookies?|consent|notices?|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead"
    r"|promo\w*|related|share|sharing|social|newsletter|subscribe|signup|popup|modal|widgets?|toolbar|pagination"
)
PLACE = "site|page|global|main|primary|secondary|top|bottom|mobile|desktop|google|posts?|entry|article|user"
FORM = (
    r"area|list|box|bar|block|container|wrap|wrapper|section|inner|region|row|items?|links?|icons?|buttons?|posts?|articles?|stories"
    r"|form|slot|unit|media|top|bottom|overlay|trail|[\dx]+"
)
PURPOSE = re.compile(rf"(?!(?:page|posts?|entry|article)-header)(?:(?:{PLACE})-)*(?:(?P<talk>{TALK})|{ASIDE})(?:-(?:{TALK}|{ASIDE}|{FORM}))*")
#: Class names of articles in pages that mark them by a microformat.
ENTRIES = frozenset("hentry h-entry".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Letters of scripts that put no blanks between words; two of them count as a word.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORDS = re.compile(rf"[{UNSPACED}]{{1,2}}|[^\W{UNSPACED}]+")
SENTENCE_ENDS = re.compile(r"[.!?…]+(?=\s|$)|[。！？।؟]")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Block(NamedTuple):
    """A text, or with none the place of a menu or the like.  ``depth`` counts the elements around
    it, ``low`` the fewest that were open since the block before."""

    text: str
    linked: int
    heading: bool
    mark: int
    depth: int
    low: int


class Mark(NamedTuple):
    """A container whose class or id tells against its text: the next one around it, whether
    it or any around it is for comments, and how many there are."""

    parent: int
    talk: bool
    depth: int


class PageBlocks(HTMLParser):
    """Collects the blocks of text outside menus, headers, footers, forms and the like."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int]] = []
        self.names: Counter[str] = Counter()
        self.marks, self.mark = [Mark(0, False, 0)], 0
        self.holders: dict[str, set[int]] = {"article": set(), "main": set()}
        self.outside = self.articles = self.linked = self.low = 0
        self.parts: list[str] = []
        self.heading = False
        #: How many elements were open where the current link began, and each element that isn't read.
        self.anchor: int | None = None
        self.unread: list[tuple[str, int]] = []
        self.ends: Counter[str] = Counter()

    def read(self, html: str) -> list[Block]:
        """The blocks of a page."""
        self.ends.update(tag.lower() for tag in re.findall(r"</([a-zA-Z]+)", html))
        self.feed(html)
        self.close()
        self._end_block()
        return self.blocks

    def _add(self, text: str) -> None:
        self.blocks.append(Block(text, self.linked, self.heading, self.mark, len(self.open), self.low))
        self.low = len(self.open)

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self._add(text)
        self.parts, self.linked, self.heading = [], 0, False

    def _is_outside(self, tag: str, attrs: dict[str, str | None]) -> bool:
        hidden = "hidden" in attrs or bool(HIDDEN.search(attrs.get("style") or ""))
        return hidden or tag in OUTSIDE or tag == "header" and not self.articles or attrs.get("role") in ROLES

    def _new_mark(self, tag: str, attrs: dict[str, str | None]) -> int:
        """The mark that holds inside an element; an article's own class counts only within another article."""
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().replace("_", "-").split()
        article = tag == "article" or attrs.get("role") == "article" or not ENTRIES.isdisjoint(names)
        if (article or tag == "main") and not self.outside:
            self.holders["article" if article else "main"].add(self.mark)
        found = [m for m in map(PURPOSE.fullmatch, names) if m]
        # a part of a comment, such as comment__body, is named after it
        found += [m for name in names if "--" in name and (m := PURPOSE.fullmatch(name.split("--")[0])) and m["talk"]]
        if not found or tag in ("html", "body", "main", "header") or article and all(name != "article" for name, *_ in self.open):
            return self.mark
        around = self.marks[self.mark]
        self.marks.append(Mark(self.mark, around.talk or any(m["talk"] for m in found), around.depth + 1))
        return len(self.marks) - 1

    def _leave(self, at: int) -> None:
        """Close the open elements from ``at`` on."""
        while len(self.open) > at:
            name, outside, self.mark = self.open.pop()
            self.names[name] -= 1
            self.outside -= outside
            self.articles -= name in ("article", "main")
        self.low = min(self.low, at)
        if self.anchor is not None and self.anchor > at:
            self.anchor = None
        while self.unread and self.unread[-1][1] > at:
            self.unread.pop()

    def _end_open(self, tag: str) -> None:
        """Close what the start of ``tag`` ends: a paragraph, a heading before a heading, or the item, cell or row before it."""
        if self.open and (self.open[-1][0] == "p" or tag in HEADINGS and self.open[-1][0] in HEADINGS):
            self._leave(len(self.open) - 1)
        ended, last = ENDS.get(tag, ()), None
        for at in range(len(self.open) - 1, -1, -1) if any(self.names[name] for name in ended) else ():
            name = self.open[at][0]
            if name in ended:
                last = at
                if ENDS[name] == ended:
                    break
            elif name == "table" or tag in ("li", "dt", "dd") and name not in LOOSE:
                break
        if last is not None:
            self._leave(last)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNREAD:
            # one that never ends hides nothing, and a button ends the one before
            if self.ends[tag] and (tag, "button") != (self.unread[-1][0] if self.unread else "", tag):
                self.unread.append((tag, len(self.open)))
        elif tag == "a":
            named = dict(attrs)
            self.anchor = None if "href" not in named and ("name" in named or "id" in named) else len(self.open)
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self._end_block()
            self._end_open(tag)
            self.heading = tag in HEADINGS
            named = dict(attrs)
            outside, mark = self._is_outside(tag, named), self._new_mark(tag, named) if named or tag in self.holders else self.mark
            if tag in VOID:
                return
            self.open.append((tag, outside, self.mark))
            self.names[tag] += 1
            self.outside += outside
            self.mark = mark
            self.articles += tag in ("article", "main")
            if outside and self.outside == 1:
                self._add("")

    def handle_endtag(self, tag: str) -> None:
        self.ends[tag] -= 1
        if tag in UNREAD:
            for at in range(len(self.unread) - 1, -1, -1):
                if self.unread[at][0] == tag:
                    del self.unread[at:]
                    break
        elif tag == "a":
            self.anchor = None
        elif tag in BLOCKS:
            self._end_block()
            if self.names[tag]:
                while self.open[-1][0] != tag:
                    self._leave(len(self.open) - 1)
                self._leave(len(self.open) - 1)

    def handle_data(self, data: str) -> None:
        if not self.unread and not self.outside:
            self.parts.append(data)
            if self.anchor is not None:
                self.linked += len(data.strip())

    def unmarked(self) -> set[int]:
        """The marks that do not tell against a block; 0 is that of a block without any.

        Containers of articles are not judged by their names, unless another
        article stands in fewer such containers, or the articles are comments
        on a text outside of them.
        """
        free = {0}
        for holders in self.holders.values():
            least = min((self.marks[m][1:] for m in holders), default=(False, 0))
            if least[0] and any(block.text and block.mark == 0 for block in self.blocks):
                continue
            for mark in holders:
                while self.marks[mark][1:] <= least and mark not in free:
                    free.add(mark)
                    mark = self.marks[mark].parent
        return free


def _first_pass(
    blocks: list[Block], free: set[int], min_words: int, min_run: int, min_stop_share: float, max_link_share: float
) -> tuple[list[bool | None], set[int]]:
    """Whether each block is main text, None if it is too short or too odd to tell, and which of these are like lists of keywords."""
    labels: list[bool | None] = [None if b.text and b.mark in free and b.linked <= max_link_share * len(b.text) else False for b in blocks]
    words = [WORDS.findall(block.text.lower()) if label is None else [] for block, label in zip(blocks, labels)]
    # paragraphs side by side in one container are as long as all of them together
    run, length = [], []
    for at, block in enumerate(blocks):
        if not at or block.depth != blocks[at - 1].depth or block.low < block.depth - 1:
            length.append(0)
        run.append(len(length) - 1)
        length[-1] += len(words[at])
    stops = [sum(word in STOP_WORDS for word in found) >= min_stop_share * len(found) for found in words]
    long = [at for at, block in enumerate(blocks) if len(words[at]) >= min_words and length[run[at]] >= min_run and not block.heading]
    known = 2 * sum(len(words[at]) for at in long if stops[at]) >= sum(len(words[at]) for at in long)
    lists = set()
    for at in long:
        if stops[at]:
            labels[at] = True
        elif not SENTENCE_ENDS.search(blocks[at].text):
            lists.add(at)
        elif not known and blocks[at].linked <= max_link_share / 2 * len(blocks[at].text):
            labels[at] = True
    return labels, lists


def _nearest(blocks: list[Block], labels: list[bool | None]) -> list[tuple[float, int, bool]]:
    """For each block, how far the last decided one up to it is, in elements to leave and enter and in blocks, and whether that isn't main text."""
    found, depth, low, steps, label = [], None, 0, 0, True
    for block, known in zip(blocks, labels):
        low, steps = min(low, block.low), steps + 1
        if known is not None:
            depth, low, steps, label = block.depth, block.depth, 0, known
        found.append((float("inf") if depth is None else depth + block.depth - 2 * low, steps, not label))
    return found


def main_text(html: str, min_words: int = 10, min_run: int = 30, min_stop_share: float = 0.15, max_link_share: float = 0.5) -> str:
    """The main text of a page, its blocks joined by empty lines.

    A first pass decides what it can.  Mostly links is not main text, nor is
    what stands in menus, page headers, footers, sidebars, forms, adverts,
    notices and comments, but no article is left out for the class of what it
    stands in if the page has no other.  Blocks of ``min_words`` words are main
    text if a ``min_stop_share`` of them are function words and they have
    ``min_run`` words together with the blocks beside them in their container.
    In a page whose long blocks mostly lack the known function words, its
    language is another one and sentences with few links are main text.

    A second pass gives every other block the label of the nearest decided one
    before or after it.  Near means few elements to leave and enter on the way,
    then few blocks; if both are equally near, main text wins.  So a short
    paragraph goes with its article, and a short notice in a container of its
    own with the menu or footer beside it.  A longer block with neither function
    words nor sentences, such as a list of keywords, is main text only right
    beside other main text in its container.  In a page where the first pass
    finds no main text, shorter blocks decide, and if there are none, all that
    it left open is main text.
    """
    parser = PageBlocks()
    blocks, free = parser.read(html), parser.unmarked()
    for least in (min_run, min_words):
        labels, lists = _first_pass(blocks, free, min_words, least, min_stop_share, max_link_share)
        if True in labels:
            break
    else:
        return "\n\n".join(block.text for block, label in zip(blocks, labels) if label is None)
    # backwards, the fewest elements open since the block before are those until the block after
    turned = [block._replace(low=after.low) for block, after in zip(blocks, blocks[1:])] + blocks[-1:]
    nearest = map(min, _nearest(blocks, labels), reversed(_nearest(turned[::-1], labels[::-1])))
    return "\n\n".join(
        block.text for at, (block, (away, _, other)) in enumerate(zip(blocks, nearest)) if not other and (away <= 2 or at not in lists)
    )


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each, in place of the HTML and of any ``text`` column.

    ``main_text`` tells how it is found.  Null and empty pages, and pages with
    nothing but menus and the like, give an empty text.  Character references
    are decoded; broken or unclosed markup is read as far as it goes.  Repeated
    rows each get the same result.
    """
    kept = without(pages, html_col, "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [main_text(html.as_py() or "") for html in part.columns[-1]]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.string())], [*part.schema.names[:-1], "text"])

    columns = [kept[f"`{c}`"] for c in kept.columns]
    return pages.select(*columns, F.col(html_col).alias("_html")).mapInArrow(scan, kept.schema.add("text", "string"))
