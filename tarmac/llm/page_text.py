"""The main text of web pages, by two passes of rules over their blocks.

The first pass decides blocks by themselves: by what their markup says they are, and by
their length, their share of stop words and their share of linked text.  Running text is
full of stop words and has few links; menus, notices and lists of links are the opposite.
Short blocks, such as headings, tell too little.  The second pass gives them the label of
the nearest block that the first could decide.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a and are as at be but by for from has have in is it not of on or that the this to was were with
als auch auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie sind und von wird zu zum
au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
al como con del el ella los las más no para pero por se sin sobre su una unos y
""".split())

#: A block with fewer words is too short to be decided by its words.
LONG = 10
LEAST_STOP_WORDS = 0.15
MOST_LINKED = 0.4

#: Elements that end a block where they start and end.
_BLOCKS = frozenset("""
address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements without text of the page.
_NO_TEXT = frozenset("audio button canvas iframe noscript object script select style svg template textarea title video".split())
_FRAME_TAGS = frozenset("aside dialog footer form header menu nav".split())
#: Parts of class names and ids that mark the frame around an article.
_FRAME_NAMES = frozenset("""
aside banner breadcrumb breadcrumbs footer form header masthead menu nav navbar navigation pagination search sidebar topbar
""".split())
#: Parts of class names and ids that mark what was added to a page, also inside an article.
_ADDED_NAMES = frozenset("""
ad ads advert advertisement adverts comment comments consent cookie cookies disqus modal newsletter notice notices popup
promo promoted promotion related replies share sharing social sponsor sponsored subscribe widget
""".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A tag that the page breaks off in.
_BROKEN_TAG = re.compile(r"<[A-Za-z/!?][^>]*\Z")

# Where a text stands: in the plain page, in an article, in the frame around it, in something added.
_PAGE, _ARTICLE, _FRAME, _ADDED = range(4)


class _Blocks(HTMLParser):
    """Collects ``(place, text, linked characters)`` of each block with text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int]] = []
        self._open: list[tuple[str, int]] = []
        self._tags = Counter()
        self._text: list[str] = []
        self._linked, self._links = 0, 0

    def _place(self) -> int:
        return self._open[-1][1] if self._open else _PAGE

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text and self._place() != _ADDED:
            self.blocks.append((self._place(), text, self._linked))
        self._text, self._linked = [], 0

    def _place_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        around, given = self._place(), dict(attrs)
        names = {n.lower() for k in ("class", "id", "role") for name in (given.get(k) or "").split()
                 if not name.startswith(("has-", "no-", "with-")) for n in _NAME.findall(name)}
        if around == _ADDED or tag in _NO_TEXT or "hidden" in given:
            return _ADDED
        if tag in ("html", "body"):
            return _PAGE
        if names & _ADDED_NAMES:
            return _ADDED
        if tag in ("article", "main") or given.get("role") == "main":
            return _ARTICLE
        if tag == "header" and around == _ARTICLE:       # the heading of an article
            return _ARTICLE
        return _FRAME if tag in _FRAME_TAGS or names & _FRAME_NAMES else around

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._links += 1
        if tag == "br":
            self._text.append(" ")
        if tag in _BLOCKS:
            self.end_block()
            if self._open and self._open[-1][0] == "p":  # a paragraph ends where the next block starts
                self._close(len(self._open) - 1)
        if tag in _VOID:
            return
        place = self._place_of(tag, attrs)
        if place != self._place():
            self.end_block()
        if tag in _BLOCKS or place != self._place():
            self._open.append((tag, place))
            self._tags[tag] += 1

    def _close(self, at: int) -> None:
        self._tags.subtract(tag for tag, _ in self._open[at:])
        del self._open[at:]

    def handle_startendtag(self, tag, attrs):
        if tag in _VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self._links = max(self._links - 1, 0)
        if self._tags[tag] > 0:
            self.end_block()
            self._close(next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] == tag))

    def handle_data(self, data):
        self._text.append(data)
        if self._links:
            self._linked += len(data.strip())

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)               # such as <![if IE]>


def _decide(place: int, text: str, linked: int, in_article: bool) -> bool | None:
    """Whether a block belongs to the main text; None if that is open."""
    if place == _FRAME or in_article and place != _ARTICLE:
        return False
    words = text.split(" ")
    if linked > MOST_LINKED * len(text):
        return None if place == _ARTICLE else False
    if len(words) < LONG:
        return None
    known = sum(w.strip(".,;:!?\"'()").lower() in STOP_WORDS for w in words)
    if known >= LEAST_STOP_WORDS * len(words):
        return True
    return None if place == _ARTICLE else False


def main_text(html: str) -> str:
    """The text of a page's article, with one space for white space and between blocks."""
    page = _Blocks()
    end = html.rfind(">") + 1
    page.feed(html[:end] + _BROKEN_TAG.sub("", html[end:]))
    page.close()
    page.end_block()
    in_article = any(place == _ARTICLE for place, _, _ in page.blocks)
    # What the markup tells apart says nothing about the blocks next to it.
    rest = [(text, _decide(place, text, linked, in_article)) for place, text, linked in page.blocks
            if place != _FRAME and (place == _ARTICLE or not in_article)]
    before, after = [], []
    for found, order in ((before, rest), (after, reversed(rest))):
        label, distance = True, len(rest) + 1            # with nothing decided, all is main text
        for _, own in order:
            label, distance = (label, distance + 1) if own is None else (own, 0)
            found.append((distance, not label))
    return " ".join(text for (text, _), *near in zip(rest, before, reversed(after)) if not min(near)[1])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page.

    A null or empty page has an empty text.  Character references are decoded.  Blocks in an
    ``article`` or ``main`` element are preferred to the rest of the page.  Every row gives a
    row, repeated ones too, and other columns are left out.
    """

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.fillna("").map(main_text)

    return pages.select("page_id", "url", texts("html").alias("text"))
