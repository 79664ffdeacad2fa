"""Main text of web pages by rules on blocks, in two passes.

A page is read as a list of text blocks.  The first pass decides what it can:
blocks in containers for menus, forms, adverts and the like, and blocks made of
links, are boilerplate; blocks long enough and rich in stop words are text.  On a page
in a language without listed stop words, length and links decide alone.  The second pass gives each undecided block the label of its nearest decided
neighbours.  Inside an article only the article's own blocks count as
neighbours, and an article without any decided block is text.  If only the name of a
container speaks against all articles of a page, they are text after all.

Pages are independent of each other: nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was were which will with you
aber als am auch auf aus bei das dem den der des die ein eine einem einen einer er es für hat ich im in ist mit nicht sich sie sind und von war wie wird zu zum zur über
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas pour que qui sa se ses son sont sur un une vous été
al como con de del el ella en es esta este fue ha la las lo los más no para pero por que se sin sobre son su sus un una y ya
""".split())
MIN_CHARS, STOP_SHARE, LINK_SHARE = 70, 0.25, 0.5
#: Below this share of stop words a page is in another language.
KNOWN_SHARE = 0.1

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("head script style noscript template iframe object svg canvas select textarea button title".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Styles that keep an element from being shown.
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: Names in class, id or role attributes that mark a container as boilerplate.
MARKS = frozenset("""
ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies reply
share sharing sidebar social sponsor sponsored subscribe toolbar widget
""".split())
#: Words that such names may also hold: "comments-area" is one, "no-comments" isn't.
NEUTRAL = frozenset("area bar block bottom box container content group inner item left links list main outer page panel "
                    "post posts right section site slot text top unit user wrap wrapper".split())


def _marked(value: str) -> bool:
    """Whether one of an attribute's names says boilerplate."""
    for name in value.lower().split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if words & MARKS and words <= MARKS | NEUTRAL:
            return True
    return False


class Block:
    """A block's text and what the first pass needs to know of it."""

    __slots__ = ("article", "boilerplate", "linked", "parts")

    def __init__(self, article: int, boilerplate: bool):
        self.article, self.boilerplate, self.linked, self.parts = article, boilerplate, 0, []


class _Blocks(HTMLParser):
    """Collects the blocks of a page, however badly its tags are closed."""

    def __init__(self, names: bool = True):
        super().__init__(convert_charrefs=True)
        self.names = names
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, int]] = []  # tag, hidden, boilerplate, article
        self.articles = self.links = 0
        self.block: Block | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.links = 1
        if tag in INLINE:
            if tag == "br":
                self.handle_data(" ")
            if not attrs or tag in VOID or tag == "a":
                return
        else:
            self.block = None
            self._end_paragraph()
        if tag in VOID or tag in ("html", "body"):
            return
        _, hidden, boilerplate, article = self.open[-1] if self.open else ("", False, False, 0)
        if tag in ("article", "main") and not article:
            self.articles += 1
            article = self.articles
        off = tag in BOILERPLATE or tag == "header" and not article
        if attrs:
            off = off or self.names and tag not in ("article", "main") and any(
                k in ("class", "id", "role") and v and _marked(v) for k, v in attrs)
            hidden = hidden or any(k == "hidden" or k == "style" and v and HIDING.search(v) for k, v in attrs)
        self.open.append((tag, hidden or tag in HIDDEN, boilerplate or off, article))

    def _end_paragraph(self):
        """A block ends the paragraph before it, whose end tag may be left out."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == "p":
                del self.open[i:]
            if i >= len(self.open) or self.open[i][0] not in INLINE:
                break

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        if tag not in INLINE:
            self.block = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] not in INLINE and tag in INLINE:
                break

    def handle_data(self, data):
        _, hidden, boilerplate, article = self.open[-1] if self.open else ("", False, False, 0)
        if hidden:
            return
        if self.block is None or self.block.boilerplate != boilerplate:
            if not data.strip():
                return
            self.block = Block(article, boilerplate)
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.links:
            self.block.linked += len(data.strip())


def _stop_words(text: str) -> tuple[int, int]:
    """How many of a text's words are stop words, and how many it has."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)


def _decided(block: Block, text: str, stops: int, words: int, known: bool) -> bool | None:
    """First pass: True for text, False for boilerplate, None for undecided."""
    if block.boilerplate or block.linked > LINK_SHARE * len(text):
        return False
    if not known:
        # a Chinese, Japanese or Korean character says as much as three letters
        return True if len(text) + 2 * sum(c > "\u2e80" for c in text) >= MIN_CHARS else None
    if len(text) < MIN_CHARS:
        return None
    return True if stops >= STOP_SHARE * words else None if block.article else False


def main_text(html: str | None) -> str:
    """The text blocks of a page in page order, one a line."""
    found = _texts(html or "")
    if not found and html:
        found = [(b, t) for b, t in _texts(html, names=False) if b.article]
    return "\n".join(t for _, t in found)


def _texts(html: str, names: bool = True) -> list[tuple[Block, str]]:
    reader = _Blocks(names)
    reader.feed(html)
    reader.close()
    pairs = [(b, t) for b in reader.blocks if (t := " ".join("".join(b.parts).split()))]
    counts = [(0, 0) if b.boilerplate else _stop_words(t) for b, t in pairs]
    known = sum(n for n, _ in counts) >= KNOWN_SHARE * sum(n for _, n in counts)
    first = [_decided(b, t, *n, known) for (b, t), n in zip(pairs, counts, strict=True)]
    # distance to, and label of, the nearest decided block on either side
    near = [[None] * len(pairs), [None] * len(pairs)]
    for side, order in enumerate((range(len(pairs)), range(len(pairs) - 1, -1, -1))):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            article = pairs[i][0].article
            if first[i] is None:
                near[side][i] = last.get(article)
            elif first[i] or not article:
                last[article] = (i, first[i])
    kept = []
    for i, (block, text) in enumerate(pairs):
        label = first[i]
        if label is None:
            sides = [x for x in (near[0][i], near[1][i]) if x]
            label = min(sides, key=lambda x: (abs(x[0] - i), not x[1]))[1] if sides else bool(block.article)
        if label:
            kept.append((block, text))
    return kept


def extract(pages: DataFrame, html: Column) -> DataFrame:
    """``pages`` with the column ``text``: the main text of the whole html, empty
    for null, empty or text-free pages.  Equal rows stay; a column ``text`` of the
    pages themselves is replaced."""

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn("text", extracted(html))
