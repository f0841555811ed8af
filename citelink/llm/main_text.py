"""The main text of web pages by composite text density.

Every element gets its number of characters per tag, lowered for text in
links.  The sum over an element's children is largest where much plain
text lies side by side, which is the article.  From that element the
search goes up towards the body as long as the element above is at least as
dense as the body itself, so that headings beside the text come along.

Tags, roles, classes and ids only hint at what isn't part of an article, such as
menus or comments.  A hint doesn't count for an element that holds most of
the page's plain text together with its heading.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
NEVER = frozenset("head script style template noscript iframe object svg math canvas audio video button select textarea".split())
ASIDE = frozenset("nav footer aside form menu dialog".split())
ARTICLE = frozenset(("article", "main"))
PROSE = frozenset("article main h1 h2 h3 p".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
HINTS = frozenset("ad ads banner cookie cookies consent notice popup modal newsletter subscribe comment comments disqus replies respond sidebar "
                  "side-bar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead share sharing social related widget".split())
HINT_STARTS = ("advert", "sponsor", "promo")
COMMENTS = frozenset("comment comments disqus replies respond".split())
#: With these before it a hint tells about an element's surroundings or an article's own part.
_BESIDE = frozenset("has with no without".split())
_OWN_HEADER = frozenset("post entry article story".split())
_WRAPPERS = frozenset("wrap wrapper container layout".split())
#: A new one of these ends an open one of the same line.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KEEPS = frozenset("ul ol dl table body article section div main td th blockquote".split())
_WORDS = re.compile(r"[-_]+")

#: What tells that an element isn't part of the article: nothing, a hint, a hint on something that may wrap the page, or for sure.
FREE, HINTED, WRAPPING, COMMENT, OUT = range(5)


def _name_hint(names: str) -> int:
    """What the classes and the id of an element say."""
    found = FREE
    for name in names.lower().split():
        words = _WORDS.split(name)
        for i, word in enumerate(words):
            if not (word in HINTS or word.startswith(HINT_STARTS) or name == "side-bar") or words[0] in _BESIDE:
                continue
            if word == "header" and i and words[i - 1] in _OWN_HEADER:
                continue
            found = max(found, COMMENT if word in COMMENTS else WRAPPING if _WRAPPERS.intersection(words) else HINTED)
    return found


class _Page(HTMLParser):
    """Collects elements in page order, with their own text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hints = ["html"], [0], [FREE]
        self.pieces: list[tuple[int, str]] = []  # element and text; a space stands for a line or block border
        self.open = [0]
        # Places in ``open`` of each tag, of blocks, and of elements that keep what is open around them.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks, self.keeps = [0], [0]

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` like a comment, as browsers do."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and tag in self.tags[:8]:
            return
        block = tag not in INLINE
        if tag in ENDS:
            self._close(ENDS[tag])
        elif block and tag != "br":
            self._close(("p",))
        up = self.open[-1]
        self.tags.append(tag)
        self.parents.append(up)
        self.hints.append(self._hint(tag, dict(attrs)))
        if block:
            self.pieces.append((up, " "))
        if tag not in VOID:
            place = len(self.open)
            self.open.append(len(self.tags) - 1)
            self.places[tag].append(place)
            if block:
                self.blocks.append(place)
            if tag in KEEPS:
                self.keeps.append(place)

    def _hint(self, tag: str, named: dict[str, str | None]) -> int:
        if tag in NEVER or "hidden" in named or named.get("aria-hidden") == "true":
            return OUT
        if tag in ("html", "body", *ARTICLE):
            return FREE
        hint = _name_hint(f"{named.get('class') or ''} {named.get('id') or ''}")
        if tag == "form":
            return max(hint, WRAPPING)
        if tag in ASIDE or (named.get("role") or "") in ROLES or (tag == "header" and not any(self.places[t] for t in ARTICLE)):
            return max(hint, HINTED)
        return hint

    def _leave(self, place: int) -> None:
        """End the open element at ``place`` and all in it."""
        self.pieces.append((self.open[place], " " if self.tags[self.open[place]] not in INLINE else ""))
        for i in self.open[place:]:
            self.places[self.tags[i]].pop()
        del self.open[place:]
        for places in (self.blocks, self.keeps):
            while places[-1] >= place:
                places.pop()

    def _close(self, tags) -> None:
        """End the nearest open element of these, if no list, table or section lies between."""
        place = max((self.places[t][-1] for t in tags if self.places[t]), default=0)
        if place and place >= self.keeps[-1]:
            self._leave(place)

    def handle_endtag(self, tag):
        if tag in ("html", "body") or not self.places[tag]:
            return
        place = self.places[tag][-1]
        if tag not in INLINE or place > self.blocks[-1]:  # else it ended with its block
            self._leave(place)

    def handle_data(self, data):
        self.pieces.append((self.open[-1], data))


def _left_out(page: _Page) -> list[bool]:
    """Which elements aren't part of any article."""
    n = len(page.tags)
    link, away = [False] * n, [False] * n
    for i in range(n):
        up = page.parents[i]
        link[i] = page.tags[i] == "a" or (i > 0 and link[up])
        away[i] = page.hints[i] >= COMMENT or (i > 0 and away[up])
    plain, prose, heading = [0] * n, [False] * n, [False] * n
    for i, text in page.pieces:
        if not (link[i] or away[i]):
            plain[i] += len(text.strip())
    for i in range(n - 1, 0, -1):  # elements come after those that hold them
        up = page.parents[i]
        plain[up] += plain[i]
        prose[up] = prose[up] or prose[i] or page.tags[i] in PROSE
        heading[up] = heading[up] or heading[i] or page.tags[i] == "h1" or page.tags[i] in ARTICLE
    out = [False] * n
    for i in range(1, n):
        hint = page.hints[i]
        most = 2 * plain[i] > plain[0]
        wraps = most and (heading[i] or (hint == WRAPPING and prose[i]))
        out[i] = out[page.parents[i]] or hint >= COMMENT or (hint > FREE and not wraps)
    return out


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    n, out = len(page.tags), _left_out(page)
    chars, tags, link_chars, link_tags = ([0] * n for _ in range(4))
    in_link = [False] * n
    for i in range(n):
        in_link[i] = page.tags[i] == "a" or (i > 0 and in_link[page.parents[i]])
    for i, text in page.pieces:
        size = 0 if out[i] else len(text.strip())
        chars[i] += size
        link_chars[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        chars[up] += chars[i]
        tags[up] += tags[i] + 1
        link_chars[up] += link_chars[i]
        link_tags[up] += link_tags[i] + in_link[i]
    body = page.tags.index("body") if "body" in page.tags else 0

    def density(i: int) -> float:
        c, t, lc, lt = chars[i], max(tags[i], 1), link_chars[i], link_tags[i]
        if not c:
            return 0.0
        base = math.log(c / max(c - lc, 1) * lc + link_chars[body] / max(chars[body], 1) * c + math.e)
        return c / t * math.log(max(c / max(lc, 1) * t / max(lt, 1), 1.0) + 1) / base

    dense = [density(i) for i in range(n)]
    sums = [0.0] * n
    for i in range(1, n):
        if not out[i] and page.tags[i] not in INLINE:
            sums[page.parents[i]] += dense[i]
    best = max(range(n), key=lambda i: (sums[i], chars[i], -i))
    if not chars[best]:
        best = body
    path = [best]
    while path[-1] not in (0, body):
        path.append(page.parents[path[-1]])
    marked = [i for i in path if page.tags[i] in ARTICLE]
    if marked:
        best = marked[-1]
    else:
        for up in path[1:-1]:  # the body itself holds everything else too
            if dense[up] < dense[body]:
                break
            best = up
    inside = [i == best for i in range(n)]
    for i in range(1, n):
        inside[i] = inside[i] or inside[page.parents[i]]
    return " ".join("".join([text for i, text in page.pieces if inside[i] and not out[i]]).split())


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``; a null page has an empty text."""

    def texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["page_id", "url"]].assign(text=[main_text(html) for html in frame["html"]])

    rows = pages.select("page_id", "url", "html")
    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.drop("html").dtypes)
    return rows.mapInPandas(texts, f"{kinds}, text string").withColumn("n_chars", F.char_length("text").cast("long"))
