"""Main text of web pages by scoring the element tree.

Every paragraph passes points to its ancestors, one and one more for each comma
and each hundred characters (three at most): all to its container, half to the
next element up, a third of that to the one above, and so on. An element's points
are discounted by the share of its text that lies in links. The element with the
most points is the main container; it is kept with those of its siblings that hold
paragraphs and few links, however long it is itself, or with the whole ``article``
element around it.

Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments are left out from the start, by element, role or name. Names say
less than elements: headings are never judged by them, sections of an article not by their
ids, and an element named after the layout around it (``with-sidebar``, or any
that holds most of the page's paragraphs) stays. A page without text, or NULL, gives
an empty text. Broken markup is read as far as it goes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
DROPPED = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form frameset head iframe input map menu nav noscript object "
    "option script select style svg template textarea title video".split()
)
#: Elements that hold one paragraph; their points go to what is around them.
PARAGRAPHS = frozenset("p pre li dd dt td th h1 h2 h3 h4 h5 h6 blockquote figcaption summary caption".split())
#: A start tag of the key closes an open element of the value.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that such a closing doesn't reach beyond.
SCOPES = frozenset("ul ol dl table div article section main body".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
#: Names of parts around an article, as whole words of a class or id; ``no-menu`` and the like name what is around them.
_START, _END = r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)[_-])", r"(?:$|[\s_-])"
COMMENT_NAMES = re.compile(rf"{_START}(comments?|disqus|replies|respond){_END}", re.IGNORECASE)
DROPPED_NAMES = re.compile(
    rf"{_START}(ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|gdpr|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|site-header|page-header|"
    rf"social|sponsor\w*|subscribe|toolbar|widget){_END}",
    re.IGNORECASE,
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
ARTICLES = ("article", "main")


class Page(HTMLParser):
    """Reads a page into parallel lists: an element's parent, tag, the block element it is in, whether it is left
    out (``out``) or has the name of something left out (``named``); and text runs with their
    element, block number and whether they lie in a link."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.home, self.out, self.named, self.link = [-1], ["body"], [0], [False], [False], [False]
        # Open elements, the places of each tag among them, and those of all block elements.
        self.open, self.places, self.blocks = [0], defaultdict(list), [0]
        self.block, self.runs = 0, []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.block += 1
            self._close_before(tag)
        if tag in VOID:
            return
        above, names, new = self.open[-1], dict(attrs), len(self.tag)
        self.parent.append(above)
        self.tag.append(tag)
        self.home.append(self.home[above] if tag in INLINE else new)
        self.out.append(self.out[above] or self._left_out(tag, names))
        self.named.append(self._named(tag, names))
        self.link.append(self.link[above] or tag == "a")
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.open.append(new)

    def _in_article(self) -> bool:
        return any(self.places[tag] for tag in ARTICLES)

    def _left_out(self, tag: str, names: dict) -> bool:
        """Whether the element itself says that it isn't part of an article."""
        called = f"{names.get('class') or ''} {names.get('id') or ''}"
        return (
            tag in DROPPED
            or (tag == "header" and not self._in_article())
            or "hidden" in names
            or names.get("aria-hidden") == "true"
            or (names.get("role") or "").lower() in DROPPED_ROLES
            or (tag not in HEADINGS and tag != "section" and bool(COMMENT_NAMES.search(called)))
            or re.search(r"display\s*:\s*none", names.get("style") or "") is not None
        )

    def _named(self, tag: str, names: dict) -> bool:
        if tag in HEADINGS or tag in ARTICLES:
            return False
        called = names.get("class") or ""
        if not self._in_article():
            called += f" {names.get('id') or ''}"
        return bool(DROPPED_NAMES.search(called))

    def _close(self, at: int) -> None:
        """Close the open elements from place ``at`` on."""
        while len(self.open) > at:
            self.places[self.tag[self.open.pop()]].pop()
        while self.blocks[-1] >= at:
            self.blocks.pop()

    def _last(self, tags) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _close_before(self, tag: str) -> None:
        closed = CLOSES.get(tag, set()) | {"p"}
        while (at := self._last(closed)) > self._last(SCOPES - closed):
            self._close(at)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block += 1
        at = self._last([tag])
        if at and (tag not in INLINE or at > self.blocks[-1]):
            self._close(at)

    def handle_data(self, data):
        at = self.open[-1]
        if not self.out[at]:
            self.runs.append((at, self.block, data, self.link[at]))


def _without_named(page: Page, blocks: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The blocks outside elements that are named after something left out. Such an element stays if it holds most
    of the text in paragraphs, and no article is outside it."""
    if not any(page.named):
        return blocks
    prose, articles = [0] * len(page.tag), [int(tag in ARTICLES) for tag in page.tag]
    for at, text, links in blocks:
        if page.tag[page.home[at]] in PARAGRAPHS:
            prose[at] += len(text) - links
    for at in range(len(page.tag) - 1, 0, -1):
        prose[page.parent[at]] += prose[at]
        articles[page.parent[at]] += articles[at]
    gone = [False]
    for at in range(1, len(page.tag)):
        holds_most = 2 * prose[at] > prose[0] and articles[at] == articles[0]
        gone.append(gone[page.parent[at]] or (page.named[at] and not holds_most))
    return [block for block in blocks if not gone[block[0]]]


def _blocks(runs) -> list[tuple[int, str, int]]:
    """(element, text, characters in links) of every block with text, in page order."""
    blocks, last = [], None
    for at, block, data, link in runs:
        if block != last:
            blocks.append((at, [], []))
            last = block
        blocks[-1][1].append(data)
        blocks[-1][2].append(len(data) if link else 0)
    joined = ((at, " ".join("".join(parts).split()), sum(links)) for at, parts, links in blocks)
    return [x for x in joined if x[1]]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space."""
    page = Page(html or "")
    blocks = _without_named(page, _blocks(page.runs))
    if not blocks:
        return ""
    parent, tag = page.parent, page.tag
    points, size, linked = ([0.0] * len(tag) for _ in range(3))
    prose = [name in PARAGRAPHS for name in tag]
    homes = []
    for at, text, links in blocks:
        at = page.home[at]
        homes.append(at)
        size[at] += len(text)
        linked[at] += min(links, len(text))
        gain, up, level = 1 + text.count(",") + min(len(text) // 100, 3), at, 0
        if tag[at] in PARAGRAPHS:
            up = parent[at]
        while up >= 0 and level < 5:
            points[up] += gain / (1, 2, 6, 9, 12)[level]
            up, level = parent[up], level + 1
    for at in range(len(tag) - 1, 0, -1):  # children come after their parents
        size[parent[at]] += size[at]
        linked[parent[at]] += linked[at]
        prose[parent[at]] |= prose[at] and size[at] > 0
    score = [p * (1 - k / n) if n else 0.0 for p, k, n in zip(points, linked, size)]
    best = max(range(len(score)), key=lambda i: (score[i], -i))

    around = best
    while around > 0 and tag[around] not in ("article", "main"):
        around = parent[around]
    if around > 0:
        kept = {around}
    else:
        # Only a section that is mostly links is held against the length of the main container.
        least = lambda i: 2.0 if linked[i] < size[i] / 2 else max(2.0, score[best] / 5)
        reads_on = lambda i: score[i] >= least(i) or (prose[i] and linked[i] < size[i] / 4)
        kept = {best} | {i for i in range(1, len(tag)) if best > 0 and parent[i] == parent[best] and reads_on(i)}
    inside = [0 in kept]
    for at in range(1, len(tag)):
        inside.append(at in kept or inside[parent[at]])
    return " ".join(text for (_, text, _), home in zip(blocks, homes) if inside[home])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points)."""

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in html], dtype=object)

    return pages.select("page_id", "url", text_of("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
