"""Main text of web pages, found by how much text each line holds for its tags."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
SKIPPED = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video map "
    "nav footer aside button select textarea datalist dialog menu".split()
)
# Elements that a head may hold; any other one ends it, as text does.
OF_HEAD = frozenset("base link meta noscript script style template title".split())
# Elements that run on within a line; any other element begins and ends one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that the next one of their kind ends.
ENDED_BY_NEXT = frozenset("li dt dd tr td th option".split())
# Elements whose text stands or falls together.
ARTICLES = frozenset(("article", "main"))
REGIONS = ARTICLES | frozenset("body div section td".split())
# Words in a class, id or role that mark menus, notices, adverts and comments.
MARKED = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "alert popup modal overlay newsletter subscribe signup login search nav navbar navigation menu breadcrumb breadcrumbs "
    "pagination pager sidebar widget complementary contentinfo header masthead footer comment comments reply replies disqus "
    "related recommended recommendations share sharing social toolbar skip".split()
)
NAMES = re.compile("[a-z]+")
# Class names such as with-sidebar tell what an element has, not what it is.
HOLDS = re.compile(r"\b(?:has|have|with|without|no|show|hide|is)[-_][\w-]*")
# A form or marked element is left out unless it holds so many times the dense text beside it.
FORM, MARK, REMARKS = 1, 5, 20
REMARK_NAMES = frozenset("comment comments reply replies disqus".split())
PLAIN = 3  # most tags around a short line without links
SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines


class _Lines(HTMLParser):
    """Gathers lines of text as parser events arrive: text, tags met, the region each line lies in, and the forms and marked elements around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, tuple]] = []
        self.text: list[str] = []
        self.tags = 0
        # Element, skipped, region, 1 + the doubts around the article that it lies in or 0, doubts.
        self.open: list[tuple[str, bool, int, int, tuple]] = [("", False, 0, 0, ())]
        self.regions = self.doubts = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.lines.append((text, self.tags, *self.open[-1][2:]))
            self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in OF_HEAD:
            self.end_head()
        if tag == "br":
            self.text.append("\n")
        elif tag not in INLINE:
            self.end_line()
            self.close_implied(tag)
        _, skipped, region, article, doubts = self.open[-1]
        if tag in VOID or tag in INLINE and not attrs:
            return
        names = {n for k, v in attrs if k in ("class", "id", "role") and v for n in NAMES.findall(HOLDS.sub("", v.lower()))}
        if article:
            names.discard("header")  # an article's own header holds its title
        marked = tag not in ("html", "body", "main") and not names.isdisjoint(MARKED)
        if marked or tag == "form":
            self.doubts += 1
            doubts = (*doubts, (self.doubts, (MARK if names.isdisjoint(REMARK_NAMES) else REMARKS) if marked else FORM))
        if tag in REGIONS and not article:
            self.regions += 1
            region = self.regions
        self.open.append((tag, skipped or tag in SKIPPED or tag == "header" and not article, region, article or (tag in ARTICLES and 1 + len(doubts)), doubts))

    def end_head(self) -> None:
        """The closing tag of a head may be missing."""
        if self.open[-1][0] == "head":
            self.open.pop()

    def close_implied(self, tag: str) -> None:
        """A block ends an open paragraph; list items and cells end the one before them."""
        while True:
            i = len(self.open) - 1
            while self.open[i][0] in INLINE:
                i -= 1
            if self.open[i][0] != "p" and not (self.open[i][0] == tag and tag in ENDED_BY_NEXT):
                return
            del self.open[i:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break  # a stray closing tag doesn't end the elements around it

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        if not self.open[-1][1]:
            self.text.append(data)


def smoothed(values: list[float], deviation: float = SMOOTHING) -> list[float]:
    """Gaussian smoothing over neighbouring lines; at the edges the kernel is cut and weighs what is there."""
    reach = int(3 * deviation)
    kernel = [exp(-0.5 * (k / deviation) ** 2) for k in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        near = [(kernel[k - i + reach], values[k]) for k in range(max(0, i - reach), min(len(values), i + reach + 1))]
        out.append(sum(w * v for w, v in near) / sum(w for w, _ in near))
    return out


def trusted(lines: list[tuple[str, int, int, int, tuple]]) -> list[tuple[str, int, int, int]]:
    """The lines outside forms and marked elements, and those inside the ones that hold the page's text.

    If an article with text stands outside of all of them, those beside it are left out, however short it is. Else each such element is weighed by its dense text against that beside it, from the outermost
    inwards. The tags of lines left out count for the next line.
    """
    if not any(doubts for *_, doubts in lines):
        return [line[:-1] for line in lines]
    own = [log1p(len(text) / max(1, tags)) for text, tags, *_ in lines]
    bound = 0.5 * sum(o * len(line[0]) for o, line in zip(own, lines)) / sum(len(line[0]) for line in lines)
    free = any(article == 1 for _, _, _, article, _ in lines)
    kept, groups, depth = set(), [[i for i, (_, _, _, article, doubts) in enumerate(lines) if article == 1 or not doubts or not free]], 0
    while groups:
        inner = []
        for group in groups:
            beside, within = 0, {}
            for i in group:
                weight = len(lines[i][0]) if own[i] >= bound else 0
                if len(lines[i][4]) == depth:
                    kept.add(i)
                    beside += weight
                else:
                    member = within.setdefault(lines[i][4][depth], [0, []])
                    member[0] += weight
                    member[1].append(i)
            inner += [members for (_, times), (weight, members) in within.items() if weight > times * beside]
        groups, depth = inner, depth + 1
    out, tags = [], 0
    for i, (text, own_tags, region, article, _) in enumerate(lines):
        tags += own_tags
        if i in kept:
            out.append((text, tags, region, article))
            tags = 0
    return out


def between(dense: list[bool], regions: list[int]) -> list[bool]:
    """Whether the nearest dense lines before and after a line lie in one region."""
    before, after, last = [], [], None
    for d, region in zip(dense, regions):
        before.append(last)
        last = region if d else last
    last = None
    for d, region in zip(reversed(dense), reversed(regions)):
        after.append(last)
        last = region if d else last
    return [a is not None and a == b for a, b in zip(before, reversed(after))]


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by single spaces; empty if there is none.

    Menus, headers, footers, sidebars and scripts are left out by element. Forms, and what class,
    id or role mark as notices, adverts, comments and the like, are left out unless they hold most
    of the dense text and no article stands beside them. Of the lines that remain, each gets the logarithm
    of its characters per tag, smoothed over its neighbours; lines above half the mean,
    weighted by length, are dense, unless their own ratio is below half of that. An article is kept whole if any of its lines is dense;
    elsewhere a region keeps its dense lines, and the short ones without links between them.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = trusted(parser.lines)
    if not lines:
        return ""
    own = [log1p(len(text) / max(1, tags)) for text, tags, _, _ in lines]
    ratios = smoothed(own)
    lengths = [len(text) for text, *_ in lines]
    bound = 0.5 * sum(r * n for r, n in zip(ratios, lengths)) / sum(lengths)
    dense = [r >= bound and o >= bound / 2 for r, o in zip(ratios, own)]
    whole = {region for (_, _, region, article), d in zip(lines, dense) if article and d}
    inside = between(dense, [region for _, _, region, _ in lines])
    kept = [d or b and tags <= PLAIN for (_, tags, *_), d, b in zip(lines, dense, inside)]
    return " ".join(text for (text, _, region, article), k in zip(lines, kept) if (region in whole if article else k))


def extract_text(html: Column | str) -> Column:
    """``main_text`` of whole pages; null and empty pages have the empty text."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return texts(html)
