"""The main text of web pages, as a maximum-scoring run of their tokens.

A page becomes a row of words and tags.  Words score one point each, tags cost
points, and one linear scan finds the run with the highest sum: the article, since
menus, adverts and footers are short texts between many tags.  What a tag costs is
learned from pages that mark their article themselves: the more often a tag stands
outside, the closer its cost comes to half a typical text of an article.  A tag that
never stands inside costs the longest text found outside, so that no run gains by
reaching over it.  Elements that never hold running text (scripts, forms,
menus, comment threads) are left out before the scan.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import replace_columns

# At most this many pages with a marked article are learned from, picked by hash.
TRAINING_PAGES = 2_000
# What a tag costs at least: less than half a word, so that one-word blocks count.
TAG_COST = 0.2

# Elements whose content is not text, and elements that are never the article.
RAW = frozenset("script style noscript template textarea svg iframe object math title".split())
ASIDE = frozenset("nav footer aside form menu dialog button select head".split())
# Names in class, id or role of such parts.  A name counts only as a whole: "no-sidebar" or
# "social-science" say something else.  Words for place and kind of box may stand around it.
ASIDE_NAMES = re.compile(
    r"(?i)(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|reader|user|post|article)[_-]+)*"
    r"(?:ads?|advert|advertisement|promo|promotion|sponsor|sponsored|banner|cookies?|consent|notice|nav|navbar|navigation|"
    r"menu|sidebar|footer|site-?header|masthead|breadcrumbs?|comments?|replies|disqus|share|sharing|social|related|"
    r"newsletter|subscribe|popup|modal|contentinfo|complementary|search)"
    r"(?:[_-]+(?:container|wrap|wrapper|box|list|section|area|inner|block|unit|slot|bar|links?|form|thread|banner|\d+))*")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Start tags that end an open paragraph, and elements that an end tag inside does not end.
ENDS_P = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul".split())
LISTS = frozenset("ul ol menu".split())
CELLS = frozenset("td th caption".split())
TABLE = frozenset("table thead tbody tfoot tr td th caption body html".split())
# Stands for a comment or an element without text.
PASSED = "wbr"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_START = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][a-zA-Z0-9:-]*)|[!?/])")
_STOP = re.compile(r"[>\"']")
_NAMES = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """Pairs of tag and text: the text that follows the tag, "" before the first."""
    at, tag, quotes = 0, "", True
    while match := _START.search(page, at):
        end = -1
        if match[3] and quotes:
            end = _tag_end(page, match.end())
            # Quotes that never close: from here on, each tag ends at the next sign for it.
            quotes = end > 0
        if match[1]:
            end = page.find("-->", match.end()) + 3
            end = end if end > 2 else len(page)
        elif end < 0:
            end = page.find(">", match.end()) + 1
            if not end:  # no tag ends any more, so the rest is text
                break
        yield tag, page[at:match.start()]
        at, name = end, (match[3] or "").lower()
        if not name or name in RAW and not match[2]:  # a comment or an element without text: as if not there
            tag = PASSED
            if name:
                closed = re.compile(rf"(?i)</{name}\s*>").search(page, end)
                at = closed.end() if closed else len(page)
            continue
        tag = match[2] + name
        if not match[2] and any(ASIDE_NAMES.fullmatch(one) for found in _NAMES.findall(page[match.end():end - 1])
                                for names in found for one in names.split()):
            tag += "!"
    yield tag, page[at:]


def _tag_end(page: str, at: int) -> int:
    """The place after the tag around ``at``; ">" within quotes does not end it.  -1 if nothing does."""
    while stop := _STOP.search(page, at):
        if stop[0] == ">":
            return stop.end()
        at = page.find(stop[0], stop.end()) + 1
        if not at:
            break
    return -1


def _kept(opened: list[str], tag: str, name: str) -> int:
    """How many of the ``opened`` elements stay open at ``tag``, by the rules of HTML.

    Paragraphs and list items may lack an end tag; an end tag ends all elements inside its own.
    """
    start = tag[0] != "/"
    if start and name != "li" and name not in ENDS_P:
        return len(opened)
    for i in range(len(opened) - 1, -1, -1):
        other = opened[i]
        if other == name if not start else other == "p" or other == name == "li":
            # An item's last paragraph ends with the item.
            return _kept(opened[:i], tag, name) if start and other == "p" and name == "li" else i
        if start:
            if other not in INLINE and (name != "li" or other in LISTS or other in CELLS):
                break
        elif name in INLINE and other not in INLINE or other in CELLS and name not in TABLE:
            break
    return len(opened)


def _running(page: str) -> Iterator[tuple[str, str]]:
    """The tokens outside of menus, forms, adverts and the like.

    Such a part ends at its own end tag, at that of an element around it, or at a start
    tag that ends it, even if tags inside it were never closed.
    """
    opened: list[str] = []
    count = Counter()  # of the opened elements, so that tags which end none of them cost no search
    inside, depth = "", 0
    in_article = 0
    for tag, text in tokens(page):
        name = tag.strip("/!")
        if name and tag != PASSED:
            ends = count[name] if tag[0] == "/" else count["p"] or count["li"]
            kept = _kept(opened, tag, name) if ends else len(opened)
            own_end = tag[0] == "/" and kept == depth and name == inside
            count.subtract(opened[kept:])
            del opened[kept:]
            if tag[0] != "/" and name not in VOID:
                opened.append(name)
                count[name] += 1
        if inside:
            if not name or tag == PASSED or kept > depth:
                continue
            ended, inside = inside, ""
            if own_end:
                yield "/" + ended, text
                continue
            yield "/" + ended, ""
        if name in ("article", "main"):
            in_article += -1 if tag[0] == "/" else 1
        aside = name in ASIDE or tag.endswith("!") and name not in ("html", "body", "article", "main")
        if (aside or name == "header" and in_article <= 0) and tag[0] != "/" and name not in VOID:
            inside, depth = name, len(opened) - 1
            continue
        yield tag, text


def learn_costs(pages: Iterator[str]) -> dict[str, float]:
    """Points that each tag costs, from pages with exactly one ``article`` element."""
    within, outside, longest, lengths = Counter(), Counter(), 20, []
    for page in pages:
        inside = False
        for tag, text in _running(page):
            if tag == "article":
                inside = True
            (within if inside and tag != "article" else outside)[tag] += 1
            if tag == "/article":
                inside = False
                outside[tag] += 1
                within[tag] -= 1
            words = len(text.split())
            if not inside:
                longest = max(longest, words)
            elif words and tag.strip("/") not in INLINE:
                lengths.append(words)
    # Half a typical text of an article, so that it pays for the tags at both its ends.
    typical = min(20, median(lengths) / 2) if lengths else 20
    return {tag: TAG_COST + (typical * outside[tag] / (outside[tag] + within[tag]) if within[tag] else longest)
            for tag in within | outside}


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The text of the best run of tokens; blocks are joined by one space."""
    row = list(_running(page or ""))
    best, best_span, here, start = 0.0, (0, 0), 0.0, 0
    for i, (tag, text) in enumerate(row):
        words = len(text.split())
        here -= 0.0 if tag.strip("/") in INLINE else costs.get(tag, TAG_COST)
        if here <= 0:
            here, start = 0.0, i
        here += words
        if here > best:
            best, best_span = here, (start, i + 1)
    pieces = []
    for tag, text in row[slice(*best_span)]:
        pieces.append(text if tag.strip("/") in INLINE else " " + text)
    return " ".join(html.unescape("".join(pieces)).split())


def extract_main_text(pages: DataFrame, page: str = "html", training: int = TRAINING_PAGES) -> DataFrame:
    """``pages`` with the main text of ``page`` in ``text`` and its length in ``n_chars``.

    Null, empty and wordless pages have an empty text.  An input column ``text`` or
    ``n_chars`` is replaced.
    """
    marked = F.col(page).rlike(r"(?i)<article\b") & F.col(page).rlike(r"(?i)</article\s*>")
    sample = (pages.filter(marked).select(F.col(page).alias("_page"), F.xxhash64(page).alias("_pick"))
              .filter(F.pmod("_pick", F.lit(_one_in(pages, training))) == 0).orderBy("_pick").limit(training))
    costs = learn_costs(row["_page"] for row in sample.toLocalIterator())

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda p: main_text(p, costs), na_action=None)

    found = replace_columns(pages, text=extract(F.col(page)))
    return replace_columns(found, n_chars=F.char_length("text").cast("long"))


def _one_in(pages: DataFrame, training: int) -> int:
    """Pages per picked page, so that the sample is spread over the table."""
    return max(1, pages.count() // training)
