"""Main text of web pages, as the best-scoring contiguous region of each page.

A page becomes a sequence of words and tags.  Words score positive and tags
negative, by weights learned from pages whose own markup labels the article.
One linear scan finds the region with the highest sum.  Parts that are never
article text, such as menus, forms, scripts and reader comments, count as
boundaries and are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import map_rows

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
# A tag as far as it goes when it never ends: up to a quote that is never closed.
BROKEN = re.compile(r"</?[a-zA-Z][^\s/>]*(?:[^>\"']|\"[^\"]*\"|'[^']*')*+", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content runs to their own end tag, whatever it looks like.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "xmp", "noembed"}
# Elements that never hold article text.
ASIDE = {"nav", "footer", "aside", "form", "menu", "button", "select", "dialog", "object", "canvas", "audio", "video",
         "fieldset", "label", "head"}
# Whole class names, ids and roles of such parts.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "ad-container", "ad-slot", "ad-wrapper",
               "adsbygoogle", "banner", "sponsor", "sponsored", "promo", "promotion", "nav", "navbar", "navigation", "main-nav",
               "site-nav", "main-navigation", "site-navigation", "post-navigation", "menu", "main-menu", "breadcrumb",
               "breadcrumbs", "sidebar", "aside", "widget-area", "footer", "site-footer", "page-footer", "masthead", "site-header",
               "cookie", "cookies", "cookie-notice", "cookie-banner", "cookie-bar", "cookie-consent", "consent", "gdpr",
               "newsletter", "newsletter-signup", "subscribe", "signup", "login", "comment", "comments", "comments-area",
               "comment-list", "comment-respond", "disqus", "disqus_thread", "respond", "replies", "share", "sharing",
               "share-buttons", "social", "social-share", "social-links", "related", "related-posts", "related-articles",
               "recommended", "popup", "modal", "toolbar", "pagination", "pager", "search", "search-form", "complementary",
               "contentinfo"}
# Elements whose id is often made from the heading of a part of the article.
TITLED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that stand inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}

DEFAULT_WEIGHTS = {"word": 1.0, "article": -8.0, "main": -8.0, "body": -8.0, "html": -8.0, "header": -4.0, "div": -0.5,
                   "section": -0.5, "li": -0.5, "a": -0.5}
LEAST = -0.01


def _aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main", "article") or not attributes:
        return False
    return any(word in ASIDE_NAMES for kind, *values in NAMES.findall(attributes)
               if kind.lower() != "id" or name not in TITLED for word in "".join(values).lower().split())


def _next_tag(page: str, at: int, end: int) -> re.Match | None:
    """The next tag or comment from ``at`` on; ``end`` is where the last tag of the page may end.

    A tag whose quote is never closed is text up to that quote, the last one in
    the page, so a page of nothing but broken tags takes no longer than another.
    """
    while (at := page.find("<", at)) >= 0:
        if at >= end and not page.startswith("<!--", at):
            at = page.find("<!--", at)  # no tag ends from here on, but a comment needs no end
            return TOKEN.match(page, at) if at >= 0 else None
        if match := TOKEN.match(page, at):
            return match
        broken = BROKEN.match(page, at)
        at = broken.end() if broken else at + 1
    return None


def _parts(page: str) -> Iterator[tuple[str, str, str]]:
    """Tags and texts in page order: kind (``open``, ``single``, ``close`` or ``text``), value and attributes."""
    at, end = 0, page.rfind(">") + 1
    while True:
        match = _next_tag(page, at, end)
        text = page[at:match.start() if match else len(page)]
        if text:
            yield "text", text, ""
        if match is None:
            return
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if match[1]:
            yield "close", name, ""
        elif name in RAW:
            close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            yield "single", name, ""
        else:
            yield "single" if name in VOID or match[3].rstrip().endswith("/") else "open", name, match[3]


def _close(stack: list[tuple], name: str) -> list[tuple]:
    """Take the innermost open element called ``name`` off the stack, with all that is open in it."""
    for k in range(len(stack) - 1, -1, -1):
        if stack[k][0] == name:
            closed = stack[k:]
            del stack[k:]
            return closed
    return []


def _around_article(parts: list[tuple[str, str, str]]) -> set[int]:
    """Places of the tags that open an element around the longest ``main``, or else the longest ``article``."""
    stack, best, around, length = [], (False, -1), set(), 0
    for k, (kind, value, _) in enumerate([*parts, ("close", "", "")]):
        if kind == "text":
            length += len(value)
        elif kind == "open":
            stack.append((value, k, length))
        elif kind == "close":
            depth, closed = len(stack), _close(stack, value) if value else stack
            for at, (name, _, start) in enumerate(closed):
                if name in ("main", "article") and (name == "main", length - start) > best:
                    best = name == "main", length - start
                    around = {place for _, place, _ in [*stack[:depth - len(closed)], *closed[:at]]}
    return around


def events(page: str) -> Iterator[tuple[str, str, bool]]:
    """Tags and texts in page order: kind (``open``, ``close`` or ``text``), value, and whether it is in a part left out."""
    parts = list(_parts(page))
    around = _around_article(parts)
    stack, barred, articles = [], 0, 0
    for k, (kind, value, attributes) in enumerate(parts):
        if kind == "text":
            yield "text", value, barred > 0
        elif kind == "close":
            inside = barred > 0
            for held, aside in _close(stack, value):
                barred -= aside
                articles -= held == "article"
            yield "close", value, inside
        elif value in RAW:
            yield "open", value, True
        else:
            aside = k not in around and _aside(value, attributes, articles > 0)
            if kind == "open":
                stack.append((value, aside))
                barred += aside
                articles += value == "article"
            yield "open", value, barred > 0


def learn(pages: list[str]) -> dict[str, float]:
    """Weights of a word and of each tag, from pages that mark their article with an ``article`` or ``main`` element.

    A weight is the logarithm of how much more often a token occurs inside the
    article than outside of it; words are kept positive and tags negative.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        depth = 0
        for kind, value, barred in events(page):
            if kind != "text" and value in ("article", "main"):
                depth += 1 if kind == "open" else -1
                outside[value] += 1
            elif not barred:
                found = inside if depth > 0 else outside
                found["word" if kind == "text" else value] += len(value.split()) if kind == "text" else 1
    if not inside["word"]:
        return dict(DEFAULT_WEIGHTS)
    totals = inside.total() + 1, outside.total() + 1
    odds = {name: math.log((inside[name] + 1) / totals[0]) - math.log((outside[name] + 1) / totals[1])
            for name in inside | outside}
    return DEFAULT_WEIGHTS | {name: max(0.1, min(1.0, value)) if name == "word" else min(LEAST, value)
                              for name, value in odds.items()}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best-scoring region: blocks in page order, joined by single spaces."""
    blocks, scores = [[]], [0.0]  # pieces of text of each block, and the score of the tags before and words in it
    word = weights.get("word", 1.0)
    for kind, value, barred in events(page or ""):
        if kind != "text":
            if value not in INLINE:
                blocks.append([])
                scores.append(0.0)
            if not barred:
                scores[-1] += weights.get(value, LEAST)
        elif not barred:
            value = html.unescape(value)
            blocks[-1].append(value)
            scores[-1] += word * len(value.split())
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
            score = max(score, word * len("".join(blocks[k]).split()))  # a region starts with words, not with tags
        total += score
        if total > best:
            best, best_span = total, (start, k + 1)
    return " ".join(filter(None, (" ".join("".join(block).split()) for block in blocks[slice(*best_span)])))


def extract_main_text(pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Main text of every page of ``pages`` (``page_id``, ``url``, ``html``).

    Weights are learned from at most ``max_pages`` pages that label their
    article by markup; without any, fixed weights serve.  Returns ``page_id``,
    ``url`` and ``text``, one row per input row; null and empty pages, and
    pages without article text, have an empty text.
    """
    chosen = (pages.where(F.lower("html").rlike("<(article|main)[ >]")).select(F.col("page_id").alias("_id"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_pages))
    labelled = pages.join(F.broadcast(chosen), F.col("page_id") == F.col("_id")).select("html").where("html is not null")
    weights = learn([row["html"] for row in labelled.toLocalIterator()])

    def rows(each: Iterator[dict]) -> Iterator[tuple]:
        for row in each:
            yield row["page_id"], row["url"], main_text(row["html"], weights)

    return map_rows(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), rows,
                    "page_id long, url string, text string")
