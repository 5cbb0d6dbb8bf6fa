"""The main text of web pages: the best-scoring contiguous stretch of a page.

Words add to a stretch and tags take from it. How much each does is learned from pages that mark their main text
themselves with an `article` or `main` element. One pass over a page finds the stretch with the highest sum.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<tag>/?[a-z][a-z0-9-]*)(?P<attributes>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.IGNORECASE)

# Elements that hold others. The innermost one that is open is the place of a word. Any other element is a place as well
# if its name marks it as a side part.
PLACES = frozenset("html head body title nav header footer aside form div section article main ul ol table figure button select dialog".split())
MAIN = frozenset(("article", "main"))
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that start a new block of text.
BLOCKS = PLACES | frozenset("p h1 h2 h3 h4 h5 h6 li tr td th dl dt dd pre blockquote hr address figcaption caption summary details".split())
# Elements and names of parts that never belong to the main text, for pages unlike those that weights come from.
ASIDE = frozenset("head title nav footer aside button select dialog".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu"
    " nav navbar navigation newsletter notice popup promo related search share sidebar social sponsor sponsored subscribe"
    " ad-banner ad-container ad-slot ad-wrapper comment-form comment-list comments-area cookie-banner cookie-consent"
    " cookie-notice main-menu main-nav main-navigation nav-menu newsletter-signup related-articles related-links"
    " related-posts search-form share-buttons site-footer site-header site-nav site-navigation social-links social-share"
    " top-nav".split()
)


# The last part of longer names of comments and adverts, as in user-comments, unless a word such as "no" stands before it.
ASIDE_ENDS = frozenset("ad ads advert adverts advertisement advertisements comment comments".split())
NOT_ITSELF = frozenset("no has with without hide show".split())

Place = tuple[str, int, str]  # name, number of the place around it, attributes


def _names(attributes: str) -> set[str]:
    """The whole class names, id and role of an element, without numbers at their ends."""
    values = ("".join(found) for found in NAMED.findall(attributes))
    return {w.rstrip("-0123456789") for value in values for w in value.lower().replace("_", "-").split()}


def _named_aside(attributes: str) -> bool:
    for name in _names(attributes) if attributes else ():
        parts = name.split("-")
        if name in ASIDE_NAMES or len(parts) > 1 and parts[-1] in ASIDE_ENDS and parts[-2] not in NOT_ITSELF:
            return True
    return False


def _holders(places: list[Place], named: list[bool], n_words: list[int]) -> set[int]:
    """The page's main element, its main article, and all that holds these: no side parts, whatever their names.

    An article with a side part's name, such as a comment, is the main one only if it has most of the page's words.
    """
    held = n_words[:]
    for i in range(len(places) - 1, 0, -1):
        held[places[i][1]] += held[i]
    first_main = next((i for i, place in enumerate(places) if place[0] == "main"), 0)
    articles = [i for i, place in enumerate(places) if place[0] == "article" and i > first_main]
    main_article = next((i for i in articles if not named[i] or 2 * held[i] > held[0]), 0)
    holders = {0}
    for i in (first_main, main_article):
        while i not in holders:
            holders.add(i)
            i = places[i][1]
    return holders


def _side_parts(places: list[Place], n_words: list[int]) -> tuple[list[bool], list[bool]]:
    """For each place: is it never main text, is it marked as such?

    A form with most of the page's words is no side part, since some pages are one form.
    """
    named = [_named_aside(attributes) for _, _, attributes in places]
    holders = _holders(places, named, n_words)
    aside, main = [False], [False]
    for i, (name, around, attributes) in enumerate(places[1:], 1):
        header = name == "header" or bool(attributes) and "header" in _names(attributes)
        own = name in ASIDE or named[i] and name not in ("html", "body") or header and not main[around]
        aside.append(i not in holders and (aside[around] or own))
        main.append(main[around] or name in MAIN)
    if any(place[0] == "form" for place in places):
        held = [0 if side else n for side, n in zip(aside, n_words, strict=True)]
        for i in range(len(places) - 1, 0, -1):
            held[places[i][1]] += held[i]
        for i, (name, around, _) in enumerate(places[1:], 1):
            aside[i] = i not in holders and (aside[i] or aside[around] or name == "form" and 2 * held[i] <= held[0])
    return aside, main


class _Open:
    """The places that are open, from the outermost in."""

    def __init__(self) -> None:
        self.places: list[Place] = [("body", 0, "")]
        self.stack = [0]
        self.count: Counter[str] = Counter()

    def start(self, name: str, attributes: str) -> None:
        if name == "body":
            self._close(1)  # the head may lack its end tag
        elif self.count["p"] and name in BLOCKS:
            self.end("p")  # a paragraph ends where the next block starts
        elif name == "li" and self.count["li"] and self.places[self.stack[-1]][0] == "li":
            self.end("li")
        # Inside a place of another kind, elements of its name are followed too, so that its own end is found.
        if name in PLACES or name not in EMPTY and (self.count[name] or _named_aside(attributes)):
            self.places.append((name, self.stack[-1], attributes))
            self.stack.append(len(self.places) - 1)
            self.count[name] += 1

    def end(self, name: str) -> None:
        if self.count[name]:
            self._close(next(i for i in range(len(self.stack) - 1, 0, -1) if self.places[self.stack[i]][0] == name))

    def _close(self, first: int) -> None:
        for i in self.stack[first:]:
            self.count[self.places[i][0]] -= 1
        del self.stack[first:]


def tokens(html: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(kind, value, inside a part that is never main text, inside a marked main text) of each tag and text."""
    opened = _Open()
    n_words: Counter[int] = Counter()
    listed: list[tuple[str, str, int]] = []
    for found in TOKEN.finditer(html):
        at = opened.stack[-1]
        if text := found["text"]:
            n_words[at] += len(text.split())
            listed.append(("text", text, at))
        elif tag := found["tag"]:
            tag = tag.lower()
            if tag[0] == "/":
                opened.end(tag[1:])
            else:
                opened.start(tag, found["attributes"])
                at = opened.stack[-1] if tag in PLACES else at
            listed.append(("tag", tag, at))
    aside, main = _side_parts(opened.places, [n_words[i] for i in range(len(opened.places))])
    for kind, value, at in listed:
        yield kind, value, aside[at], main[at]


def learn_weights(pages: DataFrame, n_pages: int = 2000) -> dict[str, float]:
    """The score of a word and of each tag, from at most `n_pages` pages with one marked main text.

    A score is the logarithm of how much more often the word or tag stands inside main texts than outside. Words
    score at least 0.5 and tags at most -0.05. Tags that no such page has are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch["html"].tolist():
                for kind, value, _, main in tokens(html):
                    (inside if main else outside)[value if kind == "tag" else ""] += 1 if kind == "tag" else len(value.split())
        names = sorted(inside.keys() | outside.keys())
        rows = [(x, inside[x], outside[x]) for x in names]
        yield pd.DataFrame(rows, columns=["token", "inside", "outside"]).astype({"token": object})

    chosen = pages.select("page_id").where("page_id is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(n_pages)
    marked = pages.select("page_id", "html").join(F.broadcast(chosen.distinct()), "page_id", "left_semi")
    marked = marked.where(F.regexp_count("html", F.lit("(?i)<(article|main)\\b")) == 1)
    counts = marked.select("html").mapInPandas(count, "token string, inside long, outside long")
    counts = counts.groupBy("token").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    score = {x["token"]: math.log((x["inside"] + 1) / (x["outside"] + 1)) for x in counts}
    return {k: max(0.5, v) if not k else min(-0.05, v) for k, v in score.items()}


def main_text(html: str, weights: dict[str, float]) -> str:
    """The blocks of the best stretch, each with single spaces inside, joined by an empty line.

    Parts that are never main text are left out and score nothing, so a stretch runs across a box inside an article.
    """
    word, other = weights.get("", 1.0), -1.0
    best, total = 0.0, 0.0
    start = first = last = 0
    parts: list[str | None] = []  # None ends a block
    for kind, value, aside, _ in tokens(html):
        if total <= 0:
            total, start = 0.0, len(parts)
        if kind == "tag":
            total += 0.0 if aside else weights.get(value, other)
            parts.append(None if value.lstrip("/") in BLOCKS else " " if value == "br" else "")
        else:
            total += 0.0 if aside else word * len(value.split())
            parts.append("" if aside else value)
        if total > best:
            best, first, last = total, start, len(parts)
    blocks, held = [], []
    for part in [*parts[first:last], None]:
        if part is not None:
            held.append(part)
        elif held:
            blocks.append(" ".join(unescape("".join(held)).split()))
            held = []
    return "\n\n".join(filter(None, blocks))


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add `text`, the main text of `html`, to `pages`.

    A null or empty page, and one without words, has the empty text. All rows and columns stay; an earlier column
    `text` is replaced. Pages are read whole, whatever their length.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: main_text(html or "", weights))

    return pages.withColumn("text", extract("html"))
