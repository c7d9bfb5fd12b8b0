"""The main text of web pages, selected by tag-path ratios.

A page is a sequence of text blocks, each below a path of tags from the root.  The
blocks of an article share few paths and are long and full of punctuation; menus,
teasers and notices are short.  So text length and punctuation are averaged per
path, smoothed along the page, multiplied, and compared with a threshold.  Class names
and ids that speak of an aside only lower a path's score.

What passes lies in the article: in the <article> or <main> around most of it, or
else in the smallest element that holds all of it.  Short paragraphs, headings and
lists belong to it too; where no such tag bounds the article, only those that stand
among the passing blocks or beside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*'|["'])*)>""", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
    "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# A start tag of the key's kind ends an open element of these, up to the nearest of the limits.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
PARAGRAPH_LIMITS = {"button", "td", "th", "table", "body"}

# Elements that never belong to an article, and names that mark others as such; forms count as so named.
ASIDE = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu", "object", "svg"} | RAW
ASIDE_NAMES = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus",
    "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager",
    "pagination", "popup", "promo", "promoted", "promotion", "related", "replies", "respond", "search", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "teaser", "toolbar", "widget"}
BODY = {"html", "body", "main", "article"}
# Headings and paragraphs carry ids and classes that speak of what they say.
WORDED = BODY | {"h1", "h2", "h3", "h4", "h5", "h6", "p", "pre", "blockquote"}
NAMED_SCORE = 0.05
LISTS = {"ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tr", "td", "th", "figure"}
# Asides that often hold much text, or articles of their own.
APART = {"comment", "comments", "disqus", "promoted", "related", "replies", "respond", "sponsored", "teaser"}
# "no-sidebar" and "content-with-sidebar" name what stands in or beside an element, not the element.
BESIDE = re.compile(r"(?<![a-z])(?:has|have|hide|no|show|with|without)[-_]+[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？¿¡]")


@dataclass
class Block:
    """Text of one block element: the elements around it by number and by name, and those that are named as asides.

    ``aside`` says whether one around it is an aside whatever it holds.
    """

    elements: tuple[int, ...]
    path: str
    text: str
    aside: bool
    named: tuple[int, ...]


def blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in order; tags that are missing or out of order do no harm."""
    found: list[Block] = []
    # Tag, number, whether it or one around it is an aside, and the numbers of those named so (negative: set apart).
    stack: list[tuple[str, int, bool, tuple[int, ...]]] = [("", 0, False, ())]
    parts: list[str] = []
    number = at = 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            around = [e for e in stack if e[0] not in INLINE]
            found.append(Block(tuple(e[1] for e in around), "/".join(e[0] for e in around), text, *stack[-1][2:]))

    def close(names: set[str], limits: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                if any(e[0] not in INLINE for e in stack[i:]):
                    flush()
                del stack[i:]
                return
            if stack[i][0] in limits:
                return

    while match := TAG.search(html, at):
        parts.append(html[at:match.start()])
        at = match.end()
        closing, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            close({name}, {"td", "th", "table"} if name in INLINE or name == "p" else set())
            continue
        if name == "br":
            parts.append(" ")
        if name in VOID:
            if name not in INLINE:
                flush()
            continue
        if name not in INLINE:
            flush()
            close({"p"}, PARAGRAPH_LIMITS)
            if name in ENDS:
                close(*ENDS[name])
        number += 1
        inside = {e[0] for e in stack}
        named = set() if name in WORDED else {
            w for m in NAMED.finditer(attributes)
            for w in re.split(r"[^a-z]+", BESIDE.sub("", (m[1] or m[2] or m[3] or "").lower()))}
        aside = name in ASIDE or name == "header" and not inside & {"article", "main"}
        mark = (-number if named & APART else number,) if name == "form" or named & ASIDE_NAMES else ()
        if name in RAW:  # nothing in these is markup
            end = re.compile(f"</{name}\\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif not attributes.endswith("/") or name in INLINE:
            stack.append((name, number, aside or stack[-1][2], stack[-1][3] + mark))
    parts.append(html[at:])
    flush()
    return found


def path_scores(page: list[Block]) -> np.ndarray:
    """Text length times punctuation of each block's path, fused with the same of the blocks around it."""
    _, of = np.unique([b.path for b in page], return_inverse=True)
    blocks_of = np.bincount(of)
    chars = np.bincount(of, [len(b.text) for b in page]) / blocks_of
    points = np.bincount(of, [len(PUNCTUATION.findall(b.text)) for b in page]) / blocks_of
    bell = np.exp(-np.arange(-2, 3) ** 2 / 2)
    near = np.convolve(np.ones(len(page)), bell)[2:-2]
    around = np.convolve(chars[of], bell)[2:-2] / near * (1 + np.convolve(points[of], bell)[2:-2] / near)
    return np.sqrt(chars * (1 + points))[of] * np.sqrt(around)


def stands_aside(page: list[Block]) -> np.ndarray:
    """Which blocks stand in an element that is named as an aside.

    Such a name means nothing if the element holds the page's <main>, or, where no
    <article> stands outside, an <article> or most of the text; comments and
    teasers always count, unless they hold the <main>.
    """
    chars: dict[int, int] = {}
    holds: dict[int, set[str]] = {}
    for b in page:
        for mark in b.named:
            chars[mark] = chars.get(mark, 0) + len(b.text)
            holds.setdefault(mark, set()).update(
                tag for e, tag in zip(b.elements, b.path.split("/")) if e > abs(mark) and tag in ("article", "main"))
    free = any("article" in b.path.split("/") for b in page if not b.named)
    half = sum(len(b.text) for b in page) / 2
    meaningless = {m for m in chars if "main" in holds[m] or m > 0 and not free and (chars[m] > half or "article" in holds[m])}
    return np.array([not meaningless.issuperset(b.named) for b in page], bool)


def place(block: Block) -> int:
    """The element that a block stands in, itself not a list or table."""
    above = [e for e, tag in zip(block.elements, block.path.split("/")) if tag not in LISTS]
    return above[-2:][0] if block.path.rsplit("/")[-1] not in LISTS else above[-1]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line."""
    page = [b for b in blocks(html or "") if not b.aside]
    aside = stands_aside(page)
    if aside.all():
        return ""
    scores = path_scores(page) * np.where(aside, NAMED_SCORE, 1)
    passes = scores >= min(scores[~aside].mean(), scores.max() / 4)
    chosen = [b for b, p in zip(page, passes) if p]
    total = sum(len(b.text) for b in chosen)
    held: dict[int, int] = {}
    tags: dict[int, str] = {}
    for b in chosen:
        tags.update(zip(b.elements, b.path.split("/")))
        for element in b.elements:
            held[element] = held.get(element, 0) + len(b.text)
    # Elements are numbered in page order, so the innermost of those that hold enough is the last.
    most = [e for e, chars in held.items() if chars >= 0.7 * total]
    article = max([e for e in most if tags[e] == "article"] or [e for e in most if tags[e] == "main"]
                  or [e for e in most if held[e] == total])
    if len([b for b in page if article in b.elements]) == 1:  # one long paragraph: its neighbours belong to the same text
        article = chosen[0].elements[-2:][0]

    inner = [i for i, b in enumerate(page) if article in b.elements and (passes[i] or not aside[i])]
    if tags.get(article) in ("article", "main"):
        return "\n".join(page[i].text for i in inner)
    # An element without such a tag may hold more than the article.
    passing = [i for i in inner if passes[i]]
    beside = {article} | {place(page[i]) for i in passing}
    return "\n".join(page[i].text for i in inner if passing[0] <= i <= passing[-1] or beside & {place(page[i]), page[i].elements[-1]})


def extract(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text, n_chars) with the main text of every whole page.

    A null or empty page, or one without an article, has an empty text; repeated
    rows stay repeated, and other columns are not looked at.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch["html"]]
            yield pa.record_batch(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        read, f"page_id {id_type}, url string, text string, n_chars long")
