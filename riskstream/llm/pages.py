"""Main text of web pages, by the distribution of text over their lines.

Markup is stripped so that each block of text is a line, and each element that is no part
of an article (menus, adverts, forms) leaves a gap of empty lines. What stands inside an
article or main element is the text, but for windows of lines that hold nothing but links.
On a page without one, text lengths without links are summed over sliding windows of lines. A stretch lasts as long as the sums don't dive below a
low threshold, and every stretch in which they surge over a high one is text. So menus and
link lists stay out whatever they are called, and an article that an advert interrupts keeps
all its parts. Up to two short lines next to the text stay, as they may be its headings.

Null and empty pages have an empty text. Time and memory grow in proportion to a page's
length, also where its markup is broken.
"""

from __future__ import annotations

import html
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskstream.llm.tables import read_table

#: Lines of one window; a gap is as long, so that no window reaches over it.
WINDOW_LINES = 3

#: Characters in a window at which text surges and dives. On pages with little text, half of the fullest window is a surge.
SURGE, DIVE = 120, 40

#: Elements that are never part of an article.
LEFT_OUT = {"aside", "button", "footer", "form", "head", "header", "iframe", "nav", "noscript", "object", "select", "svg", "template"}

#: Names in a class, id or role that mark an element as no part of an article.
LEFT_OUT_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "search", "share", "sidebar", "social", "sponsored", "subscribe",
}

#: Those that hold for article elements too, which readers' comments and teasers often are.
LEFT_OUT_ARTICLES = {"ad", "ads", "advert", "advertisement", "comment", "comments", "promo", "related", "sponsored"}

#: Words that such names are combined with, as in "site-header". Others, as in "has-sidebar", make a name of another meaning.
LAYOUT_WORDS = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "fixed", "form", "global", "group", "inner",
    "item", "left", "links", "list", "main", "page", "posts", "primary", "reader", "right", "secondary", "section", "site", "slot", "sticky",
    "stories", "text", "thread", "top", "unit", "user", "widget", "wrap", "wrapper",
}

#: Elements that stand within a line.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
MAIN = {"article", "main"}

#: A tag ends at the first ">" outside its quoted values or, where those are broken, at the first of all.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^<>=]|=(?:\s*+(?:\"[^\"]*\"|'[^']*'))?+)*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_ENDS = re.compile(r"</([a-z][^\s/>]*)", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[^\W\d_]+")


def _left_out(tag: str, attributes: str) -> bool:
    if tag in LEFT_OUT:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    marks = LEFT_OUT_ARTICLES if tag == "article" else LEFT_OUT_NAMES
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").split():
            words = {word.lower() for word in _WORDS.findall(name)}
            if words & marks and words <= LEFT_OUT_NAMES | LAYOUT_WORDS:
                return True
    return False


def page_lines(page: str) -> list[tuple[str, bool, int]]:
    """The lines of a page, whether each stands in an article or main element, and its length without links."""
    page += ">"  # closes a tag that is cut off
    last_end = {m[1].lower(): m.start() for m in _ENDS.finditer(page)}
    lines: list[tuple[str, bool, int]] = []
    parts: list[str] = []
    at = depth = inside = linked = 0
    in_link = False
    skipped = ""  # the element that is being left out, and how many of its name are open

    def end_line() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            lines.append((text, inside > 0, max(0, len(text) - linked)))
        parts.clear()
        linked = 0

    for found in _MARKUP.finditer(page):
        if not skipped:
            parts.append(page[at : found.start()])
            if in_link:
                linked += len(" ".join(parts[-1].split()))
        at = found.end()
        tag = (found[3] or found[6] or "").lower()
        closing, attributes = found[2] or found[5], found[4] or found[7] or ""
        if not tag:
            continue
        if skipped:
            if tag == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
        elif not closing and last_end.get(tag, -1) > at - 1 and _left_out(tag, attributes):
            end_line()
            lines += [("", False, 0)] * WINDOW_LINES
            skipped, depth = tag, 1
        elif tag not in INLINE:
            end_line()
            if tag in MAIN:
                lines += [("", False, 0)] * WINDOW_LINES
                inside = max(0, inside + (-1 if closing else 1))
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower() and last_end.get(tag, -1) >= at
    if not skipped:
        parts.append(page[at:-1])
    end_line()
    return lines


def text_stretches(lengths: list[int]) -> list[tuple[int, int]]:
    """Where stretches of text begin and end among lines of these lengths: all lines of their windows."""
    reach = WINDOW_LINES // 2
    sums = [sum(lengths[max(0, k - reach) : k + reach + 1]) for k in range(len(lengths))]
    surge = min(SURGE, max(sums, default=0) / 2)
    dive = min(DIVE, surge)
    stretches, start = [], None
    for k, total in enumerate([*sums, 0]):
        if total and total >= dive:
            start = k if start is None else start
        elif start is not None:
            if max(sums[start:k]) >= surge:
                stretches.append((max(start - reach, stretches[-1][1] if stretches else 0), min(k + reach, len(lengths))))
            start = None
    return stretches


def main_text(page: str | None) -> str:
    """The main text of a page, one line for each block; empty if it has none."""
    lines = page_lines(page or "")
    article = [(text, length) for text, inside, length in lines if inside and text]
    chosen = []
    for has_text, run in groupby(article, lambda line: line[1] > 0):
        found = [text for text, _ in run]
        if has_text or len(found) < WINDOW_LINES:
            chosen += found
    if not chosen:
        chosen = [text for text, _ in article]
    if not chosen:
        lengths = [length for _, _, length in lines]
        if not any(lengths):  # a page of nothing but links
            lengths = [len(text) for text, _, _ in lines]
        for start, end in text_stretches(lengths):
            while not lengths[start]:  # links next to the text
                start += 1
            while not lengths[end - 1]:
                end -= 1
            chosen += [text for text, _, _ in lines[start:end] if text]
    return "\n".join(chosen)


@F.arrow_udf(StringType())
def extracted_text(pages: pa.Array) -> pa.Array:
    """The main text of a column of pages; null counts as empty."""
    return pa.array([main_text(x.as_py()) for x in pages], pa.string())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", extracted_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
