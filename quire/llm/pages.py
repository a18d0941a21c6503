"""Main text of web pages, by structure and by comparison with the nearest page of the same host.

Pages are sorted by host and URL path, so a page's neighbours are those whose
addresses are most alike, and most alike in template.  The text lines of a page
and of its nearest neighbour are aligned by their longest common subsequence;
lines that both share belong to the template and go.  An article or main element
protects its lines, so pages that carry the same article stay whole, but for elements
inside it whose names leave open whether they belong to the text: the other page decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tasks import map_batches

# A neighbour that shares more of the characters than this is a copy, which tells nothing about the template.
COPY_SHARE = 0.8

# Quotes hold a value only after an equals sign; no alternative is tried twice, so unclosed ones cost no more than others.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-z][a-z0-9]*)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>=]++|=(?!\s*+["']))*+|[^<>]*+)>|<[!?][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Words of class, id and role names that mark what is not the article.
_ASIDE = re.compile(r"""ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login"""
                    r"""|nav|navigation|navbar|menu|breadcrumbs?|sidebar|widget|related|recommended|share|sharing|social|comments?|replies|disqus|respond"""
                    r"""|masthead|contentinfo|complementary|search|pagination|pager|footer""")
# Words that tell no more than the shape or place of an element.
_SHAPE = frozenset("area bar block body bottom box button buttons container content form group header icons inner item items left link links list main panel"
                   " posts right section site text title top unit wrap wrapper".split())
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Layout marks such as has-sidebar tell what is beside an element, not what it is.
_BESIDE = re.compile(r"(?<![\w-])(?:has|with|no)-[\w-]+", re.I)
_APART = frozenset("nav footer aside form button dialog menu head".split())
_CONTENT = frozenset(("article", "main"))
_CONTENT_TAG = re.compile("<(?:article|main)[^a-z]", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose start tag ends an open one of the same kind.
_ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())


class Line(NamedTuple):
    text: str
    protected: bool
    doubtful: bool = False


def _mark(attributes: str) -> tuple[bool, bool]:
    """Whether the names of an element set it apart, and whether they leave that open.

    comment-list says nothing but comments; notice-period may well be what an article is about.
    """
    open_question = False
    for name in _BESIDE.sub("", " ".join(_NAMES.findall(attributes))).split():
        parts = [part.lower() for part in _PARTS.findall(name)]
        marks = [part for part in parts if _ASIDE.fullmatch(part)]
        if marks and all(part in marks or part in _SHAPE for part in parts):
            return True, False
        open_question = open_question or bool(marks)
    return False, open_question


def page_lines(html: str) -> list[Line]:
    """The page's text blocks outside elements that never hold the article.

    If the only article lies in an element whose names set it apart, those names don't count.
    """
    lines = _lines(html, True)
    if _CONTENT_TAG.search(html) and not any(line.protected for line in lines):
        inside = _lines(html, False)
        if any(line.protected for line in inside):
            return inside
    return lines


def _lines(html: str, judge_wrappers: bool) -> list[Line]:
    lines: list[Line] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool, bool, bool]] = []  # name, apart from the text, inside an article, apart as a form alone, doubtful
    apart = protected = form = doubtful = False
    at = 0

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        if text:
            lines.append(Line(text, protected, doubtful))
        parts.clear()

    for token in _TOKEN.finditer(html):
        if not apart and token.start() > at:
            parts.append(unescape(html[at:token.start()]))
        at = token.end()
        name = token[3]
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
            continue
        if name not in _INLINE:
            end_block()
        if name in _VOID:
            continue
        if token[2] or name in _ENDS_ITSELF:
            depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == name), None)
            # A start tag closes a paragraph only in its own container.
            if depth is not None and (token[2] or all(x[0] in _INLINE for x in stack[depth + 1:])):
                del stack[depth:]
                _, apart, protected, form, doubtful = stack[-1] if stack else ("", False, False, False, False)
            if token[2]:
                continue
        named, unsure = _mark(token[4]) if token[4] and name not in ("html", "body") and (judge_wrappers or protected) else (False, False)
        if form and name in _CONTENT:  # some sites put the whole page into a form
            apart = form = False
        marked = name in _APART and name != "form" or name == "header" and not protected or named
        form = not marked and (form or name == "form" and not apart)
        apart = apart or marked or form
        doubtful = unsure or doubtful and name not in _CONTENT
        protected = protected or name in _CONTENT and not apart
        stack.append((name, apart, protected, form, doubtful))
    if not apart and at < len(html):
        parts.append(unescape(html[at:]))
    end_block()
    return lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``, from the matching pairs only."""
    where: dict[str, list[int]] = {}
    for j in reversed(range(len(b))):
        where.setdefault(b[j], []).append(j)
    ends: list[int] = []
    links: list[tuple] = []
    for i, line in enumerate(a):
        for j in where.get(line, ()):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            ends[k:k + 1] = [j]
            links[k:k + 1] = [link]
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


class _Page(NamedTuple):
    fields: tuple
    host: str
    path: str
    lines: list[Line]


def _shared(page: _Page, other: _Page) -> set[int] | None:
    """Positions of the page's lines that the other one shares; None if the two are copies."""
    texts = [line.text for line in page.lines]
    found = common_lines(texts, [line.text for line in other.lines])
    return found if sum(len(texts[i]) for i in found) <= COPY_SHARE * sum(map(len, texts)) else None


def main_text(page: _Page, neighbours: list[_Page]) -> str:
    """The lines of the article without doubtful ones that the nearest other page shares; without an article, all that it doesn't share."""
    article = any(line.protected for line in page.lines)
    own = {i: line for i, line in enumerate(page.lines) if line.protected or not article}
    if not article or any(line.doubtful for line in own.values()):
        near = sorted((n for n in neighbours if n.host == page.host and n.lines), key=lambda n: -len(commonprefix([n.path, page.path])))
        shared = next((found for found in (_shared(page, n) for n in near) if found is not None), set())
        own = {i: line for i, line in own.items() if i not in shared or article and not line.doubtful}
    return "\n\n".join(line.text for line in own.values())


def with_main_text(df: DataFrame, html_col: str = "html", url_col: str = "url", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns and the main ``text`` of every page; null and empty pages have an empty text.

    Hosts are compared without ``www.``; a page without a host has no neighbour.
    A page is compared with the next one and with the last one before it that is no copy.
    Pages of one host spread over many tasks; at a task's edge a page has one neighbour.
    """
    url = F.coalesce(F.col(f"`{url_col}`").cast("string"), F.lit(""))
    host = F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1)
    path = F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    rows = df.select(*[F.col(f"`{c}`") for c in keep], F.lower(host).alias("_host"), path.alias("_path"),
                     F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit("")).alias("_html"))
    order = ["_host", "_path", *[f"`{c}`" for c in keep]]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    n = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = page = None

        def emit(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done))
            return pa.RecordBatch.from_arrays([pa.array(columns[i], kinds[i]) for i in range(n)] + [pa.array(columns[n], pa.string())], names=[*keep, "text"])

        for batch in batches:
            kinds = [batch.schema.field(i).type for i in range(n)]
            done = []
            for row in zip(*[batch.column(i).to_pylist() for i in range(n + 2)], batch.column(n + 2)):
                following = _Page(row[:n], row[n], row[n + 1], page_lines(row[n + 2].as_py()))
                if page:
                    done.append((*page.fields, main_text(page, [x for x in (before, following) if x and x.host])))
                if not (page and before and before.host == page.host == following.host and _shared(following, page) is None):
                    before = page
                page = following
            if done:
                yield emit(done)
        if page:
            yield emit([(*page.fields, main_text(page, [before] if before and before.host else []))])

    shown = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep)
    return map_batches(rows, run, f"{shown}, text string")
