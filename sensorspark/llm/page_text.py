"""Main text of web pages by tag-path ratios.

Text of an article sits on few tag paths, and has more characters and more
punctuation per text node there than menus or notices have on theirs. Both
ratios are summed up per root-to-leaf path, smoothed over neighbouring paths,
fused, and compared with a threshold. The paths above it are the article's;
what lies in the same elements, such as titles and lists, belongs to it. Tags
and class names only help: they mark menus, adverts and the like, and widen an
article to its ``article`` or ``main`` element.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.sources.tables import table_path

#: Comments and declarations, elements whose content isn't page text, and tags.
#: No tag reaches over another "<" outside of quotes, so broken markup costs linear time.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|math|iframe|object|select)\b(?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_ASIDE = frozenset("head nav header footer aside form button menu dialog fieldset".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
#: Words in the class or id of an element that isn't part of an article.
_ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu
    breadcrumb breadcrumbs sidebar header masthead footer cookie cookies consent gdpr notice popup modal overlay newsletter
    subscribe subscription signup login comment comments disqus replies reply respond discussion related recommended share
    sharing social widget toolbar pagination pager search form""".split()
)
_CONTENT_WORDS = frozenset("article content main post entry story body text page wrapper container layout".split())
#: An element of the left column ends open ones of the right column.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table body article main section div blockquote".split())
_PUNCTUATION = re.compile(r"[.,;:!?…、。，；：！？]")


#: Elements that text can stand in beside other elements.
_CONTAINERS = frozenset("html body main article section div td th center form fieldset".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Block(NamedTuple):
    """A run of text: its tag path, the numbers of the asides around it, and
    whether most of it is link text."""

    path: tuple[str, ...]
    asides: tuple[int, ...]
    linked: bool
    text: str


class Aside(NamedTuple):
    """An element that seems to hold menus, adverts, forms, comments and the
    like. One that ``may_wrap`` is sometimes put around a whole page."""

    may_wrap: bool
    titles: list[str]


def _aside(tag: str, attributes: str) -> Aside | None:
    if tag in _ASIDE:
        return Aside(tag in ("form", "fieldset"), [])
    if not attributes or tag in ("html", "body", "article", "main"):
        return None
    found = None
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return Aside(False, [])
        if name == "role" and value.lower() in _ASIDE_ROLES:
            return Aside(value.lower() == "form", [])
        if name in ("class", "id"):
            words = set(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower().replace("-", " ").replace("_", " ").split())
            if words & _ASIDE_WORDS and not words & _CONTENT_WORDS:
                found = Aside(True, [])
    return found


def text_blocks(page: str) -> tuple[list[Block], list[Aside]]:
    """The page's blocks of text and its asides."""
    open_tags: list[tuple[str, int | None]] = []
    blocks: list[Block] = []
    asides: list[Aside] = []
    held: list[str] = []
    path: tuple[str, ...] = ()
    at = links = linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(held).split())
        if text:
            blocks.append(Block(path, tuple(a for _, a in open_tags if a is not None), 2 * linked > len(text), text))
        held.clear()
        linked = 0

    def end(position: int) -> None:
        nonlocal links
        if any(t not in _INLINE or a is not None for t, a in open_tags[position:]):
            close()
        links -= sum(t == "a" for t, _ in open_tags[position:])
        del open_tags[position:]

    def add(text: str) -> None:
        nonlocal path, linked
        if text:
            if not held:
                path = tuple(t for t, _ in open_tags if t not in _INLINE)
            held.append(html.unescape(text) if "&" in text else text)
            linked += len(text) if links else 0

    for m in _MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            position = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if position is not None:
                end(position)
            continue
        if tag not in _INLINE:
            ended = _ENDS.get(tag, set()) | {"p"}
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] in ended:
                    end(i)
                    break
                if open_tags[i][0] in _SCOPES:
                    break
            close()
        if tag not in _VOID and not m[4].endswith("/"):
            if tag in ("h1", "main"):
                for _, a in open_tags:
                    if a is not None:
                        asides[a].titles.append(tag)
            aside = _aside(tag, m[4])
            if aside:
                close()
                asides.append(aside)
            links += tag == "a"
            open_tags.append((tag, len(asides) - 1 if aside else None))
    add(page[at:])
    close()
    return blocks, asides


def path_scores(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """The fused ratio of each path, smoothed over its neighbours on the page."""
    totals: dict[tuple[str, ...], list[float]] = {}
    for block in blocks:
        t = totals.setdefault(block.path, [0, 0, 0])
        t[0] += 1
        t[1] += len(block.text)
        t[2] += len(_PUNCTUATION.findall(block.text))
    n, chars, marks = np.array(list(totals.values()), float).T
    smooth = lambda v: np.convolve(np.pad(v, 1, "edge"), [0.25, 0.5, 0.25], "valid") if len(v) > 2 else v
    return dict(zip(totals, smooth(chars / n) * (1 + smooth(marks / n))))


def outside_asides(blocks: list[Block], asides: list[Aside], content: set[tuple[str, ...]]) -> list[Block]:
    """The blocks that are in no aside. An element around most of the text on
    the ``content`` paths is a wrapper of the page, not an aside, if it also
    holds the title, or if no such text, title or article is left outside."""
    chosen = [b for b in blocks if b.path in content]
    marked = chosen + [b for b in blocks if not {"h1", "main", "article"}.isdisjoint(b.path)]
    total, wrappers = sum(len(b.text) for b in chosen), set()
    for i, aside in enumerate(asides):
        if aside.may_wrap and 2 * sum(len(b.text) for b in chosen if i in b.asides) > total:
            if aside.titles or all(set(b.asides) - wrappers for b in marked):
                wrappers.add(i)
    return [b for b in blocks if wrappers.issuperset(b.asides)]


def _article_element(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path of the element whose text belongs together with ``path``: the
    outermost ``article`` or ``main``, or else the nearest container."""
    for i, tag in enumerate(path):
        if tag in ("article", "main"):
            return path[: i + 1]
    return path if path and path[-1] in _CONTAINERS else path[:-1]


def main_text(page: str) -> str:
    """The article of a page, its blocks joined by one space."""
    blocks, asides = text_blocks(page)
    if not blocks:
        return ""
    scores = path_scores(blocks)
    threshold = float(np.std(list(scores.values()))) if len(scores) > 1 else 0.0
    blocks = outside_asides(blocks, asides, {p for p, score in scores.items() if score >= threshold})
    if not blocks:
        return ""
    threshold = min(threshold, max(scores[b.path] for b in blocks))
    elements = {_article_element(b.path) for b in blocks if scores[b.path] >= threshold}
    kept: list[str] = []
    after = False
    for b in reversed(blocks):
        element = next((b.path[:i] for i in range(len(b.path) + 1) if b.path[:i] in elements), None)
        marked = element and element[-1] in ("article", "main")
        inside = element is not None and (marked or not b.linked)
        after = scores[b.path] >= threshold or inside or after and b.path[-1:] and b.path[-1] in _HEADINGS
        if after:
            kept.append(b.text)
    return " ".join(reversed(kept))


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Adds ``text`` to ``pages``: the main text of ``column``, empty for a null
    or a page without text. A column ``text`` of the input is replaced."""
    pages = pages.drop("text") if column != "text" else pages
    names = [c for c in pages.columns if c != column]

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py() or "") for p in batch.column(column)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.string())], [*names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != column)
    return pages.mapInArrow(extract, f"{schema}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table and its length."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
