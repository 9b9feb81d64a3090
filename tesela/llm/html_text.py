"""Main text of web pages by host consensus.

Pages of one host share a layout. Each page is cut into text blocks, every
container is scored by the text it holds, and the page votes for its containers'
paths: tags and classes from the root down, with digits generalised so that
``post-17`` and ``post-18`` are one class. Spark adds up the votes per host and
picks the winning path, and every page is extracted again under the path of its
host. A page that has no text there falls back to its own best container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.tables import stored

# A comment, an element whose content is no text, a tag, or another declaration.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|svg|math|iframe|object|select|textarea|button)\b(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_ROLE = re.compile(r"""\b(?:id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LINK = re.compile(r"\bhref\b", re.I)
_DIGITS = re.compile(r"\d+")

CONTAINERS = frozenset("body div article section main nav aside header footer form ul ol dl table td th figure details fieldset".split())
CELLS = frozenset(["td", "th"])
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr br".split()
)
BOILERPLATE_TAGS = frozenset("nav aside header footer form".split())
# Elements that are no article whatever they hold.
_NEVER_ARTICLE = frozenset("nav aside header footer".split())
# Class, id and role words of parts that are not the article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "disqus footer header login masthead menu menubar modal nav navbar navigation newsletter notice notices pagination popup promo promos "
    "promotion related reply replies respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split()
)
ARTICLE_WORDS = frozenset("article articlebody content entry main post story text".split())
_WORD = re.compile(r"[a-z]+")


class Container(NamedTuple):
    """An open element: its tag, its path from the root and what it is."""

    tag: str
    path: str
    boilerplate: bool
    article: bool


class Block(NamedTuple):
    """A run of text without a block boundary, and where it stands."""

    containers: tuple[Container, ...]
    text: str
    linked: int


ROOT = Container("", "", False, False)


def _open(parent: Container, tag: str, attributes: str) -> Container:
    found = _CLASS.search(attributes)
    classes = sorted(set(next(filter(None, found.groups()), "").split())) if found else []
    label = ".".join([tag, *(_DIGITS.sub("#", c) for c in classes)])
    role = _ROLE.search(attributes)
    words = set(_WORD.findall(" ".join([*classes, next(filter(None, role.groups()), "") if role else ""]).lower()))
    article = tag in ("article", "main") or bool(words & ARTICLE_WORDS)
    inner_header = tag == "header" and parent.article  # the heading of an article, not of the site
    boilerplate = tag in BOILERPLATE_TAGS and not inner_header or bool(words & BOILERPLATE_WORDS) and tag not in ("body", "article", "main")
    return Container(tag, f"{parent.path}/{label}", boilerplate, article)


def _keep_wrappers(found: list[Block]) -> list[Block]:
    """``found`` with forms and marked containers around the article no longer boilerplate.

    Some layouts put the whole page into a form or name a wrapper after the
    sidebar in it. Such a container holds most of the page's unlinked text. So may
    a long list of comments, but then the article stands outside.
    """
    sizes = [max(len(b.text) - b.linked, 0) for b in found]
    held: dict[int, int] = {}
    for block, size in zip(found, sizes):
        for c in block.containers:
            if c.boilerplate and c.tag not in _NEVER_ARTICLE:
                held[id(c)] = held.get(id(c), 0) + size
    kept: dict[int, Container] = {}
    for key, size in held.items():  # outer containers come first
        if 2 * size <= sum(sizes):
            continue
        around: set[int] = set()
        marked_inside = marked_outside = False
        outside = 0
        for block in found:
            ids = [*map(id, block.containers)]
            if key in ids:
                at = ids.index(key)
                around.update(ids[:at])
                marked_inside |= any(c.article for c in block.containers[at:]) and not any(c.boilerplate for c in block.containers[at + 1 :])
        for block, own in zip(found, sizes):
            if not any(id(c) == key or c.boilerplate and id(c) not in kept for c in block.containers):
                outside += own
                marked_outside |= own > 0 and any(c.article and id(c) not in around for c in block.containers)
        if not marked_outside and (marked_inside or 10 * outside < size):
            kept[key] = next(c for b in found for c in b.containers if id(c) == key)._replace(boilerplate=False)
    if not kept:
        return found
    return [b._replace(containers=tuple(kept.get(id(c), c) for c in b.containers)) for b in found]


def blocks(page: str | None) -> list[Block]:
    """Text blocks of a page in order; white space inside a block is one blank."""
    page = page or ""
    found: list[Block] = []
    stack, parts, linked, at = [ROOT], [], 0, 0
    link = 0  # open containers where the open link started, which ends with them at the latest
    marked: tuple[Container, ...] = ()  # the paragraph or item that holds the text, if marked as boilerplate

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block((*stack, *marked), text, linked))
        parts.clear()
        linked = 0

    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            parts.append(page[at : markup.start()])
            linked += (link > 0) * (markup.start() - at)
        at = markup.end()
        if not markup[3]:
            continue
        tag, closing = markup[3].lower(), markup[2]
        if tag in INLINE:
            if tag == "a":
                link = len(stack) if not closing and _LINK.search(markup[4]) else 0
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        marked = ()
        if tag not in CONTAINERS:
            if markup[4] and not closing:
                part = _open(stack[-1], tag, markup[4])
                marked = (part,) * part.boilerplate
            continue
        if not closing:
            if tag in CELLS:  # a cell ends where the next one starts
                around = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in CELLS or stack[i].tag == "table"), 0)
                if stack[around].tag in CELLS:
                    del stack[around:]
            stack.append(_open(stack[-1], tag, markup[4]))
        elif any(c.tag == tag for c in stack):
            while stack.pop().tag != tag:
                pass
        link *= link <= len(stack)
    parts.append(page[at:])
    flush()
    return _keep_wrappers(found)


def votes(found: list[Block]) -> dict[str, float]:
    """Score of every container path of a page, the best being 1.

    Text counts for its innermost container and a little less for each one
    around it; link text counts against it. Containers that are marked as an
    article gain, those that hold the whole page lose.
    """
    scores: dict[str, float] = {}
    for block in found:
        if any(c.boilerplate for c in block.containers):
            continue
        size = len(block.text) - 2 * block.linked
        for depth, c in enumerate(reversed(block.containers)):
            factor = 1.25 if c.article else 0.7 if c.tag in ("", "body") else 1.0
            scores[c.path] = scores.get(c.path, 0.0) + size * factor * 0.99**depth
    best = max(scores.values(), default=0.0)
    return {path: score / best for path, score in scores.items() if score > 0} if best > 0 else {}


def text_under(found: list[Block], path: str) -> str:
    """Blocks inside containers with ``path``, without the boilerplate in them, one per line."""
    out = []
    for block in found:
        inside = False
        for c in block.containers:
            if inside and c.boilerplate:
                break
            inside = inside or c.path == path
        else:
            if inside:
                out.append(block.text)
    return "\n".join(out)


# A path wins over shorter ones only if they hold clearly less text.
CLOSE = 0.9


def winner(scores: dict[str, float]) -> str | None:
    """Shortest path among those that score nearly best."""
    close = [p for p, s in scores.items() if s >= CLOSE * max(scores.values())]
    return min(close, key=lambda p: (p.count("/"), p), default=None)


def extract(page: str | None, path: str | None) -> str:
    """Main text of a page under ``path``, or under its own best path if there is none."""
    found = blocks(page)
    text = text_under(found, path) if path is not None else ""
    if not text and (own := winner(votes(found))) is not None:
        text = text_under(found, own)
    return text


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: the winning container path of each host in ``pages(host, html)``."""

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(host, path, score) for host, page in zip(frame["host"], frame["html"]) for path, score in votes(blocks(page)).items()]
            sums = pd.DataFrame(rows, columns=["host", "path", "votes"]).groupby(["host", "path"], as_index=False)
            yield sums.sum() if rows else pd.DataFrame({"host": [], "path": [], "votes": []})

    cast = pages.where("host IS NOT NULL").select("host", "html").mapInPandas(vote, "host string, path string, votes double")
    counted = stored(cast.groupBy("host", "path").agg(F.sum("votes").alias("votes")), "path-votes")
    most = counted.groupBy("host").agg(F.max("votes").alias("most"))
    depth = F.struct(F.length(F.regexp_replace("path", "[^/]", "")), "path")
    return counted.join(most, "host").where(F.col("votes") >= CLOSE * F.col("most")).groupBy("host").agg(F.min_by("path", depth).alias("path"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages(page_id, url, html)``.

    ``text`` is empty when a page has no article or its ``html`` is NULL. Pages
    whose ``url`` names no host are extracted on their own.
    """
    host = F.nullif(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))
    rows = pages.select("page_id", "url", F.col("html").cast("string"), host.alias("host"))
    paths = stored(host_paths(rows), "host-paths")

    @F.pandas_udf("string")
    def main_text(page: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([extract(h, p) for h, p in zip(page, path)], dtype="object")

    found = rows.join(paths, "host", "left").select("page_id", "url", main_text("html", "path").alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
