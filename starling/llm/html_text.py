"""Main text of web pages.

Where a page marks its article, the markup decides: the article's blocks are kept, without menus, adverts,
forms, comments and the like. Text that no markup settles is judged by the rest of the host: its pages'
suffixes are ranked by their leading words, and runs that begin many different pages' suffixes are
boilerplate. Those runs are taken out and what is unique to the page stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.store import written
from starling.sources.tables import read_parquet_table

#: Words that a repeated run has at least, and different pages of the host that must share it.
RUN, LEAST_PAGES = 8, 3

#: Comments, elements whose content is no text, tags with quoted attributes, and text up to the next tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|title|textarea|select|button|object)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)

#: Elements that never hold the article's own text.
LEFT_OUT = {"nav", "footer", "aside", "form", "head", "menu", "dialog"}
#: Whole names in a class, id or role that mark an element as no part of the article.
MARKS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "preview", "promo", "related", "replies", "reply",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "teaser", "toolbar", "widget",
}
#: Words for how something is laid out. A name of marks and these, such as ad-container, is a mark; one with any other word isn't.
LAYOUT = {
    "area", "bar", "block", "body", "box", "card", "container", "content", "feed", "group", "inner", "item", "items", "link", "links", "list",
    "outer", "panel", "posts", "row", "section", "slot", "thread", "title", "unit", "wrap", "wrapper",
}
#: Marks of articles that are not the page's own but answer it or lead to others.
OTHERS = {"comment", "preview", "reply", "teaser"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


@lru_cache(maxsize=10_000)
def _marks(names: str) -> frozenset[str]:
    """The marks among the names of a class, id or role."""
    found = set()
    for name in names.lower().split():
        words = set(re.split("[-_]+", name))
        if words & MARKS and words <= MARKS | LAYOUT:
            found |= words & MARKS
    return frozenset(found)


def page_blocks(html: str) -> tuple[list[str], bool]:
    """The text blocks of a page in order, and whether its markup settles which belong to the article."""
    # Open elements: name, left out (1, or 2 if even an article inside is), in the article.
    opened: list[tuple[str, int, bool]] = []
    blocks: dict[bool, list[str]] = {True: [], False: []}
    parts: list[str] = []
    out, article, found = 0, False, False

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks[article].append(text)

    for m in MARKUP.finditer(html):
        name = m[3]
        if name is None:
            if not out and not m[1] and not m[0].startswith(("<!", "<?")):
                parts.append(m[0])
            continue
        name = name.lower()
        if name in BLOCKS:
            end_block()
        elif name == "br":
            parts.append(" ")
        if m[2]:
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] == name:
                    del opened[k:]
                    _, out, article = opened[-1] if opened else ("", 0, False)
                    break
            continue
        if name == "p" or name in BLOCKS:  # a block ends an open paragraph
            while opened and opened[-1][0] == "p" or len(opened) > 1 and opened[-2][0] == "p":
                del opened[-1 if opened[-1][0] == "p" else -2 :]
                _, out, article = opened[-1] if opened else ("", 0, False)
        if name in EMPTY or m[4].endswith("/"):
            continue
        named = [(kind.lower(), "".join(n)) for kind, *n in NAMES.findall(m[4])] if m[4] else []
        # A word inside a line is part of its sentence whatever it is called, and a heading's id names its subject.
        marks = {w for kind, n in named if name in BLOCKS and (name not in HEADINGS or kind != "id") for w in _marks(n)}
        inside = article or name in ("article", "main") or ("role", "main") in named
        if out == 2 or name in LEFT_OUT and name != "form" or m[4] and HIDDEN.search(m[4]):
            left_out = 2
        elif inside and not article and not marks & OTHERS:  # the article itself, whatever it or what it stands in is called
            left_out = 0
        else:
            left_out = int(bool(out or name == "form" or name == "header" and not article or marks and name not in ("html", "body")))
        found |= inside and not left_out
        opened.append((name, left_out, inside))
        out, article = left_out, inside
    end_block()
    return blocks[found], found


def _parsed(pages: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(h or "") for h in batch.column("html").to_pylist()]
            texts = pa.array(["\n".join(blocks) for blocks, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts, pa.array([s for _, s in found], pa.bool_())], ["page_id", "url", "text", "settled"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        parse, "page_id long, url string, text string, settled boolean"
    )


def without_host_boilerplate(pages: DataFrame) -> DataFrame:
    """page_id, url and text without the runs of words that different pages of the same host repeat.

    Equal texts count as one page, so a page is not boilerplate because it has copies.
    """
    words = F.filter(F.split("text", "[ \n]"), lambda w: w != "")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    pages = pages.withColumn("copy", F.xxhash64("text"))
    leading = F.transform(F.sequence(F.lit(1), F.size("words") - RUN + 1), lambda i: F.xxhash64(F.slice("words", i, RUN)))
    suffixes = pages.select("page_id", "copy", host.alias("host"), words.alias("words")).filter(F.size("words") >= RUN)
    suffixes = suffixes.select("page_id", "copy", "host", F.posexplode(leading).alias("at", "rank"))
    repeated = suffixes.select("host", "rank", "copy").distinct().groupBy("host", "rank").count().filter(F.col("count") >= LEAST_PAGES)
    covered = suffixes.join(repeated, ["host", "rank"]).groupBy("page_id", "copy").agg(F.collect_set("at").alias("at"))  # at most the page's words

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, at in zip(batch.column("text").to_pylist(), batch.column("at").to_pylist()):
                blocks = [b.split(" ") for b in text.split("\n")]
                keep = np.ones(sum(map(len, blocks)) + RUN, bool)
                for k in range(RUN):
                    keep[np.array(at or [], np.int64) + k] = False
                flags = iter(keep.tolist())
                kept = (" ".join([w for w in block if next(flags)]) for block in blocks)
                texts.append("\n".join(b for b in kept if b))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.join(covered, ["page_id", "copy"], "left").select("page_id", "url", "text", "at").mapInArrow(cut, "page_id long, url string, text string")


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; a page without main text, or without html, has an empty one.

    Blocks are joined by line breaks, with single spaces inside. Repeated rows stay repeated.
    """
    parsed = written(_parsed(pages), "page-text")
    settled, open_pages = parsed.filter("settled").drop("settled"), parsed.filter("not settled").drop("settled")
    return settled.union(without_host_boilerplate(open_pages)).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """`main_text` of the whole pages table."""
    return main_text(read_parquet_table(spark, root, "pages"))
