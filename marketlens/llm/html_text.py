"""Main text of web pages, with a host's repeated text found by suffix arrays."""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import write_version
from .near_dedup import linked_roots

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*>""", re.S)
HINTS = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Elements whose content is code or data up to their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe", "object", "annotation", "annotation-xml"}
#: Elements that never hold an article's text.
OUTSIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "header"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "ms", "msqrt", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}
#: Words that name something beside the article.
BESIDE = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie",
          "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share",
          "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: Words that may go with them in a name.
PLACES = {"area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "content", "form", "inner", "item", "items", "left", "links", "list", "main", "outer", "posts", "right",
          "section", "site", "stories", "thread", "top", "wrapper"}


def is_beside(attributes: str) -> bool:
    """Whether a class, id or role says that an element is beside the article.

    All words of the name must say so: ``cookie-notice`` does, ``has-sidebar`` and ``related-work`` don't.
    """
    for value in HINTS.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if words & BESIDE and words <= BESIDE | PLACES:
                return True
    return False


def page_blocks(source: str | None) -> list[str]:
    """The blocks of a page's article in order; of the whole body where no article or main element has text.

    Markup, scripts, menus, adverts, forms, notices and comments are left out,
    references decoded and white space reduced to single spaces.  A name alone never
    drops a page's only article.
    """
    source = source or ""
    #: Texts of articles, of articles within something named as beside one, and of the rest.
    blocks: tuple[list[str], list[str], list[str]] = ([], [], [])
    text: list[str] = []
    skipped, depth, main, by_name, doubtful = "", 0, 0, False, False

    def close() -> None:
        if text:
            if block := " ".join("".join(text).split()):
                blocks[doubtful if main else 2].append(block)
            text.clear()

    at = 0
    while True:
        found = MARKUP.search(source, at)
        if not skipped and (words := source[at : found.start() if found else len(source)]):
            text.append(html.unescape(words) if "&" in words else words)
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        opens, attributes = not found[1], found[3]
        if skipped and by_name and opens and not main and tag in ("article", "main"):
            skipped, doubtful = "", True
        if skipped:
            if tag == skipped:
                depth += 1 if opens else -1
                if depth <= 0 or opens and tag in ("p", "li"):
                    skipped = ""
            continue
        if opens and tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
        else:
            close()
        article = tag in ("article", "main")
        if opens and attributes and tag not in VOID and tag not in ("html", "body"):
            hidden = HIDDEN.search(attributes)
            by_name = not hidden and is_beside(attributes) and not (article and not main)
            if by_name or hidden:
                skipped, depth = tag, 1
                continue
        if article:
            main = main + 1 if opens else max(0, main - 1)
            doubtful = doubtful and main > 0
        elif opens and tag in OUTSIDE and not (tag == "header" and main):
            skipped, depth, by_name = tag, 1, False
    close()
    return blocks[0] or blocks[1] or blocks[2]


def suffix_ranks(ids: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each suffix of ``ids`` by its first ``depth`` ids, by prefix doubling; a 0 ends a suffix."""
    ends = np.flatnonzero(ids == 0)
    room = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(ids))
    ranks, size = ids.astype(np.int64), 1
    while size < depth:
        after = np.zeros_like(ranks)
        after[:-size] = ranks[size:]
        after[room <= size] = 0
        ranks = np.unique(ranks * (ranks.max() + 1) + after, return_inverse=True)[1] + 1
        ranks[ids == 0] = 0
        size *= 2
    return ranks


def surely_over(found: np.ndarray, of: int, share: float, z: float = 1.96) -> np.ndarray:
    """Whether ``found`` out of ``of`` shows a true share over ``share``: by the lower end of Wilson's interval."""
    p = found / of
    return (p + z * z / (2 * of) - z * np.sqrt(p * (1 - p) / of + z * z / (4 * of * of))) / (1 + z * z / of) > share


def repeated_blocks(pages: list[list[str]], share: float, run: int = 8, alike: int = 75) -> list[list[bool]]:
    """For each page's blocks, whether runs of ``run`` words found on many distinct pages cover all their words.

    Many is surely over ``share`` of the pages, however few there are.  Pages that
    have ``alike`` percent of their runs in common count once, so a mirrored or
    revised page is not its own boilerplate.
    """
    blocks = [block for page in pages for block in page]
    if not blocks:
        return [[False] * len(page) for page in pages]
    words = [block.split() for block in blocks]
    number: dict[str, int] = {}
    ids = np.array([n for block in words for n in (*[number.setdefault(w, len(number) + 1) for w in block], 0)])
    same: dict[tuple[str, ...], int] = {}
    page_of = np.repeat([same.setdefault(tuple(page), len(same)) for page in pages for _ in page], [len(w) + 1 for w in words])
    ranks = suffix_ranks(ids, run)
    held, runs = np.divmod(np.unique((page_of * (ranks.max() + 1) + ranks)[ids > 0]), ranks.max() + 1)
    group = np.arange(len(same))
    joined = linked_roots(group, np.split(runs, np.searchsorted(held, group[1:])), alike)
    group[joined[:, 0]] = joined[:, 1]
    distinct = len(np.unique(group))
    seen_on = np.bincount(np.unique(ranks * len(same) + group[page_of]) // len(same), minlength=ranks.max() + 1)
    common = surely_over(seen_on, distinct, share)[ranks] & (ids > 0)
    sizes = np.array([len(w) for w in words])
    stops = np.cumsum(sizes + 1)
    starts = np.flatnonzero(common)
    edge = np.bincount(starts, minlength=len(ids) + 1) - np.bincount(np.minimum(starts + run, stops[np.searchsorted(stops, starts, "right")] - 1), minlength=len(ids) + 1)
    covered = np.add.reduceat((np.cumsum(edge)[:-1] > 0) & (ids > 0), stops - sizes - 1)
    whole = iter((covered == sizes).tolist())
    return [[next(whole) for _ in page] for page in pages]


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html", share: float = 0.5, shard_pages: int = 1000) -> DataFrame:
    """One row per page: page_id, url, text (blocks joined by blank lines, empty if none) and n_chars.

    Blocks repeated over more than ``share`` of a host's distinct pages are
    boilerplate that the markup did not tell, inside articles as well.  A host's
    pages are dealt at random over shards of about ``shard_pages``, each with its
    own suffix array, so a large host is spread over many tasks.  Pages without a
    URL form one host; missing pages have no text, and repeated rows all stay.
    """

    @F.pandas_udf("array<string>")
    def blocks(sources: pd.Series) -> pd.Series:
        return pd.Series([page_blocks(s) for s in sources], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    named = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"), F.col(source).alias("source"))
    shards = write_version(named.groupBy("host").agg(F.ceil(F.count("*") / shard_pages).alias("shards")), "host_shards")
    dealt = named.join(shards, "host").select("page_id", "url", "host", F.pmod(F.xxhash64("page_id", "url"), "shards").alias("shard"), blocks("source").alias("blocks"))

    def unique_text(rows: pa.Table) -> pa.Table:
        found = rows["blocks"].to_pylist()
        texts = ["\n\n".join(b for b, drop in zip(page, drops) if not drop) for page, drops in zip(found, repeated_blocks(found, share))]
        return rows.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string())).append_column("n_chars", pa.array([len(t) for t in texts], pa.int64()))

    types = dict(named.dtypes)
    return dealt.groupBy("host", "shard").applyInArrow(unique_text, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars bigint")
