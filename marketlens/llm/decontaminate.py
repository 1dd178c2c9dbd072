"""Finding benchmark passages in training text with suffix arrays.

A thousand or so documents are a shard: its words become one stream of ids, and the
starts of its suffixes are sorted.  Every suffix of every benchmark item is then
found by binary search, which gives all places where it begins in the shard.
Neighbouring hits join to the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import plain_words

#: Texts of one suffix array; their words are in memory at once.
SHARD_TEXTS = 1000
MATCH = "array<struct<item:string,at:int,words:int>>"


@dataclass
class TestSuffixes:
    """The distinct windows that start at each word of the benchmark, and the items that hold them."""

    vocabulary: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    owners: list[list[tuple[int, int]]]
    items: list[str]
    least: np.ndarray


def index_items(items: list[tuple[str, bytes | None]], window: int = 13) -> TestSuffixes:
    """Windows of ``window`` words of (item id, text) pairs; a shorter item is one window, an item without words none."""
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    for number, (_, text) in enumerate(items):
        ids = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in plain_words(text)]
        for at in range(max(1, len(ids) - window + 1) if ids else 0):
            found.setdefault(tuple(ids[at : at + window]), []).append((number, at))
    windows = np.zeros((len(found), window), np.int64)
    for row, ids in zip(windows, found):
        row[: len(ids)] = ids
    lengths = (windows > 0).sum(1)
    least = np.full(len(vocabulary) + 1, window + 1)
    np.minimum.at(least, windows[:, 0], lengths)
    return TestSuffixes(vocabulary, windows, lengths, list(found.values()), [name for name, _ in items], least)


def suffix_keys(stream: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` ids of the suffixes at ``starts`` as byte strings that sort like the ids."""
    padded = np.concatenate([stream, np.zeros(depth, stream.dtype)]).astype(">u4")
    return np.lib.stride_tricks.sliding_window_view(padded, depth)[starts].copy().view(f"S{4 * depth}").ravel()


def search_shard(texts: list[bytes | None], suffixes: TestSuffixes) -> tuple[np.ndarray, list[list[tuple[str, int, int]]]]:
    """Words of each text, and its longest matches as (item, first word, number of words)."""
    depth = suffixes.windows.shape[1]
    words = [plain_words(text) for text in texts]
    counts = np.array([len(w) for w in words], int)
    ends = np.cumsum(counts + 1)
    stream = np.zeros(ends[-1] if len(ends) else 0, np.int64)
    for end, ws in zip(ends, words):
        stream[end - len(ws) - 1 : end - 1] = np.fromiter(map(suffixes.vocabulary.get, ws, repeat(0)), np.int64, len(ws))
    matches: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    if not len(stream) or not len(suffixes.windows):
        return counts, matches
    breaks = np.flatnonzero(stream == 0)
    known = np.repeat(breaks, np.diff(breaks, prepend=-1)) - np.arange(len(stream))
    starts = np.flatnonzero(known >= suffixes.least[stream])
    starts = starts[stream[starts] > 0]
    keys = suffix_keys(stream, starts, depth)
    order = np.argsort(keys, kind="stable")
    keys, array = keys[order], starts[order]
    wanted = suffixes.windows.astype(">u4")
    low = np.searchsorted(keys, wanted.copy().view(f"S{4 * depth}").ravel(), "left")
    high = np.searchsorted(keys, np.where(wanted > 0, wanted, 0xFFFFFFFF).astype(">u4").view(f"S{4 * depth}").ravel(), "right")
    runs: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for which in np.flatnonzero(high > low):
        for at in array[low[which] : high[which]].tolist():
            for item, offset in suffixes.owners[which]:
                runs.setdefault((item, at - offset), []).append((at, int(suffixes.lengths[which])))
    for (item, _), hits in runs.items():
        hits.sort()
        first, end = hits[0][0], hits[0][0]
        for at, length in [*hits, (1 << 62, 0)]:
            if at > end or length == 0:
                if end > first:
                    row = int(np.searchsorted(ends, first, "right"))
                    matches[row].append((suffixes.items[item], int(first - (ends[row] - counts[row] - 1)), int(end - first)))
                first = at
            end = at + length
    return counts, matches


def match_column(text: Column, suffixes: TestSuffixes) -> Column:
    """Struct of ``words`` and ``matches`` for a text column."""

    @F.pandas_udf(f"words bigint, matches {MATCH}")
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            shards = [search_shard(list(texts[at : at + SHARD_TEXTS]), suffixes) for at in range(0, len(texts), SHARD_TEXTS)]
            found = [[{"item": i, "at": a, "words": n} for i, a, n in m] for _, matches in shards for m in matches]
            yield pd.DataFrame({"words": [n for counts, _ in shards for n in counts], "matches": found})

    return searched(text.cast("binary"))


def find_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                 window: int = 13, block_chars: int = 50_000_000) -> Column:
    """A column for ``documents``: struct of ``words`` and the longest ``matches`` with benchmark items.

    Matches have at least ``window`` words, or are a whole shorter item.  Items
    without an id are ignored, and so are those without words.  A benchmark of
    more than ``block_chars`` characters is searched in blocks of about that size.
    """
    named = benchmark.where(F.col(item).isNotNull() & F.col(item_text).isNotNull()).select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text"))
    blocks = 1 + (named.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = [match_column(F.col(text), index_items([(r["item"], bytes(r["text"])) for r in named.where(part == block).collect()], window)) for block in range(blocks)]
    if len(found) == 1:
        return found[0]
    return F.struct(found[0]["words"].alias("words"), F.flatten(F.array(*[f["matches"] for f in found])).alias("matches"))


def covered_words(matches: Column) -> Column:
    """Words inside any of the matches, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["at"].alias("at"), (m["at"] + m["words"]).alias("end"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("total"))
    step = lambda seen, s: F.struct(F.greatest(seen["end"], s["end"]).alias("end"), (seen["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["at"]))).alias("total"))
    return F.aggregate(spans, start, step, lambda seen: seen["total"])


def judge(found: Column, share: int = 20) -> dict[str, Column]:
    """Counts and verdict of a ``find_matches`` column: contaminated if one word in ``share`` or more is in a match."""
    items = F.array_sort(F.array_distinct(F.transform(found["matches"], lambda m: m["item"])))
    hit = covered_words(found["matches"])
    return {
        "n_words": found["words"], "n_hit": hit, "n_items": F.size(items).cast("bigint"),
        "items_sha256": F.sha2(F.array_join(items, ",").cast("binary"), 256), "contaminated": (hit > 0) & (hit * share >= found["words"]),
    }
