"""Phrases whose words occur together far more often than apart, per language.

Every phrase is known by two Rabin-Karp fingerprints, read off prefix
polynomials over the bytes of many texts at once.  Only fingerprints, counts
and one pointer to a document are shuffled; the text of a phrase is looked up
again for those that turn out to be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import shake_256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import write_version

#: Lower-cases A-Z, makes tabs blanks, and every character that ends a piece of text a line feed.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
#: Random values of the 256 bytes and odd bases of the two polynomials, which are taken modulo 2**64.
VALUES = np.frombuffer(shake_256(b"phrase fingerprints").digest(2 * 256 * 8), np.uint64).reshape(2, 256)
BASES = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)
#: Bytes of text hashed at once, and phrases counted in a task before they are passed on.
BUFFER_BYTES, HELD_PHRASES = 1 << 19, 1_500_000
#: Size of the filter of frequent phrases: 2**26 bits, 8 MB.
FILTER_BITS = 26


class Phrases(NamedTuple):
    """Phrases found in a buffer of texts: fingerprints, the texts' numbers, how often, and where in the buffer."""

    print: np.ndarray
    check: np.ndarray
    document: np.ndarray
    count: np.ndarray
    start: np.ndarray
    end: np.ndarray


@lru_cache(maxsize=2)
def powers(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers 0 to ``length`` of each base and of its inverse modulo 2**64."""
    def row(base):
        return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(length, base, np.uint64))])
    return [(row(base), row(pow(base, -1, 1 << 64))) for base in BASES]


def find_phrases(texts: list[bytes | None], salts: np.ndarray, sizes: tuple[int, ...], frequent: np.ndarray | None = None) -> tuple[bytes, Phrases]:
    """The normalised buffer of ``texts`` and its phrases of ``sizes`` words; size 0 counts a text's words.

    Each text's salt, its language's hash, keeps languages apart.  With a filter,
    a phrase counts only if the two phrases one word shorter in it pass.
    """
    parts = [(text or b"").translate(PIECES) for text in texts]
    while any(b"  " in part for part in parts):
        parts = [part.replace(b"  ", b" ") for part in parts]
    buffer = b"\n".join([b"", *parts, b""])
    data = np.frombuffer(buffer, np.uint8)
    word = (data != 32) & (data != 10)
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    document = np.searchsorted(np.cumsum([1 + len(part) for part in parts]), start, "right") if len(parts) else start
    #: How many words from each one on lie in the same piece.
    joined = np.append(start[1:] == end[:-1] + 1, False) & (data[end] == 32) if len(start) else start.astype(bool)
    prefixes = []
    for values, (power, inverse) in zip(VALUES, powers(1 << max(19, len(data).bit_length()))):
        prefixes.append((np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * power[: len(data)])]), inverse))

    def hashed(which: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        prefix, inverse = prefixes[which]
        return (prefix[end[last]] - prefix[start[first]]) * inverse[start[first]]

    found = []
    for size in sizes:
        if size == 0:
            count = np.bincount(document, minlength=len(texts))
            here = np.flatnonzero(count)
            none = np.zeros(len(here), np.int64)
            found.append(Phrases(salts[here], none.astype(np.int32), here, count[here], none, none))
            continue
        first = np.arange(max(0, len(start) - size + 1))
        for i in range(size - 1):
            first = first[joined[first + i]]
        if frequent is not None:
            for i in range(2):
                first = first[passes(frequent, hashed(0, first + i, first + i + size - 2) + salts[document[first]])]
        last = first + size - 1
        check = (hashed(1, first, last) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        found.append(Phrases(hashed(0, first, last) + salts[document[first]], check, document[first], np.ones(len(first), np.int64), start[first], end[last]))
    return buffer, Phrases(*map(np.concatenate, zip(*found)))


def passes(frequent: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether the filter has the bit of each fingerprint."""
    bit = prints >> np.uint64(64 - FILTER_BITS)
    return (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with about ``BUFFER_BYTES`` of text each; one text is never cut."""
    for batch in batches:
        size = np.cumsum(np.nan_to_num(pa.compute.binary_length(batch["text"]).to_numpy(zero_copy_only=False)))
        cuts = [0, *(np.flatnonzero(np.diff(size // BUFFER_BYTES)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def count_phrases(texts: DataFrame, sizes: tuple[int, ...], least: int, frequent: np.ndarray | None = None) -> DataFrame:
    """Fingerprints of the phrases found ``least`` times or more, with their count and the document they point to."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(frequent)

    def merged(held: list[tuple]) -> pa.RecordBatch:
        prints, check, pointer, count = map(np.concatenate, zip(*held))
        order = np.argsort(prints)
        prints, check = prints[order], check[order]
        first = np.flatnonzero(np.append(True, (prints[1:] != prints[:-1]) | (check[1:] != check[:-1]))) if len(order) else order
        columns = [prints[first].view(np.int64), check[first], np.minimum.reduceat(pointer[order], first) if len(first) else pointer,
                   np.add.reduceat(count[order], first) if len(first) else count]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["print", "check", "document", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in buffers(batches):
            _, found = find_phrases(part["text"].to_pylist(), part["salt"].to_numpy().view(np.uint64), sizes, shared.value)
            held.append((found.print, found.check, part["document"].to_numpy()[found.document], found.count))
            size += len(found.print)
            if size >= HELD_PHRASES:
                yield merged(held)
                held, size = [], 0
        if held:
            yield merged(held)

    rows = texts.select("salt", "document", "text").mapInArrow(counted, "print bigint, check int, document int, n bigint")
    return rows.groupBy("print", "check").agg(F.sum("n").alias("n"), F.min("document").alias("document")).where(F.col("n") >= least)


def frequency_filter(frequent: DataFrame) -> np.ndarray:
    """Bits of all ``frequent`` fingerprints.  Its size is fixed: with very many phrases it lets more pass, never fewer."""
    bit = F.shiftrightunsigned("print", 64 - FILTER_BITS) + 1
    rows = frequent.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for bucket, bits in rows:
        out[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def read_phrases(texts: DataFrame, frequent: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """(lang, phrase, n) of ``frequent`` fingerprints, read from the documents they point to.

    A phrase is taken only where its text gives both fingerprints again.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in buffers(batches):
            buffer, found = find_phrases(part["text"].to_pylist(), part["salt"].to_numpy().view(np.uint64), sizes)
            wanted = {(w["print"], w["check"]): w["n"] for row in part["wanted"].to_pylist() for w in row}
            prints = found.print.view(np.int64)
            hits = np.flatnonzero(np.isin(prints, np.array([p for p, _ in wanted], np.int64)))
            langs, out = part["lang"].to_pylist(), {}
            for key, document, start, end in zip(zip(prints[hits].tolist(), found.check[hits].tolist()), found.document[hits].tolist(), found.start[hits].tolist(), found.end[hits].tolist()):
                if key in wanted and key not in out:
                    out[key] = (langs[document], buffer[start:end].decode(), wanted[key])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out.values())], ["lang", "phrase", "n"])

    pointed = frequent.groupBy("document").agg(F.collect_list(F.struct("print", "check", "n")).alias("wanted"))
    return texts.join(pointed, "document").select("salt", "lang", "text", "wanted").mapInArrow(read, "lang string, phrase string, n bigint").distinct()


def part_of(phrase: str, first, length):
    """Words ``first`` (from 1) on of a phrase column."""
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def mine_phrases(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", max_words: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``max_words`` words: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut that scores
    lowest, ``n`` all words of the language, and the score is a million times
    a*a / (l*r), rounded down.  Phrases found fewer than ``least`` times are left
    out, and so are those with ``covered_percent`` or more of their occurrences
    inside one longer phrase.

    A missing language is ``und``; missing and empty texts have no words.
    Repeated rows count as often as they come, ids may repeat or be missing, and
    ties end in the order of the phrases' bytes.  Other columns are not used.
    """
    language = F.coalesce(F.col(lang), F.lit("und"))
    texts = documents.select(language.alias("lang"), F.xxhash64(language).alias("salt"), F.encode(F.col(text), "UTF-8").alias("text"),
                             F.xxhash64(F.col(doc_id)).bitwiseAND(0x7FFFFFFF).cast("int").alias("document")).where("text is not null")
    frequent = write_version(count_phrases(texts, (0, 1, 2), least), "phrase_counts")
    last = frequent
    for size in range(3, max_words + 1):
        last = write_version(count_phrases(texts, (size,), least, frequency_filter(last)), "phrase_counts")
        frequent = frequent.union(last)
    known = write_version(read_phrases(texts, frequent, tuple(range(max_words + 1))), "phrases")
    return rank_phrases(known, covered_percent, top)


def rank_phrases(known: DataFrame, covered_percent: int, top: int) -> DataFrame:
    """Score and rank the phrases of (lang, phrase, n), which holds all their parts, and each language's words under ''."""
    words = F.size(F.split("phrase", " "))
    candidates = known.where(words > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part_of("phrase", F.lit(1), F.col("k")).alias("left"), part_of("phrase", F.col("k") + 1, F.col("words")).alias("right"))
    left = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Up to 10**15 occurrences, a million times their square fits in 38 digits.
    exact = "1000000 * cast(a as decimal(16,0)) * cast(a as decimal(16,0)) div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))"
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", F.expr(exact))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = candidates.where("words > 2").select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
    inner = spans.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("first"))
    longer = inner.groupBy("lang", part_of("phrase", F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered_percent} * a")
    totals = known.where("phrase = ''").select("lang", F.col("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", order.cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
