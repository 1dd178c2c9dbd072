"""Text expressions shared by the post jobs (all JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[\s\x1c-\x1f]"
"""White space as Python's ``str.split``/``strip`` see it, in a Unicode-aware Java pattern."""


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks, Unicode spaces)."""
    return F.regexp_replace(c, rf"(?U)^{WHITESPACE}+|{WHITESPACE}+$", "")


def ws_tokens(c: Column) -> Column:
    """Lower-cased text split on runs of white space, empty tokens dropped; NULL text gives []."""
    parts = F.split(F.lower(F.coalesce(c, F.lit(""))), rf"(?U){WHITESPACE}+")
    return F.filter(parts, lambda t: t != "")


def word_tokens(c: Column) -> Column:
    """Lower-cased runs of two or more word characters (Unicode letters, digits, underscore)."""
    return F.regexp_extract_all(F.lower(c), F.lit(r"(?U)\w\w+"), 0)


def hash_bucket(token: Column, dim: int = 64) -> Column:
    """The integer value of the first 8 hex digits of the token's MD5, modulo ``dim``."""
    return (F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint") % dim).cast("int")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Higher-order functions re-evaluate a captured expression for every
    element; binding it as the single element of an array computes it once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def bucket_counts(text: Column, dim: int = 64) -> Column:
    """Counts of white-space tokens per hash bucket, as an array of ``dim`` doubles.

    Each count is the array size minus its size with that bucket removed,
    which Spark evaluates natively; the bucket array is bound once per row.
    """
    buckets = F.transform(ws_tokens(text), lambda t: hash_bucket(t, dim))
    return let(buckets, lambda b: F.array(*[
        (F.size(b) - F.size(F.array_remove(b, F.lit(i)))).cast("double") for i in range(dim)]))


def l2_normalize(vec: Column) -> Column:
    """The vector over its Euclidean norm; a zero vector stays zero."""

    def scale(c):
        return let(F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x * x)),
                   lambda norm: F.when(norm > 0, F.transform(c, lambda x: x / norm)).otherwise(c))

    return let(vec, scale)


def hashed_embedding(text: Column, dim: int = 64) -> Column:
    """Bag of white-space tokens counted per hash bucket, L2-normalised; no tokens gives zeros."""
    return l2_normalize(bucket_counts(text, dim))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def lexicon_score(text: Column, positive=("good", "great", "bull"), negative=("bad", "bear", "crash")) -> Column:
    """Positive minus negative lexicon words present as lower-case substrings, each counted once."""
    low = F.lower(F.coalesce(text, F.lit("")))
    score = F.lit(0)
    for w in positive:
        score = score + low.contains(w.lower()).cast("int")
    for w in negative:
        score = score - low.contains(w.lower()).cast("int")
    return score.cast("int")


def signed_sentiment(label: Column, score: Column) -> Column:
    """+score for POSITIVE, -score for NEGATIVE, else (or NULL score) 0; labels are case-sensitive."""
    s = F.coalesce(score, F.lit(0.0))
    return F.when(label == "POSITIVE", s).when(label == "NEGATIVE", -s).otherwise(F.lit(0.0))


VIBE_LABELS = ["Hype/Positive Impact", "Engaging/Neutral", "Controversial/Mixed", "Negative/Low Engagement"]
"""Vibe labels, best first, for scores above 7, above 5, above 3, and the rest."""


def vibe_score(label: Column, score: Column, likes: Column, reposts: Column, replies: Column) -> Column:
    """``(signed sentiment + engagement) * 5`` clamped to 0..10; engagement is (likes + 2 reposts + replies) / 1000."""
    e = (F.coalesce(likes, F.lit(0)) + 2 * F.coalesce(reposts, F.lit(0)) + F.coalesce(replies, F.lit(0))) / 1000.0
    raw = (signed_sentiment(label, score) + e) * 5
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(10.0))


def vibe_label(vibe: Column, likes: Column, reposts: Column, replies: Column) -> Column:
    """Label of a vibe score; any negative count forces the lowest label."""
    negative = (F.coalesce(likes, F.lit(0)) < 0) | (F.coalesce(reposts, F.lit(0)) < 0) | (F.coalesce(replies, F.lit(0)) < 0)
    return (F.when(negative, VIBE_LABELS[3]).when(vibe > 7, VIBE_LABELS[0]).when(vibe > 5, VIBE_LABELS[1])
            .when(vibe > 3, VIBE_LABELS[2]).otherwise(VIBE_LABELS[3]))
