"""Event-time parsing of the many time encodings found in saved responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMATS = {
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX": r"([Zz]|[+-]\d{2}:\d{2})$",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]'Z'": r"[Zz]$",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]": r"[Tt][\d:.]+$",
    "yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSS] 'UTC'": r" [Uu][Tt][Cc]$",
    "yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSS]": r" [\d:.]+$",
    "yyyy-MM-dd": r"^[\d+-]+$",
}
"""Accepted text layouts, tried in order (the session time zone is UTC), and what all text of a layout matches.

A parser that refuses a text costs far more than the match, so each one is given only text it may read.
"""


def iso_time(c: Column) -> Column:
    """ISO-like text (with ``Z``, an offset, a `` UTC`` suffix or a bare date) as a UTC timestamp; else NULL.

    Times without seconds, offsets without a colon and up to nine fraction
    digits (cut to microseconds) are read too.
    """
    zoned = F.regexp_replace(F.trim(c), r"(:\d{2}.*[+-]\d{2})(\d{2})$", "$1:$2")
    zoned = F.regexp_replace(zoned, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?!:)", "$1:00")
    other = F.when(zoned.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), zoned.try_cast("timestamp"))
    return F.coalesce(*[F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(fmt))) for fmt, shape in TEXT_FORMATS.items()], other)


def event_time(c: Column) -> Column:
    """ISO text, or a bare year ``Y`` meaning ``Y-12-31 00:00 UTC``; unparseable text gives NULL."""
    year = F.when(F.trim(c).rlike(r"^\d{4}$"), F.make_timestamp(F.trim(c).cast("int"), F.lit(12), F.lit(31),
                                                                 F.lit(0), F.lit(0), F.lit(0)))
    return F.coalesce(year, iso_time(c))


def calendar_day(c: Column) -> Column:
    """The date of text that starts with a full ``yyyy-MM-dd`` date; else NULL."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}($|[T ])"), F.try_to_date(F.substring(c, 1, 10)))


def epoch_seconds(c: Column) -> Column:
    """Epoch seconds given as a number or numeric text."""
    return F.timestamp_seconds(c.try_cast("double"))


def epoch_millis(c: Column) -> Column:
    """Epoch milliseconds given as a number or numeric text."""
    return F.timestamp_millis(c.try_cast("double").cast("bigint"))
