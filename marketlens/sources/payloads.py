"""Saved API responses: validity, quarantine and typed parsing of their bodies.

A payload row is ``(source, entity, fetched_at, seq, body)``; rows equal in
``seq`` are repeated landings of one response and count once.  Bodies are
parsed against declared schemas with leaves read as text and cast leniently,
since vendors send numbers as strings, ``.``, ``n/a`` or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.bars import keep_one


def unique_payloads(payloads: DataFrame) -> DataFrame:
    """One row per ``seq`` (repeated landings collapse, combined map-side)."""
    return keep_one(payloads, ["seq"], ["fetched_at", "source", "entity"], "min").select(*payloads.columns)


def is_valid_json(body: Column) -> Column:
    """True when the body is one complete JSON value (error objects and objects with a repeated key included)."""
    object_with_repeats = body.rlike(r"(?s)^\s*\{\s*\".*\}\s*$") & F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    return F.when(F.try_parse_json(body).isNotNull(), True).otherwise(F.coalesce(object_with_repeats, F.lit(False)))


def of_source(payloads: DataFrame, *sources: str) -> DataFrame:
    """Distinct payloads of the given response shapes whose body is valid JSON."""
    p = payloads.where(F.col("source").isin(list(sources)))
    return unique_payloads(p).where(is_valid_json(F.col("body")))


def is_error(body: Column) -> Column:
    """True when the body is an object with an ``error`` key."""
    return F.coalesce(F.array_contains(F.json_object_keys(body), "error"), F.lit(False))


def answers(payloads: DataFrame, *sources: str) -> DataFrame:
    """Distinct payloads of the given shapes that are valid JSON and no error object."""
    return of_source(payloads, *sources).where(~is_error(F.col("body")))


def refused(payloads: DataFrame, *sources: str) -> DataFrame:
    """Distinct payloads of the given shapes that ``answers`` leaves out."""
    p = unique_payloads(payloads.where(F.col("source").isin(list(sources))))
    return p.where(~is_valid_json(F.col("body")) | is_error(F.col("body")))


def rejects(payloads: DataFrame, text_sources=("bars_csv",)) -> DataFrame:
    """Distinct payloads whose body is not valid JSON (empty, truncated, HTML); text shapes excluded."""
    p = payloads.where(~F.col("source").isin(list(text_sources)))
    return unique_payloads(p).where(~is_valid_json(F.col("body"))).select("source", "entity", "fetched_at", "seq")


def parse(payloads: DataFrame, schema: str, alias: str = "j") -> DataFrame:
    """Add the body parsed against ``schema`` (a DDL string) as column ``alias``."""
    return payloads.withColumn(alias, F.from_json("body", schema))


def entries(df: DataFrame, array: Column, alias: str = "e") -> DataFrame:
    """One row per array element with its 0-based position ``pos``; an empty or NULL array gives none."""
    return df.select("*", F.posexplode(array).alias("pos", alias))


def num(c: Column) -> Column:
    """Lenient number: numeric text or a JSON number as double; anything else NULL."""
    return c.try_cast("double")
