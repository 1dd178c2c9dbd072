"""Dropping boilerplate lines: those on a large share of a host's pages."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import write_version


def line_keys(text: Column) -> Column:
    """Hash of each ``\\n``-separated line without its outer white space; 0 for a blank line."""
    bare = lambda line: F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.transform(F.split(text, "\n"), lambda line: F.when(line.rlike(r"\S"), F.xxhash64(bare(line))).otherwise(F.lit(0).cast("bigint")))


def surely_over(found: Column, of: Column, share: float, z: float = 1.96) -> Column:
    """Whether ``found`` out of ``of`` shows a true share over ``share``: by the lower end of Wilson's interval."""
    p = found / of
    return (p + z * z / (2 * of) - z * F.sqrt(p * (1 - p) / of + z * z / (4 * of * of))) / (1 + z * z / of) > share


def boilerplate_lines(documents: DataFrame, host: str, text: str, doc_id: str, ratio: float) -> DataFrame:
    """Per host, its boilerplate lines as structs of key and the id of the page that keeps the line.

    Pages with equal texts count once, so a much-copied page is no boilerplate.
    """
    pages = documents.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64(text).alias("page"),
                             F.array_distinct(line_keys(F.col(text))).alias("lines"), F.col(doc_id).alias("id")).where("lines is not null")
    page_lines = pages.select("host", "page", "id", F.explode("lines").alias("line")).where("line <> 0")
    line_pages = page_lines.groupBy("host", "line", "page").agg(F.min("id").alias("id")).groupBy("host", "line").agg(F.count("*").alias("pages"), F.min("id").alias("keeper"))
    totals = pages.groupBy("host", "page").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("*").alias("total"))
    common = line_pages.where("pages > 1").join(totals, "host").where(surely_over(F.col("pages"), F.col("total"), ratio))
    return common.groupBy("host").agg(F.collect_list(F.struct("line", "keeper")).alias("common"))


def drop_boilerplate(documents: DataFrame, host: str = "source", text: str = "text", doc_id: str = "doc_id", ratio: float = 0.05) -> DataFrame:
    """``documents`` with each host's boilerplate lines removed from ``text``; all rows, columns and other lines stay.

    A line is boilerplate on a host if surely more than ``ratio`` of the host's
    distinct pages contain it: the fewer pages there are, the more of them must.
    The page with the smallest id keeps the line, so no text vanishes from the
    corpus.  A host has at most (mean lines per page / ``ratio``) such lines.  Rows
    without a host form one host; a missing text stays missing, and a page of
    boilerplate alone becomes an empty text.  Repeated rows are cleaned alike.
    """
    site, found = (next(name for i in count() if (name := f"_{kind}{i}") not in documents.columns) for kind in ("site", "common"))
    common = write_version(boilerplate_lines(documents, host, text, doc_id, ratio), "boilerplate_lines").toDF(site, found)
    joined = documents.join(common, F.coalesce(documents[host].cast("string"), F.lit("")) == F.col(site), "left")
    others = F.transform(F.filter(found, lambda x: ~x["keeper"].eqNullSafe(documents[doc_id])), lambda x: x["line"])
    lines = F.arrays_zip(F.split(documents[text], "\n").alias("line"), line_keys(documents[text]).alias("key"))
    kept = F.transform(F.filter(lines, lambda x: ~F.array_contains(others, x["key"])), lambda x: x["line"])
    cleaned = F.when(F.col(found).isNull() | documents[text].isNull(), documents[text]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[(cleaned if name == text else documents[name]).alias(name) for name in documents.columns])
