"""Named alert rules evaluated against every row of a metrics table."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def valid_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> list[tuple[str, Column]]:
    """The rules that analyse against ``df``'s schema; each failing rule is logged once and skipped.

    Checking a rule only plans a projection over the schema: no data is read.
    """
    ok = []
    for name, cond in rules:
        try:
            df.select(cond.cast("boolean")).schema
        except (AnalysisException, ValueError, TypeError) as err:
            log.warning("alert rule %s skipped: %s", name, str(err).splitlines()[0])
            continue
        ok.append((name, cond))
    return ok


def evaluate_rules(df: DataFrame, rules: list[tuple[str, Column]], ts: str = "ts",
                   metadata: list[str] = (), severity: str = "medium", message: str = "rule triggered") -> DataFrame:
    """One alert per row and true rule; a NULL condition is false.

    All rules are evaluated in one projection and the true ones exploded, so
    the table is scanned once whatever the number of rules.
    """
    rules = valid_rules(df, rules)
    meta = F.create_map(*[x for c in metadata for x in (F.lit(c), F.col(c).cast("string"))]) if metadata \
        else F.create_map().cast("map<string,string>")
    fired = F.array(*[F.when(F.coalesce(cond.cast("boolean"), F.lit(False)), F.lit(name)) for name, cond in rules]) \
        if rules else F.array().cast("array<string>")
    out = df.select(F.col(ts).alias("_ts"), meta.alias("metadata"), F.explode(F.array_compact(fired)).alias("_rule"))
    return out.select(
        F.concat_ws("_", "_rule", F.unix_micros("_ts").cast("string")).alias("id"),
        F.col("_rule").alias("type"),
        F.lit(severity).alias("severity"),
        F.col("_rule").alias("title"),
        F.lit(message).alias("message"),
        F.col("_ts").alias("ts"),
        "metadata",
    )
