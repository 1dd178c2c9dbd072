"""Rule-based text statistics and robust outlier rejection, all in DataFrame functions.

The location and scatter of clean text are minimum-covariance-determinant
estimates: from two starts, one around the medians and one from all rows, each step
refits on the rows nearest to the last fit, and the fit of lower determinant is kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import write_version

BLANK = r"[\x20\x09-\x0D]+"
#: Spread that every statistic is given at least, so that near-constant ones don't reject on trifles.
FLOOR = [0.1, 0.3, 0.5, 1.0]


def text_counts(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """``keep`` columns with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    Words are runs without ASCII white space.  A missing text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    named = documents.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], whole.alias("t"))
    lines = F.filter(F.split("t", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    keys = [f"k{i}" for i in range(len(keep))]
    split = named.select(*keys, F.filter(F.split("t", BLANK, -1), lambda w: w != "").alias("words"), lines.alias("lines"),
                         (F.length("t") - F.length(F.regexp_replace("t", r"[#*$%&|<>]+", ""))).alias("n_symbols"))
    hashed = F.transform("words", lambda w: F.xxhash64(w))
    counted = split.select(*keys, "n_symbols", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
                           (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), hashed.alias("h"))
    windows = F.slice(F.transform("h", lambda x, i: F.xxhash64(x, F.get("h", i + 1), F.get("h", i + 2))), 1, F.greatest(F.size("h") - 2, F.lit(0)))
    counted = counted.withColumn("h", windows)
    ordered = F.array_sort(F.transform("h", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    none = F.array().cast("array<struct<x:bigint,i:int>>")
    counted = counted.withColumn("h", F.when(F.size(F.array_distinct("h")) == F.size("h"), none).otherwise(ordered))
    again = F.filter("h", lambda w, i: F.coalesce(w["x"] == F.get("h", i - 1)["x"], F.lit(False)) | F.coalesce(w["x"] == F.get("h", i + 1)["x"], F.lit(False)))
    counted = counted.withColumn("h", F.transform(again, lambda w: w["i"]))
    covered = F.array_union(F.array_union("h", F.transform("h", lambda i: i + 1)), F.transform("h", lambda i: i + 2))
    return counted.select(*[F.col(k).alias(c) for k, c in zip(keys, keep)], *[F.col(c).cast("bigint").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")],
                          F.size(covered).cast("bigint").alias("n_repeat_words"))


def vector() -> list[Column]:
    """Transformed statistics: word length, and shares of symbols, repeated lines and repeated words."""
    share = lambda part, whole: F.log1p(100 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))), share("n_symbols", "word_chars"), F.log1p("n_dup_lines"), share("n_repeat_words", "n_words")]


def cholesky(prefix: str, size: int) -> dict[str, Column]:
    """Lower factor ``l{i}{j}`` of the covariance columns ``{prefix}{i}{j}``; each entry reads those before it."""
    entries: dict[str, Column] = {}
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"{prefix}{i}{j}") - reduce(lambda a, b: a + b, (F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            entries[f"l{i}{j}"] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}")
    return entries


def distance(size: int) -> Column:
    """Squared Mahalanobis distance of ``x{i}`` from ``m{i}`` under the factor ``l{i}{j}``."""
    solved: list[Column] = []
    for i in range(size):
        solved.append((F.col(f"x{i}") - F.col(f"m{i}") - reduce(lambda a, b: a + b, (F.col(f"l{i}{k}") * solved[k] for k in range(i)), F.lit(0.0))) / F.col(f"l{i}{i}"))
    return reduce(lambda a, b: a + b, (y * y for y in solved))


def of_language(value: Column, *keys: str) -> Column:
    """What ``value`` is in the row of the language's own group."""
    return F.max(F.when(F.col("g") == F.col("l"), value)).over(Window.partitionBy("l", *keys))


def scatter(rows: DataFrame, size: int, prior: float) -> DataFrame:
    """Per group and start, the mean ``m{i}`` and Cholesky factor of the covariance, widened by ``FLOOR``.

    Each source is joined by ``prior`` imagined rows distributed like those that its
    language's own group (``g`` equal to ``l``) was given, so the smaller a source,
    the closer its estimate to the language's.
    """
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = {f"a{i}": F.sum(f"x{i}") for i in range(size)} | {f"b{i}{j}": F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs}
    fitted = rows.groupBy("g", "l", "start").agg(F.count("*").alias("n"), *[c.alias(name) for name, c in sums.items()])
    # One row per language, source and start from here on.
    share = lambda name: (F.col(name) + prior * of_language(F.col(name) / F.col("n"), "start")) / (F.col("n") + prior)
    fitted = fitted.select("g", "l", "start", *[share(name).alias(name) for name in sums])
    covers = [(F.col(f"b{i}{j}") - F.col(f"a{i}") * F.col(f"a{j}") + (FLOOR[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i, j in pairs]
    fitted = fitted.select("g", "l", "start", *[F.col(f"a{i}").alias(f"m{i}") for i in range(size)], *covers)
    for name, entry in cholesky("c", size).items():
        fitted = fitted.withColumn(name, entry)
    return fitted.drop(*[f"c{i}{j}" for i, j in pairs])


def judge_outliers(counts: DataFrame, language: str = "lang", source: str = "source", cutoff: float = 33.4, core: float = 0.75, steps: int = 4, prior: float = 100.0) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to ``text_counts`` rows.

    Texts under 50 words, or with over half their words in repeated three-word
    runs, fail outright.  The others are measured against the robust estimate of
    their language and source, made from the ``core`` share nearest to it (rows
    that tie at its edge all count); above ``cutoff`` (a chi-squared value of four
    dimensions, one in a million) they are rejected.  ``prior`` is the weight, in
    rows, of the language's own estimate in that of each source.
    """
    size = len(FLOOR)
    xs = [f"x{i}" for i in range(size)]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = counts.withColumns({"base_failed": failed, "l": F.to_json(F.array(text(language))), "g": F.to_json(F.array(text(language), text(source)))})
    rows = rows.withColumns(dict(zip(xs, vector())))
    clean = rows.where("not base_failed").select(F.explode(F.array("g", "l")).alias("g"), "l", *xs)
    middle = clean.groupBy("g", "l").agg(F.count("*").alias("n"), *[F.percentile_approx(x, 0.5).alias(x) for x in xs])
    middle = middle.select("g", "l", F.lit(0).alias("start"), *[((F.col("n") * F.col(x) + prior * of_language(F.col(x))) / (F.col("n") + prior)).alias(f"m{i}") for i, x in enumerate(xs)])
    around_medians = middle.withColumns({f"l{i}{j}": F.lit(FLOOR[i] if i == j else 0.0) for i in range(size) for j in range(i + 1)})
    fit = around_medians.unionByName(scatter(clean.withColumn("start", F.lit(1)), size, prior))
    for _ in range(steps):
        near = clean.join(write_version(fit, "outlier_fit"), ["g", "l"]).select("g", "l", "start", *xs, distance(size).alias("d"))
        limit = write_version(near.groupBy("g", "start").agg(F.percentile_approx("d", core).alias("limit")), "outlier_limit")
        fit = scatter(near.join(limit, ["g", "start"]).where("d <= limit"), size, prior)
    parts = [c for c in fit.columns if c not in ("g", "l", "start")]
    volume = reduce(lambda a, b: a * b, (F.col(f"l{i}{i}") for i in range(size)))
    best = fit.groupBy("g").agg(F.min_by(F.struct(*parts), F.struct(volume, "start")).alias("fit")).select("g", "fit.*")
    judged = rows.drop("l").join(write_version(best, "outlier_fit"), "g", "left").withColumn("distance", distance(size))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return judged.select(*counts.columns, "base_failed", "distance", kept.alias("kept"))
