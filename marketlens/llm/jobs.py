"""Jobs over the text tables: ``job(spark, base)`` reads ``{base}/{table}.parquet`` whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table, write_version
from . import collocations, decontaminate, html_text, languages, line_dedup, near_dedup, outliers, packing, quality, token_output, toxicity, warc
from .tokens import vocabulary_path

#: Labelled texts that the toxicity model learns from, at most about so many.
TOXICITY_TEXTS = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: its id's text by CRC-32."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score; fold 2 of 4 is held out of the fit."""
    documents = read_table(spark, base, "documents", ["doc_id", "text"])
    measured = write_version(documents.select("doc_id", quality.statistics_column(F.col("text")).alias("statistics")), "quality_statistics")
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label")).where(fold(F.col("doc_id"), 4) != 2)
    model = quality.fit(measured.join(labels, "doc_id"))
    scored = measured.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), quality.score_column(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as WARC archives and return what reading them back finds."""
    folder = run_folder(spark, "warc")
    warc.write_archives(read_table(spark, base, "pages", ["page_id", "url", "html"]), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def toxicity_model(spark: SparkSession, documents: DataFrame, base: str) -> toxicity.ToxicityModel:
    """Fit on a hashed sample of at most about ``TOXICITY_TEXTS`` labelled documents outside fold 0 of 5."""
    labels = read_table(spark, base, "labels").select("doc_id", F.col("toxic").alias("label")).where("toxic is not null").where(fold(F.col("doc_id"), 5) != 0)
    share = TOXICITY_TEXTS / max(1, labels.count())
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    return toxicity.fit(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity score; fold 0 of 5 is held out of the fit."""
    documents = read_table(spark, base, "documents", ["doc_id", "text"])
    model = toxicity_model(spark, documents, base)
    scored = documents.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), toxicity.score_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_matrices(spark: SparkSession, base: str) -> DataFrame:
    """All documents as packed rows of 4096 token ids."""
    return token_output.packed_matrices(read_table(spark, base, "documents", ["doc_id", "text"]), vocabulary_path())


def lines_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """All documents without their source's boilerplate lines."""
    return line_dedup.drop_boilerplate(read_table(spark, base, "documents"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's near-duplicate group."""
    return near_dedup.near_duplicates(read_table(spark, base, "documents", ["doc_id", "text"]))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Every document's rule statistics and the verdict of the outlier test."""
    counts = write_version(outliers.text_counts(read_table(spark, base, "documents", ["doc_id", "lang", "source", "text"])), "text_counts")
    return outliers.judge_outliers(counts).drop("lang", "source")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents", ["doc_id", "text"]), vocabulary_path())


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Every document's overlap with the benchmark items."""
    documents = read_table(spark, base, "documents", ["doc_id", "text"])
    found = documents.select("doc_id", decontaminate.find_matches(documents, read_table(spark, base, "benchmark")).alias("found"))
    return found.select("doc_id", *[c.alias(name) for name, c in decontaminate.judge(F.col("found")).items()])


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, base, "pages", ["page_id", "url", "html"]))


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language; fold 0 of 5 is held out of the fit."""
    documents = read_table(spark, base, "documents", ["doc_id", "text", "lang"])
    held_out = fold(F.col("doc_id"), 5) == 0
    model = languages.fit(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), languages.language_column(model, F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")


def common_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two or three words."""
    return collocations.mine_phrases(read_table(spark, base, "documents", ["doc_id", "text", "lang"]))
