"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder of the tables).  All but the
last return the columns of ``docs``; the last says where each document lies in
the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontaminate, jobs, line_dedup, near_dedup, packing, toxicity
from marketlens.llm.tokens import vocabulary_path
from marketlens.sources.tables import read_table, write_version


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents scored below one half by a toxicity model fitted on the labelled ones."""
    return docs.where(toxicity.score_column(jobs.toxicity_model(spark, docs, base), docs["text"]) < 0.5)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the lines that a large share of their source repeats."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(write_version(copies, "near_copies"), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = docs.withColumn("_found", decontaminate.find_matches(docs, read_table(spark, base, "benchmark")))
    return found.where(~decontaminate.judge(F.col("_found"))["contaminated"]).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document's pieces, placed in sequences of 4096 tokens."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near dedup", keep_one_of_each),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in ``base``; each stage's result is written as Parquet and read again."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = write_version(stage(spark, docs, base), f"pipeline_{name.replace(' ', '_')}")
    return docs
