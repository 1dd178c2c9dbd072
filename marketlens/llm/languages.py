"""Language of a text by the frequencies of its words, and of character n-grams for words never seen."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import write_version

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Lengths of the character n-grams, longest first.  A word counts with a mark at either end.
GRAMS = (4, 3, 2, 1)
PREDICTION = "lang_pred string, score double"


def words(text: str | None) -> list[str]:
    """Lower-cased runs of letters; none for a missing text."""
    return WORD.findall(text.lower()) if text else []


@dataclass
class LanguageModel:
    """Log frequency of every known word and n-gram in each language."""

    languages: list[str]
    prior: np.ndarray
    rows: dict[str, int]
    logs: np.ndarray

    def unseen(self, word: str) -> np.ndarray | float:
        """Mean log frequency of the word's n-grams of the greatest length of which any is known."""
        marked = f"<{word}>"
        for size in GRAMS:
            found = [row for i in range(len(marked) - size + 1) if (row := self.rows.get(f"{size}{marked[i : i + size]}")) is not None]
            if found:
                return self.logs[found].mean(0)
        return 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        found = words(text)
        if not found or not self.languages:
            return "und", 0.0
        rows = list(map(self.rows.get, found))
        known = [row for row in rows if row is not None]
        total = self.prior + self.logs[known].sum(0)
        if len(known) < len(rows):
            for word, times in Counter(word for word, row in zip(found, rows) if row is None).items():
                total = total + times * self.unseen(word)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def count_words(labelled: DataFrame) -> DataFrame:
    """(lang, word, n) over all ``labelled`` texts; the word '' counts a language's texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                counts.setdefault(lang, Counter()).update(["", *words(text)])
            for lang, found in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["lang", "word", "n"])

    return labelled.mapInArrow(counted, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", entries: int = 400_000) -> LanguageModel:
    """Learn from all rows of ``labelled`` that have a language.

    The model holds ``entries`` words and n-grams at most, so that it fits in every
    task: each language's most frequent words take one half, its n-grams of each
    length an equal share of the other.  Ties fall to the smaller word.
    """
    counts = write_version(count_words(labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))), "word_counts")
    texts = dict(sorted(map(tuple, counts.where("word = ''").select("lang", "n").collect())))
    if not texts:
        return LanguageModel([], np.zeros(0), {}, np.zeros((0, 0)))
    known = counts.where("word <> ''")
    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    grams = known.select("lang", "n", marked.alias("word"), F.explode(F.array(*map(F.lit, GRAMS))).alias("size")).where(F.length("word") >= F.col("size"))
    pieces = F.transform(F.sequence(F.lit(1), F.length("word") - F.col("size") + 1), lambda i: F.concat(F.col("size").cast("string"), F.substring("word", i, F.col("size"))))
    grams = grams.select("lang", "size", F.explode(pieces).alias("word"), "n").groupBy("lang", "size", "word").agg(F.sum("n").alias("n"))
    everything = write_version(known.select("lang", F.lit(0).alias("size"), "word", "n").union(grams), "word_and_gram_counts")

    share = entries // (2 * len(texts))
    rank = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "word"))
    limit = F.when(F.col("size") == 0, share).otherwise(share // len(GRAMS))
    chosen = everything.withColumn("rank", rank).where(F.col("rank") <= limit).select("size", "word").distinct()
    totals = {(r.lang, r.size): r.n for r in everything.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    table = everything.join(F.broadcast(chosen), ["size", "word"]).select("size", "word", "lang", "n").toPandas()

    languages = list(texts)
    rows = {key: i for i, key in enumerate(pd.unique(table["word"]))}
    n = np.zeros((len(rows), len(languages)))
    size = np.zeros(len(rows), int)
    at = table["word"].map(rows).to_numpy()
    n[at, table["lang"].map({l: i for i, l in enumerate(languages)}).to_numpy()] = table["n"]
    size[at] = table["size"]
    total = np.array([[totals.get((lang, s), 0) for lang in languages] for s in range(max(GRAMS) + 1)], float)
    kinds = np.bincount(size, minlength=max(GRAMS) + 1)[:, None]
    logs = np.log(n + 0.5) - np.log(total + 0.5 * kinds + 0.5)[size]
    prior = np.log(np.array(list(texts.values()), float) / sum(texts.values()))
    return LanguageModel(languages, prior, rows, logs)


def language_column(model: LanguageModel, text: Column) -> Column:
    """Struct of the predicted language and its probability for each whole text.

    A missing text, or one without a letter, is ``und`` with probability 0; equal
    probabilities fall to the first language in the alphabet.
    """
    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict(text)
