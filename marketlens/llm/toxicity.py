"""Toxicity scores from a factorisation machine over hashed terms.

A term is a word or one of its first four to six letters, so inflected insults
share terms.  Besides a weight, each term has a small vector, and the dot
product of two vectors weighs their meeting in one text.  An insult beside a
group's name can so score higher than both alone add up to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import write_version
from .words import plain_words

#: Words whose terms a scoring task remembers at a time.
REMEMBERED = 200_000


def word_terms(word: bytes, buckets: int) -> list[int]:
    """Hash buckets of a word and of its 4-, 5- and 6-letter beginnings."""
    letters = word.decode("utf-8", "replace")
    return [crc32(b"=" + word) % buckets, *(crc32(letters[:n].encode()) % buckets for n in (4, 5, 6) if len(letters) > n)]


@dataclass
class ToxicityModel:
    """A bias, and a weight and a vector for each bucket that matters."""

    buckets: int
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, index: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores before the logistic function of texts that hold terms ``index[starts[i]:starts[i + 1]]``."""
        owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        add = lambda values: np.bincount(owner, values, len(starts) - 1)
        out = self.bias + add(self.weights[index])
        for column in self.vectors.T:
            v = column[index]
            out += (add(v) ** 2 - add(v * v)) / 2
        return out


def train(index: np.ndarray, starts: np.ndarray, labels: np.ndarray, model: ToxicityModel, steps: int = 400, rate: float = 0.05, decay: float = 1e-5) -> None:
    """Fit the model's numbers by full gradient steps (Adam) on the logistic loss."""
    owner = np.repeat(np.arange(len(labels)), np.diff(starts))
    n_terms, rank = model.vectors.shape
    values = np.concatenate([[model.bias], model.weights, model.vectors.ravel()])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        model.bias, model.weights, model.vectors = values[0], values[1 : n_terms + 1], values[n_terms + 1 :].reshape(n_terms, rank)
        wrong = (1 / (1 + np.exp(-np.clip(model.raw(index, starts), -30, 30))) - labels) / len(labels)
        slope = [[wrong.sum()], np.bincount(index, wrong[owner], n_terms)]
        pulls = np.empty((n_terms, rank))
        for k in range(rank):
            v = model.vectors[index, k]
            others = np.bincount(owner, v, len(labels))[owner] - v
            pulls[:, k] = np.bincount(index, wrong[owner] * others, n_terms)
        gradient = np.concatenate([*slope, pulls.ravel()]) + decay * np.r_[0, values[1:]]
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        values = values - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    model.bias, model.weights, model.vectors = values[0], values[1 : n_terms + 1], values[n_terms + 1 :].reshape(n_terms, rank)


def fit(rows: DataFrame, max_terms: int = 2048, buckets: int = 1 << 22, rank: int = 4, seed: int = 7) -> ToxicityModel:
    """Fit on ``rows`` of (text, label 0/1), a sample that fits the driver: some ten thousand texts.

    The ``max_terms`` buckets whose presence says most about the label (by
    chi-squared, half of them signs of label 1) enter the model.  Rows without a
    label are ignored; without labelled rows every text scores 0.5.
    """

    @F.pandas_udf("array<int>")
    def terms_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({b for word in set(plain_words(t)) for b in word_terms(word, buckets)}))

    found = write_version(
        rows.where("label is not null").select(F.col("label").cast("double").alias("label"), terms_of(F.col("text").cast("binary")).alias("terms"))
        .groupBy("terms").agg(F.avg("label").alias("label")), "toxicity_terms")
    totals = found.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("ones")).first()
    n, ones = totals["n"], totals["ones"]
    model = ToxicityModel(buckets, np.zeros(0, int), 0.0, np.zeros(0), np.zeros((0, rank)))
    if not n:
        return model
    rate = min(max(ones / n, 0.5 / n), 1 - 0.5 / n)
    model.bias = float(np.log(rate / (1 - rate)))
    with_term = found.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("d"), F.sum("label").alias("t"))
    excess = F.col("t") - F.col("d") * rate
    strength = excess * F.abs(excess) / (F.col("d") * (1 - F.col("d") / (n + 1)) * rate * (1 - rate))
    strong = with_term.where("d >= 3").select("term", strength.alias("z")).where("abs(z) > 9")
    half = max_terms // 2
    chosen = sorted({r["term"] for order in (F.desc("z"), F.asc("z")) for r in strong.orderBy(order, "term").limit(half).collect()})
    model.terms = np.array(chosen, int)
    model.weights, model.vectors = np.zeros(len(chosen)), np.random.default_rng(seed).normal(size=(len(chosen), rank)) * 0.05
    if chosen:
        kept = found.select("label", F.array_intersect("terms", F.lit(chosen)).alias("terms")).orderBy(F.xxhash64("terms", "label")).toPandas()
        starts = np.r_[0, np.cumsum(kept["terms"].map(len))]
        index = np.searchsorted(model.terms, np.fromiter(chain.from_iterable(kept["terms"]), int, starts[-1]))
        train(index, starts, kept["label"].to_numpy(), model)
    return model


def score_column(model: ToxicityModel, text: Column) -> Column:
    """Probability that each whole text is toxic; missing and empty texts score by the bias alone."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        place = {int(t): i for i, t in enumerate(model.terms)}
        seen: dict[bytes, tuple[int, ...]] = {}
        for texts in batches:
            index, starts = [], [0]
            for text in texts:
                words = set(plain_words(text))
                for word in words.difference(seen):
                    seen[word] = tuple(place[t] for t in word_terms(word, model.buckets) if t in place)
                index.extend(set(chain.from_iterable(map(seen.__getitem__, words))))
                starts.append(len(index))
                if len(seen) > REMEMBERED:
                    seen.clear()
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.raw(np.array(index, int), np.array(starts)), -30, 30))))

    return scored(text.cast("binary"))

