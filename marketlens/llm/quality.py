"""Text quality scores: kernel ridge on document statistics, calibrated to probabilities.

Each text becomes a short vector of statistics.  Random Fourier features
approximate a Gaussian kernel over the standardised vectors, ridge weights come
from normal equations that every partition sums for itself, and an isotonic fit
on rows the ridge never saw turns raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What ``text_statistics`` returns, in order.
STATISTICS = [
    "characters", "words", "lines", "word length", "upper case", "symbols", "digits", "pipes", "exclamation marks",
    "distinct words", "repeated neighbours", "repeated three-word runs", "repeated lines", "words ending in a symbol",
    "non-ASCII bytes", "sentence ends", "longest word", "worst line's symbols", "worst line's upper case",
]
SYMBOLS, UPPER, DIGITS = b"#*$%&|<>!=_~^{}[]\\@+", bytes(range(65, 91)), bytes(range(48, 58))
NON_ASCII = bytes(range(128, 256))


def text_statistics(text: bytes | None) -> list[float]:
    """The statistics of one whole text; a missing or blank text gives zeros."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    size, n = len(text), len(words)
    count = lambda part, kinds: len(part) - len(part.translate(None, kinds))
    lines = [line for line in text.split(b"\n") if line.strip()]
    runs = max(1, n - 2)
    worst = lambda kinds: max(count(line, kinds) / len(line) for line in lines)
    return [
        np.log1p(size), np.log1p(n), np.log1p(len(lines)), size / n, count(text, UPPER) / size, count(text, SYMBOLS) / size,
        count(text, DIGITS) / size, text.count(b"|") / n, text.count(b"!") / n, len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(zip(words, words[1:], words[2:]))) / runs if n > 2 else 0.0,
        1 - len(set(lines)) / len(lines), sum(word[-1] in SYMBOLS for word in words) / n, count(text, NON_ASCII) / size,
        (text.count(b".") + text.count(b"?")) / n, np.log1p(max(map(len, words))), worst(SYMBOLS), worst(UPPER),
    ]


@dataclass
class QualityModel:
    """A fitted scorer: standardisation, random features, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, the statistics themselves and a constant."""
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, z, np.ones((len(z), 1))])

    def ridge(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1; a hundredth of it keeps the order within calibration steps."""
        raw = self.ridge(statistics)
        return 0.99 * np.interp(raw, self.raw, self.calibrated) + 0.01 * np.clip(raw, 0, 1)


def statistics_column(text: Column) -> Column:
    """``text_statistics`` of a string column."""

    @F.pandas_udf("array<float>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return measured(text.cast("binary"))


def fit(rows: DataFrame, max_rows: int = 200_000, n_features: int = 256, width: float = 0.25, ridge: float = 0.01, seed: int = 7) -> QualityModel:
    """Fit on ``rows`` of (statistics array<float>, label 0/1).

    At most about ``max_rows`` rows are used, chosen by a hash of their
    statistics.  A fifth of them calibrates and the rest fits the ridge.  Rows
    without a label are ignored; without any labelled row every score is 0.5.
    """
    labelled = rows.where("label is not null and statistics is not null").select("statistics", F.col("label").cast("double").alias("label"))
    share = max_rows / max(1, labelled.count())
    key = F.xxhash64("statistics", F.lit(seed))
    labelled = labelled.where(F.pmod(key, F.lit(1_000_003)) < share * 1_000_003).withColumn("held", F.pmod(F.shiftright(key, 20), F.lit(5)) == 0)
    labelled = labelled.repartition(16, "statistics").persist()
    width_in = len(STATISTICS)
    moments = [F.struct(F.avg(x).alias("m"), F.stddev_pop(x).alias("s")) for x in (F.col("statistics")[i] for i in range(width_in))]
    found = labelled.agg(F.array(*moments).alias("moments")).first()["moments"]
    draw = np.random.default_rng(seed)
    model = QualityModel(
        np.array([x["m"] or 0.0 for x in found]), np.array([max(x["s"] or 0.0, 1e-6) for x in found]),
        draw.normal(size=(width_in, n_features)) * width, draw.uniform(0, 2 * np.pi, n_features),
        np.zeros(n_features + width_in + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]),
    )

    def sums(batches):
        total = np.zeros((len(model.weights), len(model.weights) + 1))
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch["statistics"]).astype(float))
                total += x.T @ np.column_stack([x, batch["label"]])
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = labelled.where("not held").select("statistics", "label").mapInPandas(sums, "total binary").toLocalIterator()
    total = sum(np.frombuffer(row["total"]).reshape(len(model.weights), -1) for row in parts)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(len(total)), total[:, -1])

    @F.pandas_udf("double")
    def raw(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.ridge(np.stack(statistics).astype(float)))

    held = labelled.where("held").select("label", raw("statistics").alias("features"))
    if held.limit(1).count():
        curve = IsotonicRegression(labelCol="label", featuresCol="features").fit(held)
        model.raw, model.calibrated = curve.boundaries.toArray(), curve.predictions.toArray()
    labelled.unpersist()
    return model


def score_column(model: QualityModel, statistics: Column) -> Column:
    """The model's score of a statistics column: 0 to 1, higher where label 1 is likelier."""

    @F.pandas_udf("double")
    def scored(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values).astype(float)) if len(values) else [], dtype="float64")

    return scored(statistics)
