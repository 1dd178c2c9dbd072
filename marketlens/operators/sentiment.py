"""Sentiment classification with a caller-supplied model, run in Arrow batches.

The model is built once per task by ``model_factory`` and applied to whole
batches of texts; a failing batch is retried row by row so one bad text gives
the fallback label without losing its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT = "struct<label:string, score:double>"
NEG_WORDS = ("bad", "bear", "crash", "dump", "rug", "scam", "weak", "sell", "miss", "rekt")
POS_WORDS = ("good", "great", "bull", "pump", "moon", "strong", "buy", "beat", "rally", "solid")


def lexicon_model():
    """A small built-in classifier: label by the sign of positive minus negative words present.

    The score is the share of matched words on the winning side (0.5 when
    none match), in the same 0.5..1 range as a two-class model's confidence.
    """

    def predict(texts: list[str]) -> list[tuple[str, float]]:
        out = []
        for t in texts:
            low = t.lower()
            p = sum(w in low for w in POS_WORDS)
            n = sum(w in low for w in NEG_WORDS)
            if p == n:
                out.append(("NEUTRAL", 0.5))
            elif p > n:
                out.append(("POSITIVE", 0.5 + 0.5 * (p - n) / (p + n)))
            else:
                out.append(("NEGATIVE", 0.5 + 0.5 * (n - p) / (p + n)))
        return out

    return predict


def classify(text: Column, model_factory: Callable = lexicon_model, max_chars: int = 512,
             fallback: tuple[str, float] = ("NEUTRAL", 0.0)) -> Column:
    """``struct(label, score)`` of the first ``max_chars`` characters of each text."""

    @F.pandas_udf(RESULT)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for texts in batches:
            items = [t if isinstance(t, str) else "" for t in texts]
            try:
                res = list(model(items))
                if len(res) != len(items):
                    raise ValueError("model returned a different number of results")
            except Exception:
                res = []
                for t in items:
                    try:
                        res.append(tuple(model([t])[0]))
                    except Exception:
                        res.append(fallback)
            yield pd.DataFrame({"label": [r[0] for r in res], "score": [float(r[1]) for r in res]})

    return run(F.substring(text, 1, max_chars))
