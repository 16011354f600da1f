"""Toxicity scores from an online logistic regression over hashed word patterns.

Features of a text are its single words, adjacent pairs and pairs with one
word between them, hashed. The weights are learned with FTRL-proximal: each
coordinate has its own rate, and the L1 penalty leaves nearly all of them at
zero, so the model is a short list that is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagepanel.llm.hashed_words import NOT_ALPHANUMERIC, joined, word_hashes
from vintagepanel.llm.tables import labelled_sample, send_package

#: Labelled documents that the model learns from, at most.
SAMPLE_ROWS = 12_000
#: Bits of a hashed feature.
HASH_BITS = 32


def text_features(text: str | None) -> np.ndarray:
    """The distinct hashed words, word pairs and skip pairs of a text."""
    words = word_hashes((text or "").lower(), NOT_ALPHANUMERIC)
    pairs = joined(words[:-1], words[1:]) if len(words) > 1 else words[:0]
    skips = joined(words[:-2], words[2:] ^ np.uint64(1)) if len(words) > 2 else words[:0]
    return np.unique((np.concatenate((words, pairs, skips)) >> np.uint64(64 - HASH_BITS)).astype(np.uint32))


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by hashed feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; an empty text gets the intercept's."""
        total = self.intercept
        if len(self.features):
            found = text_features(text)
            at = np.minimum(np.searchsorted(found, self.features), max(len(found) - 1, 0))
            if len(found):
                total += float(self.weights[found[at] == self.features].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_ftrl(
    rows: list[np.ndarray],
    labels: np.ndarray,
    alpha: float = 3.0,
    beta: float = 1.0,
    l1: float = 8.0,
    l2: float = 1.0,
    passes: int = 10,
) -> ToxicityModel:
    """Learn from distinct features by document, in the given order.

    Every feature takes part, however rare; the penalty alone decides which
    get a weight. Without rows the model scores 0.5.
    """
    if not len(rows):
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), 0.0)
    features = np.unique(np.concatenate(rows))
    documents = [np.searchsorted(features, row).astype(np.int32) for row in rows]
    z, n = np.zeros(len(features)), np.zeros(len(features))
    rate = float(np.clip(np.mean(labels), 0.001, 0.999))
    bias = np.log(rate / (1 - rate))
    bias_n = 0.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, shrunk / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for at, label in zip(documents, labels):
            w = weights(z[at], n[at])
            p = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30)))
            g = p - label
            grown = np.sqrt(n[at] + g * g)
            z[at] += g - (grown - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
            bias_n += g * g
            bias -= 0.1 * g / (1 + np.sqrt(bias_n))
    w = weights(z, n)
    return ToxicityModel(features[w != 0], w[w != 0], float(bias))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents outside the held-out fold.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``.
    Texts become hashed features in Spark tasks; only those of the bounded
    sample are gathered.
    """
    send_package(docs.sparkSession)
    sample = labelled_sample(labels, "toxic", sample_rows)

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [text_features(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "features": packed})

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .mapInPandas(featurize, "doc_id long, label int, features binary")
        .toArrow()
    )
    order = np.argsort(pd.util.hash_array(rows["doc_id"].to_numpy()), kind="stable")
    features = rows["features"].combine_chunks()
    return fit_ftrl([np.frombuffer(features[k].as_buffer(), np.uint32) for k in order], rows["label"].to_numpy()[order].astype(float))


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add each whole text's toxicity between 0 and 1 as column ``into``.

    NULL and empty texts get the score of a text without any known feature.
    """
    send_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(t) for t in texts], dtype=float)

    return docs.withColumn(into, scored(F.col(text)))
