"""Document quality: logistic regression on hashed word n-grams.

A text is read as runs of word characters and runs of other signs.  Single
tokens and neighbouring pairs are hashed into a fixed number of weights; their
counts, scaled to unit length, are the sparse input.  Training follows the
regularised leader (FTRL-proximal), one document at a time, on a bounded
sample of labelled documents; scoring is a sparse dot product per document.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.session import ship_with_tasks

TOKENS = re.compile(r"\w+|[^\w\s]+")


@dataclass(frozen=True)
class Training:
    """Settings of the model and its training.

    ``max_documents`` bounds the labelled sample; the other limits do not
    depend on the data.
    """

    hash_bits: int = 18
    max_documents: int = 10_000
    passes: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.1


def features(text: str | None, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers and values of a text; an empty one has only the constant input 0."""
    tokens = TOKENS.findall(text or "")
    single = np.array([crc32(t.encode()) for t in tokens], dtype=np.uint64)
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ single[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = np.concatenate([single * np.uint64(0xD6E8FEB86659FD93), pairs * np.uint64(0xD6E8FEB86659FD93)])
    found, counts = np.unique(mixed >> np.uint64(64 - hash_bits), return_counts=True)
    values = counts / max(1.0, float(np.sqrt(np.square(counts, dtype=float).sum())))
    return np.append(found.astype(np.int64) + 1, 0), np.append(values, 1.0)


def _probability(margin: float) -> float:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -35.0, 35.0)))


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], settings: Training) -> np.ndarray:
    """Weights after FTRL-proximal updates over ``rows`` of (numbers, values, label)."""
    z = np.zeros((1 << settings.hash_bits) + 1)
    n = np.zeros_like(z)

    def weights(i):
        lead = z[i]
        return np.where(np.abs(lead) <= settings.l1, 0.0,
                        -(lead - np.sign(lead) * settings.l1)
                        / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2))

    for _ in range(settings.passes):
        for i, x, label in rows:
            w = weights(i)
            gradient = (_probability(float(w @ x)) - label) * x
            squares = n[i] + gradient ** 2
            z[i] += gradient - (np.sqrt(squares) - np.sqrt(n[i])) / settings.alpha * w
            n[i] = squares
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, settings: Training = Training()) -> np.ndarray:
    """Train on the texts of ``docs(id, text)`` that ``labels(id, label)`` marks 0 or 1.

    Where there are more than ``max_documents`` labels, those with the lowest
    hash of their id are taken, the same ones on every run.  Other labels, and
    those without a document, are left out.  Without any labelled document all
    weights are zero and every score is one half.
    """
    hash_bits = settings.hash_bits

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(*features(text, hash_bits), int(label))
                for batch in batches for text, label in zip(batch["text"], batch["label"])]
        yield pd.DataFrame({"weights": [follow_the_leader(rows, settings).tobytes()]})

    sample = (labels.where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
              .orderBy(F.xxhash64("id"), "id", "label").limit(settings.max_documents))
    fitted = (docs.select("id", "text").join(F.broadcast(sample), "id").repartition(1)
              .sortWithinPartitions(F.xxhash64("id"), "id", "label", "text")
              .select("text", "label")
              .mapInPandas(fit, T.StructType([T.StructField("weights", T.BinaryType())])).first())
    if fitted is None:
        return np.zeros((1 << hash_bits) + 1, dtype=np.float32)
    return np.frombuffer(fitted["weights"], dtype=np.float32)


def scorer(weights: np.ndarray) -> Callable[[Column | str], Column]:
    """A column function from text to the probability of label 1."""
    hash_bits = (len(weights) - 1).bit_length() - 1

    @F.pandas_udf(T.DoubleType())
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = (features(text, hash_bits) for text in batch)
            yield pd.Series([_probability(float(weights[i] @ x)) for i, x in found], dtype=float)

    return score


ship_with_tasks(sys.modules[__name__])
