"""Toxicity scores from an FTRL-proximal logistic regression over hashed word n-grams.

Features are the distinct words, word pairs and skip-grams of a text, hashed
into a fixed table.  Every coordinate has a learning rate of its own, and the
L1 penalty leaves few weights, small enough to send to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.arrow import map_rows
from dwellkit.llm.text import distinct, ngram_hashes, word_hashes


@dataclass(frozen=True)
class Settings:
    """Training settings; ``max_rows`` bounds the labelled rows that are learned from."""
    bits: int = 22
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1
    passes: int = 5
    max_rows: int = 20_000


def features(text: bytes | None, bits: int) -> np.ndarray:
    """Distinct table positions of a text's words, word pairs and pairs around a left-out word."""
    words = word_hashes(text)
    grams = [words, ngram_hashes(words, 2), ngram_hashes(words, 2, gap=1)]
    return distinct(np.concatenate(grams) >> np.uint64(64 - bits)).astype(np.int64)


def ftrl(examples: list[tuple[np.ndarray, int]], s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Fit on ``(positions, label)`` pairs; returns positions and weights that the penalty leaves.

    The last position, ``1 << bits``, is the bias, which has no L1 penalty.
    """
    size = 1 << s.bits
    z, n = np.zeros(size + 1, np.float32), np.zeros(size + 1, np.float32)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = z[at].astype(float)
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - np.where(at == size, 0, s.l1), 0)
        return -shrunk / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2)

    for _ in range(s.passes):
        for x, y in examples:
            at = np.append(x, size)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / s.alpha * w
            n[at] = grown
    kept = np.append(np.flatnonzero(np.abs(z[:size]) > s.l1), size)
    return kept, weights(kept)


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
          ) -> tuple[np.ndarray, np.ndarray]:
    """Learn from labelled documents, at most ``max_rows`` of them, chosen and ordered by hash.

    Rows whose label is null, and labels without a document, teach nothing;
    without any label every score is one half.
    """
    order = F.xxhash64("doc_id", F.lit(1))
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .select("doc_id", "toxic", order.alias("place"))
              .orderBy("place", "doc_id").limit(settings.max_rows))
    # Bounded by max_rows, so it fits every executor, as do the sampled features one task.
    sample = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
              .join(F.broadcast(chosen), "doc_id").select("place", "toxic", "text"))

    def extract(rows: Iterator[tuple]) -> Iterator[tuple]:
        for place, toxic, text in rows:
            yield place, toxic, features(text, settings.bits).astype("<i4").tobytes()

    def fit(rows: Iterator[tuple]) -> Iterator[tuple]:
        examples = [(np.frombuffer(x, "<i4"), y) for _, y, x in rows]
        at, w = ftrl(examples, settings)
        yield at.astype("<i8").tobytes(), w.astype("<f8").tobytes()

    one = (map_rows(sample, "place bigint, toxic int, x binary", extract)
           .repartition(1).sortWithinPartitions("place", "x"))
    found = map_rows(one, "at binary, w binary", fit).collect()
    if not found:
        return np.empty(0, np.int64), np.empty(0)
    return np.frombuffer(found[0]["at"], "<i8"), np.frombuffer(found[0]["w"], "<f8")


def scorer(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray], bits: int = Settings.bits
           ) -> Column:
    """The score of each whole ``text`` as a column; null and empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, w = shared.value
        table = np.zeros((1 << bits) + 1, np.float32)
        table[at] = w
        for texts in batches:
            total = np.array([table[features(t, bits)].sum(dtype=float) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(total + table[-1], -35, 35))))

    return score(F.col("text").cast("binary"))


def held_out(doc_id: Column | str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """True for documents of the fold kept from training; false without ``doc_id``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == fold, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
             settings: Settings = Settings()) -> DataFrame:
    """Train on the labels outside the held-out fold and score every document.

    One row ``doc_id, held_out, score, predicted`` per document.  Repeated
    rows are scored each; other columns are ignored.
    """
    weights = train(docs, labels.where(~held_out()), settings)
    scored = docs.select("doc_id", scorer(docs, weights, settings.bits).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def clean(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
          settings: Settings = Settings()) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    weights = train(docs, labels.where(~held_out()), settings)
    return docs.where(scorer(docs, weights, settings.bits) < threshold)
