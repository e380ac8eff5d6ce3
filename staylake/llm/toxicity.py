"""Toxicity scores by logistic regression trained with FTRL-proximal.

Features are hashed words, neighbouring word pairs and pairs with one or two
words between them, each counted once per text. FTRL-proximal gives every
coordinate its own learning rate and keeps weights at exactly zero until their
evidence outweighs the L1 penalty, so the model is a short list of weights that
is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.classifiers import bounded_sample
from staylake.llm.hashing import by_text, mix, word_hashes

BITS = 20
# Words between the two of a pair: 0 is a bigram, the others are skip-grams.
GAPS = (0, 1, 2)


@dataclass(frozen=True)
class Training:
    """``rows_per_label`` bounds the sample that the model is fitted on."""

    rows_per_label: int = 4000
    passes: int = 4
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1


def features(words: np.ndarray) -> np.ndarray:
    """Hashed features of the words of one or more texts, one row per kind of feature.
    A pair belongs to the place of its first word; the last places repeat the word."""
    rows = [mix(words)]
    for gap in GAPS:
        other = np.concatenate([words[gap + 1:], words[max(0, len(words) - gap - 1):]])
        rows.append(mix(words * np.uint64(3) + mix(other + np.uint64(gap + 1))))
    return (np.stack(rows) >> np.uint64(64 - BITS)).astype(np.int32)


def fit_ftrl(texts: list[np.ndarray], labels: list[int], training: Training) -> tuple[np.ndarray, np.ndarray]:
    """Weights (indices and values) of a logistic regression; the last index,
    ``2 ** BITS``, is the intercept."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        shrunk = np.sign(own) * training.l1 - own
        return np.where(np.abs(own) <= training.l1, 0.0,
                        shrunk / ((training.beta + np.sqrt(n[at])) / training.alpha + training.l2))

    order = np.random.default_rng(0)
    sets = [np.append(np.unique(features(words)), size - 1) for words in texts]
    for _ in range(training.passes):
        for k in order.permutation(len(sets)).tolist():
            at = sets[k]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / training.alpha * w
            n[at] += error * error
    used = np.flatnonzero(np.abs(z) > training.l1)
    return used, weights(used)


def train(documents: DataFrame, labels: DataFrame, training: Training = Training()) -> dict[int, float]:
    """Fits the model on a bounded sample of ``documents`` (doc_id, text) that ``labels``
    (doc_id, toxic) marks 0 or 1; rows with nulls take no part.

    Returns the weights that are not zero. Without rows of both labels it is empty.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = bounded_sample(marked, "toxic", training.rows_per_label)
    rows = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, marks = [], [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            texts += [w.copy() for w in by_text(*word_hashes(batch.column(1)))]
            marks += batch.column(2).to_pylist()
        if len(set(marks)) < 2:
            return
        order = sorted(range(len(ids)), key=lambda k: (ids[k], marks[k], len(texts[k])))
        at, weight = fit_ftrl([texts[k] for k in order], [marks[k] for k in order], training)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(weight, pa.float64())], ["at", "weight"])

    model = rows.select("doc_id", "text", "toxic").repartition(1).mapInArrow(fit, "at bigint, weight double")
    return {r.at: r.weight for r in model.collect()}


def toxicity(texts: Column, model: dict[int, float], spark: SparkSession) -> Column:
    """The score (0 to 1) of every text. Whole texts count; null and empty texts get the
    intercept's score. With an empty model all scores are 0."""
    sent = spark.sparkContext.broadcast(model)
    size = 1 << BITS

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(size)
        for at, weight in sent.value.items():
            if at < size:
                table[at] = weight
        used, intercept = table != 0, sent.value.get(size, 0.0)
        for texts in batches:
            total = []
            for at in range(0, len(texts), 500):
                words, counts = word_hashes(pa.array(texts.iloc[at:at + 500], pa.large_string()))
                for own in by_text(words, counts):
                    found = features(own).ravel()
                    total.append(table[np.unique(found[used[found]])].sum())
            margin = np.clip(np.array(total) + intercept, -35, 35)
            yield pd.Series(1 / (1 + np.exp(-margin)) if sent.value else np.zeros(len(texts)))

    return run(texts)
