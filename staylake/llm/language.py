"""Language identification by error-correcting output codes.

Each language has a codeword of bits, and one binary classifier per bit tells
from byte n-grams whether the text's language has that bit set. A text goes to
the language whose codeword loses least against the classifiers' margins, so
single wrong bits do not change the answer; a small lead over the next language
is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.classifiers import bounded_sample
from staylake.llm.hashing import text_buffers

UNKNOWN = "und"
BUCKETS = 1 << 12
SLICE_BYTES = 1_000_000


@dataclass(frozen=True)
class Training:
    """``rows_per_language`` bounds the sample that the classifiers are fitted on."""

    rows_per_language: int = 400
    steps: int = 150
    rate: float = 4.0
    decay: float = 1e-5
    lead: float = 0.2  # of the score, below which a text is ambiguous


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language. Up to five languages get every way of
    splitting them in two; more get random splits, enough to differ in many bits."""
    if languages <= 5:
        splits = np.arange(1, 1 << max(0, languages - 1))
        bits = splits[None, :] >> np.arange(languages)[:, None] & 1
    else:
        bits = np.random.default_rng(languages).integers(0, 2, (languages, 16 + 4 * languages.bit_length()))
        bits = bits[:, (bits.min(axis=0) == 0) & (bits.max(axis=0) == 1)]
    return bits * 2 - 1


def profile(text: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed byte n-grams (two to four bytes) in a text."""
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text), SLICE_BYTES):
        own = text[at:at + SLICE_BYTES + 3].astype(np.uint32)
        name = own
        for n in (1, 2, 3):
            name = name[:-1] * np.uint32(0x01000193) + own[n:] + np.uint32(1) if len(name) > 1 else name[:0]
            counts += np.bincount((name * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1))


def profiles(texts: pa.Array) -> np.ndarray:
    data, offsets = text_buffers(texts)
    return np.stack([profile(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]).astype(np.float32)


def fit(rows: np.ndarray, languages: np.ndarray, codes: np.ndarray, training: Training) -> np.ndarray:
    """Weights of one logistic regression per bit; the last row holds the intercepts.
    Every language weighs the same, however many rows it has."""
    target = codes[languages].astype(np.float32)
    share = (1 / np.bincount(languages, minlength=len(codes))[languages] / len(codes))[:, None].astype(np.float32)
    rows = np.hstack([rows, np.full((len(rows), 1), 0.1, np.float32)])
    weights = np.zeros((rows.shape[1], codes.shape[1]), np.float32)
    squares = np.full_like(weights, 1e-8)
    for _ in range(training.steps):
        slope = -target / (1 + np.exp(np.clip(target * (rows @ weights), -35, 35))) * share
        slope = rows.T @ slope + training.decay * weights
        squares += slope * slope
        weights -= training.rate * slope / np.sqrt(squares)
    return weights


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray
    lead: float

    def decode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text its language's number and every language's share of belief."""
        margins = np.clip(rows @ self.weights[:-1] + 0.1 * self.weights[-1], -35, 35)
        # Logistic loss of each codeword, bit by bit: sure classifiers weigh more.
        loss = np.log1p(np.exp(-margins[:, None, :] * codewords(len(self.languages))[None, :, :])).sum(axis=2)
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        belief /= belief.sum(axis=1, keepdims=True)
        return loss.argmin(axis=1), belief


def train(documents: DataFrame, training: Training = Training()) -> Model:
    """Fits the classifiers on a bounded sample of ``documents`` (doc_id, text, lang).
    Rows with a null text or language take no part."""
    known = documents.where("text is not null and lang is not null and doc_id is not null")
    chosen = bounded_sample(known.select("doc_id", "lang"), "lang", training.rows_per_language)
    rows = known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, names = [], [], []
        for batch in batches:
            if len(batch):
                ids += batch.column(0).to_pylist()
                found.append(profiles(batch.column(1)))
                names += batch.column(2).to_pylist()
        if not names:
            return
        order = sorted(range(len(ids)), key=lambda k: (ids[k], names[k]))
        languages = sorted(set(names))
        number = np.array([languages.index(names[k]) for k in order])
        weights = fit(np.concatenate(found)[order], number, codewords(len(languages)), training)
        yield pa.RecordBatch.from_arrays([pa.array([languages], pa.list_(pa.string())),
                                          pa.array([weights.astype(np.float32).tobytes()], pa.binary())],
                                         ["languages", "weights"])

    model = rows.select("doc_id", "text", "lang").repartition(1).mapInArrow(
        learn, "languages array<string>, weights binary").collect()
    if not model:
        return Model([], np.zeros((BUCKETS + 1, 0)), training.lead)
    languages = [*model[0].languages]
    weights = np.frombuffer(model[0].weights, np.float32).reshape(BUCKETS + 1, -1)
    return Model(languages, weights, training.lead)


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """Per row ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Whole texts are read. A text that is null or has no letter, or any text where no
    language was learned, is ``und`` with score 0. Other columns take no part.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                number, score = np.full(len(part), len(model.languages)), np.zeros(len(part))
                clear = np.zeros(len(part), bool)
                if model.languages:
                    letters = np.asarray(part.column(2))
                    best, belief = model.decode(profiles(part.column(1)))
                    ranked = np.sort(belief, axis=1)
                    number[letters], score[letters] = best[letters], ranked[letters, -1]
                    clear = letters & (len(model.languages) == 1 or ranked[:, -1] - ranked[:, -2:].min(axis=1) >= model.lead)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names[number].tolist(), pa.string()), pa.array(score), pa.array(~clear)],
                    ["doc_id", "lang_pred", "score", "ambiguous"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean")
