"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded from its bytes and its repeated words;
gated attention weighs the encodings; the weighted sum is scored. Only whole documents carry
labels, from which encoder, attention and score are learnt together. So one junk passage in a
long text can decide, and the attention tells which.

The whole text counts, in passages of about 100 words. Null and empty texts are a bag with one
blank passage, which gets a fixed score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.toxicity import chunks

#: Words of a passage, about; a document's passages are of equal length.
PASSAGE_WORDS = 100

#: Byte frequencies, share of repeated words, word length and whether there is a word at all.
FEATURES = 256 + 3


def passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of the texts, and the number of passages of each text."""
    counts, blobs, extra = [], [], []
    for text in texts:
        words = text.split() if text else []
        count = max(1, round(len(words) / PASSAGE_WORDS))
        for i in range(count):
            own = words[len(words) * i // count : len(words) * (i + 1) // count]
            blob = " ".join(own).encode("utf-8", "replace")
            blobs.append(blob)
            extra.append((1 - len(set(own)) / len(own), len(blob) / len(own) / 20, 1.0) if own else (0.0, 0.0, 0.0))
        counts.append(count)
    sizes = np.array([len(b) for b in blobs])
    flat = np.frombuffer(b"".join(blobs), np.uint8)
    seen = np.bincount(np.repeat(np.arange(len(blobs)) * 256, sizes) + flat, minlength=256 * len(blobs))
    share = np.sqrt(seen.reshape(-1, 256) / np.maximum(sizes, 1)[:, None])
    return np.hstack([share, np.minimum(np.array(extra), 3.0)]), np.array(counts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """encode: features to encodings. tanh, gate, attend: the gated attention. score: of the bag."""

    encode: np.ndarray
    tanh: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray
    bias: np.ndarray

    def forward(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Probability of good quality and the steps to it: encodings, gates, attention, bags."""
        starts = np.cumsum(counts) - counts
        h = np.tanh(x @ self.encode)
        t, g = np.tanh(h @ self.tanh), _sigmoid(h @ self.gate)
        e = (t * g) @ self.attend
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), counts))
        a = e / np.repeat(np.add.reduceat(e, starts), counts)
        bag = np.add.reduceat(h * a[:, None], starts)
        return _sigmoid(bag @ self.score + self.bias[0]), h, t, g, a, bag

    def gradient(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the weighted log loss in each of the model's arrays."""
        p, h, t, g, a, bag = self.forward(x, counts)
        starts = np.cumsum(counts) - counts
        wrong = weight * (p - y) / weight.sum()
        to_bag = np.repeat(wrong[:, None] * self.score, counts, axis=0)
        to_a = (to_bag * h).sum(axis=1)
        to_e = a * (to_a - np.repeat(np.add.reduceat(a * to_a, starts), counts))
        to_t = to_e[:, None] * self.attend * g * (1 - t**2)
        to_g = to_e[:, None] * self.attend * t * g * (1 - g)
        to_h = (to_bag * a[:, None] + to_t @ self.tanh.T + to_g @ self.gate.T) * (1 - h**2)
        return {
            "encode": x.T @ to_h, "tanh": h.T @ to_t, "gate": h.T @ to_g, "attend": (t * g).T @ to_e,
            "score": bag.T @ wrong, "bias": np.array([wrong.sum()]),
        }


def fit_quality(
    sample: list[tuple[str, int, float]], width: int = 24, gates: int = 12, rounds: int = 30, seed: int = 5
) -> QualityModel:
    """Fits the model to (text, 0 or 1, weight) rows by Adam steps over batches of documents.

    Without rows every document scores one half; with rows of one class only, that class.
    """
    draw = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, width), "tanh": (width, gates), "gate": (width, gates), "attend": (gates,), "score": (width,)}
    model = QualityModel(**{k: draw.normal(0, 0.3, s) for k, s in shapes.items()}, bias=np.zeros(1))
    labels = {label for _, label, _ in sample}
    if len(labels) < 2:
        model.score = np.zeros(width)
        model.bias = np.array([0.0 if not labels else 9.0 if labels == {1} else -9.0])
        return model
    bags = [passages([text])[0] for text, _, _ in sample]
    y = np.array([label for _, label, _ in sample], dtype=float)
    weight = np.array([w for _, _, w in sample]) ** 0.5
    names = [*shapes, "bias"]
    mean, spread = ({k: np.zeros_like(getattr(model, k)) for k in names} for _ in range(2))
    step = 0
    for k in range(rounds):
        order = draw.permutation(len(bags))
        for i in range(0, len(order), 64):
            some = order[i : i + 64]
            slopes = model.gradient(
                np.concatenate([bags[j] for j in some]), np.array([len(bags[j]) for j in some]), y[some], weight[some]
            )
            step += 1
            for name in names:
                slope = slopes[name] + 1e-5 * getattr(model, name)
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope**2
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
                setattr(model, name, getattr(model, name) - 0.01 * (1 - k / rounds) * move)
    return model


def quality(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """struct<score: double, attention: array<float>>: the score of a text and the weight of each passage in it."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            scores, attention = [np.empty(0)], []
            for texts in chunks(column):
                x, counts = passages(texts)
                p, _, _, _, a, _ = shared.value.forward(x, counts)
                scores.append(p)
                attention += np.split(a.astype(np.float32), np.cumsum(counts)[:-1])
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(scores), pa.float64()), pa.array(attention, pa.list_(pa.float32()))],
                names=["score", "attention"],
            )

    return F.arrow_udf(run, "struct<score:double,attention:array<float>>").asNondeterministic()(text)
