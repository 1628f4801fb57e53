"""Score the quality of texts by attention over their passages.

Only whole texts carry a label, though a few passages often decide it. So every passage is described and
encoded by itself, and a gate learned from the texts' labels weighs the passages against each other (attention-based multiple-instance
learning). The weighted sum of the encoded passages is what the text is scored by.

A passage has 64 words. A text of more than 256 passages has 256 longer ones, so that any text fits into memory as a
whole. Passages are described by the kinds of their characters and by how their words repeat, not by which words they
are, so the score works alike for languages and subjects that no label covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.rows import slices, text_slices
from keelson.llm.words import hash_spans, mix, split_words

# About so many texts of each label are read to fit the model.
TRAINING_TEXTS = 3_000
PASSAGE_WORDS = 64
MAX_PASSAGES = 256

_BATCH_BYTES = 4 << 20
_ENCODED = 16
_GATES = 8
_STEPS = 600
_RATE = 0.02
_DECAY = 1e-4
_KINDS = 7  # of characters, blanks left out
_FEATURES = _KINDS + 8


def _kinds() -> np.ndarray:
    """Kind of each byte: other symbol, capital, small letter, digit, sentence mark, exclamation mark, beyond ASCII; 7 for a blank."""
    kinds = np.zeros(256, np.uint8)
    for kind, chars in enumerate([range(65, 91), range(97, 123), range(48, 58), b".,;:?'\"()-", b"!", range(128, 256)], 1):
        kinds[list(chars)] = kind
    kinds[list(b" \t\n\v\f\r")] = _KINDS
    return kinds


_KIND = _kinds()


def describe_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of numbers for each passage, and the bounds of each text's passages."""
    data, starts, bounds = split_words(texts)
    counts = np.diff(bounds)
    lengths = np.maximum(PASSAGE_WORDS, -(-counts // MAX_PASSAGES))
    passages = -(-counts // lengths)
    ends = np.concatenate([[0], np.cumsum(passages)])
    if not len(starts):
        return np.empty((0, _FEATURES), np.float32), ends
    within = np.arange(ends[-1]) - np.repeat(ends[:-1], passages)
    first = np.repeat(bounds[:-1], passages) + within * np.repeat(lengths, passages)
    words = np.diff(np.append(first, len(starts)))
    passage = np.repeat(np.arange(len(first)), words)
    kinds = _KIND[data]
    filled = [np.add.reduceat(kinds == kind, starts[first], dtype=np.int64) for kind in range(_KINDS)]
    size = np.sum(filled, axis=0)
    filled = [n / size for n in filled]

    def share(of_words: np.ndarray) -> np.ndarray:
        return np.bincount(passage, of_words, len(first)) / words

    letter = (kinds == 1) | (kinds == 2) | (kinds == 6)
    blank_after = np.append(np.flatnonzero(kinds == _KINDS), len(data))
    word_end = np.minimum(blank_after[np.searchsorted(blank_after, starts)], np.append(starts[1:], len(data)))
    last = kinds[word_end - 1]
    hashes = hash_spans(data, starts)
    keys = mix(hashes ^ mix(passage))
    by_key = np.argsort(keys)
    repeated = np.zeros(len(keys))
    repeated[by_key[1:]] = keys[by_key[1:]] == keys[by_key[:-1]]
    follows = np.append(False, (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1]))
    described = [
        *filled,
        np.log(size / words),
        np.log(words),
        share(np.add.reduceat(letter, starts, dtype=np.int64) == 0),
        share((last == 0) | (last == 5)),
        share(last == 4),
        share(kinds[starts] == 1),
        share(repeated),
        share(follows),
    ]
    return np.stack(described, axis=1).astype(np.float32), ends


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the encoder, the attention gates and the scorer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, described: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of the good label for each text; 0 for a text without words."""
        scores = np.zeros(len(bounds) - 1)
        filled = np.diff(bounds) > 0
        if filled.any():
            scores[filled] = _forward(self.weights, (described - self.mean) / self.scale, bounds[:-1][filled])["score"]
        return scores


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Encode passages, weigh them within their texts (which begin at ``first``) and score the weighted sums."""
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    encoded = np.tanh(x @ w["encode"] + w["encode0"])
    signal, gate = np.tanh(encoded @ w["signal"]), _sigmoid(encoded @ w["gate"])
    raw = (signal * gate) @ w["attend"]
    raw = np.exp(raw - np.maximum.reduceat(raw, first)[text])
    attention = raw / np.add.reduceat(raw, first)[text]
    pooled = np.add.reduceat(attention[:, None] * encoded, first)
    score = _sigmoid(pooled @ w["judge"] + w["judge0"])
    return {"text": text, "encoded": encoded, "signal": signal, "gate": gate, "attention": attention, "pooled": pooled, "score": score}


def _gradient(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """How the weighted log loss changes with each weight."""
    f = _forward(w, x, first)
    off = (f["score"] - label) * weight
    pooled = off[:, None] * w["judge"]
    pull = (f["encoded"] * pooled[f["text"]]).sum(axis=1)
    mean_pull = np.add.reduceat(f["attention"] * pull, first)
    raw = (f["attention"] * (pull - mean_pull[f["text"]]))[:, None] * w["attend"]
    signal, gate = raw * f["gate"] * (1 - f["signal"] ** 2), raw * f["signal"] * f["gate"] * (1 - f["gate"])
    encoded = f["attention"][:, None] * pooled[f["text"]] + signal @ w["signal"].T + gate @ w["gate"].T
    inner = encoded * (1 - f["encoded"] ** 2)
    attended = (f["attention"] * (pull - mean_pull[f["text"]])) @ (f["signal"] * f["gate"])
    return {
        "encode": x.T @ inner,
        "encode0": inner.sum(axis=0),
        "signal": f["encoded"].T @ signal,
        "gate": f["encoded"].T @ gate,
        "attend": attended,
        "judge": f["pooled"].T @ off,
        "judge0": off.sum(keepdims=True),
    }


def fit(described: np.ndarray, bounds: np.ndarray, label: np.ndarray, weight: np.ndarray, steps: int = _STEPS) -> QualityModel:
    """Fit encoder, gates and scorer together by gradient descent with adaptive steps (Adam)."""
    rng = np.random.default_rng(0)
    shapes = {"encode": (_FEATURES, _ENCODED), "signal": (_ENCODED, _GATES), "gate": (_ENCODED, _GATES), "attend": (_GATES,), "judge": (_ENCODED,)}
    w = {name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()}
    w |= {"encode0": np.zeros(_ENCODED), "judge0": np.zeros(1)}
    filled = np.diff(bounds) > 0
    if not filled.any():
        return QualityModel(np.zeros(_FEATURES), np.ones(_FEATURES), {name: np.zeros_like(x) for name, x in w.items()})
    mean, scale = described.mean(axis=0), described.std(axis=0) + 1e-3
    x, first = (described - mean) / scale, bounds[:-1][filled]
    label, weight = label[filled], weight[filled] / weight[filled].sum()
    slope, power = {name: np.zeros_like(v) for name, v in w.items()}, {name: np.zeros_like(v) for name, v in w.items()}
    for step in range(1, steps + 1):
        for name, change in _gradient(w, x, first, label, weight).items():
            change = change + _DECAY * w[name]
            slope[name] = 0.9 * slope[name] + 0.1 * change
            power[name] = 0.99 * power[name] + 0.01 * change**2
            w[name] = w[name] - _RATE * (slope[name] / (1 - 0.9**step)) / (np.sqrt(power[name] / (1 - 0.99**step)) + 1e-8)
    return QualityModel(mean, scale, w)


def learn_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", max_texts: int = TRAINING_TEXTS
) -> QualityModel:
    """Fit the model to the ``labels`` (1 good, 0 bad) of ``docs``.

    Beyond ``max_texts`` labelled keys of a label, about that many are used, chosen by a hash of the key and weighted so that they stand
    for all. Equal texts teach once. What reaches the Spark driver is at most 256 passages of 15 numbers for
    each of these texts. Null labels, keys and texts teach nothing; without any labelled text every score is one half.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna().distinct()
    sizes = {row["label"]: row["count"] for row in known.where("label IN (0, 1)").groupBy("label").count().collect()}
    part = F.shiftrightunsigned(F.xxhash64("key"), 11) / F.lit(float(1 << 53))
    chosen = [known.where((F.col("label") == value) & (part * n < max_texts)) for value, n in sizes.items()]
    if not chosen:
        return fit(np.empty((0, _FEATURES)), np.zeros(1, int), np.empty(0), np.empty(0))
    sampled = chosen[0] if len(chosen) == 1 else chosen[0].unionByName(chosen[1])
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sampled), "key")
    rows = rows.groupBy(F.xxhash64("text").alias("hash"), "text").agg(F.avg("label").alias("label")).dropna()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            described, bounds = describe_passages(batch["text"])
            found = [described[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch["hash"], batch["label"], pa.array(found, pa.binary())], names=["hash", "label", "described"])

    found = rows.mapInArrow(describe, "hash long, label double, described binary").toPandas().sort_values("hash")
    described = np.frombuffer(b"".join(found["described"]), np.float32).reshape(-1, _FEATURES)
    bounds = np.concatenate([[0], np.cumsum(found["described"].str.len().to_numpy(np.int64) // (4 * _FEATURES))])
    target = found["label"].to_numpy(float)
    weight = np.ones(len(target))
    for value, n in sizes.items():
        same = target.round() == value
        weight[same] = n / max(same.sum(), 1)
    return fit(described.astype(float), bounds, target, weight)


def quality_of(model: QualityModel) -> Callable[[Column], Column]:
    """A column function that gives a text's quality from 0 to 1; 0 for a text that is null or has no words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(*describe_passages(part)) for part in text_slices(texts, _BATCH_BYTES)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score
