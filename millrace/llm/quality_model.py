"""A quality classifier that learns from document labels which passages matter.

Multiple-instance learning with gated attention: a document is a bag of passages. Each passage is
encoded from what its characters and words look like, attention weighs the passages, and the
weighted sum of their encodings gives the document's score. Weights and encoder are learned together
from document labels alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import Words, find_words, slices, word_hashes
from millrace.session import arrow_udf

PASSAGE_WORDS = 40
#: Labelled documents that a model is fitted on at most, with all of their passages.
TRAINING_DOCS = 3000
GOOD_WEIGHT = 4.0
HIDDEN, ATTENTION, EPOCHS, RATE = 16, 8, 150, 0.04
SLICE_BYTES = 4 << 20

#: Kinds of bytes: letters by case, digits, marks of sentences, of shouting, of markup and lists,
#: other visible signs, parts of non-ASCII characters.
_KINDS = np.full(256, 7, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-()", b"!", b"#*$%&<>@^~_=+\\/{}[]`", b"|")):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 8
N_KINDS = 9
FEATURES = N_KINDS + 14


class Passages(NamedTuple):
    """Features of passages, and how many passages each text has (one at least)."""

    features: np.ndarray
    count: np.ndarray


def _repeats(hashes: np.ndarray, passage: np.ndarray, lag: int) -> np.ndarray:
    same = np.zeros(len(hashes))
    same[lag:] = (hashes[lag:] == hashes[:-lag]) & (passage[lag:] == passage[:-lag])
    return same


def describe(words: Words) -> Passages:
    """Cuts texts into passages of ``PASSAGE_WORDS`` words and describes each by shares and means."""
    size = np.diff(np.append(words.first, len(words.start)))
    count = np.maximum(1, -(-size // PASSAGE_WORDS))
    begin = np.cumsum(count) - count
    total = int(count.sum())
    features = np.zeros((total, FEATURES), np.float32)
    if not len(words.start):
        return Passages(features, count)
    passage = begin[words.text] + words.position() // PASSAGE_WORDS
    length = words.end - words.start
    n = np.maximum(1, np.bincount(passage, minlength=total))
    mean = lambda values: np.bincount(passage, values, minlength=total) / n
    kinds = _KINDS[words.data]
    for kind in range(N_KINDS):
        seen = np.concatenate([[0], np.cumsum(kinds == kind)])
        inside = seen[words.end] - seen[words.start]
        features[:, kind] = np.bincount(passage, inside, minlength=total) / np.maximum(1, np.bincount(passage, length, minlength=total))
    hashes = word_hashes(words)
    order = np.lexsort((hashes, passage))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    first, last = kinds[words.start], kinds[words.end - 1]
    gap = np.zeros(len(length), bool)
    gap[1:] = words.data[words.end[:-1]] == 10
    average = mean(length)
    shares = [
        np.minimum(average, 30) / 10,
        np.sqrt(np.maximum(0, mean(np.minimum(length, 60) ** 2) - mean(np.minimum(length, 60)) ** 2)) / 5,
        np.bincount(passage[order], new, minlength=total) / n,
        *(mean(_repeats(hashes, passage, lag)) for lag in (1, 2, 3)),
        mean(first == 1),
        mean(last == 3),
        mean((last == 4) | (last == 5)),
        mean(last == 6),
        mean(length == 1),
        mean(gap),
        np.log1p(n) / 4,
        np.log1p(np.repeat(size, count)) / 8,
    ]
    features[:, N_KINDS:] = np.stack(shares, axis=1)
    return Passages(features, count)


class AttentionModel:
    """Gated attention over encoded passages, with a logistic output; numpy only."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.weights = {
            "encode": draw(0, 0.3, (FEATURES, HIDDEN)), "encode_0": np.zeros(HIDDEN),
            "value": draw(0, 0.3, (HIDDEN, ATTENTION)), "gate": draw(0, 0.3, (HIDDEN, ATTENTION)),
            "attend": draw(0, 0.3, ATTENTION), "out": draw(0, 0.3, HIDDEN), "out_0": np.zeros(1),
        }

    def _forward(self, passages: Passages) -> dict:
        w = self.weights
        x = (passages.features - self.mean) / self.scale
        begin = np.cumsum(passages.count) - passages.count
        code = np.tanh(x @ w["encode"] + w["encode_0"])
        value, gate = np.tanh(code @ w["value"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        raw = (value * gate) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, begin), passages.count))
        share = raw / np.repeat(np.add.reduceat(raw, begin), passages.count)
        pooled = np.add.reduceat(share[:, None] * code, begin, axis=0)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out_0"], -30, 30)))
        return {"x": x, "begin": begin, "code": code, "value": value, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def score(self, passages: Passages) -> np.ndarray:
        """The probability of label 1 for each text."""
        return self._forward(passages)["score"] if len(passages.count) else np.zeros(0)

    def _gradients(self, passages: Passages, labels: np.ndarray, importance: np.ndarray) -> dict:
        w, f, count = self.weights, self._forward(passages), passages.count
        error = (f["score"] - labels) * importance
        to_code = np.repeat(error, count)[:, None] * w["out"]
        d_share = (to_code * f["code"]).sum(axis=1)
        centre = np.repeat(np.add.reduceat(f["share"] * d_share, f["begin"]), count)
        d_raw = f["share"] * (d_share - centre)
        d_value = d_raw[:, None] * w["attend"] * f["gate"] * (1 - f["value"] ** 2)
        d_gate = d_raw[:, None] * w["attend"] * f["value"] * f["gate"] * (1 - f["gate"])
        d_code = (f["share"][:, None] * to_code + d_value @ w["value"].T + d_gate @ w["gate"].T) * (1 - f["code"] ** 2)
        return {
            "encode": f["x"].T @ d_code, "encode_0": d_code.sum(axis=0),
            "value": f["code"].T @ d_value, "gate": f["code"].T @ d_gate,
            "attend": (f["value"] * f["gate"]).T @ d_raw, "out": f["pooled"].T @ error, "out_0": error.sum(keepdims=True),
        }

    def fit(self, passages: Passages, labels: np.ndarray) -> AttentionModel:
        """Learns from document labels (0 or 1) by Adam. Good documents weigh ``GOOD_WEIGHT`` times as
        much as bad ones in total, since losing one is the worse mistake."""
        if not len(labels):
            return self
        self.mean, self.scale = passages.features.mean(axis=0), passages.features.std(axis=0) + 0.05
        good = labels == 1
        importance = np.where(good, GOOD_WEIGHT / max(1, good.sum()), 1 / max(1, (~good).sum())) / (1 + GOOD_WEIGHT)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, EPOCHS + 1):
            for k, g in self._gradients(passages, labels, importance).items():
                g = g + 1e-4 * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                self.weights[k] = self.weights[k] - RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> AttentionModel:
    """Fits a model on documents with a label in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Only ``max_docs`` labelled documents are used, chosen by a hash of their ids, half of them of
    each label if there are enough; the driver gets some numbers for each of their passages. Null ids and labels are skipped, and of repeated
    ids the smallest label counts. Without any labelled document the model scores everything alike.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs // 2)
        chosen = part if chosen is None else chosen.unionByName(part)

    @arrow_udf("struct<features array<float>, count int>")
    def passages(texts: pa.Array) -> pa.Array:
        rows = []
        for i in range(len(texts)):
            features = describe(find_words(texts.slice(i, 1))).features
            rows.append({"features": features.reshape(-1), "count": len(features)})
        return pa.array(rows, pa.struct([("features", pa.list_(pa.float32())), ("count", pa.int32())]))

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sample.select("doc_id", "label", passages("text").alias("p")).select("doc_id", "label", "p.features", "p.count").toArrow().sort_by("doc_id")
    if not len(rows):
        return AttentionModel()
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return AttentionModel().fit(Passages(features, rows["count"].to_numpy()), rows["label"].to_numpy())


def quality_score(text: str | Column, model: AttentionModel) -> Column:
    """The score of a text column, from 0 to 1; higher is better. A null text counts as empty."""

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        parts = [model.score(describe(find_words(texts.slice(a, b - a)))) for a, b in slices(texts, SLICE_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return scores(text)
