"""A quality classifier: logistic regression over hashed word n-grams.

The weights are learnt with follow-the-regularised-leader updates, which keep
most of them at zero. A text is scored as the dot product of the weights with
its sparse n-gram shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.hashing import _SPACE, Words, slices, spans, text_bytes, windows

BUCKETS = 1 << 18
#: Shares of n-grams are small, so they are scaled to let a few decisive ones outweigh the bias.
SCALE = 20.0
REPEATED = np.uint64(1)

#: 0 for white space, 1 for letters and digits (and all of non-ASCII), 2 for punctuation and symbols.
_KIND = np.where(_SPACE, 0, 2).astype(np.uint8)
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def features(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed unigrams and bigrams of each text, as text numbers and buckets.

    Words and runs of symbols both count as words. A word that repeats the one
    before it is replaced by a sign for that, so that stuttering looks alike
    whatever the word.
    """
    data, offsets = text_bytes(texts)
    kind = _KIND[data]
    change = np.append(True, kind[1:] != kind[:-1])[: len(kind)]
    change[offsets[offsets < len(data)]] = True
    begins = np.flatnonzero(change)
    ends = np.append(begins[1:], len(data))[: len(begins)]
    real = kind[begins] > 0
    begins, ends = begins[real], ends[real]
    words = Words(data, begins, ends, np.searchsorted(begins, offsets))
    hashes = words.hashes()
    of = np.repeat(np.arange(len(texts)), words.counts)
    hashes[1:][(hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])] = REPEATED
    pairs = words.left() >= 2
    grams = np.concatenate([hashes, windows(hashes, 2)[pairs]])
    return np.concatenate([of, of[pairs]]), (grams % np.uint64(buckets)).astype(np.int64)


class FtrlModel:
    """Follow-the-regularised-leader with per-coordinate rates, L1 and L2 penalties."""

    def __init__(self, buckets: int = BUCKETS, rate: float = 0.2, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.z, self.n = np.zeros(buckets + 1), np.zeros(buckets + 1)
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2

    def weights(self, i: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[i], self.n[i]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.smooth + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, i: np.ndarray, x: np.ndarray, label: int, importance: float) -> None:
        w = self.weights(i)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x * importance
        self.z[i] += g - (np.sqrt(self.n[i] + g * g) - np.sqrt(self.n[i])) / self.rate * w
        self.n[i] += g * g


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, passes: int = 4) -> np.ndarray:
    """Learn from the ``text`` of ``docs`` and the ``label`` (0 or 1) of ``labels`` and return the weights, the bias last.

    At most ``max_rows`` labels are used, those with the lowest hashes of their
    ``doc_id``; this bounds the one task that learns. Rows with a null text,
    label or ``doc_id`` are left out. Both labels get the same total weight.
    Without any labelled text the weights are zero, and all texts score 0.5.
    """
    order = [F.xxhash64("doc_id"), "label"]
    sample = (
        labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
        .orderBy(*order).limit(max_rows)
    )
    chosen = (
        docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .orderBy(*order, F.xxhash64("text")).limit(max_rows)
    )
    fitted = chosen.coalesce(1).mapInArrow(lambda batches: _train(batches, passes), "weights binary").first()
    return np.frombuffer(fitted["weights"], dtype=np.float32) if fitted else np.zeros(BUCKETS + 1, dtype=np.float32)


def _train(batches: Iterator[pa.RecordBatch], passes: int) -> Iterator[pa.RecordBatch]:
    rows, model = [], FtrlModel()
    for part in (s for b in batches for s in slices(b, "text")):
        of, grams = features(part.column("text"))
        order = np.argsort(of, kind="stable")
        cuts = np.searchsorted(of[order], np.arange(1, len(part)))
        for label, own in zip(part.column("label").to_pylist(), np.split(grams[order], cuts), strict=True):
            i, n = np.unique(own, return_counts=True)
            rows.append((np.append(i, BUCKETS), np.append(SCALE * n / max(1, n.sum()), 1.0).astype(np.float32), label))
    share = np.bincount([label for *_, label in rows], minlength=2) / max(1, len(rows))
    for _ in range(passes):
        for i, x, label in rows:
            model.learn(i, x, label, 0.5 / share[label])
    yield pa.RecordBatch.from_pydict({"weights": [model.weights(slice(None)).astype(np.float32).tobytes()]})


def quality_score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """The chance, from 0 to 1, that a text is of label 1; a null or empty text has the score of the bias alone."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [_dot(s.column(0), model.value) for s in slices(pa.record_batch([texts], ["text"]), "text")]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(F.col(text))


def _dot(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    of, grams = features(texts)
    total = np.bincount(of, weights[grams], len(texts)) / np.maximum(1, np.bincount(of, minlength=len(texts)))
    return 1 / (1 + np.exp(-np.clip(SCALE * total + weights[-1], -30, 30)))
