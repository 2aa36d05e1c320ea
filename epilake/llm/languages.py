"""Identify the language of a text by its nearest centroid.

A text becomes a vector of hashed letter trigrams with TF-IDF weights and unit
length. Each language has several centroids, found by spherical k-means, since
its texts differ in kind. The language of the centroid with the highest cosine
wins; a text too far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.hashing import slices, text_bytes
from epilake.session import cut_lineage

SIZE = 1 << 12
UNKNOWN = "und"
#: Bytes and texts counted at a time; each text takes a dense row of trigrams.
PART = (1 << 20, 250)

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class LanguageModel:
    """Weights of the trigrams, unit centroids, each one's language, and the lowest cosine accepted for it."""

    weights: np.ndarray
    centroids: np.ndarray
    names: list[str]
    accepted: np.ndarray


def trigram_counts(texts: pa.Array, size: int = SIZE) -> np.ndarray:
    """Damped counts of hashed three-byte runs in the lower-cased letters of each text."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = np.where(_LETTER[data], data, 0x20).astype(np.uint32)
    of = np.repeat(np.arange(len(texts)), np.diff(offsets))[2:]
    grams = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    own = (grams != 0x202020) & (of == np.repeat(np.arange(len(texts)), np.diff(offsets))[:-2])
    slot = (grams[own] * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64) % size
    return np.sqrt(np.bincount(of[own] * size + slot, minlength=len(texts) * size).reshape(-1, size)).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def train_language_model(labelled: DataFrame, rows: int = 400, clusters: int = 3, margin: float = 0.25) -> LanguageModel:
    """Learn from ``text`` and ``lang``.

    The weights come from all texts. At most ``rows`` texts of each language are
    clustered, those with the lowest hashes, which bounds the group of one task. Rows with a null in
    either column are left out. A text is accepted down to ``margin`` times the
    cosine that all but the farthest hundredth of its language's texts reach.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("doc_id", "text").alias("hash"))
    # Only the largest languages need thinning out; no other has a thousandth of the texts.
    sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("size")).orderBy(F.desc("size"), "lang").limit(1000))
    # About twice the rows needed of each language are left to rank, however large the language.
    likely = F.pmod("hash", F.lit(1 << 30)) < F.lit(max(2 * rows, 100) * (1 << 30)) / F.coalesce("size", F.lit(1))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = cut_lineage(known.join(sizes, "lang", "left").where(likely).withColumn("n", rank).where(F.col("n") <= rows).select("lang", "text"))
    seen = np.zeros(SIZE + 1, dtype=np.int64)
    for r in known.select("text").mapInArrow(_presence, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        seen[r["slot"]] = r["n"]
    present, total = seen[:SIZE], seen[SIZE]
    weights = (np.log((1 + total) / (1 + present)) + 0.1).astype(np.float32)
    found = (
        chosen.groupBy("lang")
        .applyInArrow(lambda t: _cluster(t, weights, clusters), "lang string, centroid binary, accepted double")
        .orderBy("lang", "centroid").collect()
    )
    centroids = np.array([np.frombuffer(r["centroid"], dtype=np.float32) for r in found]).reshape(-1, SIZE)
    return LanguageModel(weights, centroids, [r["lang"] for r in found], margin * np.array([r["accepted"] for r in found]))


def _counts_of(table: pa.Table) -> np.ndarray:
    parts = [trigram_counts(s.column("text")) for b in table.to_batches() for s in slices(b, "text", *PART)]
    return np.concatenate(parts)


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each trigram slot occurs; the slot after the last one counts the texts."""
    seen = np.zeros(SIZE + 1, dtype=np.int64)
    for part in (s for b in batches for s in slices(b, "text", *PART)):
        seen[:SIZE] += np.count_nonzero(trigram_counts(part.column("text")), axis=0)
        seen[SIZE] += len(part)
    yield pa.RecordBatch.from_pydict({"slot": np.arange(SIZE + 1, dtype=np.int32), "n": seen})


def _cluster(table: pa.Table, weights: np.ndarray, clusters: int) -> pa.Table:
    """Spherical k-means, started from texts at like distances from their mean."""
    vectors = _unit(_counts_of(table) * weights)
    order = np.argsort(vectors @ vectors.mean(axis=0), kind="stable")
    centres = np.array([vectors[part].mean(axis=0) for part in np.array_split(order, min(clusters, len(order)))])
    for _ in range(10):
        nearest = np.argmax(vectors @ _unit(centres).T, axis=1)
        centres = np.array([vectors[nearest == k].mean(axis=0) for k in np.unique(nearest)])
    centres = _unit(centres)
    accepted = float(np.quantile((vectors @ centres.T).max(axis=1), 0.01))
    return pa.table({
        "lang": pa.array([table.column("lang")[0].as_py()] * len(centres), pa.string()),
        "centroid": [c.astype(np.float32).tobytes() for c in centres], "accepted": [accepted] * len(centres),
    })


def language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct of the predicted ``lang``, its cosine as ``score`` and whether the text was ``rejected``.

    A null text or one without a letter has the language ``und``, the score 0
    and is rejected. Any other text has a learnt language, also when rejected.
    When no language was learnt, it has ``und`` and the score 0, and is not rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        parts = [_nearest(s.column(0), shared.value) for s in slices(pa.record_batch([texts], ["text"]), "text", *PART)]
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[], [], []]
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "score", "rejected"]
        )

    return nearest(F.col(text))


def _nearest(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not len(model.names):
        return np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts)), ~letters
    near = _unit(trigram_counts(texts) * model.weights) @ model.centroids.T
    best = np.argmax(near, axis=1)
    score = np.clip(near[np.arange(len(texts)), best], 0, 1).astype(np.float64)
    names = np.where(letters, np.array(model.names, dtype=object)[best], UNKNOWN)
    return names, np.where(letters, score, 0.0), ~letters | (score < model.accepted[best])
