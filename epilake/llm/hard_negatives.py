"""Mine hard negatives for contrastive training from labelled vectors.

A hard negative of a pair (anchor, positive) has another label and is still
close to the anchor: its score, the inner product, reaches a given share of the
positive's. Rows are scored against the anchors in blocks, and from each block
only pairs that can still be among the best go on. Their scores are packed into
keys of anchor, descending score and id, which the shuffle sorts. So one pass
over the keys of an anchor meets each positive before its negatives, and holds
no more than the positives' windows.
"""

from __future__ import annotations

import pickle
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.session import cut_lineage

#: About so many anchors are scored together with a block of rows.
CHUNK = 1 << 14
#: So many scores of one label are held at a time.
SLAB = 1 << 20
#: So many anchors are compared at a time with, at first, as many rows.
PART = 256
KEY = ">QQ?Q"  # anchor, score from high to low, whether it is a negative, id
PACKED = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "?"), ("id", ">u8")])
TOP = 1 << 63
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best ``negatives`` rows in the positive's window.

    Both tables have ``id``, ``label`` (whole numbers) and ``vector``; other
    columns are ignored. Components are multiplied by ``scale`` and rounded
    down, so that scores are whole numbers. An anchor's positives are the
    ``positives`` rows of its label that score highest. Negatives have another
    label and ``low`` to ``high`` percent of the positive's score, so a positive
    with a score under 0 has none. Ties go to the smaller id.

    Rows with a null id, label or vector, or with a null or infinite component
    or one that isn't a number, take no part. A shorter vector counts as filled up with zeros. A row that
    is repeated counts each time, but never as a partner of its own id; of
    several anchors with one id, the least label and vector hold. Scores beyond
    63 bits count as the nearest whole number of 62 bits. Empty tables give an
    empty result.
    """
    if not 0 < low <= high <= 100:
        raise ValueError("a window lies between 0 and 100 percent of the positive's score")
    blocks = _usable(rows).mapInArrow(lambda batches: (_packed(b, scale) for b in batches if len(b)), "block binary")
    least = F.min(F.struct("label", "vector")).alias("least")
    own = cut_lineage(_usable(anchors).groupBy("id").agg(least).select("id", "least.label", "least.vector"))

    found = _cells(blocks, own, scale).mapInArrow(lambda b: _nearest(b, positives), "anchor long, id long, score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    best = cut_lineage(found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives))
    scores = best.groupBy("anchor").agg(F.collect_list("score").alias("scores"))
    opened = own.join(scores, F.col("id") == F.col("anchor")).drop("anchor")

    near = _cells(blocks, opened, scale).mapInArrow(lambda b: _in_windows(b, negatives, low, high), "key binary")
    keys = best.select("anchor", "score", "id").mapInArrow(_positive_keys, "key binary").union(near)
    ranked = keys.rdd.map(lambda row: (bytes(row[0]), None)).repartitionAndSortWithinPartitions(
        partitionFunc=lambda key: zlib.crc32(key[:8])
    )
    mined = ranked.mapPartitions(lambda pairs: _mined((struct.unpack(KEY, key) for key, _ in pairs), negatives, low, high))
    return rows.sparkSession.createDataFrame(mined, MINED, verifySchema=False)


def _usable(rows: DataFrame) -> DataFrame:
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return rows.where("id is not null and label is not null").where(finite).select(
        F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")
    )


def _packed(batch: pa.RecordBatch, scale: int) -> pa.RecordBatch:
    """Rows as one value: ids in ascending order, labels, whole-number vectors and, for anchors, their positives' scores."""
    sizes = batch.column("vector").value_lengths().to_numpy()
    vectors = np.zeros((len(sizes), sizes.max(initial=0)))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = batch.column("vector").flatten().to_numpy()
    vectors = np.floor(vectors * scale)
    if np.abs(vectors).max(initial=0) < 1 << 24:
        vectors = vectors.astype(np.float32)
    ids = batch.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    scores = [batch.column("scores")[i].as_py() for i in order] if "scores" in batch.schema.names else []
    parts = (ids[order], batch.column("label").to_numpy()[order], vectors[order], scores)
    return pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(parts, protocol=5)], pa.binary())})


def _cells(blocks: DataFrame, anchors: DataFrame, scale: int) -> DataFrame:
    """Each block of rows beside each chunk of anchors; the chunks are copied so that their blocks go to many tasks.

    A cell is little data and much arithmetic. So the number of partitions is fixed, else Spark would merge them by size.
    """
    chunks = anchors.count() // CHUNK + 1
    copies = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = anchors.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks))).groupBy("chunk").applyInArrow(
        lambda key, table: pa.Table.from_batches([_packed(table.combine_chunks().to_batches()[0], scale)]).rename_columns(["anchors"])
        .append_column("chunk", pa.array([key[0].as_py()], pa.int64())), "anchors binary, chunk long",
    )
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    cell = ["chunk", "copy"]
    dealt = blocks.withColumn("copy", F.pmod(F.xxhash64("block"), F.lit(copies))).withColumn("chunk", numbers(chunks))
    copied = chunked.withColumn("copy", numbers(copies))
    return dealt.repartition(copies, *cell).join(copied.repartition(copies, *cell), cell).select("chunk", "block", "anchors")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The chunk's number, the block of rows and the chunk of anchors of each cell."""
    for batch in batches:
        for chunk, block, anchors in zip(*(batch.column(c) for c in ("chunk", "block", "anchors")), strict=True):
            yield chunk.as_py(), pickle.loads(block.as_py()), pickle.loads(anchors.as_py())


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, in the fastest arithmetic that has room for them."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    bound = np.linalg.norm(a.astype(np.float64), axis=1).max(initial=0) * np.linalg.norm(b.astype(np.float64), axis=1).max(initial=0)
    for kind, room in ((np.float32, 1 << 23), (np.float64, 1 << 52)):
        if bound < room:
            return a.astype(kind, copy=False) @ b.astype(kind, copy=False).T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -(1 << 62), 1 << 62).astype(np.int64)


def _first(rows: np.ndarray, n: int) -> np.ndarray:
    """Which entries are among the first ``n`` of their row; the rows are in ascending order."""
    return np.arange(len(rows)) - np.searchsorted(rows, rows) < n


def _nearest(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The rows of a block that can be among an anchor's positives. Only rows of one label are compared."""
    for _, (ids, labels, vectors, _), (own, own_labels, own_vectors, _) in _unpacked(batches):
        for label in np.intersect1d(labels, own_labels):
            here, anchors = np.flatnonzero(labels == label), np.flatnonzero(own_labels == label)
            step = max(1, SLAB // len(here))
            for part in (anchors[i : i + step] for i in range(0, len(anchors), step)):
                scores = inner_products(own_vectors[part], vectors[here])
                valid = own[part][:, None] != ids[here]
                shown = np.where(valid, scores, scores.dtype.type(-TOP))
                if len(here) > n:
                    valid &= shown >= np.partition(shown, -n, axis=1)[:, -n][:, None]
                row, column = np.nonzero(valid)
                order = np.lexsort((column, -scores[row, column], row))
                order = order[_first(row[order], n)]
                row, column = row[order], column[order]
                yield pa.RecordBatch.from_pydict(
                    {"anchor": own[part][row], "id": ids[here][column], "score": scores[row, column].astype(np.int64)}
                )


class _Windows:
    """The best negatives so far in the windows of a few anchors' positives."""

    def __init__(self, positives: list[list[int]], n: int, low: int, high: int):
        width = max(map(len, positives), default=0)
        opened = np.array([[*p, *[-1] * (width - len(p))] for p in positives], dtype=object).reshape(len(positives), width)
        self.n, self.most = n, (opened * high // 100).astype(np.int64)
        least = (-(-opened * low // 100)).astype(np.int64)
        self.least = np.where(least > self.most, TOP - 1, least)  # empty windows, as those of positives under 0
        # The score and id that a row has to beat once a window is full.
        self.last, self.last_id = self.least.copy(), np.full(self.least.shape, TOP - 1)
        self.row, self.id, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, own: np.ndarray, own_labels: np.ndarray, own_vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        """Compare the anchors with a block, in parts that grow: the first ones are small and leave little to look at in the others."""
        at, width = 0, 16 * PART if len(self.id) else PART
        while at < len(ids) and self.least.size:
            part = slice(at, at + width)
            scores = inner_products(own_vectors, vectors[part])
            # Ids ascend, so from here on a row with the last one's score has the greater id, unless that came from another block.
            floor = (self.last + (self.last_id <= ids[at])).min(axis=1).astype(scores.dtype)[:, None]
            near = (scores >= floor) & (scores <= self.most.max(axis=1).astype(scores.dtype)[:, None])
            row, column = np.divmod(np.flatnonzero(near), scores.shape[1])
            found = scores[row, column].astype(np.int64)
            other = (own_labels[row] != labels[part][column]) & (own[row] != ids[part][column])
            if other.any():
                self._keep(row[other], ids[part][column[other]], found[other])
            at, width = at + width, min(2 * width, 16 * PART)

    def _keep(self, row: np.ndarray, other: np.ndarray, score: np.ndarray) -> None:
        row, other, score = (np.concatenate(x) for x in ((self.row, row), (self.id, other), (self.score, score)))
        order = np.lexsort((other, -score, row))
        row, other, score = row[order], other[order], score[order]
        kept = np.zeros(len(row), dtype=bool)
        for i in range(self.least.shape[1]):
            inside = np.flatnonzero((score >= self.least[row, i]) & (score <= self.most[row, i]))
            best = inside[_first(row[inside], self.n)]
            kept[best] = True
            full = best[~_first(row[best], self.n - 1)]
            self.last[row[full], i], self.last_id[row[full], i] = score[full], other[full]
        self.row, self.id, self.score = row[kept], other[kept], score[kept]


def _in_windows(batches: Iterator[pa.RecordBatch], n: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Keys of the rows of a task's blocks that can be among the negatives of one of an anchor's positives."""
    at, windows = None, []
    for chunk, (ids, labels, vectors, _), (own, own_labels, own_vectors, opened) in _unpacked(batches):
        parts = [slice(i, i + PART) for i in range(0, len(own), PART)]
        if chunk != at:
            yield from (_keys(anchors[w.row], w.score, w.id, True) for anchors, w in windows)
            at, windows = chunk, [(own[p], _Windows(opened[p], n, low, high)) for p in parts]
        for p, (_, w) in zip(parts, windows, strict=True):
            w.add(own[p], own_labels[p], own_vectors[p], ids, labels, vectors)
    yield from (_keys(anchors[w.row], w.score, w.id, True) for anchors, w in windows)


def _positive_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield _keys(*(b.column(c).to_numpy() for c in ("anchor", "score", "id")), False)


def _keys(anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, negative: bool) -> pa.RecordBatch:
    """Keys that sort as bytes: by anchor, then from the highest score down, positives first, then by id."""
    out = np.empty(len(ids), dtype=PACKED)
    out["anchor"], out["id"] = (x.astype(np.uint64) + np.uint64(TOP) for x in (anchors, ids))
    out["score"], out["negative"] = np.uint64(TOP) - scores.astype(np.uint64), negative
    raw, size = out.tobytes(), PACKED.itemsize
    return pa.RecordBatch.from_pydict({"key": pa.array([raw[i : i + size] for i in range(0, len(raw), size)], pa.binary())})


def _mined(keys: Iterator[tuple], negatives: int, low: int, high: int) -> Iterator[tuple]:
    """Open a window at each positive of an anchor and give out the negatives that fall into it."""
    at, windows = None, []
    for anchor, score, negative, other in keys:
        if anchor != at:
            at, windows = anchor, []
        score = TOP - score
        if not negative:
            windows.append([other - TOP, score, 0])
            continue
        for window in windows:
            positive_id, positive, given = window
            if given < negatives and low * positive <= 100 * score <= high * positive:
                window[2] += 1
                yield anchor - TOP, positive_id, given + 1, other - TOP, positive, score
