"""Remove passages that stand more than once in a corpus.

A passage is a window of consecutive words. The text of every document is cut
into non-overlapping blocks of about half a window, so that each window holds
one whole block. The blocks are the index; the rolling windows of all documents
probe it. Where a block of a document also stands elsewhere, the windows around
it are compared with each other, and windows found at two places are joined to
maximal repeats.

Fingerprints travel packed and dealt out by their value, and no pairs of copies
are formed. All copies of a passage meet in one part: about 16 bytes for each
copy and half window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.llm.hashing import Words, pack, slices, split_words, unpack, windows

WINDOW = 35
KEY, BLOCKS, UNIQUE = "__text_key", "__shared_blocks", "__unique_windows"
PROBES = "bucket int, probes binary, blocks binary, keys binary, positions binary"
CANDIDATES = "bucket int, windows binary, keys binary, positions binary"
PLACES = f"{KEY} long, position int"


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words found at two or more places.

    All copies go, the first included, whether they stand in one document or in
    several. ``docs`` needs ``doc_id`` and ``text``; its other columns are kept.
    ``text`` loses the repeated words; what is left keeps its own spacing, with
    a line break at each cut.
    ``n_words`` (words before) and ``n_removed`` are added and replace columns
    of these names. A null text stays null and has no words. Rows that repeat a
    document are copies of it. An empty table gives an empty result.

    Each of ``spark.sql.shuffle.partitions`` parts of the fingerprints is held
    in memory once, so set it in proportion to the corpus.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.drop("n_words", "n_removed").withColumn(KEY, F.xxhash64("doc_id", "text"))
    texts = keyed.select(KEY, "text")
    shared = _by_text(
        texts.mapInArrow(lambda batches: _probes(batches, window, buckets), PROBES)
        .groupBy("bucket").applyInArrow(_shared_blocks, PLACES),
        BLOCKS,
    )
    unique = _by_text(
        keyed.join(shared, KEY)  # with all columns, as below, so that the texts are shuffled once
        .mapInArrow(lambda batches: _candidates(batches, window, buckets), CANDIDATES)
        .groupBy("bucket").applyInArrow(_unique_windows, PLACES),
        UNIQUE,
    )
    out = T.StructType([*keyed.drop(KEY).schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return keyed.join(shared, KEY, "left").join(unique, KEY, "left").mapInArrow(lambda batches: _cut(batches, window), out)


def _by_text(places: DataFrame, name: str) -> DataFrame:
    return places.groupBy(KEY).agg(F.collect_list("position").alias(name))


def _block(window: int) -> int:
    """The longest block of which every window holds a whole one."""
    return (window + 1) // 2


def _probes(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of all rolling windows of a block's length, and those of the blocks with their places."""
    block = _block(window)
    for part in (s for b in batches for s in slices(b, "text")):
        words = split_words(part.column("text"))
        position = words.position()
        full = (words.left() >= block) & np.repeat(words.counts >= window, words.counts)
        prints = windows(words.hashes(), block)
        prints = ((prints >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (prints & np.uint64(0xFFFFFFFF))
        keys = np.repeat(part.column(KEY).to_numpy(), words.counts)
        anchors = np.flatnonzero(full & (position % block == 0))
        anchors = anchors[np.argsort(prints[anchors] >> np.uint64(32), kind="stable")]
        probes = np.sort(prints[full])
        edges = np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)
        to, at = np.searchsorted(probes, edges), np.searchsorted(prints[anchors] >> np.uint64(32), np.arange(buckets + 1))
        rows = [
            (i, pack(probes[to[i] : to[i + 1]]), prints[own].tobytes(), pack(keys[own]), pack(position[own]))
            for i in np.flatnonzero(np.diff(to))
            for own in [anchors[at[i] : at[i + 1]]]
        ]
        yield _rows(rows, ["bucket", "probes", "blocks", "keys", "positions"])


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.binary()] * (len(names) - 1)]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _joined(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([unpack(x) for x in table.column(column).to_pylist()])


def _places(keys: np.ndarray, positions: np.ndarray) -> pa.Table:
    return pa.table({KEY: pa.array(keys, pa.int64()), "position": pa.array(positions.astype(np.int32))})


def _shared_blocks(table: pa.Table) -> pa.Table:
    """Places of the blocks whose words also start anywhere else."""
    probes = np.sort(_joined(table, "probes").view(np.uint64))
    blocks = np.frombuffer(b"".join(table.column("blocks").to_pylist()), dtype=np.uint64)
    again = np.searchsorted(probes, blocks, side="right") - np.searchsorted(probes, blocks) > 1
    return _places(_joined(table, "keys")[again], _joined(table, "positions")[again])


def _marked(words: Words, lists: pa.Array, before: int, after: int) -> np.ndarray:
    """Marks the words from ``before`` ahead of each listed place to ``after`` behind it, within its text."""
    places = lists.flatten().to_numpy() if len(lists) else np.zeros(0, dtype=np.int64)
    sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    first, end = np.repeat(words.first[:-1], sizes), np.repeat(words.first[1:], sizes)
    edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(edges, np.maximum(first, first + places - before), 1)
    np.add.at(edges, np.minimum(end, first + places + after), -1)
    return np.cumsum(edges[:-1]) > 0


def _candidates(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints and places of the windows that hold a shared block."""
    for part in (s for b in batches for s in slices(b, "text")):
        words = split_words(part.column("text"))
        near = np.flatnonzero(_marked(words, part.column(BLOCKS), _block(window) - 1, 1) & (words.left() >= window))
        prints, bucket = windows(words.hashes(), window)[near], windows(words.hashes(1), window)[near] % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        prints, near, at = prints[order], near[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
        keys, position = np.repeat(part.column(KEY).to_numpy(), words.counts)[near], words.position()[near]
        rows = [
            (i, prints[own].tobytes(), pack(keys[own]), pack(position[own]))
            for i in np.flatnonzero(np.diff(at))
            for own in [slice(at[i], at[i + 1])]
        ]
        yield _rows(rows, ["bucket", "windows", "keys", "positions"])


def _unique_windows(table: pa.Table) -> pa.Table:
    """Places of the windows that stand nowhere else; in repeated text these are the fewer."""
    prints = np.frombuffer(b"".join(table.column("windows").to_pylist()), dtype=np.uint64)
    order = np.argsort(prints)
    ranked = prints[order]
    same = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]])
    alone = order[~(same[1:] | same[:-1])]
    return _places(_joined(table, "keys")[alone], _joined(table, "positions")[alone])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Remove the words of all repeated windows from each text."""
    for part in (s for b in batches for s in slices(b, "text")):
        texts = part.column("text")
        words = split_words(texts)
        starts = _marked(words, part.column(BLOCKS), _block(window) - 1, 1) & (words.left() >= window)
        starts &= ~_marked(words, part.column(UNIQUE), 0, 1)
        edges = np.zeros(len(starts) + 1 + window, dtype=np.int64)
        edges[: len(starts)] += starts
        edges[window : window + len(starts)] -= starts
        gone = np.cumsum(edges)[: len(starts)] > 0
        removed = np.add.reduceat(np.append(gone, False), words.first[:-1]) * (words.counts > 0) if len(part) else []
        kept = [
            _without(words, gone, i) if removed[i] else None for i in range(len(part))
        ]
        new = pa.array([k if r else t for k, r, t in zip(kept, removed, texts.to_pylist(), strict=True)], texts.type)
        columns = {n: part.column(n) for n in part.schema.names if n not in (KEY, BLOCKS, UNIQUE)} | {
            "text": new, "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _without(words: Words, gone: np.ndarray, i: int) -> str:
    """The runs of kept words with their own spacing, one run a line."""
    own = slice(words.first[i], words.first[i + 1])
    starts, ends, keep = words.starts[own], words.ends[own], ~gone[own]
    turns = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
    runs = [words.data[starts[a] : ends[b - 1]].tobytes() for a, b in turns.reshape(-1, 2)]
    return b"\n".join(runs).decode("utf-8")
