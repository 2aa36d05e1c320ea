"""Quality rules for documents, among them how often their lines stand elsewhere on the same host.

Menus, notices and footers repeat across the pages of a host. Each line is
normalised and hashed, the distinct texts that hold it are counted per host,
and lines that too large a share of them have are removed. A document that loses most of its words
this way is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.llm.hashing import _SPACE, slices, spans, split_words, text_bytes, windows

KEY = "__text_key"
NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    max_share: float = 0.1,
    least_documents: int = 5,
    min_share_left: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Measure each document, drop lines that many texts of its host share, and judge what is left.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in windows of three that stand twice or more),
    ``n_line_words`` (words of removed lines), ``base_failed`` (under
    ``min_words`` words, or over ``max_repeat_percent`` % of them repeated) and
    ``kept``. A line goes when more than ``max_share`` of the host's distinct texts
    hold it, and more than ``least_documents``; copies of a text count once. So a
    document fares alike when its host grows with pages of the same kind. A document is kept unless it
    failed a base rule or has under ``min_share_left`` of its words left.
    ``text`` loses the removed lines.

    Other columns of ``docs`` stay; those with the names above are replaced. A
    null text has no words and fails. Rows with a null host form one host. Rows
    that repeat get the same result. An empty table gives an empty result.
    """
    added = [*NAMES, "n_line_words", "base_failed", "kept"]
    keyed = docs.drop(*added).withColumn(KEY, F.xxhash64("doc_id", "text", host)).withColumn("__m", measures("text"))
    lines = docs.select(
        F.xxhash64("doc_id", "text", host).alias(KEY), F.col(host).alias("host"), F.xxhash64("text").alias("copy"),
        F.posexplode(F.split("text", "\n")).alias("place", "line"),
    ).select(KEY, "host", "copy", "place", line_hash("line").alias("line"), _words("line").alias("n")).where("n > 0")
    sizes = docs.select(F.col(host).alias("h"), F.xxhash64("text").alias("copy")).distinct().groupBy("h").agg(
        F.greatest(F.lit(least_documents), max_share * F.count("*")).alias("limit")
    )
    held = lines.select("host", "line", "copy").distinct().groupBy("host", "line").count().where(F.col("count") > least_documents)
    common = held.join(sizes, F.col("host").eqNullSafe(F.col("h"))).where("count > limit").select("h", F.col("line").alias("l"))
    shared = lines.join(common, F.col("host").eqNullSafe(F.col("h")) & (F.col("line") == F.col("l")))
    lost = (
        shared.groupBy(KEY, "place").agg(F.min("line").alias("line"), F.min("n").alias("n"))  # repeated rows count once
        .groupBy(KEY).agg(F.collect_set("line").alias("__lines"), F.sum("n").alias("__n"))
    )
    out = keyed.join(lost, KEY, "left")
    kept_lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("__lines", line_hash(x)))
    columns = {n: F.col("__m")[n] for n in NAMES} | {"n_line_words": F.coalesce("__n", F.lit(0).cast("long"))}
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("n_line_words") >= min_share_left * F.col("n_words")
    text = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(kept_lines, "\n"))
    return (
        out.withColumns(columns | {"text": text})
        .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & left)
        .drop(KEY, "__m", "__lines", "__n")
    )


def line_hash(line: Column | str) -> Column:
    """The hash of a line without case, digits and spacing, so that a counter or a date makes no difference."""
    return F.xxhash64(F.regexp_replace(F.lower(line), r"[\s\d]+", " "))


def _words(text: Column | str) -> Column:
    return F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in NAMES]))
def measures(texts: pa.Array) -> pa.Array:
    """Counts of words, symbols, repeated lines and repeated words for each text."""
    parts = [_measure(s.column(0)) for s in slices(pa.record_batch([texts], ["text"]), "text")]
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[]] * len(NAMES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], NAMES)


def _measure(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    data, offsets = text_bytes(texts)
    per_text = lambda marks: np.diff(np.append(0, np.cumsum(marks))[offsets])
    word_chars = per_text(~_SPACE[data] & ((data & 0xC0) != 0x80))
    return [words.counts, word_chars, per_text(_SYMBOL[data]), _equal_lines(texts), _repeated_words(words)]


def _equal_lines(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    lines = split_words(texts)
    lines.starts, lines.ends, lines.first = spans(data != 0x0A, offsets)
    has_word = np.append(0, np.cumsum(~_SPACE[data]))
    filled = has_word[lines.ends] > has_word[lines.starts]
    of = np.repeat(np.arange(len(texts)), lines.counts)[filled]
    return _later_copies(lines.hashes()[filled], of, len(texts))


def _later_copies(hashes: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((hashes, of))
    h, o = hashes[order], of[order]
    return np.bincount(o[1:][(h[1:] == h[:-1]) & (o[1:] == o[:-1])], minlength=n)


def _repeated_words(words) -> np.ndarray:
    full = np.flatnonzero(words.left() >= 3)
    of = np.repeat(np.arange(len(words.counts)), words.counts)
    h, o = windows(words.hashes(), 3)[full], of[full]
    order = np.lexsort((h, o))
    same = np.append(False, (h[order][1:] == h[order][:-1]) & (o[order][1:] == o[order][:-1]))
    again = full[order[same | np.append(same[1:], False)]]
    covered = np.zeros(len(of) + 2, dtype=bool)
    for i in range(3):
        covered[again + i] = True
    return np.bincount(of[covered[: len(of)]], minlength=len(words.counts))
