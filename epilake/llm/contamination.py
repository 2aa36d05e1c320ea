"""Find benchmark passages in a corpus, with DataFrame functions only.

A benchmark item is cut into windows of consecutive words, and each window into
all of its shingles. The documents are cut into shingles that stand side by
side. Wherever a window stands in a document, one of its shingles falls on such
a place. Which one depends only on where the window starts; for each of these
few cases, the rarest shingle possible is enough to find all candidates. The
window must then have room at its start, and its words are compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.session import cut_lineage

WINDOW = 10
KEY, FOUND, MET = "__text_key", "__candidates", "__met"


def _lowered(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column | str) -> Column:
    """Runs of letters and digits, where all characters outside ASCII count as letters; none for a null text."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def mark_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add what each document shares with the benchmark ``items`` (``item_id``, ``text``).

    A document word is hit when it lies in an occurrence of ``window``
    consecutive words of an item; an item with fewer words counts as a whole.
    A-Z and a-z are alike. Adds ``n_words``, ``n_hit``, ``item_ids`` (the items
    with an occurrence, sorted as strings), ``contaminated`` and ``hit_words``
    (their places, from 0), which replace columns of these names. Texts without
    words, null ones among them, are never hit and hit nothing. Items with a null
    ``item_id`` hit words without being listed. Repeated rows of either table
    change no count.
    """
    added = ["n_words", "n_hit", "item_ids", "contaminated", "hit_words"]
    keyed = docs.drop(*added).withColumn(KEY, F.xxhash64("doc_id", "text"))
    candidates = cut_lineage(_candidates(keyed, cut_lineage(_windows(items, window))))
    text = F.when(F.col(FOUND).isNotNull(), F.col("text"))
    # An array of one binds the words to a name, so that they are split once and not for each candidate.
    met = F.transform(F.array(words_of(text)), lambda words: F.filter(FOUND, lambda c: _stands(words, c)))[0]
    places = F.transform(MET, lambda c: F.sequence(c["start"], c["start"] + c["length"] - 1))
    listed = F.flatten(F.transform(MET, lambda c: c["item_ids"])).cast("array<string>")
    return (
        keyed.withColumn("n_words", F.size(words_of("text")).cast("long"))
        .join(candidates, KEY, "left").withColumn(MET, F.coalesce(met, F.array_repeat(F.col(FOUND)[0], 0)))
        .withColumn("hit_words", F.coalesce(F.array_distinct(F.flatten(places)), F.array().cast("array<int>")))
        .withColumn("n_hit", F.size("hit_words").cast("long"))
        .withColumn("item_ids", F.coalesce(F.array_sort(F.array_distinct(listed)), F.array().cast("array<string>")))
        .withColumn("contaminated", F.col("n_hit") > 0)
        .select(*[c for c in docs.columns if c not in added], *added)
    )


def _stands(words: Column, c: Column) -> Column:
    return _lowered(F.array_join(F.slice(words, c["start"] + 1, c["length"]), " ")) == c["words"]


def _shingles(words: str, size: Column | str, step: Column | int = 1) -> Column:
    """Runs of ``size`` words from every ``step``-th word on, joined by spaces."""
    size, step = (F.col(size) if isinstance(size, str) else size), (F.lit(step) if isinstance(step, int) else step)
    starts = F.sequence(F.lit(1), F.size(words) - size + 1, step)
    return F.when(F.size(words) >= size, F.transform(starts, lambda i: F.array_join(F.slice(words, i, size), " ")))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """The distinct windows of all items: words, length, shingle size, the items that hold them, and shingles."""
    worded = items.select("item_id", words_of(_lowered("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    cut = worded.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("list"))
    # Shingles of a third of the window leave two or three to choose from for most starts.
    size = F.floor((F.size("list") + 2) / 3).cast("int")
    return (
        cut.groupBy("list").agg(F.collect_set("item_id").alias("item_ids"))
        .select(F.array_join("list", " ").alias("words"), F.size("list").alias("length"), size.alias("size"), "item_ids", "list")
        .withColumn("shingles", _shingles("list", "size")).drop("list")
    )


def _candidates(keyed: DataFrame, windows: DataFrame) -> DataFrame:
    """For each document the windows that may stand in it, and where."""
    offered = windows.select("words", "length", "size", "item_ids", F.posexplode("shingles").alias("offset", "shingle"))
    known = cut_lineage(offered.select("size", "shingle").distinct())
    sizes = [r["size"] for r in known.select("size").distinct().orderBy("size").collect()]  # at most a third of a window
    worded = keyed.select(KEY, words_of(_lowered("text")).alias("list"))
    found = None
    for n in sizes or [1]:
        blocks = worded.select(KEY, F.size("list").alias("n"), F.posexplode(_shingles("list", F.lit(n), n)).alias("block", "shingle"))
        part = blocks.join(known.where(F.col("size") == n), "shingle").select(KEY, "n", (F.col("block") * n).alias("place"), "shingle", "size")
        found = part if found is None else found.unionByName(part)
    found = cut_lineage(found)
    ranked = offered.join(found.groupBy("size", "shingle").agg(F.count("*").alias("seen")), ["size", "shingle"], "left")
    # Where a window starts decides which offsets, alike modulo the size, fall on a document's shingles.
    rarest = ranked.groupBy("words", "length", "size", "item_ids", (F.col("offset") % F.col("size")).alias("case")).agg(
        F.min_by(F.struct("offset", "shingle"), F.struct(F.coalesce("seen", F.lit(0)), "offset")).alias("first")
    ).select("words", "length", "size", "item_ids", "first.*")
    start = (F.col("place") - F.col("offset")).alias("start")
    return (
        found.join(rarest, ["size", "shingle"]).where((start >= 0) & (start + F.col("length") <= F.col("n")))
        .groupBy(KEY).agg(F.collect_set(F.struct(start, "length", "words", "item_ids")).alias(FOUND))
    )
