"""Find near-duplicate documents by consistent weighted sampling.

A document is a set of word shingles weighted by TF-IDF. Improved consistent
weighted sampling draws a fixed number of samples from it, and two documents
draw the same sample with a chance equal to their weighted Jaccard similarity.
Samples are grouped into bands; documents that agree on a whole band are
candidates, and their similarity is then computed exactly.

Copies of one text count as one document throughout. In a band, documents are
first compared with a few leaders, so a group of n near copies costs n
comparisons for each band, and not n squared. Where that leaves a band in
several classes, its documents are joined on the rarest shingles that similar
texts must share, which finds every similar pair between two classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.components import components
from epilake.llm.hashing import BASES, mix, slices, split_words, windows
from epilake.session import cut_lineage

SHINGLE = 5
BANDS, ROWS = 16, 5
#: Shingles are counted in this many cells; a cell holds the sum of those that fall into it.
CELLS = 1 << 20
#: Documents with a common shingle that one task compares with the others at a time.
HOT = 1000
#: Odd factors, three for each sample, that turn a shingle's fingerprint into random numbers of its own.
FACTORS = mix(np.arange(1, 3 * BANDS * ROWS + 1, dtype=np.uint64)).reshape(-1, 3) | np.uint64(1)


def _draw(prints: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A random number of 52 bits for each fingerprint."""
    h = prints * factor
    h ^= h >> np.uint64(32)
    h *= np.uint64(BASES[0])
    h >>= np.uint64(12)
    return h


def _exponential(draws: np.ndarray) -> np.ndarray:
    """Exponentially distributed numbers; the highest draw gives the lowest one."""
    return -np.log((draws + 0.5) * 2.0**-52)


def samples(of: np.ndarray, prints: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The lowest hash value of each text's weighted shingles, for each sample; infinite for a text without any.

    Consistent weighted sampling needs r and c from a gamma distribution and a
    uniform beta for each shingle and sample. They are made of three exponential
    numbers, in such a way that a shingle of weight 1 has the logarithm of the
    first one as its value. So only its first draw is needed, and no logarithm.
    """
    out = np.full((texts, len(FACTORS)), np.inf)
    plain, odd = np.flatnonzero(weight == 1), np.flatnonzero(weight != 1)
    plain_texts, plain_first = np.unique(of[plain], return_index=True)
    odd_texts, odd_first = np.unique(of[odd], return_index=True)
    plain_prints, odd_prints, log_weight = prints[plain], prints[odd], np.log(weight[odd].astype(np.float64))
    for i, factors in enumerate(FACTORS):
        if len(plain):
            out[plain_texts, i] = np.log(_exponential(np.maximum.reduceat(_draw(plain_prints, factors[0]), plain_first)))
        if len(odd):
            one, two, three = (_exponential(_draw(odd_prints, f)) for f in factors)
            log_one, log_c = np.log(one), np.log(one + two)
            r = log_c - log_one + three
            step = np.floor((log_weight + three) / r)
            value = np.where(step == 0, log_one, log_c + three - r * (step + 1))
            out[odd_texts, i] = np.minimum(out[odd_texts, i], np.minimum.reduceat(value, odd_first))
    return out


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every row: documents linked by near copies share a class.

    Two documents are linked when the weighted Jaccard similarity of their
    shingles of five words is at least ``similarity``; the class is named by its
    lowest ``doc_id``. A text of fewer words is one shingle. Documents without a
    word, null texts among them, are in a class of their own each. Rows that
    share a ``doc_id`` are one document. A row with a null ``doc_id`` gets the
    class of its text's copies, or null. Repeated rows are kept. An empty table gives an empty result.

    Candidates are found by sampling: a pair at 0.8 is missed by all bands with
    a chance of about 0.002, and much less often above that.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    weights = spark.sparkContext.broadcast(shingle_weights(texts))
    sampled = cut_lineage(
        texts.withColumn("copy", F.md5("text"))
        .mapInArrow(lambda b: _signatures(b, weights.value), "doc_id long, copy string, bands array<long>")
    )
    distinct = sampled.where("bands is not null").groupBy("copy").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    met = cut_lineage(_candidates(distinct))
    by_leaders = components(_similar(texts, met, weights, similarity))
    classes = cut_lineage(
        distinct.join(by_leaders, "id", "left").select("copy", "id", "bands", F.coalesce("component", "id").alias("class"))
    )
    between = _links_between_classes(texts, classes, met, weights, similarity)
    merged = components(between).select(F.col("id").alias("class"), "component")
    named = classes.join(merged, "class", "left").select("copy", F.coalesce("component", "class").alias("class_id"))
    own = F.when(F.col("bands").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return sampled.join(named, "copy", "left").select("doc_id", own.alias("class_id"))


def _candidates(distinct: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of each document with the leaders of the bands that it shares with others.

    The first leader of a band is its most central document, the one that shares
    most bands with most others: near copies of one original resemble it more
    than each other. Two more are taken at random, so that the bands of a group
    have different ones.
    """
    banded = distinct.where("id is not null").select("id", F.explode("bands").alias("band"))
    shared = banded.join(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")
    central = shared.groupBy("id").agg(F.sum(F.log2("n")).alias("weight"))
    order = F.xxhash64("id", "band")
    leaders = shared.join(central, "id").groupBy("band").agg(
        F.array_distinct(F.array(
            F.max_by("id", F.struct("weight", "id")), F.min_by("id", order), F.max_by("id", order)
        )).alias("leaders")
    )
    met = shared.join(leaders, "band").select("id", F.explode("leaders").alias("leader")).where("id <> leader")
    return met.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def _links_between_classes(texts: DataFrame, classes: DataFrame, met: DataFrame, weights: Broadcast, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) between classes that share a band and hold similar documents which were not compared yet.

    One pair of each two classes is compared first, the likeliest one. The others
    follow only where the classes are still apart.
    """
    banded = classes.where("id is not null").select("id", "class", F.explode("bands").alias("band"))
    split = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    unsettled = banded.join(split.where("n > 2 and low <> high"), "band").select("id", "class").distinct()
    own = cut_lineage(texts.join(unsettled.withColumnRenamed("id", "doc_id"), "doc_id"))
    pairs = cut_lineage(_pairs_between_classes(own, weights, similarity).join(met, ["a", "b"], "left_anti"))
    likeliest = pairs.groupBy("class_a", "class_b").agg(F.max_by(F.struct("a", "b"), F.struct("room", "a", "b")).alias("pair"))
    first = cut_lineage(_link_classes(pairs, _similar(own, likeliest.select("pair.*"), weights, similarity)))
    now = components(first)
    side = lambda name: now.select(F.col("id").alias(f"class_{name}"), F.col("component").alias(f"now_{name}"))
    apart = pairs.join(side("a"), "class_a", "left").join(side("b"), "class_b", "left").where(
        F.coalesce("now_a", "class_a") != F.coalesce("now_b", "class_b")
    )
    rest = apart.select("a", "b").join(likeliest.select("pair.*"), ["a", "b"], "left_anti")
    return first.union(_link_classes(pairs, _similar(own, rest, weights, similarity)))


def _link_classes(pairs: DataFrame, links: DataFrame) -> DataFrame:
    return pairs.join(links, ["a", "b"]).select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct()


def _pairs_between_classes(texts: DataFrame, weights: Broadcast, similarity: float) -> DataFrame:
    """All pairs of texts in different classes (``class``) that may be similar, by the shingles they share.

    Put the shingles of all texts in one order, the rarest first. Two texts of
    the weights x and y with the similarity s have s / (1 + s) * (x + y) in common,
    and all of it from their first common shingle on. So that shingle stands
    within the first (1 - s) of either text, and within the first
    (1 - s) / (1 + s) of the lighter one. What a whole group of texts shares,
    such as the template of a site, mostly comes later.
    """
    counts = np.zeros(CELLS, dtype=np.int64)
    found = texts.select("text").mapInArrow(_cells, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    order = texts.sparkSession.sparkContext.broadcast(counts)
    rows = cut_lineage(texts.mapInArrow(
        lambda b: _rarest(b, weights.value, order.value, 1 - similarity), "id long, class long, print long, size double, rest double"
    ))
    keys = rows.groupBy("print").agg(
        F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"), F.mode("class", True).alias("main")
    )
    # Pairs within the largest class of a shingle are never formed, and the rows of a common shingle are dealt to several tasks.
    parts = F.ceil(F.col("n") / HOT).cast("int")
    keyed = cut_lineage(rows.join(keys.where("low <> high"), "print").withColumn("outside", F.col("class") != F.col("main")).withColumn("parts", parts))
    side = lambda rows, name: rows.select("print", "outside", "part", *(F.col(c).alias(f"{c}_{name}") for c in ("id", "class", "size", "rest")))
    light = (
        keyed.where(F.col("size") - F.col("rest") <= F.col("size") * ((1 - similarity) / (1 + similarity) + 1e-6))
        .withColumn("outside", F.explode(F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    heavy = keyed.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    needed = (F.col("size_x") + F.col("size_y")) * (similarity / (1 + similarity) - 1e-6)
    room = F.least("rest_x", "rest_y") / needed
    both = side(light, "x").join(side(heavy, "y"), ["print", "outside", "part"]).where(
        (F.col("class_x") != F.col("class_y")) & (F.col("size_x") <= F.col("size_y")) & (room >= 1)
    )
    swap = F.col("id_x") > F.col("id_y")
    pick = lambda name, one, two: F.when(swap, F.col(f"{name}_{two}")).otherwise(F.col(f"{name}_{one}"))
    named = both.select(
        pick("id", "x", "y").alias("a"), pick("id", "y", "x").alias("b"),
        pick("class", "x", "y").alias("class_a"), pick("class", "y", "x").alias("class_b"), room.alias("room"),
    )
    return named.groupBy("a", "b", "class_a", "class_b").agg(F.max("room").alias("room"))


def _rarest(batches: Iterator[pa.RecordBatch], weights: np.ndarray, counts: np.ndarray, share: float) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each text, up to a share of its weight, with the weight from each one on as ``rest``."""
    for part in (s for b in batches for s in slices(b, "text", 1 << 20)):
        of, prints, n = _shingles(part.column("text"))
        order = np.lexsort((prints, counts[_cell(prints)], of))
        prints, weight = prints[order], (n * weights[_cell(prints)])[order].astype(np.float64)
        size = np.bincount(of, weight, len(part))[of]
        ends = np.cumsum(weight)
        before = ends - weight
        before -= before[np.searchsorted(of, of)]
        kept = np.flatnonzero(before <= size * (share + 1e-6))
        yield pa.RecordBatch.from_pydict({
            "id": part.column("doc_id").take(pa.array(of[kept])), "class": part.column("class").take(pa.array(of[kept])),
            "print": prints[kept].view(np.int64), "size": size[kept], "rest": (size - before)[kept],
        })


def _similar(texts: DataFrame, pairs: DataFrame, weights: Broadcast, similarity: float) -> DataFrame:
    """The pairs whose texts have at least the given weighted Jaccard similarity."""

    @F.arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(weighted_jaccard(left, right, weights.value), pa.float64())

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(jaccard("text_a", "text_b") >= similarity).select("a", "b")


def weighted_jaccard(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For each pair of texts, the sum of the lower shingle weights over the sum of the higher ones."""
    out = np.zeros(len(left))
    at = 0
    for part in slices(pa.record_batch([left, right], ["left", "right"]), "left", 1 << 20):
        (of_l, prints_l, n_l), (of_r, prints_r, n_r) = _shingles(part.column("left")), _shingles(part.column("right"))
        of, prints = np.concatenate([of_l, of_r]), np.concatenate([prints_l, prints_r])
        n = np.concatenate([n_l, n_r])
        order = np.lexsort((prints, of))
        of, prints, n = of[order], prints[order], n[order]
        same = np.flatnonzero((of[1:] == of[:-1]) & (prints[1:] == prints[:-1]))
        weight = weights[_cell(prints)]
        lower = np.bincount(of[same], np.minimum(n[same], n[same + 1]) * weight[same], len(part))
        total = np.bincount(of, n * weight, len(part))
        out[at : at + len(part)] = lower / np.maximum(total - lower, 1e-12)
        at += len(part)
    return out


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text numbers in order, fingerprints and how often each stands there."""
    words = split_words(texts)
    left, count = words.left(), np.repeat(words.counts, words.counts)
    hashes = words.hashes()
    prints = windows(hashes, SHINGLE)
    short = count < SHINGLE
    if short.any():
        for n in range(1, SHINGLE):
            at = short & (count == n) & (left == n)
            prints[at] = windows(hashes, n)[at]
    full = np.flatnonzero((left >= SHINGLE) | short & (left == count))
    of, prints = np.repeat(np.arange(len(texts)), words.counts)[full], prints[full]
    order = np.lexsort((prints, of))
    of, prints = of[order], prints[order]
    new = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (prints[1:] != prints[:-1]))[: len(of)])
    return of[new], prints[new], np.diff(np.append(new, len(of)))


def _cell(prints: np.ndarray) -> np.ndarray:
    return (prints >> np.uint64(40)).astype(np.int64) % CELLS


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency of each cell of shingles, over all documents, from 0.5 to 1.

    Shingles in fewer than one in a hundred documents weigh 1, and those in all
    documents 0.5. The scale is kept short so that a passage does not lose its
    weight by having been copied often.
    """
    cells = texts.mapInArrow(_cells, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    total = texts.count()
    common = cells.where(F.col("n") > max(1, total // 100)).toPandas()
    out = np.ones(CELLS, dtype=np.float32)
    rarity = np.log(total / np.minimum(common["n"].to_numpy(np.float64), total)) / np.log(100)
    out[common["cell"].to_numpy(np.int64)] = 0.5 + 0.5 * np.minimum(1, rarity)
    return out


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CELLS, dtype=np.int64)
    for part in (s for b in batches for s in slices(b, "text")):
        total += np.bincount(_cell(_shingles(part.column("text"))[1]), minlength=CELLS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"cell": used.astype(np.int32), "n": total[used]})


def _signatures(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One hash for each band of samples of a document, or null for a text without a word."""
    for part in (s for b in batches for s in slices(b, "text", 1 << 19)):
        of, prints, n = _shingles(part.column("text"))
        weight = n * weights[_cell(prints)]
        filled = np.unique(of)
        bands: list[np.ndarray | None] = [None] * len(part)
        if len(filled):
            lowest = samples(of, prints, weight, len(part))[filled].view(np.uint64)
            sums = (lowest.reshape(-1, BANDS, ROWS) * mix(np.arange(1, ROWS + 1, dtype=np.uint64))).sum(axis=2)
            hashes = mix(sums + mix(np.arange(BANDS, dtype=np.uint64))).view(np.int64)
            for i, own in zip(filled, hashes, strict=True):
                bands[i] = own
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "copy": part.column("copy"), "bands": pa.array(bands, pa.list_(pa.int64())),
        })
