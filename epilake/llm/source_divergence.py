"""Show how the words of each source differ from those of the others in its language.

A first pass over the texts finds the terms that enough documents of a language
have. They are numbered by minimal perfect hashes, made in shards of bounded
size and sent to all tasks, with the terms themselves stored at their numbers
to tell them from unknown words. A second pass counts them: each source has an
array with a slot for each term of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.hashing import Words, gather, mix, slices, spans, text_bytes
from epilake.session import cut_lineage

#: About so many terms share one perfect hash.
SHARD = 1 << 16
#: Hashes sent to the tasks at once, in bytes, or one of them if it is larger. Others follow in a pass of their own.
ROUND = 64 << 20
#: Slots that a task holds before it gives out what it has counted.
SLOTS = 1 << 23
#: Numbers compared with each other at once in the comparison of sources.
CELLS = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def source_divergence(docs: DataFrame, least_docs: int = 3, scale: int = 1_000_000_000, ranks: int = 200) -> DataFrame:
    """Compare the term frequencies of each (``lang``, ``source``) with the other sources and with the whole language.

    Terms are runs of letters in ``text``, where A-Z count as a-z and all
    characters outside ASCII as letters. A language keeps the terms that stand
    in ``least_docs`` of its documents. A term's share of a source or language is
    1 + ``scale`` * (count + 1) / (all counts + kept terms), rounded down, and p
    differs from q by (p - q)**2 / q, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. In part
    ``pair`` the items are the other sources of the language, each with the sum
    over all kept terms; in part ``term`` the ``ranks`` terms that the source has
    more often than its language, with the greatest differences. Equal values
    are ranked by item.

    Null texts, languages and sources count as empty ones, and repeated rows as
    documents of their own. A source without terms is compared all the same.
    A language that keeps no term has pairs of value 0. Texts may have any length. An empty table
    gives an empty result.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    hashes = cut_lineage(_hashes(texts, least_docs))
    counts = cut_lineage(_recounted(texts, hashes))
    kept = hashes.groupBy("lang").agg(F.sum("n").alias("kept"), F.min("start").alias("start"))
    sources = texts.select("lang", "source").distinct().join(kept, "lang", "left")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = cut_lineage(sources.join(totals, ["lang", "source"], "left").fillna(0, ["kept", "start", "total"]))

    share = lambda n: F.expr(f"1 + cast({scale} as decimal(10,0)) * ({n} + 1) div nullif(total + kept, 0)")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share("n"))
    pairs = _pairs(shares, groups.withColumn("p", F.coalesce(share("0"), F.lit(1))))

    languages = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("kept").alias("kept"))
    usual = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).join(languages, "lang").select("slot", share("n").alias("q"))
    above = shares.join(usual, "slot").where("p > q").join(hashes.mapInArrow(_named, "slot long, item string"), "slot")
    terms = above.select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", order)
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= ranks))


def _terms(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return Words(_LOWER[data], *spans(_LETTER[data], offsets))


def _strings(words: Words, which: np.ndarray) -> pa.Array:
    """Some of the words as a string column."""
    data, offsets = gather(words.data, words.starts, words.ends - words.starts, which)
    return pa.Array.from_buffers(pa.large_string(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _prints(terms: pa.Array) -> np.ndarray:
    """Fingerprints of another family than those that words are told apart by, so that two terms hardly share both."""
    data, offsets = text_bytes(terms)
    return Words(data, offsets[:-1], offsets[1:], offsets).hashes(1)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of the texts and each language in it, how many documents have a term."""
    for part in (s for b in batches for s in slices(b, "text", 1 << 21)):
        words, langs = _terms(part.column("text")), part.column("lang").dictionary_encode()
        prints, at, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        size = max(1, len(prints))
        once = np.unique(np.repeat(np.arange(len(part)), words.counts) * size + which)
        code, n = np.unique(langs.indices.to_numpy()[once // size].astype(np.int64) * size + once % size, return_counts=True)
        lang, term = np.divmod(code, size)
        yield pa.RecordBatch.from_pydict({
            "lang": langs.dictionary.take(pa.array(lang)), "term": _strings(words, at[term]).cast(pa.string()),
            "print": prints[term].view(np.int64), "n": n,
        })


def _hashes(texts: DataFrame, least_docs: int) -> DataFrame:
    """The perfect hashes of all kept terms, each with the number of its first slot and the round it is sent in."""
    found = texts.mapInArrow(_document_frequencies, "lang string, term string, print long, n long")
    kept = cut_lineage(
        found.groupBy("lang", "term").agg(F.min("print").alias("print"), F.sum("n").alias("n")).where(F.col("n") >= least_docs)
    )
    shards = kept.groupBy("lang").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    built = kept.join(shards, "lang").withColumn("shard", F.pmod("print", "shards")).groupBy("lang", "shard").applyInArrow(
        _perfect_hash, "lang string, shard long, shards long, n long, levels array<binary>, terms array<string>"
    )
    sized = cut_lineage(built.withColumn(
        "bytes", F.aggregate("levels", F.lit(0).cast("long"), lambda a, x: a + F.octet_length(x))
        + F.aggregate("terms", F.lit(0).cast("long"), lambda a, x: a + F.octet_length(x) + 8)
    ))
    before = Window.orderBy("lang", "shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each hash
    places = sized.select("lang", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                          F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / ROUND).alias("round"))
    return sized.drop("bytes").join(places, ["lang", "shard"])


def _place(prints: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(prints + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def _perfect_hash(table: pa.Table) -> pa.Table:
    """Number the terms of a shard from 0 without gaps.

    On each level, terms fall into twice as many places as there are terms left.
    Those that are alone get the next numbers, the others go to the next level.
    """
    terms = table.column("term").combine_chunks()
    prints, levels = _prints(terms), []
    left, slots, given = np.arange(len(terms)), np.empty(len(terms), dtype=np.int64), 0
    while len(left):
        at = _place(prints[left], len(levels), 2 * len(left))
        alone = np.bincount(at, minlength=2 * len(left))[at] == 1
        numbers = np.full(2 * len(left), -1, dtype=np.int32)
        slots[left[alone]] = numbers[at[alone]] = given + np.arange(np.count_nonzero(alone))
        given, left = given + np.count_nonzero(alone), left[~alone]
        levels.append(numbers.tobytes())
    first = table.slice(0, 1)
    return pa.table({
        "lang": first.column("lang"), "shard": first.column("shard"), "shards": first.column("shards"), "n": [len(terms)],
        "levels": pa.array([levels], pa.list_(pa.binary())),
        "terms": pa.array([terms.take(pa.array(np.argsort(slots))).to_pylist()], pa.list_(pa.string())),
    })


def _slots(levels: list[np.ndarray], stored: pa.Array, terms: pa.Array) -> np.ndarray:
    """The number of each term in its shard; -1 for terms that it doesn't have."""
    prints, out, left = _prints(terms), np.full(len(terms), -1, dtype=np.int64), np.arange(len(terms))
    for i, numbers in enumerate(levels):
        out[left] = numbers[_place(prints[left], i, len(numbers))]
        left = left[out[left] < 0]
    same = pc.equal(stored.take(pa.array(np.maximum(out, 0))), terms)
    return np.where(same.to_numpy(zero_copy_only=False), out, -1)


def _recounted(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """How often each source has each kept term, for those that it has."""
    spark, schema = texts.sparkSession, "lang string, source string, slot long, n long"
    parts = spark.createDataFrame([], schema)
    for i in range((hashes.agg(F.max("round")).first()[0] or 0) + 1):
        known: dict[str, dict] = {}
        for row in hashes.where(F.col("round") == i).orderBy("start").collect():
            levels = [np.frombuffer(level, dtype=np.int32) for level in row["levels"]]
            own = known.setdefault(row["lang"], {"first": row["start"], "shards": row["shards"], "hashes": {}})
            own["hashes"][row["shard"]] = (row["start"] - own["first"], levels, pa.array(row["terms"], pa.large_string()))
            own["size"] = row["start"] - own["first"] + row["n"]
        sent = spark.sparkContext.broadcast(known)
        parts = parts.union(texts.mapInArrow(lambda b, sent=sent: _counts(b, sent.value), schema))
    return parts.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n"))


def _counts(batches: Iterator[pa.RecordBatch], known: dict[str, dict]) -> Iterator[pa.RecordBatch]:
    """Add up the terms of each source in an array with a slot for each term of its language."""
    dense: dict[tuple[str, str], np.ndarray] = {}
    held = 0
    for part in (s for b in batches for s in slices(b.sort_by([("lang", "ascending"), ("source", "ascending")]), "text", 1 << 21)):
        words = _terms(part.column("text"))
        prints = words.hashes()
        langs, sources = part.column("lang").to_pylist(), part.column("source").to_pylist()
        new = [i for i in range(len(part)) if i == 0 or langs[i] != langs[i - 1]]
        for a, b in zip(new, [*new[1:], len(part)], strict=True):
            if (own := known.get(langs[a])) is None:
                continue
            places = _numbered(words, prints, slice(words.first[a], words.first[b]), own)
            for i in range(a, b):
                key = (langs[a], sources[i])
                if key not in dense:
                    if held + own["size"] > SLOTS:
                        yield from _nonzero(dense, known)
                        dense, held = {}, 0
                    dense[key], held = np.zeros(own["size"], dtype=np.int64), held + own["size"]
                slots = places[words.first[i] - words.first[a] : words.first[i + 1] - words.first[a]]
                np.add.at(dense[key], slots[slots >= 0], 1)
    yield from _nonzero(dense, known)


def _numbered(words: Words, prints: np.ndarray, part: slice, own: dict) -> np.ndarray:
    """The slot of each word among the terms of its language; -1 for words without one."""
    distinct, at, which = np.unique(prints[part], return_index=True, return_inverse=True)
    places, shard = np.full(len(distinct), -1, dtype=np.int64), distinct.view(np.int64) % own["shards"]
    for number, (start, levels, stored) in own["hashes"].items():
        here = np.flatnonzero(shard == number)
        slots = _slots(levels, stored, _strings(words, at[here] + part.start))
        places[here] = np.where(slots < 0, -1, slots + start)
    return places[which]


def _nonzero(dense: dict[tuple[str, str], np.ndarray], known: dict[str, dict]) -> Iterator[pa.RecordBatch]:
    for (lang, source), counts in dense.items():
        slots = np.flatnonzero(counts)
        same = lambda text, n=len(slots): pa.array([text] * n, pa.string())
        yield pa.RecordBatch.from_pydict({"lang": same(lang), "source": same(source), "slot": slots + known[lang]["first"], "n": counts[slots]})


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The term of each slot."""
    for batch in batches:
        for start, terms in zip(batch.column("start").to_pylist(), batch.column("terms"), strict=True):
            yield pa.RecordBatch.from_pydict({"slot": start + np.arange(len(terms.values)), "item": terms.values})


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The difference of each source to each other one of its language, summed over all kept terms.

    A task compares all sources on as many terms as it has room for.
    """
    width = F.greatest(F.lit(1), F.floor(F.lit(CELLS) / F.count("*").over(Window.partitionBy("lang"))))
    sized = groups.withColumn("width", width)
    widths = sized.groupBy("lang").agg(F.min("width").alias("width"))
    block = F.expr("(slot - start) div width")
    last = F.expr("greatest(kept - 1, 0) div width")
    frame = sized.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"), "source", F.lit(None).cast("long").alias("slot"), "p")
    cells = shares.join(widths, "lang").select("lang", block.alias("block"), "source", "slot", "p")
    sums = frame.unionByName(cells).groupBy("lang", "block").applyInArrow(_compared, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all sources with each other on some terms; a row without a slot has a source's share of terms that it lacks."""
    table = pa.Table.from_batches(batches).combine_chunks()
    absent = table.filter(pc.is_null(table.column("slot")))
    table = table.filter(pc.is_valid(table.column("slot")))
    sources = absent.column("source").combine_chunks()
    _, which = np.unique(table.column("slot").to_numpy(), return_inverse=True)
    shares = np.repeat(absent.column("p").to_numpy()[:, None], which.max(initial=-1) + 1, axis=1)
    shares[pc.index_in(table.column("source"), sources).to_numpy(), which] = table.column("p").to_numpy()
    lang = absent.column("lang")[0].as_py()
    for i in range(len(sources)):
        others = np.delete(np.arange(len(sources)), i)
        value = ((shares[i] - shares) ** 2 // shares).sum(axis=1)[others]
        same = lambda text, n=len(others): pa.array([text] * n, pa.string())
        item = sources.take(pa.array(others))
        yield pa.RecordBatch.from_pydict({"lang": same(lang), "source": same(sources[i].as_py()), "item": item, "value": value})
