"""Count the tokens of every document without producing token ids.

A byte-level BPE tokeniser first cuts a text into pre-tokens (words with their
leading space, numbers, punctuation) and merges bytes only inside them. So the
tokens of a document are the sum over its pre-tokens, and each distinct
pre-token of the corpus needs to be tokenised only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.hashing import Words, slices, text_bytes
from epilake.session import cut_lineage

TOKENIZER = "byte_bpe_50k.json"
#: A pre-token counts as frequent from this share of all pre-tokens on, so there are at most 1 / SHARE of them.
SHARE = 1 / 500_000
KEY = "__text_key"

SPACE, LETTER, NUMBER, OTHER = range(4)
#: What may follow an apostrophe as a pre-token of its own.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_TOKENIZERS: dict[str, PreTokenizer] = {}


class PreTokenizer:
    """Finds the pre-tokens of many texts at once and counts the tokens of each."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        cut = settings["pre_tokenizer"] or {}
        added = settings["added_tokens"]
        if (
            cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True)
            or settings["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
        ):
            raise ValueError("token counts need a byte-level BPE tokeniser without normaliser, prefix space or stripping")
        self.special = [t["content"] for t in added]
        self.kinds = np.full(0x110000, 255, dtype=np.uint8)

    def classes(self, chars: np.ndarray) -> np.ndarray:
        """Space, letter, number or other for each character, as the tokeniser itself has them."""
        kinds = self.kinds[chars]
        if (kinds == 255).any():
            together = lambda text: len(self.tokenizer.pre_tokenizer.pre_tokenize_str(text)) == 1
            for c in np.unique(chars[kinds == 255]):
                tests = (("a", LETTER), ("1", NUMBER), ("!", OTHER))
                self.kinds[c] = next((kind for probe, kind in tests if together(chr(c) + probe) and c != 0x20), SPACE)
            kinds = self.kinds[chars]
        return kinds

    def split(self, texts: pa.Array) -> Words:
        """The pre-tokens of each text."""
        data, offsets = text_bytes(texts)
        chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        first = np.searchsorted(places, offsets)
        kinds = self.classes(chars)
        opens = np.zeros(len(chars) + 1, dtype=bool)
        opens[first] = True
        start = opens.copy()
        start[1:-1] |= kinds[1:] != kinds[:-1]
        # The last space before a word belongs to the word; other white space there stands alone.
        word = np.flatnonzero(~opens[1:-1] & (kinds[1:] != SPACE) & (kinds[:-1] == SPACE)) + 1
        start[word - 1] = True
        start[word] = chars[word - 1] != 0x20
        mark = np.flatnonzero((chars == ord("'")) & start[:-1])
        for ending in CONTRACTIONS:
            at = mark[mark + len(ending) < len(chars)]
            for i, letter in enumerate(ending, 1):
                at = at[(chars[at + i] == ord(letter)) & ~opens[at + i]]
            start[at + 1] = False
            start[at + 1 + len(ending)] = True
        begins = np.flatnonzero(start[:-1])
        return Words(data, places[begins], places[np.append(begins[1:], len(chars))] if len(begins) else begins, np.searchsorted(begins, first))

    def sizes(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``n_tokens``: the tokens of each whole text, without begin, end or added special tokens.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file of a byte-level BPE,
    by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``. Special
    strings inside a text count as one token each, as the library has it. A
    null or empty text has 0 tokens. ``docs`` needs ``doc_id`` and ``text``; its
    other columns are kept, but for one named ``n_tokens``, which is replaced.
    Repeated rows get the same count each.

    Frequent pre-tokens have a bounded number and are looked up in each task;
    all others are joined.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        definition = f.read()
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(definition)
    keyed = docs.drop("n_tokens").withColumn(KEY, F.xxhash64("doc_id", "text"))
    texts = keyed.select(KEY, "text")

    @F.arrow_udf("int")
    def size(pieces: pa.Array) -> pa.Array:
        return pa.array(_loaded(model.value).sizes(pieces.to_pylist()), pa.int32())

    found = texts.mapInArrow(lambda b: _vocabulary(b, model.value), "print long, piece string, n long")
    vocabulary = found.groupBy("print").agg(F.min("piece").alias("piece"), F.sum("n").alias("n"))
    sized = cut_lineage(vocabulary.select("print", size("piece").alias("size"), "n"))
    total = sized.agg(F.sum("n")).first()[0] or 0
    top = sized.where(F.col("n") > total * SHARE).select("print", "size").toPandas().sort_values("print")
    frequent = spark.sparkContext.broadcast((top["print"].to_numpy(np.int64), top["size"].to_numpy(np.int64)))

    parts = texts.mapInArrow(lambda b: _frequencies(b, model.value, *frequent.value), f"{KEY} long, print long, n long")
    rare = parts.where("print is not null").join(sized.select("print", "size"), "print")
    sums = parts.where("print is null").select(KEY, "n", F.lit(1).alias("document")).unionByName(
        rare.select(KEY, (F.col("n") * F.col("size")).alias("n"), F.lit(0).alias("document"))
    )
    # A repeated row has been counted as often as it stands.
    counts = sums.groupBy(KEY).agg((F.sum("n") / F.sum("document")).cast("long").alias("n_tokens"))
    return keyed.join(counts, KEY, "left").drop(KEY)


def _loaded(definition: str) -> PreTokenizer:
    if definition not in _TOKENIZERS:
        _TOKENIZERS[definition] = PreTokenizer(definition)
    return _TOKENIZERS[definition]


def _segments(texts: pa.Array, special: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts cut at special strings, the text that each part is from, and the special strings in each text."""
    owner, found = np.arange(len(texts)), np.zeros(len(texts), dtype=np.int64)
    if special and any(pc.any(pc.match_substring(texts, s)).as_py() for s in special):
        cut = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))))
        parts = [cut.split(t or "") for t in texts.to_pylist()]
        sizes = np.array([len(p) for p in parts])
        texts = pa.array([x for p in parts for x in p], pa.large_string())
        owner, found = np.repeat(owner, sizes), sizes - 1
    return texts, owner, found


def _vocabulary(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """The distinct pre-tokens of each slice of the texts and how often they stand there."""
    model = _loaded(definition)
    for part in (s for b in batches for s in slices(b, "text", 1 << 20)):
        words = model.split(_segments(part.column("text"), model.special)[0])
        prints, at, n = np.unique(words.hashes(), return_index=True, return_counts=True)
        text = words.data.tobytes()
        pieces = [text[a:b].decode("utf-8") for a, b in zip(words.starts[at], words.ends[at], strict=True)]
        yield pa.RecordBatch.from_pydict({"print": prints.view(np.int64), "piece": pa.array(pieces, pa.string()), "n": n})


def _frequencies(
    batches: Iterator[pa.RecordBatch], definition: str, prints: np.ndarray, sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Per text, the tokens of its frequent pre-tokens and special strings, then how often it has each other one."""
    model = _loaded(definition)
    for part in (s for b in batches for s in slices(b, "text", 1 << 20)):
        texts, owner, special = _segments(part.column("text"), model.special)
        words = model.split(texts)
        own, of = words.hashes().view(np.int64), np.repeat(owner, words.counts)
        at = np.minimum(np.searchsorted(prints, own), max(0, len(prints) - 1))
        known = prints[at] == own if len(prints) else np.zeros(len(own), dtype=bool)
        n = special + np.bincount(of[known], sizes[at[known]] if len(prints) else None, len(part)).astype(np.int64)
        keys = part.column(KEY).to_numpy()
        yield pa.RecordBatch.from_pydict({KEY: keys, "print": pa.nulls(len(n), pa.int64()), "n": n})
        own, of = own[~known], of[~known]
        order = np.lexsort((own, of))
        own, of = own[order], of[order]
        new = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (of[1:] != of[:-1]))[: len(own)])
        yield pa.RecordBatch.from_pydict({KEY: keys[of[new]], "print": own[new], "n": np.diff(np.append(new, len(own)))})
