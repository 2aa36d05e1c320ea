"""Encode texts to the ids of a byte-level BPE tokeniser and decode them again, reusing what texts share.

A rolling hash over the bytes cuts each text into chunks, so that texts with a
passage in common have most chunks in common, wherever the passage stands. Each
chunk is encoded once and remembered, and so are the words of new chunks. Only its ends can be encoded differently
beside another chunk: from the first to the last place where white space
follows a visible character, the ids are the same in any text, because the
tokeniser never joins the two. The stretch between two such places around a
joint is encoded again as a whole; it grows over chunks that have no such place.
So all ids equal those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from epilake.llm.hashing import Words, gather, mix, slices, text_bytes
from epilake.llm.memory import Memory
from epilake.llm.token_counts import TOKENIZER, PreTokenizer

#: Mean length of a chunk in bytes, a power of two.
CHUNK = 256
#: Bytes that decide whether a chunk ends.
REACH = 32
#: How byte-level tokenisers split a text before they merge bytes.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks and words that a task keeps in memory after their last use, at least; and twice as many at most.
CHUNKS, WORDS = 50_000, 200_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Last bytes of characters that are surely no white space: visible ASCII, and 0xB0 on, where no white space ends.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[[*range(0x21, 0x7F), *range(0xB0, 0x100)]] = True
#: The first byte of characters from U+0240 on. Those before it have been letters, numbers or signs in every version of Unicode.
AFTER_LATIN = 0xC9
_RANDOM = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places where the hash of the last ``REACH`` bytes ends a chunk."""
    rolling, width = _RANDOM[data], 1
    while width < REACH:
        rolling[width:] += rolling[:-width] << np.uint32(width)
        width *= 2
    return np.flatnonzero(rolling >> np.uint32(32 - CHUNK.bit_length() + 1) == 0) + 1


def sure_places(data: np.ndarray) -> np.ndarray:
    """Where white space follows a visible character, which no token spans."""
    return np.flatnonzero(_VISIBLE[data[:-1]] & _SPACE[data[1:]]) + 1


def _places(size: int, *places: np.ndarray) -> np.ndarray:
    """All given places from 0 to ``size`` in order, each once."""
    marked = np.zeros(size + 1, dtype=bool)
    for some in places:
        marked[some] = True
    return np.flatnonzero(marked)


def _cut(data: np.ndarray, cuts: np.ndarray, offsets: np.ndarray) -> Words:
    starts = cuts[cuts < len(data)]
    return Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets))


class BytePairModel:
    """Encoder and decoder of one tokeniser."""

    def __init__(self, definition: str):
        model = PreTokenizer(definition)
        self.tokenizer, special = model.tokenizer, sorted(model.special, key=len, reverse=True)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = re.compile(b"|".join(re.escape(s.encode("utf-8")) for s in special)) if special else None
        self.special_texts = special
        # A byte's sign is its own character if that is visible, else the next free one from 256 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        signs = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
        pieces = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        raw = [p.encode("utf-8") if p in special else bytes(signs[c] for c in p) for p in pieces]
        self.merger = _merger(definition, dict(zip(raw, range(len(raw)), strict=True)))
        self.pool = np.frombuffer(b"".join(raw), dtype=np.uint8)
        self.sizes = np.array([len(r) for r in raw] + [0], dtype=np.int64)  # the last one stands for unknown ids
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.own_ids = {s.encode("utf-8"): np.int32(self.tokenizer.token_to_id(s)).tobytes() for s in special}
        self.chunks, self.words = Memory(CHUNKS), Memory(WORDS)

    def stretches(self, texts: pa.Array) -> Words:
        """Cut each text where its ids surely part: inside of the chunks, at the joints, and around special strings."""
        data, offsets = text_bytes(texts)
        ends = chunk_ends(data)
        text = np.searchsorted(offsets, ends, side="right") - 1
        ends = ends[ends - offsets[text] >= REACH]  # what stands in front of a text doesn't matter
        places = _places(len(data), sure_places(data), offsets)
        # The joint around an end reaches from the last sure place up to it to the first one from it on.
        cuts = _places(len(data), offsets, places[np.searchsorted(places, ends, side="right") - 1], places[np.searchsorted(places, ends)])
        own = self._special_places(texts, data, offsets)
        if len(own):
            inside = np.searchsorted(own[:, 0], cuts, side="left") - 1
            cuts = _places(len(data), cuts[(inside < 0) | (cuts >= own[inside, 1])], own)
        return _cut(data, cuts, offsets)

    def _special_places(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Start and end of each special string, which the tokeniser takes out before all else."""
        found = [np.flatnonzero(pc.match_substring(texts, s).to_numpy(zero_copy_only=False)) for s in self.special_texts]
        places = [
            (offsets[i] + m.start(), offsets[i] + m.end())
            for i in np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *found]))
            for m in self.special.finditer(data[offsets[i] : offsets[i + 1]].tobytes())
        ]
        return np.array(places, dtype=np.int64).reshape(-1, 2)

    def _ids(self, parts: Words, memory: Memory, encode: Callable[[list[bytes]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, and where those of each one start. Each distinct part is looked up or encoded once."""
        _, at, which = np.unique(parts.hashes(), return_index=True, return_inverse=True)
        raw = parts.data.tobytes()
        found = memory.find([raw[a:b] for a, b in zip(parts.starts[at].tolist(), parts.ends[at].tolist(), strict=True)], encode)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        return gather(np.frombuffer(b"".join(found), dtype=np.int32), np.cumsum(sizes) - sizes, sizes, which)

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of new chunks, word by word."""
        plain = [c for c in chunks if c not in self.own_ids]
        data, offsets = np.frombuffer(b"".join(plain), dtype=np.uint8), np.cumsum([0, *map(len, plain)])
        words = _cut(data, _places(len(data), sure_places(data), offsets), offsets)
        ids, ends = self._ids(words, self.words, self._encode_words)
        found = iter(_split(ids, ends[words.first]))
        return [self.own_ids[c] if c in self.own_ids else next(found) for c in chunks]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of new words: those in Latin letters by the fast merger, all others by the tokeniser."""
        texts = [w.decode("utf-8") for w in words]
        latin = [self.merger is not None and (w.isascii() or max(w) < AFTER_LATIN) for w in words]
        found = [self.merger.encode_ordinary(t) if known else None for t, known in zip(texts, latin, strict=True)]
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, encoding in zip(others, self.tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False), strict=True):
            found[i] = encoding.ids
        ids = np.fromiter(chain.from_iterable(found), dtype=np.int32)
        return _split(ids, np.cumsum([0, *map(len, found)]))

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text, empty for an empty text and null for a null one."""
        null, texts = texts.is_null(), texts.fill_null("")
        parts = self.stretches(texts)
        ids, ends = self._ids(parts, self.chunks, self._encode_chunks)
        return pa.ListArray.from_arrays(pa.array(ends[parts.first], pa.int32()), pa.array(ids), mask=null)

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids. Null and unknown ids have none; bytes that form no character become U+FFFD."""
        ids, last = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64), len(self.sizes) - 1
        data, ends = gather(self.pool, self.begins, self.sizes, np.where((ids < 0) | (ids > last), last, ids))
        counts = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        offsets, raw = ends[np.append(0, np.cumsum(counts))], data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))


def _merger(definition: str, ids: dict[bytes, int]) -> Encoding | None:
    """The same merges in a faster library, which puts the lowest id first; none if the tokeniser has another order.

    The two may know different versions of Unicode, so this is only for characters that are alike in all of them.
    """
    settings = json.loads(definition)
    model, special = settings["model"], {t["content"].encode("utf-8") for t in settings["added_tokens"]}
    pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    order = [model["vocab"]["".join(pair)] for pair in pairs]
    if order != sorted(order) or model.get("dropout") or model.get("ignore_merges"):
        return None
    return Encoding("merges", pat_str=WORD, mergeable_ranks={t: i for t, i in ids.items() if t not in special}, special_tokens={})


def _split(ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    raw, places = ids.tobytes(), (4 * bounds).tolist()
    return [raw[a:b] for a, b in zip(places, places[1:], strict=False)]


_MODELS: dict[str, BytePairModel] = {}


def _model(definition: str) -> BytePairModel:
    if definition not in _MODELS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core has a task already
        _MODELS[definition] = BytePairModel(definition)
    return _MODELS[definition]


class BytePairs:
    """Column functions for one ``tokenizers`` file, by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``.

    The file must describe a byte-level BPE without normaliser or prefix space.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
            self.definition = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column | str) -> Column:
        """The ids of a whole text of any length, as the library gives them without begin and end tokens.

        Special strings in a text get their own id. Null for null, none for an empty text.
        """
        definition = self.definition

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            parts = slices(pa.record_batch([texts], ["text"]), "text", 1 << 21)
            return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(_model(definition.value).encode(p.column(0)) for p in parts)])

        return ids(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that ids stand for, special strings included."""
        definition = self.definition

        @F.arrow_udf("string")
        def text(lists: pa.Array) -> pa.Array:
            parts = [_model(definition.value).decode(lists[i : i + 500]) for i in range(0, len(lists), 500)]
            return pa.concat_arrays([pa.array([], pa.string()), *parts])

        return text(ids)
