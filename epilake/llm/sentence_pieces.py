"""Encode texts to SentencePiece ids and decode them again.

The pieces of a text are found by a Viterbi search from left to right. For a
BPE model, a piece may follow another one only if merging both from their
characters would give these same two pieces, so each prefix of a text has one
best last piece. The search keeps back pointers for a window as long as the
longest piece and gives out ids as soon as all paths still alive meet at one
boundary. Between two characters that no piece has side by side, such as a
letter and a space, paths meet for certain. Each distinct stretch between such
places is searched once and remembered.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from epilake.llm.hashing import Words, gather, slices, text_bytes
from epilake.llm.memory import Memory

MODEL = "piece_bpe_32k.model"
#: Pairs of pieces that a task remembers; beyond that it starts anew.
PAIRS = 300_000
#: Stretches that a task remembers after their last use, at least; and twice as many at most.
REMEMBERED = 200_000
UNKNOWN = -2


class PieceModel:
    """Pieces and scores of a SentencePiece BPE model, with encoder and decoder."""

    def __init__(self, proto: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=proto)
        if library.normalize(" ﬁ  A ") != "▁▁ﬁ▁▁A▁":
            raise ValueError("the model must keep texts as they are and put one space before them")
        self.score: dict[str, float] = {}
        self.id: dict[str, int] = {}
        self.byte: dict[int, int] = {}
        self.names: list[str] = []
        text: list[bytes] = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            self.names.append(piece)
            if library.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                text.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                text.append(b"")
            else:
                self.score[piece], self.id[piece] = library.get_score(i), i
                text.append(piece.replace("▁", " ").encode("utf-8"))
        if len(self.byte) != 256:
            raise ValueError("the model must have all bytes as pieces")
        self.pool = np.frombuffer(b"".join(text), dtype=np.uint8)
        self.sizes = np.array([len(t) for t in text], dtype=np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        #: Bytes that some piece has side by side.
        self.joined = np.zeros((256, 256), dtype=bool)
        of = np.repeat(np.arange(len(text)), self.sizes)
        pairs = np.flatnonzero(of[1:] == of[:-1])
        self.joined[self.pool[pairs], self.pool[pairs + 1]] = True
        self.longest = max(map(len, self.id))
        #: Lengths that a piece ending in two given characters can have, one character included.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for ending, size in sorted({(piece[-2:], len(piece)) for piece in self.id if len(piece) > 1}):
            self.lengths[ending] = (*self.lengths.get(ending, (1,)), size)
        self.fits: dict[int, bool] = {}
        self.known = Memory(REMEMBERED)

    def merged(self, text: str) -> list[str]:
        """Join neighbouring pieces, the best-scored pair first and the leftmost of equals, until none is left."""
        parts = list(text)
        while True:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.score]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, left: int, right: int) -> bool:
        """Whether the piece ``right`` may come after ``left``, which is -1 at the start of a text."""
        key = left << 32 | right
        if key not in self.fits:
            if len(self.fits) > PAIRS:
                self.fits.clear()
            pair = [self.names[i] for i in (left, right) if i >= 0]
            self.fits[key] = self.merged("".join(pair)) == pair
        return self.fits[key]

    def _advance(self, text: str, start: int, last: list[int], size: list[int], stop: int) -> None:
        """Add the last piece of the text up to each further place, as far as ``stop``, and its length.

        ``last`` and ``size`` hold both for each place from ``start`` on. A place behind a character
        without a piece is unknown, and any piece may follow there.
        """
        find, fits, follows, lengths, single = self.id.get, self.fits.get, self.follows, self.lengths.get, (1,)
        for end in range(start + len(last), stop + 1):
            here = len(last)
            for n in lengths(text[end - 2 : end], single) if end > 1 else single:
                if n > here:
                    break
                piece = find(text[end - n : end], UNKNOWN)
                if piece == UNKNOWN:
                    if n > 1:
                        continue
                    break
                before = last[here - n]
                if before == UNKNOWN or ((ok := fits(before << 32 | piece)) is None and follows(before, piece)) or ok:
                    break
            else:
                raise AssertionError(f"no piece ends at {end} of {text!r}")
            last.append(piece if n <= here else UNKNOWN)
            size.append(n)

    def search(self, text: str) -> Iterator[int]:
        """The ids of a text whose spaces are written as ``▁``; a character without a piece gives those of its bytes."""
        start = 0  # all before this place has been given out
        last, size = [-1], [0]
        while (done := start + len(last) - 1) < len(text):
            self._advance(text, start, last, size, min(len(text), done + 4 * self.longest))
            here = len(last) - 1
            if here > 4 * self.longest:
                alive = set(range(here + 1 - self.longest, here + 1))
                while len(alive) > 1:
                    alive.add((furthest := max(alive)) - size[furthest])
                    alive.remove(furthest)
                if meet := alive.pop():
                    yield from self._back(text, start, last, size, meet)
                    start, last, size = start + meet, last[meet:], size[meet:]
        yield from self._back(text, start, last, size, len(last) - 1)

    def _back(self, text: str, start: int, last: list[int], size: list[int], at: int) -> list[int]:
        """The ids on the path that ends at a place."""
        path: list[int] = []
        while at > 0:
            path += [last[at]] if last[at] != UNKNOWN else [self.byte[b] for b in reversed(text[start + at - 1].encode("utf-8"))]
            at -= size[at]
        return path[::-1]

    def ids(self, stretches: list[bytes]) -> list[bytes]:
        """The ids between places where all paths meet, as 32-bit integers.

        In alphabetical order, a stretch takes over the paths through the characters that it has in common with the last one.
        """
        texts = [s.decode("utf-8").replace(" ", "▁") for s in stretches]
        found = [b""] * len(texts)
        before, last, size = "", [-1], [0]
        for i in sorted(range(len(texts)), key=texts.__getitem__):
            text = texts[i]
            if len(text) > 4 * self.longest:
                found[i] = array("i", self.search(text)).tobytes()
                continue
            same = len(commonprefix((before, text)))
            del last[same + 1 :], size[same + 1 :]
            self._advance(text, 0, last, size, len(text))
            found[i] = array("i", self._back(text, 0, last, size, len(text))).tobytes()
            before = text
        return found

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text, empty for an empty text and null for a null one."""
        null = texts.is_null()
        spaced = pc.replace_substring(texts.fill_null(""), "▁", " ")
        data, offsets = text_bytes(pc.if_else(pc.equal(spaced, ""), "", pc.binary_join_element_wise(" ", spaced, "")))
        begins = np.append(True, ~self.joined[data[:-1], data[1:]])[: len(data)] & ((data & 0xC0) != 0x80)
        begins[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(begins)
        parts = Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets))
        _, at, which = np.unique(parts.hashes(), return_index=True, return_inverse=True)
        raw = data.tobytes()
        found = self.known.find([raw[a:b] for a, b in zip(parts.starts[at].tolist(), parts.ends[at].tolist(), strict=True)], self.ids)
        sizes = np.array([len(f) // 4 for f in found], dtype=np.int64)
        ids, ends = gather(np.frombuffer(b"".join(found), dtype=np.int32), np.cumsum(sizes) - sizes, sizes, which)
        return pa.ListArray.from_arrays(pa.array(ends[parts.first], pa.int32()), pa.array(ids), mask=null)

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids, without the space put before it."""
        ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        data, ends = gather(self.pool, self.begins, self.sizes, ids)
        counts = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        offsets = ends[np.append(0, np.cumsum(counts))]
        begins, raw = offsets[:-1], data.tobytes()
        begins = begins + ((offsets[1:] > begins) & (np.append(data, 0)[begins] == 0x20))
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(begins, offsets[1:], strict=True)]
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))


_MODELS: dict[bytes, PieceModel] = {}


def _model(proto: bytes) -> PieceModel:
    if proto not in _MODELS:
        _MODELS[proto] = PieceModel(proto)
    return _MODELS[proto]


class SentencePieces:
    """Column functions for one model file, by default ``piece_bpe_32k.model`` in the folder ``$TOKENIZER_DIR``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
            self.proto = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column | str) -> Column:
        """The ids of a whole text, as the library gives them; null for null, none for an empty text."""
        proto = self.proto

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            parts = slices(pa.record_batch([texts], ["text"]), "text", 1 << 21)
            return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(_model(proto.value).encode(p.column(0)) for p in parts)])

        return ids(text)

    def round_trip(self, text: Column | str) -> Column:
        """A struct of the ``ids`` of a whole text and the ``decoded`` text, as ``encode`` and ``decode`` give them.

        One Python process does both. Two steps would take two for each task, and either would hold a model and what it remembers.
        """
        proto = self.proto
        fields = {"ids": pa.list_(pa.int32()), "decoded": pa.string()}

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def both(texts: pa.Array) -> pa.Array:
            model, parts = _model(proto.value), []
            for part in slices(pa.record_batch([texts], ["text"]), "text", 1 << 21):
                ids = model.encode(part.column(0))
                decoded = [model.decode(ids[i : i + 500]) for i in range(0, len(ids), 500)]
                parts.append(pa.StructArray.from_arrays([ids, pa.concat_arrays(decoded)], list(fields)))
            return pa.concat_arrays([pa.array([], pa.struct(fields)), *parts])

        return both(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that ids stand for. The sign ``▁`` in a text comes back as a space, as the library has it."""
        proto = self.proto

        @F.arrow_udf("string")
        def text(lists: pa.Array) -> pa.Array:
            parts = [_model(proto.value).decode(lists[i : i + 500]) for i in range(0, len(lists), 500)]
            return pa.concat_arrays([pa.array([], pa.string()), *parts])

        return text(ids)
