"""Fingerprints of words and word windows, computed for a whole Arrow batch at once.

Words are found in the UTF-8 bytes of a text column, hashed with a polynomial
over their bytes and combined into windows of n words. Two windows get the same
64-bit fingerprint when their words are equal, and otherwise with a chance of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Two independent families of fingerprints: the odd bases of their polynomials.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Bytes of text hashed at a time, which bounds the working arrays.
SPAN = 1 << 18
#: Bytes of text that one slice of a batch holds, unless a single text is longer.
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Polynomial:
    """Powers of a base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up, self.down = _powers(base, SPAN), _powers(self.inverse, SPAN)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) > len(self.up):
            self.up, self.down = _powers(self.base, len(data)), _powers(self.inverse, len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])


_POLYNOMIALS: dict[int, _Polynomial] = {}


@dataclass
class Words:
    """The words of a run of texts: byte spans into ``data`` and, per text, its first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # len(texts) + 1; text i has the words first[i] to first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def position(self) -> np.ndarray:
        """Each word's place within its own text."""
        return np.arange(len(self.starts)) - np.repeat(self.first[:-1], self.counts)

    def left(self) -> np.ndarray:
        """How many words of its text are left from each word on, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self, family: int = 0) -> np.ndarray:
        """A fingerprint for each word."""
        poly = _POLYNOMIALS.setdefault(family, _Polynomial(BASES[family]))
        out, i = np.empty(len(self.starts), dtype=np.uint64), 0
        while i < len(self.starts):
            low = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, low + SPAN, side="right")))
            out[i:j] = poly.hashes(self.data[low : self.ends[j - 1]], self.starts[i:j] - low, self.ends[i:j] - low)
            i = j
        return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; a null has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of marked bytes, cut where a text ends: starts, ends and each text's first run."""
    before = np.empty(len(inside) + 1, dtype=bool)
    before[0], before[1:] = False, inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.empty(len(inside) + 1, dtype=bool)
    after[-1], after[:-1] = False, inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def split_words(texts: pa.Array) -> Words:
    """Words separated by spaces, tabs and line breaks."""
    data, offsets = text_bytes(texts)
    return Words(data, *spans(~_SPACE[data], offsets))


def windows(words: np.ndarray, n: int, base: int = BASES[1]) -> np.ndarray:
    """A fingerprint for the ``n`` words from each word on; the last ``n`` - 1 positions have no full window."""
    full, total, done = words, np.zeros_like(words), 0
    width = 1
    while width <= n:
        if n & width:
            shifted = np.zeros_like(words)
            shifted[: max(0, len(words) - done)] = full[done:]
            total += shifted * np.uint64(pow(base, done, 1 << 64))
            done += width
        shifted = np.zeros_like(words)
        shifted[: max(0, len(words) - width)] = full[width:]
        full = full + shifted * np.uint64(pow(base, width, 1 << 64))
        width *= 2
    return mix(total)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of ``column``, or one longer text, and at most ``rows``."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        to = min(at + rows, max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1))
        yield batch.slice(at, to - at)
        at = to


def pack(values: np.ndarray) -> bytes:
    """Differences of neighbouring values with equal bytes side by side, which shuffle files compress well."""
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The values given to ``pack``, as 64-bit integers."""
    planes = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def gather(pool: np.ndarray, begins: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``pool`` one after the other, and where each one starts, the end of the last included."""
    n = sizes[which]
    ends = np.append(0, np.cumsum(n))
    return pool[np.repeat(begins[which] - ends[:-1], n) + np.arange(ends[-1])], ends
