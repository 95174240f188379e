"""Words of many texts at once, as byte ranges and 64-bit hashes over one Arrow buffer.

Separators are ASCII, so words can be cut on UTF-8 bytes without decoding. All functions are
vectorised; a batch is worked through in slices of bounded size, whole texts each. A text larger than
that is a slice of its own, whose words are hashed in steps of that size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xA0761D6478BD642F)
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

#: Anything but ASCII white space makes up a word.
SPACED = ~((_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13))
#: ASCII letters and digits and everything beyond ASCII make up a word.
ALPHANUMERIC = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the base or of its inverse; those of a slice are kept for the next one."""
    if len(_powers[kind]) >= n:
        return _powers[kind][:n]
    steps = np.full(max(n, SLICE_BYTES), _BASE if kind == "up" else _INVERSE)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    if n <= SLICE_BYTES:
        _powers[kind] = powers
    return powers[:n]


@dataclass
class Words:
    """Words of the texts first_text, first_text + 1, ... of a batch; text i has words[i]:words[i + 1]."""

    first_text: int
    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text begins in data, and the end
    words: np.ndarray  # index of each text's first word, and the number of words
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.words)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; lower folds A-Z first."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        values = _VALUE[_LOWER] if lower else _VALUE
        out, begin = np.empty(len(self.starts), np.uint64), 0
        while begin < len(out):
            at = self.starts[begin]
            end = max(begin + 1, int(np.searchsorted(self.ends, at + SLICE_BYTES, "right")))
            part, starts = self.data[at : self.ends[end - 1]], self.starts[begin:end] - at
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * _power("up", len(part)), out=sums[1:])
            out[begin:end] = mixed((sums[self.ends[begin:end] - at] - sums[starts]) * _power("down", len(part))[starts])
            begin = end
        return out


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about `most` bytes each."""
    begin, n = 0, len(offsets) - 1
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1)
        yield begin, min(end, n)
        begin = end


def spans(part: np.ndarray, own: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each longest run of bytes of a kind; a run never spans two texts."""
    inside = np.zeros(len(part) + 2, bool)
    inside[1:-1] = kind[part]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    full = np.diff(own) > 0
    firsts, lasts = own[:-1][full], own[1:][full] - 1
    opens[firsts] = inside[1:-1][firsts]
    closes[lasts] = inside[1:-1][lasts]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words_of(texts: pa.Array | pa.ChunkedArray, kind: np.ndarray = SPACED) -> Iterator[Words]:
    """The words of all texts, slice by slice; `kind` says which bytes belong to words."""
    data, offsets = text_buffers(texts)
    for begin, end in slices(offsets):
        own = offsets[begin : end + 1] - offsets[begin]
        part = data[offsets[begin] : offsets[end]]
        starts, ends = spans(part, own, kind)
        yield Words(begin, part, own, np.searchsorted(starts, own), starts, ends)


def count_in(flags: np.ndarray, own: np.ndarray) -> np.ndarray:
    """How many flags are set in each text's part."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[own])


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive words, by the first one; they may span texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, factor = hashes[:n].copy(), np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(1, size):
            factor = factor * _STEP
            total += hashes[k : k + n] * factor
    return mixed(total)


class Numbers:
    """Numbers 0, 1, ... for 64-bit hashes in the order they are added, looked up many at a time."""

    def __init__(self, bits: int = 16) -> None:
        self.n = 0
        self._make_room(1 << bits)

    def _make_room(self, slots: int) -> None:
        self.keys = np.zeros(slots, np.uint64)
        self.numbers = np.full(slots, -1, np.int32)
        self.mask = np.uint64(slots - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        slots = hashes & self.mask
        found = self.numbers[slots]
        left = np.flatnonzero((found >= 0) & (self.keys[slots] != hashes))
        while len(left):
            slots[left] = (slots[left] + np.uint64(1)) & self.mask
            found[left] = self.numbers[slots[left]]
            left = left[(found[left] >= 0) & (self.keys[slots[left]] != hashes[left])]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number distinct hashes that are not in the table yet."""
        numbers = np.arange(self.n, self.n + len(hashes), dtype=np.int32)
        self.n += len(hashes)
        if 2 * self.n > len(self.keys):
            used = self.numbers >= 0
            hashes, numbers = np.concatenate([self.keys[used], hashes]), np.concatenate([self.numbers[used], numbers])
            self._make_room(1 << (4 * self.n - 1).bit_length())
        slots, left = hashes & self.mask, np.arange(len(hashes))
        while len(left):
            free = left[self.numbers[slots[left]] < 0]
            self.numbers[slots[free]] = numbers[free]
            self.keys[slots[free]] = hashes[free]
            left = left[self.numbers[slots[left]] != numbers[left]]
            slots[left] = (slots[left] + np.uint64(1)) & self.mask
