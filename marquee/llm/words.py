"""Words and word shingles of Arrow text columns as 64-bit hashes, without a Python loop over words.

A word is a maximal run of word bytes in the UTF-8 text, with A-Z read as
a-z. Two definitions are offered: ``SPACED`` words end at white space,
``LETTERS`` words also at ASCII punctuation. Bytes above 0x7F always belong to words.

Each word hashes to a polynomial over random 64-bit byte values, modulo
2**64; prefix sums give every word's value at once. Equal words hash
equally in every process, and different words practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text looked at together: temporary arrays take about 30 times this.
SLICE_BYTES = 4 << 20
_BLOCK = 1 << 17

_RANDOM = np.random.Generator(np.random.PCG64(20_240_229))
_BASE = 0x9E3779B97F4A7C15
_STEPS = _RANDOM.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]

SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Words(NamedTuple):
    """The words of several texts: hashes, first and end byte, and the first word of each text (and the total)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, longer when a single word needs it."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up = _powers(_BASE, n)
            self.down = _powers(pow(_BASE, -1, 2**64), n)
        return self.up, self.down


_POWERS = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, nulls as empty texts, and where each text begins (and the end)."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text (a longer text stands alone)."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def hash_spans(codes: np.ndarray, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span ``codes[start:end]``, from a random odd 64-bit value for each code; spans are in order."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
        high = ends[end - 1]
        up, down = _POWERS.upto(max(_BLOCK, int(high - low)))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[codes[low:high]] * up[: high - low], out=sums[1:])
        here = starts[at:end] - low
        hashes[at:end] = (sums[ends[at:end] - low] - sums[here]) * down[here]
        at = end
    return mix(hashes)


def hash_words(texts: pa.Array, word_bytes: np.ndarray = SPACED) -> Words:
    """Find and hash the words of every text."""
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    finals = offsets[1:][offsets[1:] > 0] - 1
    last[finals] = inside[finals]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = hash_spans(data, _BYTE_VALUES, starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def hash_word(word: str) -> int:
    """The hash of a single word, as ``hash_words`` gives it."""
    return int(hash_words(pa.array([word])).hashes[0])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words of one text, in order; a shorter text is one run of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out += words[i : len(out) + i] * _STEPS[i]
    return mix(out)
