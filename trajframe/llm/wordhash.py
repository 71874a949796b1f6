"""Words of many texts at once as NumPy arrays, with 64-bit hashes of words and word windows.

Works on the UTF-8 bytes of an Arrow string column.  A hash of any run of bytes or
words is a difference of two prefix sums of a polynomial modulo 2**64, so its cost
does not depend on the length of the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
"""Texts are handled in slices of about this size, so that memory stays bounded; a longer text is its own slice."""

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F | 3)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def white_space_words() -> np.ndarray:
    """Byte table of words divided by blanks, tabs and line ends (0x20 and 0x09 to 0x0D)."""
    table = np.ones(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


WORD_BYTES = white_space_words()
PLAIN_BYTES = np.arange(256, dtype=np.uint8)
LOWER_BYTES = np.where((PLAIN_BYTES >= 0x41) & (PLAIN_BYTES <= 0x5A), PLAIN_BYTES + 32, PLAIN_BYTES).astype(np.uint8)


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 2**64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", self.base), ("down", self.inverse)):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    up, down = powers.of(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes, and each text's first word (one more entry closes the last)."""

    row: int
    data: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; windows may run past the end of a text."""
        n = max(0, len(self.hashes) - length + 1)
        begin = np.arange(n)
        return _range_hashes(self.hashes, begin, begin + length, _WORD_POWERS)

    def text_hashes(self) -> np.ndarray:
        """Hash of each text's whole word sequence."""
        return _range_hashes(self.hashes, self.first[:-1], self.first[1:], _WORD_POWERS)

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text in this slice."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_hashes(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of bytes; that of a whole word equals the word's."""
    return _range_hashes(_BYTE_VALUES[words.folded], starts, ends, _BYTE_POWERS)


def split_words(texts: pa.Array, fold: np.ndarray = PLAIN_BYTES, word_bytes: np.ndarray = WORD_BYTES) -> Iterator[Words]:
    """Words of every text of an Arrow string array, a bounded slice of texts at a time; null has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        bounds = offsets[row : last + 1] - offsets[row]
        part = data[offsets[row] : offsets[last]]
        yield _slice_words(row, part, bounds, fold, word_bytes)
        row = last


def _slice_words(row: int, data: np.ndarray, bounds: np.ndarray, fold: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = word_bytes[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    folded = fold[data]
    hashes = _range_hashes(_BYTE_VALUES[folded], starts, ends, _BYTE_POWERS)
    return Words(row, data, folded, starts, ends, hashes, np.searchsorted(starts, bounds))
