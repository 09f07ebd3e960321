"""Hashed words and shingles of texts, for operators that compare them in numpy.

Words are runs of non-white-space characters with A-Z lower-cased. Equal words
and shingles have equal 64-bit hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once; the working arrays take about thirty times as much.
_SLICE_BYTES = 1 << 21

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers, one to one (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    """A random number for each byte; the same for A-Z and a-z, and 0 for white space."""
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
    codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


_CODES = _byte_codes()


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + _SLICE_BYTES, "right")))
        yield texts.slice(start, end - start)
        start = end


def word_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of the texts, the hashes of all its words and where each text's words begin, then the end."""
    for part in _slices(pc.fill_null(texts.cast(pa.large_string()), "")):
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        if offsets[-1] == offsets[0]:
            yield np.zeros(0, np.uint64), np.zeros(len(part) + 1, np.int64)
            continue
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        codes = _CODES[data]
        inside = codes != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        text_starts = offsets[:-1][offsets[:-1] < len(data)]
        begins[text_starts] = inside[text_starts]
        first = np.flatnonzero(begins)
        if len(first):
            # Distance of each byte from its word's first: the exponent of its weight.
            lengths = np.diff(np.append(first, len(data)))
            at = np.arange(first[0], len(data), dtype=np.int64) - np.repeat(first, lengths)
            longest = int(at[inside[first[0] :]].max()) + 1
            powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(longest, _BASE, np.uint64))))
            np.minimum(at, longest, out=at)
            hashes = mix(np.add.reduceat(codes[first[0] :] * powers[at], first - first[0]))
        else:
            hashes = np.zeros(0, np.uint64)
        yield hashes, np.searchsorted(first, offsets)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order; a NULL text has none."""
    for hashes, starts in word_slices(texts):
        yield from np.split(hashes, starts[1:-1])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; a shorter text is one shingle, an empty one has none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = mix(total + words[i : i + n] * _BASE)
    return total
