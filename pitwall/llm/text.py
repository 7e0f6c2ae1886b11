"""Words and word shingles of whole texts as 64-bit hashes, vectorised over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer document is hashed alone.
CHUNK_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: One random 64-bit value for each byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Powers:
    """Powers of the hash base and of its inverse, grown on demand and reused between chunks."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_MULTIPLIER, n), _powers(_INVERSE, n)
        return self.up, self.down


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its rows; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    if not len(column):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows that hold about ``size`` bytes each, one row at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def word_spans(data: np.ndarray, offsets: np.ndarray, blanks: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all rows start and end: longest runs of bytes that aren't ``blanks``."""
    n = len(data)
    blank = blanks[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.ones(n, dtype=bool), np.ones(n, dtype=bool)
    before[1:], after[:-1] = blank[:-1], blank[1:]
    return np.flatnonzero(~blank & (before | edge[:-1])), np.flatnonzero(~blank & (after | edge[1:])) + 1


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers, letters: np.ndarray = ASCII_LOWER
) -> np.ndarray:
    """Hash of each span of bytes. ``letters`` maps each byte to the one that counts; by default A-Z are lower-cased."""
    n = len(data)
    up, down = powers.upto(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[letters[data]] * up[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, powers: Powers, letters: np.ndarray = ASCII_LOWER
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each whitespace-separated word, and the n + 1 word offsets of the rows."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends, powers, letters), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int, powers: Powers) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its shingles of ``width`` words.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    data, offsets = text_bytes(column)
    for first, last in chunks(offsets):
        at = offsets[first : last + 1]
        words, bounds = word_hashes(data[at[0] : at[-1]], at - at[0], powers)
        n = max(0, len(words) - width + 1)
        joined = np.full(n, width, dtype=np.uint64)
        for k in range(width):
            joined = mix(joined * np.uint64(_MULTIPLIER) + words[k : k + n])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(joined[a : b - width + 1])
            elif b > a:
                short = np.full(1, b - a, dtype=np.uint64)
                for word in words[a:b]:
                    short = mix(short * np.uint64(_MULTIPLIER) + word)
                yield short
            else:
                yield np.zeros(0, np.uint64)
