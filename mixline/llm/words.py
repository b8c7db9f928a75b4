"""Hashes of all words of a batch of texts, in a few passes over its bytes.

A word is a run of characters other than ASCII white space, unless the caller
names other letters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ODD = 0x9E3779B97F4A7C15
#: Which bytes belong to words: all but ASCII white space.
NOT_SPACE = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SLICE_BYTES = 2_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit integers over all bits; one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as texts need them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            for name, factor in (("up", _ODD), ("down", pow(_ODD, -1, 2**64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``most`` bytes of text; a longer text stands alone."""
    _, offsets = utf8(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def word_starts(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where words start in ``data``, and how many start before each text."""
    letter = letters[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = letter[begins]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned 64-bit hashes of all words, and the offsets of each text's words.

    ``letters`` tells for each byte value whether it belongs to words.
    """
    data, offsets = utf8(texts)
    starts, bounds = word_starts(data, offsets, letters)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    _Powers.reach(len(data))
    sums = np.add.reduceat(np.where(letters, _VALUES, np.uint64(0))[data] * _Powers.up[: len(data)], starts)
    return mixed(sums * _Powers.down[starts]), bounds


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text, and their offsets."""
    hashes = hashes.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, and their offsets.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    counts = np.diff(bounds)
    made = np.maximum(counts - size + 1, counts > 0)
    ends = np.cumsum(made)
    owners = np.repeat(np.arange(len(counts)), made)
    starts = np.arange(len(owners)) + (bounds[:-1] - ends + made)[owners]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(_ODD) + padded[starts + k]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        short = np.uint64(0)
        with np.errstate(over="ignore"):
            for word in words[bounds[text] : bounds[text + 1]]:
                short = short * np.uint64(_ODD) + word
        hashes[ends[text] - 1] = short
    return distinct(mixed(hashes), np.concatenate([[0], ends]))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each text's values; 0 for a text without any."""
    total = np.zeros(len(bounds) - 1, values.dtype)
    full = bounds[:-1] < bounds[1:]
    if full.any():
        total[full] = np.add.reduceat(values, bounds[:-1][full])
    return total
