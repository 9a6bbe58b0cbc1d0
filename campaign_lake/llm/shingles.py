"""Hashes of word n-grams, computed for whole Arrow columns at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: What each byte counts in a hash.
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def polynomial_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray,
                      values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hashes of stretches of bytes, from differences of one running sum."""
    if not len(data):
        return np.zeros(len(first), np.uint64)
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * np.cumprod(powers), dtype=np.uint64)])
    back = np.full(len(data), _INVERSE)
    back[0] = 1
    return mixed((sums[end] - sums[first]) * np.cumprod(back)[first] + (end - first).astype(np.uint64))


def row_slices(column: pa.Array, most: int = 1 << 20):
    """The bytes of a binary or text column in runs of whole rows: bytes, row starts, row ends."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield data[offsets[i]:offsets[j]], offsets[i:j] - offsets[i], offsets[i + 1:j + 1] - offsets[i]
        i = j


def word_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = BYTE_VALUES,
                between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word within a row.

    `values` gives what each byte counts in a hash, so that equal values make
    bytes equal; `between` tells which bytes stand between words.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = between[data]
    opens = np.ones(len(data) + 1, bool)
    opens[1:-1] = space[:-1]
    opens[starts[starts < len(data)]] = True
    first = np.flatnonzero(opens[:-1] & ~space)
    closes = opens.copy()
    closes[:-1] |= space
    end = np.flatnonzero(closes[1:] & ~space) + 1
    return polynomial_hashes(data, first, end, values), first, end


def shingle_hashes(column: pa.Array, words: int):
    """For runs of rows: the hashes of their n-grams of words, and how many each row has.

    A row with fewer words than `words`, but at least one, has one n-gram of
    all its words.
    """
    for data, starts, ends in row_slices(column):
        hashes, first, _ = word_hashes(data, starts)
        row = np.searchsorted(starts, first, "right") - 1
        n_words = np.bincount(row, minlength=len(starts))
        opening = np.cumsum(n_words) - n_words
        padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
        place = np.arange(len(hashes)) - opening[row]
        keep = np.flatnonzero((place + words <= n_words[row]) | (place == 0))
        total = np.zeros(len(keep), np.uint64)
        for k in range(words):
            inside = place[keep] + k < n_words[row[keep]]
            total = mixed(total * np.uint64(3) + np.where(inside, padded[keep + k], np.uint64(k + 1)))
        yield total, np.bincount(row[keep], minlength=len(starts))
