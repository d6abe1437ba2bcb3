"""Hashes of the fixed-length strings in a text, and a cover sample of their starts."""

from __future__ import annotations

import numpy as np

GRAM = 32           # bytes that choose a sample position
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    h = a * _ODD
    h ^= b
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position, made of those of half the length."""
    size, h = 1, _mix(data.astype(np.uint64), np.uint64(length))
    while size < length:
        step = min(size, length - size)
        h = _mix(h[:len(h) - step], h[step:])
        size += step
    return h


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:len(values) - step], values[step:])
        size += step
    return values


def blocks(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text's string starts into blocks by the sample position that each string contains.

    Every string of ``length`` bytes picks the place of its smallest gram
    hash, the leftmost of equals. Equal strings pick the same place relative to
    their start, wherever they stand, as positions of a difference cover do.
    Returns each block's first start and end (exclusive), the hash of its gram,
    and a hash of all text that its strings cover.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    whole, grams = string_hashes(data, length), string_hashes(data, GRAM)
    least = sliding_min(grams, length - GRAM + 1)
    begin = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1]))))
    end = np.append(begin[1:], len(least))
    sample = _mix(least[begin], _ODD)       # smallest hashes are small; mixed again, they spread evenly
    return begin, end, sample, _mix(_mix(whole[begin], whole[end - 1]), (end - begin).astype(np.uint64))
