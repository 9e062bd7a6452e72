"""Vectorised word hashing over UTF-8 bytes, shared by the text operators.

A word is a run of bytes other than the six ASCII white-space characters
(space and 0x09 to 0x0D).  All work happens on numpy arrays, slice by slice,
so the temporary memory does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_POWERS = np.cumprod(np.full(1024, 0x9E3779B97F4A7C15, dtype=np.uint64))
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any bit range of them behaves as random."""
    out = values ^ (values >> np.uint64(33))
    out = out * _MIX
    return out ^ (out >> np.uint64(29))


def slices(data: bytes) -> Iterator[np.ndarray]:
    """Byte arrays of about ``SLICE_BYTES`` that never cut a word in two."""
    raw = np.frombuffer(data, dtype=np.uint8)
    start = 0
    while start < len(raw):
        end = min(start + SLICE_BYTES, len(raw))
        while end < len(raw):
            gaps = np.flatnonzero(IS_SPACE[raw[end:end + SLICE_BYTES]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + SLICE_BYTES, len(raw))
        yield raw[start:end]
        start = end


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a byte array."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per non-empty, ascending, disjoint span of a byte array."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = within + np.repeat(starts, lengths)
    terms = (raw[at].astype(np.uint64) + np.uint64(1)) * _POWERS[within & 1023]
    sums = np.add.reduceat(terms, np.cumsum(lengths) - lengths)
    return mix64(sums + lengths.astype(np.uint64))


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of a text, in text order."""
    parts = [hash_spans(raw, *word_bounds(raw)) for raw in slices(data)]
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash per window of ``size`` successive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for step in range(size):
        total += words[step:step + count] * _POWERS[step]
    return mix64(total)
