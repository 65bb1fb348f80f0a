"""Hashes of words and word runs for many texts at once, as numpy arrays.

A word is a run of letters and digits in the lower-cased text; every character outside
ASCII counts as a letter. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Bytes of text handled at once: the arrays made for them take about 30 times as much.
SLICE_BYTES = 1 << 19

_IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalising step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _BASE, np.uint64))


def _hash_slice(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, size = edges[::2], edges[1::2] - edges[::2]
    if not len(start):
        return start, np.empty(0, np.uint64)
    letters = data[inside].astype(np.uint64)
    first = np.cumsum(size) - size
    place = np.arange(len(letters)) - np.repeat(first, size)
    total = np.add.reduceat(letters * _powers(int(size.max()))[place], first)
    return start, mix(total + size.astype(np.uint64))


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in lower-case UTF-8 ``data``."""
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = at + SLICE_BYTES
        while end < len(data) and _IN_WORD[data[end]]:
            end += 1
        s, h = _hash_slice(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def groups(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that together stay near ``SLICE_BYTES``."""
    lo = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > lo and size + n > SLICE_BYTES // 2:
            yield lo, i
            lo, size = i, 0
        size += n
    if len(texts) > lo:
        yield lo, len(texts)


def join_bytes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case UTF-8 of all texts, a line break after each, and where each begins."""
    parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])
    return np.frombuffer(b"\n".join(parts) + b"\n", np.uint8), begins


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the bounds of each text in them."""
    data, begins = join_bytes(texts)
    starts, hashes = hash_words(data)
    return hashes, np.searchsorted(starts, begins)


def word_runs(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words, and the text it is from.

    A text of fewer words gives one run of all its words; one without words gives none.
    """
    if not len(hashes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    weights = _powers(n)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(count)), count)
    padded = np.concatenate([hashes, np.zeros(n - 1, np.uint64)])
    total = sum(padded[i : i + len(hashes)] * weights[i] for i in range(n))
    place = np.arange(len(hashes)) - bounds[owner]
    whole = place + n <= count[owner]
    for i in np.flatnonzero((count > 0) & (count < n)):
        lo, hi = bounds[i], bounds[i + 1]
        total[lo] = (hashes[lo:hi] * weights[: hi - lo]).sum()
        whole[lo] = True
    return mix(total[whole]), owner[whole]
