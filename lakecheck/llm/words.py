"""Words and shingles of whole texts as 64-bit hashes, many texts at a time.

A word is a run of characters other than space and ``\\t \\n \\v \\f \\r``.
Hashes depend on the word's bytes only, so they agree between tasks, runs and
machines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Texts are hashed together up to this many bytes, which bounds the memory of a task
# (a longer single text is a chunk of its own).
CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + CHUNK_BYTES // 4)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of a run of texts: ``hashes[first[i]:first[i + 1]]`` belong to text ``i``.

    ``start`` and ``end`` are byte offsets of each word within its own text.
    """

    rows: range
    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    texts: list[bytes]


def _hash_chunk(rows: range, texts: list[bytes], lower: bool) -> Words:
    data = b"\n" + b"\n".join(texts) + b"\n"
    buf = np.frombuffer(data.lower() if lower else data, dtype=np.uint8)
    space = _SPACE[buf]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    up, down = _power_table(len(buf) + 1)
    total = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * up[: len(buf)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(start, offsets)
    own = np.repeat(offsets[:-1], np.diff(first))
    return Words(rows, hashes, first, start - own, end - own, texts)


def hashed_words(texts: Iterable[str | None], lower: bool = True) -> Iterator[Words]:
    """Hash the words of all texts, in runs of bounded size; a null text has no words.

    ``lower`` folds A-Z only.
    """
    run: list[bytes] = []
    size = begin = 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8") if isinstance(text, str) else b""
        if run and size + len(data) > CHUNK_BYTES:
            yield _hash_chunk(range(begin, i), run, lower)
            run, size, begin = [], 0, i
        run.append(data)
        size += len(data) + 1
    if run:
        yield _hash_chunk(range(begin, begin + len(run)), run, lower)


def windows(hashes: np.ndarray, picks: Iterable[int]) -> np.ndarray:
    """Hash of the words at offsets ``picks`` from each position with a full window."""
    picks = list(picks)
    n = len(hashes) - max(picks)
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    factor = _BASE
    for p in picks:
        total += hashes[p : p + n] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    return mix(total)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles of one text's words; a shorter text is one shingle, an empty one none."""
    if 0 < len(hashes) < width:
        return windows(hashes, range(len(hashes)))[:1] ^ np.uint64(len(hashes))
    return np.unique(windows(hashes, range(width)))
