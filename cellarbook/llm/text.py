"""Words and stable 64-bit hashes of UTF-8 texts, computed with NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The ASCII white space that separates words.
SPACES = b" \t\n\x0b\f\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))
#: Byte table that lower-cases A-Z and leaves every other byte alone.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SpanHash:
    """Hashes of any byte spans of one text, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the white-space separated words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: str | bytes) -> np.ndarray:
    """One hash per word, A-Z lower-cased."""
    data = LOWER[np.frombuffer(text if isinstance(text, bytes) else text.encode(), np.uint8)]
    start, end = word_bounds(data)
    return SpanHash(data)(start, end) if len(start) else np.zeros(0, np.uint64)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of runs of `width` words; a shorter sequence counts as one run, no words as none."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mix(runs) + words[k : len(words) - width + 1 + k]
    return np.unique(mix(runs))


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of record batches as dictionaries, a few hundred at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from batch.slice(at, 256).to_pylist()


def batched(records: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Record batches of `size` rows from tuples."""
    held: list[tuple] = []
    for record in records:
        held.append(record)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
